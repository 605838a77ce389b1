"""Structured Streaming versions of the incremental jobs.

Every stream keeps its progress and operator state in a checkpoint folder, so
a stopped query resumes exactly where it left off.  Sinks are idempotent per
micro-batch: a batch writes only its own ``batch_id=<n>`` folder (replaced if
the batch is replayed after a failure) or, for small keyed results in complete
mode, replaces the whole result.  Either way a restart neither loses nor
double-counts rows.
"""
