"""deskpulse: support-ticket analytics and data quality on Apache Spark.

Every job is a plain DataFrame transformation over the ticket, agent,
SLA-target, change-feed and export-line tables, so the same code runs on a
laptop session and on a large cluster.  Sub-packages:

* ``sources``   - table readers, CSV export parsing and the sinks.
* ``functions`` - shared Column expressions (measures, rounding, parsing).
* ``operators`` - reports, checks, agent views, change-feed merges, sketches
  and models.
* ``plans``     - multi-output jobs built from the operators (report export,
  dashboard refresh, table publishing).
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
