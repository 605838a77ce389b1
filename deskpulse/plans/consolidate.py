"""One current ticket table from every source system: stored tickets, export files and the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.operators.enrich import derive_sla_columns
from deskpulse.operators.joins import repeated_keys
from deskpulse.operators.updates import MERGED_FIELDS, base_ticket_rows, latest_update_values, orphan_updates
from deskpulse.plans.outputs import store
from deskpulse.schema import TICKET_COLUMNS
from deskpulse.sources.export_files import store_ticket_export


def consolidated_tickets(
    t: DataFrame, exported: DataFrame, u: DataFrame, targets: DataFrame | dict[str, int] | None = None,
    repeated: DataFrame | None = None,
) -> DataFrame:
    """One row per ticket id of ``t`` and ``exported``, with the latest updates applied and the ``sources`` that hold it.

    Of several rows of one id the greatest counts, column by column, so
    repeated rows, files and updates change nothing.  Updates alone make no ticket.
    ``repeated``, the ids that several rows hold, may be passed in when it is stored.
    """
    rows = t.select(*TICKET_COLUMNS, F.lit("tickets").alias("_source")).unionByName(
        exported.select(*TICKET_COLUMNS, F.lit("export_lines").alias("_source"))
    )
    base = base_ticket_rows(rows, "_source", repeated)
    # Brought together by ticket first, the feed is shuffled once for de-duplication, merging and the join.
    feed = u.select("update_id", "ticket_id", "updated_at", *MERGED_FIELDS).repartition("ticket_id").distinct()
    merged = base.join(latest_update_values(feed), "ticket_id", "left")
    updated = F.when(F.col("updates_applied") > 0, F.array(F.lit("ticket_updates"))).otherwise(F.array().cast("array<string>"))
    current = merged.withColumns(
        {f: F.coalesce(F.col(f"_{f}.v"), F.col(f)) for f in MERGED_FIELDS}
        | {"sources": F.array_sort(F.concat("_source", updated))}
    )
    return derive_sla_columns(current, targets, also=("sources",))


def store_consolidated_tickets(t: DataFrame, lines: DataFrame, u: DataFrame, targets: DataFrame, out_dir: str) -> DataFrame:
    """Write the consolidated table under ``out_dir``, replacing it, and return it as stored.

    Rejected export lines (with the reason) and updates that match no ticket
    are kept beside it as ``rejected_lines`` and ``orphan_updates``.
    """
    store_ticket_export(lines, f"{out_dir}/exported", f"{out_dir}/rejected_lines")
    exported = t.sparkSession.read.parquet(f"{out_dir}/exported")
    ids = t.select("ticket_id").unionByName(exported.select("ticket_id"))
    repeated = store(repeated_keys(ids, "ticket_id"), f"{out_dir}/repeated_ids")
    stored = store(consolidated_tickets(t, exported, u, targets, repeated), f"{out_dir}/tickets")
    store(orphan_updates(stored, u), f"{out_dir}/orphan_updates")
    return stored
