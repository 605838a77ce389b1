"""Jobs that store their results: published tables, report files, dashboards, partitioned folders.

Every writer replaces what it owns (a table, a report folder, or only the
months present in the input) so a rerun gives the same stored state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.measures import month_of
from deskpulse.operators import agents, dashboards, quality, reports
from deskpulse.sources.catalog import publish_keyed_table, publish_table
from deskpulse.sources.csv_files import write_csv


def publish_ticket_tables(
    spark: SparkSession, t: DataFrame, a: DataFrame, location_root: str | None = None
) -> DataFrame:
    """Store tickets and agents as the named tables 'tickets' and 'agents'; report rows written."""
    rows = []
    for name, df in (("tickets", t), ("agents", a)):
        location = f"{location_root.rstrip('/')}/{name}" if location_root else None
        rows.append((name, publish_table(df, name, location)))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint")


def run_sql(spark: SparkSession, statement: str, **named: DataFrame) -> DataFrame:
    """Run a user's SELECT.

    Plain table names resolve in the session catalog (for example the tables
    stored by ``publish_ticket_tables``).  DataFrames passed by keyword are
    referenced as ``{name}`` in the statement; Spark binds them for this one
    statement, so no view is left behind to shadow a published table.
    """
    return spark.sql(statement, **named) if named else spark.sql(statement)


# An example of a statement a user runs: SLA compliance and backlog by agent
# seniority and priority, in Spark SQL.
SENIORITY_PRIORITY_STATEMENT = """
SELECT a.seniority,
       t.priority,
       count(t.ticket_id) AS tickets,
       count_if(t.status IN ('Open', 'Escalated')) AS backlog,
       round(try_divide(100D * sum(t.sla_met), count(*)), 2) AS sla_compliance_pct
FROM tickets t
JOIN agents a ON a.agent_id = t.agent_id
GROUP BY a.seniority, t.priority
ORDER BY a.seniority NULLS FIRST, t.priority NULLS FIRST
"""


def analysis_reports(t: DataFrame, a: DataFrame) -> dict[str, DataFrame]:
    """The seven reports of the analysis run, each sorted as it defines."""
    return {
        "volume_by_dept": reports.volume_by_dept(t),
        "resolution_by_priority_short": reports.resolution_by_priority(t, extremes=False),
        "sla_by_dept": reports.sla_by_dept(t),
        "volume_by_category": reports.volume_by_category(t),
        "monthly_trend": reports.monthly_trend(t),
        "agent_performance": agents.agent_performance(t, a),
        "data_quality_report": reports.data_quality_report(t),
    }


def analysis_reports_shared_scan(t: DataFrame, a: DataFrame) -> dict[str, DataFrame]:
    """The seven reports with five of them sharing one grouping-sets aggregation.

    The shared aggregate (a few rows per group) is checkpointed, so the tickets
    are read three times in all (shared aggregate, agent ranking, missing-value
    counts) instead of seven.
    """
    shared = reports.reports_from_measures(reports.analysis_measures(t).checkpoint(eager=True))
    shared["agent_performance"] = agents.agent_performance(t, a)
    shared["data_quality_report"] = reports.data_quality_report(t)
    order = list(analysis_reports(t, a))
    return {name: shared[name] for name in order}


def export_reports(spark: SparkSession, t: DataFrame, a: DataFrame, out_dir: str) -> DataFrame:
    """Write the seven reports as headed CSV outputs named after them; report rows written.

    Each report is an aggregate, checkpointed once so that the stored file and
    the reported row count come from the same computation.
    ``<out_dir>/<report>/`` holds sorted part files, whose name order is the report's.
    """
    rows = []
    for name, df in analysis_reports_shared_scan(t, a).items():
        stored = df.checkpoint(eager=True)
        count = stored.count()
        write_csv(stored, f"{out_dir.rstrip('/')}/{name}")
        rows.append((name, count))
    return spark.createDataFrame(rows, "report_name string, rows_written bigint")


def dashboard_refresh(spark: SparkSession, t: DataFrame, out_dir: str) -> DataFrame:
    """Write the three dashboard datasets (Parquet, replaced on rerun) from one read of the tickets.

    The shared aggregate is checkpointed to the shared folder, so the three
    writes and the returned department rows reuse one scan.  Returns the
    department dataset as stored.
    """
    measures = dashboards.dashboard_measures(t).checkpoint(eager=True)
    outputs = dashboards.dashboard_datasets_from_measures(measures)
    for name, df in outputs.items():
        df.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{name}")
    return spark.read.parquet(f"{out_dir.rstrip('/')}/department_dashboard")


def write_tickets_by_month(t: DataFrame, path: str) -> DataFrame:
    """Store tickets partitioned by open month, replacing only the months present in ``t``.

    NULL open dates go to Spark's default partition.  Rows are brought together
    by month, so that a month gets few files however many tasks read the input; a
    busy month is split over tasks by its size.  Returns (month, rows_written) for
    the months written.
    """
    with_month = t.withColumn("month", month_of("open_date"))
    (
        with_month.hint("rebalance", "month").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(path)
    )
    return with_month.groupBy("month").agg(F.count(F.lit(1)).alias("rows_written"))


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and return the stored rows."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def publish_clean_tickets(t: DataFrame, targets: DataFrame | None, location: str | None = None,
                          name: str = "clean_tickets") -> DataFrame:
    """Publish the clean ticket table, keyed (bucketed) by ticket_id.

    Rows are brought together by id once, so that each bucket is one file.
    """
    clean = quality.clean_tickets(t, targets).repartition("ticket_id")
    return publish_keyed_table(clean, name, "ticket_id", location)


def store_quarantine(t: DataFrame, out_dir: str, targets: DataFrame | None = None) -> DataFrame:
    """Write quarantined rows (with reasons) and the clean table to separate outputs; return the quarantine.

    Both outputs need the versions of the ids stored more than once; these are
    computed once and stored alongside.
    """
    versions = store(quality.repeated_ticket_versions(t), f"{out_dir}/versions")
    store(quality.clean_tickets(t, targets, versions), f"{out_dir}/clean")
    return store(quality.quarantine_invalid_tickets(t, versions), f"{out_dir}/quarantine")
