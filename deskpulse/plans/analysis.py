"""The whole analysis from two CSV files: load, publish, report, validate, export and summarise."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.operators import quality, reports
from deskpulse.operators.joins import global_rank
from deskpulse.plans import outputs
from deskpulse.session import ensure_checkpoint_dir
from deskpulse.sources.csv_files import read_agents, read_tickets, write_csv

#: The column that names a row of each report.
REPORT_LABELS = {
    "volume_by_dept": "department",
    "resolution_by_priority_short": "priority",
    "sla_by_dept": "department",
    "volume_by_category": "category",
    "monthly_trend": "month",
    "agent_performance": "agent_id",
    "data_quality_report": None,
}


def report_figures(name: str, report: DataFrame) -> DataFrame:
    """A sorted report in long form: one row per report row and numeric column, with the row's position from 1."""
    placed = global_rank(report.withColumn("_order", F.monotonically_increasing_id()), [F.asc("_order")], "position").drop("_order")
    label = REPORT_LABELS[name]
    measures = [c for c, kind in report.dtypes if kind not in ("string", "date")]
    return placed.select(
        F.lit(name).alias("report"),
        F.col("position").cast("int"),
        (F.col(label) if label else F.lit(None).cast("string")).alias("label"),
        *[F.col(c).cast("double").alias(c) for c in measures],
    ).unpivot(["report", "position", "label"], measures, "measure", "value")


def analyse_csv(spark: SparkSession, tickets_csv: str, agents_csv: str, out_dir: str, line_breaks: bool = True) -> DataFrame:
    """Run the analysis on two headed CSV files (or folders of them) and return every figure of its seven reports.

    Tickets and agents are published as named tables.  ``out_dir`` receives,
    replacing what an earlier run left: ``tables``, ``reports`` (seven headed
    CSV outputs), ``validation_report``, ``dashboards`` and ``kpi_summary``.
    Where no quoted text holds a line break, say so with ``line_breaks=False``:
    several tasks can then share a large file.
    """
    ensure_checkpoint_dir(spark)
    out = out_dir.rstrip("/")
    outputs.publish_ticket_tables(spark, read_tickets(spark, tickets_csv, line_breaks), read_agents(spark, agents_csv, line_breaks), f"{out}/tables")
    t, a = (spark.read.parquet(f"{out}/tables/{name}") for name in ("tickets", "agents"))
    figures = []
    for name, report in outputs.analysis_reports_shared_scan(t, a).items():
        stored = report.checkpoint(eager=True)
        write_csv(stored, f"{out}/reports/{name}")
        figures.append(report_figures(name, stored))
    write_csv(quality.validation_report(t), f"{out}/validation_report")
    outputs.dashboard_refresh(spark, t, f"{out}/dashboards")
    write_csv(reports.kpi_summary(t), f"{out}/kpi_summary")
    return reduce(DataFrame.unionByName, figures)
