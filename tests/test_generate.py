"""The generator: reproducible at any partitioning, unique ids past 99,999, expected rates."""

from __future__ import annotations

from pyspark.sql import functions as F

from deskpulse.operators import quality
from deskpulse.sources.generate import generate_agents, generate_tickets


def test_same_arguments_same_rows_any_partitioning(spark):
    a = generate_tickets(spark, "2026-06-01", n=3000, partitions=1).collect()
    b = generate_tickets(spark, "2026-06-01", n=3000, partitions=7).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    c = generate_agents(spark, "2026-06-01", n=40, partitions=3).collect()
    d = generate_agents(spark, "2026-06-01", n=40, partitions=1).collect()
    assert sorted(map(tuple, c)) == sorted(map(tuple, d))


def test_rates_and_rules(spark):
    t = generate_tickets(spark, "2026-06-01", n=120_000)
    row = t.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("ticket_id").alias("ids"),
        F.avg((F.col("status") == "Resolved").cast("double")).alias("resolved"),
        F.avg(F.col("resolution_days").isNull().cast("double")).alias("no_days"),
        F.avg(F.col("satisfaction_score").isNull().cast("double")).alias("no_score"),
        F.avg("sla_met").alias("sla"),
        F.min("open_date").alias("first"),
        F.max("open_date").alias("last"),
    ).first()
    assert row["n"] == row["ids"] == 120_000
    assert abs(row["resolved"] - 0.6) < 0.01
    assert abs(row["no_days"] - 0.2) < 0.01 and abs(row["no_score"] - 0.3) < 0.01
    assert abs(row["sla"] - 0.8 * 25 / 120) < 0.01
    assert str(row["first"]) >= "2024-06-01" and str(row["last"]) == "2026-05-31"
    audit = {r[0]: r[2] for r in quality.derived_column_audit(t).collect()}
    assert audit == {"resolution_date": 0, "sla_target_days": 0, "sla_met": 0}
    checks = {r[0]: r[1] for r in quality.check_allowed_values(t).collect()}
    assert checks == {"status": 0, "priority": 0}
