"""Approximate answers checked against exact brute-force counts, including a key with a third of all rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from deskpulse.operators import approx
from deskpulse.sources import tables


def _check_busiest(spark, t):
    n = t.count()
    exact = {r[0]: r[1] for r in t.where(F.col("agent_id").isNotNull()).groupBy("agent_id").count().collect()}
    got = {r[0]: r[1] for r in approx.approx_busiest_agents(t).collect()}
    assert {k for k, v in exact.items() if v > 0.05 * n} <= set(got)
    assert not {k for k, v in exact.items() if v < 0.049 * n} & set(got)
    assert all(abs(got[k] - exact[k]) <= 0.001 * n for k in got)
    return got


def test_busiest_agents_on_stored_tables(spark, small_dir, odd_dir):
    for base in (small_dir, odd_dir):
        _check_busiest(spark, tables.tickets(spark, base))


def test_busiest_agents_with_a_dominant_key(spark):
    # A third of the rows on one agent, one agent near the 5% line, many small ones, and NULLs.
    t = spark.range(0, 60_000, numPartitions=12).select(
        F.when(F.col("id") % 3 == 0, F.lit("Q"))
        .when(F.col("id") % 12 == 1, F.lit("NEAR"))
        .when(F.col("id") % 50 == 2, F.lit(None))
        .otherwise(F.format_string("A%05d", F.col("id") % 7919))
        .alias("agent_id")
    )
    got = _check_busiest(spark, t)
    assert "Q" in got and "NEAR" in got


def test_distinct_and_quantiles(spark, odd_dir):
    t = tables.tickets(spark, odd_dir)
    exact = {r[0]: r[1] for r in t.groupBy(F.date_format("open_date", "yyyy-MM").alias("m"))
             .agg(F.count_distinct("ticket_id")).collect()}
    got = {r[0]: r[1] for r in approx.approx_distinct_tickets_by_month(t).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.03 * exact[k] for k in exact)
    present = t.where(F.col("resolution_days").isNotNull() & ~F.isnan("resolution_days"))
    values = {}
    for r in present.select("priority", "resolution_days").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in approx.approx_resolution_quantiles(t).collect():
        xs = sorted(values[r["priority"]])
        assert r["tickets"] == len(xs)
        for q, v in ((0.5, r["p50_days"]), (0.9, r["p90_days"])):
            ranks = [k + 1 for k, x in enumerate(xs) if x == v]
            assert any(abs(k - q * len(xs)) <= 0.01 * len(xs) + 1 for k in ranks)
