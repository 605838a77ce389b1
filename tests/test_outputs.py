"""Stored outputs: CSV round trips, published tables, report files, dashboards, month partitions."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from deskpulse.operators import dashboards
from deskpulse.plans import outputs
from deskpulse.plans.ticket_state import store_ticket_state, upsert_ticket_updates
from deskpulse.schema import TICKET_SCHEMA, UPDATE_SCHEMA
from deskpulse.sources import csv_files, export_files, tables
from tests.conftest import as_multiset


def test_csv_round_trip_keeps_types_and_nulls(spark, odd_dir, scratch_dir):
    t = tables.tickets(spark, odd_dir)
    path = os.path.join(scratch_dir, "tickets_csv")
    csv_files.write_csv(t, path)
    back = csv_files.read_tickets(spark, path)
    assert back.schema == TICKET_SCHEMA
    nan_free = t.withColumns({c: F.nanvl(c, F.lit(None).cast("double")) for c in ("resolution_days", "satisfaction_score")})
    assert as_multiset(back.collect()) == as_multiset(nan_free.collect())


def test_csv_read_rejects_reordered_header_and_bad_dates(spark, scratch_dir):
    swapped = os.path.join(scratch_dir, "swapped.csv")
    with open(swapped, "w") as f:
        f.write("department,ticket_id,category,priority,status,open_date,resolution_days,agent_id,"
                "satisfaction_score,resolution_date,sla_target_days,sla_met\nIT,T1,A,Low,Open,2025-01-01,,A1,,,14,0\n")
    with pytest.raises(Exception):
        csv_files.read_tickets(spark, swapped).collect()
    bad_date = os.path.join(scratch_dir, "bad_date.csv")
    with open(bad_date, "w") as f:
        f.write("ticket_id,department,category,priority,status,open_date,resolution_days,agent_id,"
                "satisfaction_score,resolution_date,sla_target_days,sla_met\nT1,IT,A,Low,Open,2025-13-01,,A1,,,14,0\n")
    with pytest.raises(Exception):
        csv_files.read_tickets(spark, bad_date).collect()


def test_publish_replaces_rather_than_appends(spark, small_dir, scratch_dir):
    t, a = tables.tickets(spark, small_dir), tables.agents(spark, small_dir)
    for _ in range(2):
        result = {r[0]: r[1] for r in outputs.publish_ticket_tables(spark, t, a, scratch_dir).collect()}
    assert result == {"tickets": t.count(), "agents": a.count()}
    assert as_multiset(spark.table("tickets").collect()) == as_multiset(t.collect())
    assert spark.table("agents").schema == a.schema


def test_run_sql_over_published_tables(spark, small_dir, scratch_dir):
    t, a = tables.tickets(spark, small_dir), tables.agents(spark, small_dir)
    outputs.publish_ticket_tables(spark, t, a, scratch_dir)
    out = outputs.run_sql(spark, outputs.SENIORITY_PRIORITY_STATEMENT)
    joined = t.join(a.select("agent_id", "seniority"), "agent_id")
    expected = joined.groupBy("seniority", "priority").agg(
        F.count("ticket_id"), F.count_if(F.col("status").isin("Open", "Escalated")),
        F.round(F.try_divide(F.lit(100.0) * F.sum("sla_met"), F.count(F.lit(1))), 2),
    )
    assert as_multiset(out.collect()) == as_multiset(expected.collect())


def test_export_reports_writes_seven_sorted_csvs(spark, small_dir, scratch_dir):
    t, a = tables.tickets(spark, small_dir), tables.agents(spark, small_dir)
    for _ in range(2):
        summary = {r[0]: r[1] for r in outputs.export_reports(spark, t, a, scratch_dir).collect()}
    reports_ = outputs.analysis_reports(t, a)
    assert set(summary) == set(reports_) and len(summary) == 7
    for name, df in reports_.items():
        files = glob.glob(os.path.join(scratch_dir, name, "part-*.csv"))
        assert len(files) == 1
        with open(files[0]) as f:
            lines = f.read().splitlines()
        assert lines[0].split(",") == df.columns
        assert len(lines) - 1 == summary[name] == df.count()
        stored = spark.read.option("header", True).schema(df.schema).csv(os.path.join(scratch_dir, name))
        assert [tuple(r) for r in stored.collect()] == [tuple(r) for r in df.collect()]


def test_dashboard_refresh_writes_all_three(spark, small_dir, scratch_dir):
    t = tables.tickets(spark, small_dir)
    returned = outputs.dashboard_refresh(spark, t, scratch_dir)
    assert as_multiset(returned.collect()) == as_multiset(dashboards.department_dashboard(t).collect())
    for name, df in (("monthly_trend_series", dashboards.monthly_trend_series(t)),
                     ("resolution_vs_target", dashboards.resolution_vs_target(t))):
        stored = spark.read.parquet(os.path.join(scratch_dir, name))
        assert as_multiset(stored.select(*df.columns).collect()) == as_multiset(df.collect())


def test_write_by_month_replaces_only_months_present(spark, small_dir, scratch_dir):
    t = tables.tickets(spark, small_dir)
    path = os.path.join(scratch_dir, "by_month")
    first = {r[0]: r[1] for r in outputs.write_tickets_by_month(t, path).collect()}
    subset = t.where(F.date_format("open_date", "yyyy-MM") == "2025-01").limit(3)
    second = {r[0]: r[1] for r in outputs.write_tickets_by_month(subset, path).collect()}
    assert second == {"2025-01": 3}
    stored = spark.read.parquet(path)
    counts = {r[0]: r[1] for r in stored.groupBy("month").count().collect()}
    expected = dict(first)
    expected["2025-01"] = 3
    assert counts == expected


def test_store_ticket_export_accounts_for_every_data_line(spark, odd_dir, scratch_dir):
    lines = tables.export_lines(spark, odd_dir)
    counts = export_files.store_ticket_export(
        lines, os.path.join(scratch_dir, "accepted"), os.path.join(scratch_dir, "rejected")
    )
    data = export_files.data_lines(lines.distinct()).count()
    assert counts["accepted"] + counts["rejected"] == data


def test_clean_table_is_published_keyed_by_ticket_id(spark, small_dir, scratch_dir):
    t, s = tables.tickets(spark, small_dir), tables.sla_targets(spark, small_dir)
    published = outputs.publish_clean_tickets(t, s, os.path.join(scratch_dir, "clean"), name="clean_tickets_test")
    from deskpulse.operators import quality

    assert as_multiset(published.collect()) == as_multiset(quality.clean_tickets(t, s).collect())
    grouped = spark.table("clean_tickets_test").groupBy("ticket_id").count()
    assert "Exchange" not in grouped._jdf.queryExecution().executedPlan().toString()


def test_ticket_state_of_empty_tables(spark, odd_dir, scratch_dir):
    t, u = tables.tickets(spark, odd_dir), tables.ticket_updates(spark, odd_dir)
    assert store_ticket_state(t.limit(0), u.limit(0), scratch_dir, buckets=4).count() == 0
    assert upsert_ticket_updates(u, scratch_dir).count() == 0
    orphans = spark.read.parquet(os.path.join(scratch_dir, "orphan_updates"))
    assert orphans.count() == u.distinct().count()


def _tickets(spark, *ids_and_scores):
    return spark.createDataFrame(
        [(i, "IT", "Access", "High", "Open", None, 1.0, "A1", score, None, 3, 1) for i, score in ids_and_scores], TICKET_SCHEMA
    )


def test_an_incomplete_ticket_state_takes_no_feed(spark, scratch_dir):
    t, u = _tickets(spark, ("T1", 1.0), ("T2", 2.0), ("T2", 3.0)), spark.createDataFrame([], UPDATE_SCHEMA)
    assert store_ticket_state(t, u, scratch_dir, buckets=4).count() == 2
    assert upsert_ticket_updates(u, scratch_dir).count() == 2
    outputs.store(spark.sql("SELECT CAST(NULL AS INT) AS id_buckets"), f"{scratch_dir}/layout")  # as a stopped run leaves it
    with pytest.raises(RuntimeError, match="no complete ticket state"):
        upsert_ticket_updates(u, scratch_dir)


def test_quarantine_stores_versions_of_repeated_ids_only(spark, scratch_dir):
    t = _tickets(spark, ("T1", 1.0), ("T2", 2.0), ("T2", 3.0), ("T3", 4.0), ("T3", 4.0), (None, 5.0), (None, 5.0))
    quarantined = outputs.store_quarantine(t, scratch_dir)
    versions = spark.read.parquet(f"{scratch_dir}/versions").select("ticket_id", "satisfaction_score", "copies")
    assert as_multiset(versions.collect()) == as_multiset([("T2", 2.0, 1), ("T2", 3.0, 1), ("T3", 4.0, 2)])
    assert sorted(str(r["ticket_id"]) for r in quarantined.collect()) == ["None", "None", "T2", "T2"]
    assert sorted(r["ticket_id"] for r in spark.read.parquet(f"{scratch_dir}/clean").collect()) == ["T1", "T3"]
