"""Relations that must hold between jobs, and independence from the number of partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from deskpulse.operators import agents, dashboards, quality, reports
from deskpulse.sources import tables
from tests.conftest import as_multiset


def test_dashboard_agrees_with_reports(spark, odd_dir):
    t = tables.tickets(spark, odd_dir)
    dash = {r[0]: tuple(r[1:]) for r in dashboards.department_dashboard(t).collect()}
    vol = {r[0]: tuple(r[1:]) for r in reports.volume_by_dept(t).collect()}
    sla = {r[0]: tuple(r[1:]) for r in reports.sla_by_dept(t).collect()}
    assert set(dash) == set(vol) == set(sla)
    for k, (total, resolved, rate, sla_pct) in dash.items():
        assert (total, resolved, rate) == vol[k] and sla_pct == sla[k][2]


def test_splits_sum_to_totals(spark, odd_dir):
    t = tables.tickets(spark, odd_dir)
    n = t.count()
    assert sum(r[1] for r in reports.status_counts(t).collect()) == n
    by_dept = reports.monthly_trend_by_department(t).groupBy("month").agg(
        F.sum("total_tickets"), F.sum("resolved"), F.sum("escalated")
    )
    monthly = reports.monthly_trend(t).select("month", "total_tickets", "resolved", "escalated")
    assert as_multiset(by_dept.collect()) == as_multiset(monthly.collect())
    bad_status = quality.invalid_value_rows(t).where("bad_status").count()
    assert bad_status == dict(quality.check_allowed_values(t).collect())["status"]
    missing = reports.data_quality_report(t).first()
    kept = sum(r[1] for r in reports.resolution_by_priority(t).collect())
    assert kept == t.where(F.col("ticket_id").isNotNull()).count() - t.where(
        F.col("ticket_id").isNotNull() & (F.col("resolution_days").isNull() | F.isnan("resolution_days"))
    ).count()
    assert missing["total_tickets"] == n
    assert agents.tickets_with_agents(t, tables.agents(spark, odd_dir)).count() == n


def test_clean_and_quarantine_cover_every_distinct_row(spark, odd_dir):
    t = tables.tickets(spark, odd_dir)
    distinct_rows = t.distinct().count()
    quarantined = quality.quarantine_invalid_tickets(t).drop("reasons").distinct().count()
    clean = quality.clean_tickets(t)
    assert clean.count() == clean.select("ticket_id").distinct().count()
    assert quarantined + clean.count() == distinct_rows


def test_shared_scan_reports_equal_the_single_reports(spark, odd_dir):
    t = tables.tickets(spark, odd_dir)
    shared = reports.reports_from_measures(reports.analysis_measures(t))
    single = {
        "volume_by_dept": reports.volume_by_dept(t),
        "resolution_by_priority_short": reports.resolution_by_priority(t, extremes=False),
        "sla_by_dept": reports.sla_by_dept(t),
        "volume_by_category": reports.volume_by_category(t),
        "monthly_trend": reports.monthly_trend(t),
    }
    for name, df in single.items():
        assert [tuple(r) for r in shared[name].collect()] == [tuple(r) for r in df.collect()], name
