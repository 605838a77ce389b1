"""Hand-written tickets (made up for the test) with known answers: inclusive SLA bound, month rollover, missing values,
duplicate and NULL ids, wrong-case values, reversed dates, unknown and idle agents, empty groups."""

from __future__ import annotations

import datetime as dt

import pytest

from deskpulse.operators import agents, enrich, quality, reports
from deskpulse.operators.joins import split_repeated
from deskpulse.schema import AGENT_SCHEMA, TICKET_SCHEMA

D = dt.date.fromisoformat
EDGE_TICKETS = [
    ("T1", "IT", "Network", "Critical", "Resolved", D("2025-01-31"), 1.0, "A1", 5.0, D("2025-02-01"), 1, 1),
    ("T2", "IT", "Network", "Critical", "Resolved", D("2025-01-15"), 2.0, "A1", 4.0, D("2025-01-17"), 1, 0),
    ("T3", "IT", "Access", "High", "Resolved", D("2025-02-01"), None, "A2", 1.0, None, 3, 0),
    ("T4", "HR", "Payroll", "Low", "Open", D("2025-02-10"), 14.0, "A2", None, D("2025-02-24"), 14, 1),
    ("T4", "HR", "Payroll", "Low", "Escalated", D("2025-02-11"), 15.0, "A2", 2.0, D("2025-02-26"), 14, 0),
    ("T5", "HR", "Access", "Urgent", "resolved", D("2025-03-05"), 1.0, "A9", 3.0, D("2025-03-04"), None, 0),
    (None, "Finance", "Access", "High", None, D("2025-03-06"), 0.0, "A3", None, D("2025-03-06"), 3, 1),
    (None, "Finance", "Access", None, "Open", None, None, None, None, None, None, 0),
]
EDGE_AGENTS = [
    ("A1", "One", "IT", D("2022-01-01"), "Senior"),
    ("A2", "Two", "HR", D("2023-01-01"), "Mid"),
    ("A3", "Three", "IT", D("2024-01-01"), "Junior"),
    ("A4", "Four", "HR", D("2024-06-01"), "Junior"),
]


@pytest.fixture(scope="module")
def t(spark):
    return spark.createDataFrame(EDGE_TICKETS, TICKET_SCHEMA)


@pytest.fixture(scope="module")
def a(spark):
    return spark.createDataFrame(EDGE_AGENTS, AGENT_SCHEMA)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_volume_by_dept(t):
    assert rows(reports.volume_by_dept(t)) == [("HR", 3, 0, 0.0), ("IT", 3, 3, 100.0), ("Finance", 0, 0, None)]


def test_resolution_by_priority(t):
    assert rows(reports.resolution_by_priority(t)) == [
        ("Urgent", 1, 1.0, 1.0, 1.0, None),
        ("Critical", 2, 1.5, 1.0, 2.0, 1),
        ("High", 0, 0.0, 0.0, 0.0, 3),
        ("Low", 2, 14.5, 14.0, 15.0, 14),
    ]


def test_sla_by_dept(t):
    assert rows(reports.sla_by_dept(t)) == [("HR", 3, 1, 33.33), ("IT", 3, 1, 33.33), ("Finance", 0, 1, None)]


def test_volume_by_category(t):
    assert rows(reports.volume_by_category(t)) == [
        ("Network", 2, 1.5, 4.5), ("Payroll", 2, 14.5, 2.0), ("Access", 1, 0.5, 3.0)
    ]


def test_monthly_trend(t):
    assert rows(reports.monthly_trend(t)) == [
        (None, 0, 0, 0, None), ("2025-01", 2, 2, 0, 4.5), ("2025-02", 3, 1, 1, 1.5), ("2025-03", 1, 0, 0, 3.0)
    ]


def test_agent_performance(t, a):
    assert rows(agents.agent_performance(t, a)) == [
        ("A1", "One", "Senior", 2, 1.5, 4.5, 1),
        ("A2", "Two", "Mid", 3, 14.5, 1.5, 1),
        ("A3", "Three", "Junior", 0, 0.0, None, 1),
    ]


def test_data_quality_and_status(t):
    assert rows(reports.data_quality_report(t)) == [(8, 2, 3, 2)]
    assert rows(reports.status_counts(t)) == [
        ("Resolved", 3), ("Open", 2), (None, 1), ("Escalated", 1), ("resolved", 1)
    ]


def test_headline_figures(t, a):
    assert rows(reports.kpi_summary(t)) == [(8, 37.5, 37.5, 3.0, "HR", 3)]
    assert rows(reports.dataset_summary(t, a)) == [(8, 4, 37.5, 37.5)]


def test_checks(t):
    assert rows(quality.check_missing(t)) == [
        ("resolution_days", 2, 25.0), ("satisfaction_score", 3, 37.5), ("resolution_date", 2, 25.0)
    ]
    assert rows(quality.check_allowed_values(t)) == [("status", 2), ("priority", 2)]
    assert rows(quality.check_duplicates(t)) == [(2,)]
    assert rows(quality.check_date_order(t)) == [(1,)]
    assert rows(quality.sla_by_priority(t)) == [("Critical", 50.0), ("High", 50.0), ("Medium", None), ("Low", 50.0)]


def test_validation_report_has_eleven_rows_in_order(t):
    out = rows(quality.validation_report(t))
    assert [(r[0], r[2]) for r in out] == [
        (1, "resolution_days"), (1, "satisfaction_score"), (1, "resolution_date"),
        (2, "status"), (2, "priority"), (3, "ticket_id"), (4, "resolution_date"),
        (5, "Critical"), (5, "High"), (5, "Medium"), (5, "Low"),
    ]
    assert out[5][3] == 2 and out[6][3] == 1 and out[7][4] == 50.0 and out[9][4] is None


def test_derived_columns(t):
    derived = {r["ticket_id"]: r for r in enrich.derive_sla_columns(t).collect() if r["ticket_id"] == "T5"}
    assert derived["T5"]["resolution_date"] == D("2025-03-06")
    assert derived["T5"]["sla_target_days"] is None and derived["T5"]["sla_met"] == 0
    stored = {(r[0], r[5]): (r[9], r[10], r[11]) for r in EDGE_TICKETS if r[0] != "T5"}
    for r in enrich.derive_sla_columns(t).collect():
        key = (r["ticket_id"], r["open_date"])
        if key in stored:
            assert (r["resolution_date"], r["sla_target_days"], r["sla_met"]) == stored[key]


def test_quarantine_and_clean_account_for_every_distinct_row(t):
    q = quality.quarantine_invalid_tickets(t).collect()
    reasons = {(r["ticket_id"], r["status"]): r["reasons"] for r in q}
    assert reasons[("T4", "Open")] == ["conflicting_versions"]
    assert reasons[("T5", "resolved")] == ["bad_priority", "bad_status", "reversed_dates"]
    assert reasons[(None, None)] == ["bad_status", "null_id"]
    clean = [r["ticket_id"] for r in quality.clean_tickets(t).collect()]
    assert sorted(clean) == ["T1", "T2", "T3"]
    assert len(set(map(tuple, (tuple(r)[:12] for r in q)))) + len(clean) == len(set(EDGE_TICKETS))


def test_empty_table(spark):
    empty = spark.createDataFrame([], TICKET_SCHEMA)
    assert rows(reports.volume_by_dept(empty)) == []
    assert rows(reports.data_quality_report(empty)) == [(0, 0, 0, 0)]
    assert rows(quality.sla_by_priority(empty)) == [("Critical", None), ("High", None), ("Medium", None), ("Low", None)]
    assert rows(reports.kpi_summary(empty)) == [(0, None, None, None, None, None)]
    assert rows(quality.check_duplicates(empty)) == [(0,)]


def test_exact_half_rounds_away_from_zero(spark):
    # 39 scores of 1 and one of 2: mean 1.025 rounds to 1.03.
    data = [(f"T{i}", "IT", "Access", "Low", "Open", D("2025-01-01"), 1.0, "A1", 1.0, D("2025-01-02"), 14, 1)
            for i in range(39)]
    data.append(("T39", "IT", "Access", "Low", "Open", D("2025-01-01"), 1.0, "A1", 2.0, D("2025-01-02"), 14, 1))
    t = spark.createDataFrame(data, TICKET_SCHEMA)
    assert rows(reports.monthly_trend(t))[0][4] == 1.03


def test_top_k_keeps_lowest_ids_among_ties(spark):
    data = [(f"T{i}", "IT", "Access", "Low", "Open", D("2025-01-01"), 1.0, f"A{i:02d}", 3.0, D("2025-01-02"), 14, 1)
            for i in range(11)]
    agent_rows = [(f"A{i:02d}", f"N{i}", "IT", D("2020-01-01"), "Mid") for i in range(11)]
    out = agents.agent_performance(
        spark.createDataFrame(data, TICKET_SCHEMA), spark.createDataFrame(agent_rows, AGENT_SCHEMA)
    )
    assert [r[0] for r in out.collect()] == [f"A{i:02d}" for i in range(10)]


def test_checks_can_return_the_offending_rows(t):
    bad_values = quality.check_allowed_values(t, rows=True).collect()
    assert sorted((r["ticket_id"] or "", r["status"] or "", r["priority"] or "") for r in bad_values) == [
        ("", "", "High"), ("", "Open", ""), ("T5", "resolved", "Urgent")
    ]
    reversed_rows = quality.check_date_order(t, rows=True).collect()
    assert [r["ticket_id"] for r in reversed_rows] == ["T5"]
    only_status = quality.check_allowed_values(t, {"status": ["Resolved", "Open", "Escalated"]}).collect()
    assert [tuple(r) for r in only_status] == [("status", 2)]


def test_enrichment_steps_one_at_a_time(spark, t):
    base = t.drop("resolution_date", "sla_target_days", "sla_met")
    step = enrich.with_sla_met(enrich.with_sla_target(enrich.with_resolution_date(base), {"Low": 14, "High": 3}))
    got = {(r["ticket_id"], r["open_date"]): (r["sla_target_days"], r["sla_met"]) for r in step.collect()}
    assert got[("T4", D("2025-02-10"))] == (14, 1)
    assert got[("T1", D("2025-01-31"))] == (None, 0)
    assert got[(None, D("2025-03-06"))] == (3, 1)


def test_column_profile_is_the_same_for_columns_counted_on_their_own(t):
    """A column with many values is dealt by value before anything is held; the counts stay exact."""
    together = {r["column_name"]: r for r in quality.ticket_column_profile(t).collect()}
    alone = quality.ticket_column_profile(t, many=0)
    assert "REPARTITION_BY_NUM" in alone._jdf.queryExecution().executedPlan().toString()
    assert {r["column_name"]: r for r in alone.collect()} == together
    assert (together["ticket_id"]["missing_count"], together["ticket_id"]["distinct_values"]) == (2, 5)
    assert (together["satisfaction_score"]["missing_count"], together["satisfaction_score"]["distinct_values"]) == (3, 5)


def test_only_rows_that_share_an_id_are_compared_whole(spark, t):
    for most in (100, 0):  # repeated ids broadcast, and joined by a shuffle
        once, more = split_repeated(t, "ticket_id", max_broadcast_rows=most)
        assert sorted(r["ticket_id"] for r in once.collect()) == ["T1", "T2", "T3", "T5"]
        assert [r["ticket_id"] for r in more.collect()] == ["T4", "T4"]
    assert {r["ticket_id"] for r in quality.repeated_ticket_versions(t).collect()} == {"T4"}
