"""Backlog, status history, repair, consolidation and the CSV analysis on small made-up tables with worked-out answers."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest

from deskpulse.__main__ import main
from deskpulse.operators import history, repair
from deskpulse.plans import analysis, consolidate, outputs
from deskpulse.schema import AGENT_SCHEMA, EXPORT_HEADER, EXPORT_LINE_SCHEMA, TICKET_COLUMNS, TICKET_SCHEMA, UPDATE_SCHEMA
from deskpulse.sources import tables
from deskpulse.sources.csv_files import write_csv
from tests.conftest import as_multiset


def _tickets(spark, *rows: dict):
    return spark.createDataFrame([tuple((dict.fromkeys(TICKET_COLUMNS) | r).values()) for r in rows], TICKET_SCHEMA)


def _updates(spark, *rows):
    """Rows of (update_id, ticket_id, status, day of January 2025)."""
    return spark.createDataFrame(
        [(n, t, "web", s, None, None, datetime(2025, 1, d), datetime(2025, 2, 1)) for n, t, s, d in rows], UPDATE_SCHEMA
    )


def test_backlog_grows_and_shrinks(spark):
    jan, feb, mar = date(2025, 1, 31), date(2025, 2, 1), date(2025, 3, 5)
    t = _tickets(
        spark,
        {"ticket_id": "a", "department": "IT", "status": "Open", "open_date": jan},
        {"ticket_id": "b", "department": "IT", "status": "Resolved", "open_date": jan, "resolution_date": feb},
        {"ticket_id": "c", "department": "IT", "status": "Resolved", "open_date": jan},
        {"ticket_id": "d", "department": None, "status": "Escalated", "open_date": mar},
        {"ticket_id": "e", "department": "IT", "status": "Resolved", "open_date": mar, "resolution_date": jan},
        {"ticket_id": None, "department": "HR", "status": "Open", "open_date": jan},
    )
    assert as_multiset(history.monthly_backlog(t).collect()) == as_multiset([
        ("2025-01", "IT", 3, 1, 2), ("2025-02", "IT", 0, 1, 1), ("2025-03", "IT", 1, 0, 1),
        ("2025-01", None, 0, 0, 0), ("2025-02", None, 0, 0, 0), ("2025-03", None, 1, 0, 1),
    ])
    assert history.monthly_backlog(t.limit(0)).count() == 0


def test_status_periods_leave_no_gap(spark):
    u = _updates(
        spark, (1, "a", "Open", 1), (1, "a", "Open", 1), (2, "a", "Open", 3), (3, "a", None, 4),
        (4, "a", "Open", 5), (5, "a", "Resolved", 5), (6, "a", "Open", 9), (7, "b", "open ", 2),
    )
    got = [(r.ticket_id, r.status, r.valid_from.day, r.valid_to and r.valid_to.day, r.updates) for r in history.ticket_status_history(u).collect()]
    assert as_multiset(got) == as_multiset([
        ("a", "Open", 1, 5, 2), ("a", "Resolved", 5, 9, 1), ("a", "Open", 9, None, 1), ("b", "open ", 2, None, 1),
    ])


def test_only_unambiguous_spellings_are_repaired(spark):
    agents = spark.createDataFrame([(i, None, None, None, None) for i in ("AGT_1", "AGT_2", "agt_2")], AGENT_SCHEMA)
    t = _tickets(
        spark,
        {"ticket_id": "a", "department": " it\n", "priority": "HIGH", "status": "Closed", "agent_id": "agt_1 ", "resolution_days": 2.0},
        {"ticket_id": "b", "category": "soft ware", "priority": "Urgent", "agent_id": "Agt_2"},
    )
    once = repair.repair_ticket_values(t, agents)
    a, b = once.orderBy("ticket_id").collect()
    assert (a.department, a.priority, a.status, a.agent_id, a.sla_target_days, a.sla_met) == ("IT", "High", "Closed", "AGT_1", 3, 1)
    assert a.repaired == ["agent_id", "department", "priority"]
    assert (b.category, b.priority, b.agent_id, b.repaired) == ("soft ware", "Urgent", "Agt_2", [])
    assert repair.repair_ticket_values(once, agents).where("size(repaired) > 0").count() == 0


def test_consolidation_keeps_one_row_per_ticket_and_sets_the_rest_aside(spark, scratch_dir):
    t = _tickets(spark, {"ticket_id": "a", "department": "HR", "priority": "Low", "status": "Open"})
    # Made-up export lines: a greater row of the same ticket, a new ticket, and one with too few fields.
    texts = [EXPORT_HEADER, "a,IT,,High,Open,2025-01-01,2,,,,,", "b,IT,,,Open,,,,,,,", "c,IT"]
    lines = spark.createDataFrame([("f", n + 1, x) for n, x in enumerate(texts)] * 2, EXPORT_LINE_SCHEMA)
    u = _updates(spark, (1, "a", "Resolved", 2), (2, "z", "Open", 2))
    for _ in range(2):
        rows = {r.ticket_id: r for r in consolidate.store_consolidated_tickets(t, lines, u, None, scratch_dir).collect()}
        assert set(rows) == {"a", "b"}
        assert (rows["a"].department, rows["a"].status, rows["a"].sla_target_days, rows["a"].resolution_date) == ("IT", "Resolved", 3, date(2025, 1, 3))
        assert rows["a"].sources == ["export_lines", "ticket_updates", "tickets"] and rows["b"].sources == ["export_lines"]
        assert [r.reason for r in spark.read.parquet(f"{scratch_dir}/rejected_lines").collect()] == ["field_count"]
        assert [r.ticket_id for r in spark.read.parquet(f"{scratch_dir}/orphan_updates").collect()] == ["z"]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_analysis_from_csv_equals_the_reports_over_the_tables(spark, scratch_dir, folder, request):
    t, a = (read(spark, request.getfixturevalue(folder)) for read in (tables.tickets, tables.agents))
    # A made-up row whose text needs quoting.
    t = t.unionByName(_tickets(spark, {"ticket_id": "q", "department": ' "IT",\nfirst\\ ', "category": '"', "resolution_days": 1.0, "sla_met": 1}))
    write_csv(t, f"{scratch_dir}/t"), write_csv(a, f"{scratch_dir}/a")
    for _ in range(2):
        got = analysis.analyse_csv(spark, f"{scratch_dir}/t", f"{scratch_dir}/a", f"{scratch_dir}/out").collect()
    expected = []
    for name, report in outputs.analysis_reports(t, a).items():
        for n, row in enumerate(report.collect()):
            label = row[analysis.REPORT_LABELS[name]] if analysis.REPORT_LABELS[name] else None
            expected += [(name, n + 1, label, c, row[c]) for c, kind in report.dtypes if kind != "string"]
    # Whole numbers come back as doubles.
    assert as_multiset([(*r[:4], r[4] and float(r[4])) for r in expected]) == as_multiset([(*r[:4], r[4] and float(r[4])) for r in got])
    assert sorted(os.listdir(f"{scratch_dir}/out")) == ["dashboards", "kpi_summary", "reports", "tables", "validation_report"]


def test_user_select_and_csv_analysis_from_the_command_line(spark, small_dir, scratch_dir):
    main(["run_standalone_sql", small_dir, "--sql", "SELECT count(*) AS n FROM tickets", "--out", f"{scratch_dir}/n"])
    assert spark.read.parquet(f"{scratch_dir}/n").first().n == tables.tickets(spark, small_dir).count()
    write_csv(tables.tickets(spark, small_dir), f"{scratch_dir}/t"), write_csv(tables.agents(spark, small_dir), f"{scratch_dir}/a")
    try:
        main(["analyse_csv", f"{scratch_dir}/t", "--agents", f"{scratch_dir}/a", "--results", f"{scratch_dir}/res", "--out", f"{scratch_dir}/figures"])
    finally:
        spark.conf.unset("spark.deskpulse.output.dir")
    assert spark.read.parquet(f"{scratch_dir}/figures").select("report").distinct().count() == 7


def test_status_history_of_a_ticket_with_most_updates(spark):
    """Invented updates: one ticket changes every few hours for weeks, also across midnight without a new status."""
    import datetime as dt

    from deskpulse.operators.history import ticket_status_history

    start = dt.datetime(2025, 1, 1)
    statuses = ["Open", "Open", "Escalated", "Resolved", "Resolved", "Resolved", "Open", None]
    rows = [(n, "TKT_1", statuses[(n * n) % 8], start + dt.timedelta(hours=5 * n)) for n in range(300)] + [(900, "TKT_2", "Open", start)]
    periods: list[list] = []
    for _, ticket, status, at in rows:
        if status is None:
            continue
        if periods and periods[-1][:2] == [ticket, status]:
            periods[-1][4] += 1
            continue
        if periods and periods[-1][0] == ticket:
            periods[-1][3] = at
        periods.append([ticket, status, at, None, 1])
    feed = spark.createDataFrame(rows, "update_id long, ticket_id string, status string, updated_at timestamp_ntz")
    found = ticket_status_history(feed.union(feed)).orderBy("ticket_id", "valid_from").collect()
    assert [list(r) for r in found] == periods


def test_months_get_few_files(spark, scratch_dir):
    import glob

    from deskpulse.plans.outputs import write_tickets_by_month

    days = spark.range(4000, numPartitions=16).selectExpr("id ticket_id", "date_add(date'2025-01-01', cast(id % 120 as int)) open_date")
    written = write_tickets_by_month(days, scratch_dir).collect()
    assert sum(r.rows_written for r in written) == spark.read.parquet(scratch_dir).count() == 4000
    assert len(glob.glob(f"{scratch_dir}/month=*/*.parquet")) <= 8  # 4 months, written by 16 tasks
