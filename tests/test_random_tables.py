"""Randomised dirty ticket tables: every report against its SQL restatement run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from deskpulse.operators import agents, dashboards, enrich, quality, reports
from deskpulse.schema import AGENT_SCHEMA, SLA_TARGET_SCHEMA, TICKET_SCHEMA
from tests.conftest import as_multiset

# Made-up value pools, including the dirty variants the checks must catch.
IDS = [None, "T1", "T2", "T3", "T4", "T5", "t1", " T2"]
DEPTS = [None, "IT", "HR", "IT ", "facilities"]
CATS = [None, "Access", "Network", "A long free-text category, with a comma"]
PRIOS = [None, "Low", "Medium", "High", "Critical", "Urgent", "critical"]
STATUSES = [None, "Resolved", "Open", "Escalated", "resolved", " Open", "Closed"]
AGENTS = [None, "A1", "A2", "A3", "a1", " A1", "A9"]
DAYS = [None, math.nan, 0.0, 0.5, 1.0, 2.5, 3.0, 7.0, 14.0, 15.0, 30.0]
SCORES = [None, math.nan, 1.0, 2.0, 3.0, 4.0, 5.0]
DATES = [None] + [dt.date(2025, 1, 1) + dt.timedelta(days=d) for d in (0, 30, 31, 59, 365, 400)]

row = st.tuples(
    st.sampled_from(IDS), st.sampled_from(DEPTS), st.sampled_from(CATS), st.sampled_from(PRIOS),
    st.sampled_from(STATUSES), st.sampled_from(DATES), st.sampled_from(DAYS), st.sampled_from(AGENTS),
    st.sampled_from(SCORES), st.sampled_from(DATES), st.sampled_from([None, 1, 3, 7, 14]), st.sampled_from([0, 1]),
)
# Repeats are drawn on purpose: a row may appear several times.
tables_ = st.lists(row, min_size=1, max_size=40).flatmap(
    lambda rows: st.lists(st.sampled_from(rows), min_size=len(rows), max_size=len(rows) + 10)
)

AGENT_ROWS = [
    ("A1", "One", "IT", dt.date(2022, 1, 1), "Senior"),
    ("A2", "Two", "HR", dt.date(2023, 1, 1), "senior"),
    ("A3", "Three", "IT", None, "Junior"),
    ("A4", "Four", "HR", dt.date(2024, 6, 1), "Mid"),
]
TARGET_ROWS = [("Critical", 1), ("High", 3), ("Medium", 7), ("Low", 14)]

CASES = {
    "volume_by_dept": (lambda t, a, s: reports.volume_by_dept(t), reports.VOLUME_BY_DEPT_SQL),
    "resolution_by_priority": (lambda t, a, s: reports.resolution_by_priority(t), reports.RESOLUTION_BY_PRIORITY_SQL),
    "sla_by_dept": (lambda t, a, s: reports.sla_by_dept(t), reports.SLA_BY_DEPT_SQL),
    "volume_by_category": (lambda t, a, s: reports.volume_by_category(t), reports.VOLUME_BY_CATEGORY_SQL),
    "monthly_trend": (lambda t, a, s: reports.monthly_trend(t), reports.MONTHLY_TREND_SQL),
    "status_counts": (lambda t, a, s: reports.status_counts(t), reports.STATUS_COUNTS_SQL),
    "kpi_summary": (lambda t, a, s: reports.kpi_summary(t), reports.KPI_SUMMARY_SQL),
    "dataset_summary": (lambda t, a, s: reports.dataset_summary(t, a), reports.DATASET_SUMMARY_SQL),
    "satisfaction_distribution": (lambda t, a, s: reports.satisfaction_distribution(t),
                                  reports.SATISFACTION_DISTRIBUTION_SQL),
    "open_backlog_by_department": (lambda t, a, s: reports.open_backlog_by_department(t),
                                   reports.OPEN_BACKLOG_BY_DEPARTMENT_SQL),
    "validation_report": (lambda t, a, s: quality.validation_report(t), quality.VALIDATION_REPORT_SQL),
    "ticket_column_profile": (lambda t, a, s: quality.ticket_column_profile(t), quality.TICKET_COLUMN_PROFILE_SQL),
    "duplicate_ticket_ids": (lambda t, a, s: quality.duplicate_ticket_ids(t), quality.DUPLICATE_TICKET_IDS_SQL),
    "quarantine_invalid_tickets": (lambda t, a, s: quality.quarantine_invalid_tickets(t),
                                   quality.QUARANTINE_INVALID_TICKETS_SQL),
    "clean_tickets": (lambda t, a, s: quality.clean_tickets(t, s), quality.CLEAN_TICKETS_SQL),
    "derived_column_audit": (lambda t, a, s: quality.derived_column_audit(t, s), quality.DERIVED_COLUMN_AUDIT_SQL),
    "derive_sla_columns": (lambda t, a, s: enrich.derive_sla_columns(t, s), enrich.DERIVE_SLA_COLUMNS_SQL),
    "agent_performance": (lambda t, a, s: agents.agent_performance(t, a), agents.AGENT_PERFORMANCE_SQL),
    "agent_scorecard": (lambda t, a, s: agents.agent_scorecard(t, a), agents.AGENT_SCORECARD_SQL),
    "unknown_agent_tickets": (lambda t, a, s: agents.unknown_agent_tickets(t, a), agents.UNKNOWN_AGENT_TICKETS_SQL),
    "seniority_performance": (lambda t, a, s: agents.seniority_performance(t, a), agents.SENIORITY_PERFORMANCE_SQL),
    "top_agents_per_department": (lambda t, a, s: agents.top_agents_per_department(t, a),
                                  agents.TOP_AGENTS_PER_DEPARTMENT_SQL),
    "tickets_with_agents": (lambda t, a, s: agents.tickets_with_agents(t, a), agents.TICKETS_WITH_AGENTS_SQL),
    "resolution_vs_target": (lambda t, a, s: dashboards.resolution_vs_target(t), dashboards.RESOLUTION_VS_TARGET_SQL),
}


def _arrow(rows, schema) -> pa.Table:
    types = {"string": pa.string(), "date": pa.date32(), "double": pa.float64(), "int": pa.int32()}
    fields = [pa.field(f.name, types[f.dataType.simpleString()]) for f in schema.fields]
    columns = list(zip(*rows)) if rows else [[] for _ in fields]
    return pa.table([pa.array(list(c), type=f.type, from_pandas=False) for c, f in zip(columns, fields)],
                    schema=pa.schema(fields))


@pytest.fixture(scope="module")
def fixed(spark):
    return spark.createDataFrame(AGENT_ROWS, AGENT_SCHEMA), spark.createDataFrame(TARGET_ROWS, SLA_TARGET_SCHEMA)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=tables_)
def test_reports_match_sql_on_random_tables(spark, fixed, rows):
    a, s = fixed
    t = spark.createDataFrame(rows, TICKET_SCHEMA)
    con = duckdb.connect()
    con.register("tickets", _arrow(rows, TICKET_SCHEMA))
    con.register("agents", _arrow(AGENT_ROWS, AGENT_SCHEMA))
    con.register("sla_targets", _arrow(TARGET_ROWS, SLA_TARGET_SCHEMA))
    for name, (build, sql) in CASES.items():
        got = build(t, a, s).collect()
        expected = con.execute(sql).fetchall()
        assert as_multiset(got) == as_multiset(expected), name
