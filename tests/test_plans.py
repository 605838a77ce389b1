"""Physical plans: filters and column pruning reach the scan, no Python in the report paths,
distributed top-k, and lookups that do not shuffle the ticket table."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from deskpulse.operators import agents, enrich, quality, reports
from deskpulse.sources import tables


def plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_filter_and_pruning_reach_the_scan(spark, small_dir):
    p = plan(reports.volume_by_category(tables.tickets(spark, small_dir)))
    assert "PushedFilters: [IsNotNull(resolution_days)" in p
    assert "ReadSchema: struct<ticket_id:string,category:string,resolution_days:double,satisfaction_score:double>" in p


def test_reports_stay_in_the_jvm(spark, small_dir):
    t, a = tables.tickets(spark, small_dir), tables.agents(spark, small_dir)
    for df in (reports.volume_by_dept(t), reports.monthly_trend(t), quality.validation_report(t),
               agents.agent_performance(t, a), enrich.derive_sla_columns(t)):
        p = plan(df)
        assert "PythonUDF" not in p and "EvalPython" not in p


def test_top_k_is_take_ordered(spark, small_dir):
    p = plan(agents.agent_performance(tables.tickets(spark, small_dir), tables.agents(spark, small_dir)))
    assert "TakeOrderedAndProject" in p


def test_partial_aggregation_before_shuffle(spark, small_dir):
    p = plan(agents.agent_scorecard(tables.tickets(spark, small_dir), tables.agents(spark, small_dir)))
    assert "partial_count" in p or "partial_sum" in p


def test_sla_derivation_does_not_shuffle(spark, small_dir):
    p = plan(enrich.derive_sla_columns(tables.tickets(spark, small_dir), tables.sla_targets(spark, small_dir)))
    assert "Exchange" not in p.replace("BroadcastExchange", "") and "SortMergeJoin" not in p


def test_small_dimension_is_broadcast(spark, small_dir):
    p = plan(agents.tickets_with_agents(tables.tickets(spark, small_dir), tables.agents(spark, small_dir)))
    assert "BroadcastHashJoin" in p
