"""Agent views: rankings, scorecards, idle and unknown agents, and the wide reporting table.

Agent ids are matched exactly (case and spaces matter).  The ticket table is
always reduced to one row per agent_id *before* it meets the agent table:
partial aggregation absorbs the shared queue agent that holds a large share
of all tickets, and the join that follows pairs two tables with one row per
agent, so it carries no skew whichever strategy the optimizer picks.  Only
the row-level wide table joins every ticket row, through ``lookup_join``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.measures import nan_to_null, pct, rounded_ratio
from deskpulse.functions.reference_sql import mean_sql, pct_sql
from deskpulse.operators.joins import lookup_join, top_k_per_group
from deskpulse.schema import TICKET_COLUMNS


def per_agent_totals(t: DataFrame) -> DataFrame:
    """Sums and counts per stored agent_id from which every agent measure is derived."""
    days = nan_to_null("resolution_days")
    score = nan_to_null("satisfaction_score")
    return t.groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("joined_rows"),
        F.count("ticket_id").alias("tickets_handled"),
        F.sum(days).alias("days_sum"),
        F.count(days).alias("days_n"),
        F.sum(score).alias("score_sum"),
        F.count(score).alias("score_n"),
        F.sum("sla_met").alias("sla_met_count"),
    )


def _means():
    return [
        rounded_ratio("days_sum", "days_n").alias("avg_resolution_days"),
        rounded_ratio("score_sum", "score_n").alias("avg_satisfaction"),
    ]


def agent_performance(t: DataFrame, a: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` agents by rounded mean satisfaction (NULL last, ties by agent_id).

    Idle agents and tickets of unknown agents drop out (inner join); there is
    no minimum ticket count.  The cut is a distributed top-k, not a full sort.
    """
    joined = per_agent_totals(t).join(a.select("agent_id", "agent_name", "seniority"), on="agent_id", how="inner")
    return (
        joined.select("agent_id", "agent_name", "seniority", "tickets_handled", *_means(), "sla_met_count")
        .orderBy(F.desc_nulls_last("avg_satisfaction"), F.asc("agent_id"))
        .limit(k)
    )


AGENT_PERFORMANCE_SQL = f"""
SELECT a.agent_id, a.agent_name, a.seniority,
       COUNT(t.ticket_id) AS tickets_handled,
       {mean_sql("t.resolution_days")} AS avg_resolution_days,
       {mean_sql("t.satisfaction_score")} AS avg_satisfaction,
       CAST(SUM(t.sla_met) AS BIGINT) AS sla_met_count
FROM agents a JOIN tickets t ON a.agent_id = t.agent_id
GROUP BY a.agent_id, a.agent_name, a.seniority
ORDER BY avg_satisfaction DESC NULLS LAST, a.agent_id ASC
LIMIT 10
"""


def agent_scorecard(t: DataFrame, a: DataFrame) -> DataFrame:
    """Measures for every agent, idle agents included (zero counts, NULL means and rate)."""
    joined = a.select("agent_id", "agent_name", "department", "seniority").join(
        per_agent_totals(t), on="agent_id", how="left"
    )
    return joined.select(
        "agent_id",
        "agent_name",
        "department",
        "seniority",
        F.coalesce("tickets_handled", F.lit(0)).cast("bigint").alias("tickets_handled"),
        *_means(),
        F.coalesce("sla_met_count", F.lit(0)).cast("bigint").alias("sla_met_count"),
        pct("sla_met_count", "joined_rows").alias("sla_compliance_pct"),
    )


AGENT_SCORECARD_SQL = f"""
SELECT a.agent_id, a.agent_name, a.department, a.seniority,
       COUNT(t.ticket_id) AS tickets_handled,
       {mean_sql("t.resolution_days")} AS avg_resolution_days,
       {mean_sql("t.satisfaction_score")} AS avg_satisfaction,
       CAST(COALESCE(SUM(t.sla_met), 0) AS BIGINT) AS sla_met_count,
       {pct_sql("SUM(t.sla_met)", "COUNT(t.agent_id)")} AS sla_compliance_pct
FROM agents a LEFT JOIN tickets t ON a.agent_id = t.agent_id
GROUP BY a.agent_id, a.agent_name, a.department, a.seniority
"""


def idle_agents(t: DataFrame, a: DataFrame) -> DataFrame:
    """Agents whose agent_id appears on no ticket."""
    busy = t.select("agent_id").where(F.col("agent_id").isNotNull()).distinct()
    return a.join(busy, on="agent_id", how="left_anti").select(
        "agent_id", "agent_name", "department", "seniority", "hire_date"
    )


IDLE_AGENTS_SQL = """
SELECT agent_id, agent_name, department, seniority, hire_date
FROM agents a
WHERE NOT EXISTS (SELECT 1 FROM tickets t WHERE t.agent_id = a.agent_id)
"""


def unknown_agent_tickets(t: DataFrame, a: DataFrame) -> DataFrame:
    """Ticket volume per agent_id value that matches no agent, NULL included.

    Tickets are reduced per agent_id first (the distinct count partially
    aggregates on (agent_id, ticket_id), so one busy agent is spread over many
    tasks), then the per-agent rows are anti-joined to the agent ids.
    """
    per_agent = t.groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("ticket_rows"),
        F.count_distinct("ticket_id").alias("distinct_tickets"),
    )
    return per_agent.join(a.select("agent_id"), on="agent_id", how="left_anti")


UNKNOWN_AGENT_TICKETS_SQL = """
SELECT agent_id, COUNT(*) AS ticket_rows, COUNT(DISTINCT ticket_id) AS distinct_tickets
FROM tickets t
WHERE NOT EXISTS (SELECT 1 FROM agents a WHERE a.agent_id = t.agent_id)
GROUP BY agent_id
"""


def seniority_performance(t: DataFrame, a: DataFrame) -> DataFrame:
    """Volume, resolution time, satisfaction and SLA rate by the agents' stored seniority."""
    joined = per_agent_totals(t).join(a.select("agent_id", "seniority"), on="agent_id", how="inner")
    by_level = joined.groupBy("seniority").agg(
        F.count(F.lit(1)).alias("agents"),
        F.sum("tickets_handled").alias("tickets_handled"),
        F.sum("days_sum").alias("days_sum"),
        F.sum("days_n").alias("days_n"),
        F.sum("score_sum").alias("score_sum"),
        F.sum("score_n").alias("score_n"),
        F.sum("sla_met_count").alias("sla_met_count"),
        F.sum("joined_rows").alias("joined_rows"),
    )
    return by_level.select(
        "seniority",
        "agents",
        "tickets_handled",
        *_means(),
        pct("sla_met_count", "joined_rows").alias("sla_compliance_pct"),
    )


SENIORITY_PERFORMANCE_SQL = f"""
SELECT a.seniority,
       COUNT(DISTINCT a.agent_id) AS agents,
       COUNT(t.ticket_id) AS tickets_handled,
       {mean_sql("t.resolution_days")} AS avg_resolution_days,
       {mean_sql("t.satisfaction_score")} AS avg_satisfaction,
       {pct_sql("SUM(t.sla_met)", "COUNT(*)")} AS sla_compliance_pct
FROM tickets t JOIN agents a ON t.agent_id = a.agent_id
GROUP BY a.seniority
"""


def top_agents_per_department(t: DataFrame, a: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best agents by rounded mean satisfaction within each agent home department."""
    joined = per_agent_totals(t).join(a.select("agent_id", "department"), on="agent_id", how="inner")
    scored = joined.select(
        "department",
        "agent_id",
        "tickets_handled",
        rounded_ratio("score_sum", "score_n").alias("avg_satisfaction"),
    )
    ranked = top_k_per_group(
        scored,
        ["department"],
        [F.desc_nulls_last("avg_satisfaction"), F.asc("agent_id")],
        k,
        salt_col="agent_id",
    )
    return ranked.select(
        "department", F.col("rank").cast("int").alias("rank"), "agent_id", "tickets_handled", "avg_satisfaction"
    )


TOP_AGENTS_PER_DEPARTMENT_SQL = f"""
WITH s AS (
  SELECT a.department, a.agent_id,
         COUNT(t.ticket_id) AS tickets_handled,
         {mean_sql("t.satisfaction_score")} AS avg_satisfaction
  FROM tickets t JOIN agents a ON t.agent_id = a.agent_id
  GROUP BY a.department, a.agent_id
), r AS (
  SELECT *, row_number() OVER (PARTITION BY department ORDER BY avg_satisfaction DESC NULLS LAST, agent_id) AS rank
  FROM s
)
SELECT department, CAST(rank AS INTEGER) AS rank, agent_id, tickets_handled, avg_satisfaction
FROM r WHERE rank <= 3
"""


def tickets_with_agents(t: DataFrame, a: DataFrame, **join_options) -> DataFrame:
    """Every ticket row with its agent's name, home department and seniority (left join).

    The twelve ticket columns are kept as stored, NaN as NULL; ``agent_known``
    tells whether the agent_id matched.  The row count equals the ticket
    table's.
    """
    dim = a.select(
        "agent_id",
        F.col("agent_name"),
        F.col("department").alias("agent_department"),
        F.col("seniority").alias("agent_seniority"),
        F.lit(True).alias("agent_known"),
    )
    fact = t.select(
        *[nan_to_null(c).alias(c) if c in ("resolution_days", "satisfaction_score") else F.col(c) for c in TICKET_COLUMNS]
    )
    joined = lookup_join(fact, dim, "agent_id", how="left", **join_options)
    return joined.select(
        *TICKET_COLUMNS,
        "agent_name",
        "agent_department",
        "agent_seniority",
        F.coalesce("agent_known", F.lit(False)).alias("agent_known"),
    )


TICKETS_WITH_AGENTS_SQL = """
SELECT t.ticket_id, t.department, t.category, t.priority, t.status, t.open_date,
       CASE WHEN isnan(t.resolution_days) THEN NULL ELSE t.resolution_days END AS resolution_days,
       t.agent_id,
       CASE WHEN isnan(t.satisfaction_score) THEN NULL ELSE t.satisfaction_score END AS satisfaction_score,
       t.resolution_date, t.sla_target_days, t.sla_met,
       a.agent_name, a.department AS agent_department, a.seniority AS agent_seniority,
       a.agent_id IS NOT NULL AS agent_known
FROM tickets t LEFT JOIN agents a ON t.agent_id = a.agent_id
"""


def agent_backlog(t: DataFrame, a: DataFrame, as_of: str = "2026-06-01") -> DataFrame:
    """Open and escalated tickets per stored agent_id with their age at ``as_of``, for workload balancing.

    One row per agent_id that holds backlog (unknown and NULL ids included, so
    unassigned work shows up); agent_name is NULL when the id matches no agent.
    backlog_tickets counts non-NULL ticket ids, critical_backlog those with
    priority exactly 'Critical'; avg_age_days is the mean age in days of
    backlog rows with an open date (2 places), oldest_open_date the earliest.
    """
    age = F.datediff(F.lit(as_of).cast("date"), F.col("open_date"))
    per_agent = (
        t.where(F.col("status").isin("Open", "Escalated"))
        .groupBy("agent_id")
        .agg(
            F.count("ticket_id").alias("backlog_tickets"),
            F.count_if(F.col("priority") == "Critical").alias("critical_backlog"),
            F.round(F.avg(age), 2).alias("avg_age_days"),
            F.min("open_date").alias("oldest_open_date"),
        )
    )
    return per_agent.join(a.select("agent_id", "agent_name"), on="agent_id", how="left").select(
        "agent_id", "agent_name", "backlog_tickets", "critical_backlog", "avg_age_days", "oldest_open_date"
    )


AGENT_BACKLOG_SQL = """
SELECT t.agent_id, a.agent_name,
       COUNT(t.ticket_id) AS backlog_tickets,
       COUNT(*) FILTER (WHERE t.priority = 'Critical') AS critical_backlog,
       CASE WHEN COUNT(t.open_date) > 0 THEN
         CAST((200 * SUM(DATE '2026-06-01' - t.open_date) + COUNT(t.open_date)) // (2 * COUNT(t.open_date)) AS DOUBLE) / 100
       END AS avg_age_days,
       MIN(t.open_date) AS oldest_open_date
FROM tickets t LEFT JOIN agents a ON a.agent_id = t.agent_id
WHERE t.status IN ('Open', 'Escalated')
GROUP BY t.agent_id, a.agent_name
"""
