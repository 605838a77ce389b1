"""The analysis reports: volume, resolution time, SLA compliance, trends, agents.

Every report is one aggregation over the ticket table.  Group keys are stored
values (NULL is a group, case and spaces matter), counts of tickets count
non-NULL ids while status counts count rows, and means skip NULL and NaN.
Grouping is partial-then-final hash aggregation, so a hot key (a busy
department or a shared queue agent) is combined map-side before the shuffle
and the shuffle carries one row per key per task.  Reports with a defined
presentation order sort the aggregated result (a distributed range sort) and
end the sort in the group keys so ties have one order; the others are left
unsorted, which keeps large outputs such as per-agent months free of a
global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.measures import (
    count_eq,
    is_missing,
    is_present,
    month_of,
    nan_to_null,
    pct,
    rounded_mean,
    rounded_ratio,
)
from deskpulse.functions.reference_sql import mean_sql, month_sql, pct_sql, present_sql


def volume_by_dept(t: DataFrame) -> DataFrame:
    """Ticket volume and share of Resolved tickets per department, largest first."""
    return (
        t.groupBy("department")
        .agg(F.count("ticket_id").alias("total_tickets"), count_eq("status", "Resolved").alias("resolved_tickets"))
        .withColumn("resolution_rate_pct", pct("resolved_tickets", "total_tickets"))
        .orderBy(F.desc("total_tickets"), F.asc_nulls_first("department"))
    )


VOLUME_BY_DEPT_SQL = f"""
SELECT department,
       COUNT(ticket_id) AS total_tickets,
       COUNT(*) FILTER (WHERE status = 'Resolved') AS resolved_tickets,
       {pct_sql("COUNT(*) FILTER (WHERE status = 'Resolved')", "COUNT(ticket_id)")} AS resolution_rate_pct
FROM tickets
GROUP BY department
ORDER BY total_tickets DESC, department ASC NULLS FIRST
"""


def resolution_by_priority(t: DataFrame, extremes: bool = True) -> DataFrame:
    """Resolution time against the stored SLA target, over tickets that have a resolution time.

    ``extremes=False`` gives the short form the analysis run exports (no min/max).
    """
    kept = t.where(is_present("resolution_days"))
    measures = [
        F.count("ticket_id").alias("total_tickets"),
        F.round(F.avg("resolution_days"), 2).alias("avg_resolution_days"),
    ]
    if extremes:
        measures += [F.min("resolution_days").alias("min_days"), F.max("resolution_days").alias("max_days")]
    out = kept.groupBy("priority", "sla_target_days").agg(*measures)
    cols = ["priority", "total_tickets", "avg_resolution_days"]
    if extremes:
        cols += ["min_days", "max_days"]
    return out.select(*cols, "sla_target_days").orderBy(
        F.asc_nulls_first("sla_target_days"), F.asc_nulls_first("priority")
    )


RESOLUTION_BY_PRIORITY_SQL = f"""
SELECT priority,
       COUNT(ticket_id) AS total_tickets,
       {mean_sql("resolution_days")} AS avg_resolution_days,
       MIN(resolution_days) AS min_days,
       MAX(resolution_days) AS max_days,
       sla_target_days
FROM tickets
WHERE {present_sql("resolution_days")}
GROUP BY priority, sla_target_days
ORDER BY sla_target_days ASC NULLS FIRST, priority ASC NULLS FIRST
"""

RESOLUTION_BY_PRIORITY_SHORT_SQL = f"""
SELECT priority,
       COUNT(ticket_id) AS total_tickets,
       {mean_sql("resolution_days")} AS avg_resolution_days,
       sla_target_days
FROM tickets
WHERE {present_sql("resolution_days")}
GROUP BY priority, sla_target_days
ORDER BY sla_target_days ASC NULLS FIRST, priority ASC NULLS FIRST
"""


def sla_by_dept(t: DataFrame) -> DataFrame:
    """SLA compliance over all tickets per department (stored flag), best rate first."""
    return (
        t.groupBy("department")
        .agg(F.count("ticket_id").alias("total_tickets"), F.sum("sla_met").alias("sla_met_count"))
        .withColumn("sla_compliance_pct", pct("sla_met_count", "total_tickets"))
        .orderBy(F.desc_nulls_last("sla_compliance_pct"), F.asc_nulls_first("department"))
    )


SLA_BY_DEPT_SQL = f"""
SELECT department,
       COUNT(ticket_id) AS total_tickets,
       CAST(SUM(sla_met) AS BIGINT) AS sla_met_count,
       {pct_sql("SUM(sla_met)", "COUNT(ticket_id)")} AS sla_compliance_pct
FROM tickets
GROUP BY department
ORDER BY sla_compliance_pct DESC NULLS LAST, department ASC NULLS FIRST
"""


def volume_by_category(t: DataFrame) -> DataFrame:
    """Volume and mean resolution time and satisfaction per category, over tickets with a resolution time."""
    return (
        t.where(is_present("resolution_days"))
        .groupBy("category")
        .agg(
            F.count("ticket_id").alias("total_tickets"),
            F.round(F.avg("resolution_days"), 2).alias("avg_resolution_days"),
            rounded_mean("satisfaction_score").alias("avg_satisfaction"),
        )
        .orderBy(F.desc("total_tickets"), F.asc_nulls_first("category"))
    )


VOLUME_BY_CATEGORY_SQL = f"""
SELECT category,
       COUNT(ticket_id) AS total_tickets,
       {mean_sql("resolution_days")} AS avg_resolution_days,
       {mean_sql("satisfaction_score")} AS avg_satisfaction
FROM tickets
WHERE {present_sql("resolution_days")}
GROUP BY category
ORDER BY total_tickets DESC, category ASC NULLS FIRST
"""


def _trend_measures():
    return [
        F.count("ticket_id").alias("total_tickets"),
        count_eq("status", "Resolved").alias("resolved"),
        count_eq("status", "Escalated").alias("escalated"),
        rounded_mean("satisfaction_score").alias("avg_satisfaction"),
    ]


def monthly_trend_measures(t: DataFrame) -> DataFrame:
    """The monthly trend rows, unsorted (for outputs that define no order)."""
    return t.groupBy(month_of("open_date").alias("month")).agg(*_trend_measures())


def monthly_trend(t: DataFrame) -> DataFrame:
    """Tickets by month opened with resolved and escalated counts and mean satisfaction, oldest first."""
    return monthly_trend_measures(t).orderBy(F.asc_nulls_first("month"))


MONTHLY_TREND_SQL = f"""
SELECT {month_sql("open_date")} AS month,
       COUNT(ticket_id) AS total_tickets,
       COUNT(*) FILTER (WHERE status = 'Resolved') AS resolved,
       COUNT(*) FILTER (WHERE status = 'Escalated') AS escalated,
       {mean_sql("satisfaction_score")} AS avg_satisfaction
FROM tickets
GROUP BY 1
ORDER BY month ASC NULLS FIRST
"""


def monthly_trend_by_department(t: DataFrame) -> DataFrame:
    """The monthly trend split by the ticket's department."""
    return (
        t.groupBy(month_of("open_date").alias("month"), "department")
        .agg(*_trend_measures())
    )


MONTHLY_TREND_BY_DEPARTMENT_SQL = f"""
SELECT {month_sql("open_date")} AS month,
       department,
       COUNT(ticket_id) AS total_tickets,
       COUNT(*) FILTER (WHERE status = 'Resolved') AS resolved,
       COUNT(*) FILTER (WHERE status = 'Escalated') AS escalated,
       {mean_sql("satisfaction_score")} AS avg_satisfaction
FROM tickets
GROUP BY 1, 2
"""


def monthly_sla_compliance(t: DataFrame) -> DataFrame:
    """SLA compliance and mean resolution time by month opened."""
    return (
        t.groupBy(month_of("open_date").alias("month"))
        .agg(
            F.count("ticket_id").alias("total_tickets"),
            F.sum("sla_met").alias("sla_met_count"),
            rounded_mean("resolution_days").alias("avg_resolution_days"),
        )
        .select(
            "month",
            "total_tickets",
            "sla_met_count",
            pct("sla_met_count", "total_tickets").alias("sla_compliance_pct"),
            "avg_resolution_days",
        )
    )


MONTHLY_SLA_COMPLIANCE_SQL = f"""
SELECT {month_sql("open_date")} AS month,
       COUNT(ticket_id) AS total_tickets,
       CAST(SUM(sla_met) AS BIGINT) AS sla_met_count,
       {pct_sql("SUM(sla_met)", "COUNT(ticket_id)")} AS sla_compliance_pct,
       {mean_sql("resolution_days")} AS avg_resolution_days
FROM tickets
GROUP BY 1
"""


def data_quality_report(t: DataFrame) -> DataFrame:
    """One row: total rows and missing resolution days, scores and resolution dates."""
    return t.agg(
        F.count(F.lit(1)).alias("total_tickets"),
        F.count_if(is_missing("resolution_days", floating=True)).alias("missing_resolution_days"),
        F.count_if(is_missing("satisfaction_score", floating=True)).alias("missing_satisfaction"),
        F.count_if(is_missing("resolution_date")).alias("missing_resolution_date"),
    )


DATA_QUALITY_REPORT_SQL = """
SELECT COUNT(*) AS total_tickets,
       COUNT(*) FILTER (WHERE resolution_days IS NULL OR isnan(resolution_days)) AS missing_resolution_days,
       COUNT(*) FILTER (WHERE satisfaction_score IS NULL OR isnan(satisfaction_score)) AS missing_satisfaction,
       COUNT(*) FILTER (WHERE resolution_date IS NULL) AS missing_resolution_date
FROM tickets
"""


def status_counts(t: DataFrame) -> DataFrame:
    """Frequency of every stored status value, NULL included, commonest first."""
    return (
        t.groupBy("status")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc_nulls_first("status"))
    )


STATUS_COUNTS_SQL = """
SELECT status, COUNT(*) AS count
FROM tickets
GROUP BY status
ORDER BY count DESC, status ASC NULLS FIRST
"""


def kpi_summary(t: DataFrame) -> DataFrame:
    """One row of headline figures and the busiest department.

    A single pass: rows are first combined per department, then reduced to one
    row.  The busiest department is the minimum of (-tickets, department),
    which picks the largest count and breaks ties towards the smallest name
    with NULL smallest, without a sort or a join.
    """
    per_dept = t.groupBy("department").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("ticket_id").alias("n_ids"),
        count_eq("status", "Resolved").alias("n_resolved"),
        F.sum("sla_met").alias("n_sla_met"),
        F.sum(nan_to_null("satisfaction_score")).alias("sat_sum"),
        F.count(nan_to_null("satisfaction_score")).alias("sat_n"),
    )
    total = F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint")
    top = F.min(F.struct((-F.col("n_ids")).alias("neg"), F.col("department").alias("department")))
    summary = per_dept.agg(
        total.alias("total_tickets"),
        F.sum("n_resolved").alias("n_resolved"),
        F.sum("n_sla_met").alias("n_sla_met"),
        F.sum("sat_sum").alias("sat_sum"),
        F.sum("sat_n").alias("sat_n"),
        top.alias("top"),
    )
    return summary.select(
        "total_tickets",
        pct("n_resolved", "total_tickets", 1).alias("resolution_rate_pct"),
        pct("n_sla_met", "total_tickets", 1).alias("sla_compliance_pct"),
        F.round(F.try_divide(F.col("sat_sum"), F.col("sat_n")), 2).alias("avg_satisfaction"),
        F.col("top.department").alias("top_department"),
        (-F.col("top.neg")).cast("bigint").alias("top_department_tickets"),
    )


KPI_SUMMARY_SQL = f"""
WITH d AS (
  SELECT department, COUNT(ticket_id) AS n
  FROM tickets GROUP BY department
), top AS (
  SELECT department, n FROM d ORDER BY n DESC, department ASC NULLS FIRST LIMIT 1
), s AS (
  SELECT COUNT(*) AS total_tickets,
         COUNT(*) FILTER (WHERE status = 'Resolved') AS n_resolved,
         SUM(sla_met) AS n_sla,
         {mean_sql("satisfaction_score")} AS avg_satisfaction
  FROM tickets
)
SELECT s.total_tickets,
       {pct_sql("s.n_resolved", "s.total_tickets", 1)} AS resolution_rate_pct,
       {pct_sql("s.n_sla", "s.total_tickets", 1)} AS sla_compliance_pct,
       s.avg_satisfaction,
       top.department AS top_department,
       top.n AS top_department_tickets
FROM s LEFT JOIN top ON TRUE
"""


def dataset_summary(t: DataFrame, a: DataFrame) -> DataFrame:
    """Control totals after a load: ticket rows, agent rows, resolution and SLA rates.

    Both tables are reduced in one aggregation over their union, so no join of
    the two totals is needed.
    """
    ticket_side = t.select(
        F.lit(1).alias("ticket_row"),
        F.lit(0).alias("agent_row"),
        F.when(F.col("status") == "Resolved", 1).otherwise(0).alias("resolved"),
        F.col("sla_met").cast("bigint").alias("sla_met"),
    )
    agent_side = a.select(
        F.lit(0).alias("ticket_row"),
        F.lit(1).alias("agent_row"),
        F.lit(0).alias("resolved"),
        F.lit(None).cast("bigint").alias("sla_met"),
    )
    totals = ticket_side.unionByName(agent_side).agg(
        F.coalesce(F.sum("ticket_row"), F.lit(0)).cast("bigint").alias("total_tickets"),
        F.coalesce(F.sum("agent_row"), F.lit(0)).cast("bigint").alias("total_agents"),
        F.sum("resolved").alias("n_resolved"),
        F.sum("sla_met").alias("n_sla_met"),
    )
    return totals.select(
        "total_tickets",
        "total_agents",
        pct("n_resolved", "total_tickets", 1).alias("resolution_rate_pct"),
        pct("n_sla_met", "total_tickets", 1).alias("sla_compliance_pct"),
    )


DATASET_SUMMARY_SQL = f"""
WITH s AS (
  SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE status = 'Resolved') AS r, SUM(sla_met) AS m FROM tickets
)
SELECT s.n AS total_tickets,
       (SELECT COUNT(*) FROM agents) AS total_agents,
       {pct_sql("s.r", "s.n", 1)} AS resolution_rate_pct,
       {pct_sql("s.m", "s.n", 1)} AS sla_compliance_pct
FROM s
"""


def escalation_rate_by_category(t: DataFrame) -> DataFrame:
    """Share of escalated tickets in each stored category value."""
    return (
        t.groupBy("category")
        .agg(F.count("ticket_id").alias("total_tickets"), count_eq("status", "Escalated").alias("escalated"))
        .withColumn("escalation_rate_pct", pct("escalated", "total_tickets"))
    )


ESCALATION_RATE_BY_CATEGORY_SQL = f"""
SELECT category,
       COUNT(ticket_id) AS total_tickets,
       COUNT(*) FILTER (WHERE status = 'Escalated') AS escalated,
       {pct_sql("COUNT(*) FILTER (WHERE status = 'Escalated')", "COUNT(ticket_id)")} AS escalation_rate_pct
FROM tickets
GROUP BY category
"""


def sla_by_dept_priority(t: DataFrame) -> DataFrame:
    """SLA compliance for each stored (department, priority) pair."""
    return (
        t.groupBy("department", "priority")
        .agg(F.count("ticket_id").alias("total_tickets"), F.sum("sla_met").alias("sla_met_count"))
        .withColumn("sla_compliance_pct", pct("sla_met_count", "total_tickets"))
    )


SLA_BY_DEPT_PRIORITY_SQL = f"""
SELECT department, priority,
       COUNT(ticket_id) AS total_tickets,
       CAST(SUM(sla_met) AS BIGINT) AS sla_met_count,
       {pct_sql("SUM(sla_met)", "COUNT(ticket_id)")} AS sla_compliance_pct
FROM tickets
GROUP BY department, priority
"""


def satisfaction_distribution(t: DataFrame) -> DataFrame:
    """Distribution of satisfaction scores within each department.

    The share's denominator is a window over the already aggregated
    (department, score) rows, a handful per department, so it costs nothing
    next to the scan.
    """
    from pyspark.sql import Window

    counts = (
        t.where(is_present("satisfaction_score"))
        .groupBy("department", F.col("satisfaction_score").alias("score"))
        .agg(F.count(F.lit(1)).alias("tickets"))
    )
    per_dept = Window.partitionBy("department")
    return counts.withColumn("share_pct", pct("tickets", F.sum("tickets").over(per_dept)))


SATISFACTION_DISTRIBUTION_SQL = f"""
WITH c AS (
  SELECT department, satisfaction_score AS score, COUNT(*) AS tickets
  FROM tickets WHERE {present_sql("satisfaction_score")}
  GROUP BY department, satisfaction_score
)
SELECT department, score, tickets,
       {pct_sql("tickets", "SUM(tickets) OVER (PARTITION BY department)")} AS share_pct
FROM c
"""


def open_backlog_by_department(t: DataFrame, as_of: str = "2026-06-01") -> DataFrame:
    """Open and escalated tickets per department and priority with their age at ``as_of``."""
    age = F.datediff(F.lit(as_of).cast("date"), F.col("open_date"))
    return (
        t.where(F.col("status").isin("Open", "Escalated"))
        .groupBy("department", "priority")
        .agg(
            F.count("ticket_id").alias("backlog_tickets"),
            F.round(F.avg(age), 2).alias("avg_age_days"),
            F.min("open_date").alias("oldest_open_date"),
        )
    )


OPEN_BACKLOG_BY_DEPARTMENT_SQL = """
SELECT department, priority,
       COUNT(ticket_id) AS backlog_tickets,
       CASE WHEN COUNT(open_date) > 0 THEN
         CAST((200 * SUM(DATE '2026-06-01' - open_date) + COUNT(open_date)) // (2 * COUNT(open_date)) AS DOUBLE) / 100
       END AS avg_age_days,
       MIN(open_date) AS oldest_open_date
FROM tickets
WHERE status IN ('Open', 'Escalated')
GROUP BY department, priority
"""


def agent_monthly_workload(t: DataFrame) -> DataFrame:
    """Tickets, SLA hits and escalations per stored agent_id and month opened."""
    return (
        t.groupBy("agent_id", month_of("open_date").alias("month"))
        .agg(
            F.count("ticket_id").alias("tickets"),
            F.sum("sla_met").alias("sla_met_count"),
            count_eq("status", "Escalated").alias("escalated"),
        )
    )


AGENT_MONTHLY_WORKLOAD_SQL = f"""
SELECT agent_id, {month_sql("open_date")} AS month,
       COUNT(ticket_id) AS tickets,
       CAST(SUM(sla_met) AS BIGINT) AS sla_met_count,
       COUNT(*) FILTER (WHERE status = 'Escalated') AS escalated
FROM tickets
GROUP BY 1, 2
"""


# grouping_id of each set over (department, priority, sla_target_days, category, month);
# the first column is the most significant bit and a set bit means "not grouped".
_BY_DEPARTMENT = 0b01111
_BY_PRIORITY_TARGET = 0b10011
_BY_CATEGORY = 0b11101
_BY_MONTH = 0b11110


def analysis_measures(t: DataFrame) -> DataFrame:
    """One aggregation over the grouping sets of five reports, from a single read of the tickets.

    Sets: (department), (priority, sla_target_days), (category), (month).
    Measures restricted to rows with a resolution time are conditional
    aggregates, so every set sees all rows and each report picks its own.
    """
    days_ok = is_present("resolution_days")
    score = nan_to_null("satisfaction_score")
    prepared = t.select(
        "department",
        "priority",
        "sla_target_days",
        "category",
        month_of("open_date").alias("month"),
        "ticket_id",
        "status",
        "sla_met",
        F.when(days_ok, F.col("resolution_days")).alias("_days"),
        F.when(days_ok, F.col("ticket_id")).alias("_id_with_days"),
        score.alias("_score"),
        F.when(days_ok, score).alias("_score_with_days"),
    )
    return prepared.groupingSets(
        [["department"], ["priority", "sla_target_days"], ["category"], ["month"]],
        "department",
        "priority",
        "sla_target_days",
        "category",
        "month",
    ).agg(
        F.grouping_id().alias("_set"),
        F.count("ticket_id").alias("ids"),
        count_eq("status", "Resolved").alias("resolved"),
        count_eq("status", "Escalated").alias("escalated"),
        F.sum("sla_met").alias("sla_met_count"),
        F.count("_id_with_days").alias("ids_with_days"),
        F.sum("_days").alias("days_sum"),
        F.count("_days").alias("days_n"),
        F.sum("_score").alias("score_sum"),
        F.count("_score").alias("score_n"),
        F.sum("_score_with_days").alias("score_days_sum"),
        F.count("_score_with_days").alias("score_days_n"),
    )


def reports_from_measures(m: DataFrame) -> dict[str, DataFrame]:
    """volume_by_dept, resolution_by_priority_short, sla_by_dept, volume_by_category and
    monthly_trend, each sorted as it defines, from ``analysis_measures``."""
    dept = m.where(F.col("_set") == _BY_DEPARTMENT)
    prio = m.where((F.col("_set") == _BY_PRIORITY_TARGET) & (F.col("days_n") > 0))
    cat = m.where((F.col("_set") == _BY_CATEGORY) & (F.col("days_n") > 0))
    month = m.where(F.col("_set") == _BY_MONTH)
    return {
        "volume_by_dept": dept.select(
            "department",
            F.col("ids").alias("total_tickets"),
            F.col("resolved").alias("resolved_tickets"),
            pct("resolved", "ids").alias("resolution_rate_pct"),
        ).orderBy(F.desc("total_tickets"), F.asc_nulls_first("department")),
        "resolution_by_priority_short": prio.select(
            "priority",
            F.col("ids_with_days").alias("total_tickets"),
            rounded_ratio("days_sum", "days_n").alias("avg_resolution_days"),
            "sla_target_days",
        ).orderBy(F.asc_nulls_first("sla_target_days"), F.asc_nulls_first("priority")),
        "sla_by_dept": dept.select(
            "department",
            F.col("ids").alias("total_tickets"),
            "sla_met_count",
            pct("sla_met_count", "ids").alias("sla_compliance_pct"),
        ).orderBy(F.desc_nulls_last("sla_compliance_pct"), F.asc_nulls_first("department")),
        "volume_by_category": cat.select(
            "category",
            F.col("ids_with_days").alias("total_tickets"),
            rounded_ratio("days_sum", "days_n").alias("avg_resolution_days"),
            rounded_ratio("score_days_sum", "score_days_n").alias("avg_satisfaction"),
        ).orderBy(F.desc("total_tickets"), F.asc_nulls_first("category")),
        "monthly_trend": month.select(
            "month",
            F.col("ids").alias("total_tickets"),
            "resolved",
            "escalated",
            rounded_ratio("score_sum", "score_n").alias("avg_satisfaction"),
        ).orderBy(F.asc_nulls_first("month")),
    }
