"""Datasets behind the dashboard panels and charts.

``dashboard_datasets`` computes all three from one read of the ticket table:
a single aggregation over grouping sets (department), (month) and
(priority, sla_target_days) expands each row three ways inside the scan's
pipeline, aggregates partially, and shuffles only a few rows per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.measures import count_eq, is_present, month_of, pct, rounded_ratio
from deskpulse.functions.reference_sql import mean_sql, month_sql, pct_sql, present_sql
from deskpulse.operators import reports


def department_dashboard(t: DataFrame) -> DataFrame:
    """Per department: volume, resolved tickets, resolution rate and SLA compliance."""
    return (
        t.groupBy("department")
        .agg(
            F.count("ticket_id").alias("total_tickets"),
            count_eq("status", "Resolved").alias("resolved_tickets"),
            F.sum("sla_met").alias("_sla"),
        )
        .select(
            "department",
            "total_tickets",
            "resolved_tickets",
            pct("resolved_tickets", "total_tickets").alias("resolution_rate_pct"),
            pct("_sla", "total_tickets").alias("sla_compliance_pct"),
        )
    )


DEPARTMENT_DASHBOARD_SQL = f"""
SELECT department,
       COUNT(ticket_id) AS total_tickets,
       COUNT(*) FILTER (WHERE status = 'Resolved') AS resolved_tickets,
       {pct_sql("COUNT(*) FILTER (WHERE status = 'Resolved')", "COUNT(ticket_id)")} AS resolution_rate_pct,
       {pct_sql("SUM(sla_met)", "COUNT(ticket_id)")} AS sla_compliance_pct
FROM tickets
GROUP BY department
"""


def _series_of_trend(trend: DataFrame) -> DataFrame:
    return trend.unpivot("month", ["total_tickets", "resolved", "escalated"], "series", "tickets")


def monthly_trend_series(t: DataFrame) -> DataFrame:
    """Monthly total, resolved and escalated counts in long form (month, series, tickets)."""
    return _series_of_trend(reports.monthly_trend_measures(t).select("month", "total_tickets", "resolved", "escalated"))


MONTHLY_TREND_SERIES_SQL = f"""
WITH m AS (
  SELECT {month_sql("open_date")} AS month,
         COUNT(ticket_id) AS total_tickets,
         COUNT(*) FILTER (WHERE status = 'Resolved') AS resolved,
         COUNT(*) FILTER (WHERE status = 'Escalated') AS escalated
  FROM tickets GROUP BY 1
)
SELECT month, 'total_tickets' AS series, total_tickets AS tickets FROM m
UNION ALL SELECT month, 'resolved', resolved FROM m
UNION ALL SELECT month, 'escalated', escalated FROM m
"""


def _target_series(grouped: DataFrame) -> DataFrame:
    """Two rows per (priority, target): the mean resolution days and the target as a double."""
    return grouped.select(
        "priority",
        "sla_target_days",
        F.inline(
            F.array(
                F.struct(F.lit("avg_resolution_days").alias("series"), F.col("avg_resolution_days").alias("days")),
                F.struct(F.lit("sla_target_days").alias("series"), F.col("sla_target_days").cast("double").alias("days")),
            )
        ),
    )


def resolution_vs_target(t: DataFrame) -> DataFrame:
    """Mean resolution days beside target days per priority, long form (two series)."""
    grouped = (
        t.where(is_present("resolution_days"))
        .groupBy("priority", "sla_target_days")
        .agg(F.round(F.avg("resolution_days"), 2).alias("avg_resolution_days"))
    )
    return _target_series(grouped)


RESOLUTION_VS_TARGET_SQL = f"""
WITH g AS (
  SELECT priority, sla_target_days, {mean_sql("resolution_days")} AS avg_days
  FROM tickets WHERE {present_sql("resolution_days")}
  GROUP BY priority, sla_target_days
)
SELECT priority, sla_target_days, 'avg_resolution_days' AS series, avg_days AS days FROM g
UNION ALL SELECT priority, sla_target_days, 'sla_target_days', CAST(sla_target_days AS DOUBLE) FROM g
"""


def dashboard_measures(t: DataFrame) -> DataFrame:
    """One aggregation over the grouping sets of all three dashboards (one read of the input)."""
    days_present = is_present("resolution_days")
    prepared = t.select(
        "department",
        month_of("open_date").alias("month"),
        "priority",
        "sla_target_days",
        "ticket_id",
        "status",
        "sla_met",
        F.when(days_present, F.col("resolution_days")).alias("_days"),
        F.when(days_present, F.col("ticket_id")).alias("_id_with_days"),
    )
    return prepared.groupingSets(
        [["department"], ["month"], ["priority", "sla_target_days"]],
        "department",
        "month",
        "priority",
        "sla_target_days",
    ).agg(
        F.grouping_id().alias("_set"),
        F.count("ticket_id").alias("total_tickets"),
        count_eq("status", "Resolved").alias("resolved"),
        count_eq("status", "Escalated").alias("escalated"),
        F.sum("sla_met").alias("sla_met_count"),
        F.sum("_days").alias("days_sum"),
        F.count("_days").alias("days_n"),
    )


# grouping_id bits follow the grouping columns (department, month, priority, sla_target_days),
# the first column being the most significant bit; a set bit means "not grouped".
_SET_DEPARTMENT = 0b0111
_SET_MONTH = 0b1011
_SET_PRIORITY = 0b1100


def dashboard_datasets(t: DataFrame) -> dict[str, DataFrame]:
    """The three dashboard datasets from one shared aggregation."""
    return dashboard_datasets_from_measures(dashboard_measures(t))


def dashboard_datasets_from_measures(m: DataFrame) -> dict[str, DataFrame]:
    """Split the shared grouping-sets aggregate into the three datasets."""
    dept = m.where(F.col("_set") == _SET_DEPARTMENT).select(
        "department",
        "total_tickets",
        F.col("resolved").alias("resolved_tickets"),
        pct("resolved", "total_tickets").alias("resolution_rate_pct"),
        pct("sla_met_count", "total_tickets").alias("sla_compliance_pct"),
    )
    month = _series_of_trend(
        m.where(F.col("_set") == _SET_MONTH).select("month", "total_tickets", "resolved", "escalated")
    )
    target = _target_series(
        m.where((F.col("_set") == _SET_PRIORITY) & (F.col("days_n") > 0)).select(
            "priority", "sla_target_days", rounded_ratio("days_sum", "days_n").alias("avg_resolution_days")
        )
    )
    return {"department_dashboard": dept, "monthly_trend_series": month, "resolution_vs_target": target}
