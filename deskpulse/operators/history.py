"""Tickets over time: the monthly backlog and the periods for which each status held."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _month_number(day: str) -> Column:
    """Months since year 0, so that neighbouring months differ by one."""
    return F.year(day) * 12 + F.month(day) - 1


def monthly_backlog(t: DataFrame) -> DataFrame:
    """Opened, resolved and unresolved tickets per department for every month of the span.

    Rows without ticket_id or open_date are left out.  A ticket row enters the
    backlog in the month it was opened and leaves it in the month it was
    resolved, so the backlog is a running sum of monthly changes; the ticket
    rows themselves are only counted, before any shuffle.  A row that was
    resolved by the end of its first month, and any row whose status is
    neither open nor resolved with a date, never enters.
    """
    used = t.where("ticket_id IS NOT NULL AND open_date IS NOT NULL")
    span = used.agg(F.min(_month_number("open_date")), F.max(_month_number("open_date"))).first()
    first, last = span if span[0] is not None else (0, 0)  # without rows there is no department either

    opened, closed = _month_number("open_date"), _month_number("resolution_date")
    resolved = F.coalesce((F.col("status") == "Resolved") & F.col("resolution_date").isNotNull(), F.lit(False))
    waits = F.coalesce(F.col("status").isin("Open", "Escalated"), F.lit(False)) | (resolved & (closed > opened))

    def change(month: Column, is_opened: int, is_resolved: int, backlog: Column) -> Column:
        return F.struct(month.alias("month"), F.lit(is_opened).alias("opened"), F.lit(is_resolved).alias("resolved"), backlog.alias("change"))

    changes = F.array(
        change(opened, 1, 0, waits.cast("int")),
        F.when(resolved, change(closed, 0, 1, -(closed > opened).cast("int"))),
    )
    counted = (
        used.select("department", F.inline(F.array_compact(changes)))
        .groupBy("department", "month")
        .agg(*[F.sum(c).alias(c) for c in ("opened", "resolved", "change")])
    )
    # Every department has a row for every month, also where nothing changed.
    every_month = F.sequence(F.lit(first), F.lit(last))
    months = used.select("department").distinct().select("department", F.explode(every_month).alias("month"))
    zeros = months.select("department", "month", *[F.lit(0).cast("bigint").alias(c) for c in ("opened", "resolved", "change")])
    rows = counted.where(F.col("month").between(first, last)).unionByName(zeros).groupBy("department", "month").agg(
        *[F.sum(c).alias(c) for c in ("opened", "resolved", "change")]
    )
    so_far = Window.partitionBy("department").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    label = F.date_format(F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)), "yyyy-MM")
    return rows.select(label.alias("month"), "department", "opened", "resolved", F.sum("change").over(so_far).alias("backlog"))


MONTHLY_BACKLOG_SQL = """
WITH used AS (SELECT * FROM tickets WHERE ticket_id IS NOT NULL AND open_date IS NOT NULL),
months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', MIN(open_date)), date_trunc('month', MAX(open_date)), INTERVAL 1 MONTH)) AS DATE) AS first_day
  FROM used
)
SELECT strftime(m.first_day, '%Y-%m') AS month, d.department,
       COUNT(*) FILTER (WHERE date_trunc('month', t.open_date) = m.first_day) AS opened,
       COUNT(*) FILTER (WHERE t.status = 'Resolved' AND date_trunc('month', t.resolution_date) = m.first_day) AS resolved,
       COUNT(*) FILTER (WHERE t.open_date <= last_day(m.first_day)
         AND (t.status IN ('Open', 'Escalated') OR (t.status = 'Resolved' AND t.resolution_date > last_day(m.first_day)))) AS backlog
FROM months m CROSS JOIN (SELECT DISTINCT department FROM used) d
JOIN used t ON t.department IS NOT DISTINCT FROM d.department
GROUP BY m.first_day, d.department
"""


def ticket_status_history(u: DataFrame) -> DataFrame:
    """One row per period for which a ticket's status held, from the change feed.

    Updates without a status leave it unchanged.  Of several updates at one
    instant the largest update_id counts.  ``valid_to`` is the start of the
    ticket's next period, NULL for the last; ``updates`` counts the updates
    that set or repeated the period's status.  Replays and arrival order change nothing.
    """
    # The largest update of an instant absorbs its replays before the shuffle.
    counted = (
        u.where("status IS NOT NULL")
        .groupBy("ticket_id", "updated_at")
        .agg(F.max_by("status", "update_id").alias("status"))
        .withColumn("day", F.to_date("updated_at"))
    )
    # Each day of a ticket is ordered on its own; only one row a day is ordered per ticket.
    in_day, days = Window.partitionBy("ticket_id", "day").orderBy("updated_at"), Window.partitionBy("ticket_id").orderBy("day")
    rows = counted.withColumns({"_before": F.lag("status").over(in_day), "_place": F.row_number().over(in_day)})
    edges = counted.groupBy("ticket_id", "day").agg(F.count(F.lit(1)).alias("_n"), F.max_by("status", "updated_at").alias("_last"))
    edges = edges.select(
        "ticket_id",
        "day",
        F.lag("_last").over(days).alias("_previous"),
        F.coalesce(F.sum("_n").over(days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_earlier"),
        F.sum("_n").over(Window.partitionBy("ticket_id")).alias("_size"),
    )
    starts = (
        _join_days(rows.where("_before IS NULL OR _before != status"), edges)
        .where("coalesce(_before, _previous) IS NULL OR coalesce(_before, _previous) != status")
        .withColumn("_place", F.col("_earlier") + F.col("_place"))
    )
    firsts = starts.groupBy("ticket_id", "day").agg(F.min("updated_at").alias("_at"), F.min("_place").alias("_from"))
    following = firsts.select("ticket_id", "day", F.lead("_at").over(days).alias("_next_at"), F.lead("_from").over(days).alias("_next_from"))
    ends = starts.withColumns({"_until": F.lead("updated_at").over(in_day), "_to": F.lead("_place").over(in_day)})
    return _join_days(ends, following).select(
        "ticket_id",
        "status",
        F.col("updated_at").alias("valid_from"),
        F.coalesce("_until", "_next_at").alias("valid_to"),
        (F.coalesce("_to", "_next_from", F.col("_size") + 1) - F.col("_place")).cast("bigint").alias("updates"),
    )


def _join_days(rows: DataFrame, days: DataFrame) -> DataFrame:
    """``rows`` with the columns of their ticket's day; a NULL ticket is one like others."""
    keyed = days.withColumnsRenamed({"ticket_id": "_ticket", "day": "_day"})
    return rows.join(keyed, rows["ticket_id"].eqNullSafe(keyed["_ticket"]) & (rows["day"] == keyed["_day"])).drop("_ticket", "_day")


TICKET_STATUS_HISTORY_SQL = """
WITH u AS (
  SELECT ticket_id, updated_at, arg_max(status, update_id) AS status
  FROM ticket_updates WHERE status IS NOT NULL GROUP BY ticket_id, updated_at
), flagged AS (
  SELECT *, CASE WHEN status IS DISTINCT FROM lag(status) OVER (PARTITION BY ticket_id ORDER BY updated_at) THEN 1 ELSE 0 END AS begins FROM u
), numbered AS (
  SELECT *, SUM(begins) OVER (PARTITION BY ticket_id ORDER BY updated_at) AS period FROM flagged
), periods AS (
  SELECT ticket_id, period, MIN(status) AS status, MIN(updated_at) AS valid_from, COUNT(*) AS updates FROM numbered GROUP BY ticket_id, period
)
SELECT ticket_id, status, valid_from, lead(valid_from) OVER (PARTITION BY ticket_id ORDER BY period) AS valid_to, updates FROM periods
"""
