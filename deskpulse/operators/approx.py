"""Approximate one-pass answers: heavy-hitter agents, distinct tickets, resolution quantiles.

* ``approx_busiest_agents`` uses Spark's frequent-items sketch, whose memory is
  fixed by the number of tracked items.
* ``approx_distinct_tickets_by_month`` uses HyperLogLog++ per month.
* ``approx_resolution_quantiles`` uses Spark's percentile sketch, whose rank
  error is at most n / accuracy.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.measures import is_present, month_of


def approx_busiest_agents(t: DataFrame, share: float = 0.05, tracked: int = 10_000) -> DataFrame:
    """Agent ids (as stored, NULL excluded) carrying more than ``share`` of all ticket rows.

    An estimate never falls below the true count, so every id truly above
    ``share`` is listed; it exceeds it by at most about 4 / ``tracked`` of the rows.
    """
    top = F.expr(f"approx_top_k(agent_id, {math.ceil(1 / share) + 1}, {tracked}) FILTER (WHERE agent_id IS NOT NULL)")
    found = t.agg(top.alias("top"), F.count(F.lit(1)).alias("rows")).select("rows", F.inline("top"))
    return found.where(F.col("count") > share * F.col("rows")).select(F.col("item").alias("agent_id"), F.col("count").alias("estimated_rows"))


def approx_distinct_tickets_by_month(t: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-NULL ticket ids per month opened (HyperLogLog++)."""
    return t.groupBy(month_of("open_date").alias("month")).agg(
        F.approx_count_distinct("ticket_id", rsd).alias("distinct_tickets")
    )


def approx_resolution_quantiles(t: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of resolution days per stored priority."""
    return (
        t.where(is_present("resolution_days"))
        .groupBy("priority")
        .agg(
            F.count(F.lit(1)).alias("tickets"),
            F.percentile_approx("resolution_days", [0.5, 0.9], accuracy).alias("_q"),
        )
        .select("priority", "tickets", F.col("_q")[0].alias("p50_days"), F.col("_q")[1].alias("p90_days"))
    )
