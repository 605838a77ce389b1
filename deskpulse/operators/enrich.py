"""SLA enrichment: derive resolution date, SLA target and SLA flag from the business rules.

The SLA target of a priority comes from a table of any size, by a join that
broadcasts the table only after counting it, or from a dict, as a literal map.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.measures import nan_to_null
from deskpulse.operators.joins import lookup_join
from deskpulse.schema import BASE_TICKET_COLUMNS, DEFAULT_SLA_TARGETS, TICKET_COLUMNS


def sla_target_expr(priority: Column, targets: dict[str, int]) -> Column:
    """Target days for ``priority`` by exact match; NULL for any other value."""
    if not targets:
        return F.lit(None).cast("int")
    pairs = []
    for k, v in targets.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), priority).cast("int")


def resolution_date_expr(open_date: Column, resolution_days: Column) -> Column:
    """open_date plus resolution_days truncated toward zero; NULL if either is missing."""
    days = nan_to_null(resolution_days)
    return F.date_add(open_date, days.cast("int"))


def sla_met_expr(resolution_days: Column, target: Column) -> Column:
    """1 when the days are present and within the (present) target, inclusive; else 0."""
    days = nan_to_null(resolution_days)
    return F.when(days.isNotNull() & target.isNotNull() & (days <= target), 1).otherwise(0).cast("int")


def with_resolution_date(t: DataFrame) -> DataFrame:
    return t.withColumn("resolution_date", resolution_date_expr(F.col("open_date"), F.col("resolution_days")))


def with_sla_target(
    t: DataFrame, targets: DataFrame | dict[str, int] | None = None, name: str = "sla_target_days"
) -> DataFrame:
    """``t`` with the target days of each row's priority, by exact match, as column ``name``."""
    if not isinstance(targets, DataFrame):
        return t.withColumn(name, sla_target_expr(F.col("priority"), DEFAULT_SLA_TARGETS if targets is None else targets))
    known = targets.where("priority IS NOT NULL").select("priority", F.col("sla_target_days").cast("int").alias(name))
    base = t.drop(name)
    return lookup_join(base, known, "priority").select(*base.columns, name)


def with_sla_met(t: DataFrame) -> DataFrame:
    return t.withColumn("sla_met", sla_met_expr(F.col("resolution_days"), F.col("sla_target_days")))


def derive_sla_columns(
    t: DataFrame, targets: DataFrame | dict[str, int] | None = None, also: tuple[str, ...] = ()
) -> DataFrame:
    """Every ticket row with its three derived columns recomputed; stored values are ignored.

    The base columns are kept as stored except that NaN in the two doubles
    becomes NULL.  Columns named in ``also`` follow unchanged.
    """
    base = t.select(
        *[nan_to_null(c).alias(c) if c in ("resolution_days", "satisfaction_score") else F.col(c)
          for c in BASE_TICKET_COLUMNS],
        *also,
    )
    target = F.col("sla_target_days")
    return with_sla_target(base, targets).select(
        *BASE_TICKET_COLUMNS,
        resolution_date_expr(F.col("open_date"), F.col("resolution_days")).alias("resolution_date"),
        target,
        sla_met_expr(F.col("resolution_days"), target).alias("sla_met"),
        *also,
    ).select(*TICKET_COLUMNS, *also)


DERIVE_SLA_COLUMNS_SQL = """
SELECT t.ticket_id, t.department, t.category, t.priority, t.status, t.open_date,
       CASE WHEN isnan(t.resolution_days) THEN NULL ELSE t.resolution_days END AS resolution_days,
       t.agent_id,
       CASE WHEN isnan(t.satisfaction_score) THEN NULL ELSE t.satisfaction_score END AS satisfaction_score,
       CASE WHEN t.resolution_days IS NOT NULL AND NOT isnan(t.resolution_days) AND t.open_date IS NOT NULL
            THEN t.open_date + CAST(trunc(t.resolution_days) AS INTEGER) END AS resolution_date,
       s.sla_target_days,
       CASE WHEN t.resolution_days IS NOT NULL AND NOT isnan(t.resolution_days) AND s.sla_target_days IS NOT NULL
                 AND t.resolution_days <= s.sla_target_days THEN 1 ELSE 0 END AS sla_met
FROM tickets t LEFT JOIN sla_targets s ON t.priority = s.priority
"""
