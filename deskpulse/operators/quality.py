"""Data-quality checks, offending-row extracts, quarantine and the clean ticket table.

The checks only report.  They take the columns to check as arguments and return
tables, so they work on any DataFrame.  Missing means NULL, and also NaN for
floating-point columns; allowed-value tests are exact (case and spaces
matter) and NULL is invalid.

Scale notes.  The counting checks are one aggregation each, fused where they
share a scan (``validation_report`` reads the table twice: once for every
counter, once for the key-only duplicate count).  Anything keyed by
``ticket_id`` first finds the ids that are stored more than once, from the id
column alone.  Only their rows are compared whole, and exact copies collapse in
a partial aggregation, so a group of copies holding a large share of the table
shrinks to one row per task before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskpulse.functions.measures import is_missing, nan_to_null, not_in_list, pct
from deskpulse.functions.reference_sql import pct_sql
from deskpulse.operators import enrich
from deskpulse.operators.joins import lookup_join, split_repeated
from deskpulse.schema import SLA_REPORT_PRIORITIES, TICKET_COLUMNS, VALID_PRIORITIES, VALID_STATUSES

MISSING_COLUMNS = ("resolution_days", "satisfaction_score", "resolution_date")
ALLOWED_VALUES = {"status": VALID_STATUSES, "priority": VALID_PRIORITIES}
MANY_VALUES = 200_000
VALUES_PER_TASK = 1_000_000


def _is_floating(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, (T.DoubleType, T.FloatType))


def _missing(df: DataFrame, column: str) -> Column:
    return is_missing(column, floating=_is_floating(df, column))


def _rows(*structs: Column) -> Column:
    """Turn one aggregated row into several: ``select(F.inline(_rows(...)))``."""
    return F.inline(F.array(*structs))


def check_missing(df: DataFrame, columns: Sequence[str] = MISSING_COLUMNS) -> DataFrame:
    """Missing-value count and share of all rows (one decimal) per column."""
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(columns)],
    )
    return agg.select(
        _rows(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"_m{i}").alias("missing_count"),
                    pct(f"_m{i}", "_rows", 1).alias("missing_pct"),
                )
                for i, c in enumerate(columns)
            ]
        )
    )


CHECK_MISSING_SQL = f"""
SELECT 'resolution_days' AS column_name,
       COUNT(*) FILTER (WHERE resolution_days IS NULL OR isnan(resolution_days)) AS missing_count,
       {pct_sql("COUNT(*) FILTER (WHERE resolution_days IS NULL OR isnan(resolution_days))", "COUNT(*)", 1)} AS missing_pct
FROM tickets
UNION ALL
SELECT 'satisfaction_score',
       COUNT(*) FILTER (WHERE satisfaction_score IS NULL OR isnan(satisfaction_score)),
       {pct_sql("COUNT(*) FILTER (WHERE satisfaction_score IS NULL OR isnan(satisfaction_score))", "COUNT(*)", 1)}
FROM tickets
UNION ALL
SELECT 'resolution_date',
       COUNT(*) FILTER (WHERE resolution_date IS NULL),
       {pct_sql("COUNT(*) FILTER (WHERE resolution_date IS NULL)", "COUNT(*)", 1)}
FROM tickets
"""


def invalid_value_predicate(column: str, allowed: Sequence[str]) -> Column:
    return not_in_list(column, list(allowed))


def check_allowed_values(
    df: DataFrame, allowed: Mapping[str, Sequence[str]] = ALLOWED_VALUES, rows: bool = False
) -> DataFrame:
    """Count values outside each column's allowed list (NULL is invalid).

    With ``rows=True`` the offending rows are returned instead of the counts.
    """
    preds = {c: invalid_value_predicate(c, v) for c, v in allowed.items()}
    if rows:
        cond = F.lit(False)
        for p in preds.values():
            cond = cond | p
        return df.where(cond)
    agg = df.agg(*[F.count_if(p).alias(f"_i{i}") for i, p in enumerate(preds.values())])
    return agg.select(
        _rows(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"_i{i}").alias("invalid_count"))
                for i, c in enumerate(preds)
            ]
        )
    )


CHECK_ALLOWED_VALUES_SQL = """
SELECT 'status' AS column_name,
       COUNT(*) FILTER (WHERE status IS NULL OR status NOT IN ('Resolved', 'Open', 'Escalated')) AS invalid_count
FROM tickets
UNION ALL
SELECT 'priority',
       COUNT(*) FILTER (WHERE priority IS NULL OR priority NOT IN ('Low', 'Medium', 'High', 'Critical'))
FROM tickets
"""


def check_duplicates(df: DataFrame, keys: Sequence[str] = ("ticket_id",)) -> DataFrame:
    """Rows beyond the first for each key; NULL keys equal each other.

    Rows are first counted per key (partial aggregation combines repeats of a
    hot key before the shuffle), then the excess per key is summed.
    """
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_count"))


CHECK_DUPLICATES_SQL = """
SELECT CAST(COALESCE(SUM(c - 1), 0) AS BIGINT) AS duplicate_count
FROM (SELECT ticket_id, COUNT(*) AS c FROM tickets GROUP BY ticket_id)
"""


def reversed_dates_predicate(start: str = "open_date", end: str = "resolution_date") -> Column:
    return F.col(end) < F.col(start)


def check_date_order(
    df: DataFrame, start: str = "open_date", end: str = "resolution_date", rows: bool = False
) -> DataFrame:
    """Rows whose end is strictly before their start; equal or missing dates pass."""
    pred = reversed_dates_predicate(start, end)
    if rows:
        return df.where(pred)
    return df.agg(F.count_if(pred).alias("invalid_count"))


CHECK_DATE_ORDER_SQL = """
SELECT COUNT(*) FILTER (WHERE resolution_date < open_date) AS invalid_count FROM tickets
"""


def _sla_by_priority_measures(priorities: Sequence[str]) -> list[Column]:
    out = []
    for i, p in enumerate(priorities):
        hit = F.col("priority") == F.lit(p)
        out += [
            F.count_if(hit).alias(f"_n{i}"),
            F.sum(F.when(hit, F.col("sla_met"))).alias(f"_s{i}"),
        ]
    return out


def sla_by_priority(t: DataFrame, priorities: Sequence[str] = SLA_REPORT_PRIORITIES) -> DataFrame:
    """SLA compliance (one decimal) for each listed priority, in list order.

    One global aggregation with a conditional counter per priority: a listed
    priority without tickets still gets its row (with NULL), other priorities
    are ignored, and no join or grouping shuffle is needed.
    """
    agg = t.agg(*_sla_by_priority_measures(priorities))
    return agg.select(
        _rows(
            *[
                F.struct(F.lit(p).alias("priority"), pct(f"_s{i}", f"_n{i}", 1).alias("sla_compliance_pct"))
                for i, p in enumerate(priorities)
            ]
        )
    )


SLA_BY_PRIORITY_SQL = f"""
WITH p(priority, ord) AS (VALUES ('Critical', 1), ('High', 2), ('Medium', 3), ('Low', 4)),
s AS (SELECT priority, COUNT(*) AS n, SUM(sla_met) AS m FROM tickets GROUP BY priority)
SELECT p.priority, {pct_sql("s.m", "s.n", 1)} AS sla_compliance_pct
FROM p LEFT JOIN s ON p.priority = s.priority
ORDER BY p.ord
"""


def validation_report(t: DataFrame) -> DataFrame:
    """All five checks as one table of eleven rows; nothing is dropped or repaired.

    Checks 1, 2, 4 and 5 come from a single aggregation pass; check 3 needs the
    key-only duplicate count.  The two one-row results are unioned, not joined.
    """
    allowed = list(ALLOWED_VALUES.items())
    wide = t.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(_missing(t, c)).alias(f"_m{i}") for i, c in enumerate(MISSING_COLUMNS)],
        *[F.count_if(invalid_value_predicate(c, v)).alias(f"_i{i}") for i, (c, v) in enumerate(allowed)],
        F.count_if(reversed_dates_predicate()).alias("_d"),
        *_sla_by_priority_measures(SLA_REPORT_PRIORITIES),
    )
    null_long = F.lit(None).cast("bigint")
    null_double = F.lit(None).cast("double")

    def row(no: int, ord_: int, name: str, subject: str, failed: Column, share: Column) -> Column:
        return F.struct(
            F.lit(no).alias("check_no"),
            F.lit(ord_).alias("_ord"),
            F.lit(name).alias("check_name"),
            F.lit(subject).alias("subject"),
            failed.alias("failed_rows"),
            share.alias("pct"),
        )

    structs = []
    for i, c in enumerate(MISSING_COLUMNS):
        structs.append(row(1, i, "missing_records", c, F.col(f"_m{i}"), pct(f"_m{i}", "_rows", 1)))
    for i, (c, _) in enumerate(allowed):
        structs.append(row(2, i, "invalid_values", c, F.col(f"_i{i}"), null_double))
    structs.append(row(4, 0, "date_order", "resolution_date", F.col("_d"), null_double))
    for i, p in enumerate(SLA_REPORT_PRIORITIES):
        structs.append(row(5, i, "sla_compliance", p, null_long, pct(f"_s{i}", f"_n{i}", 1)))
    counters = wide.select(_rows(*structs))
    dupes = check_duplicates(t).select(
        F.lit(3).alias("check_no"),
        F.lit(0).alias("_ord"),
        F.lit("duplicate_ids").alias("check_name"),
        F.lit("ticket_id").alias("subject"),
        F.col("duplicate_count").alias("failed_rows"),
        null_double.alias("pct"),
    )
    return (
        counters.unionByName(dupes)
        .orderBy("check_no", "_ord")
        .select(F.col("check_no").cast("int"), "check_name", "subject", "failed_rows", "pct")
    )


VALIDATION_REPORT_SQL = f"""
WITH s AS (
  SELECT COUNT(*) AS n,
         COUNT(*) FILTER (WHERE resolution_days IS NULL OR isnan(resolution_days)) AS m0,
         COUNT(*) FILTER (WHERE satisfaction_score IS NULL OR isnan(satisfaction_score)) AS m1,
         COUNT(*) FILTER (WHERE resolution_date IS NULL) AS m2,
         COUNT(*) FILTER (WHERE status IS NULL OR status NOT IN ('Resolved', 'Open', 'Escalated')) AS i0,
         COUNT(*) FILTER (WHERE priority IS NULL OR priority NOT IN ('Low', 'Medium', 'High', 'Critical')) AS i1,
         COUNT(*) FILTER (WHERE resolution_date < open_date) AS d
  FROM tickets
), k AS (
  SELECT SUM(c - 1) AS dup FROM (SELECT ticket_id, COUNT(*) AS c FROM tickets GROUP BY ticket_id)
), p AS (
  SELECT priority, COUNT(*) AS pn, SUM(sla_met) AS pm FROM tickets GROUP BY priority
), pl(priority, ord) AS (VALUES ('Critical', 1), ('High', 2), ('Medium', 3), ('Low', 4))
SELECT 1 AS check_no, 'missing_records' AS check_name, 'resolution_days' AS subject, m0 AS failed_rows,
       {pct_sql("m0", "n", 1)} AS pct FROM s
UNION ALL SELECT 1, 'missing_records', 'satisfaction_score', m1, {pct_sql("m1", "n", 1)} FROM s
UNION ALL SELECT 1, 'missing_records', 'resolution_date', m2, {pct_sql("m2", "n", 1)} FROM s
UNION ALL SELECT 2, 'invalid_values', 'status', i0, NULL FROM s
UNION ALL SELECT 2, 'invalid_values', 'priority', i1, NULL FROM s
UNION ALL SELECT 3, 'duplicate_ids', 'ticket_id', CAST(COALESCE(dup, 0) AS BIGINT), NULL FROM k
UNION ALL SELECT 4, 'date_order', 'resolution_date', d, NULL FROM s
UNION ALL SELECT 5, 'sla_compliance', pl.priority, NULL, {pct_sql("p.pm", "p.pn", 1)}
          FROM pl LEFT JOIN p ON pl.priority = p.priority
"""


def invalid_value_rows(t: DataFrame) -> DataFrame:
    """Ticket rows whose status or priority is outside the allowed lists, with a flag per column."""
    bad_status = not_in_list("status", VALID_STATUSES)
    bad_priority = not_in_list("priority", VALID_PRIORITIES)
    return t.where(bad_status | bad_priority).select(
        *TICKET_COLUMNS, bad_status.alias("bad_status"), bad_priority.alias("bad_priority")
    )


INVALID_VALUE_ROWS_SQL = """
SELECT *,
       status IS NULL OR status NOT IN ('Resolved', 'Open', 'Escalated') AS bad_status,
       priority IS NULL OR priority NOT IN ('Low', 'Medium', 'High', 'Critical') AS bad_priority
FROM tickets
WHERE status IS NULL OR status NOT IN ('Resolved', 'Open', 'Escalated')
   OR priority IS NULL OR priority NOT IN ('Low', 'Medium', 'High', 'Critical')
"""


def reversed_date_rows(t: DataFrame) -> DataFrame:
    """Ticket rows resolved before they were opened, with how many days apart."""
    return t.where(reversed_dates_predicate()).select(
        "ticket_id",
        "open_date",
        "resolution_date",
        "resolution_days",
        F.datediff("open_date", "resolution_date").alias("days_reversed"),
    )


REVERSED_DATE_ROWS_SQL = """
SELECT ticket_id, open_date, resolution_date, resolution_days,
       CAST(open_date - resolution_date AS INTEGER) AS days_reversed
FROM tickets
WHERE resolution_date < open_date
"""


def derived_column_audit(t: DataFrame, targets: DataFrame | dict[str, int] | None = None) -> DataFrame:
    """Rows whose stored resolution date, SLA target or SLA flag disagrees with the rules."""
    t = enrich.with_sla_target(t, targets, "_target")
    exp_date = enrich.resolution_date_expr(F.col("open_date"), F.col("resolution_days"))
    exp_target = F.col("_target")
    exp_met = enrich.sla_met_expr(F.col("resolution_days"), exp_target)
    checks = [
        ("resolution_date", exp_date),
        ("sla_target_days", exp_target),
        ("sla_met", exp_met),
    ]
    agg = t.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(~F.col(c).eqNullSafe(e)).alias(f"_x{i}") for i, (c, e) in enumerate(checks)],
    )
    return agg.select(
        _rows(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col("_rows").alias("rows_checked"),
                    F.col(f"_x{i}").alias("mismatch_count"),
                )
                for i, (c, _) in enumerate(checks)
            ]
        )
    )


DERIVED_COLUMN_AUDIT_SQL = """
WITH e AS (
  SELECT t.resolution_date AS d, t.sla_target_days AS g, t.sla_met AS m,
         CASE WHEN t.resolution_days IS NOT NULL AND NOT isnan(t.resolution_days) AND t.open_date IS NOT NULL
              THEN t.open_date + CAST(trunc(t.resolution_days) AS INTEGER) END AS ed,
         s.sla_target_days AS eg,
         CASE WHEN t.resolution_days IS NOT NULL AND NOT isnan(t.resolution_days) AND s.sla_target_days IS NOT NULL
                   AND t.resolution_days <= s.sla_target_days THEN 1 ELSE 0 END AS em
  FROM tickets t LEFT JOIN sla_targets s ON t.priority = s.priority
)
SELECT 'resolution_date' AS column_name, COUNT(*) AS rows_checked,
       COUNT(*) FILTER (WHERE d IS DISTINCT FROM ed) AS mismatch_count FROM e
UNION ALL SELECT 'sla_target_days', COUNT(*), COUNT(*) FILTER (WHERE g IS DISTINCT FROM eg) FROM e
UNION ALL SELECT 'sla_met', COUNT(*), COUNT(*) FILTER (WHERE m IS DISTINCT FROM em) FROM e
"""


def ticket_column_profile(t: DataFrame, many: int = MANY_VALUES) -> DataFrame:
    """Missing and exact distinct-value counts for every column.

    A first pass counts rows and missing values and estimates how many values
    each column has.  Columns with few are then counted together, where equal
    values collapse before any shuffle.  A column with more than ``many`` (ids)
    is counted on its own, dealt by value over as many tasks as its rows need,
    so that no task holds more values when the table grows.
    """
    cols = t.columns
    values = {c: nan_to_null(c) if _is_floating(t, c) else F.col(c) for c in cols}
    found = t.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(_missing(t, c)).alias(f"_m{i}") for i, c in enumerate(cols)],
        *[F.approx_count_distinct(values[c]).alias(f"_a{i}") for i, c in enumerate(cols)],
    ).first()

    def row(i: int, distinct: Column) -> Column:
        rows, missing = (F.lit(found[name]).cast("bigint") for name in ("_rows", f"_m{i}"))
        return F.struct(
            F.lit(cols[i]).alias("column_name"),
            rows.alias("rows"),
            missing.alias("missing_count"),
            distinct.alias("distinct_values"),
            pct(missing, rows, 1).alias("missing_pct"),
        )

    few = [i for i in range(len(cols)) if found[f"_a{i}"] <= many]
    parts = []
    if few:
        together = t.agg(*[F.count_distinct(values[cols[i]]).alias(f"_d{i}") for i in few])
        parts.append(together.select(_rows(*[row(i, F.col(f"_d{i}")) for i in few])))
    tasks = found["_rows"] // VALUES_PER_TASK + 1
    for i in sorted(set(range(len(cols))) - set(few)):
        own = t.select(values[cols[i]].alias("_value")).where(F.col("_value").isNotNull())
        distinct = own.repartition(tasks, "_value").agg(F.count_distinct("_value").alias("_d"))
        parts.append(distinct.select(_rows(row(i, F.col("_d")))))
    return reduce(DataFrame.unionByName, parts)


def _profile_sql() -> str:
    parts = []
    for c in TICKET_COLUMNS:
        floating = c in ("resolution_days", "satisfaction_score")
        miss = f"{c} IS NULL OR isnan({c})" if floating else f"{c} IS NULL"
        val = f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if floating else c
        parts.append(
            f"SELECT '{c}' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE {miss}) AS missing_count, "
            f"COUNT(DISTINCT {val}) AS distinct_values, "
            f"{pct_sql(f'COUNT(*) FILTER (WHERE {miss})', 'COUNT(*)', 1)} AS missing_pct FROM tickets"
        )
    return "\nUNION ALL\n".join(parts)


TICKET_COLUMN_PROFILE_SQL = _profile_sql()


def ticket_versions(t: DataFrame) -> DataFrame:
    """Distinct ticket rows with a non-NULL id and how often each is stored.

    Grouping on the whole row treats NULL as equal to NULL and NaN as equal to
    NaN; partial aggregation collapses repeated copies before the shuffle.
    """
    return t.where(F.col("ticket_id").isNotNull()).groupBy(*TICKET_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def repeated_ticket_versions(t: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """The ``ticket_versions`` of the ids that are stored more than once."""
    return ticket_versions(split_repeated(t, "ticket_id", repeated)[1])


def duplicate_ticket_ids(t: DataFrame) -> DataFrame:
    """Every non-NULL ticket id stored more than once, with its row and distinct-version counts."""
    return (
        repeated_ticket_versions(t)
        .groupBy("ticket_id")
        .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_versions"))
    )


DUPLICATE_TICKET_IDS_SQL = """
WITH v AS (
  SELECT ticket_id, department, category, priority, status, open_date, resolution_days, agent_id,
         satisfaction_score, resolution_date, sla_target_days, sla_met, COUNT(*) AS c
  FROM tickets WHERE ticket_id IS NOT NULL
  GROUP BY ALL
)
SELECT ticket_id, CAST(SUM(c) AS BIGINT) AS rows, COUNT(*) AS distinct_versions
FROM v GROUP BY ticket_id HAVING SUM(c) >= 2
"""


def conflicting_ticket_ids(t: DataFrame, versions: DataFrame | None = None) -> DataFrame:
    """Ids stored in two or more rows that differ in some column."""
    return (
        (versions if versions is not None else repeated_ticket_versions(t))
        .groupBy("ticket_id")
        .agg(F.count(F.lit(1)).alias("_versions"))
        .where(F.col("_versions") >= 2)
        .select("ticket_id", F.lit(True).alias("_conflict"))
    )


QUARANTINE_RULES = ("bad_priority", "bad_status", "conflicting_versions", "null_id", "reversed_dates")


def quarantine_invalid_tickets(t: DataFrame, versions: DataFrame | None = None) -> DataFrame:
    """Every ticket row that breaks a rule, repeats kept, with the sorted list of rules it breaks.

    Rules: ``null_id``; ``conflicting_versions`` (its id is stored in rows that
    differ); ``bad_status`` and ``bad_priority`` (outside the allowed lists,
    NULL included); ``reversed_dates``.  Exact repeats alone and missing
    values break no rule.  The conflicting ids are found among the ids stored
    more than once and looked up for every row.  ``versions`` (from
    ``repeated_ticket_versions``) may be passed in when it is already stored.
    """
    flagged = lookup_join(t, conflicting_ticket_ids(t, versions), "ticket_id")
    reasons = F.array_compact(
        F.array(
            F.when(not_in_list("priority", VALID_PRIORITIES), F.lit("bad_priority")),
            F.when(not_in_list("status", VALID_STATUSES), F.lit("bad_status")),
            F.when(F.col("_conflict"), F.lit("conflicting_versions")),
            F.when(F.col("ticket_id").isNull(), F.lit("null_id")),
            F.when(reversed_dates_predicate(), F.lit("reversed_dates")),
        )
    )
    return (
        flagged.select(*TICKET_COLUMNS, reasons.alias("reasons"))
        .where(F.size("reasons") > 0)
    )


QUARANTINE_INVALID_TICKETS_SQL = """
WITH v AS (
  SELECT DISTINCT ticket_id, department, category, priority, status, open_date, resolution_days, agent_id,
         satisfaction_score, resolution_date, sla_target_days, sla_met
  FROM tickets WHERE ticket_id IS NOT NULL
), c AS (
  SELECT ticket_id FROM v GROUP BY ticket_id HAVING COUNT(*) >= 2
), r AS (
  SELECT t.*,
         list_filter([
           CASE WHEN t.priority IS NULL OR t.priority NOT IN ('Low', 'Medium', 'High', 'Critical') THEN 'bad_priority' END,
           CASE WHEN t.status IS NULL OR t.status NOT IN ('Resolved', 'Open', 'Escalated') THEN 'bad_status' END,
           CASE WHEN c.ticket_id IS NOT NULL THEN 'conflicting_versions' END,
           CASE WHEN t.ticket_id IS NULL THEN 'null_id' END,
           CASE WHEN t.resolution_date < t.open_date THEN 'reversed_dates' END
         ], lambda x: x IS NOT NULL) AS reasons
  FROM tickets t LEFT JOIN c ON t.ticket_id = c.ticket_id
)
SELECT * FROM r WHERE len(reasons) > 0
"""


def clean_tickets(
    t: DataFrame, targets: DataFrame | dict[str, int] | None = None, versions: DataFrame | None = None
) -> DataFrame:
    """One trustworthy row per ticket: rows breaking a rule removed, repeats collapsed, SLA recomputed.

    An id is kept when it has exactly one distinct row and that row passes every
    rule.  Rows that are alone with their id stay where they are; only ids stored
    more than once have versions to count.  ``versions`` (from
    ``repeated_ticket_versions``) may be passed in when it is already stored.
    """
    once, more = split_repeated(t, "ticket_id", None if versions is None else versions.select("ticket_id").distinct())
    versions = versions if versions is not None else ticket_versions(more)
    per_id = Window.partitionBy("ticket_id")
    alike = versions.withColumn("_versions", F.count(F.lit(1)).over(per_id)).where(F.col("_versions") == 1)
    single = once.select(*TICKET_COLUMNS).unionByName(alike.select(*TICKET_COLUMNS))
    passing = single.where(
        ~not_in_list("status", VALID_STATUSES)
        & ~not_in_list("priority", VALID_PRIORITIES)
        & ~F.coalesce(reversed_dates_predicate(), F.lit(False))
    )
    return enrich.derive_sla_columns(passing, targets)


CLEAN_TICKETS_SQL = """
WITH v AS (
  SELECT DISTINCT ticket_id, department, category, priority, status, open_date, resolution_days, agent_id,
         satisfaction_score, resolution_date, sla_target_days, sla_met
  FROM tickets WHERE ticket_id IS NOT NULL
), one AS (
  SELECT * FROM v WHERE ticket_id IN (SELECT ticket_id FROM v GROUP BY ticket_id HAVING COUNT(*) = 1)
), ok AS (
  SELECT * FROM one
  WHERE status IN ('Resolved', 'Open', 'Escalated') AND priority IN ('Low', 'Medium', 'High', 'Critical')
    AND NOT COALESCE(resolution_date < open_date, FALSE)
)
SELECT o.ticket_id, o.department, o.category, o.priority, o.status, o.open_date,
       CASE WHEN isnan(o.resolution_days) THEN NULL ELSE o.resolution_days END AS resolution_days,
       o.agent_id,
       CASE WHEN isnan(o.satisfaction_score) THEN NULL ELSE o.satisfaction_score END AS satisfaction_score,
       CASE WHEN o.resolution_days IS NOT NULL AND NOT isnan(o.resolution_days) AND o.open_date IS NOT NULL
            THEN o.open_date + CAST(trunc(o.resolution_days) AS INTEGER) END AS resolution_date,
       s.sla_target_days,
       CASE WHEN o.resolution_days IS NOT NULL AND NOT isnan(o.resolution_days) AND s.sla_target_days IS NOT NULL
                 AND o.resolution_days <= s.sla_target_days THEN 1 ELSE 0 END AS sla_met
FROM ok o LEFT JOIN sla_targets s ON o.priority = s.priority
"""
