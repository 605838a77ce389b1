"""Measures shared by every report, defined once as Column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and aggregate partially before any shuffle.

Rounding: ``F.round`` on a double rounds half away from zero on the shortest
decimal form of the value, so a quotient of two whole numbers rounds as its
exact value would (41/40 gives 1.03).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: ColumnOrName) -> Column:
    """NaN becomes NULL; Spark would otherwise count NaN and let it poison means."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def is_missing(c: ColumnOrName, floating: bool = False) -> Column:
    """True for NULL, and for NaN when ``floating``."""
    c = _col(c)
    return (c.isNull() | F.isnan(c)) if floating else c.isNull()


def is_present(c: ColumnOrName, floating: bool = True) -> Column:
    """True when a value is there: not NULL, and not NaN for a double."""
    c = _col(c)
    return (c.isNotNull() & ~F.isnan(c)) if floating else c.isNotNull()


def count_eq(c: ColumnOrName, value: str) -> Column:
    """Rows whose value equals ``value`` exactly (NULL never does)."""
    return F.count_if(_col(c) == F.lit(value))


def not_in_list(c: ColumnOrName, values: list[str]) -> Column:
    """True when the value is not exactly one of ``values``; NULL counts as outside."""
    return ~F.coalesce(_col(c).isin(values), F.lit(False))


def pct(numerator: ColumnOrName, denominator: ColumnOrName, scale: int = 2) -> Column:
    """100 * n / d rounded half away from zero; NULL when d is 0 or NULL."""
    return F.round(F.try_divide(F.lit(100.0) * _col(numerator), _col(denominator)), scale)


def rounded_ratio(numerator: ColumnOrName, denominator: ColumnOrName, scale: int = 2) -> Column:
    """n / d rounded half away from zero; NULL when d is 0 or NULL."""
    return F.round(F.try_divide(_col(numerator).cast("double"), _col(denominator)), scale)


def rounded_mean(c: ColumnOrName, scale: int = 2) -> Column:
    """Mean of the present values (NULL and NaN skipped), rounded; NULL if none."""
    return F.round(F.avg(nan_to_null(c)), scale)


def month_of(c: ColumnOrName) -> Column:
    """``yyyy-MM`` label of a date; NULL stays NULL."""
    return F.date_format(_col(c), "yyyy-MM")
