"""Building blocks for the DuckDB statements that restate each report.

The statements beside each report say, in plain SQL over the stored tables,
what the report must return; the test suite runs them in DuckDB and compares.
DuckDB rounds the binary value of a double (1.025 gives 1.02) while the
reports round the exact quotient (1.03), so every rounded measure is written
here in integer arithmetic, which is exact: for non-negative n and d,
``round(n / d, p)`` half away from zero is ``((2 * 10^p * n + d) // (2 * d)) / 10^p``.
Means are taken over values scaled to thousandths, which is exact for the
stored data (whole and half days, whole scores).
"""

from __future__ import annotations


def ratio_sql(n: str, d: str, places: int = 2, times: int = 1) -> str:
    """``round(times * n / d, places)`` half away from zero; NULL when d is 0."""
    scale = 10**places
    return (
        f"(CASE WHEN ({d}) > 0 THEN CAST((2 * {scale * times} * ({n}) + ({d})) // (2 * ({d})) AS DOUBLE)"
        f" / {scale} END)"
    )


def pct_sql(n: str, d: str, places: int = 2) -> str:
    """``round(100 * n / d, places)``."""
    return ratio_sql(n, d, places, times=100)


def present_sql(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT isnan({c}))"


def mean_sql(c: str, places: int = 2, where: str | None = None) -> str:
    """Rounded mean of the present values of ``c`` (optionally also meeting ``where``)."""
    cond = present_sql(c) if where is None else f"{present_sql(c)} AND ({where})"
    s = f"SUM(CASE WHEN {cond} THEN CAST(round({c} * 1000) AS BIGINT) END)"
    n = f"COUNT(*) FILTER (WHERE {cond})"
    return ratio_sql(s, f"1000 * {n}", places)


def month_sql(c: str) -> str:
    return f"strftime({c}, '%Y-%m')"
