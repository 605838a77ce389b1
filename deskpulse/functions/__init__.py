"""Shared Column expressions."""

from deskpulse.functions.measures import (
    count_eq,
    is_missing,
    is_present,
    month_of,
    nan_to_null,
    not_in_list,
    pct,
    rounded_mean,
    rounded_ratio,
)

__all__ = [
    "count_eq",
    "is_missing",
    "is_present",
    "month_of",
    "nan_to_null",
    "not_in_list",
    "pct",
    "rounded_mean",
    "rounded_ratio",
]
