"""Repair of misspelt ticket values that differ from a known one only in case or outer white space."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.operators.enrich import derive_sla_columns
from deskpulse.operators.joins import lookup_join
from deskpulse.schema import CATEGORIES, DEPARTMENTS, VALID_PRIORITIES, VALID_STATUSES

KNOWN_VALUES = {"department": DEPARTMENTS, "category": CATEGORIES, "priority": VALID_PRIORITIES, "status": VALID_STATUSES}


def spelling_key(value: Column) -> Column:
    """The value without white space of any kind (Unicode's included) at its ends, A to Z in lower case."""
    bare = F.regexp_replace(value, r"(?U)^\s+|(?<!\s)\s+\z", "")
    return F.translate(bare, string.ascii_uppercase, string.ascii_lowercase)


def repair_ticket_values(t: DataFrame, a: DataFrame, targets: DataFrame | dict[str, int] | None = None) -> DataFrame:
    """Every ticket row with repaired values, recomputed SLA columns and the sorted names of the ``repaired`` columns.

    A value is replaced when exactly one known value has the same spelling
    key; all others, NULL included, stay as stored.  Agent ids are matched by a
    join that broadcasts the agents only once they are counted.
    """
    ids = (
        a.where("agent_id IS NOT NULL")
        .groupBy(spelling_key(F.col("agent_id")).alias("_key"))
        .agg(F.min("agent_id").alias("_agent"), F.max("agent_id").alias("_other"))
        .where("_agent = _other")
        .drop("_other")
    )
    matched = lookup_join(t.withColumn("_key", spelling_key(F.col("agent_id"))), ids, "_key")
    new = {"agent_id": F.coalesce("_agent", "agent_id")}
    for column, known in KNOWN_VALUES.items():
        spellings = F.create_map(*[x for v in known for x in (F.lit(v.lower()), F.lit(v))])
        new[column] = F.coalesce(F.try_element_at(spellings, spelling_key(F.col(column))), F.col(column))
    names = F.array_compact(F.array(*[F.when(new[c] != F.col(c), F.lit(c)) for c in sorted(new)]))
    return derive_sla_columns(matched.withColumns({"repaired": names, **new}), targets, also=("repaired",))
