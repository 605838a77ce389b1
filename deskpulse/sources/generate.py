"""Reproducible synthetic ticket and agent tables of any size, generated by Spark.

Every random draw is a hash of (seed, table, row number, draw number), so the
same arguments give the same rows on any cluster and any partitioning, and
rows are produced in parallel by ``spark.range`` without a driver-side loop.
Distributions follow the ticket model: uniform departments, categories,
priorities and agents; status Resolved 60%, Open 20%, Escalated 20%; whole
resolution days 1-30 missing 20% of the time; whole scores 1-5 missing 30%
of the time; open dates uniform over the two years before ``as_of``; SLA
columns derived by the business rules.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.operators import enrich
from deskpulse.schema import CATEGORIES, DEPARTMENTS, SENIORITIES, TICKET_COLUMNS, VALID_PRIORITIES

# Made-up name parts for generated agents.
FIRST_NAMES = ["Ada", "Bruno", "Chloe", "Dario", "Elif", "Femi", "Greta", "Hiro", "Ines", "Jonas",
               "Kira", "Luca", "Mina", "Nils", "Omar", "Priya", "Quinn", "Rosa", "Sven", "Tara"]
LAST_NAMES = ["Abara", "Berg", "Costa", "Dahl", "Ekman", "Fischer", "Garcia", "Holm", "Ivanova", "Jensen",
              "Kato", "Lindqvist", "Moreau", "Novak", "Okafor", "Petrov", "Quist", "Rossi", "Sato", "Tanaka"]
# Status draw: three in five Resolved, one Open, one Escalated.
STATUS_WEIGHTS = ["Resolved", "Resolved", "Resolved", "Open", "Escalated"]


def _draw(seed: int, table: str, row: Column, k: int, modulus: int) -> Column:
    """Uniform integer in [0, modulus) for draw ``k`` of ``row``."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(table), row, F.lit(k)), F.lit(modulus))


def _pick(seed: int, table: str, row: Column, k: int, values: list[str]) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (_draw(seed, table, row, k, len(values)) + 1).cast("int"))


def generate_tickets(
    spark: SparkSession,
    as_of: str | dt.date,
    n: int = 10_000,
    n_agents: int = 50,
    seed: int = 42,
    partitions: int | None = None,
) -> DataFrame:
    """``n`` tickets opened over the two years before ``as_of``, with derived SLA columns."""
    end = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    start = end - dt.timedelta(days=730)
    span = (end - start).days  # open dates from start to the day before as_of
    ids = spark.range(1, n + 1, numPartitions=partitions) if partitions else spark.range(1, n + 1)
    i = F.col("id")
    base = ids.select(
        F.format_string("TKT_%05d", i).alias("ticket_id"),
        _pick(seed, "tickets", i, 0, DEPARTMENTS).alias("department"),
        _pick(seed, "tickets", i, 1, CATEGORIES).alias("category"),
        _pick(seed, "tickets", i, 2, VALID_PRIORITIES).alias("priority"),
        _pick(seed, "tickets", i, 3, STATUS_WEIGHTS).alias("status"),
        F.date_add(F.lit(start), _draw(seed, "tickets", i, 4, span).cast("int")).alias("open_date"),
        F.when(_draw(seed, "tickets", i, 5, 10) >= 2, (_draw(seed, "tickets", i, 6, 30) + 1).cast("double"))
        .alias("resolution_days"),
        F.format_string("AGT_%03d", _draw(seed, "tickets", i, 7, n_agents) + 1).alias("agent_id"),
        F.when(_draw(seed, "tickets", i, 8, 10) >= 3, (_draw(seed, "tickets", i, 9, 5) + 1).cast("double"))
        .alias("satisfaction_score"),
    )
    return enrich.with_sla_met(enrich.with_sla_target(enrich.with_resolution_date(base))).select(*TICKET_COLUMNS)


def generate_agents(
    spark: SparkSession, as_of: str | dt.date, n: int = 50, seed: int = 42, partitions: int | None = None
) -> DataFrame:
    """``n`` agents with made-up names, a home department, a hire date in the five years before ``as_of``."""
    end = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    ids = spark.range(1, n + 1, numPartitions=partitions) if partitions else spark.range(1, n + 1)
    i = F.col("id")
    return ids.select(
        F.format_string("AGT_%03d", i).alias("agent_id"),
        F.concat_ws(" ", _pick(seed, "agents", i, 0, FIRST_NAMES), _pick(seed, "agents", i, 1, LAST_NAMES))
        .alias("agent_name"),
        _pick(seed, "agents", i, 2, DEPARTMENTS).alias("department"),
        F.date_sub(F.lit(end), _draw(seed, "agents", i, 3, 5 * 365).cast("int")).alias("hire_date"),
        _pick(seed, "agents", i, 4, SENIORITIES).alias("seniority"),
    )
