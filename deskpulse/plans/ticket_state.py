"""A stored ticket state that each new update feed changes in place.

Everything is kept in buckets by ticket id: the tickets as they started, all
updates seen, the merged state, and the updates that match no ticket.  A feed
rewrites only the buckets that it brings something new to.  Buckets follow
Spark's own partitioning by ticket id, so rows joined by id are written as they
are, without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.operators import updates
from deskpulse.operators.joins import repeated_keys
from deskpulse.plans.outputs import store
from deskpulse.schema import UPDATE_SCHEMA

BUCKETS = 64  # for some hundred million tickets; more make each rewrite smaller

_START = "ticket_id string, status string, resolution_days double, satisfaction_score double"
_STATE = f"{_START}, updates_applied bigint, last_updated_at timestamp"
_UPDATES = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in UPDATE_SCHEMA)


def _bucket(buckets: int) -> Column:
    return F.pmod(F.hash("ticket_id"), F.lit(buckets)).cast("int")


def _write(rows: DataFrame, path: str, buckets: int, replace: str) -> None:
    """Write rows by bucket; ``replace`` is 'static' for the whole table or 'dynamic' for the buckets in ``rows``."""
    (
        rows.repartition(buckets, "ticket_id").withColumn("bucket", _bucket(buckets)).write.mode("overwrite")
        .option("partitionOverwriteMode", replace).partitionBy("bucket").parquet(path)
    )


def _read(spark: SparkSession, path: str, columns: str, only: list[int] | None = None) -> DataFrame:
    stored = spark.read.schema(f"{columns}, bucket int").parquet(path)
    return (stored if only is None else stored.where(F.col("bucket").isin(only))).drop("bucket")


def _settle(start: DataFrame, seen: DataFrame, out_dir: str, buckets: int, replace: str) -> None:
    """Write the merged state and the updates that match no ticket."""
    start, seen = start.repartition(buckets, "ticket_id"), seen.repartition(buckets, "ticket_id")
    _write(updates.merge_updates(start, updates.latest_update_values(seen)), f"{out_dir}/ticket_state", buckets, replace)
    unmatched = seen.join(start.select("ticket_id"), "ticket_id", "left_anti")
    _write(unmatched, f"{out_dir}/orphan_updates", buckets, replace)


def _store_layout(spark: SparkSession, out_dir: str, buckets: int | None) -> None:
    store(spark.range(1).select(F.lit(buckets).cast("int").alias("id_buckets")), f"{out_dir}/layout")


def ticket_state(spark: SparkSession, out_dir: str) -> DataFrame:
    """The stored state: one row per ticket id."""
    return _read(spark, f"{out_dir}/ticket_state", _STATE)


def store_ticket_state(t: DataFrame, u: DataFrame, out_dir: str, buckets: int = BUCKETS) -> DataFrame:
    """Start a stored state from tickets and a first feed, replacing what ``out_dir`` has; return the state.

    Updates that match no ticket are stored whole under ``orphan_updates``.  Until
    all is written, the layout names no buckets and further feeds are refused.
    """
    spark = t.sparkSession
    _store_layout(spark, out_dir, None)
    repeated = store(repeated_keys(t, "ticket_id"), f"{out_dir}/repeated_ids")
    start = updates.base_ticket_rows(t, repeated=repeated).select("ticket_id", *updates.MERGED_FIELDS)
    _write(start, f"{out_dir}/tickets", buckets, "static")
    _write(u.select(*UPDATE_SCHEMA.names).repartition(buckets, "ticket_id").distinct(), f"{out_dir}/updates", buckets, "static")
    _settle(_read(spark, f"{out_dir}/tickets", _START), _read(spark, f"{out_dir}/updates", _UPDATES), out_dir, buckets, "static")
    _store_layout(spark, out_dir, buckets)
    return ticket_state(spark, out_dir)


def upsert_ticket_updates(u: DataFrame, out_dir: str) -> DataFrame:
    """Apply a further feed to the stored state and return it; updates seen before change nothing.

    The updates seen are written last: after a stop in between, the same feed
    still counts as new and writes the same rows again.
    """
    spark = u.sparkSession
    buckets = spark.read.parquet(f"{out_dir}/layout").first().asDict().get("id_buckets")
    if buckets is None:
        raise RuntimeError(f"{out_dir} holds no complete ticket state of this version; store it again with store_ticket_state")

    def touched(feed: DataFrame) -> list[int]:
        return [row[0] for row in feed.select(_bucket(buckets)).distinct().collect()]

    feed = u.select(*UPDATE_SCHEMA.names)
    new = store(feed.subtract(_read(spark, f"{out_dir}/updates", _UPDATES, touched(feed))), f"{out_dir}/new_updates")
    changed = touched(new)
    if changed:
        seen = _read(spark, f"{out_dir}/updates", _UPDATES, changed).unionByName(new)
        _settle(_read(spark, f"{out_dir}/tickets", _START, changed), seen, out_dir, buckets, "dynamic")
        _write(seen, f"{out_dir}/updates", buckets, "dynamic")
    return ticket_state(spark, out_dir)
