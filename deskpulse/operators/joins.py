"""Join and ranking helpers that stay safe when one key holds a large share of rows.

``lookup_join`` attaches dimension columns (unique key on the dimension side)
to every row of a fact table:

* a dimension proven small by a row count is broadcast, so the fact table is
  never shuffled;
* otherwise rows with a NULL key skip the join (they cannot match), keys that
  carry more than ``hot_share`` of the fact rows are joined against a
  broadcast of just their dimension rows (at most ``1 / hot_share`` of them),
  and only the remaining, evenly spread keys go through a shuffled join.

``top_k_per_group`` ranks within groups that may be very large (a department
with a billion agents) by first keeping the top ``k`` inside salted
sub-groups, so no single task ranks a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
DEFAULT_HOT_SHARE = 0.01


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; a plain count, which sends one number from each task."""
    return df.count() <= max_rows


def hot_keys(fact: DataFrame, key: str, hot_share: float = DEFAULT_HOT_SHARE) -> list:
    """Non-NULL keys holding more than ``hot_share`` of the fact rows.

    Two passes over the key column, both inside the JVM and without a shuffle:
    Spark's frequent-items sketch proposes at most ``1 / hot_share``
    candidates (every hot key among them, possibly a few others), then one
    global aggregation counts the rows of each candidate exactly.
    """
    keyed = fact.where(F.col(key).isNotNull()).select(key)
    found = keyed.stat.freqItems([key], hot_share).first()
    candidates = [v for v in (found[0] if found else []) if v is not None]
    if not candidates:
        return []
    counts = keyed.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col(key) == F.lit(c)).alias(f"_c{i}") for i, c in enumerate(candidates)],
    ).first()
    total = counts["_total"]
    return [c for i, c in enumerate(candidates) if counts[f"_c{i}"] > hot_share * total]


def lookup_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "left",
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    hot_share: float = DEFAULT_HOT_SHARE,
) -> DataFrame:
    """Join ``dim`` (unique on ``key``) onto every row of ``fact``; ``how`` is 'left' or 'inner'."""
    if how not in ("left", "inner"):
        raise ValueError("lookup_join supports 'left' and 'inner'")
    if row_count_at_most(dim, max_broadcast_rows):
        return fact.join(F.broadcast(dim), on=key, how=how)

    dim_cols = [c for c in dim.columns if c != key]
    null_side = fact.where(F.col(key).isNull())
    if how == "left":
        types = dict(dim.dtypes)
        null_part = null_side.select(*fact.columns, *[F.lit(None).cast(types[c]).alias(c) for c in dim_cols])
    else:
        null_part = None

    keyed = fact.where(F.col(key).isNotNull())
    hot = hot_keys(keyed, key, hot_share)
    # The hot keys' dimension rows are broadcast only once counted (the key is
    # meant to be unique there, which bounds them by the number of hot keys).
    if hot and row_count_at_most(dim.where(F.col(key).isin(hot)), max(len(hot), 1) * 4):
        is_hot: Column = F.col(key).isin(hot)
        hot_part = keyed.where(is_hot).join(F.broadcast(dim.where(is_hot)), on=key, how=how)
        cold_part = keyed.where(~is_hot).join(dim.where(~is_hot), on=key, how=how)
        joined = hot_part.unionByName(cold_part)
    else:
        joined = keyed.join(dim, on=key, how=how)
    out_cols = [key] + [c for c in fact.columns if c != key] + dim_cols
    joined = joined.select(*out_cols)
    if null_part is not None:
        joined = joined.unionByName(null_part.select(*out_cols))
    return joined


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    salt_col: str | None = None,
    salt_buckets: int = 64,
) -> DataFrame:
    """The first ``k`` rows of each group under ``order`` (a total order), numbered from 1.

    Rows are first ranked within (group, salt) sub-groups and cut to ``k``;
    the survivors (at most ``k * salt_buckets`` per group) are ranked again
    per group.  ``order`` must end in a unique column so ranks have no ties.
    """
    salt = F.pmod(F.xxhash64(F.col(salt_col) if salt_col else F.struct(*df.columns)), F.lit(salt_buckets))
    local = Window.partitionBy(*group_cols, salt).orderBy(*order)
    candidates = df.withColumn("_local", F.row_number().over(local)).where(F.col("_local") <= k).drop("_local")
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return candidates.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)


def keep_matching(
    df: DataFrame,
    keys: DataFrame,
    key: str,
    keep: bool = True,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Rows of ``df`` whose ``key`` is (``keep``) or is not in the distinct ``keys``.

    When the key set is proven small it is broadcast, so ``df`` is filtered in
    place without a shuffle; otherwise both sides are shuffled on the key and
    adaptive execution splits a hot key's partition.
    """
    raw_keys = keys.select(key).where(F.col(key).isNotNull())
    distinct_keys = raw_keys.distinct()
    how = "left_semi" if keep else "left_anti"
    # Bounding the raw key rows bounds the distinct keys without computing them twice.
    if row_count_at_most(raw_keys, max_broadcast_rows):
        return df.join(F.broadcast(distinct_keys), on=key, how=how)
    return df.join(distinct_keys, on=key, how=how)


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """The non-NULL values of ``key`` that two or more rows hold; only the key column is shuffled."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(key)


def split_repeated(
    df: DataFrame, key: str, repeated: DataFrame | None = None, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS
) -> tuple[DataFrame, DataFrame]:
    """The rows that are alone with their ``key``, and the rows that share it; a NULL key is in neither.

    Where few keys repeat they are broadcast, and whole rows stay where they
    are.  ``repeated`` (from ``repeated_keys``) may be passed in when it is stored.
    """
    repeated = repeated_keys(df, key) if repeated is None else repeated
    if row_count_at_most(repeated, max_broadcast_rows):
        repeated = F.broadcast(repeated)
    keyed = df.where(F.col(key).isNotNull())
    return keyed.join(repeated, on=key, how="left_anti"), keyed.join(repeated, on=key, how="left_semi")


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number rows 1..n in ``order`` without moving them all into one task.

    The frame is range-partitioned and sorted, checkpointed so that every later
    read sees the same partitions, and each row's rank is its position inside
    its partition plus the row count of the partitions before it (a table of
    one row per partition).
    """
    ordered = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    ).checkpoint(eager=True)
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    position = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (
        ordered.join(F.broadcast(offsets), on="_pid", how="inner")
        .withColumn(rank_col, (F.coalesce(F.col("_offset"), F.lit(0)) + position + 1).cast("bigint"))
        .drop("_pid", "_mid", "_offset")
    )
