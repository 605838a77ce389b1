"""Near-duplicate documents by circulant MinHash with exact verification.

Signatures come from two permutations only: the first places a shingle on a
circle, the second gives every place a rank, and the k-th coordinate reads that
second permutation shifted by k.  A shingle's coordinates are therefore one
contiguous slice of a fixed table.  Bands of the signature propose groups;
links are confirmed on the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from deskpulse.llm import words
from deskpulse.llm.components import connected_components
from deskpulse.session import new_work_dir

CIRCLE_BITS = 21
BAND_ROWS = 7
MISSED_LINKS = 1e-5
BLOCK_SHINGLES = 1_000_000

_tables: dict[int, np.ndarray] = {}


def band_count(percent: int, rows: int = BAND_ROWS, missed: float = MISSED_LINKS) -> int:
    """Bands needed so that a pair exactly at the threshold shares none with probability ``missed``."""
    return math.ceil(math.log(missed) / math.log(1 - (percent / 100) ** rows))


def _shifted_ranks(width: int) -> np.ndarray:
    """Row p holds the second permutation at p, p + 1, ..., p + width - 1 around the circle (a view, not a copy)."""
    if width not in _tables:
        ranks = np.random.default_rng(11).permutation(1 << CIRCLE_BITS).astype(np.uint32)
        _tables[width] = np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[: width - 1]]), width)
    return _tables[width]


def signature(shingles: np.ndarray, width: int) -> np.ndarray:
    """The smallest shifted rank over all shingles, for each of ``width`` shifts."""
    places = (words.mix(shingles) >> np.uint64(64 - CIRCLE_BITS)).astype(np.int64)
    table = _shifted_ranks(width)
    return np.min([table[places[i : i + 2048]].min(axis=0) for i in range(0, len(places), 2048)], axis=0)


def _profiles(size: int, bands: int) -> callable:
    steps = words.mix(np.arange(1, BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    salt = words.mix(np.arange(1000, 1000 + bands, dtype=np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                hashed, bounds = words.hash_words(*words.text_buffer(part.column(1)))
                sets, ends = words.distinct(*words.shingle(hashed, bounds, size))
                sums, keys = np.zeros((2, part.num_rows), dtype=np.uint64), []
                for i, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
                    if a == b:
                        keys.append(None)
                        continue
                    own = sets[a:b]
                    sums[0, i], sums[1, i] = own.sum(), words.mix(own ^ np.uint64(0x5BD1E995)).sum()
                    low = signature(own, bands * BAND_ROWS).reshape(bands, BAND_ROWS).astype(np.uint64)
                    keys.append(words.mix((low * steps).sum(axis=1) ^ salt).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(ends)), pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)), pa.array(keys, pa.list_(pa.int64()))],
                    ["id", "n_shingles", "set_a", "set_b", "bands"],
                )

    return run


def link_sets(shingles: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """For every set the index of its group's first member, groups being joined by similarities >= percent.

    Walks outwards from one set at a time and compares it only with sets that
    no group has taken yet, so a tight group of n copies costs about n
    comparisons, not n squared.
    """
    count = len(bounds) - 1
    group = np.full(count, -1)
    _, ids = np.unique(shingles, return_inverse=True)
    sizes = np.diff(bounds)
    marked = np.zeros(len(shingles) + 1, dtype=np.int32)
    left, left_ids = np.arange(count), ids
    for first in range(count):
        if group[first] >= 0:
            continue
        group[first], todo = first, [first]
        while todo:
            at = todo.pop()
            free = group[left] < 0
            if free.sum() < 0.7 * len(left):
                left_ids = left_ids[np.repeat(free, sizes[left])]
                left = left[free]
                free = free[free]
            if not len(left):
                break
            own = ids[bounds[at] : bounds[at + 1]]
            marked[own] = 1
            shared = np.add.reduceat(marked[left_ids], np.concatenate([[0], np.cumsum(sizes[left])[:-1]]))
            marked[own] = 0
            new = left[free & (100 * shared >= percent * (sizes[left] + len(own) - shared))]
            group[new] = first
            todo.extend(new.tolist())
    return group


def _verified(size: int, percent: int) -> callable:
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cluster", "ascending"), ("id", "ascending")])
        ids, clusters = table["id"].to_numpy(), table["cluster"].to_numpy()
        sets, ends = words.distinct(*words.shingle(*words.hash_words(*words.text_buffer(table["text"])), size))
        cuts = np.flatnonzero(np.concatenate([[True], clusters[1:] != clusters[:-1], [True]]))
        first = np.empty_like(ids)
        for a, b in zip(cuts[:-1], cuts[1:]):
            own = sets[ends[a] : ends[b]]
            first[a:b] = ids[a + link_sets(own, ends[a : b + 1] - ends[a], percent)]
        return pa.table({"node": ids, "to": first})

    return run


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column``, ``n_shingles``, ``component_id``, ``kept`` for every row of ``docs``.

    Two texts are linked where their sets of ``size``-word shingles share at
    least ``percent`` per cent of their union; ``component_id`` is the smallest
    id that links lead to, and ``kept`` marks the row that carries it.  Ids are
    whole numbers.

    Null and empty texts have no shingles and are linked with nothing.  Equal
    sets are one class from the start.  Rows that repeat an id and its text share
    a verdict.  A row with a null id never represents a group: it has a null
    ``component_id`` and is kept when its text has no copy under another id.
    Other columns of ``docs`` are ignored.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "near_duplicates")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    made = texts.mapInArrow(_profiles(size, band_count(percent)), "id long, n_shingles long, set_a long, set_b long, bands array<long>")
    made.write.parquet(f"{folder}/profiles")
    profiles = spark.read.parquet(f"{folder}/profiles")
    same = ["n_shingles", "set_a", "set_b"]

    # One representative for each set; only representatives are compared.
    classes = profiles.where("n_shingles > 0 and id is not null").groupBy(same).agg(F.min("id").alias("first"), F.any_value("bands").alias("bands"))
    classes.write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    keys = classes.select(F.col("first").alias("node"), F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("node").alias("to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    proposed = connected_components(keys.join(shared, "key").select("node", "to"))

    # Proposed clusters are compared in blocks of bounded size; a cluster
    # beyond one block is compared as every pair of its blocks.
    members = proposed.join(classes.select(F.col("first").alias("node"), "n_shingles"), "node")
    members.write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    sizes = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    total = members.agg(F.sum("n_shingles")).first()[0] or 0
    shares = max(1, math.ceil(4 * total / BLOCK_SHINGLES))
    placed = (
        members.join(sizes, "component")
        .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")))
        .withColumn("other", F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(F.array_except(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), F.array("own")))))
        .withColumn("share", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(shares))).otherwise(F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other"))))
        .select(F.col("node").alias("id"), F.col("component").alias("cluster"), "share")
    )
    # The same plan at every size: the texts are shuffled, no list of ids is broadcast.
    links = texts.join(placed.hint("merge"), "id").groupBy("share").applyInArrow(_verified(size, percent), "node long, to long")
    confirmed = connected_components(links)

    groups = classes.join(confirmed.withColumnRenamed("node", "first"), "first", "left").select(*same, F.coalesce("component", "first").alias("component_id"))
    result = profiles.drop("bands").join(groups, same, "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return result.select(
        F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
        F.when(F.col("id").isNull(), F.col("component_id").isNull()).otherwise(F.col("id") == component).alias("kept"),
    )


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80, text_column: str = "text") -> DataFrame:
    """One row of each group of near copies in ``docs``, unchanged, and all rows that have none.

    Rows count by themselves, whatever their ids: of equal rows one stays.  Null
    and empty texts have no copies, so all of them stay.
    """
    spark, folder, number = docs.sparkSession, new_work_dir(docs.sparkSession, "numbered"), "row"
    while number in docs.columns:
        number += "_"
    docs.withColumn(number, F.monotonically_increasing_id()).write.parquet(folder)
    numbered = spark.read.parquet(folder)
    copies = near_duplicates(numbered, size, percent, number, text_column).where("not kept")
    return numbered.join(copies.select(number).hint("merge"), number, "left_anti").select(docs.columns)
