"""Nearest vectors through a forest of sorted hash strings.

Each tree writes a vector as a string of bits, one for each of the tree's planes,
so that close vectors often share long prefixes.  A sorted array of the strings
serves as the tree: vectors under a prefix are one range of it.  A search
descends to the longest prefix that any tree shares with the query and then
ascends in all trees together until enough vectors stand under the prefixes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from deskpulse.llm.vector_blocks import VectorTable, blocks
from deskpulse.session import new_work_dir

TREES = 16
BITS = 32
SAMPLE_ROWS = 2000
CANDIDATE_SHARE = 0.7  # of a block's vectors, at least, that a search compares; vectors without clusters need this many
BLOCK_ROWS = 16_384


def fit_planes(sample: np.ndarray, trees: int = TREES, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Normals (trees, bits, dimensions) and offsets of planes midway between two sampled vectors."""
    a, b = sample[np.random.default_rng(seed).integers(0, len(sample), (2, trees, BITS))]
    return a - b, ((a - b) * (a + b) / 2).sum(axis=2)


def hash_strings(vectors: np.ndarray, normals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The hash string of each vector in each tree, as one whole number with the first bit highest."""
    weights = np.left_shift(np.uint64(1), np.arange(BITS, dtype=np.uint64)[::-1])
    return np.stack([((vectors @ n.T > o) * weights).sum(axis=1, dtype=np.uint64) for n, o in zip(normals, offsets)])


def hash_index(columns: dict[str, np.ndarray], planes: tuple[np.ndarray, np.ndarray]) -> dict[str, np.ndarray]:
    """A block's columns with each tree's sorted hash strings (``codes``) and the vectors that they belong to (``order``)."""
    codes = hash_strings(columns["vector"], *planes)
    order = np.argsort(codes, axis=1, kind="stable")
    return columns | {"order": order.astype(np.int32), "codes": np.take_along_axis(codes, order, axis=1)}


def search(index: dict[str, np.ndarray], asked: dict[str, np.ndarray], planes: tuple[np.ndarray, np.ndarray], k: int, share: float = CANDIDATE_SHARE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, id and distance of up to ``k`` nearest vectors found for each of the asking rows."""
    vectors, ids, rows, codes, order = (index[name] for name in ("vector", "id", "row", "codes", "order"))
    queries, wanted = asked["vector"], hash_strings(asked["vector"], *planes)
    # The range under the query's prefix of every length, in every tree.
    first, last = np.empty((2, BITS + 1, len(codes), len(queries)), dtype=np.int64)
    for rest in range(BITS + 1):
        low = wanted >> np.uint64(rest) << np.uint64(rest)
        for tree, sorted_codes in enumerate(codes):
            first[rest, tree] = np.searchsorted(sorted_codes, low[tree])
            last[rest, tree] = np.searchsorted(sorted_codes, low[tree] + np.uint64((1 << rest) - 1), side="right")
    reached = (last - first).sum(axis=1)
    # The query's own row is no neighbour, so k others must be reached besides it.
    enough, taken, found = min(max(math.ceil(share * len(vectors)), k + 1), len(vectors)), np.zeros(len(vectors), dtype=bool), []
    for q in range(len(queries)):
        rest = int(np.argmax(reached[:, q] >= enough))
        while True:
            for tree, own in enumerate(order):
                taken[own[first[rest, tree, q] : last[rest, tree, q]]] = True
            if rest == BITS or taken.sum() >= enough:
                break
            rest += 1
        under = np.flatnonzero(taken)
        taken[under] = False
        under = under[rows[under] != asked["row"][q]]
        apart = np.sqrt(((vectors[under] - queries[q]) ** 2).sum(axis=1))
        if len(under) > k:
            close = apart <= np.partition(apart, k - 1)[k - 1]
            under, apart = under[close], apart[close]
        best = np.lexsort((ids[under], apart))[:k]
        found.append((np.full(len(best), q), ids[under[best]], apart[best]))
    return tuple(map(np.concatenate, zip(*found)))


def nearest(vectors: DataFrame, queries: F.Column, k: int = 10, share: float = CANDIDATE_SHARE, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors found for each row where ``queries`` holds: query_id, rank, ``id_column``, score.

    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller id.  The planes are fitted on at most ``SAMPLE_ROWS`` rows; every row is
    indexed, in a block of bounded size with its own trees.

    Null ids and vectors take no part, nor do vectors that are all zero, hold a
    null or non-finite component, or differ in length from most others.  Rows
    that repeat an id are different rows: each can ask, and find the others.
    """
    spark, folder = vectors.sparkSession, new_work_dir(vectors.sparkSession, "nearest")
    table = VectorTable(vectors, folder, queries, id_column, vector_column)
    table.keep(F.exists("vector", lambda x: x != 0))
    schema = f"query_id long, rank int, {id_column} long, score double"
    if not table.asking:
        return spark.createDataFrame([], schema)
    sample = table.rows.orderBy(F.xxhash64("row"), "row").limit(SAMPLE_ROWS).select("vector").toArrow()["vector"].combine_chunks()
    planes = fit_planes(sample.flatten().to_numpy().reshape(-1, table.size))
    trees = table.indexed(lambda columns: hash_index(columns, planes), BLOCK_ROWS)

    for part, asked in enumerate(table.queries()):
        sent = spark.sparkContext.broadcast((asked, planes))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            asked, planes = sent.value
            best = (np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0))
            for index in blocks(batches):
                query, ids, score = map(np.concatenate, zip(best, search(index, asked, planes, k, share)))
                order = np.lexsort((ids, score, query))
                place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
                best = tuple(values[order[place < k]] for values in (query, ids, score))
            yield pa.RecordBatch.from_arrays([*map(pa.array, (best[0], asked["id"][best[0]], best[1], best[2]))], ["query", "query_id", "id", "score"])

        found = trees.mapInArrow(run, "query long, query_id long, id long, score double")
        rank = F.row_number().over(Window.partitionBy("query").orderBy("score", "id"))
        found = found.withColumn("rank", rank).where(F.col("rank") <= k)
        found.select("query_id", "rank", F.col("id").alias(id_column), "score").write.parquet(f"{folder}/found/part={part}")
    return spark.read.schema(schema).parquet(f"{folder}/found").select("query_id", "rank", id_column, "score")
