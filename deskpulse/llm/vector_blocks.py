"""Vectors dealt into blocks of bounded size, each indexed and stored once, then searched by blocks of queries.

Only queries travel: a block of them, whose size is bounded, is sent to all
tasks, and each task keeps its best answers over all the blocks that it reads.
"""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

QUERY_ROWS = 20_000  # queries sent to all tasks at once


class VectorTable:
    """The usable rows of a table of vectors, stored with a number for each: ``row``, ``id``, ``vector``, ``asks`` and more columns.

    Left out are null ids and vectors, vectors with null or non-finite
    components, and those whose length differs from most others.
    """

    def __init__(self, vectors: DataFrame, folder: str, queries: F.Column, id_column: str, vector_column: str, **more: F.Column):
        rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks"), *(c.alias(name) for name, c in more.items()))
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        rows = rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull()).where(finite)
        rows.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/vectors")
        self.folder, self.spark = folder, vectors.sparkSession
        self.rows = self.spark.read.parquet(f"{folder}/vectors")

    def keep(self, condition: F.Column | str) -> None:
        """Keep the rows where ``condition`` holds, and of these the most frequent length."""
        rows = self.rows.where(condition)
        sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("n"), F.count_if("asks").alias("asking")).orderBy(F.desc("n"), "size").first()
        self.size, self.count, self.asking = (sizes.size, sizes.n, sizes.asking) if sizes else (0, 0, 0)
        self.rows = rows.where(F.size("vector") == self.size)

    def indexed(self, build: Callable[[dict[str, np.ndarray]], dict[str, np.ndarray]], block_rows: int) -> DataFrame:
        """A stored table with the arrays that ``build`` makes of each block's columns, for ``blocks``."""
        count = max(1, math.ceil(self.count / block_rows))

        def run(table: pa.Table) -> pa.Table:
            return pa.table({"arrays": pa.array([_pack(build(_columns(table)))], pa.binary())})

        block = F.pmod(F.xxhash64("row"), F.lit(count)).alias("block")
        dealt = self.rows.drop("asks").select("*", block).repartition(count, "block")
        dealt.groupBy("block").applyInArrow(run, "arrays binary").write.parquet(f"{self.folder}/blocks")
        return self.spark.read.parquet(f"{self.folder}/blocks")

    def queries(self) -> Iterator[dict[str, np.ndarray]]:
        """The columns of the rows that ask, about ``QUERY_ROWS`` at a time."""
        parts = math.ceil(self.asking / QUERY_ROWS)
        for part in range(parts):
            yield _columns(self.rows.where(F.col("asks") & (F.pmod(F.xxhash64("row", F.lit(1)), F.lit(parts)) == part)).drop("asks").toArrow())


def _columns(table: pa.Table) -> dict[str, np.ndarray]:
    table = table.combine_chunks()
    vectors = table["vector"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
    return {"vector": vectors} | {name: table[name].to_numpy() for name in table.column_names if name != "vector"}


def _pack(arrays: dict[str, np.ndarray]) -> bytes:
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    """The arrays of each block that a task reads."""
    for batch in batches:
        for packed in batch["arrays"]:
            with np.load(io.BytesIO(packed.as_buffer())) as arrays:
                yield {**arrays}
