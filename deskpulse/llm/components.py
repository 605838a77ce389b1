"""Connected components of a graph of any size, given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from deskpulse.session import new_work_dir


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` (its smallest reachable node) for every node of ``links`` (node, to).

    Alternates the large-star and small-star steps: every node first points its
    larger neighbours, then its smaller ones, at the smallest node it knows.
    A popular node's links are spread over tasks by the joins, no group of
    links is ever gathered, and the number of steps grows with the logarithm
    of the graph.  Each step is stored, which also ends its lineage.
    Self-links name a node without neighbours; links with a null end are ignored.
    """
    spark, folder = links.sparkSession, new_work_dir(links.sparkSession, "components")
    nodes = links.where("node is not null and to is not null")
    current = nodes.select(F.greatest("node", "to").alias("node"), F.least("node", "to").alias("to"))
    current.distinct().write.parquet(f"{folder}/0")
    alone = spark.read.parquet(f"{folder}/0").where("node = to").select("node", "to")
    current = spark.read.parquet(f"{folder}/0").where("node > to")
    before, step = _digest(current), 0
    while before[0]:
        step += 1
        both = current.unionByName(current.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.min("to").alias("low")).select("node", F.least("node", "low").alias("low"))
        wide = both.join(least, "node").where("to > node").select(F.col("to").alias("node"), F.col("low").alias("to"))
        wide.where("node > to").distinct().write.parquet(f"{folder}/{step}-wide")
        wide = spark.read.parquet(f"{folder}/{step}-wide")
        least = wide.groupBy("node").agg(F.min("to").alias("low"))
        near = wide.join(least, "node").where("to > low").select(F.col("to").alias("node"), F.col("low").alias("to"))
        near.unionByName(least.withColumnRenamed("low", "to")).distinct().write.parquet(f"{folder}/{step}")
        current = spark.read.parquet(f"{folder}/{step}")
        after = _digest(current)
        if after == before:
            break
        before = after
    found = current.unionByName(current.select(F.col("to").alias("node"), "to")).unionByName(alone)
    return found.groupBy("node").agg(F.min("to").alias("component"))
