"""Skew-aware joins and rankings: every strategy gives the same rows as the plain version."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from deskpulse.operators.joins import global_rank, hot_keys, keep_matching, lookup_join, top_k_per_group


@pytest.fixture(scope="module")
def skewed(spark):
    # One key holds a third of the rows; NULL keys and keys missing from the dimension are present.
    fact = spark.range(0, 3000).select(
        F.col("id").alias("row"),
        F.when(F.col("id") % 3 == 0, F.lit("HOT"))
        .when(F.col("id") % 97 == 1, F.lit(None))
        .when(F.col("id") % 89 == 2, F.lit("MISSING"))
        .otherwise(F.format_string("K%03d", F.col("id") % 50))
        .alias("k"),
    )
    dim = spark.createDataFrame(
        [("HOT", "hot")] + [(f"K{i:03d}", f"v{i}") for i in range(50)], "k string, v string"
    )
    return fact, dim


def _rows(df):
    return sorted((r["row"], r["k"] or "", r["v"] or "") for r in df.select("row", "k", "v").collect())


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_split_path_equals_plain_join(skewed, how):
    fact, dim = skewed
    expected = _rows(fact.join(dim, "k", how))
    assert _rows(lookup_join(fact, dim, "k", how=how)) == expected
    assert _rows(lookup_join(fact, dim, "k", how=how, max_broadcast_rows=0, hot_share=0.1)) == expected


def test_hot_keys_are_bounded_and_exclude_null(skewed):
    fact, _ = skewed
    assert hot_keys(fact, "k", 0.1) == ["HOT"]
    assert len(hot_keys(fact, "k", 0.001)) <= 1001


@pytest.mark.parametrize("keep", [True, False])
def test_keep_matching_both_strategies(skewed, keep):
    fact, dim = skewed
    how = "left_semi" if keep else "left_anti"
    expected = sorted(r["row"] for r in fact.join(dim.select("k"), "k", how).collect())
    for limit in (10_000, 0):
        got = sorted(r["row"] for r in keep_matching(fact, dim, "k", keep=keep, max_broadcast_rows=limit).collect())
        assert got == expected


def test_top_k_per_group_equals_window_rank(spark):
    df = spark.range(0, 2000).select(
        (F.col("id") % 3).alias("g"), F.col("id").alias("u"), ((F.col("id") * 7919) % 101).alias("score")
    )
    order = [F.desc("score"), F.asc("u")]
    expected = sorted(
        tuple(r) for r in df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
        .where("rank <= 3").collect()
    )
    got = sorted(tuple(r) for r in top_k_per_group(df, ["g"], order, 3, salt_col="u", salt_buckets=16).collect())
    assert got == expected


def test_global_rank_equals_row_number(spark):
    df = spark.range(0, 500).select(F.col("id").alias("u"), ((F.col("id") * 31) % 17).alias("score")).repartition(7)
    order = [F.desc("score"), F.asc("u")]
    expected = sorted(tuple(r) for r in df.withColumn("rank", F.row_number().over(Window.orderBy(*order))).collect())
    got = sorted(tuple(r) for r in global_rank(df, order).select("u", "score", "rank").collect())
    assert got == expected


def test_split_join_falls_back_when_hot_dimension_rows_repeat(spark, skewed):
    fact, dim = skewed
    # The dimension repeats the hot key many times, so its rows may not be broadcast.
    repeated = dim.unionByName(spark.createDataFrame([("HOT", f"dup{i}") for i in range(20)], "k string, v string"))
    expected = _rows(fact.join(repeated, "k", "left"))
    assert _rows(lookup_join(fact, repeated, "k", how="left", max_broadcast_rows=0, hot_share=0.1)) == expected
