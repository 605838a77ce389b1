"""The corpus stages on repeated rows, missing ids and empty tables.  All texts are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from deskpulse.llm.near_duplicates import keep_one_of_each

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row int, id string"


def _tables(spark, folder: str, rows: list[tuple]) -> None:
    spark.createDataFrame([(n, t, "en", "web", len(t or ""), 1, "x") for n, t in rows], DOCS).write.parquet(f"{folder}/documents.parquet")
    labels = [(n, 1 if n % 2 else 0, 0) for n, _ in rows if n is not None and n < 60]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    items = [(1, rows[1][1])] if rows else []
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_one_of_equal_rows_stays(spark):
    rng = random.Random(5)
    text = lambda: " ".join(f"w{rng.randrange(500)}" for _ in range(60))
    twice, other = text(), text()
    rows = [(1, twice), (1, twice), (None, twice), (None, other), (None, other), (2, None), (2, None), (3, ""), (4, text()), (4, text())]
    kept = keep_one_of_each(spark.createDataFrame([(*r, "a") for r in rows], "doc_id long, text string, row string"))
    found = [r.text for r in kept.collect()]
    assert kept.columns == ["doc_id", "text", "row"]
    assert sorted(found, key=str) == sorted([twice, other, None, None, "", rows[8][1], rows[9][1]], key=str)


def test_stages_on_repeated_rows_and_missing_ids(spark, scratch_dir):
    rng = random.Random(6)
    good = lambda: " ".join(f"word{rng.randrange(300)}" for _ in range(80))
    rows = [(n, good() if n % 2 else good().replace("word", "!!x")) for n in range(80)]
    rows += [rows[71], rows[71], (None, good()), (None, None), (90, ""), (91, good() + " mail me at jo@example.org")]
    _tables(spark, scratch_dir, rows)
    packed = corpus_pipeline.run(spark, scratch_dir).collect()
    ids = [r.doc_id for r in packed if r.piece == 0]
    assert ids.count(71) == 1 and ids.count(91) == 1 and 1 not in ids and not {n for n in ids if n is not None and n < 80 and n % 2 == 0}
    assert {n for n in ids if n is not None and n < 80} == {n for n in range(3, 80, 2)}


def test_stages_on_empty_tables(spark, scratch_dir):
    _tables(spark, scratch_dir, [])
    assert corpus_pipeline.run(spark, scratch_dir).where(F.lit(True)).count() == 0
