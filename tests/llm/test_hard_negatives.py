"""Hard negatives against a comparison of all vectors, on small made-up ones."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from deskpulse.llm import hard_negatives as mining


def _expected(rows: list[tuple[int, list, int]], anchors: list[int]) -> list[tuple]:
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    vectors, found = np.array([r[1] for r in rows], dtype=float), []
    for anchor in anchors:
        scores = vectors @ vectors[anchor]
        order = np.lexsort((ids, -scores))
        for positive in [n for n in order if labels[n] == labels[anchor] and n != anchor][:5]:
            fit = [n for n in order if labels[n] != labels[anchor] and 50 * scores[positive] <= 100 * scores[n] <= 95 * scores[positive]]
            found += [(ids[anchor], ids[positive], rank, ids[n], scores[positive], scores[n]) for rank, n in enumerate(fit[:3], 1)]
    return sorted(found)


@pytest.mark.parametrize("spread", [0.0, 3.0, 40.0])
def test_hard_negatives_match_all_pairs(spark, monkeypatch, spread):
    monkeypatch.setattr(mining, "BLOCK_ROWS", 150)
    rng = np.random.default_rng(int(spread))
    centres = rng.normal(size=(12, 6)) * spread
    vectors = np.round(rng.normal(size=(500, 6)) * 8 + centres[rng.integers(0, 12, 500)])
    vectors[100:180] = vectors[100]  # many copies of one vector
    vectors[7] = 0
    rows = [(n, v.tolist(), int(label)) for n, (v, label) in enumerate(zip(vectors, rng.integers(0, 4, 500)))]
    rows.append((499, rows[3][1], 2))  # an id that stands twice
    odd = [(600, None, 1), (610, [None] * 6, 1), (620, [float("nan")] * 6, 1), (630, [1.0] * 6, None), (None, [1.0] * 6, 1), (640, [1.0], 1)]
    df = spark.createDataFrame([(*r, "x", 0) for r in [*rows, *odd]], "vec_id long, embedding array<double>, label int, row string, id int")
    found = mining.hard_negatives(df, F.col("vec_id") % 10 == 0).collect()
    assert found and sorted(map(tuple, found)) == _expected(rows, list(range(0, 500, 10)))
    assert mining.hard_negatives(df.where("false"), F.lit(True)).count() == mining.hard_negatives(df, F.lit(None).cast("boolean")).count() == 0


def test_cover_tree_covers_and_skips():
    rng = np.random.default_rng(4)
    vectors = np.round(np.repeat(rng.normal(size=(40, 5)) * 100, 50, axis=0) + rng.normal(size=(2000, 5)))
    tree = mining._build({"vector": vectors, "id": np.arange(2000), "row": np.arange(2000), "label": np.zeros(2000)})
    assert sorted(tree["id"].tolist()) == list(range(2000))
    points = np.column_stack([tree["vector"], np.sqrt(tree["norm"] ** 2 - (tree["vector"] ** 2).sum(axis=1))])
    for node in np.flatnonzero(tree["last"] > tree["first"]).tolist():
        below, waiting = [], [node]
        while waiting:
            a, b = tree["first"][waiting[-1]], tree["last"][waiting.pop()]
            below += range(a, b)
            waiting += [n for n in range(a, b) if tree["last"][n] > tree["first"][n]]
        assert np.linalg.norm(points[below] - points[node], axis=1).max() <= tree["radius"][node] * (1 + 1e-9)
    anchor = {"vector": vectors[:1], "row": np.zeros(1), "label": np.zeros(1)}
    wanted = mining.Wanted(np.zeros(1, dtype=int), np.full(1, -np.inf), np.full(1, np.inf), 5)
    assert mining.search(tree, anchor, True, wanted) < 1000
