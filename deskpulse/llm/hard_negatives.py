"""Hard negatives for contrastive training, found through cover trees.

A negative is hard for an anchor and a positive when it has another label and
its inner product with the anchor is a little lower than the positive's.

Vectors get one more component that gives all of a block the same norm, so that
distances between them also bound inner products.  In a cover tree every vector
is a node that covers all nodes below it within a radius; an anchor's inner
products with these lie within that radius, times its norm, of the node's own.
A search takes the most promising node first and skips those that reach into no
window of wanted scores.
"""

from __future__ import annotations

import heapq
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from deskpulse.llm.vector_blocks import VectorTable, blocks
from deskpulse.session import new_work_dir

BLOCK_ROWS = 4096
_SHRINK = 1.4  # how much smaller the radius of each level is
_FEW = 8  # vectors that are not divided any further
_SLACK = 1e-9
_TOGETHER = 500  # anchors that descend a tree together


def cover_tree(vectors: np.ndarray) -> dict[str, np.ndarray]:
    """``order`` of the vectors with the root first, each node's children as ``first`` to ``last`` in it, and its ``radius``."""
    norms = (vectors**2).sum(axis=1)
    points = np.column_stack([vectors, np.sqrt(np.maximum(norms.max(initial=0) - norms, 0))])
    order, radius = [0], np.zeros(len(points))
    first, last = np.zeros((2, len(points)), dtype=np.int64)
    apart = lambda of, at: np.sqrt(((points[of] - points[at]) ** 2).sum(axis=1))
    waiting = deque([(0, np.arange(1, len(points)))])
    while waiting:
        node, under = waiting.popleft()
        first[node] = len(order)
        distance = apart(under, order[node])
        radius[node] = distance.max(initial=0)
        while len(under):
            reach = distance.max() / _SHRINK
            if reach == 0 or len(under) <= _FEW:
                order += under.tolist()
                break
            far = distance > reach
            rest = under[far]
            while len(rest):
                near = apart(rest, rest[0]) <= reach
                if near.sum() > 1:
                    waiting.append((len(order), rest[near][1:]))
                order.append(int(rest[0]))
                near[0] = True
                rest = rest[~near]
            under, distance = under[~far], distance[~far]  # these stay with the node, at the next level
        last[node] = len(order)
    return {"order": np.array(order), "first": first, "last": last, "radius": radius}


class Wanted:
    """The ``k`` highest scores within a window [low, high] so far, for many windows; ``of`` has the anchor of each.  Ties go to the smaller id."""

    def __init__(self, of: np.ndarray, low: np.ndarray, high: np.ndarray, k: int):
        self.of, self.bar, self.high = of, low.copy(), high
        self.scores, self.ids = np.full((len(of), k), -np.inf), np.zeros((len(of), k), dtype=np.int64)

    def add(self, windows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer a row of scores to each of ``windows``; those of -inf count as missing."""
        inside = (scores >= self.bar[windows, None]) & (scores <= self.high[windows, None])
        hit = np.flatnonzero(inside.any(axis=1))
        if len(hit):
            at = windows[hit]
            scores = np.hstack([self.scores[at], np.where(inside[hit], scores[hit], -np.inf)])
            ids = np.hstack([self.ids[at], np.broadcast_to(ids, inside[hit].shape)])
            order = np.lexsort((ids, -scores), axis=-1)[:, : self.ids.shape[1]]
            self.scores[at], self.ids[at] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)
            self.bar[at] = np.maximum(self.bar[at], self.scores[at, -1])


def search(tree: dict[str, np.ndarray], anchors: dict[str, np.ndarray], same: bool, wanted: Wanted) -> int:
    """Offer to ``wanted`` what the tree's vectors of the same, or of other labels can add to it; return how many were compared.

    The anchors descend together: a node is visited once, for those to which it is of use.
    """
    vectors, first, last, radius = (tree[name] for name in ("vector", "first", "last", "radius"))
    norms, count, compared = np.sqrt((anchors["vector"] ** 2).sum(axis=1)), len(anchors["vector"]), 0
    slack = _SLACK * (1 + norms * float(tree["norm"]))
    # For each node whose children wait: the highest and lowest score that each anchor can find below it.
    heap = [(-np.inf, 0, 1, np.full(count, np.inf), np.full(count, -np.inf))]
    while heap:
        _, a, b, above, below = heapq.heappop(heap)
        windows = np.flatnonzero((above[wanted.of] >= wanted.bar) & (below[wanted.of] <= wanted.high))
        if not len(windows):
            continue
        asking, own = np.unique(wanted.of[windows], return_inverse=True)
        scores = anchors["vector"][asking] @ vectors[a:b].T
        compared += scores.size
        allowed = (anchors["label"][asking, None] == tree["label"][a:b]) == same
        allowed &= anchors["row"][asking, None] != tree["row"][a:b]
        wanted.add(windows, np.where(allowed, scores, -np.inf)[own], tree["id"][a:b])
        for n in np.flatnonzero(last[a:b] > first[a:b]).tolist():
            reach = norms[asking] * radius[a + n] + slack[asking]
            above, below = np.full(count, -np.inf), np.full(count, np.inf)
            above[asking], below[asking] = scores[:, n] + reach, scores[:, n] - reach
            heapq.heappush(heap, (-float(above.max()), int(first[a + n]), int(last[a + n]), above, below))
    return compared


def _build(columns: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    tree = cover_tree(columns["vector"])
    order = tree.pop("order")
    return tree | {name: values[order] for name, values in columns.items()} | {"norm": np.sqrt((columns["vector"] ** 2).sum(axis=1).max())}


def _searched(trees: DataFrame, asked: dict[str, np.ndarray], same: bool, k: int, windows: tuple[np.ndarray, np.ndarray, np.ndarray]) -> DataFrame:
    """window, rank, id, score: the best ``k`` rows of the same or of other labels for every window (anchor, low, high) of the asking rows."""
    sent = trees.sparkSession.sparkContext.broadcast((asked, windows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, (of, low, high) = sent.value
        groups = []  # of anchors that search together
        for at in range(0, len(asked["row"]), _TOGETHER):
            own = np.flatnonzero((of >= at) & (of < at + _TOGETHER))
            groups.append(({name: values[at : at + _TOGETHER] for name, values in asked.items()}, own, Wanted(of[own] - at, low[own], high[own], k)))
        for tree in blocks(batches):
            for anchors, _, wanted in groups:
                search(tree, anchors, same, wanted)
        for _, own, wanted in groups:
            window, place = np.nonzero(wanted.scores > -np.inf)
            yield pa.RecordBatch.from_arrays([pa.array(own[window]), pa.array(wanted.ids[window, place]), pa.array(wanted.scores[window, place])], ["window", "id", "score"])

    found = trees.mapInArrow(run, "window long, id long, score double")
    place = F.row_number().over(Window.partitionBy("window").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, anchors: F.Column, positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95,
    id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score for each row of ``vectors`` where ``anchors`` holds.

    Scores are inner products with the anchor, in double precision, so exact for
    whole numbers below 2^53.  An anchor's positives are the ``positives`` other
    rows of its label with the highest scores.  For each of them the highest
    ``negatives`` rows of other labels are returned whose score is between
    ``least_percent`` and ``most_percent`` of the positive's.  Ties go to the
    smaller id.

    Rows with a null id, label or vector, with a null or non-finite component,
    or with another length than most take no part.  Rows that repeat an id are
    different rows.  A negative or missing positive score has no hard
    negatives.  Other columns are ignored.  Labels are whole numbers.
    """
    spark, folder = vectors.sparkSession, new_work_dir(vectors.sparkSession, "hard_negatives")
    table = VectorTable(vectors, folder, anchors, id_column, vector_column, label=F.col(label_column).cast("long"))
    table.keep("label is not null")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score double, negative_score double"
    if not table.asking:
        return spark.createDataFrame([], schema)
    trees = table.indexed(_build, BLOCK_ROWS)
    for part, asked in enumerate(table.queries()):
        every = np.arange(len(asked["row"]))
        close = _searched(trees, asked, True, positives, (every, np.full(len(every), -np.inf), np.full(len(every), np.inf))).toArrow()
        of, score = close["window"].to_numpy(), close["score"].to_numpy()
        named = pa.table({"window": np.arange(len(of)), "anchor_id": asked["id"][of], "positive_id": close["id"], "positive_score": score})
        found = _searched(trees, asked, False, negatives, (of, least_percent * score / 100, most_percent * score / 100))
        found = found.withColumnsRenamed({"id": "negative_id", "score": "negative_score"}).join(spark.createDataFrame(named), "window")
        found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").write.parquet(f"{folder}/found/part={part}")
    return spark.read.schema(schema).parquet(f"{folder}/found").select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
