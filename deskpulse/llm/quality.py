"""Text quality from supervised subword embeddings.

Words, pairs of neighbouring words and character n-grams are hashed to vectors,
a text is the mean of its vectors, and a softmax over that mean gives the classes.  The vectors are
trained by plain stochastic gradient descent on labelled texts.  As the output
is linear in the mean, a trained vector counts only by its projection, so
scoring sums one number for each feature.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

BUCKETS = 1 << 18
DIMENSIONS = 8
TRAINING_ROWS = 4000
EPOCHS = 8
LEARNING_RATE = 0.5
PAIR_WEIGHT = 5  # of a pair of words beside one n-gram
_NGRAMS = (2, 3, 4)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _cut(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Every word's number in the dictionary of distinct words, each text's bounds in them, and the dictionary."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    cut = pc.ascii_split_whitespace(texts)
    bounds, flat = cut.offsets.to_numpy(), cut.flatten()
    full = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)  # white space at the ends gives empty parts
    kept = np.concatenate([[0], np.cumsum(full)])
    flat = flat.filter(pa.array(full)).dictionary_encode()
    return flat.indices.to_numpy(), kept[bounds - bounds[0]], flat.dictionary


def _features(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of each word and its n-grams (of UTF-8 bytes, with marks at both ends), each word's bounds in them, and its hash."""
    data = np.frombuffer(b"".join(b"<" + w + b">" for w in words.cast(pa.large_binary()).to_pylist()), dtype=np.uint8).astype(np.uint64) + np.uint64(1)
    sizes = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64) + 2
    stops = np.cumsum(sizes)
    starts = stops - sizes
    hashes, owners = [], []
    place = np.arange(len(data)) - np.repeat(starts, sizes)
    whole = np.add.reduceat(data * (_BASE * (place.astype(np.uint64) * np.uint64(2) + np.uint64(1)) ^ (place.astype(np.uint64) << np.uint64(40))), starts) if len(starts) else data
    hashes.append(whole * _BASE)
    owners.append(np.arange(len(sizes)))
    left = np.repeat(stops, sizes) - np.arange(len(data))
    for n in _NGRAMS:
        at = np.flatnonzero(left >= n)
        value = np.full(len(at), n, dtype=np.uint64)
        for k in range(n):
            value = (value + data[at + k]) * _BASE
            value ^= value >> np.uint64(29)
        hashes.append(value * _BASE)
        owners.append(np.searchsorted(stops, at, side="right"))
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    buckets = (np.concatenate(hashes)[order] >> np.uint64(40)).astype(np.int64) % BUCKETS
    return buckets, np.searchsorted(owner[order], np.arange(len(sizes) + 1)), whole * _BASE


def _pairs(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Buckets of each word with the next; the order within a pair does not count, and all words that repeat at once share a bucket."""
    return ((hashes[words[1:]] ^ hashes[words[:-1]]) * _BASE >> np.uint64(40)).astype(np.int64) % BUCKETS


def train(texts: pa.Array, good: np.ndarray, seed: int = 5) -> tuple[np.ndarray, float]:
    """Each bucket's weight for the better class, and the bias, fitted by stochastic gradient descent."""
    rng = np.random.default_rng(seed)
    words, bounds, spelt = _cut(texts)
    buckets, ends, hashes = _features(spelt)
    samples = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        distinct, counts = np.unique(words[a:b], return_counts=True)
        sizes = ends[distinct + 1] - ends[distinct]
        stops = np.cumsum(sizes)
        own = buckets[np.repeat(ends[distinct] - stops + sizes, sizes) + np.arange(sizes.sum())]
        pairs = _pairs(words[a:b], hashes)
        seen, inverse = np.unique(np.append(own, pairs), return_inverse=True)
        share = np.bincount(inverse, np.append(np.repeat(counts, sizes), np.full(len(pairs), PAIR_WEIGHT)), len(seen)).astype(np.float32)
        samples.append((seen, share / max(1.0, share.sum())))
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output, bias = np.zeros((DIMENSIONS, 2), dtype=np.float32), np.zeros(2, dtype=np.float32)
    steps = EPOCHS * len(samples)
    for step, at in enumerate(np.concatenate([rng.permutation(len(samples)) for _ in range(EPOCHS)]) if samples else []):
        seen, share = samples[at]
        rate = np.float32(LEARNING_RATE * (1 - step / steps))
        mean = share @ vectors[seen]
        odds = mean @ output + bias
        wrong = np.exp(odds - odds.max())
        wrong /= wrong.sum()
        wrong[int(good[at])] -= 1
        back = output @ wrong
        output -= rate * np.outer(mean, wrong)
        bias -= rate * wrong
        vectors[seen] -= rate * len(seen) ** 0.5 * share[:, None] * back
    return vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0])


def score(texts: pa.Array, weights: np.ndarray, bias: float) -> np.ndarray:
    """Probability of the better class for each text."""
    words, bounds, spelt = _cut(texts)
    buckets, ends, hashes = _features(spelt)
    sums = np.concatenate([[0], np.cumsum(weights[buckets], dtype=np.float64)])
    sums = np.concatenate([[0], np.cumsum((sums[ends[1:]] - sums[ends[:-1]])[words])])
    counts = np.concatenate([[0], np.cumsum(np.diff(ends)[words])])
    pairs = np.concatenate([[0, 0], np.cumsum(weights[_pairs(words, hashes)], dtype=np.float64)])  # of the pairs that end before a word
    last, first = np.maximum(bounds[1:], 1), np.minimum(bounds[:-1] + 1, np.maximum(bounds[1:], 1))
    total = sums[bounds[1:]] - sums[bounds[:-1]] + PAIR_WEIGHT * (pairs[last] - pairs[first])
    mean = total / np.maximum(1, counts[bounds[1:]] - counts[bounds[:-1]] + PAIR_WEIGHT * (last - first))
    return 1 / (1 + np.exp(-np.clip(mean + bias, -50, 50)))


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality") -> Broadcast:
    """The weights and bias for ``score``, fitted in one task on at most ``rows`` labelled texts, those whose ids hash lowest.

    Labels that are null or have no text are passed over.  Without any label
    every weight is 0, which gives each text a score of 0.5.
    """
    chosen = labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("good"))
    chosen = chosen.dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(rows)
    sample = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text is not null").join(F.broadcast(chosen), "id")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if held and sum(b.num_rows for b in held):
            table = pa.Table.from_batches(held).sort_by("id")
            weights, bias = train(table["text"].combine_chunks(), table["good"].to_numpy())
            yield pa.RecordBatch.from_pydict({"weights": [weights.astype("<f4").tobytes()], "bias": [bias]})

    fitted = sample.repartition(1).mapInArrow(fit, "weights binary, bias double").collect()
    weights = np.frombuffer(fitted[0].weights, dtype="<f4") if fitted else np.zeros(BUCKETS, dtype=np.float32)
    return docs.sparkSession.sparkContext.broadcast((weights, fitted[0].bias if fitted else 0.0))


def _scored(batches: Iterator[pa.RecordBatch], column: int, model: Broadcast) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            yield part, score(part.column(column), *model.value)


def quality_scores(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column`` and ``score``, the probability that a text is of the better class, for each row of ``docs``.

    Only the text enters a score.  Null and empty texts get the score of a text
    without features; repeated rows and null ids are scored row by row.
    """
    model, kind = fit_quality(docs, labels, id_column=id_column, text_column=text_column), docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, scores in _scored(batches, 1, model):
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores)], ["id", "score"])

    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_column)


def keep_good_texts(docs: DataFrame, labels: DataFrame, least: float = 0.5, text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, unchanged, whose text scores at least ``least``."""
    model, column = fit_quality(docs, labels, text_column=text_column), docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, scores in _scored(batches, column, model):
            yield part.filter(pa.array(scores >= least))

    return docs.mapInArrow(run, docs.schema)
