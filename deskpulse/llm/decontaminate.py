"""Benchmark passages inside documents, found by SimHash fingerprints of item-sized windows.

A fingerprint has one bit for each of 64 signs that a window's word shingles add
up to, so alike windows differ in few bits.  Item fingerprints are cut into one
block more than bits may differ: within that radius one block at least is equal,
and an index of the blocks finds every such item.  The windows around a hit are
then compared exactly.  Only windows with enough shingles of items of their
size are fingerprinted, as no other can be alike.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from deskpulse.llm import words

SHINGLE = 5
SIMILARITY = 0.8
BLOCK_ITEMS = 10_000
RADIUS = 22  # bits; two windows at the least similarity differ in about 10, unrelated ones in about 32
_SPAN = 512  # starts within so many shingles share their running sums
_TABLE_BITS = 24  # at most; a fuller table only lets more shingles through to the exact lookup


def fingerprints(shingles: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The SimHash of each window of ``shingles``; ``starts`` must ascend."""
    made, at = np.zeros(len(starts), dtype=np.uint64), 0
    while at < len(starts):
        end = min(at + 20_000, int(np.searchsorted(starts, starts[at] + _SPAN)))
        first, last = starts[at:end] - starts[at], starts[at:end] - starts[at] + sizes[at:end]
        own = np.ascontiguousarray(shingles[starts[at] : starts[at] + last.max(initial=0)])
        signs = np.unpackbits(own.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1
        sums = np.vstack([np.zeros((1, 64), dtype=np.int32), np.cumsum(signs, axis=0, dtype=np.int32)])
        made[at:end] = np.packbits(sums[last] > sums[first], axis=1).view(np.uint64).ravel()
        at = end
    return made


def _blocks(prints: np.ndarray) -> np.ndarray:
    """A row for each fingerprint: its blocks, each with its own number."""
    cuts = [64 * k // (RADIUS + 1) for k in range(RADIUS + 2)]
    return np.stack([(k << 8) | (prints >> np.uint64(a) & np.uint64((1 << b - a) - 1)).astype(np.int64) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]))], axis=1)


def _spread(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """first, first + 1, ... for each of ``first``, so many as ``counts`` says."""
    return np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


class Items:
    """Benchmark items, with the tables that lead from a text's windows to them."""

    def __init__(self, ids: list, texts: pa.Array):
        shingles, ends = words.shingle(*words.hash_words(*words.text_buffer(texts)), SHINGLE)
        self.ids, self.sizes = ids, np.diff(ends)
        self.shingles = [np.unique(shingles[a:b], return_counts=True) for a, b in zip(ends[:-1], ends[1:])]

        # The sizes of the items that have a shingle.
        keys, inverse = np.unique(shingles, return_inverse=True)
        pairs = np.unique(np.stack([inverse, np.repeat(self.sizes, self.sizes)]), axis=1)
        self.keys, self.first, self.of_size = keys, np.append(np.searchsorted(pairs[0], np.arange(len(keys))), pairs.shape[1]), pairs[1]
        self.mask = np.uint64((1 << min(_TABLE_BITS, (16 * len(keys)).bit_length())) - 1)
        self.table = np.zeros(int(self.mask) + 1, dtype=bool)
        self.table[(keys & self.mask).view(np.int64)] = True

        # The items under each size and block of their fingerprints.
        self.prints = fingerprints(shingles, ends[:-1], self.sizes)
        index = (self.sizes[:, None] << 16 | _blocks(self.prints)).ravel()
        order = np.argsort(index, kind="stable")
        self.index, self.under = index[order], order // (RADIUS + 1)

    def near(self, prints: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a fingerprint and an item of its size that differ in at most ``RADIUS`` bits."""
        wanted = (sizes[:, None] << 16 | _blocks(prints)).ravel()
        first = np.searchsorted(self.index, wanted)
        counts = np.searchsorted(self.index, wanted, side="right") - first
        window, item = np.repeat(np.arange(len(wanted)) // (RADIUS + 1), counts), self.under[_spread(first, counts)]
        close = np.bitwise_count(prints[window] ^ self.prints[item]) <= RADIUS
        window, item = np.divmod(np.unique(window[close] * len(self.ids) + item[close]), max(1, len(self.ids)))
        return window, item

    def similarity(self, item: int, around: np.ndarray) -> tuple[float, int]:
        """The best similarity of an item-sized window of ``around``, and where the first such window starts.

        Shingles weigh as often as they occur: the smaller counts over the larger.
        """
        keys, often = self.shingles[item]
        size = min(int(self.sizes[item]), len(around))
        key = np.minimum(np.searchsorted(keys, around), len(keys) - 1)
        place = np.flatnonzero(keys[key] == around)
        place = place[np.argsort(key[place], kind="stable")]
        key = key[place]
        # A shingle counts in the windows that hold fewer earlier ones like it than the item has.
        rank = np.arange(len(key)) - often[key]
        full = (rank >= 0) & (key[rank] == key)
        begin = np.maximum(np.where(full, place[rank] + 1, 0), place - size + 1)
        end = np.minimum(place, len(around) - size) + 1
        counts = begin < end
        shared = np.cumsum(np.bincount(begin[counts], minlength=len(around) + 1) - np.bincount(end[counts], minlength=len(around) + 1))
        start = int(np.argmax(shared))
        return float(shared[start] / (self.sizes[item] + size - shared[start])), start

    def find(self, shingles: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, int, float]]:
        """(text, item, first word, similarity) of the best place of each item in each text."""
        if not len(self.keys):
            return []
        place = np.flatnonzero(self.table[(shingles & self.mask).view(np.int64)])
        key = np.minimum(np.searchsorted(self.keys, shingles[place]), len(self.keys) - 1)
        there = self.keys[key] == shingles[place]
        place, key = place[there], key[there]
        counts = self.first[key + 1] - self.first[key]
        place, size = np.repeat(place, counts), self.of_size[_spread(self.first[key], counts)]

        # Windows that start at a shingle of an item of their size; a text shorter than the item is one window.
        text = np.searchsorted(bounds, place, side="right") - 1
        width = np.minimum(size, bounds[text + 1] - bounds[text])
        start = np.minimum(place, bounds[text + 1] - width)
        of, hits = size * (len(shingles) + 1), np.sort(size * (len(shingles) + 1) + place)
        shared = np.searchsorted(hits, of + start + width) - np.searchsorted(hits, of + start)
        enough = shared >= SIMILARITY * (size + width) / (1 + SIMILARITY) - 1e-9
        start, size, width, text = np.unique(np.stack([start, size, width, text])[:, enough], axis=1)

        window, item = self.near(fingerprints(shingles, start, width), size)
        order = np.lexsort((start[window], item, text[window]))
        window, item = window[order], item[order]
        text, start, size = text[window], start[window], size[window]
        # Hits of an item in a text that lie close together are compared at once, with all windows around them.
        new = np.ones(len(window), dtype=bool)
        new[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (np.diff(start) > 2 * size[1:])
        low = np.maximum(bounds[text], start - size)[new]
        high = np.minimum(bounds[text + 1], start + 2 * size)[np.append(new[1:], True)[: len(new)]]

        best: dict[tuple[int, int], tuple[float, int]] = {}
        for text, item, low, high in zip(*(values.tolist() for values in (text[new], item[new], low, high))):
            alike, start = self.similarity(item, shingles[low:high])
            if alike >= SIMILARITY:
                best[text, item] = max(best.get((text, item), (0.0, 0)), (alike, int(bounds[text]) - low - start))
        return [(text, item, -start, alike) for (text, item), (alike, start) in sorted(best.items())]


def _item_blocks(benchmark: DataFrame) -> Iterator[tuple[Broadcast, pa.DataType]]:
    """The benchmark in blocks of about ``BLOCK_ITEMS`` items, each ready for tasks; one block at least."""
    asked = benchmark.where("text is not null").select("item_id", "text")
    blocks = max(1, math.ceil(asked.count() / BLOCK_ITEMS))
    for block in range(blocks):
        table = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        yield benchmark.sparkSession.sparkContext.broadcast(Items(table["item_id"].to_pylist(), table["text"])), table.schema.field("item_id").type


def _found(batches: Iterator[pa.RecordBatch], column: int, items: Broadcast) -> Iterator[tuple[pa.RecordBatch, list[tuple[int, int, int, float]]]]:
    for batch in batches:
        for at in range(0, batch.num_rows, 2000):
            part = batch.slice(at, 2000)
            yield part, items.value.find(*words.shingle(*words.hash_words(*words.text_buffer(part.column(column))), SHINGLE))


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column``, ``item_id``, ``first_word``, ``similarity``: each item of ``benchmark`` (item_id, text) found in each row of ``docs``.

    Passages count where at least 0.8 of the five-word shingles agree; the best
    place is given, the first among equals.  Null and empty texts contain
    nothing.  An item of under five words is found only in a text that consists
    of it.  Repeated rows and items are each reported; null ids stay null.
    The documents are read once for each block of ``BLOCK_ITEMS`` items.
    """
    kind, item_kind = docs.schema[id_column].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def reader(items: Broadcast, item_type: pa.DataType) -> callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part, hits in _found(batches, 1, items):
                rows, own, first, alike = zip(*hits) if hits else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows, pa.int64())), pa.array([items.value.ids[i] for i in own], item_type), pa.array(first, pa.int64()), pa.array(alike, pa.float64())],
                    ["id", "item_id", "first_word", "similarity"],
                )

        return run

    found = [texts.mapInArrow(reader(*block), f"id {kind}, item_id {item_kind}, first_word long, similarity double") for block in _item_blocks(benchmark)]
    return reduce(DataFrame.unionByName, found).withColumnRenamed("id", id_column)


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, unchanged, that contain no item of ``benchmark`` as ``benchmark_passages`` finds them."""
    column = docs.columns.index(text_column)

    def cleaner(items: Broadcast) -> callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part, hits in _found(batches, column, items):
                clean = np.ones(part.num_rows, dtype=bool)
                clean[[row for row, *_ in hits]] = False
                yield part.filter(pa.array(clean))

        return run

    for items, _ in _item_blocks(benchmark):
        docs = docs.mapInArrow(cleaner(items), docs.schema)
    return docs
