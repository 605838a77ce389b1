"""Packing documents into sequences of fixed length by bounded-space online best-fit."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from deskpulse.llm.tokens import encode_batches, encoder

OPEN_BINS = 16_384
WINDOW_TOKENS = 4_000_000


class BestFit:
    """A fixed number of open sequences, found by the free space they have.

    One bit for each amount of free space tells whether an open sequence has
    it, so the tightest fit is the lowest set bit at or above a piece's length.
    When a new sequence would exceed the bound, the fullest open one closes.
    """

    def __init__(self, capacity: int, open_bins: int):
        self.capacity, self.open_bins = capacity, open_bins
        self.free_bits, self.open, self.made = 0, 0, 0
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _take(self, free: int) -> int:
        found = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free_bits &= ~(1 << free)
        self.open -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that a piece goes to and its offset there."""
        fits = self.free_bits >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.capacity, self.made
            self.made += 1
            if self.open >= self.open_bins and length < self.capacity:
                self._take((self.free_bits & -self.free_bits).bit_length() - 1)
        if free > length:
            self.by_free[free - length].append(sequence)
            self.free_bits |= 1 << (free - length)
            self.open += 1
        return sequence, self.capacity - free


def _packed(vocabulary: str, capacity: int, end_id: int, open_bins: int) -> callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit, task = BestFit(capacity, open_bins), TaskContext.get().partitionId() << 32

        def window(pieces: list[tuple]) -> pa.RecordBatch:
            pieces.sort(key=lambda p: -len(p[3]))  # the longest first, so that short ones fill the gaps
            placed = [fit.place(len(p[3])) for p in pieces]
            ids, numbers, starts, parts = zip(*pieces)
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(numbers, pa.int32()), pa.array(starts, pa.int64()), pa.array(map(len, parts), pa.int64()),
                 pa.array([p.tobytes() for p in parts], pa.binary()), pa.array([task + s for s, _ in placed], pa.int64()), pa.array([o for _, o in placed], pa.int64())],
                ["id", "piece", "start", "length", "token_ids", "sequence_id", "offset"],
            )

        held, size = [], 0
        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), encode_batches(batch.column(1), vocabulary)):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity), len(ids)]
                held += [(doc, k, a, ids[a:b]) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]))]
                size += len(ids)
                if size >= WINDOW_TOKENS:
                    yield window(held)
                    held, size = [], 0
        if held:
            yield window(held)
        encoder(vocabulary).forget()  # the worker goes on to other tasks

    return run


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2, open_bins: int = OPEN_BINS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token sequences of at most ``capacity`` ids, as one row for each piece of a document.

    ``piece`` counts a document's pieces from 0, ``start`` is the number of its
    ids before the piece, ``token_ids`` holds the ids as little-endian unsigned
    32-bit integers, and ``offset`` is the piece's place in ``sequence_id``.
    Each document is closed by ``end_id``.  Only documents longer than a
    sequence are cut; their first piece may be shorter, all others are full.

    Every task packs what it reads, in windows of about ``WINDOW_TOKENS`` ids, so
    nothing is shuffled and memory stays bounded.  Null and empty texts are a
    piece of one id.  Repeated rows are packed each on its own; null ids stay
    null.  Other columns of ``docs`` are ignored.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    schema = "id long, piece int, start long, length long, token_ids binary, sequence_id long, offset long"
    return rows.mapInArrow(_packed(vocabulary, capacity, end_id, open_bins), schema).withColumnRenamed("id", id_column)
