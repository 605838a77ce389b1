"""Which hashes occur at least twice, or more often, in a corpus, told by a Bloom filter.

Tasks send the places of the bits they would set, each no more often than
matters, so that what is shuffled grows with the distinct hashes of a batch (two
bytes for each probe).  Each range of places is counted on its own; the filter
has those that were set often enough.  It never misses a repeated hash.  A
fuller filter lets more single ones through, which costs whoever counts exactly
behind it time but no result.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

COLUMNS = "part int, block int, places binary"
MOST_BITS = 29  # 64 MB
_BLOCK_BITS, _PART_BITS = 16, 22


def filter_bits(hashes: int, each: int = 16) -> int:
    """The power of two that gives ``each`` bits to each of so many hashes, within bounds."""
    return min(MOST_BITS, max(_BLOCK_BITS, math.ceil(math.log2(max(1, hashes * each)))))


def _places(hashes: np.ndarray, bits: int, probes: int) -> np.ndarray:
    """Where a hash's bits stand: its highest bits, and with two probes its lowest as well."""
    high = hashes >> np.uint64(64 - bits)
    return high if probes == 1 else np.concatenate([high, hashes & np.uint64((1 << bits) - 1)])


def record(hashes: np.ndarray, bits: int, probes: int = 2, times: int = 2) -> pa.RecordBatch:
    """The places that one batch of hashes sets, each as often as it occurs there, but at most ``times``: one binary value for each block."""
    places = np.sort(_places(hashes, bits, probes).astype(np.uint32))
    more = np.ones(len(places), dtype=bool)
    more[times:] = places[times:] != places[:-times]
    places = places[more]
    of = places >> np.uint32(_BLOCK_BITS)
    starts = np.flatnonzero(np.append(True, of[1:] != of[:-1])[: len(of)])
    blocks, ends = of[starts].astype(np.int32), np.append(starts, len(places)).astype(np.int32) * 2
    cut = pa.Array.from_buffers(pa.binary(), len(blocks), [None, pa.py_buffer(ends), pa.py_buffer(places.astype("<u2"))])
    return pa.RecordBatch.from_arrays([pa.array(blocks >> (_PART_BITS - _BLOCK_BITS)), pa.array(blocks), cut], ["part", "block", "places"])


def _merged(times: int) -> callable:
    def run(table: pa.Table) -> pa.Table:
        often = np.zeros((1 << _PART_BITS - _BLOCK_BITS, 1 << _BLOCK_BITS), dtype=bool)
        blocks = table["block"].to_numpy()
        order = np.argsort(blocks, kind="stable")
        places, blocks = table["places"].to_pylist(), blocks[order]
        starts = np.flatnonzero(np.append(True, blocks[1:] != blocks[:-1]))
        for block, own in zip(blocks[starts], np.split(order, starts[1:])):
            at = np.frombuffer(b"".join([places[n] for n in own]), dtype="<u2")
            often[block % len(often)] = np.bincount(at, minlength=1 << _BLOCK_BITS) >= times
        return pa.table({"part": pa.array([table["part"][0].as_py()], pa.int32()), "bits": pa.array([np.packbits(often, bitorder="little").tobytes()], pa.binary())})

    return run


class SeenTwice:
    """The filter of all batches that ``record`` made with the same ``bits``, ``probes`` and ``times``.

    With ``times`` above 2 it has the hashes that occur so often.
    """

    def __init__(self, recorded: DataFrame, bits: int, probes: int = 2, times: int = 2):
        self.size, self.probes = bits, probes
        self.bits = np.zeros(max(1 << bits, 1 << _PART_BITS) >> 3, dtype=np.uint8)
        merged = recorded.groupBy("part").applyInArrow(_merged(times), "part int, bits binary").toArrow()
        for part, found in zip(merged["part"].to_pylist(), merged["bits"]):
            width = 1 << _PART_BITS - 3
            self.bits[part * width : (part + 1) * width] = np.frombuffer(found.as_buffer(), dtype=np.uint8)

    def may_have(self, hashes: np.ndarray) -> np.ndarray:
        """True for every hash that occurs at least twice, and for few others."""
        place = _places(hashes, self.size, self.probes)
        there = (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        return there if self.probes == 1 else there[: len(hashes)] & there[len(hashes) :]
