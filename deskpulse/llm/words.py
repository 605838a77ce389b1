"""Word and shingle hashes of whole texts, computed on Arrow string buffers with numpy.

Words are maximal runs of word bytes after A-Z are lower-cased.  Texts are
never turned into Python strings here: a batch costs a few vectorised passes
over its bytes, in segments of bounded size, so a very long text needs no more
working memory than many short ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEGMENT_BYTES = 1 << 16  # so that a processor's cache holds what is worked on
_INSIDE = np.ones(256, dtype=bool)
_INSIDE[[9, 10, 11, 12, 13, 32]] = False
_POSITIONS = 4096
_WEIGHTS = np.random.default_rng(20240601).integers(1, 1 << 63, _POSITIONS, dtype=np.uint64) | np.uint64(1)
_STEP = np.random.default_rng(7).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values: equal inputs stay equal, all output bits look random."""
    z = values ^ (values >> np.uint64(30))
    z *= np.uint64(0xBF58476D1CE4E5B9)
    z ^= z >> np.uint64(27)
    z *= np.uint64(0x94D049BB133111EB)
    z ^= z >> np.uint64(31)
    return z


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the n + 1 offsets of the texts in them; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every word, and the n + 1 bounds of each text's words in that array."""
    hashes, places, at, size = [], [], 0, len(data)
    while at < size:
        end = min(size, at + SEGMENT_BYTES)
        if end < size:  # cut where no word crosses: at a text's start or behind a space
            fits = offsets[np.searchsorted(offsets, end, side="right") - 1]
            if fits > at:
                end = int(fits)
            else:
                later = int(offsets[np.searchsorted(offsets, end)])
                while end < later and _INSIDE[data[end - 1]]:
                    more = np.flatnonzero(~_INSIDE[data[end : min(later, end + SEGMENT_BYTES)]])
                    end = end + int(more[0]) + 1 if len(more) else min(later, end + SEGMENT_BYTES)
        h, p = _segment(data[at:end], offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, end)] - at)
        hashes.append(h)
        places.append(p + at)
        at = end
    found = np.concatenate(hashes) if hashes else np.zeros(0, dtype=np.uint64)
    where = np.concatenate(places) if places else np.zeros(0, dtype=np.int64)
    return found, np.searchsorted(where, offsets)


def _segment(data: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = (data != 32) & (data - np.uint8(9) > 4)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    text_starts = text_starts[text_starts < len(data)]
    first[text_starts] = inside[text_starts]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), starts
    # White space behind a word counts as zeros at its end.
    own, begin = slice(starts[0], None), starts - starts[0]
    sizes = np.diff(begin, append=len(data) - starts[0])
    place = np.arange(len(data) - starts[0]) - np.repeat(begin, sizes)
    weight = _WEIGHTS[place & (_POSITIONS - 1)]
    if sizes.max() > _POSITIONS:
        weight *= (2 * (place >> 12) + 1).astype(np.uint64)
    lower = data[own] + np.uint8(32) * (data[own] - np.uint8(65) < 26)
    weight *= (lower.astype(np.uint16) + np.uint16(1)) * inside[own]
    return mix(np.add.reduceat(weight, begin)), starts


def shingle(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and each text's bounds in them.

    A text with fewer words has its whole sequence as one shingle; without
    words it has none.
    """
    counts = np.diff(bounds)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    ends = np.concatenate([[0], np.cumsum(made)])
    total = int(ends[-1])
    if not total:
        return np.zeros(0, dtype=np.uint64), ends
    start = np.repeat(bounds[:-1] - ends[:-1], made) + np.arange(total)
    limit = np.repeat(bounds[1:], made)
    short = bool((counts < size).any())
    out = np.zeros(total, dtype=np.uint64)
    for k in range(size):
        at = start + k
        if short:
            there = at < limit
            out += np.where(there, words[np.minimum(at, len(words) - 1)] * _STEP[k], np.uint64(0))
        else:
            out += words[at] * _STEP[k]
    return mix(out), ends


def distinct(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashes in ascending order, and their bounds."""
    parts = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    sizes = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
    return (np.concatenate(parts) if parts else hashes[:0]), np.concatenate([[0], np.cumsum(sizes)])
