"""Token ids of whole texts, with the pieces between spaces encoded once per worker.

A byte-level vocabulary never joins what stands before a space with what
follows it, so a text can be cut there and the ids of a repeated piece looked
up.  Pieces not seen before are encoded by the tokenizers library; texts with
special tokens, and other kinds of vocabulary, are encoded by it whole.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

KEPT_PIECES = 300_000  # about 60 MB
BATCH_BYTES = 8_000_000
_SPACES = r"[\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
# The split rule of byte-level vocabularies of this kind.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+").findall
_LATIN = re.compile("[\n -~¡-ɏ]*").fullmatch

_NONE, _SPACE = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())

_encoders: dict[str, "Encoder"] = {}


def _byte_letters() -> dict[int, str]:
    """Printable stand-ins of byte-level vocabularies: printable bytes stand for themselves, others follow from 256."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = [b for b in range(256) if b not in own]
    return {b: chr(256 + k) for k, b in enumerate(rest)}


class Encoder:
    """Encodes lists of texts with one vocabulary file; keeps about ``KEPT_PIECES`` pieces between calls."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.whole = Tokenizer.from_file(path)
        self.special = [t.content for t in self.whole.get_added_tokens_decoder().values()]
        before = self.whole.pre_tokenizer
        self.by_piece = isinstance(before, pre_tokenizers.ByteLevel) and not before.add_prefix_space and before.use_regex and self.whole.normalizer is None
        self.letters = _byte_letters()
        self.forget()

    def forget(self) -> None:
        """Drop all pieces, which frees most of the memory in use."""
        self.known: dict[str, int] = {}  # the place of each piece, its space included, in ``ends``
        self.ids, self.ends = array("I"), array("q", [0])

    def _add(self, piece: str, ids: list[int] | array) -> int:
        self.ids.extend(ids)
        self.ends.append(len(self.ids))
        place = self.known[piece] = len(self.ends) - 2
        return place

    def _word(self, word: str) -> int:
        spelt = "Ġ" + word[1:] if word[0] == " " and word.isascii() else word.encode().decode("latin-1").translate(self.letters)
        return self._add(word, [t.id for t in self.whole.model.tokenize(spelt)])

    def _learn(self, pieces: list[str]) -> None:
        known, hard = self.known, []
        for piece in pieces:
            if piece in known:
                continue
            if not _LATIN(piece):
                hard.append(piece)
                continue
            words = _WORDS(piece)
            if len(words) == 1:
                self._word(piece)
                continue
            ids = array("I")
            for word in words:
                at = known.get(word)
                if at is None:
                    at = self._word(word)
                ids += self.ids[self.ends[at] : self.ends[at + 1]]
            self._add(piece, ids)
        for piece, e in zip(hard, self.whole.encode_batch_fast(hard, add_special_tokens=False)):
            if piece not in known:
                self._add(piece, e.ids)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text, as unsigned 32-bit arrays; null counts as empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        # Runs of white space, and special tokens, reach across the cuts.
        across = "|".join([f" {_SPACES}", f"{_SPACES} ", *map(re.escape, self.special)])
        whole = pc.match_substring_regex(texts, across).to_numpy(zero_copy_only=False) | (not self.by_piece)
        out: list[np.ndarray] = [None] * len(texts)
        if whole.any():
            made = self.whole.encode_batch_fast(texts.filter(pa.array(whole)).to_pylist(), add_special_tokens=False)
            for at, e in zip(np.flatnonzero(whole).tolist(), made):
                out[at] = np.array(e.ids, dtype=np.uint32)
        if whole.all():
            return out
        if len(self.known) > KEPT_PIECES:
            self.forget()
        cut = pc.split_pattern(texts.filter(pa.array(~whole)), " ")
        bounds = cut.offsets.to_numpy()
        bounds, pieces = bounds - bounds[0], cut.flatten()
        heads = pieces.take(pa.array(bounds[:-1])).to_pylist()  # no space stands before these
        pieces = pieces.dictionary_encode()
        spelt = pc.binary_join_element_wise(_NONE, pieces.dictionary, _SPACE).to_pylist()
        self._learn(heads)
        self._learn(spelt)
        flat, ends = np.frombuffer(self.ids, dtype=np.uint32), np.frombuffer(self.ends, dtype=np.int64)
        at = np.fromiter(map(self.known.__getitem__, spelt), dtype=np.int64, count=len(spelt))[pieces.indices.to_numpy()]
        at[bounds[:-1]] = np.fromiter(map(self.known.__getitem__, heads), dtype=np.int64, count=len(heads))
        sizes = ends[at + 1] - ends[at]
        stops = np.concatenate([[0], np.cumsum(sizes)])
        ids = flat[np.repeat(ends[at] - stops[:-1], sizes) + np.arange(stops[-1])]
        for at, a, b in zip(np.flatnonzero(~whole).tolist(), stops[bounds[:-1]].tolist(), stops[bounds[1:]].tolist()):
            out[at] = ids[a:b]
        return out


def encoder(path: str) -> Encoder:
    """This worker's encoder for a vocabulary file."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def encode_batches(texts: pa.Array, path: str) -> Iterator[np.ndarray]:
    """Ids of each text in order, encoding about ``BATCH_BYTES`` at a time."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + BATCH_BYTES, side="right")))
        yield from encoder(path).encode(texts[at:end])
        at = end
