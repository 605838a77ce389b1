"""Licence notices in texts, found even where they are slightly misspelt.

A notice with at most k edits contains two of its k + 2 pieces unchanged, and
these stand as far apart as in the notice, give or take the edits.  So pairs of
exact pieces lead to every candidate place; a bounded-error match around the
place then counts the edits and gives the span.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

# Phrases whose words mark a licence wherever they stand next to each other.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# Usual short notices and licence names, as lower-case words.
NOTICES = {
    "licensed under the gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "licensed under the apache license version 2 0": "apache",
    "licensed under cc by": "cc-by",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "creative commons attribution": "cc-by",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "gnu affero general public license": "agpl",
    "licensed under the mit license": "mit",
    "licensed under the bsd license": "bsd",
    "the 3 clause bsd license": "bsd",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "eclipse public license": "epl",
    "european union public licence": "eupl",
    "boost software license": "bsl",
    "academic free license": "afl",
    "artistic license": "artistic",
    "common development and distribution license": "cddl",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons zero": "cc0",
    "released into the public domain": "public-domain",
    "gnu free documentation license": "gfdl",
    "open data commons open database license": "odbl",
    "sil open font license": "ofl",
}
ERROR_SHARE = 0.1  # edits allowed for each character of a notice

_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
_PLACES = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64()), ("words", pa.int64()), ("edits", pa.int64()), ("exact_phrase", pa.bool_()), ("score", pa.float64())]))


class Notices:
    """Finds notices, given as lower-case words with their labels."""

    def __init__(self, labels: dict[str, str]):
        import ahocorasick
        import regex

        self.labels, self.patterns, seeds = labels, {}, {}
        for notice in labels:
            edits = int(len(notice) * ERROR_SHARE)
            self.patterns[notice] = (regex.compile(f"(?b)(?: {regex.escape(notice)} ){{e<={edits}}}"), edits)
            cuts = [len(notice) * k // (edits + 2) for k in range(edits + 3)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                seeds.setdefault(notice[a:b], []).append((notice, a))
        self.seeds = ahocorasick.Automaton()
        for seed, uses in seeds.items():
            self.seeds.add_word(seed, (len(seed), uses))
        self.seeds.make_automaton()
        self.match = lru_cache(20_000)(self._match)

    def _match(self, notice: str, part: str) -> tuple[int, int, int] | None:
        """Start, end and edits of the best match in a part of a text."""
        exact = part.find(f" {notice} ")
        if exact >= 0:
            return exact, exact + len(notice) + 2, 0
        hit = self.patterns[notice][0].search(part)
        return hit and (hit.start(), hit.end(), sum(hit.fuzzy_counts))

    def find(self, line: str) -> list[tuple[int, int, int, str]]:
        """(start, end, edits, notice) of every place in a line of words with a space around each."""
        found, near, done = [], {notice: [] for notice in self.labels}, dict.fromkeys(self.labels, -(1 << 60))
        for end, (size, uses) in self.seeds.iter(line):
            for notice, offset in uses:
                start, edits = end - size - offset, self.patterns[notice][1]  # of the space before the notice, were there no edits
                if start < done[notice]:
                    continue
                others = near[notice] = [o for o in near[notice] if o[2] > end - len(notice) - edits - size]
                pair = any(o[1] != offset and abs(o[0] - start) <= edits for o in others)
                others.append((start, offset, end))
                if pair:
                    low = max(0, start - 2 * edits)
                    hit = self.match(notice, line[low : start + len(notice) + 2 + 2 * edits])
                    if hit and (not found or (low + hit[0], low + hit[1], hit[2], notice) != found[-1]):
                        found.append((low + hit[0], low + hit[1], hit[2], notice))
                    # A notice's last space may be the next one's first.
                    done[notice] = low + hit[1] - 1 - edits if hit else start + 1
        return found


@cache
def _usual() -> Notices:
    return Notices(NOTICES)


def find_places(text: str, notices: Notices | None = None) -> tuple[int, list[tuple]]:
    """Number of words, and (label, first word, words, edits, exact phrase, score) of every place, in order."""
    words = text.encode().translate(_WORD_BYTES).split()
    line = b" " + b" ".join(words) + b" "
    found = []
    for phrase, label in PHRASES.items():
        needle, at, counted, word = f" {phrase} ".encode(), 0, 0, 0
        while (at := line.find(needle, at)) >= 0:
            word += line.count(b" ", counted, at)
            found.append((label, word, phrase.count(" ") + 1, 0, True, 1.0))
            counted = at
            at += 1
    notices, spelt, counted, word = notices or _usual(), line.decode(), 0, 0
    for start, end, edits, notice in sorted(notices.find(spelt)):
        word += spelt.count(" ", counted, start + 1)
        counted = start + 1
        found.append((notices.labels[notice], word - (spelt[start] == " "), len(spelt[start:end].split()), edits, False, 1 - edits / len(notice)))
    return len(words), sorted(found, key=lambda p: (p[1], p[0], not p[4]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [f.name for f in _PLACES.value_type]
    for batch in batches:
        counts, places = [], []
        for text in batch.column(1):
            n, found = find_places(text.as_py() or "")
            counts.append(n)
            places.append([dict(zip(names, p)) for p in found])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(places, _PLACES)], ["id", "n_words", "places"])


def license_places(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column``, ``n_words`` and ``places`` for each row of ``docs``.

    A place has a ``label``, the number of its first ``word`` (from 0), how many
    ``words`` it spans, its ``edits``, whether it is an ``exact_phrase`` of
    ``PHRASES`` rather than a notice of ``NOTICES``, and a ``score`` of 1 less the
    share of edited characters.  A-Z count as lower case; words are runs of
    letters, digits and characters beyond ASCII.  Null and empty texts have no
    words and no places; repeated rows and null ids are answered row by row.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    place = "struct<label:string,word:bigint,words:bigint,edits:bigint,exact_phrase:boolean,score:double>"
    return rows.mapInArrow(_scan, f"id long, n_words long, places array<{place}>").withColumnRenamed("id", id_column)
