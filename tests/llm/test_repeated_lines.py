"""Repeated lines against a plain version that knows every line's first document.  All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from deskpulse.llm.repeated_lines import without_repeated_lines
from deskpulse.llm.seen_twice import SeenTwice, record, COLUMNS

SPACE = " \t\n\x0b\x0c\r"


def _key(line: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def test_repeated_lines_stay_in_their_first_document(spark):
    rng = random.Random(3)
    shared = [f"a shared line, number {n}" for n in range(30)] + ["short", "ÄÖÜäöüßéèê", "Ä" * 9, " padded  "]
    rows = [(n, "\n".join(rng.choice([" {}\t", "{}", "{}\r"]).format(rng.choice([str.upper, str.title, str])(rng.choice(shared + [f"only in {n} and {rng.random()}"]))) for _ in range(rng.randrange(9)))) for n in range(120)]
    rows += [(200, None), (201, ""), (202, "\n\n"), (203, "x" * 300_000 + "\n" + shared[0]), (204, "twice in one text\ntwice in one text"), (205, rows[5][1]), (205, rows[5][1]), (None, shared[0] + "\n" + shared[0])]
    first: dict[str, int] = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if doc is not None:
                first[_key(line)] = min(first.get(_key(line), doc), doc)
    expected = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if doc is None or len(_key(line)) < 10 or first[_key(line)] == doc]
        expected.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    df = spark.createDataFrame([(*r, "k", "i") for r in rows], "doc_id long, text string, key string, id string")
    order = lambda row: (row[0] is None, row[0] or 0, row[1])
    found = without_repeated_lines(df)
    assert found.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert sorted(map(tuple, found.collect()), key=order) == sorted(expected, key=order)
    assert without_repeated_lines(df.where("false")).count() == 0


def test_filters_miss_no_repeated_hash(spark):
    rng = np.random.default_rng(1)
    single, again = np.split(rng.integers(0, 1 << 63, 6000, dtype=np.uint64), [5000])
    batches = [record(np.concatenate([part, again[:500]]), 20) for part in np.split(single, 5)] + [record(np.repeat(again[500:], 2), 20), record(again[:0], 20)]
    seen = SeenTwice(spark.createDataFrame(pa.Table.from_batches(batches)).selectExpr(*(f"cast({c.split()[0]} as {c.split()[1]}) {c.split()[0]}" for c in COLUMNS.split(", "))), 20)
    assert seen.may_have(again).all() and seen.may_have(single).mean() < 0.01


def test_filters_count_what_one_batch_repeats(spark):
    rare, often = np.split(np.random.default_rng(2).integers(0, 1 << 63, 2000, dtype=np.uint64), 2)
    batches = [record(np.concatenate([np.repeat(rare, 2), np.repeat(often, 3)]), 20, probes=1, times=4), record(np.concatenate([rare, often]), 20, probes=1, times=4)]
    table = spark.createDataFrame(pa.Table.from_batches(batches)).selectExpr(*(f"cast({c.split()[0]} as {c.split()[1]}) {c.split()[0]}" for c in COLUMNS.split(", ")))
    seen = SeenTwice(table, 20, probes=1, times=4)
    assert seen.may_have(often).all() and seen.may_have(rare).mean() < 0.01
