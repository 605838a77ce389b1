"""The tree of conversation beginnings against one that is built turn by turn.  All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from deskpulse.llm import conversation_tree as trees


def _expected(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ended = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
        ended[tuple(turns)].append(conv)
    nodes = {}
    for node in sorted(members, key=len, reverse=True):
        children = [child for child in members if len(child) == len(node) + 1 and child[:-1] == node]
        leaves = sum(nodes[c][5] for c in children) or 1
        saved = sum(nodes[c][6] for c in children) + (len(members[node]) - 1) * len(node[-1][1].split() if node else [])
        digest = hashlib.sha256(",".join(map(str, sorted(ended[node]))).encode()).hexdigest()
        nodes[node] = (min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children), leaves, saved, digest)
    return sorted(nodes.values(), key=str)


@pytest.mark.parametrize("trie_turns", [1_000_000, 40, 1])
def test_tree_of_random_conversations(spark, monkeypatch, trie_turns):
    monkeypatch.setattr(trees, "_tries", _with_trie_turns(trie_turns))
    rng = random.Random(trie_turns)
    say = [("user", "a b"), ("user", ""), ("assistant", "one two  three"), ("", "a b"), ("user", "long " * 50)]
    conversations = {n: [rng.choice(say) for _ in range(rng.choice([0, 1, 1, 2, 3, 5, 9]))] for n in range(0, 300, 3)}
    conversations |= {n: conversations[3] for n in range(400, 440)} | {900: [say[n % 3] for n in range(300)]}
    rows = [(conv, turn if turn else None, role or None, text or None, "x") for conv, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    df = spark.createDataFrame([*rows, (None, 1, "user", "no conversation", "x")], "conv_id long, turn long, role string, text string, key string")
    ids = spark.createDataFrame([(n,) for n in conversations], "conv_id long")
    assert sorted(map(tuple, trees.conversation_tree(df, ids).collect()), key=str) == _expected(conversations)


def _with_trie_turns(turns: int):
    def run(batches):
        trees.TRIE_TURNS = turns  # in the worker
        one = (batch.slice(at, 1) for batch in batches for at in range(batch.num_rows)) if turns < 1000 else batches
        yield from _tries(one)

    return run


_tries = trees._tries


def test_tables_without_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert trees.conversation_tree(none).count() == 0
    alone = trees.conversation_tree(none, spark.createDataFrame([(4,), (4,), (2,)], "conv_id long")).collect()
    assert [tuple(r) for r in alone] == [(2, 0, None, 2, 0, 1, 0, hashlib.sha256(b"2,4").hexdigest())]


def test_double_array_keeps_every_sequence():
    rng = random.Random(2)
    sequences = sorted({tuple(rng.choices(range(60), k=rng.randrange(6))) for _ in range(3000)})
    bounds = np.cumsum([0, *map(len, sequences)])
    trie = trees.DoubleArray(np.array([c for s in sequences for c in s]), bounds)
    assert len(set(trie.ends.tolist())) == len(sequences) and len(trie.check) < 3 * bounds[-1] + 1000
    for end, sequence in zip(trie.ends.tolist(), sequences):
        path = trie.walk(np.array(sequence, dtype=int))
        assert path[-1] == end and trie.code(path[1:]).tolist() == list(sequence)
