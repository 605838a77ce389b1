"""The tree of all conversation beginnings, with what sharing each of them saves.

Every distinct beginning of a conversation is a node.  Conversations are sorted
by their turns, so each task holds neighbouring branches, and packs them into
double-array tries over dense turn ids: ``BASE[node] + turn`` is the place of a
child, and ``CHECK`` there names its parent.  Only nodes on the first and last
conversation of such a trie can have members elsewhere.  Those few are merged
over all tries, and what stands below them is added up along them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from deskpulse.session import new_work_dir

TRIE_TURNS = 1_000_000  # turns of one double-array trie
_WINDOW = 64  # places tried at once for a node with several children
_WIDTH = 3  # numbers that stand for a turn: two hashes and its words
_NOBODY = hashlib.sha256(b"").hexdigest()


class DoubleArray:
    """A trie of sequences of codes, those with equal beginnings next to each other; ``ends`` has the node that each leads to."""

    def __init__(self, turns: np.ndarray, bounds: np.ndarray):
        nodes = len(turns) + 2
        self.base, self.check = np.zeros(nodes, dtype=np.int64), np.full(nodes, -1, dtype=np.int64)
        self.check[0], self.free, self.from_here = 0, 1, 1
        lengths = np.diff(bounds)
        self.ends, self.depth = np.zeros(len(lengths), dtype=np.int64), [np.zeros(1, dtype=np.int64)]
        active = np.arange(len(lengths))
        for depth in range(int(lengths.max(initial=0))):
            active = active[lengths[active] > depth]
            parent, code = self.ends[active], turns[bounds[active] + depth]
            new = np.ones(len(active), dtype=bool)
            new[1:] = (parent[1:] != parent[:-1]) | (code[1:] != code[:-1])
            placed = self._place(parent[new], code[new])
            self.ends[active] = placed[np.cumsum(new) - 1]
            self.depth.append(placed)

    def _grow(self, size: int) -> None:
        more = size - len(self.check)
        if more > 0:
            more = max(more, len(self.check) // 2)
            self.base = np.append(self.base, np.zeros(more, dtype=np.int64))
            self.check = np.append(self.check, np.full(more, -1, dtype=np.int64))

    def _fit(self, apart: np.ndarray) -> int:
        """The first place found from which all of ``apart`` is free; single children fill the holes left behind."""
        while True:
            self._grow(self.from_here + _WINDOW + int(apart.max()))
            for at in (self.from_here + np.flatnonzero(self.check[self.from_here : self.from_here + _WINDOW] < 0)).tolist():
                if (self.check[at + apart] < 0).all():
                    return at
            self.from_here += _WINDOW

    def _place(self, parents: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Places for the children of one level, given parent by parent."""
        starts = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
        sizes = np.diff(np.append(starts, len(parents)))
        placed = np.empty(len(parents), dtype=np.int64)
        for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
            own = codes[start : start + size]
            own = own - own.min()
            placed[start : start + size] = own + self._fit(own)
            self.check[placed[start : start + size]] = parents[start]
        alone = starts[sizes == 1]
        self._grow(self.free + len(alone))
        holes = self.free + np.flatnonzero(self.check[self.free :] < 0)
        if len(holes) < len(alone):
            self._grow(len(self.check) + len(alone))
            holes = self.free + np.flatnonzero(self.check[self.free :] < 0)
        placed[alone], self.check[holes[: len(alone)]] = holes[: len(alone)], parents[alone]
        self.base[parents] = placed - codes
        taken = np.flatnonzero(self.check[self.free :] < 0)
        self.free = self.free + int(taken[0]) if len(taken) else len(self.check)
        return placed

    def parent(self, nodes: np.ndarray) -> np.ndarray:
        return self.check[nodes]

    def code(self, nodes: np.ndarray) -> np.ndarray:
        """The turn that leads to each node."""
        return nodes - self.base[self.check[nodes]]

    def walk(self, codes: np.ndarray) -> np.ndarray:
        """The nodes along a sequence, the root first; it must be in the trie."""
        path = [0]
        for code in codes.tolist():
            path.append(int(self.base[path[-1]] + code))
            if self.check[path[-1]] != path[-2]:
                raise KeyError(code)
        return np.array(path)


_NODE = pa.schema([
    ("branch", pa.int64()), ("key", pa.binary()), ("parent_key", pa.binary()), ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()),
    ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("words", pa.int64()), ("ends_sha256", pa.string()),
])


def _keys(turns: np.ndarray) -> list[bytes]:
    """A digest of every beginning of a conversation, the empty one first."""
    running, keys = hashlib.blake2b(digest_size=16), [b"root"]
    for turn in turns:
        running.update(turn.tobytes())
        keys.append(running.digest())
    return keys


def _nodes(turns: np.ndarray, bounds: np.ndarray, first: np.ndarray, count: np.ndarray, ends: list[str], branch: int) -> pa.RecordBatch:
    """All nodes of some sorted distinct conversations (``turns`` has a row for each turn).

    Nodes that may have members elsewhere carry a ``key`` and the number of a
    ``branch``; their sums leave out each other and themselves.
    """
    _, seen, codes = np.unique(np.ascontiguousarray(turns).view(f"V{8 * _WIDTH}").ravel(), return_index=True, return_inverse=True)
    codes = np.argsort(np.argsort(seen))[codes]  # numbered as they appear, so that a node's children have numbers close to each other
    words = turns[np.sort(seen), 2]
    trie = DoubleArray(codes, bounds)
    size = len(trie.check)
    n, least, children, leaves, saved = np.zeros(size, np.int64), np.full(size, np.iinfo(np.int64).max), np.zeros(size, np.int64), np.zeros(size, np.int64), np.zeros(size, np.int64)
    n[trie.ends], least[trie.ends] = count, first
    depth, own_words, ended = np.zeros(size, np.int64), np.zeros(size, np.int64), np.full(size, _NOBODY, dtype=object)
    ended[trie.ends] = ends
    paths = [trie.walk(codes[bounds[k] : bounds[k + 1]]) for k in dict.fromkeys((0, len(first) - 1))]
    upper = np.zeros(size, dtype=bool)
    upper[np.concatenate(paths)] = True
    for level in range(len(trie.depth) - 1, 0, -1):
        at = trie.depth[level]
        depth[at], own_words[at] = level, words[trie.code(at)]
        alone, above = ~upper[at], trie.parent(at)
        leaves[at] += alone & (children[at] == 0)
        saved[at] += np.where(alone, (n[at] - 1) * own_words[at], 0)
        np.add.at(n, above, n[at])
        np.minimum.at(least, above, least[at])
        for total, value in ((children, 1), (leaves, leaves[at]), (saved, saved[at])):
            np.add.at(total, above, np.where(alone, value, 0))
    inner = np.concatenate(trie.depth)
    inner = inner[~upper[inner]]
    above = trie.parent(inner)
    under = upper[above]
    rows = {name: [values[inner]] for name, values in {"conv_id": least, "depth": depth, "n_convs": n, "n_children": children, "n_leaves": leaves, "saved_tokens": saved, "words": own_words, "ends_sha256": ended}.items()}
    key_of, met, branches, keys, parents = {}, set(), [None] * len(inner), [None] * len(inner), []
    more = []
    for number, (k, path) in enumerate(zip((0, len(first) - 1), paths)):
        own = _keys(turns[bounds[k] : bounds[k + 1]])
        key_of |= dict(zip(path.tolist(), own))
        branches += [branch + number] * len(path)
        keys += own
        more += [None, *own[:-1]]
        fresh = np.array([p not in met for p in path.tolist()])
        met.update(path.tolist())
        for name, values in {"n_convs": n, "n_children": children, "n_leaves": leaves, "saved_tokens": saved}.items():
            rows[name].append(np.where(fresh, values[path], 0))  # a node on both conversations is counted once
        for name, values in {"conv_id": least, "depth": depth, "words": own_words, "ends_sha256": ended}.items():
            rows[name].append(values[path])
    parents = [key_of[a] if u else None for a, u in zip(above.tolist(), under.tolist())] + more
    unknown = np.append(under, np.ones(len(parents) - len(inner), dtype=bool))
    above_id = np.append(least[above], np.zeros(len(parents) - len(inner), dtype=np.int64))
    columns = {name: np.concatenate(values) for name, values in rows.items()} | {"branch": branches, "key": keys, "parent_key": parents}
    return pa.RecordBatch.from_arrays([pa.array(above_id, mask=unknown) if f.name == "parent_conv_id" else pa.array(columns[f.name], f.type) for f in _NODE], schema=_NODE)


def _tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    task, made, held, size = TaskContext.get().partitionId() << 32, 0, [], 0

    def build() -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        path = table["path"].chunk(0)
        bounds = path.offsets.to_numpy().astype(np.int64)
        turns = path.flatten().to_numpy().reshape(-1, _WIDTH)
        return _nodes(turns, (bounds - bounds[0]) // _WIDTH, table["first"].to_numpy(), table["n"].to_numpy(), table["ends"].to_pylist(), task + 2 * made)

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            size += len(batch["path"].flatten()) // _WIDTH + batch.num_rows
        if size >= TRIE_TURNS:
            yield build()
            held, size, made = [], 0, made + 1
    if held:
        yield build()


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each conversation text (rows sorted by it and then by id) its smallest id, its copies and a digest of their ids."""
    path, first, count, running = None, 0, 0, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"first": first, "n": count, "ends": running.hexdigest()}], pa.schema([("first", pa.int64()), ("n", pa.int64()), ("ends", pa.string())]))

    done = []
    for batch in batches:
        for a, b, conv in zip(*(c.to_pylist() for c in batch.columns)):
            if (a, b) != path:
                if path:
                    done.append(row())
                path, first, count, running = (a, b), conv, 0, hashlib.sha256()
            running.update(f"{',' * (count > 0)}{conv}".encode())
            count += 1
        if len(done) > 1000:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
            done = []
    if path:
        yield from pa.Table.from_batches([*done, row()]).combine_chunks().to_batches()


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    ``conv_id`` is the smallest conversation that begins so, and tells the node
    together with ``depth``, its number of turns; ``parent_conv_id`` tells its
    parent; ``n_convs`` is how many begin so, ``n_children`` and ``n_leaves`` count
    the nodes right below it and the childless ones in its subtree, itself
    included.  ``saved_tokens`` sums over the subtree the words of each node's last
    turn for every conversation but one, which is what caching it would save.
    ``ends_sha256`` is the SHA-256 of the ids that end there, ascending and joined
    by commas.

    Turns follow each other by ``turn``, null first, and equal numbers in a fixed
    order.  Null roles and texts count as empty, null ids are ignored.
    ``conversations`` (conv_id) may name more conversations, which have no turns
    and end at the root.  Without any conversation there is no node.  Other
    columns are ignored.  A conversation's turns stand in one row, 24 bytes each.
    """
    spark, folder = turns.sparkSession, new_work_dir(turns.sparkSession, "conversation_tree")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = F.struct("turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, role, F.lit(1)).alias("b"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    rows = turns.select(F.col("conv_id").cast("long"), said.alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long"), F.lit(None).alias("said")))
    held = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    path = F.flatten(F.transform("said", lambda s: F.array(s.a, s.b, s.words)))
    paths = stored(held.select("conv_id", path.alias("path")).withColumns({"a": F.xxhash64("path"), "b": F.xxhash64("path", F.lit(1))}), "paths")

    # Equal conversations are one; the many copies of one text are read as a sorted stream.
    copies = paths.select("a", "b", "conv_id").repartition("a", "b").sortWithinPartitions("a", "b", "conv_id").mapInArrow(_ends, "first long, n long, ends string")
    distinct = paths.select(F.col("conv_id").alias("first"), "path").join(copies, "first")
    ordered = distinct.repartitionByRange("path").sortWithinPartitions("path")
    schema = "branch long, key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, words long, ends_sha256 string"
    nodes = stored(ordered.mapInArrow(_tries, schema), "nodes")

    # Nodes that several tries may hold: their own sums first, then what each has below it.
    upper, sums = nodes.where("key is not null"), ("n_convs", "n_children", "n_leaves", "saved_tokens")
    merged = upper.groupBy("key").agg(
        F.min("branch").alias("owner"), *(F.max(c).alias(c) for c in ("parent_key", "depth", "words")), F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in sums),
        F.coalesce(F.max(F.when(F.col("ends_sha256") != _NOBODY, F.col("ends_sha256"))), F.lit(_NOBODY)).alias("ends_sha256"),
    )
    merged = stored(merged, "merged")
    below = merged.groupBy(F.col("parent_key").alias("key")).agg(F.count(F.lit(1)).alias("more"))
    merged = merged.join(below, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0))).drop("more")
    merged = merged.withColumns({"n_leaves": F.col("n_leaves") + (F.col("n_children") == 0).cast("long"), "saved_tokens": F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("words")})
    # Each node is counted on one branch, from which all nodes above it get it.
    down = Window.partitionBy("branch").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    own = upper.select("branch", "key").join(merged.select("key", "owner", "depth", "n_leaves", "saved_tokens"), "key")
    own = own.select("key", *(F.sum(F.when(F.col("branch") == F.col("owner"), F.col(c)).otherwise(0)).over(down).alias(c) for c in ("n_leaves", "saved_tokens")))
    merged = merged.drop("n_leaves", "saved_tokens").join(own.groupBy("key").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")), "key")
    merged = stored(merged.drop("owner", "words"), "upper")

    names = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    columns = ["conv_id", "depth", "parent_conv_id", *sums, "ends_sha256"]
    known = nodes.where("key is null and parent_key is null").select(columns)
    rest = nodes.where("key is null and parent_key is not null").select("parent_key", *(c for c in columns if c != "parent_conv_id"))
    rest = rest.unionByName(merged.select(rest.columns)).join(names, "parent_key", "left").withColumnRenamed("above", "parent_conv_id")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return known.unionByName(rest.select(known.columns)).select(columns)
