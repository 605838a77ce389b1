"""Log-probabilities of texts from a probabilistic suffix tree over words.

A context is what stands before a word.  After a context the tree keeps those
next words whose distribution there diverges from that after the next shorter
context by more than it costs to note them; all others share the rest of the
probability in the shorter context's proportions.  A context grows by one more
word where the tree has it already, for as long as any next word is kept.  Beyond
two words it grows only for next words that are not near certain yet.  A word is
scored by the longest context that the tree has for it.

Words and runs of words are known by 64-bit hashes.  A filter tells before any
shuffle which runs occur often enough to be learnt.  The tree is
a table of what each of them adds to a text's score, so a score is a plain sum:
a word adds its own log-probability and what it leaves to the words behind it, a
run adds its difference from the shorter context.  Tasks hold the most frequent
entries, whose number is bounded; the others are met in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from deskpulse.llm.seen_twice import COLUMNS, SeenTwice, filter_bits, record
from deskpulse.llm.words import hash_words, mix, text_buffer
from deskpulse.session import new_work_dir

SHARED = 2e-7  # share of all tokens from which tasks hold an entry; at most 5 million words, and as many runs of each length, reach it
KEPT_BACK = 0.5  # occurrences that each kept next word leaves to the others
LEAST_RATIO = 1.5  # by which a context must raise the probability of a next word that it keeps
LEAST_RUNS = 4  # occurrences in the whole corpus from which on a run is learnt
BATCH_ROWS = 250  # texts worked on at once, which bounds a task's memory
GATHERED = 2_000_000  # words or runs that a task counts at once
_AT_ONCE = 10  # lengths of runs over four words that are counted in one pass

_END = np.uint64(0x1D8E4E27C47D124F)  # closes a text, and stands before its first word


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token, its text, and its place there."""
    words, bounds = hash_words(*text_buffer(texts))
    tokens = np.insert(words, bounds[1:], _END)
    sizes = np.diff(bounds) + 1
    return tokens, np.repeat(np.arange(len(texts)), sizes), np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _runs(tokens: np.ndarray, place: np.ndarray, longest: int, recurring: Filter | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of two tokens and more: where they end, the run before the last token, the run after the first, and their own hash.

    The end of a text stands before its first word.  With ``recurring``, runs of
    four and more come only where all runs of three in them may be in that filter.
    """
    before, at = np.append(_END, tokens[:-1]), np.arange(len(tokens))
    context, tail = np.where(place == 0, _END, before), tokens
    for size in range(2, longest + 1):
        run = _run(context, tail)
        yield at, context, tail, run
        if size == 3 and recurring:
            again = recurring.may_have(run)
            at, run = at[again], run[again]
        whole = np.zeros(len(tokens), dtype=np.uint64)
        whole[at] = run
        at = at[(place[at] >= size - 1) & (whole[at - 1] != 0)]
        context, tail = whole[at - 1], whole[at]


def _run(context: np.ndarray, token: np.ndarray) -> np.ndarray:
    return mix(context * np.uint64(0x9E3779B97F4A7C15) ^ token)


class _Lookup:
    """Finds hashes among sorted ones: their highest bits tell where to start, as hashes are spread evenly."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.append(keys, np.uint64(2**64 - 1))
        self.shift = np.uint64(64 - max(1, len(keys).bit_length()))
        firsts = np.arange(1 << 64 - int(self.shift), dtype=np.uint64) << self.shift
        self.starts = np.searchsorted(keys, firsts).astype(np.int32)

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of ``wanted``, and which of them are there."""
        at = self.starts[wanted >> self.shift]
        while (behind := self.keys[at] < wanted).any():
            at += behind
        return at, (self.keys[at] == wanted) & (at < len(self.keys) - 1)


def _gathered(pieces: Iterator[tuple[np.ndarray, ...]]) -> Iterator[tuple[np.ndarray, ...]]:
    """The same columns in fewer and longer pieces."""
    held, size = [], 0
    for piece in pieces:
        held.append(piece)
        size += len(piece[0])
        if size >= GATHERED:
            yield tuple(map(np.concatenate, zip(*held)))
            held, size = [], 0
    if size:
        yield tuple(map(np.concatenate, zip(*held)))


def _together(hashes: np.ndarray) -> np.ndarray:
    """An order by the hashes' highest bits.  It may part a few equal ones, which costs a sum of their counts nothing, and takes far less time than a full one."""
    low = np.uint64((1 << len(hashes).bit_length()) - 1)
    return (np.sort(hashes & ~low | np.arange(len(hashes), dtype=np.uint64)) & low).view(np.int64)


def _distinct(context: np.ndarray, tail: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct runs of a context and its tail, and how often each occurs; equal contexts together, as they compress better."""
    run = _run(context, tail)
    order = _together(run)
    run = run[order]
    starts = np.flatnonzero(np.append(True, run[1:] != run[:-1])[: len(run)])
    first, n = order[starts], np.diff(np.append(starts, len(run)))
    order = _together(context[first])
    first = first[order]
    return context[first].view(np.int64), tail[first].view(np.int64), n[order]


def _counted(pieces: Iterator[tuple[int, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """How often each run occurs, from pieces of a run's size, contexts and tails."""
    sized = ((np.full(len(context), size, dtype=np.int8), context, tail) for size, context, tail in pieces)
    for sizes, context, tail in _gathered(sized):
        for size in np.unique(sizes):
            own = sizes == size
            found = _distinct(context[own], tail[own])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found[0]), size, dtype=np.int32)), *map(pa.array, found)], ["size", "context", "tail", "c"])


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, BATCH_ROWS) for batch in batches for at in range(0, batch.num_rows, BATCH_ROWS))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with their occurrences in learnt texts (c) and in all (n)."""
    def words() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in _small(batches):
            tokens, owner, _ = _tokens(batch.column(1))
            yield tokens, pc.fill_null(batch.column(0), False).to_numpy(zero_copy_only=False)[owner]

    for tokens, learnt in _gathered(words()):
        order = _together(tokens)
        tokens = tokens[order]
        starts = np.flatnonzero(np.append(True, tokens[1:] != tokens[:-1]))
        c, n = np.add.reduceat(learnt[order].astype(np.int64), starts), np.diff(np.append(starts, len(tokens)))
        yield pa.RecordBatch.from_arrays([pa.array(tokens[starts].view(np.int64)), pa.array(c), pa.array(n)], ["key", "c", "n"])


def _name_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        context, tail = (batch.column(c).to_numpy().view(np.uint64) for c in ("context", "tail"))
        yield pa.RecordBatch.from_arrays([pa.array(_run(context, tail).view(np.int64)), *batch.columns], ["key", "context", "tail", "c"])


class Filter:
    """Tells most keys that a stored table lacks from those it has, in bounded memory; a fuller table only lets more through."""

    def __init__(self, table: DataFrame, skip: int = 0):
        """``skip``: lowest bits of a key to leave out, so that two filters err on different keys."""
        self.size, self.skip = filter_bits(table.count()), np.uint64(skip)
        slot = F.shiftrightunsigned("key", skip).bitwiseAND((1 << self.size) - 1) + 1
        maps = table.groupBy(F.bitmap_bucket_number(slot).alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).toArrow()
        self.bits = np.zeros((max(1, (1 << self.size) >> 15), 4096), dtype=np.uint8)
        for at, bits in zip(maps["at"].to_pylist(), maps["bits"]):
            self.bits[at - 1] = np.frombuffer(bits.as_buffer(), dtype=np.uint8)
        self.bits = self.bits.ravel()

    def may_have(self, keys: np.ndarray) -> np.ndarray:
        slot = (keys >> self.skip & np.uint64((1 << self.size) - 1)).view(np.int64)
        return (self.bits[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)


def _compared(runs: DataFrame, shorter: DataFrame, totals: DataFrame, learnt: int, size: int) -> DataFrame:
    """``runs`` (key, context, tail, c) with the occurrences of their context, their log10 probability without its first word (plain), and whether the tree keeps them.

    ``totals`` has the occurrences of each context, ``shorter`` the log10 probability of
    each tail without it.  Noting a run costs as much for each word of its context,
    and from two words on a context grows only where the tree has it already.
    """
    tails = shorter.where("grown") if "grown" in shorter.columns else shorter
    runs = runs.join(tails.select(F.col("key").alias("tail"), F.col("log_p").alias("plain")), "tail")
    runs = runs.join(totals.select(F.col("key").alias("context"), F.col("c").alias("total")), "context").drop("tail")
    cost = (size - 1) * float(np.log(learnt))
    raised = F.ln(F.col("c") / F.col("total")) - F.col("plain") * float(np.log(10))
    return runs.withColumn("kept", (raised >= float(np.log(LEAST_RATIO))) & (F.col("c") * raised >= cost))


def _diverging(runs: DataFrame, learnt: int) -> DataFrame:
    """Compared runs with log_p, what each adds to the shorter context's log10 probability, and what its context leaves to others."""
    chance = (F.col("c") - KEPT_BACK) / F.col("total")
    taken = runs.where("kept").groupBy("context").agg(F.sum(chance).alias("taken"))
    runs = runs.join(taken, "context", "left")
    runs = runs.withColumn("rest", F.when(F.col("taken") > 0, F.log10(F.greatest(1 - F.col("taken"), F.lit(KEPT_BACK / learnt)))).otherwise(0.0))
    runs = runs.withColumn("log_p", F.when(F.col("kept"), F.log10(chance)).otherwise(F.col("plain") + F.col("rest")))
    more = F.when(F.col("kept"), F.col("log_p") - F.col("plain") - F.col("rest")).alias("more")
    return runs.select("key", "context", "c", F.when(F.col("kept"), F.col("total")).alias("total"), "kept", F.col("taken").isNotNull().alias("grown"), F.when(F.col("kept"), F.col("rest")).alias("rest"), "log_p", more)


def _entries(runs: DataFrame) -> DataFrame:
    """What kept runs and their contexts add to scores."""
    kept, none = runs.where("kept"), [F.lit(0.0).alias("base"), F.lit(0).cast("long").alias("known")]
    rests = kept.groupBy("context").agg(F.max("total").alias("n"), F.max("rest").alias("more"))
    return kept.select("key", F.col("c").alias("n"), *none, "more").unionByName(rests.select(F.col("context").alias("key"), "n", *none, "more"))


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries made and run here lose their shuffle files when they end, not only when the driver happens to collect its garbage."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    usual = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.unset(name) if usual is None else spark.conf.set(name, usual)


def text_scores(docs: DataFrame, learn: F.Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Scores of each row of ``docs`` by models of the rows where ``learn`` holds.

    Columns: ``id_column``; ``n_tokens``, words and one end; ``n_known``, those seen in
    learning; ``train_tokens``; ``base_score``, log10 by single-word counts with 0.1
    added to each; ``score``, log10 by the suffix tree.  A-Z count as lower case.

    Null and empty texts are one end token; rows are scored each on its own,
    whatever their ids; a null ``learn`` counts as false.  Other columns are ignored.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "text_scores")

    def stored(table: DataFrame, name: str) -> DataFrame:
        with _shuffles_removed(spark):
            table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    texts = docs.select(learn.alias("learn"), F.col(text_column).alias("text"))
    words = stored(texts.mapInArrow(_count_words, "key long, c long, n long").groupBy("key").agg(F.sum("c").alias("c"), F.sum("n").alias("n")), "counting/words")
    learnt, distinct, tokens = words.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count_if(F.col("c") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    words = words.withColumn("log_p", F.log10((F.col("c") + 0.1) / (learnt + 0.1 * (distinct + 1))))
    learning, bits = texts.where("learn").select("text"), filter_bits(2 * learnt, each=4)

    # Runs of two and three words that are too rare to be learnt are never shuffled.
    def see(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = (_tokens(batch.column(0)) for batch in _small(batches))
        for (runs,) in _gathered((run,) for words, _, place in tokens for *_, run in _runs(words, place, 3)):
            yield record(runs, bits, probes=1, times=LEAST_RUNS)

    with _shuffles_removed(spark):
        often = spark.sparkContext.broadcast(SeenTwice(learning.mapInArrow(see, COLUMNS), bits, probes=1, times=LEAST_RUNS))

    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for batch in _small(batches):
            tokens, _, place = _tokens(batch.column(0))
            for size, (_, context, tail, run) in enumerate(_runs(tokens, place, 3), 2):
                kept = often.value.may_have(run)
                yield size, context[kept], tail[kept]

    counted, named = "size int, context long, tail long, c long", "key long, context long, tail long, c long"

    def total(counts: DataFrame) -> DataFrame:
        return counts.groupBy("size", "context", "tail").agg(F.sum("c").alias("c")).where(F.col("c") >= LEAST_RUNS)

    counts = stored(total(learning.mapInArrow(lambda batches: _counted(short(batches)), counted)), "counting/counts")
    often.destroy()
    found, totals, size, counted_to, recurring, doubted, leads = [words], words, 1, 3, None, None, None
    while size < 3 or not found[-1].where("kept").isEmpty():
        size += 1
        if size > counted_to:
            # Longer runs recur only where all shorter ones in them do.  They can be kept only where the
            # tree has their context and leaves their last word in doubt; what stands before it counts the context.
            if size == 4:
                in_doubt = F.col("grown") & (F.col("log_p") <= -float(np.log10(LEAST_RATIO)))
                recurring, doubted = Filter(found[-1]), Filter(found[-1].where(in_doubt), skip=32)
            else:  # Both end with a context that the tree has, or have it just before their last word.
                leads = Filter(found[-1].where("kept").select(F.col("context").alias("key")).distinct())
            counted_to = size if size == 4 else size + _AT_ONCE - 1
            sent = spark.sparkContext.broadcast((size, counted_to, recurring, doubted, leads))

            def long(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
                shortest, longest, recurring, doubted, leads = sent.value
                for batch in _small(batches):
                    tokens, _, place = _tokens(batch.column(0))
                    grows = np.zeros(len(tokens), dtype=bool)
                    for length, (at, context, tail, run) in enumerate(_runs(tokens, place, longest, recurring), 2):
                        if length == 3:
                            grows[at] = recurring.may_have(run) & doubted.may_have(run)
                            grows[:-1] |= grows[1:]
                        if length == shortest - 1 and leads:
                            led = np.zeros(len(tokens), dtype=bool)
                            led[at] = leads.may_have(context) | leads.may_have(tail)
                            grows &= led
                        if length >= shortest:
                            kept = grows[at]
                            yield length, context[kept], tail[kept]

            counts = stored(total(learning.mapInArrow(lambda batches: _counted(long(batches)), counted)), f"counting/counts-{size}")
            sent.destroy()
        runs = counts.where(F.col("size") == size).select("context", "tail", "c").mapInArrow(_name_runs, named)
        compared = stored(_compared(runs, found[-1], totals, max(2, learnt), size), f"counting/compared-{size}")
        found.append(stored(_diverging(compared, max(2, learnt)), f"counting/runs-{size}"))
        totals = runs

    own = words.select("key", "n", F.col("log_p").alias("base"), (F.col("c") > 0).cast("long").alias("known"), F.col("log_p").alias("more"))
    tree = reduce(DataFrame.unionByName, map(_entries, found[1:]), own).groupBy("key").agg(F.max("n").alias("n"), *(F.sum(c).alias(c) for c in ("base", "known", "more")))
    tree = stored(tree, "tree")
    counting = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/counting")
    counting.getFileSystem(spark._jsc.hadoopConfiguration()).delete(counting, True)  # only the tree is needed from here on
    is_shared = F.col("n") >= SHARED * tokens
    shared = tree.where(is_shared).drop("n").toArrow()
    order = np.argsort(shared["key"].to_numpy().view(np.uint64))
    shared = spark.sparkContext.broadcast([_Lookup(shared["key"].to_numpy().view(np.uint64)[order]), *(shared[c].to_numpy()[order] for c in ("base", "known", "more"))])
    has, others = (spark.sparkContext.broadcast(Filter(table, skip)) for table, skip in ((tree, 0), (tree.where(~is_shared), 32)))
    recurs, longest = spark.sparkContext.broadcast(recurring), size - 1

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, *values = shared.value
        for batch in _small(batches):
            tokens, owner, place = _tokens(batch.column(1))
            rows, sums, asked, known = batch.num_rows, np.zeros((3, batch.num_rows)), [], np.ones(len(tokens), dtype=bool)
            for ends, wanted in ((np.arange(len(tokens)), tokens), *((at, run) for at, _, _, run in _runs(tokens, place, longest, recurs.value))):
                # The tree has a run only where it has the shorter one that ends with it or just before.
                likely = np.flatnonzero(known[ends] | known[ends - 1])
                likely = likely[has.value.may_have(wanted[likely])]
                ends, wanted = ends[likely], wanted[likely]
                known[:], known[ends], of = False, True, owner[ends]
                at, there = keys.find(wanted)
                for total, value in zip(sums, values):
                    total += np.bincount(of[there], value[at[there]], rows)
                left = np.flatnonzero(~there)
                left = left[others.value.may_have(wanted[left])]
                asked.append((of[left], wanted[left]))
            of, wanted = map(np.concatenate, zip(*asked))
            order = np.argsort(of, kind="stable")
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(np.bincount(owner, minlength=rows)), pa.array(sums[0]), pa.array(sums[1].astype(np.int64)), pa.array(sums[2]),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(of[order], np.arange(rows + 1)).astype(np.int32)), pa.array(wanted[order].view(np.int64))),
            ], ["id", "n_tokens", "base", "known", "more", "asked"])

    kind = docs.schema[id_column].dataType.simpleString()
    scored = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(score, f"id {kind}, n_tokens long, base double, known long, more double, asked array<long>")
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "texts")
    added = scored.select("row", F.explode("asked").alias("key")).join(tree.where(~is_shared).drop("n"), "key")
    added = added.select("row", F.lit(None).cast(kind).alias("id"), F.lit(0).cast("long").alias("n_tokens"), "base", "known", "more")
    sums = scored.select(*added.columns).unionByName(added).groupBy("row").agg(F.max("id").alias("id"), *(F.sum(c).alias(c) for c in ("n_tokens", "base", "known", "more")))
    return sums.select(
        F.col("id").alias(id_column), "n_tokens", F.col("known").alias("n_known"), F.lit(learnt).cast("long").alias("train_tokens"), F.col("base").alias("base_score"), F.col("more").alias("score")
    )
