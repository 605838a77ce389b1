"""Lines that an earlier document already holds, taken out of all later ones.

Two Bloom filters tell which lines may occur more than once.  Only those are
shuffled, as digests, to find the first document of each; and only the texts
that hold one of them meet the list of what they lose.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from deskpulse.llm.seen_twice import COLUMNS, SeenTwice, filter_bits, record
from deskpulse.operators.joins import lookup_join
from deskpulse.session import new_work_dir

LEAST_CHARS = 10  # shorter lines may repeat
BATCH_ROWS = 2000
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_SPACE = b" \t\n\x0b\x0c\r"


def line_keys(text: bytes, least: int = LEAST_CHARS) -> list[bytes]:
    """A digest of each line without outer white space and in lower case (A-Z only); empty for lines under ``least`` characters."""
    keys = []
    for line in text.translate(_LOWER).split(b"\n"):
        line = line.strip(_SPACE)
        counts = len(line) >= least and (len(line) >= 4 * least or len(line.decode()) >= least)
        keys.append(blake2b(line, digest_size=16).digest() if counts else b"")
    return keys


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH_ROWS):
            part = batch.slice(at, BATCH_ROWS)
            yield part, [text or b"" for text in part.column(1).cast(pa.large_binary()).to_pylist()]


def _numbers(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), dtype="<u8")[::2]


def without_repeated_lines(docs: DataFrame, least: int = LEAST_CHARS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column``, ``text_column``, ``n_lines``, ``n_dropped`` for each row of ``docs``, the text without lines that a smaller id holds.

    Lines are what stands between line feeds.  They count as equal without
    white space at their ends and with A-Z in lower case; those under ``least``
    characters are left alone.  A document keeps a line that it alone repeats.

    Null and empty texts are one empty line.  Rows that repeat an id count as
    one document.  Rows with a null id keep all their lines and take none from
    others.  Other columns of ``docs`` are ignored.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "repeated_lines")
    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    breaks = F.octet_length("text") - F.octet_length(F.translate("text", "\n", ""))
    bits = filter_bits(texts.agg(F.coalesce(F.sum(F.coalesce(breaks, F.lit(0)) + 1), F.lit(0))).first()[0])

    def see(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _texts(batches):
            yield record(_numbers([key for text in rows for key in {*line_keys(text, least)}]), bits)

    twice = spark.sparkContext.broadcast(SeenTwice(texts.where("id is not null").mapInArrow(see, COLUMNS), bits))

    def suspected(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes], np.ndarray, np.ndarray]]:
        """Each batch with its texts' distinct keys that may repeat, and the rows they stand in."""
        for part, rows in _texts(batches):
            own = [[key for key in {*line_keys(text, least)} if key] for text in rows]
            keys, owner = [key for found in own for key in found], np.repeat(np.arange(len(own)), [*map(len, own)])
            again = np.flatnonzero(twice.value.may_have(_numbers(keys)))
            yield part, [keys[k] for k in again.tolist()], owner[again], np.isin(np.arange(len(own)), owner[again])

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, keys, owner, _ in suspected(batches):
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), part.column(0).take(pa.array(owner))], ["key", "id"])

    def touched(wanted: bool) -> callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part, _, _, has in suspected(batches):
                yield part.filter(pa.array(has == wanted))

        return run

    texts.where("id is not null").mapInArrow(suspects, f"key binary, id {kind}").write.parquet(f"{folder}/suspects")
    found = spark.read.parquet(f"{folder}/suspects")
    first = found.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").drop("last")
    first.write.parquet(f"{folder}/first")
    late = lookup_join(found, spark.read.parquet(f"{folder}/first"), "key", "inner").where("id > first")
    lost = late.groupBy("id").agg(F.collect_set("key").alias("lost"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in _texts(batches):
            kept, counts, dropped = [], [], []
            for text, lost in zip(rows, part.column(2).to_pylist()):
                lines = text.split(b"\n")
                if lost:
                    gone = {*lost}
                    left = [line for line, key in zip(lines, line_keys(text, least)) if key not in gone]
                else:
                    left = lines
                kept.append(b"\n".join(left))
                counts.append(len(lines))
                dropped.append(len(lines) - len(left))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64())], ["id", "text", "n_lines", "n_dropped"])

    schema, none = f"id {kind}, text string", F.lit(None).cast("array<binary>")
    known = texts.where("id is not null")
    whole = known.mapInArrow(touched(False), schema).unionByName(texts.where("id is null")).withColumn("lost", none)
    shorter = known.mapInArrow(touched(True), schema).join(lost, "id", "left")
    return whole.unionByName(shorter).mapInArrow(cut, f"{schema}, n_lines long, n_dropped long").withColumnsRenamed({"id": id_column, "text": text_column})
