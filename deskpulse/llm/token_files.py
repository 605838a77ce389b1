"""Files of token ids that give any token directly, without decoding what stands before it.

Ids are split into 8-bit chunks.  The first level holds the lowest chunk of
every id; a bitmap marks the ids that continue, whose next chunks follow each
other in the next level.  A directory of counts along each bitmap gives a
chunk's place in the next level, so one id or a range is read by its position.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from deskpulse.llm.shared_files import committed, locate
from deskpulse.llm.tokens import encode_batches, encoder
from deskpulse.session import new_work_dir

MAGIC = b"TOKDAC01"
FILE_TOKENS = 16_000_000
READ_TOKENS = 1_000_000
_BLOCK = 512  # bits of a bitmap for one entry of its directory


def encode_levels(ids: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Chunks, continuation bitmap and directory of each level."""
    levels, rest = [], np.asarray(ids, dtype=np.uint32)
    while True:
        higher = rest >> np.uint32(8)
        more = higher > 0
        bits = np.packbits(more, bitorder="little")
        counts = np.add.reduceat(more, np.arange(0, len(more), _BLOCK), dtype=np.int64) if len(more) else np.zeros(0, dtype=np.int64)
        levels.append(((rest & np.uint32(255)).astype(np.uint8), bits, np.concatenate([[0], np.cumsum(counts)]).astype("<i8")))
        if not more.any():
            return levels
        rest = higher[more]


class TokenFile:
    """A reader of one file: ``ids(start, stop)`` reads only the bytes that hold these ids."""

    def __init__(self, uri: str):
        system, path = locate(uri)
        self.file = system.open_input_file(path)
        size = self.file.size()
        tail = self.file.read_at(16, size - 16)
        if tail[8:] != MAGIC:
            raise ValueError(f"{uri} is not a whole token file")
        length = int.from_bytes(tail[:8], "little")
        self.parts = json.loads(self.file.read_at(length, size - 16 - length))
        self.tokens = self.parts["tokens"]
        self.doc_ids = self._read("doc_ids", "<i8", 0, self.parts["docs"])
        self.has_id = self._read("has_id", "u1", 0, self.parts["docs"]).astype(bool)
        self.starts = self._read("starts", "<i8", 0, self.parts["docs"] + 1)

    def _read(self, part: str, kind: str, first: int, last: int) -> np.ndarray:
        width = np.dtype(kind).itemsize
        return np.frombuffer(self.file.read_at((last - first) * width, self.parts[part] + first * width), dtype=kind)

    def _rank(self, level: int, place: int) -> int:
        """How many ids before ``place`` continue in the next level."""
        block = place // _BLOCK
        bits = self._read(f"bits{level}", "u1", block * _BLOCK // 8, (place + 7) // 8)
        return int(self._read(f"ranks{level}", "<i8", block, block + 1)[0]) + int(np.unpackbits(bits, bitorder="little")[: place - block * _BLOCK].sum())

    def ids(self, start: int, stop: int, level: int = 0) -> np.ndarray:
        if stop <= start:
            return np.zeros(0, dtype=np.uint32)
        values = self._read(f"chunks{level}", "u1", start, stop).astype(np.uint32)
        if level + 1 < self.parts["levels"]:
            bits = self._read(f"bits{level}", "u1", start // 8, (stop + 7) // 8)
            more = np.unpackbits(bits, bitorder="little")[start % 8 : start % 8 + stop - start].astype(bool)
            first = self._rank(level, start)
            values[more] |= self.ids(first, first + int(more.sum()), level + 1) << np.uint32(8)
        return values

    def __enter__(self) -> "TokenFile":
        return self

    def __exit__(self, *_) -> None:
        self.file.close()


def write_token_file(uri: str, doc_ids: list[int | None], texts: list[np.ndarray]) -> int:
    """Write documents' ids as one file; return how many ids it holds."""
    starts = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype("<i8")
    levels = encode_levels(np.concatenate(texts) if texts else np.zeros(0, dtype=np.uint32))
    parts: dict[str, int] = {"tokens": int(starts[-1]), "docs": len(doc_ids), "levels": len(levels)}
    arrays = {"doc_ids": np.array([d or 0 for d in doc_ids], dtype="<i8"), "has_id": np.array([d is not None for d in doc_ids], dtype="u1"), "starts": starts}
    for k, (chunks, bits, ranks) in enumerate(levels):
        arrays |= {f"chunks{k}": chunks, f"bits{k}": bits, f"ranks{k}": ranks}
    with committed(uri) as out:
        for name, values in arrays.items():
            parts[name] = out.tell()
            out.write(values.tobytes())
        index = json.dumps(parts).encode()
        out.write(index + len(index).to_bytes(8, "little") + MAGIC)
    return int(starts[-1])


def _writer(folder: str, vocabulary: str, end_id: int, file_tokens: int) -> callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made = TaskContext.get().partitionId(), 0

        def store() -> pa.RecordBatch:
            path = f"{folder}/tokens-{task:06d}-{made:06d}.dac"
            count = write_token_file(path, docs, texts)
            return pa.RecordBatch.from_pylist([{"path": path, "task": task, "part": made, "docs": len(docs), "tokens": count}])

        docs, texts, size = [], [], 0
        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), encode_batches(batch.column(1), vocabulary)):
                docs.append(doc)
                texts.append(np.append(ids, np.uint32(end_id)))
                size += len(texts[-1])
                if size >= file_tokens:
                    yield store()
                    docs, texts, size, made = [], [], 0, made + 1
        if docs:
            yield store()
        encoder(vocabulary).forget()  # the worker goes on to other tasks

    return run


def write_tokens(docs: DataFrame, folder: str, vocabulary: str, end_id: int = 0, file_tokens: int = FILE_TOKENS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Write all documents' ids in ascending order of their id; return the manifest of the files.

    Each text is followed by ``end_id``.  A file holds whole documents and is
    closed at ``file_tokens`` ids.  The manifest (``path``, ``docs``, ``tokens`` and
    ``start``, the ids in all files before) is stored beside the files once all
    of them are complete.  Null and empty texts are the end id alone; null
    document ids come first; rows that repeat an id stand next to each other.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    written = ordered.mapInArrow(_writer(folder, vocabulary, end_id, file_tokens), "path string, task long, part long, docs long, tokens long")
    written.write.parquet(f"{folder}/written")
    before = Window.orderBy("task", "part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    manifest = docs.sparkSession.read.parquet(f"{folder}/written").withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    manifest.select("path", "docs", "tokens", "start").write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.parquet(f"{folder}/manifest")


def _reader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            with TokenFile(row["path"]) as file:
                at = 0
                while at < len(file.doc_ids):
                    end = max(at + 1, int(np.searchsorted(file.starts, file.starts[at] + READ_TOKENS, side="right")) - 1)
                    ids = file.ids(int(file.starts[at]), int(file.starts[end])).astype("<u4")
                    cuts = file.starts[at : end + 1] - file.starts[at]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(file.doc_ids[at:end], mask=~file.has_id[at:end]), pa.array(file.starts[at:end] + row["start"]), pa.array(np.diff(cuts)),
                         pa.array([ids[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())],
                        ["doc_id", "start", "n_tokens", "token_ids"],
                    )
                    at = end


def read_tokens(manifest: DataFrame) -> DataFrame:
    """One row for each document of the files: ``doc_id``, ``start``, ``n_tokens``, ``token_ids`` (little-endian 32-bit)."""
    files = manifest.select("path", "start")
    files = files.repartition(max(1, files.count()))  # a number of its own keeps small files from being merged into one task
    return files.mapInArrow(_reader, "doc_id long, start long, n_tokens long, token_ids binary")


def token_store(docs: DataFrame, vocabulary: str, end_id: int = 0) -> DataFrame:
    """Write ``docs`` to a new folder of token files and read them back."""
    return read_tokens(write_tokens(docs, new_work_dir(docs.sparkSession, "tokens"), vocabulary, end_id))
