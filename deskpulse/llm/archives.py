"""Web pages as WARC archives: written in order of their ids by all tasks at once, and read back.

The bytes depend only on the pages: headers, digests and record ids are made
anew from them, equal payloads are stored once, and files are closed by their
compressed size.  A file appears under its name once it is whole, and the
manifest names the files once all are there.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from deskpulse.llm.shared_files import committed, locate

FILE_BYTES = 1 << 30
SHARED_PAYLOAD_BYTES = 1000  # smaller payloads are stored each time
_COMPRESSION = 6
_RECORD_ID = re.compile(r"<urn:page:(-?\d*):")


def _record(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member; a revisit keeps the HTTP header, which tells the payload's length, and no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    number = "" if page is None else page
    spelt = "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{number}:{digest}>", f"WARC-Date: {date}",
        "WARC-Target-URI: " + re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank"),
        f"WARC-Payload-Digest: {spelt}", "WARC-Block-Digest: sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode(),
    ]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}:{digest}>"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(_COMPRESSION, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def _writer(folder: str, file_bytes: int, date: str) -> callable:
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        known = None
        for batch in batches:
            for page, digest, is_page, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if is_page:
                    yield _record(page, url, (html or "").encode(), digest, known[2] if known and known[:2] == (page, digest) else None, date)
                else:  # stands before the pages that it is about
                    known = page, digest, refers_to

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made, more = TaskContext.get().partitionId(), 0, records(batches)
        record = next(more, None)
        while record is not None:
            path, count, size = f"{folder}/pages-{task:06d}-{made:06d}.warc.gz", 0, 0
            with committed(path) as out:
                while record is not None and (size == 0 or size + len(record) <= file_bytes):
                    out.write(record)
                    count, size = count + 1, size + len(record)
                    record = next(more, None)
            yield pa.RecordBatch.from_pylist([{"path": path, "records": count, "bytes": size}])
            made += 1

    return run


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC files in ``folder``; return their manifest (path, records, bytes).

    Of equal payloads of at least ``SHARED_PAYLOAD_BYTES`` the page with the
    largest id is stored and the others are revisits of it, those without an id
    too.  A null html is an empty payload, a null url is ``about:blank``, and rows
    that repeat the largest id, or equal pages of which none has an id, are each
    stored.  Other columns are ignored.
    """
    spark = pages.sparkSession
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    long = pages.where(F.octet_length("html") >= SHARED_PAYLOAD_BYTES).select("page_id", F.sha1("html").alias("digest"))
    stored = long.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    revisits = long.join(stored, "digest").where("page_id < refers_to or page_id is null and refers_to is not null").distinct()
    revisits = revisits.select("page_id", "digest", F.lit(False).alias("is_page"), F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"), "refers_to")
    revisits.write.parquet(f"{folder}/revisits")
    digest = F.sha1(F.coalesce("html", F.lit(""))).alias("digest")
    rows = pages.select("page_id", digest, F.lit(True).alias("is_page"), "url", "html", F.lit(None).cast("long").alias("refers_to"))
    ordered = rows.unionByName(spark.read.parquet(f"{folder}/revisits")).repartitionByRange("page_id", "digest").sortWithinPartitions("page_id", "digest", "is_page", "url")
    ordered.mapInArrow(_writer(folder, file_bytes, date), "path string, records long, bytes long").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def _members(path: str) -> Iterator[bytes]:
    system, name = locate(path)
    with system.open_input_stream(name, compression=None) as file:
        unpacker, held, rest = zlib.decompressobj(31), [], b""
        while data := rest or file.read(1 << 20):
            held.append(unpacker.decompress(data))
            rest = unpacker.unused_data
            if unpacker.eof:
                yield b"".join(held)
                unpacker, held = zlib.decompressobj(31), []
        if held:
            raise ValueError(f"{path} ends within a record")


def _page_id(record_id: str) -> int | None:
    number = _RECORD_ID.match(record_id)[1]
    return int(number) if number else None


def read_archives(manifest: DataFrame, with_html: bool = True) -> DataFrame:
    """One row for each record of the files: ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_digest``, ``payload_bytes``, ``html``.

    Block and payload digests are checked.  ``html`` is null for revisits, and
    throughout without ``with_html``.
    """
    schema = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, html string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("html", pa.string())])
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            rows, size = [], 0
            for member in _members(path):
                head, _, rest = member.partition(b"\r\n\r\n")
                fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                block = rest[: int(fields["Content-Length"])]
                http, _, payload = block.partition(b"\r\n\r\n")
                digest = base64.b32decode(fields["WARC-Payload-Digest"][5:])
                response = fields["WARC-Type"] == "response"
                if hashlib.sha1(block).digest() != base64.b32decode(fields["WARC-Block-Digest"][5:]) or response and hashlib.sha1(payload).digest() != digest:
                    raise ValueError(f"{path}: {fields['WARC-Record-ID']} does not match its digest")
                rows.append({
                    "page_id": _page_id(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
                    "refers_to": None if response else _page_id(fields["WARC-Refers-To"]), "payload_digest": digest.hex(),
                    "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]), "html": payload.decode() if with_html and response else None,
                })
                size += len(payload) if with_html else 200
                if size > 1 << 23:
                    yield pa.RecordBatch.from_pylist(rows, kinds)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, kinds)

    files = manifest.select("path")
    return files.repartition(max(1, files.count())).mapInArrow(run, schema)  # one file for a task, however small
