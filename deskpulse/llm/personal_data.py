"""Personal data in texts: anchors found in one pass, then expanded and checked where they stand.

An Aho-Corasick automaton finds at-signs, plus signs, digits, web schemes and
words that announce an identifier.  Around each anchor a parser of its kind
finds the boundaries and validates what lies between them.  Each text is read
once, however many kinds there are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

KINDS = ("email", "ip", "card", "phone", "address", "account")
#: Words before a secret or personal identifier, matched in lower, upper and title case.
CUES = ("token", "secret", "password", "passwd", "api key", "api_key", "account", "iban", "passport")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+").match
_DIGITS = re.compile("[0-9]+").match
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}").match
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+").match
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]").match
_HOST = re.compile(r"://[^\s/@\"'<>]*[A-Za-z0-9][^\s\"'<>]*").match
_IDENTIFIER = re.compile(r"""\s*+(?:no\.?|number)?+\s*+[:=#]\s*+["']?((?=[A-Za-z._-]*+[0-9])[A-Za-z0-9._-]{6,})""").match


@cache
def _anchors():
    import ahocorasick

    found = ahocorasick.Automaton()
    for anchor, kind in [("@", "email"), ("+", "phone"), ("://", "address"), *((d, "digit") for d in "0123456789")]:
        found.add_word(anchor, (kind, len(anchor)))
    for cue in CUES:
        for spelt in {cue, cue.upper(), cue.title(), cue.capitalize()}:
            found.add_word(spelt, ("account", len(spelt)))
    found.make_automaton()
    return found


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 4 and int(part or 0) <= 255


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by kind in the order of ``KINDS`` and then by start."""
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    done = dict.fromkeys(KINDS, 0)  # up to where each kind has been read
    for last, (kind, size) in _anchors().iter(text):
        at = last - size + 1
        if kind == "digit":
            if at >= done["ip"]:
                if hit := _IP(text, at):
                    done["ip"] = hit.end()
                    if all(map(_small, hit.group().split("."))):
                        found["ip"].append(hit.span())
                else:
                    done["ip"] = _DIGITS(text, at).end()
            if at >= done["card"] and (hit := _CARD(text, at)):
                done["card"] = hit.end()
                digits = hit.group().replace(" ", "").replace("-", "")
                if 13 <= len(digits) <= 19 and _luhn(digits):
                    found["card"].append(hit.span())
        elif at < done[kind]:
            continue
        elif kind == "phone":
            if hit := _PHONE(text, at):
                done["phone"] = hit.end()
                if 9 <= sum(map(str.isdigit, hit.group())) <= 15:
                    found["phone"].append(hit.span())
        elif kind == "email":
            start = at
            while start > done["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (hit := _DOMAIN(text, at + 1)):
                done["email"] = hit.end()
                found["email"].append((start, hit.end()))
        elif kind == "address":
            start = at
            while start > done["address"] and text[start - 1].isalnum():
                start -= 1
            if start < at and (hit := _HOST(text, at)):
                end = start + len(text[start : hit.end()].rstrip(".,;:!?)]}"))
                done["address"] = hit.end()
                found["address"].append((start, end))
        elif hit := _IDENTIFIER(text, last + 1):
            done["account"] = hit.end()
            found["account"].append(hit.span(1))
    return [(kind, a, b) for kind in KINDS for a, b in found[kind]]


def mask(text: str) -> str:
    """The text with every span, overlapping ones together, replaced by its kind in brackets."""
    out, at = [], 0
    for start, end, kind in sorted((a, b, k) for k, a, b in find_spans(text)):
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [[{"kind": k, "start": a, "end": b} for k, a, b in find_spans(text.as_py() or "")] for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, _SPANS)], ["id", "spans"])


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column`` and ``spans`` (kind, start, end; code points, end exclusive) for each row of ``docs``.

    Kinds are those of ``KINDS``: e-mail and IP addresses, card numbers that
    pass the Luhn test, international phone numbers, web addresses, and
    identifiers behind one of ``CUES``.  Spans of one kind do not overlap; those
    of several kinds may.  Null and empty texts have none; repeated rows and
    null ids are answered row by row.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(_find, "id long, spans array<struct<kind:string,start:bigint,end:bigint>>").withColumnRenamed("id", id_column)


def mask_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_column`` replaced by its kind; null texts and all other columns stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_column)
            masked = [None if text is None else mask(text) for text in (t.as_py() for t in batch.column(at))]
            yield batch.set_column(at, batch.schema.field(at), pa.array(masked, batch.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)
