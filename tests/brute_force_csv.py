"""A plain-Python restatement of the export-line rules, used to check the Spark parser."""

from __future__ import annotations

import csv
import datetime
import re

HEADER = (
    "ticket_id,department,category,priority,status,open_date,resolution_days,agent_id,"
    "satisfaction_score,resolution_date,sla_target_days,sla_met"
)
TYPES = ["s", "s", "s", "s", "s", "d", "f", "s", "f", "d", "i", "i"]


def _well_formed(text: str) -> bool:
    field = r'(?:"(?:[^"]|"")*"|[^,"]*)'
    return re.fullmatch(rf"{field}(?:,{field})*", text) is not None


def _value(raw: str, kind: str):
    if raw in ("", "NA", "NaN"):
        return None, True
    if kind == "s":
        return raw, True
    if kind == "d":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", raw):
            return None, False
        try:
            return datetime.date.fromisoformat(raw), True
        except ValueError:
            return None, False
    try:
        return (float(raw) if kind == "f" else int(raw.strip())), True
    except ValueError:
        return None, False


def parse(rows):
    """rows: iterable of (file_name, line_no, line). Returns {(file, line_no): tuple-or-None}."""
    distinct = {(f, n): line for f, n, line in rows}
    header_ok = {}
    for (f, n), line in distinct.items():
        if n == 1:
            text = line[1:] if line.startswith("﻿") else line
            text = text[:-1] if text.endswith("\r") else text
            header_ok[f] = text == HEADER
    out = {}
    for (f, n), line in distinct.items():
        if n <= 1:
            continue
        text = line[:-1] if line.endswith("\r") else line
        if text == "":
            continue
        if not header_ok.get(f, False) or not _well_formed(text):
            out[(f, n)] = None
            continue
        fields = next(csv.reader([text]))
        if len(fields) != 12:
            out[(f, n)] = None
            continue
        values = []
        ok = True
        for raw, kind in zip(fields, TYPES):
            v, good = _value(raw, kind)
            ok = ok and good
            values.append(v)
        out[(f, n)] = tuple(values) if ok else None
    return out
