"""Export-line parsing against a plain-Python restatement of the rules."""

from __future__ import annotations

import datetime as dt
import math

from deskpulse.schema import EXPORT_HEADER, EXPORT_LINE_SCHEMA
from deskpulse.plans import jobs
from deskpulse.sources import export_files, tables
from tests.brute_force_csv import parse

# Made-up export lines covering quoting, markers, bad dates and numbers, a BOM and a swapped header.
GOOD = "export_a_2025-01-01_00001.csv"
BOM = "export_b_2025-01-01_00002.csv"
SWAPPED = "export_c_2025-01-01_00003.csv"
LINES = [
    (GOOD, 1, EXPORT_HEADER),
    (GOOD, 2, 'T1,IT,"Access, remote",High,Resolved,2025-01-02,3.0,AGT_001,4.0,2025-01-05,3,1'),
    (GOOD, 3, 'T2,IT,"say ""hi""",Low,Open,2025-01-02,NA,AGT_002,NaN,,14,0\r'),
    (GOOD, 4, "T3,IT,Access,Low,Open,2025-13-01,1.0,AGT_002,,,14,0"),
    (GOOD, 5, "T4,IT,Access,Low,Open,31/01/2025,1.0,AGT_002,,,14,0"),
    (GOOD, 6, "T5,IT,Access,Low,Open,2025-01-02 09:15:00,1.0,AGT_002,,,14,0"),
    (GOOD, 7, "T6,IT,Access,Low,Open,2025-01-02,1.0,AGT_002,five,,14,0"),
    (GOOD, 8, "T7,IT,Access,Low,Open,2025-01-02,1.0"),
    (GOOD, 9, ""),
    (GOOD, 10, "\r"),
    (GOOD, 11, 'T8,IT,"unclosed,Low,Open,2025-01-02,1.0,AGT_002,,,14,0'),
    (GOOD, 12, "T9, IT ,Access,Low,Open,2025-02-28,,AGT_003,,,14,0"),
    (GOOD, 13, "T10,IT,Access,Low,Open,2025-02-29,,AGT_003,,,14,0"),
    (GOOD, 2, 'T1,IT,"Access, remote",High,Resolved,2025-01-02,3.0,AGT_001,4.0,2025-01-05,3,1'),
    (BOM, 1, "﻿" + EXPORT_HEADER),
    (BOM, 2, "T11,HR,Payroll,Medium,Open,2025-03-01,2.5,AGT_004,3.0,2025-03-03,7,1"),
    (SWAPPED, 1, EXPORT_HEADER.replace("department,category", "category,department")),
    (SWAPPED, 2, "T12,Payroll,HR,Medium,Open,2025-03-01,2.5,AGT_004,3.0,2025-03-03,7,1"),
]


def _clean(values):
    return tuple(None if isinstance(v, float) and math.isnan(v) else v for v in values)


def test_crafted_lines(spark):
    lines = spark.createDataFrame(LINES, EXPORT_LINE_SCHEMA)
    got = {(r[0], r[1]): _clean(r[2:]) for r in export_files.load_ticket_export(lines).collect()}
    expected = {k: v for k, v in parse(LINES).items() if v is not None}
    assert got == expected
    assert set(got) == {(GOOD, 2), (GOOD, 3), (GOOD, 12), (BOM, 2)}
    assert got[(GOOD, 3)][2] == 'say "hi"' and got[(GOOD, 3)][6] is None
    assert got[(GOOD, 12)][1] == " IT "
    assert got[(GOOD, 2)][5] == dt.date(2025, 1, 2)
    reasons = {(r[0], r[1]): r[3] for r in export_files.rejected_export_lines(lines).collect()}
    assert reasons == {
        (GOOD, 4): "bad_date", (GOOD, 5): "bad_date", (GOOD, 6): "bad_date", (GOOD, 7): "bad_number",
        (GOOD, 8): "field_count", (GOOD, 11): "bad_quoting", (GOOD, 13): "bad_date", (SWAPPED, 2): "bad_header",
    }
    inventory = {r[0]: tuple(r[1:]) for r in export_files.export_file_inventory(lines).collect()}
    assert inventory[GOOD] == (1, 10, True)
    assert inventory[BOM] == (1, 1, True)
    assert inventory[SWAPPED] == (1, 1, False)


def test_stored_tables_against_plain_python(spark, small_dir, odd_dir):
    for base in (small_dir, odd_dir):
        lines = tables.export_lines(spark, base)
        expected = {k: v for k, v in parse([tuple(r) for r in lines.collect()]).items() if v is not None}
        got = {(r[0], r[1]): _clean(r[2:]) for r in export_files.load_ticket_export(lines).collect()}
        assert got == expected


def test_big_files_take_the_split_join(spark, odd_dir):
    lines = tables.export_lines(spark, odd_dir)
    plain = export_files.load_ticket_export(lines).collect()
    split = export_files.load_ticket_export(lines, max_broadcast_rows=0, hot_share=0.05).collect()
    assert sorted(map(str, plain)) == sorted(map(str, split))


def test_accepted_rows_are_published_by_name_and_replaced(spark, small_dir):
    for _ in range(2):
        loaded = jobs.load_ticket_export(spark, small_dir)
    assert spark.table("ticket_export").count() == loaded.count() > 0
