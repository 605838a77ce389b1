"""The command-line runner finds every job and writes a result."""

from __future__ import annotations

import os

from deskpulse.__main__ import main
from deskpulse.operators import reports
from deskpulse.sources import tables
from tests.conftest import as_multiset


def test_runner_writes_the_result(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "trend")
    main(["monthly_trend", small_dir, "--out", out])
    expected = reports.monthly_trend(tables.tickets(spark, small_dir)).collect()
    assert as_multiset(spark.read.parquet(out).collect()) == as_multiset(expected)
