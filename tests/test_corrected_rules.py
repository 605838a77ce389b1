"""Small tables with worked-out answers: long fields, number formats, large lookups, stored results run twice."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from deskpulse.operators import enrich, models
from deskpulse.plans import jobs
from deskpulse.schema import EXPORT_LINE_SCHEMA, TICKET_COLUMNS, TICKET_SCHEMA
from deskpulse.sources import export_files


def _line(category="Hardware", days="2"):
    return f"TKT_1,IT,{category},High,Resolved,2025-01-02,{days},AGT_1,4,2025-01-04,3,1"


def test_long_quoted_fields_load_and_only_decimal_numbers_parse(spark):
    # Made-up export lines: one very long quoted field, then number spellings that are no decimal numbers.
    days = ["1.5d", "2f", "0x1p3", "inf", "nan", "1e1", "-.5"]
    lines = [",".join(TICKET_COLUMNS), _line('"' + 'a,""b' * 40_000 + '"'), *(_line(days=d) for d in days)]
    df = spark.createDataFrame([("f.csv", n + 1, text) for n, text in enumerate(lines)], EXPORT_LINE_SCHEMA)
    accepted = {r.line_no: r for r in export_files.load_ticket_export(df).collect()}
    assert accepted[2].category == 'a,"b' * 40_000
    assert {n: accepted[n].resolution_days for n in accepted if n > 2} == {8: 10.0, 9: -0.5}
    assert {r.reason for r in export_files.rejected_export_lines(df).collect()} == {"bad_number"}


def test_more_than_ten_thousand_sla_targets(spark):
    targets = spark.range(12_000).select(F.concat(F.lit("P"), "id").alias("priority"), F.col("id").cast("int").alias("sla_target_days"))
    row = dict.fromkeys(TICKET_COLUMNS) | {"ticket_id": "T", "priority": "P11999", "resolution_days": 5.0}
    got = enrich.derive_sla_columns(spark.createDataFrame([row], TICKET_SCHEMA), targets).first()
    assert (got.sla_target_days, got.sla_met) == (11999, 1)


def test_missing_category_is_adjusted_like_a_named_one(spark):
    def effects(name):
        cells = [("A", name, "Low", 10, 50.0), ("A", "x", "Low", 10, 30.0), ("B", name, "Low", 10, 50.0), ("B", "x", "Low", 20, 60.0)]
        df = spark.createDataFrame(cells, "agent_id string, category string, priority string, n long, s double")
        return {r[0]: round(r[1], 9) for r in models.fit_additive_satisfaction(df, 3)[1].collect()}

    assert effects(None) == effects("named")


def test_open_tickets_are_scored_once(spark, small_dir):
    scored = jobs.sla_breach_risk_model(spark, small_dir)
    assert scored.count() == scored.select("ticket_id").distinct().count() > 0


@pytest.mark.parametrize("job", [jobs.department_dashboard, jobs.export_reports, jobs.write_tickets_by_month])
def test_a_second_run_replaces_or_resumes_stored_results(spark, small_dir, scratch_dir, job):
    spark.conf.set("spark.deskpulse.output.dir", scratch_dir)
    try:
        first = sorted(map(str, job(spark, small_dir).collect()))
        assert sorted(map(str, job(spark, small_dir).collect())) == first
    finally:
        spark.conf.unset("spark.deskpulse.output.dir")
    assert len(os.listdir(scratch_dir)) == 1
