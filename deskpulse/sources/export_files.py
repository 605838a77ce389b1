"""Raw CSV export lines: file inventory, typed parsing with quarantine, and the sinks.

Export files arrive as lines in a table (file name, line number, text).  A
file may be delivered more than once; its lines are identical each time, so a
row distinct makes every (file, line) count once.  Line 1 is the header; a
file whose header is not the twelve ticket columns in order is rejected whole.

The per-file header verdict (one row per file) is attached to the lines with
``lookup_join``: broadcast when the file count is proven small, otherwise a
shuffled join with very large files split off to a broadcast of their own, so
one huge file cannot land in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.functions import csv_fields as C
from deskpulse.operators.joins import lookup_join
from deskpulse.schema import EXPORT_HEADER, TICKET_COLUMNS, TICKET_SCHEMA
from deskpulse.sources.catalog import publish_table

REJECT_REASONS = ("bad_header", "bad_quoting", "field_count", "bad_date", "bad_number")


def header_ok(line: Column) -> Column:
    """True when a header line lists the twelve ticket columns in order (BOM and CR ignored)."""
    return C.drop_trailing_cr(C.drop_leading_bom(line)) == F.lit(EXPORT_HEADER)


def export_file_inventory(lines: DataFrame) -> DataFrame:
    """Per file: deliveries (copies of line 1), non-empty data lines, and whether the header is acceptable."""
    first = F.col("line_no") == 1
    content = C.drop_trailing_cr(F.col("line"))
    per_file = lines.groupBy("file_name").agg(
        F.count_if(first).alias("deliveries"),
        F.count_distinct(F.when((F.col("line_no") > 1) & (content != ""), F.col("line_no"))).alias("data_lines"),
        F.coalesce(F.max(F.when(first, header_ok(F.col("line")))), F.lit(False)).alias("header_ok"),
    )
    return per_file


EXPORT_FILE_INVENTORY_SQL = f"""
SELECT file_name,
       COUNT(*) FILTER (WHERE line_no = 1) AS deliveries,
       COUNT(DISTINCT CASE WHEN line_no > 1 AND regexp_replace(line, '\\r$', '') <> '' THEN line_no END) AS data_lines,
       COALESCE(bool_or(CASE WHEN line_no = 1 THEN
         regexp_replace(regexp_replace(line, '^\\x{{FEFF}}', ''), '\\r$', '') = '{EXPORT_HEADER}' END), FALSE) AS header_ok
FROM export_lines
GROUP BY file_name
"""


def _typed(field: Column, data_type: str) -> Column:
    if data_type == "date":
        return C.parse_date(field)
    if data_type in ("double", "int"):
        return C.parse_number(field, data_type)
    return field


def header_verdicts(lines: DataFrame) -> DataFrame:
    """One row per file that has a line 1: (file_name, _header_ok)."""
    return lines.where(F.col("line_no") == 1).select("file_name", header_ok(F.col("line")).alias("_header_ok"))


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header, without one trailing carriage return, empty ones skipped."""
    return (
        lines.where(F.col("line_no") > 1)
        .withColumn("_text", C.drop_trailing_cr(F.col("line")))
        .where(F.col("_text") != "")
    )


def parse_data_lines(data: DataFrame) -> DataFrame:
    """Type the fields of data lines that carry their file's header verdict (``_header_ok``).

    Row-level projections only, so the same code serves batch loads and streams.
    """
    well_formed = C.is_well_formed(F.col("_text"))
    split = data.select(
        "file_name",
        "line_no",
        "line",
        F.coalesce("_header_ok", F.lit(False)).alias("_header_ok"),
        well_formed.alias("_well_formed"),
        F.when(well_formed, C.split_fields(F.col("_text"))).alias("_fields"),
    )
    # Raw text of each field, unquoted, with the missing-value markers as NULL.
    n_fields = len(TICKET_COLUMNS)
    raw = split.select(
        "file_name", "line_no", "line", "_header_ok", "_well_formed", F.size("_fields").alias("_n"),
        *[C.null_if_marker(C.unquote(F.get(F.col("_fields"), i))).alias(f"_r{i}") for i in range(n_fields)],
    )
    typed_cols = []
    bad_date: Column = F.lit(False)
    bad_number: Column = F.lit(False)
    for i, f in enumerate(TICKET_SCHEMA.fields):
        type_name = f.dataType.simpleString()
        value = _typed(F.col(f"_r{i}"), type_name)
        typed_cols.append(value.alias(f.name))
        failed = F.col(f"_r{i}").isNotNull() & value.isNull()
        if type_name == "date":
            bad_date = bad_date | failed
        elif type_name in ("double", "int"):
            bad_number = bad_number | failed
    with_values = raw.select(
        "file_name", "line_no", "line", "_header_ok", "_well_formed", "_n",
        *typed_cols, bad_date.alias("_bad_date"), bad_number.alias("_bad_number"),
    )
    reason = (
        F.when(~F.col("_header_ok"), F.lit("bad_header"))
        .when(~F.col("_well_formed"), F.lit("bad_quoting"))
        .when(F.col("_n") != len(TICKET_COLUMNS), F.lit("field_count"))
        .when(F.col("_bad_date"), F.lit("bad_date"))
        .when(F.col("_bad_number"), F.lit("bad_number"))
    )
    parsed = F.struct(
        "file_name", "line_no", "line", *TICKET_COLUMNS, reason.alias("reject_reason")
    )
    # The one-element inline keeps later filters on reject_reason above the
    # parse: pushed below it, a filter would inline every field expression
    # (each holding the line's regular expressions) once per reference.
    return with_values.select(F.inline(F.array(parsed)))


def accepted_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reject_reason").isNull()).select("file_name", "line_no", *TICKET_COLUMNS)


def rejected_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reject_reason").isNotNull()).select(
        "file_name", "line_no", "line", F.col("reject_reason").alias("reason")
    )


def parse_export_lines(lines: DataFrame, **join_options) -> DataFrame:
    """Every distinct data line with its typed fields and a reject reason (NULL when accepted).

    Empty lines are skipped.  Reasons, first failing wins: ``bad_header``
    (the file's header is wrong or missing), ``bad_quoting``, ``field_count``
    (not exactly twelve fields), ``bad_date`` (not a yyyy-MM-dd calendar
    day), ``bad_number``.  Empty, 'NA' and 'NaN' fields are NULL.
    """
    distinct_lines = lines.distinct()
    verdicts = header_verdicts(distinct_lines).groupBy("file_name").agg(F.max("_header_ok").alias("_header_ok"))
    data = lookup_join(data_lines(distinct_lines), verdicts, "file_name", how="left", **join_options)
    return parse_data_lines(data)


def load_ticket_export(lines: DataFrame, **join_options) -> DataFrame:
    """Accepted export lines as typed ticket rows, with file_name and line_no."""
    return accepted_rows(parse_export_lines(lines, **join_options))


def rejected_export_lines(lines: DataFrame, **join_options) -> DataFrame:
    """Rejected export lines with file_name, line_no, the raw text and the reason."""
    return rejected_rows(parse_export_lines(lines, **join_options))


def store_ticket_export(
    lines: DataFrame, accepted_path: str, quarantine_path: str, table: str | None = None, **join_options
) -> dict:
    """Parse once and write accepted rows and rejected lines as two Parquet outputs (replacing both).

    With ``table`` the accepted rows are also published under that name.

    The parsed lines are checkpointed to the shared checkpoint folder so the two
    writes do not parse twice.  Returns the row counts written.
    """
    parsed = parse_export_lines(lines, **join_options).checkpoint(eager=True)
    if table:
        publish_table(accepted_rows(parsed), table, accepted_path)
    else:
        accepted_rows(parsed).write.mode("overwrite").parquet(accepted_path)
    rejected_rows(parsed).write.mode("overwrite").parquet(quarantine_path)
    return {"accepted": accepted_rows(parsed).count(), "rejected": rejected_rows(parsed).count()}
