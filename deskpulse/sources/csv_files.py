"""Headed CSV files: typed reads of ticket and agent files, and report writes.

Reads never infer: the declared schema is applied, the header is checked
against it (a reordered header fails), and a malformed value fails the read
instead of becoming NULL.  Missing doubles arrive as NULL; ``NaN`` text is
turned into NULL as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskpulse.functions.measures import nan_to_null
from deskpulse.schema import AGENT_SCHEMA, TICKET_SCHEMA


def _read(spark: SparkSession, path: str, schema, line_breaks: bool) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("escape", '"')
        .option("multiLine", line_breaks)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def read_tickets(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Ticket CSV with the declared schema; NaN in the doubles becomes NULL.

    Quoted text may hold line breaks, for which a file is read by one task.
    Without ``line_breaks`` a large file is split over several.
    """
    df = _read(spark, path, TICKET_SCHEMA, line_breaks)
    return df.withColumns({c: nan_to_null(c) for c in ("resolution_days", "satisfaction_score")})


def read_agents(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Agent CSV with the declared schema; ``line_breaks`` as for tickets."""
    return _read(spark, path, AGENT_SCHEMA, line_breaks)


def write_csv(df: DataFrame, path: str) -> None:
    """Write with a header and no index column, replacing ``path``.

    Text is written as stored: Spark's writer would otherwise trim leading and
    trailing spaces, turning ' Open' into 'Open'.  Quotes are doubled.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )
