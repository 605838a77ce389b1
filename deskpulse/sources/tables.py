"""Typed access to the stored ticket tables.

Each table is one Parquet dataset named after the table under a base folder.
Reads go through the declared schema, so a column that changed type fails the
read instead of flowing silently into the reports, and Catalyst can push
filters and column pruning into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskpulse.schema import SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "tickets")


def agents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "agents")


def sla_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sla_targets")


def ticket_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ticket_updates")


def export_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "export_lines")
