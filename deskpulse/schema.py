"""Declared schemas and business constants of the ticket data model."""

from __future__ import annotations

from pyspark.sql import types as T

TICKET_SCHEMA = T.StructType(
    [
        T.StructField("ticket_id", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("priority", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("open_date", T.DateType()),
        T.StructField("resolution_days", T.DoubleType()),
        T.StructField("agent_id", T.StringType()),
        T.StructField("satisfaction_score", T.DoubleType()),
        T.StructField("resolution_date", T.DateType()),
        T.StructField("sla_target_days", T.IntegerType()),
        T.StructField("sla_met", T.IntegerType()),
    ]
)

AGENT_SCHEMA = T.StructType(
    [
        T.StructField("agent_id", T.StringType()),
        T.StructField("agent_name", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("hire_date", T.DateType()),
        T.StructField("seniority", T.StringType()),
    ]
)

SLA_TARGET_SCHEMA = T.StructType(
    [
        T.StructField("priority", T.StringType()),
        T.StructField("sla_target_days", T.IntegerType()),
    ]
)

UPDATE_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("ticket_id", T.StringType()),
        T.StructField("source_system", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("resolution_days", T.DoubleType()),
        T.StructField("satisfaction_score", T.DoubleType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

EXPORT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

SCHEMAS = {
    "tickets": TICKET_SCHEMA,
    "agents": AGENT_SCHEMA,
    "sla_targets": SLA_TARGET_SCHEMA,
    "ticket_updates": UPDATE_SCHEMA,
    "export_lines": EXPORT_LINE_SCHEMA,
}

TICKET_COLUMNS = [f.name for f in TICKET_SCHEMA.fields]
BASE_TICKET_COLUMNS = TICKET_COLUMNS[:9]
DOUBLE_TICKET_COLUMNS = ["resolution_days", "satisfaction_score"]

# Allowed values of the two checked columns, compared exactly (case and spaces matter).
VALID_STATUSES = ["Resolved", "Open", "Escalated"]
VALID_PRIORITIES = ["Low", "Medium", "High", "Critical"]

# Default SLA target in days per priority.
DEFAULT_SLA_TARGETS = {"Critical": 1, "High": 3, "Medium": 7, "Low": 14}

# Priorities reported by the SLA summary, in report order.
SLA_REPORT_PRIORITIES = ["Critical", "High", "Medium", "Low"]

# Value lists used by the test-data generator.
DEPARTMENTS = ["IT", "HR", "Finance", "Operations", "Facilities"]
CATEGORIES = ["Hardware", "Software", "Access", "Payroll", "Maintenance", "Network", "Onboarding"]
SENIORITIES = ["Junior", "Mid", "Senior"]

# Header line of a ticket CSV export.
EXPORT_HEADER = ",".join(TICKET_COLUMNS)
