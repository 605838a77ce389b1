"""Every job as a function of (session, folder of stored tables).

Each function reads the tables it needs from ``base_dir`` (one Parquet dataset
per table, named after it) and returns the job's result as a lazy DataFrame.
Jobs that also store outputs write them under the session's shared
checkpoint folder unless the underlying operator is called with explicit paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskpulse.operators import agents, approx, dashboards, enrich, history, models, quality, repair, reports, updates
from deskpulse.plans import outputs
from deskpulse.plans.consolidate import store_consolidated_tickets
from deskpulse.plans.ticket_state import store_ticket_state
from deskpulse.session import ensure_checkpoint_dir, output_dir
from deskpulse.sources import export_files, tables


def volume_by_dept(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticket volume and share of Resolved tickets per department, largest first."""
    return reports.volume_by_dept(tables.tickets(spark, base_dir))


def resolution_by_priority(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resolution time against the stored SLA target, over tickets that have a resolution time."""
    return reports.resolution_by_priority(tables.tickets(spark, base_dir))


def resolution_by_priority_short(spark: SparkSession, base_dir: str) -> DataFrame:
    """Short form (no minimum or maximum) of resolution time against the stored SLA target."""
    return reports.resolution_by_priority(tables.tickets(spark, base_dir), extremes=False)


def sla_by_dept(spark: SparkSession, base_dir: str) -> DataFrame:
    """SLA compliance over all tickets per department (stored flag), best rate first."""
    return reports.sla_by_dept(tables.tickets(spark, base_dir))


def volume_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume and mean resolution time and satisfaction per category, over tickets with a resolution time."""
    return reports.volume_by_category(tables.tickets(spark, base_dir))


def monthly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickets by month opened with resolved and escalated counts and mean satisfaction, oldest first."""
    return reports.monthly_trend(tables.tickets(spark, base_dir))


def monthly_trend_by_department(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly trend split by the ticket's department."""
    return reports.monthly_trend_by_department(tables.tickets(spark, base_dir))


def monthly_sla_compliance(spark: SparkSession, base_dir: str) -> DataFrame:
    """SLA compliance and mean resolution time by month opened."""
    return reports.monthly_sla_compliance(tables.tickets(spark, base_dir))


def data_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: total rows and missing resolution days, scores and resolution dates."""
    return reports.data_quality_report(tables.tickets(spark, base_dir))


def status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency of every stored status value, NULL included, commonest first."""
    return reports.status_counts(tables.tickets(spark, base_dir))


def kpi_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row of headline figures and the busiest department."""
    return reports.kpi_summary(tables.tickets(spark, base_dir))


def dataset_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Control totals after a load: ticket rows, agent rows, resolution and SLA rates."""
    return reports.dataset_summary(tables.tickets(spark, base_dir), tables.agents(spark, base_dir))


def escalation_rate_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of escalated tickets in each stored category value."""
    return reports.escalation_rate_by_category(tables.tickets(spark, base_dir))


def sla_by_dept_priority(spark: SparkSession, base_dir: str) -> DataFrame:
    """SLA compliance for each stored (department, priority) pair."""
    return reports.sla_by_dept_priority(tables.tickets(spark, base_dir))


def satisfaction_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distribution of satisfaction scores within each department."""
    return reports.satisfaction_distribution(tables.tickets(spark, base_dir))


def open_backlog_by_department(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open and escalated tickets per department and priority with their age at ``as_of``."""
    return reports.open_backlog_by_department(tables.tickets(spark, base_dir))


def agent_monthly_workload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickets, SLA hits and escalations per stored agent_id and month opened."""
    return reports.agent_monthly_workload(tables.tickets(spark, base_dir))


# Data quality


def check_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing-value count and share of all rows (one decimal) per column."""
    return quality.check_missing(tables.tickets(spark, base_dir))


def check_allowed_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count values outside each column's allowed list (NULL is invalid)."""
    return quality.check_allowed_values(tables.tickets(spark, base_dir))


def check_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows beyond the first for each key; NULL keys equal each other."""
    return quality.check_duplicates(tables.tickets(spark, base_dir))


def check_date_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose end is strictly before their start; equal or missing dates pass."""
    return quality.check_date_order(tables.tickets(spark, base_dir))


def sla_by_priority(spark: SparkSession, base_dir: str) -> DataFrame:
    """SLA compliance (one decimal) for each listed priority, in list order."""
    return quality.sla_by_priority(tables.tickets(spark, base_dir))


def validation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """All five checks as one table of eleven rows; nothing is dropped or repaired."""
    return quality.validation_report(tables.tickets(spark, base_dir))


def invalid_value_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticket rows whose status or priority is outside the allowed lists, with a flag per column."""
    return quality.invalid_value_rows(tables.tickets(spark, base_dir))


def reversed_date_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticket rows resolved before they were opened, with how many days apart."""
    return quality.reversed_date_rows(tables.tickets(spark, base_dir))


def derived_column_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose stored resolution date, SLA target or SLA flag disagrees with the rules."""
    return quality.derived_column_audit(tables.tickets(spark, base_dir), tables.sla_targets(spark, base_dir))


def ticket_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing and exact distinct-value counts for every column."""
    return quality.ticket_column_profile(tables.tickets(spark, base_dir))


def duplicate_ticket_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every non-NULL ticket id stored more than once, with its row and distinct-version counts."""
    return quality.duplicate_ticket_ids(tables.tickets(spark, base_dir))


def quarantine_invalid_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined rows, written apart from the clean rows; returns the stored quarantine."""
    out_dir = output_dir(spark, "quarantine")
    return outputs.store_quarantine(tables.tickets(spark, base_dir), out_dir, tables.sla_targets(spark, base_dir))


def clean_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean ticket table, published bucketed by ticket_id; returns the published table."""
    location = output_dir(spark, "clean_tickets")
    return outputs.publish_clean_tickets(
        tables.tickets(spark, base_dir), tables.sla_targets(spark, base_dir), location
    )


def derive_sla_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ticket row with its three derived columns recomputed; stored values are ignored."""
    return enrich.derive_sla_columns(tables.tickets(spark, base_dir), tables.sla_targets(spark, base_dir))


# Agents


def agent_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ``k`` agents by rounded mean satisfaction (NULL last, ties by agent_id)."""
    return agents.agent_performance(tables.tickets(spark, base_dir), tables.agents(spark, base_dir))


def agent_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures for every agent, idle agents included (zero counts, NULL means and rate)."""
    return agents.agent_scorecard(tables.tickets(spark, base_dir), tables.agents(spark, base_dir))


def idle_agents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Agents whose agent_id appears on no ticket."""
    return agents.idle_agents(tables.tickets(spark, base_dir), tables.agents(spark, base_dir))


def unknown_agent_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticket volume per agent_id value that matches no agent, NULL included."""
    return agents.unknown_agent_tickets(tables.tickets(spark, base_dir), tables.agents(spark, base_dir))


def seniority_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume, resolution time, satisfaction and SLA rate by the agents' stored seniority."""
    return agents.seniority_performance(tables.tickets(spark, base_dir), tables.agents(spark, base_dir))


def top_agents_per_department(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``k`` best agents by rounded mean satisfaction within each agent home department."""
    return agents.top_agents_per_department(tables.tickets(spark, base_dir), tables.agents(spark, base_dir))


def tickets_with_agents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wide reporting table, written for reporting tools; returns the stored table."""
    wide = agents.tickets_with_agents(tables.tickets(spark, base_dir), tables.agents(spark, base_dir))
    return outputs.store(wide, output_dir(spark, "tickets_with_agents"))


# Change feed


def dedupe_update_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per update_id: replayed deliveries are identical rows, so a row distinct removes them."""
    return updates.dedupe_update_feed(tables.ticket_updates(spark, base_dir))


def late_update_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source system: updates, late arrivals, clock-skewed arrivals and the longest delay in hours."""
    return updates.late_update_report(tables.ticket_updates(spark, base_dir))


def update_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """(ticket_id, updated_at) pairs whose distinct updates disagree on status (NULL is a value)."""
    return updates.update_conflicts(tables.ticket_updates(spark, base_dir))


def orphan_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct updates whose ticket_id matches no ticket exactly."""
    return updates.orphan_updates(tables.tickets(spark, base_dir), tables.ticket_updates(spark, base_dir))


def apply_ticket_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merged ticket state, stored with orphan updates quarantined; returns the stored state."""
    out_dir = output_dir(spark, "ticket_state")
    return store_ticket_state(tables.tickets(spark, base_dir), tables.ticket_updates(spark, base_dir), out_dir)


def ticket_state_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticket state using only updates received by ``as_of`` (UTC)."""
    return updates.ticket_state_as_of(tables.tickets(spark, base_dir), tables.ticket_updates(spark, base_dir))


# Export files


def export_file_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file: deliveries (copies of line 1), non-empty data lines, and whether the header is acceptable."""
    return export_files.export_file_inventory(tables.export_lines(spark, base_dir))


def load_ticket_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted export rows, published as the table 'ticket_export' apart from the quarantined lines."""
    ensure_checkpoint_dir(spark)
    root = output_dir(spark, "ticket_export")
    export_files.store_ticket_export(
        tables.export_lines(spark, base_dir), f"{root}/accepted", f"{root}/rejected", "ticket_export"
    )
    return spark.read.parquet(f"{root}/accepted")


# Dashboards and stored outputs


def department_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """The department dataset, written for the dashboard tool; returns the stored dataset."""
    dataset = dashboards.department_dashboard(tables.tickets(spark, base_dir))
    return outputs.store(dataset, output_dir(spark, "department_dashboard"))


def monthly_trend_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly total, resolved and escalated counts in long form (month, series, tickets)."""
    return dashboards.monthly_trend_series(tables.tickets(spark, base_dir))


def resolution_vs_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean resolution days beside target days per priority, long form (two series)."""
    return dashboards.resolution_vs_target(tables.tickets(spark, base_dir))


def dashboard_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the three dashboard datasets (Parquet, replaced on rerun) from one read of the tickets."""
    ensure_checkpoint_dir(spark)
    out_dir = output_dir(spark, "dashboard_refresh")
    return outputs.dashboard_refresh(spark, tables.tickets(spark, base_dir), out_dir)


def export_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the seven reports as headed CSV outputs named after them; report rows written."""
    ensure_checkpoint_dir(spark)
    out_dir = output_dir(spark, "export_reports")
    return outputs.export_reports(spark, tables.tickets(spark, base_dir), tables.agents(spark, base_dir), out_dir)


def publish_ticket_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store tickets and agents as the named tables 'tickets' and 'agents'; report rows written."""
    location_root = output_dir(spark, "published_tables")
    return outputs.publish_ticket_tables(
        spark, tables.tickets(spark, base_dir), tables.agents(spark, base_dir), location_root
    )


def run_standalone_sql(
    spark: SparkSession, base_dir: str, statement: str = outputs.SENIORITY_PRIORITY_STATEMENT
) -> DataFrame:
    """Publish tickets and agents as named tables and run a user's SELECT over them."""
    publish_ticket_tables(spark, base_dir)
    return outputs.run_sql(spark, statement)


def write_tickets_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store tickets partitioned by open month, replacing only the months present in ``t``."""
    path = output_dir(spark, "tickets_by_month")
    return outputs.write_tickets_by_month(tables.tickets(spark, base_dir), path)


def store_ticket_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse the export lines and store accepted rows and rejected lines apart."""
    ensure_checkpoint_dir(spark)
    root = output_dir(spark, "ticket_export")
    counts = export_files.store_ticket_export(
        tables.export_lines(spark, base_dir), f"{root}/accepted", f"{root}/rejected"
    )
    return spark.createDataFrame(sorted(counts.items()), "output string, rows_written bigint")


# Approximate answers


def approx_busiest_agents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Agent ids (as stored, NULL excluded) carrying more than ``share`` of all ticket rows."""
    return approx.approx_busiest_agents(tables.tickets(spark, base_dir))


def approx_distinct_tickets_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct non-NULL ticket ids per month opened (HyperLogLog++)."""
    return approx.approx_distinct_tickets_by_month(tables.tickets(spark, base_dir))


def approx_resolution_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of resolution days per stored priority."""
    return approx.approx_resolution_quantiles(tables.tickets(spark, base_dir))


# Models


def sla_breach_risk_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chance that each open ticket (status Open or Escalated) misses its SLA."""
    return models.sla_breach_risk_model(tables.tickets(spark, base_dir), tables.agents(spark, base_dir))


def monthly_volume_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast tickets per department for the ``horizon`` months after the last month opened."""
    return models.monthly_volume_forecast(tables.tickets(spark, base_dir))


def adjusted_agent_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Agents ranked by satisfaction adjusted for their mix of categories and priorities."""
    ensure_checkpoint_dir(spark)
    return models.adjusted_agent_ranking(tables.tickets(spark, base_dir), tables.agents(spark, base_dir))


def rejected_export_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export lines that fail parsing, with the reason, for tracing and re-delivery."""
    return export_files.rejected_export_lines(tables.export_lines(spark, base_dir))


def agent_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open and escalated tickets per stored agent_id with their age at ``as_of``, for workload balancing."""
    return agents.agent_backlog(tables.tickets(spark, base_dir), tables.agents(spark, base_dir))


# Tickets over time and across sources


def monthly_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Opened, resolved and unresolved tickets per department for every month."""
    return history.monthly_backlog(tables.tickets(spark, base_dir))


def ticket_status_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which status held for each ticket from when to when."""
    return history.ticket_status_history(tables.ticket_updates(spark, base_dir))


def repair_ticket_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticket rows with values repaired that differ from a known one only in case or outer white space."""
    return repair.repair_ticket_values(
        tables.tickets(spark, base_dir), tables.agents(spark, base_dir), tables.sla_targets(spark, base_dir)
    )


def consolidate_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current ticket table from stored tickets, export files and the change feed; returns the stored table."""
    ensure_checkpoint_dir(spark)
    return store_consolidated_tickets(
        tables.tickets(spark, base_dir), tables.export_lines(spark, base_dir), tables.ticket_updates(spark, base_dir),
        tables.sla_targets(spark, base_dir), output_dir(spark, "consolidated_tickets"),
    )
