"""Batch jobs that write tables: the export ETL, the SQL-layer build, the
rollup refresh and the executive KPI export.

Every write is idempotent (overwrite, dynamic partition overwrite, or
create-if-absent), and each job returns its main table read back from storage,
so the returned DataFrame does not recompute the job's lineage.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import functions as F

from servicelens.functions.exprs import trim_ws
from servicelens.operators import cleaning as CL
from servicelens.operators import dashboards as dash
from servicelens.operators import rollups
from servicelens.session import output_dir
from servicelens.sources.sinks import create_if_absent, read_back, write_json, write_table
from servicelens.sources.tables import read_export, read_table

log = logging.getLogger("servicelens.jobs")

ROLLUPS = {
    "daily_metrics": rollups.daily_metrics,
    "issue_type_metrics": rollups.issue_type_metrics,
    "agent_performance": rollups.agent_performance,
    "priority_metrics": rollups.priority_metrics,
    "channel_metrics": rollups.channel_metrics,
}


def ticket_etl(spark, base_dir, out_dir=None):
    """Raw export → canonical tickets (with median-imputed copies) and five rollups.

    Reads the export with its declared all-string schema, cleans it, writes the
    cleaned tickets (replacing any earlier run), writes the rollups computed
    from the written table, and logs a run summary.
    """
    out = out_dir or output_dir(spark, "ticket_etl", base_dir)
    clean = CL.impute_medians(CL.clean_tickets(read_export(spark, base_dir)))
    write_table(clean, f"{out}/cleaned_tickets")
    clean = read_back(spark, f"{out}/cleaned_tickets")
    rollup_input = CL.as_rollup_input(clean)
    for name, build in ROLLUPS.items():
        write_table(build(rollup_input), f"{out}/{name}")
    summary = rollups.ticket_summary(rollup_input)
    write_json(summary, f"{out}/run_summary")
    row = summary.first()
    if row is not None:
        log.info("ticket_etl: %s", json.dumps(row.asDict(), default=str))
    return clean.select(*CL.CLEAN_COLUMNS)


def sql_ticket_metrics(spark, base_dir, out_dir=None):
    """SQL-layer build: cleaned tickets, the standardized view with the taxonomy,
    daily overall metrics and daily metrics per (date, issue group, priority,
    channel). Tables are created only if absent, like CREATE TABLE IF NOT EXISTS."""
    out = out_dir or output_dir(spark, "sql_ticket_metrics", base_dir)
    tickets = read_table(spark, base_dir, "helpdesk_tickets")
    cleaned = tickets.filter(F.col("ticket_id").isNotNull() & F.col("created_at").isNotNull()).select(
        *[c for c in tickets.columns if c not in ("subject", "body")],
        trim_ws("subject").alias("subject"),
        trim_ws("body").alias("body"),
        F.length("body").cast("int").alias("text_length"),
        F.dayofweek("created_at").isin(1, 7).cast("int").alias("is_weekend"))
    create_if_absent(cleaned, f"{out}/cleaned_tickets")
    std = rollups.standardized_tickets(tickets, read_table(spark, base_dir, "issue_taxonomy"))
    std.createOrReplaceTempView("standardized_tickets")
    create_if_absent(rollups.daily_overall_metrics(std), f"{out}/daily_overall_metrics")
    create_if_absent(rollups.sql_daily_ticket_metrics(std), f"{out}/daily_ticket_metrics")
    return read_back(spark, f"{out}/daily_ticket_metrics")


def refresh_rollups(spark, base_dir, out_dir=None):
    """Recompute the agent, daily, issue and hourly rollups.

    The agent, issue and hourly tables are overwritten; the daily table is
    partitioned by date and only the dates present in the input are replaced.
    A rerun, or a run after an interrupted one, leaves the same tables.
    """
    out = out_dir or output_dir(spark, "refresh_rollups", base_dir)
    std = rollups.standardized_tickets(read_table(spark, base_dir, "helpdesk_tickets"),
                                       read_table(spark, base_dir, "issue_taxonomy"))
    write_table(rollups.mv_agent_performance(std), f"{out}/mv_agent_performance")
    write_table(rollups.mv_issue_performance(std), f"{out}/mv_issue_performance")
    write_table(rollups.mv_hourly_patterns(std), f"{out}/mv_hourly_patterns")
    daily = rollups.mv_daily_metrics(std)
    write_table(daily, f"{out}/mv_daily_metrics", partition_by=["date"])
    back = read_back(spark, f"{out}/mv_daily_metrics")
    return back.select(F.col("date").cast("date").alias("date"), *[c for c in daily.columns if c != "date"])


def executive_metrics_export(spark, base_dir, out_dir=None):
    """Headline KPIs and the top-20 bottleneck segments, exported as JSON."""
    out = out_dir or output_dir(spark, "executive_metrics_export", base_dir)
    std = rollups.standardized_tickets(read_table(spark, base_dir, "helpdesk_tickets"),
                                       read_table(spark, base_dir, "issue_taxonomy"))
    write_table(dash.executive_kpis(std), f"{out}/kpis")
    kpis = read_back(spark, f"{out}/kpis")
    write_json(kpis, f"{out}/kpis_json")
    write_json(dash.bottleneck_segments(std), f"{out}/bottleneck_segments_json")
    return kpis
