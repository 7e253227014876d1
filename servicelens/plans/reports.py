"""KPI and dashboard reports over the helpdesk tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from servicelens.operators import dashboards as dash
from servicelens.operators import rollups
from servicelens.sources.tables import read_table


def _tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "helpdesk_tickets")


def _standardized(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.standardized_tickets(_tickets(spark, base_dir),
                                        read_table(spark, base_dir, "issue_taxonomy"))


def daily_metrics(spark, base_dir):
    return rollups.daily_metrics(_tickets(spark, base_dir))


def daily_metrics_approx(spark, base_dir):
    return rollups.daily_metrics_approx(_tickets(spark, base_dir))


def issue_type_metrics(spark, base_dir):
    return rollups.issue_type_metrics(_tickets(spark, base_dir))


def agent_performance(spark, base_dir):
    return rollups.agent_performance(_tickets(spark, base_dir))


def priority_metrics(spark, base_dir):
    return rollups.priority_metrics(_tickets(spark, base_dir))


def channel_metrics(spark, base_dir):
    return rollups.channel_metrics(_tickets(spark, base_dir))


def ticket_summary(spark, base_dir):
    return rollups.ticket_summary(_tickets(spark, base_dir))


def weekly_cohort_csat(spark, base_dir):
    return rollups.weekly_cohort_csat(_tickets(spark, base_dir))


def standardized_tickets(spark, base_dir):
    """The standardized ticket view, registered as ``standardized_tickets``."""
    std = _standardized(spark, base_dir)
    std.createOrReplaceTempView("standardized_tickets")
    return std


def daily_overall_metrics(spark, base_dir):
    return rollups.daily_overall_metrics(_standardized(spark, base_dir))


def mv_agent_performance(spark, base_dir):
    return rollups.mv_agent_performance(_standardized(spark, base_dir))


def mv_issue_performance(spark, base_dir):
    return rollups.mv_issue_performance(_standardized(spark, base_dir))


def mv_hourly_patterns(spark, base_dir):
    return rollups.mv_hourly_patterns(_standardized(spark, base_dir))


def executive_dashboard(spark, base_dir, date_start="2024-06-01", date_end="2024-12-31"):
    daily = rollups.mv_daily_metrics(_standardized(spark, base_dir))
    return dash.executive_dashboard(daily, date_start, date_end)


def recent_kpis(spark, base_dir):
    return dash.recent_kpis(rollups.daily_metrics(_tickets(spark, base_dir)))


def segment_stats(spark, base_dir, channel="Email", priority="High", issue_group=None):
    return dash.segment_stats(_tickets(spark, base_dir), channel, priority, issue_group)


def metric_histogram(spark, base_dir, metric="resolution_time_min", bins=50):
    return dash.metric_histogram(read_table(spark, base_dir, "ab_results"), metric, bins)


def dimension_values(spark, base_dir):
    return dash.dimension_values(_tickets(spark, base_dir))


def daily_correlations(spark, base_dir):
    return dash.daily_correlations(rollups.daily_metrics(_tickets(spark, base_dir)))


def weekday_profile(spark, base_dir):
    return dash.weekday_profile(_tickets(spark, base_dir))


def hourly_profile(spark, base_dir):
    return dash.hourly_profile(_tickets(spark, base_dir))


def metric_trends(spark, base_dir, metric_name="csat", date_start="2024-01-01", date_end="2025-06-30"):
    daily = rollups.mv_daily_metrics(_standardized(spark, base_dir))
    return dash.metric_trends(daily, metric_name, date_start, date_end)


def mean_daily_change(spark, base_dir):
    return dash.mean_daily_change(rollups.daily_metrics(_tickets(spark, base_dir)))


def issue_priority_score(spark, base_dir):
    return dash.issue_priority_score(rollups.issue_type_metrics(_tickets(spark, base_dir)))


def bottleneck_segments(spark, base_dir):
    return dash.bottleneck_segments(_standardized(spark, base_dir))


def top_agents(spark, base_dir):
    return dash.top_agents(rollups.agent_performance(_tickets(spark, base_dir)))


def recent_tickets(spark, base_dir, channel="Chat"):
    return dash.recent_tickets(_tickets(spark, base_dir), channel=channel)


def recent_breaches(spark, base_dir):
    return dash.recent_breaches(_tickets(spark, base_dir))


def extreme_segments(spark, base_dir):
    return dash.extreme_segments(_tickets(spark, base_dir))


def agent_tiers(spark, base_dir):
    return dash.agent_tiers(rollups.agent_performance(_tickets(spark, base_dir)))


def agent_roster_rollup(spark, base_dir):
    return dash.agent_roster_rollup(_tickets(spark, base_dir), read_table(spark, base_dir, "agents"))


def team_averages(spark, base_dir):
    return dash.team_averages(rollups.agent_performance(_tickets(spark, base_dir)))
