"""KPI and dashboard reports against reference SQL, on regular and odd data."""

import os

import pytest

from servicelens.operators import dashboards as D
from servicelens.operators import rollups as R
from servicelens.plans import reports
from tests.oracle import compare, duck

CASES = [
    (reports.daily_metrics, R.DAILY_METRICS_SQL, ["created_date"]),
    (reports.issue_type_metrics, R.ISSUE_TYPE_METRICS_SQL, ["issue_type"]),
    (reports.agent_performance, R.AGENT_PERFORMANCE_SQL, ["agent_id"]),
    (reports.priority_metrics, R.PRIORITY_METRICS_SQL, ["priority"]),
    (reports.channel_metrics, R.CHANNEL_METRICS_SQL, ["channel"]),
    (reports.ticket_summary, R.TICKET_SUMMARY_SQL, None),
    (reports.weekly_cohort_csat, R.WEEKLY_COHORT_CSAT_SQL, ["week_start", "customer_tier"]),
    (reports.standardized_tickets, R.STANDARDIZED_TICKETS_SQL, None),
    (reports.daily_overall_metrics, R.DAILY_OVERALL_METRICS_SQL, ["date"]),
    (reports.mv_agent_performance, R.MV_AGENT_PERFORMANCE_SQL, ["agent_id"]),
    (reports.mv_issue_performance, R.MV_ISSUE_PERFORMANCE_SQL, ["issue_group", "priority", "channel"]),
    (reports.mv_hourly_patterns, R.MV_HOURLY_PATTERNS_SQL, ["hour_of_day", "day_of_week", "issue_group"]),
    (reports.executive_dashboard, D.EXECUTIVE_DASHBOARD_SQL, None),
    (reports.recent_kpis, D.RECENT_KPIS_SQL, None),
    (reports.segment_stats, D.SEGMENT_STATS_SQL, None),
    (reports.metric_histogram, D.METRIC_HISTOGRAM_SQL, ["experiment_id", "arm", "bin"]),
    (reports.dimension_values, D.DIMENSION_VALUES_SQL, ["dimension", "value"]),
    (reports.daily_correlations, D.DAILY_CORRELATIONS_SQL, None),
    (reports.weekday_profile, D.WEEKDAY_PROFILE_SQL, ["weekday"]),
    (reports.hourly_profile, D.HOURLY_PROFILE_SQL, ["hour"]),
    (reports.metric_trends, D.METRIC_TRENDS_SQL, ["date"]),
    (reports.mean_daily_change, D.MEAN_DAILY_CHANGE_SQL, ["metric"]),
    (reports.issue_priority_score, D.ISSUE_PRIORITY_SCORE_SQL, ["issue_type"]),
    (reports.bottleneck_segments, D.BOTTLENECK_SEGMENTS_SQL, None),
    (reports.top_agents, D.TOP_AGENTS_SQL, ["ranking", "position"]),
    (reports.recent_tickets, D.RECENT_TICKETS_SQL, None),
    (reports.recent_breaches, D.RECENT_BREACHES_SQL, None),
    (reports.extreme_segments, D.EXTREME_SEGMENTS_SQL, ["finding"]),
    (reports.agent_tiers, D.AGENT_TIERS_SQL, ["agent_id"]),
    (reports.agent_roster_rollup, D.AGENT_ROSTER_ROLLUP_SQL, ["team"]),
    (reports.team_averages, D.TEAM_AVERAGES_SQL, None),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_root, folder, fn, sql, keys):
    base = os.path.join(data_root, folder)
    n = compare(fn(spark, base), duck(base), sql, keys)
    assert n >= 0


DISTRIBUTED = [
    (reports.daily_metrics, R.DAILY_METRICS_SQL, ["created_date"]),
    (reports.daily_overall_metrics, R.DAILY_OVERALL_METRICS_SQL, ["date"]),
    (reports.executive_dashboard, D.EXECUTIVE_DASHBOARD_SQL, None),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql,keys", DISTRIBUTED, ids=[c[0].__name__ for c in DISTRIBUTED])
def test_distributed_quantiles_match_sql(spark, data_root, folder, fn, sql, keys):
    base = os.path.join(data_root, folder)
    compare(fn(spark, base), duck(base), sql, keys)


def test_distributed_quantiles_keep_null_groups(spark, data_root):
    from servicelens.operators import rollups
    from servicelens.sources.tables import read_table
    base = os.path.join(data_root, "odd")
    std = rollups.standardized_tickets(read_table(spark, base, "helpdesk_tickets"),
                                       read_table(spark, base, "issue_taxonomy"))
    compare(rollups.sql_daily_ticket_metrics(std), duck(base), R.SQL_TICKET_METRICS_SQL,
            ["date", "issue_group", "priority", "channel"])


@pytest.mark.parametrize("fn,sql", [(reports.segment_stats, D.SEGMENT_STATS_SQL),
                                    (reports.bottleneck_segments, D.BOTTLENECK_SEGMENTS_SQL)],
                         ids=["segment_stats", "bottleneck_segments"])
def test_dashboard_quantiles_distributed(spark, data_root, fn, sql):
    base = os.path.join(data_root, "odd")
    compare(fn(spark, base), duck(base), sql)
