"""Descriptive statistics and hypothesis-test queries over tickets and the programme study."""

from __future__ import annotations

from servicelens.operators import group_pairs
from servicelens.operators import hypothesis as H
from servicelens.session import output_dir
from servicelens.sources.sinks import read_back, write_json, write_table
from servicelens.sources.tables import read_table


def _tickets(spark, base_dir):
    return read_table(spark, base_dir, "helpdesk_tickets")


def _units(spark, base_dir):
    return read_table(spark, base_dir, "program_units")


def describe_measures(spark, base_dir):
    return H.describe(_tickets(spark, base_dir))


def normality_verdict(spark, base_dir):
    return H.normality(_tickets(spark, base_dir), "csat", ("channel",))


def ttest_welch(spark, base_dir):
    return H.ttest_welch_groups(_tickets(spark, base_dir), "priority", "High", "Low", "resolution_minutes")


def ttest_paired(spark, base_dir):
    return H.ttest_paired(_units(spark, base_dir), "csat_before", "csat_after", ("region",))


def anova_oneway(spark, base_dir):
    return H.anova_oneway(_tickets(spark, base_dir), "channel", "csat")


def kruskal_wallis(spark, base_dir):
    return H.kruskal_wallis(_tickets(spark, base_dir), "issue_group", "resolution_minutes")


def chi2_goodness_of_fit(spark, base_dir):
    return H.chi2_goodness_of_fit(_tickets(spark, base_dir), "channel")


def chi2_independence(spark, base_dir):
    return H.chi2_independence(_tickets(spark, base_dir), "channel", "escalated")


def correlation(spark, base_dir):
    return H.correlation(_tickets(spark, base_dir), "resolution_minutes", "csat", ("channel",))


def wilcoxon_signed_rank(spark, base_dir):
    return H.wilcoxon(_units(spark, base_dir), "csat_before", "csat_after", ("customer_tier",))


def ticket_stats_report(spark, base_dir, out_dir=None):
    """The fixed statistics battery, exported as JSON."""
    out = out_dir or output_dir(spark, "ticket_stats_report", base_dir)
    write_table(H.ticket_stats_report(_tickets(spark, base_dir)), f"{out}/report")
    report = read_back(spark, f"{out}/report")
    write_json(report, f"{out}/report_json")
    return report


def pairwise_mann_whitney(spark, base_dir):
    """Which issue groups differ in resolution time."""
    return group_pairs.pairwise_mann_whitney(_tickets(spark, base_dir), "issue_group", "resolution_minutes")
