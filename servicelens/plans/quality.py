"""Data-quality jobs over the helpdesk tables and the raw export."""

from __future__ import annotations

from pyspark.sql import functions as F

from servicelens.operators import column_rules
from servicelens.operators import quality as Q
from servicelens.session import output_dir
from servicelens.sources.sinks import read_back, write_json, write_table
from servicelens.sources.tables import read_export, read_table


def dq_completeness(spark, base_dir):
    return Q.dq_completeness(read_export(spark, base_dir))


def dq_duplicates(spark, base_dir):
    return Q.dq_duplicates(read_table(spark, base_dir, "helpdesk_tickets"))


def dq_outliers(spark, base_dir):
    return Q.dq_outliers(read_table(spark, base_dir, "helpdesk_tickets"))


def dq_consistency(spark, base_dir):
    return Q.dq_consistency(read_table(spark, base_dir, "helpdesk_tickets"))


def dq_accuracy(spark, base_dir):
    return Q.dq_accuracy(read_export(spark, base_dir))


def dq_freshness(spark, base_dir, as_of="2025-07-01 00:00:00"):
    return Q.dq_freshness(read_table(spark, base_dir, "helpdesk_tickets"), as_of)


def dq_gaps(spark, base_dir):
    return Q.dq_gaps(read_table(spark, base_dir, "helpdesk_tickets"))


def dq_recommendations(spark, base_dir, as_of=None):
    return Q.dq_recommendations(read_table(spark, base_dir, "helpdesk_tickets"), as_of)


def quality_assessment(spark, base_dir, as_of=None, out_dir=None):
    """Score the helpdesk table, write recommendations and export the assessment as JSON."""
    tickets = read_table(spark, base_dir, "helpdesk_tickets")
    out = out_dir or output_dir(spark, "quality_assessment", base_dir)
    scores = Q.quality_assessment(tickets, as_of)
    write_table(scores, f"{out}/scores")
    scores = read_back(spark, f"{out}/scores")
    write_json(scores, f"{out}/assessment_json")
    write_table(Q.dq_recommendations(tickets, as_of), f"{out}/recommendations")
    return scores


def validate_ticket_export(spark, base_dir, out_dir=None):
    """Validate every export row; clean rows and quarantined rows (with reasons) are
    written apart, with counts per reason."""
    out = out_dir or output_dir(spark, "validate_ticket_export", base_dir)
    checked = Q.validate_export(read_export(spark, base_dir))
    write_table(checked, f"{out}/checked")
    checked = read_back(spark, f"{out}/checked")
    write_table(checked.filter("valid").drop("reasons", "valid"), f"{out}/clean")
    write_table(checked.filter(~F.col("valid")), f"{out}/quarantine")
    write_table(checked.select(F.explode("reasons").alias("reason")).groupBy("reason").count(),
                f"{out}/reason_counts")
    return checked.select("ticket_id", "valid", "reasons")


def check_column_rules(spark, base_dir, rules=column_rules.EXPORT_RULES):
    """Check the raw export against the caller's rules per column."""
    return column_rules.check_column_rules(read_export(spark, base_dir), rules)
