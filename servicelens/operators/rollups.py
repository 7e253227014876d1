"""Service KPI rollups over helpdesk tickets.

Two families share this module:

* the ticket rollups (daily, issue group, agent, priority, channel, run
  summary) count every stored row, repeats included, and decide SLA breaches by
  resolution time against the priority's limit;
* the SQL-layer rollups first standardize tickets (drop rows without id or
  creation time, standard priority, taxonomy issue groups) and use the
  helpdesk's own ``sla_breached`` flag.

Each rollup is one ``groupBy().agg()``: Spark combines partial aggregates on the
map side, so only one small row per key and partition crosses the shuffle, and
the exact percentiles keep a value-to-count map per key rather than every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servicelens.functions.exprs import (
    PRIORITY_ORDER, breach_by_rule, count_true, is_weekend, lookup, nan_to_null, pct,
    standard_priority, sunday_weekday, trim_ws,
)
from servicelens.functions.ranks import grouped_with_quantiles


def _rated(csat: str = "csat") -> Column:
    return nan_to_null(csat)


def _low_csat_rate(csat: Column) -> Column:
    return pct(F.count_if(csat <= 2), F.count(csat))


def daily_metrics(tickets: DataFrame) -> DataFrame:
    """Per creation date: volume, solved count and rate, median first response,
    p75 resolution, mean CSAT, low-CSAT and SLA-breach rates, escalations, reopens."""
    t = tickets.select(
        F.to_date("created_at").alias("created_date"),
        (F.col("status") == "Solved").alias("solved"),
        _rated().alias("csat"),
        "first_response_minutes", "resolution_minutes",
        breach_by_rule().alias("breach"),
        "escalated", "reopened",
    )
    total = F.count(F.lit(1))
    out = grouped_with_quantiles(t, ["created_date"], [
        total.alias("total_tickets"),
        count_true("solved").alias("solved_tickets"),
        F.avg("csat").alias("avg_csat"),
        _low_csat_rate(F.col("csat")).alias("low_csat_rate"),
        pct(count_true("breach"), total).alias("sla_breach_rate"),
        count_true("escalated").alias("escalated_count"),
        count_true("reopened").alias("reopened_count"),
        pct(count_true("solved"), total).alias("solved_rate"),
    ], [("median_first_response_min", "first_response_minutes", 0.5),
        ("p75_resolution_min", "resolution_minutes", 0.75)])
    return out.select("created_date", "total_tickets", "solved_tickets", "median_first_response_min",
                      "p75_resolution_min", "avg_csat", "low_csat_rate", "sla_breach_rate", "escalated_count",
                      "reopened_count", "solved_rate")


def daily_metrics_approx(tickets: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``daily_metrics`` with approximate percentiles for very large inputs.

    ``percentile_approx`` keeps a fixed-size quantile sketch per date instead of
    a map of distinct values, so a date holding billions of rows still
    aggregates in bounded memory; its rank error is at most n/accuracy.
    """
    t = tickets.select(
        F.to_date("created_at").alias("created_date"),
        (F.col("status") == "Solved").alias("solved"),
        _rated().alias("csat"),
        "first_response_minutes", "resolution_minutes",
        breach_by_rule().alias("breach"),
    )
    total = F.count(F.lit(1))
    return (t.groupBy("created_date").agg(
        total.alias("total_tickets"),
        count_true("solved").alias("solved_tickets"),
        F.percentile_approx("first_response_minutes", 0.5, accuracy).cast("double")
        .alias("median_first_response_min"),
        F.percentile_approx("resolution_minutes", 0.75, accuracy).cast("double")
        .alias("p75_resolution_min"),
        F.avg("csat").alias("avg_csat"),
        _low_csat_rate(F.col("csat")).alias("low_csat_rate"),
        pct(count_true("breach"), total).alias("sla_breach_rate"),
        pct(count_true("solved"), total).alias("solved_rate"),
    ))


def _measure_means(csat: Column) -> list[Column]:
    return [
        F.avg("first_response_minutes").alias("avg_first_response_min"),
        F.avg("resolution_minutes").alias("avg_resolution_min"),
        F.avg(csat).alias("avg_csat"),
    ]


def issue_type_metrics(tickets: DataFrame) -> DataFrame:
    """Per stored issue group: volume, mean response, resolution and CSAT,
    SLA-breach and escalation rates."""
    total = F.count(F.lit(1))
    return (tickets.filter(F.col("issue_group").isNotNull())
            .groupBy(F.col("issue_group").alias("issue_type"))
            .agg(total.alias("total_tickets"), *_measure_means(_rated()),
                 pct(F.count_if(breach_by_rule()), total).alias("sla_breach_rate"),
                 pct(count_true("escalated"), total).alias("escalation_rate")))


def agent_performance(tickets: DataFrame) -> DataFrame:
    """Per agent id present on tickets (listed in the roster or not)."""
    total = F.count(F.lit(1))
    return (tickets.filter(F.col("agent_id").isNotNull())
            .groupBy("agent_id")
            .agg(total.alias("tickets_handled"), *_measure_means(_rated()),
                 pct(F.count_if(F.col("status") == "Solved"), total).alias("solved_rate"),
                 pct(count_true("escalated"), total).alias("escalation_rate"))
            .select("agent_id", F.concat(F.lit("Agent_"), F.col("agent_id").cast("string"))
                    .alias("agent_name"), "tickets_handled", "avg_first_response_min",
                    "avg_resolution_min", "avg_csat", "solved_rate", "escalation_rate"))


def priority_metrics(tickets: DataFrame) -> DataFrame:
    """Per stored priority: volume, means, SLA-breach rate and a sort order."""
    total = F.count(F.lit(1))
    return (tickets.filter(F.col("priority").isNotNull())
            .groupBy("priority")
            .agg(total.alias("total_tickets"), *_measure_means(_rated()),
                 pct(F.count_if(breach_by_rule()), total).alias("sla_breach_rate"))
            .withColumn("priority_order", lookup(PRIORITY_ORDER, "priority", 5).cast("int")))


def channel_metrics(tickets: DataFrame) -> DataFrame:
    """Per stored channel: volume and mean response, resolution and CSAT."""
    return (tickets.filter(F.col("channel").isNotNull())
            .groupBy("channel")
            .agg(F.count(F.lit(1)).alias("total_tickets"), *_measure_means(_rated())))


def ticket_summary(tickets: DataFrame) -> DataFrame:
    """One-row run summary: count, time range, mean CSAT and resolution, breaches."""
    total = F.count(F.lit(1))
    breaches = F.count_if(breach_by_rule())
    return tickets.agg(
        total.alias("total_tickets"),
        F.min("created_at").alias("first_created"),
        F.max("created_at").alias("last_created"),
        F.avg(_rated()).alias("avg_csat"),
        F.avg("resolution_minutes").alias("avg_resolution_min"),
        breaches.alias("breach_count"),
        pct(breaches, total).alias("breach_rate"),
    )


def weekly_cohort_csat(tickets: DataFrame) -> DataFrame:
    """Mean CSAT and reopen rate of the tickets created in each week (from Monday), by customer tier."""
    week = F.date_sub(F.to_date("created_at"), F.weekday("created_at"))
    total = F.count(F.lit(1))
    return tickets.groupBy(week.alias("week_start"), "customer_tier").agg(
        total.alias("tickets"), F.count(_rated()).alias("rated_tickets"), F.avg(_rated()).alias("avg_csat"),
        pct(F.count_if("reopened"), total).alias("reopen_rate"))


WEEKLY_COHORT_CSAT_SQL = """
SELECT CAST(date_trunc('week', created_at) AS DATE) AS week_start, customer_tier, count(*) AS tickets,
  count(csat) FILTER (WHERE NOT isnan(csat)) AS rated_tickets, avg(csat) FILTER (WHERE NOT isnan(csat)) AS avg_csat,
  100.0 * count(*) FILTER (WHERE reopened) / count(*) AS reopen_rate
FROM helpdesk_tickets GROUP BY 1, 2
"""


# --- SQL layer -------------------------------------------------------------

def dedupe_taxonomy(taxonomy: DataFrame) -> DataFrame:
    """One lookup row per raw issue group (a reloaded taxonomy repeats rows)."""
    return taxonomy.dropDuplicates(["issue_group"])



def standardized_tickets(tickets: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Cleaned, standardized tickets joined to the issue taxonomy.

    Rows without ticket id or creation time are dropped; subject and body are
    trimmed of white space; ``text_length`` counts the characters of the
    untrimmed body; ``priority_std`` keeps the four exact labels, else
    'Unknown'; ``issue_group_std`` is the taxonomy group for an exact raw match,
    else the raw value. The lookup is deduplicated first so it never multiplies
    tickets; being a few rows, Spark broadcasts it (its file size is checked
    against the broadcast threshold at planning and again at run time).
    """
    tax = dedupe_taxonomy(taxonomy).select(
        F.col("issue_group").alias("_tax_group"), "standardized_group",
        "issue_category", "risk_level", "requires_human_review")
    base = tickets.filter(F.col("ticket_id").isNotNull() & F.col("created_at").isNotNull())
    joined = base.join(tax, base["issue_group"] == tax["_tax_group"], "left")
    listed = [
        F.col("ticket_id"), F.col("created_at"),
        trim_ws("subject").alias("subject"),
        trim_ws("body").alias("body"),
        F.length("body").cast("int").alias("text_length"),
        is_weekend("created_at").cast("int").alias("is_weekend"),
        standard_priority().alias("priority_std"),
        F.coalesce("standardized_group", "issue_group").alias("issue_group_std"),
        "issue_category", "risk_level", "requires_human_review",
    ]
    rest = [c for c in tickets.columns if c not in ("ticket_id", "created_at", "subject", "body")]
    return joined.select(*listed, *rest)


def _std_csat() -> Column:
    return nan_to_null("csat")


def daily_overall_metrics(std: DataFrame) -> DataFrame:
    """SQL-layer per-date metrics with the Critical SLA breach rate."""
    csat = _std_csat()
    total = F.count(F.lit(1))
    solved = F.count_if(F.col("status") == "Solved")
    critical = F.col("priority") == "Critical"
    dated = std.withColumn("date", F.to_date("created_at"))
    return (grouped_with_quantiles(dated, ["date"], [
        total.alias("total_tickets"),
        solved.alias("solved_count"),
        pct(solved, total).alias("solved_rate"),
        F.avg(csat).alias("csat_avg"),
        _low_csat_rate(csat).alias("low_csat_rate"),
        pct(F.count_if(critical & F.coalesce(F.col("sla_breached"), F.lit(False))),
            F.count_if(critical)).alias("critical_sla_breach_rate"),
    ], [("_res", "resolution_minutes", [0.5, 0.75]),
        ("first_response_minutes_p50", "first_response_minutes", 0.5)]).select("date", "total_tickets", "solved_count", "solved_rate", "csat_avg", "low_csat_rate",
             F.col("_res")[0].alias("resolution_minutes_p50"),
             F.col("_res")[1].alias("resolution_minutes_p75"),
             "first_response_minutes_p50", "critical_sla_breach_rate"))


def sql_daily_ticket_metrics(std: DataFrame) -> DataFrame:
    """Per (date, standardized issue group, standard priority, channel) daily metrics."""
    csat = _std_csat()
    keyed = (std.withColumn("date", F.to_date("created_at"))
             .withColumn("_issue", F.col("issue_group_std")).withColumn("_priority", F.col("priority_std")))
    return (grouped_with_quantiles(keyed, ["date", "_issue", "_priority", "channel"], [
        F.count(F.lit(1)).alias("ticket_volume"),
        F.count_if(F.col("status") == "Solved").alias("solved_count"),
        F.avg(csat).alias("csat_avg"),
        F.count_if(csat <= 2).alias("low_csat_count"),
        F.count_if(F.col("priority_std") == "Critical").alias("critical_count"),
    ], [("_res", "resolution_minutes", [0.5, 0.75, 0.9]), ("_fr", "first_response_minutes", [0.5, 0.75])])
            .withColumnRenamed("_issue", "issue_group").withColumnRenamed("_priority", "priority")
            .select("date", "issue_group", "priority", "channel", "ticket_volume", "solved_count",
                    "csat_avg", "low_csat_count", "critical_count",
                    F.col("_res")[0].alias("resolution_minutes_p50"),
                    F.col("_res")[1].alias("resolution_minutes_p75"),
                    F.col("_res")[2].alias("resolution_minutes_p90"),
                    F.col("_fr")[0].alias("first_response_minutes_p50"),
                    F.col("_fr")[1].alias("first_response_minutes_p75")))


def mv_agent_performance(std: DataFrame) -> DataFrame:
    """Stored agent rollup over standardized tickets with an agent."""
    total = F.count(F.lit(1))
    solved = F.count_if(F.col("status") == "Solved")
    return (std.filter(F.col("agent_id").isNotNull()).groupBy("agent_id").agg(
        total.alias("total_tickets"), solved.alias("solved_count"),
        pct(solved, total).alias("solved_rate"),
        F.avg(_std_csat()).alias("avg_csat"),
        F.avg("resolution_minutes").alias("avg_resolution_minutes"),
        F.avg("first_response_minutes").alias("avg_first_response_minutes"),
        F.count_if(F.col("priority") == "Critical").alias("critical_count"),
        count_true("sla_breached").alias("sla_breach_count")))


def mv_daily_metrics(std: DataFrame) -> DataFrame:
    """Stored daily rollup: the table the executive dashboard and trends read."""
    csat = _std_csat()
    total = F.count(F.lit(1))
    solved = F.count_if(F.col("status") == "Solved")
    dated = std.withColumn("date", F.to_date("created_at"))
    out = grouped_with_quantiles(dated, ["date"], [
        total.alias("total_tickets"), solved.alias("solved_count"),
        pct(solved, total).alias("solved_rate"),
        F.avg(csat).alias("csat_avg"),
        _low_csat_rate(csat).alias("low_csat_rate"),
        pct(count_true("sla_breached"), total).alias("sla_breach_rate"),
    ], [("median_resolution", "resolution_minutes", 0.5), ("median_first_response", "first_response_minutes", 0.5)])
    return out.select("date", "total_tickets", "solved_count", "solved_rate", "csat_avg", "low_csat_rate",
                      "median_resolution", "median_first_response", "sla_breach_rate")


def mv_issue_performance(std: DataFrame) -> DataFrame:
    """Stored rollup per (standardized issue group, standard priority, channel)."""
    total = F.count(F.lit(1))
    return (std.groupBy(F.col("issue_group_std").alias("issue_group"),
                        F.col("priority_std").alias("priority"), "channel")
            .agg(total.alias("ticket_volume"),
                 pct(F.count_if(F.col("status") == "Solved"), total).alias("solved_rate"),
                 F.avg(_std_csat()).alias("avg_csat"),
                 F.avg("resolution_minutes").alias("avg_resolution_minutes"),
                 F.avg("first_response_minutes").alias("avg_first_response_minutes"),
                 count_true("sla_breached").alias("sla_breach_count")))


def mv_hourly_patterns(std: DataFrame) -> DataFrame:
    """Stored rollup per (hour, Sunday-first weekday, standardized issue group)."""
    return (std.groupBy(F.hour("created_at").alias("hour_of_day"),
                        sunday_weekday("created_at").alias("day_of_week"),
                        F.col("issue_group_std").alias("issue_group"))
            .agg(F.count(F.lit(1)).alias("ticket_volume"),
                 F.avg(_std_csat()).alias("avg_csat")))


# --- reference SQL (DuckDB) over the raw tables, used as tests -------------

BREACH_SQL = ("COALESCE(resolution_minutes > CASE priority WHEN 'Critical' THEN 720 "
              "WHEN 'High' THEN 1440 WHEN 'Medium' THEN 2880 WHEN 'Low' THEN 4320 END, false)")
CSAT_SQL = "CASE WHEN isnan(csat) THEN NULL ELSE csat END"

DAILY_METRICS_SQL = f"""
WITH t AS (SELECT CAST(created_at AS DATE) AS created_date, status, {CSAT_SQL} AS csat,
  first_response_minutes, resolution_minutes, {BREACH_SQL} AS breach, escalated, reopened
  FROM helpdesk_tickets)
SELECT created_date, count(*) AS total_tickets, count(*) FILTER (WHERE status = 'Solved') AS solved_tickets,
  quantile_cont(first_response_minutes, 0.5) AS median_first_response_min,
  quantile_cont(resolution_minutes, 0.75) AS p75_resolution_min,
  avg(csat) AS avg_csat,
  100.0 * count(*) FILTER (WHERE csat <= 2) / NULLIF(count(csat), 0) AS low_csat_rate,
  100.0 * count(*) FILTER (WHERE breach) / count(*) AS sla_breach_rate,
  count(*) FILTER (WHERE escalated) AS escalated_count, count(*) FILTER (WHERE reopened) AS reopened_count,
  100.0 * count(*) FILTER (WHERE status = 'Solved') / count(*) AS solved_rate
FROM t GROUP BY created_date
"""

ISSUE_TYPE_METRICS_SQL = f"""
SELECT issue_group AS issue_type, count(*) AS total_tickets,
  avg(first_response_minutes) AS avg_first_response_min, avg(resolution_minutes) AS avg_resolution_min,
  avg({CSAT_SQL}) AS avg_csat, 100.0 * count(*) FILTER (WHERE {BREACH_SQL}) / count(*) AS sla_breach_rate,
  100.0 * count(*) FILTER (WHERE escalated) / count(*) AS escalation_rate
FROM helpdesk_tickets WHERE issue_group IS NOT NULL GROUP BY issue_group
"""

AGENT_PERFORMANCE_SQL = f"""
SELECT agent_id, 'Agent_' || CAST(agent_id AS VARCHAR) AS agent_name, count(*) AS tickets_handled,
  avg(first_response_minutes) AS avg_first_response_min, avg(resolution_minutes) AS avg_resolution_min,
  avg({CSAT_SQL}) AS avg_csat, 100.0 * count(*) FILTER (WHERE status = 'Solved') / count(*) AS solved_rate,
  100.0 * count(*) FILTER (WHERE escalated) / count(*) AS escalation_rate
FROM helpdesk_tickets WHERE agent_id IS NOT NULL GROUP BY agent_id
"""

PRIORITY_METRICS_SQL = f"""
SELECT priority, count(*) AS total_tickets,
  avg(first_response_minutes) AS avg_first_response_min, avg(resolution_minutes) AS avg_resolution_min,
  avg({CSAT_SQL}) AS avg_csat, 100.0 * count(*) FILTER (WHERE {BREACH_SQL}) / count(*) AS sla_breach_rate,
  CASE priority WHEN 'Critical' THEN 1 WHEN 'High' THEN 2 WHEN 'Medium' THEN 3 WHEN 'Low' THEN 4 ELSE 5 END
    AS priority_order
FROM helpdesk_tickets WHERE priority IS NOT NULL GROUP BY priority
"""

CHANNEL_METRICS_SQL = f"""
SELECT channel, count(*) AS total_tickets,
  avg(first_response_minutes) AS avg_first_response_min, avg(resolution_minutes) AS avg_resolution_min,
  avg({CSAT_SQL}) AS avg_csat
FROM helpdesk_tickets WHERE channel IS NOT NULL GROUP BY channel
"""

TICKET_SUMMARY_SQL = f"""
SELECT count(*) AS total_tickets, min(created_at) AS first_created, max(created_at) AS last_created,
  avg({CSAT_SQL}) AS avg_csat, avg(resolution_minutes) AS avg_resolution_min,
  count(*) FILTER (WHERE {BREACH_SQL}) AS breach_count, 100.0 * count(*) FILTER (WHERE {BREACH_SQL}) / count(*) AS breach_rate
FROM helpdesk_tickets
"""

STANDARDIZED_SQL = """
WITH tax AS (SELECT DISTINCT issue_group, standardized_group, issue_category, risk_level,
                    requires_human_review FROM issue_taxonomy)
SELECT t.*, CASE WHEN t.priority IN ('Critical', 'High', 'Medium', 'Low') THEN t.priority
                 ELSE 'Unknown' END AS priority_std,
       COALESCE(tax.standardized_group, t.issue_group) AS issue_group_std,
       tax.issue_category, tax.risk_level, tax.requires_human_review,
       CASE WHEN isnan(t.csat) THEN NULL ELSE t.csat END AS csat_clean
FROM helpdesk_tickets t LEFT JOIN tax ON t.issue_group = tax.issue_group
WHERE t.ticket_id IS NOT NULL AND t.created_at IS NOT NULL
"""

STANDARDIZED_TICKETS_SQL = """
WITH tax AS (SELECT DISTINCT issue_group, standardized_group, issue_category, risk_level,
                    requires_human_review FROM issue_taxonomy)
SELECT t.ticket_id, t.created_at,
  regexp_replace(t.subject, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g') AS subject,
  regexp_replace(t.body, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g') AS body,
  CAST(length(t.body) AS INTEGER) AS text_length,
  CASE WHEN dayofweek(t.created_at) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
  CASE WHEN t.priority IN ('Critical', 'High', 'Medium', 'Low') THEN t.priority ELSE 'Unknown' END
    AS priority_std,
  COALESCE(tax.standardized_group, t.issue_group) AS issue_group_std,
  tax.issue_category, tax.risk_level, tax.requires_human_review
FROM helpdesk_tickets t LEFT JOIN tax ON t.issue_group = tax.issue_group
WHERE t.ticket_id IS NOT NULL AND t.created_at IS NOT NULL
"""

DAILY_OVERALL_METRICS_SQL = f"""
WITH s AS ({STANDARDIZED_SQL})
SELECT CAST(created_at AS DATE) AS date, count(*) AS total_tickets,
  count(*) FILTER (WHERE status = 'Solved') AS solved_count, 100.0 * count(*) FILTER (WHERE status = 'Solved') / count(*) AS solved_rate,
  avg(csat_clean) AS csat_avg, 100.0 * count(*) FILTER (WHERE csat_clean <= 2) / NULLIF(count(csat_clean), 0) AS low_csat_rate,
  quantile_cont(resolution_minutes, 0.5) AS resolution_minutes_p50,
  quantile_cont(resolution_minutes, 0.75) AS resolution_minutes_p75,
  quantile_cont(first_response_minutes, 0.5) AS first_response_minutes_p50,
  100.0 * count(*) FILTER (WHERE priority = 'Critical' AND sla_breached) / NULLIF(count(*) FILTER (WHERE priority = 'Critical'), 0)
    AS critical_sla_breach_rate
FROM s GROUP BY 1
"""

SQL_TICKET_METRICS_SQL = f"""
WITH s AS ({STANDARDIZED_SQL})
SELECT CAST(created_at AS DATE) AS date, issue_group_std AS issue_group, priority_std AS priority, channel,
  count(*) AS ticket_volume, count(*) FILTER (WHERE status = 'Solved') AS solved_count, avg(csat_clean) AS csat_avg,
  count(*) FILTER (WHERE csat_clean <= 2) AS low_csat_count, count(*) FILTER (WHERE priority_std = 'Critical') AS critical_count,
  quantile_cont(resolution_minutes, 0.5) AS resolution_minutes_p50,
  quantile_cont(resolution_minutes, 0.75) AS resolution_minutes_p75,
  quantile_cont(resolution_minutes, 0.9) AS resolution_minutes_p90,
  quantile_cont(first_response_minutes, 0.5) AS first_response_minutes_p50,
  quantile_cont(first_response_minutes, 0.75) AS first_response_minutes_p75
FROM s GROUP BY ALL
"""

MV_AGENT_PERFORMANCE_SQL = f"""
WITH s AS ({STANDARDIZED_SQL})
SELECT agent_id, count(*) AS total_tickets, count(*) FILTER (WHERE status = 'Solved') AS solved_count,
  100.0 * count(*) FILTER (WHERE status = 'Solved') / count(*) AS solved_rate, avg(csat_clean) AS avg_csat,
  avg(resolution_minutes) AS avg_resolution_minutes, avg(first_response_minutes) AS avg_first_response_minutes,
  count(*) FILTER (WHERE priority = 'Critical') AS critical_count, count(*) FILTER (WHERE sla_breached) AS sla_breach_count
FROM s WHERE agent_id IS NOT NULL GROUP BY agent_id
"""

MV_DAILY_METRICS_SQL = f"""
WITH s AS ({STANDARDIZED_SQL})
SELECT CAST(created_at AS DATE) AS date, count(*) AS total_tickets,
  count(*) FILTER (WHERE status = 'Solved') AS solved_count, 100.0 * count(*) FILTER (WHERE status = 'Solved') / count(*) AS solved_rate,
  avg(csat_clean) AS csat_avg, 100.0 * count(*) FILTER (WHERE csat_clean <= 2) / NULLIF(count(csat_clean), 0) AS low_csat_rate,
  quantile_cont(resolution_minutes, 0.5) AS median_resolution,
  quantile_cont(first_response_minutes, 0.5) AS median_first_response,
  100.0 * count(*) FILTER (WHERE sla_breached) / count(*) AS sla_breach_rate
FROM s GROUP BY 1
"""

MV_ISSUE_PERFORMANCE_SQL = f"""
WITH s AS ({STANDARDIZED_SQL})
SELECT issue_group_std AS issue_group, priority_std AS priority, channel, count(*) AS ticket_volume,
  100.0 * count(*) FILTER (WHERE status = 'Solved') / count(*) AS solved_rate, avg(csat_clean) AS avg_csat,
  avg(resolution_minutes) AS avg_resolution_minutes, avg(first_response_minutes) AS avg_first_response_minutes,
  count(*) FILTER (WHERE sla_breached) AS sla_breach_count
FROM s GROUP BY ALL
"""

MV_HOURLY_PATTERNS_SQL = f"""
WITH s AS ({STANDARDIZED_SQL})
SELECT CAST(hour(created_at) AS INTEGER) AS hour_of_day, CAST(dayofweek(created_at) AS INTEGER) AS day_of_week,
  issue_group_std AS issue_group, count(*) AS ticket_volume, avg(csat_clean) AS avg_csat
FROM s GROUP BY ALL
"""
