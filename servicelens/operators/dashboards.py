"""Dashboard figures built on the rollups: ranges, recent changes, segments,
profiles, rankings and top-k lists.

Most of these read a rollup with one row per day, issue group or agent, so the
windows here run over rollup rows (bounded by the calendar or the number of
groups), never over raw tickets. Top-k lists use ``orderBy().limit()`` or a
``row_number() <= k`` filter, which Spark plans as a per-partition top-k before
the final merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from servicelens.functions.exprs import (
    breach_by_rule, epoch_micros, monday_weekday, nan_to_null, norm_arm, pct, safe_corr,
    round_half_away, weekday_name,
)
from servicelens.functions.frames import with_scalars
from servicelens.functions.ranks import grouped_with_quantiles, quantiles
from servicelens.operators.rollups import (
    BREACH_SQL, CSAT_SQL, DAILY_METRICS_SQL, MV_DAILY_METRICS_SQL, STANDARDIZED_SQL,
    AGENT_PERFORMANCE_SQL, ISSUE_TYPE_METRICS_SQL,
)


def executive_dashboard(daily: DataFrame, date_start: str, date_end: str) -> DataFrame:
    """Headline figures over an inclusive date range of the daily rollup; rates and
    CSAT are unweighted means over days, medians are medians of daily medians."""
    d = daily.filter(F.col("date").between(F.to_date(F.lit(date_start)), F.to_date(F.lit(date_end))))
    return d.agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("total_tickets").alias("total_tickets"),
        F.avg("solved_rate").alias("avg_solved_rate"),
        F.avg("csat_avg").alias("avg_csat"),
        F.avg("low_csat_rate").alias("avg_low_csat_rate"),
        F.avg("sla_breach_rate").alias("avg_sla_breach_rate"),
        F.median("median_resolution").alias("median_resolution"),
        F.median("median_first_response").alias("median_first_response"),
    )


def recent_kpis(daily: DataFrame, days: int = 30) -> DataFrame:
    """Headline of the latest ``days`` dates of ``daily_metrics`` with changes between
    the two latest dates."""
    latest = daily.orderBy(F.col("created_date").desc()).limit(days)
    fields = ["created_date", "total_tickets", "avg_csat", "solved_rate", "sla_breach_rate"]
    rows = F.sort_array(F.collect_list(F.struct(*fields)), asc=False)
    agg = latest.agg(
        F.max("created_date").alias("latest_date"),
        F.sum("total_tickets").alias("total_tickets"),
        F.avg("avg_csat").alias("avg_csat"),
        F.avg("solved_rate").alias("solved_rate"),
        F.avg("sla_breach_rate").alias("sla_breach_rate"),
        rows.alias("_rows"),
    )
    first, second = F.col("_rows")[0], F.col("_rows")[1]

    def change(field: str) -> Column:
        return F.when(F.size("_rows") >= 2, first[field] - second[field])

    return agg.select(
        "latest_date", "total_tickets", "avg_csat", "solved_rate", "sla_breach_rate",
        change("total_tickets").cast("long").alias("tickets_change"),
        change("avg_csat").alias("csat_change"),
        change("solved_rate").alias("solved_rate_change"),
        change("sla_breach_rate").alias("breach_rate_change"),
    )


def filter_tickets(tickets: DataFrame, channel: str | None = None, priority: str | None = None,
                   issue_group: str | None = None) -> DataFrame:
    """AND of optional exact-match filters; an absent filter keeps every row."""
    for column, value in (("channel", channel), ("priority", priority), ("issue_group", issue_group)):
        if value is not None:
            tickets = tickets.filter(F.col(column) == value)
    return tickets


def segment_stats(tickets: DataFrame, channel: str | None = None, priority: str | None = None,
                  issue_group: str | None = None) -> DataFrame:
    """Filtered segment summary: count, means, p90 resolution and median response."""
    seg = filter_tickets(tickets, channel, priority, issue_group)
    out = grouped_with_quantiles(seg, [], [
        F.count(F.lit(1)).alias("tickets"),
        F.avg("first_response_minutes").alias("avg_first_response_min"),
        F.avg("resolution_minutes").alias("avg_resolution_min"),
        F.avg(nan_to_null("csat")).alias("avg_csat"),
    ], [("p90_resolution_min", "resolution_minutes", 0.9),
        ("median_first_response_min", "first_response_minutes", 0.5)])
    return out.select("tickets", "avg_first_response_min", "avg_resolution_min", "avg_csat",
                      "p90_resolution_min", "median_first_response_min")


def metric_histogram(ab: DataFrame, metric: str = "resolution_time_min", bins: int = 50) -> DataFrame:
    """Equal-width histogram of an outcome per experiment arm.

    Edges come from a per-experiment min/max aggregate joined back (a few rows
    per experiment, so the join is a broadcast); the counting is a second
    partially-aggregated ``groupBy``.
    """
    kept = (ab.select("experiment_id", norm_arm().alias("arm"), nan_to_null(metric).alias("v"))
            .filter(F.col("arm").isin("control", "variant") & F.col("v").isNotNull()))
    edges = kept.groupBy("experiment_id").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    raw_bin = F.floor(F.lit(float(bins)) * (F.col("v") - F.col("lo")) / (F.col("hi") - F.col("lo"))) + 1
    binned = (kept.join(edges, "experiment_id")
              .withColumn("bin", F.when(F.col("hi") == F.col("lo"), F.lit(1))
                          .otherwise(F.least(raw_bin, F.lit(bins))).cast("int")))
    return (binned.groupBy("experiment_id", "arm", "bin")
            .agg(F.count(F.lit(1)).alias("n"), F.first("lo").alias("lo"), F.first("hi").alias("hi"))
            .select("experiment_id", "arm", "bin",
                    (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_low"),
                    (F.col("lo") + F.col("bin") * width).alias("bin_high"), "n"))


DIMENSIONS = ("priority", "status", "issue_group", "channel", "language", "customer_tier")


def dimension_values(tickets: DataFrame, dimensions=DIMENSIONS) -> DataFrame:
    """Distinct stored values of each dimension with counts (null is a value)."""
    long = tickets.select(*dimensions).unpivot([], list(dimensions), "dimension", "value")
    return long.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("n"))


def _corr_or_null(x: str, y: str) -> Column:
    r = safe_corr(x, y)
    return F.when(~F.isnan(r), r)


def daily_correlations(daily: DataFrame) -> DataFrame:
    """Pearson r of daily volume with daily CSAT and with daily solved rate."""
    return daily.agg(
        F.count(F.lit(1)).alias("days"),
        _corr_or_null("total_tickets", "avg_csat").alias("volume_csat_r"),
        _corr_or_null("total_tickets", "solved_rate").alias("volume_solved_r"),
    )


def weekday_profile(tickets: DataFrame) -> DataFrame:
    """Per Monday-first weekday: name, count, rounded mean CSAT, resolution, response."""
    return (tickets.groupBy(monday_weekday("created_at").alias("weekday"))
            .agg(F.count(F.lit(1)).alias("tickets"),
                 F.avg(nan_to_null("csat")).alias("c"),
                 F.avg("resolution_minutes").alias("r"),
                 F.avg("first_response_minutes").alias("f"))
            .select("weekday", weekday_name(F.col("weekday")).alias("day_name"), "tickets",
                    round_half_away("c", 2).alias("avg_csat"),
                    round_half_away("r", 0).alias("avg_resolution_min"),
                    round_half_away("f", 0).alias("avg_first_response_min")))


def hourly_profile(tickets: DataFrame) -> DataFrame:
    return (tickets.groupBy(F.hour("created_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("tickets"), F.avg(nan_to_null("csat")).alias("avg_csat")))


TREND_METRICS = {"tickets": "total_tickets", "csat": "csat_avg",
                 "solved_rate": "solved_rate", "sla_breach": "sla_breach_rate"}


def metric_trends(daily: DataFrame, metric_name: str, date_start: str, date_end: str) -> DataFrame:
    """A daily metric with 7- and 30-row trailing means and a trend label.

    The window runs over the date-filtered daily rollup (one row per day).
    """
    source = TREND_METRICS.get(metric_name)
    value = F.col(source).cast("double") if source else F.lit(None).cast("double")
    d = (daily.filter(F.col("date").between(F.to_date(F.lit(date_start)), F.to_date(F.lit(date_end))))
         .select("date", value.alias("value")))
    w = Window.orderBy("date")
    d = (d.withColumn("ma_7", F.avg("value").over(w.rowsBetween(-6, 0)))
         .withColumn("ma_30", F.avg("value").over(w.rowsBetween(-29, 0))))
    trend = (F.when(F.col("value") > F.col("ma_7"), "increasing")
             .when(F.col("value") < F.col("ma_7"), "decreasing").otherwise("stable"))
    return d.withColumn("trend", trend)


def mean_daily_change(daily: DataFrame) -> DataFrame:
    """Mean day-over-day percent change of the breach rate and of mean CSAT."""
    long = daily.select("created_date", "sla_breach_rate", "avg_csat").unpivot(
        ["created_date"], ["sla_breach_rate", "avg_csat"], "metric", "value")
    wm = Window.partitionBy("metric").orderBy("created_date")
    prev = F.lag("value").over(wm)
    changes = long.withColumn("prev", prev).withColumn(
        "chg", F.when((F.col("prev") != 0) & F.col("value").isNotNull(),
                      100.0 * (F.col("value") - F.col("prev")) / F.col("prev")))
    return changes.groupBy("metric").agg(F.avg("chg").alias("mean_pct_change"),
                                         F.count("chg").alias("n_changes"))


def _average_rank(order: Column, value: str) -> Column:
    """Rank with tied values sharing the mean of their positions."""
    return (F.rank().over(Window.orderBy(order)).cast("double")
            + (F.count(F.lit(1)).over(Window.partitionBy(value)) - 1) / 2.0)


def issue_priority_score(issue_metrics: DataFrame) -> DataFrame:
    """Rank issue groups by 0.4·volume rank (descending) + 0.6·CSAT rank (ascending)."""
    rated = issue_metrics.filter(F.col("avg_csat").isNotNull())
    unrated = issue_metrics.filter(F.col("avg_csat").isNull())
    with_csat = rated.withColumn("csat_rank", _average_rank(F.col("avg_csat").asc(), "avg_csat"))
    ranked = with_csat.unionByName(unrated.withColumn("csat_rank", F.lit(None).cast("double")))
    ranked = ranked.withColumn("volume_rank",
                               _average_rank(F.col("total_tickets").desc(), "total_tickets"))
    return ranked.select(
        "issue_type", "total_tickets", "avg_csat", "volume_rank", "csat_rank",
        F.floor(0.4 * F.col("volume_rank") + 0.6 * F.col("csat_rank")).cast("long").alias("priority_score"))


def bottleneck_segments(std: DataFrame, top: int = 20) -> DataFrame:
    """Top segments (standardized issue group, channel, standard priority) by volume."""
    csat = nan_to_null("csat")
    keyed = std.withColumn("_issue", F.col("issue_group_std")).withColumn("_priority", F.col("priority_std"))
    seg = (grouped_with_quantiles(keyed, ["_issue", "channel", "_priority"], [
        F.count(F.lit(1)).alias("ticket_volume"),
        F.try_divide(F.count_if(csat <= 2).cast("double"), F.count(csat).cast("double")).alias("low_csat_rate"),
    ], [("_p75", "resolution_minutes", 0.75)])
        .select(F.col("_issue").alias("issue_group"), "channel", F.col("_priority").alias("priority"),
                "ticket_volume", F.col("_p75").cast("long").alias("p75_resolution_minutes"), "low_csat_rate"))
    return seg.orderBy(F.col("ticket_volume").desc(), F.col("issue_group").asc_nulls_first(),
                       F.col("channel").asc_nulls_first(), F.col("priority").asc_nulls_first()).limit(top)


def top_agents(agents: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` agents by mean CSAT and by tickets handled."""
    by_csat = agents.filter(F.col("avg_csat").isNotNull()).select(
        F.lit("csat").alias("ranking"), "agent_id", F.col("avg_csat").cast("double").alias("value"))
    by_volume = agents.select(F.lit("volume").alias("ranking"), "agent_id",
                              F.col("tickets_handled").cast("double").alias("value"))
    w = Window.partitionBy("ranking").orderBy(F.col("value").desc(), F.col("agent_id").asc())
    return (by_csat.unionByName(by_volume).withColumn("position", F.row_number().over(w))
            .filter(F.col("position") <= k)
            .select("ranking", F.col("position").cast("int"), "agent_id", "value"))


def recent_tickets(tickets: DataFrame, channel: str | None = "Chat", priority: str | None = None,
                   issue_group: str | None = None, n: int = 50) -> DataFrame:
    """The ``n`` most recently created tickets of a segment, six display columns."""
    seg = filter_tickets(tickets, channel, priority, issue_group)
    return (seg.orderBy(F.col("created_at").desc(), F.col("ticket_id").desc(),
                        F.col("updated_at").desc_nulls_last())
            .limit(n).select("ticket_id", "created_at", "issue_group", "priority", "status", "csat"))


def recent_breaches(tickets: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` most recently created tickets that breached their SLA."""
    return (tickets.filter(breach_by_rule())
            .orderBy(F.col("created_at").desc(), F.col("ticket_id").desc(),
                     F.col("updated_at").desc_nulls_last())
            .limit(n).select("ticket_id", "created_at", "priority", "resolution_minutes", "agent_id"))


def extreme_segments(tickets: DataFrame) -> DataFrame:
    """Lowest-CSAT issue group, busiest weekday, lowest-CSAT weekday."""
    csat = nan_to_null("csat")
    issue = (tickets.filter(F.col("issue_group").isNotNull())
             .groupBy(F.col("issue_group").alias("label")).agg(F.avg(csat).alias("value"))
             .filter(F.col("value").isNotNull())
             .agg(F.min_by(F.struct("value", "label"), F.struct("value", "label")).alias("m"))
             .select(F.lit("lowest_csat_issue").alias("finding"), "m.label", "m.value"))
    days = (tickets.groupBy(weekday_name(monday_weekday("created_at")).alias("label"))
            .agg(F.count(F.lit(1)).cast("double").alias("n"), F.avg(csat).alias("c")))
    busiest = (days.agg(F.min_by(F.struct("n", "label"), F.struct(-F.col("n"), F.col("label"))).alias("m"))
               .select(F.lit("busiest_weekday").alias("finding"), "m.label", F.col("m.n").alias("value")))
    lowest = (days.filter(F.col("c").isNotNull())
              .agg(F.min_by(F.struct("c", "label"), F.struct("c", "label")).alias("m"))
              .select(F.lit("lowest_csat_weekday").alias("finding"), "m.label", F.col("m.c").alias("value")))
    return issue.unionByName(busiest).unionByName(lowest).filter(F.col("label").isNotNull())


def agent_tiers(agents: DataFrame) -> DataFrame:
    """Performance tier per agent from mean CSAT."""
    c = F.col("avg_csat")
    tier = (F.when((c > 0) & (c <= 3.5), "Needs Improvement")
            .when((c > 3.5) & (c <= 4.2), "Solid Performer")
            .when((c > 4.2) & (c <= 5), "Top Performer"))
    return agents.select("agent_id", "avg_csat", "tickets_handled", tier.alias("tier"))


def agent_roster_rollup(tickets: DataFrame, roster: DataFrame) -> DataFrame:
    """Per roster team; tickets of agents missing from the roster go to '(unknown)'."""
    t = tickets.filter(F.col("agent_id").isNotNull())
    teams = roster.select("agent_id", "team")
    joined = t.join(teams, "agent_id", "left").withColumn("team", F.coalesce("team", F.lit("(unknown)")))
    total = F.count(F.lit(1))
    return joined.groupBy("team").agg(
        F.countDistinct("agent_id").alias("agents"), total.alias("tickets"),
        F.avg(nan_to_null("csat")).alias("avg_csat"),
        pct(F.count_if(F.col("status") == "Solved"), total).alias("solved_rate"))


def team_averages(agents: DataFrame) -> DataFrame:
    """Unweighted mean over agents of per-agent CSAT and resolution time."""
    return agents.agg(F.count(F.lit(1)).alias("agents"),
                      F.avg("avg_csat").alias("team_avg_csat"),
                      F.avg("avg_resolution_min").alias("team_avg_resolution_min"))


# --- reference SQL (DuckDB) over the raw tables, used as tests -------------

EXECUTIVE_DASHBOARD_SQL = f"""
WITH d AS ({MV_DAILY_METRICS_SQL})
SELECT count(*) AS days, sum(total_tickets)::BIGINT AS total_tickets, avg(solved_rate) AS avg_solved_rate,
  avg(csat_avg) AS avg_csat, avg(low_csat_rate) AS avg_low_csat_rate, avg(sla_breach_rate) AS avg_sla_breach_rate,
  quantile_cont(median_resolution, 0.5) AS median_resolution,
  quantile_cont(median_first_response, 0.5) AS median_first_response
FROM d WHERE date BETWEEN DATE '2024-06-01' AND DATE '2024-12-31'
"""

RECENT_KPIS_SQL = f"""
WITH d AS ({DAILY_METRICS_SQL}), r AS (
  SELECT *, row_number() OVER (ORDER BY created_date DESC) AS rk FROM d)
SELECT max(created_date) AS latest_date, sum(total_tickets)::BIGINT AS total_tickets, avg(avg_csat) AS avg_csat,
  avg(solved_rate) AS solved_rate, avg(sla_breach_rate) AS sla_breach_rate,
  (max(total_tickets) FILTER (WHERE rk = 1) - max(total_tickets) FILTER (WHERE rk = 2))::BIGINT AS tickets_change,
  max(avg_csat) FILTER (WHERE rk = 1) - max(avg_csat) FILTER (WHERE rk = 2) AS csat_change,
  max(solved_rate) FILTER (WHERE rk = 1) - max(solved_rate) FILTER (WHERE rk = 2) AS solved_rate_change,
  max(sla_breach_rate) FILTER (WHERE rk = 1) - max(sla_breach_rate) FILTER (WHERE rk = 2) AS breach_rate_change
FROM r WHERE rk <= 30
"""

SEGMENT_STATS_SQL = f"""
SELECT count(*) AS tickets, avg(first_response_minutes) AS avg_first_response_min,
  avg(resolution_minutes) AS avg_resolution_min, avg({CSAT_SQL}) AS avg_csat,
  quantile_cont(resolution_minutes, 0.9) AS p90_resolution_min,
  quantile_cont(first_response_minutes, 0.5) AS median_first_response_min
FROM helpdesk_tickets WHERE channel = 'Email' AND priority = 'High'
"""

METRIC_HISTOGRAM_SQL = """
WITH k AS (SELECT experiment_id, lower(trim(arm)) AS arm,
             CASE WHEN isnan(resolution_time_min) THEN NULL ELSE resolution_time_min END AS v FROM ab_results),
kept AS (SELECT * FROM k WHERE arm IN ('control', 'variant') AND v IS NOT NULL),
e AS (SELECT experiment_id, min(v) AS lo, max(v) AS hi FROM kept GROUP BY 1),
b AS (SELECT kept.experiment_id, arm, lo, hi,
        CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor(50.0 * (v - lo) / (hi - lo)) AS INTEGER) + 1, 50) END AS bin
      FROM kept JOIN e USING (experiment_id))
SELECT experiment_id, arm, bin, lo + (bin - 1) * (hi - lo) / 50 AS bin_low, lo + bin * (hi - lo) / 50 AS bin_high,
  count(*) AS n
FROM b GROUP BY experiment_id, arm, bin, lo, hi
"""

DIMENSION_VALUES_SQL = """
SELECT 'priority' AS dimension, priority AS value, count(*) AS n FROM helpdesk_tickets GROUP BY 2
UNION ALL SELECT 'status', status, count(*) FROM helpdesk_tickets GROUP BY 2
UNION ALL SELECT 'issue_group', issue_group, count(*) FROM helpdesk_tickets GROUP BY 2
UNION ALL SELECT 'channel', channel, count(*) FROM helpdesk_tickets GROUP BY 2
UNION ALL SELECT 'language', language, count(*) FROM helpdesk_tickets GROUP BY 2
UNION ALL SELECT 'customer_tier', customer_tier, count(*) FROM helpdesk_tickets GROUP BY 2
"""

DAILY_CORRELATIONS_SQL = f"""
WITH d AS ({DAILY_METRICS_SQL})
SELECT count(*) AS days,
  CASE WHEN count(avg_csat) >= 2 AND var_samp(total_tickets) FILTER (WHERE avg_csat IS NOT NULL) > 0
        AND var_samp(avg_csat) > 0 THEN corr(total_tickets, avg_csat) END AS volume_csat_r,
  CASE WHEN count(*) >= 2 AND var_samp(total_tickets) > 0 AND var_samp(solved_rate) > 0
       THEN corr(total_tickets, solved_rate) END AS volume_solved_r
FROM d
"""

WEEKDAY_PROFILE_SQL = f"""
SELECT CAST(isodow(created_at) - 1 AS INTEGER) AS weekday, dayname(created_at) AS day_name, count(*) AS tickets,
  round(avg({CSAT_SQL}), 2) AS avg_csat, round(avg(resolution_minutes), 0) AS avg_resolution_min,
  round(avg(first_response_minutes), 0) AS avg_first_response_min
FROM helpdesk_tickets GROUP BY 1, 2
"""

HOURLY_PROFILE_SQL = f"""
SELECT CAST(hour(created_at) AS INTEGER) AS hour, count(*) AS tickets, avg({CSAT_SQL}) AS avg_csat
FROM helpdesk_tickets GROUP BY 1
"""

METRIC_TRENDS_SQL = f"""
WITH d AS ({MV_DAILY_METRICS_SQL}), k AS (
  SELECT date, CAST(csat_avg AS DOUBLE) AS value FROM d WHERE date BETWEEN DATE '2024-01-01' AND DATE '2025-06-30'),
w AS (SELECT date, value,
  avg(value) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ma_7,
  avg(value) OVER (ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS ma_30 FROM k)
SELECT *, CASE WHEN value > ma_7 THEN 'increasing' WHEN value < ma_7 THEN 'decreasing' ELSE 'stable' END AS trend
FROM w
"""

MEAN_DAILY_CHANGE_SQL = f"""
WITH d AS ({DAILY_METRICS_SQL}),
l AS (SELECT 'sla_breach_rate' AS metric, created_date, sla_breach_rate AS value FROM d
      UNION ALL SELECT 'avg_csat', created_date, avg_csat FROM d),
c AS (SELECT metric, value, lag(value) OVER (PARTITION BY metric ORDER BY created_date) AS prev FROM l)
SELECT metric, avg(CASE WHEN prev <> 0 AND value IS NOT NULL THEN 100.0 * (value - prev) / prev END) AS mean_pct_change,
  count(CASE WHEN prev <> 0 AND value IS NOT NULL THEN 1 END) AS n_changes
FROM c GROUP BY metric
"""

ISSUE_PRIORITY_SCORE_SQL = f"""
WITH m AS ({ISSUE_TYPE_METRICS_SQL}),
r AS (SELECT issue_type, total_tickets, avg_csat,
  (rank() OVER (ORDER BY total_tickets DESC) + (count(*) OVER (PARTITION BY total_tickets) - 1) / 2.0)::DOUBLE
    AS volume_rank,
  CASE WHEN avg_csat IS NOT NULL THEN
    (rank() OVER (ORDER BY avg_csat ASC NULLS LAST) + (count(*) OVER (PARTITION BY avg_csat) - 1) / 2.0)::DOUBLE
  END AS csat_rank FROM m)
SELECT *, CAST(floor(0.4 * volume_rank + 0.6 * csat_rank) AS BIGINT) AS priority_score FROM r
"""

BOTTLENECK_SEGMENTS_SQL = f"""
WITH s AS ({STANDARDIZED_SQL})
SELECT issue_group_std AS issue_group, channel, priority_std AS priority, count(*) AS ticket_volume,
  CAST(trunc(quantile_cont(resolution_minutes, 0.75)) AS BIGINT) AS p75_resolution_minutes,
  count(*) FILTER (WHERE csat_clean <= 2)::DOUBLE / NULLIF(count(csat_clean), 0) AS low_csat_rate
FROM s GROUP BY ALL
ORDER BY ticket_volume DESC, issue_group ASC NULLS FIRST, channel ASC NULLS FIRST, priority ASC NULLS FIRST
LIMIT 20
"""

TOP_AGENTS_SQL = f"""
WITH a AS ({AGENT_PERFORMANCE_SQL}),
r AS (SELECT 'csat' AS ranking, agent_id, avg_csat::DOUBLE AS value FROM a WHERE avg_csat IS NOT NULL
      UNION ALL SELECT 'volume', agent_id, tickets_handled::DOUBLE FROM a),
n AS (SELECT ranking, CAST(row_number() OVER (PARTITION BY ranking ORDER BY value DESC, agent_id) AS INTEGER)
        AS position, agent_id, value FROM r)
SELECT * FROM n WHERE position <= 10
"""

RECENT_TICKETS_SQL = """
SELECT ticket_id, created_at, issue_group, priority, status, csat FROM helpdesk_tickets WHERE channel = 'Chat'
ORDER BY created_at DESC, ticket_id DESC, updated_at DESC NULLS LAST LIMIT 50
"""

RECENT_BREACHES_SQL = f"""
SELECT ticket_id, created_at, priority, resolution_minutes, agent_id FROM helpdesk_tickets WHERE {BREACH_SQL}
ORDER BY created_at DESC, ticket_id DESC, updated_at DESC NULLS LAST LIMIT 50
"""

EXTREME_SEGMENTS_SQL = f"""
WITH i AS (SELECT issue_group AS label, avg({CSAT_SQL}) AS value FROM helpdesk_tickets
           WHERE issue_group IS NOT NULL GROUP BY 1 HAVING avg({CSAT_SQL}) IS NOT NULL),
d AS (SELECT dayname(created_at) AS label, count(*)::DOUBLE AS n, avg({CSAT_SQL}) AS c FROM helpdesk_tickets GROUP BY 1)
(SELECT 'lowest_csat_issue' AS finding, label, value FROM i ORDER BY value, label COLLATE "C" LIMIT 1)
UNION ALL (SELECT 'busiest_weekday', label, n FROM d ORDER BY n DESC, label COLLATE "C" LIMIT 1)
UNION ALL (SELECT 'lowest_csat_weekday', label, c FROM d WHERE c IS NOT NULL ORDER BY c, label COLLATE "C" LIMIT 1)
"""

AGENT_TIERS_SQL = f"""
WITH a AS ({AGENT_PERFORMANCE_SQL})
SELECT agent_id, avg_csat, tickets_handled,
  CASE WHEN avg_csat > 0 AND avg_csat <= 3.5 THEN 'Needs Improvement'
       WHEN avg_csat > 3.5 AND avg_csat <= 4.2 THEN 'Solid Performer'
       WHEN avg_csat > 4.2 AND avg_csat <= 5 THEN 'Top Performer' END AS tier
FROM a
"""

AGENT_ROSTER_ROLLUP_SQL = f"""
SELECT COALESCE(a.team, '(unknown)') AS team, count(DISTINCT t.agent_id) AS agents, count(*) AS tickets,
  avg(CASE WHEN isnan(t.csat) THEN NULL ELSE t.csat END) AS avg_csat,
  100.0 * count(*) FILTER (WHERE t.status = 'Solved') / count(*) AS solved_rate
FROM helpdesk_tickets t LEFT JOIN agents a ON t.agent_id = a.agent_id
WHERE t.agent_id IS NOT NULL GROUP BY 1
"""

TEAM_AVERAGES_SQL = f"""
WITH a AS ({AGENT_PERFORMANCE_SQL})
SELECT count(*) AS agents, avg(avg_csat) AS team_avg_csat, avg(avg_resolution_min) AS team_avg_resolution_min FROM a
"""


def repeat_contact_flags(tickets: DataFrame, customer: str = "customer_id", ts: str = "created_at",
                         window_seconds: int = 604800) -> DataFrame:
    """Per (customer, creation time): whether the customer has an earlier-created
    ticket at most ``window_seconds`` before (equal times are not earlier).

    Times are bucketed into windows of that width. The predecessor of a time is
    either earlier in its own bucket (a window per customer and bucket, so a
    customer holding a large share of all tickets is still split by time) or
    the latest time of the previous bucket; anything older is out of reach.
    """
    width = window_seconds * 1_000_000
    times = (tickets.filter(F.col(customer).isNotNull() & F.col(ts).isNotNull())
             .select(customer, epoch_micros(F.col(ts)).alias("_us")).distinct()
             .withColumn("_b", F.floor(F.col("_us") / width)))
    prev_in_bucket = F.lag("_us").over(Window.partitionBy(customer, "_b").orderBy("_us"))
    last_of_bucket = times.groupBy(customer, (F.col("_b") + 1).alias("_b")).agg(F.max("_us").alias("_prev_bucket"))
    flagged = times.withColumn("_prev", prev_in_bucket).join(last_of_bucket, [customer, "_b"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_prev_bucket"))
    return flagged.select(customer, "_us", F.coalesce(F.col("_us") - prev <= width, F.lit(False)).alias("repeat_contact"))


def executive_kpis(std: DataFrame) -> DataFrame:
    """Headline KPIs over standardized tickets: fractions, truncated percentiles and
    the 7-day repeat-contact rate."""
    csat = nan_to_null("csat")
    flags = repeat_contact_flags(std)
    rows = std.withColumn("_us", epoch_micros(F.col("created_at"))) \
        .join(flags, ["customer_id", "_us"], "left")
    total = F.count(F.lit(1))
    critical = F.col("priority") == "Critical"
    fr = quantiles(std, "first_response_minutes", [0.5]).select(F.col("q")[0].cast("long").alias("_fr"))
    res = quantiles(std, "resolution_minutes", [0.75]).select(F.col("q")[0].cast("long").alias("_res"))
    kpis = rows.agg(
        total.alias("total_tickets"),
        F.try_divide(F.count_if(F.col("status") == "Solved").cast("double"), total.cast("double")).alias("solved_rate"),
        F.avg(csat).alias("csat_avg"),
        F.try_divide(F.count_if(csat <= 2).cast("double"), F.count(csat).cast("double")).alias("low_csat_rate"),
        F.try_divide(F.count_if(critical & F.coalesce(F.col("sla_breached"), F.lit(False))).cast("double"),
                     F.count_if(critical).cast("double")).alias("critical_sla_breach_rate"),
        F.try_divide(F.count_if(F.coalesce(F.col("repeat_contact"), F.lit(False))).cast("double"),
                     total.cast("double")).alias("repeat_contact_7d_rate"))
    # Global percentiles by distributed rank selection; a quantile of no values stays NULL.
    out = with_scalars(with_scalars(kpis, fr.agg(F.first("_fr").alias("_fr"))), res.agg(F.first("_res").alias("_res")))
    return out.select("total_tickets", "solved_rate", F.col("_fr").alias("median_first_response_minutes"),
                      F.col("_res").alias("p75_resolution_minutes"), "csat_avg", "low_csat_rate",
                      "critical_sla_breach_rate", "repeat_contact_7d_rate")


EXECUTIVE_KPIS_SQL = f"""
WITH s AS ({STANDARDIZED_SQL}),
r AS (SELECT s.*, EXISTS (SELECT 1 FROM s p WHERE p.customer_id = s.customer_id AND p.created_at < s.created_at
        AND p.created_at >= s.created_at - INTERVAL 604800 SECOND) AS rep FROM s)
SELECT count(*) AS total_tickets, count(*) FILTER (WHERE status = 'Solved')::DOUBLE / count(*) AS solved_rate,
  CAST(trunc(quantile_cont(first_response_minutes, 0.5)) AS BIGINT) AS median_first_response_minutes,
  CAST(trunc(quantile_cont(resolution_minutes, 0.75)) AS BIGINT) AS p75_resolution_minutes,
  avg(csat_clean) AS csat_avg,
  count(*) FILTER (WHERE csat_clean <= 2)::DOUBLE / NULLIF(count(csat_clean), 0) AS low_csat_rate,
  count(*) FILTER (WHERE priority = 'Critical' AND sla_breached)::DOUBLE
    / NULLIF(count(*) FILTER (WHERE priority = 'Critical'), 0) AS critical_sla_breach_rate,
  count(*) FILTER (WHERE rep)::DOUBLE / count(*) AS repeat_contact_7d_rate
FROM r
"""
