"""Cleaning raw ticket exports into canonical tickets.

Column names are normalized, labels are mapped to standard values, times are
parsed leniently from several layouts with recorded fallbacks, durations are
derived from timestamps and clipped, ratings are coerced, and calendar and SLA
features are added. Everything is column expressions in one projection, except
the median imputation, which needs one global aggregate.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servicelens.functions.exprs import epoch_micros, lookup, parse_local_time, sla_limit
from servicelens.functions.frames import with_scalars
from servicelens.functions.ranks import grouped_with_quantiles
from servicelens.operators.quality import EXPORT_FORMATS

# Raw export columns (after name normalization) and their canonical names.
COLUMN_ALIASES = {
    "ticket_priority": "priority",
    "ticket_status": "status",
    "ticket_type": "issue_type",
    "ticket_subject": "sub_issue",
    "ticket_channel": "channel",
    "ticket_description": "ticket_text",
    "customer_satisfaction_rating": "csat_score",
}
# Lower-cased priority labels and their standard value; anything else is Medium.
PRIORITY_MAP = {"low": "Low", "medium": "Medium", "high": "High", "critical": "Critical", "urgent": "Critical"}
# Lower-cased status labels and their standard value; anything else is Open.
STATUS_MAP = {"open": "Open", "pending": "Pending", "pending customer response": "Pending",
              "resolved": "Solved", "solved": "Solved", "closed": "Closed"}
# Lower-cased issue labels and their class; anything else is Other.
ISSUE_MAP = {"shipping": "Shipping", "delivery": "Shipping",
             "refund": "Payment", "payment": "Payment", "billing question": "Payment",
             "account": "Account", "login": "Account",
             "returns": "Returns", "exchange": "Returns", "cancellation request": "Returns",
             "technical": "Technical", "technical issue": "Technical",
             "product": "Product", "pricing": "Product"}
FIRST_RESPONSE_RANGE = (1.0, 4320.0)
RESOLUTION_RANGE = (1.0, 10080.0)
CSAT_RANGE = (1.0, 5.0)
IMPUTED_MEASURES = ("first_response_time_min", "resolution_time_min", "handling_time_min",
                    "wait_time_min", "csat_score")


def normalize_name(name: str) -> str:
    """Lower-case, spaces and hyphens to underscores."""
    return re.sub(r"[ \-]", "_", name.strip().lower())


def normalize_columns(df: DataFrame) -> DataFrame:
    renamed = df.toDF(*[normalize_name(c) for c in df.columns])
    present = {k: v for k, v in COLUMN_ALIASES.items() if k in renamed.columns}
    return renamed.withColumnsRenamed(present)


def clip_keep_null(c: Column, lo: float, hi: float) -> Column:
    """Clip to [lo, hi]; NULL stays NULL (greatest/least alone would turn it into a bound)."""
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def minutes_between(later: Column, earlier: Column) -> Column:
    return (epoch_micros(later) - epoch_micros(earlier)) / 6e7


def parse_flag(c: Column) -> Column:
    v = F.lower(F.trim(c))
    return F.when(v.isin("true", "1", "yes"), True).when(v.isin("false", "0", "no"), False)


def clean_tickets(raw: DataFrame) -> DataFrame:
    """Canonical tickets from a raw export (one row per export row, repeats kept)."""
    df = normalize_columns(raw)
    own = parse_local_time(F.col("ticket_created_at"), *EXPORT_FORMATS)
    first_resp = parse_local_time(F.col("first_response_time"), "yyyy-MM-dd HH:mm:ss")
    resolved = parse_local_time(F.col("time_to_resolution"), "yyyy-MM-dd HH:mm:ss")
    purchase = parse_local_time(F.col("date_of_purchase"), "yyyy-MM-dd")
    created = F.coalesce(own, first_resp, purchase)
    source = (F.when(own.isNotNull(), "ticket_created_at").when(first_resp.isNotNull(), "first_response_time")
              .when(purchase.isNotNull(), "date_of_purchase"))
    rating = F.col("csat_score").try_cast("double")
    rating = F.when(~F.isnan(rating), rating)
    priority = lookup(PRIORITY_MAP, F.lower(F.col("priority")), "Medium")
    out = df.select(
        F.col("ticket_id"), created.alias("ticket_created_at"), source.alias("created_at_source"),
        priority.alias("priority"),
        lookup(STATUS_MAP, F.lower(F.col("status")), "Open").alias("status"),
        lookup(ISSUE_MAP, F.lower(F.col("issue_type")), "Other").alias("issue_type"),
        F.col("channel"), F.col("sub_issue"), F.col("ticket_text"), F.col("language"),
        clip_keep_null(minutes_between(first_resp, created), *FIRST_RESPONSE_RANGE).alias("first_response_time_min"),
        clip_keep_null(minutes_between(resolved, created), *RESOLUTION_RANGE).alias("resolution_time_min"),
        F.col("handling_time_min").try_cast("double").alias("handling_time_min"),
        F.col("wait_time_min").try_cast("double").alias("wait_time_min"),
        clip_keep_null(rating, *CSAT_RANGE).alias("csat_score"),
        F.col("agent_id").try_cast("long").alias("agent_id"),
        parse_flag(F.col("escalated")).alias("escalated"), parse_flag(F.col("reopened")).alias("reopened"),
        F.col("export_ts"))
    out = out.withColumn("created_date", F.to_date("ticket_created_at"))
    out = out.withColumn("agent_name", F.concat(F.lit("Agent_"), F.col("agent_id").cast("string")))
    return calendar_features(out)


def calendar_features(df: DataFrame, ts: str = "ticket_created_at") -> DataFrame:
    """Hour, Monday-first weekday, weekend and business-hours (9-17) flags, CSAT band, breach."""
    hour = F.hour(ts)
    c = F.col("csat_score")
    return df.select(
        "*", hour.alias("created_hour"), F.weekday(ts).alias("created_dayofweek"),
        F.weekday(ts).isin(5, 6).cast("int").alias("is_weekend"),
        hour.between(9, 17).cast("int").alias("is_business_hours"),
        F.when(c <= 2, "Negative").when(c <= 3, "Neutral").when(c <= 5, "Positive").otherwise("Unknown")
        .alias("csat_category"),
        F.coalesce(F.col("resolution_time_min") > sla_limit("priority"), F.lit(False)).alias("sla_breach"))


def impute_medians(df: DataFrame, measures=IMPUTED_MEASURES) -> DataFrame:
    """Add ``<measure>_imputed`` copies with NULLs replaced by the measure's median
    (3 for CSAT, 30 otherwise when the median is missing or not positive); the
    three durations are floored at 1. One global aggregate, broadcast back."""
    meds = grouped_with_quantiles(df, [], [], [(f"_med_{m}", m, 0.5) for m in measures])
    out = with_scalars(df, meds)
    for m in measures:
        fallback = 3.0 if m == "csat_score" else 30.0
        med = F.col(f"_med_{m}")
        fill = F.when(med > 0, med).otherwise(F.lit(fallback))
        v = F.coalesce(F.col(m), fill)
        if m in ("first_response_time_min", "resolution_time_min", "handling_time_min"):
            v = F.greatest(v, F.lit(1.0))
        out = out.withColumn(f"{m}_imputed", v)
    return out.drop(*[f"_med_{m}" for m in measures])


def as_rollup_input(clean: DataFrame) -> DataFrame:
    """Canonical tickets renamed to the helpdesk layout the rollups read."""
    return clean.select(
        F.col("ticket_created_at").alias("created_at"), "status", F.col("csat_score").alias("csat"),
        F.col("first_response_time_min").alias("first_response_minutes"),
        F.col("resolution_time_min").alias("resolution_minutes"), "priority", "channel",
        F.col("issue_type").alias("issue_group"), "agent_id", "escalated", "reopened")


CLEAN_COLUMNS = ["ticket_id", "ticket_created_at", "created_date", "priority", "status", "issue_type", "channel",
                 "first_response_time_min", "resolution_time_min", "csat_score", "sla_breach"]


# --- reference SQL (DuckDB) over the raw export, used as a test -------------

def _clip_sql(x: str, lo: float, hi: float) -> str:
    return f"CASE WHEN ({x}) IS NULL THEN NULL ELSE least(greatest({x}, {lo}), {hi}) END"


_FIRST = "date_diff('microsecond', created, try_strptime(first_response_time, '%Y-%m-%d %H:%M:%S')) / 6e7"
_RESOLVED = "date_diff('microsecond', created, try_strptime(time_to_resolution, '%Y-%m-%d %H:%M:%S')) / 6e7"
_RATING = ("CASE WHEN isnan(TRY_CAST(customer_satisfaction_rating AS DOUBLE)) THEN NULL "
           "ELSE TRY_CAST(customer_satisfaction_rating AS DOUBLE) END")

TICKET_ETL_SQL = f"""
WITH e AS (SELECT *, COALESCE(try_strptime(ticket_created_at, '%Y-%m-%d %H:%M:%S'),
             try_strptime(ticket_created_at, '%Y-%m-%dT%H:%M:%S'), try_strptime(ticket_created_at, '%m/%d/%Y %H:%M'),
             try_strptime(first_response_time, '%Y-%m-%d %H:%M:%S'),
             CAST(try_strptime(date_of_purchase, '%Y-%m-%d') AS TIMESTAMP)) AS created FROM ticket_export),
c AS (SELECT ticket_id, created AS ticket_created_at, CAST(created AS DATE) AS created_date,
  CASE lower(ticket_priority) WHEN 'low' THEN 'Low' WHEN 'medium' THEN 'Medium' WHEN 'high' THEN 'High'
    WHEN 'critical' THEN 'Critical' WHEN 'urgent' THEN 'Critical' ELSE 'Medium' END AS priority,
  CASE lower(ticket_status) WHEN 'open' THEN 'Open' WHEN 'pending' THEN 'Pending'
    WHEN 'pending customer response' THEN 'Pending' WHEN 'resolved' THEN 'Solved' WHEN 'solved' THEN 'Solved'
    WHEN 'closed' THEN 'Closed' ELSE 'Open' END AS status,
  CASE WHEN lower(ticket_type) IN ('shipping', 'delivery') THEN 'Shipping'
    WHEN lower(ticket_type) IN ('refund', 'payment', 'billing question') THEN 'Payment'
    WHEN lower(ticket_type) IN ('account', 'login') THEN 'Account'
    WHEN lower(ticket_type) IN ('returns', 'exchange', 'cancellation request') THEN 'Returns'
    WHEN lower(ticket_type) IN ('technical', 'technical issue') THEN 'Technical'
    WHEN lower(ticket_type) IN ('product', 'pricing') THEN 'Product' ELSE 'Other' END AS issue_type,
  ticket_channel AS channel,
  {_clip_sql(_FIRST, 1, 4320)} AS first_response_time_min,
  {_clip_sql(_RESOLVED, 1, 10080)} AS resolution_time_min,
  {_clip_sql(_RATING, 1, 5)} AS csat_score FROM e)
SELECT *, COALESCE(resolution_time_min > CASE priority WHEN 'Critical' THEN 720 WHEN 'High' THEN 1440
  WHEN 'Medium' THEN 2880 WHEN 'Low' THEN 4320 END, false) AS sla_breach FROM c
"""
