"""Data-quality checks: completeness, duplicates, outliers, consistency, rule
accuracy, freshness, arrival gaps, recommendations, the weighted assessment
and row validation with quarantine.

Each check is one wide aggregate per pass over the table (all columns at once),
so the cost is one scan per pass regardless of the number of columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from servicelens.functions.exprs import (
    STANDARD_PRIORITIES, STANDARD_STATUSES, epoch_micros, parse_local_time, trim_ws,
)
from servicelens.functions.frames import long_from_wide_structs, with_scalars
from servicelens.functions.ranks import quantiles
from servicelens.session import shared_dir

# Text that stands for a missing value in exports (matched after trimming, case as written).
PLACEHOLDERS = ("N/A", "NA", "null", "None", "-", "Unknown")
# Pass marks per dimension and the weights of the overall score.
PASS_MARKS = {"completeness": 0.90, "consistency": 0.95, "accuracy": 0.95, "timeliness": 0.90}
WEIGHTS = {"completeness": 0.30, "consistency": 0.25, "accuracy": 0.30, "timeliness": 0.15}
MISSING_RATE_MAX = 0.10
OUTLIER_RATE_MAX = 0.01
FRESHNESS_HOURS = 24.0

MEASURES = ("csat", "first_response_minutes", "resolution_minutes", "handling_minutes", "wait_minutes")
EXPORT_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss", "MM/dd/yyyy HH:mm")


def dq_completeness(df: DataFrame) -> DataFrame:
    """Per column: true nulls, blank strings and placeholder text, missing rate and severity."""
    aggs = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            t = trim_ws(c)
            empties = F.count_if(t == "")
            placeholders = F.count_if(t.isin(*PLACEHOLDERS))
        else:
            empties = placeholders = F.lit(0).cast("long")
        aggs.append(F.struct(F.count_if(c.isNull()).alias("nulls"), empties.alias("empties"),
                             placeholders.alias("placeholders")).alias(field.name))
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    long = (wide.select("_rows", *df.columns).unpivot(["_rows"], df.columns, "column_name", "_s")
            .select("column_name", "_rows", "_s.*"))
    rows = F.col("_rows").cast("double")
    missing_rate = F.try_divide(F.col("nulls") + F.col("empties") + F.col("placeholders"), rows)
    return long.select(
        "column_name", "nulls", "empties", "placeholders", missing_rate.alias("missing_rate"),
        F.try_divide(F.col("nulls"), rows).alias("true_null_rate"),
        F.when(missing_rate > 0.5, "critical").when(missing_rate > MISSING_RATE_MAX, "warning")
        .otherwise("ok").alias("status"))


def dq_duplicates(df: DataFrame, id_col: str = "ticket_id") -> DataFrame:
    """Ids occurring more than once, with the table-wide extra count and rate."""
    per_id = df.groupBy(id_col).agg(F.count(F.lit(1)).alias("occurrences"))
    totals = per_id.agg(F.sum("occurrences").alias("_rows"),
                        F.sum(F.col("occurrences") - 1).alias("total_extra"))
    dups = per_id.filter(F.col("occurrences") > 1).withColumn("extra", F.col("occurrences") - 1)
    return with_scalars(dups, totals).select(
        id_col, "occurrences", "extra", "total_extra",
        F.try_divide(F.col("total_extra").cast("double"), F.col("_rows").cast("double")).alias("duplicate_rate"))


def duplicate_rate(df: DataFrame, id_col: str = "ticket_id") -> DataFrame:
    """One row: rows beyond the first per id over all rows."""
    return df.agg(F.try_divide((F.count(F.lit(1)) - F.count_distinct(id_col)).cast("double"),
                               F.count(F.lit(1)).cast("double")).alias("duplicate_rate"))


def _nan_null(c: str) -> Column:
    return F.when(~F.isnan(F.col(c)), F.col(c))


def dq_outliers(df: DataFrame, columns=MEASURES) -> DataFrame:
    """Per numeric column: exact quartiles, 1.5·IQR fences, values strictly outside,
    their rate over all rows, and the range.

    Range and row count come from one wide aggregate; quartiles by distributed
    rank selection over (column, value) counts; outliers by counting against
    the fences joined back per column (one row per column, broadcast).
    """
    cols = list(columns)
    vals = df.select(*[_nan_null(c).cast("double").alias(c) for c in cols])
    wide = vals.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.struct(F.min(c).alias("min"), F.max(c).alias("max")).alias(c) for c in cols])
    ranges = (wide.unpivot(["_rows"], cols, "column_name", "_s").select("column_name", "_rows", "_s.*"))
    long = vals.unpivot([], cols, "column_name", "v").filter(F.col("v").isNotNull())
    quart = quantiles(long, "v", [0.25, 0.75], ["column_name"], few_groups=True).select(
        "column_name", F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3"))
    fences = quart.select("column_name", "q1", "q3",
                          (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lower_fence"),
                          (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("upper_fence"))
    outside = (long.join(F.broadcast(fences), "column_name")
               .groupBy("column_name").agg(F.count_if((F.col("v") < F.col("lower_fence"))
                                                      | (F.col("v") > F.col("upper_fence"))).alias("_out")))
    out = ranges.join(fences, "column_name", "left").join(outside, "column_name", "left")
    n_out = F.coalesce(F.col("_out"), F.lit(0)).cast("long")
    return out.select("column_name", "q1", "q3", "lower_fence", "upper_fence", n_out.alias("outliers"),
                      F.try_divide(n_out.cast("double"), F.col("_rows").cast("double")).alias("outlier_rate"),
                      "min", "max")


def dq_consistency(df: DataFrame, id_col: str = "ticket_id", columns=MEASURES) -> DataFrame:
    """score = max(0, 1 − 0.5·duplicate rate − 0.5·mean outlier rate)."""
    out = dq_outliers(df, columns).agg(F.avg("outlier_rate").alias("outlier_rate"))
    dup = dq_duplicates_rate_from_groups(df, id_col)
    both = with_scalars(dup, out)
    score = F.greatest(F.lit(0.0), 1 - 0.5 * F.col("duplicate_rate") - 0.5 * F.col("outlier_rate"))
    return both.select("duplicate_rate", "outlier_rate", score.alias("score"),
                       (score >= PASS_MARKS["consistency"]).alias("passed"))


def dq_duplicates_rate_from_groups(df: DataFrame, id_col: str) -> DataFrame:
    per_id = df.groupBy(id_col).agg(F.count(F.lit(1)).alias("n"))
    return per_id.agg(F.try_divide(F.sum(F.col("n") - 1).cast("double"),
                                   F.sum("n").cast("double")).alias("duplicate_rate"))


def parse_export_time(c) -> Column:
    """Creation time in any of the export's three layouts, else NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return parse_local_time(c, *EXPORT_FORMATS)


def parse_plain_time(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return parse_local_time(c, "yyyy-MM-dd HH:mm:ss")


ACCURACY_RULES = ("priority_allowed", "status_allowed", "csat_range", "id_pattern", "created_format")


def accuracy_violations(export: DataFrame) -> dict[str, Column]:
    rating = F.col("customer_satisfaction_rating").try_cast("double")
    return {
        "priority_allowed": ~F.coalesce(F.col("ticket_priority").isin(*STANDARD_PRIORITIES), F.lit(False)),
        "status_allowed": ~F.coalesce(F.col("ticket_status").isin(*STANDARD_STATUSES), F.lit(False)),
        "csat_range": ~F.coalesce(rating.between(1.0, 5.0), F.lit(False)),
        "id_pattern": ~F.coalesce(F.col("ticket_id").rlike(r"^TKT-[0-9]+"), F.lit(False)),
        "created_format": parse_plain_time("ticket_created_at").isNull(),
    }


def dq_accuracy(export: DataFrame, max_violation_rate: float = 0.05) -> DataFrame:
    """Rule checks on the raw export; a null value violates its rule."""
    rules = accuracy_violations(export)
    wide = export.agg(F.count(F.lit(1)).alias("_rows"),
                      *[F.count_if(cond).alias(name) for name, cond in rules.items()])
    long = wide.unpivot(["_rows"], list(rules), "rule", "violations")
    rate = F.try_divide(F.col("violations").cast("double"), F.col("_rows").cast("double"))
    return long.select("rule", "violations", rate.alias("violation_rate"),
                       (rate <= max_violation_rate).alias("passed"))


def _hours_between(later: Column, earlier: Column) -> Column:
    return (epoch_micros(later) - epoch_micros(earlier)) / 3.6e9


def dq_freshness(df: DataFrame, as_of: str, time_col: str = "created_at",
                 limit_hours: float = FRESHNESS_HOURS) -> DataFrame:
    """Hours from the latest row to ``as_of`` and a score capped to [0, 1]."""
    latest = df.agg(F.max(time_col).alias("latest"))
    hours = _hours_between(F.lit(as_of).cast("timestamp_ntz"), F.col("latest"))
    score = F.least(F.lit(1.0), F.greatest(F.lit(0.0), 1 - hours / limit_hours))
    return latest.select("latest", hours.alias("hours_since"), score.alias("score"),
                         (hours <= limit_hours).alias("fresh"))


def dq_gaps(df: DataFrame, time_col: str = "created_at", expected_hours: float = 24.0,
            factor: float = 1.5) -> DataFrame:
    """Consecutive distinct arrival times further apart than factor × interval.

    Times are bucketed into windows as wide as the gap threshold: no gap fits
    inside one bucket, so gaps lie between the last time of a non-empty bucket
    and the first time of the next. Only the per-bucket min/max (a rollup as
    long as the time span divided by the threshold) is ordered by a window.
    """
    limit_us = int(expected_hours * factor * 3600 * 1_000_000)
    us = epoch_micros(F.col(time_col))
    buckets = (df.filter(F.col(time_col).isNotNull())
               .groupBy(F.floor(us / limit_us).alias("b"))
               .agg(F.min(time_col).alias("first"), F.max(time_col).alias("last")))
    nxt = F.lead("first").over(Window.orderBy("b"))
    pairs = buckets.select(F.col("last").alias("gap_start"), nxt.alias("gap_end"))
    gaps = (pairs.filter(F.col("gap_end").isNotNull())
            .withColumn("hours", _hours_between(F.col("gap_end"), F.col("gap_start")))
            .filter(F.col("hours") > expected_hours * factor))
    return with_scalars(gaps, gaps.agg(F.count(F.lit(1)).alias("n_gaps")))


def completeness_score(df: DataFrame, exclude=("tags",)) -> DataFrame:
    cols = [c for c in df.columns if c not in exclude]
    nulls = sum((F.count_if(F.col(c).isNull()) for c in cols), F.lit(0))
    return df.agg((1 - F.try_divide(nulls.cast("double"), (F.count(F.lit(1)) * len(cols)).cast("double")))
                  .alias("score"))


def numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    kinds = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, kinds) and f.name not in exclude]


def quality_assessment(df: DataFrame, as_of: str | None = None, id_col: str = "ticket_id",
                       time_col: str = "created_at") -> DataFrame:
    """Completeness, consistency, accuracy and timeliness scores and the weighted overall."""
    num = numeric_columns(df)
    comp = completeness_score(df)
    # Mean of per-column rates = all outlying values / (rows · numeric columns).
    out = dq_outliers(df, num).agg(F.avg("outlier_rate").alias("outlier_rate"))
    dup = duplicate_rate(df, id_col)
    valid = (F.coalesce(F.col("priority").isin(*STANDARD_PRIORITIES), F.lit(False))
             & F.coalesce(F.col("status").isin(*STANDARD_STATUSES), F.lit(False))
             & F.coalesce(F.col("csat").between(1.0, 5.0), F.lit(False)))
    acc = df.agg((1 - F.try_divide(F.count_if(~valid).cast("double"), F.count(F.lit(1)).cast("double")))
                 .alias("accuracy"), F.max(time_col).alias("latest"))
    ref = F.col("latest") if as_of is None else F.lit(as_of).cast("timestamp_ntz")
    hours = _hours_between(ref, F.col("latest"))
    row = with_scalars(with_scalars(with_scalars(comp, out), dup), acc).select(
        F.col("score").alias("completeness"),
        F.greatest(F.lit(0.0), 1 - 0.5 * F.col("duplicate_rate") - 0.5 * F.coalesce("outlier_rate", F.lit(0.0)))
        .alias("consistency"),
        "accuracy",
        F.least(F.lit(1.0), F.greatest(F.lit(0.0), 1 - hours / FRESHNESS_HOURS)).alias("timeliness"))
    dims = list(PASS_MARKS)
    overall = sum((F.col(d) * WEIGHTS[d] for d in dims), F.lit(0.0))
    all_pass = F.lit(True)
    for d in dims:
        all_pass = all_pass & (F.col(d) >= PASS_MARKS[d])
    wide = row.select(*[F.struct(F.col(d).alias("score"), (F.col(d) >= PASS_MARKS[d]).alias("passed")).alias(d)
                        for d in dims],
                      F.struct(overall.alias("score"), all_pass.alias("passed")).alias("overall"))
    return long_from_wide_structs(wide, dims + ["overall"], "dimension")


def dq_recommendations(df: DataFrame, as_of: str | None = None, id_col: str = "ticket_id",
                       time_col: str = "created_at") -> DataFrame:
    """One plain-language action per failing check.

    Checks: columns with critical (> 50 %) or notable (> 10 %) missing values
    (nulls, blanks, placeholders), repeated ids, columns with an outlier rate
    above 1 %, staleness against ``as_of`` (default: the latest row, i.e. only
    gaps matter) and arrival gaps. When nothing fails, one row says so.
    """
    comp = dq_completeness(df)
    critical = comp.filter(F.col("status") == "critical").agg(
        F.array_sort(F.collect_list("column_name")).alias("cols"))
    warning = comp.filter(F.col("status") == "warning").agg(
        F.array_sort(F.collect_list("column_name")).alias("cols"))
    dup = dq_duplicates_rate_from_groups(df, id_col)
    dup_n = df.groupBy(id_col).agg(F.count(F.lit(1)).alias("n")).agg(F.sum(F.col("n") - 1).alias("extra"))
    outl = dq_outliers(df).filter(F.col("outlier_rate") > OUTLIER_RATE_MAX).agg(
        F.array_sort(F.collect_list("column_name")).alias("cols"))
    ref = F.col("latest") if as_of is None else F.lit(as_of).cast("timestamp_ntz")
    fresh = df.agg(F.max(time_col).alias("latest")).select(_hours_between(ref, F.col("latest")).alias("hours"))
    gaps = dq_gaps(df, time_col).agg(F.count(F.lit(1)).alias("n_gaps"))
    facts = with_scalars(with_scalars(with_scalars(with_scalars(with_scalars(
        critical.select(F.col("cols").alias("critical")), warning.select(F.col("cols").alias("warning"))),
        dup_n), outl.select(F.col("cols").alias("outliers"))), fresh), gaps)
    facts = with_scalars(facts, dup)
    recs = F.array(
        F.when(F.size("critical") > 0, F.struct(
            F.lit("completeness").alias("check"), F.lit("critical").alias("severity"),
            F.concat(F.lit("More than half of the rows have no value in "), F.array_join("critical", ", "),
                     F.lit(": find out whether the source still fills them before using them.")).alias("recommendation"))),
        F.when(F.size("warning") > 0, F.struct(
            F.lit("completeness").alias("check"), F.lit("warning").alias("severity"),
            F.concat(F.lit("Over a tenth of the rows have no value in "), F.array_join("warning", ", "),
                     F.lit(": state the row count next to any average of them.")).alias("recommendation"))),
        F.when(F.col("extra") > 0, F.struct(
            F.lit("duplicates").alias("check"), F.lit("warning").alias("severity"),
            F.concat(F.col("extra").cast("string"),
                     F.lit(" rows carry an id that another row has: keep the latest row per id.")).alias("recommendation"))),
        F.when(F.size("outliers") > 0, F.struct(
            F.lit("outliers").alias("check"), F.lit("warning").alias("severity"),
            F.concat(F.lit("Over 1 % of the values are extreme in "), F.array_join("outliers", ", "),
                     F.lit(": report medians, and check the largest tickets by hand.")).alias("recommendation"))),
        F.when(F.col("hours") > FRESHNESS_HOURS, F.struct(
            F.lit("timeliness").alias("check"), F.lit("warning").alias("severity"),
            F.concat(F.lit("The newest ticket came in "), F.format_number("hours", 1),
                     F.lit(" hours before the reference time: check that the latest load ran.")).alias("recommendation"))),
        F.when(F.col("n_gaps") > 0, F.struct(
            F.lit("gaps").alias("check"), F.lit("warning").alias("severity"),
            F.concat(F.lit("No ticket arrived during "), F.col("n_gaps").cast("string"),
                     F.lit(" unusually long spans: compare them with known outages and reload lost hours."))
            .alias("recommendation"))),
    )
    kept = F.filter(recs, lambda r: r.isNotNull())
    ok = F.array(F.struct(F.lit("all").alias("check"), F.lit("ok").alias("severity"),
                          F.lit("Every check passed.").alias("recommendation")))
    return (facts.select(F.explode(F.when(F.size(kept) > 0, kept).otherwise(ok)).alias("r"))
            .select("r.*"))


VALIDATION_REASONS = ("missing_id", "bad_created", "bad_rating", "resolved_before_created", "repeated_row")


def validate_export(export: DataFrame) -> DataFrame:
    """Check every export row and list the reasons it fails, in a fixed order.

    Exact copies after the first are found by numbering rows and keeping, per
    distinct row content, the smallest number: an aggregate by content plus a
    join (Spark's adaptive skew handling splits a content group holding a large
    share of the rows) instead of one window per content group. Content is
    keyed by independent hashes of all columns. The numbered rows are written to the
    shared folder first, as both sides of the join must see the same numbers.
    """
    cols = export.columns
    # Hashes skip nulls, so which columns are null is hashed too.
    parts = [*map(F.col, cols), *(F.col(c).isNull() for c in cols)]
    content = F.struct(F.xxhash64(*parts).alias("h1"), F.hash(*parts).alias("h2"),
                       F.xxhash64(F.lit("salt"), *reversed(parts)).alias("h3"))
    numbered = export.withColumn("_row", F.monotonically_increasing_id()).withColumn("_content", content)
    shared_dir(export.sparkSession)
    numbered = numbered.checkpoint()
    firsts = numbered.groupBy("_content").agg(F.min("_row").alias("_first"))
    marked = numbered.join(firsts, "_content")
    created = parse_export_time("ticket_created_at")
    resolved = parse_plain_time("time_to_resolution")
    rating = F.col("customer_satisfaction_rating")
    checks = [
        ("missing_id", F.col("ticket_id").isNull() | (trim_ws("ticket_id") == "")),
        ("bad_created", F.col("ticket_created_at").isNotNull() & created.isNull()),
        ("bad_rating", rating.isNotNull() & (trim_ws(rating) != "")
         & ~F.coalesce(rating.try_cast("double").between(1.0, 5.0), F.lit(False))),
        ("resolved_before_created", F.coalesce(resolved < created, F.lit(False))),
        ("repeated_row", F.col("_row") != F.col("_first")),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda r: r.isNotNull())
    return marked.select(*cols, reasons.alias("reasons")).withColumn("valid", F.size("reasons") == 0)


# --- reference SQL (DuckDB) over the raw tables, used as tests -------------

_EXPORT_STRING_COLUMNS = (
    "ticket_id", "customer_name", "customer_email", "customer_age", "customer_gender",
    "product_purchased", "date_of_purchase", "ticket_created_at", "ticket_type",
    "ticket_subject", "ticket_description", "ticket_status", "resolution",
    "ticket_priority", "ticket_channel", "first_response_time", "time_to_resolution",
    "customer_satisfaction_rating", "agent_id", "escalated", "reopened",
    "handling_time_min", "wait_time_min", "language", "tags",
)
_TRIM = "regexp_replace({c}, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g')"
_PH = "('N/A', 'NA', 'null', 'None', '-', 'Unknown')"


def _completeness_select(c: str, text: bool) -> str:
    t = _TRIM.format(c=c)
    empties = f"count(*) FILTER (WHERE {t} = '')" if text else "0"
    ph = f"count(*) FILTER (WHERE {t} IN {_PH})" if text else "0"
    return (f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, {empties} AS empties, "
            f"{ph} AS placeholders, count(*) AS rows FROM ticket_export")


DQ_COMPLETENESS_SQL = (
    "WITH c AS (" + " UNION ALL ".join(
        [_completeness_select(c, True) for c in _EXPORT_STRING_COLUMNS] + [_completeness_select("export_ts", False)])
    + ")\nSELECT column_name, nulls::BIGINT AS nulls, empties::BIGINT AS empties, placeholders::BIGINT AS placeholders, "
    "(nulls + empties + placeholders)::DOUBLE / rows AS missing_rate, nulls::DOUBLE / rows AS true_null_rate, "
    "CASE WHEN (nulls + empties + placeholders)::DOUBLE / rows > 0.5 THEN 'critical' "
    "WHEN (nulls + empties + placeholders)::DOUBLE / rows > 0.1 THEN 'warning' ELSE 'ok' END AS status FROM c"
)

DQ_DUPLICATES_SQL = """
WITH g AS (SELECT ticket_id, count(*) AS occurrences FROM helpdesk_tickets GROUP BY ticket_id),
t AS (SELECT sum(occurrences - 1) AS total_extra, sum(occurrences) AS n FROM g)
SELECT ticket_id, occurrences, occurrences - 1 AS extra, total_extra::BIGINT AS total_extra,
  total_extra::DOUBLE / n AS duplicate_rate
FROM g, t WHERE occurrences > 1
"""


def _outlier_select(c: str, table: str = "helpdesk_tickets") -> str:
    v = f"CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END"
    return f"""SELECT '{c}' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
  (SELECT count(*) FROM {table} WHERE {v} < q1 - 1.5 * (q3 - q1) OR {v} > q3 + 1.5 * (q3 - q1)) AS outliers,
  (SELECT count(*) FROM {table} WHERE {v} < q1 - 1.5 * (q3 - q1) OR {v} > q3 + 1.5 * (q3 - q1))::DOUBLE
    / (SELECT count(*) FROM {table}) AS outlier_rate, mn AS min, mx AS max
FROM (SELECT quantile_cont({v}, 0.25) AS q1, quantile_cont({v}, 0.75) AS q3, min({v}) AS mn, max({v}) AS mx
      FROM {table})"""


DQ_OUTLIERS_SQL = "\nUNION ALL\n".join(_outlier_select(c) for c in MEASURES)

DQ_CONSISTENCY_SQL = f"""
WITH o AS ({DQ_OUTLIERS_SQL}),
d AS (SELECT (count(*) - count(DISTINCT ticket_id))::DOUBLE / count(*) AS duplicate_rate FROM helpdesk_tickets),
s AS (SELECT duplicate_rate, (SELECT avg(outlier_rate) FROM o) AS outlier_rate FROM d)
SELECT duplicate_rate, outlier_rate, greatest(0.0, 1 - 0.5 * duplicate_rate - 0.5 * outlier_rate) AS score,
  greatest(0.0, 1 - 0.5 * duplicate_rate - 0.5 * outlier_rate) >= 0.95 AS passed FROM s
"""

_ACCURACY_RULES_SQL = {
    "priority_allowed": "NOT COALESCE(ticket_priority IN ('Critical', 'High', 'Medium', 'Low'), false)",
    "status_allowed": "NOT COALESCE(ticket_status IN ('Open', 'Pending', 'Solved', 'Closed'), false)",
    "csat_range": "NOT COALESCE(TRY_CAST(customer_satisfaction_rating AS DOUBLE) BETWEEN 1 AND 5, false)",
    "id_pattern": "NOT COALESCE(regexp_matches(ticket_id, '^TKT-[0-9]+'), false)",
    "created_format": "try_strptime(ticket_created_at, '%Y-%m-%d %H:%M:%S') IS NULL",
}

DQ_ACCURACY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{r}' AS rule, count(*) FILTER (WHERE {cond}) AS violations, "
    f"(count(*) FILTER (WHERE {cond}))::DOUBLE / count(*) AS violation_rate, "
    f"(count(*) FILTER (WHERE {cond}))::DOUBLE / count(*) <= 0.05 AS passed FROM ticket_export"
    for r, cond in _ACCURACY_RULES_SQL.items())

DQ_FRESHNESS_SQL = """
WITH l AS (SELECT max(created_at) AS latest FROM helpdesk_tickets),
h AS (SELECT latest, date_diff('microsecond', latest, TIMESTAMP '2025-07-01 00:00:00') / 3.6e9 AS hours_since FROM l)
SELECT latest, hours_since, least(1.0, greatest(0.0, 1 - hours_since / 24)) AS score, hours_since <= 24 AS fresh FROM h
"""

DQ_GAPS_SQL = """
WITH d AS (SELECT DISTINCT created_at FROM helpdesk_tickets WHERE created_at IS NOT NULL),
p AS (SELECT created_at AS gap_start, lead(created_at) OVER (ORDER BY created_at) AS gap_end FROM d),
g AS (SELECT gap_start, gap_end, date_diff('microsecond', gap_start, gap_end) / 3.6e9 AS hours FROM p
      WHERE gap_end IS NOT NULL AND date_diff('microsecond', gap_start, gap_end) / 3.6e9 > 36)
SELECT *, (SELECT count(*) FROM g) AS n_gaps FROM g
"""

_HELPDESK_COLUMNS = (
    "ticket_id", "created_at", "updated_at", "customer_id", "customer_tier", "subject", "body",
    "issue_group", "priority", "channel", "language", "status", "csat", "first_response_minutes",
    "resolution_minutes", "handling_minutes", "wait_minutes", "sla_breached", "escalated", "reopened",
    "agent_id",
)
_HELPDESK_NUMERIC = ("ticket_id", "customer_id", "csat", "first_response_minutes", "resolution_minutes",
                     "handling_minutes", "wait_minutes", "agent_id")

QUALITY_ASSESSMENT_SQL = f"""
WITH o AS ({chr(10).join(['UNION ALL ' + _outlier_select(c) if i else _outlier_select(c)
                          for i, c in enumerate(_HELPDESK_NUMERIC)])}),
s AS (SELECT
  1 - ({' + '.join(f'count(*) FILTER (WHERE {c} IS NULL)' for c in _HELPDESK_COLUMNS)})::DOUBLE
      / (count(*) * {len(_HELPDESK_COLUMNS)}) AS completeness,
  greatest(0.0, 1 - 0.5 * (count(*) - count(DISTINCT ticket_id))::DOUBLE / count(*)
                  - 0.5 * (SELECT avg(outlier_rate) FROM o)) AS consistency,
  1 - (count(*) FILTER (WHERE NOT (COALESCE(priority IN ('Critical', 'High', 'Medium', 'Low'), false)
       AND COALESCE(status IN ('Open', 'Pending', 'Solved', 'Closed'), false)
       AND COALESCE(csat BETWEEN 1 AND 5, false))))::DOUBLE / count(*) AS accuracy,
  1.0 AS timeliness
  FROM helpdesk_tickets)
SELECT 'completeness' AS dimension, completeness AS score, completeness >= 0.90 AS passed FROM s
UNION ALL SELECT 'consistency', consistency, consistency >= 0.95 FROM s
UNION ALL SELECT 'accuracy', accuracy, accuracy >= 0.95 FROM s
UNION ALL SELECT 'timeliness', timeliness, timeliness >= 0.90 FROM s
UNION ALL SELECT 'overall', 0.30 * completeness + 0.25 * consistency + 0.30 * accuracy + 0.15 * timeliness,
  completeness >= 0.90 AND consistency >= 0.95 AND accuracy >= 0.95 AND timeliness >= 0.90 FROM s
"""

_ALL_EXPORT = ", ".join(_EXPORT_STRING_COLUMNS + ("export_ts",))
_CREATED = ("COALESCE(try_strptime(ticket_created_at, '%Y-%m-%d %H:%M:%S'), "
            "try_strptime(ticket_created_at, '%Y-%m-%dT%H:%M:%S'), try_strptime(ticket_created_at, '%m/%d/%Y %H:%M'))")

VALIDATE_TICKET_EXPORT_SQL = f"""
WITH n AS (SELECT *, row_number() OVER (PARTITION BY {_ALL_EXPORT}) AS copy_no FROM ticket_export),
r AS (SELECT ticket_id, list_filter([
  CASE WHEN ticket_id IS NULL OR {_TRIM.format(c='ticket_id')} = '' THEN 'missing_id' END,
  CASE WHEN ticket_created_at IS NOT NULL AND {_CREATED} IS NULL THEN 'bad_created' END,
  CASE WHEN customer_satisfaction_rating IS NOT NULL AND {_TRIM.format(c='customer_satisfaction_rating')} <> ''
        AND NOT COALESCE(TRY_CAST(customer_satisfaction_rating AS DOUBLE) BETWEEN 1 AND 5, false) THEN 'bad_rating' END,
  CASE WHEN try_strptime(time_to_resolution, '%Y-%m-%d %H:%M:%S') < {_CREATED} THEN 'resolved_before_created' END,
  CASE WHEN copy_no > 1 THEN 'repeated_row' END], lambda x: x IS NOT NULL) AS reasons FROM n)
SELECT ticket_id, len(reasons) = 0 AS valid, reasons FROM r
"""
