"""Shared column expressions for ticket metrics.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# SLA resolution limits in minutes per exact priority label.
SLA_LIMIT_MINUTES = {"Critical": 720, "High": 1440, "Medium": 2880, "Low": 4320}
# Display order of priorities; any other label sorts as 5.
PRIORITY_ORDER = {"Critical": 1, "High": 2, "Medium": 3, "Low": 4}
STANDARD_PRIORITIES = ("Critical", "High", "Medium", "Low")
STANDARD_STATUSES = ("Open", "Pending", "Solved", "Closed")
# English weekday names, Monday first (weekday 0).
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lookup(mapping: dict, key, default=None) -> Column:
    """Exact-match lookup of ``key`` in a literal map; ``default`` when absent or null."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    value = F.try_element_at(m, col_(key))
    return value if default is None else F.coalesce(value, F.lit(default))


def nan_to_null(c) -> Column:
    """NaN becomes NULL so aggregates skip it, as pandas does."""
    c = col_(c)
    return F.when(~F.isnan(c), c)


def sla_limit(priority="priority") -> Column:
    return lookup(SLA_LIMIT_MINUTES, priority).cast("double")


def breach_by_rule(resolution="resolution_minutes", priority="priority") -> Column:
    """Resolution strictly over the exact priority's limit; unknown priority or
    resolution is no breach."""
    return F.coalesce(col_(resolution) > sla_limit(priority), F.lit(False))


def count_true(cond) -> Column:
    return F.count_if(F.coalesce(col_(cond), F.lit(False)))


def pct(num: Column, den: Column) -> Column:
    """100·num/den as double, NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double") * 100.0, den.cast("double"))


def frac(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def standard_priority(priority="priority") -> Column:
    """Priority when exactly one of the four standard labels, else 'Unknown'."""
    p = col_(priority)
    return F.when(p.isin(*STANDARD_PRIORITIES), p).otherwise(F.lit("Unknown"))


def weekday_name(weekday: Column) -> Column:
    """English name of a Monday = 0 weekday number."""
    return lookup(dict(enumerate(WEEKDAY_NAMES)), weekday)


def monday_weekday(ts) -> Column:
    """Weekday with Monday = 0 … Sunday = 6."""
    return F.weekday(col_(ts))


def sunday_weekday(ts) -> Column:
    """Weekday with Sunday = 0 … Saturday = 6."""
    return F.dayofweek(col_(ts)) - 1


def is_weekend(ts) -> Column:
    return F.dayofweek(col_(ts)).isin(1, 7)


def norm_arm(arm="arm") -> Column:
    """Experiment arm lower-cased and trimmed."""
    return F.lower(F.trim(col_(arm)))


def round_half_away(c, digits: int = 0) -> Column:
    """Round half away from zero (Spark's ``round`` on doubles does this)."""
    return F.round(col_(c), digits)


def safe_corr(x, y) -> Column:
    """Pearson correlation over rows with both values; NULL when either variance is
    zero (``corr`` would divide by zero, which raises under ANSI mode)."""
    x, y = F.when(col_(y).isNotNull(), col_(x)), F.when(col_(x).isNotNull(), col_(y))
    return F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))


# ASCII white space trimmed from text: space, tab, newline, carriage return, form feed, vertical tab.
WHITESPACE = " \t\n\r\f\u000b"


def trim_ws(c) -> Column:
    """Trim leading and trailing white space (``btrim`` with the white-space set, much
    cheaper than a regular expression on long texts)."""
    return F.btrim(col_(c), F.lit(WHITESPACE))


def epoch_micros(ts) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, independent of the
    session time zone (a cast to a zoned timestamp would shift across DST changes)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, col_(ts).cast("timestamp_ntz"))


def parse_local_time(c: Column, *formats: str) -> Column:
    """Text as a time without zone, by the first format that fits, else NULL.

    The text is read as UTC, so hours that summer time skips somewhere stay as written
    whatever the session's zone is.
    """
    seconds = [F.unix_seconds(F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit(f + "X"))) for f in formats]
    return F.timestamp_add("SECOND", F.coalesce(*seconds), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
