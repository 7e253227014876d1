"""Check a table against rules that the caller states per column.

Rules are data: a mapping from column name to its rules. They are compiled into one
aggregate, so any number of rules over any number of columns costs one pass.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from servicelens.functions.exprs import trim_ws

NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
#: Rules that may be stated for a column. `min` and `max` together are one check.
RULE_NAMES = {"min", "max", "allowed", "pattern", "date_format"}

EXPORT_RULES = {
    "customer_age": {"min": 18},
    "customer_satisfaction_rating": {"min": 1, "max": 5, "pattern": "[1-5]"},
    "ticket_channel": {"allowed": ["Email", "Phone", "Chat", "Web", "Social media"]},
    "customer_email": {"pattern": r"[^@ ]+@[^@ ]+"},
    "date_of_purchase": {"date_format": "yyyy-MM-dd"},
}


def finite_number(column: Column, kind: T.DataType) -> Column:
    """The value as a double, or NULL if it is no finite number. Spaces around text are ignored."""
    text = trim_ws(column)
    number = F.when(text.rlike(NUMBER), text.try_cast("double")) if isinstance(kind, T.StringType) else column.cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def column_checks(column: Column, kind: T.DataType, rules: Mapping) -> dict[str, Column]:
    """The checks that a column's rules ask for, each true where the value keeps it."""
    unknown = set(rules) - RULE_NAMES
    if unknown:
        raise ValueError(f"unknown rules {sorted(unknown)}; known are {sorted(RULE_NAMES)}")
    checks = {}
    text = column.cast("string")
    if "min" in rules or "max" in rules:
        number = finite_number(column, kind)
        checks["range"] = number.isNotNull()
        if "min" in rules:
            checks["range"] &= number >= float(rules["min"])
        if "max" in rules:
            checks["range"] &= number <= float(rules["max"])
    if "allowed" in rules:
        checks["allowed"] = text.isin(*[str(v) for v in rules["allowed"]])
    if "pattern" in rules:
        checks["pattern"] = text.rlike(rf"\A(?:{rules['pattern']})")
    if "date_format" in rules:
        # Written back in the same format, so that no lenient reading passes.
        parsed = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(rules["date_format"] + "X"))
        checks["date_format"] = F.date_format(F.to_utc_timestamp(parsed, F.current_timezone()), rules["date_format"]) == text
    return checks


def check_column_rules(df: DataFrame, rules: Mapping[str, Mapping] = EXPORT_RULES, pass_mark: float = 0.95) -> DataFrame:
    """Share of passed checks per column.

    rules: column name → `min`, `max` (one inclusive range check on finite numbers), `allowed`
    (exact values), `pattern` (a regular expression that matches from the first character) and
    `date_format` (a real date in exactly that format). A null violates every check. Columns that
    the table lacks are skipped, and an unknown rule name raises ValueError.

    Returns column_name, checks (rows times kinds of check), violations (failed checks, so a value
    can fail twice), accuracy = 1 − violations/checks (null without rows) and passed.
    """
    kinds = {f.name: f.dataType for f in df.schema.fields}
    checks = {name: column_checks(F.col(f"`{name}`"), kinds[name], wanted) for name, wanted in rules.items() if name in kinds}
    failed = [F.struct(F.lit(name).alias("column_name"), (F.count(F.lit(1)) * len(found)).alias("checks"),
                       sum((F.count_if(~F.coalesce(kept, F.lit(False))) for kept in found.values()), F.lit(0)).cast("long").alias("violations"))
              for name, found in checks.items() if found]
    empty = F.array().cast("array<struct<column_name:string,checks:bigint,violations:bigint>>")
    table = df.agg(F.array(*failed) if failed else F.any_value(empty)).toDF("found").select(F.explode("found").alias("c")).select("c.*")
    accuracy = 1 - F.try_divide(F.col("violations").cast("double"), F.col("checks").cast("double"))
    return table.withColumn("accuracy", accuracy).withColumn("passed", F.col("accuracy") >= pass_mark)


CHECK_COLUMN_RULES_SQL = """
WITH numbers AS (SELECT *, CASE WHEN regexp_matches(trim(customer_age, E' \\t\\n\\r\\f\\v'), '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)$') THEN trim(customer_age)::DOUBLE END AS age,
    CASE WHEN regexp_matches(trim(customer_satisfaction_rating), '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)$') THEN trim(customer_satisfaction_rating)::DOUBLE END AS rating
  FROM ticket_export),
found AS (
  SELECT 'customer_age' AS column_name, count(*) AS checks, count(*) FILTER (WHERE (age >= 18) IS NOT TRUE) AS violations FROM numbers
  UNION ALL SELECT 'customer_satisfaction_rating', 2 * count(*), count(*) FILTER (WHERE (rating BETWEEN 1 AND 5) IS NOT TRUE)
    + count(*) FILTER (WHERE (regexp_matches(customer_satisfaction_rating, '^[1-5]')) IS NOT TRUE) FROM numbers
  UNION ALL SELECT 'ticket_channel', count(*), count(*) FILTER (WHERE (ticket_channel IN ('Email', 'Phone', 'Chat', 'Web', 'Social media')) IS NOT TRUE) FROM numbers
  UNION ALL SELECT 'customer_email', count(*), count(*) FILTER (WHERE (regexp_matches(customer_email, '^[^@ ]+@[^@ ]+')) IS NOT TRUE) FROM numbers
  UNION ALL SELECT 'date_of_purchase', count(*), count(*) FILTER (WHERE
    (regexp_matches(date_of_purchase, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND try_strptime(date_of_purchase, '%Y-%m-%d') IS NOT NULL) IS NOT TRUE) FROM numbers)
SELECT *, CASE WHEN checks > 0 THEN 1 - violations / checks END AS accuracy, 1 - violations / checks >= 0.95 AS passed FROM found
"""
