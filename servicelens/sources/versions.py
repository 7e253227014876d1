"""A stored table with the current version of every record, fed by snapshots and re-exports.

The table has two copies. A merge reads the newest complete copy and writes the other one, so a
merge that was stopped leaves the table as it was and can simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicelens.sources.sinks import path_exists, write_table


def current_versions(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per key: the largest by the columns of `order`, then by all others as they stand.

    Nulls are smaller than any value. The result is the same whatever the order of the rows,
    and also if parts of them are merged first.
    """
    ranked = [*order, *(c for c in rows.columns if c != key and c not in order)]
    return rows.groupBy(key).agg(F.max(F.struct(*ranked)).alias("_row")).select(*[c if c == key else f"_row.{c}" for c in rows.columns])


def _newest_copy(spark: SparkSession, path: str) -> tuple[int, DataFrame | None]:
    """Number and rows of the last finished merge, 0 and None before the first."""
    newest = (0, None)
    for copy in (f"{path}/copy0", f"{path}/copy1"):
        if path_exists(spark, f"{copy}/_SUCCESS"):
            rows = spark.read.parquet(copy)
            newest = max(newest, (rows.agg(F.max("_merge")).first()[0] or 0, rows), key=lambda found: (found[0], found[1] is not None))
    return newest


def merge_versions(batch: DataFrame, path: str, key: str, order: list[str]) -> DataFrame:
    """Merge a batch of versions into the table at `path` and return the table as it is now.

    A late older version never replaces a newer one, and merging rows again changes nothing.
    The batch must have the columns of the table.
    """
    spark = batch.sparkSession
    number, stored = _newest_copy(spark, path)
    rows = batch if stored is None else stored.drop("_merge").unionByName(batch)
    target = f"{path}/copy{(number + 1) % 2}"
    write_table(current_versions(rows, key, order).withColumn("_merge", F.lit(number + 1)), target)
    return spark.read.parquet(target).drop("_merge")


# --- reference SQL (DuckDB), used as a test ----------------------------------

_COLUMNS = ("updated_at", "created_at", "customer_id", "customer_tier", "issue_group", "priority", "channel", "status", "csat",
            "resolution_minutes", "reopened", "agent_id")

CURRENT_TICKETS_SQL = f"""
SELECT DISTINCT ON (ticket_id) ticket_id, {", ".join(_COLUMNS)} FROM helpdesk_tickets
ORDER BY ticket_id, {", ".join(f"{c} DESC NULLS LAST" for c in _COLUMNS)}
"""
