"""CSV exports of ticket systems, read into the ticket schema.

Exports differ in their headers, may lack columns and may carry no ticket ids. Names are
normalized, absent columns are added, and rows without ids are numbered in their order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from servicelens.operators.cleaning import normalize_columns
from servicelens.session import shared_dir
from servicelens.sources.sinks import file_names

TICKET_COLUMNS = ("ticket_created_at", "priority", "status", "issue_type", "sub_issue", "channel", "ticket_text",
                  "csat_score", "agent_id", "agent_name", "language")


def numbered_by_file(rows: DataFrame, id_col: str = "ticket_id") -> DataFrame:
    """Number rows from 1 to n in the order of their `_file` and, within a file, of `_place`.

    `_place` must rise by one from row to row of a file. The first place and row count of every
    file give its offset, so only a table with one row per file is put in order.
    """
    files = rows.groupBy("_file").agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1))
    starts = files.select("_file", (F.coalesce(before, F.lit(0)) + 1 - F.col("_first")).alias("_start"))
    return rows.join(starts, "_file").withColumn(id_col, F.col("_start") + F.col("_place")).drop("_start")


def load_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """Tickets of a CSV export: one headed file, or a folder of files with the same header.

    Every value stays the text of the export, and empty text becomes null. Columns that the export
    lacks are null, but for two: agent_name is made from agent_id, and ticket_id numbers all rows by
    file name and place, so the same files always give the same ids. Ids of the export itself are kept.
    Columns outside the ticket schema are left out. A path without data raises FileNotFoundError.
    """
    if not any(not name.startswith(("_", ".")) for name in file_names(spark, path)):
        raise FileNotFoundError(f"there is no ticket export at {path}")
    # Texts may hold line breaks, so a file is read by one task, in order.
    raw = spark.read.csv(path, header=True, multiLine=True, escape='"', enforceSchema=False)
    tickets = normalize_columns(raw.select("*", F.col("_metadata.file_path").alias("_file")))
    present = set(tickets.columns)
    text = {c: F.when(F.col(c) != "", F.col(c)) for c in ("ticket_id", *TICKET_COLUMNS) if c in present}
    nothing = F.lit(None).cast("string")
    if "agent_name" not in present:
        text["agent_name"] = F.concat(F.lit("Agent_"), text.get("agent_id", nothing))
    columns = [text.get(c, nothing).alias(c) for c in TICKET_COLUMNS]
    if "ticket_id" in present:
        return tickets.select(text["ticket_id"].try_cast("long").alias("ticket_id"), *columns)
    # The places hold only within one reading of the files, hence the stored copy.
    shared_dir(spark)
    placed = tickets.select("_file", F.monotonically_increasing_id().alias("_place"), *columns).checkpoint()
    return numbered_by_file(placed).select("ticket_id", *TICKET_COLUMNS)
