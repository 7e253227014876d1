"""Table readers.

Tables are Parquet files named ``<table>.parquet`` inside a base folder. Reading
through ``spark.read.parquet`` keeps column pruning and filter pushdown in the
scan, so a query that needs two columns reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TICKET_TABLES = (
    "helpdesk_tickets", "ticket_export", "ticket_events", "ab_results",
    "program_units", "run_log", "agents", "issue_taxonomy",
)

# The raw export is declared all-string: every value is parsed leniently later.
EXPORT_COLUMNS = (
    "ticket_id", "customer_name", "customer_email", "customer_age", "customer_gender",
    "product_purchased", "date_of_purchase", "ticket_created_at", "ticket_type",
    "ticket_subject", "ticket_description", "ticket_status", "resolution",
    "ticket_priority", "ticket_channel", "first_response_time", "time_to_resolution",
    "customer_satisfaction_rating", "agent_id", "escalated", "reopened",
    "handling_time_min", "wait_time_min", "language", "tags",
)
EXPORT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in EXPORT_COLUMNS]
    + [T.StructField("export_ts", T.TimestampNTZType(), True)]
)

TICKET_EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ticket_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_ts", T.TimestampNTZType()),
    T.StructField("ingest_ts", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("priority", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("agent_id", T.LongType()),
    T.StructField("csat", T.DoubleType()),
])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of a base folder."""
    return spark.read.parquet(table_path(base_dir, name))


def read_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the raw ticket export with its declared all-string schema."""
    return spark.read.schema(EXPORT_SCHEMA).parquet(table_path(base_dir, "ticket_export"))


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw export delivered as headed CSV (quoted text may hold commas and newlines)."""
    return (spark.read.schema(EXPORT_SCHEMA)
            .option("header", True).option("multiLine", True)
            .option("escape", '"').option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
            .csv(path))
