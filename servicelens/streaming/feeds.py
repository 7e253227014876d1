"""Streaming jobs over the ticket change feed.

The feed is read with ``readStream`` (file source, declared schema).
Redelivered events are dropped with ``dropDuplicates("event_id")``, whose
seen-ids live in the checkpointed state store; no watermark is set because no
event may be dropped for lateness. Aggregates run in update mode and each
micro-batch's changed rows are merged into a table with one current row per key.
The table has two copies: a batch reads the copy of the batch before it and writes
the other one, so a batch replayed after a stop finds its input untouched and
writes the same rows again. Nothing is lost and nothing is doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicelens.functions.exprs import SLA_LIMIT_MINUTES, epoch_micros, lookup
from servicelens.functions.frames import with_scalars
from servicelens.sources.sinks import path_exists
from servicelens.sources.tables import TICKET_EVENT_SCHEMA


def read_event_stream(spark: SparkSession, base_dir: str, table: str = "ticket_events") -> DataFrame:
    """The change feed as a stream: every file of the table, be it one file or a folder of part files."""
    return spark.readStream.schema(TICKET_EVENT_SCHEMA).parquet(f"{base_dir.rstrip('/')}/{table}*.parquet")


def _copy(path: str, batch_id: int) -> str:
    return f"{path}/copy{batch_id % 2}"


def _newest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row that the latest batch changed."""
    values = [c for c in rows.columns if c not in keys]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_r")).select(*keys, "_r.*")


def upsert(batch: DataFrame, batch_id: int, path: str, keys: list[str]) -> DataFrame:
    """Merge a batch's rows into the table at ``path`` and return the table as it is now."""
    spark = batch.sparkSession
    rows = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
    if batch_id > 0:
        rows = _newest(spark.read.parquet(_copy(path, batch_id - 1)).unionByName(rows), keys)
    rows.write.mode("overwrite").parquet(_copy(path, batch_id))
    return spark.read.parquet(_copy(path, batch_id))


def run_to_end(stream: DataFrame, write_batch, checkpoint: str, name: str) -> None:
    """Process everything available now in update mode, then stop."""
    q = (stream.writeStream.outputMode("update").foreachBatch(write_batch)
         .option("checkpointLocation", checkpoint).queryName(name).trigger(availableNow=True).start())
    q.awaitTermination()


def current_rows(spark: SparkSession, path: str) -> DataFrame:
    """The table that ``upsert`` keeps at ``path``: its newest complete copy."""
    copies = [spark.read.parquet(_copy(path, k)) for k in (0, 1) if path_exists(spark, f"{_copy(path, k)}/_SUCCESS")]
    newest = max(copies, key=lambda copy: copy.agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0])
    return newest.drop("batch_id")


def _latest_value(field: str):
    order = F.when(F.col(field).isNotNull(), F.struct("event_ts", "event_id"))
    return F.max_by(field, order).alias(field)


def ticket_state_stream(events: DataFrame) -> DataFrame:
    """Current state per ticket: latest non-null value of each field (event time,
    ties to the larger event id), first creation time, last event, counts."""
    ev = events.dropDuplicates(["event_id"])
    return ev.groupBy("ticket_id").agg(
        _latest_value("status"), _latest_value("priority"), _latest_value("channel"),
        _latest_value("agent_id"), _latest_value("csat"),
        F.min(F.when(F.col("event_type") == "created", F.col("event_ts"))).alias("created_at"),
        F.max("event_ts").alias("last_event_ts"), F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("event_type") == "reopened").alias("reopen_count"))


def stream_ticket_state(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Upsert the feed into a ticket state table keyed by ticket_id and return its
    current contents."""
    path = f"{out_dir}/ticket_state"
    run_to_end(ticket_state_stream(read_event_stream(spark, base_dir)),
               lambda batch, batch_id: upsert(batch, batch_id, path, ["ticket_id"]),
               f"{out_dir}/_checkpoints/ticket_state", "ticket_state")
    state = current_rows(spark, path)
    return state.select("ticket_id", F.initcap("status").alias("status"), "priority", "channel", "agent_id", "csat",
                        "created_at", "last_event_ts", "n_events", "reopen_count")


def daily_event_stream(events: DataFrame) -> DataFrame:
    ev = events.dropDuplicates(["event_id"]).withColumn("event_date", F.to_date("event_ts"))
    delay = (epoch_micros(F.col("ingest_ts")) - epoch_micros(F.col("event_ts"))) / 1e6
    return ev.groupBy("event_date", "event_type").agg(
        F.count(F.lit(1)).alias("n_events"), F.sum(F.when(F.col("csat").isNotNull() & ~F.isnan("csat"), F.col("csat")))
        .alias("csat_sum"), F.count(F.when(~F.isnan("csat"), F.col("csat"))).alias("csat_n"),
        F.max(delay).alias("max_ingest_delay_seconds"))


def daily_ticket_stream(events: DataFrame) -> DataFrame:
    pairs = events.withColumn("event_date", F.to_date("event_ts")).dropDuplicates(["event_date", "event_type",
                                                                                  "ticket_id"])
    return pairs.groupBy("event_date", "event_type").agg(F.count(F.lit(1)).alias("n_tickets"))


def stream_daily_volume(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Per event day and type: distinct events and tickets, mean rated CSAT and the
    largest ingest delay. Two streams (distinct events, distinct tickets) each keep
    their own deduplication state; their tables are joined when read."""
    keys = ["event_date", "event_type"]
    tables = {"daily_events": daily_event_stream, "daily_tickets": daily_ticket_stream}
    for name, aggregate in tables.items():
        run_to_end(aggregate(read_event_stream(spark, base_dir)),
                   lambda batch, batch_id, path=f"{out_dir}/{name}": upsert(batch, batch_id, path, keys),
                   f"{out_dir}/_checkpoints/{name}", name)
    ev, tk = (current_rows(spark, f"{out_dir}/{name}") for name in tables)
    return ev.join(tk, keys, "left").select(
        *keys, "n_events", "n_tickets", F.when(F.col("csat_n") > 0, F.col("csat_sum") / F.col("csat_n")).alias("avg_csat"),
        "max_ingest_delay_seconds")


def sla_state_stream(events: DataFrame) -> DataFrame:
    """Per ticket: creation time and priority of its first created event, candidate
    resolution times (a handful per ticket) and its latest event time."""
    ev = events.dropDuplicates(["event_id"])
    created = F.col("event_type") == "created"
    resolving = (F.col("event_type") == "status_changed") & F.lower("status").isin("solved", "closed")
    return ev.groupBy("ticket_id").agg(
        F.min(F.when(created, F.col("event_ts"))).alias("created_at"),
        F.min_by("priority", F.when(created, F.struct("event_ts", "event_id"))).alias("priority"),
        F.collect_set(F.when(resolving, F.col("event_ts"))).alias("resolve_times"),
        F.max("event_ts").alias("max_ts"))


def sla_alerts(state: DataFrame, as_of) -> DataFrame:
    """Tickets whose resolution took, or has so far taken, longer than their limit."""
    limit = lookup(SLA_LIMIT_MINUTES, "priority").cast("double")
    resolved = F.array_min(F.filter("resolve_times", lambda t: t >= F.col("created_at")))
    s = state.filter(F.col("created_at").isNotNull()).withColumn("limit_minutes", limit) \
        .filter(F.col("limit_minutes").isNotNull()).withColumn("resolved_at", resolved)
    end = F.coalesce(F.col("resolved_at"), as_of)
    elapsed = (epoch_micros(end) - epoch_micros(F.col("created_at"))) / 6e7
    return s.withColumn("elapsed_minutes", elapsed).filter(F.col("elapsed_minutes") > F.col("limit_minutes")).select(
        "ticket_id", "priority", "created_at", "resolved_at", "elapsed_minutes", "limit_minutes",
        F.col("resolved_at").isNotNull().alias("resolved"))


ALERT_SCHEMA = ("ticket_id long, priority string, created_at timestamp_ntz, resolved_at timestamp_ntz, "
                "elapsed_minutes double, limit_minutes double, resolved boolean, batch_id long")


def _alert_writer(state_path: str, alerts_path: str):
    """Merge the batch into the ticket states, then emit alerts for all tickets that are
    over their limit by now and had no alert in an earlier batch. An open ticket may pass
    its limit without an event of its own, so every ticket is checked."""

    def write(batch: DataFrame, batch_id: int) -> None:
        state = upsert(batch, batch_id, state_path, ["ticket_id"])
        as_of = state.agg(F.max("max_ts").alias("_as_of"))
        alerts = sla_alerts(with_scalars(state, as_of), F.col("_as_of"))
        if path_exists(batch.sparkSession, alerts_path):
            earlier = batch.sparkSession.read.schema(ALERT_SCHEMA).parquet(alerts_path).filter(F.col("batch_id") < batch_id)
            alerts = alerts.join(earlier, "ticket_id", "left_anti")
        (alerts.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(alerts_path))

    return write


def stream_sla_alerts(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """SLA monitor: alerts are emitted per micro-batch to ``alerts``; the returned
    result is the final alert set over the whole feed (as of its latest event)."""
    state_path = f"{out_dir}/sla_state"
    run_to_end(sla_state_stream(read_event_stream(spark, base_dir)), _alert_writer(state_path, f"{out_dir}/alerts"),
               f"{out_dir}/_checkpoints/sla_state", "sla_alerts")
    state = current_rows(spark, state_path)
    as_of = state.agg(F.max("max_ts").alias("_as_of"))
    return sla_alerts(with_scalars(state, as_of), F.col("_as_of"))


# --- reference SQL (DuckDB) of the final results, used as tests ------------

_EVENTS_SQL = "SELECT DISTINCT ON (event_id) * FROM ticket_events"


def _latest_sql(field: str) -> str:
    return f"arg_max({field}, (event_ts, event_id)) FILTER (WHERE {field} IS NOT NULL)"


STREAM_TICKET_STATE_SQL = f"""
WITH e AS ({_EVENTS_SQL}),
s AS (SELECT ticket_id, {_latest_sql('status')} AS st, {_latest_sql('priority')} AS priority,
        {_latest_sql('channel')} AS channel, {_latest_sql('agent_id')} AS agent_id, {_latest_sql('csat')} AS csat,
        min(event_ts) FILTER (WHERE event_type = 'created') AS created_at, max(event_ts) AS last_event_ts,
        count(*) AS n_events, count(*) FILTER (WHERE event_type = 'reopened') AS reopen_count FROM e GROUP BY ticket_id)
SELECT ticket_id, upper(substr(st, 1, 1)) || lower(substr(st, 2)) AS status, priority, channel, agent_id, csat,
  created_at, last_event_ts, n_events, reopen_count FROM s
"""

STREAM_DAILY_VOLUME_SQL = f"""
WITH e AS ({_EVENTS_SQL})
SELECT CAST(event_ts AS DATE) AS event_date, event_type, count(*) AS n_events, count(DISTINCT ticket_id) AS n_tickets,
  avg(CASE WHEN isnan(csat) THEN NULL ELSE csat END) AS avg_csat,
  max(date_diff('microsecond', event_ts, ingest_ts)) / 1e6 AS max_ingest_delay_seconds
FROM e GROUP BY 1, 2
"""

STREAM_SLA_ALERTS_SQL = f"""
WITH e AS ({_EVENTS_SQL}),
c AS (SELECT ticket_id, min(event_ts) AS created_at, arg_min(priority, (event_ts, event_id)) AS priority
      FROM e WHERE event_type = 'created' GROUP BY ticket_id),
r AS (SELECT c.ticket_id, min(e.event_ts) AS resolved_at FROM c JOIN e ON e.ticket_id = c.ticket_id
      AND e.event_type = 'status_changed' AND lower(e.status) IN ('solved', 'closed') AND e.event_ts >= c.created_at
      GROUP BY c.ticket_id),
a AS (SELECT c.*, r.resolved_at, CASE c.priority WHEN 'Critical' THEN 720 WHEN 'High' THEN 1440 WHEN 'Medium' THEN 2880
        WHEN 'Low' THEN 4320 END::DOUBLE AS limit_minutes,
        date_diff('microsecond', c.created_at, COALESCE(r.resolved_at, (SELECT max(event_ts) FROM e))) / 6e7
          AS elapsed_minutes FROM c LEFT JOIN r USING (ticket_id))
SELECT ticket_id, priority, created_at, resolved_at, elapsed_minutes, limit_minutes, resolved_at IS NOT NULL AS resolved
FROM a WHERE limit_minutes IS NOT NULL AND elapsed_minutes > limit_minutes
"""
