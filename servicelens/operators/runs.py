"""Analysis-run tracking over an append-only event log.

The log holds one row per event (create, parameter, status, metric, note,
result, delete) with a per-run sequence number. The current record of a run is
a fold of its events in sequence order, expressed as grouped aggregates:
``max_by(value, seq)`` picks the latest event of a kind, so no per-run sort or
Python state machine is needed and every run folds in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from servicelens.functions.frames import with_scalars

# Statuses a run may take; other status texts are ignored.
VALID_STATUSES = ("created", "running", "completed", "failed", "cancelled")


def dedupe_events(log: DataFrame) -> DataFrame:
    """Exact re-deliveries count once (rows equal in run id and seq are copies)."""
    return log.dropDuplicates(["run_id", "seq"])


def _valid_value() -> Column:
    return F.col("num_value").isNotNull() & ~F.isnan("num_value")


def _when_kind(kind: str, value) -> Column:
    return F.when(F.col("kind") == kind, value)


def run_state(log: DataFrame) -> DataFrame:
    """Current record of every created, undeleted run."""
    ev = dedupe_events(log)
    status_seq = F.when((F.col("kind") == "status") & F.col("text_value").isin(*VALID_STATUSES), F.col("seq"))
    runs = ev.groupBy("run_id").agg(
        F.count_if(F.col("kind") == "create").alias("_creates"),
        F.count_if(F.col("kind") == "delete").alias("_deletes"),
        F.min_by("text_value", _when_kind("create", F.col("seq"))).alias("name"),
        F.min_by("tags", _when_kind("create", F.col("seq"))).alias("tags"),
        F.max_by("text_value", status_seq).alias("_status"),
        F.count_if((F.col("kind") == "metric") & _valid_value()).alias("n_metric_values"),
        F.count_if(F.col("kind") == "note").alias("n_notes"),
        F.min_by("ts", _when_kind("create", F.col("seq"))).alias("created_at"),
        F.max("ts").alias("updated_at"),
    ).filter((F.col("_creates") > 0) & (F.col("_deletes") == 0))
    params = (ev.filter((F.col("kind") == "parameter") & F.col("key").isNotNull())
              .groupBy("run_id", "key").agg(F.max_by("text_value", "seq").alias("value"))
              .groupBy("run_id").agg(F.map_from_entries(F.collect_list(F.struct("key", "value")))
                                     .alias("parameters")))
    empty = F.create_map().cast("map<string,string>")
    return (runs.join(params, "run_id", "left")
            .select("run_id", "name", "tags", F.coalesce("parameters", empty).alias("parameters"),
                    F.coalesce("_status", F.lit("created")).alias("status"),
                    "n_metric_values", "n_notes", "created_at", "updated_at"))


def list_runs(state: DataFrame, tags: list[str] | None = None, status: str | None = None,
              limit: int = 100) -> DataFrame:
    """Runs sharing any of ``tags`` and having ``status``, latest update first."""
    kept = state
    if tags:
        kept = kept.filter(F.coalesce(F.arrays_overlap("tags", F.array(*[F.lit(t) for t in tags])), F.lit(False)))
    if status is not None:
        kept = kept.filter(F.col("status") == status)
    top = kept.orderBy(F.col("updated_at").desc(), F.col("run_id").asc()).limit(limit)
    pos = F.row_number().over(Window.orderBy(F.col("updated_at").desc(), F.col("run_id").asc()))
    return top.select(pos.cast("int").alias("position"), "run_id", "name", "status", "tags", "updated_at")


def latest_metrics(log: DataFrame) -> DataFrame:
    """Latest valid value per (run, metric) among undeleted runs."""
    ev = dedupe_events(log)
    deleted = ev.filter(F.col("kind") == "delete").select("run_id").distinct()
    return (ev.filter((F.col("kind") == "metric") & _valid_value())
            .join(deleted, "run_id", "left_anti")
            .groupBy("run_id", F.col("key").alias("metric"))
            .agg(F.max_by("num_value", "seq").alias("latest_value")))


def compare_runs(log: DataFrame, tag: str = "refund") -> DataFrame:
    """Latest value per run over the union of the selected runs' metrics; best = largest."""
    state = run_state(log)
    selected = state.filter(F.coalesce(F.array_contains("tags", tag), F.lit(False))).select("run_id")
    latest = latest_metrics(log).filter(F.col("metric").isNotNull()).join(selected, "run_id", "left_semi")
    metric_set = latest.agg(F.collect_set("metric").alias("_metrics"))
    n_sel = selected.agg(F.count(F.lit(1)).alias("_n_runs"))
    grid = (with_scalars(with_scalars(selected, metric_set), n_sel)
            .filter(F.col("_n_runs") >= 2)
            .select("run_id", F.explode("_metrics").alias("metric")))
    filled = grid.join(latest, ["run_id", "metric"], "left")
    best = latest.groupBy("metric").agg(F.max("latest_value").alias("_best"))
    return (filled.join(best, "metric", "left")
            .select("run_id", "metric", "latest_value",
                    F.coalesce(F.col("latest_value") == F.col("_best"), F.lit(False)).alias("is_best")))


def run_metric_summary(log: DataFrame) -> DataFrame:
    """Per (run, metric): count, mean, population sd, range, first, last, direction."""
    ev = dedupe_events(log)
    deleted = ev.filter(F.col("kind") == "delete").select("run_id").distinct()
    vals = (ev.filter((F.col("kind") == "metric") & _valid_value())
            .join(deleted, "run_id", "left_anti"))
    s = vals.groupBy("run_id", F.col("key").alias("metric")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("num_value").alias("mean"),
        F.stddev_pop("num_value").alias("sd_pop"), F.min("num_value").alias("min"),
        F.max("num_value").alias("max"), F.min_by("num_value", "seq").alias("first"),
        F.max_by("num_value", "seq").alias("last"))
    direction = (F.when(F.col("last") > F.col("first"), "improving")
                 .when(F.col("last") < F.col("first"), "declining").otherwise("stable"))
    return s.withColumn("direction", direction)


def best_run(log: DataFrame, metric: str = "accuracy", minimize: bool = False) -> DataFrame:
    """The completed run with the best latest value of ``metric``; ties to the smallest id."""
    done = run_state(log).filter(F.col("status") == "completed").select("run_id", "name")
    latest = latest_metrics(log).filter(F.col("metric") == metric)
    cand = done.join(latest, "run_id")
    order = F.struct(F.col("latest_value") if minimize else -F.col("latest_value"), F.col("run_id"))
    pick = cand.agg(F.min_by(F.struct("run_id", "name", "latest_value"), order).alias("b"))
    return (pick.filter(F.col("b").isNotNull())
            .select("b.run_id", "b.name", F.lit(metric).alias("metric"), F.col("b.latest_value").alias("value")))


# --- reference SQL (DuckDB) over the raw tables, used as tests -------------

_EVENTS_SQL = "SELECT DISTINCT * FROM run_log"

RUN_STATE_SQL = f"""
WITH ev AS ({_EVENTS_SQL}),
r AS (SELECT run_id,
  count(*) FILTER (WHERE kind = 'create') AS creates, count(*) FILTER (WHERE kind = 'delete') AS deletes,
  arg_min(text_value, seq) FILTER (WHERE kind = 'create') AS name,
  arg_min(tags, seq) FILTER (WHERE kind = 'create') AS tags,
  arg_max(text_value, seq) FILTER (WHERE kind = 'status' AND text_value IN
    ('created', 'running', 'completed', 'failed', 'cancelled')) AS status,
  count(*) FILTER (WHERE kind = 'metric' AND num_value IS NOT NULL AND NOT isnan(num_value)) AS n_metric_values,
  count(*) FILTER (WHERE kind = 'note') AS n_notes,
  arg_min(ts, seq) FILTER (WHERE kind = 'create') AS created_at, max(ts) AS updated_at
  FROM ev GROUP BY run_id),
p AS (SELECT run_id, key, arg_max(text_value, seq) AS value FROM ev
      WHERE kind = 'parameter' AND key IS NOT NULL GROUP BY run_id, key),
pm AS (SELECT run_id, map_from_entries(list(struct_pack(k := key, v := value))) AS parameters FROM p GROUP BY run_id)
SELECT r.run_id, name, tags, COALESCE(parameters, MAP {{}}::MAP(VARCHAR, VARCHAR)) AS parameters,
  COALESCE(status, 'created') AS status, n_metric_values, n_notes, created_at, updated_at
FROM r LEFT JOIN pm USING (run_id) WHERE creates > 0 AND deletes = 0
"""

LIST_RUNS_SQL = f"""
WITH s AS ({RUN_STATE_SQL}),
k AS (SELECT * FROM s WHERE COALESCE(list_has_any(tags, ['refund', 'bug']), false) AND status = 'completed'
      ORDER BY updated_at DESC, run_id ASC LIMIT 100)
SELECT CAST(row_number() OVER (ORDER BY updated_at DESC, run_id ASC) AS INTEGER) AS position,
  run_id, name, status, tags, updated_at FROM k
"""

_LATEST_SQL = f"""
SELECT run_id, key AS metric, arg_max(num_value, seq) AS latest_value FROM ({_EVENTS_SQL})
WHERE kind = 'metric' AND num_value IS NOT NULL AND NOT isnan(num_value)
  AND run_id NOT IN (SELECT run_id FROM run_log WHERE kind = 'delete')
GROUP BY run_id, key
"""

COMPARE_RUNS_SQL = f"""
WITH s AS ({RUN_STATE_SQL}),
sel AS (SELECT run_id FROM s WHERE COALESCE(list_contains(tags, 'refund'), false)),
l AS (SELECT * FROM ({_LATEST_SQL}) WHERE metric IS NOT NULL AND run_id IN (SELECT run_id FROM sel)),
m AS (SELECT DISTINCT metric FROM l),
g AS (SELECT sel.run_id, m.metric FROM sel, m WHERE (SELECT count(*) FROM sel) >= 2),
b AS (SELECT metric, max(latest_value) AS best FROM l GROUP BY metric)
SELECT g.run_id, g.metric, l.latest_value, COALESCE(l.latest_value = b.best, false) AS is_best
FROM g LEFT JOIN l ON g.run_id = l.run_id AND g.metric = l.metric LEFT JOIN b ON g.metric = b.metric
"""

RUN_METRIC_SUMMARY_SQL = f"""
SELECT run_id, key AS metric, count(*) AS n, avg(num_value) AS mean, stddev_pop(num_value) AS sd_pop,
  min(num_value) AS min, max(num_value) AS max, arg_min(num_value, seq) AS first, arg_max(num_value, seq) AS last,
  CASE WHEN arg_max(num_value, seq) > arg_min(num_value, seq) THEN 'improving'
       WHEN arg_max(num_value, seq) < arg_min(num_value, seq) THEN 'declining' ELSE 'stable' END AS direction
FROM ({_EVENTS_SQL})
WHERE kind = 'metric' AND num_value IS NOT NULL AND NOT isnan(num_value)
  AND run_id NOT IN (SELECT run_id FROM run_log WHERE kind = 'delete')
GROUP BY run_id, key
"""

BEST_RUN_SQL = f"""
WITH s AS ({RUN_STATE_SQL}),
l AS (SELECT * FROM ({_LATEST_SQL}) WHERE metric = 'accuracy')
SELECT s.run_id, s.name, 'accuracy' AS metric, l.latest_value AS value
FROM s JOIN l ON s.run_id = l.run_id WHERE s.status = 'completed'
ORDER BY l.latest_value DESC, s.run_id LIMIT 1
"""
