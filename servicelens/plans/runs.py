"""Run-tracking queries over the run event log."""

from __future__ import annotations

from servicelens.operators import runs as RL
from servicelens.session import output_dir
from servicelens.sources.sinks import read_back, write_json, write_table
from servicelens.sources.tables import read_table


def _log(spark, base_dir):
    return read_table(spark, base_dir, "run_log")


def run_state(spark, base_dir, out_dir=None):
    """Fold the log into current run records and export each record as JSON."""
    out = out_dir or output_dir(spark, "run_state", base_dir)
    write_table(RL.run_state(_log(spark, base_dir)), f"{out}/records")
    state = read_back(spark, f"{out}/records")
    write_json(state, f"{out}/records_json")
    return state


def list_runs(spark, base_dir, tags=("refund", "bug"), status="completed", limit=100):
    return RL.list_runs(RL.run_state(_log(spark, base_dir)), list(tags), status, limit)


def compare_runs(spark, base_dir, tag="refund"):
    return RL.compare_runs(_log(spark, base_dir), tag)


def run_metric_summary(spark, base_dir):
    return RL.run_metric_summary(_log(spark, base_dir))


def best_run(spark, base_dir, metric="accuracy"):
    return RL.best_run(_log(spark, base_dir), metric)
