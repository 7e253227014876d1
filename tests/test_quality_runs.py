"""Data-quality and run-log queries against reference SQL."""

import os
import re

import pytest

from servicelens.operators import quality as Q
from servicelens.operators import runs as RL
from servicelens.plans import quality, runs
from tests.oracle import compare, duck

CASES = [
    (quality.dq_completeness, Q.DQ_COMPLETENESS_SQL, ["column_name"]),
    (quality.dq_duplicates, Q.DQ_DUPLICATES_SQL, ["ticket_id"]),
    (quality.dq_outliers, Q.DQ_OUTLIERS_SQL, ["column_name"]),
    (quality.dq_consistency, Q.DQ_CONSISTENCY_SQL, None),
    (quality.dq_accuracy, Q.DQ_ACCURACY_SQL, ["rule"]),
    (quality.dq_freshness, Q.DQ_FRESHNESS_SQL, None),
    (quality.dq_gaps, Q.DQ_GAPS_SQL, ["gap_start"]),
    (quality.quality_assessment, Q.QUALITY_ASSESSMENT_SQL, ["dimension"]),
    (quality.validate_ticket_export, Q.VALIDATE_TICKET_EXPORT_SQL, None),
    (runs.run_state, RL.RUN_STATE_SQL, ["run_id"]),
    (runs.list_runs, RL.LIST_RUNS_SQL, ["position"]),
    (runs.compare_runs, RL.COMPARE_RUNS_SQL, ["run_id", "metric"]),
    (runs.run_metric_summary, RL.RUN_METRIC_SUMMARY_SQL, ["run_id", "metric"]),
    (runs.best_run, RL.BEST_RUN_SQL, None),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, fn, sql, keys, tmp_path):
    base = os.path.join(data_root, folder)
    if "out_dir" in fn.__code__.co_varnames:
        df = fn(spark, base, out_dir=str(tmp_path / "out"))
    else:
        df = fn(spark, base)
    compare(df, duck(base), sql, keys)


def test_outliers_do_not_send_a_whole_column_to_one_task(spark):
    rows = spark.range(100).selectExpr("cast(id as double) as a", "if(id = 7, 1e6, 1.0 + id % 3) as b")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        found = Q.dq_outliers(rows, ["a", "b"])
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert {r.column_name: (r.q1, r.q3, r.outliers) for r in found.collect()} == {"a": (24.75, 74.25, 0), "b": (1.0, 3.0, 1)}
    finally:
        spark.conf.set(limit, before)
    assert not re.search(r"SortMergeJoin \[_grp#\d+\], \[_grp#\d+\], Inner", plan)


def test_recommendations_name_failing_checks(spark, data_root):
    base = os.path.join(data_root, "odd")
    rows = quality.dq_recommendations(spark, base).collect()
    checks = {r["check"] for r in rows}
    assert "duplicates" in checks and all(r["recommendation"] for r in rows)
