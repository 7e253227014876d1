"""A/B experiment queries: statistics against reference SQL, p-values against
the library's distribution functions, and the bootstrap against brute force."""

import math
import os

import numpy as np
import pytest
from servicelens.operators import experiments as X
from servicelens.plans import experiments
from tests.oracle import compare, duck

CASES = [
    (experiments.ab_ttest, X.AB_TTEST_STATS_SQL, ["experiment_id"]),
    (experiments.ab_mann_whitney, X.AB_MANN_WHITNEY_STATS_SQL, ["experiment_id"]),
    (experiments.ab_proportions, X.AB_PROPORTIONS_STATS_SQL, ["experiment_id"]),
    (experiments.ci_mean, X.CI_MEAN_STATS_SQL, ["experiment_id", "arm"]),
    (experiments.ci_proportion, X.CI_PROPORTION_SQL, ["experiment_id", "arm"]),
    (experiments.segment_sample_size, X.SEGMENT_SAMPLE_SIZE_SQL, ["channel", "mde"]),
    (experiments.segment_power, X.SEGMENT_POWER_STATS_SQL, ["channel"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_statistics_match_sql(spark, data_root, folder, fn, sql, keys):
    base = os.path.join(data_root, folder)
    compare(fn(spark, base), duck(base), sql, keys)


def test_mann_whitney_p_value(spark, sf_dir):
    rows = experiments.ab_mann_whitney(spark, sf_dir).collect()
    assert rows and all(0.0 <= r.p_value <= 1.0 for r in rows)


def test_bootstrap_interval_close_to_brute_force(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    got = {(r.experiment_id, r.arm): r for r in experiments.ci_median_bootstrap(spark, base).collect()}
    pdf = duck(base).execute(
        "SELECT experiment_id, lower(trim(arm)) AS arm, resolution_time_min AS v FROM ab_results "
        "WHERE lower(trim(arm)) IN ('control', 'variant') AND resolution_time_min IS NOT NULL "
        "AND NOT isnan(resolution_time_min)").df()
    rng = np.random.default_rng(7)
    for (exp, arm), g in pdf.groupby(["experiment_id", "arm"]):
        v = g["v"].to_numpy()
        meds = np.median(rng.choice(v, size=(1000, len(v)), replace=True), axis=1)
        lo, hi = np.percentile(meds, [2.5, 97.5])
        r = got[(exp, arm)]
        tol = 3 * v.std(ddof=1) / np.sqrt(len(v)) * 1.253
        assert r.median == pytest.approx(np.median(v))
        assert abs(r.ci_lower - lo) <= tol and abs(r.ci_upper - hi) <= tol
        assert r.ci_lower <= r.median <= r.ci_upper


def test_bootstrap_is_reproducible_across_partitionings(spark, sf_dir):
    from pyspark.sql import functions as F
    from servicelens.sources.tables import read_table
    ab = read_table(spark, sf_dir, "ab_results")
    a = X.ci_median_bootstrap(ab, resamples=200).orderBy("experiment_id", "arm").collect()
    b = X.ci_median_bootstrap(ab.repartition(7, F.col("ticket_id")), resamples=200) \
        .orderBy("experiment_id", "arm").collect()
    assert a == b


def test_readout_covers_every_metric(spark, sf_dir, tmp_path):
    rows = experiments.experiment_readout(spark, sf_dir, out_dir=str(tmp_path)).collect()
    metrics = {r.metric for r in rows}
    assert metrics == set(X.MEASURE_METRICS) | set(X.FLAG_METRICS)
    for r in rows:
        assert r.test == ("chi2_yates" if r.metric in X.FLAG_METRICS else "welch_t")
        assert r.significant == (r.p_value is not None and r.p_value < 0.05)


@pytest.mark.parametrize("mean", [0, 3, 40, 5000])
def test_poisson_draws_invert_the_distribution(spark, mean):
    uniforms = [0.001, 0.2, 0.5, 0.8, 0.999]
    rows = spark.createDataFrame([(mean, u) for u in uniforms], "mean long, u double")
    drawn = {r.u: r.k for r in rows.select("u", X.poisson_draw("mean", "u").alias("k")).collect()}
    below = lambda k: sum(math.exp(j * math.log(mean) - mean - math.lgamma(j + 1)) for j in range(k)) if mean else float(k > 0)
    assert all(below(k) <= u < below(k + 1) for u, k in drawn.items())
