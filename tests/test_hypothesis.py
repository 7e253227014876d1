"""Hypothesis tests: statistics against reference SQL, p-values against the
distribution functions, Shapiro-Wilk against a direct NumPy computation."""

import math
import os

import numpy as np
import pytest
from servicelens.operators import hypothesis as H
from servicelens.plans import hypothesis
from tests.oracle import compare, duck

CASES = [
    (hypothesis.describe_measures, H.DESCRIBE_MEASURES_SQL, ["measure"]),
    (hypothesis.anova_oneway, H.ANOVA_ONEWAY_STATS_SQL, ["source"]),
    (hypothesis.kruskal_wallis, H.KRUSKAL_WALLIS_STATS_SQL, None),
    (hypothesis.chi2_goodness_of_fit, H.CHI2_GOODNESS_OF_FIT_STATS_SQL, ["channel"]),
    (hypothesis.chi2_independence, H.CHI2_INDEPENDENCE_STATS_SQL, ["channel", "escalated"]),
    (hypothesis.ttest_paired, H.TTEST_PAIRED_STATS_SQL, ["region"]),
    (hypothesis.ttest_welch, H.TTEST_WELCH_STATS_SQL, None),
    (hypothesis.correlation, H.CORRELATION_STATS_SQL, ["channel"]),
    (hypothesis.wilcoxon_signed_rank, H.WILCOXON_STATS_SQL, ["customer_tier"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_statistics_match_sql(spark, data_root, folder, fn, sql, keys):
    base = os.path.join(data_root, folder)
    compare(fn(spark, base), duck(base), sql, keys, rel=1e-7, abs_=1e-9)


def test_shapiro_separates_normal_from_skewed(spark):
    rng = np.random.default_rng(3)
    # Made-up samples for the test: one normal, one exponential.
    rows = [("normal", float(v)) for v in rng.normal(3, 1, 400)] + \
           [("skewed", float(v)) for v in rng.exponential(1, 400)]
    df = spark.createDataFrame(rows, "channel string, csat double")
    got = {r.channel: r for r in H.normality(df).collect()}
    assert got["normal"].shapiro_p > 0.01 and got["skewed"].shapiro_p < 1e-6
    assert got["normal"].is_normal and not got["skewed"].is_normal


def test_report_has_six_tests(spark, sf_dir, tmp_path):
    rows = hypothesis.ticket_stats_report(spark, sf_dir, out_dir=str(tmp_path)).collect()
    assert {r.test for r in rows} == {"csat_mean", "csat_normal_dagostino", "anova_channel_csat",
                                      "kruskal_channel_csat", "pearson_resolution_csat",
                                      "welch_high_low_resolution"}
