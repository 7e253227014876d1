"""Causal estimators: exact statistics against reference SQL, fitted pieces
against NumPy, planted effects recovered on made-up data."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from servicelens.operators import causal as CA
from servicelens.plans import causal
from tests.oracle import compare, duck

CASES = [
    (causal.match_radius, CA.MATCH_RADIUS_SQL, None),
    (causal.match_strata, CA.MATCH_STRATA_SQL, ["stratum"]),
    (causal.covariate_balance, CA.COVARIATE_BALANCE_SQL, ["covariate"]),
    (causal.diff_in_diff, CA.DIFF_IN_DIFF_STATS_SQL, None),
    (causal.iv_2sls, CA.IV_2SLS_STATS_SQL, None),
    (causal.subgroup_effects, CA.SUBGROUP_EFFECTS_STATS_SQL, ["variable", "level"]),
    (causal.heterogeneity_q, CA.HETEROGENEITY_Q_STATS_SQL, ["variable"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_statistics_match_sql(spark, data_root, folder, fn, sql, keys):
    base = os.path.join(data_root, folder)
    compare(fn(spark, base), duck(base), sql, keys, rel=1e-7, abs_=1e-9)


def test_propensity_matches_newton(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    got = causal.propensity_scores(spark, base).toPandas()
    cov = CA.COVARIATES
    cond = " AND ".join(f"{c} IS NOT NULL" for c in cov)
    pdf = duck(base).execute(f"SELECT * FROM program_units WHERE {cond}").df()
    Z = np.column_stack([(pdf[c] - pdf[c].mean()) / pdf[c].std(ddof=0) for c in cov])
    X = np.column_stack([np.ones(len(Z)), Z])
    y = pdf["treated"].to_numpy(float)
    b = np.zeros(X.shape[1])
    pen = np.diag([0.0] + [1.0] * len(cov))
    for _ in range(100):
        p = 1 / (1 + np.exp(-X @ b))
        b -= np.linalg.solve(X.T @ (X * (p * (1 - p))[:, None]) + pen, X.T @ (p - y) + pen @ b)
    p = 1 / (1 + np.exp(-X @ b))
    assert len(got) == len(pdf)
    assert np.allclose(np.sort(got.propensity), np.sort(p), rtol=1e-4)


def test_rdd_recovers_planted_jump(spark):
    rng = np.random.default_rng(11)
    score = rng.uniform(40, 100, 3000)
    # Made-up programme units with a jump of 0.8 at the cutoff.
    after = 3 + 0.02 * (score - 70) + 0.8 * (score >= 70) + rng.normal(0, 0.3, 3000)
    df = spark.createDataFrame([(float(s), float(a)) for s, a in zip(score, after)], "account_score double, csat_after double")
    r = CA.regression_discontinuity(df).collect()[0]
    assert abs(r.effect - 0.8) < 4 * r.se and r.ci_lower < 0.8 < r.ci_upper


def test_psm_recovers_planted_effect(spark):
    rng = np.random.default_rng(5)
    n = 2000
    x = rng.normal(0, 1, (n, 4))
    treated = (rng.uniform(size=n) < 1 / (1 + np.exp(-(x[:, 0] - 0.5)))).astype(int)
    # Made-up units: outcome depends on the first covariate plus an effect of 0.5 for treated units.
    y = 3 + 0.4 * x[:, 0] + 0.5 * treated + rng.normal(0, 0.2, n)
    rows = [(i, *map(float, x[i]), int(treated[i]), float(y[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "unit_id long, ticket_complexity double, agent_experience_years double, "
                                     "response_time_historical double, prior_tickets double, treated int, csat_after double")
    r = CA.psm_effect(df).collect()[0]
    assert abs(r.att - 0.5) < 0.1 and r.se > 0 and r.ci_lower < r.att < r.ci_upper


def test_nearest_controls_against_brute_force(spark):
    rng = np.random.default_rng(2)
    s = np.round(rng.uniform(0, 1, 300), 2)
    g = (rng.uniform(size=300) < 0.4).astype(int)
    y = rng.normal(0, 1, 300)
    df = spark.createDataFrame([(i, float(s[i]), int(g[i]), float(y[i])) for i in range(300)],
                               "unit_id long, propensity double, treated int, y double")
    got = {r.unit_id: r for r in CA.nearest_controls(df).collect()}
    cs, cy = s[g == 0], y[g == 0]
    for i in np.nonzero(g == 1)[0]:
        best = np.min(np.abs(cs - s[i]))
        assert got[i].distance == pytest.approx(best)
        assert got[i].matched_outcome in set(cy[np.isclose(np.abs(cs - s[i]), best)])
