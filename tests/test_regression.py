"""Regression queries against direct NumPy least squares on the same rows."""

import math
import os

import numpy as np
import pytest
from servicelens.plans import regression
from tests.oracle import duck

FEATURES = ["first_response_minutes", "resolution_minutes", "handling_minutes", "wait_minutes"]


def _rows(base, extra=""):
    cond = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in FEATURES + ["csat"])
    return duck(base).execute(f"SELECT * FROM helpdesk_tickets WHERE {cond} {extra}").df()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def test_ols_simple_matches_polyfit(spark, base):
    got = {r.channel: r for r in regression.ols_simple(spark, base).collect()}
    pdf = duck(base).execute("SELECT channel, resolution_minutes AS x, csat AS y FROM helpdesk_tickets WHERE "
                             "channel IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL AND NOT isnan(y)").df()
    for ch, g in pdf.groupby("channel"):
        if len(g) < 3:
            continue
        slope, intercept = np.polyfit(g.x, g.y, 1)
        r = got[ch]
        assert r.slope == pytest.approx(slope, rel=1e-6) and r.intercept == pytest.approx(intercept, rel=1e-6)
        assert r.f_stat == pytest.approx((r.slope / r.slope_se) ** 2)


def test_vif_matches_auxiliary_regressions(spark, base):
    got = {r.feature: r for r in regression.vif(spark, base).collect()}
    pdf = _rows(base)
    for f in FEATURES:
        others = [c for c in FEATURES if c != f]
        X = np.column_stack([np.ones(len(pdf))] + [pdf[c].to_numpy(float) for c in others])
        y = pdf[f].to_numpy(float)
        beta, *_ = np.linalg.lstsq(X, y, rcond=None)
        e = y - X @ beta
        r2 = 1 - e @ e / ((y - y.mean()) @ (y - y.mean()))
        assert got[f].r2_other == pytest.approx(r2, rel=1e-6, abs=1e-9)
        assert got[f].vif == pytest.approx(1 / (1 - r2), rel=1e-6)


def test_logistic_matches_newton_optimum(spark, base):
    got = {r.term: r for r in regression.logistic_regression(spark, base).collect()}
    feats = ["first_response_minutes", "handling_minutes", "wait_minutes"]
    cond = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in feats)
    pdf = duck(base).execute(f"SELECT * FROM helpdesk_tickets WHERE escalated IS NOT NULL AND {cond}").df()
    Z = np.column_stack([(pdf[c] - pdf[c].mean()) / pdf[c].std(ddof=0) for c in feats])
    X = np.column_stack([np.ones(len(Z)), Z])
    y = pdf["escalated"].astype(float).to_numpy()
    b = np.zeros(X.shape[1])
    pen = np.diag([0.0] + [1.0] * len(feats))
    for _ in range(100):
        p = 1 / (1 + np.exp(-X @ b))
        grad = X.T @ (p - y) + pen @ b
        hess = X.T @ (X * (p * (1 - p))[:, None]) + pen
        b -= np.linalg.solve(hess, grad)
    p = 1 / (1 + np.exp(-X @ b))
    se = np.sqrt(np.diag(np.linalg.inv(X.T @ (X * (p * (1 - p))[:, None]))))
    for i, term in enumerate(["intercept"] + feats):
        assert got[term].coef == pytest.approx(b[i], rel=1e-4, abs=1e-6)
        assert got[term].se == pytest.approx(se[i], rel=1e-3)
    assert got["intercept"].event_rate == pytest.approx(y.mean())
    assert got["intercept"].accuracy == pytest.approx(np.mean((p >= 0.5) == (y == 1)), abs=1e-9)


def test_cooks_distance_matches_hat_matrix(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    got = regression.cooks_distance(spark, base).toPandas()
    pdf = _rows(base)
    X = np.column_stack([np.ones(len(pdf))] + [pdf[c].to_numpy(float) for c in FEATURES])
    y = pdf["csat"].to_numpy(float)
    inv = np.linalg.inv(X.T @ X)
    h = np.einsum("ij,jk,ik->i", X, inv, X)
    e = y - X @ (inv @ X.T @ y)
    mse = e @ e / (len(y) - 5)
    d = e**2 * h / (5 * mse * (1 - h) ** 2)
    assert len(got) == len(pdf)
    assert np.allclose(np.sort(got.leverage), np.sort(h), rtol=1e-6)
    assert np.allclose(np.sort(got.cooks_d), np.sort(d), rtol=1e-5)
    assert int(got.influential.sum()) == int((d > 4 / len(y)).sum())


def test_diagnostics_against_numpy(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    got = {r.channel: r for r in regression.regression_diagnostics(spark, base).collect()}
    pdf = _rows(base, "AND channel IS NOT NULL")
    for ch, g in pdf.groupby("channel"):
        if len(g) < 10:
            continue
        g = g.sort_values(["created_at", "ticket_id", "updated_at"], na_position="first")
        X = np.column_stack([np.ones(len(g))] + [g[c].to_numpy(float) for c in FEATURES])
        y = g["csat"].to_numpy(float)
        beta, *_ = np.linalg.lstsq(X, y, rcond=None)
        e = y - X @ beta
        r = got[ch]
        dups = g.duplicated(["created_at", "ticket_id", "updated_at"], keep=False).any()
        if not dups:
            assert r.durbin_watson == pytest.approx(np.sum(np.diff(e) ** 2) / np.sum(e**2), rel=1e-6)
        fitted = X @ beta
        order = np.lexsort((e, fitted))
        half = len(e) // 2
        assert r.gq_ratio == pytest.approx(np.var(e[order][half:]) / np.var(e[order][:half]), rel=1e-6)
        e2 = e**2
        b2, *_ = np.linalg.lstsq(X, e2, rcond=None)
        u = e2 - X @ b2
        assert r.bp_lm == pytest.approx(len(e) * (1 - u @ u / ((e2 - e2.mean()) @ (e2 - e2.mean()))), rel=1e-5)
        assert r.n_outliers == int(np.sum(np.abs(e / e.std(ddof=1)) > 2.5))


def test_regression_power_grid(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    for r in regression.segment_regression_power(spark, base).collect():
        if r.required_n is not None:
            assert r.achieved_power >= 0.8
            assert r.f2 == pytest.approx(r.r2 / (1 - r.r2))
