"""Daily series operators against reference SQL and direct NumPy recurrences."""

import os

import numpy as np
import pandas as pd
import pytest

from servicelens.functions import arima
from servicelens.operators import timeseries as TS
from servicelens.plans import timeseries
from tests.oracle import compare, duck

CASES = [
    (timeseries.regularize_series, TS.REGULARIZE_SERIES_SQL, ["channel", "date"]),
    (timeseries.detect_trend, TS.DETECT_TREND_SQL, ["channel"]),
    (timeseries.detect_anomalies, TS.DETECT_ANOMALIES_SQL, ["channel", "date"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_series_match_sql(spark, data_root, folder, fn, sql, keys):
    base = os.path.join(data_root, folder)
    compare(fn(spark, base), duck(base), sql, keys, rel=1e-7, abs_=1e-9)


def _series(base):
    pdf = duck(base).execute(TS._SERIES_SQL).df()
    return {ch: g.sort_values("t")["value"].to_numpy(float) for ch, g in pdf.groupby("channel")}


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.01")


def test_ses_and_backtest_match_recurrence(spark, base):
    series = _series(base)
    got = {(r.channel, r.h): r for r in timeseries.forecast_ses(spark, base).collect()}
    bt = {r.channel: r for r in timeseries.forecast_backtest(spark, base).collect()}
    for ch, y in series.items():
        s = [y[0]]
        for v in y[1:]:
            s.append(0.3 * v + 0.7 * s[-1])
        sigma = np.std(y - np.array(s))
        for h in range(1, 8):
            r = got[(ch, h)]
            assert r.forecast == pytest.approx(s[-1], rel=1e-9)
            assert r.upper == pytest.approx(s[-1] + 1.959964 * sigma * np.sqrt(h), rel=1e-9)
        if len(y) >= 9:
            tr, te = y[:-7], y[-7:]
            f = tr[0]
            for v in tr[1:]:
                f = 0.3 * v + 0.7 * f
            e = te - f
            assert bt[ch].mae == pytest.approx(np.mean(np.abs(e)), rel=1e-9)
            assert bt[ch].rmse == pytest.approx(np.sqrt(np.mean(e**2)), rel=1e-9)
            if (te != 0).all():
                assert bt[ch].mape == pytest.approx(100 * np.mean(np.abs(e) / te), rel=1e-9)
            assert bt[ch].direction_accuracy == pytest.approx(np.mean(np.diff(te) == 0))


def test_decomposition_matches_moving_averages(spark, base):
    series = _series(base)
    got = spark_rows = {}
    for r in timeseries.seasonal_decompose(spark, base).collect():
        spark_rows.setdefault(r.channel, []).append(r)
    for ch, y in series.items():
        if len(y) < 14:
            assert ch not in got
            continue
        c = pd.Series(y).rolling(7, center=True).mean().to_numpy()
        trend = (np.roll(c, 1) + c) / 2
        trend[0] = np.nan
        phase = np.arange(len(y)) % 7
        seas = np.array([np.nanmean((y - trend)[phase == p]) for p in range(7)])
        rows = sorted(got[ch], key=lambda r: r.date)
        for t, r in enumerate(rows):
            assert r.seasonal == pytest.approx(seas[phase[t]], rel=1e-9, abs=1e-9)
            if not np.isnan(trend[t]):
                assert r.trend == pytest.approx(trend[t], rel=1e-9)
                assert r.residual == pytest.approx(y[t] - trend[t] - seas[phase[t]], abs=1e-9)
            else:
                assert r.residual == 0.0


def test_change_points_follow_cusum_rule(spark, base):
    series = _series(base)
    got = {}
    for r in timeseries.detect_change_points(spark, base).collect():
        got.setdefault(r.channel, []).append(r)
    for ch, y in series.items():
        s = np.cumsum(y - y.mean())
        lim = 1.5 * y.std()
        kept, last = [], -10**9
        for t in range(5, len(y) - 5):
            peak = s[t] > s[t - 1] and s[t] > s[t + 1] and s[t] > lim
            trough = s[t] < s[t - 1] and s[t] < s[t + 1] and s[t] < -lim
            if (peak or trough) and t - last >= 5:
                kept.append(t)
                last = t
        assert len(got.get(ch, [])) == len(kept)


def test_fitted_forecasts_are_finite(spark, base):
    for fn in (timeseries.forecast_arima, timeseries.forecast_holt_winters, timeseries.forecast_metrics):
        rows = fn(spark, base).collect()
        assert rows and all(np.isfinite(r.forecast) and r.lower <= r.forecast <= r.upper for r in rows)


def test_arima_recovers_ar_coefficient():
    rng = np.random.default_rng(4)
    e = rng.normal(0, 1, 600)
    d = np.zeros(600)
    for t in range(1, 600):
        d[t] = 0.6 * d[t - 1] + e[t]
    fit = TS.fit_arima(np.cumsum(d) + 100, drift=True)
    phi = float(fit["params"].split(",")[0].split("=")[1])
    assert abs(phi - 0.6) < 0.15


def test_seasonal_arima_recovers_planted_coefficients():
    rng = np.random.default_rng(7)
    phi, theta, seasonal_phi, seasonal_theta = 0.5, 0.3, 0.4, -0.7
    e, x = rng.normal(size=3000), np.zeros(3000)
    for t in range(8, 3000):
        x[t] = (phi * x[t - 1] + seasonal_phi * x[t - 7] - phi * seasonal_phi * x[t - 8]
                + e[t] + theta * e[t - 1] + seasonal_theta * e[t - 7] + theta * seasonal_theta * e[t - 8])
    params, _ = arima.fit(x[100:], 7)
    assert np.allclose(params, [phi, theta, seasonal_phi, seasonal_theta], atol=0.08)


def test_array_recursion_equals_one_set_at_a_time():
    rng = np.random.default_rng(8)
    x, sets = rng.normal(size=40), rng.uniform(-0.9, 0.9, (6, 4))
    found = arima.errors(x, sets, 7)
    for k, (p, q, sp, sq) in enumerate(sets):
        e = np.zeros(40)
        for t in range(8, 40):
            e[t] = x[t] - p * x[t - 1] - sp * x[t - 7] + p * sp * x[t - 8] - q * e[t - 1] - sq * e[t - 7] - q * sq * e[t - 8]
        assert np.allclose(found[:, k], e)


def test_seasonal_forecast_repeats_a_pure_week():
    week = np.array([5.0, 9, 7, 7, 8, 1, 0])
    assert np.allclose(arima.fit_arima(np.tile(week, 12), 7, season=7)["forecast"], week)


def test_holdout_of_each_model(spark, base):
    series = _series(base)
    rows = timeseries.forecast_accuracy_models(spark, base).collect()
    assert {(r.channel, r.model) for r in rows} == {(ch, m) for ch, y in series.items() if len(y) >= 9 for m in TS.HOLDOUT_MODELS}
    backtest = {r.channel: r for r in timeseries.forecast_backtest(spark, base).collect()}
    for r in rows:
        actual, forecast = np.array(r.actual), np.array(r.forecast)
        assert r.train_days == len(series[r.channel]) - 7 and np.array_equal(actual, series[r.channel][-7:]) and r.model_used == r.model
        assert np.isclose(r.mae, abs(actual - forecast).mean()) and np.isclose(r.rmse, np.sqrt(((actual - forecast) ** 2).mean()))
        assert np.isclose(r.direction_accuracy, (np.sign(np.diff(actual)) == np.sign(np.diff(forecast))).mean())
        steps = np.diff(forecast)
        if r.model == "holt_winters":
            assert np.allclose(steps, steps[0])
        if r.model == "arima":
            assert np.allclose(steps[1:] * steps[0], steps[:-1] * steps[1]) and abs(steps[1]) <= abs(steps[0]) + 1e-9
        if r.model == "ses":
            assert all(np.isclose(r[c], backtest[r.channel][c]) for c in ("mae", "mse", "rmse", "direction_accuracy"))


def test_smoothing_stands_in_for_short_series(spark):
    days = [("a", t, float(t % 3)) for t in range(10)] + [("b", t, 1.0) for t in range(8)]
    rows = TS.forecast_accuracy(spark.createDataFrame(days, "key string, t int, value double"), "key").collect()
    assert {(r.key, r.model, r.model_used) for r in rows} == {
        ("a", "arima", "ses"), ("a", "seasonal_arima", "ses"), ("a", "ses", "ses"), ("a", "holt_winters", "holt_winters")}
