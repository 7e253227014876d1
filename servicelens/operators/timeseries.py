"""Daily series profiling and forecasting, for many keyed series at once.

Raw rows are first aggregated by Spark into one count per (key, day); the
series are then put on a complete calendar grid. Everything after that works
on series rows, whose number is bounded by the calendar span per key, not by
the data volume: windows are partitioned by series key, sequential recurrences
(smoothing, thinning) fold each key's sorted array with ``aggregate``, and
fitted models (ARIMA, Holt-Winters) run once per series in ``applyInPandas``.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from servicelens.functions.arima import fit_arima
from servicelens.functions.distributions import Z_975
from servicelens.functions.exprs import weekday_name


def daily_counts(tickets: DataFrame, key: str = "channel", time_col: str = "created_at") -> DataFrame:
    """Rows per (key, day) for non-null keys, days with at least one row only."""
    return (tickets.filter(F.col(key).isNotNull())
            .groupBy(F.col(key).alias("key"), F.to_date(time_col).alias("date"))
            .agg(F.count(F.lit(1)).cast("double").alias("raw")))


def calendar_grid(raw: DataFrame) -> DataFrame:
    """Every calendar day from each key's first to last day, with the raw value or NULL
    and the 0-based position ``t``."""
    span = raw.groupBy("key").agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    grid = span.select("key", "_first", F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 DAY")))
                       .alias("date"))
    return (grid.join(raw, ["key", "date"], "left")
            .select("key", "date", F.datediff("date", "_first").alias("t"), "raw"))


def zero_filled(tickets: DataFrame, key: str = "channel") -> DataFrame:
    """Daily counts with missing days as 0: (key, date, t, value)."""
    return calendar_grid(daily_counts(tickets, key)).select(
        "key", "date", "t", F.coalesce("raw", F.lit(0.0)).alias("value"))


def regularize_series(tickets: DataFrame, key: str = "channel") -> DataFrame:
    """Complete daily grid per key, missing days filled forward, then backward."""
    g = calendar_grid(daily_counts(tickets, key))
    w = Window.partitionBy("key").orderBy("t")
    fwd = F.last("raw", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    bwd = F.first("raw", ignorenulls=True).over(w.rowsBetween(0, Window.unboundedFollowing))
    return g.select(F.col("key").alias(key), "date", F.coalesce(fwd, bwd).alias("value"),
                    F.col("raw").isNull().alias("filled"))


#: Last day of a date's period, and the step from one period's first day to the next.
PERIODS = {
    "W": (lambda day: F.next_day(F.date_sub(day, 1), "Sunday"), "INTERVAL 7 DAYS"),
    "M": (F.last_day, "INTERVAL 1 MONTH"),
}


def period_series(tickets: DataFrame, key: str = "channel", time_col: str = "created_at", freqs: tuple = ("W", "M")) -> DataFrame:
    """Rows per period of each key, without gaps from its first to its last row.

    freqs: 'W' for weeks that end on Sunday, 'M' for calendar months. A period without rows takes
    the value of the one before and is marked as filled, so unfilled values add up to the key's
    rows. Rows with a null key are left out.
    """
    days = daily_counts(tickets, key, time_col).where(F.col("date").isNotNull())
    tables = []
    for freq in freqs:
        end, step = PERIODS[freq]
        counts = days.groupBy("key", end("date").alias("period_end")).agg(F.sum("raw").alias("raw"))
        # Months are stepped through by their first days, as their last days differ.
        start = (lambda c: F.trunc(c, "month")) if freq == "M" else (lambda c: c)
        grid = counts.groupBy("key").agg(F.explode(F.sequence(start(F.min("period_end")), start(F.max("period_end")), F.expr(step))).alias("day"))
        tables.append(grid.select("key", end("day").alias("period_end")).join(counts, ["key", "period_end"], "left").withColumn("freq", F.lit(freq)))
    series = reduce(DataFrame.unionByName, tables)
    before = Window.partitionBy("key", "freq").orderBy("period_end")
    return series.select(F.col("key").alias(key), "freq", "period_end", F.last("raw", ignorenulls=True).over(before).alias("value"), F.col("raw").isNull().alias("filled"))


def detect_trend(series: DataFrame, key: str = "channel") -> DataFrame:
    """OLS slope of value on position, fit, direction, strength and moving-average change."""
    g = series.groupBy("key").agg(
        F.count(F.lit(1)).alias("days"), F.regr_slope("value", "t").alias("slope"),
        F.regr_r2("value", "t").alias("r2"), F.max("t").alias("_tmax"),
        F.avg(F.when(F.col("t") < 7, F.col("value"))).alias("_first7"),
        F.collect_list(F.struct("t", "value")).alias("_pts"))
    last7 = F.aggregate(F.filter("_pts", lambda p: p["t"] > F.col("_tmax") - 7), F.lit(0.0),
                        lambda acc, p: acc + p["value"]) / 7.0
    slope = F.when(F.col("days") >= 2, F.col("slope"))
    r2 = F.when(F.col("days") >= 2, F.col("r2"))
    return g.select(
        F.col("key").alias(key), "days", slope.alias("slope"), r2.alias("r2"),
        F.when(F.abs(slope) < 0.01, "Stable").when(slope > 0, "Increasing").when(slope < 0, "Decreasing")
        .alias("direction"),
        F.when(r2 < 0.3, "Weak").when(r2 < 0.7, "Moderate").when(r2.isNotNull(), "Strong").alias("strength"),
        (7 * slope).alias("weekly_change"), (30 * slope).alias("monthly_change"),
        F.when((F.col("days") >= 7) & (F.col("_first7") != 0),
               100.0 * (last7 - F.col("_first7")) / F.col("_first7")).alias("ma_change_pct"))


def _decompose(series: DataFrame, period: int = 7, min_days: int = 14) -> DataFrame:
    """Centred moving-average trend, per-phase seasonal means and residuals."""
    n = series.groupBy("key").agg(F.count(F.lit(1)).alias("_n"))
    s = series.join(n.filter(F.col("_n") >= min_days), "key")
    w = Window.partitionBy("key").orderBy("t")
    half_lo, half_hi = -(period // 2), (period - 1) // 2
    centred = F.when(F.count("value").over(w.rowsBetween(half_lo, half_hi)) == period,
                     F.avg("value").over(w.rowsBetween(half_lo, half_hi)))
    # The centred mean is followed by a trailing 2-mean (a 2×m filter for even m,
    # applied the same way for odd m).
    s = s.withColumn("_c", centred).withColumn("_trend", (F.lag("_c").over(w) + F.col("_c")) / 2)
    s = s.withColumn("_phase", F.col("t") % period)
    seasonal = s.filter(F.col("_trend").isNotNull()).groupBy("key", "_phase").agg(
        F.avg(F.col("value") - F.col("_trend")).alias("seasonal"))
    s = s.join(seasonal, ["key", "_phase"], "left")
    return s.withColumn("_resid", F.when(F.col("_trend").isNotNull(),
                                         F.col("value") - F.col("_trend") - F.col("seasonal")))


def seasonal_decompose(series: DataFrame, key: str = "channel", period: int = 7) -> DataFrame:
    """Additive decomposition per key; edge positions take the nearest trend value."""
    d = _decompose(series, period)
    w = Window.partitionBy("key").orderBy("t")
    first_trend = F.first("_trend", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding,
                                                                         Window.unboundedFollowing))
    last_trend = F.last("_trend", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding,
                                                                       Window.unboundedFollowing))
    before = F.last("_trend", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    trend = F.coalesce(F.col("_trend"), F.when(before.isNull(), first_trend).otherwise(last_trend))
    return d.select(F.col("key").alias(key), "date", "value", trend.alias("trend"), "seasonal",
                    F.coalesce(F.col("_resid"), F.lit(0.0)).alias("residual"))


def detect_seasonality(series: DataFrame, key: str = "channel", period: int = 7, min_days: int = 28) -> DataFrame:
    """Seasonal strength 1 − Var(R)/Var(S + R) over positions with a centred trend,
    with peak and trough weekdays."""
    days = series.groupBy("key").agg(F.count(F.lit(1)).alias("days"))
    d = _decompose(series, period).filter(F.col("_trend").isNotNull())
    stats = d.groupBy("key").agg(
        F.var_pop("_resid").alias("_vr"), F.var_pop(F.col("seasonal") + F.col("_resid")).alias("_vsr"))
    phases = d.groupBy("key", "_phase").agg(F.first("seasonal").alias("seasonal"),
                                            F.min(F.weekday("date")).alias("_wd"))
    peaks = phases.groupBy("key").agg(
        F.min_by("_wd", F.struct(-F.col("seasonal"), F.col("_wd"))).alias("_peak"),
        F.min_by("_wd", F.struct(F.col("seasonal"), F.col("_wd"))).alias("_trough"))
    out = days.join(stats, "key", "left").join(peaks, "key", "left")
    ok = F.col("days") >= min_days
    strength = F.when(ok & (F.col("_vsr") > 0), F.greatest(F.lit(0.0), 1 - F.col("_vr") / F.col("_vsr")))
    return out.select(
        F.col("key").alias(key), "days", strength.alias("strength"), (strength > 0.1).alias("present"),
        F.when(strength < 0.3, "Weak").when(strength < 0.6, "Moderate").when(strength.isNotNull(), "Strong")
        .alias("band"),
        F.when(ok, weekday_name(F.col("_peak"))).alias("peak_day"),
        F.when(ok, weekday_name(F.col("_trough"))).alias("trough_day"))


def _ses_fold(points: Column, alpha: float) -> Column:
    """Fold a sorted array of (t, value) into (level, n, Σe, Σe²) with
    s₀ = y₀, sₜ = α·yₜ + (1 − α)·sₜ₋₁ and errors eₜ = yₜ − sₜ."""
    init = F.struct(F.lit(None).cast("double").alias("s"), F.lit(0).alias("n"),
                    F.lit(0.0).alias("se"), F.lit(0.0).alias("se2"))

    def step(acc, p):
        y = p["value"]
        s = F.when(acc["s"].isNull(), y).otherwise(alpha * y + (1 - alpha) * acc["s"])
        e = y - s
        return F.struct(s.alias("s"), (acc["n"] + 1).alias("n"), (acc["se"] + e).alias("se"),
                        (acc["se2"] + e * e).alias("se2"))

    return F.aggregate(points, init, step)


def _sorted_points(series: DataFrame) -> DataFrame:
    return series.groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct("t", "value"))).alias("_pts"), F.max("date").alias("_last"))


def forecast_ses(series: DataFrame, key: str = "channel", alpha: float = 0.3, horizon: int = 7) -> DataFrame:
    """Flat simple-smoothing forecast with bands widening as √h."""
    g = _sorted_points(series).withColumn("_f", _ses_fold(F.col("_pts"), alpha))
    n = F.col("_f.n").cast("double")
    sigma = F.sqrt(F.greatest(F.col("_f.se2") / n - (F.col("_f.se") / n) ** 2, F.lit(0.0)))
    g = g.select("key", "_last", F.col("_f.s").alias("forecast"), sigma.alias("_sigma"),
                 F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    half = Z_975 * F.col("_sigma") * F.sqrt(F.col("h").cast("double"))
    return g.select(F.col("key").alias(key), F.col("h").cast("int"), F.date_add("_last", F.col("h")).alias("date"),
                    "forecast", (F.col("forecast") - half).alias("lower"), (F.col("forecast") + half).alias("upper"))


def with_scores(tests: DataFrame) -> DataFrame:
    """Error measures of the array column ``forecast`` against ``actual``: mae, mse, rmse, mape (NULL if
    an actual value is 0), the share of days whose change has the forecast sign, and a grade by mape."""
    days = F.size("actual").cast("double")
    total = lambda column: F.aggregate(column, F.lit(0.0), lambda a, e: a + e)
    changes = lambda c: F.transform(F.sequence(F.lit(2), F.size(c)), lambda i: F.signum(F.element_at(c, i) - F.element_at(c, i - 1)))
    error = F.zip_with("actual", "forecast", lambda a, f: a - f)
    share = F.zip_with("actual", "forecast", lambda a, f: F.abs(a - f) / F.when(a != 0, a))
    same = F.zip_with(changes("actual"), changes("forecast"), lambda a, f: (a == f).cast("double"))
    out = tests.withColumns({"mae": total(F.transform(error, F.abs)) / days, "mse": total(F.transform(error, lambda e: e * e)) / days,
                             "mape": 100.0 * total(share) / days, "direction_accuracy": total(same) / (days - 1)})
    grade = (F.when(F.col("mape") < 10, "Excellent").when(F.col("mape") < 20, "Good")
             .when(F.col("mape") < 30, "Fair").when(F.col("mape").isNotNull(), "Poor"))
    return out.withColumn("rmse", F.sqrt("mse")).withColumn("grade", grade)


SCORES = ["mae", "mse", "rmse", "mape", "direction_accuracy", "grade"]


def forecast_backtest(series: DataFrame, key: str = "channel", alpha: float = 0.3, test_days: int = 7,
                      min_days: int = 9) -> DataFrame:
    """Hold out the last ``test_days`` days, forecast them flat from the training fit,
    and score the errors."""
    g = _sorted_points(series).withColumn("_n", F.size("_pts")).filter(F.col("_n") >= min_days)
    train = F.slice("_pts", 1, F.col("_n") - test_days)
    test = F.slice("_pts", F.col("_n") - test_days + 1, test_days)
    tests = g.select(F.col("key").alias(key), F.transform(test, lambda p: p["value"]).alias("actual"),
                     F.array_repeat(_ses_fold(train, alpha)["s"], test_days).alias("forecast"))
    return with_scores(tests).select(key, *SCORES)


#: Forecasts without a constant, each a function of (training values, days to forecast).
HOLDOUT_MODELS = {
    "arima": lambda y, days: fit_arima(y, days),
    "seasonal_arima": lambda y, days: fit_arima(y, days, season=7),
    "holt_winters": lambda y, days: fit_holt_winters(y, days, seasonal=False),
    "ses": lambda y, days: fit_ses(y, days),
}


def forecast_accuracy(series: DataFrame, key: str = "channel", test_days: int = 7, min_days: int = 9) -> DataFrame:
    """Fit each of HOLDOUT_MODELS to all but the last ``test_days`` days and score it on these days.

    One row per key and model, with the training days, the test days' values and their forecasts.
    Where too few days make a fit impossible, simple smoothing stands in and ``model_used`` says so.
    Keys with fewer than ``min_days`` days are left out. Each fit is a task of its own.
    """

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        y = pdf.sort_values("t")["value"].to_numpy(float)
        train, model = y[:-test_days], pdf["model"].iloc[0]
        used = model
        try:
            found = HOLDOUT_MODELS[model](train, test_days)
        except ValueError:
            used, found = "ses", HOLDOUT_MODELS["ses"](train, test_days)
        return pd.DataFrame({"key": pdf["key"].iloc[:1], "model": model, "model_used": used, "train_days": len(train),
                             "actual": [y[-test_days:].tolist()], "forecast": [list(map(float, found["forecast"]))]})

    enough = series.groupBy("key").count().where(F.col("count") >= min_days).select("key")
    each = series.join(enough, "key").select("key", "t", "value", F.explode(F.array(*map(F.lit, HOLDOUT_MODELS))).alias("model"))
    tests = each.groupBy("key", "model").applyInPandas(
        fit, "key string, model string, model_used string, train_days long, actual array<double>, forecast array<double>")
    return with_scores(tests).select(F.col("key").alias(key), "model", "model_used", "train_days", "actual", "forecast", *SCORES)


def detect_anomalies(series: DataFrame, key: str = "channel", threshold: float = 3.0) -> DataFrame:
    """Days more than ``threshold`` sample standard deviations from the key's mean."""
    w = Window.partitionBy("key")
    s = series.withColumn("_m", F.avg("value").over(w)).withColumn("_sd", F.stddev_samp("value").over(w)) \
        .withColumn("days", F.count(F.lit(1)).over(w))
    s = s.withColumn("z", F.when(F.col("_sd") > 0, (F.col("value") - F.col("_m")) / F.col("_sd")))
    hits = s.filter(F.abs("z") > threshold)
    hits = hits.withColumn("n_anomalies", F.count(F.lit(1)).over(w))
    return hits.select(F.col("key").alias(key), "date", "value", "z", "n_anomalies",
                       (F.col("n_anomalies") / F.col("days")).alias("anomaly_rate"))


def detect_change_points(series: DataFrame, key: str = "channel", min_length: int = 5,
                         factor: float = 1.5) -> DataFrame:
    """CUSUM extremes away from the ends, thinned greedily to ``min_length`` apart."""
    w = Window.partitionBy("key")
    wo = w.orderBy("t")
    s = series.withColumn("_m", F.avg("value").over(w)).withColumn("_sd", F.stddev_pop("value").over(w)) \
        .withColumn("_n", F.count(F.lit(1)).over(w))
    s = s.withColumn("cusum", F.sum(F.col("value") - F.col("_m")).over(wo.rowsBetween(Window.unboundedPreceding, 0)))
    prev, nxt = F.lag("cusum").over(wo), F.lead("cusum").over(wo)
    lim = factor * F.col("_sd")
    kind = (F.when((F.col("cusum") > prev) & (F.col("cusum") > nxt) & (F.col("cusum") > lim), "peak")
            .when((F.col("cusum") < prev) & (F.col("cusum") < nxt) & (F.col("cusum") < -lim), "trough"))
    cand = s.withColumn("kind", kind).filter(
        F.col("kind").isNotNull() & (F.col("t") >= min_length) & (F.col("t") <= F.col("_n") - 1 - min_length))
    arr = cand.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("t", "date", "cusum", "kind"))).alias("_c"))
    init = F.struct(F.lit(-(1 << 30)).alias("last"), F.array().cast(
        "array<struct<t:int,date:date,cusum:double,kind:string>>").alias("kept"))
    kept = F.aggregate("_c", init, lambda acc, c: F.when(
        c["t"] - acc["last"] >= min_length,
        F.struct(c["t"].alias("last"), F.concat(acc["kept"], F.array(c)).alias("kept"))).otherwise(acc))
    return (arr.select("key", F.explode(kept["kept"]).alias("p"))
            .select(F.col("key").alias(key), "p.date", "p.cusum", "p.kind"))


# --- fitted forecasts, one series per applyInPandas call ---------------------

def _smooth(y: np.ndarray, alpha: np.ndarray, beta: np.ndarray, gamma: np.ndarray, m: int, seasonal: bool):
    """Level, trend and season after the series and all one-step errors, for many parameter sets at once."""
    level, trend = np.full(len(alpha), y[0]), np.full(len(alpha), y[1] - y[0])
    season = np.repeat(y[:m, None] - y[:m].mean(), len(alpha), axis=1) if seasonal else np.zeros((m, len(alpha)))
    errors = np.zeros((len(y) - 1, len(alpha)))
    for t in range(1, len(y)):
        s, before = season[t % m].copy(), level
        errors[t - 1] = y[t] - (level + trend + s)
        level = alpha * (y[t] - s) + (1 - alpha) * (level + trend)
        trend = beta * (level - before) + (1 - beta) * trend
        if seasonal:
            season[t % m] = gamma * (y[t] - level) + (1 - gamma) * s
    return level, trend, season, errors


def fit_holt_winters(y: np.ndarray, horizon: int = 7, seasonal: bool = True, m: int = 7) -> dict:
    """Additive Holt(-Winters) smoothing with parameters chosen by grid search on squared error."""
    if len(y) < 3:
        raise ValueError("a level and a trend need at least three values")
    seasonal = seasonal and len(y) >= 2 * m
    grid = np.linspace(0.05, 0.95, 10)
    sets = np.stack(np.meshgrid(grid, [0.01, 0.05, 0.1, 0.2, 0.3], grid if seasonal else [0.0], indexing="ij")).reshape(3, -1)
    level, trend, season, errs = _smooth(np.asarray(y, dtype=float), *sets, m, seasonal)
    sums = (errs**2).sum(axis=0)
    k = int(np.argmin(sums))
    sse, (a, b, g), n = float(sums[k]), sets[:, k], len(y)
    fc = [float(level[k] + h * trend[k] + season[(n - 1 + h) % m, k]) for h in range(1, horizon + 1)]
    size, s2 = 3 + seasonal, max(sse / (n - 1), 1e-12)
    return {"forecast": fc, "sigma": float(np.std(errs[:, k])), "aic": (n - 1) * math.log(s2) + 2 * size,
            "bic": (n - 1) * math.log(s2) + size * math.log(n - 1), "params": f"alpha={a:.2f},beta={b:.2f},gamma={g:.2f}"}


def fit_ses(y: np.ndarray, horizon: int = 7, alpha: float = 0.3) -> dict:
    s = y[0]
    errs = [0.0]
    for v in y[1:]:
        s = alpha * v + (1 - alpha) * s
        errs.append(v - s)
    return {"forecast": [s] * horizon, "sigma": float(np.std(errs)), "aic": None, "bic": None,
            "params": f"alpha={alpha}"}


FORECAST_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("h", T.IntegerType()), T.StructField("date", T.DateType()),
    T.StructField("model", T.StringType()), T.StructField("forecast", T.DoubleType()),
    T.StructField("lower", T.DoubleType()), T.StructField("upper", T.DoubleType()),
    T.StructField("aic", T.DoubleType()), T.StructField("bic", T.DoubleType()),
    T.StructField("params", T.StringType())])


def _forecast_frame(key, last_date, model, fit, horizon, widen) -> pd.DataFrame:
    rows = []
    for h, f in enumerate(fit["forecast"], start=1):
        half = Z_975 * fit["sigma"] * (math.sqrt(h) if widen else 1.0)
        rows.append({"key": key, "h": h, "date": last_date + pd.Timedelta(days=h), "model": model,
                     "forecast": float(f), "lower": float(f - half), "upper": float(f + half),
                     "aic": fit["aic"], "bic": fit["bic"], "params": fit["params"]})
    return pd.DataFrame(rows, columns=[f.name for f in FORECAST_SCHEMA.fields])


def fitted_forecast(series: DataFrame, key: str, model: str, horizon: int = 7) -> DataFrame:
    """Fit ``model`` ('arima', 'seasonal_arima', 'holt_winters' or 'auto' with a 'model' column chosen per
    key) to each series and forecast ``horizon`` days. Where a fit is impossible,
    simple smoothing stands in; the model used is reported."""

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("t")
        y = pdf["value"].to_numpy(float)
        k, last = pdf["key"].iloc[0], pd.Timestamp(pdf["date"].iloc[-1])
        choice = pdf["choice"].iloc[0] if "choice" in pdf.columns else model
        try:
            if choice == "arima":
                return _forecast_frame(k, last, "arima(1,1,1)", fit_arima(y, horizon, drift=True), horizon, True)
            if choice == "seasonal_arima":
                return _forecast_frame(k, last, "arima(1,1,1)(1,1,1)", fit_arima(y, horizon, season=7), horizon, True)
            return _forecast_frame(k, last, "holt_winters", fit_holt_winters(y, horizon), horizon, False)
        except (ValueError, FloatingPointError, np.linalg.LinAlgError):
            return _forecast_frame(k, last, "ses", fit_ses(y, horizon), horizon, True)

    cols = ["key", "date", "t", "value"] + (["choice"] if "choice" in series.columns else [])
    out = series.select(*cols).groupBy("key").applyInPandas(fit, FORECAST_SCHEMA)
    return out.withColumnRenamed("key", key)


def forecast_metrics(series: DataFrame, key: str = "channel", horizon: int = 7) -> DataFrame:
    """Profile each series (trend, weekly seasonality, anomalies), choose Holt-Winters
    when seasonality is present and ARIMA otherwise, and forecast ``horizon`` days."""
    trend = detect_trend(series, "key").select("key", "direction", "slope")
    season = detect_seasonality(series, "key").select("key", "present", "strength")
    anomalies = detect_anomalies(series, "key").groupBy("key").agg(F.count(F.lit(1)).alias("n_anomalies"))
    profile = trend.join(season, "key", "left").join(anomalies, "key", "left") \
        .withColumn("choice", F.when(F.coalesce("present", F.lit(False)), "holt_winters").otherwise("arima"))
    fc = fitted_forecast(series.join(profile.select("key", "choice"), "key"), "key", "auto", horizon)
    w = Window.partitionBy("key")
    first = F.first(F.when(F.col("h") == 1, F.col("forecast")), ignorenulls=True).over(w)
    lastf = F.first(F.when(F.col("h") == horizon, F.col("forecast")), ignorenulls=True).over(w)
    fc = fc.withColumn("forecast_change_pct", F.when(first != 0, 100.0 * (lastf - first) / first))
    return fc.join(profile.drop("choice"), "key").select(
        F.col("key").alias(key), "h", "date", "model", "forecast", "lower", "upper", "forecast_change_pct",
        F.col("direction").alias("trend_direction"), F.col("slope").alias("trend_slope"),
        F.col("present").alias("seasonal"), F.col("strength").alias("seasonal_strength"),
        F.coalesce("n_anomalies", F.lit(0)).alias("n_anomalies"))



# --- reference SQL (DuckDB), used as tests --------------------------------

_RAW_SQL = """SELECT channel, CAST(created_at AS DATE) AS date, count(*)::DOUBLE AS raw FROM helpdesk_tickets
  WHERE channel IS NOT NULL GROUP BY 1, 2"""
_GRID_SQL = f"""WITH raw AS ({_RAW_SQL}),
span AS (SELECT channel, min(date) AS d0, max(date) AS d1 FROM raw GROUP BY 1),
grid AS (SELECT channel, d0, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS date FROM span)
SELECT grid.channel, grid.date, date_diff('day', d0, grid.date) AS t, raw.raw FROM grid
  LEFT JOIN raw ON raw.channel = grid.channel AND raw.date = grid.date"""

REGULARIZE_SERIES_SQL = f"""
WITH g AS ({_GRID_SQL})
SELECT channel, date, COALESCE(last_value(raw IGNORE NULLS) OVER (PARTITION BY channel ORDER BY t
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
  first_value(raw IGNORE NULLS) OVER (PARTITION BY channel ORDER BY t ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
  AS value, raw IS NULL AS filled FROM g
"""

_SERIES_SQL = f"WITH g AS ({_GRID_SQL}) SELECT channel, date, t, COALESCE(raw, 0.0) AS value FROM g"

DETECT_TREND_SQL = f"""
WITH s AS ({_SERIES_SQL}),
a AS (SELECT channel, count(*) AS days, regr_slope(value, t) AS slope, regr_r2(value, t) AS r2, max(t) AS tmax,
        avg(value) FILTER (WHERE t < 7) AS f7 FROM s GROUP BY 1),
l AS (SELECT s.channel, avg(value) AS l7 FROM s JOIN a USING (channel) WHERE t > tmax - 7 GROUP BY 1)
SELECT channel, days, CASE WHEN days >= 2 THEN slope END AS slope, CASE WHEN days >= 2 THEN r2 END AS r2,
  CASE WHEN abs(slope) < 0.01 THEN 'Stable' WHEN slope > 0 THEN 'Increasing' WHEN slope < 0 THEN 'Decreasing' END AS direction,
  CASE WHEN r2 < 0.3 THEN 'Weak' WHEN r2 < 0.7 THEN 'Moderate' WHEN r2 IS NOT NULL THEN 'Strong' END AS strength,
  7 * slope AS weekly_change, 30 * slope AS monthly_change,
  CASE WHEN days >= 7 AND f7 <> 0 THEN 100 * (l7 - f7) / f7 END AS ma_change_pct
FROM a JOIN l USING (channel)
"""

DETECT_ANOMALIES_SQL = f"""
WITH s AS ({_SERIES_SQL}),
z AS (SELECT *, (value - avg(value) OVER (PARTITION BY channel)) / stddev_samp(value) OVER (PARTITION BY channel) AS z,
        count(*) OVER (PARTITION BY channel) AS days FROM s),
h AS (SELECT * FROM z WHERE abs(z) > 3)
SELECT channel, date, value, z, count(*) OVER (PARTITION BY channel) AS n_anomalies,
  count(*) OVER (PARTITION BY channel)::DOUBLE / days AS anomaly_rate FROM h
"""

PERIOD_SERIES_SQL = """
WITH days AS (SELECT channel, CAST(created_at AS DATE) AS d FROM helpdesk_tickets WHERE channel IS NOT NULL AND created_at IS NOT NULL),
ends AS (SELECT channel, 'W' AS freq, d + CAST((7 - isodow(d)) AS INTEGER) AS period_end FROM days UNION ALL SELECT channel, 'M', last_day(d) FROM days),
raw AS (SELECT channel, freq, period_end, count(*)::DOUBLE AS n FROM ends GROUP BY ALL),
span AS (SELECT channel, freq, min(period_end) AS a, max(period_end) AS b FROM raw GROUP BY ALL),
grid AS (SELECT channel, freq, CAST(unnest(generate_series(a, b, INTERVAL 7 DAY)) AS DATE) AS period_end FROM span WHERE freq = 'W'
  UNION ALL SELECT channel, freq, last_day(CAST(unnest(generate_series(date_trunc('month', a), b, INTERVAL 1 MONTH)) AS DATE)) FROM span WHERE freq = 'M')
SELECT channel, freq, period_end, last_value(n IGNORE NULLS) OVER (PARTITION BY channel, freq ORDER BY period_end) AS value, n IS NULL AS filled
FROM grid LEFT JOIN raw USING (channel, freq, period_end)
"""
