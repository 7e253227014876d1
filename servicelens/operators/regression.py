"""Regression: simple and multiple least squares per segment, collinearity,
penalized logistic regression, residual diagnostics, influence and sample size.

Fits are reduced to per-segment cross-products (``functions.linalg``). Where
per-row quantities are needed (residuals, leverage), the small per-segment
coefficient and inverse tables are joined back to the rows on the segment key.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from servicelens.functions.distributions import Z_975, f_ppf, ncf_sf, p_t_two_sided, q_t
from servicelens.functions.exprs import epoch_micros
from servicelens.functions.frames import with_scalars
from servicelens.functions.linalg import complete_rows, gram, ols
from servicelens.functions.ranks import midranks, running_before
from servicelens.session import shared_dir

MINUTE_FEATURES = ["first_response_minutes", "resolution_minutes", "handling_minutes", "wait_minutes"]


def ols_simple(df: DataFrame, x: str, y: str, by: tuple = ("channel",)) -> DataFrame:
    """Slope and intercept with inference per segment, from Spark's regression aggregates."""
    by = list(by)
    pairs = complete_rows(df.select(*by, x, y), [x, y])
    for k in by:
        pairs = pairs.filter(F.col(k).isNotNull())
    g = pairs.groupBy(*by).agg(
        F.regr_count(y, x).alias("n"), F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"), F.regr_sxx(y, x).alias("sxx"),
        F.regr_syy(y, x).alias("syy"), F.regr_sxy(y, x).alias("sxy"), F.regr_avgx(y, x).alias("mx"),
        F.regr_r2(y, x).alias("r2"))
    g = g.filter((F.col("n") >= 3) & (F.col("sxx") > 0))
    n = F.col("n").cast("double")
    s2 = (F.col("syy") - F.col("slope") * F.col("sxy")) / (n - 2)
    g = g.withColumn("s2", F.greatest(s2, F.lit(0.0)))
    g = g.withColumn("slope_se", F.sqrt(F.col("s2") / F.col("sxx"))) \
        .withColumn("intercept_se", F.sqrt(F.col("s2") * (1 / n + F.col("mx") * F.col("mx") / F.col("sxx")))) \
        .withColumn("_crit", q_t(F.lit(0.975), (F.col("n") - 2).cast("double")))
    t_slope = F.try_divide("slope", "slope_se")  # a perfect fit has no standard error
    t_int = F.try_divide("intercept", "intercept_se")
    dfree = (F.col("n") - 2).cast("double")
    return g.select(
        *by, "n", "slope", "intercept", "slope_se", "intercept_se",
        p_t_two_sided(t_slope, dfree).alias("slope_p"), p_t_two_sided(t_int, dfree).alias("intercept_p"),
        (F.col("slope") - F.col("_crit") * F.col("slope_se")).alias("slope_ci_lower"),
        (F.col("slope") + F.col("_crit") * F.col("slope_se")).alias("slope_ci_upper"),
        "r2", (1 - (1 - F.col("r2")) * (n - 1) / (n - 2)).alias("adj_r2"),
        (F.signum("slope") * F.sqrt("r2")).alias("r"), (t_slope * t_slope).alias("f_stat"),
        F.sqrt("s2").alias("residual_sd"))


def _segment_rows(df: DataFrame, by: list[str], features: list[str], target: str) -> DataFrame:
    rows = complete_rows(df, features + [target])
    for k in by:
        rows = rows.filter(F.col(k).isNotNull())
    return rows


def ols_multiple(df: DataFrame, target: str = "csat", features=None, by: tuple = ("channel",),
                 min_n: int = 6) -> DataFrame:
    """One row per (segment, term) with coefficient inference and standardized betas."""
    by, features = list(by), list(features or MINUTE_FEATURES)
    fit = ols(_segment_rows(df, by, features, target), by, features, target).filter(F.col("n") >= min_n)
    terms = F.array(*[F.lit(t) for t in ["intercept"] + features])
    z = F.arrays_zip(terms.alias("term"), F.col("coef").alias("coef"), F.col("se").alias("se"),
                     F.col("t_stat").alias("t_stat"), F.col("p_value").alias("p_value"),
                     F.col("ci_lower").alias("ci_lower"), F.col("ci_upper").alias("ci_upper"),
                     F.col("std_beta").alias("std_beta"))
    return (fit.select(*by, "n", "r2", "f_stat", "f_p", F.explode(z).alias("z"))
            .select(*by, "z.term", "z.coef", "z.se", "z.t_stat", "z.p_value", "z.ci_lower", "z.ci_upper",
                    "z.std_beta", "n", "r2", "f_stat", "f_p"))


def vif(df: DataFrame, features=None, also_complete=("csat",)) -> DataFrame:
    """Variance inflation per feature: 1/(1 − R²) of each feature on the others,
    read off the inverse correlation matrix of one global Gram aggregate."""
    features = list(features or MINUTE_FEATURES)
    rows = complete_rows(df, features + list(also_complete))
    g = gram(rows, [], features[:-1], features[-1])
    schema = T.StructType([T.StructField("feature", T.StringType()), T.StructField("r2_other", T.DoubleType()),
                           T.StructField("vif", T.DoubleType()), T.StructField("high_vif", T.BooleanType())])

    def compute(batches):
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                k = len(features)
                cov = np.zeros((k, k))
                for i, a in enumerate(features):
                    for j in range(i, k):
                        cov[i, j] = cov[j, i] = rec[f"cov__{a}__{features[j]}"]
                sd = np.sqrt(np.diag(cov))
                corr = cov / np.outer(sd, sd)
                inv = np.linalg.pinv(corr)
                for i, name in enumerate(features):
                    v = float(inv[i, i])
                    r2 = 1 - 1 / v if v != 0 else None
                    vif_v = None if r2 is None or r2 >= 1 - 1e-12 else 1 / (1 - r2)
                    out.append({"feature": name, "r2_other": r2, "vif": vif_v,
                                "high_vif": bool(vif_v is not None and vif_v > 10)})
            yield pd.DataFrame(out, columns=["feature", "r2_other", "vif", "high_vif"])

    return g.mapInPandas(compute, schema)


def zscore(df: DataFrame, features: list[str]) -> DataFrame:
    """Standardize features with their mean and population sd (one global aggregate)."""
    stats = df.agg(*[F.avg(c).alias(f"_m_{c}") for c in features],
                   *[F.stddev_pop(c).alias(f"_s_{c}") for c in features])
    out = with_scalars(df, stats)
    for c in features:
        out = out.withColumn(f"z_{c}", F.coalesce(F.try_divide(F.col(c) - F.col(f"_m_{c}"), F.col(f"_s_{c}")), F.lit(0.0)))
    return out.drop(*[f"_m_{c}" for c in features], *[f"_s_{c}" for c in features])


def fit_penalized_logistic(rows: DataFrame, label: str, zfeatures: list[str]):
    """Minimize Σ log-loss + ½·Σβ² (intercept free) with MLlib: its objective is the
    mean loss + regParam·½‖β‖², so regParam = 1/n gives the same optimum."""
    n = rows.count()
    data = VectorAssembler(inputCols=zfeatures, outputCol="features").transform(rows)
    lr = LogisticRegression(featuresCol="features", labelCol=label, regParam=1.0 / max(n, 1),
                            elasticNetParam=0.0, standardization=False, fitIntercept=True,
                            maxIter=500, tol=1e-12)
    return lr.fit(data), data


def logistic_regression(df: DataFrame, target: str = "escalated",
                        features=("first_response_minutes", "handling_minutes", "wait_minutes")) -> DataFrame:
    """L2-penalized logistic regression on z-scored features with odds ratios, Wald
    intervals from (XᵀWX)⁻¹, and in-sample accuracy, AUC and event rate. Without both
    outcomes, every term has nulls but for the event rate."""
    features = list(features)
    rows = complete_rows(df.select(F.col(target).cast("double").alias("y"), *features), ["y"] + features)
    schema = T.StructType([T.StructField(c, T.StringType() if c == "term" else T.DoubleType())
                           for c in ("term", "coef", "odds_ratio", "se", "or_ci_lower", "or_ci_upper",
                                     "accuracy", "auc", "event_rate")])
    names = ["intercept"] + features
    rate = rows.agg(F.avg("y")).first()[0]
    if rate in (None, 0.0, 1.0):
        # With one outcome only there is nothing to tell apart.
        return df.sparkSession.createDataFrame([(name, *[None] * 7, rate) for name in names], schema)
    rows = zscore(rows, features)
    zf = [f"z_{c}" for c in features]
    model, data = fit_penalized_logistic(rows, "y", zf)
    scored = model.transform(data).withColumn("p", vector_to_array("probability")[1])
    w = F.col("p") * (1 - F.col("p"))
    cols = ["_one"] + zf
    sc = scored.withColumn("_one", F.lit(1.0))
    aggs = [F.sum(w * F.col(a) * F.col(b)).alias(f"h__{i}__{j}") for i, a in enumerate(cols)
            for j, b in enumerate(cols) if j >= i]
    hess = sc.agg(*aggs, F.avg("y").alias("event_rate"),
                  F.avg(((F.col("p") >= 0.5).cast("double") == F.col("y")).cast("double")).alias("accuracy"))
    counts = scored.groupBy("p").agg(F.count(F.lit(1)).alias("ties"), F.sum("y").alias("pos"))
    ranked = midranks(counts, "p")
    auc = ranked.agg(F.sum(F.col("midrank") * F.col("pos")).alias("rp"), F.sum("pos").alias("npos"),
                     F.sum("ties").alias("n")).select(
        ((F.col("rp") - F.col("npos") * (F.col("npos") + 1) / 2) / (F.col("npos") * (F.col("n") - F.col("npos"))))
        .alias("auc"))
    coef = [float(model.intercept)] + [float(c) for c in model.coefficients]
    k = len(cols)

    def finish(batches):
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                h = np.zeros((k, k))
                for i in range(k):
                    for j in range(i, k):
                        h[i, j] = h[j, i] = rec[f"h__{i}__{j}"]
                se = np.sqrt(np.diag(np.linalg.pinv(h)))
                for name, b, s in zip(names, coef, se):
                    out.append({"term": name, "coef": b, "odds_ratio": math.exp(b), "se": float(s),
                                "or_ci_lower": math.exp(b - Z_975 * s), "or_ci_upper": math.exp(b + Z_975 * s),
                                "accuracy": rec["accuracy"], "auc": rec["auc"], "event_rate": rec["event_rate"]})
            yield pd.DataFrame(out, columns=[f.name for f in schema.fields])

    return with_scalars(hess, auc).mapInPandas(finish, schema)


def residual_frame(df: DataFrame, by: list[str], features: list[str], target: str, keep: list[str]) -> tuple:
    """Rows with fitted value, residual and leverage from a per-segment OLS fit."""
    rows = _segment_rows(df, by, features, target)
    fit = ols(rows, by, features, target)
    joined = rows.join(fit.select(*by, "coef", "xtx_inv", "sse", "n", "df_resid"), by) if by else \
        with_scalars(rows, fit.select("coef", "xtx_inv", "sse", "n", "df_resid"))
    xs = [F.lit(1.0)] + [F.col(c) for c in features]
    fitted = sum((F.col("coef")[i] * x for i, x in enumerate(xs)), F.lit(0.0))
    k = len(xs)
    lev = sum((F.col("xtx_inv")[i * k + j] * xs[i] * xs[j] for i in range(k) for j in range(k)), F.lit(0.0))
    out = joined.select(*by, *keep, *features, F.col(target).alias("_y"), fitted.alias("fitted"),
                        (F.col(target) - fitted).alias("residual"), lev.alias("leverage"), "sse",
                        F.col("n").alias("_n"), "df_resid")
    return out, fit


def _cooks(p: int) -> Column:
    mse = F.try_divide(F.col("sse"), (F.col("_n") - p).cast("double"))
    h = F.col("leverage")
    return F.when(h < 1 - 1e-12, F.try_divide(F.col("residual") ** 2 * h, p * mse * (1 - h) ** 2))


def cooks_distance(df: DataFrame, target: str = "csat", features=None) -> DataFrame:
    """Per-row leverage and Cook's distance for one global fit; influential above 4/n."""
    features = list(features or MINUTE_FEATURES)
    res, _ = residual_frame(df, [], features, target, ["ticket_id", "updated_at"])
    p = len(features) + 1
    cd = _cooks(p)
    return res.select("ticket_id", "updated_at", "residual", "leverage", cd.alias("cooks_d"),
                      F.coalesce(cd > 4.0 / F.col("_n"), F.lit(False)).alias("influential"))


def _positions(df: DataFrame, by: list[str], order: list[str]) -> DataFrame:
    """0-based position of each row in (order…) within its segment."""
    return running_before(df.withColumn("_one", F.lit(1)), order[0], ["_one"], order[1:], by) \
        .withColumnRenamed("_one_before", "_pos").drop("_one")


def regression_diagnostics(df: DataFrame, target: str = "csat", features=None, by: tuple = ("channel",),
                           order=("created_at", "ticket_id", "updated_at"),
                           checkpoint_residuals: bool = True) -> DataFrame:
    """Residual diagnostics per segment of the OLS fit of ``target`` on ``features``.

    Durbin-Watson needs each residual's predecessor in time: rows are numbered
    within their segment by a range-partitioned running count and joined to
    the row numbered one lower, instead of a lag window over a whole segment.
    Goldfeld-Quandt splits each segment at floor(n/2) by fitted value the same way.
    """
    by, features = list(by), list(features or MINUTE_FEATURES)
    keep = [o for o in order]
    res, fit = residual_frame(df, by, features, target, keep)
    p = len(features) + 1
    res = res.withColumn("_cooks", _cooks(p))
    if checkpoint_residuals:
        # Five branches read the residuals; a reliable checkpoint in the shared folder
        # computes the scan, join and fit once and cuts their lineage.
        shared_dir(res.sparkSession)
        res = res.checkpoint(eager=True)
    ordered = res.withColumn("_t", epoch_micros(F.col(order[0])).cast("double"))
    kinds = dict(ordered.dtypes)
    for o in order[1:]:
        key = epoch_micros(F.col(o)) if kinds[o].startswith("timestamp") else F.col(o).cast("long")
        ordered = ordered.withColumn(f"_k_{o}", F.coalesce(key, F.lit(-(1 << 62))))
    pos = _positions(ordered, by, ["_t"] + [f"_k_{o}" for o in order[1:]] + ["residual"])
    prev = pos.select(*by, (F.col("_pos") + 1).alias("_pos"), F.col("residual").alias("_prev"))
    dw = pos.join(prev, by + ["_pos"], "left").groupBy(*by).agg(
        F.sum((F.col("residual") - F.col("_prev")) ** 2).alias("_num"),
        F.sum(F.col("residual") ** 2).alias("_den"))
    gq_pos = _positions(res, by, ["fitted", "residual"])
    half = F.floor(F.col("_n") / 2)
    gq = gq_pos.groupBy(*by).agg(F.var_pop(F.when(F.col("_pos") >= half, F.col("residual"))).alias("_up"),
                                 F.var_pop(F.when(F.col("_pos") < half, F.col("residual"))).alias("_lo"))
    bp_rows = res.select(*by, *features, (F.col("residual") ** 2).alias("_e2"))
    bp = ols(bp_rows, by, features, "_e2").select(*by, F.col("r2").alias("_bp_r2"))
    mom = res.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg("residual").alias("residual_mean"),
        F.stddev_samp("residual").alias("residual_sd"), F.skewness("residual").alias("skewness"),
        F.kurtosis("residual").alias("kurtosis"),
        F.first("_n").alias("_n"))
    out = mom.join(dw, by).join(gq, by).join(bp, by)
    outliers = res.join(mom.select(*by, "residual_sd"), by).groupBy(*by).agg(
        F.count_if(F.abs(F.try_divide(F.col("residual"), F.col("residual_sd"))) > 2.5).alias("n_outliers"),
        F.count_if(F.col("_cooks") > F.try_divide(F.lit(4.0), F.col("_n").cast("double"))).alias("n_influential"))
    out = out.join(outliers, by)
    n = F.col("n").cast("double")
    return out.select(
        *by, "n", "residual_mean", "residual_sd", "skewness", "kurtosis",
        (n * (F.col("skewness") ** 2 / 6 + F.col("kurtosis") ** 2 / 24)).alias("jarque_bera"),
        F.try_divide(F.col("_num"), F.col("_den")).alias("durbin_watson"), (n * F.col("_bp_r2")).alias("bp_lm"),
        F.when(F.col("_lo") > 0, F.try_divide(F.col("_up"), F.col("_lo"))).alias("gq_ratio"), "n_outliers",
        "n_influential")


def segment_regression_power(df: DataFrame, target: str = "csat", features=None, by: tuple = ("channel",),
                             power: float = 0.80, alpha: float = 0.05, n_max: int = 100000) -> DataFrame:
    """Smallest n on a 10 %-growth grid at which the regression F test reaches the
    target power, with f² = R²/(1 − R²) measured per segment."""
    by, features = list(by), list(features or MINUTE_FEATURES)
    fit = ols(_segment_rows(df, by, features, target), by, features, target).select(*by, "r2")
    p = len(features)
    key_fields = [f for f in fit.schema.fields if f.name in by]
    schema = T.StructType(key_fields + [T.StructField("r2", T.DoubleType()), T.StructField("f2", T.DoubleType()),
                                        T.StructField("required_n", T.LongType()),
                                        T.StructField("achieved_power", T.DoubleType())])

    def search(batches):
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                r2 = rec["r2"]
                row = {b: rec[b] for b in by}
                row.update({"r2": r2, "f2": None, "required_n": None, "achieved_power": None})
                if r2 is not None and not math.isnan(r2) and r2 < 1:
                    f2 = r2 / (1 - r2)
                    row["f2"] = f2
                    n = p + 2
                    while n < n_max:
                        d2 = n - p - 1
                        if d2 >= 1:
                            crit = f_ppf(1 - alpha, p, d2)
                            pw = ncf_sf(crit, p, d2, n * f2)
                            if pw >= power:
                                row["required_n"], row["achieved_power"] = n, pw
                                break
                        n += max(1, int(0.1 * n))
                out.append(row)
            yield pd.DataFrame(out, columns=[f.name for f in schema.fields])

    return fit.mapInPandas(search, schema)
