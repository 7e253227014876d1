"""Descriptive statistics and hypothesis tests over ticket measures.

Moment-based tests reduce each group to (n, mean, variance) with one grouped
aggregate; rank-based tests work on distinct values with their counts
(``functions.ranks``), never sorting raw rows globally. Every test answers all
segments at once; p-values are applied to the one-row-per-segment results.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from servicelens.functions.distributions import (
    Z_975, norm_cdf_col, norm_ppf_col, p_chi2, p_f, p_kolmogorov, p_norm_two_sided,
    p_norm_upper, p_t_two_sided,
)
from servicelens.functions.exprs import nan_to_null, safe_corr
from servicelens.functions.frames import long_from_wide_structs, with_scalars
from servicelens.functions.ranks import midranks, quantiles, tie_term
from servicelens.operators.experiments import welch_columns

MEASURES = ("csat", "first_response_minutes", "resolution_minutes", "handling_minutes", "wait_minutes")
QUANTILES = {"median": 0.5, "q1": 0.25, "q3": 0.75, "p05": 0.05, "p10": 0.10, "p90": 0.90,
             "p95": 0.95, "p99": 0.99}


def _effect_label(value: Column, small: float, medium: float, large: float) -> Column:
    a = F.abs(value)
    return (F.when(a < small, "Negligible").when(a < medium, "Small").when(a < large, "Medium")
            .otherwise("Large"))


def describe(df: DataFrame, measures=MEASURES) -> DataFrame:
    """Moments, exact quantiles, smallest mode, spread and shape per measure.

    Moments come from one wide aggregate. Quantiles and the mode work on
    (measure, value) counts: quantiles by distributed rank selection
    (``quantiles``) and the mode by a count-ordered ``min_by``, so no task
    ever holds all distinct values of a measure.
    """
    cols = list(measures)
    vals = df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in cols])
    wide = vals.agg(*[F.struct(
        F.count(c).alias("n"), F.avg(c).alias("mean"), F.stddev_samp(c).alias("sd"),
        F.var_samp(c).alias("variance"), F.min(c).alias("min"), F.max(c).alias("max"),
        F.skewness(c).alias("skewness"), F.kurtosis(c).alias("kurtosis")).alias(c) for c in cols])
    moments = long_from_wide_structs(wide, cols, "measure")
    long = vals.unpivot([], cols, "measure", "v").filter(F.col("v").isNotNull())
    quant = quantiles(long, "v", list(QUANTILES.values()), ["measure"], few_groups=True)
    modes = (long.groupBy("measure", "v").agg(F.count(F.lit(1)).alias("_c"))
             .groupBy("measure").agg(F.min_by("v", F.struct(-F.col("_c"), F.col("v"))).alias("mode")))
    joined = moments.join(quant, "measure", "left").join(modes, "measure", "left")
    q = {name: F.col("q")[i] for i, name in enumerate(QUANTILES)}
    return joined.select(
        "measure", "n", "mean", q["median"].alias("median"), "mode", "sd", "variance", "min", "max",
        (F.col("max") - F.col("min")).alias("range"), q["q1"].alias("q1"), q["q3"].alias("q3"),
        (q["q3"] - q["q1"]).alias("iqr"), q["p05"].alias("p05"), q["p10"].alias("p10"),
        q["p90"].alias("p90"), q["p95"].alias("p95"), q["p99"].alias("p99"),
        F.when(~F.isnan("skewness"), F.col("skewness")).alias("skewness"),
        F.when(~F.isnan("kurtosis"), F.col("kurtosis")).alias("kurtosis"),
        F.when(F.col("mean") != 0, F.try_divide(100.0 * F.col("sd"), F.col("mean"))).alias("cv_pct"),
        F.try_divide(F.col("sd"), F.sqrt(F.col("n"))).alias("sem"))


# --- normality ---------------------------------------------------------------

@pandas_udf(DoubleType())
def dagostino_k2(n: pd.Series, g1: pd.Series, b2: pd.Series) -> pd.Series:
    """D'Agostino-Pearson K² from the population skewness g1 and kurtosis b2 (not excess), null for n up to 3.

    It runs on one row per group. As a column expression the nested terms outgrow Spark's generated code.
    """
    n = n.where(n > 3).astype("float64")
    y = g1 * np.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta2 = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w2 = -1 + np.sqrt(2 * (beta2 - 1))
    z1 = np.arcsinh(y / np.sqrt(2.0 / (w2 - 1))) / np.sqrt(0.5 * np.log(w2))
    e = 3.0 * (n - 1) / (n + 1)
    var_b2 = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5))
    x = (b2 - e) / np.sqrt(var_b2)
    sqrt_beta1 = 6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * np.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6.0 + 8.0 / sqrt_beta1 * (2.0 / sqrt_beta1 + np.sqrt(1 + 4.0 / (sqrt_beta1 * sqrt_beta1)))
    root = np.cbrt((1 - 2.0 / a) / (1 + x * np.sqrt(2 / (a - 4.0))))
    z2 = (1 - 2 / (9.0 * a) - root) / np.sqrt(2 / (9.0 * a))
    return z1 * z1 + z2 * z2


# Royston (1995) polynomial coefficients for the Shapiro-Wilk weights and p-value.
_SW_AN = (0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
_SW_AN1 = (0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
_SW_SMALL_MU = (0.5440, -0.39978, 0.025054, -0.0006714)
_SW_SMALL_SIGMA = (1.3822, -0.77857, 0.062767, -0.0020322)
_SW_SMALL_GAMMA = (-2.273, 0.459)
_SW_LARGE_MU = (-1.5861, -0.31082, -0.083751, 0.0038915)
_SW_LARGE_SIGMA = (-0.4803, -0.082676, 0.0030302)


def _poly(coefs, x: Column) -> Column:
    """c0 + c1·x + c2·x² + …"""
    acc = F.lit(coefs[-1])
    for c in reversed(coefs[:-1]):
        acc = F.lit(c) + x * acc
    return acc


def shapiro_wilk(values: DataFrame, by: list[str], value: str = "v", max_n: int = 5000) -> DataFrame:
    """Shapiro-Wilk W and p (Royston's approximation) for groups with 3 ≤ n ≤ max_n.

    Only groups within the size limit are expanded to one row per order
    position, so a window per group holds at most ``max_n`` rows.
    """
    counts = values.groupBy(*by, value).agg(F.count(F.lit(1)).alias("ties"))
    sizes = counts.groupBy(*by).agg(F.sum("ties").alias("n"))
    small = sizes.filter((F.col("n") >= 3) & (F.col("n") <= max_n))
    ranked = midranks(counts.join(small, by, "left_semi"), value, by).join(small, by)
    pos = ranked.select(*by, "n", value, F.explode(F.sequence(F.col("before") + 1, F.col("before") + F.col("ties")))
                        .alias("i"))
    n = F.col("n").cast("double")
    pos = pos.withColumn("m", norm_ppf_col((F.col("i") - 0.375) / (n + 0.25)))
    g = Window.partitionBy(*by)
    pos = (pos.withColumn("mm", F.sum(F.col("m") * F.col("m")).over(g))
           .withColumn("m_n", F.max("m").over(g))
           .withColumn("m_n1", F.max(F.when(F.col("i") == F.col("n") - 1, F.col("m"))).over(g)))
    u = 1 / F.sqrt(n)
    a_n = F.col("m_n") / F.sqrt("mm") + u * _poly(_SW_AN, u)
    a_n1 = F.col("m_n1") / F.sqrt("mm") + u * _poly(_SW_AN1, u)
    phi_big = (F.col("mm") - 2 * F.col("m_n") ** 2 - 2 * F.col("m_n1") ** 2) / (1 - 2 * a_n * a_n - 2 * a_n1 * a_n1)
    phi_small = (F.col("mm") - 2 * F.col("m_n") ** 2) / (1 - 2 * a_n * a_n)
    i, nn = F.col("i"), F.col("n")
    mid = F.col("m") / F.sqrt(F.when(nn > 5, phi_big).otherwise(phi_small))
    a = (F.when(nn == 3, F.when(i == 1, -math.sqrt(0.5)).when(i == 3, math.sqrt(0.5)).otherwise(0.0))
         .when(i == nn, a_n).when(i == 1, -a_n)
         .when((nn > 5) & (i == nn - 1), a_n1).when((nn > 5) & (i == 2), -a_n1)
         .otherwise(mid))
    sums = pos.groupBy(*by).agg(F.first("n").alias("n"), F.sum(a * F.col(value)).alias("ax"))
    ss = values.join(small, by, "left_semi").groupBy(*by).agg(
        (F.var_samp(value) * (F.count(F.lit(1)) - 1)).alias("ss"))
    w = F.when(F.col("ss") > 0, F.least(F.lit(1.0), F.try_divide(F.col("ax") * F.col("ax"), F.col("ss"))))
    res = sums.join(ss, by).withColumn("w", w)
    n = F.col("n").cast("double")
    ln_n = F.log(n)
    y = F.log(1 - F.col("w"))
    gamma = _poly(_SW_SMALL_GAMMA, n)
    z_small = (-F.log(gamma - y) - _poly(_SW_SMALL_MU, n)) / F.exp(_poly(_SW_SMALL_SIGMA, n))
    z_large = (y - _poly(_SW_LARGE_MU, ln_n)) / F.exp(_poly(_SW_LARGE_SIGMA, ln_n))
    p3 = F.greatest(F.lit(0.0), 6 / math.pi * (F.asin(F.sqrt("w")) - math.asin(math.sqrt(0.75))))
    z = F.when(F.col("n") <= 11, z_small).otherwise(z_large)
    res = res.withColumn("_z", F.when(F.col("n") > 3, z))
    p = F.when(F.col("n") == 3, p3).when(F.col("w") >= 1, F.lit(1.0)).otherwise(p_norm_upper("_z"))
    return res.select(*by, F.col("w").alias("shapiro_w"), p.alias("shapiro_p"))


def ks_normal(values: DataFrame, by: list[str], value: str = "v") -> DataFrame:
    """Largest gap between the empirical cdf and N(mean, population sd), with the
    asymptotic Kolmogorov p-value."""
    moments = values.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("mu"),
                                      F.stddev_pop(value).alias("sd"))
    counts = values.groupBy(*by, value).agg(F.count(F.lit(1)).alias("ties"))
    ranked = midranks(counts, value, by).join(moments, by)
    cdf = norm_cdf_col((F.col(value) - F.col("mu")) / F.col("sd"))
    n = F.col("n").cast("double")
    gap = F.greatest((F.col("before") + F.col("ties")) / n - cdf, cdf - F.col("before") / n)
    d = ranked.filter(F.col("sd") > 0).groupBy(*by).agg(F.max(gap).alias("ks_d"), F.first("n").alias("n"))
    return d.select(*by, "ks_d", p_kolmogorov(F.sqrt(F.col("n").cast("double")) * F.col("ks_d")).alias("ks_p"))


def normality(df: DataFrame, value: str = "csat", by: tuple = ("channel",)) -> DataFrame:
    """Shapiro-Wilk, D'Agostino K² and Kolmogorov-Smirnov per segment, with a majority verdict."""
    by = list(by)
    vals = (df.select(*by, nan_to_null(F.col(value).cast("double")).alias("v"))
            .filter(F.col("v").isNotNull()))
    for k in by:
        vals = vals.filter(F.col(k).isNotNull())
    mom = vals.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.skewness("v").alias("g1"),
                                F.kurtosis("v").alias("g2"))
    k2 = dagostino_k2(F.col("n"), F.col("g1"), F.col("g2") + 3)
    mom = mom.withColumn("k2_p", F.when(F.col("n") >= 20, F.exp(-k2 / 2)))
    mom = mom.withColumn("k2_p", F.when(~F.isnan("k2_p"), F.col("k2_p")))
    out = (mom.join(shapiro_wilk(vals, by), by, "left").join(ks_normal(vals, by), by, "left"))
    ps = [F.col("shapiro_p"), F.col("k2_p"), F.col("ks_p")]
    valid = sum((F.when(p.isNotNull(), 1).otherwise(0) for p in ps), F.lit(0))
    passing = sum((F.when(p > 0.05, 1).otherwise(0) for p in ps), F.lit(0))
    return out.select(*by, "n", "shapiro_p", "k2_p", "ks_p", (passing >= valid / 2.0).alias("is_normal"))


# --- two-group and paired tests ----------------------------------------------

def oneway_table(stats: DataFrame) -> DataFrame:
    """One-way ANOVA quantities from per-group (n, mean, var) rows: one row with
    k, N, SS and df (between/within), F and its p."""
    s = stats.agg(F.count(F.lit(1)).alias("k"), F.sum("n").alias("N"),
                  F.sum(F.col("n") * F.col("mean")).alias("sx"),
                  F.sum(F.col("n") * F.col("mean") * F.col("mean")).alias("snm2"),
                  F.sum((F.col("n") - 1) * F.coalesce(F.col("var"), F.lit(0.0))).alias("ssw"))
    ssb = F.col("snm2") - F.col("sx") * F.col("sx") / F.col("N")
    s = s.withColumn("ssb", F.greatest(ssb, F.lit(0.0)))
    s = s.withColumn("dfb", F.col("k") - 1).withColumn("dfw", F.col("N") - F.col("k"))
    msb = F.try_divide("ssb", "dfb")
    msw = F.try_divide("ssw", "dfw")
    s = s.withColumn("msb", msb).withColumn("msw", msw) \
        .withColumn("f_stat", F.when(F.col("dfb") > 0, F.try_divide("msb", "msw")))
    return s.withColumn("p_value", F.when(F.col("f_stat").isNotNull(),
                                          p_f("f_stat", F.col("dfb").cast("double"), F.col("dfw").cast("double"))))


def group_moments(vals: DataFrame, group: str, value: str = "v") -> DataFrame:
    return vals.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"),
                                   F.var_samp(value).alias("var"))


def levene_median(vals: DataFrame, group: str, value: str = "v") -> DataFrame:
    """Levene's test on absolute deviations from group medians (Brown-Forsythe)."""
    med = quantiles(vals, value, [0.5], [group], few_groups=True).select(group, F.col("q")[0].alias("_med"))
    dev = vals.join(med, group).select(group, F.abs(F.col(value) - F.col("_med")).alias("z"))
    t = oneway_table(group_moments(dev, group, "z"))
    return t.select(F.col("f_stat").alias("levene_f"), F.col("p_value").alias("levene_p"))


def ttest_welch_groups(df: DataFrame, group_col: str, g1: str, g2: str, value: str) -> DataFrame:
    """Welch t of group 1 minus group 2, Cohen's d on the average variance, a 1.96
    interval and Levene's median-centred test, as one row."""
    vals = (df.filter(F.col(group_col).isin(g1, g2))
            .select(F.col(group_col).alias("g"), nan_to_null(F.col(value).cast("double")).alias("v"))
            .filter(F.col("v").isNotNull()))
    m = vals.agg(
        F.count(F.when(F.col("g") == g1, F.col("v"))).alias("n1"),
        F.avg(F.when(F.col("g") == g1, F.col("v"))).alias("mean1"),
        F.var_samp(F.when(F.col("g") == g1, F.col("v"))).alias("var1"),
        F.count(F.when(F.col("g") == g2, F.col("v"))).alias("n2"),
        F.avg(F.when(F.col("g") == g2, F.col("v"))).alias("mean2"),
        F.var_samp(F.when(F.col("g") == g2, F.col("v"))).alias("var2"))
    ok = (F.col("n1") >= 2) & (F.col("n2") >= 2)
    w = welch_columns("n1", "mean1", "var1", "n2", "mean2", "var2")
    diff = F.col("mean1") - F.col("mean2")
    m = m.select("n1", "n2", "mean1", "mean2", F.when(ok, w["t"]).alias("t_stat"), F.when(ok, w["df"]).alias("df"),
                 F.when(ok, F.try_divide(diff, F.sqrt((F.col("var1") + F.col("var2")) / 2))).alias("cohens_d"),
                 F.when(ok, diff - 1.96 * w["se"]).alias("ci_lower"),
                 F.when(ok, diff + 1.96 * w["se"]).alias("ci_upper"))
    m = m.withColumn("p_value", F.when(F.col("t_stat").isNotNull(), p_t_two_sided("t_stat", "df")))
    lev = levene_median(vals, "g")
    out = with_scalars(m, lev)
    return out.select("n1", "n2", "mean1", "mean2", "t_stat", "df", "p_value", "cohens_d", "ci_lower",
                      "ci_upper", F.when(F.col("t_stat").isNotNull(), F.col("levene_f")).alias("levene_f"),
                      F.when(F.col("t_stat").isNotNull(), F.col("levene_p")).alias("levene_p"))


def ttest_paired(df: DataFrame, before: str, after: str, by: tuple = ("region",)) -> DataFrame:
    """Paired t on before − after per segment; change, effect and percent change on after − before."""
    by = list(by)
    p = df.select(*by, F.col(before).cast("double").alias("b"), F.col(after).cast("double").alias("a")) \
        .filter(F.col("b").isNotNull() & F.col("a").isNotNull())
    d = F.col("b") - F.col("a")
    g = p.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg("b").alias("mean_before"),
                           F.avg("a").alias("mean_after"), F.avg(d).alias("md"),
                           F.stddev_samp(d).alias("sd")).filter(F.col("n") >= 2)
    ok = F.col("sd") > 0
    t = F.when(ok, F.col("md") / (F.col("sd") / F.sqrt("n")))
    change = -F.col("md")
    half = 1.96 * F.col("sd") / F.sqrt("n")
    g = g.select(*by, "n", "mean_before", "mean_after", change.alias("mean_change"), t.alias("t_stat"),
                 F.when(ok, change / F.col("sd")).alias("cohens_d"), (change - half).alias("ci_lower"),
                 (change + half).alias("ci_upper"),
                 F.when(F.col("mean_before") != 0, 100.0 * (F.col("mean_after") - F.col("mean_before"))
                        / F.col("mean_before")).alias("pct_change"))
    p_val = F.when(F.col("t_stat").isNotNull(), p_t_two_sided("t_stat", (F.col("n") - 1).cast("double")))
    return g.select(*by, "n", "mean_before", "mean_after", "mean_change", "t_stat", p_val.alias("p_value"),
                    "cohens_d", "ci_lower", "ci_upper", "pct_change")


def anova_oneway(df: DataFrame, group: str, value: str) -> DataFrame:
    """SS/df/MS table with F, η² and ω² (floored at 0)."""
    vals = (df.filter(F.col(group).isNotNull())
            .select(F.col(group).alias("g"), nan_to_null(F.col(value).cast("double")).alias("v"))
            .filter(F.col("v").isNotNull()))
    t = oneway_table(group_moments(vals, "g"))
    sst = F.col("ssb") + F.col("ssw")
    t = t.withColumn("eta_sq", F.try_divide(F.col("ssb"), sst)).withColumn(
        "omega_sq", F.when(F.col("dfb") > 0, F.greatest(F.lit(0.0), F.try_divide(
            F.col("ssb") - F.col("dfb") * F.col("msw"), sst + F.col("msw")))))
    rows = F.array(
        F.struct(F.lit("between").alias("source"), F.col("ssb").alias("ss"), F.col("dfb").alias("df"),
                 F.col("msb").alias("ms"), F.col("f_stat").alias("f_stat"), F.col("p_value").alias("p_value"),
                 F.col("eta_sq").alias("eta_sq"), F.col("omega_sq").alias("omega_sq")),
        F.struct(F.lit("within").alias("source"), F.col("ssw").alias("ss"), F.col("dfw").alias("df"),
                 F.col("msw").alias("ms"), *[F.lit(None).cast("double").alias(c)
                                             for c in ("f_stat", "p_value", "eta_sq", "omega_sq")]),
        F.struct(F.lit("total").alias("source"), sst.alias("ss"), (F.col("N") - 1).alias("df"),
                 F.lit(None).cast("double").alias("ms"), *[F.lit(None).cast("double").alias(c)
                                                           for c in ("f_stat", "p_value", "eta_sq", "omega_sq")]))
    return t.select(F.explode(rows).alias("r")).select("r.*").withColumn("df", F.col("df").cast("long"))


def kruskal_wallis(df: DataFrame, group: str, value: str) -> DataFrame:
    """Tie-corrected H across groups with an ε-style effect size."""
    vals = (df.filter(F.col(group).isNotNull())
            .select(F.col(group).alias("g"), nan_to_null(F.col(value).cast("double")).alias("v"))
            .filter(F.col("v").isNotNull()))
    per = vals.groupBy("g", "v").agg(F.count(F.lit(1)).alias("c"))
    pooled = per.groupBy("v").agg(F.sum("c").alias("ties"))
    ranks = midranks(pooled, "v")
    rs = per.join(ranks.select("v", "midrank"), "v").groupBy("g").agg(
        F.sum(F.col("c") * F.col("midrank")).alias("r"), F.sum("c").alias("n"))
    h = rs.agg(F.count(F.lit(1)).alias("groups"), F.sum("n").alias("n"),
               F.sum(F.col("r") * F.col("r") / F.col("n")).alias("s"))
    h = with_scalars(h, tie_term(pooled))
    nn = F.col("n").cast("double")
    raw = 12.0 / (nn * (nn + 1)) * F.col("s") - 3 * (nn + 1)
    corr = 1 - F.try_divide("tie_term", nn * nn * nn - nn)
    h = h.withColumn("h_stat", F.when(corr > 0, raw / corr))
    eff = F.try_divide(F.col("h_stat") - F.col("groups") + 1, nn - F.col("groups"))
    h = h.withColumn("effect", F.when(eff.isNotNull(), F.greatest(F.lit(0.0), eff)))
    return h.select("groups", F.coalesce("n", F.lit(0)).alias("n"), "h_stat",
                    p_chi2("h_stat", (F.col("groups") - 1).cast("double")).alias("p_value"), "effect",
                    F.when(F.col("effect") < 0.06, "Small").when(F.col("effect") < 0.14, "Medium")
                    .when(F.col("effect").isNotNull(), "Large").alias("effect_label"))


def chi2_goodness_of_fit(df: DataFrame, category: str) -> DataFrame:
    """Counts per category against a uniform split, with Pearson residuals."""
    obs = df.filter(F.col(category).isNotNull()).groupBy(category).agg(F.count(F.lit(1)).alias("observed"))
    tot = obs.agg(F.count(F.lit(1)).alias("k"), F.sum("observed").alias("N"))
    o = with_scalars(obs, tot).withColumn("expected", F.col("N") / F.col("k"))
    o = o.withColumn("residual", (F.col("observed") - F.col("expected")) / F.sqrt("expected"))
    chi = o.agg(F.sum(F.col("residual") * F.col("residual")).alias("chi2"))
    o = with_scalars(o, chi)
    return o.select(category, "observed", "expected", "residual", "chi2", (F.col("k") - 1).alias("df"),
                    p_chi2("chi2", (F.col("k") - 1).cast("double")).alias("p_value"),
                    F.when(F.col("k") > 1, F.sqrt(F.col("chi2") / (F.col("N") * (F.col("k") - 1))))
                    .alias("cramers_v"))


def chi2_independence(df: DataFrame, row: str, col: str) -> DataFrame:
    """χ² test of independence (Yates when df = 1) with expected counts, Cramér's V
    and φ for 2×2 tables. Cells absent from the data count 0."""
    kept = df.filter(F.col(row).isNotNull() & F.col(col).isNotNull())
    cells = kept.groupBy(row, col).agg(F.count(F.lit(1)).alias("observed"))
    rows = cells.groupBy(row).agg(F.sum("observed").alias("_rt"))
    cols = cells.groupBy(col).agg(F.sum("observed").alias("_ct"))
    dims = with_scalars(rows.agg(F.count(F.lit(1)).alias("_r"), F.sum("_rt").alias("_n")),
                        cols.agg(F.count(F.lit(1)).alias("_c"), F.collect_list(F.struct(col, "_ct")).alias("_cols")))
    grid = (with_scalars(rows, dims).select(row, "_rt", "_r", "_c", "_n", F.explode("_cols").alias("_cc"))
            .select(row, "_rt", "_r", "_c", "_n", F.col(f"_cc.{col}").alias(col), F.col("_cc._ct").alias("_ct")))
    full = grid.join(cells, [row, col], "left").withColumn("observed", F.coalesce("observed", F.lit(0)))
    full = full.withColumn("expected", F.col("_rt") * F.col("_ct") / F.col("_n").cast("double"))
    dof = (F.col("_r") - 1) * (F.col("_c") - 1)
    yates = F.when(dof == 1, 0.5).otherwise(0.0)
    part = F.pow(F.greatest(F.abs(F.col("observed") - F.col("expected")) - yates, F.lit(0.0)), 2) / F.col("expected")
    stat = full.agg(F.sum(part).alias("chi2"))
    full = with_scalars(full, stat)
    k = F.least(F.col("_r"), F.col("_c")) - 1
    return full.select(
        row, col, "observed", "expected", "chi2", dof.cast("long").alias("df"),
        F.when(dof > 0, p_chi2("chi2", dof.cast("double"))).alias("p_value"),
        F.when(k > 0, F.sqrt(F.col("chi2") / (F.col("_n") * k))).alias("cramers_v"),
        F.when((F.col("_r") == 2) & (F.col("_c") == 2), F.sqrt(F.col("chi2") / F.col("_n"))).alias("phi"))


def _corr_p(r: Column, n: Column) -> Column:
    t = r * F.sqrt(F.try_divide(n - 2, 1 - r * r))
    return F.when(F.abs(r) >= 1, F.lit(0.0)).otherwise(p_t_two_sided(t, (n - 2).cast("double")))


def correlation(df: DataFrame, x: str, y: str, by: tuple = ("channel",), min_n: int = 4) -> DataFrame:
    """Pearson (with Fisher interval) and Spearman correlation per segment."""
    by = list(by)
    pairs = df.select(*by, nan_to_null(F.col(x).cast("double")).alias("x"),
                      nan_to_null(F.col(y).cast("double")).alias("y")) \
        .filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    for k in by:
        pairs = pairs.filter(F.col(k).isNotNull())
    rx = midranks(pairs.groupBy(*by, "x").agg(F.count(F.lit(1)).alias("ties")), "x", by) \
        .select(*by, "x", F.col("midrank").alias("rx"))
    ry = midranks(pairs.groupBy(*by, "y").agg(F.count(F.lit(1)).alias("ties")), "y", by) \
        .select(*by, "y", F.col("midrank").alias("ry"))
    ranked = pairs.join(rx, by + ["x"]).join(ry, by + ["y"])
    g = ranked.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), safe_corr("x", "y").alias("r"),
                                safe_corr("rx", "ry").alias("rho")).filter(F.col("n") >= min_n)
    r = F.when(~F.isnan("r"), F.col("r"))
    rho = F.when(~F.isnan("rho"), F.col("rho"))
    g = g.select(*by, "n", r.alias("pearson_r"), rho.alias("spearman_rho"))
    n = F.col("n").cast("double")
    z = F.atanh(F.col("pearson_r"))
    half = Z_975 / F.sqrt(n - 3)
    return g.select(*by, "n", "pearson_r", (F.col("pearson_r") ** 2).alias("r_sq"),
                    F.when(F.col("pearson_r").isNotNull(), _corr_p(F.col("pearson_r"), n)).alias("pearson_p"),
                    F.tanh(z - half).alias("ci_lower"), F.tanh(z + half).alias("ci_upper"), "spearman_rho",
                    F.when(F.col("spearman_rho").isNotNull(), _corr_p(F.col("spearman_rho"), n)).alias("spearman_p"),
                    (F.abs(F.col("pearson_r") - F.col("spearman_rho")) >= 0.1).alias("suggest_spearman"))


def wilcoxon(df: DataFrame, before: str, after: str, by: tuple = ("customer_tier",)) -> DataFrame:
    """Wilcoxon signed-rank test of after − before (zero differences dropped for
    ranking, kept in the effect size's n), normal approximation with tie correction."""
    by = list(by)
    p = df.select(*by, (F.col(after).cast("double") - F.col(before).cast("double")).alias("d")) \
        .filter(F.col("d").isNotNull())
    for k in by:
        p = p.filter(F.col(k).isNotNull())
    n_all = p.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))
    nz = p.filter(F.col("d") != 0).withColumn("ad", F.abs("d"))
    counts = nz.groupBy(*by, "ad").agg(F.count(F.lit(1)).alias("ties"),
                                       F.count_if(F.col("d") > 0).alias("pos"))
    ranked = midranks(counts, "ad", by)
    sums = ranked.groupBy(*by).agg(
        F.sum("ties").alias("n_nonzero"), F.sum(F.col("midrank") * F.col("pos")).alias("w_plus"),
        F.sum(F.col("midrank") * (F.col("ties") - F.col("pos"))).alias("w_minus"),
        F.sum(F.pow(F.col("ties").cast("double"), 3) - F.col("ties")).alias("tie_term"))
    out = n_all.join(sums, by, "left").withColumn("n_nonzero", F.coalesce("n_nonzero", F.lit(0)))
    m = F.col("n_nonzero").cast("double")
    w = F.least("w_plus", "w_minus")
    var = m * (m + 1) * (2 * m + 1) / 24 - F.col("tie_term") / 48
    z = F.when((m > 0) & (var > 0), (w - m * (m + 1) / 4) / F.sqrt(var))
    out = out.select(*by, "n", "n_nonzero", "w_plus", "w_minus", w.alias("w_stat"), z.alias("z"))
    return out.select(*by, "n", "n_nonzero", "w_plus", "w_minus", "w_stat", "z",
                      F.when(F.col("z").isNotNull(), p_norm_two_sided("z")).alias("p_value"),
                      (F.abs("z") / F.sqrt("n")).alias("effect_r"))


def ticket_stats_report(tickets: DataFrame) -> DataFrame:
    """Fixed battery over tickets: CSAT mean and normality, channel ANOVA and
    Kruskal-Wallis, resolution-CSAT Pearson r, High vs Low resolution Welch t."""
    csat = nan_to_null("csat")
    rated = tickets.select("channel", "priority", "resolution_minutes", csat.alias("csat"))
    mean = rated.filter(F.col("csat").isNotNull()).agg(
        F.lit("csat_mean").alias("test"), F.count(F.lit(1)).alias("n"), F.avg("csat").alias("statistic"),
        F.lit(None).cast("double").alias("p_value"))
    mom = rated.filter(F.col("csat").isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.skewness("csat").alias("g1"), F.kurtosis("csat").alias("g2"))
    # The approximation divides by n − 3.
    k2 = dagostino_k2(F.when(F.col("n") > 3, F.col("n")), F.col("g1"), F.col("g2") + 3)
    norm = mom.select(F.lit("csat_normal_dagostino").alias("test"), "n", k2.alias("statistic"),
                      F.exp(-k2 / 2).alias("p_value"))
    three = rated.filter(F.col("channel").isin("Email", "Chat", "Phone"))
    aov = oneway_table(group_moments(three.filter(F.col("csat").isNotNull()), "channel", "csat")).select(
        F.lit("anova_channel_csat").alias("test"), F.col("N").alias("n"), F.col("f_stat").alias("statistic"),
        "p_value")
    kw = kruskal_wallis(three, "channel", "csat").select(
        F.lit("kruskal_channel_csat").alias("test"), "n", F.col("h_stat").alias("statistic"), "p_value")
    both = rated.filter(F.col("csat").isNotNull() & F.col("resolution_minutes").isNotNull())
    pr = both.agg(F.count(F.lit(1)).alias("n"), safe_corr("resolution_minutes", "csat").alias("r"))
    pr = pr.select(F.lit("pearson_resolution_csat").alias("test"), "n", F.col("r").alias("statistic"),
                   _corr_p(F.col("r"), F.col("n").cast("double")).alias("p_value"))
    wt = ttest_welch_groups(tickets, "priority", "High", "Low", "resolution_minutes").select(
        F.lit("welch_high_low_resolution").alias("test"), (F.col("n1") + F.col("n2")).alias("n"),
        F.col("t_stat").alias("statistic"), "p_value")
    out = mean
    for part in (norm, aov, kw, pr, wt):
        out = out.unionByName(part)
    return out.withColumn("n", F.col("n").cast("long"))


# --- reference SQL (DuckDB) for the statistics, used as tests --------------
# DuckDB has no t, F or chi-square distributions; p-values are checked apart.

def _describe_select(c: str) -> str:
    v = f"CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END"
    return f"""SELECT '{c}' AS measure, count(v) AS n, avg(v) AS mean, quantile_cont(v, 0.5) AS median,
  (SELECT v2 FROM (SELECT {v} AS v2, count(*) AS k FROM helpdesk_tickets WHERE {v} IS NOT NULL GROUP BY 1)
   ORDER BY k DESC, v2 LIMIT 1) AS mode,
  stddev_samp(v) AS sd, var_samp(v) AS variance, min(v) AS min, max(v) AS max, max(v) - min(v) AS range,
  quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3, quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr,
  quantile_cont(v, 0.05) AS p05, quantile_cont(v, 0.10) AS p10, quantile_cont(v, 0.90) AS p90,
  quantile_cont(v, 0.95) AS p95, quantile_cont(v, 0.99) AS p99,
  CASE WHEN stddev_samp(v) <> 0 THEN 100 * stddev_samp(v) / avg(v) END AS cv_pct,
  stddev_samp(v) / sqrt(count(v)) AS sem
FROM (SELECT {v} AS v FROM helpdesk_tickets)"""


DESCRIBE_MEASURES_SQL = "\nUNION ALL\n".join(_describe_select(c) for c in MEASURES)

_CHANNEL_CSAT = ("SELECT channel AS g, CASE WHEN isnan(csat) THEN NULL ELSE csat END AS v FROM helpdesk_tickets "
                 "WHERE channel IS NOT NULL AND csat IS NOT NULL AND NOT isnan(csat)")

ANOVA_ONEWAY_STATS_SQL = f"""
WITH v AS ({_CHANNEL_CSAT}), g AS (SELECT g, count(*) AS n, avg(v) AS m FROM v GROUP BY g),
t AS (SELECT (SELECT avg(v) FROM v) AS gm, (SELECT count(*) FROM v) AS nn, (SELECT count(*) FROM g) AS k),
s AS (SELECT (SELECT sum(n * power(m - gm, 2)) FROM g) AS ssb,
             (SELECT sum(power(v.v - g.m, 2)) FROM v JOIN g USING (g)) AS ssw, nn, k FROM t)
SELECT 'between' AS source, ssb AS ss, k - 1 AS df, ssb / (k - 1) AS ms, (ssb / (k - 1)) / (ssw / (nn - k)) AS f_stat,
  ssb / (ssb + ssw) AS eta_sq,
  greatest(0, (ssb - (k - 1) * ssw / (nn - k)) / (ssb + ssw + ssw / (nn - k))) AS omega_sq FROM s
UNION ALL SELECT 'within', ssw, nn - k, ssw / (nn - k), NULL, NULL, NULL FROM s
UNION ALL SELECT 'total', ssb + ssw, nn - 1, NULL, NULL, NULL, NULL FROM s
"""

KRUSKAL_WALLIS_STATS_SQL = """
WITH v AS (SELECT issue_group AS g, resolution_minutes AS v FROM helpdesk_tickets
           WHERE issue_group IS NOT NULL AND resolution_minutes IS NOT NULL),
r AS (SELECT g, rank() OVER (ORDER BY v) + (count(*) OVER (PARTITION BY v) - 1) / 2.0 AS mr FROM v),
s AS (SELECT g, count(*) AS n, sum(mr) AS rs FROM r GROUP BY g),
t AS (SELECT sum(power(c, 3) - c) AS tt FROM (SELECT count(*)::DOUBLE AS c FROM v GROUP BY v)),
h AS (SELECT count(*) AS groups, sum(n) AS n,
        (12.0 / (sum(n) * (sum(n) + 1)) * sum(rs * rs / n) - 3 * (sum(n) + 1))
        / (1 - (SELECT tt FROM t) / (power(sum(n), 3) - sum(n))) AS h_stat FROM s)
SELECT groups, n, h_stat, greatest(0, (h_stat - groups + 1) / (n - groups)) AS effect,
  CASE WHEN greatest(0, (h_stat - groups + 1) / (n - groups)) < 0.06 THEN 'Small'
       WHEN greatest(0, (h_stat - groups + 1) / (n - groups)) < 0.14 THEN 'Medium' ELSE 'Large' END AS effect_label
FROM h
"""

CHI2_GOODNESS_OF_FIT_STATS_SQL = """
WITH o AS (SELECT channel, count(*) AS observed FROM helpdesk_tickets WHERE channel IS NOT NULL GROUP BY 1),
t AS (SELECT count(*) AS k, sum(observed) AS n FROM o),
e AS (SELECT channel, observed, n / k AS expected, (observed - n / k) / sqrt(n / k) AS residual, k, n FROM o, t)
SELECT channel, observed, expected, residual, (SELECT sum(residual * residual) FROM e) AS chi2, k - 1 AS df,
  CASE WHEN k > 1 THEN sqrt((SELECT sum(residual * residual) FROM e) / (n * (k - 1))) END AS cramers_v FROM e
"""

CHI2_INDEPENDENCE_STATS_SQL = """
WITH c AS (SELECT channel, escalated, count(*) AS observed FROM helpdesk_tickets
           WHERE channel IS NOT NULL AND escalated IS NOT NULL GROUP BY 1, 2),
r AS (SELECT channel, sum(observed) AS rt FROM c GROUP BY 1), k AS (SELECT escalated, sum(observed) AS ct FROM c GROUP BY 1),
d AS (SELECT (SELECT count(*) FROM r) AS nr, (SELECT count(*) FROM k) AS nc, (SELECT sum(observed) FROM c) AS n),
g AS (SELECT r.channel, k.escalated, COALESCE(c.observed, 0) AS observed, rt * ct / n AS expected, nr, nc, n
      FROM r CROSS JOIN k CROSS JOIN d LEFT JOIN c ON c.channel = r.channel AND c.escalated = k.escalated),
s AS (SELECT sum(power(greatest(abs(observed - expected) - CASE WHEN (nr - 1) * (nc - 1) = 1 THEN 0.5 ELSE 0 END, 0), 2)
             / expected) AS chi2 FROM g)
SELECT channel, escalated, observed, expected, chi2, (nr - 1) * (nc - 1) AS df,
  sqrt(chi2 / (n * (least(nr, nc) - 1))) AS cramers_v,
  CASE WHEN nr = 2 AND nc = 2 THEN sqrt(chi2 / n) END AS phi FROM g, s
"""

TTEST_PAIRED_STATS_SQL = """
WITH p AS (SELECT region, csat_before AS b, csat_after AS a FROM program_units
           WHERE csat_before IS NOT NULL AND csat_after IS NOT NULL),
g AS (SELECT region, count(*) AS n, avg(b) AS mean_before, avg(a) AS mean_after, avg(b - a) AS md,
        stddev_samp(b - a) AS sd FROM p GROUP BY region HAVING count(*) >= 2)
SELECT region, n, mean_before, mean_after, -md AS mean_change,
  CASE WHEN sd > 0 THEN md / (sd / sqrt(n)) END AS t_stat, CASE WHEN sd > 0 THEN -md / sd END AS cohens_d,
  -md - 1.96 * sd / sqrt(n) AS ci_lower, -md + 1.96 * sd / sqrt(n) AS ci_upper,
  100 * (mean_after - mean_before) / mean_before AS pct_change FROM g
"""

TTEST_WELCH_STATS_SQL = """
WITH v AS (SELECT priority AS g, resolution_minutes AS v FROM helpdesk_tickets
           WHERE priority IN ('High', 'Low') AND resolution_minutes IS NOT NULL),
s AS (SELECT count(v) FILTER (WHERE g = 'High') AS n1, avg(v) FILTER (WHERE g = 'High') AS mean1,
        var_samp(v) FILTER (WHERE g = 'High') AS var1, count(v) FILTER (WHERE g = 'Low') AS n2,
        avg(v) FILTER (WHERE g = 'Low') AS mean2, var_samp(v) FILTER (WHERE g = 'Low') AS var2 FROM v),
m AS (SELECT g, median(v) AS med FROM v GROUP BY g),
z AS (SELECT v.g, abs(v.v - m.med) AS z FROM v JOIN m USING (g)),
zg AS (SELECT g, count(*) AS n, avg(z) AS mz FROM z GROUP BY g),
lev AS (SELECT (SELECT sum(n * power(mz - (SELECT avg(z) FROM z), 2)) FROM zg)
             / ((SELECT sum(power(z.z - zg.mz, 2)) FROM z JOIN zg USING (g)) / ((SELECT count(*) FROM z) - 2)) AS levene_f)
SELECT n1, n2, mean1, mean2, (mean1 - mean2) / sqrt(var1 / n1 + var2 / n2) AS t_stat,
  power(var1 / n1 + var2 / n2, 2) / (power(var1 / n1, 2) / (n1 - 1) + power(var2 / n2, 2) / (n2 - 1)) AS df,
  (mean1 - mean2) / sqrt((var1 + var2) / 2) AS cohens_d,
  mean1 - mean2 - 1.96 * sqrt(var1 / n1 + var2 / n2) AS ci_lower, mean1 - mean2 + 1.96 * sqrt(var1 / n1 + var2 / n2) AS ci_upper,
  levene_f FROM s, lev
"""

CORRELATION_STATS_SQL = """
WITH p AS (SELECT channel, resolution_minutes AS x, csat AS y FROM helpdesk_tickets
           WHERE channel IS NOT NULL AND resolution_minutes IS NOT NULL AND csat IS NOT NULL AND NOT isnan(csat)),
r AS (SELECT *, rank() OVER (PARTITION BY channel ORDER BY x) + (count(*) OVER (PARTITION BY channel, x) - 1) / 2.0 AS rx,
        rank() OVER (PARTITION BY channel ORDER BY y) + (count(*) OVER (PARTITION BY channel, y) - 1) / 2.0 AS ry FROM p)
SELECT channel, count(*) AS n, corr(x, y) AS pearson_r, power(corr(x, y), 2) AS r_sq,
  tanh(atanh(corr(x, y)) - 1.959964 / sqrt(count(*) - 3)) AS ci_lower,
  tanh(atanh(corr(x, y)) + 1.959964 / sqrt(count(*) - 3)) AS ci_upper, corr(rx, ry) AS spearman_rho,
  abs(corr(x, y) - corr(rx, ry)) >= 0.1 AS suggest_spearman
FROM r GROUP BY channel HAVING count(*) >= 4
"""

WILCOXON_STATS_SQL = """
WITH p AS (SELECT customer_tier, csat_after - csat_before AS d FROM program_units
           WHERE customer_tier IS NOT NULL AND csat_before IS NOT NULL AND csat_after IS NOT NULL),
nz AS (SELECT customer_tier, d, abs(d) AS ad FROM p WHERE d <> 0),
r AS (SELECT *, rank() OVER (PARTITION BY customer_tier ORDER BY ad)
        + (count(*) OVER (PARTITION BY customer_tier, ad) - 1) / 2.0 AS mr FROM nz),
s AS (SELECT customer_tier, count(*) AS m, sum(mr) FILTER (WHERE d > 0) AS wp, sum(mr) FILTER (WHERE d < 0) AS wm
      FROM r GROUP BY 1),
t AS (SELECT customer_tier, sum(power(c, 3) - c) AS tt FROM (SELECT customer_tier, ad, count(*)::DOUBLE AS c FROM nz
      GROUP BY 1, 2) GROUP BY 1),
a AS (SELECT customer_tier, count(*) AS n FROM p GROUP BY 1)
SELECT a.customer_tier, n, COALESCE(m, 0) AS n_nonzero, COALESCE(wp, 0) AS w_plus, COALESCE(wm, 0) AS w_minus,
  least(COALESCE(wp, 0), COALESCE(wm, 0)) AS w_stat,
  (least(COALESCE(wp, 0), COALESCE(wm, 0)) - m * (m + 1) / 4.0) / sqrt(m * (m + 1) * (2 * m + 1) / 24.0 - tt / 48.0) AS z
FROM a LEFT JOIN s USING (customer_tier) LEFT JOIN t USING (customer_tier)
"""
