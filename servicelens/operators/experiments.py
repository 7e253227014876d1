"""A/B experiment analysis per experiment (or any segment key).

Each test reduces the rows to per-arm moments or counts with one grouped
aggregate, then finishes with closed-form arithmetic on that one row per
segment; p-values and quantiles are applied to the aggregated rows only.
Differences are variant − control; t statistics are control − variant.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType

from servicelens.functions.distributions import (
    Z_80, Z_975, p_chi2, p_norm_upper, p_t_two_sided, q_t,
)
from servicelens.functions.exprs import breach_by_rule, lookup, nan_to_null, norm_arm
from servicelens.functions.ranks import grouped_with_quantiles, midranks, quantiles, tie_term

ARMS = ("control", "variant")


def arm_rows(ab: DataFrame, value: str | None = None) -> DataFrame:
    """Rows of the two arms (arm lower-cased and trimmed); NaN values become NULL."""
    cols = [F.col("experiment_id"), norm_arm().alias("arm")]
    if value is not None:
        cols.append(nan_to_null(value).cast("double").alias("v"))
    return ab.select(*cols, *[c for c in ab.columns if c not in ("experiment_id", "arm", value)]) \
        .filter(F.col("arm").isin(*ARMS))


def _in(arm: str, c: Column) -> Column:
    return F.when(F.col("arm") == arm, c)


def arm_moments(rows: DataFrame, by: list[str], value: str = "v") -> DataFrame:
    """Per segment: n, mean and sample variance of each arm."""
    v = F.col(value)
    aggs = []
    for arm, s in (("control", "c"), ("variant", "v")):
        aggs += [F.count(_in(arm, v)).alias(f"n_{s}"), F.avg(_in(arm, v)).alias(f"mean_{s}"),
                 F.var_samp(_in(arm, v)).alias(f"var_{s}")]
    return rows.groupBy(*by).agg(*aggs)


def welch_columns(n1="n_c", m1="mean_c", v1="var_c", n2="n_v", m2="mean_v", v2="var_v") -> dict[str, Column]:
    """Welch t of group 1 minus group 2, its df and standard error."""
    a = F.col(v1) / F.col(n1)
    b = F.col(v2) / F.col(n2)
    se = F.sqrt(a + b)
    t = F.when(se > 0, (F.col(m1) - F.col(m2)) / se)
    df = F.when(se > 0, (a + b) * (a + b) / (a * a / (F.col(n1) - 1) + b * b / (F.col(n2) - 1)))
    return {"t": t, "df": df, "se": se}


def ab_ttest(ab: DataFrame, metric: str = "csat_score", by: tuple = ("experiment_id",)) -> DataFrame:
    """Welch t-test of a measure between arms, with pooled-sd Cohen's d, lift and
    a normal interval for the difference."""
    by = list(by)
    m = arm_moments(arm_rows(ab, metric).filter(F.col("v").isNotNull()), by)
    m = m.filter((F.col("n_c") >= 2) & (F.col("n_v") >= 2))
    w = welch_columns()
    diff = F.col("mean_v") - F.col("mean_c")
    pooled = F.sqrt(((F.col("n_c") - 1) * F.col("var_c") + (F.col("n_v") - 1) * F.col("var_v"))
                    / (F.col("n_c") + F.col("n_v") - 2))
    out = m.select(
        *by, "n_c", "n_v", "mean_c", "mean_v", diff.alias("diff"), w["t"].alias("t_stat"),
        w["df"].alias("df"),
        F.when(pooled > 0, diff / pooled).otherwise(0.0).alias("cohens_d"),
        F.when(F.col("mean_c") != 0, 100.0 * diff / F.col("mean_c")).otherwise(0.0).alias("lift_pct"),
        (diff - Z_975 * w["se"]).alias("ci_lower"), (diff + Z_975 * w["se"]).alias("ci_upper"))
    return out.select(
        *by, F.col("n_c").alias("n_control"), F.col("n_v").alias("n_variant"),
        F.col("mean_c").alias("mean_control"), F.col("mean_v").alias("mean_variant"),
        "diff", "t_stat", "df", p_t_two_sided("t_stat", "df").alias("p_value"),
        "cohens_d", "lift_pct", "ci_lower", "ci_upper")


def ab_mann_whitney(ab: DataFrame, metric: str = "resolution_time_min",
                    by: tuple = ("experiment_id",)) -> DataFrame:
    """Mann-Whitney U of the control arm with tie-corrected normal p (continuity
    correction) and the rank-biserial effect."""
    by = list(by)
    rows = arm_rows(ab, metric).filter(F.col("v").isNotNull())
    counts = rows.groupBy(*by, "v").agg(F.count(F.lit(1)).alias("ties"),
                                        F.count_if(F.col("arm") == "control").alias("n_c_at"))
    ranked = midranks(counts, "v", by)
    sums = ranked.groupBy(*by).agg(
        F.sum(F.col("midrank") * F.col("n_c_at")).alias("r_c"),
        F.sum("n_c_at").alias("n_c"), F.sum("ties").alias("n"))
    s = sums.join(tie_term(counts, by), by).withColumn("n_v", F.col("n") - F.col("n_c"))
    s = s.filter((F.col("n_c") > 0) & (F.col("n_v") > 0))
    nc, nv, n = F.col("n_c").cast("double"), F.col("n_v").cast("double"), F.col("n").cast("double")
    u = F.col("r_c") - nc * (nc + 1) / 2
    mu = nc * nv / 2
    var = nc * nv / 12 * (n + 1 - F.col("tie_term") / (n * (n - 1)))
    z = F.when(var > 0, (F.abs(u - mu) - 0.5) / F.sqrt(var))
    rb = 1 - 2 * u / (nc * nv)
    out = s.select(*by, F.col("n_c").alias("n_control"), F.col("n_v").alias("n_variant"),
                   u.alias("u_control"), z.alias("_z"), rb.alias("rank_biserial"))
    return out.select(
        *by, "n_control", "n_variant", "u_control",
        F.when(F.col("_z").isNotNull(), F.least(F.lit(1.0), 2 * p_norm_upper("_z"))).alias("p_value"), "rank_biserial",
        F.when(F.abs("rank_biserial") < 0.3, "Small").when(F.abs("rank_biserial") < 0.5, "Medium")
        .otherwise("Large").alias("effect_label"))


def yates_chi2(s_c: Column, n_c: Column, s_v: Column, n_v: Column) -> tuple[Column, Column]:
    """Pearson χ² with Yates correction on the 2×2 table (arm × success), and a
    flag that every expected cell is positive."""
    n = n_c + n_v
    succ, fail = s_c + s_v, n - s_c - s_v
    cells = [(s_c, n_c, succ), (n_c - s_c, n_c, fail), (s_v, n_v, succ), (n_v - s_v, n_v, fail)]
    chi2 = F.lit(0.0)
    for obs, row, col in cells:
        e = row * col / n
        adj = F.greatest(F.abs(obs - e) - 0.5, F.lit(0.0))
        chi2 = chi2 + adj * adj / e
    ok = (succ > 0) & (fail > 0) & (n_c > 0) & (n_v > 0)
    return chi2, ok


def ab_proportions(ab: DataFrame, flag: str = "solved", by: tuple = ("experiment_id",)) -> DataFrame:
    """Two-proportion comparison: rates, lift, Yates χ², pooled-SE interval, Cramér's V."""
    by = list(by)
    rows = arm_rows(ab, flag).filter(F.col("v").isNotNull())
    g = rows.groupBy(*by).agg(
        F.count(_in("control", F.lit(1))).alias("n_c"), F.count(_in("variant", F.lit(1))).alias("n_v"),
        F.sum(_in("control", F.col("v"))).alias("s_c"), F.sum(_in("variant", F.col("v"))).alias("s_v"))
    g = g.filter((F.col("n_c") > 0) & (F.col("n_v") > 0))
    nc, nv = F.col("n_c").cast("double"), F.col("n_v").cast("double")
    sc, sv = F.col("s_c").cast("double"), F.col("s_v").cast("double")
    rc, rv = sc / nc, sv / nv
    chi2, ok = yates_chi2(sc, nc, sv, nv)
    pbar = (sc + sv) / (nc + nv)
    se = F.sqrt(pbar * (1 - pbar) * (1 / nc + 1 / nv))
    out = g.select(*by, F.col("n_c").alias("n_control"), F.col("n_v").alias("n_variant"),
                   rc.alias("rate_control"), rv.alias("rate_variant"), (rv - rc).alias("diff"),
                   F.when(rc != 0, 100.0 * (rv - rc) / rc).alias("lift_pct"),
                   F.when(ok, chi2).alias("chi2"), (rv - rc - Z_975 * se).alias("ci_lower"),
                   (rv - rc + Z_975 * se).alias("ci_upper"),
                   F.when(ok, F.sqrt(chi2 / (nc + nv))).alias("cramers_v"))
    return out.select(*by, "n_control", "n_variant", "rate_control", "rate_variant", "diff", "lift_pct",
                      "chi2", F.when(F.col("chi2").isNotNull(), p_chi2("chi2", F.lit(1.0))).alias("p_value"),
                      "ci_lower", "ci_upper", "cramers_v")


def ci_mean(ab: DataFrame, metric: str = "csat_score", by: tuple = ("experiment_id", "arm")) -> DataFrame:
    """Mean ± critical·SE, critical from Student t when n < 30, else the normal 1.959964."""
    by = list(by)
    rows = arm_rows(ab, metric).filter(F.col("v").isNotNull())
    g = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"),
                              F.stddev_samp("v").alias("sd")).filter(F.col("n") >= 2)
    se = F.col("sd") / F.sqrt(F.col("n"))
    crit = F.when(F.col("n") < 30, q_t(F.lit(0.975), (F.col("n") - 1).cast("double"))).otherwise(Z_975)
    g = g.select(*by, "n", "mean", se.alias("se"), crit.alias("critical"))
    return g.withColumn("ci_lower", F.col("mean") - F.col("critical") * F.col("se")) \
            .withColumn("ci_upper", F.col("mean") + F.col("critical") * F.col("se"))


def ci_proportion(ab: DataFrame, flag: str = "sla_breach", by: tuple = ("experiment_id", "arm")) -> DataFrame:
    """Wald interval of a 0/1 rate, in percent, clamped to [0, 100]."""
    by = list(by)
    g = arm_rows(ab, flag).groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg("v").alias("p"))
    half = Z_975 * F.sqrt(F.col("p") * (1 - F.col("p")) / F.col("n"))
    return g.select(*by, "n", (100.0 * F.col("p")).alias("rate_pct"),
                    F.greatest(F.lit(0.0), 100.0 * (F.col("p") - half)).alias("ci_lower"),
                    F.least(F.lit(100.0), 100.0 * (F.col("p") + half)).alias("ci_upper"))


def _poisson_cdf(mean: int) -> tuple[int, np.ndarray]:
    """(first count, P(X ≤ count) from there on) of a Poisson variable, over all counts
    whose probability a double can tell from 0 when drawing."""
    reach = 12 * math.sqrt(mean) + 30
    counts = np.arange(max(0, math.floor(mean - reach)), math.ceil(mean + reach))
    with np.errstate(divide="ignore"):
        log_p = np.concatenate([[0.0], np.cumsum(np.log(mean / counts[1:]))])
    p = np.exp(log_p - log_p.max())
    return int(counts[0]), np.cumsum(p) / p.sum()


@pandas_udf(LongType())
def poisson_draw(lam: pd.Series, u: pd.Series) -> pd.Series:
    """Poisson(λ) draw for integer means λ from uniforms ``u`` by inversion of the
    distribution function, one array operation per distinct λ of the batch."""
    drawn = np.zeros(len(lam), dtype="int64")
    for mean, rows in lam.groupby(lam).indices.items():
        first, cdf = _poisson_cdf(int(mean))
        drawn[rows] = first + np.searchsorted(cdf, u.to_numpy()[rows], side="right")
    return pd.Series(drawn)


def poisson_one(u: Column) -> Column:
    """Poisson(1) draw from a uniform ``u`` by comparing with the cdf thresholds."""
    k = F.lit(0)
    for t in _poisson_cdf(1)[1]:
        if t >= 1.0 - 1e-15:
            break
        k = k + F.when(u >= float(t), 1).otherwise(0)
    return k.cast("long")


def _uniform(*cols: Column) -> Column:
    h = F.xxhash64(*cols)
    return (F.pmod(h, F.lit(1 << 53)).cast("double") + 0.5) / float(1 << 53)


def ci_median_bootstrap(ab: DataFrame, metric: str = "resolution_time_min", resamples: int = 1000,
                        seed: int = 42, by: tuple = ("experiment_id", "arm"), band_sd: float = 6.0) -> DataFrame:
    """Median with a percentile bootstrap interval (2.5 % and 97.5 %).

    Poisson bootstrap: every replicate weighs each row by an independent
    Poisson(1) count, so a value seen c times gets a Poisson(c) weight and a
    set of values holding m rows gets a Poisson(m) total. A replicate median
    lies, with overwhelming probability, within ``band_sd`` bootstrap standard
    deviations (√n/2 ranks) of the sample median, so only values in that band
    are weighted one by one; everything below and above it gets a single
    Poisson draw per replicate. Work per group is about resamples × 6√n
    instead of resamples × n. Draws come from a hash of (segment, value,
    replicate, seed): results do not depend on partitioning or task retries.
    """
    by = list(by)
    rows = arm_rows(ab, metric).filter(F.col("v").isNotNull())
    vc = rows.groupBy(*by, "v").agg(F.count(F.lit(1)).alias("ties"))
    ranked = midranks(vc, "v", by)
    sizes = vc.groupBy(*by).agg(F.sum("ties").alias("n"))
    exact = quantiles(rows, "v", [0.5], by, few_groups=True).select(*by, F.col("q")[0].alias("median"))
    half = F.ceil(band_sd * F.sqrt(F.col("n")) / 2.0) + 2
    g = ranked.join(sizes, by).withColumn("_lo", F.col("n") / 2.0 - half).withColumn("_hi", F.col("n") / 2.0 + half)
    end = F.col("before") + F.col("ties")
    below = end <= F.col("_lo")
    above = F.col("before") >= F.col("_hi")
    tails = g.groupBy(*by).agg(F.sum(F.when(below, F.col("ties")).otherwise(0)).alias("n_below"),
                               F.sum(F.when(above, F.col("ties")).otherwise(0)).alias("n_above"))
    band = g.filter(~below & ~above).select(*by, "v", "ties")
    reps = F.sequence(F.lit(1), F.lit(resamples))
    tail_w = tails.withColumn("b", F.explode(reps)).select(
        *by, "b",
        poisson_draw(F.col("n_below"), _uniform(*[F.col(k) for k in by], F.lit("below"),
                                                                 F.col("b"), F.lit(seed))).alias("w_below"),
        poisson_draw(F.col("n_above"), _uniform(*[F.col(k) for k in by], F.lit("above"),
                                                                 F.col("b"), F.lit(seed))).alias("w_above"))
    u_band = _uniform(*[F.col(k) for k in by], F.col("v"), F.col("b"), F.lit(seed))
    # Values seen once (nearly all of a continuous measure) draw Poisson(1) in generated
    # code; larger counts go through the vectorized draw.
    single = band.filter(F.col("ties") == 1).withColumn("b", F.explode(reps)).withColumn("w", poisson_one(u_band))
    multi = band.filter(F.col("ties") != 1).withColumn("b", F.explode(reps)).withColumn(
        "w", poisson_draw(F.col("ties"), u_band))
    band_w = single.unionByName(multi)
    edges = band.groupBy(*by).agg(F.min("v").alias("_lo_v"), F.max("v").alias("_hi_v"))
    # The tails enter each replicate as two weighted sentinel values below and above
    # the band; the weighted median interpolates between band values.
    tails_w = tail_w.select(*by, "b", F.explode(F.array(
        F.struct(F.lit(-1e300).alias("v"), F.col("w_below").alias("w")),
        F.struct(F.lit(1e300).alias("v"), F.col("w_above").alias("w")))).alias("_t")).select(*by, "b", "_t.*")
    weighted = band_w.select(*by, "b", "v", "w").unionByName(tails_w).filter(F.col("w") > 0)
    meds = weighted.groupBy(*by, "b").agg(F.percentile("v", 0.5, F.col("w")).alias("_m")).join(edges, by)
    # A median falling outside the band (probability far below 1e-9) is clamped to its edge.
    medians = meds.select(*by, F.least(F.greatest("_m", "_lo_v"), F.col("_hi_v")).alias("m"))
    bounds = medians.groupBy(*by).agg(F.percentile("m", [0.025, 0.975]).alias("q"))
    out = exact.join(sizes, by).join(bounds, by, "left")
    lo, hi = F.col("q")[0], F.col("q")[1]
    return out.select(*by, "n", "median", F.least(lo, F.col("median")).alias("ci_lower"),
                      F.greatest(hi, F.col("median")).alias("ci_upper"))


MDE_GRID = (0.05, 0.10, 0.20)


def segment_sample_size(tickets: DataFrame, segment: str = "channel", mde_grid=MDE_GRID) -> DataFrame:
    """Sample size and duration per segment to detect relative changes of the solved rate,
    from the measured baseline rate and daily traffic."""
    g = (tickets.filter(F.col(segment).isNotNull()).groupBy(segment)
         .agg((F.count_if(F.col("status") == "Solved") / F.count(F.lit(1))).alias("baseline_rate"),
              (F.count(F.lit(1)) / F.count_distinct(F.to_date("created_at"))).alias("daily_rows")))
    g = g.withColumn("mde", F.explode(F.array(*[F.lit(float(m)) for m in mde_grid])))
    p1 = F.col("baseline_rate")
    p2 = p1 * (1 + F.col("mde"))
    pbar = (p1 + p2) / 2
    n = F.pow((Z_975 * F.sqrt(2 * pbar * (1 - pbar)) + Z_80 * F.sqrt(p1 * (1 - p1) + p2 * (1 - p2)))
              / (p2 - p1), 2)
    valid = (p1 > 0) & (p2 < 1)
    n_arm = F.when(valid, F.ceil(n)).cast("long")
    return g.select(segment, "mde", "baseline_rate", "daily_rows", n_arm.alias("n_per_arm")) \
        .withColumn("total_sample", 2 * F.col("n_per_arm")) \
        .withColumn("days", F.ceil(F.col("total_sample") / F.col("daily_rows")).cast("long"))


def segment_power(tickets: DataFrame, segment: str = "channel", delta: float = 0.02) -> DataFrame:
    """Power to detect an absolute change ``delta`` in the SLA-breach rate per segment,
    with half of the measured rows in each arm."""
    g = (tickets.filter(F.col(segment).isNotNull()).groupBy(segment)
         .agg(F.avg(breach_by_rule().cast("double")).alias("baseline_rate"),
              (F.count(F.lit(1)) / 2.0).alias("n_per_arm")))
    p = F.col("baseline_rate")
    se = F.sqrt(2 * p * (1 - p) / F.col("n_per_arm"))
    g = g.withColumn("_z", F.when(se > 0, Z_975 - delta / se))
    power = F.when(F.col("_z").isNotNull(), 1 - p_norm_upper(-F.col("_z")))
    need = F.ceil(2 * p * (1 - p) * (Z_975 + Z_80) ** 2 / delta ** 2).cast("long")
    return g.select(segment, "baseline_rate", "n_per_arm", power.alias("power"), need.alias("n_needed")) \
        .withColumn("adequate", F.col("power") >= 0.80)


MEASURE_METRICS = ("csat_score", "resolution_time_min", "first_response_min")
FLAG_METRICS = ("solved", "sla_breach", "escalated")


def experiment_readout(ab: DataFrame, measures=MEASURE_METRICS, flags=FLAG_METRICS) -> DataFrame:
    """Every outcome at once: metrics are unpivoted to (experiment, metric, arm, value)
    so one aggregate computes all arm summaries, then Welch t for measures and
    Yates χ² for flags."""
    metrics = list(measures) + list(flags)
    base = ab.select("experiment_id", norm_arm().alias("arm"),
                     *[nan_to_null(F.col(m).cast("double")).alias(m) for m in metrics]) \
        .filter(F.col("arm").isin(*ARMS))
    long = base.unpivot(["experiment_id", "arm"], metrics, "metric", "v").filter(F.col("v").isNotNull())
    aggs = []
    for arm, s in (("control", "c"), ("variant", "v")):
        val = _in(arm, F.col("v"))
        aggs += [F.count(val).alias(f"n_{s}"), F.avg(val).alias(f"mean_{s}"),
                 F.var_samp(val).alias(f"var_{s}"), F.sum(val).alias(f"s_{s}")]
    by_arm = long.withColumns({"_c": _in("control", F.col("v")), "_v": _in("variant", F.col("v"))})
    g = grouped_with_quantiles(by_arm, ["experiment_id", "metric"], aggs,
                               [("median_c", "_c", 0.5), ("median_v", "_v", 0.5)], few_groups=True)
    is_flag = F.col("metric").isin(*flags)
    w = welch_columns()
    chi2, ok = yates_chi2(F.col("s_c"), F.col("n_c").cast("double"), F.col("s_v"), F.col("n_v").cast("double"))
    stat = F.when(is_flag, F.when(ok, chi2)).otherwise(F.col("_t"))
    g = g.withColumn("_t", w["t"]).withColumn("_df", w["df"]).withColumn("statistic", stat)
    p = F.when(is_flag, F.when(F.col("statistic").isNotNull(), p_chi2("statistic", F.lit(1.0)))) \
        .otherwise(p_t_two_sided("_t", "_df"))
    return g.select(
        "experiment_id", "metric", F.when(is_flag, "chi2_yates").otherwise("welch_t").alias("test"),
        F.col("n_c").alias("n_control"), F.col("n_v").alias("n_variant"),
        F.col("mean_c").alias("control_mean"), F.col("mean_v").alias("variant_mean"),
        F.col("median_c").alias("control_median"), F.col("median_v").alias("variant_median"),
        F.when(F.col("mean_c") != 0, 100.0 * (F.col("mean_v") - F.col("mean_c")) / F.col("mean_c"))
        .alias("lift_pct"),
        "statistic", p.alias("p_value")).withColumn("significant", F.col("p_value") < 0.05)


#: Share of tickets that each experiment plans to give the variant; half where nothing is named.
PLANNED_SHARES = {"exp_auto_tagging": 0.45}


def experiment_validity(ab: DataFrame, planned: dict[str, float] = PLANNED_SHARES) -> DataFrame:
    """Whether each experiment's assignment is sound: arm sizes against the plan, tickets in both arms, unusable labels.

    Tickets count once, however often they were logged, and those seen in both arms belong to neither.
    A small split_p says that the arms are not split as planned, so a readout would mislead.
    """
    arm = norm_arm()
    seen = lambda name: F.coalesce(F.bool_or(arm == name), F.lit(False))
    tickets = ab.groupBy("experiment_id", "ticket_id").agg(
        seen("control").alias("c"), seen("variant").alias("v"),
        F.count_if(~F.coalesce(arm.isin("control", "variant"), F.lit(False))).alias("invalid"))
    arms = tickets.groupBy("experiment_id").agg(
        F.count_if(F.col("c") & ~F.col("v")).alias("n_control"), F.count_if(F.col("v") & ~F.col("c")).alias("n_variant"),
        F.count_if(F.col("c") & F.col("v")).alias("in_both"), F.sum("invalid").alias("invalid_rows"))
    share, n = lookup(planned, F.col("experiment_id"), 0.5), F.col("n_control") + F.col("n_variant")
    # With two arms both differ from the plan by the same number of tickets.
    statistic = F.try_divide((F.col("n_variant") - n * share) ** 2, n * share * (1 - share))
    return arms.select("*", F.try_divide("n_variant", n).alias("variant_share"),
                       F.when(statistic.isNotNull(), p_chi2(statistic, F.lit(1.0))).alias("split_p"))


def stack_arms(groups: dict[str, DataFrame], label: str = "arm") -> DataFrame:
    """UNION ALL of several frames, each tagged with its name."""
    frames = [df.withColumn(label, F.lit(name)) for name, df in groups.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out



# --- reference SQL (DuckDB) for the statistics, used as tests --------------
# DuckDB has no t or chi-square distribution, so p-values and t quantiles are
# checked separately against published values.

_ARMS_SQL = """SELECT experiment_id, lower(trim(arm)) AS arm, *
  EXCLUDE (experiment_id, arm) FROM ab_results WHERE lower(trim(arm)) IN ('control', 'variant')"""


def _v(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


AB_TTEST_STATS_SQL = f"""
WITH r AS (SELECT experiment_id, arm, {_v('csat_score')} AS v FROM ({_ARMS_SQL})),
m AS (SELECT experiment_id,
  count(v) FILTER (WHERE arm = 'control') AS n_c, avg(v) FILTER (WHERE arm = 'control') AS mean_c,
  var_samp(v) FILTER (WHERE arm = 'control') AS var_c,
  count(v) FILTER (WHERE arm = 'variant') AS n_v, avg(v) FILTER (WHERE arm = 'variant') AS mean_v,
  var_samp(v) FILTER (WHERE arm = 'variant') AS var_v FROM r GROUP BY experiment_id)
SELECT experiment_id, n_c AS n_control, n_v AS n_variant, mean_c AS mean_control, mean_v AS mean_variant,
  mean_v - mean_c AS diff, (mean_c - mean_v) / sqrt(var_c / n_c + var_v / n_v) AS t_stat,
  power(var_c / n_c + var_v / n_v, 2) / (power(var_c / n_c, 2) / (n_c - 1) + power(var_v / n_v, 2) / (n_v - 1)) AS df,
  CASE WHEN sqrt(((n_c - 1) * var_c + (n_v - 1) * var_v) / (n_c + n_v - 2)) > 0
       THEN (mean_v - mean_c) / sqrt(((n_c - 1) * var_c + (n_v - 1) * var_v) / (n_c + n_v - 2)) ELSE 0 END AS cohens_d,
  CASE WHEN mean_c <> 0 THEN 100 * (mean_v - mean_c) / mean_c ELSE 0 END AS lift_pct,
  mean_v - mean_c - 1.959964 * sqrt(var_c / n_c + var_v / n_v) AS ci_lower,
  mean_v - mean_c + 1.959964 * sqrt(var_c / n_c + var_v / n_v) AS ci_upper
FROM m WHERE n_c >= 2 AND n_v >= 2
"""

AB_MANN_WHITNEY_STATS_SQL = f"""
WITH r AS (SELECT experiment_id, arm, {_v('resolution_time_min')} AS v FROM ({_ARMS_SQL})
           WHERE {_v('resolution_time_min')} IS NOT NULL),
k AS (SELECT *, rank() OVER (PARTITION BY experiment_id ORDER BY v)
        + (count(*) OVER (PARTITION BY experiment_id, v) - 1) / 2.0 AS mr FROM r),
s AS (SELECT experiment_id, count(*) FILTER (WHERE arm = 'control') AS n_c,
        count(*) FILTER (WHERE arm = 'variant') AS n_v, sum(mr) FILTER (WHERE arm = 'control') AS r_c
      FROM k GROUP BY experiment_id)
SELECT experiment_id, n_c AS n_control, n_v AS n_variant, r_c - n_c * (n_c + 1) / 2.0 AS u_control,
  1 - 2 * (r_c - n_c * (n_c + 1) / 2.0) / (n_c * n_v) AS rank_biserial,
  CASE WHEN abs(1 - 2 * (r_c - n_c * (n_c + 1) / 2.0) / (n_c * n_v)) < 0.3 THEN 'Small'
       WHEN abs(1 - 2 * (r_c - n_c * (n_c + 1) / 2.0) / (n_c * n_v)) < 0.5 THEN 'Medium' ELSE 'Large' END
    AS effect_label
FROM s WHERE n_c > 0 AND n_v > 0
"""

AB_PROPORTIONS_STATS_SQL = f"""
WITH r AS (SELECT experiment_id, arm, solved::DOUBLE AS v FROM ({_ARMS_SQL}) WHERE solved IS NOT NULL),
g AS (SELECT experiment_id, count(*) FILTER (WHERE arm = 'control') AS n_c,
        count(*) FILTER (WHERE arm = 'variant') AS n_v, sum(v) FILTER (WHERE arm = 'control') AS s_c,
        sum(v) FILTER (WHERE arm = 'variant') AS s_v FROM r GROUP BY 1),
e AS (SELECT *, n_c + n_v AS n, s_c + s_v AS succ, n_c + n_v - s_c - s_v AS fail FROM g WHERE n_c > 0 AND n_v > 0),
c AS (SELECT *, CASE WHEN succ > 0 AND fail > 0 THEN
   power(greatest(abs(s_c - n_c * succ / n) - 0.5, 0), 2) / (n_c * succ / n)
 + power(greatest(abs(n_c - s_c - n_c * fail / n) - 0.5, 0), 2) / (n_c * fail / n)
 + power(greatest(abs(s_v - n_v * succ / n) - 0.5, 0), 2) / (n_v * succ / n)
 + power(greatest(abs(n_v - s_v - n_v * fail / n) - 0.5, 0), 2) / (n_v * fail / n) END AS chi2 FROM e)
SELECT experiment_id, n_c AS n_control, n_v AS n_variant, s_c / n_c AS rate_control, s_v / n_v AS rate_variant,
  s_v / n_v - s_c / n_c AS diff, CASE WHEN s_c > 0 THEN 100 * (s_v / n_v - s_c / n_c) / (s_c / n_c) END AS lift_pct,
  chi2, s_v / n_v - s_c / n_c - 1.959964 * sqrt(succ / n * (1 - succ / n) * (1.0 / n_c + 1.0 / n_v)) AS ci_lower,
  s_v / n_v - s_c / n_c + 1.959964 * sqrt(succ / n * (1 - succ / n) * (1.0 / n_c + 1.0 / n_v)) AS ci_upper,
  sqrt(chi2 / n) AS cramers_v
FROM c
"""

CI_MEAN_STATS_SQL = f"""
SELECT experiment_id, arm, count(v) AS n, avg(v) AS mean, stddev_samp(v) / sqrt(count(v)) AS se
FROM (SELECT experiment_id, arm, {_v('csat_score')} AS v FROM ({_ARMS_SQL})) WHERE v IS NOT NULL
GROUP BY 1, 2 HAVING count(v) >= 2
"""

CI_PROPORTION_SQL = f"""
WITH g AS (SELECT experiment_id, arm, count(*) AS n, avg(sla_breach::DOUBLE) AS p FROM ({_ARMS_SQL}) GROUP BY 1, 2)
SELECT experiment_id, arm, n, 100 * p AS rate_pct,
  greatest(0.0, 100 * (p - 1.959964 * sqrt(p * (1 - p) / n))) AS ci_lower,
  least(100.0, 100 * (p + 1.959964 * sqrt(p * (1 - p) / n))) AS ci_upper FROM g
"""

SEGMENT_SAMPLE_SIZE_SQL = """
WITH g AS (SELECT channel, avg(CASE WHEN status = 'Solved' THEN 1.0 ELSE 0.0 END) AS baseline_rate,
             count(*)::DOUBLE / count(DISTINCT CAST(created_at AS DATE)) AS daily_rows
           FROM helpdesk_tickets WHERE channel IS NOT NULL GROUP BY channel),
m AS (SELECT *, unnest([0.05, 0.10, 0.20]) AS mde FROM g),
p AS (SELECT *, baseline_rate * (1 + mde) AS p2, (baseline_rate + baseline_rate * (1 + mde)) / 2 AS pbar FROM m),
n AS (SELECT *, CASE WHEN baseline_rate > 0 AND p2 < 1 THEN CAST(ceil(power(
   (1.959964 * sqrt(2 * pbar * (1 - pbar)) + 0.841621 * sqrt(baseline_rate * (1 - baseline_rate) + p2 * (1 - p2)))
   / (p2 - baseline_rate), 2)) AS BIGINT) END AS n_per_arm FROM p)
SELECT channel, mde::DOUBLE AS mde, baseline_rate, daily_rows, n_per_arm, 2 * n_per_arm AS total_sample,
  CAST(ceil(2 * n_per_arm / daily_rows) AS BIGINT) AS days FROM n
"""

SEGMENT_POWER_STATS_SQL = """
WITH g AS (SELECT channel, avg(CASE WHEN COALESCE(resolution_minutes > CASE priority WHEN 'Critical' THEN 720
             WHEN 'High' THEN 1440 WHEN 'Medium' THEN 2880 WHEN 'Low' THEN 4320 END, false) THEN 1.0 ELSE 0.0 END)
             AS baseline_rate, count(*) / 2.0 AS n_per_arm
           FROM helpdesk_tickets WHERE channel IS NOT NULL GROUP BY channel)
SELECT channel, baseline_rate, n_per_arm,
  CAST(ceil(2 * baseline_rate * (1 - baseline_rate) * power(1.959964 + 0.841621, 2) / power(0.02, 2)) AS BIGINT)
    AS n_needed FROM g
"""
