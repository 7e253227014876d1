"""Causal estimators for the priority-support programme study.

Difference-in-differences, propensity scores and matching, covariate balance,
instrumental variables, regression discontinuity and subgroup effects. All
estimators reduce to grouped moments or per-segment least squares; matching
uses running counts over the score order instead of pairing every treated
unit with every control.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


from servicelens.functions.distributions import p_chi2, p_t_two_sided, q_t
from servicelens.functions.exprs import nan_to_null, safe_corr
from servicelens.functions.frames import with_scalars
from servicelens.functions.linalg import complete_rows, ols
from servicelens.functions.ranks import quantiles, running_before
from servicelens.operators.experiments import poisson_draw
from servicelens.operators.regression import fit_penalized_logistic, zscore

COVARIATES = ["ticket_complexity", "agent_experience_years", "response_time_historical", "prior_tickets"]


def t_inference(est: Column, se: Column, dof: Column) -> dict[str, Column]:
    t = F.when(se > 0, est / se)
    crit = q_t(F.lit(0.975), dof.cast("double"))
    return {"t": t, "p": F.when(t.isNotNull(), p_t_two_sided(t, dof.cast("double"))),
            "lo": est - crit * se, "hi": est + crit * se}


def diff_in_diff(units: DataFrame, pre: str = "csat_before", post: str = "csat_after",
                 treated: str = "treated") -> DataFrame:
    """Four cell means and the interaction of y ~ 1 + treated + post + treated·post.

    The model is saturated, so the interaction equals the difference of
    differences and its variance is s²·Σ 1/n_cell; everything comes from one
    aggregate over the stacked (unit, period) rows.
    """
    outcome = lambda c: nan_to_null(F.col(c).cast("double")).alias("y")
    stacked = (units.select(F.col(treated).alias("g"), F.lit(0).alias("t"), outcome(pre))
               .unionByName(units.select(F.col(treated).alias("g"), F.lit(1).alias("t"), outcome(post)))
               .filter(F.col("y").isNotNull()))
    aggs = [F.count(F.lit(1)).alias("N"), F.var_samp("y").alias("var_all")]
    for g in (0, 1):
        for t in (0, 1):
            y = F.when((F.col("g") == g) & (F.col("t") == t), F.col("y"))
            aggs += [F.count(y).alias(f"n{g}{t}"), F.avg(y).alias(f"m{g}{t}"), F.var_samp(y).alias(f"v{g}{t}")]
    s = stacked.agg(*aggs)
    sse = sum(((F.col(f"n{g}{t}") - 1) * F.coalesce(F.col(f"v{g}{t}"), F.lit(0.0)) for g in (0, 1) for t in (0, 1)),
              F.lit(0.0))
    dof = F.col("N") - 4
    did = (F.col("m11") - F.col("m10")) - (F.col("m01") - F.col("m00"))
    se = F.sqrt(F.try_divide(sse, F.when(dof > 0, dof)) * sum((F.try_divide(F.lit(1.0), F.col(f"n{g}{t}")) for g in (0, 1) for t in (0, 1)), F.lit(0.0)))
    s = s.withColumn("did", did).withColumn("se", se).withColumn("_sse", sse)
    inf = t_inference(F.col("did"), F.col("se"), dof)
    return s.select(
        F.col("m00").alias("control_pre"), F.col("m01").alias("control_post"),
        F.col("m10").alias("treated_pre"), F.col("m11").alias("treated_post"), "did", "se",
        inf["t"].alias("t_stat"), inf["p"].alias("p_value"), inf["lo"].alias("ci_lower"), inf["hi"].alias("ci_upper"),
        (1 - F.try_divide("_sse", (F.col("N") - 1) * F.col("var_all"))).alias("r2"),
        F.try_divide(100.0 * F.col("did"), F.col("m00")).alias("relative_effect_pct"), F.col("N").alias("n_obs"))


def propensity_scores(units: DataFrame, treated: str = "treated", covariates=None,
                      keep: tuple = ("unit_id",)) -> DataFrame:
    """P(treated | covariates) from a logistic model (Σ log-loss + ½·Σβ², intercept
    free) on z-scored covariates, for every complete unit."""
    covariates = list(covariates or COVARIATES)
    rows = complete_rows(units.select(*keep, *[c for c in units.columns if c not in keep]), covariates)
    rows = rows.withColumn("_label", F.col(treated).cast("double"))
    rows = zscore(rows, covariates)
    model, data = fit_penalized_logistic(rows, "_label", [f"z_{c}" for c in covariates])
    scored = model.transform(data)
    return scored.withColumn("propensity", vector_to_array("probability")[1]) \
        .drop("features", "rawPrediction", "probability", "prediction", "_label",
              *[f"z_{c}" for c in covariates])


def nearest_controls(scored: DataFrame, score: str = "propensity", treated: str = "treated",
                     outcome: str = "y", id_col: str = "unit_id") -> DataFrame:
    """Nearest control (with replacement) of every treated row on ``score``.

    Controls are numbered in score order and every treated row counts the
    controls at or below its score, both by one range-partitioned running
    count; the nearest controls are then the ones numbered just below and at
    that count, fetched with two equi-joins. Ties in distance go to the lower one.
    """
    pts = scored.select(F.col(id_col).alias("_id"), F.col(score).cast("double").alias("_s"),
                        F.col(treated).alias("_g"), F.col(outcome).alias("_y"))
    pts = pts.withColumn("_kind", F.when(F.col("_g") == 1, 1).otherwise(0)) \
        .withColumn("_c", F.when(F.col("_g") == 1, 0).otherwise(1))
    counted = running_before(pts, "_s", ["_c"], ["_kind", "_id"])
    controls = counted.filter(F.col("_g") != 1).select(F.col("_c_before").alias("_pos"),
                                                       F.col("_s").alias("_cs"), F.col("_y").alias("_cy"))
    tr = counted.filter(F.col("_g") == 1).select("_id", "_s", "_y", F.col("_c_before").alias("_k"))
    lower = controls.select((F.col("_pos") + 1).alias("_k"), F.col("_cs").alias("_ls"), F.col("_cy").alias("_ly"))
    upper = controls.select(F.col("_pos").alias("_k"), F.col("_cs").alias("_us"), F.col("_cy").alias("_uy"))
    m = tr.join(lower, "_k", "left").join(upper, "_k", "left")
    use_lower = F.col("_us").isNull() | (F.col("_ls").isNotNull() & (F.col("_s") - F.col("_ls") <= F.col("_us") - F.col("_s")))
    return m.select(F.col("_id").alias(id_col), F.col("_s").alias(score), F.col("_y").alias("outcome"),
                    F.when(use_lower, F.col("_ly")).otherwise(F.col("_uy")).alias("matched_outcome"),
                    F.abs(F.col("_s") - F.when(use_lower, F.col("_ls")).otherwise(F.col("_us"))).alias("distance"))


def psm_effect(units: DataFrame, outcome: str = "csat_after", treated: str = "treated", covariates=None,
               caliper: float | None = None, resamples: int = 100, seed: int = 42) -> DataFrame:
    """Effect on the treated by 1-nearest-neighbour propensity matching with
    replacement, with a Poisson-bootstrap SE and percentile interval over treated units."""
    scored = propensity_scores(units.filter(F.col(outcome).isNotNull()), treated, covariates) \
        .withColumn("y", F.col(outcome).cast("double"))
    pairs = nearest_controls(scored, "propensity", treated, "y")
    if caliper is not None:
        pairs = pairs.filter(F.col("distance") <= caliper)
    pairs = pairs.filter(F.col("matched_outcome").isNotNull()) \
        .withColumn("effect", F.col("outcome") - F.col("matched_outcome"))
    point = pairs.agg(F.count(F.lit(1)).alias("n_matched"), F.avg("effect").alias("att"))
    pooled = pairs.groupBy("unit_id", "effect").agg(F.count(F.lit(1)).alias("c"))
    reps = pooled.withColumn("b", F.explode(F.sequence(F.lit(1), F.lit(resamples))))
    h = F.xxhash64("unit_id", "effect", "b", F.lit(seed))
    u = (F.pmod(h, F.lit(1 << 53)).cast("double") + 0.5) / float(1 << 53)
    reps = reps.withColumn("w", poisson_draw(F.col("c"), u))
    boot = reps.groupBy("b").agg((F.sum(F.col("w") * F.col("effect")) / F.sum("w")).alias("att_b"))
    spread = boot.agg(F.stddev_samp("att_b").alias("se"), F.percentile("att_b", [0.025, 0.975]).alias("q"))
    n_t = scored.agg(F.count_if(F.col(treated) == 1).alias("n_treated"),
                     F.count_if(F.col(treated) != 1).alias("n_control"))
    out = with_scalars(with_scalars(point, spread), n_t)
    return out.select(F.lit("nearest_neighbor").alias("method"), "n_treated", "n_control", "n_matched", "att",
                      "se", F.col("q")[0].alias("ci_lower"), F.col("q")[1].alias("ci_upper"))


def match_radius(units: DataFrame, score: Column, caliper: str = "0.01", outcome: str = "csat_after",
                 treated: str = "treated", id_col: str = "unit_id") -> DataFrame:
    """For each treated row, every control within ``caliper`` (inclusive, exact decimal
    arithmetic, with replacement): count, mean outcome and the difference.

    Counts and outcome sums of controls below each window edge come from one
    range-partitioned running sum over the score order, so no treated-control
    pairs are formed.
    """
    c = F.lit(caliper).cast("decimal(20,10)")
    rows = units.filter(nan_to_null(F.col(outcome).cast("double")).isNotNull()).select(
        F.col(id_col).alias("_id"), score.cast("decimal(20,10)").alias("_s"), F.col(treated).alias("_g"),
        F.col(outcome).cast("double").alias("_y"))
    point = lambda side, value, kind, n, y: F.struct(
        F.lit(side).alias("_side"), value.cast("decimal(21,10)").alias("_v"), F.lit(kind).alias("_kind"),
        F.lit(n).alias("_n"), y.alias("_sum"))
    window = F.array(point("lo", F.col("_s") - c, -1, 0, F.lit(0.0)), point("hi", F.col("_s") + c, 1, 0, F.lit(0.0)))
    control = F.array(point("c", F.col("_s"), 0, 1, F.col("_y")))
    # Both edges of a treated row come from one pass and carry its values, so nothing is joined on the row number.
    pts = (rows.filter(F.col("_g").isNotNull()).withColumn("_row", F.monotonically_increasing_id())
           .select("_row", "_id", "_s", "_y", F.explode(F.when(F.col("_g") == 1, window).otherwise(control)).alias("_p"))
           .select("_row", "_id", "_s", "_y", "_p.*").withColumn("_vd", F.col("_v").cast("double")))
    counted = running_before(pts, "_vd", ["_n", "_sum"], ["_v", "_kind"])
    inside = lambda total: (F.sum(F.when(F.col("_side") == "hi", F.col(total)))
                            - F.sum(F.when(F.col("_side") == "lo", F.col(total))))
    out = (counted.filter(F.col("_side") != "c").groupBy("_row", "_id", "_s", "_y")
           .agg(inside("_n_before").alias("n_matches"), inside("_sum_before").alias("_total"))
           .filter(F.col("n_matches") > 0))
    mean = F.col("_total") / F.col("n_matches")
    return out.select(F.col("_id").alias(id_col), F.col("_s").cast("double").alias("score"),
                      F.col("n_matches").cast("long"), mean.alias("control_mean"), (F.col("_y") - mean).alias("effect"))


def match_strata(units: DataFrame, score: Column, outcome: str = "csat_after", treated: str = "treated",
                 strata: int = 5) -> DataFrame:
    """Treated and control means per score quantile stratum (top stratum closed)."""
    rows = units.filter(F.col(outcome).isNotNull()).select(
        score.cast("double").alias("s"), F.col(treated).alias("g"), F.col(outcome).cast("double").alias("y"))
    probs = [i / strata for i in range(1, strata)]
    edges = quantiles(rows, "s", probs).withColumnRenamed("q", "_e")
    with_edges = with_scalars(rows, edges)
    stratum = F.size(F.filter("_e", lambda e: e < F.col("s"))) + 1
    st = with_edges.withColumn("stratum", stratum.cast("int"))
    g = st.groupBy("stratum").agg(
        F.count_if(F.col("g") == 1).alias("n_treated"), F.count_if(F.col("g") != 1).alias("n_control"),
        F.avg(F.when(F.col("g") == 1, F.col("y"))).alias("treated_mean"),
        F.avg(F.when(F.col("g") != 1, F.col("y"))).alias("control_mean"))
    return g.filter((F.col("n_treated") > 0) & (F.col("n_control") > 0)) \
        .withColumn("effect", F.col("treated_mean") - F.col("control_mean"))


BALANCE_COVARIATES = COVARIATES + ["account_score"]


def covariate_balance(units: DataFrame, treated: str = "treated", covariates=None) -> DataFrame:
    """Standardized mean differences and common support per covariate."""
    covariates = list(covariates or BALANCE_COVARIATES)
    long = (units.select(F.col(treated).alias("g"), *[F.col(c).cast("double").alias(c) for c in covariates])
            .unpivot(["g"], covariates, "covariate", "v").filter(F.col("v").isNotNull()))
    t, c = F.col("g") == 1, F.col("g") == 0
    s = long.groupBy("covariate").agg(
        F.avg(F.when(t, F.col("v"))).alias("mean_treated"), F.avg(F.when(c, F.col("v"))).alias("mean_control"),
        F.var_samp(F.when(t, F.col("v"))).alias("var_treated"), F.var_samp(F.when(c, F.col("v"))).alias("var_control"),
        F.greatest(F.min(F.when(t, F.col("v"))), F.min(F.when(c, F.col("v")))).alias("support_low"),
        F.least(F.max(F.when(t, F.col("v"))), F.max(F.when(c, F.col("v")))).alias("support_high"))
    share = long.join(s.select("covariate", "support_low", "support_high"), "covariate").groupBy("covariate").agg(
        (F.count_if(F.col("v").between(F.col("support_low"), F.col("support_high"))) / F.count(F.lit(1)))
        .alias("support_share"))
    den = F.sqrt((F.col("var_treated") + F.col("var_control")) / 2)
    smd = F.when(den > 0, (F.col("mean_treated") - F.col("mean_control")) / den)
    return s.join(share, "covariate").select(
        "covariate", "mean_treated", "mean_control", "var_treated", "var_control", smd.alias("smd"),
        (F.abs(smd) < 0.1).alias("balanced"), "support_low", "support_high", "support_share")


def iv_2sls(units: DataFrame, outcome: str = "csat_after", treatment: str = "treated",
            instrument: str = "offered") -> DataFrame:
    """Just-identified two-stage least squares with intercepts, from covariances."""
    rows = units.filter(F.col(outcome).isNotNull()).select(
        F.col(instrument).cast("double").alias("z"), F.col(treatment).cast("double").alias("t"),
        F.col(outcome).cast("double").alias("y")).dropna()
    m = rows.agg(F.count(F.lit(1)).alias("n"), F.covar_pop("z", "y").alias("czy"), F.covar_pop("z", "t").alias("czt"),
                 F.var_pop("z").alias("vz"), F.var_pop("t").alias("vt"), F.var_pop("y").alias("vy"),
                 F.covar_pop("t", "y").alias("cty"), safe_corr("z", "t").alias("corr_zt"))
    n = F.col("n").cast("double")
    beta = F.try_divide("czy", "czt")
    ssu = n * (F.col("vy") - 2 * beta * F.col("cty") + beta * beta * F.col("vt"))
    spare = F.when(n > 2, n - 2)
    se = F.try_divide(F.sqrt(ssu / spare * n * F.col("vz")), F.abs(n * F.col("czt")))
    gamma = F.try_divide("czt", "vz")
    sse1 = n * (F.col("vt") - gamma * F.col("czt"))
    se_g = F.sqrt(F.try_divide(sse1 / spare, n * F.col("vz")))
    m = m.withColumn("effect", beta).withColumn("se", se).withColumn("first_stage_f", F.try_divide(gamma, se_g) ** 2)
    inf = t_inference(F.col("effect"), F.col("se"), F.col("n") - 2)
    return m.select("n", "effect", "se", inf["t"].alias("t_stat"), inf["p"].alias("p_value"),
                    inf["lo"].alias("ci_lower"), inf["hi"].alias("ci_upper"), "first_stage_f",
                    (F.col("first_stage_f") > 10).alias("strong_instrument"), "corr_zt")


def regression_discontinuity(units: DataFrame, running: str = "account_score", outcome: str = "csat_after",
                             cutoff: float = 70.0, bandwidth: float = 10.0, min_rows: int = 30) -> DataFrame:
    """Sharp discontinuity: local linear fit with separate slopes on each side
    (rectangular kernel); the jump is the coefficient of the treatment indicator."""
    rows = units.filter(F.col(outcome).isNotNull() & (F.abs(F.col(running) - cutoff) <= bandwidth)).select(
        (F.col(running) - cutoff).cast("double").alias("dist"),
        F.when(F.col(running) >= cutoff, 1.0).otherwise(0.0).alias("above"),
        F.col(outcome).cast("double").alias("y"))
    rows = rows.withColumn("dist_above", F.col("dist") * F.col("above"))
    counts = rows.agg(F.count_if(F.col("above") == 0).alias("n_left"), F.count_if(F.col("above") == 1).alias("n_right"))
    fit = ols(rows, [], ["dist", "above", "dist_above"], "y")
    ok = (F.col("n_left") + F.col("n_right")) >= min_rows
    out = with_scalars(counts, fit)
    return out.select("n_left", "n_right", *[F.when(ok, F.col(src)[2]).alias(dst) for src, dst in
                                             (("coef", "effect"), ("se", "se"), ("t_stat", "t_stat"),
                                              ("p_value", "p_value"), ("ci_lower", "ci_lower"),
                                              ("ci_upper", "ci_upper"))])


def subgroup_effects(units: DataFrame, outcome: str = "csat_after", treated: str = "treated",
                     categorical: str = "customer_tier", continuous: str = "ticket_complexity",
                     min_per_arm: int = 5) -> DataFrame:
    """Treated − control difference overall and per subgroup level (categorical
    levels and quartiles of a continuous variable), with unpooled SE."""
    rows = units.filter(F.col(outcome).isNotNull()).select(
        F.col(treated).alias("g"), F.col(outcome).cast("double").alias("y"), F.col(categorical).alias("_cat"),
        F.col(continuous).cast("double").alias("_x"))
    edges = quantiles(rows, "_x", [0.25, 0.5, 0.75]).withColumnRenamed("q", "_e")
    q = F.concat(F.lit("Q"), (F.size(F.filter("_e", lambda e: e < F.col("_x"))) + 1).cast("string"))
    labeled = with_scalars(rows, edges).select("g", "y", F.explode(F.array(
        F.struct(F.lit("overall").alias("variable"), F.lit("all").alias("level")),
        F.struct(F.lit(categorical).alias("variable"), F.col("_cat").cast("string").alias("level")),
        F.struct(F.lit(continuous).alias("variable"), F.when(F.col("_x").isNotNull(), q).alias("level")))).alias("k"))
    labeled = labeled.select("g", "y", "k.variable", "k.level").filter(F.col("level").isNotNull())
    t, c = F.col("g") == 1, F.col("g") != 1
    s = labeled.groupBy("variable", "level").agg(
        F.count(F.when(t, F.col("y"))).alias("n_treated"), F.count(F.when(c, F.col("y"))).alias("n_control"),
        F.avg(F.when(t, F.col("y"))).alias("_mt"), F.avg(F.when(c, F.col("y"))).alias("_mc"),
        F.var_samp(F.when(t, F.col("y"))).alias("_vt"), F.var_samp(F.when(c, F.col("y"))).alias("_vc"))
    s = s.filter((F.col("n_treated") > min_per_arm) & (F.col("n_control") > min_per_arm))
    effect = F.col("_mt") - F.col("_mc")
    se = F.sqrt(F.col("_vt") / F.col("n_treated") + F.col("_vc") / F.col("n_control"))
    s = s.withColumn("effect", effect).withColumn("se", se)
    tstat = F.when(F.col("se") > 0, F.col("effect") / F.col("se"))
    s = s.withColumn("t_stat", tstat)
    dof = (F.col("n_treated") + F.col("n_control") - 2).cast("double")
    return s.select("variable", "level", "n_treated", "n_control", "effect", "se", "t_stat",
                    F.when(F.col("t_stat").isNotNull(), p_t_two_sided("t_stat", dof)).alias("p_value"))


def heterogeneity_q(subgroups: DataFrame) -> DataFrame:
    """Cochran's Q across the levels of each subgroup variable."""
    s = subgroups.filter((F.col("variable") != "overall") & (F.col("se") > 0)) \
        .withColumn("w", 1 / (F.col("se") * F.col("se")))
    pooled = s.groupBy("variable").agg(F.count(F.lit(1)).alias("levels"),
                                       (F.sum(F.col("w") * F.col("effect")) / F.sum("w")).alias("pooled_effect"))
    q = s.join(pooled, "variable").groupBy("variable").agg(
        F.first("levels").alias("levels"), F.first("pooled_effect").alias("pooled_effect"),
        F.sum(F.col("w") * (F.col("effect") - F.col("pooled_effect")) ** 2).alias("_q"))
    ok = F.col("levels") >= 2
    q = q.withColumn("q_stat", F.when(ok, F.col("_q"))).withColumn("df", (F.col("levels") - 1).cast("long"))
    q = q.withColumn("p_value", F.when(ok, p_chi2("q_stat", F.col("df").cast("double"))))
    return q.select("variable", "levels", "pooled_effect", "q_stat", "df", "p_value",
                    (F.col("p_value") < 0.05).alias("heterogeneous"))


# --- reference SQL (DuckDB), used as tests --------------------------------

MATCH_RADIUS_SQL = """
WITH r AS (SELECT unit_id, CAST(account_score AS DECIMAL(20, 6)) AS a, treated, csat_after AS y,
             row_number() OVER () AS rid FROM program_units WHERE csat_after IS NOT NULL)
SELECT t.unit_id, t.a::DOUBLE / 100 AS score, count(*) AS n_matches, avg(c.y) AS control_mean, t.y - avg(c.y) AS effect
FROM r t JOIN r c ON c.treated <> 1 AND abs(t.a - c.a) <= 1.0
WHERE t.treated = 1 GROUP BY t.unit_id, t.a, t.y, t.rid
"""

MATCH_STRATA_SQL = """
WITH r AS (SELECT account_score / 100.0 AS s, treated AS g, csat_after AS y FROM program_units WHERE csat_after IS NOT NULL),
e AS (SELECT quantile_cont(s, [0.2, 0.4, 0.6, 0.8]) AS q FROM r),
k AS (SELECT CAST(CASE WHEN s <= q[1] THEN 1 WHEN s <= q[2] THEN 2 WHEN s <= q[3] THEN 3 WHEN s <= q[4] THEN 4 ELSE 5 END
                  AS INTEGER) AS stratum, g, y FROM r, e)
SELECT stratum, count(*) FILTER (WHERE g = 1) AS n_treated, count(*) FILTER (WHERE g <> 1) AS n_control,
  avg(y) FILTER (WHERE g = 1) AS treated_mean, avg(y) FILTER (WHERE g <> 1) AS control_mean,
  avg(y) FILTER (WHERE g = 1) - avg(y) FILTER (WHERE g <> 1) AS effect
FROM k GROUP BY stratum HAVING count(*) FILTER (WHERE g = 1) > 0 AND count(*) FILTER (WHERE g <> 1) > 0
"""


def _balance_select(c: str) -> str:
    return f"""SELECT '{c}' AS covariate, avg(v) FILTER (WHERE g = 1) AS mean_treated, avg(v) FILTER (WHERE g = 0) AS mean_control,
  var_samp(v) FILTER (WHERE g = 1) AS var_treated, var_samp(v) FILTER (WHERE g = 0) AS var_control,
  greatest(min(v) FILTER (WHERE g = 1), min(v) FILTER (WHERE g = 0)) AS support_low,
  least(max(v) FILTER (WHERE g = 1), max(v) FILTER (WHERE g = 0)) AS support_high, list(v) AS vals
FROM (SELECT treated AS g, {c}::DOUBLE AS v FROM program_units WHERE {c} IS NOT NULL)"""


COVARIATE_BALANCE_SQL = f"""
WITH b AS ({' UNION ALL '.join(_balance_select(c) for c in BALANCE_COVARIATES)})
SELECT covariate, mean_treated, mean_control, var_treated, var_control,
  (mean_treated - mean_control) / sqrt((var_treated + var_control) / 2) AS smd,
  abs((mean_treated - mean_control) / sqrt((var_treated + var_control) / 2)) < 0.1 AS balanced,
  support_low, support_high,
  len(list_filter(vals, lambda x: x BETWEEN support_low AND support_high))::DOUBLE / len(vals) AS support_share
FROM b
"""

DIFF_IN_DIFF_STATS_SQL = """
WITH s AS (SELECT treated AS g, 0 AS t, csat_before AS y FROM program_units WHERE csat_before IS NOT NULL
           UNION ALL SELECT treated, 1, csat_after FROM program_units WHERE csat_after IS NOT NULL),
c AS (SELECT g, t, count(*) AS n, avg(y) AS m, sum(power(y, 2)) - count(*) * power(avg(y), 2) AS ss FROM s GROUP BY 1, 2),
a AS (SELECT (SELECT count(*) FROM s) AS nn, (SELECT var_samp(y) FROM s) AS va, sum(ss) AS sse, sum(1.0 / n) AS inv FROM c)
SELECT (SELECT m FROM c WHERE g = 0 AND t = 0) AS control_pre, (SELECT m FROM c WHERE g = 0 AND t = 1) AS control_post,
  (SELECT m FROM c WHERE g = 1 AND t = 0) AS treated_pre, (SELECT m FROM c WHERE g = 1 AND t = 1) AS treated_post,
  (SELECT m FROM c WHERE g = 1 AND t = 1) - (SELECT m FROM c WHERE g = 1 AND t = 0)
   - (SELECT m FROM c WHERE g = 0 AND t = 1) + (SELECT m FROM c WHERE g = 0 AND t = 0) AS did,
  sqrt(sse / (nn - 4) * inv) AS se, 1 - sse / ((nn - 1) * va) AS r2, nn AS n_obs FROM a
"""

IV_2SLS_STATS_SQL = """
WITH r AS (SELECT offered::DOUBLE AS z, treated::DOUBLE AS t, csat_after AS y FROM program_units WHERE csat_after IS NOT NULL),
m AS (SELECT count(*) AS n, covar_pop(z, y) / covar_pop(z, t) AS effect, avg(z) AS mz, avg(t) AS mt, avg(y) AS my,
        corr(z, t) AS corr_zt, covar_pop(z, t) / var_pop(z) AS gamma FROM r),
u AS (SELECT sum(power(y - (my - effect * mt) - effect * t, 2)) AS ssu, sum(power(z - mz, 2)) AS szz,
        sum((z - mz) * (t - mt)) AS szt, sum(power(t - (mt - gamma * mz) - gamma * z, 2)) AS sse1 FROM r, m)
SELECT n, effect, sqrt(ssu / (n - 2) * szz) / abs(szt) AS se, effect / (sqrt(ssu / (n - 2) * szz) / abs(szt)) AS t_stat,
  power(gamma / sqrt(sse1 / (n - 2) / szz), 2) AS first_stage_f, power(gamma / sqrt(sse1 / (n - 2) / szz), 2) > 10
  AS strong_instrument, corr_zt FROM m, u
"""

SUBGROUP_EFFECTS_STATS_SQL = """
WITH r AS (SELECT treated AS g, csat_after AS y, customer_tier, ticket_complexity FROM program_units WHERE csat_after IS NOT NULL),
e AS (SELECT quantile_cont(ticket_complexity, [0.25, 0.5, 0.75]) AS q FROM r),
l AS (SELECT 'overall' AS variable, 'all' AS level, g, y FROM r
      UNION ALL SELECT 'customer_tier', customer_tier, g, y FROM r WHERE customer_tier IS NOT NULL
      UNION ALL SELECT 'ticket_complexity', CASE WHEN ticket_complexity <= q[1] THEN 'Q1' WHEN ticket_complexity <= q[2]
        THEN 'Q2' WHEN ticket_complexity <= q[3] THEN 'Q3' ELSE 'Q4' END, g, y FROM r, e WHERE ticket_complexity IS NOT NULL),
s AS (SELECT variable, level, count(*) FILTER (WHERE g = 1) AS n_treated, count(*) FILTER (WHERE g <> 1) AS n_control,
        avg(y) FILTER (WHERE g = 1) - avg(y) FILTER (WHERE g <> 1) AS effect,
        sqrt(var_samp(y) FILTER (WHERE g = 1) / count(*) FILTER (WHERE g = 1)
             + var_samp(y) FILTER (WHERE g <> 1) / count(*) FILTER (WHERE g <> 1)) AS se FROM l GROUP BY 1, 2)
SELECT variable, level, n_treated, n_control, effect, se, effect / se AS t_stat FROM s WHERE n_treated > 5 AND n_control > 5
"""

HETEROGENEITY_Q_STATS_SQL = f"""
WITH s AS ({SUBGROUP_EFFECTS_STATS_SQL}), k AS (SELECT *, 1 / (se * se) AS w FROM s WHERE variable <> 'overall' AND se > 0),
p AS (SELECT variable, count(*) AS levels, sum(w * effect) / sum(w) AS pooled_effect FROM k GROUP BY 1)
SELECT p.variable, levels, pooled_effect, CASE WHEN levels >= 2 THEN sum(w * power(effect - pooled_effect, 2)) END AS q_stat,
  levels - 1 AS df FROM p JOIN k USING (variable) GROUP BY p.variable, levels, pooled_effect
"""
