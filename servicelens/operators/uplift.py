"""Uplift (conditional average treatment effect) learners and effect description.

S-, T-, X- and doubly robust learners on boosted trees (MLlib GBTs). Fits are
shared: the T-learner's two outcome models also serve the X- and DR-learners,
and one logistic propensity model serves all. Every learner returns per-unit
effects plus a summary; its standard error is the influence-function SE of an
AIPW score built from that learner's own outcome predictions and the shared
propensity, so no bootstrap refits are needed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


from servicelens.functions.distributions import Z_975
from servicelens.functions.exprs import safe_corr
from servicelens.functions.frames import with_scalars
from servicelens.functions.linalg import complete_rows
from servicelens.functions.ranks import grouped_with_quantiles

FEATURES = ["ticket_complexity", "agent_experience_years", "response_time_historical", "prior_tickets"]
CATEGORICAL = ["customer_tier"]
PROPENSITY_CLIP = (0.05, 0.95)


def learner_frame(units: DataFrame, outcome: str = "csat_after", treated: str = "treated",
                  features=None, categorical=None) -> DataFrame:
    """Complete rows with a feature vector (numeric features and one-hot categories)."""
    features, categorical = list(features or FEATURES), list(categorical or CATEGORICAL)
    rows = complete_rows(units.filter(F.col(treated).isNotNull()), features + [outcome])
    for c in categorical:
        rows = rows.filter(F.col(c).isNotNull())
    rows = rows.select("unit_id", F.col(treated).cast("double").alias("T"), F.col(outcome).alias("y"),
                       *features, *categorical)
    stages = [StringIndexer(inputCols=categorical, outputCols=[f"{c}__idx" for c in categorical],
                            handleInvalid="keep"),
              OneHotEncoder(inputCols=[f"{c}__idx" for c in categorical],
                            outputCols=[f"{c}__vec" for c in categorical]),
              VectorAssembler(inputCols=features + [f"{c}__vec" for c in categorical], outputCol="x")]
    return Pipeline(stages=stages).fit(rows).transform(rows).select("unit_id", "T", "y", "x", *features)


def _gbt(label: str, trees: int, depth: int, seed: int, features: str = "x") -> GBTRegressor:
    return GBTRegressor(featuresCol=features, labelCol=label, maxIter=trees, maxDepth=depth, seed=seed)


def _predict(model, df: DataFrame, column: str) -> DataFrame:
    return model.transform(df).withColumnRenamed("prediction", column)


def _with_treatment(df: DataFrame, t: Column) -> DataFrame:
    """Features with a treatment value as the last one, as ``xt``."""
    return VectorAssembler(inputCols=["x", "_t"], outputCol="xt").transform(df.drop("xt").withColumn("_t", t))


class SharedFits:
    """Fits shared by the learners, computed on first use."""

    def __init__(self, data: DataFrame, trees: int = 100, depth: int = 4, seed: int = 42):
        self.data, self.trees, self.depth, self.seed = data, trees, depth, seed
        self._t = None
        self._e = None

    def outcome_models(self):
        if self._t is None:
            gbt = _gbt("y", self.trees, self.depth, self.seed)
            self._t = (gbt.fit(self.data.filter(F.col("T") == 0)), gbt.fit(self.data.filter(F.col("T") == 1)))
        return self._t

    def with_propensity(self, df: DataFrame) -> DataFrame:
        """Add ``e``, the clipped probability of treatment."""
        if self._e is None:
            self._e = LogisticRegression(featuresCol="x", labelCol="T", regParam=0.0, maxIter=200).fit(self.data)
        lo, hi = PROPENSITY_CLIP
        e = F.least(F.greatest(vector_to_array("probability")[1], F.lit(lo)), F.lit(hi))
        return self._e.transform(df).select(*df.columns, e.alias("e"))

    def predictions(self) -> DataFrame:
        """The data with ``mu0`` and ``mu1``, the outcome expected without and with treatment, and ``e``."""
        m0, m1 = self.outcome_models()
        return self.with_propensity(_predict(m1, _predict(m0, self.data, "mu0"), "mu1"))


def _aipw(mu0: Column, mu1: Column) -> Column:
    return (mu1 - mu0 + F.col("T") * (F.col("y") - mu1) / F.col("e")
            - (1 - F.col("T")) * (F.col("y") - mu0) / (1 - F.col("e")))


def summarize(effects: DataFrame, learner: str) -> DataFrame:
    """Per-unit effects with the learner's ATE, AIPW SE, interval and effect spread."""
    s = effects.agg(F.count(F.lit(1)).alias("n"), F.avg("cate").alias("ate"),
                    (F.stddev_pop("_psi") / F.sqrt(F.count(F.lit(1)))).alias("se"),
                    F.stddev_pop("cate").alias("cate_sd"), F.min("cate").alias("cate_min"),
                    F.max("cate").alias("cate_max"))
    out = with_scalars(effects.select("unit_id", "T", "cate"), s)
    return out.select(F.lit(learner).alias("learner"), "unit_id", F.col("T").cast("int").alias("treated"), "cate",
                      "n", "ate", "se", (F.col("ate") - Z_975 * F.col("se")).alias("ci_lower"),
                      (F.col("ate") + Z_975 * F.col("se")).alias("ci_upper"), "cate_sd", "cate_min", "cate_max")


def s_learner(fits: SharedFits) -> DataFrame:
    """One model of y on (x, T); effect μ(x, 1) − μ(x, 0)."""
    model = _gbt("y", fits.trees, fits.depth, fits.seed, "xt").fit(_with_treatment(fits.data, F.col("T")))
    eff = _predict(model, _with_treatment(fits.data, F.lit(0.0)), "mu0")
    eff = fits.with_propensity(_predict(model, _with_treatment(eff, F.lit(1.0)), "mu1"))
    eff = eff.withColumn("cate", F.col("mu1") - F.col("mu0")).withColumn("_psi", _aipw(F.col("mu0"), F.col("mu1")))
    return summarize(eff, "s_learner")


def t_learner(fits: SharedFits) -> DataFrame:
    """One model per arm; effect μ₁(x) − μ₀(x)."""
    eff = fits.predictions()
    eff = eff.withColumn("cate", F.col("mu1") - F.col("mu0")).withColumn("_psi", _aipw(F.col("mu0"), F.col("mu1")))
    return summarize(eff, "t_learner")


def x_learner(fits: SharedFits) -> DataFrame:
    """Imputed effects y − μ₀ (treated) and μ₁ − y (control), one second-stage model
    per arm, combined as e·τ₀ + (1 − e)·τ₁."""
    base = fits.predictions()
    imputed = base.withColumn("d", F.when(F.col("T") == 1, F.col("y") - F.col("mu0")).otherwise(F.col("mu1") - F.col("y")))
    gbt = _gbt("d", fits.trees, fits.depth, fits.seed)
    tau1 = gbt.fit(imputed.filter(F.col("T") == 1))
    tau0 = gbt.fit(imputed.filter(F.col("T") == 0))
    eff = _predict(tau0, _predict(tau1, base, "tau1"), "tau0")
    eff = eff.withColumn("cate", F.col("e") * F.col("tau0") + (1 - F.col("e")) * F.col("tau1")) \
        .withColumn("_psi", _aipw(F.col("mu0"), F.col("mu1")) - (F.col("mu1") - F.col("mu0")) + F.col("cate"))
    return summarize(eff, "x_learner")


def dr_learner(fits: SharedFits, winsor=(0.01, 0.99)) -> DataFrame:
    """AIPW pseudo-outcomes with clipped propensities, winsorized at the 1st and 99th percentiles."""
    base = fits.predictions().withColumn("_raw", _aipw(F.col("mu0"), F.col("mu1")))
    q = base.agg(F.percentile("_raw", list(winsor)).alias("_q"))
    eff = with_scalars(base, q).withColumn("cate", F.least(F.greatest("_raw", F.col("_q")[0]), F.col("_q")[1])) \
        .withColumn("_psi", F.col("_raw"))
    return summarize(eff, "dr_learner")


LEARNERS = {"s_learner": s_learner, "t_learner": t_learner, "x_learner": x_learner, "dr_learner": dr_learner}


def compare_learners(fits: SharedFits) -> DataFrame:
    """Run the four learners on the same data (failures recorded, not raised) and
    recommend the one with the smallest SE."""
    rows = []
    spark = fits.data.sparkSession
    for name, learner in LEARNERS.items():
        try:
            s = learner(fits).select("learner", "n", "ate", "se", "ci_lower", "ci_upper", "cate_sd").limit(1)
            rows.append(s.withColumn("error", F.lit(None).cast("string")))
        except Exception as exc:  # a learner that cannot fit is reported, the others still run
            rows.append(spark.createDataFrame(
                [(name, None, None, None, None, None, None, str(exc)[:500])],
                "learner string, n long, ate double, se double, ci_lower double, ci_upper double, "
                "cate_sd double, error string"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    best = out.filter(F.col("se").isNotNull()).agg(F.min_by("learner", F.struct("se", "learner")).alias("_best"))
    return with_scalars(out, best).withColumn("recommended", F.col("learner") == F.col("_best")).drop("_best")


def effect_heterogeneity(effects: DataFrame, effect: str, features: list[str]) -> DataFrame:
    """How a per-unit effect varies with each feature: correlation, mean effect per
    group (each value if at most 4 distinct, else right-closed quartiles) and range."""
    e = effects.filter(F.col(effect).isNotNull()).select(F.col(effect).cast("double").alias("_e"),
                                                         *[F.col(f).cast("double").alias(f) for f in features])
    long = e.unpivot(["_e"], features, "feature", "v").filter(F.col("v").isNotNull())
    stats = grouped_with_quantiles(
        long, ["feature"], [safe_corr("_e", "v").alias("_corr"), F.count_distinct("v").alias("_k")], [("_q", "v", [0.25, 0.5, 0.75])])
    joined = long.join(stats, "feature")
    quart = F.concat(F.lit("Q"), (F.size(F.filter("_q", lambda q: q < F.col("v"))) + 1).cast("string"))
    as_text = F.regexp_replace(F.col("v").cast("string"), r"\.0$", "")
    grouped = joined.withColumn("group", F.when(F.col("_k") <= 4, as_text).otherwise(quart))
    g = grouped.groupBy("feature", "group").agg(F.count(F.lit(1)).alias("n"), F.avg("_e").alias("mean_effect"),
                                                F.first("_corr").alias("_corr"))
    spread = g.groupBy("feature").agg((F.max("mean_effect") - F.min("mean_effect")).alias("effect_range"))
    return g.join(spread, "feature").select(
        "feature", "group", "n", "mean_effect",
        F.when(F.col("_corr").isNull() | F.isnan("_corr"), 0.0).otherwise(F.col("_corr")).alias("corr"),
        "effect_range")


EFFECT_HETEROGENEITY_SQL = """
WITH e AS (SELECT csat_after - csat_before AS eff, ticket_complexity::DOUBLE AS ticket_complexity,
             agent_experience_years::DOUBLE AS agent_experience_years,
             response_time_historical::DOUBLE AS response_time_historical, prior_tickets::DOUBLE AS prior_tickets
           FROM program_units WHERE csat_after IS NOT NULL AND csat_before IS NOT NULL),
l AS (UNPIVOT e ON ticket_complexity, agent_experience_years, response_time_historical, prior_tickets
      INTO NAME feature VALUE v),
s AS (SELECT feature, corr(eff, v) AS c, count(DISTINCT v) AS k, quantile_cont(v, [0.25, 0.5, 0.75]) AS q
      FROM l WHERE v IS NOT NULL GROUP BY feature),
g AS (SELECT l.feature, CASE WHEN k <= 4 THEN regexp_replace(CAST(v AS VARCHAR), '\\.0$', '')
        WHEN v <= q[1] THEN 'Q1' WHEN v <= q[2] THEN 'Q2' WHEN v <= q[3] THEN 'Q3' ELSE 'Q4' END AS "group",
        eff, c FROM l JOIN s USING (feature) WHERE v IS NOT NULL),
a AS (SELECT feature, "group", count(*) AS n, avg(eff) AS mean_effect, COALESCE(CASE WHEN isnan(any_value(c)) THEN NULL
        ELSE any_value(c) END, 0.0) AS corr FROM g GROUP BY feature, "group")
SELECT a.*, max(mean_effect) OVER (PARTITION BY feature) - min(mean_effect) OVER (PARTITION BY feature) AS effect_range FROM a
"""
