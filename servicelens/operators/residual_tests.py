"""Whether the residuals of a regression are normal, segment by segment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicelens.operators.hypothesis import dagostino_k2, shapiro_wilk
from servicelens.operators.regression import MINUTE_FEATURES, residual_frame
from servicelens.session import shared_dir

#: Residuals this small beside the target's own size are rounding errors of a perfect fit.
ROUNDING = 1e-9


def residual_normality(df: DataFrame, target: str = "csat", features=None, by: tuple = ("channel",), min_n: int = 6,
                       outlying: float = 2.5, extreme: float = 3.5) -> DataFrame:
    """Shapiro-Wilk, K² and Jarque-Bera p-values of the least-squares residuals, and counts of far ones.

    One row per segment with at least `min_n` complete rows. Shapiro-Wilk is null above 5,000 rows
    and K² below 20, where their approximations end. Far residuals lie `outlying` or `extreme` sample
    standard deviations from zero; extreme ones count in both. A perfect fit has null p-values and no far ones.
    """
    by = list(by)
    residuals, _ = residual_frame(df, by, list(features or MINUTE_FEATURES), target, [])
    shared_dir(df.sparkSession)
    residuals = residuals.where(F.col("_n") >= min_n).select(*by, F.col("residual").alias("v"), "_y").checkpoint()
    size = residuals.groupBy(*by).agg(
        F.count("*").alias("n"), F.stddev_samp("v").alias("sd"), F.skewness("v").alias("s"), F.kurtosis("v").alias("e"),
        (F.max(F.abs("v")) <= ROUNDING * F.greatest(F.max(F.abs("_y")), F.lit(1.0))).alias("perfect"))
    far = lambda limit: F.count_if(~F.col("perfect") & (F.abs("v") > limit * F.col("sd")))
    counts = residuals.join(size.select(*by, "sd", "perfect"), by).groupBy(*by).agg(
        far(outlying).alias("n_outliers"), far(extreme).alias("n_extreme"))
    n, s, e = F.col("n").cast("double"), F.col("s"), F.col("e")
    unless_perfect = lambda p: F.when(~F.col("perfect"), p)
    return (size.join(counts, by).join(shapiro_wilk(residuals, by), by, "left").select(
        *by, "n", unless_perfect(F.col("shapiro_p")).alias("shapiro_p"),
        unless_perfect(F.when(n >= 20, F.exp(-dagostino_k2(F.when(n >= 20, n), s, e + 3) / 2))).alias("k2_p"),
        unless_perfect(F.exp(-n * (s * s / 6 + e * e / 24) / 2)).alias("jb_p"), "n_outliers", "n_extreme"))
