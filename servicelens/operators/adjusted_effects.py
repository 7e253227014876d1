"""Programme effects that hold covariates constant, and discontinuity estimates with kernels.

Both reduce the rows to a few covariances in one aggregate each and solve a small system.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servicelens.functions.exprs import nan_to_null
from servicelens.functions.frames import with_scalars
from servicelens.functions.linalg import gram
from servicelens.functions.slopes import slope
from servicelens.operators.causal import COVARIATES, t_inference

KERNELS = {
    "triangular": lambda u: 1 - u,
    "rectangular": lambda u: F.lit(1.0),
    "epanechnikov": lambda u: 0.75 * (1 - u * u),
}


def _with_inference(fits: DataFrame, dof: Column) -> DataFrame:
    found = t_inference(F.col("effect"), F.col("se"), dof)
    return fits.withColumns({"t_stat": found["t"], "p_value": found["p"], "ci_lower": found["lo"], "ci_upper": found["hi"]})


def _fit(rows: DataFrame, method: str, features: list[str], target: str, instruments: list[str] | None = None) -> DataFrame:
    """method, n, effect and se of features[0], and the first stage's squared t if there are instruments."""
    names = list(dict.fromkeys([*features, *(instruments or [])]))
    at = {name: k for k, name in enumerate([*names, target])}

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                n, cov = int(row["n"]), np.zeros((len(at), len(at)))
                for a, i in at.items():
                    for b, j in at.items():
                        cov[i, j] = row.get(f"cov__{a}__{b}", row.get(f"cov__{b}__{a}"))
                x = [at[f] for f in features]
                z = [at[i] for i in instruments] if instruments else None
                effect, se = slope(cov, x, at[target], n, instruments=z) or (None, None)
                first = slope(cov, z, x[0], n) if z else None
                strength = (first[0] / first[1]) ** 2 if first and first[1] else None
                yield pd.DataFrame([(method, n, effect, se, strength)], columns=["method", "n", "effect", "se", "first_stage_f"])

    fits = gram(rows, [], names, target).mapInPandas(solve, "method string, n long, effect double, se double, first_stage_f double")
    return _with_inference(fits, F.col("n") - (len(features) + 1))


def adjusted_effects(units: DataFrame, before: str = "csat_before", after: str = "csat_after", treated: str = "treated",
                     instrument: str = "offered", covariates: list[str] = COVARIATES) -> DataFrame:
    """Effect of a programme with covariates held constant, by two methods.

    'diff_in_diff' stacks the outcomes before and after and takes the coefficient of
    treated·after, next to treated, after and the covariates. 'two_stage' takes the effect on
    the later outcome, with `instrument` standing in for the choice to take part.

    Rows with a null or NaN covariate are left out, as are null and NaN outcomes; repeats count.
    Where no unique fit exists, the statistics are null. first_stage_f, the squared t of the
    instrument, is given for 'two_stage' only.
    """
    number = lambda c: nan_to_null(F.col(c).cast("double")).alias(c)
    rows = units.select(*map(number, dict.fromkeys([before, after, treated, instrument, *covariates]))).dropna(subset=[*covariates, treated])
    period = lambda outcome, post: rows.select(F.col(outcome).alias("_y"), F.lit(post).alias("_post"), (F.col(treated) * post).alias("_effect"), treated, *covariates)
    stacked = period(before, 0.0).unionByName(period(after, 1.0)).dropna(subset=["_y"])
    later = rows.dropna(subset=[after, instrument])
    columns = ["method", "n", "effect", "se", "t_stat", "p_value", "ci_lower", "ci_upper", "first_stage_f"]
    return (_fit(stacked, "diff_in_diff", ["_effect", treated, "_post", *covariates], "_y").select(columns)
            .unionByName(_fit(later, "two_stage", [treated, *covariates], after, [instrument, *covariates]).select(columns)))


def discontinuity_kernels(units: DataFrame, running: str = "account_score", outcome: str = "csat_after", cutoff: float = 70.0,
                          min_rows: int = 30) -> DataFrame:
    """Jump of the outcome at a cutoff, for three ways to weigh rows by their distance from it.

    The bandwidth comes from the data: the spread of the running variable against that of the
    outcome, and half its standard deviation at most. Rows within it are fitted with a slope of
    their own on each side. Null and NaN values are left out. Statistics are null with fewer
    than `min_rows` rows or without a unique fit; every kernel has its row, also on an empty table.
    """
    rows = units.select(nan_to_null(F.col(running).cast("double")).alias("s"), nan_to_null(F.col(outcome).cast("double")).alias("y")).dropna()
    above = (F.col("s") >= cutoff).cast("double")
    spread = rows.agg(F.stddev_pop("s").alias("sd"), F.stddev_pop("y").alias("sd_y"), F.avg(above).alias("p"), F.avg("y").alias("mean"))
    half = F.col("sd") / 2
    by_data = F.try_divide(2 * F.col("sd") * F.sqrt(F.col("p") * (1 - F.col("p"))), F.col("sd_y"))
    spread = spread.select("mean", F.when(F.col("sd_y") > 0, F.least(by_data, half)).otherwise(half).alias("bandwidth"))

    distance = F.col("s") - cutoff
    near = with_scalars(rows, spread).where(F.abs(distance) <= F.col("bandwidth"))
    u = F.try_divide(F.abs(distance), F.col("bandwidth"))
    weights = F.explode(F.array(*[F.struct(F.lit(name).alias("kernel"), weigh(u).alias("w")) for name, weigh in KERNELS.items()]))
    # Centred values keep the sums of products small.
    near = near.select(above.alias("x0"), distance.alias("x1"), (distance * above).alias("x2"), (F.col("y") - F.col("mean")).alias("x3"), weights.alias("k"))
    near = near.select("*", F.col("k.kernel"), F.col("k.w"))
    names = [f"x{i}" for i in range(4)]
    sums = near.groupBy("kernel").agg(
        F.count_if(F.col("x0") == 0).alias("n_left"), F.count_if(F.col("x0") == 1).alias("n_right"), F.sum("w").alias("total"),
        F.array(*[F.sum(F.col("w") * F.col(a)) for a in names]).alias("first"),
        F.array(*[F.sum(F.col("w") * F.col(a) * F.col(b)) for a in names for b in names]).alias("second"))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for row in batch.itertuples():
                rows_near, fit = int(row.n_left + row.n_right), None
                if rows_near >= min_rows and row.total > 0:
                    mean = np.array(row.first, dtype=float) / row.total
                    cov = np.array(row.second, dtype=float).reshape(4, 4) / row.total - np.outer(mean, mean)
                    fit = slope(cov, [0, 1, 2], 3, rows_near)
                found.append((row.kernel, row.n_left, row.n_right, *(fit or (None, None))))
            yield pd.DataFrame(found, columns=["kernel", "n_left", "n_right", "effect", "se"])

    fits = sums.mapInPandas(solve, "kernel string, n_left long, n_right long, effect double, se double")
    kernels = spread.select("bandwidth", F.explode(F.array(*map(F.lit, KERNELS))).alias("kernel"))
    table = kernels.join(fits, "kernel", "left").na.fill(0, ["n_left", "n_right"])
    return _with_inference(table, F.col("n_left") + F.col("n_right") - 4).select(
        "kernel", "bandwidth", "n_left", "n_right", "effect", "se", "t_stat", "p_value", "ci_lower", "ci_upper")
