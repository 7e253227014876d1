"""Least squares per segment from aggregated cross-products.

One grouped aggregate reduces every segment to its size, means and population
covariances (Spark computes these with numerically stable updates and merges
partial results on the map side). A small p×p system per segment is then
solved in ``mapInPandas`` over those aggregated rows, so Python never sees raw
rows and each segment costs one row of work.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from servicelens.functions.distributions import f_sf, t_ppf, t_sf_two_sided


def gram(df: DataFrame, by: list[str], features: list[str], target: str) -> DataFrame:
    """Per segment: n, means and population covariances of features and target."""
    cols = list(features) + [target]
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"mean__{c}") for c in cols]
    for i, a in enumerate(cols):
        for b in cols[i:]:
            aggs.append(F.covar_pop(a, b).alias(f"cov__{a}__{b}"))
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


OLS_SCHEMA_FIELDS = [
    T.StructField("n", T.LongType()),
    T.StructField("coef", T.ArrayType(T.DoubleType())),
    T.StructField("se", T.ArrayType(T.DoubleType())),
    T.StructField("t_stat", T.ArrayType(T.DoubleType())),
    T.StructField("p_value", T.ArrayType(T.DoubleType())),
    T.StructField("ci_lower", T.ArrayType(T.DoubleType())),
    T.StructField("ci_upper", T.ArrayType(T.DoubleType())),
    T.StructField("std_beta", T.ArrayType(T.DoubleType())),
    T.StructField("xtx_inv", T.ArrayType(T.DoubleType())),
    T.StructField("sse", T.DoubleType()),
    T.StructField("sst", T.DoubleType()),
    T.StructField("r2", T.DoubleType()),
    T.StructField("adj_r2", T.DoubleType()),
    T.StructField("f_stat", T.DoubleType()),
    T.StructField("f_p", T.DoubleType()),
    T.StructField("df_resid", T.LongType()),
]


def _none(x):
    return None if x is None or (isinstance(x, float) and (math.isnan(x) or math.isinf(x))) else float(x)


def solve_row(n: int, means: np.ndarray, cov: np.ndarray, level: float = 0.95) -> dict:
    """OLS with intercept from n, means (features…, target) and the population
    covariance matrix of (features…, target)."""
    p = len(means) - 1
    mx, my = means[:p], means[p]
    sxx = n * cov[:p, :p]
    sxy = n * cov[:p, p]
    syy = n * cov[p, p]
    if p > 0 and np.linalg.matrix_rank(sxx) == p:
        beta = np.linalg.solve(sxx, sxy)
    else:
        beta = np.linalg.pinv(sxx) @ sxy if p > 0 else np.zeros(0)
    intercept = my - float(mx @ beta) if p > 0 else my
    coef = np.concatenate([[intercept], beta])
    sse = max(float(syy - beta @ sxy), 0.0) if p > 0 else float(syy)
    df_resid = n - p - 1
    xtx = np.empty((p + 1, p + 1))
    xtx[0, 0] = n
    xtx[0, 1:] = xtx[1:, 0] = n * mx
    xtx[1:, 1:] = sxx + n * np.outer(mx, mx)
    inv = np.linalg.pinv(xtx)
    out = {"n": int(n), "coef": [float(c) for c in coef], "xtx_inv": [float(v) for v in inv.ravel()],
           "sse": sse, "sst": float(syy), "df_resid": int(df_resid)}
    r2 = 1 - sse / syy if syy > 0 else None
    out["r2"] = r2
    out["adj_r2"] = 1 - (1 - r2) * (n - 1) / df_resid if r2 is not None and df_resid > 0 else None
    sd_x = np.sqrt(np.diag(cov[:p, :p]))
    sd_y = math.sqrt(cov[p, p]) if cov[p, p] > 0 else float("nan")
    out["std_beta"] = [None] + [_none(b * sx / sd_y) for b, sx in zip(beta, sd_x)]
    if df_resid > 0:
        s2 = sse / df_resid
        se = np.sqrt(np.maximum(np.diag(inv) * s2, 0.0))
        crit = t_ppf(0.5 + level / 2, df_resid)
        tv = [c / s if s > 0 else float("nan") for c, s in zip(coef, se)]
        out["se"] = [float(s) for s in se]
        out["t_stat"] = [_none(t) for t in tv]
        out["p_value"] = [_none(t_sf_two_sided(t, df_resid)) if _none(t) is not None else None for t in tv]
        out["ci_lower"] = [float(c - crit * s) for c, s in zip(coef, se)]
        out["ci_upper"] = [float(c + crit * s) for c, s in zip(coef, se)]
        if p > 0 and r2 is not None and r2 < 1:
            f = (r2 / p) / ((1 - r2) / df_resid)
            out["f_stat"], out["f_p"] = f, f_sf(f, p, df_resid)
        else:
            out["f_stat"] = out["f_p"] = None
    else:
        for k in ("se", "t_stat", "p_value", "ci_lower", "ci_upper"):
            out[k] = [None] * (p + 1)
        out["f_stat"] = out["f_p"] = None
    return out


def ols(df: DataFrame, by: list[str], features: list[str], target: str, level: float = 0.95) -> DataFrame:
    """Per segment OLS with intercept: coefficient arrays (intercept first) with
    inference, (XᵀX)⁻¹ flattened, SSE, R², F. Rows must be complete."""
    g = gram(df, by, features, target)
    cols = list(features) + [target]
    key_fields = [f for f in g.schema.fields if f.name in by]
    schema = T.StructType(key_fields + OLS_SCHEMA_FIELDS)

    def solve(batches):
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                means = np.array([rec[f"mean__{c}"] for c in cols], dtype=float)
                k = len(cols)
                cov = np.zeros((k, k))
                for i, a in enumerate(cols):
                    for j in range(i, k):
                        v = rec[f"cov__{a}__{cols[j]}"]
                        cov[i, j] = cov[j, i] = 0.0 if v is None or pd.isna(v) else v
                row = dict.fromkeys(f.name for f in schema.fields) | {b: rec[b] for b in by}
                if rec["n"] and rec["n"] > 0 and not np.isnan(means).any():
                    row.update(solve_row(int(rec["n"]), means, cov, level))
                else:
                    row["n"] = int(rec["n"] or 0)
                out.append(row)
            yield pd.DataFrame(out, columns=[f.name for f in schema.fields])

    return g.mapInPandas(solve, schema)


def complete_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with every listed column non-null and not NaN (as doubles)."""
    out = df
    for c in columns:
        out = out.withColumn(c, F.col(c).cast("double"))
        out = out.filter(F.col(c).isNotNull() & ~F.isnan(c))
    return out
