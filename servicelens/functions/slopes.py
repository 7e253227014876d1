"""One coefficient of a linear model from the covariances of its variables.

Covers least squares, weighted least squares and two-stage least squares, always with an
intercept. The covariances are one aggregate over the rows, so only a small matrix per model is solved.
"""

from __future__ import annotations

import math

import numpy as np

#: Smallest singular value, after scaling to correlations, that still counts as a unique fit.
UNIQUE = 1e-10


def slope(cov: np.ndarray, x: list[int], target: int, rows: int, instruments: list[int] | None = None) -> tuple[float, float] | None:
    """Coefficient of variable x[0] and its standard error in the regression of `target` on all of `x`.

    cov: population covariances, weighted ones for a weighted fit. The sum of the weights cancels out.
    instruments: variables that explain `x` in a first stage, at least as many as `x`; those of
    `x` that need no instrument are listed too. Returns None without a unique fit or spare rows.
    """
    z, spare = instruments or x, rows - len(x) - 1
    scale = np.sqrt(np.maximum(np.diag(cov), 0))
    if spare <= 0 or not np.isfinite(cov).all() or (scale[[*x, *z]] == 0).any():
        return None
    scale = np.where(scale > 0, scale, 1)
    corr = cov / np.outer(scale, scale)
    if np.linalg.svd(corr[np.ix_(z, z)], compute_uv=False)[-1] < UNIQUE:
        return None
    first = np.linalg.solve(corr[np.ix_(z, z)], corr[np.ix_(z, [*x, target])])
    fitted = corr[np.ix_(x, z)] @ first
    if np.linalg.svd(fitted[:, :-1], compute_uv=False)[-1] < UNIQUE:
        return None
    inverse = np.linalg.inv(fitted[:, :-1])
    beta = inverse @ fitted[:, -1]
    left = corr[target, target] - 2 * beta @ corr[x, target] + beta @ corr[np.ix_(x, x)] @ beta
    error = math.sqrt(max(left, 0.0) / spare * inverse[0, 0])
    unit = scale[target] / scale[x[0]]
    return float(beta[0] * unit), float(error * unit)
