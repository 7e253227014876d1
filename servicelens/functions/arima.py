"""ARIMA(1,1,1), with or without a seasonal (1,1,1) part, by conditional least squares.

All parameter sets of a search step are tried at once: the recursion goes through the series one
time and carries one array entry per set.
"""

from __future__ import annotations

import math

import numpy as np

#: Largest absolute value of a parameter, and the parameter sets per axis of the first search step.
LIMIT = 0.99
FIRST_GRID = {2: 39, 4: 9}
#: The search stops when its steps are this small.
PRECISION = 1e-4


def difference(y: np.ndarray, season: int = 0) -> np.ndarray:
    """Changes from day to day and, with a season, their changes from season to season."""
    x = np.diff(y)
    return x[season:] - x[:-season] if season else x


def errors(x: np.ndarray, params: np.ndarray, season: int = 0) -> np.ndarray:
    """One-step forecast errors (days × parameter sets); 0 for the first days, which lack earlier values.

    params: columns phi, theta and, with a season, seasonal phi and seasonal theta.
    """
    phi, theta = params[:, 0], params[:, 1]
    lags = {1: (phi, theta)}
    if season:
        phi_s, theta_s = params[:, 2], params[:, 3]
        lags |= {season: (phi_s, theta_s), season + 1: (-phi * phi_s, theta * theta_s)}
    e = np.zeros((len(x), len(params)))
    for t in range(max(lags), len(x)):
        e[t] = x[t]
        for lag, (ar, ma) in lags.items():
            e[t] -= ar * x[t - lag] + ma * e[t - lag]
    return e


def fit(x: np.ndarray, season: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Parameters with the least sum of squared errors, and these errors.

    A coarse grid over all parameters finds the best set for a low, a middle and a high phi, as
    phi and theta can nearly cancel out. Ever smaller grids around these sets refine them.
    """
    size, skip = (4, season + 1) if season else (2, 1)
    if len(x) <= size + skip:
        raise ValueError(f"{size} parameters need more than {size + skip} changes")
    squares = lambda sets: (errors(x, sets, season) ** 2).sum(axis=0)
    grid = lambda points: np.stack(np.meshgrid(*[points] * size, indexing="ij"), axis=-1).reshape(-1, size)

    first = np.linspace(-0.95, 0.95, FIRST_GRID[size])
    sets = grid(first)
    sums = squares(sets).reshape(len(first), -1)
    regions = [np.argmin(part) + start * sums.shape[1] for start, part in zip((0, len(first) // 3, 2 * len(first) // 3), np.split(sums, [len(first) // 3, 2 * len(first) // 3]))]
    around = grid(np.array([-1.0, 0.0, 1.0]))
    around = around[np.argsort(np.abs(around).sum(axis=1), kind="stable")]
    found = []
    for params in sets[regions]:
        step = (first[1] - first[0]) / 2
        while step > PRECISION:
            near = np.clip(params + step * around, -LIMIT, LIMIT)
            best = near[np.argmin(squares(near))]
            if (best == params).all():
                step /= 2
            params = best
        found.append(params)
    params = found[int(np.argmin(squares(np.array(found))))]
    return params, errors(x, params[None], season)[:, 0]


def forecast_changes(x: np.ndarray, e: np.ndarray, params: np.ndarray, horizon: int, season: int = 0) -> np.ndarray:
    """Expected next values of a differenced series, with future errors of 0."""
    phi, theta = params[:2]
    lags = {1: (phi, theta)}
    if season:
        lags |= {season: (params[2], params[3]), season + 1: (-phi * params[2], theta * params[3])}
    x, e = np.r_[x, np.zeros(horizon)], np.r_[e, np.zeros(horizon)]
    for t in range(len(x) - horizon, len(x)):
        x[t] = sum(ar * x[t - lag] + ma * e[t - lag] for lag, (ar, ma) in lags.items())
    return x[-horizon:]


def fit_arima(y: np.ndarray, horizon: int = 7, season: int = 0, drift: bool = False) -> dict:
    """Fit a series and forecast `horizon` days. `drift` adds the mean change as a constant."""
    x = difference(np.asarray(y, dtype=float), season)
    mean = x.mean() if drift and len(x) else 0.0
    params, e = fit(x - mean, season)
    changes = forecast_changes(x - mean, e, params, horizon, season) + mean
    levels = list(map(float, y))
    for change in changes:
        levels.append(levels[-1] + change + (levels[-season] - levels[-season - 1] if season else 0.0))
    skip = season + 1 if season else 1
    used = e[skip:]
    n, k = len(used), len(params) + 1
    spread = max(float(used @ used) / n, 1e-12)
    names = ("phi", "theta", "seasonal_phi", "seasonal_theta")
    return {"forecast": levels[-horizon:], "sigma": float(np.std(used)), "aic": n * math.log(spread) + 2 * k, "bic": n * math.log(spread) + k * math.log(n),
            "params": ",".join(f"{name}={value:.4f}" for name, value in zip(names, params))}
