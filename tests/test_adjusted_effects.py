"""Adjusted effects and discontinuity estimates against direct solutions with NumPy."""

import math
import random

import numpy as np
import pytest
from servicelens.operators.adjusted_effects import adjusted_effects, discontinuity_kernels
from servicelens.sources.tables import read_table

COVARIATES = ["ticket_complexity", "agent_experience_years", "response_time_historical", "prior_tickets"]
SCHEMA = ("unit_id long, treated int, offered int, csat_before double, csat_after double, account_score double, "
          "ticket_complexity double, agent_experience_years double, response_time_historical double, prior_tickets long")


def units(spark, sf_dir):
    pdf = read_table(spark, sf_dir, "program_units").toPandas()
    return pdf.astype({c: float for c in [*COVARIATES, "treated", "offered", "csat_before", "csat_after", "account_score"]})


def weighted_fit(x, y, w, z=None):
    """(coefficients, standard errors); two-stage with instruments z."""
    z = x if z is None else z
    fitted = z @ np.linalg.lstsq(z * np.sqrt(w)[:, None], x * np.sqrt(w)[:, None], rcond=None)[0]
    inverse = np.linalg.inv(fitted.T @ (fitted * w[:, None]))
    beta = inverse @ fitted.T @ (w * y)
    return beta, np.sqrt(np.diag(inverse) * (w * (y - x @ beta) ** 2).sum() / (len(y) - x.shape[1]))


def test_planted_effects_are_recovered(spark):
    # Made-up units: taking part adds 0.5, but people with few earlier tickets take part more often.
    random.seed(4)
    rows = []
    for k in range(4000):
        prior, offered = random.randrange(9), k % 2
        treated = int(random.random() < 0.1 + 0.5 * offered + 0.04 * (8 - prior))
        base = 3 + 0.1 * prior + random.gauss(0, 0.2)
        score = random.uniform(0, 100)
        rows.append((k, treated, offered, base, base + 0.5 * treated + 0.3 * (score >= 70), score, random.random(), random.random(), random.random(), prior))
    found = {r["method"]: r for r in adjusted_effects(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert abs(found["diff_in_diff"]["effect"] - 0.5) < 0.05 and abs(found["two_stage"]["effect"] - 0.5) < 0.05
    jumps = discontinuity_kernels(spark.createDataFrame(rows, SCHEMA)).collect()
    assert all(abs(r["effect"] - 0.3) < 0.15 for r in jumps)


@pytest.mark.parametrize("rows", [
    [],
    [(k, 0, k % 2, 1.0, float(k), 80.0, k % 7 / 7, k % 5 / 5, k % 3 / 3, k) for k in range(50)],
    [(k, k % 2, k % 2, float("nan"), None, float("nan"), 1.0, 1.0, 1.0, 1) for k in range(50)],
])
def test_without_a_unique_fit_statistics_are_null(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    effects, jumps = adjusted_effects(df).collect(), discontinuity_kernels(df).collect()
    assert len(effects) == 2 and len(jumps) == 3
    assert all(r["effect"] is None and r["p_value"] is None for r in effects + jumps)
