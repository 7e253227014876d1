"""Uplift learners recover a planted effect; effect description matches SQL."""

import os

import numpy as np
import pytest

from servicelens.operators import uplift as UP
from servicelens.plans import uplift
from tests.oracle import compare, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_effect_heterogeneity_matches_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    compare(uplift.effect_heterogeneity(spark, base), duck(base), UP.EFFECT_HETEROGENEITY_SQL,
            ["feature", "group"], rel=1e-7, abs_=1e-9)


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(9)
    n = 1200
    x = rng.uniform(0, 10, (n, 4))
    tier = rng.choice(["Standard", "Premium", "Enterprise"], n)
    treated = (rng.uniform(size=n) < 0.5).astype(int)
    effect = 0.5 + 0.1 * x[:, 0]
    # Made-up programme units whose treatment effect grows with the first feature.
    y = 3 + 0.1 * x[:, 1] + treated * effect + rng.normal(0, 0.1, n)
    rows = [(i, str(tier[i]), *map(float, x[i]), int(treated[i]), float(y[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "unit_id long, customer_tier string, ticket_complexity double, "
                                     "agent_experience_years double, response_time_historical double, "
                                     "prior_tickets double, treated int, csat_after double")
    return UP.SharedFits(UP.learner_frame(df).cache(), trees=15), float(effect.mean())


@pytest.mark.parametrize("name", list(UP.LEARNERS))
def test_learner_recovers_average_effect(planted, name):
    fits, truth = planted
    rows = UP.LEARNERS[name](fits).collect()
    assert len(rows) == 1200
    r = rows[0]
    assert abs(r.ate - truth) < 0.15 and r.se > 0 and r.ci_lower < r.ate < r.ci_upper


def test_compare_recommends_one(planted):
    fits, _ = planted
    rows = UP.compare_learners(fits).collect()
    assert {r.learner for r in rows} == set(UP.LEARNERS)
    assert sum(r.recommended for r in rows) == 1
