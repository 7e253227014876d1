"""Contact episodes, ticket lifecycles, and checks before a readout, against reference SQL and made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from servicelens.operators import journeys
from servicelens.operators.experiments import experiment_validity
from servicelens.operators.residual_tests import residual_normality
from servicelens.plans import journeys as plans
from servicelens.sources.tables import read_table
from tests.oracle import compare, duck


def test_contact_episodes(spark, sf_dir):
    assert compare(plans.contact_episodes(spark, sf_dir), duck(sf_dir), journeys.CONTACT_EPISODES_SQL, ["customer_id", "episode_start"])


def test_ticket_lifecycle(spark, sf_dir):
    assert compare(plans.ticket_lifecycle(spark, sf_dir), duck(sf_dir), journeys.TICKET_LIFECYCLE_SQL, ["ticket_id"])


def test_an_episode_ends_after_more_than_seven_days(spark):
    start = dt.datetime(2024, 3, 1, 9)
    days = [0, 6.9, 13.9, 20.90001, 20.90001, 40]
    rows = [(c, start + dt.timedelta(days=d), k, None, None) for c in (1, None) for k, d in enumerate(days)] + [(1, None, 9, 1, True)]
    tickets = spark.createDataFrame(rows, "customer_id long, created_at timestamp_ntz, ticket_id long, agent_id long, escalated boolean")
    found = journeys.contact_episodes(tickets).orderBy("customer_id", "episode_start").collect()
    assert [(r.customer_id, r.tickets, r.agents, r.escalated) for r in found] == [(c, n, 0, False) for c in (None, 1) for n in (3, 2, 1)]
    assert journeys.contact_episodes(tickets.limit(0)).count() == 0


def test_experiment_validity(spark):
    # Made-up assignments: 60 tickets in control, 40 in the variant, two in both and three rows without a usable arm.
    rows = [("a", k, " Control") for k in range(60)] * 2 + [("a", k, "VARIANT") for k in range(100, 140)]
    rows += [("a", k, arm) for k in (200, 201) for arm in ("control", "variant")] + [("a", 1, None), ("a", 300, "b"), ("b", 1, "")]
    ab = spark.createDataFrame(rows, "experiment_id string, ticket_id long, arm string")
    a, b = experiment_validity(ab).orderBy("experiment_id").collect()
    assert (a.n_control, a.n_variant, a.in_both, a.invalid_rows, a.variant_share) == (60, 40, 2, 2, 0.4)
    assert a.split_p == pytest.approx(0.04550026)
    assert (b.n_control, b.invalid_rows, b.variant_share, b.split_p) == (0, 1, None, None)
    assert experiment_validity(ab, {"a": 0.4}).where("experiment_id = 'a'").first().split_p == pytest.approx(1)


def test_residual_normality(spark):
    x = F.col("id") / 7.0
    noise = lambda seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(10_000)) / 10_000
    normal = sum((noise(k) for k in range(12)), F.lit(0.0))
    rows = spark.range(400).select(x.alias("x"), *[c.alias(k) for k, c in {
        "normal": x + normal, "exact": 2 * x + 1, "skewed": x - F.log(noise(99) + 1e-4)}.items()])
    rows = rows.unpivot(["x"], ["normal", "exact", "skewed"], "kind", "y")
    few = rows.where("kind = 'normal'").limit(5).withColumn("kind", F.lit("few"))
    found = {r.kind: r for r in residual_normality(rows.unionByName(few), "y", ["x"], ("kind",)).collect()}
    assert set(found) == {"normal", "exact", "skewed"}
    assert min(found["normal"][c] for c in ("shapiro_p", "k2_p", "jb_p")) > 0.01
    assert max(found["skewed"][c] for c in ("shapiro_p", "k2_p", "jb_p")) < 1e-6
    assert found["skewed"].n_outliers >= found["skewed"].n_extreme > 0
    assert tuple(found["exact"])[2:] == (None, None, None, 0, 0)


def test_residual_normality_of_tickets(spark, sf_dir):
    tickets = read_table(spark, sf_dir, "helpdesk_tickets")
    found = residual_normality(tickets).collect()
    assert found and all(r.n > 5 and 0 <= r.n_extreme <= r.n_outliers <= r.n for r in found)
