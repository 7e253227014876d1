"""Ticket predictors: holdout scores, save/reload scoring, unseen categories."""

import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from servicelens.operators import models as M
from servicelens.operators.forest import Forest
from servicelens.plans import models
from servicelens.sources.tables import read_table


@pytest.fixture(scope="module")
def trained(spark, data_root, tmp_path_factory):
    base = os.path.join(data_root, "sf0.001")
    out = str(tmp_path_factory.mktemp("models"))
    scores = models.train_ticket_models(spark, base, out_dir=out, trees=5).collect()
    return base, out, scores


def test_scores_are_in_range(trained):
    _, _, scores = trained
    got = {(r.model, r.metric): r for r in scores}
    assert set(got) == {(m, k) for m in ("priority_model", "routing_model", "sla_model") for k in ("accuracy", "f1")} \
        | {("csat_model", "mae"), ("csat_model", "r2")}
    for (m, k), r in got.items():
        if k in ("accuracy", "f1"):
            assert 0.0 <= r.value <= 1.0
        assert r.n_test > 0
    assert len({r.n_test for r in scores}) == 1


def test_split_is_deterministic(spark, trained):
    base, _, _ = trained
    frame = M.model_frame(read_table(spark, base, "helpdesk_tickets"))
    a = M.split(frame)[1].select("ticket_id").distinct().collect()
    b = M.split(frame.repartition(5))[1].select("ticket_id").distinct().collect()
    assert sorted(a) == sorted(b)


def test_scoring_reloads_and_covers_every_row(spark, trained):
    base, out, _ = trained
    scored = models.score_tickets(spark, base, out_dir=out)
    n = read_table(spark, base, "helpdesk_tickets").count()
    rows = scored.collect()
    assert len(rows) == n
    assert {r.predicted_priority for r in rows} <= {"Low", "Medium", "High", "Critical"}
    assert all(1.0 <= r.predicted_csat <= 5.0 and 0.0 <= r.breach_probability <= 1.0 for r in rows)
    again = models.score_tickets(spark, base, out_dir=out).orderBy("ticket_id", "predicted_csat").collect()
    assert again == sorted(rows, key=lambda r: (r.ticket_id, r.predicted_csat))


def test_class_report_adds_up_to_the_saved_scores(spark, trained):
    base, out, scores = trained
    rows = models.model_class_report(spark, base, out_dir=out).collect()
    saved = {(r.model, r.metric): r.value for r in scores}
    for name in ("priority_model", "routing_model", "sla_model"):
        own = [r for r in rows if r.model == name]
        support = sum(r.support for r in own)
        assert support == sum(r.predicted for r in own) > 0
        assert sum(r.correct for r in own) / support == pytest.approx(saved[name, "accuracy"])
        f1 = {r.label: r.f1 for r in own}.get("true", 0.0) if name == "sla_model" else sum(r.f1 * r.support for r in own) / support
        assert f1 == pytest.approx(saved[name, "f1"])
    assert {r.label for r in rows if r.model == "sla_model"} <= {"true", "false"}


def test_unseen_and_null_categories_are_scored(spark, trained):
    base, out, _ = trained
    loaded = {n: PipelineModel.load(f"{out}/models/{n}") for n in M.MODEL_SPECS}
    tickets = read_table(spark, base, "helpdesk_tickets").limit(3)
    # Made-up category values that the models never saw.
    odd = tickets.withColumn("channel", F.lit("Carrier pigeon")).withColumn("issue_group", F.lit(None).cast("string"))
    rows = M.score(loaded, odd).collect()
    assert len(rows) == 3 and all(r.predicted_priority is not None for r in rows)


def test_a_forest_of_many_trees_stays_with_its_rows(spark):
    """Trees find planted splits, and every pass over the rows serves all trees of a level."""
    rows = spark.range(4000).select(
        (F.col("id") % 5).cast("double").alias("kind"), (F.col("id") * 37 % 1000).cast("double").alias("minutes"))
    rows = rows.withColumn("slow", ((F.col("kind") == 3) | (F.col("minutes") > 700)).cast("double")).withColumn(
        "rating", F.when(F.col("kind") == 3, 1.0).otherwise(4.0) + F.when(F.col("minutes") > 500, 1.0).otherwise(0.0))
    group = "forest passes"
    spark.sparkContext.setJobGroup(group, group)
    classes = Forest(["kind"], ["minutes"], "slow", classify=True, trees=40, depth=3).fit(rows)
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs < 40
    found = classes.transform(rows)
    assert found.filter(F.col("prediction") == F.col("slow")).count() >= 3900
    ratings = Forest(["kind"], ["minutes"], "rating", classify=False, trees=40, depth=3).fit(rows).transform(rows)
    assert ratings.agg(F.max(F.abs(F.col("prediction") - F.col("rating")))).first()[0] < 1.0
    assert ratings.agg(F.avg(F.abs(F.col("prediction") - F.col("rating")))).first()[0] < 0.05
