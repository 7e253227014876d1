"""Constant, single and incomplete groups give nulls and leave the other groups alone."""

import math

from pyspark.sql import functions as F

from servicelens.functions.exprs import safe_corr
from servicelens.operators import causal, experiments, hypothesis, quality, regression


def frame(spark):
    rows = [("flat", float(k), 3.0) for k in range(8)] + [("line", float(k), 2.0 * k + k % 3) for k in range(8)]
    return spark.createDataFrame(rows, "channel string, x double, y double")


def test_simple_regression_with_a_constant_segment(spark):
    found = {r["channel"]: r for r in regression.ols_simple(frame(spark), "x", "y").collect()}
    assert found["flat"]["slope"] == 0 and found["flat"]["slope_p"] is None
    assert found["line"]["slope_p"] < 0.01


def test_shapiro_with_a_constant_group(spark):
    values = frame(spark).select("channel", F.col("y").alias("v"))
    found = {r["channel"]: r["shapiro_w"] for r in hypothesis.shapiro_wilk(values, ["channel"]).collect()}
    assert found["flat"] is None and 0 < found["line"] <= 1


def test_anova_with_one_group(spark):
    rows = hypothesis.anova_oneway(frame(spark).where("channel = 'line'"), "channel", "y").collect()
    between = next(r for r in rows if r["source"] == "between")
    assert between["f_stat"] is None and between["p_value"] is None


def test_welch_with_constant_groups(spark):
    rows = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("b", 2.0), ("b", 2.0)], "g string, v double")
    found = hypothesis.ttest_welch_groups(rows, "g", "a", "b", "v").first()
    assert found["t_stat"] is None and found["cohens_d"] is None


def test_mann_whitney_without_variance(spark):
    rows = [("e", arm, 5.0) for arm in ("control", "variant") for _ in range(4)]
    ab = spark.createDataFrame(rows, "experiment_id string, arm string, resolution_time_min double")
    assert experiments.ab_mann_whitney(ab).first()["p_value"] is None


def test_correlation_uses_complete_pairs_only(spark):
    rows = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 6.0), (50.0, None)], "x double, y double")
    assert math.isclose(rows.agg(safe_corr("x", "y")).first()[0], 1.0)


def test_shifted_text_is_no_copy(spark):
    columns = ["ticket_id", "ticket_created_at", "time_to_resolution", "customer_satisfaction_rating", "a", "b"]
    rows = [("1", None, None, None, "x", None), ("1", None, None, None, None, "x"), ("1", None, None, None, None, "x")]
    found = quality.validate_export(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns)))
    assert sorted(r["reasons"] for r in found.collect()) == [[], [], ["repeated_row"]]


def test_times_stay_as_written_in_zones_with_summer_time(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([("2024-03-10 02:30:00",), ("2024-03-10T02:30:00",), ("03/10/2024 02:30",), ("soon",), (None,)], "t string")
        found = [r[0] for r in rows.select(quality.parse_export_time("t").cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == ["2024-03-10 02:30:00"] * 3 + [None] * 2


UNITS = "unit_id long, treated int, offered int, csat_before double, csat_after double, account_score double"


def units(spark, *rows):
    return spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], UNITS)


def test_rank_test_with_a_single_value_and_without_any(spark):
    one = hypothesis.kruskal_wallis(spark.createDataFrame([("a", 1.0)], "g string, v double"), "g", "v").collect()
    none = hypothesis.kruskal_wallis(spark.createDataFrame([], "g string, v double"), "g", "v").collect()
    assert [(r["groups"], r["n"], r["h_stat"], r["effect"], r["effect_label"]) for r in one + none] == [(1, 1, None, None, None), (0, 0, None, None, None)]


def test_programme_study_without_one_of_its_groups(spark):
    rows = [(0, 1, 1.0, 2.0, 50.0), (0, 1, 2.0, 2.5, 51.0), (0, 1, 3.0, float("nan"), 52.0)]
    found = causal.diff_in_diff(units(spark, *rows)).first()
    assert found["did"] is None and found["p_value"] is None and found["control_post"] == 2.25 and found["n_obs"] == 5
    found = causal.iv_2sls(units(spark, *rows, (1, 1, 1.0, 4.0, 50.0))).first()
    assert found["effect"] is None and found["first_stage_f"] is None and found["n"] == 3
    assert causal.diff_in_diff(units(spark)).first()["did"] is None and causal.iv_2sls(units(spark)).first()["effect"] is None


def test_radius_matching_leaves_nan_outcomes_out(spark):
    rows = [(1, 1, 1.0, 4.0, 50.0), (0, 1, 1.0, float("nan"), 49.5), (0, 1, 1.0, 2.0, 50.5), (1, 1, 1.0, float("nan"), 50.0)]
    found = causal.match_radius(units(spark, *rows), F.col("account_score").cast("decimal(20,10)") / 100).collect()
    assert [(r["unit_id"], r["n_matches"], r["effect"]) for r in found] == [(0, 1, 2.0)]


def test_logistic_regression_without_both_outcomes(spark):
    rows = [(False, float(k), 1.0, float(k % 3)) for k in range(9)]
    schema = "escalated boolean, first_response_minutes double, handling_minutes double, wait_minutes double"
    found = regression.logistic_regression(spark.createDataFrame(rows, schema)).collect()
    assert len(found) == 4 and all(r["coef"] is None and r["auc"] is None and r["event_rate"] == 0 for r in found)
    assert regression.logistic_regression(spark.createDataFrame([], schema)).count() == 4
    rows += [(True, 3.0, 1.0, 2.0)]
    assert all(r["coef"] is not None for r in regression.logistic_regression(spark.createDataFrame(rows, schema)).collect())


def test_statistics_report_of_an_empty_table(spark):
    none = spark.createDataFrame([], "channel string, priority string, resolution_minutes double, csat double")
    found = hypothesis.ticket_stats_report(none).collect()
    assert len(found) == 6 and all(r["statistic"] is None and r["p_value"] is None for r in found)
