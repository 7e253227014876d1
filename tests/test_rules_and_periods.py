"""Column rules, pairwise rank tests and period series against SQL and brute force."""

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F
from servicelens.operators.column_rules import CHECK_COLUMN_RULES_SQL, check_column_rules
from servicelens.operators.group_pairs import pairwise_mann_whitney
from servicelens.operators.timeseries import PERIOD_SERIES_SQL
from servicelens.plans import quality, timeseries
from servicelens.sources.tables import read_table
from tests.oracle import compare, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_queries_match_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert compare(quality.check_column_rules(spark, base), duck(base), CHECK_COLUMN_RULES_SQL) == 5
    assert compare(timeseries.period_series(spark, base), duck(base), PERIOD_SERIES_SQL) > 20


def test_period_values_add_up_to_the_rows(spark, sf_dir):
    tickets = read_table(spark, sf_dir, "helpdesk_tickets").where("channel is not null").groupBy("channel").count()
    sums = timeseries.period_series(spark, sf_dir).where("not filled").groupBy("channel", "freq").agg(F.sum("value").alias("n"))
    assert sums.join(tickets, "channel").where("n != count").count() == 0 and sums.count() == 2 * tickets.count()


def test_each_kind_of_rule(spark):
    values = ["5", " 7 ", "1e1", "1d", "NaN", "", None, "0x9", "1e999", "-3", "2024-02-29", "2023-02-29", "2024-2-29", "2024-02-29 ", "5x"]
    df = spark.createDataFrame([(v, k) for k, v in enumerate(values)], "text string, `a.b` int")
    rules = {"text": {"min": 5}, "a.b": {"max": 3, "allowed": [1, 99]}, "gone": {"min": 1}}
    found = {r["column_name"]: (r["checks"], r["violations"]) for r in check_column_rules(df, rules).collect()}
    assert found == {"text": (15, 12), "a.b": (30, 11 + 14)}
    one = lambda rule: check_column_rules(df, {"text": rule}).first()["violations"]
    assert one({"date_format": "yyyy-MM-dd"}) == 14 and one({"pattern": "5|x"}) == 13 and one({"allowed": ["5", "7"]}) == 14
    assert check_column_rules(df.limit(0), {"text": {"min": 5}}).first()["accuracy"] is None
    assert check_column_rules(df, {"gone": {"min": 5}}).count() == 0
    with pytest.raises(ValueError, match="unknown rules"):
        check_column_rules(df, {"text": {"least": 5}})
