"""Table-writing jobs: results against reference SQL and rerun idempotence."""

import os

import pytest

from servicelens.operators import cleaning as CL
from servicelens.operators import dashboards as D
from servicelens.operators import rollups as R
from servicelens.plans import jobs
from servicelens.sources.sinks import create_if_absent
from tests.oracle import compare, duck




@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ticket_etl_matches_sql(spark, data_root, folder, tmp_path):
    base = os.path.join(data_root, folder)
    compare(jobs.ticket_etl(spark, base, out_dir=str(tmp_path)), duck(base), CL.TICKET_ETL_SQL, rel=1e-9)


def test_ticket_etl_rerun_replaces(spark, sf_dir, tmp_path):
    a = jobs.ticket_etl(spark, sf_dir, out_dir=str(tmp_path)).count()
    b = jobs.ticket_etl(spark, sf_dir, out_dir=str(tmp_path)).count()
    assert a == b == spark.read.parquet(str(tmp_path / "cleaned_tickets")).count()
    imputed = spark.read.parquet(str(tmp_path / "cleaned_tickets")).filter("csat_score_imputed IS NULL").count()
    assert imputed == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sql_layer_build(spark, data_root, folder, tmp_path):
    base = os.path.join(data_root, folder)
    con = duck(base)
    compare(jobs.sql_ticket_metrics(spark, base, out_dir=str(tmp_path)), con, R.SQL_TICKET_METRICS_SQL,
            ["date", "issue_group", "priority", "channel"])
    compare(spark.read.parquet(str(tmp_path / "daily_overall_metrics")), con, R.DAILY_OVERALL_METRICS_SQL, ["date"])


def test_refresh_rollups_idempotent(spark, sf_dir, tmp_path):
    con = duck(sf_dir)
    first = jobs.refresh_rollups(spark, sf_dir, out_dir=str(tmp_path))
    compare(first, con, R.MV_DAILY_METRICS_SQL, ["date"])
    again = jobs.refresh_rollups(spark, sf_dir, out_dir=str(tmp_path))
    compare(again, con, R.MV_DAILY_METRICS_SQL, ["date"])
    compare(spark.read.parquet(str(tmp_path / "mv_hourly_patterns")), con, R.MV_HOURLY_PATTERNS_SQL,
            ["hour_of_day", "day_of_week", "issue_group"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_executive_export(spark, data_root, folder, tmp_path):
    base = os.path.join(data_root, folder)
    compare(jobs.executive_metrics_export(spark, base, out_dir=str(tmp_path)), duck(base), D.EXECUTIVE_KPIS_SQL)
    assert spark.read.json(str(tmp_path / "bottleneck_segments_json")).count() == 20


def test_create_if_absent_recovers_from_a_stopped_write(spark, tmp_path):
    table = tmp_path / "table"
    (table / "_temporary" / "0").mkdir(parents=True)
    create_if_absent(spark.range(3), str(table))
    create_if_absent(spark.range(5), str(table))
    assert spark.read.parquet(str(table)).count() == 3


def test_create_if_absent_refuses_half_a_table(spark, tmp_path):
    table = tmp_path / "table"
    spark.range(3).write.parquet(str(table))
    (table / "_SUCCESS").unlink()
    with pytest.raises(FileExistsError):
        create_if_absent(spark.range(3), str(table))
