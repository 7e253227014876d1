"""Streaming jobs: final results against reference SQL, exactly-once on rerun and
when the feed arrives in two parts."""

import datetime as dt
import os

import duckdb
import pytest

from servicelens.plans import streams
from servicelens.sources.tables import TICKET_EVENT_SCHEMA
from servicelens.streaming import feeds
from tests.oracle import compare, duck

CASES = [
    (streams.stream_ticket_state, feeds.STREAM_TICKET_STATE_SQL, ["ticket_id"]),
    (streams.stream_daily_volume, feeds.STREAM_DAILY_VOLUME_SQL, ["event_date", "event_type"]),
    (streams.stream_sla_alerts, feeds.STREAM_SLA_ALERTS_SQL, ["ticket_id"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_sql(spark, data_root, folder, fn, sql, keys, tmp_path):
    base = os.path.join(data_root, folder)
    compare(fn(spark, base, out_dir=str(tmp_path)), duck(base), sql, keys, rel=1e-9)


@pytest.mark.parametrize("fn,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_resumes_without_loss_or_doubling(spark, data_root, fn, sql, keys, tmp_path):
    src = os.path.join(data_root, "sf0.01", "ticket_events.parquet")
    feed = tmp_path / "feed"
    feed.mkdir()
    con = duckdb.connect()
    con.execute(f"COPY (SELECT * FROM '{src}' ORDER BY ingest_ts LIMIT 6000) TO '{feed}/ticket_events.parquet'")
    out = str(tmp_path / "out")
    fn(spark, str(feed), out_dir=out)
    con.execute(f"COPY (SELECT * FROM '{src}' ORDER BY ingest_ts OFFSET 6000) TO '{feed}/ticket_events_2.parquet'")
    fn(spark, str(feed), out_dir=out)
    final = fn(spark, str(feed), out_dir=out)
    con.execute(f"CREATE VIEW ticket_events AS SELECT * FROM '{feed}/ticket_events*.parquet'")
    compare(final, con, sql, keys, rel=1e-9)


def test_alerts_are_emitted_once(spark, data_root, tmp_path):
    src = os.path.join(data_root, "sf0.01", "ticket_events.parquet")
    feed = tmp_path / "feed"
    feed.mkdir()
    con = duckdb.connect()
    con.execute(f"COPY (SELECT * FROM '{src}' ORDER BY ingest_ts LIMIT 4000) TO '{feed}/ticket_events.parquet'")
    out = str(tmp_path / "out")
    streams.stream_sla_alerts(spark, str(feed), out_dir=out)
    con.execute(f"COPY (SELECT * FROM '{src}' ORDER BY ingest_ts OFFSET 4000) TO '{feed}/ticket_events_2.parquet'")
    streams.stream_sla_alerts(spark, str(feed), out_dir=out)
    streams.stream_sla_alerts(spark, str(feed), out_dir=out)
    emitted = spark.read.parquet(os.path.join(out, "alerts"))
    assert emitted.count() == emitted.select("ticket_id").distinct().count() > 0
    assert emitted.select("batch_id").distinct().count() >= 2


def test_open_tickets_are_alerted_once_time_has_passed(spark, tmp_path):
    # Made-up events: three critical tickets, created on two days and never answered.
    table, out = str(tmp_path / "feed" / "ticket_events.parquet"), str(tmp_path / "out")

    def deliver(*events):
        rows = [(k, k, "created", at, at, "Open", "Critical", "Email", None, None) for k, at in events]
        spark.createDataFrame(rows, TICKET_EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(table)

    start = dt.datetime(2024, 1, 1)
    deliver((1, start), (2, start + dt.timedelta(minutes=5)))
    assert streams.stream_sla_alerts(spark, str(tmp_path / "feed"), out_dir=out).count() == 0
    deliver((3, start + dt.timedelta(days=1)))
    final = streams.stream_sla_alerts(spark, str(tmp_path / "feed"), out_dir=out)
    emitted = spark.read.parquet(f"{out}/alerts")
    assert sorted(r.ticket_id for r in emitted.collect()) == sorted(r.ticket_id for r in final.collect()) == [1, 2]


def test_state_table_has_one_row_per_ticket(spark, data_root, tmp_path):
    src = os.path.join(data_root, "sf0.001", "ticket_events.parquet")
    feed, out = tmp_path / "feed", str(tmp_path / "out")
    feed.mkdir()
    con = duckdb.connect()
    for part, rows in enumerate(("LIMIT 500", "OFFSET 500")):
        con.execute(f"COPY (SELECT * FROM '{src}' ORDER BY ingest_ts {rows}) TO '{feed}/ticket_events_{part}.parquet'")
        streams.stream_ticket_state(spark, str(feed), out_dir=out)
    state = feeds.current_rows(spark, f"{out}/ticket_state")
    assert state.count() == con.execute(f"SELECT count(DISTINCT ticket_id) FROM '{src}'").fetchone()[0]
