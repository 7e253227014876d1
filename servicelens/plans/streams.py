"""Streaming queries over the ticket change feed, run to the end of the available data."""

from __future__ import annotations

from servicelens.session import output_dir
from servicelens.streaming import feeds


def stream_ticket_state(spark, base_dir, out_dir=None):
    return feeds.stream_ticket_state(spark, base_dir, out_dir or output_dir(spark, "stream_ticket_state", base_dir))


def stream_daily_volume(spark, base_dir, out_dir=None):
    return feeds.stream_daily_volume(spark, base_dir, out_dir or output_dir(spark, "stream_daily_volume", base_dir))


def stream_sla_alerts(spark, base_dir, out_dir=None):
    return feeds.stream_sla_alerts(spark, base_dir, out_dir or output_dir(spark, "stream_sla_alerts", base_dir))
