"""Daily ticket-volume series per channel: regularization, profiling, forecasts."""

from __future__ import annotations

from servicelens.operators import timeseries as TS
from servicelens.sources.tables import read_table


def _series(spark, base_dir):
    return TS.zero_filled(read_table(spark, base_dir, "helpdesk_tickets"), "channel")


def regularize_series(spark, base_dir):
    return TS.regularize_series(read_table(spark, base_dir, "helpdesk_tickets"), "channel")


def detect_trend(spark, base_dir):
    return TS.detect_trend(_series(spark, base_dir), "channel")


def seasonal_decompose(spark, base_dir):
    return TS.seasonal_decompose(_series(spark, base_dir), "channel")


def detect_seasonality(spark, base_dir):
    return TS.detect_seasonality(_series(spark, base_dir), "channel")


def forecast_ses(spark, base_dir):
    return TS.forecast_ses(_series(spark, base_dir), "channel")


def forecast_backtest(spark, base_dir):
    return TS.forecast_backtest(_series(spark, base_dir), "channel")


def detect_anomalies(spark, base_dir):
    return TS.detect_anomalies(_series(spark, base_dir), "channel")


def detect_change_points(spark, base_dir):
    return TS.detect_change_points(_series(spark, base_dir), "channel")


def forecast_arima(spark, base_dir):
    return TS.fitted_forecast(_series(spark, base_dir), "channel", "arima")


def forecast_holt_winters(spark, base_dir):
    return TS.fitted_forecast(_series(spark, base_dir), "channel", "holt_winters")


def forecast_metrics(spark, base_dir):
    return TS.forecast_metrics(_series(spark, base_dir), "channel")


def period_series(spark, base_dir):
    """Weekly and monthly ticket volume per channel."""
    return TS.period_series(read_table(spark, base_dir, "helpdesk_tickets"), "channel")


def forecast_accuracy_models(spark, base_dir):
    """How well four models forecast the last week of each channel."""
    return TS.forecast_accuracy(_series(spark, base_dir), "channel")
