"""Regression queries over helpdesk tickets."""

from __future__ import annotations

from servicelens.operators import regression as RG
from servicelens.operators import residual_tests
from servicelens.sources.tables import read_table


def _tickets(spark, base_dir):
    return read_table(spark, base_dir, "helpdesk_tickets")


def ols_simple(spark, base_dir):
    return RG.ols_simple(_tickets(spark, base_dir), "resolution_minutes", "csat", ("channel",))


def ols_multiple(spark, base_dir):
    return RG.ols_multiple(_tickets(spark, base_dir), "csat", RG.MINUTE_FEATURES, ("channel",))


def vif(spark, base_dir):
    return RG.vif(_tickets(spark, base_dir))


def logistic_regression(spark, base_dir):
    return RG.logistic_regression(_tickets(spark, base_dir), "escalated")


def cooks_distance(spark, base_dir):
    return RG.cooks_distance(_tickets(spark, base_dir))


def regression_diagnostics(spark, base_dir):
    return RG.regression_diagnostics(_tickets(spark, base_dir))


def segment_regression_power(spark, base_dir):
    return RG.segment_regression_power(_tickets(spark, base_dir))


def residual_normality(spark, base_dir):
    """Whether the residuals of the satisfaction regression are normal in each channel."""
    return residual_tests.residual_normality(_tickets(spark, base_dir))
