"""A/B experiment and power-planning queries."""

from __future__ import annotations

from servicelens.operators import experiments as X
from servicelens.session import output_dir
from servicelens.sources.sinks import read_back, write_json, write_table
from servicelens.sources.tables import read_table


def _ab(spark, base_dir):
    return read_table(spark, base_dir, "ab_results")


def ab_ttest(spark, base_dir):
    return X.ab_ttest(_ab(spark, base_dir), "csat_score")


def ab_mann_whitney(spark, base_dir):
    return X.ab_mann_whitney(_ab(spark, base_dir), "resolution_time_min")


def ab_proportions(spark, base_dir):
    return X.ab_proportions(_ab(spark, base_dir), "solved")


def ci_mean(spark, base_dir):
    return X.ci_mean(_ab(spark, base_dir), "csat_score")


def ci_proportion(spark, base_dir):
    return X.ci_proportion(_ab(spark, base_dir), "sla_breach")


def ci_median_bootstrap(spark, base_dir, resamples=1000, seed=42):
    return X.ci_median_bootstrap(_ab(spark, base_dir), "resolution_time_min", resamples, seed)


def segment_sample_size(spark, base_dir):
    return X.segment_sample_size(read_table(spark, base_dir, "helpdesk_tickets"))


def segment_power(spark, base_dir):
    return X.segment_power(read_table(spark, base_dir, "helpdesk_tickets"))


def experiment_validity(spark, base_dir):
    """Checks to read before any result of an experiment."""
    return X.experiment_validity(_ab(spark, base_dir))


def experiment_readout(spark, base_dir, out_dir=None):
    """Full readout per experiment and metric, exported as JSON."""
    out = out_dir or output_dir(spark, "experiment_readout", base_dir)
    write_table(X.experiment_readout(_ab(spark, base_dir)), f"{out}/readout")
    readout = read_back(spark, f"{out}/readout")
    write_json(readout, f"{out}/readout_json")
    return readout
