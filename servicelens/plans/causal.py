"""Causal queries over the priority-support programme study."""

from __future__ import annotations

from pyspark.sql import functions as F

from servicelens.operators import adjusted_effects as AE
from servicelens.operators import causal as CA
from servicelens.sources.tables import read_table


def _units(spark, base_dir):
    return read_table(spark, base_dir, "program_units")


def diff_in_diff(spark, base_dir):
    return CA.diff_in_diff(_units(spark, base_dir))


def propensity_scores(spark, base_dir):
    return CA.propensity_scores(_units(spark, base_dir)).select("unit_id", "treated", "propensity")


def psm_effect(spark, base_dir):
    return CA.psm_effect(_units(spark, base_dir))


def match_radius(spark, base_dir):
    """Radius matching on the eligibility score scaled to [0, 1] (a stand-in for a fitted propensity)."""
    return CA.match_radius(_units(spark, base_dir), F.col("account_score").cast("decimal(20,10)") / 100, "0.01")


def match_strata(spark, base_dir):
    return CA.match_strata(_units(spark, base_dir), F.col("account_score") / 100.0)


def covariate_balance(spark, base_dir):
    return CA.covariate_balance(_units(spark, base_dir))


def iv_2sls(spark, base_dir):
    return CA.iv_2sls(_units(spark, base_dir))


def regression_discontinuity(spark, base_dir):
    return CA.regression_discontinuity(_units(spark, base_dir))


def subgroup_effects(spark, base_dir):
    return CA.subgroup_effects(_units(spark, base_dir))


def heterogeneity_q(spark, base_dir):
    return CA.heterogeneity_q(CA.subgroup_effects(_units(spark, base_dir)))


def adjusted_programme_effects(spark, base_dir):
    """Effect of the programme on satisfaction, with the accounts' history held constant."""
    return AE.adjusted_effects(_units(spark, base_dir))


def discontinuity_kernels(spark, base_dir):
    """Effect of priority routing, which starts at an account score of 70."""
    return AE.discontinuity_kernels(_units(spark, base_dir))
