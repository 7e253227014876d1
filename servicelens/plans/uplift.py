"""Uplift queries: effect of priority-support membership on satisfaction after the programme."""

from __future__ import annotations

from pyspark.sql import functions as F

from servicelens.operators import uplift as UP
from servicelens.sources.tables import read_table


def _fits(spark, base_dir):
    data = UP.learner_frame(read_table(spark, base_dir, "program_units")).cache()
    return UP.SharedFits(data)


def s_learner(spark, base_dir):
    return UP.s_learner(_fits(spark, base_dir))


def t_learner(spark, base_dir):
    return UP.t_learner(_fits(spark, base_dir))


def x_learner(spark, base_dir):
    return UP.x_learner(_fits(spark, base_dir))


def dr_learner(spark, base_dir):
    return UP.dr_learner(_fits(spark, base_dir))


def compare_learners(spark, base_dir):
    return UP.compare_learners(_fits(spark, base_dir))


def effect_heterogeneity(spark, base_dir):
    """Heterogeneity of the before-to-after CSAT change (a stand-in per-unit effect)."""
    units = read_table(spark, base_dir, "program_units")
    effects = units.withColumn("effect", F.col("csat_after") - F.col("csat_before"))
    return UP.effect_heterogeneity(effects, "effect", UP.FEATURES)
