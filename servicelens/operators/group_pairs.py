"""Mann-Whitney test of every pair of groups from one table of running counts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicelens.functions.distributions import p_norm_upper
from servicelens.functions.exprs import nan_to_null
from servicelens.session import shared_dir

#: Cells of the table of values by groups that a task holds at a time.
CELLS = 4_000_000


def pair_sums(counts: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted distinct values by groups: how often a row of one group exceeds one of another (ties
    count half), and Σ(t³ − t) over the ties of each pair. `before` counts each group's smaller values."""
    lower = before + np.cumsum(counts, axis=0) - counts
    mixed = (counts * counts).T @ counts
    alone = (counts**3 - counts).sum(axis=0)
    return counts.T @ (lower + counts / 2), 3 * (mixed + mixed.T) + alone[:, None] + alone


def pairwise_mann_whitney(df: DataFrame, group: str, value: str) -> DataFrame:
    """Compare each pair of groups: does one tend to have larger values?

    Values are counted once per group and dealt to ranges, as many as the session has shuffle
    partitions. Counts of smaller values go from range to range, and a product of small matrices
    then gives the rank sums of all pairs at once. So nothing is sorted per pair, and a large
    group is spread over all ranges.

    Null groups, null and NaN values are left out; repeats count. group_a comes before group_b by
    code point. The p-value is two-sided and normal, with tie correction and a continuity
    correction of 0.5; it is null if all values of a pair are equal. superiority is the
    probability that a value of group_a exceeds one of group_b, ties counting half. The driver
    holds one count for each group and range.
    """
    rows = df.select(F.col(group).alias("g"), nan_to_null(F.col(value).cast("double")).alias("v")).dropna()
    shared_dir(df.sparkSession)
    counts = rows.groupBy("g", "v").agg(F.count("*").alias("n")).repartitionByRange("v").withColumn("part", F.spark_partition_id()).checkpoint()
    totals = counts.groupBy("part", "g").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(totals["g"].unique())
    place = {g: k for k, g in enumerate(names)}
    smaller = totals.pivot(index="part", columns="g", values="n").fillna(0).sort_index()[names] if names else totals
    smaller = {part: row for part, row in zip(smaller.index, (smaller.cumsum() - smaller).to_numpy(float))} if names else {}

    def sums(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("v")
        at = (rows["v"].to_numpy()[1:] != rows["v"].to_numpy()[:-1]).cumsum()
        at, groups, n = np.concatenate([[0], at]), rows["g"].map(place).to_numpy(), rows["n"].to_numpy(float)
        before, step = smaller[rows["part"].iloc[0]], max(1, CELLS // len(names))
        wins, ties = np.zeros((len(names), len(names))), np.zeros((len(names), len(names)))
        for first in range(0, at[-1] + 1, step):
            inside = slice(*np.searchsorted(at, [first, first + step]))
            table = np.zeros((min(step, at[-1] + 1 - first), len(names)))
            table[at[inside] - first, groups[inside]] = n[inside]
            more, tied = pair_sums(table, before)
            wins, ties, before = wins + more, ties + tied, before + table.sum(axis=0)
        a, b = np.triu_indices(len(names), 1)
        return pd.DataFrame({"a": a, "b": b, "u": wins[a, b], "ties": ties[a, b]})

    pairs = counts.groupBy("part").applyInPandas(sums, "a long, b long, u double, ties double").groupBy("a", "b").agg(F.sum("u").alias("u_a"), F.sum("ties").alias("ties"))
    sizes = totals.groupby("g")["n"].sum()
    sizes = df.sparkSession.createDataFrame([(place[g], g, int(sizes[g])) for g in names], f"k long, g {df.schema[group].dataType.simpleString()}, n long")
    for side in "ab":
        pairs = pairs.join(F.broadcast(sizes.select(F.col("k").alias(side), F.col("g").alias(f"group_{side}"), F.col("n").alias(f"n_{side}"))), side)
    na, nb = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    n = na + nb
    variance = na * nb / 12 * (n + 1 - F.col("ties") / (n * (n - 1)))
    z = F.when(variance > 1e-9, (F.abs(F.col("u_a") - na * nb / 2) - 0.5) / F.sqrt(variance))
    pairs = pairs.withColumn("z", z).withColumn("superiority", F.col("u_a") / (na * nb)).withColumn("rank_biserial", 1 - 2 * F.col("superiority"))
    size = F.abs("rank_biserial")
    return pairs.select(
        "group_a", "group_b", "n_a", "n_b", "u_a", F.when(F.col("z").isNotNull(), F.least(F.lit(1.0), 2 * p_norm_upper("z"))).alias("p_value"),
        "superiority", "rank_biserial",
        F.when(size < 0.2, "Negligible").when(size < 0.5, "Small").when(size < 0.8, "Medium").otherwise("Large").alias("effect_label"))
