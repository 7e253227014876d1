"""Midranks without a global sort.

Rank tests need, for every distinct value, how many values are smaller
(``before``) and how many are tied (``ties``); the midrank is
``before + (ties + 1) / 2``. An ``ORDER BY`` window over all values would run in
one task. Instead values are cut into ranges at approximate quantiles, the
rows per range are totalled (a table of groups × ranges), running offsets are
taken over those totals, and the exact running count is finished inside each
range in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from servicelens.functions.frames import with_scalars


def value_counts(df: DataFrame, value: str, by: list[str] | None = None,
                 extra: dict | None = None) -> DataFrame:
    """Rows per (by…, value), plus optional extra aggregates (e.g. counts per arm)."""
    keys = list(by or []) + [value]
    aggs = [F.count(F.lit(1)).alias("ties")] + [c.alias(n) for n, c in (extra or {}).items()]
    return df.groupBy(*keys).agg(*aggs)


def midranks(counts: DataFrame, value: str, by: list[str] | None = None,
             count: str = "ties", ranges: int = 64) -> DataFrame:
    """Add ``before`` (rows with a smaller value in the same group) and ``midrank``
    to a table of distinct values with their row counts."""
    by = list(by or [])
    probs = [i / ranges for i in range(1, ranges)]
    edges = counts.agg(F.percentile_approx(value, probs, 10000).alias("_edges"))
    with_range = with_scalars(counts, edges).withColumn(
        "_range", F.size(F.filter("_edges", lambda e: e < F.col(value)))).drop("_edges")
    totals = with_range.groupBy(*by, "_range").agg(F.sum(count).alias("_range_rows"))
    offsets = totals.withColumn(
        "_offset", F.coalesce(F.sum("_range_rows").over(
            Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    inside = Window.partitionBy(*by, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = (with_range.join(offsets.drop("_range_rows"), by + ["_range"])
              .withColumn("before", F.col("_offset") + F.coalesce(F.sum(count).over(inside), F.lit(0)))
              .drop("_offset", "_range"))
    return ranked.withColumn("midrank", F.col("before") + (F.col(count) + 1) / 2.0)


def tie_term(counts: DataFrame, by: list[str] | None = None, count: str = "ties") -> DataFrame:
    """Σ(t³ − t) over tied groups, per group."""
    t = F.col(count).cast("double")
    return counts.groupBy(*(by or [])).agg(F.sum(t * t * t - t).alias("tie_term"))


def running_before(df: DataFrame, value: str, weights: list[str], tiebreak: list[str] | None = None,
                   by: list[str] | None = None, ranges: int = 64) -> DataFrame:
    """For every row, the sums of ``weights`` over rows of its group that come strictly
    earlier in (value, tiebreak…) order, as ``<weight>_before`` columns.

    Like ``midranks``, the order is cut into value ranges at approximate
    quantiles; totals per range give offsets and the exact running sum is
    finished inside each range, so no task sorts a whole group.
    """
    by = list(by or [])
    tiebreak = list(tiebreak or [])
    probs = [i / ranges for i in range(1, ranges)]
    v = F.col(value).cast("double")
    edges = df.agg(F.percentile_approx(v, probs, 10000).alias("_edges"))
    with_range = with_scalars(df, edges).withColumn(
        "_range", F.size(F.filter("_edges", lambda e: e < v))).drop("_edges")
    totals = with_range.groupBy(*by, "_range").agg(*[F.sum(w).alias(f"_t_{w}") for w in weights])
    prior = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_range", *[F.coalesce(F.sum(f"_t_{w}").over(prior), F.lit(0))
                                             .alias(f"_o_{w}") for w in weights])
    inside = (Window.partitionBy(*by, "_range").orderBy(value, *tiebreak)
              .rowsBetween(Window.unboundedPreceding, -1))
    out = with_range.join(offsets, by + ["_range"])
    for w in weights:
        out = out.withColumn(f"{w}_before", F.col(f"_o_{w}") + F.coalesce(F.sum(w).over(inside), F.lit(0)))
    return out.drop("_range", *[f"_o_{w}" for w in weights])


#: Ranks that ``percentile_approx`` finds are off by 1/ACCURACY of a group at most.
ACCURACY = 10_000


def _brackets(column: str, probs: list[float]) -> Column:
    """Values surely below and above each quantile but for one neighbour, as (low, high) pairs one after another."""
    margin = 2 / ACCURACY
    return F.percentile_approx(column, [q for p in probs for q in (max(p - margin, 0.0), min(p + margin, 1.0))], ACCURACY)


def _at_rank(blocks: Column, rank: Column) -> Column:
    """The value at a 0-based rank of sorted blocks of (value, n, side). Of the block below the bracket only
    the last value is known, and of the block above only the first."""
    known = lambda e, k: (F.when(e["side"] < 0, k == e["n"] - 1).when(e["side"] > 0, k == 0).otherwise(F.lit(True)))
    none = F.struct(F.lit(0).cast("long").alias("passed"), F.lit(None).cast("double").alias("value"))
    found = lambda state, e: F.when(known(e, rank - state["passed"]), e["value"]).otherwise(
        F.raise_error(F.lit("a quantile lies outside the range found for it")).cast("double"))
    return F.aggregate(blocks, none, lambda state, e: F.struct(
        (state["passed"] + e["n"]).alias("passed"),
        F.when((rank >= state["passed"]) & (rank < state["passed"] + e["n"]), found(state, e)).otherwise(state["value"]).alias("value")))["value"]


def grouped_with_quantiles(df: DataFrame, by: list[str], aggs: list, specs: list[tuple], few_groups: bool = False) -> DataFrame:
    """``groupBy(by).agg(aggs)`` plus exact, linearly interpolated quantile columns.

    ``specs`` holds (alias, column, p) with p a float (scalar result) or a list (array result).

    Spark's ``percentile`` finishes each group in one task that holds every distinct value.
    Here a sketch of fixed size first brackets all quantiles of all columns in one pass. A second
    pass counts the values inside the brackets, a few ten-thousandths of a group, and only the
    number of those outside. NULL group keys form a group, and a group without values has NULLs.

    With ``few_groups`` the brackets are broadcast to the rows. Set it where groups are few and large,
    such as measures or channels: a shuffle by group would give each group's rows to one task.
    """
    if not specs:
        return df.groupBy(*by).agg(*aggs)
    columns = list(dict.fromkeys(c for _, c, _ in specs))
    listed = lambda p: [float(x) for x in p] if isinstance(p, list) else [float(p)]
    probs = [sorted({x for _, column, p in specs if column == c for x in listed(p)}) for c in columns]
    # Group keys travel as one struct (never null itself), so NULL keys join like any value.
    group = F.struct(*by).alias("_grp") if by else F.lit(0).alias("_grp")
    values = df.select(group, *[F.col(c).cast("double").alias(f"_v{i}") for i, c in enumerate(columns)])
    aggregates = [_brackets(f"_v{i}", found).alias(f"_b{i}") for i, found in enumerate(probs)]
    if by:
        brackets = values.groupBy("_grp").agg(*aggregates)
        near = values.join(F.broadcast(brackets) if few_groups else brackets, "_grp")
    else:
        near = with_scalars(values, values.agg(*aggregates))

    tests = []
    for i, found in enumerate(probs):
        for j in range(len(found)):
            v, low, high = F.col(f"_v{i}"), F.col(f"_b{i}")[2 * j], F.col(f"_b{i}")[2 * j + 1]
            side = F.when(v < low, -1).when(v > high, 1).otherwise(0)
            tests.append(F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), side.alias("side"), v.alias("v")))
    rows = near.select("_grp", F.explode(F.array(*tests)).alias("t")).select("_grp", "t.*").where("v is not null")
    counts = rows.groupBy("_grp", "i", "j", "side", F.when(F.col("side") == 0, F.col("v")).alias("inside")).agg(
        F.count("*").alias("n"), F.min("v").alias("least"), F.max("v").alias("most"))
    blocks = counts.groupBy("_grp").agg(F.collect_list(F.struct(
        "i", "j", F.when(F.col("side") < 0, F.col("most")).otherwise(F.col("least")).alias("value"), "n", "side")).alias("_blocks"))

    for i, found in enumerate(probs):
        results = []
        for j, p in enumerate(found):
            own = F.array_sort(F.transform(F.filter("_blocks", lambda e: (e["i"] == i) & (e["j"] == j)), lambda e: F.struct(e["value"], e["n"], e["side"])))
            blocks = blocks.withColumn(f"_o{j}", own)
            rank = p * (F.aggregate(f"_o{j}", F.lit(0).cast("long"), lambda total, e: total + e["n"]) - 1)
            low, high = (_at_rank(F.col(f"_o{j}"), near_rank) for near_rank in (F.floor(rank), F.ceil(rank)))
            results.append(low + (rank - F.floor(rank)) * (high - low))
        blocks = blocks.withColumn(f"_q{i}", F.when(F.size("_o0") > 0, F.array(*results)))

    def result(alias: str, column: str, p) -> Column:
        i = columns.index(column)
        found = [F.col(f"_q{i}")[probs[i].index(x)] for x in listed(p)]
        return (F.when(F.col(f"_q{i}").isNotNull(), F.array(*found)) if isinstance(p, list) else found[0]).alias(alias)

    picked = blocks.select("_grp", *[result(*spec) for spec in specs])
    if not by:
        out = df.agg(*(aggs or [F.lit(1).alias("_one")])).withColumn("_grp", F.lit(0))
        return out.join(F.broadcast(picked), "_grp", "left").drop("_grp", "_one")
    out = df.groupBy(*by).agg(*(aggs or [F.lit(1).alias("_one")])).withColumn("_grp", F.struct(*by))
    return out.join(picked, "_grp", "left").drop("_grp", "_one")


def quantiles(df: DataFrame, value: str, probs: list[float], by: list[str] | None = None, few_groups: bool = False) -> DataFrame:
    """Exact interpolated quantiles per group as an array column ``q``.

    Groups without values are absent. Without ``by`` there is always one row; ``q`` is NULL if no value is there.
    """
    return grouped_with_quantiles(df.where(F.col(value).isNotNull()), list(by or []), [], [("q", value, list(probs))], few_groups)
