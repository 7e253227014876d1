"""Small DataFrame helpers used across operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_K = "_scalar_key"


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row DataFrame (a global aggregate) to every row.

    ``one_row`` must come from an aggregate without grouping, so it has exactly
    one row by construction; it is broadcast and joined on a constant key, which
    is a hash join against one build row rather than a Cartesian product.
    """
    left = df.withColumn(_K, F.lit(0))
    right = F.broadcast(one_row.withColumn(_K, F.lit(0)))
    return left.join(right, _K).drop(_K)


def long_from_wide_structs(wide: DataFrame, names: list[str], name_col: str) -> DataFrame:
    """Turn a one-row frame of same-typed struct columns into one row per name."""
    return (wide.select(*names).unpivot([], names, name_col, "_s")
            .select(name_col, "_s.*"))
