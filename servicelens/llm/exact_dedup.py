"""Exact removal of duplicate texts, with frequent texts handled apart.

A frequent-items sketch (Misra-Gries counters) finds digests that may hold many rows.
Their winners are computed exactly, with sums on the map side, and broadcast, so the
rows of a text with millions of copies are decided where they lie. Only the remaining
digests are shuffled, and none of those can be large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from servicelens.llm.lineage import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Digests whose winners are broadcast, at about 100 bytes each.
FREQUENT = 1000
#: Counters of the sketch. A digest that it misses has fewer than about 1/10,000 of the rows.
COUNTERS = 16384


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find documents whose texts are equal once white space is deleted.

    White space is space and 0x09-0x0D; a null text counts as empty. Of equal texts the row
    with the most code points in its original text stays, then the one with the smallest id
    (a null id comes last), then any single one of rows that are the same in both.

    Returns one row per row of `docs`: the id, keep_id (id of the row that stays), group_size,
    kept, text_sha256 (of the text without white space). Other columns of `docs` are not read;
    an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(docs.select(
        F.col(id_col).alias("id"), F.length(text).alias("chars"),
        F.sha2(F.translate(text, WHITE_SPACE, ""), 256).alias("digest"),
        F.monotonically_increasing_id().alias("row"),  # fixed from here on, as the rows are stored
    ))
    best = F.min(F.struct((-F.col("chars")).alias("less"), F.col("id").isNull().alias("unnamed"), "id", "row"))
    size = F.count("*")

    frequent = rows.agg(F.expr(f"approx_top_k(digest, {FREQUENT}, {COUNTERS})").alias("top")).select(F.explode("top.item").alias("digest"))
    frequent = stored(frequent)
    winners = stored(rows.join(F.broadcast(frequent), "digest").groupBy("digest").agg(best.alias("best"), size.alias("group_size")))
    large = rows.join(F.broadcast(winners), "digest")

    group = Window.partitionBy("digest")
    small = (rows.join(F.broadcast(frequent), "digest", "left_anti")
             .withColumns({"best": best.over(group), "group_size": size.over(group)}))
    return large.unionByName(small).select(
        F.col("id").alias(id_col), F.col("best.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), F.col("digest").alias("text_sha256"))
