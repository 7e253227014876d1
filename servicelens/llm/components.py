"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicelens.llm.lineage import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label every linked node with the smallest node of its component.

    `links` holds undirected edges; loops, repeats and null ends are harmless. Returns
    (node, root), one row per node that has a link. Each step takes the smallest
    label among a node's neighbours and then the label of that label, so long
    chains shrink quickly. All steps are joins and sums that Spark can split, and
    no component is held by one task.
    """
    edges = links.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    edges = stored(edges.select(F.explode(F.array(
        F.struct(F.col(a).alias("node"), F.col(b).alias("next")),
        F.struct(F.col(b).alias("node"), F.col(a).alias("next")),
    )).alias("e")).select("e.*").distinct())
    labels = stored(edges.groupBy("node").agg(F.min("next").alias("next"))
                    .select("node", F.least("node", "next").alias("root")))
    while True:
        seen = (edges.join(labels.select(F.col("node").alias("next"), "root"), "next")
                .groupBy("node").agg(F.min("root").alias("near")))
        nearer = labels.join(seen, "node").select("node", F.col("root").alias("was"), F.least("root", "near").alias("mid"))
        jump = labels.select(F.col("node").alias("mid"), F.col("root").alias("far"))
        step = stored(nearer.join(jump, "mid").select("node", "was", F.least("mid", "far").alias("root")))
        labels = step.select("node", "root")
        if step.where("root != was").isEmpty():
            return labels
