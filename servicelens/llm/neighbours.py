"""Nearest neighbours by cosine, with a vantage-point tree for each shard of the vectors.

On unit vectors the Euclidean distance orders like the cosine and obeys the triangle
inequality, so a subtree whose distance range from its vantage point lies too far from the
query's cannot hold a nearer neighbour. `effort` scales the distance that a subtree is
searched for: 1 keeps the search exact, smaller values skip more.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in one tree, and queries that one task answers, on average.
SHARD_ROWS = 20_000
BLOCK_ROWS = 4_000
LEAF_ROWS = 256
#: Distances that differ less are compared by their exact cosines.
CLOSE = 1e-7


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: neither null nor zero, all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class VantagePointTree:
    """Unit vectors, halved again and again by their distance from a chosen one."""

    def __init__(self, points: np.ndarray, rows: np.ndarray | None = None, seed: int = 7):
        rows = np.arange(len(points)) if rows is None else rows
        self.rows, self.inner = rows, None
        if len(rows) <= LEAF_ROWS:
            return
        self.vantage = points[np.random.default_rng(seed + len(rows)).choice(rows)]
        away = np.linalg.norm(points[rows] - self.vantage, axis=1)
        near = np.argsort(away, kind="stable")
        half = len(rows) // 2
        self.reach = [(away[near[0]], away[near[half - 1]]), (away[near[half]], away[near[-1]])]
        self.inner = [VantagePointTree(points, rows[near[:half]], seed), VantagePointTree(points, rows[near[half:]], seed)]

    def search(self, points: np.ndarray, queries: np.ndarray, which: np.ndarray, best: np.ndarray, found: list, effort: float) -> None:
        """Add candidates (query numbers, rows, distances) of the queries `which`.

        `best` holds the k smallest distances of each query so far, ascending.
        """
        if self.inner is None:
            away = np.sqrt(np.maximum(0, 2 - 2 * queries[which] @ points[self.rows].T))
            k = best.shape[1]
            best[which] = np.sort(np.concatenate([best[which], np.partition(away, min(k, away.shape[1]) - 1, axis=1)[:, :k]], axis=1), axis=1)[:, :k]
            q, r = np.nonzero(away <= best[which, -1:] + CLOSE)
            found.append((which[q], self.rows[r], away[q, r]))
            return
        away = np.linalg.norm(queries[which] - self.vantage, axis=1)
        gaps = [np.maximum(0, np.maximum(low - away, away - high)) for low, high in self.reach]
        first = gaps[0] <= gaps[1]
        for child, turn in ((0, first), (1, ~first), (1, first), (0, ~first)):
            go = turn & (gaps[child] <= effort * best[which, -1] + CLOSE)
            if go.any():
                self.inner[child].search(points, queries, which[go], best, found, effort)


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), dtype=np.float64)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, effort: float = 1.0, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k nearest vectors of each query by cosine, without the vectors that have the query's id.

    Returns (query_id, rank, id, score): rank counts from 1, score is the cosine of the stored
    vectors in double precision, and equal scores are ordered by id. With fewer candidates than k
    all are returned. Vectors without a direction (see `usable`) or id take no part, on either side;
    vectors meet only those of the same length. Rows that repeat an id and vector count once.
    Other columns are not read; an empty table gives an empty result.

    Vectors are dealt to shards and queries to blocks at random, and each pair of shard and block is
    one task, so neither side has to fit in one place. Every vector is indexed. Equal vectors are
    searched once in a shard and give their k + 1 smallest ids.
    """
    clean = lambda df: df.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.size(vector_col).alias("size"))
    vectors, queries = clean(vectors), clean(queries)
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // BLOCK_ROWS))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    vectors = vectors.withColumn("shard", deal(shards)).withColumn("block", every(blocks))
    queries = queries.withColumn("block", deal(blocks)).withColumn("shard", every(shards))

    def search(stored: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if stored.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        stored = stored.sort_values("id", kind="stable")
        ids, raw = stored["id"].to_numpy(), _matrix(stored["vector"])
        _, first, same = np.unique(raw, axis=0, return_index=True, return_inverse=True)
        same = pd.Series(same.ravel())
        once = np.flatnonzero(~pd.DataFrame({"id": ids, "same": same}).duplicated())
        members = once[np.argsort(same[once], kind="stable")]
        starts = np.searchsorted(same[members], np.arange(len(first) + 1))
        distinct, probe = raw[first], _matrix(asked["vector"])
        sizes, probe_sizes = np.sqrt((distinct * distinct).sum(axis=1)), np.sqrt((probe * probe).sum(axis=1))
        points, units, found = distinct / sizes[:, None], probe / probe_sizes[:, None], []
        best = np.full((len(probe), k + 1), np.inf)  # one more, as the query itself may be stored
        VantagePointTree(points).search(points, units, np.arange(len(probe)), best, found, effort)
        q, r, away = (np.concatenate(x) for x in zip(*found))
        close = away <= best[q, -1] + CLOSE
        q, r = q[close], r[close]
        score = (probe[q] * distinct[r]).sum(axis=1) / (probe_sizes[q] * sizes[r])
        take = np.minimum(starts[r + 1] - starts[r], k + 1)
        row = np.repeat(starts[r] - np.cumsum(take) + take, take) + np.arange(take.sum())
        result = pd.DataFrame({"query_id": np.repeat(asked["id"].to_numpy()[q], take), "id": ids[members[row]], "score": np.repeat(score, take)})
        result = result[result["query_id"] != result["id"]].drop_duplicates(["query_id", "id", "score"])
        return result.sort_values(["query_id", "score", "id"], ascending=[True, False, True]).groupby("query_id").head(k)

    key = ["shard", "block", "size"]
    kind = vectors.schema["id"].dataType.simpleString()
    found = vectors.groupBy(*key).cogroup(queries.groupBy(*key)).applyInPandas(search, f"query_id {kind}, id {kind}, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
