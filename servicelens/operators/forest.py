"""Random forests that are fitted on tables of any length, all trees of a level in one pass.

Every row is stored as a few small codes: categories by index, numbers by range, and several
short columns in one code. For each level of the trees, tasks count their rows per node and code
in arrays, the counts are added up per tree, and each node takes its best split. What is
shuffled depends on the number of trees, nodes and codes, not on the number of rows.

A split tells one category from all others or cuts a number at a range's end. Each tree sees
every row a Poisson number of times, and classifiers look at a random choice of splits per node.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ranges that a number is cut into, at its quantiles.
RANGES = 32
#: Rows that are counted together, so that their arrays stay in the processor's cache.
BLOCK = 1 << 15
#: Counts per node that columns sharing a code may take.
SHARED_COUNTS = 1 << 10
#: Bytes of counts that a task holds; more trees than fit are counted in further passes.
COUNT_BYTES = 1 << 28

# How often a row is drawn, for each of 65,536 equally likely numbers: Poisson with mean 1.
_DRAWS = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]),
                         (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


class Codes:
    """How columns are turned into codes. ``ends`` holds the ends of a number's ranges, None for categories."""

    def __init__(self, sizes: list[int], ends: list[list[float] | None], stats: int):
        self.sizes, self.ends, self.stats = sizes, ends, stats
        self.cells, self.place = [], [(0, 1)] * len(sizes)  # values of each code; a column's code and its step there
        for column in sorted(range(len(sizes)), key=sizes.__getitem__):
            if not self.cells or self.cells[-1] * sizes[column] * stats > SHARED_COUNTS:
                self.cells.append(1)
            self.place[column] = (len(self.cells) - 1, self.cells[-1])
            self.cells[-1] *= sizes[column]

    def encode(self, columns: list[np.ndarray]) -> np.ndarray:
        codes = np.zeros((len(columns[0]), len(self.cells)), dtype=np.int32)
        for values, size, ends, (code, step) in zip(columns, self.sizes, self.ends, self.place):
            digit = np.minimum(values, size - 1) if ends is None else np.searchsorted(ends, values)
            codes[:, code] += digit.astype(np.int32) * step
        return codes

    def steps(self, column: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For the nodes of one tree: the code that each looks at, and the next node for each value of it."""
        nodes = np.arange(len(column))
        code = np.array([self.place[c][0] if c >= 0 else 0 for c in column], dtype=np.intp)
        right = np.zeros((len(column), max(self.cells)), dtype=np.intp)
        for c in np.unique(column[column >= 0]):
            at, (own, step) = nodes[column == c], self.place[c]
            digit = np.arange(self.cells[own]) // step % self.sizes[c]
            cut = value[at][:, None]
            right[at, :self.cells[own]] = digit == cut if self.ends[c] is None else digit > cut
        return code, (right + 2 * nodes[:, None] + 1).ravel()

    def walk(self, codes: np.ndarray, first: np.ndarray, steps: tuple[np.ndarray, np.ndarray], levels: int) -> np.ndarray:
        """The node that each row reaches; ``first`` is where its codes begin."""
        (code, after), width = steps, max(self.cells)
        node = np.zeros(len(first), dtype=np.intp)
        for _ in range(levels):
            seen = first + code[node]
            node *= width
            node += codes[seen]
            node = after[node]
        return node


def _count(blocks: Iterator[pa.RecordBatch], codes: Codes, classes: int, splits: dict, level: int, seed: int) -> Iterator[tuple[int, bytes]]:
    """Counts per node of the level and code, for each tree: of every class, or of rows and the sum of their target."""
    nodes, stats, width = 1 << level, codes.stats, len(codes.cells)
    steps = {tree: codes.steps(*split) for tree, split in splits.items()}
    sums = {tree: [np.zeros(nodes * cells * stats) for cells in codes.cells] for tree in splits}
    for batch in blocks:
        for block, packed, target in zip(*(batch.column(i).to_pylist() for i in range(3))):
            flat, y = np.frombuffer(packed, dtype=np.int32), np.frombuffer(target, dtype=np.float64)
            keys = (flat.reshape(-1, width) * classes + y[:, None].astype(np.int32)).ravel() if classes else flat
            for tree, counts in sums.items():
                times = _DRAWS[np.random.SFC64([seed, block, tree]).random_raw(len(y) // 4 + 1).view(np.uint16)[:len(y)]]
                rows = np.flatnonzero(times > 0)
                times, first = times[rows].astype(np.float64), rows * width
                node = codes.walk(flat, first, steps[tree], level) - (nodes - 1)
                summed = None if classes else times * y[rows]
                for i, cells in enumerate(codes.cells):
                    key = node * (cells * max(1, classes)) + keys[first + i]
                    if classes:
                        counts[i] += np.bincount(key, times, len(counts[i]))
                    else:
                        counts[i][0::2] += np.bincount(key, times, nodes * cells)
                        counts[i][1::2] += np.bincount(key, summed, nodes * cells)
    for tree, counts in sums.items():
        yield tree, np.concatenate(counts).tobytes()


def _best_splits(counts: np.ndarray, codes: Codes, weights: np.ndarray | None, nodes: int, rng: np.random.Generator):
    """Column and value of each node's best split (-1: none), the statistics to its right, and those of the node."""
    parts = np.split(counts, np.cumsum([nodes * cells * codes.stats for cells in codes.cells])[:-1])
    right, column, value, feature, features = [], [], [], [], 0
    for c, (size, ends, (code, step)) in enumerate(zip(codes.sizes, codes.ends, codes.place)):
        own = parts[code].reshape(nodes, -1, size, step, codes.stats).sum(axis=(1, 3))
        right.append(own if ends is None else own.sum(axis=1, keepdims=True) - own.cumsum(axis=1))
        column += [c] * size
        value += range(size)
        feature += range(features, features + size) if ends is None else [features] * size
        features += size if ends is None else 1
    right, total = np.concatenate(right, axis=1), parts[0].reshape(nodes, -1, codes.stats).sum(axis=1)
    rows = (lambda s: s.sum(axis=-1)) if weights is not None else (lambda s: s[..., 0])
    possible = (rows(right) > 0) & (rows(total)[:, None] - rows(right) > 0)
    if weights is not None:
        right, total = right * weights, total * weights

    def worth(s: np.ndarray) -> np.ndarray:
        top = (s**2).sum(axis=-1) if weights is not None else s[..., 1] ** 2
        return top / np.maximum(rows(s), 1e-300)

    chosen = rng.random((nodes, features)).argsort(axis=1).argsort(axis=1) < (math.sqrt(features) if weights is not None else features)
    before = worth(total)[:, None]
    gain = np.where(possible & chosen[:, feature], worth(right) + worth(total[:, None] - right) - before, -1.0)
    best = gain.argmax(axis=1)
    at = np.arange(nodes)
    split = gain[at, best] > 1e-10 * np.maximum(before[:, 0], 1e-300)
    return np.where(split, np.array(column)[best], -1), np.array(value)[best], right[at, best], total


class Forest(Estimator):
    """Fits a forest on index columns of categories and on numbers without gaps.

    With ``classify`` the label holds class numbers from 0, else it is a quantity. All rows of a
    class share the weight in ``weight_col``.
    """

    def __init__(self, categories: list[str], numbers: list[str], label: str, classify: bool, trees: int = 100, depth: int = 6,
                 seed: int = 42, weight_col: str | None = None):
        super().__init__()
        self.categories, self.numbers, self.label, self.classify = categories, numbers, label, classify
        self.trees, self.depth, self.seed, self.weight_col = trees, depth, seed, weight_col

    def _codes(self, df: DataFrame) -> tuple[Codes, np.ndarray | None]:
        """The codes of the columns, and the weight of each class."""
        weights = None
        if self.classify:
            weight = F.first(self.weight_col) if self.weight_col else F.lit(1.0)
            found = {int(r[0]): r[1] for r in df.groupBy(self.label).agg(weight).collect()}
            weights = np.array([found.get(k, 0.0) for k in range(max(found) + 1)])
        last = df.agg(*[F.max(c) for c in self.categories]).first()
        quantiles = df.approxQuantile(self.numbers, [i / RANGES for i in range(1, RANGES)], 0.001)
        ends = [sorted(set(q)) for q in quantiles]
        # One index more than seen is kept for categories that appear later.
        return Codes([int(m) + 2 for m in last] + [len(e) + 1 for e in ends], [None] * len(last) + ends,
                     len(weights) if self.classify else 2), weights

    def _split(self, blocks: DataFrame, codes: Codes, weights: np.ndarray | None, level: int, splits: dict) -> DataFrame:
        """The best splits of a level's nodes, for the trees whose splits so far are given."""
        classes, seed, nodes = 0 if weights is None else len(weights), self.seed, 1 << level

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for tree, counts in _count(batches, codes, classes, splits, level, seed):
                yield pa.RecordBatch.from_arrays([pa.array([tree]), pa.array([counts], pa.binary())], ["tree", "counts"])

        def choose(found: pd.DataFrame) -> pd.DataFrame:
            tree = int(found["tree"].iloc[0])
            counts = sum(np.frombuffer(c) for c in found["counts"])
            parts = _best_splits(counts, codes, weights, nodes, np.random.default_rng([seed, nodes, tree]))
            return pd.DataFrame([[tree, *(p.tobytes() for p in parts)]])

        return blocks.mapInArrow(count, "tree long, counts binary").groupBy("tree").applyInPandas(
            choose, "tree long, col binary, cut binary, beyond binary, total binary")

    def _fit(self, df: DataFrame) -> ForestModel:
        codes, weights = self._codes(df)
        names = self.categories + self.numbers

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            def block(rows: list[pa.RecordBatch], number: int) -> pa.RecordBatch:
                *columns, y = (c.to_numpy() for c in pa.Table.from_batches(rows).columns[1:])
                return pa.RecordBatch.from_arrays([pa.array([number]), pa.array([codes.encode(columns).tobytes()], pa.binary()),
                                                   pa.array([y.tobytes()], pa.binary())], ["block", "codes", "target"])

            held, number = [], None
            for batch in batches:
                if batch.num_rows:
                    # The first row's number tells the block from all others.
                    number = batch.column(0)[0].as_py() if not held else number
                    held.append(batch)
                    if sum(b.num_rows for b in held) >= BLOCK:
                        yield block(held, number)
                        held = []
            if held:
                yield block(held, number)

        spark = df.sparkSession
        rows = df.select(F.monotonically_increasing_id(), *[F.col(c).cast("double") for c in names + [self.label]])
        blocks = rows.mapInArrow(encode, "block long, codes binary, target binary").repartition(
            spark.sparkContext.defaultParallelism).persist(StorageLevel.MEMORY_AND_DISK)
        inner = (1 << self.depth) - 1
        column, value = np.full((self.trees, inner), -1), np.zeros((self.trees, inner), dtype=np.int64)
        stats = np.zeros((self.trees, 2 * inner + 1, codes.stats))
        for level in range(self.depth):
            nodes = 1 << level
            at = slice(nodes - 1, 2 * nodes - 1)
            group = max(1, COUNT_BYTES // (8 * nodes * codes.stats * sum(codes.cells)))
            for start in range(0, self.trees, group):
                splits = {t: (column[t, :nodes - 1], value[t, :nodes - 1]) for t in range(start, min(self.trees, start + group))}
                for tree, col, cut, beyond, total in self._split(blocks, codes, weights, level, splits).collect():
                    column[tree, at], value[tree, at] = np.frombuffer(col, dtype=np.int64), np.frombuffer(cut, dtype=np.int64)
                    beyond, total = (np.frombuffer(b).reshape(nodes, -1) for b in (beyond, total))
                    if level == 0:
                        stats[tree, 0] = total[0]
                    split = column[tree, at][:, None] >= 0
                    own, below = stats[tree, at], stats[tree, 2 * nodes - 1:4 * nodes - 1]
                    below[0::2], below[1::2] = np.where(split, total - beyond, own), np.where(split, beyond, own)
                if level:  # nodes below one without a split stay without
                    column[:, at] = np.where(np.repeat(column[:, nodes // 2 - 1:nodes - 1] >= 0, 2, axis=1), column[:, at], -1)
        blocks.unpersist()
        leaves = stats[:, inner:]
        size = leaves.sum(axis=2, keepdims=True) if self.classify else leaves[:, :, :1]
        leaves = (leaves if self.classify else leaves[:, :, 1:]) / np.where(size > 0, size, 1)
        drawn = size[:, 0, 0] > 0  # a tree may draw none of very few rows
        return ForestModel({"columns": names, "sizes": codes.sizes, "ends": codes.ends, "stats": codes.stats, "classify": self.classify,
                            "column": column[drawn].tolist(), "value": value[drawn].tolist(), "leaves": leaves[drawn].tolist()})


class ForestModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted forest. Adds ``prediction``, and ``probability`` of each class when it tells classes apart."""

    forest = Param(Params._dummy(), "forest", "columns, their codes, and the splits and leaves of all trees")

    def __init__(self, forest: dict | None = None):
        super().__init__()
        if forest is not None:
            self._set(forest=forest)

    def _transform(self, df: DataFrame) -> DataFrame:
        forest = self.getOrDefault(self.forest)
        shared = df.sparkSession.sparkContext.broadcast(forest)

        def score(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            saved = shared.value
            codes = Codes(saved["sizes"], saved["ends"], saved["stats"])
            leaves = np.array(saved["leaves"])
            steps = [codes.steps(np.array(c), np.array(v)) for c, v in zip(saved["column"], saved["value"])]
            inner = len(saved["column"][0])
            for columns in batches:
                flat = codes.encode([c.to_numpy(zero_copy_only=False) for c in columns]).ravel()
                first = np.arange(len(columns[0])) * len(codes.cells)
                sums = np.zeros((len(first), leaves.shape[2]))
                for tree, leaf in zip(steps, leaves):
                    sums += leaf.take(codes.walk(flat, first, tree, inner.bit_length()) - inner, axis=0)
                ends = np.arange(len(first) + 1, dtype=np.int32) * leaves.shape[2]
                yield pa.ListArray.from_arrays(pa.array(ends), pa.array((sums / len(leaves)).ravel()))

        found = F.arrow_udf(score, "array<double>")(*[F.col(c).cast("double") for c in forest["columns"]])
        if not forest["classify"]:
            return df.withColumn("prediction", found[0])
        scored = df.withColumn("_shares", found)
        return scored.withColumn("probability", array_to_vector("_shares")).withColumn(
            "prediction", (F.array_position("_shares", F.array_max("_shares")) - 1).cast("double")).drop("_shares")
