"""Documents as token sequences of a fixed length, packed by best-fit decreasing.

Best-fit decreasing only looks at lengths, so it runs on how many pieces have each
length: at most `capacity` numbers, whatever the size of the corpus. Sequences with the
same free space are kept as ranges of sequence numbers, and a segment tree over the free
spaces finds the tightest one that fits. The outcome says which places the 1st to n-th
piece of a length take; Spark numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from servicelens.llm.bpe import ByteBpe
from servicelens.llm.lineage import stored


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode documents, put `end_id` behind each and cut those that exceed `capacity`.

    All pieces of a cut document are full but the first, which takes the remainder. Returns
    (id, piece, start, length, ids): piece counts from 0, start is the number of the
    document's ids before it, ids are little-endian unsigned 32-bit numbers. A null text
    counts as empty and gives a piece with the end id alone.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(ByteBpe(tokenizer_file))
    end = np.array([end_id], dtype="<u4")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in encoder.value.encode_parts(batch.column(1)):
                rows, piece, start, ids = [], [], [], []
                for row, tokens in enumerate(part, first):
                    tokens = np.concatenate([tokens.astype("<u4"), end])
                    cuts = [0, *range((len(tokens) - 1) % capacity + 1, len(tokens) + 1, capacity)]
                    for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                        rows.append(row), piece.append(k), start.append(a), ids.append(tokens[a:b].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                    ["id", "piece", "start", "length", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    pieces = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        cut, f"id {kind}, piece int, start long, length long, ids binary")
    return pieces.withColumnRenamed("id", id_col)


class _Free:
    """Ranges of sequence numbers by free space, with a segment tree of the free spaces in use."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.used = [False] * (2 * self.leaves)
        self.ranges: list[list[tuple[int, int]]] = [[] for _ in range(self.leaves)]

    def put(self, space: int, first: int, count: int) -> None:
        if count:
            self.ranges[space].append((first, count))
            self._mark(space, True)

    def take(self, space: int) -> tuple[int, int]:
        taken = self.ranges[space].pop()
        if not self.ranges[space]:
            self._mark(space, False)
        return taken

    def _mark(self, space: int, used: bool) -> None:
        node = space + self.leaves
        self.used[node] = used
        while node > 1:
            node //= 2
            self.used[node] = self.used[2 * node] or self.used[2 * node + 1]

    def tightest(self, need: int) -> int | None:
        """Smallest free space in use of at least `need`."""
        node = need + self.leaves
        while not self.used[node]:
            while node & 1:
                node //= 2
                if node <= 1:
                    return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.used[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places of `counts[length]` pieces of each length, longest first, each in the fullest sequence that has room.

    Returns runs (length, first, end, sequence, each, offset): the pieces number first to
    end - 1 of that length go to sequence, sequence + 1, ..., `each` of them side by side
    from `offset` on.
    """
    free, opened, runs = _Free(capacity), 0, []
    for length in sorted(counts, reverse=True):
        done, count = 0, counts[length]
        while done < count:
            space = free.tightest(length)
            if space is None:
                space, first, n = capacity, opened, -(-(count - done) // (capacity // length))
                opened += n
            else:
                first, n = free.take(space)
            # A sequence that has just received a piece is the tightest one for the next.
            each = space // length
            full = min(n, (count - done) // each)
            if full:
                runs.append((length, done, done + full * each, first, each, capacity - space))
                free.put(space - each * length, first, full)
                done += full * each
            if full < n:
                rest = min(count - done, each)
                if rest:
                    runs.append((length, done, done + rest, first + full, each, capacity - space))
                    done += rest
                    free.put(space - rest * length, first + full, 1)
                    full += 1
                free.put(space, first + full, n - full)
    return runs


def pack_pieces(pieces: DataFrame, capacity: int = 1024, length_col: str = "length") -> DataFrame:
    """Put pieces into as few sequences of at most `capacity` tokens as best-fit decreasing finds.

    `pieces` has any columns besides the length, which must be 1 to `capacity`. Adds
    sequence_id and offset (place in the sequence, without gaps from 0), in place of earlier
    columns of these names. Repeated rows are packed one by one; an empty table gives an empty result.
    """
    kept = [F.col(f"`{c}`") for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = stored(pieces.select(F.struct(*kept).alias("piece"), F.col(length_col).cast("long").alias("_length"),
                                F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row")))
    by_part = stored(rows.groupBy("_length", "_part").count())
    counts = {r["_length"]: r["n"] for r in by_part.groupBy("_length").agg(F.sum("count").alias("n")).collect()}
    if any(not 1 <= k <= capacity for k in counts):
        raise ValueError(f"piece lengths must be 1 to {capacity}")
    runs = rows.sparkSession.createDataFrame(
        best_fit(counts, capacity), "_length long, _first long, _end long, _sequence long, _each long, _offset long")
    before = Window.partitionBy("_length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    by_part = by_part.select("_length", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    numbered = (rows.withColumn("_number", F.row_number().over(Window.partitionBy("_part", "_length").orderBy("_row")) - 1)
                .join(by_part, ["_length", "_part"]).withColumn("_number", F.col("_number") + F.col("_before")))
    placed = numbered.join(F.broadcast(runs), (numbered["_length"] == runs["_length"]) & F.col("_number").between(F.col("_first"), F.col("_end") - 1))
    inside = F.col("_number") - F.col("_first")
    return placed.select("piece.*",
                         (F.col("_sequence") + F.floor(inside / F.col("_each"))).alias("sequence_id"),
                         (F.col("_offset") + inside % F.col("_each") * numbered["_length"]).alias("offset"))
