"""Similarity join of documents on their word n-grams, and the groups it forms.

Two documents link when the Jaccard similarity of their sets of distinct n-grams
reaches a threshold. The join is exact:

1. One pass counts n-grams in a sketch of fixed size. Its counts give a global
   order of n-grams, rare ones first.
2. Two sets above the threshold must share an n-gram among the first few of each
   (the set's prefix in that order), so only prefixes are shuffled. N-grams that the
   sketch shows to be in one document only can't be shared and are left out of them.
   N-grams that lie in the same documents are then one row with a weight.
3. A few hubs are chosen per shared n-gram, and a document is compared with the hub that
   shares most of its prefix. That joins the members of large groups of near copies
   without forming the pairs inside the group.
4. Documents that share enough prefix n-grams with another group are compared with the
   parts of that group. Documents without a group that hold the same widespread n-gram
   are put together for this, and also compared with each other.
5. Each comparison puts the ordered sets into a prefix tree and walks it once per
   probe: documents with a common beginning share its overlap, and subtrees that are
   too short or too long to reach the threshold are left out.

Texts are lower-cased (A-Z) and cut into words at space and 0x09-0x0D. A text with
fewer words than `width` has its word sequence as its only n-gram.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servicelens.llm.components import connected_components
from servicelens.llm.lineage import stored
from servicelens.llm.wordhash import shingle_sets, text_chunks

#: The count sketch has 2**SKETCH_BITS words of 32 bits, cut into SLICES for summing: 64 MB at any input size.
#: A word stands for COUNTERS counters. Its low byte is the level of the highest one, and its other bits tell which are above one.
SKETCH_BITS = 24
COUNTERS = 24
SLICES = 256
#: Level of a counter that one n-gram of one document fell on. No other document holds that n-gram.
ONCE = 8
#: N-grams that a task gathers before it passes them on to be counted.
GATHERED = 4_000_000
#: Hubs for each shared n-gram.
HUBS = 3
#: Documents put into one prefix tree at most, and comparisons that one group of rows holds on average.
TREE_SIZE = 256
GROUP_SIZE = 512
#: Documents without a group meet each other one by one over an n-gram of up to this many documents, and in parts beyond.
CROWD = 32
#: The list of texts to fetch is broadcast up to this many rows (16 bytes each) and joined by a shuffle beyond.
BROADCAST_ROWS = 500_000


def _counter(hashes: np.ndarray) -> np.ndarray:
    word, rest = hashes >> np.uint64(64 - SKETCH_BITS), (hashes >> np.uint64(48 - SKETCH_BITS)) & np.uint64(0xFFFF)
    return (word * np.uint64(COUNTERS) + (rest * np.uint64(COUNTERS) >> np.uint64(16))).astype(np.uint32)


def _levels(sketch: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The level of each n-gram: ONCE if its counter shows one document, else that of its word."""
    word, place = np.divmod(_counter(hashes), COUNTERS)
    words = sketch[word]
    return np.where(words >> (place + 8) & 1, words & 255, ONCE).astype(np.uint8)


def ngram_counts(texts: DataFrame, width: int) -> np.ndarray:
    """How many documents hold the n-grams of each word of the sketch.

    `texts` has one column, the text. A level is eight times the binary logarithm of the
    count plus one, so rare n-grams are told apart exactly and frequent ones to 9 %. Tasks
    send the counters their n-grams fall on, sorted and as gaps, which is one or two bytes
    for an n-gram; each slice of the sketch is summed by one task.
    """
    size = (1 << SKETCH_BITS) // SLICES * COUNTERS

    def places(found: list[np.ndarray]) -> pa.RecordBatch:
        counters = np.sort(np.concatenate(found))
        starts = np.arange(SLICES + 1, dtype=np.uint32) * np.uint32(size)
        cuts = np.searchsorted(counters, starts)
        gaps = [np.diff(counters[a:b], prepend=starts[k]) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
        return slices((k, part) for k, part in enumerate(gaps) if len(part))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for batch in batches:
            for _, data, offsets in text_chunks(batch.column(0)):
                found.append(_counter(np.concatenate(shingle_sets(data, offsets, width))))
                held += len(found[-1])
                if held >= GATHERED:
                    yield places(found)
                    found, held = [], 0
        if held:
            yield places(found)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, gaps in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts = total.setdefault(k, np.zeros(size, dtype=np.int32))
                np.add.at(counts, np.cumsum(np.frombuffer(zlib.decompress(gaps), dtype=np.uint32)), 1)
        yield slices((k, words(counts.reshape(-1, COUNTERS))) for k, counts in total.items())

    def words(counts: np.ndarray) -> np.ndarray:
        several = (counts > 1).astype(np.uint32) << np.arange(8, 8 + COUNTERS, dtype=np.uint32)
        return np.bitwise_or.reduce(several, axis=1) | np.minimum(8 * np.log2(counts.max(axis=1) + 1), 255).astype(np.uint32)

    def slices(items) -> pa.RecordBatch:
        pairs = [(k, zlib.compress(v.tobytes(), 1)) for k, v in items]
        return pa.RecordBatch.from_arrays([pa.array([k for k, _ in pairs], pa.int32()), pa.array([v for _, v in pairs], pa.binary())], ["slice", "counts"])

    schema = "slice int, counts binary"
    rows = texts.mapInArrow(gather, schema).repartition(SLICES, "slice").mapInArrow(add, schema).collect()
    sketch = np.zeros((SLICES, size // COUNTERS), dtype=np.uint32)
    for row in rows:
        sketch[row["slice"]] = np.frombuffer(zlib.decompress(row["counts"]), dtype=np.uint32)
    return sketch.reshape(-1)


def _least_overlap(n: Column, m: Column, percent: int) -> Column:
    """Common n-grams that sets of n and m n-grams need to reach the threshold."""
    return F.ceil((n + m) * percent / F.lit(100.0 + percent) - F.lit(1e-9))


def _behind(n: Column, percent: int) -> Column:
    """N-grams of a set that lie behind its prefix."""
    return F.ceil(n * percent / F.lit(100.0) - F.lit(1e-9)) - 1


def _may_link(shared: Column, n: Column, m: Column, percent: int) -> Column:
    """Whether two sets with `shared` common prefix n-grams can reach the threshold.

    The common n-grams up to the end of the earlier ending prefix lie in both prefixes;
    the rest lies behind that prefix.
    """
    return shared + F.greatest(_behind(n, percent), _behind(m, percent)) >= _least_overlap(n, m, percent)


class PrefixTree:
    """Ordered n-gram sets, with equal beginnings stored once."""

    def __init__(self, label: np.ndarray, size: int):
        self.label, self.children, self.keys = label, {}, []
        self.shortest = self.longest = size

    def insert(self, ordered: np.ndarray, key: int) -> None:
        node, rest = self, ordered
        node._widen(len(ordered))
        while len(rest):
            child = node.children.get(rest[0])
            if child is None:
                child = node.children[rest[0]] = PrefixTree(rest, len(ordered))
                node, rest = child, rest[:0]
                continue
            common = min(len(rest), len(child.label))
            differs = np.flatnonzero(rest[:common] != child.label[:common])
            common = int(differs[0]) if len(differs) else common
            if common < len(child.label):
                upper = PrefixTree(child.label[:common], child.shortest)
                upper.longest = child.longest
                child.label = child.label[common:]
                upper.children[child.label[0]] = child
                node.children[rest[0]] = child = upper
            child._widen(len(ordered))
            node, rest = child, rest[common:]
        node.keys.append(key)

    def _widen(self, size: int) -> None:
        self.shortest, self.longest = min(self.shortest, size), max(self.longest, size)

    def similar(self, probe: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
        """(key, common n-grams) of the stored sets that reach the threshold with a set sorted by value."""
        n, stack = len(probe), [(self, 0, 0)]
        while stack:
            node, depth, common = stack.pop()
            if len(node.label):
                at = np.minimum(np.searchsorted(probe, node.label), n - 1)
                common += int(np.count_nonzero(probe[at] == node.label))
                depth += len(node.label)
            most = common + min(node.longest - depth, n - common)
            if (100 + percent) * most < percent * (n + max(node.shortest, depth)):
                continue
            for key in node.keys:
                if (100 + percent) * common >= percent * (n + depth):
                    yield key, common
            stack += [(child, depth, common) for child in node.children.values()]


def _fetch(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The texts of the wanted nodes, one row for each wanted row and stored copy of its first document."""
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    match = (F.col("t.key") == F.col("w.key")) & F.col("t.id").eqNullSafe(F.col("w.id"))
    return texts.alias("t").join(wanted.alias("w"), match).select("w.*", "t.text")


def _compare(wanted: DataFrame, texts: DataFrame, nodes: DataFrame, counts, width: int, percent: int) -> DataFrame:
    """Pairs (a, b) that reach the threshold, with a stored in a prefix tree and b a probe of the same tree.

    wanted: tree (struct), node and probe, whether the node is one. A tree's rows go to one task, so
    the caller keeps trees and their lists of probes small.
    """
    wanted = stored(wanted)
    groups = wanted.count() // GROUP_SIZE + 1
    wanted = stored(wanted.select(F.xxhash64("tree").alias("tree"), "node", "probe").join(nodes.select("node", "key", "id"), "node")
                    .withColumn("group", F.pmod("tree", F.lit(groups))))

    def walk(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["tree", "node", "probe"]).reset_index(drop=True)
        sets = [s for _, data, offsets in text_chunks(pa.array(rows["text"], pa.large_string())) for s in shingle_sets(data, offsets, width)]
        found = []
        for at in rows.groupby("tree").indices.values():
            tree, probes = PrefixTree(np.zeros(0, np.uint64), len(sets[at[0]])), []
            for k in at:
                if rows["probe"][k]:
                    probes.append(k)
                else:
                    frequent_first = np.argsort(~_levels(counts.value, sets[k]), kind="stable")
                    tree.insert(sets[k][frequent_first], rows["node"][k])
            found += [(a, rows["node"][k]) for k in probes for a, _ in tree.similar(sets[k], percent)]
        return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)

    return stored(_fetch(texts, wanted).groupBy("group").applyInPandas(walk, "a long, b long"))


def _around_hubs(pairs: DataFrame) -> DataFrame:
    """Trees of the documents a that chose the same hub b, with b as their probe."""
    per_hub = pairs.groupBy("b").agg(F.ceil(F.count("*") / TREE_SIZE).alias("trees"))
    members = pairs.join(per_hub, "b").select(F.struct("b", F.pmod("a", "trees").alias("part")).alias("tree"), "a", "b")
    return members.select("tree", F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.lit(False).alias("probe")), F.struct(F.col("b").alias("node"), F.lit(True).alias("probe")))).alias("n")).select("tree", "n.*").distinct()


def _between_groups(grams: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Trees of each group's documents, with the documents of smaller groups that may link to one of them as probes.

    A group is cut into parts of bounded size, and one row stands for all documents of a part that
    share an n-gram. So a document meets a large group of near copies once for each part, not once for each copy.
    Documents without a group that hold an n-gram of more than CROWD documents form crowds by their most widespread
    one. A crowd is cut into parts like a group, but its documents are also probes of its own parts.
    """
    widest = grams.groupBy("node", "n").agg(F.max(F.struct("holders", "gram")).alias("widest")).join(roots, "node", "left")
    crowd = F.col("root").isNull() & (F.col("widest.holders") > CROWD)
    placed = widest.select("node", "n", F.struct(
        crowd.alias("crowd"), F.when(crowd, F.col("widest.gram")).otherwise(F.coalesce("root", "node")).alias("id")).alias("root"))
    sizes = placed.groupBy("root").agg(F.count("*").alias("size"))
    placed = stored(placed.join(sizes, "root").select(
        "node", "n", F.struct("size", "root").alias("rank"), F.pmod(F.xxhash64("node"), F.ceil(F.col("size") / TREE_SIZE)).alias("part")))
    grams = grams.select("node", "gram", "weight").join(placed, "node")
    parts = grams.groupBy("gram", "rank", "part").agg(F.min("n").alias("least"), F.max("n").alias("most"), F.count("*").alias("holders"))
    several = (parts.groupBy("gram").agg(F.min("rank").alias("low"), F.max("rank").alias("high"))
               .where("low < high or low.root.crowd").select("gram", "high"))
    probes = grams.join(several, "gram").where("rank < high or rank.root.crowd").select(
        "gram", "weight", "node", "n", F.col("rank").alias("own"), F.col("part").alias("own_part"))

    # The common n-grams of a document with a part bound those with any of the part's documents.
    n, most, least = F.col("n"), F.col("most"), F.greatest("least", F.ceil(F.col("n") * percent / F.lit(100.0) - F.lit(1e-9)))
    fits = F.col("count") + F.greatest(_behind(n, percent), _behind(most, percent)) >= _least_overlap(n, least, percent)
    within = F.expr("own = rank and own.root.crowd and (own_part < part or own_part = part and holders > 1)")
    near = (probes.join(parts.join(several.select("gram"), "gram"), "gram")
            .where(((F.col("own") < F.col("rank")) | within) & (n * 100 >= F.col("least") * percent) & (most * 100 >= n * percent))
            .groupBy("node", "n", "rank", "part").agg(F.sum("weight").alias("count"), F.min("least").alias("least"), F.max("most").alias("most")).where(fits))
    near = stored(near.select("node", F.struct("rank.root", "part").alias("group")))
    per_part = near.groupBy("group").agg(F.ceil(F.count("*") / TREE_SIZE).cast("int").alias("lists"))
    tree = lambda number: F.struct("group", number.cast("int").alias("list")).alias("tree")
    asked = near.join(per_part, "group").select(tree(F.pmod("node", "lists")), "node", F.lit(True).alias("probe"))
    members = (placed.select("node", F.struct("rank.root", "part").alias("group")).join(per_part, "group")
               .select("group", "node", F.explode(F.sequence(F.lit(0), F.col("lists") - 1)).alias("number")))
    return asked.unionByName(members.select(tree(F.col("number")), "node", F.lit(False).alias("probe")))


def ngram_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 75) -> DataFrame:
    """Group documents whose n-gram sets are at least `percent` % similar, directly or through others.

    Returns one row per row of `docs`: the id, n_shingles (size of its n-gram set) and
    component_id (smallest id of its group, its own if it has no partner). Other columns of
    `docs` are not read. A null text counts as empty; an empty text has no n-grams and no
    partner. Rows that repeat an id stay separate rows; a null id never names a group unless
    all ids of the group are null. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("key"), text.alias("text"))
    counts = spark.sparkContext.broadcast(ngram_counts(texts.select("text"), width))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(1)):
                sets = shingle_sets(data, offsets, width)
                heads = []
                for values in sets:
                    n = len(values)
                    levels = _levels(counts.value, values)
                    prefix = np.argsort(levels, kind="stable")[: n + (n > 0) + (-n * percent) // 100]
                    heads.append(values[prefix[levels[prefix] > ONCE]])
                ends = np.cumsum([0, *map(len, heads)], dtype=np.int32)
                flat = np.concatenate(heads).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(sets)), pa.array(list(map(len, sets)), pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))], ["key", "n", "prefix"])

    # Documents with the same text are one node from here on. Its number is fixed once the rows are stored.
    heads = texts.select("key", "text").mapInArrow(prefixes, "key long, n long, prefix array<long>").dropDuplicates(["key"])
    heads = stored(heads.withColumn("node", F.monotonically_increasing_id()))
    nodes = stored(texts.groupBy("key").agg(F.min("id").alias("id")).join(heads.select("key", "node", "n"), "key"))
    grams = heads.select("node", "n", F.explode("prefix").alias("gram"))
    # N-grams that lie in the same documents count as one with a weight, named by a hash of these documents.
    # Should two names agree, weights only grow, and more documents are compared.
    shared = grams.groupBy("gram").agg(F.count("*").alias("holders"), F.bit_xor(F.xxhash64("node")).alias("held_by")).where("holders > 1")
    grams = stored(grams.join(shared, "gram").groupBy("node", "n", F.col("held_by").alias("gram"))
                   .agg(F.count("*").alias("weight"), F.max("holders").alias("holders")))

    # Copies with few changes share most of their prefix and make the best hubs; the others are drawn at random.
    # The order by changes also decides which of two documents is the hub.
    changes = grams.groupBy("node").agg((F.first("n") / F.sum("weight")).alias("changes"))
    ranked = stored(grams.join(changes, "node").select("*", F.struct("changes", F.xxhash64("node")).alias("place")))
    orders = [F.col("place"), *(F.xxhash64("node", F.lit(k)) for k in range(1, HUBS))]
    hub = F.struct("place", F.col("node").alias("b"), F.col("n").alias("m"))
    drawn = ranked.groupBy("gram").agg(F.array_distinct(F.array(*[F.min_by(hub, order) for order in orders])).alias("hubs"))
    hubs = drawn.select("gram", F.explode("hubs").alias("hub")).select("gram", F.col("hub.place").alias("first"), "hub.b", "hub.m")
    to_hubs = (ranked.join(hubs, "gram").where("first < place")
               .groupBy(F.col("node").alias("a"), "b", "n", "m").agg(F.sum("weight").alias("count"))
               .where(_may_link(F.col("count"), F.col("n"), F.col("m"), percent))
               .groupBy("a").agg(F.max(F.struct("count", "b"))["b"].alias("b")))
    links = _compare(_around_hubs(stored(to_hubs)), texts, nodes, counts, width, percent)

    # What is left: documents that may link to one of another group.
    rest = _between_groups(grams, connected_components(links), percent)
    links = links.unionByName(_compare(rest, texts, nodes, counts, width, percent))

    nodes = nodes.join(connected_components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = nodes.groupBy("root").agg(F.min("id").alias("component_id"))
    nodes = nodes.join(named, "root").select("key", "n", "component_id")
    own = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id"))
    return (texts.select("id", "key").join(nodes, "key")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), own.alias("component_id")))
