"""How far the sources of a corpus differ in their words, per language.

The word frequencies come from single-pass in-memory indexing. Each task counts the words
of its texts in a block until memory fills, and passes the block on as a run sorted by term.
The runs are dealt to shards by a hash of the term. There Spark's aggregation merges them,
in memory or by sorted spill files, into one row of frequencies for each term.

Two sources are compared by the sum over all terms of (p - q)² / (p + q), where p and q are
their smoothed shares of the term. A term that occurs in neither source adds the same amount
each time. So the sum starts from that amount for every term, and one pass over the
frequencies adds the corrections for terms that do occur. All arithmetic is in whole numbers.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from servicelens.llm.lineage import stored

#: Shares are whole numbers of this part.
UNIT = 1_000_000_000
#: Occurrences added to each term's count, so that absent terms have a share too.
SMOOTHING = 2
#: Entries that a block of counts may hold before it is passed on as a run.
BLOCK_ENTRIES = 400_000
#: Lower-cases A-Z and turns every other ASCII character but a-z into a space. Other characters keep their bytes.
LETTERS = bytes(c if c >= 128 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


def term_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of (lang, source, term, n, docs) from rows of (lang, source, text), each sorted by term."""
    blocks: dict[tuple, tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def runs() -> Iterator[pa.RecordBatch]:
        for (lang, source), (counts, documents) in blocks.items():
            terms = sorted(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(terms)), pa.repeat(source, len(terms)), pa.array(terms, pa.binary()).cast(pa.string()),
                 pa.array([counts[t] for t in terms], pa.int64()), pa.array([documents[t] for t in terms], pa.int64())],
                ["lang", "source", "term", "n", "docs"])
        blocks.clear()

    held = 0
    for batch in batches:
        texts = batch.column(2).cast(pa.large_binary())
        for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts):
            terms, (counts, documents) = text.as_py().translate(LETTERS).split(), blocks[lang, source]
            held -= len(counts)
            counts.update(terms)
            held += len(counts)
            documents.update(set(terms))
            if held >= BLOCK_ENTRIES:
                yield from runs()
                held = 0
    yield from runs()


def shares(counts: np.ndarray, total: int | np.ndarray, terms: int) -> np.ndarray:
    """1 + floor(UNIT * (count + SMOOTHING) / (total + SMOOTHING * terms)), by long division to stay within 64 bits."""
    whole = total + SMOOTHING * terms
    rest, share = counts + SMOOTHING, np.zeros_like(counts)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        share = share * 1000 + digits
    return share + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def _corrections(frequencies: DataFrame, totals: dict[str, dict], top: int) -> DataFrame:
    """Rows of (lang, source, part, item, value): the corrections of each pair of sources, and candidates for the top terms."""

    def correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, best = {}, defaultdict(list)
        for batch in batches:
            langs, terms = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            rows = defaultdict(list)
            for k, (lang, found) in enumerate(zip(langs, batch.column(2).to_pylist())):
                rows[lang].append((terms[k], found))
            for lang, found in rows.items():
                total = totals[lang]
                place, size, kept = total["place"], total["words"], total["terms"]
                counts = np.zeros((len(found), len(place)), dtype=np.int64)
                for k, (_, sources) in enumerate(found):
                    for s in sources:
                        counts[k, place[s["source"]]] = s["n"]
                present, p = counts > 0, shares(counts, size, kept)
                absent = shares(np.zeros(len(place), dtype=np.int64), size, kept)
                overall = shares(counts.sum(axis=1), int(size.sum()), kept)
                pairs = sums.setdefault(lang, np.zeros((len(place), len(place)), dtype=np.int64))
                for source, i in place.items():
                    at = np.flatnonzero(present[:, i])
                    change = distance(p[at, i, None], p[at]) - distance(absent[i], absent)
                    change[present[at] & (np.arange(len(place)) <= i)] = 0  # counted with the other source
                    pairs[i] += change.sum(axis=0)
                    at = at[p[at, i] > overall[at]]
                    value = distance(p[at, i], overall[at])
                    if len(at) > top:
                        at, value = (x[value >= np.partition(value, -top)[-top]] for x in (at, value))
                    more = [(-v, found[k][0].encode()) for k, v in zip(at.tolist(), value.tolist())]
                    best[lang, source] = heapq.nsmallest(top, best[lang, source] + more)
        for (lang, source), first in best.items():
            if first:
                yield as_batch([(lang, source, "term", term.decode(), -v) for v, term in first])
        for lang, pairs in sums.items():
            both, names = pairs + pairs.T, list(totals[lang]["place"])
            for i, source in enumerate(names):
                yield as_batch([(lang, source, "pair", item, int(both[i, j])) for j, item in enumerate(names)])

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["lang", "source", "part", "item", "value"])

    return frequencies.mapInArrow(correct, "lang string, source string, part string, item string, value long")


def source_divergence(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
                      least_docs: int = 10, top: int = 10) -> DataFrame:
    """Compare the word use of the sources of each language.

    Terms are runs of letters and of all characters beyond ASCII, with A-Z in lower case. A
    language keeps the terms that at least `least_docs` of its documents hold. Returns rows of
    (lang, source, part, item, value, rank). Part 'pair' gives every other source of the
    language and its distance. Part 'term' gives the `top` terms that the source uses more than
    its language as a whole, with the distance that each adds. rank counts from 1 for each
    source and part, largest value first, equal values by item.

    Null languages, sources and texts count as empty. Repeated rows count each time. A source
    without kept terms still has its pairs, and one that is alone in its language has none. An
    empty table gives an empty result. Other columns are not read. The list of sources and the
    table of their pairs are held in memory, as the result has a row for each pair anyway.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    rows = docs.select(text(lang_col).alias("lang"), text(source_col).alias("source"), text(text_col).alias("text"))
    runs = rows.mapInArrow(term_runs, "lang string, source string, term string, n long, docs long")
    merged = runs.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    frequencies = stored(merged.groupBy("lang", "term")
                         .agg(F.collect_list(F.struct("source", "n")).alias("counts"), F.sum("docs").alias("docs"))
                         .where(F.col("docs") >= least_docs).select("lang", "term", "counts"))

    words = (frequencies.select("lang", F.explode("counts").alias("c")).groupBy("lang", F.col("c.source").alias("source"))
             .agg(F.sum("c.n").alias("words")))
    terms = frequencies.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = stored(rows.select("lang", "source").distinct().join(words, ["lang", "source"], "left").join(terms, "lang", "left")
                    .na.fill(0, ["words", "terms"]))
    totals: dict[str, dict] = {}
    for row in groups.orderBy("lang", "source").collect():
        total = totals.setdefault(row["lang"], {"place": {}, "words": [], "terms": row["terms"]})
        total["place"][row["source"]] = len(total["place"])
        total["words"].append(row["words"])
    for total in totals.values():
        total["words"] = np.array(total["words"], dtype=np.int64)

    # What a pair has before corrections: each term counts as absent from both sources.
    absent = F.expr(f"1 + {UNIT * SMOOTHING} div nullif(words + {SMOOTHING} * terms, 0)")
    side = groups.select("lang", "source", "terms", absent.alias("p"))
    other = side.select("lang", F.col("source").alias("item"), F.col("p").alias("q"))
    pairs = side.join(other, "lang").where("source != item").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.expr("coalesce(terms * ((p - q) * (p - q) div (p + q)), 0)").alias("value"))
    found = pairs.unionByName(_corrections(frequencies, totals, top).where("source != item or part = 'term'"))
    values = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return values.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top))
