"""Choose documents so that each source gets its share of a training mix.

A document may belong to several sources. Documents with the same sources form one node of a
small flow network, so its size depends on the combinations of sources and not on the corpus.
Words flow from these nodes to the sources' quotas. Every further repetition of a node's words
costs more than the one before, so no text is used twice while another one could be used once.
The documents that a node repeats once more than the others are drawn by a seeded hash.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servicelens.llm.lineage import stored

#: Draws are narrowed by this many bits of the hash at a time, until a cell holds at most CELL_ROWS rows.
CELL_BITS = 10
CELL_ROWS = 1000


def word_count(text: Column) -> Column:
    """Number of words, cut at space and 0x09-0x0D. A null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: Mapping, weights: Sequence[int], most: int) -> dict:
    """Divide the words of all sources anew, by weight.

    Sources are taken by code point, None last, and get the weights in turn. No target goes
    above `most` times its source's size; what is left over is shared again by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    left, open_sources, targets = Fraction(sum(sizes.values())), set(names), {}
    while open_sources:
        unit = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if weight[s] * unit > most * sizes[s]}
        for s in full or open_sources:
            targets[s] = Fraction(most * sizes[s]) if full else weight[s] * unit
            left -= targets[s]
        open_sources -= full or open_sources
    return targets


def route_words(patterns: Mapping[tuple, int], quotas: Mapping, most: int) -> dict[tuple, int]:
    """Words to take from each combination of sources, so that the quotas are met at the least cost.

    patterns: words of the documents that have exactly these sources. Each repetition costs
    more than the one before, whatever the combination. So the cheapest flow opens one
    repetition after another and fills it up, moving earlier words to other sources where that helps.
    """
    free = dict.fromkeys(patterns, 0)
    need = {s: int(q) for s, q in quotas.items()}
    members: dict = {s: [p for p in patterns if s in p] for s in need}
    flow: dict[tuple, int] = {}
    for _ in range(most):
        for p, words in patterns.items():
            free[p] += words
        while True:
            # Breadth-first from combinations with free words to a source that needs some.
            came = {("pattern", p): None for p, words in free.items() if words}
            queue, end = deque(came), None
            while queue and end is None:
                kind, node = here = queue.popleft()
                if kind == "source" and need[node]:
                    end = here
                    break
                steps = [("source", s) for s in node if s in need] if kind == "pattern" else [("pattern", p) for p in members[node] if flow.get((p, node))]
                for step in steps:
                    if step not in came:
                        came[step] = here
                        queue.append(step)
            if end is None:
                break
            path = [end]
            while came[path[-1]] is not None:
                path.append(came[path[-1]])
            path.reverse()
            forward = [(a[1], b[1]) for a, b in zip(path, path[1:]) if a[0] == "pattern"]
            back = [(b[1], a[1]) for a, b in zip(path, path[1:]) if a[0] == "source"]
            amount = min(free[path[0][1]], need[end[1]], *(flow[arc] for arc in back))
            for arc in forward:
                flow[arc] = flow.get(arc, 0) + amount
            for arc in back:
                flow[arc] -= amount
            free[path[0][1]] -= amount
            need[end[1]] -= amount
    taken = dict.fromkeys(patterns, 0)
    for (p, _), words in flow.items():
        taken[p] += words
    return taken


def _draw(rows: DataFrame, wanted: dict[tuple, int]) -> tuple[dict[tuple, int], list[tuple]]:
    """For each combination, the hash below which all documents are drawn, and the documents drawn above it.

    Sums over parts of the hash range show in which part the wanted words end. That part is cut
    again until it is small. From there on, documents are drawn one by one if they still fit.
    """
    cuts, picked, bits = dict.fromkeys(wanted, 0), [], 63
    open_cells = {p: words for p, words in wanted.items() if words}
    while open_cells:
        spark, width = rows.sparkSession, bits
        bits = max(bits - CELL_BITS, 0)
        cells = spark.createDataFrame([(list(p), cuts[p]) for p in open_cells], "sources array<string>, cut long")
        inside = rows.join(F.broadcast(cells), "sources").where((F.col("place") >= F.col("cut")) & (F.shiftright(F.col("place") - F.col("cut"), width) == 0))
        parts: dict[tuple, list] = {}
        for row in inside.groupBy("sources", F.shiftright("place", bits).alias("part")).agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect():
            parts.setdefault(tuple(row["sources"]), []).append((row["part"], row["size"], row["n"]))
        small = []
        for p in list(open_cells):
            cells = sorted(parts[p])
            for k, (part, size, n) in enumerate(cells):
                if size > open_cells[p]:
                    break
                open_cells[p] -= size
            cuts[p] = part << bits
            if n <= CELL_ROWS or not bits:
                # Later parts join as long as they are small: the more documents, the better the last words are met.
                while k + 1 < len(cells) and n + cells[k + 1][2] <= CELL_ROWS:
                    k, n = k + 1, n + cells[k + 1][2]
                small.append((list(p), cuts[p], (cells[k][0] + 1 << bits) - 1, open_cells.pop(p)))
        if small:
            last = spark.createDataFrame(small, "sources array<string>, first long, last long, words long")
            ends = rows.join(F.broadcast(last), "sources").where(F.col("place").between(F.col("first"), F.col("last")) & (F.col("size") > 0))
            found: dict[tuple, list] = {}
            for row in ends.groupBy("sources", "place").agg(F.sum("size").alias("size")).collect():
                found.setdefault(tuple(row["sources"]), []).append((row["place"], row["size"]))
            for p, _, _, words in small:
                passed = []
                for place, size in sorted(found.get(tuple(p), [])):
                    if size <= words:
                        words -= size
                        picked.append((p, place))
                    else:
                        passed.append((size, place))
                if passed and min(passed)[0] < 2 * words:
                    picked.append((p, min(passed)[1]))
    return cuts, picked


def mix_documents(docs: DataFrame, quotas: Mapping, most: int = 3, seed: int = 0, id_col: str = "doc_id",
                  size_col: str = "size", sources_col: str = "sources") -> DataFrame:
    """Add `repeats`, how often the mix uses each document, so that each source comes near its quota.

    quotas: words wanted from each source. `sources_col` holds the array of sources of a
    document. A document is used `most` times at most, always as a whole, and within a
    combination of sources the numbers of repeats differ by one at most. So a source misses its
    quota by less than a document, unless it has too few words.

    Reruns agree: which documents are drawn follows from `seed`, id, size and sources. Rows
    that are equal in these are drawn together. A null or empty array of sources is never used,
    nor are sources without quota; a null size counts as 0. An empty table gives an empty
    result. The driver holds one row for each combination of sources and at most CELL_ROWS
    documents of each.
    """
    sources = F.array_sort(F.array_distinct(F.coalesce(sources_col, F.array().cast("array<string>"))))
    size = F.coalesce(F.col(size_col), F.lit(0)).cast("long")
    keyed = docs.withColumns({"_mix_sources": sources, "_mix_place": F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col, size, sources), 1)})
    rows = keyed.select(F.col("_mix_sources").alias("sources"), F.col("_mix_place").alias("place"), size.alias("size"))
    patterns = {tuple(r["sources"]): r["size"] for r in rows.groupBy("sources").agg(F.sum("size").alias("size")).collect()}
    taken = route_words(patterns, quotas, most)
    repeats = {p: divmod(taken[p], words) if words else (0, 0) for p, words in patterns.items()}
    cuts, picked = _draw(rows, {p: rest for p, (_, rest) in repeats.items()})

    spark = docs.sparkSession
    plan = spark.createDataFrame([(list(p), all_, cuts[p]) for p, (all_, _) in repeats.items()], "_mix_sources array<string>, _all long, _cut long")
    drawn = spark.createDataFrame([(*x, 1) for x in picked], "_mix_sources array<string>, _mix_place long, _more long")
    found = keyed.join(F.broadcast(plan), "_mix_sources", "left").join(F.broadcast(drawn), ["_mix_sources", "_mix_place"], "left")
    more = (F.col("_mix_place") < F.col("_cut")).cast("long") + F.coalesce("_more", F.lit(0))
    return found.select(*[F.col(f"`{c}`") for c in docs.columns], (F.col("_all") + more).alias("repeats"))


def mix_by_weight(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), most: int = 3, seed: int = 0) -> DataFrame:
    """Mix documents of one source each, with the words of the corpus shared out by weight.

    docs: doc_id, text and source; other columns are not read. Returns doc_id, size (words),
    source_size (words of its source), target (words that its source should give) and taken
    (words that the mix takes, repeats counted). Rows with a null source form a source of their
    own, a null text is empty, and repeated ids stay separate rows. An empty table gives an empty result.
    """
    sized = stored(docs.select("doc_id", word_count(F.col("text")).alias("size"), F.array("source").alias("sources")))
    sizes = {r["source"]: r["size"] for r in sized.groupBy(F.col("sources")[0].alias("source")).agg(F.sum("size").alias("size")).collect()}
    targets = source_targets(sizes, weights, most)
    table = docs.sparkSession.createDataFrame([([s], sizes[s], float(t)) for s, t in targets.items()], "sources array<string>, source_size long, target double")
    mixed = mix_documents(sized, {s: round(t) for s, t in targets.items()}, most, seed)
    return (mixed.join(F.broadcast(table), "sources")
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken")))
