"""Log probability of texts under a byte model and a word model of the corpus.

The byte model is context-tree weighting. A byte is eight binary choices, each made in
the contexts of the last 0, 1, ... bytes. Every context estimates a choice from its own
counts (Krichevsky-Trofimov), and the estimates of all depths are mixed by how well each
depth explains the counts of the corpus. All bytes of the corpus are counted, and every
context that is seen LEAST times has its place in the tree, so the tree grows with the
corpus. What follows rarer contexts is counted together at the context above, and tells what
to expect after contexts never seen.

The tree is never in one place. Its branches from STEM bytes on are worked out where their
counts lie, and only the few shorter contexts meet. The result is a table with the
probability of every run of bytes that occurs in the texts.

The word model gives each word its add-one frequency. Frequent words and byte runs are scored
where the text lies, from tables of bounded size; only rare ones are shuffled to their values.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servicelens.llm.lineage import stored
from servicelens.llm.wordhash import plain_text, text_chunks, word_hashes

#: Bytes that a context holds at most.
DEPTH = 5
#: A context is part of the tree if it is seen so many times.
LEAST = 2
#: Runs whose contexts end in the same so many bytes are worked out together.
STEM = 3
#: Byte runs worked out at a time, about.
BLOCK_RUNS = 300_000
#: Ends every text in the byte model; it is no byte of UTF-8.
END = 255
#: Words in the table of frequent words at most, at 16 bytes each, and runs in that of frequent byte runs.
FREQUENT_WORDS = 500_000
FREQUENT_RUNS = 2_000_000
WORD, BYTES = 0, 1


def _codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the texts with the DEPTH bytes before it, as one number; and where each text starts.

    Texts begin behind zero bytes and have an end byte.
    """
    texts, gap = np.arange(len(offsets) - 1), DEPTH + 1
    padded = np.zeros(len(data) + gap * len(texts), dtype=np.int64)
    own = np.zeros(len(padded), dtype=bool)
    place = np.arange(len(data)) + np.repeat(texts * gap + DEPTH, np.diff(offsets))
    ends = offsets[1:] + texts * gap + DEPTH
    padded[place], padded[ends] = data, END
    own[place] = own[ends] = True
    codes = padded.copy()
    for k in range(1, DEPTH + 1):
        codes[k:] |= padded[:-k] << 8 * k
    return codes[own], offsets[:-1] + texts


def _stirling(x: np.ndarray) -> np.ndarray:
    """Log of the gamma function by Stirling's series, after moving small arguments up by eight."""
    shift = np.where(x < 8, 8.0, 0.0)
    product = np.ones_like(x)
    for k in range(8):
        product *= np.where(shift > 0, x + k, 1.0)
    y = x + shift
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - np.log(product)


#: At n: log gamma of n / 2.
_HALVES = np.append(np.inf, _stirling(np.arange(1, 20_000) / 2))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Log of the gamma function for multiples of one half above 0."""
    log = _HALVES[np.minimum(2 * x, len(_HALVES) - 1).astype(np.int64)]
    large = 2 * x >= len(_HALVES)
    log[large] = _stirling(x[large])
    return log


def _estimate(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Krichevsky-Trofimov: log probability of the counts of each choice, and probability of a one."""
    zeros, ones = bits[:, 0], bits[:, 1]
    log = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)
    return log, (ones + 0.5) / (zeros + ones + 1)


def _choices(runs: np.ndarray, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The binary choices that spell the last byte of each run.

    A choice is known by its context and its node, as one number. Node 1 chooses the highest bit;
    node n leads to 2n and 2n + 1. Returns the distinct choices in order, their counts [choice, bit],
    and for each run the places of its eight choices and the bits chosen.
    """
    level, byte = np.arange(8), runs[:, None] & 255
    keys, at = np.unique(runs[:, None] & ~255 | 1 << level | byte >> 8 - level, return_inverse=True)
    at, bits = at.reshape(-1, 8), byte >> 7 - level & 1
    return keys, _sums(at.ravel(), len(keys), *(np.where(bits == bit, learned[:, None], 0).ravel() for bit in (0, 1))), at, bits


def _sums(at: np.ndarray, n: int, *values: np.ndarray) -> np.ndarray:
    return np.stack([np.bincount(at, weights=v, minlength=n) for v in values], axis=1)


def _climb(keys: np.ndarray, counts: np.ndarray, below: np.ndarray, depth: int, last: int) -> tuple[list, tuple]:
    """Weigh the choices in contexts of `depth` bytes, then those of one byte less, down to `last` bytes.

    `below` sums up the branches of each choice: log probability of their counts, and the counts.
    Returns what `_descend` needs of each depth, and (keys, counts, below) of the depth after the last.
    """
    levels = []
    for d in range(depth, last - 1, -1):
        log_own, own = _estimate(counts)
        log_rest, other = _estimate(counts - below[:, 1:])
        joint = np.logaddexp(log_own, log_rest + below[:, 0]) - np.log(2)
        first = keys & 255 == 1
        branch = (counts[first].sum(axis=1) >= (LEAST if d else 0))[np.cumsum(first) - 1]
        above, at = np.unique(keys & (1 << 8 * d) - 1, return_inverse=True)
        levels.append((own, other, np.exp(log_own - np.log(2) - joint), branch, at))
        below = _sums(at, len(above), joint * branch, *(counts * branch[:, None]).T)
        keys, counts = above, _sums(at, len(above), *counts.T)
    return levels, (keys, counts, below)


def _descend(levels: list, settled: np.ndarray, left: np.ndarray, one: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each context keeps its weight for its own estimate and leaves the rest to its branches.

    Takes and returns, for each choice: the part of the probability of a one that is settled, the
    weight left for longer contexts, and the probability of a one if there are none.
    """
    for own, other, weight, branch, at in reversed(levels):
        settled = np.where(branch, settled[at] + left[at] * weight * own, one[at])
        left = np.where(branch, left[at] * (1 - weight), 0)
        one = settled + left * other
    return settled, left, one


class RunTable:
    """log10 probabilities of frequent byte runs. Most are told apart by a hash slot, without a search."""

    def __init__(self, runs: np.ndarray, seen: np.ndarray, log10: np.ndarray):
        order = np.argsort(runs)
        self.runs, self.log10 = runs[order], log10[order]
        self.slots = np.zeros(1 << 22, dtype=np.int32)
        often = np.argsort(seen[order], kind="stable")  # the most frequent run of a slot comes last and stays
        self.slots[_slot(self.runs[often])] = often

    def find(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 probability of each run (0 if it is not here), and whether it is here."""
        if not len(self.runs):
            return np.zeros(len(runs)), np.zeros(len(runs), dtype=bool)
        at = self.slots[_slot(runs)]
        here = self.runs[at] == runs
        crowded = np.flatnonzero(~here)
        at[crowded] = np.minimum(np.searchsorted(self.runs, runs[crowded]), len(self.runs) - 1)
        here[crowded] = self.runs[at[crowded]] == runs[crowded]
        return np.where(here, self.log10[at], 0), here


def _slot(runs: np.ndarray) -> np.ndarray:
    return (runs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(42)).view(np.int64)


def corpus_counts(texts: DataFrame) -> DataFrame:
    """(kind, key, seen, learned): counts of words (WORD, by hash) and of runs of DEPTH + 1 bytes (BYTES).

    `texts` has the columns text and learn. `learned` counts the texts to learn from, `seen` all
    texts.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            learn_all = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for first, data, offsets in text_chunks(batch.column(0)):
                learn = learn_all[first : first + len(offsets) - 1]
                words, at = word_hashes(data, offsets)
                codes, starts = _codes(*plain_text(data, offsets))
                learned = np.repeat(learn, np.diff(np.append(starts, len(codes))))
                key, where = np.unique(words.view(np.int64), return_inverse=True)
                yield rows(WORD, key, np.bincount(where, minlength=len(key)), np.bincount(where[np.repeat(learn, np.diff(at))], minlength=len(key)))
                for part in (True, False):
                    key, seen = np.unique(codes[learned == part], return_counts=True)
                    yield rows(BYTES, key, seen, seen * part)

    def rows(kind, key, seen, learned) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(key), kind, np.int32)), pa.array(key), pa.array(seen), pa.array(learned)], ["kind", "key", "seen", "learned"])

    counts = texts.mapInArrow(count, "kind int, key long, seen long, learned long")
    return stored(counts.groupBy("kind", "key").agg(F.sum("seen").alias("seen"), F.sum("learned").alias("learned")))


def _whole_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Blocks [column, row] of rows in order of their stem; no stem is in two blocks."""
    parts, size = [], 0
    for batch in batches:
        parts.append(np.stack([batch.column(k).to_numpy() for k in range(3)]))
        size += batch.num_rows
        if size >= BLOCK_RUNS:
            block = np.concatenate(parts, axis=1)
            stems = block[0] >> 8 & (1 << 8 * STEM) - 1
            cut = np.searchsorted(stems, stems[-1])
            if cut:
                yield block[:, :cut]
            parts, size = [block[:, cut:]], len(stems) - cut
    if size:
        yield np.concatenate(parts, axis=1)


def run_chances(runs: DataFrame) -> DataFrame:
    """(key, seen, log10): log10 probability of the last byte of each run after the bytes before it.

    `runs` has the columns key, seen and learned; runs never learned from get their probability too.
    """
    stem = F.shiftright("key", 8).bitwiseAND(F.lit((1 << 8 * STEM) - 1))
    runs = runs.select("key", "seen", "learned").repartition(stem).sortWithinPartitions(stem)

    def lift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, _, learned in _whole_stems(batches):
            choices, counts, _, _ = _choices(key, learned)
            _, (keys, counts, below) = _climb(choices, counts, np.zeros((len(choices), 3)), DEPTH, STEM)
            yield pa.RecordBatch.from_arrays([pa.array(keys), *map(pa.array, np.column_stack([counts, below]).T.copy())], ["choice", *sums])

    sums = ["zeros", "ones", "joint", "branch_zeros", "branch_ones"]
    short = runs.mapInArrow(lift, "choice long, " + ", ".join(f"{c} double" for c in sums)).groupBy("choice").agg(*(F.sum(c).alias(c) for c in sums))
    choices, *values = _columns(short)
    order = np.argsort(choices)
    values = np.column_stack(values)[order]
    levels, _ = _climb(choices[order], values[:, :2], values[:, 2:], STEM - 1, 0)
    top = runs.sparkSession.sparkContext.broadcast((choices[order], _descend(levels, np.zeros(1), np.ones(1), np.full(1, 0.5))))

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, seen, learned in _whole_stems(batches):
            choices, counts, at, bits = _choices(key, learned)
            levels, (above, _, _) = _climb(choices, counts, np.zeros((len(choices), 3)), DEPTH, STEM)
            place = np.searchsorted(top.value[0], above)
            _, _, one = _descend(levels, *(x[place] for x in top.value[1]))
            log10 = np.log10(np.where(bits, one[at], 1 - one[at])).sum(axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(seen), pa.array(log10)], ["key", "seen", "log10"])

    return stored(runs.mapInArrow(settle, "key long, seen long, log10 double"))


def _frequent_from(keys: DataFrame, most: int) -> int:
    """The lowest power of two that at most so many keys are seen."""
    by_size = {r["power"]: r["count"] for r in keys.groupBy(F.floor(F.log2("seen")).alias("power")).count().collect()}
    least = max(by_size, default=0) + 1
    while least > 0 and sum(n for power, n in by_size.items() if power >= least - 1) <= most:
        least -= 1
    return 2**least


def _columns(df: DataFrame) -> list[np.ndarray]:
    return [c.to_numpy() for c in df.toArrow().itercolumns()]


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text under models learned from the rows that `learn` marks (null: not marked).

    Words are runs of characters outside space and 0x09-0x0D after lower-casing A-Z; an end token
    follows the last one and counts as a token. Returns, per row of `docs`: the id, learned,
    n_tokens, n_known (tokens seen in learning), train_tokens (all tokens learned from), base_score
    (sum of log10 of the add-one word frequencies, with one more word for all unseen ones), score
    (log10 probability of the same tokens under the byte model, which spells them out with one space
    between words) and bits_per_byte (code length under that model; the end counts as a byte). A null text counts as empty. Other columns
    are not read; an empty table gives an empty result, and with nothing to learn from all bytes and
    words are equally likely.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    kind = texts.schema["id"].dataType.simpleString()
    if texts.isEmpty():
        return docs.sparkSession.createDataFrame([], f"`{id_col}` {kind}, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double")
    counts = corpus_counts(texts.select("text", "learn"))
    words = counts.where(F.col("kind") == WORD)
    ends = texts.where("learn").count()
    total = words.agg(F.sum("learned").alias("n"), F.count_if(F.col("learned") > 0).alias("v")).first()
    tokens, kinds = (total["n"] or 0) + ends, total["v"] + (ends > 0)

    least_word = _frequent_from(words, FREQUENT_WORDS)
    frequent, times = _columns(words.where(F.col("seen") >= least_word).select("key", "learned"))
    order = np.argsort(frequent)
    runs = run_chances(counts.where(F.col("kind") == BYTES))
    least_run = _frequent_from(runs, FREQUENT_RUNS)
    model = docs.sparkSession.sparkContext.broadcast((frequent[order], times[order], RunTable(*_columns(runs.where(F.col("seen") >= least_run)))))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, times, frequent_runs = model.value
        logs = np.log10(times + 1.0)
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(1)):
                n = len(offsets) - 1
                hashes, at = word_hashes(data, offsets)
                hashes, text = hashes.view(np.int64), np.repeat(np.arange(n), np.diff(at))
                place = np.minimum(np.searchsorted(frequent, hashes), max(0, len(frequent) - 1))
                common = frequent[place] == hashes if len(frequent) else np.zeros(len(hashes), dtype=bool)
                place = place[common]
                known = np.bincount(text[common], weights=times[place] > 0, minlength=n).astype(np.int64) if len(place) else np.zeros(n, np.int64)
                sums = np.bincount(text[common], weights=logs[place], minlength=n) if len(place) else np.zeros(n)
                rare_at = np.searchsorted(text[~common], np.arange(n + 1)).astype(np.int32)
                codes, starts = _codes(*plain_text(data, offsets))
                chances, here = frequent_runs.find(codes)
                rare_runs = np.flatnonzero(~here)
                runs_at = np.searchsorted(rare_runs, np.append(starts, len(codes))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, n), batch.column(2).slice(first, n), pa.array(np.diff(at) + 1), pa.array(known), pa.array(sums),
                     pa.array(np.add.reduceat(chances, starts)), pa.array(np.diff(np.append(starts, len(codes)))),
                     pa.ListArray.from_arrays(pa.array(rare_at), pa.array(hashes[~common])), pa.ListArray.from_arrays(pa.array(runs_at), pa.array(codes[rare_runs]))],
                    ["id", "learned", "n_tokens", "known", "logs", "score", "bytes", "rare", "rare_runs"])

    scored = stored(texts.select("id", "text", "learn").mapInArrow(
        score, f"id {kind}, learned boolean, n_tokens long, known long, logs double, score double, bytes long, rare array<long>, rare_runs array<long>")
        .withColumn("row", F.monotonically_increasing_id()))
    # One join for both: that a word's hash equals a byte run is as unlikely as two words with one hash.
    values = (words.where((F.col("learned") > 0) & (F.col("seen") < least_word)).select("key", F.lit(1).alias("known"), F.log10(F.col("learned") + 1).alias("log"), F.lit(0.0).alias("chance"))
              .unionAll(runs.where(F.col("seen") < least_run).select("key", F.lit(0), F.lit(0.0), "log10")))
    rare = (scored.select("row", F.explode(F.concat("rare", "rare_runs")).alias("key")).groupBy("row", "key").count().join(values, "key")
            .groupBy("row").agg(*(F.sum(F.col("count") * F.col(c)).alias(f"more_{c}") for c in ("known", "log", "chance"))))
    found = lambda c: F.coalesce(F.col(c), F.lit(0))
    whole = F.col("score") + found("more_chance")
    return scored.drop("rare", "rare_runs").join(rare, "row", "left").select(
        F.col("id").alias(id_col), "learned", "n_tokens", (F.col("known") + found("more_known") + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + found("more_log") + float(np.log10(ends + 1)) - F.col("n_tokens") * float(np.log10(tokens + kinds + 1))).alias("base_score"),
        whole.alias("score"), (-whole / float(np.log10(2)) / F.col("bytes")).alias("bits_per_byte"))
