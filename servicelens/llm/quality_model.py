"""Text quality by a factorisation machine over hashed words and text statistics.

Each word and each range of a statistic is a feature with a weight and a short vector. A
text's score adds the weights of its features and the dot products of all their pairs, so
that, say, a word can count for more in a text of many symbols. The pairs need no loop:
their sum is half the square of the vectors' sum less the sum of their squares.

Only the text is read: no label, language, source or id is a feature.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicelens.llm.lineage import stored
from servicelens.llm.wordhash import text_chunks, word_hashes

#: Features for words, and ranges that each statistic is cut into.
WORD_FEATURES = 1 << 16
RANGES = 32
FACTORS = 8
#: Labelled texts that the model is fitted on at most, drawn by a hash of their id.
SAMPLE_ROWS = 8_000
STEPS = 1_000
BATCH = 32
RATE = 0.05
SHRINK = 1e-5

_KINDS = np.zeros((256, 6), dtype=np.float32)  # lower case, upper case, digit, white space, other ASCII, beyond ASCII
for _byte in range(256):
    _char = chr(_byte)
    _KINDS[_byte, 5 if _byte > 127 else 0 if _char.islower() else 1 if _char.isupper() else 2 if _char.isdigit() else 3 if _char.isspace() else 4] = 1
STATISTICS = 6 + 6
FEATURES = WORD_FEATURES + STATISTICS * RANGES


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of each text: (feature, value, first feature of each text and one more at the end).

    A text's words share a total squared weight of one, and so do its statistics: shares of the
    kinds of characters, then logarithms of its length, word count, distinct words per word, word
    length, share of its most frequent word and words that repeat the one before.
    """
    n = len(offsets) - 1
    size = np.maximum(1, np.diff(offsets))
    kinds = np.zeros((len(data) + 1, 6), dtype=np.int32)
    np.cumsum(_KINDS[data], axis=0, out=kinds[1:], dtype=np.int32)
    shares = np.diff(kinds[offsets], axis=0) / size[:, None]
    words, at = word_hashes(data, offsets)
    count = np.diff(at)
    text = np.repeat(np.arange(n), count)
    key, times = np.unique(text * WORD_FEATURES + (words >> np.uint64(48)).astype(np.int64), return_counts=True)
    owner, word = key // WORD_FEATURES, key % WORD_FEATURES
    first = np.searchsorted(owner, np.arange(n + 1))
    distinct, most = np.diff(first), np.zeros(n)
    np.maximum.at(most, owner, times)
    again = np.bincount(text[1:][(words[1:] == words[:-1]) & (text[1:] == text[:-1])], minlength=n)
    words_or_one = np.maximum(1, count)
    statistics = np.column_stack([np.sqrt(shares), np.log1p(size) / 16, np.log1p(count) / 14, distinct / words_or_one,
                                  np.log1p(size / words_or_one) / 6, np.sqrt(most / words_or_one), np.sqrt(again / words_or_one)])
    ranges = np.clip(statistics * RANGES, 0, RANGES - 1).astype(np.int64) + WORD_FEATURES + np.arange(STATISTICS) * RANGES
    weight = np.sqrt(times)
    weight = weight / np.sqrt(np.maximum(1, count))[owner]
    place = np.argsort(np.concatenate([owner, np.repeat(np.arange(n), STATISTICS)]), kind="stable")
    feature = np.concatenate([word, ranges.ravel()])[place]
    value = np.concatenate([weight, np.full(n * STATISTICS, STATISTICS**-0.5)])[place]
    return feature, value.astype(np.float32), first + np.arange(n + 1) * STATISTICS


class FactorisationMachine:
    """Weights and vectors of the features."""

    def __init__(self, table: np.ndarray, bias: float = 0.0):
        self.table, self.bias = table, bias  # [feature, 1 + FACTORS]

    def raw(self, feature: np.ndarray, value: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of each text, and the sums of its weighted vectors."""
        rows = self.table[feature] * value[:, None]
        sums = np.add.reduceat(rows, first[:-1], axis=0)
        squares = np.add.reduceat((rows[:, 1:] ** 2).sum(axis=1), first[:-1])
        return self.bias + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(axis=1) - squares), sums

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each text."""
        return 1 / (1 + np.exp(-np.clip(self.raw(*text_features(data, offsets))[0].astype(np.float64), -30, 30)))


def fit(texts: pa.Array, labels: np.ndarray) -> FactorisationMachine:
    """Fit by adaptive gradient steps on the log loss, in an order that depends on nothing but the rows' order."""
    parts = [text_features(data, offsets) for _, data, offsets in text_chunks(texts)]
    feature, value = (np.concatenate([p[k] for p in parts]) for k in (0, 1))
    sizes = np.concatenate([np.diff(p[2]) for p in parts])
    first = np.concatenate([[0], np.cumsum(sizes)])
    random = np.random.default_rng(11)
    table = random.normal(0, 0.02, (FEATURES, 1 + FACTORS)).astype(np.float32)
    table[:, 0] = 0
    positive = (labels.sum() + 1) / (len(labels) + 2)
    model = FactorisationMachine(table, float(np.log(positive / (1 - positive))))
    steps = np.full(table.shape, 1e-6, dtype=np.float32)
    epochs = -(-STEPS * BATCH // len(labels))
    order = np.concatenate([random.permutation(len(labels)) for _ in range(epochs)])
    for start in range(0, STEPS * BATCH, BATCH):
        rows = order[start : start + BATCH]
        n = sizes[rows]
        ends = np.concatenate([[0], np.cumsum(n)])
        at = np.repeat(first[rows] - ends[:-1], n) + np.arange(ends[-1])
        f, v = feature[at], value[at][:, None]
        odds, sums = model.raw(f, v[:, 0], ends)
        error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels[rows]) / len(rows)
        gradient = np.repeat(sums, n, axis=0) * v - table[f] * v**2
        gradient[:, :1] = v
        gradient *= np.repeat(error, n)[:, None]
        by_feature = np.argsort(f, kind="stable")
        used, begins = np.unique(f[by_feature], return_index=True)
        total = np.add.reduceat(gradient[by_feature], begins, axis=0) + SHRINK * table[used]
        steps[used] += total**2
        table[used] -= RATE * total / np.sqrt(steps[used])
        model.bias -= RATE * float(error.sum())
    return model


def train_quality_model(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text") -> FactorisationMachine:
    """Fit a model on labelled documents, at most SAMPLE_ROWS of them.

    `labels` holds ids and labels 0 or 1; other values and nulls are left out, and so are ids that
    `docs` lacks. Null texts count as empty. Without any label every text scores one half.
    """
    drawn = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
             .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropDuplicates(["id"])
             .orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS))
    sample = (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
              .join(F.broadcast(stored(drawn)), "id").dropDuplicates(["id"]))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches))
        if rows.num_rows:
            rows = rows.sort_by("id")
            model = fit(rows["text"], rows["label"].to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array([model.table.tobytes()], pa.binary()), pa.array([model.bias])], ["table", "bias"])

    fitted = sample.repartition(1).mapInArrow(learn, "table binary, bias double").first()
    if fitted is None:
        return FactorisationMachine(np.zeros((FEATURES, 1 + FACTORS), dtype=np.float32))
    return FactorisationMachine(np.frombuffer(fitted["table"], dtype=np.float32).reshape(FEATURES, 1 + FACTORS), fitted["bias"])


def score_quality(docs: DataFrame, model: FactorisationMachine, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the probability of label 1 to every row. Null texts count as empty; a column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            parts = [shared.value.score(data, offsets) for _, data, offsets in text_chunks(column)]
            yield pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return docs.withColumn(score_col, F.arrow_udf(score, "double")(F.col(text_col)))

