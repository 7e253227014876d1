"""From raw documents to packed training sequences, in five stages.

Every stage is a function of (spark, docs, base_dir) that works on all rows its
predecessor kept. All but the last return the columns of the documents table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicelens.llm.exact_dedup import exact_duplicates
from servicelens.llm.lineage import stored
from servicelens.llm.ngram_join import ngram_groups
from servicelens.llm.packing import pack_pieces, token_pieces
from servicelens.llm.quality_model import score_quality, train_quality_model
from servicelens.llm.queries import ACCEPTED, END_ID, tokenizer_file
from servicelens.llm.secret_scan import find_secrets, redact
from servicelens.session import shared_dir
from servicelens.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects. It learns from the labels of documents that are here."""
    model = train_quality_model(docs, read_table(spark, base_dir, "labels"))
    return score_quality(docs, model, score_col="_score").where(F.col("_score") >= ACCEPTED).drop("_score")


#: Keys of dropped rows are broadcast up to this many (about 50 bytes each) and joined by a shuffle beyond.
BROADCAST_KEYS = 200_000


def _numbered(docs: DataFrame) -> DataFrame:
    """The rows with a key of their own in `_row`. Keys are in order of doc_id, and rows without one come last.

    A row of a stored table is named by its file and place there, so its key is the same at every read.
    """
    number = F.monotonically_increasing_id()
    if docs.inputFiles():
        number = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    doc_id = F.col("doc_id")
    return docs.withColumn("_row", F.struct(doc_id.isNull().alias("unnamed"), doc_id, number.alias("number")))


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    dropped = stored(dropped.select("_row"))
    if dropped.count() <= BROADCAST_KEYS:
        dropped = F.broadcast(dropped)
    return rows.join(dropped, "_row", "left_anti").drop("_row")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one row of those whose texts are equal apart from white space.

    Rows are told apart even if they share an id or have none.
    """
    rows = _numbered(docs)
    return _without(rows, exact_duplicates(rows, "_row").where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the row with the smallest id of each group of near copies.

    Rows are told apart even if they share an id or have none.
    """
    rows = _numbered(docs)
    return _without(rows, ngram_groups(rows, "_row").where("_row != component_id"))


def redact_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark. Every document stays."""
    clean = redact(find_secrets(docs)).select(*docs.columns)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut the documents into token pieces and give each its place in a training sequence."""
    pieces = token_pieces(docs, tokenizer_file(), END_ID)
    return pack_pieces(pieces)


STAGES = [
    ("quality", keep_good_texts),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the stages to the documents table, writing each stage's rows to the shared folder."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
