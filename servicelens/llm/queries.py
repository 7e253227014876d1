"""Queries over a folder of corpus tables: documents, embeddings and labels."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servicelens.llm.bpe import ByteBpe
from servicelens.llm.exact_dedup import exact_duplicates
from servicelens.llm.language_model import score_texts
from servicelens.llm.license_scan import known_licenses, license_statements
from servicelens.llm.mixing import mix_by_weight
from servicelens.llm.neighbours import nearest
from servicelens.llm.ngram_join import ngram_groups
from servicelens.llm.packing import pack_pieces, token_pieces
from servicelens.llm.quality_model import score_quality, train_quality_model
from servicelens.llm.secret_scan import STRONG, find_secrets
from servicelens.llm.source_divergence import source_divergence as compare_sources
from servicelens.sources.tables import read_table

#: Vocabulary file below TOKENIZER_DIR, and the id that ends a document in packed sequences.
TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
#: Documents with a lower quality score are rejected.
ACCEPTED = 0.3


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 75 % of their 5-word runs."""
    return ngram_groups(read_table(spark, base_dir, "documents"))


def duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document stays of those with the same text apart from white space."""
    return exact_duplicates(read_table(spark, base_dir, "documents"))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence texts and notices in documents."""
    return license_statements(read_table(spark, base_dir, "documents"), known_licenses(spark))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every document piece in training sequences of 1,024 tokens."""
    pieces = token_pieces(read_table(spark, base_dir, "documents"), tokenizer_file(), END_ID)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, by an exact search."""
    vectors = read_table(spark, base_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5, effort=1.0)


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: counts of the strong kinds and the places of all findings."""
    found = find_secrets(read_table(spark, base_dir, "documents").select("doc_id", "text")).drop("text")
    strong = F.filter("secrets", lambda s: s["kind"].isin(*STRONG))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, STRONG), F.sha2(listed(strong), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and digest of the text decoded from them."""
    encoder = spark.sparkContext.broadcast(ByteBpe(tokenizer_file()))

    def digest(batches):
        names = [str(k) for k in range(len(encoder.value.tokens))]
        for batch in batches:
            for first, part in encoder.value.encode_parts(batch.column(1)):
                listed = [",".join(map(names.__getitem__, ids.tolist())) for ids in part]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(part)), pa.array([len(ids) for ids in part], pa.int64()),
                    pa.array([hashlib.sha256(x.encode()).hexdigest() for x in listed]),
                    pa.array([hashlib.sha256(encoder.value.decode(ids).encode()).hexdigest() for ids in part])],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return docs.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of every document under models learned from six sevenths of the documents."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scored = score_texts(read_table(spark, base_dir, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, by a model that has not seen the labels of one fifth of them."""
    docs, labels = (read_table(spark, base_dir, name) for name in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = train_quality_model(docs, labels.where(~held_out))
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often a training mix uses each document, so that sources get shares of 5, 2 and 1 in turn."""
    return mix_by_weight(read_table(spark, base_dir, "documents"))


def source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that set each source apart."""
    return compare_sources(read_table(spark, base_dir, "documents"))
