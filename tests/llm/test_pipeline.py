"""The corpus pipeline from documents to packed sequences."""

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def rows():
    """Made-up documents: clean ones, exact and near copies, one with a made-up credential, and odd rows."""
    random.seed(12)
    words = [f"{a}{b}" for a in ("ba", "ko", "li", "mu", "ne") for b in ("ra", "so", "ti", "vu", "da", "po")]
    text = lambda n: " ".join(random.choice(words) for _ in range(n)).capitalize() + "."
    found = [(k, text(60), "en", "a", 0) for k in range(80)]
    found += [(100, found[0][1] + "  ", "en", "a", 0), (101, found[1][1] + " Last words.", "en", "a", 0), (102, text(50) + " password = abcdef123456xyz", "en", "a", 0)]
    return [(k, t, lang, source, len(t)) for k, t, lang, source, _ in found] + [(103, None, None, None, None), (104, "", "en", "a", 0)]


def test_whole_pipeline(spark, tmp_path):
    data = rows()
    spark.createDataFrame(data, SCHEMA).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(k, int(k % 4 > 0), 0) for k in range(80)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))

    once = corpus_pipeline.drop_exact_copies(spark, docs, str(tmp_path))
    assert once.columns == docs.columns and {r["doc_id"] for r in docs.exceptAll(once).collect()} in ({0, 104}, {0, 103}, {100, 103}, {100, 104})
    near = corpus_pipeline.drop_near_copies(spark, docs, str(tmp_path))
    assert {r["doc_id"] for r in docs.exceptAll(near).collect()} == {100, 101}
    clean = {r["doc_id"]: r for r in corpus_pipeline.redact_secrets(spark, docs, str(tmp_path)).collect()}
    assert "abcdef123456xyz" not in clean[102]["text"] and clean[102]["n_chars"] == len(clean[102]["text"]) and clean[103]["text"] is None
    assert all(clean[k]["text"] == text for k, text, *_ in data if k != 102)

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    places = {}
    for r in packed:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in places.values():
        ends = [0, *(offset + length for offset, length in sorted(pieces))]
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 1024
    assert {r["doc_id"] for r in packed} <= {k for k, *_ in data}


@pytest.mark.parametrize("stage", [f for name, f in corpus_pipeline.STAGES if name not in ("quality", "packing")])
def test_stages_take_an_empty_table(spark, stage):
    assert stage(spark, spark.createDataFrame([], SCHEMA), os.devnull).count() == 0
