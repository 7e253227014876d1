"""Similarity groups and exact copies against brute force."""

import hashlib
import random
import re

import pytest

from servicelens.llm.exact_dedup import exact_duplicates
from servicelens.llm.ngram_join import ONCE, _between_groups, ngram_counts, ngram_groups

SCHEMA = "doc_id long, text string, node string, count int"


def rows():
    """Made-up texts: near copies of a few bases, exact copies, short, empty, long and null ones."""
    random.seed(5)
    words = [f"w{k}" for k in range(400)]
    bases = [[random.choice(words) for _ in range(size)] for size in (8, 30, 60, 120, 3000)]
    texts = []
    for k in range(160):
        text = list(random.choice(bases))
        for _ in range(random.choice([0, 0, 1, 2, 5])):
            text[random.randrange(len(text))] = random.choice(words)
        texts.append((" \n\t" if k % 9 == 0 else " ").join(text).replace("w1", "W1" if k % 5 else "w1"))
    texts += [None, "", " \n", "one two", "one two", "ONE two", "one two three", "é ü", "é ü"]
    return [(k, text, "x", k) for k, text in enumerate(texts)]


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def check_against_all_pairs(spark, data):
    sets = {k: shingles(text) for k, text, *_ in data}
    root = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and root[a] != root[b]:
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {k: new if r == old else r for k, r in root.items()}
    found = ngram_groups(spark.createDataFrame(data, SCHEMA)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {k: (len(sets[k]), root[k]) for k in sets}
    assert len(found) == len(data)


def test_groups_match_all_pairs(spark):
    check_against_all_pairs(spark, rows())


def test_documents_around_one_passage_match_all_pairs(spark):
    # Made-up texts: one passage with endings that make some pairs similar enough and others not.
    random.seed(7)
    passage, endings = [f"p{k}" for k in range(60)], [[f"e{j}x{k}" for k in range(14)] for j in range(60)]
    texts = [passage + random.choice(endings)[: random.randrange(4, 15)] + [f"own{k}x{j}" for j in range(random.randrange(8))] for k in range(150)]
    check_against_all_pairs(spark, [(k, " ".join(text), "x", k) for k, text in enumerate(texts)])


def test_documents_with_a_common_ngram_do_not_meet_one_by_one(spark):
    grams = spark.range(400).selectExpr("id AS node", "1L AS n", "7L AS gram", "1L AS weight", "400L AS holders")
    assert _between_groups(grams, spark.createDataFrame([], "node long, root long"), 75).count() < 4 * 400


def test_ngrams_of_one_document_are_told_from_shared_ones(spark):
    levels = ngram_counts(spark.createDataFrame([("a b c d e f",), ("a b c d e g",)], "text string"), 5)
    single, other, shared = sorted(levels[levels > 0])
    assert single == other == ONCE < shared


def test_exact_copies_match_brute_force(spark):
    data = rows() + [(3, rows()[3][1], "y", 0)]
    plain = lambda text: re.sub(r"[\x20\x09-\x0D]", "", text or "")
    groups = {}
    for k, text, *_ in data:
        groups.setdefault(plain(text), []).append((-len(text or ""), k))
    found = exact_duplicates(spark.createDataFrame(data, SCHEMA)).collect()
    expected = sorted((k, min(g)[1], len(g), hashlib.sha256(plain(text).encode()).hexdigest())
                      for k, text, *_ in data for g in [groups[plain(text)]])
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in found) == expected
    assert sum(r["kept"] for r in found) == len(groups)


@pytest.mark.parametrize("operator", [ngram_groups, exact_duplicates])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0


def test_copies_are_dropped_by_row_not_by_id(spark):
    import corpus_pipeline

    text = lambda name: " ".join(f"{name}{k}" for k in range(60))
    rows = [(1, text("a")), (2, text("a") + " end"), (2, text("b")), (None, text("c")), (None, text("c")), (None, text("d")), (3, text("b")), (3, text("e"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    once = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert sorted(r["text"] for r in once.collect()) == sorted({text for _, text in rows})
    left = {(r["doc_id"], r["text"]) for r in corpus_pipeline.drop_near_copies(spark, once, "").collect()}
    assert left == {(1, text("a")), (2, text("b")), (None, text("c")), (None, text("d")), (3, text("e"))}
