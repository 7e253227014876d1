"""Source mixing and divergence against direct computations."""

import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from servicelens.llm.mixing import mix_by_weight, mix_documents, route_words, source_targets
from servicelens.llm.source_divergence import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, n long, docs int"


def rows(n=400):
    """Made-up texts of frequent and rare words, with a large source, tiny ones and odd rows."""
    random.seed(3)
    words = ["Der", "the", "été", "naïve-x", "a1b", "日本", "Zoo", *(f"w{chr(97 + k)}" for k in range(20))]
    found = [(k, " ".join(random.choice(words[: random.choice([5, 27])]) for _ in range(random.choice([0, 3, 40]))),
              random.choice(["en", "de", None]), random.choice(["big", "big", "big", "mid", "small", None]), 1, 1) for k in range(n)]
    return found + [(n, None, "en", "empty", 1, 1), (n, " \n\t", "xx", "lone", 1, 1), (None, "the the", "en", "mid", 1, 1), (7, "the " * 3000, "en", "big", 1, 1)]


def expected_divergence(data, least, top):
    terms = lambda text: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    docs = [(lang or "", source or "", terms(text)) for _, text, lang, source, *_ in data]
    out = []
    for lang in {d[0] for d in docs}:
        held = Counter(t for l, _, words in docs if l == lang for t in set(words))
        kept = [t for t, n in held.items() if n >= least]
        counts = {s: Counter() for l, s, _ in docs if l == lang}
        for l, s, words in docs:
            if l == lang:
                counts[s].update(words)
        share = lambda c: {t: 1 + 10**9 * (c[t] + 2) // (sum(c[k] for k in kept) + 2 * len(kept)) for t in kept}
        p, q = {s: share(c) for s, c in counts.items()}, share(sum(counts.values(), Counter()))
        f = lambda a, b: (a - b) ** 2 // (a + b)
        for s in counts:
            pairs = [(-sum(f(p[s][t], p[o][t]) for t in kept), o.encode()) for o in counts if o != s]
            best = [(-f(p[s][t], q[t]), t.encode()) for t in kept if counts[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(best)[:top])):
                out += [(lang, s, part, item.decode(), -value, k + 1) for k, (value, item) in enumerate(found)]
    return sorted(out)


@pytest.mark.parametrize("least, top", [(10, 10), (1, 3), (10**6, 10)])
def test_divergence_matches_direct_sums(spark, least, top):
    data = rows()
    found = source_divergence(spark.createDataFrame(data, SCHEMA).repartition(5), least_docs=least, top=top).collect()
    assert sorted(map(tuple, found)) == expected_divergence(data, least, top)


def test_empty_corpus(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert source_divergence(none).count() == 0 and mix_by_weight(none).count() == 0


def test_targets_share_what_small_sources_cannot_take():
    even = source_targets({"b": 100, None: 100, "a": 100, "c": 100}, (5, 2, 1), 3)
    assert even == {"a": Fraction(2000, 13), "b": Fraction(800, 13), "c": Fraction(400, 13), None: Fraction(2000, 13)}
    small = source_targets({"a": 10, "b": 500, "c": 490}, (5, 2, 1), 3)
    assert small == {"a": 30, "b": Fraction(1940, 3), "c": Fraction(970, 3)}
    assert source_targets({"a": 0, "b": 0}, (5, 2, 1), 3) == {"a": 0, "b": 0}


def test_flow_moves_words_to_where_they_are_needed():
    # Only the shared documents can fill b, so a has to use its own.
    taken = route_words({("a",): 10, ("a", "b"): 10}, {"a": 10, "b": 10}, 3)
    assert taken == {("a",): 10, ("a", "b"): 10}
    # A third source repeats nothing while unused words are left.
    assert route_words({("a",): 10, ("a", "b"): 10, ("b",): 10}, {"a": 15, "b": 15}, 3) == {("a",): 10, ("a", "b"): 10, ("b",): 10}
    assert route_words({("a",): 10}, {"a": 50}, 3) == {("a",): 30}


def test_mix_meets_its_targets(spark):
    data = rows(3000)
    docs = spark.createDataFrame(data, SCHEMA)
    found = mix_by_weight(docs).collect()
    words = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    assert sorted((r["doc_id"] is None, r["doc_id"] or 0, r["size"]) for r in found) == sorted((k is None, k or 0, words(text)) for k, text, *_ in data)
    taken, target = Counter(), {}
    for r in found:
        assert 0 <= r["taken"] <= 3 * r["size"] and (r["size"] == 0 or r["taken"] % r["size"] == 0)
        key = r["source_size"], r["target"]
        taken[key] += r["taken"]
    assert all(abs(n - target) <= 3 for (_, target), n in taken.items())
    assert abs(sum(taken.values()) - sum(words(text) for _, text, *_ in data)) <= 15
    again = mix_by_weight(docs.repartition(7, "text")).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_documents_of_several_sources(spark):
    data = [(k, 1, ["a"] if k < 500 else ["b", "a", "a"] if k < 900 else None, k) for k in range(1000)]
    found = mix_documents(spark.createDataFrame(data, "doc_id long, size long, sources array<string>, repeats int").drop("repeats"), {"a": 650, "b": 300, "gone": 9}).collect()
    used = Counter((r["doc_id"] >= 500) + (r["doc_id"] >= 900) for r in found for _ in range(r["repeats"] or 0))
    assert sum(used.values()) == 900 + 50 and used[2] == 0 and max(r["repeats"] or 0 for r in found) == 2
