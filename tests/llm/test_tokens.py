"""Encoding against the tokenizers library, and packing against its definition."""

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from servicelens.llm.bpe import ByteBpe
from servicelens.llm.packing import best_fit, pack_pieces, token_pieces

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts that mix word ends, spaces, quotes, scripts and the special token."""
    random.seed(2)
    parts = [*"ab'stl  \n12.,éß漢", "<|endoftext|>", "'re", "ing", " the", "😀", "　"]
    return ["", "=" * 3000, "a" * 2000, "it's 'll '' 's"] + ["".join(random.choices(parts, k=random.randint(1, 60))) for _ in range(3000)]


def test_ids_and_round_trip_match_the_library(texts):
    library, own = Tokenizer.from_file(FILE), ByteBpe(FILE)
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    found = own.encode(pa.array(texts))
    assert [ids.tolist() for ids in found] == expected
    assert [own.decode(ids) for ids in found] == texts
    assert own.encode(pa.array([None], pa.string()))[0].tolist() == []
    broken = np.array([own.single["é".encode()[0]], own.single[ord("a")]])
    assert own.decode(broken) == library.decode(broken.tolist(), skip_special_tokens=False)


def test_pieces_rebuild_documents_and_fill_sequences(spark, texts):
    rows = [(k, text, 0) for k, text in enumerate([*texts[:300], None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int")
    packed = pack_pieces(token_pieces(docs, FILE, 2, capacity=64), 64).collect()
    own = ByteBpe(FILE)
    ids, sequences = {}, {}
    for r in sorted(packed, key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] == len(ids.setdefault(r["doc_id"], []))
        assert r["piece"] == 0 or r["length"] == 64
        ids[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert ids == {k: [*own.encode(pa.array([text or ""]))[0].tolist(), 2] for k, text, _ in rows}
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert pack_pieces(token_pieces(docs.limit(0), FILE, 2)).count() == 0


def test_best_fit_equals_piece_by_piece():
    random.seed(1)
    for _ in range(50):
        capacity = random.randint(5, 40)
        lengths = [random.randint(1, capacity) for _ in range(random.randint(1, 200))]
        free = []
        for length in sorted(lengths, reverse=True):
            fits = [space for space in free if space >= length]
            if fits:
                free[free.index(min(fits))] -= length
            else:
                free.append(capacity - length)
        runs = best_fit({k: lengths.count(k) for k in set(lengths)}, capacity)
        used = {}
        for length, first, end, sequence, each, _ in runs:
            for k in range(end - first):
                used[sequence + k // each] = used.get(sequence + k // each, 0) + length
        assert sorted(capacity - u for u in used.values()) == sorted(free)


def test_long_words_match_the_library():
    random.seed(3)
    han = lambda n: "".join(chr(random.choice([0x4E00 + int(random.paretovariate(0.6)) % 9000, 0x3042 + random.randrange(60)])) for _ in range(n))
    texts = [han(random.randrange(5, 400)) + random.choice(["。", "", " x"]) for _ in range(60)]
    texts += ["a" * n for n in (32, 33, 34, 35, 1001)] + ["ab" * 500, "=-" * 300 + "=", "aaab" * 77, "x" * 40 + "<|endoftext|>" + "y" * 50, han(20000)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    for text, ids in zip(texts, ByteBpe(path).encode(pa.array(texts))):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, text[:40]


def test_memory_stays_small_when_most_words_are_new():
    random.seed(5)
    # Made-up words, nearly all different, 6 MB in all.
    texts = pa.array([" ".join(f"{random.getrandbits(40):x}" for _ in range(200)) for _ in range(3000)])
    own = ByteBpe(FILE)
    tracemalloc.start()
    try:
        n = sum(len(ids) for _, part in own.encode_parts(texts) for ids in part)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert n > 3_000_000 and peak < 50_000_000


def test_packing_keeps_columns_of_any_name(spark):
    pieces = spark.createDataFrame([(1, 600, 7, 8, 9), (2, 500, 7, 8, 9), (3, 400, 7, 8, 9)], "id int, length int, sequence_id int, _first int, `a.b` int")
    found = pack_pieces(pieces)
    assert found.columns == ["id", "length", "_first", "a.b", "sequence_id", "offset"]
    assert len({r["sequence_id"] for r in found.collect()}) == 2 and {r["_first"] for r in found.collect()} == {8}
