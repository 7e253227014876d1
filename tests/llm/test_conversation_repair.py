"""Conversation repair against a search over all edit sequences."""

import hashlib
import heapq
import random
import re

import pytest

from servicelens.llm.conversation_repair import FAULTY, TRUNCATED, cheapest_edits, repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, audit string, c int"
ROLES = {"s": "system", "u": "user", "a": "assistant"}


def search(symbols):
    """(cost, edits) by the cheapest path, equal costs by letters. Symbols are (initial, fault) pairs."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, edits, at, kept = heapq.heappop(queue)
        if (at, kept[-1:], bool(kept)) in done:
            continue
        done.add((at, kept[-1:], bool(kept)))
        if at == len(symbols) and re.fullmatch("(s?(ua)+)?", kept):
            return cost, edits
        following = "a" if kept[-1:] == "u" else "u"
        heapq.heappush(queue, (cost + 5, edits + "I", at, kept + following))
        if at < len(symbols):
            role, fault = symbols[at]
            heapq.heappush(queue, (cost + 2, edits + "D", at + 1, kept))
            if fault != "drop":
                extra = 5 if fault == "cut" else 0
                heapq.heappush(queue, (cost + 1 + extra, edits + "R", at + 1, kept + following))
                if role == following or role == "s" and not kept:
                    heapq.heappush(queue, (cost + extra, edits + "K", at + 1, kept + role))


def code(role, fault):
    return FAULTY if fault == "drop" else " sua".index(role) + (TRUNCATED if fault == "cut" else 0)


def test_edits_match_a_search_over_all_sequences():
    random.seed(1)
    for _ in range(3000):
        symbols = [(random.choice("ssuuuaaa "), random.choice(["", "", "", "cut", "drop"])) for _ in range(random.randrange(9))]
        assert cheapest_edits(bytes(code(*s) for s in symbols)) == search(symbols), symbols


@pytest.mark.parametrize("symbols", [[("u", "")] * 30, [("a", "cut")] * 9 + [("u", "")] * 8, [("s", "")] * 20 + [("a", "")] * 5])
def test_long_runs(symbols):
    assert cheapest_edits(bytes(code(*s) for s in symbols)) == search(symbols)


def test_runs_longer_than_a_block():
    cost, edits = cheapest_edits(bytes([2] * 100_001 + [3]))
    assert len(edits) == 100_002 and cost == edits.count("R") + 2 * edits.count("D") == 50_000


def direct(rows):
    """The report of one conversation, row by row."""
    rows = sorted(((t is not None, t or 0, t, r or " ", " " if x is None else x) for t, r, x in rows), key=lambda r: (r[:2], r[3], hashlib.sha256(f"{len(r[3])}:{r[3]}{r[4]}".encode()).digest()))
    seen, symbols, counts = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for *_, role, text in rows:
        plain = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = "blank" if not plain else "duplicate" if (role, text) in seen else "truncated" if plain[-1] not in ".!?" else ""
        seen.add((role, text))
        counts[fault] = counts.get(fault, 0) + 1
        symbols.append((role[0] if role[0] in "sua" else " ", {"": "", "truncated": "cut"}.get(fault, "drop")))
    cost, audit = search(symbols)
    lines, at, last = [], 0, ""
    for edit in audit:
        role, text = rows[at][3:] if edit != "I" else ("", "")
        at += edit != "I"
        if edit != "D":
            last = role[0] if edit == "K" else "a" if last == "u" else "u"
            lines.append(f"{role if edit == 'K' else ROLES[last]}:{text}")
    turns = {r[2] for r in rows if r[0]}
    initials = [s[0] for s in symbols]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, counts["blank"], counts["duplicate"], counts["truncated"],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def rows():
    """Made-up turns with repeats, gaps, nulls, unknown roles and one long conversation."""
    random.seed(2)
    texts = ["Yes.", "No!", "and then", " \n", "", None, "Why? ", "é.", "long " * 5000 + "end."]
    roles = ["user", "assistant", "system", "user", "assistant", "tool", None]
    return [(conv, random.choice([None, *range(9)]), random.choice(roles), random.choice(texts), "x", 1)
            for conv in [None, *range(60)] for _ in range(12 if conv != 7 else 300)]


def test_report_matches_row_by_row(spark):
    data = rows()
    columns = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    found = {r["conv_id"]: tuple(r[c] for c in columns) for r in repair_report(spark.createDataFrame(data, SCHEMA)).collect()}
    assert found == {conv: direct([r[1:4] for r in data if r[0] == conv]) for conv in {r[0] for r in data}}


def test_repaired_turns(spark):
    turns = spark.createDataFrame([(1, 0, "assistant", "Hello.", "", 0), (1, 2, "user", "Hi.", "", 0), (2, 0, "user", "", "", 0)], SCHEMA)
    from servicelens.llm.conversation_repair import conversation_edits
    edits = conversation_edits(turns)
    assert {r["conv_id"]: r["audit"] for r in edits.collect()} == {1: "RR", 2: "D"}
    assert [tuple(r) for r in repaired_turns(turns, edits).collect()] == [(1, 0, 0, "R", "user", "Hello."), (1, 1, 2, "R", "assistant", "Hi.")]
    assert repair_report(turns.limit(0)).count() == 0
