"""Repair conversations whose turns are missing, empty, repeated, cut off or given to the wrong role.

A sound conversation is an optional system turn and then pairs of a user and an assistant turn,
or nothing at all. Each row can be kept, given to another role or deleted, and empty turns can
be inserted. The cheapest edits are found from the end of a conversation to its start: for each
row and each role that may come before it, the least cost of all that follows. What a row does to
these costs depends only on its role and fault and is a matrix over (min, +). So a run of equal
rows is passed by powers of its matrix, which are computed once and kept, and the edits are
then read off from the start.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servicelens.llm.lineage import stored

BLANKS = " \t\n\v\f\r"
#: What the repaired conversation ends with: nothing, or a turn of one of the roles.
EMPTY, SYSTEM, USER, ASSISTANT = STATES = range(4)
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: The turn that must follow, unless it is a system turn at the start.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
REROLE, DELETE, INSERT, KEEP_TRUNCATED = 1, 2, 5, 5
#: A row's symbol is its role's state (EMPTY for any other role), with TRUNCATED added for a cut-off text; FAULTY rows must go.
TRUNCATED, FAULTY = 4, 8
#: Rows whose edits are read off at a time.
BLOCK = 4096
Costs = tuple[int, ...]


def _follow(state: int, symbol: int) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, next state) of the edits that a row allows, by their letters."""
    yield "D", DELETE, state
    if symbol != FAULTY:
        extra, role = (KEEP_TRUNCATED if symbol & TRUNCATED else 0), symbol & ~TRUNCATED
        if role and role == (SYSTEM if role == SYSTEM and state == EMPTY else NEXT[state]):
            yield "K", extra, role
        yield "R", REROLE + extra, NEXT[state]


@lru_cache(maxsize=None)
def _power(symbol: int, exponent: int) -> tuple[Costs, ...]:
    """Least cost from one state to another over 2**exponent rows of a symbol, with turns inserted before them."""
    if exponent:
        half = _power(symbol, exponent - 1)
        return tuple(tuple(min(half[i][k] + half[k][j] for k in STATES) for j in STATES) for i in STATES)
    costs = [[float("inf")] * 4 for _ in STATES]
    for start in STATES:
        state, spent = start, 0
        for _ in STATES:
            for _, cost, end in _follow(state, symbol):
                costs[start][end] = min(costs[start][end], spent + cost)
            state, spent = NEXT[state], spent + INSERT
    return tuple(map(tuple, costs))


def _before(symbol: int, count: int, after: Costs) -> Costs:
    """Costs of the states in front of a run, given those behind it."""
    for exponent in range(count.bit_length()):
        if count >> exponent & 1:
            after = tuple(min(c + a for c, a in zip(row, after)) for row in _power(symbol, exponent))
    return after


#: Costs behind the last row. Only an empty conversation and one that ends with an assistant turn are complete.
END = (0, 2 * INSERT, INSERT, 0)


@lru_cache(maxsize=1 << 16)
def _choices(symbol: int, after: Costs) -> tuple[tuple[str, int], ...]:
    """For each state in front of a row: the cheapest edits up to this row, and the state behind it.

    Of equally cheap edits the one with the smallest letter comes first.
    """
    here = _before(symbol, 1, after)
    found = []
    for state in STATES:
        edits = ""
        while True:
            options = [(edit, end) for edit, cost, end in _follow(state, symbol) if cost + after[end] == here[state]]
            if here[state] == INSERT + here[NEXT[state]] and (not options or options[0][0] > "I"):
                edits, state = edits + "I", NEXT[state]
                continue
            found.append((edits + options[0][0], options[0][1]))
            break
    return tuple(found)


def cheapest_edits(symbols: bytes) -> tuple[int, str]:
    """Least cost of repairing rows with these symbols, and the first of the cheapest edit sequences by letter."""
    runs = [(symbol, sum(1 for _ in run)) for symbol, run in groupby(symbols)]
    behind = [END]
    for symbol, count in reversed(runs):
        behind.append(_before(symbol, count, behind[-1]))
    cost, state, edits = behind.pop()[EMPTY], EMPTY, []
    for symbol, count in runs:
        after = behind.pop()
        while count:
            block = min(count, BLOCK)
            count -= block
            steps = [_before(symbol, count, after)]
            for _ in range(block - 1):
                steps.append(_before(symbol, 1, steps[-1]))
            for costs in reversed(steps):
                least = min(costs)
                edit, state = _choices(symbol, tuple(c - least for c in costs))[state]
                edits.append(edit)
    while END[state]:
        edits.append("I")
        state = NEXT[state]
    return cost, "".join(edits)


def _place(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and `mark`, a digest of role and text."""
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    mark = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"), mark.alias("mark"))


def _in_order(rows: DataFrame) -> DataFrame:
    """Whole conversations in one partition each, sorted. Spark sorts on disk, so none has to fit in memory."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "mark")


def _symbol(initial: Column, truncated: Column) -> Column:
    state = F.coalesce(F.create_map(*[F.lit(x) for pair in INITIALS.items() for x in pair])[initial], F.lit(EMPTY))
    return state + F.when(truncated, TRUNCATED).otherwise(0)


def conversation_edits(turns: DataFrame) -> DataFrame:
    """Count the faults of each conversation and find its cheapest repair.

    turns: conv_id, turn, role, text; other columns are not read. Rows are taken by turn, nulls
    first, and those of one turn by role. Returns one row per conversation:

    - gaps: turns missing between the first and the last;
    - blank, duplicate, truncated: rows without text, with role and text of an earlier row, and
      rows whose text does not end with '.', '!' or '?'. Each row counts for its first fault;
    - illegal: neighbours other than system-user, user-assistant and assistant-user;
    - cost and audit: the cheapest edits, a letter each: Keep, Rerole, Delete, Insert.

    A null role or text counts as one space, so null texts are blank. Rows with a null conv_id
    form one conversation. An empty table gives an empty result. The task that handles a
    conversation holds a few bytes for each of its rows, as its audit does; texts stay outside.
    """
    text = F.btrim("text", F.lit(BLANKS))
    flags = _place(turns).select("conv_id", "turn", "role", "mark", (text == "").alias("blank"), (~F.substring(text, -1, 1).isin(".", "!", "?")).alias("truncated"))
    rows = flags.groupBy("conv_id", "turn", "role", "mark", "blank", "truncated").agg(F.count("*").alias("copies"))
    first = rows.groupBy(F.col("conv_id").alias("c"), F.col("mark").alias("m")).agg(F.min(F.struct(F.col("turn").isNotNull().alias("known"), "turn")).alias("first"))
    rows = rows.join(first, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("mark") == F.col("m")))
    rows = rows.select("conv_id", "turn", "role", "mark", "copies", "blank", F.col("turn").eqNullSafe(F.col("first.turn")).alias("new"),
                       _symbol(F.substring("role", 1, 1), F.col("truncated")).alias("symbol"))

    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    legal = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = []
        columns = ["conv_id", "turn", "symbol", "copies", "blank", "new"]
        stream = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in columns)))
        for conv_id, found in groupby(stream, key=lambda row: row[0]):
            symbols, turns_seen, low, high, last = bytearray(), 0, None, None, None
            blank = duplicate = truncated = illegal = 0
            for _, turn, symbol, copies, empty, new in found:
                if turn is not None and turn != high:
                    low, high, turns_seen = (turn if low is None else low), turn, turns_seen + 1
                role = symbol & ~TRUNCATED
                illegal += (last is not None and (last, role) not in legal) + copies - 1
                last = role
                sound = 1 if new and not empty else 0
                blank += copies if empty else 0
                duplicate += 0 if empty else copies - sound
                truncated += sound and symbol >= TRUNCATED
                symbols += bytes([symbol]) * sound + bytes([FAULTY]) * (copies - sound)
            done.append((conv_id, high - low + 1 - turns_seen if turns_seen else 0, blank, duplicate, truncated, illegal, *cheapest_edits(bytes(symbols))))
            if len(done) == BLOCK:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names)
                done = []
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names)

    key = turns.schema["conv_id"].dataType.simpleString()
    return _in_order(rows).mapInArrow(repair, f"conv_id {key}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def repaired_turns(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply the edits of `conversation_edits` to the same turns.

    Returns conv_id, position (from 0 in each conversation), turn (null for inserted ones), edit,
    role and text. Conversations that lose all their rows are absent. Each conversation lies in one
    partition with its rows in order, so that a following step can read it as a stream.
    """
    key = turns.schema["conv_id"].dataType.simpleString()
    none = lambda kind: F.lit(None).cast(kind)
    # The audit has neither role nor turn, so it is sorted before the rows of its conversation.
    audits = edits.select("conv_id", none("long").alias("turn"), none("string").alias("role"), F.col("audit").alias("text"), none("binary").alias("mark"))
    names = ["conv_id", "position", "turn", "edit", "role", "text"]

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        conv_id, audit, at, state, position = None, "", 0, EMPTY, 0

        def inserted() -> Iterator[tuple]:
            nonlocal at, state, position
            while audit[at : at + 1] == "I":
                at, state, position = at + 1, NEXT[state], position + 1
                yield conv_id, position - 1, None, "I", ROLES[state], ""

        for batch in batches:
            for row_id, turn, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text"))):
                yield from inserted()
                if role is None:
                    conv_id, audit, at, state, position = row_id, text, 0, EMPTY, 0
                    continue
                edit, at = audit[at], at + 1
                if edit == "D":
                    continue
                state = INITIALS[role[0]] if edit == "K" else NEXT[state]
                yield conv_id, position, turn, edit, role if edit == "K" else ROLES[state], text
                position += 1
        yield from inserted()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = repaired(batches)
        while part := list(islice(rows, BLOCK)):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*part)], names)

    rows = _in_order(_place(turns).unionByName(audits))
    return rows.mapInArrow(write, f"conv_id {key}, position long, turn long, edit string, role string, text string")


def repair_report(turns: DataFrame) -> DataFrame:
    """`conversation_edits` with repaired_sha256, a digest of the repaired turns as lines of role:text."""
    edits = stored(conversation_edits(turns))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "position", "role", "text"))))
        digests = []
        for conv_id, found in groupby(stream, key=lambda row: row[0]):
            total = hashlib.sha256()
            for _, position, role, text in found:
                total.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            digests.append((conv_id, total.hexdigest()))
        if digests:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*digests)], ["key", "repaired_sha256"])

    key = turns.schema["conv_id"].dataType.simpleString()
    digests = repaired_turns(turns, edits).mapInArrow(digest, f"key {key}, repaired_sha256 string")
    nothing = hashlib.sha256().hexdigest()
    return (edits.join(digests, F.col("conv_id").eqNullSafe(F.col("key")), "left").drop("key")
            .withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.lit(nothing))))
