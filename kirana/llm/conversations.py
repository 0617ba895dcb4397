"""Repairs the structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by one or more pairs of a user and
an assistant turn, none of them blank or repeated.  Each turn is kept (cost 0), gets the role user or
assistant (2) or is deleted (3); an empty user or assistant turn may be inserted anywhere (2).  Blank
and repeated turns must go, and a turn that breaks off without ``.``, ``!`` or ``?`` costs 1 if it
stays.  Of the cheapest repairs the one whose edits spell the smallest word is taken (Delete, Insert,
Keep, Rerole).

What the turns from some place on cost depends on the role before them.  Up to a constant only a few
dozen of these cost vectors exist, so tables tell for each of them and for every possible block of four
turns which vector holds before the block.  A conversation is walked backward by table lookups, and
then forward, where each block is expanded backward turn by turn to choose among equally cheap edits.

Turns are taken in the order of their number, missing numbers first, then role and text digest.  A
missing text is blank, a missing or unknown role is none of the three.  A role is known by its first
letter.  Turns without a conversation id form a conversation of their own.  Conversations of any length
are streamed: a task holds ``CHUNK`` turns of one at a time.  An empty table gives an empty result, and
columns other than the four named ones are never looked at.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.llm.storage import in_small_batches, stored

DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
BLANKS = " \t\n\x0b\f\r"
#: Turns that are repaired together, and turns that one table lookup covers.
CHUNK, BLOCK = 1024, 4

#: Turns by first letter of the role, ``o`` being any other; capitals break off, ``x`` must be deleted.
SYMBOLS = "suaoSUAOx"
#: What precedes a turn: nothing, a system turn, a user turn or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: What a turn of either role that fits makes of it.
_NEXT = [USER, USER, ASSISTANT, USER]
_KEPT = {("s", NOTHING): SYSTEM, ("u", NOTHING): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
_NEVER = 1 << 20


def _with_inserts(costs: list[int]) -> list[int]:
    """The costs if turns may be inserted first."""
    for _ in range(2):
        costs = [min(cost, INSERT + costs[_NEXT[state]]) for state, cost in enumerate(costs)]
    return costs


def _choices(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """The edits of a turn after a state: letter, cost and the state that follows."""
    yield "D", DELETE, state
    if symbol != "x":
        extra = TRUNCATED if symbol.isupper() else 0
        kept = _KEPT.get((symbol.lower(), state))
        if kept is not None:
            yield "K", extra, kept
        yield "R", REROLE + extra, _NEXT[state]


#: What is still to pay after the last turn.
END = tuple(_with_inserts([0, _NEVER, _NEVER, 0]))


class Tables(NamedTuple):
    vectors: list[tuple[int, ...]]
    number: dict[tuple[int, ...], int]
    #: By vector and symbol: the vector before the turn and what it is higher than its normal form.
    before: np.ndarray
    raised: np.ndarray
    #: By vector and block of symbols: the vector before the block.
    before_block: np.ndarray


@cache
def tables() -> Tables:
    """All cost vectors that conversations can lead to, with their transitions."""
    vectors, number, before, raised = [END], {END: 0}, [], []
    for vector in vectors:  # grows on the way
        for symbol in SYMBOLS:
            costs = _with_inserts([min(cost + vector[to] for _, cost, to in _choices(symbol, state)) for state in range(4)])
            low = min(costs)
            normal = tuple(cost - low for cost in costs)
            if normal not in number:
                number[normal] = len(vectors)
                vectors.append(normal)
            before.append(number[normal])
            raised.append(low)
    one = np.array(before).reshape(-1, len(SYMBOLS))
    block = np.arange(len(vectors))[:, None]
    for _ in range(BLOCK):
        block = one[block].transpose(0, 2, 1).reshape(len(vectors), -1)
    return Tables(vectors, number, one, np.array(raised).reshape(one.shape), block)


def _blocks(symbols: str) -> tuple[np.ndarray, np.ndarray]:
    """The symbols as numbers, and the numbers of the whole blocks they form."""
    codes = np.array([SYMBOLS.index(s) for s in symbols], int)
    whole = codes[: len(codes) // BLOCK * BLOCK].reshape(-1, BLOCK)
    return codes, whole @ (len(SYMBOLS) ** np.arange(BLOCK - 1, -1, -1))


def vectors_before_blocks(symbols: str, after: int) -> list[int]:
    """The cost vector before each block and after the last one, from the one after all symbols."""
    known = tables()
    codes, blocks = _blocks(symbols)
    found = [after]
    if len(codes) > len(blocks) * BLOCK:
        for code in codes[: len(blocks) * BLOCK - 1 if len(blocks) else None: -1]:
            after = int(known.before[after, code])
        found.append(after)
    for block in blocks[::-1]:
        after = int(known.before_block[after, block])
        found.append(after)
    return found[::-1]


def trace(symbols: str, state: int, after: int) -> Iterator[tuple[int | None, str, int, int]]:
    """The cheapest edits: number of the turn (none if inserted), letter, cost and the state that follows."""
    known = tables()
    vectors = vectors_before_blocks(symbols, after)
    for block, end in enumerate(vectors[1:]):
        part = symbols[block * BLOCK: (block + 1) * BLOCK]
        # Costs before each turn of the block, relative to those after it.
        costs, level = [known.vectors[end]], 0
        for symbol in reversed(part):
            code = SYMBOLS.index(symbol)
            level += int(known.raised[end, code])
            end = int(known.before[end, code])
            costs.append(tuple(cost + level for cost in known.vectors[end]))
        costs.reverse()
        for at, symbol in enumerate(part):
            while True:
                options = [(letter, cost, to) for letter, cost, to in _choices(symbol, state)
                           if cost + costs[at + 1][to] == costs[at][state]]
                if INSERT + costs[at][_NEXT[state]] == costs[at][state]:
                    options.append(("I", INSERT, _NEXT[state]))
                letter, cost, state = min(options)
                yield None if letter == "I" else block * BLOCK + at, letter, cost, state
                if letter != "I":
                    break


def _ahead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cost vector after each chunk that others follow; chunks come last first."""
    last, after = None, 0
    for batch in batches:
        keep, vectors = [], []
        for row, (conversation, chunk, symbols) in enumerate(zip(*(c.to_pylist() for c in batch.columns))):
            if last == (conversation, chunk + 1):
                keep.append(row)
                vectors.append(after)
            else:
                after = 0
            after = vectors_before_blocks("".join(s["symbol"] for s in symbols), after)[0]
            last = conversation, chunk
        kept = batch.take(pa.array(keep, pa.int64()))
        yield pa.RecordBatch.from_arrays([*kept.columns[:2], pa.array(vectors, pa.int32())], ["conversation", "chunk", "after"])


_ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
_EDITS = [("turn", T.LongType()), ("given_role", T.StringType()), ("fault", T.StringType()), ("edit", T.StringType()),
          ("cost", T.LongType()), ("role", T.StringType()), ("text", T.StringType())]


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each edit, conversation by conversation and in order."""
    chunk, last, state = [], None, NOTHING
    names = ["conversation", *(name for name, _ in _EDITS)]

    def repaired() -> Iterator[tuple]:
        nonlocal state
        after = chunk[0]["after"]
        for row, letter, cost, state in trace("".join(t["symbol"] for t in chunk), state, after or 0):
            turn = chunk[row] if row is not None else {"conversation": chunk[0]["conversation"], "text": ""}
            role = turn["role"] if letter in "KD" else _ROLES[state]
            yield (turn["conversation"], turn.get("turn"), turn.get("role"), turn.get("fault"), letter, cost, role, turn["text"])
        while after is None and state in (SYSTEM, USER):
            state = _NEXT[state]
            yield chunk[0]["conversation"], None, None, None, "I", INSERT, _ROLES[state], ""

    def written(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], schema.types[i]) for i in range(len(names))], schema=schema)

    schema = None
    for batch in batches:
        schema = schema or pa.schema([("conversation", batch.schema.field("conversation").type), ("turn", pa.int64()),
                                      *((n, pa.string()) for n in names[2:5]), ("cost", pa.int64()),
                                      *((n, pa.string()) for n in names[6:])])
        rows = []
        for turn in batch.to_pylist():
            place = turn["conversation"], turn["chunk"]
            if chunk and place != last:
                rows += repaired()
                state = state if place[0] == last[0] else NOTHING
                chunk = []
            chunk.append(turn)
            last = place
        yield written(rows, schema)
    if chunk:
        yield written(list(repaired()), schema)


def repair_conversations(turns: DataFrame, conversation_column: str = "conv_id", turn_column: str = "turn",
                         role_column: str = "role", text_column: str = "text") -> DataFrame:
    """The edits that repair each conversation, in order within each partition.

    Returns ``(<conversation_column>, turn, given_role, fault, edit, cost, role, text)``: one row per turn
    and per inserted turn.  ``edit`` is ``K``, ``R``, ``D`` or ``I``; the rows other than ``D`` are the
    repaired conversation.  ``fault`` is ``blank``, ``duplicate``, ``truncated`` or null.  A conversation lies
    in one partition.
    """
    said = F.rtrim(F.col("text"), F.lit(BLANKS))
    # The texts themselves are only read where edits are written; all before works with digests.
    rows = turns.select(F.col(conversation_column).alias("conversation"), F.col(turn_column).cast("long").alias("turn"),
                        F.col(role_column).alias("role"), F.col(text_column).alias("text")).select(
        "*", F.unhex(F.sha2("text", 256)).alias("digest"), (F.coalesce(said, F.lit("")) == "").alias("blank"),
        (~F.right(said, F.lit(1)).isin(".", "!", "?")).alias("open"))
    order = [F.asc_nulls_first("turn"), F.asc("role"), F.asc("digest")]
    seen = Window.partitionBy("conversation", "role", "digest").orderBy(order[0])
    placed = (rows.repartition("conversation")
              .withColumn("fault", F.when(F.col("blank"), "blank").when(F.row_number().over(seen) > 1, "duplicate")
                          .when(F.col("open"), "truncated"))
              .withColumn("place", F.row_number().over(Window.partitionBy("conversation").orderBy(*order)))
              .withColumn("chunk", F.expr(f"int((place - 1) div {CHUNK})"))
              .withColumn("symbol", F.expr("""
                  CASE WHEN fault IN ('blank', 'duplicate') THEN 'x'
                       WHEN fault = 'truncated' THEN upper(if(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'o'))
                       ELSE if(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'o') END""")))
    conversation = placed.schema["conversation"]
    ahead = stored(placed.groupBy("conversation", "chunk").agg(F.array_sort(F.collect_list(F.struct("place", "symbol"))).alias("symbols"))
                   .repartition("conversation").sortWithinPartitions("conversation", F.desc("chunk"))
                   .mapInArrow(_ahead, T.StructType([conversation, T.StructField("chunk", T.IntegerType()),
                                                     T.StructField("after", T.IntegerType())])), "conversation-costs")
    ahead = ahead.withColumnsRenamed({"conversation": "_conversation", "chunk": "_chunk"})
    return (placed.join(ahead, F.col("conversation").eqNullSafe(F.col("_conversation")) & (F.col("chunk") == F.col("_chunk")), "left")
            .select("conversation", "turn", "role", "text", "fault", "symbol", "chunk", "after", "place")
            .repartition("conversation").sortWithinPartitions("conversation", "place")
            .mapInArrow(_repair, T.StructType([conversation, *(T.StructField(*f) for f in _EDITS)]))
            .withColumnRenamed("conversation", conversation_column))


class _Audit:
    """What the summary says about one conversation."""

    def __init__(self) -> None:
        self.turns, self.low, self.high, self.last_turn = 0, None, None, None
        self.faults = dict.fromkeys(["blank", "duplicate", "truncated"], 0)
        self.illegal, self.cost, self.last_role, self.edits = 0, 0, None, []
        self.text, self.separator = hashlib.sha256(), b""

    def add(self, turn: int | None, given: str | None, fault: str | None, edit: str, cost: int, role: str, text: str) -> None:
        self.edits.append(edit)
        self.cost += cost
        if edit != "I":
            initial = (given or "")[:1]
            self.illegal += self.last_role is not None and self.last_role + initial not in ("su", "ua", "au")
            self.last_role = initial
            if fault:
                self.faults[fault] += 1
            if turn is not None:
                self.turns += turn != self.last_turn
                self.low = turn if self.low is None else self.low
                self.high = self.last_turn = turn
        if edit != "D":
            self.text.update(self.separator + f"{role}:{text}".encode())
            self.separator = b"\n"

    def row(self) -> tuple:
        gaps = 0 if self.low is None else self.high - self.low + 1 - self.turns
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.edits), self.text.hexdigest()


_SUMMARY = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation whose edits follow each other."""
    last, audit, kind = None, None, None

    def written(rows: list[tuple]) -> pa.RecordBatch:
        types = [kind, *[pa.int64()] * len(_SUMMARY), pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)],
                                          ["conversation", *_SUMMARY, "audit", "repaired_sha256"])

    for batch in batches:
        kind, rows = batch.schema.types[0], []
        for conversation, *edit in zip(*(c.to_pylist() for c in batch.columns)):
            if audit is None or conversation != last:
                if audit is not None:
                    rows.append((last, *audit.row()))
                last, audit = conversation, _Audit()
            audit.add(*edit)
        yield written(rows)
    if audit is not None:
        yield written([(last, *audit.row())])


def audit_conversations(turns: DataFrame, conversation_column: str = "conv_id", **columns: str) -> DataFrame:
    """One row per conversation: its faults, the edits that repair it, and a digest of the result.

    Returns ``(<conversation_column>, gaps, blank, duplicate, truncated, illegal, cost, audit,
    repaired_sha256)``.  ``gaps`` counts the turn numbers missing between the first and the last one,
    ``illegal`` the neighbouring turns whose roles may not follow each other, and ``audit`` spells the edits.
    The digest is that of the lines ``role:text``; it takes a conversation's turns one after another, so
    each conversation is read by one task, in a stream.
    """
    edits = repair_conversations(turns, conversation_column, **columns)
    kind = edits.schema[conversation_column].dataType
    return edits.mapInArrow(_summarise, T.StructType([
        T.StructField("conversation", kind), *(T.StructField(name, T.LongType()) for name in _SUMMARY),
        T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())])
    ).withColumnRenamed("conversation", conversation_column)


def audit_all_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faults and repairs of all conversations."""
    return audit_conversations(in_small_batches(spark.read.parquet(f"{data_dir}/conversations.parquet")))
