"""Repair conversations whose turns are missing, repeated, cut off or out of order, at the least cost."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import batched, chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A repaired conversation is empty, or alternates user and assistant turns up to an answer, after a system turn at most.
#: States while reading one: nothing yet, and after a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state that follows each state when a turn of that role comes next; other turns can't.
FOLLOWS = {"s": (SYSTEM, None, None, None), "u": (USER, USER, None, USER), "a": (None, None, ASSISTANT, None), "o": (None,) * 4}
#: The role that an inserted or changed turn gets in each state, and the state after it.
WANTED = ("user", "user", "assistant", "user")
NEXT = (USER, USER, ASSISTANT, USER)
#: What it costs to insert a turn, change its role, delete it, or keep it although it is cut off.
INSERT, REROLE, DELETE, CUT_OFF = 2, 2, 3, 1
#: Least cost of ending in each state: an open question needs an answer, a system turn needs both.
AT_END = (0, 2 * INSERT, INSERT, 0)

# A turn's symbol is its role's initial (o for others), in upper case if it is cut off, or x if it must go.
NEVER = float("inf")
#: Rows in a batch of results.
BATCH = 4096
ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}


def _choices(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits that use up a turn, least letter first: letter, cost and state after it."""
    yield "D", DELETE, state
    if symbol != "x":
        extra = CUT_OFF * symbol.isupper()
        kept = FOLLOWS[symbol.lower()][state]
        if kept is not None:
            yield "K", extra, kept
        yield "R", REROLE + extra, NEXT[state]


@cache
def _transition(symbol: str, power: int) -> tuple[tuple[float, ...], ...]:
    """Least cost from each state to each other one over 2**power equal turns, insertions before them included."""
    if power:
        half = _transition(symbol, power - 1)
        return tuple(tuple(min(row[k] + half[k][j] for k in range(4)) for j in range(4)) for row in half)
    costs = [[NEVER] * 4 for _ in range(4)]
    for start in range(4):
        state, spent = start, 0
        for _ in range(3):  # more insertions than two only lead back to the same state
            for _, cost, after in _choices(symbol, state):
                costs[start][after] = min(costs[start][after], spent + cost)
            state, spent = NEXT[state], spent + INSERT
    return tuple(map(tuple, costs))


@cache
def _before(symbol: str, power: int, after: tuple[float, ...]) -> tuple[float, ...]:
    """Cost to the end from each state before 2**power equal turns, from the costs after them; the least is 0."""
    costs = [min(map(sum, zip(row, after, strict=True))) for row in _transition(symbol, power)]
    return tuple(c - min(costs) for c in costs)


def _unroll(symbol: str, power: int, after: tuple[float, ...], state: int) -> Iterator[tuple[str, int]]:
    """Edits over 2**power equal turns as letter and state after each; returns the last state."""
    if power:
        middle = _before(symbol, power - 1, after)
        state = yield from _unroll(symbol, power - 1, middle, state)
        return (yield from _unroll(symbol, power - 1, after, state))
    while True:
        options = [(cost + after[s], letter, s) for letter, cost, s in _choices(symbol, state)]
        inserted = INSERT + min(map(sum, zip(_transition(symbol, 0)[NEXT[state]], after, strict=True)))
        _, letter, new = min([*options, (inserted, "I", NEXT[state])])
        yield letter, new
        state = new
        if letter != "I":
            return state


def cheapest_edits(symbols: str) -> Iterator[tuple[str, int]]:
    """The cheapest edits that repair turns given by their symbols, as letter and state after each edit.

    K keeps a turn, R gives it the role that fits, D deletes it and I inserts an empty one; of equally
    cheap sequences the one least in ASCII comes. Equal turns in a row are crossed in steps of powers of
    two on the way back from the end, where only costs are kept, and unrolled on the way forward.
    """
    steps = []
    for symbol, run in groupby(symbols):
        n = sum(1 for _ in run)
        steps += [(symbol, power) for power in range(n.bit_length()) if n >> power & 1]
    costs = [AT_END]
    for symbol, power in reversed(steps):
        costs.append(_before(symbol, power, costs[-1]))
    state = START
    for (symbol, power), after in zip(steps, reversed(costs[:-1]), strict=True):
        state = yield from _unroll(symbol, power, after, state)
    while AT_END[state]:
        state = NEXT[state]
        yield "I", state


def marked_turns(turns: DataFrame) -> DataFrame:
    """Every turn (conv_id, turn, role, text) with its place `seq`, first `fault` and whether it is `illegal`.

    Turns are ordered by turn (null first), role and text. Faults: `blank` text, `duplicate` of an earlier
    role and text, or `truncated`, not ending in a full stop, exclamation or question mark. A turn is
    illegal if its role can't follow the one before it. Null roles and texts count as empty.
    """
    filled = turns.select(
        "conv_id", F.col("turn").cast("bigint").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    # One shuffle serves both windows and the sort behind them, and none of them holds a conversation in memory.
    rows = filled.repartition("conv_id")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("seq")
    pair = F.concat(F.left(F.lag("role").over(order), F.lit(1)), F.left("role", F.lit(1)))
    end = F.right(F.rtrim(F.translate("text", "\t\n\x0b\x0c\r", "     ")), F.lit(1))
    return (
        rows.withColumn("seq", F.row_number().over(order))
        .withColumn("illegal", F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)))
        .withColumn("fault", F.when(end == "", "blank")
                    .when(F.row_number().over(same) > 1, "duplicate")
                    .when(~end.isin(".", "!", "?"), "truncated"))
    )


def _edited(turns: DataFrame, finish: Callable[[Iterable[tuple]], Iterator[tuple]], columns: dict[str, str]) -> DataFrame:
    """What `finish` makes of the edited turns of each conversation, which it gets one by one.

    Symbols of a conversation are read ahead of its texts, so that edits are known when the texts come by
    and none has to be kept.
    """
    initial = F.left("role", F.lit(1))
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    names = ["turn", "role", "text", "fault", "illegal"]
    ahead = F.struct(F.lit(False).alias("whole"), *[F.lit(None).alias(c) for c in names])
    whole = F.struct(F.lit(True).alias("whole"), *names)
    both = marked_turns(turns).select("conv_id", "seq", symbol.alias("symbol"), F.explode(F.array(ahead, whole)).alias("row"))
    ordered = both.select("conv_id", "seq", "symbol", "row.*").sortWithinPartitions("conv_id", "whole", "seq")
    arrow = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns.items()])

    def edit(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, group in groupby(rows, key=lambda r: r[0]):
            symbols = []
            for row in group:
                if row[3]:
                    break
                symbols.append(row[2])
            edits = cheapest_edits("".join(symbols))
            yield from finish((conv_id, *edited) for edited in _apply(edits, chain([row], group)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*[c.to_pylist() for c in b.columns], strict=True))
        for done in batched(edit(rows), BATCH):
            columns = [pa.array(c, t) for c, t in zip(zip(*done, strict=True), arrow.types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return ordered.mapInArrow(run, ", ".join(f"{name} {dtype}" for name, dtype in columns.items()))


def _apply(edits: Iterator[tuple[str, int]], rows: Iterator[tuple]) -> Iterator[tuple]:
    """Edit, role, text, turn, fault and illegality of every turn, inserted ones included."""
    before = START
    for letter, state in edits:
        role, text, turn, fault, illegal = WANTED[before], "", None, None, False
        if letter != "I":
            _, _, _, _, turn, old, text, fault, illegal = next(rows)
            role = role if letter == "R" else old
        before = state
        yield letter, role, text, turn, fault, illegal


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every conversation with the cheapest edits that make it well formed.

    Takes turns (conv_id, turn, role, text) and returns conv_id, seq, edit, role, text, turn and fault, in the
    order of seq: kept (K), relabelled (R) and inserted (I) turns form the repaired conversation, deleted
    ones (D) stay for the record. Blank turns and repeats always go. Inserted turns are empty and await an
    author. See `marked_turns` for odd values; other columns are ignored, and no turns give no rows. A
    text of any length passes through whole, one at a time.
    """

    def number(edited: Iterable[tuple]) -> Iterator[tuple]:
        for seq, (conv_id, letter, role, text, turn, fault, _) in enumerate(edited, 1):
            yield conv_id, seq, letter, role, text, turn, fault

    columns = {"conv_id": "bigint", "seq": "int", "edit": "string", "role": "string", "text": "string", "turn": "bigint"}
    return _edited(turns, number, {**columns, "fault": "string"})


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conv_id in `conversations`: what is wrong with its turns and how they are repaired.

    gaps counts the numbers missing between its first and last turn; blank, duplicate and truncated count
    first faults, illegal the turns whose role can't follow. cost and audit give the edits of
    `repair_conversations`, and repaired_sha256 covers the repaired turns as role:text, one a line.
    Conversations without turns have zeros and the digest of an empty text.
    """

    def digest(edited: Iterable[tuple]) -> Iterator[tuple]:
        text_hash, audit, cost, between = hashlib.sha256(), [], 0, b""
        counts = dict.fromkeys(["blank", "duplicate", "truncated"], 0)
        wrong = distinct = 0
        low = last = None
        for conv_id, letter, role, text, turn, fault, illegal in edited:
            audit.append(letter)
            cost += {"D": DELETE, "I": INSERT, "K": 0, "R": REROLE}[letter] + CUT_OFF * (fault == "truncated" and letter != "D")
            wrong += illegal
            if fault:
                counts[fault] += 1
            if turn is not None and turn != last:  # turns come in order, so equal ones are neighbours
                low, last, distinct = turn if low is None else low, turn, distinct + 1
            if letter != "D":
                text_hash.update(between + f"{role}:{text}".encode())
                between = b"\n"
        gaps = 0 if last is None else last - low + 1 - distinct
        yield conv_id, gaps, *counts.values(), wrong, cost, "".join(audit), text_hash.hexdigest()

    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    columns = {**dict.fromkeys(["conv_id", *numbers], "bigint"), "audit": "string", "repaired_sha256": "string"}
    report = _edited(turns, digest, columns)
    zeros = {**dict.fromkeys(numbers, 0), "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    ids = conversations.select(F.col("conv_id").cast("bigint").alias("id")).distinct()
    joined = ids.join(report, F.col("id").eqNullSafe(F.col("conv_id")), "left")
    return joined.select(F.col("id").alias("conv_id"), *[F.coalesce(c, F.lit(zeros[c])).alias(c) for c in zeros])
