"""Conversation repair against a shortest-path search over all edits."""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import defaultdict

import pytest

from scorelens.llm.chat_repair import cheapest_edits, repair_conversations, repair_report

SCHEMA = "conv_id bigint, turn int, role string, text string, edit int, cost string"


def search(turns: list[tuple[str, str]], faults: list[str | None]) -> tuple[int, str, list[tuple[str, str]]]:
    """Cost, letters and result of the cheapest, then ASCII-least edits, found turn by turn."""
    heap = [(0, "", 0, ())]
    seen = set()
    while heap:
        cost, audit, i, kept = heapq.heappop(heap)
        roles = "".join(r[:1] or " " for r, _ in kept)
        body = roles.removeprefix("s")
        if body != ("ua" * len(body))[: len(body)]:
            continue
        if i == len(turns) and len(body) % 2 == 0 and (body or not roles):
            return cost, audit, list(kept)
        state = (i, roles[-1:])
        if state in seen:
            continue
        seen.add(state)
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 2, audit + "I", i, (*kept, (role, ""))))
        if i < len(turns):
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, kept))
            if faults[i] in (None, "truncated"):
                extra = faults[i] == "truncated"
                role, text = turns[i]
                heapq.heappush(heap, (cost + extra, audit + "K", i + 1, (*kept, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 2 + extra, audit + "R", i + 1, (*kept, (new, text))))
    raise AssertionError


def expected(turns: list[tuple]) -> tuple:
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))
    rows, faults = [(r or "", t or "") for _, r, t in turns], []
    for i, row in enumerate(rows):
        text = row[1].strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not text else "duplicate" if row in rows[:i] else None if text[-1] in ".!?" else "truncated")
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, kept = search(rows, faults)
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest


@pytest.fixture(scope="module")
def turns() -> dict[int, list[tuple]]:
    """Made-up conversations with damaged, null, repeated and unordered turns, and one of 60 questions."""
    rng = random.Random(3)
    texts = ["Yes.", "No!", "Why", "Why?", "", " \n", "é\t", "　", "x" * 500 + "."]
    some = {
        c: [(rng.choice([None, *range(9)]), rng.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None]),
             rng.choice([*texts, None])) for _ in range(rng.randint(1, 9))]
        for c in range(250)
    }
    some[900] = [(i, "user", f"{i}.") for i in range(60)]
    some[901] = [(0, "system", "Be brief.")]
    return some


def test_reports_equal_a_search_over_all_edits(spark, turns):
    rows = [(c, *t, 1, "x") for c, several in turns.items() for t in several]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    ids = spark.createDataFrame([(c,) for c in [*turns, 902]], "conv_id bigint")
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(table, ids).collect()}
    assert got.pop(902) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert got == {c: expected(several) for c, several in turns.items()}


def test_long_runs_equal_single_steps():
    rng = random.Random(4)
    for _ in range(60):
        symbols = "".join(rng.choice("suaoxSUAO") * rng.choice([1, 2, 13]) for _ in range(rng.randint(0, 5)))
        turns = [({"s": "system", "u": "user", "a": "assistant"}.get(c.lower(), "tool"), "") for c in symbols]
        faults = ["blank" if c == "x" else "truncated" if c.isupper() else None for c in symbols]
        assert "".join(letter for letter, _ in cheapest_edits(symbols)) == search(turns, faults)[1], symbols


def test_repaired_turns_are_whole_and_in_order(spark):
    # Made-up turns: the answer to the first question is lost, and the last one is labelled as a question.
    rows = [(1, 1, "user", "Hi?"), (1, 3, "user", "Well?"), (1, 4, "user", "Yes."), (None, None, None, None)]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    got = sorted((r.conv_id or 0, *tuple(r)[1:]) for r in repair_conversations(table).collect())
    assert got == [
        (0, 1, "D", "", "", None, "blank"),
        (1, 1, "K", "user", "Hi?", 1, None), (1, 2, "I", "assistant", "", None, None),
        (1, 3, "K", "user", "Well?", 3, None), (1, 4, "R", "assistant", "Yes.", 4, None),
    ]
    assert repair_conversations(table.limit(0)).count() == 0
    assert repair_report(table.limit(0), table.limit(0)).count() == 0
