"""The filter audit against filters applied one after the other, in every order."""

from __future__ import annotations

import re
from itertools import permutations

import pytest

from scorelens.llm.filter_audit import audit_filters

LABELS = "doc_id bigint, quality int, toxic int, text string"


def apply_filters(docs: list[tuple], labels: list[tuple]) -> set[tuple]:
    good, toxic = ({i for i, *rating in labels if rating[k] == 1} for k in (0, 1))
    fails = []
    for doc_id, text, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        same = [i for i, t, _ in docs if (t or "") == text and None not in (i, doc_id) and i < doc_id]
        fails.append({
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text)), "E": bool(same),
        })
    rows, shapley = [], {}
    for part in {lang or "" for *_, lang in docs}:
        mine = [(i, f) for (i, _, lang), f in zip(docs, fails) if (lang or "") == part]
        for order in permutations("ABCDE"):
            left = mine
            for step, letter in enumerate(order, 1):
                gone, left = [i for i, f in left if f[letter]], [(i, f) for i, f in left if not f[letter]]
                shapley[part, letter] = shapley.get((part, letter), 0) + len(gone)
                rows.append((part, "".join(order), step, len(left), len(gone), sum(f[letter] for _, f in mine) - len(gone),
                             sum(f[letter] and sum(f.values()) == 1 for _, f in mine), *(sum(i in rated for i in gone) for rated in (good, toxic))))
    return {(*r, shapley[r[0], r[1][r[2] - 1]]) for r in rows}


@pytest.fixture(scope="module")
def rows() -> tuple[list[tuple], list[tuple]]:
    """Made-up texts that fail many sets of filters, with copies, nulls and repeated rows, and ratings for some."""
    long = " ".join(f"w{i}" for i in range(200))
    texts = [long, long.upper(), long + " 100%", "a\tb \n" * 120, "A B " * 150 + "|", "short", "a b a b", "Ｓ É é", "", None, " \x0b ", "#"]
    docs = [(i, texts[i * 7 % len(texts)], ["en", "de", None, ""][i % 4]) for i in range(60)]
    docs += [(None, "short", "en"), (None, None, "fr"), (61, long + " only", "en"), *docs[5:9]]
    labels = [(i, i % 2, None if i % 5 else 1) for i in range(0, 60, 3)] + [(99, 1, 1)]
    return docs, labels


def test_audit_equals_applying_the_filters(spark, rows):
    docs, labels = rows
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id bigint, text string, lang string, step int, part string")
    rated = spark.createDataFrame([(*r, "x") for r in labels], LABELS)
    got = [tuple(r) for r in audit_filters(table.repartition(4), rated).collect()]
    assert len(got) == 4 * 120 * 5 and set(got) == apply_filters(docs, labels)
    # Repeated ratings change nothing.
    assert set(map(tuple, audit_filters(table, rated.union(rated)).collect())) == set(got)
    assert audit_filters(table.limit(0), rated).count() == 0
    assert {r.good_lost for r in audit_filters(table, rated.limit(0)).collect()} == {0}
