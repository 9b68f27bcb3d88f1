"""Exact, near and passage deduplication against brute force."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash

from scorelens.llm import exact_dedup, repeats, simhash
from scorelens.llm.common import shared_folder
from scorelens.llm.components import connected_components


def test_exact_duplicates_keep_the_longest_original(docs, texts):
    groups: dict[str, list] = {}
    for i, t in texts.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    want = {i: (min(g)[1], len(g), i == min(g)[1]) for g in groups.values() for _, i in g}
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.deduplicate(docs).collect()}
    assert got == want
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns and left.count() == len(groups)


def test_buckets_change_nothing(spark, docs):
    tables = spark.catalog.listTables()
    few, many = (set(map(tuple, exact_dedup.deduplicate(docs, n).collect())) for n in (1, 40))
    assert few == many and spark.catalog.listTables() == tables


def test_a_later_batch_loses_to_the_index(spark, docs):
    place = shared_folder(spark)
    index = exact_dedup.DigestIndex(spark, f"seen_{place[-32:]}", place)
    first = index.add(docs.where("doc_id < 10")).where("kept").count()
    later = index.add(docs.selectExpr("doc_id + 1000 AS doc_id", "text").where("doc_id < 1012"))
    assert {r.doc_id for r in later.where("kept").collect()} == {1010, 1011}
    assert first == 10 and spark.table(index.table).count() == 12


def slow_fingerprint(text: str) -> int:
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)) if w]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 4]).encode(), 42) for k in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(docs, texts):
    prints = {i: slow_fingerprint(t or "") for i, t in texts.items()}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (prints[i], group[i]) for i in prints}


def test_near_links_reach_every_pair_in_blocks(spark):
    rng = np.random.default_rng(3)
    centre = rng.integers(0, 2**63, 40)
    flips = [int(c) ^ sum(1 << int(b) for b in rng.choice(63, rng.integers(0, 5))) for c in centre for _ in range(12)]
    prints = sorted(set(flips) | {int(centre[0]) ^ (1 << b) for b in range(60)})
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "print bigint"), 4, block=8)
    got = {r.node: r.root for r in connected_components(links).collect()}
    near = {p: [q for q in prints if (p ^ q).bit_count() <= 4] for p in prints}
    root = {p: p for p in prints}
    while (new := {p: min(root[q] for q in near[p]) for p in prints}) != root:
        root = new
    assert {p: got.get(p, p) for p in prints} == root


@pytest.mark.parametrize("copies", [0, 1500])
def test_a_second_tree_connects_the_same_pairs(monkeypatch, copies):
    """Large leaves, with and without a large group of near copies, against all pairs."""
    monkeypatch.setattr(simhash, "PAIRS", 1 << 16)
    rng = np.random.default_rng(5)
    home, visitors = (rng.integers(-(2**63), 2**63 - 1, n) & ~0xFFFF for n in (2000, 3000))
    flips = np.zeros(1000, np.int64)
    for _ in range(5):
        flips ^= np.int64(1) << rng.integers(0, 63, 1000)
    visitors[:1000] = home[:1000] ^ flips
    visitors[1000 : 1000 + copies] = home[0] ^ (np.int64(1) << rng.integers(0, 63, copies))
    near = np.bitwise_count((home[:, None] ^ visitors).view(np.uint64)) <= 4
    want, got = {p: p for p in [*home.tolist(), *visitors.tolist()]}, {}

    def root(of: dict, p: int) -> int:
        while of.setdefault(p, p) != p:
            p = of[p]
        return p

    for i, j in np.argwhere(near):
        want[root(want, int(home[i]))] = root(want, int(visitors[j]))
    for a, b in simhash.large_leaf_links(home, visitors, 0, 4):
        for x, y in zip(a.tolist(), b.tolist(), strict=True):
            got[root(got, x)] = root(got, y)
    groups = [{}, {}]
    for p in list(want):
        for of, members in zip((want, got), groups, strict=True):
            members.setdefault(root(of, p), set()).add(p)
    assert sorted(map(sorted, groups[0].values())) == sorted(map(sorted, groups[1].values()))


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(50)] + [(100, 101), (7, 7)], "a bigint, b bigint")
    got = {r.node: r.root for r in connected_components(edges).collect()}
    assert got == {**{k: 0 for k in range(51)}, 100: 100, 101: 100}


@pytest.mark.parametrize("group", [20_000, 2])
def test_repeated_passages_match_a_scan_of_all_windows(docs, texts, group):
    seen: set[bytes] = set()
    want = {}
    for i, t in sorted(texts.items()):
        text = (t or "").encode()
        gone = np.zeros(len(text), bool)
        windows = [text[k : k + 50] for k in range(len(text) - 49)]
        for k, window in enumerate(windows):
            gone[k : k + 50] |= window in seen
        seen.update(windows)
        want[i] = (len(text), np.frombuffer(text, np.uint8)[~gone].tobytes())
    got = {r.doc_id: (r.n_bytes, bytes(r.kept)) for r in repeats.cut_repeats(docs, group=group).collect()}
    assert got == want


@pytest.mark.parametrize("room", [1, 3000, 1 << 20])
def test_sorted_pieces_give_the_repeats_whatever_room_they_get(spark, room):
    # Made-up pieces over two letters, so that many windows agree in their first digits only.
    rng = np.random.default_rng(8)
    rows = [(int(rng.integers(3)), int(rng.integers(6)), 1000 * k, bytes(rng.choice([97, 98], rng.integers(12, 40), p=[0.9, 0.1]).tolist()), False)
            for k in range(250)]
    pieces = spark.createDataFrame(rows, "digit bigint, doc_id bigint, start bigint, piece binary, dealt boolean")
    places = {(digit, doc, start + at, piece[at : at + 12]) for digit, doc, start, piece, _ in rows for at in range(len(piece) - 11)}
    first = {}
    for digit, doc, _, window in places:
        first[digit, window] = min(doc, first.get((digit, window), doc))
    want = {(doc, at + k) for digit, doc, at, window in places if first[digit, window] < doc for k in range(12)}
    spans = repeats.repeated_spans(pieces, 12, room).collect()
    assert {(r.doc_id, k) for r in spans for k in range(r.start, r.end)} == want and want


def test_long_runs_of_one_character(spark):
    docs = spark.createDataFrame([(1, "y" + "x" * 200_000), (2, "x" * 300_000 + "z")], "doc_id bigint, text string")
    assert {r.doc_id: bytes(r.kept) for r in repeats.cut_repeats(docs).collect()} == {1: b"y" + b"x" * 200_000, 2: b"z"}


def test_rows_without_or_with_repeated_ids(odd_docs):
    def left(df):
        return sorted((r.doc_id or 0, r.text or "") for r in df.collect())

    prose = odd_docs.first().text
    for drop in (exact_dedup.drop_copies, simhash.drop_near_duplicates):
        got = left(drop(odd_docs))
        assert [r for r in got if r[0]] == [(1, prose), (1, prose), (4, "other")]
        assert (0, "") in got and (0, "mail a@b.example") in got
    kept = sorted((r.doc_id or 0, len(r.kept)) for r in repeats.cut_repeats(odd_docs).collect())
    assert kept == [(0, 0), (0, 16), (0, len(prose)), (1, len(prose)), (1, len(prose)), (2, 0), (4, 5)]


def test_empty_tables(no_docs):
    assert exact_dedup.deduplicate(no_docs).count() == 0
    assert simhash.near_duplicates(no_docs).count() == 0
    assert repeats.repeats_report(no_docs).count() == 0
