"""Near-duplicate documents by SimHash fingerprints, matched with vantage-point trees."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from scorelens.llm.common import with_ids, written
from scorelens.llm.components import connected_components

#: The bits of every byte value, lowest first.
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
#: A fingerprint has this many parts, each with a tree of its own.
PARTS, PART_BITS = 4, 16
#: Groups with more pairs than this are searched by a second tree, in steps of as many candidates.
PAIRS = 1 << 22


def fingerprint(text: str, shingle: int = 4, seed: int = 42) -> int:
    """64-bit SimHash: a bit is set if more than half the hashes of the text's word shingles have it.

    A-Z count as lower case, and ASCII white space separates words. Shorter texts are one shingle; texts
    without words have fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts, ends = [0, *(gaps + 1).tolist()], [*gaps.tolist(), len(joined)]
    spans = zip(starts, ends[min(shingle, len(words)) - 1 :])
    hashes = np.fromiter(map(xxh64_intdigest, [joined[a:b] for a, b in spans], repeat(seed)), np.uint64)
    by_byte = hashes.astype("<u8").view(np.uint8).reshape(-1, 8) + 256 * np.arange(8)
    counts = np.bincount(by_byte.ravel(), minlength=2048).reshape(8, 256) @ BITS
    return int.from_bytes(np.packbits(2 * counts.ravel() > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """doc_id and print, the fingerprint's 64 bits as a signed number. Null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            prints = np.array([fingerprint(t.as_py() or "", shingle) for t in rows["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "print"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, print bigint")


@cache
def vantage_tree(radius: int, both: bool = False, leaf_size: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """The leaves where each value of a fingerprint's part has its neighbours, its own leaf first.

    The tree covers all 65,536 values of a part, so it depends on no data. A node splits its values at
    the median distance to a vantage point. By the triangle inequality, neighbours within `radius` of a
    value lie inside if its distance is below the median by more than `radius`, outside if above it;
    only values near the boundary look on both sides. A reached leaf counts if it holds a neighbour. A
    leaf below a value's own is left out, as that leaf's values look into this one, unless `both` is set.

    Returns all leaf numbers, ordered by value, and where those of each value begin.
    """
    own = np.zeros(1 << PART_BITS, np.int64)
    visits: list[np.ndarray] = []

    def split(home: np.ndarray, near: np.ndarray) -> None:
        if len(home) <= leaf_size:
            own[home] = len(visits)
            visits.append(near[(np.bitwise_count(near[:, None] ^ home) <= radius).any(1)])
            return
        far = np.bitwise_count(home ^ home[0]).astype(np.int64)
        near_far = np.bitwise_count(near ^ home[0]).astype(np.int64)
        middle = min(np.sort(far)[(len(far) - 1) // 2], far.max() - 1)
        split(home[far <= middle], near[near_far <= middle + radius])
        split(home[far > middle], near[near_far > middle - radius])

    every = np.random.default_rng(0).permutation(1 << PART_BITS)
    split(every, every)
    value = np.concatenate(visits)
    leaf = np.repeat(np.arange(len(visits)), [len(v) for v in visits])
    if not both:
        value, leaf = value[leaf >= own[value]], leaf[leaf >= own[value]]
    order = np.lexsort((leaf, value))
    return leaf[order], np.searchsorted(value[order], np.arange((1 << PART_BITS) + 1))


def in_leaves(prints: DataFrame, radius: int) -> DataFrame:
    """Every fingerprint once per tree at home in a leaf, and once as a visitor of each leaf near it."""
    leaves, begin = vantage_tree(radius)  # of fixed size, about 5 MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            prints = rows["print"].to_numpy()
            for part in range(PARTS):
                value = (prints >> (PART_BITS * part)) & ((1 << PART_BITS) - 1)
                sizes = begin[value + 1] - begin[value]
                ends = np.cumsum(sizes)
                visited = leaves[np.arange(sizes.sum()) + np.repeat(begin[value] - ends + sizes, sizes)]
                leaf = np.concatenate([leaves[begin[value]], visited]) * PARTS + part
                home = np.arange(len(leaf)) < len(value)
                each = np.concatenate([prints, np.repeat(prints, sizes)])
                yield pa.RecordBatch.from_arrays([pa.array(leaf), pa.array(home), pa.array(each)], ["leaf", "home", "print"])

    return prints.mapInArrow(run, "leaf bigint, home boolean, print bigint")


def leaf_links(home: np.ndarray, visitors: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of a leaf that a chain of near pairs connects: one each at most."""
    close = np.bitwise_count((home[:, None] ^ visitors[None, :]).view(np.uint64)) <= distance
    close &= home[:, None] != visitors[None, :]
    rows, columns = close.any(1), close.any(0)
    close, home, visitors = close[rows][:, columns], home[rows], visitors[columns]
    a, b, before = home, visitors, None
    most = np.iinfo(np.int64).max
    while before is None or (a != before).any():
        before = a
        b = np.minimum(b, np.where(close, a[:, None], most).min(0, initial=most))
        a = np.minimum(a, np.where(close, b[None, :], most).min(1, initial=most))
    return np.concatenate([home, visitors]), np.concatenate([a, b])


def joined(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the given ones connect, one for each fingerprint at most."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[: len(a)], at[len(a) :]
    lowest, before = np.arange(len(nodes)), None
    while before is None or (lowest != before).any():
        before = lowest.copy()
        np.minimum.at(lowest, a, lowest[b])
        np.minimum.at(lowest, b, lowest[a])
        lowest = lowest[lowest]
    return nodes, nodes[lowest]


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def large_leaf_links(home: np.ndarray, visitors: np.ndarray, part: int, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Like `leaf_links` for a large leaf of one part's tree, by a second tree for each other part.

    The fingerprints of a pair also come within a third of `distance` of each other in one of the three
    other parts. There each one at home visits the leaves near its value and meets the visitors that
    belong there, so that pairs are compared that agree almost fully in two parts. Where that leaves more than
    one pair in 64, as in a large group of near copies, all are compared in blocks.
    """
    trees = vantage_tree(distance // (PARTS - 1)), vantage_tree(distance // (PARTS - 1), both=True)
    belongs, (leaves, begin) = trees[0][0][trees[0][1][:-1]], trees[1]
    searches, candidates = [], 0
    for other in set(range(PARTS)) - {part}:
        value, theirs = (prints >> (PART_BITS * other) & ((1 << PART_BITS) - 1) for prints in (home, visitors))
        order = np.argsort(belongs[theirs], kind="stable")
        first = np.searchsorted(belongs[theirs][order], np.arange(belongs.max() + 2))
        sizes = begin[value + 1] - begin[value]
        leaf = leaves[_spans(begin[value], sizes)]
        met = first[leaf + 1] - first[leaf]
        searches.append((np.repeat(home, sizes)[met > 0], first[leaf][met > 0], met[met > 0], visitors[order]))
        candidates += met.sum()
    if 64 * candidates > len(home) * len(visitors):
        side = int(PAIRS**0.5)
        for i in range(0, len(home), side):
            for j in range(0, len(visitors), side):
                yield leaf_links(home[i : i + side], visitors[j : j + side], distance)
        return
    for mine, starts, met, sorted_visitors in searches:
        steps = np.searchsorted(np.cumsum(met), np.arange(PAIRS, met.sum(), PAIRS))
        for some in np.split(np.arange(len(met)), steps):
            a, b = np.repeat(mine[some], met[some]), sorted_visitors[_spans(starts[some], met[some])]
            close = (np.bitwise_count((a ^ b).view(np.uint64)) <= distance) & (a != b)
            yield joined(a[close], b[close])


def near_links(prints: DataFrame, distance: int, block: int = 32768) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all pairs within `distance` bits.

    Two such fingerprints differ by at most distance / 4 bits in one of their four parts, so a tree for
    each part finds them. A leaf with more than `block` rows is cut into blocks, and every pair of its
    blocks is compared on its own, so that no task gets a whole group of copies.
    """
    placed = written(in_leaves(prints, distance // PARTS))
    large = placed.groupBy("leaf").agg(
        F.ceil(F.count_if("home") / block).alias("homes"), F.ceil(F.count_if(~F.col("home")) / block).alias("others")
    ).where("homes > 1 OR others > 1")  # at most one row for each leaf of the trees

    def spot(blocks: str) -> Column:
        return F.array(F.pmod(F.xxhash64("print"), F.col(blocks)))

    def every(blocks: str) -> Column:
        return F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1)

    dealt = (
        placed.join(F.broadcast(large), "leaf", "left")
        .fillna(1, ["homes", "others"])
        .withColumn("x", F.explode(F.when(F.col("home"), spot("homes")).otherwise(every("homes"))))
        .withColumn("y", F.explode(F.when(F.col("home"), every("others")).otherwise(spot("others"))))
        # The last digits of a group tell its tree.
        .select((F.xxhash64("leaf", "x", "y").bitwiseAND(-PARTS) + F.col("leaf") % PARTS).alias("group"), "home", "print")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for rows in batches:
            table = np.rec.fromarrays([rows[c].to_numpy(zero_copy_only=False) for c in ("group", "home", "print")], names="g,h,p")
            table = table if rest is None else np.concatenate([rest, table])
            cuts = np.flatnonzero(table["g"][1:] != table["g"][:-1]) + 1
            done, rest = (np.split(table, cuts)[:-1], table[cuts[-1] :]) if len(cuts) else ([], table)
            yield from links(done)
        yield from links([] if rest is None else [rest])

    def links(groups: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        found = []
        for g in groups:
            home, visitors = g["p"][g["h"]], g["p"][~g["h"]]
            if len(home) * len(visitors) > PAIRS:
                found += large_leaf_links(home, visitors, int(g["g"][0] % PARTS), distance)
            elif len(home) and len(g) > 2:
                found.append(leaf_links(home, visitors, distance))
        if found:
            a, b = (np.concatenate(x) for x in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])

    return dealt.repartition("group").sortWithinPartitions("group").mapInArrow(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Groups of documents (doc_id, text) whose fingerprints are linked by at most `distance` bits.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id reachable over
    links, itself included. Null, empty and wordless texts have fingerprint 0 and are linked like any
    other. Equal fingerprints are matched once, however many documents have them. Rows without doc_id
    are linked too, but name no group: component_id is null where no row of a group has one.
    """
    prints = written(fingerprints(docs, shingle))
    firsts = written(prints.groupBy("print").agg(F.min("doc_id").alias("first")))
    roots = written(connected_components(near_links(firsts.select("print"), distance)).withColumnRenamed("node", "print"))
    lowest = firsts.join(roots, "print").groupBy("root").agg(F.min("first").alias("lowest"))
    named = written(
        firsts.join(roots, "print", "left").join(lowest, "root", "left")
        .select("print", F.coalesce("lowest", "first").alias("component_id"))
    )
    return prints.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One document of each group, that with the smallest doc_id, with all its columns."""
    return with_ids(docs, near_duplicates(docs, shingle, distance).where("doc_id <=> component_id"))
