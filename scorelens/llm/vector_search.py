"""Exact search for the vectors with the largest inner products, by M-trees over blocks of the vectors."""

from __future__ import annotations

import heapq
from collections import defaultdict
from dataclasses import dataclass, field
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors and queries that one task holds at a time; results don't depend on it.
BLOCK = 16384
#: Most vectors in a leaf of a tree, unless they are equal, and most children of another node.
PAGE, FANOUT = 512, 64
LARGEST = float(np.finfo(np.float64).max)


@dataclass
class Node:
    """A page of the tree: a ball around `pivot` that holds all vectors below it.

    For its entries, which are vectors or child nodes, it keeps their distance from the pivot. Those of a
    leaf are sorted by that distance.
    """

    pivot: np.ndarray
    radius: float
    longest: float  # squared length of the longest vector below
    distances: np.ndarray
    rows: np.ndarray
    children: list[Node] = field(default_factory=list)


def build_tree(vectors: np.ndarray, rows: np.ndarray, pivot: np.ndarray) -> Node:
    """An M-tree over the given rows of `vectors`; each level deals its rows to the nearest of some of them."""
    far = np.linalg.norm(vectors[rows] - pivot, axis=1)
    longest = (vectors[rows] ** 2).sum(1).max()
    # Equal vectors can't be told apart by distance; they share a leaf of any size.
    if len(rows) <= PAGE or (vectors[rows] == vectors[rows[0]]).all():
        order = np.argsort(far, kind="stable")
        return Node(pivot, far.max(), longest, far[order], rows[order])
    count = min(FANOUT, ceil(2 * len(rows) / PAGE))
    sample = vectors[rows[np.linspace(0, len(rows) - 1, count).astype(int)]]
    # A frequent vector may fill the sample; the farthest vectors from it and from the pivot differ from it.
    others = [rows[far.argmax()], rows[np.linalg.norm(vectors[rows] - sample[0], axis=1).argmax()]]
    pivots = np.unique(np.concatenate([sample, vectors[others]]), axis=0)
    nearest = np.argmax(vectors[rows] @ pivots.T - (pivots**2).sum(1) / 2, axis=1)
    children = [build_tree(vectors, rows[nearest == i], pivots[i]) for i in np.unique(nearest)]
    return Node(pivot, far.max(), longest, np.array([np.linalg.norm(c.pivot - pivot) for c in children]), rows[:0], children)


def most(squared: np.ndarray, longest: float | np.ndarray, gap: np.ndarray) -> np.ndarray:
    """The largest inner product of vectors of these squared lengths that are at least `gap` apart."""
    return (squared + longest - np.maximum(gap, 0) ** 2) / 2


class Search:
    """The `k` rows with the largest inner products for each of many queries, ties to the smaller row.

    Every query follows its own best-first order; those that reach the same page at the same time share
    one matrix product. A row whose id is the query's own is left out.
    """

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int):
        self.vectors, self.ids, self.queries, self.query_ids, self.k = vectors, ids, queries, query_ids, k
        self.squared = (queries**2).sum(1)
        # A product and its row in one number, larger for a smaller row.
        self.bits = len(vectors).bit_length()
        self.none = np.iinfo(np.int64).min
        self.top = np.full((len(queries), k), self.none)
        self.bar = np.full(len(queries), -np.inf)  # product that a row must reach to matter

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, row and product of every result."""
        root = build_tree(self.vectors, np.arange(len(self.vectors)), self.vectors[0])
        far = np.linalg.norm(self.queries - root.pivot, axis=1)
        heaps = [[(-np.inf, 0, distance, root)] for distance in far.tolist()]
        ties = 0
        while heaps:
            visits = defaultdict(list)
            for query, heap in enumerate(heaps):
                # Products are whole numbers, so half of one covers what rounding does to a bound.
                if heap and -heap[0][0] + 0.5 >= self.bar[query]:
                    _, _, distance, node = heapq.heappop(heap)
                    visits[id(node)].append((query, distance, node))
            if not visits:
                break
            for visit in visits.values():
                node = visit[0][2]
                group, distance = np.array([v[0] for v in visit]), np.array([v[1] for v in visit])
                if not node.children:
                    self._scan(node, group, distance)
                    continue
                for child, i, bound, away in self._open(node, group, distance):
                    for query, b, d in zip(group[i].tolist(), bound.tolist(), away.tolist(), strict=True):
                        ties += 1
                        heapq.heappush(heaps[query], (-b, ties, d, child))
        query, place = np.nonzero(self.top > self.none)
        found = self.top[query, place]
        return query, (1 << self.bits) - 1 - (found & ((1 << self.bits) - 1)), found >> self.bits

    def _open(self, node: Node, group: np.ndarray, distance: np.ndarray):
        """Children that may hold results: child, which queries of the group, their bounds and distances."""
        for child, apart in zip(node.children, node.distances, strict=True):
            # The stored distance between the pivots bounds the product before the child's own is computed.
            bound = most(self.squared[group], child.longest, np.abs(distance - apart) - child.radius)
            i = np.flatnonzero(bound + 0.5 >= self.bar[group])
            if len(i):
                away = np.linalg.norm(self.queries[group[i]] - child.pivot, axis=1)
                yield child, i, most(self.squared[group[i]], child.longest, away - child.radius), away

    def _scan(self, leaf: Node, group: np.ndarray, distance: np.ndarray) -> None:
        """Take the leaf's rows into account for a group of queries."""
        # A row at another distance from the pivot than the query, by more than this, is too far from it.
        width = np.sqrt(np.maximum(self.squared[group] + leaf.longest - 2 * (self.bar[group] - 0.5), 0)) + 1e-6
        start, end = np.searchsorted(leaf.distances, [(distance - width).min(), (distance + width).max()])
        rows = leaf.rows[start:end]
        if not len(rows):
            return
        product = self.queries[group] @ self.vectors[rows].T
        product[self.ids[rows] == self.query_ids[group][:, None]] = -np.inf
        better = product.max(axis=1) >= self.bar[group]
        group, product = group[better], product[better]
        mine = product == -np.inf
        product[mine] = 0
        found = (product.astype(np.int64) << self.bits) + ((1 << self.bits) - 1 - rows)
        found[mine] = self.none
        both = np.concatenate([self.top[group], found], axis=1)
        self.top[group] = kept = np.partition(both, -self.k, axis=1)[:, -self.k :]
        least = kept.min(axis=1)
        self.bar[group] = np.where(least == self.none, -np.inf, least >> self.bits)


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled with zeros."""
    lengths = np.array([len(v) for v in column], int)
    rows = np.zeros((len(column), width))
    rows[np.arange(width) < lengths[:, None]] = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in column.chunks])
    return rows


def search_block(vectors: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """query_id, vec_id and score of the best `k` of one block's vectors for each query of another."""
    if not len(vectors) or not len(queries):
        return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
    vectors = vectors.sort_by("vec_id")
    ids, query_ids = vectors["vec_id"].to_numpy(), queries["query_id"].to_numpy()
    width = max(len(v) for column in (vectors["vector"], queries["vector"]) for v in column)
    found = Search(_matrix(vectors["vector"], width), ids, _matrix(queries["vector"], width), query_ids, k).run()
    return pa.table({"query_id": query_ids[found[0]], "vec_id": ids[found[1]], "score": found[2]})


def whole_steps(embedding: Column, steps: int) -> Column:
    """An embedding in whole steps of 1/steps, rounded down; null if it is or holds null, NaN or infinity."""
    finite = F.forall(embedding, lambda x: F.coalesce(F.abs(x.cast("double")) <= LARGEST, F.lit(False)))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * steps).cast("double")))


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 20, block: int = BLOCK) -> DataFrame:
    """The `k` vectors with the largest inner product for each query: query_id, rank, vec_id and score.

    Takes vectors (vec_id, vector) and queries (query_id, vector) of whole numbers; products must stay
    below 2**48. Ties go to the smaller vec_id, and vectors with the query's own id are left out. Rows with a
    null id or vector take no part, vectors of unequal length are compared as if filled up with zeros,
    and other columns are ignored. A query with fewer than `k` candidates gets all of them.

    Both sides are dealt into blocks by their ids, and each pair of blocks is searched by a task of its own
    with an M-tree over its vectors, so no task's memory grows with the tables.
    """
    sides = []
    for name, rows, id_ in (("vectors", vectors, "vec_id"), ("queries", queries, "query_id")):
        rows = rows.select(F.col(id_).cast("bigint").alias(id_), "vector").where(f"{id_} IS NOT NULL AND vector IS NOT NULL")
        blocks = max(1, ceil(rows.count() / block))
        sides.append((name, blocks, rows.withColumn(name, F.pmod(F.xxhash64(id_), F.lit(blocks)).cast("int"))))
    (_, vector_blocks, left), (_, query_blocks, right) = sides
    left = left.withColumn("queries", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    right = right.withColumn("vectors", F.explode(F.sequence(F.lit(0), F.lit(vector_blocks - 1))))
    pairs = left.groupBy("vectors", "queries").cogroup(right.groupBy("vectors", "queries"))
    found = pairs.applyInArrow(lambda v, q: search_block(v, q, k), "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
