"""Vector search against all products."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from scorelens.llm.vector_search import Search, largest_products, whole_steps

SCHEMA = "vec_id bigint, embedding array<float>, query_id string, score int"


def test_search_equals_all_products():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 8)) * 60
    spread = np.concatenate([centres[rng.integers(12, size=2500)] + rng.normal(size=(2500, 8)), rng.normal(size=(1500, 8)) * 30])
    vectors = np.floor(np.concatenate([spread, np.tile(centres[0], (1500, 1)), np.zeros((3, 8))]))[rng.permutation(5503)]
    ids = np.arange(len(vectors)) * 3
    for k in (1, 20):
        search = Search(vectors, ids, vectors[::40], ids[::40], k)
        query, row, score = search.run()
        products = vectors[::40] @ vectors.T
        products[np.arange(len(products)), np.arange(0, len(vectors), 40)] = -np.inf
        best = np.argsort(-products, axis=1, kind="stable")[:, :k]
        want = {(i, r, products[i, r]) for i, found in enumerate(best) for r in found}
        assert set(zip(query, row, score, strict=True)) == want


def test_far_pages_are_not_read():
    # Ten tight groups; a query's results lie in its own one, so most products are never computed.
    rng = np.random.default_rng(2)
    vectors = np.floor(np.repeat(np.eye(10) * 1000, 2000, axis=0) + rng.normal(size=(20000, 10)))
    read = []

    class Counted(Search):
        def _scan(self, leaf, group, distance):
            read.append(len(leaf.rows) * len(group))
            super()._scan(leaf, group, distance)

    Counted(vectors, np.arange(20000), vectors[::100], np.arange(0, 20000, 100), 5).run()
    assert sum(read) < 0.2 * 200 * 20000


def test_results_do_not_depend_on_blocks(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in v], "x", 1) for i, v in enumerate(rng.normal(size=(300, 5)))]
    rows += [(300 + i, rows[7][1], "x", 1) for i in range(60)]
    nan, inf = float("nan"), float("inf")
    rows += [(400, None, "x", 1), (420, [1.0, None], "x", 1), (440, [nan] * 5, "x", 1), (460, [inf] * 5, "x", 1),
             (480, [], "x", 1), (500, [9.0], "x", 1), (520, [0.1] * 7, "x", 1), (None, [1.0] * 5, "x", 1)]
    table = spark.createDataFrame(rows, SCHEMA).withColumn("vector", whole_steps(F.col("embedding"), 64))
    queries = table.where("vec_id % 20 = 0").select(F.col("vec_id").alias("query_id"), "vector", "score")

    def usable(vector):
        return vector is not None and all(x is not None and np.isfinite(x) for x in vector)

    whole = {i: [int(np.floor(float(np.float32(x)) * 64)) for x in v] for i, v, *_ in rows if i is not None and usable(v)}
    want = set()
    for q in [i for i in whole if i % 20 == 0]:
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:20], 1)}
    for block in (16384, 70):
        assert set(map(tuple, largest_products(table, queries, 20, block).collect())) == want
    assert largest_products(table, queries.limit(0)).count() == 0
    assert largest_products(table.limit(0), queries).count() == 0
    few = largest_products(table.where("vec_id < 3"), queries.where("query_id = 0"))
    assert few.count() == 2
