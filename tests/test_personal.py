"""Suggestions and similar players, judged by other tables and by all pairs."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from scorelens.plans.suggestions import PENALTY, ROUNDS, WEIGHT, chart_factors, personal_chart_suggestions, products, suggest, tastes
from scorelens.schemas import B50


def test_suggestions_follow_similar_players(spark):
    # Made-up scores of two kinds of players: one passes charts 0 to 9, the other 10 to 19, each all but two.
    rng = random.Random(2)
    kinds = {u: [m + 10 * (u % 2) for m in range(10)] for u in range(60)}
    rows = [(u, m, 3, 990000, 1) for u, charts in kinds.items() for m in rng.sample(charts, 8)]
    rows += [(60, m, 3, 990000, 1) for m in range(20)] + [(61, 1, 9, 990000, 1), (62, 0, 3, 5, 1)]
    got = personal_chart_suggestions(spark.createDataFrame(rows, B50), k=2).where(F.col("user_id") < 63).collect()
    assert {r.user_id for r in got} == set(kinds)
    assert sum(r.music_id in kinds[r.user_id] for r in got) == len(got) == 120
    assert personal_chart_suggestions(spark.createDataFrame([], B50)).count() == 0


def test_suggestions_are_not_shuffled(spark):
    # Made-up scores: each of 20 players passes two of 20 charts.
    rows = [(u, (u + m) % 20, 3, 990000, 1) for u in range(20) for m in (0, 1)]
    got = personal_chart_suggestions(spark.createDataFrame(rows, B50), k=5)
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert got.count() == 100 and "MapInArrow" in plan and "Join" not in plan


@pytest.mark.parametrize(("n", "k"), [(12, 20), (300, 150), (5000, 150), (5000, 3)])
def test_best_charts_are_those_of_a_full_sort(n, k):
    rng = np.random.default_rng(4)
    known = products(rng.standard_normal((n, 8)))
    passed = [np.sort(rng.choice(n, size, replace=False)) for size in rng.integers(1, 12, 21)]
    sizes, charts, total = np.array([len(p) for p in passed]), np.concatenate(passed), known.sum(axis=1)
    scores = tastes(sizes, charts, known, total) @ known[:8]
    for row, own, got in zip(scores, passed, suggest(sizes, charts, known, total, k), strict=True):
        row[own] = -np.inf
        assert len(set(got)) == len(got) == min(k, n - len(own)) and not set(got) & set(own)
        assert np.allclose(row[got], np.sort(row)[::-1][: len(got)], atol=1e-4)


def test_factors_are_those_of_a_fit_in_one_place(spark):
    # Made-up passes of 50 players, dealt to several tasks.
    rng = np.random.default_rng(3)
    passed = rng.random((50, 12)) < 0.4
    passed[:, 0] = True
    rows = [(u, np.flatnonzero(row).tolist()) for u, row in enumerate(passed)]
    got = chart_factors(spark.createDataFrame(rows, "user_id bigint, charts array<int>").repartition(5), 12)

    def fit(passed, known):
        return np.array([
            np.linalg.solve(known.T @ known + WEIGHT * known[p].T @ known[p] + PENALTY * p.sum() * np.eye(8), (1 + WEIGHT) * known[p].sum(axis=0))
            for p in passed
        ])

    want = np.random.default_rng(1).standard_normal((12, 8))
    want /= np.linalg.norm(want, axis=1, keepdims=True)
    for _ in range(ROUNDS):
        want = fit(passed.T, fit(passed, want))
    assert np.allclose(got, want, rtol=1e-5, atol=1e-7)
