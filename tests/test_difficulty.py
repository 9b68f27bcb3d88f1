"""Fitted chart difficulties equal the joint minimum found by Newton's method over all skills and difficulties."""

from __future__ import annotations

import os

import numpy as np
import pytest

from scorelens import queries
from scorelens.plans.difficulty import fitted_chart_difficulty
from scorelens.schemas import SCORE_LOG


def _joint_difficulties(rows, n_players, n_charts):
    """Newton's method on the whole problem at once, for few players and charts."""
    x = np.zeros(n_players + n_charts)
    for _ in range(50):
        gradient, hessian = x.copy(), np.eye(len(x))
        for player, chart, passed in rows:
            i, j = player, n_players + chart
            chance = 1 / (1 + np.exp(x[j] - x[i]))
            gradient[[i, j]] += np.array([1, -1]) * (chance - passed)
            hessian[np.ix_([i, j], [i, j])] += chance * (1 - chance) * np.array([[1, -1], [-1, 1]])
        x -= np.linalg.solve(hessian, gradient)
    return x[n_players:]


def test_equals_joint_minimum(spark):
    random = np.random.default_rng(5)
    rows = [(p, c, int(random.random() < 0.3 + 0.05 * p)) for p in range(12) for c in range(6) for _ in range(random.integers(0, 5))]
    rows += [(12, 0, 1)] * 40  # one player who only ever plays, and passes, one chart
    log = [(p, 100 + c, 3, 980000 if passed else 900000, None, None) for p, c, passed in rows]
    log += [(1, 100, 9, 980000, 1, None), (1, 100, 3, -5, 1, None), (1, None, 3, 980000, 1, None)]  # unusable
    got = {r.music_id - 100: r for r in fitted_chart_difficulty(spark.createDataFrame(log, SCORE_LOG)).collect()}
    want = np.exp(-_joint_difficulties(rows, 13, 6))
    assert sorted(got) == list(range(6))
    for chart, row in got.items():
        assert row.pass_odds == pytest.approx(want[chart], rel=1e-4)
        assert (row.plays, row.passes) == (sum(c == chart for _, c, _ in rows), sum(p for _, c, p in rows if c == chart))


def test_empty_log_has_no_charts(spark):
    assert fitted_chart_difficulty(spark.createDataFrame([], SCORE_LOG)).count() == 0


def test_real_tables(spark, tables_root):
    out = queries.fitted_chart_difficulty(spark, os.path.join(tables_root, "sf0.01")).toPandas()
    assert len(out) and (out["pass_odds"] > 0).all() and not out.duplicated(["music_id", "level"]).any()
