"""As-of joins and the gains of single plays against a replay of every player's history."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from scorelens.operators.asof import latest_before
from scorelens.plans.gains import rated_plays
from scorelens.schemas import SCORE_LOG

START = dt.datetime(2024, 1, 30)


def test_latest_state_before_each_row(spark):
    day = lambda d: None if d is None else START + dt.timedelta(days=d)
    states = [(1, 0, 10), (1, 1, 11), (1, 90, 12), (2, 5, 20)]
    rows = [(1, 0), (1, 1), (1, 2), (1, 2), (1, 60), (1, 90), (1, 91), (2, 4), (2, 400), (3, 1), (1, None)]
    left = spark.createDataFrame([(k, day(d), d) for k, d in rows], "k int, t timestamp_ntz, d int")
    right = spark.createDataFrame([(k, day(d), v) for k, d, v in states], "k int, t timestamp_ntz, v int")
    got = sorted((r.k, -1 if r.d is None else r.d, r.v) for r in latest_before(left, right, "k", "t", ["v"]).collect())
    before = lambda k, d: max(((s, v) for key, s, v in states if key == k and d is not None and s < d), default=(0, None))[1]
    assert got == sorted(((k, -1 if d is None else d, before(k, d)) for k, d in rows), key=lambda r: r[:2])


def test_gains_equal_a_replay(spark):
    # Made-up plays with ties, repeats, late rows and gaps of months; ratings add up three charts.
    rng = random.Random(7)
    plays = [(rng.randint(1, 4), rng.randint(1, 6), 3, 900000, rng.randint(0, 9), START + dt.timedelta(days=rng.randint(0, 60) * 3))
             for _ in range(400)]
    broken = [(1, 1, 9, 1, 99, START), (1, None, 3, 1, 99, START), (1, 1, 3, 1, 99, None)]
    log = spark.createDataFrame(plays + plays[:50] + broken, SCORE_LOG)

    def rating(rows):
        best = {}
        for _, music, _, _, dx, _ in rows:
            best[music] = max(dx, best.get(music, 0))
        return sum(sorted(best.values())[-3:]), len(best)

    want = set()
    for play in set(plays):
        earlier = [p for p in plays if p[0] == play[0] and p[5] < play[5]]
        total, charts = rating(earlier)
        if charts >= 3:
            want.add((*play, total, rating([*earlier, play])[0] - total))
    got = [tuple(r) for r in rated_plays(log, 3).collect()]
    assert len(got) == len(want) and set(got) == want


def test_plan_has_no_range_join(spark):
    log = spark.createDataFrame([], SCORE_LOG)
    plan = rated_plays(log)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert rated_plays(log).select(F.count("*")).first()[0] == 0
