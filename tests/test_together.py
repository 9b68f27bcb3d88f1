"""Charts that the same players pass, against a count of all pairs."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import permutations

import pytest

from scorelens.plans import together
from scorelens.schemas import B50


@pytest.mark.parametrize("counters", [1 << 25, 100])
def test_pairs_against_a_plain_count(spark, monkeypatch, counters):
    # Made-up scores, some twice, of charts with unusual levels; one player passes every chart.
    monkeypatch.setattr(together, "COUNTERS", counters)
    monkeypatch.setattr(together, "STEP", 50)
    rng = random.Random(5)
    charts = [(m, level) for m in (-3, 1, 2, 70000) for level in (-1, 0, 5, 9)]
    passes = {u: rng.sample(charts, 16 if u == 0 else 4) for u in range(40)}
    rows = [(u, *c, 970000, 1) for u, mine in passes.items() for c in mine + mine[:1]]
    rows += [(u, *rng.choice(charts), 969999, 1) for u in range(60)] + [(1, None, 3, 980000, 1), (1, 3, None, 980000, 1), (99, 8, 3, 980000, 1)]
    common, passing = defaultdict(int), defaultdict(int)
    for mine in passes.values():
        for chart in mine:
            passing[chart] += 1
        for pair in permutations(mine, 2):
            common[pair] += 1
    want = []
    for one in charts:
        near = sorted((-common[one, o] / (passing[one] + passing[o] - common[one, o]), o) for o in charts if common[one, o])
        want += [(*one, rank, *o, common[one, o], -s) for rank, (s, o) in enumerate(near[:7], 1)]
    got = together.charts_passed_together(spark.createDataFrame(rows, B50).repartition(3), k=7)
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


def test_pairs_are_counted_and_ranked_inside_tasks(spark):
    # Made-up scores: two players pass the same three charts.
    rows = [(u, m, 3, 980000, 1) for u in (1, 2) for m in (1, 2, 3)]
    got = together.charts_passed_together(spark.createDataFrame(rows, B50))
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert got.count() == 6 and not any(step in plan for step in ("Join", "Window", "Generate"))
    assert together.charts_passed_together(spark.createDataFrame([], B50)).count() == 0
