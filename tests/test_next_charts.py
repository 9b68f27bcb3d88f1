"""Each player's next unpassed charts on the hand-worked tables."""

from __future__ import annotations

from scorelens.plans import recommend
from tests import fixtures


def test_next_charts_skip_what_the_player_passed(spark):
    t = fixtures.tables(spark)
    rows = recommend.next_charts_for_each_player(t["players"], t["b50"], t["musics"]).collect()
    got = {}
    for r in rows:
        got.setdefault(r.user_id, []).append((r.rank, r.list_rank, r.music_id, r.level))
    # Band 13000 (target 262), easiest first: song 10000 (12.0), 100 (12.5), 10200 (12.6).
    # Player 1 passes all three, player 2 only song 100, player 3 none.
    assert 1 not in got
    assert sorted(got[2]) == [(1, 1, 10000, 2), (2, 3, 10200, 3)]
    assert sorted(got[3]) == [(1, 1, 10000, 2), (2, 2, 100, 3), (3, 3, 10200, 3)]


def test_next_charts_keep_n(spark):
    t = fixtures.tables(spark)
    rows = recommend.next_charts_for_each_player(t["players"], t["b50"], t["musics"], n=1).collect()
    assert rows and all(r.rank == 1 for r in rows)
    assert len({r.user_id for r in rows}) == len(rows)


def test_lists_are_joined_after_the_last_shuffle(spark):
    t = fixtures.tables(spark)
    rows = recommend.next_charts_for_each_player(t["players"], t["b50"], t["musics"])
    joins = [line for line in rows._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join " in line]
    assert "strategy=broadcast" in joins[0] and "LeftOuter" in joins[1]
