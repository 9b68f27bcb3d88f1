"""Band reach of charts and distance to the next band on the hand-worked tables."""

from __future__ import annotations

from scorelens.plans import recommend
from scorelens.schemas import B50
from tests import fixtures


def test_band_gap_to_next(spark):
    t = fixtures.tables(spark)
    # A repeated row and a row with a null score rating for player 1.
    extra = spark.createDataFrame([(1, 100, 3, 970000, 262), (1, 400, 3, 990000, None)], B50)
    rows = recommend.band_gap_to_next(t["players"], t["b50"].unionByName(extra)).collect()
    got = {r.user_id: r for r in rows}
    assert set(got) == {1, 2, 3, 4, 5, 6, 7}
    one = got[1]
    # Rating 13000: the next band 13100 ends at 13200, so its target is 264.
    assert (one.band, one.next_target, one.charts, one.ready_charts) == (13000, 264, 5, 3)
    # Only song 100 (best 262) falls short, by 2; the null-rated chart stays out of the mean.
    assert one.mean_shortfall == 0.5
    # Rating 999: band 900, next band 1000 ends at 1200, target 24; no scores.
    six = got[6]
    assert (six.band, six.next_target, six.charts, six.ready_charts, six.mean_shortfall) == (900, 24, 0, 0, None)
    # Rating 16500 sits above the standard sweep; its next band is still computed.
    assert (got[7].band, got[7].next_target) == (16500, 334)


def test_chart_reach_band(spark):
    t = fixtures.tables(spark)
    rows = recommend.chart_reach_band(t["players"], t["b50"]).collect()
    got = {(r.music_id, r.level): (r.bands, r.reach_band, r.score_rows, r.passed_rows) for r in rows}
    # Song 100: players 1-3 sit in bands 12900 and 13000 (target 262), player 4 in 13100; in band
    # 12900 players 1 and 2 pass and player 3 misses 97% by one.
    assert got[(100, 3)] == (3, 12900, 3, 2)
    # Song 400 is never passed.
    assert got[(400, 3)] == (2, None, None, None)
