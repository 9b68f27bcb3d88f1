"""Sessions at their edges, and those of an account that never rests."""

from __future__ import annotations

import datetime as dt

from scorelens.plans.sessions import play_sessions
from scorelens.schemas import SCORE_LOG


def _log(spark, plays):
    """Made-up plays of song 1 or 2 from (user, minutes after midnight, song, achievement)."""
    start = dt.datetime(2024, 3, 10)
    rows = [(u, song, 3, a, 200, start + dt.timedelta(minutes=m)) for u, m, song, a in plays]
    return spark.createDataFrame(rows, SCORE_LOG)


def test_a_break_of_an_hour_starts_a_session(spark):
    # Player 1 pauses for 59 minutes, then for exactly an hour; the row before midnight arrives last.
    plays = [(1, 5, 1, 970000), (1, 64, 2, 1), (1, 124, 2, 1), (1, 124, 2, 1), (2, 70, 1, 1), (2, 10, 1, 1), (1, -50, 1, 2)]
    got = {(r.user_id, str(r.session_start), str(r.session_end)): tuple(r)[3:] for r in play_sessions(_log(spark, plays)).collect()}
    assert got == {
        (1, "2024-03-09 23:10:00", "2024-03-10 01:04:00"): (3, 2, 1),
        (1, "2024-03-10 02:04:00", "2024-03-10 02:04:00"): (1, 1, 0),
        (2, "2024-03-10 00:10:00", "2024-03-10 00:10:00"): (1, 1, 0),
        (2, "2024-03-10 01:10:00", "2024-03-10 01:10:00"): (1, 1, 0),
    }


def test_a_late_play_joins_two_sessions(spark):
    plays = [(1, 0, 1, 1), (1, 90, 1, 1)]
    assert play_sessions(_log(spark, plays)).count() == 2
    assert [r.plays for r in play_sessions(_log(spark, [*plays, (1, 45, 1, 1)])).collect()] == [3]


def test_an_account_that_never_rests_has_one_session(spark):
    plays = [(7, 20 * i, 1 + i % 2, 970000) for i in range(150)]
    assert [tuple(r)[3:] for r in play_sessions(_log(spark, plays)).collect()] == [(150, 2, 150)]
