"""Visits to the arcade: single plays grouped into sessions by the breaks between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelens.plans.plays import usable_plays
from scorelens.plans.recommend import CHART_KEY, PASS_ACHIEVEMENT
from scorelens.schemas import SCORE_LOG

# A break of this length or more starts a new session.
BREAK = "60 minutes"


def play_sessions(log: DataFrame, pause: str = BREAK) -> DataFrame:
    """Per player and session: first and last play, plays, distinct charts and passes.

    Repeated uploads of a play count once, and late rows belong where their
    time puts them.  Plays within one slot as long as a break can't have one
    between them, so each slot sends only its first and last time to the
    session window.  A shared account that never rests is thus one row per
    slot there, and its plays are counted per slot and chart by many tasks.
    """
    plays = usable_plays(log, "play_time").select(*SCORE_LOG.fieldNames(), F.window("play_time", pause)["start"].alias("slot"))
    slot = ["user_id", "slot"]
    # One shuffle serves both the removal of repeats and the counts per chart.
    charts = plays.repartition(*slot, *CHART_KEY).distinct().groupBy(*slot, *CHART_KEY).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(F.col("achievement") >= PASS_ACHIEVEMENT).alias("passes"),
        F.min("play_time").alias("first"),
        F.max("play_time").alias("last"),
    )
    edges = charts.groupBy(*slot).agg(F.min("first").alias("first"), F.max("last").alias("last")).select(
        *slot, F.explode(F.array("first", "last")).alias("play_time")
    )
    # Session windows that just touch are one, but a break of exactly this length ends a session.
    sessions = edges.groupBy("user_id", F.session_window("play_time", f"{pause} -1 microseconds")).agg(
        F.min("play_time").alias("session_start"), F.max("play_time").alias("session_end"), F.collect_set("slot").alias("slots")
    )
    session = ["user_id", "session_start", "session_end"]
    placed = charts.join(sessions.select(*session, F.explode("slots").alias("slot")), slot)
    per_chart = placed.groupBy(*session, *CHART_KEY).agg(F.sum("plays").alias("plays"), F.sum("passes").alias("passes"))
    return per_chart.groupBy(*session).agg(
        F.sum("plays").alias("plays"), F.count(F.lit(1)).alias("charts"), F.sum("passes").alias("passes")
    )
