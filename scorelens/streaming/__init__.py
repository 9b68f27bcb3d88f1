"""Structured Streaming versions of the analyses that must stay current as rows arrive.

Every micro-batch is reduced to a summary in a folder of its own, named by its
batch id, so a batch replayed after a failure overwrites its own output and
nothing is lost or counted twice.  Results are aggregations over summaries.
"""

from scorelens.streaming.jobs import (
    StreamRun,
    chart_pass_stats_stream,
    play_totals_stream,
    player_ratings_stream,
    players_by_region_stream,
    popular_ranking_stream,
    rating_histogram_stream,
    region_mismatch_stream,
)

__all__ = [
    "StreamRun",
    "chart_pass_stats_stream",
    "play_totals_stream",
    "player_ratings_stream",
    "players_by_region_stream",
    "popular_ranking_stream",
    "rating_histogram_stream",
    "region_mismatch_stream",
]
