"""Rating statistics: histograms, quantiles and play count against rating."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelens.operators.histogram import histogram
from scorelens.plans.regions import play_totals_per_player

BIN_WIDTH = 100
# Default histogram range: edges 0, 100, ..., 16500.
HIST_START = 0
HIST_END = 16501
# The two published charts split the range at this rating.
SPLIT_AT = 10000
# Quantiles reported for choosing band edges and chart scales.
QUANTILES = [0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]


def rating_histogram(players: DataFrame, start: int = HIST_START, end: int = HIST_END, width: int = BIN_WIDTH) -> DataFrame:
    """Players per rating bin over edges ``range(start, end, width)``, every bin shown."""
    return histogram(players.select("player_rating"), "player_rating", start, end, width)


def rating_histogram_below_10000(players: DataFrame) -> DataFrame:
    """The lower distribution chart: bins from 0 to 10000."""
    return rating_histogram(players, HIST_START, SPLIT_AT + 1)


def rating_histogram_from_10000(players: DataFrame) -> DataFrame:
    """The upper distribution chart: bins from 10000 to 16500."""
    return rating_histogram(players, SPLIT_AT, HIST_END)


def rating_histogram_full(players: DataFrame) -> DataFrame:
    """Bins over the default range 0 to 16500."""
    return rating_histogram(players, HIST_START, HIST_END)


def play_count_vs_rating(regions: DataFrame, players: DataFrame) -> DataFrame:
    """One point per player with play history: ``player_rating`` (may be null) and total plays.

    Per-player totals are aggregated before the join, so the join sees one
    row per player on each side.
    """
    totals = play_totals_per_player(regions)
    return players.select("user_id", "player_rating").join(totals, "user_id").select("player_rating", "play_count")


def play_count_by_rating_bin(
    regions: DataFrame, players: DataFrame, start: int = HIST_START, end: int = HIST_END, width: int = BIN_WIDTH
) -> DataFrame:
    """Per rating bin: players with play totals, their total plays and mean plays; every bin shown."""
    n_bins = max(len(range(start, end, width)) - 1, 0)
    totals = play_totals_per_player(regions)
    points = players.select("user_id", "player_rating").join(totals, "user_id")
    index = F.floor((F.col("player_rating") - F.lit(start)) / F.lit(width)).cast("int")
    per_bin = (
        points.select(index.alias("bin"), "play_count")
        .where(F.col("bin").isNotNull() & (F.col("bin") >= 0) & (F.col("bin") < n_bins))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("players"), F.sum("play_count").alias("total_plays"))
    )
    bins = players.sparkSession.range(n_bins).select(F.col("id").cast("int").alias("bin"))
    lo = (F.lit(start) + F.col("bin") * F.lit(width)).cast("int")
    n = F.coalesce(F.col("players"), F.lit(0)).cast("bigint")
    total = F.coalesce(F.col("total_plays"), F.lit(0)).cast("bigint")
    return bins.join(F.broadcast(per_bin), "bin", "left").select(
        lo.alias("bin_start"),
        (lo + F.lit(width)).cast("int").alias("bin_end"),
        n.alias("players"),
        total.alias("total_plays"),
        F.when(n > 0, total / n).alias("mean_plays"),
    )


def rating_from_play_count_fit(regions: DataFrame, players: DataFrame) -> DataFrame:
    """Least-squares fit ``rating = intercept + slope * ln(total plays)`` over all players.

    Points need a rating and a positive total.  Built-in regression
    aggregates give one partial-then-final aggregate; the fit is null when
    there are fewer than two points or all logarithms are equal.
    """
    totals = play_totals_per_player(regions)
    points = players.select("user_id", "player_rating").join(totals, "user_id").where(
        F.col("player_rating").isNotNull() & (F.col("play_count") > 0)
    )
    y = F.col("player_rating").cast("double")
    x = F.log(F.col("play_count").cast("double"))
    return points.agg(
        F.regr_count(y, x).cast("bigint").alias("n"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_r2(y, x).alias("r2"),
    )


def approx_rating_quantiles(players: DataFrame, quantiles: list[float] | None = None, accuracy: int = 10000) -> DataFrame:
    """Rating quantiles of all players, each an actual rating within ``n / accuracy`` ranks."""
    qs = quantiles or QUANTILES
    values = players.agg(
        F.percentile_approx("player_rating", F.array(*[F.lit(q) for q in qs]), accuracy).alias("v")
    )
    return values.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("rating"))).alias("z")
    ).select(F.col("z.q").alias("q"), F.col("z.rating").cast("int").alias("rating"))
