"""Where players play: their most-played and first-played regions.

A player's most-played ("common") row is the single play-history row with
the largest ``play_count``; the first-played row is the one with the
smallest ``created``.  A null sort value wins (it sorts first), and ties go
to the smallest ``region_id`` with a null id first; remaining ties are broken
by the other columns so a pick is always the same row.  Counts are not summed
per region before picking.

Both picks are one aggregate keyed by ``user_id`` (``min`` of a struct), so
one shuffle with map-side combining serves them, and a busy account is
combined before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelens.functions.bands import FIRST_BAND, LAST_BAND
from scorelens.functions.regions import region_full_name, region_is_known, region_short_name
from scorelens.operators.aggregates import count_by, sum_by_key
from scorelens.operators.bands import assign_bands
from scorelens.operators.pick import pick_struct
from scorelens.operators.topk import top_k_per_group

REGION_COLUMNS = ["region_id", "play_count", "created"]
# (column, descending, nulls first) of each pick.
COMMON_ORDER = [("play_count", True, True), ("region_id", False, True), ("created", False, True)]
FIRST_ORDER = [("created", False, True), ("region_id", False, True), ("play_count", True, True)]
# Players kept per region on a leaderboard.
LEADERBOARD_LENGTH = 10
# HyperLogLog sketches with 2^14 buckets: about 0.8% relative standard error
# and exact coupon lists for small groups, 16 KB per group at most.
HLL_LG_K = 14


def region_picks(regions: DataFrame) -> DataFrame:
    """Per user, structs ``common`` and ``first`` holding the picked rows' columns."""
    return regions.groupBy("user_id").agg(
        pick_struct(regions, COMMON_ORDER, REGION_COLUMNS).alias("common"),
        pick_struct(regions, FIRST_ORDER, REGION_COLUMNS).alias("first"),
    )


def _one_pick(regions: DataFrame, order) -> DataFrame:
    picked = regions.groupBy("user_id").agg(pick_struct(regions, order, REGION_COLUMNS).alias("p"))
    return picked.select("user_id", *[F.col(f"p.{c}").alias(c) for c in REGION_COLUMNS])


def most_played_region_per_player(regions: DataFrame) -> DataFrame:
    """Each player's play-history row with the most plays."""
    return _one_pick(regions, COMMON_ORDER)


def first_played_region_per_player(regions: DataFrame) -> DataFrame:
    """Each player's play-history row with the earliest first play."""
    return _one_pick(regions, FIRST_ORDER)


def _count_by_full_name(picked: DataFrame) -> DataFrame:
    named = picked.select(region_full_name(F.col("region_id")).alias("region_id"))
    return count_by(named, "region_id", "len")


def players_by_common_region(regions: DataFrame) -> DataFrame:
    """Players per full region name of their most-played row, for the most-played map.

    Unknown ids merge into one unknown label; a null id keeps a null name.
    """
    return _count_by_full_name(most_played_region_per_player(regions))


def players_by_first_region(regions: DataFrame) -> DataFrame:
    """Players per full region name of their first-played row, for the first-played map."""
    return _count_by_full_name(first_played_region_per_player(regions))


def map_order():
    """Row order of a published map table: largest count first, then name."""
    return [F.desc("len"), F.asc_nulls_first("region_id")]


def _named_picks(regions: DataFrame) -> DataFrame:
    picks = region_picks(regions)
    return picks.select(
        "user_id",
        region_short_name(F.col("first.region_id")).alias("region"),
        region_short_name(F.col("common.region_id")).alias("region_common"),
    )


def region_mismatch(regions: DataFrame) -> DataFrame:
    """Players whose first region's short name differs from their most-played one.

    Unknown ids keep their digits, so two different unknown ids differ; a
    null name never counts as a difference.
    """
    named = _named_picks(regions)
    return named.where(F.col("region") != F.col("region_common"))


def region_move_flows(regions: DataFrame) -> DataFrame:
    """Players per (first region, different most-played region) pair, by short name."""
    moved = region_mismatch(regions)
    return moved.groupBy("region", "region_common").agg(F.count(F.lit(1)).alias("players"))


def region_retention(regions: DataFrame) -> DataFrame:
    """Per first-played region id: players who started there and how many still play most there."""
    picks = region_picks(regions).select(
        F.col("first.region_id").alias("region_id"), F.col("common.region_id").alias("common_id")
    )
    per_region = picks.where(F.col("region_id").isNotNull()).groupBy("region_id").agg(
        F.count(F.lit(1)).alias("players"), F.count_if(F.col("common_id") == F.col("region_id")).alias("stayed")
    )
    return per_region.withColumn("share", F.col("stayed") / F.col("players"))


def region_summary(regions: DataFrame) -> DataFrame:
    """Per full region name: players who play most there beside players who started there.

    Each user contributes one (name, kind) pair per pick; one grouping counts
    both kinds, so names present on one side only show 0 on the other.
    """
    picks = region_picks(regions)
    pairs = picks.select(
        F.explode(
            F.array(
                F.struct(region_full_name(F.col("common.region_id")).alias("name"), F.lit(1).alias("c"), F.lit(0).alias("f")),
                F.struct(region_full_name(F.col("first.region_id")).alias("name"), F.lit(0).alias("c"), F.lit(1).alias("f")),
            )
        ).alias("pair")
    )
    return pairs.groupBy(F.col("pair.name").alias("region_name")).agg(
        F.sum("pair.c").cast("bigint").alias("common_players"),
        F.sum("pair.f").cast("bigint").alias("first_players"),
    )


def region_labels(regions: DataFrame) -> DataFrame:
    """Short and full display names of every region id that occurs in play history."""
    ids = regions.where(F.col("region_id").isNotNull()).select("region_id").distinct()
    rid = F.col("region_id")
    return ids.select(
        "region_id",
        region_short_name(rid).alias("short_name"),
        region_full_name(rid).alias("full_name"),
        region_is_known(rid).alias("known"),
    )


def region_play_totals(regions: DataFrame) -> DataFrame:
    """Per full region name over all play-history rows: rows, distinct players and total plays."""
    named = regions.select(region_full_name(F.col("region_id")).alias("region_name"), "user_id", "play_count")
    return named.groupBy("region_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("user_id").alias("users"),
        F.coalesce(F.sum("play_count"), F.lit(0)).cast("bigint").alias("plays"),
    )


def unknown_region_rows(regions: DataFrame) -> DataFrame:
    """Play-history rows whose region id is null or names no region, per id value."""
    unknown = regions.where(F.col("region_id").isNull() | ~region_is_known(F.col("region_id")))
    return unknown.groupBy("region_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("user_id").alias("users"),
        F.coalesce(F.sum("play_count"), F.lit(0)).cast("bigint").alias("plays"),
    )


def region_top_players(regions: DataFrame, players: DataFrame, k: int = LEADERBOARD_LENGTH) -> DataFrame:
    """The ``k`` highest-rated players of each most-played region id (ties to the smallest id).

    The ``row_number <= k`` filter lets Spark limit each region's rows per
    task before the shuffle, so a region holding a large share of the
    players still sends only ``k`` rows per task.
    """
    common = most_played_region_per_player(regions).where(F.col("region_id").isNotNull()).select("user_id", "region_id")
    rated = common.join(players.where(F.col("player_rating").isNotNull()).select("user_id", "player_rating"), "user_id")
    top = top_k_per_group(rated, "region_id", [F.desc("player_rating"), F.asc("user_id")], k)
    return top.select("region_id", F.col("rank").cast("int").alias("rank"), "user_id", "player_rating")


def common_region_rating_histogram(
    regions: DataFrame, players: DataFrame, start: int = 0, end: int = 16500, width: int = 100
) -> DataFrame:
    """Per most-played full region name, players per 100-wide rating bin (occupied bins only)."""
    common = most_played_region_per_player(regions).select(
        "user_id", region_full_name(F.col("region_id")).alias("region_name")
    )
    rating = F.col("player_rating")
    rated = players.where(rating.isNotNull() & (rating >= start) & (rating < end)).select("user_id", "player_rating")
    joined = common.join(rated, "user_id")
    bin_start = (F.floor(rating / F.lit(width)) * F.lit(width)).cast("int")
    return joined.groupBy("region_name", bin_start.alias("bin_start")).agg(F.count(F.lit(1)).alias("players"))


def approx_distinct_players_per_region(regions: DataFrame, lg_config_k: int = HLL_LG_K) -> DataFrame:
    """Sketch estimate of distinct players per region id (see :data:`HLL_LG_K`)."""
    return regions.where(F.col("region_id").isNotNull()).groupBy("region_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).cast("double").alias("players_estimate")
    )


def approx_play_count_median_per_region(regions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median play count per region id; rank error at most ``n / accuracy``."""
    return regions.where(F.col("region_id").isNotNull()).groupBy("region_id").agg(
        F.percentile_approx("play_count", 0.5, accuracy).cast("bigint").alias("median_plays")
    )


def play_totals_per_player(regions: DataFrame) -> DataFrame:
    """Total plays of each player over all their play-history rows (all-null gives 0)."""
    return sum_by_key(regions.select("user_id", "play_count"), "user_id", ["play_count"])


def first_plays_by_month(regions: DataFrame) -> DataFrame:
    """Players whose first play (their first-played row) falls in each month, per full region name.

    Shows when each region gained its players; a null ``created`` wins the
    first-played pick and then gives a null month.
    """
    first = first_played_region_per_player(regions)
    return first.groupBy(
        region_full_name(F.col("region_id")).alias("region_name"),
        F.date_trunc("month", F.col("created")).cast("date").alias("month"),
    ).agg(F.count(F.lit(1)).alias("players"))


def region_chart_popularity(regions: DataFrame, b50: DataFrame, k: int | None = None) -> DataFrame:
    """Per full region name, its players' charts, those held by most players among their best scores first.

    A player belongs to the region of their most-played row (players whose
    row has a null region id are left out; ids naming no region share the
    unknown name) and counts once per chart however often a row repeats.
    Charts are ranked by players descending, then ``music_id`` and ``level``.

    The distinct (player, chart) pairs combine on the map side, so a busy
    account is reduced to at most one row per chart before any shuffle; the
    counts per (region, chart) aggregate partially, so the ranking window sees
    at most the catalogue's charts per region.  With ``k``, only the first
    ``k`` charts of each region stay.
    Returns ``region, rank, music_id, level, players``.
    """
    common = most_played_region_per_player(regions).where(F.col("region_id").isNotNull())
    owners = common.select("user_id", region_full_name(F.col("region_id")).alias("region"))
    held = (
        b50.where(F.col("music_id").isNotNull() & F.col("level").isNotNull())
        .select("user_id", "music_id", "level")
        .distinct()
    )
    counts = held.join(owners, "user_id").groupBy("region", "music_id", "level").agg(
        F.count(F.lit(1)).alias("players")
    )
    ranked = top_k_per_group(counts, "region", [F.desc("players"), F.asc("music_id"), F.asc("level")], k)
    return ranked.select("region", F.col("rank").cast("int").alias("rank"), "music_id", "level", "players")


def region_band_mix(
    regions: DataFrame, players: DataFrame, first: int = FIRST_BAND, last: int = LAST_BAND
) -> DataFrame:
    """Per full region name of players' most-played rows and standard rating band: players.

    Compares regional skill levels.  A player counts in each of the one or two
    overlapping bands their rating falls in; players with a null rating or a
    null most-played region id are left out, ids naming no region share the
    unknown name.  The picks are one row per player, so the region join and
    the count per (region, band) combine on the map side.  Returns
    ``region, band, players``.
    """
    common = most_played_region_per_player(regions).where(F.col("region_id").isNotNull())
    owners = common.select("user_id", region_full_name(F.col("region_id")).alias("region"))
    rated = players.where(F.col("player_rating").isNotNull()).select("user_id", "player_rating")
    banded = assign_bands(owners.join(rated, "user_id"), "player_rating", first, last)
    return banded.groupBy("region", "band").agg(F.count(F.lit(1)).alias("players"))
