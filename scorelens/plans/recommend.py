"""Chart recommendations per rating band.

For each band of player ratings, count per chart how many of the band's
best-score rows exist and how many reach the band's target (97% achievement
and a score rating at least the band target).  Charts that some but not all
rows pass are the recommendations: popular ones are passed most, easy ones
have the lowest chart constant.

The plan for all bands is one pass: scores join players on ``user_id``, one
partial-then-final aggregate counts per (rating floor, chart), the counts are
copied to their one or two bands, the small catalogue is broadcast, and a per-band
``row_number`` keeps the top 150.  The per-band windows see aggregated rows,
whose number is bounded by the catalogue, not by the number of players.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorelens.functions.bands import (
    BAND_STEP,
    FIRST_BAND,
    LAST_BAND,
    WIDE_WIDTH,
    band_ceiling,
    band_floor,
    band_target,
)
from scorelens.functions.labels import level_color, level_name
from scorelens.functions.regions import region_full_name
from scorelens.functions.text import (
    DEFAULT_COVER_BASE,
    achievement_text,
    chart_type,
    cover_url,
    difficulty_category,
    difficulty_text,
    percent_text,
    rounded_percent,
    search_hint,
)
from scorelens.operators.bands import assign_bands, band_grid
from scorelens.operators.initials import title_initials
from scorelens.operators.joins import join_owners, join_small
from scorelens.operators.lookup import first_match
from scorelens.operators.nest import nest_by_group
from scorelens.operators.topk import top_k_per_group
from scorelens.plans.catalogue import chart_catalogue
from scorelens.plans.regions import most_played_region_per_player

# A score passes when its achievement reaches 97.0000% ...
PASS_ACHIEVEMENT = 970000
# ... and its own rating reaches the band target.  Lists keep this many charts.
LIST_LENGTH = 150

POPULAR = "popular"
EASIEST = "easiest"

# Fields of one recommendation entry, in export order.
ENTRY_FIELDS = [
    "level",
    "music_title",
    "difficulty",
    "pass_rate",
    "passed_players",
    "music_id",
    "nessacary",
    "color",
    "cover_pic",
    "hint",
]

CHART_KEY = ["music_id", "level"]
LISTING_KEY = ["music_id", "level", "music_title", "difficulty"]


def scores_with_rating(b50: DataFrame, players: DataFrame) -> DataFrame:
    """Every score row with its player's current rating; rows without a player drop."""
    return join_owners(b50, players.select("user_id", "player_rating"), "user_id")


def chart_pass_stats(
    b50: DataFrame,
    players: DataFrame,
    first: int | None = FIRST_BAND,
    last: int | None = LAST_BAND,
    pass_achievement: int = PASS_ACHIEVEMENT,
    by: list[str] | None = None,
) -> DataFrame:
    """Per band and chart: score rows, passing rows and their ratio, for partly passed charts.

    ``by`` names further player columns to count separately (a region, say);
    they lead the result.  Returns ``band, target_rating, music_id, level,
    total_player, passed_players, pass_rate``.
    """
    return partly_passed(chart_band_counts(b50, players, by, first, last, pass_achievement))


def partly_passed(counts: DataFrame) -> DataFrame:
    """Charts that some but not all score rows of a band pass, with the band's target and the pass rate."""
    some = counts.where((F.col("passed_rows") > 0) & (F.col("passed_rows") < F.col("score_rows")))
    by = [c for c in counts.columns if c not in ("band", *CHART_KEY, "score_rows", "passed_rows")]
    return some.select(
        *by,
        "band",
        band_target(band_ceiling(F.col("band"))).alias("target_rating"),
        *CHART_KEY,
        F.col("score_rows").alias("total_player"),
        F.col("passed_rows").alias("passed_players"),
        (F.col("passed_rows") / F.col("score_rows")).alias("pass_rate"),
    )


def ranking_order(kind: str) -> list[Column]:
    """Sort keys of a band's list; ties are broken by the listing key."""
    tail = [F.asc("music_id"), F.asc("level"), F.asc("music_title")]
    if kind == POPULAR:
        return [F.desc("passed_players"), F.desc("rate_rounded"), *tail, F.asc_nulls_first("difficulty")]
    if kind == EASIEST:
        return [F.asc_nulls_first("difficulty"), F.desc("passed_players"), F.desc("rate_rounded"), *tail]
    raise ValueError(f"unknown ranking {kind!r}")


def rank_charts(
    stats: DataFrame, listings: DataFrame, kind: str = POPULAR, k: int = LIST_LENGTH, by: list[str] | None = None
) -> DataFrame:
    """Pair chart statistics with every catalogue listing of the chart and keep the top ``k`` per band.

    Uncatalogued charts drop; a chart listed under two titles yields two rows.
    The pass rate is rounded half to even at two places before it ranks.
    ``by`` names further grouping columns of ``stats``; each (by, band) group
    gets its own list.
    """
    rows = join_small(stats, listings, CHART_KEY).withColumn("rate_rounded", rounded_percent(F.col("passed_players"), F.col("total_player")))
    return top_k_per_group(rows, [*(by or []), "band"], ranking_order(kind), k).withColumn(
        "pass_rate_text", percent_text(F.col("rate_rounded"))
    )


def ranking_by_band(
    players: DataFrame,
    b50: DataFrame,
    musics: DataFrame,
    kind: str = POPULAR,
    k: int = LIST_LENGTH,
    first: int | None = FIRST_BAND,
    last: int | None = LAST_BAND,
) -> DataFrame:
    """Top ``k`` partly passed charts per band: ``band, rank, listing, passed_players, pass_rate``."""
    ranked = rank_charts(chart_pass_stats(b50, players, first, last), chart_catalogue(musics), kind, k)
    return ranked.select(
        "band",
        F.col("rank").cast("int").alias("rank"),
        *LISTING_KEY,
        "passed_players",
        F.col("pass_rate_text").alias("pass_rate"),
    )


def required_achievement(
    rating_table: DataFrame, musics: DataFrame, first: int = FIRST_BAND, last: int = LAST_BAND
) -> DataFrame:
    """Per band in ``first..last`` and catalogue chart constant: the achievement the lookup names.

    Among lookup rows with the band's target and a constant at most the
    chart's, the first in file order (smallest ``row_no``) counts, not the
    smallest achievement.  The grid is generated per constant with a bounded
    ``sequence`` of bands, so it depends on the catalogue and the band range
    only, never on the scores.  Returns ``band, difficulty, achievement``.
    """
    difficulties = musics.where(F.col("difficulty").isNotNull()).select("difficulty").distinct()
    grid = difficulties.select(
        "difficulty", F.explode(F.sequence(F.lit(first), F.lit(last), F.lit(100))).alias("band")
    ).withColumn("target_rating", band_target(band_ceiling(F.col("band"))))
    needed = first_match(
        grid,
        rating_table,
        equal=[("target_rating", "target_rating")],
        at_most=("difficulty", "difficulty"),
        order_col="row_no",
        value_col="achievement",
        out_col="achievement",
        carry=["band"],
    )
    return needed.select("band", "difficulty", "achievement")


def listings_with_initials(musics: DataFrame, readings: DataFrame) -> DataFrame:
    """Catalogue listings with the index character of their title, for search hints.

    The initial is attached to the small catalogue before ranking, so it
    travels with the broadcast listings instead of costing a join of the
    ranked rows.
    """
    initials = title_initials(musics.select(F.col("name").alias("music_title")), readings)
    return join_small(chart_catalogue(musics), initials, "music_title", "left")


def with_entry_fields(
    ranked: DataFrame,
    rating_table: DataFrame,
    readings: DataFrame,
    musics: DataFrame,
    first: int = FIRST_BAND,
    last: int = LAST_BAND,
    cover_base: str = DEFAULT_COVER_BASE,
) -> DataFrame:
    """Add the ten display fields of an entry to ranked rows of bands ``first..last``.

    ``ranked`` comes from :func:`rank_charts` over :func:`listings_with_initials`.
    ``nessacary`` is the achievement the lookup table names for the band
    target at the chart's constant; ``hint`` is ``initial / category / type``.
    A UTAGE or unknown level keeps its row with a null colour; a missing
    lookup row or difficulty gives a null field instead of failing.
    """
    needed = required_achievement(rating_table, musics, first, last).withColumnRenamed("achievement", "_needed")
    # The lookup has one row per band and distinct decimal(3,1) constant: at
    # most 1999 constants times the band count, whatever the data volume.
    rows = ranked.join(F.broadcast(needed), ["band", "difficulty"], "left")
    label = level_name(F.col("level"))
    return rows.select(
        "band",
        F.col("rank").cast("int").alias("rank"),
        label.alias("level"),
        "music_title",
        difficulty_text(F.col("difficulty")).alias("difficulty"),
        F.col("pass_rate_text").alias("pass_rate"),
        F.col("passed_players").cast("bigint").alias("passed_players"),
        "music_id",
        achievement_text(F.col("_needed")).alias("nessacary"),
        level_color(label).alias("color"),
        cover_url(F.col("music_id"), cover_base).alias("cover_pic"),
        search_hint(F.col("initial"), difficulty_category(F.col("difficulty")), chart_type(F.col("music_id"))).alias(
            "hint"
        ),
    )


def recommendations_by_band(
    players: DataFrame,
    b50: DataFrame,
    musics: DataFrame,
    rating_table: DataFrame,
    readings: DataFrame,
    kind: str = POPULAR,
    k: int = LIST_LENGTH,
    first: int = FIRST_BAND,
    last: int = LAST_BAND,
    cover_base: str = DEFAULT_COVER_BASE,
    stats: DataFrame | None = None,
) -> DataFrame:
    """Top ``k`` recommendations of every band with the ten display fields.

    ``stats`` may pass in :func:`chart_pass_stats` computed once for several
    lists.  Returns ``band, rank`` and the fields of :data:`ENTRY_FIELDS`.
    """
    if stats is None:
        stats = chart_pass_stats(b50, players, first, last)
    ranked = rank_charts(stats, listings_with_initials(musics, readings), kind, k)
    rows = with_entry_fields(ranked, rating_table, readings, musics, first, last, cover_base)
    return rows.select("band", "rank", *ENTRY_FIELDS)


def recommend_for_rating(
    players: DataFrame,
    b50: DataFrame,
    musics: DataFrame,
    rating_table: DataFrame,
    readings: DataFrame,
    rating: int,
    sort_by_difficulty: bool = False,
    k: int = LIST_LENGTH,
    cover_base: str = DEFAULT_COVER_BASE,
) -> DataFrame:
    """Recommendations for one player rating: the list of the band the rating floors to.

    The band may lie outside the standard sweep (a rating of 500 uses the band
    500 to 700).  Returns ``rank`` and the ten display fields.
    """
    lo = rating - rating % 100
    kind = EASIEST if sort_by_difficulty else POPULAR
    rows = recommendations_by_band(players, b50, musics, rating_table, readings, kind, k, lo, lo, cover_base)
    return rows.drop("band")


def band_documents(ranked_entries: DataFrame, spark_bands: DataFrame) -> DataFrame:
    """One row per band of ``spark_bands`` with the ordered entry list ``data``."""
    return nest_by_group(ranked_entries, spark_bands, "band", "rank", ENTRY_FIELDS, "data")


def recommendation_lists(
    players: DataFrame,
    b50: DataFrame,
    musics: DataFrame,
    rating_table: DataFrame,
    readings: DataFrame,
    kind: str = POPULAR,
    k: int = LIST_LENGTH,
    cover_base: str = DEFAULT_COVER_BASE,
    stats: DataFrame | None = None,
) -> DataFrame:
    """All 155 standard bands with their entry lists, empty lists kept."""
    entries = recommendations_by_band(
        players, b50, musics, rating_table, readings, kind, k, cover_base=cover_base, stats=stats
    )
    bands = band_grid(players.sparkSession)
    return band_documents(entries, bands)


def recommend_for_each_player(
    players: DataFrame, b50: DataFrame, musics: DataFrame, k: int = LIST_LENGTH, kind: str = POPULAR
) -> DataFrame:
    """Each player's list (popular or easiest): the list of the band the player's own rating floors to.

    Lists are computed once per occupied band and hold at most ``k`` rows each,
    so they are broadcast and players are never shuffled by band.
    """
    ranked = ranking_by_band(players, b50, musics, kind, k, first=None, last=None)
    lists = ranked.select("band", "rank", "music_id", "level", "music_title", "passed_players")
    owners = players.where(F.col("player_rating").isNotNull()).select(
        "user_id", band_floor(F.col("player_rating")).alias("band")
    )
    return owners.join(F.broadcast(lists), "band").select(
        "user_id", "rank", "music_id", "level", "music_title", "passed_players"
    )


def recommend_level_mix(players: DataFrame, b50: DataFrame, musics: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Per band, how many rows of the popular list fall under each level label."""
    ranked = ranking_by_band(players, b50, musics, POPULAR, k)
    return ranked.groupBy("band", level_name(F.col("level")).alias("level_name")).agg(
        F.count(F.lit(1)).alias("charts")
    )


def recommend_lists_overlap(players: DataFrame, b50: DataFrame, musics: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Per band, the lengths of the popular and easiest lists and how many listings both hold.

    Both lists rank the same rows (one per band and catalogue listing), so one
    pass numbers every row in both orders with two windows over the same band
    partitioning; a row is in a list when its number is at most ``k``.  The
    scores are aggregated once, and each band's windows see at most its
    catalogue charts.
    """
    rows = join_small(chart_pass_stats(b50, players), chart_catalogue(musics), CHART_KEY).withColumn(
        "rate_rounded", rounded_percent(F.col("passed_players"), F.col("total_player"))
    )
    band = Window.partitionBy("band")
    ranked = rows.select(
        "band",
        F.row_number().over(band.orderBy(*ranking_order(POPULAR))).alias("rank_popular"),
        F.row_number().over(band.orderBy(*ranking_order(EASIEST))).alias("rank_easiest"),
    )
    in_popular = F.col("rank_popular") <= k
    in_easiest = F.col("rank_easiest") <= k
    return ranked.where(in_popular | in_easiest).groupBy("band").agg(
        F.count_if(in_popular).alias("popular"),
        F.count_if(in_easiest).alias("easiest"),
        F.count_if(in_popular & in_easiest).alias("both"),
    )


def required_achievement_by_band(
    rating_table: DataFrame, musics: DataFrame, first: int = FIRST_BAND, last: int = LAST_BAND
) -> DataFrame:
    """Per band and catalogue chart constant, the achievement text needed for the band target."""
    needed = required_achievement(rating_table, musics, first, last)
    return needed.select("band", "difficulty", achievement_text(F.col("achievement")).alias("nessacary"))


def band_population(players: DataFrame, b50: DataFrame, first: int = FIRST_BAND, last: int = LAST_BAND) -> DataFrame:
    """Per standard band: players in it and the score rows they hold; empty bands show 0.

    Score rows are counted per player first (a partial aggregate, so a busy
    account never lands whole in one task), then joined to players.
    """
    per_user = b50.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"))
    rated = players.where(F.col("player_rating").isNotNull()).select("user_id", "player_rating")
    banded = assign_bands(rated.join(per_user, "user_id", "left"), "player_rating", first, last)
    counts = banded.groupBy("band").agg(
        F.count(F.lit(1)).alias("players"), F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("score_rows")
    )
    grid = band_grid(players.sparkSession, first, last)
    return grid.join(F.broadcast(counts), "band", "left").select(
        "band",
        "max_rating",
        "target_rating",
        F.coalesce("players", F.lit(0)).cast("bigint").alias("players"),
        F.coalesce("score_rows", F.lit(0)).cast("bigint").alias("score_rows"),
    )


def guest_share_by_band(players: DataFrame, b50: DataFrame, first: int = FIRST_BAND, last: int = LAST_BAND) -> DataFrame:
    """Per band, the share of score rows held by the band's busiest account (ties to the smallest id)."""
    per_user = b50.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"))
    rated = players.where(F.col("player_rating").isNotNull()).select("user_id", "player_rating")
    banded = assign_bands(per_user.join(rated, "user_id"), "player_rating", first, last)
    per_band = banded.groupBy("band").agg(
        F.sum("rows").cast("bigint").alias("score_rows"),
        F.min(F.struct(F.bitwise_not(F.col("rows")).alias("neg"), F.col("user_id"), F.col("rows"))).alias("top"),
    )
    return per_band.select(
        "band",
        "score_rows",
        F.col("top.user_id").alias("top_user"),
        F.col("top.rows").cast("bigint").alias("top_rows"),
        (F.col("top.rows") / F.col("score_rows")).alias("top_share"),
    )


def rating_lookup_text(rating_table: DataFrame) -> DataFrame:
    """The lookup table in file order with each achievement as the percentage text shown to players."""
    return rating_table.select(
        "row_no",
        "target_rating",
        "difficulty",
        "achievement",
        achievement_text(F.col("achievement")).alias("achievement_text"),
    )


def chart_floor_counts(
    b50: DataFrame,
    players: DataFrame,
    by: list[str] | None = None,
    first: int | None = FIRST_BAND,
    last: int | None = LAST_BAND,
    pass_achievement: int = PASS_ACHIEVEMENT,
    per_player: bool = False,
) -> DataFrame:
    """Per rating floor and chart: score rows, and the rows reaching the target of each band around the floor.

    Bands begin and end at rating floors, so these counts hold all that
    :func:`floors_to_bands` needs, and no score row is copied to its bands.
    A null achievement or score rating fails; repeated rows count each time.
    Returns ``by, floor, music_id, level, score_rows, passed``, where
    ``passed[i]`` belongs to the band that starts ``i`` steps below the floor.
    ``per_player`` counts scores per player and chart first, for plans in which
    Spark cannot split a busy account.
    """
    by = list(by or [])
    reached = F.when(F.col("achievement") >= pass_achievement, F.col("dx_rating")).alias("reached")
    scores = b50.where(F.col("music_id").isNotNull() & F.col("level").isNotNull()).select("user_id", *CHART_KEY, reached)
    if by or per_player:
        # Players with further columns come from a join of their own, and then Spark cannot split a busy
        # account in the score join. Counted first, such an account is bounded by charts times score ratings.
        scores = scores.groupBy("user_id", *CHART_KEY, "reached").agg(F.count(F.lit(1)).alias("n"))
        join = DataFrame.join
    else:
        scores = scores.withColumn("n", F.lit(1).cast("bigint"))
        join = join_owners
    rating, rated = F.col("player_rating"), F.col("player_rating").isNotNull()
    if first is not None:
        rated = rated & (rating >= F.lit(first))
    if last is not None:
        rated = rated & (rating < band_ceiling(F.lit(last)))
    owners = players.where(rated).select("user_id", band_floor(rating).alias("floor"), *by)
    passed = [
        F.sum(F.when(F.col("reached") >= band_target(band_ceiling(F.col("floor") - down)), F.col("n")).otherwise(0))
        for down in range(0, WIDE_WIDTH, BAND_STEP)
    ]
    return join(scores, owners, "user_id").groupBy(*by, "floor", *CHART_KEY).agg(
        F.sum("n").alias("score_rows"), F.array(*passed).alias("passed")
    )


def floors_to_bands(floors: DataFrame, first: int | None = FIRST_BAND, last: int | None = LAST_BAND) -> DataFrame:
    """Counts per band and chart from those of :func:`chart_floor_counts`: ``score_rows`` and ``passed_rows``."""
    by = [c for c in floors.columns if c not in ("floor", *CHART_KEY, "score_rows", "passed")]
    band = (F.col("floor") - F.col("down") * BAND_STEP).cast("int")
    rows = floors.select("*", F.posexplode("passed").alias("down", "passed_rows")).withColumn("band", band)
    keep = F.col("floor") < band_ceiling(F.col("band"))
    if first is not None:
        keep = keep & (F.col("band") >= first)
    if last is not None:
        keep = keep & (F.col("band") <= last)
    return rows.where(keep).groupBy(*by, "band", *CHART_KEY).agg(
        F.sum("score_rows").alias("score_rows"), F.sum("passed_rows").alias("passed_rows")
    )


def chart_band_counts(
    b50: DataFrame,
    players: DataFrame,
    by: list[str] | None = None,
    first: int | None = FIRST_BAND,
    last: int | None = LAST_BAND,
    pass_achievement: int = PASS_ACHIEVEMENT,
) -> DataFrame:
    """Per band and chart: every score row and the rows reaching the band target.

    Unlike :func:`chart_pass_stats` no chart is left out, so charts that all or
    none of a band pass count too.  ``by`` names further player columns to
    count separately; they lead the result.  Returns ``band, music_id, level,
    score_rows, passed_rows``.
    """
    return floors_to_bands(chart_floor_counts(b50, players, by, first, last, pass_achievement), first, last)


def chart_constants(musics: DataFrame) -> DataFrame:
    """Distinct (chart key, constant) pairs of the catalogue with a known constant."""
    return chart_catalogue(musics).where(F.col("difficulty").isNotNull()).select(*CHART_KEY, "difficulty").distinct()


def pass_rate_by_constant(players: DataFrame, b50: DataFrame, musics: DataFrame) -> DataFrame:
    """Per band and chart constant: score rows and passing rows over all catalogued charts of that constant.

    Shows how the chance to reach a band's target falls as charts get harder,
    for checking that recommendations are pitched at the right constants.
    Every chart with scores counts, including those all or none pass.  A chart
    key listed with two constants counts under each.
    """
    per_chart = chart_band_counts(b50, players)
    per_constant = join_small(per_chart, chart_constants(musics), CHART_KEY).groupBy("band", "difficulty").agg(
        F.count(F.lit(1)).alias("charts"),
        F.sum("score_rows").cast("bigint").alias("score_rows"),
        F.sum("passed_rows").cast("bigint").alias("passed_rows"),
    )
    return per_constant.withColumn("pass_rate", F.col("passed_rows") / F.col("score_rows"))


# Charts at least this many standard deviations from their peers are flagged.
OUTLIER_Z = 2.0
# Peer deviations below this count as peers that agree: rates lie in [0, 1], and
# the sum-of-squares form leaves up to about 1e-8 of rounding in a zero deviation.
MIN_PEER_STD = 1e-6


def chart_constant_outliers(
    players: DataFrame,
    b50: DataFrame,
    musics: DataFrame,
    threshold: float = OUTLIER_Z,
) -> DataFrame:
    """Charts whose pass rate in a band sits far from that of other charts with the same constant.

    A chart much easier or harder than its constant says makes recommendations
    by constant misleading, so these are the constants to review.  Per standard
    band and chart every score row counts (charts all or none pass included).
    Each chart is compared with its peers, the other charts of the
    same band and constant: leaving the chart out keeps an outlier from
    widening its own yardstick.  Peers weigh by their score rows, and the
    yardstick adds the binomial variance of the chart's own rate, so charts with
    few rows are compared too but rarely stand out.  Peer mean and deviation
    follow from sums over the group, one unordered window
    over rows already aggregated per chart (bounded by bands times catalogue
    charts).  A chart key listed with two constants is compared under each.

    Returns charts with at least two peers, a peer deviation above rounding
    noise and ``|z_score| >= threshold``: ``band, music_id, level,
    difficulty, score_rows, passed_rows, pass_rate, peer_charts,
    peer_mean_rate, peer_std_rate, z_score``.
    """
    per_chart = chart_band_counts(b50, players)
    rated = join_small(per_chart, chart_constants(musics), CHART_KEY).withColumn(
        "pass_rate", F.col("passed_rows") / F.col("score_rows")
    )
    group = Window.partitionBy("band", "difficulty")
    rate = F.col("pass_rate")
    peers = F.count(F.lit(1)).over(group) - F.lit(1)
    peer_rows = F.sum("score_rows").over(group) - F.col("score_rows")
    peer_sum = F.sum("passed_rows").over(group) - F.col("passed_rows")
    peer_sq = F.sum(rate * F.col("passed_rows")).over(group) - rate * F.col("passed_rows")
    with_peers = rated.select(
        "band",
        *CHART_KEY,
        "difficulty",
        "score_rows",
        "passed_rows",
        "pass_rate",
        peers.alias("peer_charts"),
        peer_rows.alias("_pn"),
        peer_sum.alias("_ps"),
        peer_sq.alias("_pq"),
    ).where(F.col("peer_charts") >= 2)
    mean = F.col("_ps") / F.col("_pn")
    var = F.greatest(F.col("_pq") / F.col("_pn") - mean * mean, F.lit(0.0))
    scored = with_peers.withColumn("peer_mean_rate", mean).withColumn("peer_std_rate", F.sqrt(var))
    scored = scored.where(F.col("peer_std_rate") > MIN_PEER_STD).withColumn(
        "z_score",
        (rate - F.col("peer_mean_rate"))
        / F.sqrt(
            F.col("peer_std_rate") * F.col("peer_std_rate")
            + F.col("peer_mean_rate") * (1 - F.col("peer_mean_rate")) / F.col("score_rows")
        ),
    )
    return scored.where(F.abs(F.col("z_score")) >= threshold).select(
        "band",
        *CHART_KEY,
        "difficulty",
        "score_rows",
        "passed_rows",
        "pass_rate",
        F.col("peer_charts").cast("bigint").alias("peer_charts"),
        "peer_mean_rate",
        "peer_std_rate",
        "z_score",
    )


def player_progress_targets(
    players: DataFrame, b50: DataFrame, musics: DataFrame, k: int = LIST_LENGTH, kind: str = POPULAR
) -> DataFrame:
    """Per player: the charts of their own band's list, how many they already pass, how many remain.

    The band is the one the player's rating floors to, its list the one
    :func:`recommend_for_each_player` gives (distinct chart keys, so a chart
    listed under two titles counts once).  A chart is passed when one of the
    player's rows reaches 97% and the band target.  The player's best
    qualifying score rating per chart is aggregated before meeting the player
    table, so a busy account is combined on the map side; the passed charts
    then meet the lists, which hold at most ``k`` keys per band.  Players with
    a null rating are left out; a band without a list gives zeros.  Returns
    ``user_id, band, list_charts, passed_charts, remaining_charts``.
    """
    ranked = ranking_by_band(players, b50, musics, kind, k, first=None, last=None)
    list_keys = ranked.select("band", *CHART_KEY).distinct()
    list_sizes = list_keys.groupBy("band").agg(F.count(F.lit(1)).alias("list_charts"))
    owners = players.where(F.col("player_rating").isNotNull()).select(
        "user_id", band_floor(F.col("player_rating")).alias("band")
    )
    best = (
        b50.where(
            (F.col("achievement") >= PASS_ACHIEVEMENT)
            & F.col("dx_rating").isNotNull()
            & F.col("music_id").isNotNull()
            & F.col("level").isNotNull()
        )
        .groupBy("user_id", *CHART_KEY)
        .agg(F.max("dx_rating").alias("_best"))
    )
    passed = best.join(owners, "user_id").where(F.col("_best") >= band_target(band_ceiling(F.col("band"))))
    hits = (
        passed.select("user_id", "band", *CHART_KEY)
        .join(F.broadcast(list_keys), ["band", *CHART_KEY])
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("passed_charts"))
    )
    rows = owners.join(F.broadcast(list_sizes), "band", "left").join(hits, "user_id", "left")
    list_charts = F.coalesce(F.col("list_charts"), F.lit(0)).cast("bigint")
    passed_charts = F.coalesce(F.col("passed_charts"), F.lit(0)).cast("bigint")
    return rows.select(
        "user_id",
        "band",
        list_charts.alias("list_charts"),
        passed_charts.alias("passed_charts"),
        (list_charts - passed_charts).alias("remaining_charts"),
    )


def band_gap_to_next(players: DataFrame, b50: DataFrame) -> DataFrame:
    """Per player: how far their best scores sit below the target of the band above their own.

    A player's band is the one their rating floors to; the next band starts
    100 higher and its target is what one score must earn to lift the player
    there.  Per chart (known ``music_id`` and ``level``) the player's best
    score rating and best rating among rows at 97% or more are taken first,
    an aggregate that combines a busy account on the map side; the per-chart
    rows then meet the player table on ``user_id``.  ``ready_charts`` counts
    charts already passed at the next target, ``mean_shortfall`` averages
    ``max(0, next_target - best score rating)`` over charts with a known
    rating (null when there are none).  Players with a null rating are left
    out; players without scores get zero charts.  Returns ``user_id, band,
    next_target, charts, ready_charts, mean_shortfall``.
    """
    per_chart = (
        b50.where(F.col("music_id").isNotNull() & F.col("level").isNotNull())
        .groupBy("user_id", *CHART_KEY)
        .agg(
            F.max("dx_rating").alias("_best"),
            F.max(F.when(F.col("achievement") >= PASS_ACHIEVEMENT, F.col("dx_rating"))).alias("_best_pass"),
        )
    )
    owners = players.where(F.col("player_rating").isNotNull()).select(
        "user_id", band_floor(F.col("player_rating")).alias("band")
    )
    owners = owners.withColumn("next_target", band_target(band_ceiling(F.col("band") + F.lit(100))))
    per_player = per_chart.join(owners, "user_id").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("charts"),
        F.count_if(F.col("_best_pass") >= F.col("next_target")).alias("ready_charts"),
        # ``greatest`` skips nulls, so charts without a known rating are kept out explicitly.
        F.avg(
            F.when(F.col("_best").isNotNull(), F.greatest(F.col("next_target") - F.col("_best"), F.lit(0)))
        ).alias("mean_shortfall"),
    )
    return owners.join(per_player, "user_id", "left").select(
        "user_id",
        "band",
        "next_target",
        F.coalesce(F.col("charts"), F.lit(0)).cast("bigint").alias("charts"),
        F.coalesce(F.col("ready_charts"), F.lit(0)).cast("bigint").alias("ready_charts"),
        "mean_shortfall",
    )


def level_label_pass_rates(players: DataFrame, b50: DataFrame) -> DataFrame:
    """Per standard band and level label: charts with scores, score rows, passing rows and pass rate.

    Shows which difficulty tier (EASY to RE:MASTER, UTAGE) a band's players
    clear at the band target, over every chart with scores, catalogued or
    not.  Levels outside 0..5 form the null label.  Built on the same
    per-(band, chart) counts as the other band statistics, so the scores are
    aggregated once and the label grouping sees bounded rows.  Returns
    ``band, level_name, charts, score_rows, passed_rows, pass_rate``.
    """
    per_chart = chart_band_counts(b50, players)
    per_label = per_chart.groupBy("band", level_name(F.col("level")).alias("level_name")).agg(
        F.count(F.lit(1)).alias("charts"),
        F.sum("score_rows").cast("bigint").alias("score_rows"),
        F.sum("passed_rows").cast("bigint").alias("passed_rows"),
    )
    return per_label.withColumn("pass_rate", F.col("passed_rows") / F.col("score_rows"))


# Share of a band's score rows that must pass for the band to reach a chart.
REACH_SHARE = 0.5


def chart_reach_band(players: DataFrame, b50: DataFrame, share: float = REACH_SHARE) -> DataFrame:
    """Per chart with scores: the lowest standard band where at least ``share`` of its rows pass.

    Estimates the rating from which a chart becomes reachable.  The band's
    rows and passing rows are those of :func:`chart_band_counts`; the pick is
    one ``min`` of a struct per chart over rows already aggregated per band,
    so no window or join is needed.  Charts no band reaches keep a null
    ``reach_band`` and null counts.  Returns ``music_id, level, bands,
    reach_band, score_rows, passed_rows``, where ``bands`` counts the bands
    with scores of the chart.
    """
    per_chart = chart_band_counts(b50, players)
    reached = F.col("passed_rows") >= F.lit(share) * F.col("score_rows")
    first = F.min(F.when(reached, F.struct("band", "score_rows", "passed_rows")))
    picked = per_chart.groupBy(*CHART_KEY).agg(F.count(F.lit(1)).alias("bands"), first.alias("_r"))
    return picked.select(
        *CHART_KEY,
        "bands",
        F.col("_r.band").alias("reach_band"),
        F.col("_r.score_rows").alias("score_rows"),
        F.col("_r.passed_rows").alias("passed_rows"),
    )


def recommend_by_region(
    players: DataFrame, b50: DataFrame, musics: DataFrame, regions_df: DataFrame, kind: str = POPULAR, k: int = LIST_LENGTH
) -> DataFrame:
    """Per most-played region and band: the ranking computed from that region's players only.

    Shows how a region's recommendations differ from the global list.  A
    player belongs to the full region name of their most-played row (players
    whose row has a null region id are left out; ids naming no region share
    the unknown name).  All regions are one plan: the region travels with the
    player's rating into the score join, the counts are grouped by (region,
    band, chart) with map-side combining, and a per-(region, band) window keeps
    the top ``k``, limited per task before its shuffle.  Returns ``region,
    band, rank, music_id, level, music_title, difficulty, passed_players,
    pass_rate``.
    """
    common = most_played_region_per_player(regions_df).where(F.col("region_id").isNotNull())
    owners = common.select("user_id", region_full_name(F.col("region_id")).alias("region"))
    located = players.join(owners, "user_id")
    stats = chart_pass_stats(b50, located, by=["region"])
    ranked = rank_charts(stats, chart_catalogue(musics), kind, k, by=["region"])
    return ranked.select(
        "region",
        "band",
        F.col("rank").cast("int").alias("rank"),
        *LISTING_KEY,
        "passed_players",
        F.col("pass_rate_text").alias("pass_rate"),
    )


def region_pass_gap(
    players: DataFrame,
    b50: DataFrame,
    regions_df: DataFrame,
    k: int | None = None,
) -> DataFrame:
    """Per region and band, the charts whose regional pass rate differs most from the band's overall rate.

    Spots regional strengths and weaknesses.  A player belongs to the full
    region name of their most-played row; the band's overall rate counts every
    rated player, with or without a region.  One aggregate over the
    scores, grouped by (region, band, chart) with a null region for players
    without one, serves both rates: the overall rate sums the regional rows
    of each (band, chart), so the scores are read and aggregated once.  Gaps are
    ranked by their square over the variance that chance gives a rate of so
    many rows, so charts with few rows rank low; then by ``music_id`` and
    ``level``.  With ``k``, each (region, band) keeps its first ``k``.  Returns
    ``region, band, rank, music_id, level, score_rows, pass_rate,
    band_pass_rate, gap``.
    """
    common = most_played_region_per_player(regions_df).where(F.col("region_id").isNotNull())
    owners = common.select("user_id", region_full_name(F.col("region_id")).alias("region"))
    located = players.join(owners, "user_id", "left")
    per_region = chart_band_counts(b50, located, by=["region"])
    # The band's rate is a window over the regional rows of each (band, chart),
    # at most one per region: the filter on region below cannot move under it,
    # so both rates come from the same aggregate.
    chart = Window.partitionBy("band", *CHART_KEY)
    band_rate = F.sum("passed_rows").over(chart) / F.sum("score_rows").over(chart)
    with_band = per_region.withColumn("band_pass_rate", band_rate)
    regional = with_band.where(F.col("region").isNotNull())
    rows = regional.withColumn("pass_rate", F.col("passed_rows") / F.col("score_rows")).withColumn(
        "gap", F.col("pass_rate") - F.col("band_pass_rate")
    )
    gap, base = F.col("gap"), F.col("band_pass_rate")
    surprise = F.when(gap == 0, 0.0).otherwise(gap * gap * F.col("score_rows") / (base * (1 - base)))
    order = [F.desc(surprise), F.asc("music_id"), F.asc("level")]
    ranked = top_k_per_group(rows, ["region", "band"], order, k)
    return ranked.select(
        "region",
        "band",
        F.col("rank").cast("int").alias("rank"),
        *CHART_KEY,
        "score_rows",
        "pass_rate",
        "band_pass_rate",
        "gap",
    )


def next_charts_for_each_player(
    players: DataFrame, b50: DataFrame, musics: DataFrame, n: int | None = None, k: int = LIST_LENGTH
) -> DataFrame:
    """Per player, the entries of their band's easiest-first list they have not passed yet.

    The band is the one the player's rating floors to and its list the one
    :func:`recommend_for_each_player` gives for the easiest ordering.  A chart
    is passed when one of the player's rows reaches 97% and the band target;
    the player's best qualifying score rating per chart is aggregated before
    meeting the player table, so a busy account combines on the map side.
    A player's passed charts become one array, joined once; the band's list,
    at most ``k`` entries, is broadcast as an array and filtered by it.  With
    ``n``, only a player's first ``n`` open entries stay.  Returns ``user_id, rank, list_rank, music_id, level,
    music_title, difficulty``.
    """
    lists = ranking_by_band(players, b50, musics, EASIEST, k, first=None, last=None).select(
        "band", F.col("rank").alias("list_rank"), *LISTING_KEY
    )
    owners = players.where(F.col("player_rating").isNotNull()).select(
        "user_id", band_floor(F.col("player_rating")).alias("band")
    )
    best = (
        b50.where(
            (F.col("achievement") >= PASS_ACHIEVEMENT)
            & F.col("dx_rating").isNotNull()
            & F.col("music_id").isNotNull()
            & F.col("level").isNotNull()
        )
        .groupBy("user_id", *CHART_KEY)
        .agg(F.max("dx_rating").alias("_best"))
    )
    passed = (
        best.join(owners, "user_id")
        .where(F.col("_best") >= band_target(band_ceiling(F.col("band"))))
        .groupBy("user_id")
        .agg(F.collect_set(F.struct(*CHART_KEY)).alias("passed"))
    )
    entries = lists.groupBy("band").agg(
        F.array_sort(F.collect_list(F.struct("list_rank", *LISTING_KEY))).alias("entries")
    )
    # The lists come last, so that no player carries theirs through a shuffle.
    rows = owners.join(passed, "user_id", "left").join(F.broadcast(entries), "band")
    missing = F.filter(
        "entries",
        lambda e: ~F.coalesce(
            F.exists("passed", lambda p: (p["music_id"] == e["music_id"]) & (p["level"] == e["level"])), F.lit(False)
        ),
    )
    kept = missing if n is None else F.slice(missing, 1, n)
    return rows.select("user_id", F.posexplode(kept).alias("at", "e")).select(
        "user_id",
        (F.col("at") + 1).alias("rank"),
        F.col("e.list_rank").cast("int").alias("list_rank"),
        *[F.col(f"e.{c}").alias(c) for c in LISTING_KEY],
    )


def chart_pass_streaks(players: DataFrame, b50: DataFrame) -> DataFrame:
    """Per standard band and chart, the pass rate and how it changed since the chart's next lower band.

    Finds charts that suddenly become passable.  Every chart with scores in a
    band counts, also if all or none pass; ``prev_band`` is the nearest lower
    band with scores of the chart, null (as is ``change``) in its lowest one.
    The window sees one row per band, at most 155 per chart.
    """
    rate = F.col("passed_rows") / F.col("score_rows")
    rows = chart_band_counts(b50, players).withColumn("pass_rate", rate)
    bands = Window.partitionBy(*CHART_KEY).orderBy("band")
    return rows.select(
        "band",
        *CHART_KEY,
        F.col("score_rows").alias("total_player"),
        F.col("passed_rows").alias("passed_players"),
        "pass_rate",
        F.lag("band").over(bands).alias("prev_band"),
        (F.col("pass_rate") - F.lag("pass_rate").over(bands)).alias("change"),
    )


def recommendation_hit_rate(
    players: DataFrame, b50: DataFrame, musics: DataFrame, log: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Per standard band, how often single plays reach the band target on recommended and on all other charts.

    The lists come from the best scores in ``b50``, the plays from ``log``.
    Plays are counted per band and chart before they meet the lists.  A rate
    without plays is null.
    """
    lists = ranking_by_band(players, b50, musics, k=k).select("band", *CHART_KEY).distinct()
    plays = chart_band_counts(log, players)
    marked = join_small(plays, lists.withColumn("listed", F.lit(True)), ["band", *CHART_KEY], "left")
    listed = F.coalesce("listed", F.lit(False))
    sums = [
        F.sum(F.when(listed == of_list, F.col(rows)).otherwise(0)).alias(name)
        for name, of_list, rows in [
            ("listed_plays", True, "score_rows"),
            ("listed_passes", True, "passed_rows"),
            ("other_plays", False, "score_rows"),
            ("other_passes", False, "passed_rows"),
        ]
    ]
    return marked.groupBy("band").agg(*sums).select(
        "band",
        "listed_plays",
        "listed_passes",
        F.try_divide("listed_passes", "listed_plays").alias("listed_rate"),
        "other_plays",
        "other_passes",
        F.try_divide("other_passes", "other_plays").alias("other_rate"),
    )
