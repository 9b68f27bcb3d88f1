"""Named analyses over a folder of input tables.

Each function takes a session and the folder holding ``players``, ``b50``,
``musics``, ``regions``, ``rating_table`` and ``readings`` (one Parquet file
or folder each) and returns the result DataFrame, ready to collect or write.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from scorelens.operators.bands import assign_bands
from scorelens.plans import (
    catalogue,
    chances,
    difficulty,
    exports,
    families,
    gains,
    model,
    quality,
    ratings,
    recommend,
    regions,
    sessions,
    suggestions,
    together,
)
from scorelens import streaming
from scorelens.schemas import TABLES
from scorelens.session import checkpoint_root
from scorelens.sources.tables import load_table, stream_table, table_path
from scorelens.streaming import StreamRun

# Rating used by the one-rating recommendation when none is given.
DEFAULT_RATING = 13000


class Tables:
    """Lazy access to the input tables of one folder, each bound by column name."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._loaded: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        # One read per table: listing files and reading footers happens once.
        if name not in self._loaded:
            self._loaded[name] = load_table(self.spark, self.tables_dir, name)
        return self._loaded[name]


def _output_folder(spark: SparkSession, name: str) -> str:
    """A new folder for written results, which all executors reach."""
    return f"{checkpoint_root(spark)}/scorelens-output/{name}-{uuid.uuid4().hex}"


# Catalogue


def chart_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct chart listings (song id, title, level, constant), renamed for joining with scores."""
    return catalogue.chart_catalogue(Tables(spark, tables_dir).musics)


def chart_display_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listing: level label and colour, constant text and category, chart type and cover link."""
    return catalogue.chart_display_fields(Tables(spark, tables_dir).musics)


def title_initials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index character of every catalogue title, for finding a song by its first sound."""
    t = Tables(spark, tables_dir)
    return catalogue.title_initials(t.musics, t.readings)


def chart_search_hints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listing, the search hint 'initial / category / type' shown with a recommendation."""
    t = Tables(spark, tables_dir)
    return catalogue.chart_search_hints(t.musics, t.readings)


def catalogue_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart keys listed under several titles or constants, which duplicate recommendation rows."""
    return catalogue.catalogue_key_conflicts(Tables(spark, tables_dir).musics)


# Score quality


def scores_missing_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score rows whose chart the catalogue lacks, per chart key; recommendations drop them."""
    t = Tables(spark, tables_dir)
    return quality.scores_missing_chart(t.b50, t.musics)


def scores_without_player(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score rows per user id with no player row; every rating-based job drops them."""
    t = Tables(spark, tables_dir)
    return quality.scores_without_player(t.b50, t.players)


def score_rows_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score rows unusable by the recommendation jobs, counted per reason (all six reasons shown)."""
    t = Tables(spark, tables_dir)
    return quality.score_rows_quality(t.b50, t.players, t.musics)


def repeated_score_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score rows uploaded more than once, with their number of copies."""
    return quality.repeated_score_rows(Tables(spark, tables_dir).b50)


def chart_score_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per chart over all players: score rows, rows at 97% or more and distinct players."""
    return quality.chart_score_counts(Tables(spark, tables_dir).b50)


def approx_chart_player_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct players per chart from HyperLogLog sketches."""
    return quality.approx_chart_player_counts(Tables(spark, tables_dir).b50)


def players_without_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players with no play-history row; they drop out of the play-count scatter."""
    t = Tables(spark, tables_dir)
    return quality.players_without_region(t.players, t.regions)


# Recommendations


def scores_with_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every score row with its player's current rating, the input of the recommendation jobs."""
    t = Tables(spark, tables_dir)
    return recommend.scores_with_rating(t.b50, t.players)


def player_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player in the one or two overlapping rating bands their rating falls in."""
    players = Tables(spark, tables_dir).players
    return assign_bands(players.select("user_id", "player_rating")).select(
        "user_id", "band", "max_rating", "target_rating"
    )


def band_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per standard band: players in it and the score rows they hold, empty bands included."""
    t = Tables(spark, tables_dir)
    return recommend.band_population(t.players, t.b50)


def guest_share_by_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per band, the share of score rows held by the busiest single account."""
    t = Tables(spark, tables_dir)
    return recommend.guest_share_by_band(t.players, t.b50)


def chart_pass_stats_by_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per band and chart: score rows, rows passing the band target, and their ratio (partly passed charts)."""
    t = Tables(spark, tables_dir)
    return recommend.chart_pass_stats(t.b50, t.players)


def popular_ranking_by_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per band, the 150 partly passed charts passed most often."""
    t = Tables(spark, tables_dir)
    return recommend.ranking_by_band(t.players, t.b50, t.musics, recommend.POPULAR)


def easiest_ranking_by_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per band, the 150 partly passed charts with the lowest constants."""
    t = Tables(spark, tables_dir)
    return recommend.ranking_by_band(t.players, t.b50, t.musics, recommend.EASIEST)


def required_achievement_by_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per band and chart constant, the achievement the lookup table names for the band target."""
    t = Tables(spark, tables_dir)
    return recommend.required_achievement_by_band(t.rating_table, t.musics)


def rating_lookup_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rating lookup table with each achievement as the percentage text shown to players."""
    return recommend.rating_lookup_text(Tables(spark, tables_dir).rating_table)


def recommend_popular_all_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 155 bands' popular lists with the ten display fields of each entry."""
    t = Tables(spark, tables_dir)
    return recommend.recommendations_by_band(
        t.players, t.b50, t.musics, t.rating_table, t.readings, recommend.POPULAR
    )


def recommend_easiest_all_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 155 bands' easiest-first lists with the ten display fields of each entry."""
    t = Tables(spark, tables_dir)
    return recommend.recommendations_by_band(
        t.players, t.b50, t.musics, t.rating_table, t.readings, recommend.EASIEST
    )


def recommend_for_rating(
    spark: SparkSession, tables_dir: str, rating: int = DEFAULT_RATING, sort_by_difficulty: bool = False
) -> DataFrame:
    """The recommendation list for one player rating, by passes or by difficulty."""
    t = Tables(spark, tables_dir)
    return recommend.recommend_for_rating(
        t.players, t.b50, t.musics, t.rating_table, t.readings, rating, sort_by_difficulty
    )


def recommendation_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both recommendation exports as JSON documents keyed by band, every band present, as they were written."""
    t = Tables(spark, tables_dir)
    out = _output_folder(spark, "recommendations")
    return exports.write_recommendations(t.players, t.b50, t.musics, t.rating_table, t.readings, out)


def publish_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rows behind every chart, map and table; returns the manifest of what was written."""
    t = Tables(spark, tables_dir)
    return exports.publish_reports(t.regions, t.players, _output_folder(spark, "reports"))


def recommendation_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per band, how often plays reach the band target on recommended charts and on all others."""
    t = Tables(spark, tables_dir)
    return recommend.recommendation_hit_rate(t.players, t.b50, t.musics, t.score_log)


def charts_passed_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per chart, the 150 charts that the same players pass, to suggest what to play next."""
    return together.charts_passed_together(Tables(spark, tables_dir).b50)


def lookup_checked_by_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per band target and chart constant, the achievement the lookup demands and the one players needed."""
    t = Tables(spark, tables_dir)
    return quality.lookup_checked_by_scores(t.rating_table, t.b50, t.musics)


# Single plays


def fitted_chart_difficulty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per chart, the odds of a pass once the skill of its players is allowed for, to check chart constants."""
    return difficulty.fitted_chart_difficulty(Tables(spark, tables_dir).score_log)


def play_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single plays grouped into visits to the arcade: how long, how much and how well players play."""
    return sessions.play_sessions(Tables(spark, tables_dir).score_log)


def charts_that_raise_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per band and chart, how often a play raised the player's rating and by how much."""
    return gains.charts_that_raise_ratings(Tables(spark, tables_dir).score_log)


def chart_pass_chance_by_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per chart, the chance to pass it as a curve that never falls with rating."""
    t = Tables(spark, tables_dir)
    return chances.chart_pass_chance_by_rating(t.score_log, t.players)


def chart_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charts grouped by who passes and who fails them, the most typical of each family first."""
    t = Tables(spark, tables_dir)
    return families.chart_families(t.score_log, t.players)


def personal_chart_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every player, charts they haven't passed but are likely to, learned from what all players pass."""
    return suggestions.personal_chart_suggestions(Tables(spark, tables_dir).b50)


def recommend_for_each_player(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's popular list: the list of the band their rating floors to."""
    t = Tables(spark, tables_dir)
    return recommend.recommend_for_each_player(t.players, t.b50, t.musics)


def recommend_easiest_for_each_player(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's easiest-first list: the list of the band their rating floors to."""
    t = Tables(spark, tables_dir)
    return recommend.recommend_for_each_player(t.players, t.b50, t.musics, kind=recommend.EASIEST)


def next_charts_for_each_player(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player, the first ten charts of their band's easiest-first list they have not passed."""
    t = Tables(spark, tables_dir)
    return recommend.next_charts_for_each_player(t.players, t.b50, t.musics)


def pass_rate_by_constant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per band and chart constant, score rows and rows reaching the band target."""
    t = Tables(spark, tables_dir)
    return recommend.pass_rate_by_constant(t.players, t.b50, t.musics)


def chart_pass_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per band and chart, the change of its pass rate since the next lower band, to find sudden steps."""
    t = Tables(spark, tables_dir)
    return recommend.chart_pass_streaks(t.players, t.b50)


def chart_constant_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charts whose band pass rate sits far from other charts of the same constant."""
    t = Tables(spark, tables_dir)
    return recommend.chart_constant_outliers(t.players, t.b50, t.musics)


def player_progress_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player, how many charts of their band's list they pass and how many remain."""
    t = Tables(spark, tables_dir)
    return recommend.player_progress_targets(t.players, t.b50, t.musics)


def band_gap_to_next(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player, charts already at the next band's target and the mean shortfall of the rest."""
    t = Tables(spark, tables_dir)
    return recommend.band_gap_to_next(t.players, t.b50)


def level_label_pass_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per band and level label, score rows and rows reaching the band target."""
    t = Tables(spark, tables_dir)
    return recommend.level_label_pass_rates(t.players, t.b50)


def chart_reach_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per chart, the lowest band where at least half of the band's score rows pass."""
    t = Tables(spark, tables_dir)
    return recommend.chart_reach_band(t.players, t.b50)


def recommend_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per most-played region and band, the popular list from that region's players only."""
    t = Tables(spark, tables_dir)
    return recommend.recommend_by_region(t.players, t.b50, t.musics, t.regions)


def region_pass_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region and band, the charts whose regional pass rate differs most from the band's."""
    t = Tables(spark, tables_dir)
    return recommend.region_pass_gap(t.players, t.b50, t.regions)


def recommend_level_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per band, how the popular list splits over level labels."""
    t = Tables(spark, tables_dir)
    return recommend.recommend_level_mix(t.players, t.b50, t.musics)


def recommend_lists_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per band, the lengths of the popular and easiest lists and how many listings both hold."""
    t = Tables(spark, tables_dir)
    return recommend.recommend_lists_overlap(t.players, t.b50, t.musics)


def pass_probability_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per band, partly passed charts ranked by a learned chance to pass at the band's middle rating."""
    t = Tables(spark, tables_dir)
    return model.pass_probability_model(t.players, t.b50, t.musics)


# Ratings and play counts


def rating_histogram_below_10000(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players per 100-wide rating bin from 0 to 10000, every bin shown."""
    return ratings.rating_histogram_below_10000(Tables(spark, tables_dir).players)


def rating_histogram_from_10000(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players per 100-wide rating bin from 10000 to 16500, every bin shown."""
    return ratings.rating_histogram_from_10000(Tables(spark, tables_dir).players)


def rating_histogram_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players per 100-wide rating bin from 0 to 16500, every bin shown."""
    return ratings.rating_histogram_full(Tables(spark, tables_dir).players)


def approx_rating_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating quantiles of all players, each an actual rating within a small rank error."""
    return ratings.approx_rating_quantiles(Tables(spark, tables_dir).players)


def play_totals_per_player(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total plays of each player over all their play-history rows."""
    return regions.play_totals_per_player(Tables(spark, tables_dir).regions)


def play_count_vs_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One point per player with play history: rating against total plays."""
    t = Tables(spark, tables_dir)
    return ratings.play_count_vs_rating(t.regions, t.players)


def play_count_by_rating_bin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rating bin: players with play totals, their total and mean plays."""
    t = Tables(spark, tables_dir)
    return ratings.play_count_by_rating_bin(t.regions, t.players)


def rating_from_play_count_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares fit of rating against the logarithm of total plays."""
    t = Tables(spark, tables_dir)
    return ratings.rating_from_play_count_fit(t.regions, t.players)


# Regions


def most_played_region_per_player(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's play-history row with the most plays."""
    return regions.most_played_region_per_player(Tables(spark, tables_dir).regions)


def first_played_region_per_player(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's play-history row with the earliest first play."""
    return regions.first_played_region_per_player(Tables(spark, tables_dir).regions)


def players_by_common_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players per full region name of their most-played row, largest count first."""
    return regions.players_by_common_region(Tables(spark, tables_dir).regions).orderBy(*regions.map_order())


def players_by_first_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players per full region name of their first-played row, largest count first."""
    return regions.players_by_first_region(Tables(spark, tables_dir).regions).orderBy(*regions.map_order())


def region_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players whose first region's short name differs from their most-played one."""
    return regions.region_mismatch(Tables(spark, tables_dir).regions)


def region_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short and full names of every region id in play history."""
    return regions.region_labels(Tables(spark, tables_dir).regions)


def region_move_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players per pair of first region and different most-played region."""
    return regions.region_move_flows(Tables(spark, tables_dir).regions)


def region_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per first region, players who started there and how many still play most there."""
    return regions.region_retention(Tables(spark, tables_dir).regions)


def region_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per full region name, players who play most there beside players who started there."""
    return regions.region_summary(Tables(spark, tables_dir).regions)


def region_play_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per full region name over all rows: rows, distinct players and total plays."""
    return regions.region_play_totals(Tables(spark, tables_dir).regions)


def unknown_region_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Play-history rows whose region id is null or names no region, per id value."""
    return regions.unknown_region_rows(Tables(spark, tables_dir).regions)


def region_top_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest-rated players of each most-played region."""
    t = Tables(spark, tables_dir)
    return regions.region_top_players(t.regions, t.players)


def region_chart_popularity(spark: SparkSession, tables_dir: str, k: int | None = None) -> DataFrame:
    """Per most-played region, the charts most of its players hold among their best scores."""
    t = Tables(spark, tables_dir)
    return regions.region_chart_popularity(t.regions, t.b50, k)


def region_band_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players per most-played region and rating band, to compare regional skill levels."""
    t = Tables(spark, tables_dir)
    return regions.region_band_mix(t.regions, t.players)


def common_region_rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per most-played region name, players per 100-wide rating bin."""
    t = Tables(spark, tables_dir)
    return regions.common_region_rating_histogram(t.regions, t.players)


def first_plays_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players per full region name and month of their first play."""
    return regions.first_plays_by_month(Tables(spark, tables_dir).regions)


def approx_distinct_players_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct players per region id from HyperLogLog sketches."""
    return regions.approx_distinct_players_per_region(Tables(spark, tables_dir).regions)


def approx_play_count_median_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median play count per region id."""
    return regions.approx_play_count_median_per_region(Tables(spark, tables_dir).regions)


# Streams: each reads its table as a file stream, processes everything
# available, and returns the current result.  Progress and output go to a new
# folder under the session's shared checkpoint folder.


def _run_folder(spark: SparkSession, name: str) -> StreamRun:
    return StreamRun(f"{checkpoint_root(spark)}/scorelens-streams/{name}-{uuid.uuid4().hex}")


def _stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return stream_table(spark, table_path(tables_dir, name), TABLES[name])


def stream_play_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total plays per player from play history read as a stream."""
    job = streaming.play_totals_stream(spark, _stream(spark, tables_dir, "regions"), _run_folder(spark, "play_totals"))
    return job.result()


def stream_players_by_common_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most-played-region counts kept current as play history streams in."""
    regions_stream = _stream(spark, tables_dir, "regions")
    job = streaming.players_by_region_stream(spark, regions_stream, _run_folder(spark, "common_region"), "common")
    return job.result()


def stream_players_by_first_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-region counts kept current as play history, late rows included, streams in."""
    regions_stream = _stream(spark, tables_dir, "regions")
    job = streaming.players_by_region_stream(spark, regions_stream, _run_folder(spark, "first_region"), "first")
    return job.result()


def stream_region_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The region mismatch list kept current as play history streams in."""
    regions_stream = _stream(spark, tables_dir, "regions")
    return streaming.region_mismatch_stream(spark, regions_stream, _run_folder(spark, "region_mismatch")).result()


def stream_rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full rating histogram kept current as player rows stream in."""
    players_stream = _stream(spark, tables_dir, "players")
    return streaming.rating_histogram_stream(spark, players_stream, _run_folder(spark, "rating_histogram")).result()


def stream_chart_pass_stats_by_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per band and chart pass counts kept current as score rows stream in."""
    t = Tables(spark, tables_dir)
    scores = _stream(spark, tables_dir, "b50")
    return streaming.chart_pass_stats_stream(spark, scores, t.players, _run_folder(spark, "chart_pass_stats")).result()


def stream_popular_ranking_by_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each band's popular list, republished whenever it changes as score rows stream in."""
    t = Tables(spark, tables_dir)
    scores = _stream(spark, tables_dir, "b50")
    job = streaming.popular_ranking_stream(spark, scores, t.players, t.musics, _run_folder(spark, "popular_ranking"))
    return job.result()


def stream_player_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every player's rating, plays and latest play kept current as single plays stream in."""
    return streaming.player_ratings_stream(spark, _stream(spark, tables_dir, "score_log"), _run_folder(spark, "player_ratings")).result()
