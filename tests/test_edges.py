"""Boundary rules of bands, percent text, initials, histograms and region picks."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from scorelens.functions.labels import level_color, level_name
from scorelens.functions.text import achievement_text, difficulty_category, percent_text, rounded_percent
from scorelens.operators.bands import assign_bands
from scorelens.operators.histogram import histogram
from scorelens.operators.initials import title_initials
from scorelens.plans import quality, ratings, recommend, regions
from scorelens.schemas import MUSICS, RATING_TABLE, REGIONS
from scorelens.sources.sinks import band_document
from tests.fixtures import one_column, tables


def test_band_membership_counts(spark):
    df = spark.createDataFrame([(r,) for r in [999, 1000, 1100, 13099, 13100, 16499, 16500]], "player_rating int")
    got = {r["player_rating"]: r["n"] for r in assign_bands(df).groupBy("player_rating").agg(F.count("*").alias("n")).collect()}
    assert [got.get(r, 0) for r in [999, 1000, 1100, 13099, 13100, 16499, 16500]] == [0, 1, 2, 2, 1, 1, 0]


def test_bands_overlap_with_shared_target(spark):
    df = spark.createDataFrame([(13050,)], "player_rating int")
    got = sorted((r["band"], r["max_rating"], r["target_rating"]) for r in assign_bands(df).collect())
    assert got == [(12900, 13100, 262), (13000, 13100, 262)]


def test_percent_text_rounds_half_to_even(spark):
    counts = [(1, 2), (1, 32), (99999, 100000), (2, 3), (23, 160), (11, 4000), (7, 20000)]
    df = spark.createDataFrame(counts, "p bigint, n bigint")
    got = [r[0] for r in df.select(percent_text(rounded_percent(F.col("p"), F.col("n")))).collect()]
    exact = [round(Fraction(100 * p, n), 2) for p, n in counts]
    assert got == [f"{float(x)}%" for x in exact]


def test_achievement_text(spark):
    df = one_column(spark, [1005000, 970000, 5000, 50], "a", "int")
    assert [r[0] for r in df.select(achievement_text(F.col("a"))).collect()] == ["100.5000%", "97.0000%", ".5000%", ".50%"]


def test_difficulty_category(spark):
    df = spark.createDataFrame([(Decimal("12.5"),), (Decimal("12.6"),), (Decimal("13.0"),), (None,)], "d decimal(3,1)")
    assert [r[0] for r in df.select(difficulty_category(F.col("d"))).collect()] == ["12", "12+", "13", None]


def test_level_labels_and_colours(spark):
    df = one_column(spark, [3, 5, 6, -1, None], "level", "int")
    got = [tuple(r) for r in df.select(level_name(F.col("level")), level_color(level_name(F.col("level")))).collect()]
    assert got == [("MASTER", "#a147eb"), ("UTAGE", None), (None, None), (None, None), (None, None)]


def test_title_initials(spark):
    # Made-up titles covering each rule; 海 has no reading in the dictionary.
    titles = one_column(spark, ["東京", "東の空", "ひかり", "★1", "カラフル", "海", "", "alpha"], "music_title", "string")
    readings = spark.createDataFrame([("東", "ひがし"), ("東京", "とうきょう")], "surface string, reading string")
    got = {r["music_title"]: r["initial"] for r in title_initials(titles, readings).collect()}
    assert got == {"東京": "と", "東の空": "ひ", "ひかり": "ひ", "★1": "★", "カラフル": "か", "海": "海", "": None, "alpha": "a"}


def test_histogram_edges(spark):
    df = one_column(spark, [-1, 0, 9999, 10000, 16499, 16500, None], "v", "int")
    low = {r["bin_start"]: r["count"] for r in histogram(df, "v", 0, 10001).collect()}
    high = {r["bin_start"]: r["count"] for r in histogram(df, "v", 10000, 16501).collect()}
    assert len(low) == 100 and sum(low.values()) == 2 and low[0] == 1 and low[9900] == 1
    assert len(high) == 65 and sum(high.values()) == 2 and high[10000] == 1 and high[16400] == 1


def _regions(spark, rows):
    data = [(u, r, p, None if c is None else dt.datetime.fromisoformat(c)) for u, r, p, c in rows]
    return spark.createDataFrame(data, REGIONS)


def test_all_null_play_counts_sum_to_zero(spark):
    df = _regions(spark, [(1, 3, None, "2023-01-01"), (1, 4, None, "2023-01-02")])
    assert [tuple(r) for r in regions.play_totals_per_player(df).collect()] == [(1, 0)]


def test_tied_counts_pick_smallest_region(spark):
    df = _regions(spark, [(1, 8, 5, "2023-01-01"), (1, 3, 5, "2023-01-02")])
    assert regions.most_played_region_per_player(df).first()["region_id"] == 3


def test_null_sort_value_wins(spark):
    df = _regions(spark, [(1, 8, 50, "2023-01-01"), (1, 3, None, "2023-02-01"), (1, 5, 1, None)])
    assert regions.most_played_region_per_player(df).first()["region_id"] == 3
    assert regions.first_played_region_per_player(df).first()["region_id"] == 5


def test_repeated_rows_count_twice_and_duplicate_listings(spark):
    players = spark.createDataFrame([(1, 13000), (2, 13000)], "user_id bigint, player_rating int")
    # The same score row twice, and one chart key listed under two titles.
    b50 = spark.createDataFrame(
        [(1, 100, 3, 1000000, 300), (1, 100, 3, 1000000, 300), (2, 100, 3, 900000, 100)],
        "user_id bigint, music_id int, level int, achievement int, dx_rating int",
    )
    musics = spark.createDataFrame([(100, "A", 3, Decimal("12.0")), (100, "A ", 3, Decimal("12.0"))], MUSICS)
    stats = recommend.chart_pass_stats(b50, players, 13000, 13000).first()
    assert (stats["total_player"], stats["passed_players"]) == (3, 2)
    ranked = recommend.ranking_by_band(players, b50, musics, first=13000, last=13000)
    assert sorted(r["music_title"] for r in ranked.collect()) == ["A", "A "]


def test_lookup_first_in_file_order_and_missing(spark):
    rating_table = spark.createDataFrame(
        [(1, 262, Decimal("11.7"), 1005000), (2, 262, Decimal("12.2"), 1000000)], RATING_TABLE
    )
    musics = spark.createDataFrame([(1, "x", 3, Decimal("12.5")), (2, "y", 3, Decimal("11.0"))], MUSICS)
    got = {
        r["difficulty"]: r["nessacary"]
        for r in recommend.required_achievement_by_band(rating_table, musics, 13000, 13000).collect()
    }
    assert got == {Decimal("12.5"): "100.5000%", Decimal("11.0"): None}


def test_no_scores_gives_every_band_empty(spark):
    t = tables(spark)
    empty = t["b50"].limit(0)
    lists = recommend.recommendation_lists(t["players"], empty, t["musics"], t["rating_table"], t["readings"])
    doc = json.loads(band_document(lists).first()["value"])
    assert len(doc) == 155 and all(v == {"data": []} for v in doc.values())


def test_null_ratings_are_ignored(spark):
    players = spark.createDataFrame([(1, None), (2, 500)], "user_id bigint, player_rating int")
    counts = ratings.rating_histogram_full(players).where("count > 0").collect()
    assert [(r["bin_start"], r["count"]) for r in counts] == [(500, 1)]


def test_quality_reasons_all_present(spark):
    t = tables(spark)
    got = {r["reason"]: r["rows"] for r in quality.score_rows_quality(t["b50"], t["players"], t["musics"]).collect()}
    assert got == {"null_field": 0, "bad_level": 0, "bad_achievement": 0, "no_player": 0, "null_rating": 0, "no_chart": 0}
