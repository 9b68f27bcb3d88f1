"""Physical plans stay on the JVM, read only needed columns and never loop over the scores."""

from __future__ import annotations

import os

import pytest

from scorelens import queries

CHECKED = [
    "recommend_popular_all_bands",
    "easiest_ranking_by_band",
    "recommend_for_each_player",
    "region_mismatch",
    "players_by_common_region",
    "play_count_by_rating_bin",
    "score_rows_quality",
    "guest_share_by_band",
    "region_top_players",
    "chart_constant_outliers",
    "player_progress_targets",
    "region_chart_popularity",
    "band_gap_to_next",
    "level_label_pass_rates",
    "region_band_mix",
    "chart_reach_band",
    "recommend_by_region",
    "region_pass_gap",
    "next_charts_for_each_player",
    "chart_pass_streaks",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables_dir(tables_root):
    path = os.path.join(tables_root, "sf0.001")
    if not os.path.isdir(path):
        pytest.skip("sf0.001 missing")
    return path


@pytest.mark.parametrize("name", CHECKED)
def test_no_python_and_no_nested_loop(spark, tables_dir, name):
    text = plan_text(getattr(queries, name)(spark, tables_dir))
    for node in ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert node not in text, f"{node} in plan of {name}"


def test_score_scan_reads_only_needed_columns(spark, tables_dir):
    text = queries.chart_pass_stats_by_band(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert "struct<user_id:bigint,music_id:int,level:int,achievement:int,dx_rating:int>" in text
    assert "IsNotNull(music_id)" in text


def test_top_k_is_limited_before_the_shuffle(spark, tables_dir):
    df = queries.popular_ranking_by_band(spark, tables_dir)
    assert "WindowGroupLimit" in df._jdf.queryExecution().sparkPlan().toString()


def test_region_picks_share_one_aggregate(spark, tables_dir):
    text = queries.region_mismatch(spark, tables_dir)._jdf.queryExecution().sparkPlan().toString()
    assert "Join" not in text


def test_one_rating_pushes_its_range_into_the_player_scan(spark, tables_dir):
    text = plan_text(queries.recommend_for_rating(spark, tables_dir, rating=13042))
    assert "GreaterThanOrEqual(player_rating,13000)" in text
    assert "LessThan(player_rating,13100)" in text


def test_band_sweep_pushes_its_range_into_the_player_scan(spark, tables_dir):
    text = plan_text(queries.chart_pass_stats_by_band(spark, tables_dir))
    assert "GreaterThanOrEqual(player_rating,1000)" in text
    assert "LessThan(player_rating,16500)" in text


def test_region_charts_limit_each_region_before_the_shuffle(spark, tables_dir):
    df = queries.region_chart_popularity(spark, tables_dir, k=5)
    assert "WindowGroupLimit" in df._jdf.queryExecution().sparkPlan().toString()


def test_progress_combines_scores_before_the_player_join(spark, tables_dir):
    text = queries.player_progress_targets(spark, tables_dir)._jdf.queryExecution().sparkPlan().toString()
    assert "partial_max(dx_rating" in text


@pytest.mark.parametrize("name", ["region_pass_gap", "recommend_lists_overlap"])
def test_scores_are_aggregated_once(spark, tables_dir, name):
    text = getattr(queries, name)(spark, tables_dir)._jdf.queryExecution().sparkPlan().toString()
    assert text.count("b50.parquet") == 1


@pytest.mark.parametrize("name", ["recommend_for_each_player", "player_progress_targets", "next_charts_for_each_player"])
def test_lists_are_broadcast_to_players(spark, tables_dir, name):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = getattr(queries, name)(spark, tables_dir)._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin [band" in text
