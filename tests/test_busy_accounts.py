"""Accounts that hold a large share of all scores, and what moves between tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from scorelens.plans import recommend
from scorelens.schemas import B50, MUSICS, PLAYERS


@pytest.fixture()
def tables(spark):
    # Made-up scores: player 0 holds half of all rows, 3,000 others one each; player 1 has no row in players.
    rows = spark.range(6000).select(
        F.greatest(F.col("id") - 2999, F.lit(0)).alias("user_id"), (F.col("id") % 7).alias("music_id"), F.lit(3).alias("level"),
        (960000 + F.col("id") % 3 * 10000).alias("achievement"), F.lit(300).alias("dx_rating"),
    ).repartition(4)
    b50 = rows.select([F.col(f.name).cast(f.dataType) for f in B50])
    players = spark.createDataFrame([(u, 12000 + u % 900) for u in range(3001) if u != 1], PLAYERS)
    musics = spark.range(7).select(F.col("id"), F.lit("a").alias("name"), F.lit(3).alias("level"), F.lit(12.5).alias("difficulty"))
    return {"players": players, "b50": b50, "musics": musics.select([F.col(f.name).cast(f.dataType) for f in MUSICS])}


@pytest.fixture()
def no_small_tables(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_a_busy_account_is_spread_over_tasks(tables, no_small_tables):
    got = recommend.scores_with_rating(tables["b50"], tables["players"])
    assert got.where("user_id = 0").select(F.spark_partition_id()).distinct().count() > 1
    want = tables["b50"].join(tables["players"], "user_id")
    assert got.columns == want.columns and got.count() == want.count() == 5999
    assert got.exceptAll(want).isEmpty()


# Reports that count scores per band and chart.
REPORTS = {
    "chart_constant_outliers": lambda t: recommend.chart_constant_outliers(t["players"], t["b50"], t["musics"]),
    "chart_pass_stats_by_band": lambda t: recommend.chart_pass_stats(t["b50"], t["players"]),
    "chart_pass_streaks": lambda t: recommend.chart_pass_streaks(t["players"], t["b50"]),
    "level_label_pass_rates": lambda t: recommend.level_label_pass_rates(t["players"], t["b50"]),
    "pass_rate_by_constant": lambda t: recommend.pass_rate_by_constant(t["players"], t["b50"], t["musics"]),
    "easiest_ranking_by_band": lambda t: recommend.ranking_by_band(t["players"], t["b50"], t["musics"], recommend.EASIEST),
    "popular_ranking_by_band": lambda t: recommend.ranking_by_band(t["players"], t["b50"], t["musics"], recommend.POPULAR),
    "recommend_easiest_for_each_player": lambda t: recommend.recommend_for_each_player(t["players"], t["b50"], t["musics"], kind=recommend.EASIEST),
    "recommend_for_each_player": lambda t: recommend.recommend_for_each_player(t["players"], t["b50"], t["musics"]),
    "recommend_level_mix": lambda t: recommend.recommend_level_mix(t["players"], t["b50"], t["musics"]),
    "chart_reach_band": lambda t: recommend.chart_reach_band(t["players"], t["b50"]),
}


@pytest.mark.parametrize("name", REPORTS)
def test_reports_join_busy_accounts_apart(tables, name):
    plan = REPORTS[name](tables)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join Inner" in line and "user_id" in line]
    assert len(joins) == 1 and "_part" in joins[0]


UNSORTED = [
    "chart_constant_outliers",
    "chart_pass_stats_by_band",
    "chart_pass_streaks",
    "level_label_pass_rates",
    "pass_rate_by_constant",
    "easiest_ranking_by_band",
    "popular_ranking_by_band",
    "recommend_easiest_for_each_player",
    "recommend_for_each_player",
    "recommend_level_mix",
    "chart_reach_band",
]


@pytest.mark.parametrize("name", UNSORTED)
def test_reports_join_scores_without_sorting_them(tables, no_small_tables, name):
    plan = REPORTS[name](tables)._jdf.queryExecution().sparkPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "user_id" in line]
    assert len(joins) == 1 and "ShuffledHashJoin" in joins[0] and "BuildRight" in joins[0]
