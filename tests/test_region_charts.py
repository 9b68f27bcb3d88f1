"""Per-region charts, bands and rankings."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from scorelens.plans import recommend, regions
from scorelens.queries import Tables
from scorelens.schemas import B50, REGIONS
from tests import fixtures


def test_region_chart_popularity_counts_each_player_once(spark):
    t = fixtures.tables(spark)
    # User 5's rows are uploaded twice; user 9 plays most where the region id is null.
    extra_scores = spark.createDataFrame([(9, 100, 3, 1000000, 270)], B50)
    b50 = t["b50"].unionByName(t["b50"].where("user_id = 5")).unionByName(extra_scores)
    extra_regions = spark.createDataFrame([(9, None, 50, dt.datetime(2023, 1, 1))], REGIONS)
    rows = regions.region_chart_popularity(t["regions"].unionByName(extra_regions), b50).collect()
    got = {(r.region, r.rank): (r.music_id, r.level, r.players) for r in rows}
    # Users 1 and 5 play most in region 3; their shared chart leads, ties follow by id and level.
    assert got[("上海市", 1)] == (300, 3, 2)
    assert got[("上海市", 2)] == (100, 3, 1)
    assert got[("上海市", 3)] == (10000, 2, 1)
    assert got[("上海市", 4)] == (10200, 3, 1)
    # User 3 plays most in region 99, which names no region.
    assert got[("未知", 1)] == (100, 3, 1)
    assert got[("未知", 2)] == (10000, 2, 1)
    assert all(region is not None for region, _ in got)
    # Distinct charts of users 1 to 5 (4, 4, 2, 1 and 1); user 9 is left out.
    assert sum(players for _, _, players in got.values()) == 4 + 4 + 2 + 1 + 1


def test_region_chart_popularity_keeps_k(spark):
    t = fixtures.tables(spark)
    rows = regions.region_chart_popularity(t["regions"], t["b50"], k=1).collect()
    assert sorted(r.region for r in rows) == sorted({r.region for r in rows})
    assert all(r.rank == 1 for r in rows)


def test_region_band_mix_counts_overlapping_bands(spark):
    t = fixtures.tables(spark)
    rows = regions.region_band_mix(t["regions"], t["players"]).collect()
    got = {(r.region, r.band): r.players for r in rows}
    # Players 1 (13000) and 5 (12950) play most in region 3; bands below 13000 are 200 wide.
    assert {k: v for k, v in got.items() if k[0] == "上海市"} == {
        ("上海市", 12800): 1,
        ("上海市", 12900): 2,
        ("上海市", 13000): 1,
    }


def test_region_ranking_equals_global_ranking_of_its_players(spark, tables_root):
    tables_dir = os.path.join(tables_root, "sf0.01")
    if not os.path.isdir(tables_dir):
        pytest.skip("sf0.01 missing")
    t = Tables(spark, tables_dir)
    by_region = recommend.recommend_by_region(t.players, t.b50, t.musics, t.regions)
    region = by_region.groupBy("region").count().orderBy(F.desc("count"), "region").first()["region"]
    owners = regions.most_played_region_per_player(t.regions).where(F.col("region_id").isNotNull())
    named = owners.select("user_id", regions.region_full_name(F.col("region_id")).alias("region"))
    members = named.where(F.col("region") == region).select("user_id")
    alone = recommend.ranking_by_band(t.players.join(members, "user_id"), t.b50, t.musics)
    got = sorted(tuple(r) for r in by_region.where(F.col("region") == region).drop("region").collect())
    want = sorted(tuple(r) for r in alone.collect())
    assert got and got == want
