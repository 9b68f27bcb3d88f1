"""Approximate counts and quantiles stay within their stated error of the exact answers."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from scorelens.plans import quality, ratings, regions
from scorelens.sources.tables import load_table

FOLDERS = ["sf0.01", "odd"]


def _tables(spark, root, folder):
    path = os.path.join(root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return {n: load_table(spark, path, n) for n in ["players", "b50", "regions"]}


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_players_per_region_within_5_percent(spark, tables_root, folder):
    t = _tables(spark, tables_root, folder)
    exact = {
        r["region_id"]: r["n"]
        for r in t["regions"].where("region_id is not null").groupBy("region_id").agg(F.count_distinct("user_id").alias("n")).collect()
    }
    approx = {r["region_id"]: r["players_estimate"] for r in regions.approx_distinct_players_per_region(t["regions"]).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_players_per_chart_within_5_percent(spark, tables_root, folder):
    t = _tables(spark, tables_root, folder)
    keyed = t["b50"].where("music_id is not null and level is not null")
    exact = {
        (r["music_id"], r["level"]): r["n"]
        for r in keyed.groupBy("music_id", "level").agg(F.count_distinct("user_id").alias("n")).collect()
    }
    approx = {(r["music_id"], r["level"]): r["players_estimate"] for r in quality.approx_chart_player_counts(t["b50"]).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def _rank_window(values, v):
    """1-based ranks that value ``v`` occupies in ascending ``values``."""
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    return lo, hi


@pytest.mark.parametrize("folder", FOLDERS)
def test_median_plays_rank_error(spark, tables_root, folder):
    t = _tables(spark, tables_root, folder)
    per_region = {}
    for r in t["regions"].where("region_id is not null and play_count is not null").select("region_id", "play_count").collect():
        per_region.setdefault(r["region_id"], []).append(r["play_count"])
    for r in regions.approx_play_count_median_per_region(t["regions"]).collect():
        values = sorted(per_region.get(r["region_id"], []))
        if not values:
            assert r["median_plays"] is None
            continue
        n = len(values)
        lo, hi = _rank_window(values, r["median_plays"])
        target = math.ceil(n / 2)
        assert lo <= hi, "median is not one of the values"
        assert min(abs(k - target) for k in range(lo, hi + 1)) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_rating_quantiles_rank_error(spark, tables_root, folder):
    t = _tables(spark, tables_root, folder)
    values = sorted(r[0] for r in t["players"].where("player_rating is not null").select("player_rating").collect())
    n = len(values)
    for r in ratings.approx_rating_quantiles(t["players"]).collect():
        lo, hi = _rank_window(values, r["rating"])
        target = math.ceil(r["q"] * n)
        assert lo <= hi
        assert min(abs(k - target) for k in range(lo, hi + 1)) <= 0.01 * n
