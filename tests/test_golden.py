"""The analyses on the hand-worked dataset give the hand-worked answers."""

from __future__ import annotations

import json

import pytest

from scorelens.functions.text import DEFAULT_COVER_BASE
from scorelens.plans import ratings, recommend, regions
from scorelens.sources.sinks import band_document
from tests.fixtures import tables

BASE = DEFAULT_COVER_BASE

EXPECTED_POPULAR = [
    (12900, 1, "MASTER", "Alpha", "12.5", "66.67%", 2, 100, "100.0000%", "#a147eb", BASE + "100.png", "A / 12 / SD"),
    (12900, 2, "MASTER", "always", "13.0", "50.0%", 1, 300, "99.5000%", "#a147eb", BASE + "300.png", "a / 13 / SD"),
    (12900, 3, "MASTER", "カラフル", "12.6", "50.0%", 1, 10200, "99.5000%", "#a147eb", BASE + "200.png", "か / 12+ / DX"),
    (12900, 4, "EXPERT", "東京", "12.0", "33.33%", 1, 10000, "100.5000%", "#fa6a7d", BASE + "0.png", "と / 12 / SD"),
    (13000, 1, "MASTER", "Alpha", "12.5", "66.67%", 2, 100, "100.0000%", "#a147eb", BASE + "100.png", "A / 12 / SD"),
    (13000, 2, "MASTER", "カラフル", "12.6", "50.0%", 1, 10200, "99.5000%", "#a147eb", BASE + "200.png", "か / 12+ / DX"),
    (13000, 3, "EXPERT", "東京", "12.0", "33.33%", 1, 10000, "100.5000%", "#fa6a7d", BASE + "0.png", "と / 12 / SD"),
]


@pytest.fixture(scope="module")
def t(spark):
    return tables(spark)


def _args(t):
    return t["players"], t["b50"], t["musics"], t["rating_table"], t["readings"]


def test_popular_recommendations(t):
    rows = recommend.recommendations_by_band(*_args(t), recommend.POPULAR).orderBy("band", "rank").collect()
    assert [tuple(r) for r in rows] == EXPECTED_POPULAR


def test_easiest_recommendations(t):
    rows = recommend.recommendations_by_band(*_args(t), recommend.EASIEST).orderBy("band", "rank").collect()
    order = {}
    for r in rows:
        order.setdefault(r["band"], []).append(r["music_id"])
    assert order == {12900: [10000, 100, 10200, 300], 13000: [10000, 100, 10200]}


def test_one_rating_uses_the_band_it_floors_to(t):
    rows = recommend.recommend_for_rating(*_args(t), 13042).orderBy("rank").collect()
    assert [tuple(r) for r in rows] == [e[1:] for e in EXPECTED_POPULAR if e[0] == 13000]


def test_document_has_every_band_in_order(t):
    lists = recommend.recommendation_lists(*_args(t), recommend.POPULAR)
    doc = json.loads(band_document(lists).first()["value"])
    assert list(doc) == [str(b) for b in range(1000, 16401, 100)]
    assert [e["music_id"] for e in doc["12900"]["data"]] == [100, 300, 10200, 10000]
    assert doc["1000"] == {"data": []}
    assert doc["13000"]["data"][0] == {
        "level": "MASTER", "music_title": "Alpha", "difficulty": "12.5", "pass_rate": "66.67%",
        "passed_players": 2, "music_id": 100, "nessacary": "100.0000%", "color": "#a147eb",
        "cover_pic": BASE + "100.png", "hint": "A / 12 / SD",
    }


def test_play_count_vs_rating(t):
    got = sorted(tuple(r) for r in ratings.play_count_vs_rating(t["regions"], t["players"]).collect())
    assert got == [(12950, 4), (13000, 25), (13050, 7), (13099, 10), (13100, 32)]


def test_histograms(t):
    low = {r["label"]: r["count"] for r in ratings.rating_histogram_below_10000(t["players"]).collect()}
    assert len(low) == 100 and low["900-1000"] == 1 and sum(low.values()) == 1
    high = {r["label"]: r["count"] for r in ratings.rating_histogram_from_10000(t["players"]).collect()}
    assert len(high) == 65 and sum(high.values()) == 5
    assert (high["12900-13000"], high["13000-13100"], high["13100-13200"]) == (1, 3, 1)


def test_region_counts(t):
    common = {r["region_id"]: r["len"] for r in regions.players_by_common_region(t["regions"]).collect()}
    assert common == {"上海市": 2, "未知": 2, "内蒙古自治区": 1, "广东省": 1}
    first = {r["region_id"]: r["len"] for r in regions.players_by_first_region(t["regions"]).collect()}
    assert first == {"未知": 2, "上海市": 1, "内蒙古自治区": 1, "北京市": 1, "广东省": 1}


def test_region_mismatch(t):
    got = sorted(tuple(r) for r in regions.region_mismatch(t["regions"]).collect())
    assert got == [(1, "北京", "上海"), (3, "25", "99")]
