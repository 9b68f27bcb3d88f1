"""Invariants over generated inputs: totals add up and results ignore partitioning."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scorelens.plans import ratings, recommend, regions
from scorelens.schemas import B50, PLAYERS, REGIONS

ratings_st = st.lists(st.one_of(st.none(), st.integers(-200, 17000)), min_size=1, max_size=60)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(ratings_st)
def test_bins_add_up_to_in_range_rows(spark, values):
    players = spark.createDataFrame([(i, v) for i, v in enumerate(values)], PLAYERS)
    total = sum(r["count"] for r in ratings.rating_histogram_full(players).collect())
    assert total == sum(1 for v in values if v is not None and 0 <= v < 16500)
    low = sum(r["count"] for r in ratings.rating_histogram_below_10000(players).collect())
    high = sum(r["count"] for r in ratings.rating_histogram_from_10000(players).collect())
    assert low + high == total


region_rows = st.lists(
    st.tuples(
        st.integers(1, 6),
        st.one_of(st.none(), st.sampled_from([1, 3, 8, 25, 99])),
        st.one_of(st.none(), st.integers(0, 5)),
        st.one_of(st.none(), st.integers(0, 3)),
    ),
    min_size=1,
    max_size=40,
)


@SETTINGS
@given(region_rows)
def test_region_counts_add_up_to_players(spark, rows):
    data = [(u, r, p, None if c is None else dt.datetime(2023, 1, 1 + c)) for u, r, p, c in rows]
    df = spark.createDataFrame(data, REGIONS)
    users = len({u for u, *_ in rows})
    assert sum(r["len"] for r in regions.players_by_common_region(df).collect()) == users
    assert sum(r["len"] for r in regions.players_by_first_region(df).collect()) == users
    again = df.repartition(7)
    assert sorted(map(tuple, regions.region_mismatch(again).collect())) == sorted(
        map(tuple, regions.region_mismatch(df.coalesce(1)).collect())
    )


score_rows = st.lists(
    st.tuples(
        st.integers(1, 8),
        st.sampled_from([100, 200]),
        st.sampled_from([2, 3]),
        st.sampled_from([960000, 970000, 1005000, None]),
        st.integers(200, 300),
    ),
    min_size=1,
    max_size=60,
)


@SETTINGS
@given(score_rows, st.lists(st.integers(12000, 14000), min_size=8, max_size=8))
def test_lists_are_bounded_and_partition_free(spark, scores, rating_values):
    players = spark.createDataFrame([(i + 1, r) for i, r in enumerate(rating_values)], PLAYERS)
    b50 = spark.createDataFrame(scores, B50)
    musics = spark.createDataFrame([(100, "a", 2, None), (100, "a", 3, None), (200, "b", 3, None)], "id int, name string, level int, difficulty decimal(3,1)")
    one = recommend.ranking_by_band(players, b50, musics, k=2)
    assert all(r["n"] <= 2 for r in one.groupBy("band").agg(F.count("*").alias("n")).collect())
    many = recommend.ranking_by_band(players.repartition(5), b50.repartition(9), musics, k=2)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))
