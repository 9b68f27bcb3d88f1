"""Constant outliers against a leave-one-out computation in pandas, and progress invariants."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from scorelens import queries
from scorelens.plans import recommend
from tests import fixtures

Z = recommend.OUTLIER_Z


def brute_outliers(players: pd.DataFrame, b50: pd.DataFrame, musics: pd.DataFrame) -> dict:
    """Every chart compared with each other chart of its band and constant, one group at a time."""
    scores = b50.dropna(subset=["music_id", "level"]).merge(
        players.dropna(subset=["player_rating"])[["user_id", "player_rating"]], on="user_id"
    )
    constants = musics.dropna(subset=["difficulty"])[["id", "level", "difficulty"]].drop_duplicates()
    constants = constants.rename(columns={"id": "music_id"})
    constants["difficulty"] = constants["difficulty"].astype(str)
    out = {}
    for lo in range(1000, 16401, 100):
        hi = lo + 200 if lo < 13000 else lo + 100
        target = hi // 50
        band = scores[(scores.player_rating >= lo) & (scores.player_rating < hi)]
        if band.empty:
            continue
        passes = (band.achievement.fillna(-1) >= 970000) & (band.dx_rating.fillna(-1) >= target)
        per_chart = (
            band.assign(p=passes.astype(int))
            .groupby(["music_id", "level"])
            .agg(score_rows=("p", "size"), passed_rows=("p", "sum"))
            .reset_index()
        )
        per_chart = per_chart.merge(constants, on=["music_id", "level"])
        per_chart["rate"] = per_chart.passed_rows / per_chart.score_rows
        for _, group in per_chart.groupby("difficulty"):
            rates, rows = group.rate.to_numpy(), group.score_rows.to_numpy()
            for i, row in enumerate(group.itertuples()):
                others, weights = np.delete(rates, i), np.delete(rows, i)
                if len(others) < 2:
                    continue
                mean = np.average(others, weights=weights)
                std = np.sqrt(np.average((others - mean) ** 2, weights=weights))
                if std <= recommend.MIN_PEER_STD:
                    continue
                z = (row.rate - mean) / np.sqrt(std**2 + mean * (1 - mean) / row.score_rows)
                key = (lo, int(row.music_id), int(row.level), row.difficulty)
                out[key] = (int(row.score_rows), int(row.passed_rows), len(others), mean, std, z)
    return out


def spark_outliers(df) -> dict:
    return {
        (r.band, r.music_id, r.level, str(r.difficulty)): (
            r.score_rows, r.passed_rows, r.peer_charts, r.peer_mean_rate, r.peer_std_rate, r.z_score
        )
        for r in df.collect()
    }


def assert_same_outliers(got: dict, every: dict) -> None:
    want = {k: v for k, v in every.items() if abs(v[5]) >= Z}
    # A chart whose |z| lies within rounding of the threshold may fall on either side.
    unsure = {k for k, v in every.items() if abs(abs(v[5]) - Z) < 1e-9}
    assert set(got) - unsure == set(want) - unsure
    for key in set(got) & set(want):
        g, w = got[key], want[key]
        assert g[:3] == w[:3], key
        assert np.allclose(g[3:], w[3:], rtol=1e-9, atol=1e-12), (key, g, w)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_outliers_match_leave_one_out(spark, tables_root, folder):
    tables_dir = os.path.join(tables_root, folder)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"{tables_dir} is missing")
    read = lambda name: pd.read_parquet(os.path.join(tables_dir, f"{name}.parquet"))
    want = brute_outliers(read("players"), read("b50"), read("musics"))
    got = spark_outliers(queries.chart_constant_outliers(spark, tables_dir))
    assert got, "no outliers found"
    assert_same_outliers(got, want)


def built_tables(spark):
    """Twelve players of band 13000; four charts of constant 13.0, one far easier than the rest."""
    rng = np.random.default_rng(7)
    players = [(u, 13000 + u) for u in range(1, 13)] + [(99, None)]
    musics = [
        (100, "A", 3, fixtures.d("13.0")),
        (101, "B", 3, fixtures.d("13.0")),
        (102, "C", 3, fixtures.d("13.0")),
        (103, "D", 3, fixtures.d("13.0")),
        (103, "D", 3, fixtures.d("13.0")),
        (104, "E", 3, None),
        (105, "F", 3, fixtures.d("13.0")),
    ]
    pass_share = {100: 0.2, 101: 0.25, 102: 0.3, 103: 0.95, 104: 0.5, 105: 0.5}
    rows = []
    for song, share in pass_share.items():
        for u in range(1, 13):
            ok = rng.random() < share
            rows.append((u, song, 3, 1000000 if ok else 900000, 270))
    # Odd rows: a null achievement, a null score rating, a null chart, a repeat and an unrated player.
    rows += [(1, 100, 3, None, 270), (2, 101, 3, 1000000, None), (3, None, 3, 1000000, 270)]
    rows += [rows[0], (99, 100, 3, 1000000, 270)]
    # Song 105 has three rows only, which all fail: it is compared, but that may be chance.
    rows = [r for r in rows if r[1] != 105] + [(u, 105, 3, 900000, 270) for u in range(1, 4)]
    return (
        spark.createDataFrame(players, fixtures.PLAYERS),
        spark.createDataFrame(rows, fixtures.B50),
        spark.createDataFrame(musics, fixtures.MUSICS),
    )


def test_outliers_on_built_rows(spark):
    players, b50, musics = built_tables(spark)
    got = spark_outliers(recommend.chart_constant_outliers(players, b50, musics))
    every = brute_outliers(players.toPandas(), b50.toPandas(), musics.toPandas())
    assert_same_outliers(got, every)
    assert {k[1] for k in got} == {103}


def test_progress_counts_fit_the_list(spark):
    t = fixtures.tables(spark)
    rows = recommend.player_progress_targets(t["players"], t["b50"], t["musics"]).collect()
    by_user = {r.user_id: r for r in rows}
    assert set(by_user) == {1, 2, 3, 4, 5, 6, 7}
    for r in rows:
        assert 0 <= r.passed_charts <= r.list_charts
        assert r.remaining_charts == r.list_charts - r.passed_charts
    lists = recommend.recommend_for_each_player(t["players"], t["b50"], t["musics"])
    sizes = lists.select("user_id", "music_id", "level").distinct().groupBy("user_id").count().collect()
    for s in sizes:
        assert by_user[s.user_id].list_charts == s["count"]
