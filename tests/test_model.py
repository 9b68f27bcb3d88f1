"""The pass model scores held-out players better than chance and ranks every partly passed chart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from scorelens.plans import model, recommend
from scorelens.sources.tables import load_table


@pytest.fixture(scope="module")
def t(spark, tables_root):
    path = os.path.join(tables_root, "sf0.01")
    if not os.path.isdir(path):
        pytest.skip("sf0.01 missing")
    return {n: load_table(spark, path, n) for n in ["players", "b50", "musics"]}


def test_chart_features_help_on_unseen_players(t):
    table = model.pass_training_table(model.pass_counts(t["b50"], t["players"], t["musics"])).persist()
    train = table.where(~F.col("held_out"))
    full = model.held_out_auc(model.fit_pass_model(train), table)
    basic = model.held_out_auc(model.fit_pass_model(train, model.BASIC_FEATURES), table)
    print("held-out AUC", full, basic)
    assert full > basic > 0.55
    table.unpersist()


def test_training_weights_cover_every_banded_row(t):
    table = model.pass_training_table(model.pass_counts(t["b50"], t["players"], t["musics"]))
    total = table.agg(F.sum("weight")).first()[0]
    stats = recommend.chart_pass_stats(t["b50"], t["players"])
    assert total >= stats.agg(F.sum("total_player")).first()[0]


def test_ranks_each_partly_passed_chart_once(t):
    out = model.pass_probability_model(t["players"], t["b50"], t["musics"])
    assert out.where((F.col("predicted_pass") < 0) | (F.col("predicted_pass") > 1)).count() == 0
    assert out.groupBy("band", "rank").count().where("count > 1").count() == 0
