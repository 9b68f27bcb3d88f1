"""Chart families: what they tell about players that they have not seen."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from scorelens.plans.families import chart_families
from scorelens.schemas import PLAYERS, SCORE_LOG
from scorelens.sources.tables import load_table


@pytest.fixture()
def tables(spark, tables_root):
    folder = os.path.join(tables_root, "sf0.1")
    return load_table(spark, folder, "score_log"), load_table(spark, folder, "players")


def test_families_do_not_depend_on_row_order(tables):
    log, players = tables
    one, two = (set(map(tuple, chart_families(t, players).collect())) for t in (log, log.repartition(7).orderBy(F.rand(3))))
    assert one == two and len({f for f, *_ in one}) == 24


def test_no_plays_have_no_families(spark):
    assert chart_families(spark.createDataFrame([], SCORE_LOG), spark.createDataFrame([], PLAYERS)).count() == 0
