"""Readers and writers: ordered CSV, published rows and band documents round-trip exactly."""

from __future__ import annotations

import json
import os
from decimal import Decimal

from scorelens.schemas import PLAYERS, RATING_TABLE
from scorelens.sources.sinks import publish_rows, write_band_document
from scorelens.sources.tables import read_ordered_csv, read_table


def test_ordered_csv_keeps_file_order(spark, scratch):
    # Made-up lookup rows, deliberately not sorted by any column.
    lines = ["target_rating,difficulty,achievement,extra", "262,13.6,970000,x", "262,12.6,995000,y",
             "240,11.0,1005000,z", "262,12.2,1000000,w"]
    path = os.path.join(scratch, "rating_table.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    rows = read_ordered_csv(spark, path, RATING_TABLE).orderBy("row_no").collect()
    assert [tuple(r) for r in rows] == [
        (1, 262, Decimal("13.6"), 970000), (2, 262, Decimal("12.6"), 995000),
        (3, 240, Decimal("11.0"), 1005000), (4, 262, Decimal("12.2"), 1000000),
    ]


def test_read_table_binds_by_name_and_ignores_extra_columns(spark, scratch):
    df = spark.createDataFrame([(1, 5, "x")], "player_rating int, user_id bigint, name string")
    df.write.parquet(os.path.join(scratch, "players.parquet"))
    got = read_table(spark, os.path.join(scratch, "players.parquet"), PLAYERS)
    assert got.columns == ["user_id", "player_rating"] and tuple(got.first()) == (5, 1)


def test_publish_rows_round_trip(spark, scratch):
    df = spark.createDataFrame([("上海市", 2), ("未知", 2), ("北京市", 5), (None, 1)], "region_id string, len bigint")
    out = os.path.join(scratch, "map")
    publish_rows(df, out, "csv", order_by=["len"], single_file=True)
    files = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(files) == 1
    back = spark.read.option("header", True).schema("region_id string, len bigint").csv(out)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_band_document_round_trip_keeps_nulls(spark, scratch):
    nested = spark.createDataFrame(
        [(1100, [("a", None)]), (1000, []), (16400, [("b", "x")])],
        "band int, data array<struct<music_title:string, color:string>>",
    )
    out = os.path.join(scratch, "doc")
    write_band_document(nested, out)
    (part,) = [f for f in os.listdir(out) if f.startswith("part-")]
    with open(os.path.join(out, part), encoding="utf-8") as f:
        doc = json.loads(f.read())
    assert list(doc) == ["1000", "1100", "16400"]
    assert doc["1100"] == {"data": [{"music_title": "a", "color": None}]}
    assert doc["1000"] == {"data": []}
