"""The export job writes both documents and every chart, map and table it publishes."""

from __future__ import annotations

import json
import os

from scorelens.plans.exports import export_all, write_recommendations
from scorelens.sources.sinks import publish_rows
from tests.fixtures import tables


def _read_text(folder: str) -> str:
    (part,) = [f for f in os.listdir(folder) if f.startswith("part-")]
    with open(os.path.join(folder, part), encoding="utf-8") as f:
        return f.read()


def test_export_all(spark, scratch):
    t = tables(spark)
    out = os.path.join(scratch, "out")
    export_all(t["players"], t["b50"], t["musics"], t["regions"], t["rating_table"], t["readings"], out)
    popular = json.loads(_read_text(os.path.join(out, "data.json")))
    easiest = json.loads(_read_text(os.path.join(out, "data_difficulty.json")))
    assert len(popular) == len(easiest) == 155
    assert [e["music_id"] for e in easiest["12900"]["data"]] == [10000, 100, 10200, 300]
    common = _read_text(os.path.join(out, "region_common")).splitlines()
    assert common[0] == "region_id,len" and common[1].endswith(",2")
    for name in ["pc_rating", "rating_below_10000", "rating_from_10000", "region_first", "manifest", "score_rows_quality"]:
        assert os.path.isdir(os.path.join(out, name)), name
    mismatch = spark.read.option("header", True).csv(os.path.join(out, "region_mismatch"))
    assert sorted(tuple(r) for r in mismatch.collect()) == [("1", "北京", "上海"), ("3", "25", "99")]


def test_single_file_keeps_its_order(spark, scratch):
    rows = spark.range(1000, numPartitions=7).selectExpr("id", "id * 7919 % 1000 AS place")
    publish_rows(rows, os.path.join(scratch, "ordered"), order_by=["place"], single_file=True)
    written = _read_text(os.path.join(scratch, "ordered")).splitlines()[1:]
    assert [int(line.split(",")[1]) for line in written] == list(range(1000))


def test_recommendations_are_returned_as_written(spark, scratch):
    t = tables(spark)
    docs = write_recommendations(t["players"], t["b50"], t["musics"], t["rating_table"], t["readings"], scratch)
    rows = {r.document: json.loads(r.json) for r in docs.collect()}
    assert sorted(rows) == ["data.json", "data_difficulty.json"]
    assert all([int(band) for band in doc] == list(range(1000, 16401, 100)) for doc in rows.values())
