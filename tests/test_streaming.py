"""Streaming jobs equal their batch versions, across stops, restarts and replayed batches."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from scorelens import queries, streaming
from scorelens.plans import recommend, regions
from scorelens.plans.ratings import rating_histogram_full
from scorelens.schemas import TABLES
from scorelens.sources.tables import load_table, stream_table
from tests.helpers import diff, norm, rows_of_spark

PARTS = 4
SQL_DIR = Path(queries.__file__).parent / "plans" / "sql"


def _split(spark, df, folder):
    """Write ``df`` as PARTS files; first plays of the early years arrive late, in the last one."""
    part = F.pmod(F.xxhash64(*df.columns), F.lit(PARTS - 1))
    late = F.col("created") < "2022-01-01" if "created" in df.columns else F.pmod(F.xxhash64(*df.columns), F.lit(PARTS)) == 0
    numbered = df.withColumn("_part", F.when(late, PARTS - 1).otherwise(part))
    for i in range(PARTS):
        numbered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part{i}")
    return [f"{folder}/part{i}" for i in range(PARTS)]


def _feed(parts, inbox, upto):
    """Move the first ``upto`` part folders' files into the watched folder."""
    os.makedirs(inbox, exist_ok=True)
    for i, part in enumerate(parts[:upto]):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                target = f"{inbox}/p{i}-{name}"
                if not os.path.exists(target):
                    os.link(f"{part}/{name}", target)


def _drop_last_commit(run):
    commits = f"{run.checkpoint}/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(f"{commits}/{last}")
    checksum = f"{commits}/.{last}.crc"
    if os.path.exists(checksum):
        os.remove(checksum)


def _run_twice(spark, scratch, table, source_df, start_job):
    """Run a job over half the files, forget its last commit, then run over all files."""
    parts = _split(spark, source_df, f"{scratch}/parts")
    inbox = f"{scratch}/inbox"
    run = streaming.StreamRun(f"{scratch}/run")
    _feed(parts, inbox, 2)
    start_job(stream_table(spark, inbox, TABLES[table], max_files_per_trigger=1), run)
    _drop_last_commit(run)
    _feed(parts, inbox, PARTS)
    return start_job(stream_table(spark, inbox, TABLES[table], max_files_per_trigger=1), run)


@pytest.fixture()
def odd(tables_root):
    path = os.path.join(tables_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("odd tables missing")
    return path


def test_play_totals_stream(spark, scratch, odd):
    source = load_table(spark, odd, "regions")
    job = _run_twice(spark, scratch, "regions", source, lambda s, r: streaming.play_totals_stream(spark, s, r))
    got, want = rows_of_spark(job.result()), rows_of_spark(regions.play_totals_per_player(source))
    assert got == want, diff(got, want)


@pytest.mark.parametrize("kind", ["common", "first"])
def test_players_by_region_stream(spark, scratch, odd, kind):
    source = load_table(spark, odd, "regions")
    job = _run_twice(
        spark, scratch, "regions", source, lambda s, r: streaming.players_by_region_stream(spark, s, r, kind)
    )
    batch = regions.players_by_common_region if kind == "common" else regions.players_by_first_region
    got, want = rows_of_spark(job.result()), rows_of_spark(batch(source))
    assert got == want, diff(got, want)


def test_region_mismatch_stream(spark, scratch, odd):
    source = load_table(spark, odd, "regions")
    job = _run_twice(spark, scratch, "regions", source, lambda s, r: streaming.region_mismatch_stream(spark, s, r))
    got, want = rows_of_spark(job.result()), rows_of_spark(regions.region_mismatch(source))
    assert got == want, diff(got, want)


def test_region_mismatch_stream_retracts(spark, scratch):
    # Made-up play history: user 1 starts in region 3 but plays most in 8;
    # a later file gives region 3 the most plays, so the user agrees again.
    schema = "user_id bigint, region_id int, play_count bigint, created string"
    rows = [(1, 3, 5, "2023-01-01"), (1, 8, 9, "2023-02-01"), (2, 1, 1, "2023-01-05")]
    later = [(1, 3, 50, "2024-01-01")]
    as_table = lambda data: spark.createDataFrame(data, schema).withColumn("created", F.to_timestamp_ntz("created"))
    inbox = f"{scratch}/inbox"
    as_table(rows).coalesce(1).write.parquet(inbox)
    run = streaming.StreamRun(f"{scratch}/run")
    job = streaming.region_mismatch_stream(spark, stream_table(spark, inbox, TABLES["regions"]), run)
    assert [tuple(r) for r in job.result().collect()] == [(1, "上海", "广东")]
    as_table(later).coalesce(1).write.mode("append").parquet(inbox)
    job = streaming.region_mismatch_stream(spark, stream_table(spark, inbox, TABLES["regions"]), run)
    assert job.result().count() == 0


def test_rating_histogram_stream(spark, scratch, odd):
    source = load_table(spark, odd, "players")
    job = _run_twice(spark, scratch, "players", source, lambda s, r: streaming.rating_histogram_stream(spark, s, r))
    got, want = rows_of_spark(job.result()), rows_of_spark(rating_histogram_full(source))
    assert got == want, diff(got, want)


def test_chart_pass_stats_stream(spark, scratch, odd):
    source = load_table(spark, odd, "b50")
    players = load_table(spark, odd, "players")
    job = _run_twice(
        spark, scratch, "b50", source, lambda s, r: streaming.chart_pass_stats_stream(spark, s, players, r)
    )
    got, want = rows_of_spark(job.result()), rows_of_spark(recommend.chart_pass_stats(source, players))
    assert got == want, diff(got, want)


def test_popular_ranking_stream(spark, scratch, odd):
    source = load_table(spark, odd, "b50")
    players = load_table(spark, odd, "players")
    musics = load_table(spark, odd, "musics")
    job = _run_twice(
        spark, scratch, "b50", source, lambda s, r: streaming.popular_ranking_stream(spark, s, players, musics, r)
    )
    got = rows_of_spark(job.result())
    want = rows_of_spark(recommend.ranking_by_band(players, source, musics, recommend.POPULAR))
    assert got == want, diff(got, want)


@pytest.mark.parametrize(
    "name", ["play_totals_per_player", "players_by_common_region", "players_by_first_region", "region_mismatch",
             "rating_histogram_full", "chart_pass_stats_by_band", "popular_ranking_by_band"],
)
def test_stream_queries_equal_batch_queries(spark, odd, name):
    stream = {"play_totals_per_player": "play_totals", "rating_histogram_full": "rating_histogram"}.get(name, name)
    got, want = (rows_of_spark(getattr(queries, q)(spark, odd)) for q in (f"stream_{stream}", name))
    assert got == want, diff(got, want)


def test_a_stream_without_rows_has_an_empty_result(spark, scratch):
    spark.createDataFrame([], TABLES["regions"]).write.parquet(f"{scratch}/inbox")
    run = streaming.StreamRun(f"{scratch}/run")
    job = streaming.region_mismatch_stream(spark, stream_table(spark, f"{scratch}/inbox", TABLES["regions"]), run)
    assert job.result().count() == 0
