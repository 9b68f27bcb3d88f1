"""Streaming jobs over the score, play and player tables.

Every job reduces each micro-batch to the rows its result needs and writes
them to a folder named by the batch id.  A batch replayed after a failure
overwrites its own folder, so no row is lost or counted twice, and the result
is a plain aggregation over the folders.  Results that are bounded by the
catalogue are carried on from batch to batch instead, so that the newest
folder holds them whole.  ``StreamRun`` names the folders; a job started with
the same ones resumes where the last run stopped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scorelens.functions.bands import BAND_STEP, WIDE_WIDTH
from scorelens.operators.bands import band_grid
from scorelens.operators.histogram import histogram_bins
from scorelens.plans import regions as region_plans
from scorelens.plans.catalogue import chart_catalogue
from scorelens.plans.plays import BEST_SCORES, usable_plays
from scorelens.plans.recommend import (
    CHART_KEY,
    LIST_LENGTH,
    LISTING_KEY,
    PASS_ACHIEVEMENT,
    POPULAR,
    chart_floor_counts,
    floors_to_bands,
    partly_passed,
    rank_charts,
)

Summary = Callable[[DataFrame], DataFrame]


@dataclass
class StreamRun:
    """Where a streaming job keeps its output and progress.

    ``folder`` must be shared by all executors (under ``spark.checkpoint.dir``
    on a cluster).  ``available_now`` processes what is there and stops;
    otherwise the query keeps running with ``interval`` between batches.
    """

    folder: str
    available_now: bool = True
    interval: str = "30 seconds"

    @property
    def checkpoint(self) -> str:
        return f"{self.folder.rstrip('/')}/checkpoint"

    def table(self, name: str = "summaries") -> str:
        return f"{self.folder.rstrip('/')}/{name}"


class StreamJob:
    """A started streaming query and the view of its current result."""

    def __init__(self, query: StreamingQuery, view: Callable[[], DataFrame]):
        self.query = query
        self._view = view

    def result(self) -> DataFrame:
        return self._view()


def _write(rows: DataFrame, table: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")


def _newest(spark: SparkSession, table: str) -> DataFrame:
    """The rows of the newest batch that has any."""
    rows = spark.read.parquet(table)
    return rows.where(F.col("batch") == rows.agg(F.max("batch")).first()[0]).drop("batch")


def _start(
    stream: DataFrame, run: StreamRun, summarise: Summary, carry: Summary | None = None, publish: Callable[[int], None] | None = None
) -> StreamingQuery:
    """Write a summary of every micro-batch; with ``carry``, one of all batches so far, made from the last one and the new rows."""
    spark = stream.sparkSession
    # Readers, and the first batch, find an empty table.
    empty = spark.createDataFrame([], summarise(stream).schema)
    empty.write.mode("ignore").parquet(f"{run.table()}/batch=-1")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = summarise(batch)
        if carry:
            rows = carry(rows.unionByName(spark.read.schema(rows.schema).parquet(f"{run.table()}/batch={batch_id - 1}")))
        _write(rows, run.table(), batch_id)
        if publish:
            publish(batch_id)

    writer = stream.writeStream.option("checkpointLocation", run.checkpoint).foreachBatch(on_batch)
    writer = writer.trigger(availableNow=True) if run.available_now else writer.trigger(processingTime=run.interval)
    query = writer.start()
    if run.available_now:
        query.awaitTermination()
    return query


def play_totals_stream(spark: SparkSession, regions: DataFrame, run: StreamRun) -> StreamJob:
    """Running total plays per player (nulls skipped, all-null gives 0)."""
    query = _start(regions, run, lambda rows: rows.groupBy("user_id").agg(F.sum("play_count").alias("play_count")))
    return StreamJob(query, lambda: region_plans.play_totals_per_player(spark.read.parquet(run.table())))


def _picked_rows(regions: DataFrame) -> DataFrame:
    """The most-played and the first row of each player: all that later picks can still depend on."""
    picks = region_plans.region_picks(regions).select("user_id", F.explode(F.array("common", "first")).alias("row"))
    return picks.select("user_id", "row.*")


def players_by_region_stream(spark: SparkSession, regions: DataFrame, run: StreamRun, kind: str = "common") -> StreamJob:
    """Players per full region name of their current most-played (``common``) or first row.

    Late rows with an earlier ``created`` still win; there is no event-time cut-off.
    """
    query = _start(regions, run, _picked_rows)
    count = region_plans.players_by_common_region if kind == "common" else region_plans.players_by_first_region
    return StreamJob(query, lambda: count(spark.read.parquet(run.table())))


def region_mismatch_stream(spark: SparkSession, regions: DataFrame, run: StreamRun) -> StreamJob:
    """Players whose first region's short name differs from their most-played one, kept current.

    A user whose later rows make the two agree drops out of the result.
    """
    query = _start(regions, run, _picked_rows)
    return StreamJob(query, lambda: region_plans.region_mismatch(spark.read.parquet(run.table())))


def rating_histogram_stream(
    spark: SparkSession, players: DataFrame, run: StreamRun, start: int = 0, end: int = 16501, width: int = 100
) -> StreamJob:
    """Players per 100-wide rating bin, kept current; every bin shown."""
    bin_start = (F.floor((F.col("player_rating") - start) / width) * width + start).cast("int").alias("bin_start")

    def count(rows: DataFrame) -> DataFrame:
        return rows.groupBy(bin_start).agg(F.count(F.lit(1)).alias("count"))

    query = _start(players, run, count, lambda counts: counts.groupBy("bin_start").agg(F.sum("count").alias("count")))

    def view() -> DataFrame:
        bins = histogram_bins(spark, start, end, width)
        return bins.join(_newest(spark, run.table()), "bin_start", "left").select(
            "bin_start", "bin_end", "label", F.coalesce("count", F.lit(0)).alias("count")
        )

    return StreamJob(query, view)


def _floor_counts(players: DataFrame, pass_achievement: int) -> Summary:
    """Counts of a micro-batch, where joins can't be split at a busy account: it is counted before it meets the players."""
    return lambda rows: chart_floor_counts(rows, players, pass_achievement=pass_achievement, per_player=True)


def _add_floor_counts(counts: DataFrame) -> DataFrame:
    """Counts of :func:`chart_floor_counts` from several batches, added up."""
    passed = F.array(*[F.sum(F.col("passed")[i]) for i in range(WIDE_WIDTH // BAND_STEP)])
    return counts.groupBy("floor", *CHART_KEY).agg(F.sum("score_rows").alias("score_rows"), passed.alias("passed"))


def chart_pass_stats_stream(
    spark: SparkSession, b50: DataFrame, players: DataFrame, run: StreamRun, pass_achievement: int = PASS_ACHIEVEMENT
) -> StreamJob:
    """Per band and chart pass counts of streamed scores against the static player table.

    Charts that come to be passed by every row leave the result.
    """
    query = _start(b50, run, _floor_counts(players, pass_achievement), _add_floor_counts)
    return StreamJob(query, lambda: partly_passed(floors_to_bands(_newest(spark, run.table()))))


def popular_ranking_stream(
    spark: SparkSession,
    b50: DataFrame,
    players: DataFrame,
    musics: DataFrame,
    run: StreamRun,
    k: int = LIST_LENGTH,
    pass_achievement: int = PASS_ACHIEVEMENT,
) -> StreamJob:
    """Each band's popular top-``k`` list, published anew with every micro-batch.

    Lists and the counts behind them are bounded by bands times catalogue
    charts, not by the scores.  Bands whose list empties keep a row without a rank.
    """

    def publish(batch_id: int) -> None:
        counts = spark.read.parquet(f"{run.table()}/batch={batch_id}")
        ranked = rank_charts(partly_passed(floors_to_bands(counts)), chart_catalogue(musics), POPULAR, k)
        lists = ranked.select("band", "rank", *LISTING_KEY, "passed_players", F.col("pass_rate_text").alias("pass_rate"))
        _write(band_grid(spark).select("band").join(lists, "band", "left"), run.table("lists"), batch_id)

    query = _start(b50, run, _floor_counts(players, pass_achievement), _add_floor_counts, publish)
    return StreamJob(query, lambda: _newest(spark, run.table("lists")).where(F.col("rank").isNotNull()))


def player_ratings_stream(spark: SparkSession, log: DataFrame, run: StreamRun, n: int = BEST_SCORES) -> StreamJob:
    """Every player's rating, charts in it, plays and latest play, kept current as single plays stream in.

    A play counts once, however often and however far apart it arrives, and
    late plays count in full, so Spark's state remembers a digest of every play
    without a cut-off; keep that state in RocksDB for large logs.  The run's
    ``summaries`` table keeps the best scores behind the ratings, one row per
    player, chart and batch that played it.
    """
    columns = ["user_id", *CHART_KEY, "achievement", "dx_rating", "play_time"]
    plays = usable_plays(log, "dx_rating", "play_time").select(*columns)
    digest = F.sha2(F.concat_ws(",", *[F.col(c).cast("string") for c in columns]), 256)
    new = plays.withColumn("play", F.unhex(digest)).dropDuplicates(["play"]).drop("play")

    def best(rows: DataFrame) -> DataFrame:
        return rows.groupBy("user_id", *CHART_KEY).agg(
            F.max(F.struct("dx_rating", "achievement")).alias("best"), F.count(F.lit(1)).alias("plays"), F.max("play_time").alias("last_play")
        ).select("user_id", *CHART_KEY, "best.*", "plays", "last_play")

    query = _start(new, run, best)

    def view() -> DataFrame:
        charts = spark.read.parquet(run.table()).groupBy("user_id", *CHART_KEY).agg(
            F.max("dx_rating").alias("dx_rating"), F.sum("plays").alias("plays"), F.max("last_play").alias("last_play")
        )
        counted = F.slice(F.sort_array(F.collect_list("dx_rating"), asc=False), 1, n)
        return charts.groupBy("user_id").agg(
            counted.alias("counted"), F.sum("plays").alias("plays"), F.max("last_play").alias("last_play")
        ).select(
            "user_id",
            F.aggregate("counted", F.lit(0).cast("bigint"), lambda total, x: total + x).alias("rating"),
            F.size("counted").cast("bigint").alias("charts"),
            "plays",
            "last_play",
        )

    return StreamJob(query, view)
