"""What single plays add to a player's rating, and which charts raise ratings at each level."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelens.operators.asof import latest_before
from scorelens.operators.bands import assign_bands
from scorelens.plans.plays import BEST_SCORES, usable_plays
from scorelens.plans.recommend import CHART_KEY
from scorelens.schemas import SCORE_LOG

# The best score rating a player had reached on a chart before each play of it.
CHART_BEST = """max(dx_rating) OVER (PARTITION BY user_id, music_id, level ORDER BY play_time
    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '0.000001' SECOND PRECEDING)"""


def _add_up(rows: Iterator[tuple], n: int) -> Iterator[tuple]:
    """Total and smallest of a player's ``n`` best charts after each time at which a chart's best rose.

    Rows hold user, time, the chart's new best and its old one (None at first), by user and time.
    Nothing comes while a player has fewer than ``n`` charts.
    """
    for user, events in groupby(rows, key=lambda r: r[0]):
        bests: list[int] = []
        for time, changes in groupby(events, key=lambda r: r[1]):
            for _, _, new, old in changes:
                if old is not None:
                    del bests[bisect_left(bests, old)]
                insort(bests, new)
            if len(bests) >= n:
                yield user, time, sum(bests[-n:]), bests[-n]


def rating_changes(plays: DataFrame, n: int = BEST_SCORES) -> DataFrame:
    """Each player's rating after every time at which a chart's best rose: ``rating`` and its lowest part ``entry``.

    Expects distinct plays with ``chart_best``.  A chart's best can rise only as
    often as there are score ratings, so even a shared account sends a bounded
    number of rows, whatever it plays.
    """
    rises = (
        plays.where(F.col("dx_rating") > F.coalesce("chart_best", F.lit(-1)))
        .groupBy("user_id", "play_time", *CHART_KEY)
        .agg(F.max("dx_rating").alias("new"), F.max("chart_best").alias("old"))
        .select("user_id", "play_time", "new", "old")
        .repartition("user_id")
        .sortWithinPartitions("user_id", "play_time")
    )

    schema = pa.schema([("user_id", pa.int64()), ("play_time", pa.timestamp("us")), ("rating", pa.int64()), ("entry", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns], strict=True))
        for changes in batched(_add_up(rows, n), 10000):
            columns = [pa.array(c, t) for c, t in zip(zip(*changes, strict=True), schema.types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return rises.mapInArrow(run, "user_id bigint, play_time timestamp_ntz, rating bigint, entry int")


def rated_plays(log: DataFrame, n: int = BEST_SCORES) -> DataFrame:
    """Plays with the player's ``rating`` before them and the ``gain`` they alone brought.

    The rating adds up the ``n`` best charts of all earlier plays; plays before
    which a player had fewer charts are left out.  A play gains what it
    exceeds: its chart's best so far or the lowest of the ``n``, whichever is
    higher.  Repeated uploads count once and late rows where their time puts them.
    """
    columns = SCORE_LOG.fieldNames()
    plays = usable_plays(log, "dx_rating", "play_time").select(*columns).distinct().withColumn("chart_best", F.expr(CHART_BEST))
    rated = latest_before(plays, rating_changes(plays, n), "user_id", "play_time", ["rating", "entry"])
    gain = F.greatest(F.col("dx_rating") - F.greatest("entry", "chart_best"), F.lit(0))
    return rated.where(F.col("rating").isNotNull()).select(*columns, "rating", gain.alias("gain"))


def charts_that_raise_ratings(log: DataFrame, n: int = BEST_SCORES) -> DataFrame:
    """Per rating band and chart: plays, how many raised the player's rating, and what they gained.

    A play counts in every band that the rating before it falls in.  Plays
    are added up per rating and chart within each task before bands are formed.
    """
    sums = [F.count(F.lit(1)).alias("plays"), F.count_if(F.col("gain") > 0).alias("raises"), F.sum("gain").alias("total_gain")]
    counted = rated_plays(log, n).groupBy("rating", *CHART_KEY).agg(*sums)
    per_band = assign_bands(counted, "rating").groupBy("band", *CHART_KEY)
    return per_band.agg(*[F.sum(c).alias(c) for c in ("plays", "raises", "total_gain")]).withColumn(
        "mean_gain", F.col("total_gain") / F.col("plays")
    )
