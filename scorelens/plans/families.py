"""Families of charts that the same kinds of players pass or fail."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorelens.plans.plays import usable_plays
from scorelens.plans.recommend import CHART_KEY, PASS_ACHIEVEMENT
from scorelens.session import cut_lineage

# Players are told apart by ratings in steps of this width.
STEP, LAST_STEP = 1000, 16
# Average players that every chart starts with, so that few plays don't make a profile.
PRIOR = 1.0
FAMILIES = 24


def player_profiles(log: DataFrame, players: DataFrame) -> DataFrame:
    """Per chart, its ``players`` and a ``profile`` of who passes it and who fails.

    The profile holds, for each step of ratings, the share of those who pass the
    chart that are rated below the step's end, then the same for those who
    fail.  Charts with like players at neighbouring ratings are thus close.  A
    chart with few plays leans towards the profile of all charts together.
    """
    tried = usable_plays(log).groupBy("user_id", *CHART_KEY).agg(F.max(F.col("achievement") >= PASS_ACHIEVEMENT).alias("passed"))
    rated = players.where(F.col("player_rating").isNotNull()).select("user_id", F.floor(F.col("player_rating") / STEP).alias("step"))
    below = [F.count_if((F.col("passed") == passed) & (F.col("step") <= step)) for passed in (True, False) for step in range(LAST_STEP)]
    charts = cut_lineage(tried.join(rated, "user_id").groupBy(*CHART_KEY).agg(
        F.count(F.lit(1)).alias("players"), F.count_if("passed").alias("passes"), F.array(*below).alias("below")
    ))
    sums = [F.coalesce(F.sum(F.col("below")[i]), F.lit(0)).alias(f"below{i}") for i in range(len(below))]
    everyone = charts.agg(F.coalesce(F.sum("players"), F.lit(0)), F.coalesce(F.sum("passes"), F.lit(0)), *sums).first()
    totals = [everyone[1]] * LAST_STEP + [everyone[0] - everyone[1]] * LAST_STEP
    usual = [n / max(total, 1) for n, total in zip(everyone[2:], totals, strict=True)]
    profile = [
        (F.col("below")[i] + PRIOR * usual[i]) / ((F.col("passes") if i < LAST_STEP else F.col("players") - F.col("passes")) + PRIOR)
        for i in range(len(below))
    ]
    return charts.select(*CHART_KEY, "players", F.array(*profile).alias("profile"))


def chart_families(log: DataFrame, players: DataFrame, families: int = FAMILIES) -> DataFrame:
    """Charts grouped by who passes and who fails them: ``family, rank, music_id, level, players, distance``.

    Families are numbered from the one with the highest-rated players, and their
    most typical charts come first.  Plays are reduced to counts per chart, so
    the clustering sees one row per chart; these are put into one order, which
    keeps the families the same however the plays are stored.
    """
    charts = player_profiles(log, players).repartition(1).sortWithinPartitions(*CHART_KEY)
    charts = cut_lineage(charts.withColumn("features", array_to_vector("profile")))
    if charts.isEmpty():
        return charts.select(F.lit(1).alias("family"), F.lit(1).alias("rank"), *CHART_KEY, "players", F.lit(0.0).alias("distance"))
    model = KMeans(k=families, seed=1, maxIter=50).fit(charts)
    centres = sorted((float(c.sum()), i, c.tolist()) for i, c in enumerate(model.clusterCenters()))
    known = charts.sparkSession.createDataFrame(
        [(i, family, c) for family, (_, i, c) in enumerate(centres, 1)], "prediction int, family int, centre array<double>"
    )
    apart = F.aggregate(F.zip_with("profile", "centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda total, x: total + x)
    typical = Window.partitionBy("family").orderBy("distance", *CHART_KEY)
    return (
        model.transform(charts).join(F.broadcast(known), "prediction").withColumn("distance", F.round(F.sqrt(apart), 9))
        .withColumn("rank", F.row_number().over(typical)).select("family", "rank", *CHART_KEY, "players", "distance")
    )
