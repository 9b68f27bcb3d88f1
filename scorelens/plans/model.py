"""A learned chance to pass a chart at a band target, for ranking recommendations.

Features are the band's middle rating and target, the chart constant, its
interaction with the rating, and how much more often than charts of the same
constant a chart is passed.  The label is whether a best-score row reaches
the band target (97% and a score rating at least the target).  Scores are
first counted per band and chart: the training table is bounded by bands
times catalogue charts, not by the number of scores, and logistic regression
trains on it with the counts as instance weights, which gives the same fit as
training on every row.  Players whose id hashes into the held-out fold are
kept out of training, and out of the charts' own feature, so the fit can be
scored on unseen players.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorelens.functions.bands import band_ceiling, band_target
from scorelens.operators.joins import join_small
from scorelens.plans.catalogue import chart_catalogue
from scorelens.plans.recommend import CHART_KEY, chart_band_counts, partly_passed
from scorelens.session import cut_lineage

BASIC_FEATURES = ["rating", "difficulty", "target_rating", "difficulty_sq"]
FEATURES = [*BASIC_FEATURES, "rating_difficulty", "ease"]
# Passes added to a chart's own and to its expected ones, so that few scores say little.
PRIOR_PASSES = 5.0
# One player in this many is held out from training, chosen by id hash.
HOLDOUT_FOLDS = 5


def _chart_constants(musics: DataFrame) -> DataFrame:
    """One constant per chart key; keys listed with two constants take the smaller."""
    return (
        chart_catalogue(musics)
        .where(F.col("difficulty").isNotNull())
        .groupBy(*CHART_KEY)
        .agg(F.min("difficulty").cast("double").alias("difficulty"))
    )


def pass_counts(b50: DataFrame, players: DataFrame, musics: DataFrame) -> DataFrame:
    """Score rows and passing rows per (held out, band, chart) with all features of the chart in the band."""
    held_out = F.pmod(F.xxhash64("user_id"), F.lit(HOLDOUT_FOLDS)) == 0
    counts = chart_band_counts(b50, players.withColumn("held_out", held_out), by=["held_out"])
    # Training passes over the counts many times; a checkpoint in the shared
    # folder keeps an executor loss from recomputing the score aggregate.
    counts = cut_lineage(join_small(counts, _chart_constants(musics), CHART_KEY))
    peers = Window.partitionBy("band", "difficulty")
    expected = F.col("score_rows") * F.sum("passed_rows").over(peers) / F.sum("score_rows").over(peers)
    ease = (
        counts.where(~F.col("held_out"))
        .withColumn("expected", expected)
        .groupBy(*CHART_KEY)
        .agg(F.log((F.sum("passed_rows") + PRIOR_PASSES) / (F.sum("expected") + PRIOR_PASSES)).alias("ease"))
    )
    ceiling = band_ceiling(F.col("band"))
    return (
        join_small(counts, ease, CHART_KEY, "left")
        .fillna(0.0, ["ease"])
        .withColumn("rating", (F.col("band") + ceiling) / F.lit(2.0))
        .withColumn("target_rating", band_target(ceiling))
        .withColumn("difficulty_sq", F.col("difficulty") * F.col("difficulty"))
        .withColumn("rating_difficulty", F.col("rating") * F.col("difficulty"))
    )


def pass_training_table(counts: DataFrame) -> DataFrame:
    """Two weighted label rows, passed and failed, for each row of :func:`pass_counts`."""
    failed = F.col("score_rows") - F.col("passed_rows")
    labelled = F.stack(F.lit(2), F.lit(1.0), F.col("passed_rows").cast("double"), F.lit(0.0), failed.cast("double"))
    return counts.select("held_out", *FEATURES, labelled.alias("label", "weight")).where(F.col("weight") > 0)


def fit_pass_model(
    train: DataFrame, features: list[str] = FEATURES, max_iter: int = 100, reg: float = 0.0
) -> PipelineModel:
    """Weighted logistic regression on standardised features."""
    stages = [
        VectorAssembler(inputCols=features, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=max_iter, regParam=reg),
    ]
    return Pipeline(stages=stages).fit(train)


def held_out_auc(model: PipelineModel, table: DataFrame) -> float:
    """Weighted area under the ROC curve on the held-out players' rows."""
    scored = model.transform(table.where(F.col("held_out")))
    evaluator = BinaryClassificationEvaluator(labelCol="label", weightCol="weight", metricName="areaUnderROC")
    return evaluator.evaluate(scored)


def pass_probability_model(players: DataFrame, b50: DataFrame, musics: DataFrame) -> DataFrame:
    """Per band and partly passed chart: predicted pass chance at the band's middle rating.

    The model is fitted on the training players; each band's recommendations
    are ranked by the predicted chance, shown beside the observed pass rate.
    Returns ``band, rank, music_id, level, difficulty, predicted_pass,
    pass_rate, total_player``.
    """
    counts = pass_counts(b50, players, musics)
    model = fit_pass_model(pass_training_table(counts).where(~F.col("held_out")))
    everyone = counts.groupBy("band", *CHART_KEY).agg(
        F.sum("score_rows").alias("score_rows"), F.sum("passed_rows").alias("passed_rows")
    )
    chart_features = counts.select("band", *CHART_KEY, "difficulty", *[f for f in FEATURES if f not in ("difficulty", "target_rating")])
    points = partly_passed(everyone).join(chart_features.distinct(), ["band", *CHART_KEY])
    scored = model.transform(points).withColumn("predicted_pass", vector_to_array("probability")[1])
    # A band holds at most its catalogue charts, so each window is bounded.
    order = Window.partitionBy("band").orderBy(F.desc("predicted_pass"), F.asc("music_id"), F.asc("level"))
    ranked = scored.withColumn("rank", F.row_number().over(order))
    return ranked.select(
        "band",
        F.col("rank").cast("int").alias("rank"),
        "music_id",
        "level",
        "difficulty",
        "predicted_pass",
        "pass_rate",
        "total_player",
    )
