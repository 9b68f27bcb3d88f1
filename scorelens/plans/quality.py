"""Score rows the recommendation jobs cannot use, and why.

These checks run before the exports and only count; they never stop a job.
Per-player checks aggregate the score table per ``user_id`` first (a partial
aggregate), so the join with the player table sees one row per player.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelens.functions.bands import BAND_STEP, FIRST_BAND, LAST_BAND, band_ceiling, band_target
from scorelens.operators.joins import join_small
from scorelens.operators.lookup import first_match
from scorelens.plans.regions import HLL_LG_K

# Level numbers in use: EASY to UTAGE.
VALID_LEVELS = (0, 5)
# Achievement range, percent times 10000.
VALID_ACHIEVEMENT = (0, 1010000)

QUALITY_REASONS = ["null_field", "bad_level", "bad_achievement", "no_player", "null_rating", "no_chart"]


def _catalogue_keys(musics: DataFrame) -> DataFrame:
    return musics.select(F.col("id").alias("music_id"), "level").distinct().withColumn("_listed", F.lit(True))


def scores_missing_chart(b50: DataFrame, musics: DataFrame) -> DataFrame:
    """Chart keys in the scores that the catalogue lacks, with their rows and distinct players."""
    keyed = b50.where(F.col("music_id").isNotNull() & F.col("level").isNotNull())
    missing = join_small(keyed, _catalogue_keys(musics).drop("_listed"), ["music_id", "level"], "left_anti")
    return missing.groupBy("music_id", "level").agg(
        F.count(F.lit(1)).alias("score_rows"), F.count_distinct("user_id").alias("players")
    )


def scores_without_player(b50: DataFrame, players: DataFrame) -> DataFrame:
    """Score rows per user id that has no player row."""
    per_user = b50.groupBy("user_id").agg(F.count(F.lit(1)).alias("score_rows"))
    return per_user.join(players.select("user_id"), "user_id", "left_anti")


def players_without_region(players: DataFrame, regions: DataFrame) -> DataFrame:
    """Players with no play-history row; they drop out of the play-count scatter."""
    seen = regions.select("user_id").distinct()
    return players.select("user_id", "player_rating").join(seen, "user_id", "left_anti")


def repeated_score_rows(b50: DataFrame) -> DataFrame:
    """Score rows that occur more than once (nulls equal to nulls), with their number of copies."""
    cols = ["user_id", "music_id", "level", "achievement", "dx_rating"]
    return b50.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def score_rows_quality(b50: DataFrame, players: DataFrame, musics: DataFrame) -> DataFrame:
    """Rows per reason a score row is unusable; all six reasons are reported, a row may count twice.

    Row-level reasons are flagged against the broadcast catalogue keys and
    summed per player; the player-level reasons then need only the per-player
    sums joined to the player table.
    """
    flagged = join_small(b50, _catalogue_keys(musics), ["music_id", "level"], "left")
    null_field = (
        F.col("music_id").isNull() | F.col("level").isNull() | F.col("achievement").isNull() | F.col("dx_rating").isNull()
    )
    lvl, ach = F.col("level"), F.col("achievement")
    per_user = flagged.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(null_field).alias("null_field"),
        F.count_if(lvl.isNotNull() & ~lvl.between(*VALID_LEVELS)).alias("bad_level"),
        F.count_if(ach.isNotNull() & ~ach.between(*VALID_ACHIEVEMENT)).alias("bad_achievement"),
        F.count_if(F.col("_listed").isNull()).alias("no_chart"),
    )
    known = players.select("user_id", F.col("player_rating").isNull().alias("_null_rating"), F.lit(True).alias("_known"))
    joined = per_user.join(known, "user_id", "left")
    totals = joined.agg(
        F.coalesce(F.sum("null_field"), F.lit(0)).alias("null_field"),
        F.coalesce(F.sum("bad_level"), F.lit(0)).alias("bad_level"),
        F.coalesce(F.sum("bad_achievement"), F.lit(0)).alias("bad_achievement"),
        F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("rows"))), F.lit(0)).alias("no_player"),
        F.coalesce(F.sum(F.when(F.col("_null_rating"), F.col("rows"))), F.lit(0)).alias("null_rating"),
        F.coalesce(F.sum("no_chart"), F.lit(0)).alias("no_chart"),
    )
    stack = ", ".join(f"'{r}', `{r}`" for r in QUALITY_REASONS)
    return totals.selectExpr(f"stack({len(QUALITY_REASONS)}, {stack}) as (reason, rows)").select(
        "reason", F.col("rows").cast("bigint")
    )


def chart_score_counts(b50: DataFrame, pass_achievement: int = 970000) -> DataFrame:
    """Per chart key over all players: score rows, rows at 97% or more, distinct players."""
    keyed = b50.where(F.col("music_id").isNotNull() & F.col("level").isNotNull())
    return keyed.groupBy("music_id", "level").agg(
        F.count(F.lit(1)).alias("score_rows"),
        F.count_if(F.col("achievement") >= pass_achievement).alias("rows_970000"),
        F.count_distinct("user_id").alias("players"),
    )


def approx_chart_player_counts(b50: DataFrame, lg_config_k: int = HLL_LG_K) -> DataFrame:
    """Sketch estimate of distinct players per chart key.

    A sketch (not HyperLogLog++ linear counting) keeps small groups exact,
    where a collision would be a large relative error.
    """
    keyed = b50.where(F.col("music_id").isNotNull() & F.col("level").isNotNull())
    return keyed.groupBy("music_id", "level").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).cast("double").alias("players_estimate")
    )



def lookup_checked_by_scores(rating_table: DataFrame, b50: DataFrame, musics: DataFrame) -> DataFrame:
    """Per band target and chart constant: the achievement the lookup demands beside what scores show.

    ``lowest_achievement`` is the smallest with which anyone reached the target,
    and ``contradictions`` counts scores that met the demand and missed the
    target.  Scores are first counted per chart, score rating and step of the
    lookup's achievements, so what meets the targets doesn't grow with them.
    """
    # Few values: the achievement tiers of a lookup that fits on a page.
    steps = F.array(*[F.lit(r[0]) for r in rating_table.select("achievement").distinct().orderBy("achievement").collect()])
    usable = F.col("level").between(*VALID_LEVELS) & F.col("achievement").between(*VALID_ACHIEVEMENT) & F.col("dx_rating").isNotNull()
    step = F.array_max(F.filter(steps.cast("array<int>"), lambda s: s <= F.col("achievement")))
    charts = b50.where(usable).groupBy("music_id", "level", "dx_rating", step.alias("step")).agg(
        F.count(F.lit(1)).alias("scores"), F.min("achievement").alias("lowest")
    )
    constants = musics.where(F.col("difficulty").isNotNull()).select(F.col("id").alias("music_id"), "level", "difficulty").distinct()
    scores = join_small(charts, constants, ["music_id", "level"]).groupBy("difficulty", "dx_rating", "step").agg(
        F.sum("scores").alias("scores"), F.min("lowest").alias("lowest")
    )
    bands = F.sequence(F.lit(FIRST_BAND), F.lit(LAST_BAND), F.lit(BAND_STEP))
    targets = F.array_distinct(F.transform(bands, lambda lo: band_target(band_ceiling(lo))))
    keys = scores.select("difficulty").distinct().withColumn("target_rating", F.explode(targets))
    demanded = first_match(
        keys, rating_table, equal=[("target_rating", "target_rating")], at_most=("difficulty", "difficulty"),
        order_col="row_no", value_col="achievement", out_col="lookup_achievement",
    )
    reached = F.col("dx_rating") >= F.col("target_rating")
    return join_small(scores, demanded, "difficulty").groupBy("target_rating", "difficulty", "lookup_achievement").agg(
        F.min(F.when(reached, F.col("lowest"))).alias("lowest_achievement"),
        F.sum(F.when(~reached & (F.col("step") >= F.col("lookup_achievement")), F.col("scores")).otherwise(0)).alias("contradictions"),
    )
