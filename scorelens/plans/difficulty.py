"""How hard each chart is once the skill of its players is allowed for.

Players have a skill and charts a difficulty; the chance of a pass is the
logistic function of their difference.  Both are fitted together, with a
quadratic penalty that keeps players and charts with few plays near zero.

For given difficulties every player's best skill is a problem of its own,
solved where the player's plays lie.  What is left is a convex function of
the difficulties alone, one number per catalogue chart, which the driver
minimises from sums that the tasks send.  Skills are never gathered.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelens.plans.plays import usable_plays
from scorelens.plans.recommend import CHART_KEY, PASS_ACHIEVEMENT
from scorelens.session import cut_lineage


def fit_skills(starts: np.ndarray, difficulty: np.ndarray, plays: np.ndarray, passes: np.ndarray) -> np.ndarray:
    """Each player's best skill; a player's entries begin at ``starts`` and hold one chart each.

    Newton's method, kept inside a bracket of the root that shrinks with every step.
    """
    each = np.diff(np.append(starts, len(plays)))
    won = np.add.reduceat(passes, starts)
    low, high, skill = won - np.add.reduceat(plays, starts), won, np.zeros(len(starts))
    for _ in range(200):
        chance = 1 / (1 + np.exp(difficulty - np.repeat(skill, each)))
        slope = won - np.add.reduceat(plays * chance, starts) - skill
        low, high = np.where(slope > 0, skill, low), np.where(slope > 0, high, skill)
        new = skill + slope / (1 + np.add.reduceat(plays * chance * (1 - chance), starts))
        new = np.where((new < low) | (new > high), (low + high) / 2, new)
        done = np.abs(new - skill).max() < 1e-9
        skill = new
        if done:
            break
    return skill


def minimise(evaluate: Callable, size: int, tolerance: float, most: int = 200) -> np.ndarray:
    """Minimum of a function whose second derivative is at least one, by limited-memory BFGS.

    ``evaluate`` returns value, gradient and an estimate of the Hessian's diagonal. With such curvature the
    minimum is no further away than the gradient is long, which makes ``tolerance`` a bound on the error.
    """
    at = np.zeros(size)
    value, gradient, scale = evaluate(at)
    steps: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(most):
        if np.linalg.norm(gradient) <= tolerance:
            return at
        move, weights = -gradient, []
        for s, y in reversed(steps):
            weights.append(s @ move / (s @ y))
            move = move - weights[-1] * y
        move = move / scale
        for (s, y), w in zip(steps, reversed(weights), strict=True):
            move = move + (w - y @ move / (s @ y)) * s
        rate, slack = 1.0, 1e-12 * abs(value)  # sums over many plays round differently each time
        while True:
            there = evaluate(at + rate * move)
            if there[0] <= value + 1e-4 * rate * (gradient @ move) + slack:
                break
            rate /= 2
        steps = [*steps[-19:], (rate * move, there[1] - gradient)]
        at, (value, gradient, scale) = at + rate * move, there
    raise RuntimeError(f"chart difficulties did not settle in {most} steps")


def fitted_chart_difficulty(log: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Per chart with usable plays: ``plays``, ``passes`` and the odds that a player of skill 0 passes.

    Plays are counted per player and chart first, so a busy account is bounded
    by the catalogue.  The counts are read once per step from the shared
    checkpoint folder.  An empty log gives no rows.
    """
    spark = log.sparkSession
    counts = usable_plays(log).groupBy("user_id", *CHART_KEY).agg(
        F.count(F.lit(1)).cast("double").alias("plays"),
        F.count_if(F.col("achievement") >= PASS_ACHIEVEMENT).cast("double").alias("passes"),
    )
    code = F.shiftleft(F.col("music_id").cast("bigint"), 3) + F.col("level")
    players = cut_lineage(
        counts.groupBy("user_id").agg(F.collect_list(F.struct(code.alias("chart"), "plays", "passes")).alias("charts"))
    )
    # One row per catalogue chart.
    charts = (
        players.select(F.inline("charts")).groupBy("chart").agg(F.sum("plays").alias("plays"), F.sum("passes").alias("passes"))
    ).toPandas().sort_values("chart")
    codes = charts["chart"].to_numpy()

    def evaluate(difficulty: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            loss, slope, curve = 0.0, np.zeros(len(codes)), np.zeros(len(codes))
            for batch in batches:
                if not batch.num_rows:
                    continue
                lists = batch["charts"]
                chart, plays, passes = (c.to_numpy(zero_copy_only=False) for c in lists.flatten().flatten())
                offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
                place = np.searchsorted(codes, chart)
                skill = fit_skills(offsets[:-1], difficulty[place], plays, passes)
                ahead = np.repeat(skill, np.diff(offsets)) - difficulty[place]
                chance = 1 / (1 + np.exp(-ahead))
                loss += passes @ np.logaddexp(0, -ahead) + (plays - passes) @ np.logaddexp(0, ahead) + skill @ skill / 2
                slope += np.bincount(place, passes - plays * chance, len(codes))
                curve += np.bincount(place, plays * chance * (1 - chance), len(codes))
            rows = [np.arange(-1, len(codes)), np.append(loss, slope), np.append(0.0, curve)]
            yield pa.RecordBatch.from_arrays([pa.array(r) for r in rows], ["place", "slope", "curve"])

        parts = players.select("charts").mapInArrow(sums, "place bigint, slope double, curve double")
        total = parts.groupBy("place").agg(F.sum("slope").alias("slope"), F.sum("curve").alias("curve")).toPandas()
        total = total.sort_values("place")
        slope, curve = total["slope"].to_numpy(), total["curve"].to_numpy()
        return slope[0] + difficulty @ difficulty / 2, slope[1:] + difficulty, curve[1:] + 1

    if len(codes):
        charts["pass_odds"] = np.exp(-minimise(evaluate, len(codes), tolerance))
    else:
        charts["pass_odds"] = charts["plays"]
    fitted = spark.createDataFrame(charts, "chart bigint, plays double, passes double, pass_odds double")
    return fitted.select(
        F.shiftright("chart", 3).cast("int").alias("music_id"),
        F.col("chart").bitwiseAND(7).cast("int").alias("level"),
        F.col("plays").cast("bigint").alias("plays"),
        F.col("passes").cast("bigint").alias("passes"),
        "pass_odds",
    )
