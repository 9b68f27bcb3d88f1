"""How likely players of each rating are to pass a chart, as a curve that never falls."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelens.plans.plays import usable_plays
from scorelens.plans.recommend import CHART_KEY, PASS_ACHIEVEMENT


def rising_stretches(counts: Iterable[tuple[int, int, int]]) -> list[tuple[int, int, int, int]]:
    """The rising curve closest to the pass rates by least squares, as stretches of equal chance.

    ``counts`` holds rating, players and passed players by rising rating;
    neighbours are pooled while the lower one passes as often or more often.
    Returns first and last rating, players and passed players of each stretch.
    """
    stretches: list[tuple[int, int, int, int]] = []
    for rating, players, passed in counts:
        first = rating
        while stretches and stretches[-1][3] * players >= passed * stretches[-1][2]:
            first, _, more, more_passed = stretches.pop()
            players, passed = players + more, passed + more_passed
        stretches.append((first, rating, players, passed))
    return stretches


def chart_pass_chance_by_rating(log: DataFrame, players: DataFrame) -> DataFrame:
    """Per chart and stretch of ratings: players who tried it, who passed it, and their chance.

    A player counts once per chart they tried.  Plays are reduced to players,
    and those to counts per chart and rating, before a chart's curve is fitted,
    so what a task sees of a chart is bounded by the ratings there are.
    """
    passed = F.max((F.col("achievement") >= PASS_ACHIEVEMENT).cast("int")).alias("passed")
    tried = usable_plays(log).groupBy("user_id", *CHART_KEY).agg(passed)
    counts = (
        tried.join(players.where(F.col("player_rating").isNotNull()), "user_id")
        .groupBy(*CHART_KEY, "player_rating")
        .agg(F.count(F.lit(1)).alias("players"), F.sum("passed").alias("passed"))
        .repartition(*CHART_KEY)
        .sortWithinPartitions(*CHART_KEY, "player_rating")
    )
    names = [*CHART_KEY, "rating_from", "rating_to", "players", "passed"]
    schema = pa.schema([(name, pa.int32() if i < 4 else pa.int64()) for i, name in enumerate(names)])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns], strict=True))
        curves = ((*chart, *s) for chart, own in groupby(rows, lambda r: r[:2]) for s in rising_stretches(r[2:] for r in own))
        for some in batched(curves, 10000):
            columns = [pa.array(c, t) for c, t in zip(zip(*some, strict=True), schema.types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)

    ddl = ", ".join(f"{name} {'int' if i < 4 else 'bigint'}" for i, name in enumerate(names))
    return counts.mapInArrow(fit, ddl).withColumn("pass_chance", F.col("passed") / F.col("players"))
