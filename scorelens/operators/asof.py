"""As-of join: what was the state of a key just before each of its rows?"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(rows: DataFrame, states: DataFrame, key: str, time: str, values: list[str], period: str = "month") -> DataFrame:
    """Each row with the ``values`` of its key's latest state from strictly before its ``time``.

    ``states`` holds at most one row per key and time.  Rows without an earlier
    state, or without a time, get nulls.

    Rows and states are put into one sequence per key and period, where a
    running last value carries states on to rows, so there is no range join.
    Every period starts with the state that the periods before it left; a key
    with a large share of the rows is thus worked on period by period, by as
    many tasks.
    """
    state = F.struct(*values).alias("_state")
    slot = F.trunc(time, period).alias("_period")
    no_state = F.lit(None).cast(states.select(state).schema[0].dataType).alias("_state")
    row = F.struct(*rows.columns).alias("_row")
    no_row = F.lit(None).cast(rows.select(row).schema[0].dataType).alias("_row")

    last = states.groupBy(key, slot).agg(F.max_by(state, time).alias("_state"))
    periods = last.unionByName(rows.select(key, slot, no_state).distinct()).groupBy(key, "_period").agg(
        F.first("_state", ignorenulls=True).alias("_state")
    )
    earlier = Window.partitionBy(key).orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    openings = periods.select(key, "_period", F.last("_state", ignorenulls=True).over(earlier).alias("_state"))

    no_time = F.lit(None).cast(rows.schema[time].dataType)
    # At the same time rows come before states, which only later rows may see.
    events = (
        openings.select(key, "_period", no_time.alias("_time"), F.lit(0).alias("_kind"), "_state", no_row)
        .union(rows.select(key, slot, F.col(time), F.lit(1), no_state, row))
        .union(states.select(key, slot, F.col(time), F.lit(2), state, no_row))
    )
    so_far = Window.partitionBy(key, "_period").orderBy("_time", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    seen = events.withColumn("_state", F.last("_state", ignorenulls=True).over(so_far)).where(F.col("_kind") == 1)
    return seen.select("_row.*", *[F.when(F.col("_time").isNotNull(), F.col(f"_state.{v}")).alias(v) for v in values])
