"""Joins against lookup-sized tables (catalogue, rating lookup, readings), and of rows with their owners."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with more than this share of all rows is joined in this many parts.
BUSY_SHARE, BUSY_PARTS = 0.01, 100


def join_small(large: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join ``large`` with a side that is expected to be small.

    No broadcast is forced.  The planner broadcasts ``small`` when its
    estimated size is under ``spark.sql.autoBroadcastJoinThreshold``, and
    adaptive execution re-checks the measured size at run time
    (``spark.sql.adaptive.autoBroadcastJoinThreshold``).  A side that turns
    out large falls back to a shuffle join, which adaptive execution can still
    split when a key is skewed.  No extra job is run to measure the side.
    """
    return large.join(small, on, how)


def join_owners(rows: DataFrame, owners: DataFrame, key: str) -> DataFrame:
    """Inner join of many ``rows`` with their owners, in which a busy owner's rows never meet in one task.

    One pass over the key column finds every key that holds more than
    ``BUSY_SHARE`` of the rows, with some others, 100 at most.  Their rows are
    dealt to ``BUSY_PARTS`` parts by their values, and each part meets a copy of the owner.
    Tasks keep their few owners in a hash table and stream the rows past it,
    so memory doesn't grow with the rows, as it would if they were sorted.
    """
    owners = owners.hint("shuffle_hash")
    busy = [k for k in rows.stat.freqItems([key], BUSY_SHARE).first()[0] or [] if k is not None]
    if not busy:
        return rows.join(owners, key)
    is_busy = F.col(key).isin(busy)
    part = F.when(is_busy, F.pmod(F.xxhash64(*rows.columns), F.lit(BUSY_PARTS)).cast("int")).otherwise(0)
    parts = F.when(is_busy, F.sequence(F.lit(0), F.lit(BUSY_PARTS - 1))).otherwise(F.array(F.lit(0)))
    return rows.withColumn("_part", part).join(owners.withColumn("_part", F.explode(parts)), [key, "_part"]).drop("_part")
