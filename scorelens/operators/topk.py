"""Top-k rows per group by a ranking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame, group: str | list[str], order: list[Column], k: int | None, rank_col: str = "rank"
) -> DataFrame:
    """Keep ranks 1..k of each group by ``order``, numbered in ``rank_col``.

    ``row_number`` with a ``<= k`` filter lets Spark insert a group limit
    before the shuffle, so each task forwards at most k rows per group.
    Without ``k`` all rows stay.
    """
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked if k is None else ranked.where(F.col(rank_col) <= k)
