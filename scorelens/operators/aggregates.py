"""Grouped sums and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_by_key(df: DataFrame, key: str | list[str], columns: list[str]) -> DataFrame:
    """Sum ``columns`` per ``key``, nulls skipped; a group of only nulls sums to 0."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in columns]
    )


def count_by(df: DataFrame, label: str, name: str = "len") -> DataFrame:
    """Rows per value of ``label`` as column ``name``; a null label is a group of its own."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias(name))
