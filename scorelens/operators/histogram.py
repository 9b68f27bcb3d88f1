"""Fixed-width histogram with every bin reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.functions.text import bin_label


def histogram(
    df: DataFrame,
    value_col: str,
    start: int = 0,
    end: int = 16501,
    width: int = 100,
) -> DataFrame:
    """Counts of ``value_col`` in half-open bins, zero-filled.

    Edges are ``range(start, end, width)``, so the last edge below ``end``
    closes the last bin and there is no partial bin.  A value ``v`` is in bin
    ``i`` when ``edge[i] <= v < edge[i + 1]``; nulls and values outside the
    edges count nowhere.  The bin index is arithmetic and the count is one
    partial-then-final aggregate; the bin list comes from ``spark.range``.
    Returns ``bin_start, bin_end, label, count``.
    """
    n_edges = len(range(start, end, width))
    n_bins = max(n_edges - 1, 0)
    value = F.col(value_col)
    index = F.floor((value - F.lit(start)) / F.lit(width)).cast("int")
    counts = (
        df.select(index.alias("bin"))
        .where(F.col("bin").isNotNull() & (F.col("bin") >= 0) & (F.col("bin") < n_bins))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    bins = histogram_bins(df.sparkSession, start, end, width)
    return bins.join(F.broadcast(counts), "bin", "left").select(
        "bin_start", "bin_end", "label", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    )


def histogram_bins(spark: SparkSession, start: int = 0, end: int = 16501, width: int = 100) -> DataFrame:
    """The bins of edges ``range(start, end, width)``: ``bin, bin_start, bin_end, label``."""
    n_bins = max(len(range(start, end, width)) - 1, 0)
    lo = (F.lit(start) + F.col("bin") * F.lit(width)).cast("int")
    hi = (lo + F.lit(width)).cast("int")
    return spark.range(n_bins).select(F.col("id").cast("int").alias("bin")).select(
        "bin", lo.alias("bin_start"), hi.alias("bin_end"), bin_label(lo, hi).alias("label")
    )
