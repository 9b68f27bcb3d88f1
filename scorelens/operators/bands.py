"""Range join of rows to the overlapping rating bands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.functions.bands import (
    BAND_STEP,
    FIRST_BAND,
    LAST_BAND,
    WIDE_WIDTH,
    band_ceiling,
    band_floor,
    band_target,
)


def band_grid(spark: SparkSession, first: int = FIRST_BAND, last: int = LAST_BAND) -> DataFrame:
    """All bands ``first, first + 100, ..., last`` with ``max_rating`` and ``target_rating``."""
    lo = F.col("id").cast("int")
    return spark.range(first, last + 1, BAND_STEP).select(
        lo.alias("band"),
        band_ceiling(lo).alias("max_rating"),
        band_target(band_ceiling(lo)).alias("target_rating"),
    )


def assign_bands(
    df: DataFrame,
    rating_col: str = "player_rating",
    first: int | None = FIRST_BAND,
    last: int | None = LAST_BAND,
) -> DataFrame:
    """Add ``band``, ``max_rating`` and ``target_rating``, one row per band a rating is in.

    A rating ``r`` is in band ``lo`` when ``lo <= r < hi(lo)``.  No band is
    wider than two steps, so the candidates are the rating's floor and the floor
    one step below; they are generated per row and filtered, which needs no
    join.  ``first``/``last`` limit the bands to a sweep; ``None`` keeps every
    band a rating falls into.  Null ratings fall into no band.
    """
    steps = WIDE_WIDTH // BAND_STEP
    rating = F.col(rating_col)
    floor = band_floor(rating)
    candidates = F.array(*[floor - F.lit(i * BAND_STEP) for i in range(steps)])
    # Ratings outside [first, ceiling of last) are in no band of the sweep (band
    # ceilings never fall as bands rise).  Filtering them before the explode lets
    # Catalyst push the range down to the table the rating comes from.
    present = rating.isNotNull()
    if first is not None:
        present = present & (rating >= F.lit(first))
    if last is not None:
        present = present & (rating < band_ceiling(F.lit(last)))
    out = df.where(present).withColumn("band", F.explode(candidates))
    out = out.withColumn("max_rating", band_ceiling(F.col("band")))
    keep = F.col(rating_col) < F.col("max_rating")
    if first is not None:
        keep = keep & (F.col("band") >= first)
    if last is not None:
        keep = keep & (F.col("band") <= last)
    return out.where(keep).withColumn("target_rating", band_target(F.col("max_rating")))
