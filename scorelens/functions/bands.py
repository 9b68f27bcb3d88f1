"""Rating bands.

A band starts at a multiple of 100 (``lo``).  Below 13000 it is 200 wide,
from 13000 up 100 wide, so most ratings fall into two overlapping bands.  A
band's target is the rating one score must earn to lift a player to the top
of the band: ``floor(hi / 50)``, a best-50 average.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BAND_STEP = 100
# Bands from this floor up are one step wide; below it they are two steps wide.
NARROW_FROM = 13000
WIDE_WIDTH = 200
NARROW_WIDTH = 100
# The standard sweep of band floors: 1000, 1100, ..., 16400 (155 bands).
FIRST_BAND = 1000
LAST_BAND = 16400
# A score's rating is divided by this to get the per-score target.
BEST_SCORES = 50


def band_floor(rating: Column) -> Column:
    """Rating floored to a multiple of 100 (floor, also for negative ratings)."""
    return (rating - F.pmod(rating, F.lit(BAND_STEP))).cast("int")


def band_ceiling(lo: Column) -> Column:
    """Exclusive upper bound of the band starting at ``lo``."""
    return F.when(lo >= NARROW_FROM, lo + NARROW_WIDTH).otherwise(lo + WIDE_WIDTH).cast("int")


def band_target(hi: Column) -> Column:
    """Per-score rating target of a band with upper bound ``hi``."""
    return F.floor(hi / F.lit(BEST_SCORES)).cast("int")
