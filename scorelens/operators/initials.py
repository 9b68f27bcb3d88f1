"""Index character of a title, for finding a song by its first sound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelens.operators.joins import join_small

# Katakana U+30A1..U+30F6 and the hiragana 96 code points below them.
KATAKANA = "".join(chr(c) for c in range(0x30A1, 0x30F7))
HIRAGANA = "".join(chr(c - 0x60) for c in range(0x30A1, 0x30F7))
# Code points below this are ASCII and are used as they are.
ASCII_END = 128


def title_initials(titles: DataFrame, readings: DataFrame, title_col: str = "music_title") -> DataFrame:
    """Map each distinct title to its index character ``initial``.

    In order: an ASCII first character is used unchanged; otherwise the
    first character of the reading of the longest ``readings.surface`` that
    prefixes the title; otherwise a katakana first character becomes its
    hiragana; otherwise the first character itself.  An empty title gives null.
    Characters are code points.  The readings table is a small dictionary,
    joined on the first character with the prefix test as residual.
    """
    distinct = titles.select(F.col(title_col).alias("_t")).where(F.col("_t").isNotNull()).distinct()
    dictionary = readings.select(
        F.col("surface").alias("_s"), F.col("reading").alias("_r"), F.substring("surface", 1, 1).alias("_s1")
    )
    first = F.substring("_t", 1, 1)
    cond = (first == F.col("_s1")) & F.col("_t").startswith(F.col("_s"))
    matched = join_small(distinct, dictionary, cond, "left")
    best = matched.groupBy("_t").agg(F.max_by("_r", F.length("_s")).alias("_r"))
    initial = (
        F.when(F.length("_t") == 0, F.lit(None).cast("string"))
        .when(F.ascii(first) < ASCII_END, first)
        .when(F.col("_r").isNotNull(), F.substring("_r", 1, 1))
        .otherwise(F.translate(first, KATAKANA, HIRAGANA))
    )
    return best.select(F.col("_t").alias(title_col), initial.alias("initial"))
