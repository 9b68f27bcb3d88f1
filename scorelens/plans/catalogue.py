"""The chart catalogue: distinct listings, display fields, title initials and search hints.

The catalogue lists one row per song and level as published, sometimes more
than once: exact copies, copies with another genre or tempo, and second
spellings of a title.  Every job here works on the distinct listings
``(music_id, music_title, level, difficulty)``; the catalogue is bounded by
the game's song list, so these plans are small whatever the score volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelens.functions.labels import level_color, level_name
from scorelens.functions.text import (
    DEFAULT_COVER_BASE,
    chart_type,
    cover_url,
    difficulty_category,
    difficulty_text,
    search_hint,
)
from scorelens.operators.initials import title_initials as initials_of
from scorelens.operators.joins import join_small


def chart_catalogue(musics: DataFrame) -> DataFrame:
    """Distinct listings renamed for joining with scores.

    Distinct over all four columns, not over the chart key: a key listed under
    two titles or constants stays two rows.  Titles compare exactly.
    """
    return musics.select(
        F.col("id").alias("music_id"), F.col("name").alias("music_title"), "level", "difficulty"
    ).distinct()


def chart_display_fields(musics: DataFrame, cover_base: str = DEFAULT_COVER_BASE) -> DataFrame:
    """Per listing: level label and colour, constant as text and category, chart type, cover link."""
    listings = chart_catalogue(musics)
    label = level_name(F.col("level"))
    return listings.select(
        "music_id",
        "music_title",
        "level",
        "difficulty",
        label.alias("level_name"),
        level_color(label).alias("color"),
        difficulty_text(F.col("difficulty")).alias("difficulty_text"),
        difficulty_category(F.col("difficulty")).alias("difficulty_category"),
        chart_type(F.col("music_id")).alias("chart_type"),
        cover_url(F.col("music_id"), cover_base).alias("cover_pic"),
    )


def title_initials(musics: DataFrame, readings: DataFrame) -> DataFrame:
    """The index character of every distinct catalogue title."""
    return initials_of(musics.select(F.col("name").alias("music_title")), readings)


def chart_search_hints(musics: DataFrame, readings: DataFrame) -> DataFrame:
    """Per listing, the hint ``initial / category / type`` shown with a recommendation."""
    listings = chart_catalogue(musics)
    initials = title_initials(musics, readings)
    rows = join_small(listings, initials, "music_title", "left")
    return rows.select(
        *["music_id", "music_title", "level", "difficulty"],
        search_hint(F.col("initial"), difficulty_category(F.col("difficulty")), chart_type(F.col("music_id"))).alias(
            "hint"
        ),
    )


def catalogue_key_conflicts(musics: DataFrame) -> DataFrame:
    """Chart keys with two or more distinct (title, constant) listings, with their raw row count.

    One aggregate: a struct of title and constant is never null, so a null
    constant counts as a value of its own in the distinct count.
    """
    per_key = musics.groupBy(F.col("id").alias("music_id"), "level").agg(
        F.count_distinct(F.struct("name", "difficulty")).alias("listings"),
        F.count(F.lit(1)).alias("raw_rows"),
    )
    return per_key.where(F.col("listings") >= 2).select(
        "music_id", "level", F.col("listings").cast("bigint"), F.col("raw_rows").cast("bigint")
    )
