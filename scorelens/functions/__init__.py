"""Column expressions: band arithmetic, display text, level and region labels.

Every function maps Columns to a Column built from ``pyspark.sql.functions``,
so it stays inside whole-stage code generation.
"""

from scorelens.functions.bands import (
    FIRST_BAND,
    LAST_BAND,
    band_ceiling,
    band_floor,
    band_target,
)
from scorelens.functions.labels import level_color, level_name
from scorelens.functions.text import (
    achievement_text,
    bin_label,
    chart_type,
    cover_url,
    difficulty_category,
    difficulty_text,
    percent_text,
    rounded_percent,
    search_hint,
)

__all__ = [
    "FIRST_BAND",
    "LAST_BAND",
    "achievement_text",
    "band_ceiling",
    "band_floor",
    "band_target",
    "bin_label",
    "chart_type",
    "cover_url",
    "difficulty_category",
    "difficulty_text",
    "level_color",
    "level_name",
    "percent_text",
    "rounded_percent",
    "search_hint",
]
