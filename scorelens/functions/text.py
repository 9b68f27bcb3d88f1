"""Display text shown beside a recommendation or a histogram bar."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base address of chart cover images; a parameter, never fetched.
DEFAULT_COVER_BASE = "https://example.invalid/jacket/"
# Song ids above this are the deluxe (DX) charts; 10000 itself is standard.
DX_FROM = 10000
# Cover images are numbered by the song id modulo this.
COVER_ID_MODULUS = 10000
# Tenths digit from which a chart constant counts as "plus".
PLUS_FROM_TENTHS = 6


def rounded_percent(part: Column, whole: Column, places: int = 2) -> Column:
    """``100 * part / whole`` rounded half to even at ``places`` decimals.

    The counts are multiplied before they are divided: dividing first would
    round twice and miss exact ties such as 23 of 160.
    """
    return F.bround(F.lit(100.0) * part / whole, places)


def percent_text(rounded: Column) -> Column:
    """Shortest decimal text of a rounded percentage plus ``%``: ``50.0%``, ``66.67%``."""
    return F.concat(rounded.cast("string"), F.lit("%"))


def achievement_text(achievement: Column) -> Column:
    """Achievement (percent times 10000) as text: 1005000 gives ``100.5000%``."""
    digits = achievement.cast("string")
    return F.concat(
        F.left(digits, F.length(digits) - F.lit(4)), F.lit("."), F.right(digits, F.lit(4)), F.lit("%")
    )


def difficulty_text(difficulty: Column) -> Column:
    """Chart constant with its one decimal kept: ``13.0``."""
    return difficulty.cast("string")


def difficulty_category(difficulty: Column) -> Column:
    """Integer part as text, ``+`` from tenths digit 6: 12.5 gives ``12``, 12.6 ``12+``."""
    plus = F.when((difficulty * F.lit(10)) % F.lit(10) >= PLUS_FROM_TENTHS, F.lit("+")).otherwise(F.lit(""))
    return F.concat(difficulty.cast("int").cast("string"), plus)


def chart_type(music_id: Column) -> Column:
    """``DX`` for deluxe song ids (above 10000), else ``SD``."""
    return F.when(music_id > DX_FROM, F.lit("DX")).when(music_id.isNotNull(), F.lit("SD"))


def cover_url(music_id: Column, base: str = DEFAULT_COVER_BASE) -> Column:
    """Cover image address: base, song id modulo 10000 unpadded, ``.png``."""
    return F.concat(F.lit(base), F.pmod(music_id, F.lit(COVER_ID_MODULUS)).cast("string"), F.lit(".png"))


def search_hint(initial: Column, category: Column, kind: Column) -> Column:
    """``initial / category / type``, null when any part is null."""
    sep = F.lit(" / ")
    return F.concat(initial, sep, category, sep, kind)


def bin_label(lo: Column, hi: Column) -> Column:
    """Histogram bar label ``lo-hi`` in plain digits."""
    return F.concat(lo.cast("string"), F.lit("-"), hi.cast("string"))
