"""Chart level labels and their display colours."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Level labels by level number 0..5.
LEVEL_NAMES = ["EASY", "ADVANCED", "EXPERT", "MASTER", "RE:MASTER", "UTAGE"]

# Display colour of each level label; UTAGE has none.
LEVEL_COLORS = {
    "EASY": "#66d85b",
    "ADVANCED": "#fed652",
    "EXPERT": "#fa6a7d",
    "MASTER": "#a147eb",
    "RE:MASTER": "#a777d6",
}


def level_name(level: Column) -> Column:
    """Label of a level number; null outside 0..5."""
    return F.get(F.array(*[F.lit(n) for n in LEVEL_NAMES]), level)


def level_color(label: Column) -> Column:
    """Hex colour of a level label; null for UTAGE and unknown labels."""
    colors = F.create_map(*[F.lit(x) for x in chain.from_iterable(LEVEL_COLORS.items())])
    return F.try_element_at(colors, label)
