"""DataFrame operators the analyses are built from.

Each operator is a ``DataFrame -> DataFrame`` function written with the
DataFrame API, so Catalyst plans it and it runs distributed.
"""

from scorelens.operators.aggregates import count_by, sum_by_key
from scorelens.operators.bands import assign_bands, band_grid
from scorelens.operators.histogram import histogram
from scorelens.operators.initials import title_initials
from scorelens.operators.joins import join_small
from scorelens.operators.lookup import first_match
from scorelens.operators.nest import nest_by_group
from scorelens.operators.pick import pick_row, pick_struct
from scorelens.operators.topk import top_k_per_group

__all__ = [
    "assign_bands",
    "band_grid",
    "count_by",
    "first_match",
    "histogram",
    "join_small",
    "nest_by_group",
    "pick_row",
    "pick_struct",
    "sum_by_key",
    "title_initials",
    "top_k_per_group",
]
