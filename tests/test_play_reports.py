"""Merging plays into the best scores, and curves that never fall."""

from __future__ import annotations

import datetime as dt

from scorelens.plans.chances import rising_stretches
from scorelens.schemas import B50, MUSICS
from tests.fixtures import d


def test_neighbours_that_fall_are_pooled():
    counts = [(10, 1, 1), (20, 1, 0), (30, 2, 1), (40, 1, 1), (50, 3, 2), (60, 1, 1)]
    assert rising_stretches(counts) == [(10, 30, 4, 2), (40, 50, 4, 3), (60, 60, 1, 1)]
    assert rising_stretches([]) == []
