"""Charts that the same players pass, to suggest what to play after passing one."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelens.plans.passes import charts_by_player
from scorelens.plans.recommend import LIST_LENGTH, PASS_ACHIEVEMENT

# Counters of one task, pairs counted at once, and charts of one result batch.
COUNTERS, STEP, BATCH = 1 << 25, 1 << 18, 64


def _count_pairs(first: int, last: int, n: int) -> Callable:
    """Per chart from ``first`` to before ``last``: how many of a task's players pass it and each of all ``n`` charts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = np.zeros((last - first, n), np.int32)
        for batch in batches:
            sizes, charts = batch["charts"].value_lengths().to_numpy(), batch["charts"].flatten().to_numpy().astype(np.int64)
            # Passes are taken chart by chart, so that counters close to each other are raised together.
            mine = np.flatnonzero((charts >= first) & (charts < last))
            mine = mine[np.argsort(charts[mine], kind="stable")]
            player = np.repeat(np.arange(len(sizes)), sizes)[mine]
            row, start, size = (charts[mine] - first) * n, (np.cumsum(sizes) - sizes)[player], sizes[player]
            cuts = np.flatnonzero(np.diff(np.cumsum(size, dtype=np.int64) // STEP)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(mine)], strict=True):
                m = size[a:b]
                other = np.repeat(start[a:b] - np.cumsum(m) + m, m) + np.arange(m.sum())
                np.add.at(common.reshape(-1), np.repeat(row[a:b], m) + charts[other], np.int32(1))
        found = np.flatnonzero(common.any(axis=1))
        for start in range(0, len(found), BATCH):
            rows = found[start : start + BATCH]
            yield pa.RecordBatch.from_pydict({"chart": (rows + first).astype(np.int32), "common": [common[r].tobytes() for r in rows]})

    return run


def charts_passed_together(b50: DataFrame, k: int | None = LIST_LENGTH) -> DataFrame:
    """Per chart, the ``k`` charts whose passing players overlap most with its own.

    Similarity is the share of players passing both among those passing
    either.  Each task counts the pairs of its players in a table of all charts
    and lets out one row per chart, so what is shuffled and ranked is bounded by
    the catalogue.  Tables of large catalogues are counted some charts at a time.
    """
    passed = (F.col("achievement") >= PASS_ACHIEVEMENT) & F.col("music_id").isNotNull() & F.col("level").isNotNull()
    players, music_id, level = charts_by_player(b50, passed)
    n = len(music_id)
    passing = np.zeros(n, np.int64)
    totals = players.select(F.explode("charts").alias("chart")).groupBy("chart").count().toArrow()
    passing[totals["chart"].to_numpy()] = totals["count"].to_numpy()

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = np.zeros(n, np.int64)
        for batch in batches:
            chart = batch["chart"][0].as_py()
            for row in batch["common"]:
                common += np.frombuffer(row.as_buffer(), np.int32)
        common[chart] = 0
        other = np.flatnonzero(common)
        similarity = common[other] / (passing[chart] + passing[other] - common[other])
        best = np.argsort(-similarity, kind="stable")[:k]
        other = other[best]
        yield pa.RecordBatch.from_pydict({
            "music_id": np.full(len(best), music_id[chart]),
            "level": np.full(len(best), level[chart]),
            "rank": np.arange(1, len(best) + 1, dtype=np.int32),
            "other_music_id": music_id[other],
            "other_level": level[other],
            "common_players": common[other],
            "similarity": similarity[best],
        })

    height = max(1, COUNTERS // max(1, n))
    parts = [
        players.mapInArrow(_count_pairs(first, min(first + height, n), n), "chart int, common binary")
        for first in range(0, max(1, n), height)
    ]
    schema = "music_id int, level int, rank int, other_music_id int, other_level int, common_players bigint, similarity double"
    return reduce(DataFrame.union, parts).groupBy("chart").applyInArrow(rank, schema)
