"""The charts that each player passes, as numbers that tasks can count with."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelens.session import cut_lineage


def charts_by_player(b50: DataFrame, passed: Column) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Per player the charts of their ``passed`` rows, each once: ``user_id, charts``.

    Charts are numbered from 0 in order of ``music_id`` and ``level``, which the
    two arrays hold. These are bounded by the catalogue and go to every task, so
    scores are shuffled once, to their players, and never joined with charts.
    """
    # One number that sorts like the two columns.
    code = F.shiftleft(F.col("music_id").cast("bigint"), 32) + (F.col("level").cast("bigint") + F.lit(1 << 31))
    passes = b50.where(passed).select("user_id", code.alias("code"))
    codes = np.sort(passes.select("code").distinct().toArrow()["code"].to_numpy())

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["codes"].value_lengths().to_numpy()
            owner = np.repeat(np.arange(len(sizes)) * len(codes), sizes)
            charts = np.sort(owner + np.searchsorted(codes, batch["codes"].flatten().to_numpy())) - owner
            ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(charts.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch["user_id"], lists], names=["user_id", "charts"])

    players = passes.groupBy("user_id").agg(F.collect_set("code").alias("codes"))
    numbered = cut_lineage(players.mapInArrow(number, "user_id bigint, charts array<int>"))
    return numbered, (codes >> 32).astype(np.int32), ((codes & 0xFFFFFFFF) - (1 << 31)).astype(np.int32)
