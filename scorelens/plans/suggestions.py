"""Charts that each player is likely to pass next, learned from what all players pass."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelens.plans.passes import charts_by_player
from scorelens.plans.recommend import LIST_LENGTH
from scorelens.plans.rivals import is_passed

# Size of the model: factors per chart, weight of a pass, penalty on large factors, rounds of fitting.
FACTORS, WEIGHT, PENALTY, ROUNDS = 8, 10.0, 0.1, 10
# The pairs of factors whose products the fit sums.
PAIRS = np.triu_indices(FACTORS)
# Players fitted at once, players in one batch of suggestions, and players whose scores stay in the processor's cache.
FITTED, SCORED, BLOCK = 4096, 512, 8
# Charts of which only the best is looked at first.
GROUP = 16


def products(factors: np.ndarray) -> np.ndarray:
    """A column for each row of ``factors``: its factors, then the products of every two of them."""
    return np.vstack([factors.T, factors.T[PAIRS[0]] * factors.T[PAIRS[1]]])


def solve(passes: np.ndarray, counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Factors that fit given ones best, one row for each column of ``passes``.

    ``passes`` sums the :func:`products` of each one's passes, ``counts`` has the
    number of passes, and ``total`` sums the products of all, passed or not.
    """
    weights = np.empty((len(counts), FACTORS, FACTORS))
    weights[:, PAIRS[0], PAIRS[1]] = weights[:, PAIRS[1], PAIRS[0]] = (total[FACTORS:, None] + WEIGHT * passes[FACTORS:]).T
    weights += PENALTY * counts[:, None, None] * np.eye(FACTORS)
    return np.linalg.solve(weights, (1 + WEIGHT) * passes[:FACTORS].T[:, :, None])[:, :, 0]


def groups(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Some players at a time: their ids, how many charts each passes, and these charts in one array."""
    for batch in batches:
        for start in range(0, len(batch), size):
            group = batch.slice(start, size)
            # NumPy would convert narrower indices at each use.
            yield group["user_id"], group["charts"].value_lengths().to_numpy(), group["charts"].flatten().to_numpy().astype(np.intp)


def tastes(sizes: np.ndarray, charts: np.ndarray, known: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The factors of players who pass ``charts``; ``known`` has the products of all charts."""
    starts = np.cumsum(sizes) - sizes
    # All charts are in range, and clipping is faster than checking them.
    return solve(np.array([np.add.reduceat(column.take(charts, mode="clip"), starts) for column in known]), sizes, total)


def chart_factors(players: DataFrame, n: int) -> np.ndarray:
    """One row of factors for each of ``n`` charts, by implicit matrix factorisation with alternating least squares.

    ``players`` has the ``charts`` that each player passes, numbered from 0 without gaps. Players are
    fitted where they are read, and only sums per chart leave a task, so no round shuffles players or passes.
    """
    names = ["passes", *[f"s{i}" for i in range(FACTORS + len(PAIRS[0]))]]
    factors = np.random.default_rng(1).standard_normal((n, FACTORS))
    factors /= np.linalg.norm(factors, axis=1, keepdims=True)
    for _ in range(ROUNDS):
        known = products(factors)

        def run(batches: Iterator[pa.RecordBatch], known: np.ndarray = known) -> Iterator[pa.RecordBatch]:
            # The last column sums all players.
            total, sums = known.sum(axis=1), np.zeros((len(names), n + 1))
            for _, sizes, charts in groups(batches, FITTED):
                mine = products(tastes(sizes, charts, known, total))
                sums[0] += np.bincount(charts, minlength=n + 1)
                for i, column in enumerate(mine, 1):
                    sums[i] += np.bincount(charts, np.repeat(column, sizes), n + 1)
                sums[1:, n] += mine.sum(axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(n + 1)), *map(pa.array, sums)], names=["chart", *names])

        parts = players.mapInArrow(run, ", ".join(["chart bigint", *[f"{c} double" for c in names]]))
        table = parts.groupBy("chart").agg(*[F.sum(c).alias(c) for c in names]).toArrow().sort_by("chart")
        counts, *sums = [table[c].to_numpy() for c in names]
        sums = np.array(sums)
        factors = solve(sums[:, :n], counts[:n], sums[:, n])
    return factors


def suggest(sizes: np.ndarray, charts: np.ndarray, known: np.ndarray, total: np.ndarray, k: int) -> list[np.ndarray]:
    """For each player's passed charts, the ``k`` other charts with the highest scores, best first.

    A player's own factors solve the model's least-squares problem for them.
    """
    # Negative scores, so that the best come first.
    mine, factors = -tastes(sizes, charts, known, total).astype(np.float32), known[:FACTORS].astype(np.float32)
    n = factors.shape[1]
    last = min(k, n) - 1
    # The k-th best of the bests of many groups of charts is no better than the k-th best chart,
    # so few charts are left to sort.
    groups = max(last + 1, n // GROUP)
    best, passed = [], np.split(charts, np.cumsum(sizes)[:-1])
    for start in range(0, len(mine), BLOCK):
        block = mine[start : start + BLOCK] @ factors
        for row, own in zip(block, passed[start : start + BLOCK], strict=True):
            row[own] = np.inf
        bests = block[:, : n // groups * groups].reshape(len(block), -1, groups).min(axis=1)
        edges = np.partition(bests, last, axis=1)[:, last]
        for row, edge, own in zip(block, edges, passed[start : start + BLOCK], strict=True):
            found = np.flatnonzero(row <= edge)
            best.append(found[np.argsort(row[found], kind="stable")][: min(k, n - len(own))])
    return best


def personal_chart_suggestions(b50: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Per player with a pass, the ``k`` charts they haven't passed but are most likely to: ``user_id, rank, music_id, level``.

    Charts that nobody passes are never suggested.  The factors of all charts
    go to every task: some 100 bytes for each chart that the catalogue has.
    """
    players, music_id, level = charts_by_player(b50, is_passed())
    schema = "user_id bigint, rank int, music_id int, level int"
    if not len(music_id):
        return players.sparkSession.createDataFrame([], schema)
    known = products(chart_factors(players, len(music_id)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = known.sum(axis=1)
        for users, sizes, passed in groups(batches, SCORED):
            best = suggest(sizes, passed, known, total, k)
            lengths = [len(b) for b in best]
            charts = np.concatenate(best)
            yield pa.RecordBatch.from_pydict({
                "user_id": np.repeat(users.to_numpy(), lengths),
                "rank": np.concatenate([np.arange(1, m + 1, dtype=np.int32) for m in lengths]),
                "music_id": music_id[charts],
                "level": level[charts],
            })

    return players.mapInArrow(run, schema)
