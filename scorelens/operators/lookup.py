"""First matching row of a small ordered lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelens.operators.joins import join_small


def first_match(
    keys: DataFrame,
    lookup: DataFrame,
    equal: list[tuple[str, str]],
    at_most: tuple[str, str],
    order_col: str,
    value_col: str,
    out_col: str,
    carry: list[str] | None = None,
) -> DataFrame:
    """For each distinct row of ``keys``, the value of the first qualifying lookup row.

    A lookup row qualifies when each ``(key column, lookup column)`` pair of
    ``equal`` matches and ``lookup[at_most[1]] <= keys[at_most[0]]``.  "First"
    is the smallest ``order_col`` (file order), not the smallest value.  Keys
    with no qualifying row get a null ``out_col``.  ``carry`` names further
    key columns that are kept in the result without taking part in the match.  The lookup table is small
    and bounded, so the equality part is a broadcast hash join and the ``<=``
    a residual condition; no nested-loop join is planned.
    """
    key_cols = list(carry or []) + [k for k, _ in equal] + [at_most[0]]
    distinct_keys = keys.select(*key_cols).where(F.col(at_most[0]).isNotNull()).distinct()
    lk = lookup.select(
        *[F.col(c).alias(f"_lk_{c}") for _, c in equal],
        F.col(at_most[1]).alias("_lk_bound"),
        F.col(order_col).alias("_lk_order"),
        F.col(value_col).alias("_lk_value"),
    )
    cond = [F.col(k) == F.col(f"_lk_{c}") for k, c in equal]
    cond.append(F.col("_lk_bound") <= F.col(at_most[0]))
    cond_all = cond[0]
    for c in cond[1:]:
        cond_all = cond_all & c
    matched = join_small(distinct_keys, lk, cond_all, "left")
    return matched.groupBy(*key_cols).agg(
        F.min(
            F.when(F.col("_lk_order").isNotNull(), F.struct(F.col("_lk_order"), F.col("_lk_value")))
        )["_lk_value"].alias(out_col)
    )
