"""Keep one row per key by an ordering: the first row of each group.

The pick is a plain aggregate of ``min(struct(sort keys..., payload...))``:
it combines partially on the map side before the shuffle, so a key holding a
large share of the rows never lands whole in one task, and no sort is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _sort_fields(df: DataFrame, name: str, descending: bool, nulls_first: bool) -> list[Column]:
    col = F.col(name)
    # A leading flag puts nulls first (false < true) or last.
    flag = col.isNotNull() if nulls_first else col.isNull()
    if not descending:
        return [flag, col]
    dtype = df.schema[name].dataType
    if isinstance(dtype, _INTEGRAL):
        # Bitwise complement reverses the order of integers without overflow.
        return [flag, F.bitwise_not(col)]
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return [flag, -col]
    raise TypeError(f"descending pick on {name} of type {dtype} is not supported")


def pick_struct(df: DataFrame, order: list[tuple[str, bool, bool]], columns: list[str]) -> Column:
    """Aggregate expression giving the first row by ``order`` as a struct of ``columns``.

    ``order`` lists ``(column, descending, nulls_first)``.  Several picks can
    share one ``groupBy``, so one shuffle serves them all.
    """
    fields: list[Column] = []
    for i, (name, descending, nulls_first) in enumerate(order):
        flag, value = _sort_fields(df, name, descending, nulls_first)
        fields += [flag.alias(f"_f{i}"), value.alias(f"_v{i}")]
    payload = [F.col(c).alias(c) for c in columns]
    return F.min(F.struct(*fields, F.struct(*payload).alias("row")))["row"]


def pick_row(
    df: DataFrame,
    key: str | list[str],
    order: list[tuple[str, bool, bool]],
    columns: list[str],
) -> DataFrame:
    """One row per ``key``: the first by ``order``, returning ``key`` and ``columns``.

    ``order`` lists ``(column, descending, nulls_first)``.  Add enough sort
    columns to make the pick deterministic.
    """
    keys = [key] if isinstance(key, str) else list(key)
    picked = df.groupBy(*keys).agg(pick_struct(df, order, columns).alias("_pick"))
    return picked.select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in columns])
