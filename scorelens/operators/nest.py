"""Nesting ranked rows into one ordered list per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def nest_by_group(
    ranked: DataFrame,
    groups: DataFrame,
    key: str,
    rank_col: str,
    fields: list[str],
    name: str = "data",
) -> DataFrame:
    """One row per row of ``groups``: ``key`` and an array ``name`` of entries.

    Entries are structs of ``fields`` in ``rank_col`` order.  Groups without
    ranked rows keep an empty list.  Lists are as long as the ranking keeps
    (a top-k), so a group's list stays bounded.
    """
    entry = F.struct(*[F.col(c) for c in fields])
    lists = ranked.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct(F.col(rank_col).alias("r"), entry.alias("e")))).alias("_l")
    )
    return (
        groups.select(key)
        .join(lists, key, "left")
        .select(
            key,
            F.coalesce(
                F.transform("_l", lambda x: x["e"]),
                F.array().cast(f"array<{entry_type(ranked, fields)}>"),
            ).alias(name),
        )
    )


def entry_type(df: DataFrame, fields: list[str]) -> str:
    """DDL of the struct of ``fields`` of ``df``."""
    parts = [f"`{f.name}`: {f.dataType.simpleString()}" for f in df.schema.fields if f.name in fields]
    order = {n: i for i, n in enumerate(fields)}
    parts.sort(key=lambda p: order[p.split("`")[1]])
    return "struct<" + ", ".join(parts) + ">"
