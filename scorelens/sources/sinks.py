"""Writing results: row tables for charts and maps, JSON documents keyed by band."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def publish_rows(
    df: DataFrame,
    path: str,
    fmt: str = "csv",
    order_by: list | None = None,
    single_file: bool = False,
) -> None:
    """Publish the rows behind a chart, map or printed table.

    ``order_by`` fixes the row order of the written files (part files follow
    the order).  ``single_file`` writes one file, in that order, and is meant for results
    bounded by construction, such as histogram bins or region names; results
    that grow with the data keep their partitions so no single task writes
    them all.
    """
    if single_file:
        out = df.repartition(1)
        out = out.sortWithinPartitions(*order_by) if order_by else out
    else:
        out = df.orderBy(*order_by) if order_by else df
    writer = out.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    elif fmt == "json":
        writer.option("ignoreNullFields", False).json(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")


def band_document(nested: DataFrame, key: str = "band", value: str = "data") -> DataFrame:
    """One-row frame holding the JSON text ``{"<band>": {"data": [...]}, ...}``.

    ``nested`` has one row per band with an array column ``value``.  Bands are
    ordered as numbers before they become text keys; null fields inside the
    entries are written out rather than omitted.  The document is bounded by
    the number of bands times the list length, not by the input size.
    """
    entries = nested.select(
        F.col(key).alias("k"),
        F.struct(F.col(value).alias(value)).alias("v"),
    )
    doc = entries.agg(
        F.array_sort(F.collect_list(F.struct("k", "v"))).alias("pairs")
    ).select(
        F.to_json(
            F.map_from_arrays(
                F.transform("pairs", lambda p: p["k"].cast("string")),
                F.transform("pairs", lambda p: p["v"]),
            ),
            {"ignoreNullFields": "false"},
        ).alias("value")
    )
    return doc


def write_band_document(nested: DataFrame, path: str, key: str = "band", value: str = "data") -> None:
    """Write ``band_document(nested)`` as a single text file under folder ``path``."""
    band_document(nested, key, value).coalesce(1).write.mode("overwrite").text(path)
