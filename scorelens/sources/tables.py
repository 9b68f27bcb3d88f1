"""Loading the input tables by column name, in batch or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorelens.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` (a Parquet file or folder) under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def bind_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name and cast them to the declared types.

    Extra columns are dropped here, so Catalyst prunes them from the scan.
    A missing column raises the usual analysis error naming it.
    """
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table at ``path`` and bind it to ``schema`` by column name."""
    return bind_columns(spark.read.parquet(path), schema)


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables (``players``, ``b50``, ...) from ``tables_dir``."""
    return read_table(spark, table_path(tables_dir, name), TABLES[name])


def read_ordered_csv(
    spark: SparkSession, path: str, schema: T.StructType, order_column: str = "row_no"
) -> DataFrame:
    """Read a headed CSV whose row order carries meaning, numbering rows 1, 2, ...

    The file is read with ``multiLine`` so a single file is never split, and
    ``monotonically_increasing_id`` then follows the file order.  Columns are
    read as text and cast by header name; a CSV schema would bind by position.
    Input made of several files must carry its own ``order_column``.
    """
    raw = spark.read.option("header", True).option("multiLine", True).csv(path)
    if order_column not in raw.columns:
        raw = raw.withColumn(order_column, F.monotonically_increasing_id() + F.lit(1))
    return bind_columns(raw, schema)


def stream_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a Parquet table as a stream of its files, bound to ``schema``.

    ``path`` may be a folder of files that keeps receiving new ones or a single
    file; a single file is read through its folder with a name filter, since a
    file stream source watches folders.
    """
    batch = spark.read.parquet(path)
    reader = spark.readStream.schema(batch.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_single_file(batch, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        stream = reader.option("pathGlobFilter", name).parquet(folder)
    else:
        stream = reader.parquet(path)
    return bind_columns(stream, schema)


def _is_single_file(batch: DataFrame, path: str) -> bool:
    """Whether ``path`` names one file rather than a folder, on any file system."""
    files = batch.inputFiles()
    bare = path.rstrip("/").split("://", 1)[-1].lstrip("/")
    return len(files) == 1 and files[0].rstrip("/").endswith(bare)
