"""Helpers that several corpus jobs share."""

from __future__ import annotations

import tempfile
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word: a run of ASCII digits, letters and non-ASCII characters, in text whose A-Z are lower case.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: What lies between such words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Setting by which Spark deletes a query's shuffle files when the query ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """A new folder name under `spark.checkpoint.dir`, which driver and executors all reach.

    Only a session on one machine may leave the setting empty; it then gets a temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
        base = tempfile.mkdtemp(prefix="scorelens-")
        spark.conf.set("spark.checkpoint.dir", base)
    return f"{base}/{uuid.uuid4().hex}"


def written(df: DataFrame) -> DataFrame:
    """The same rows, read back from a Parquet table in the shared folder.

    Later jobs start from the table, so a lost executor costs a re-read and not a recomputation. The
    shuffle files behind it are deleted as soon as it is written.
    """
    spark, folder = df.sparkSession, shared_folder(df.sparkSession)
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(folder)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(folder)


def with_ids(docs: DataFrame, chosen: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of `docs` whose doc_id is among those of `chosen` (or, with "left_anti", is not).

    Rows that share a doc_id stay or go together, and so do rows without one.
    """
    other = "_".join(["chosen", *docs.columns])  # unlike any column of the documents
    return docs.join(chosen.select(F.col("doc_id").alias(other)), F.col("doc_id").eqNullSafe(F.col(other)), how)


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; all other characters as they are."""
    return reduce(lambda c, i: F.replace(c, F.lit(chr(i)), F.lit(chr(i + 32))), range(65, 91), text)


def words(text: Column) -> Column:
    """The words of a text in order; null and wordless texts have none."""
    separated = F.split(lower_ascii(F.coalesce(text, F.lit(""))), BETWEEN_WORDS)
    return F.filter(separated, lambda w: w != "")
