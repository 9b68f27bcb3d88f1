"""Exact deduplication against a persistent index of text digests."""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.llm.common import shared_folder, with_ids, written

#: Digests that one task merges with the index, some 200 MB.
BUCKET_ROWS = 2_000_000
WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_digest(text: Column) -> Column:
    """SHA-256 (lower-case hex) of the text without its ASCII white space; null counts as empty."""
    bare = reduce(lambda c, s: F.replace(c, F.lit(s), F.lit("")), WHITE_SPACE, F.coalesce(text, F.lit("")))
    return F.sha2(bare.cast("binary"), 256)


class DigestIndex:
    """A table of every text digest seen so far and the document kept for it.

    The table is bucketed and sorted by digest, so adding a batch sorts and shuffles the batch only
    and merges it with the index bucket by bucket. Its files stay under `location`; opening the same
    location again, in this or a later session, continues the index.
    """

    def __init__(self, spark: SparkSession, table: str, location: str, buckets: int = 16):
        self.spark, self.table, self.location = spark, table, location
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} (text_sha256 STRING, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {buckets} BUCKETS LOCATION '{location}'"
        )

    def add(self, docs: DataFrame) -> DataFrame:
        """Deduplicate a batch of documents (doc_id, text) and append its new digests to the index.

        Texts are equal when they agree in everything but ASCII white space. If the index knows a
        text, its document stays and all copies in the batch go. Otherwise the longest original text
        stays, then the smallest doc_id. Returns one row per document: doc_id, keep_id, group_size
        (rows of the batch with that text), kept, text_sha256. Null texts count as empty; an empty
        batch gives no rows; other columns of the batch are ignored. A row without doc_id stays only if
        no row with one has its text. Adding a batch twice is safe: known digests are not appended again.
        """
        digests = written(docs.select(
            "doc_id",
            text_digest(F.col("text")).alias("text_sha256"),
            F.coalesce(F.length("text"), F.lit(0)).alias("length"),
        ))
        groups = written(digests.groupBy("text_sha256").agg(
            F.min(F.struct(F.isnull("doc_id"), -F.col("length"), "doc_id"))["doc_id"].alias("best_id"),
            F.count("*").alias("group_size"),
        ))
        index = self.spark.table(self.table)
        fresh = groups.hint("merge").join(index, "text_sha256", "left_anti")
        fresh.select("text_sha256", F.col("best_id").alias("keep_id")).write.insertInto(self.table)
        # One row per digest, written before the last join: that join then reads two plain tables,
        # and adaptive execution splits a digest that a large share of the documents has.
        verdicts = written(
            groups.hint("merge").join(self.spark.table(self.table), "text_sha256")
            .select("text_sha256", "keep_id", "group_size")
        )
        return digests.join(verdicts, "text_sha256").select(
            "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
        )


def deduplicate(docs: DataFrame, buckets: int | None = None) -> DataFrame:
    """Deduplicate one corpus by itself: a batch added to a new index. See `DigestIndex.add`.

    Without a number of buckets, there are as many as keep each at `BUCKET_ROWS` digests or fewer.
    """
    spark, location = docs.sparkSession, shared_folder(docs.sparkSession)
    index = DigestIndex(spark, f"digests_{location[-32:]}", location, buckets or max(16, ceil(docs.count() / BUCKET_ROWS)))
    result = index.add(docs)
    spark.sql(f"DROP TABLE {index.table}")  # only its name: the result reads files written before
    return result


def drop_copies(docs: DataFrame, buckets: int | None = None) -> DataFrame:
    """The documents that stay, with all their columns: the longest of equal texts, then the smallest doc_id.

    Null texts count as empty. A row without doc_id stays only if no row with one has its text.
    """
    return with_ids(docs, deduplicate(docs, buckets).where("kept"))
