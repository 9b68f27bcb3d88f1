"""Every corpus job as a function of (session, tables folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.llm import decontaminate, exact_dedup, licenses, packing, quality, repeats, simhash, tokens
from scorelens.llm.filter_audit import audit_filters
from scorelens.llm.personal_data import personal_data_report
from scorelens.llm.vector_search import largest_products, whole_steps


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens go in training sequences of 2048 tokens, packed by best fit."""
    docs = _table(spark, folder, "documents")
    return packing.packing_digest(packing.pack_documents(docs, _tokenizer("word_bpe_49k.json")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints of four-word shingles differ by at most 4 bits."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle=4, distance=4)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 1024 tokens."""
    return tokens.count_tokens(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group whose texts agree in all but white space."""
    return exact_dedup.deduplicate(_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document consists of ten-word passages of benchmark items."""
    return decontaminate.contamination_report(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are junk or abuse, by a scorer trained on heuristics and ratings."""
    return quality.score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names, misspelt notices included."""
    return licenses.license_report(_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in each document."""
    return personal_data_report(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats 50 bytes or more of an earlier one, and what stays without it."""
    return repeats.repeats_report(_table(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove in each language, at every step of all their orders."""
    return audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the largest inner products for every twentieth one, in steps of 1/64."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", whole_steps(F.col("embedding"), 64).alias("vector"))
    return largest_products(vectors, vectors.where("vec_id % 20 = 0").withColumnRenamed("vec_id", "query_id"))
