"""Find and remove passages of benchmark items in training documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelens.llm.common import BETWEEN_WORDS, WORD, words, written

#: Up to this many distinct windows, the benchmark side is broadcast; beyond it both sides are shuffled.
BROADCAST_WINDOWS = 1_000_000


def benchmark_windows(benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Distinct windows of `size` consecutive words of the items (item_id, text), with the ids that hold them.

    An item of fewer words, but not none, is one window. Columns: window (its words), items.
    """
    item = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("w"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1)))
    return (
        item.where(F.size("w") > 0)
        .select("item_id", "w", F.explode(starts).alias("at"))
        .groupBy(F.slice("w", F.col("at"), size).alias("window"))
        .agg(F.collect_set("item_id").alias("items"))
    )


def find_contamination(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Where windows of benchmark items occur in documents (doc_id, text).

    One row per document: doc_id, text_hash, n_words, spans (array of start and end word, end exclusive,
    merged and in order) and items (sorted ids of the items with an occurring window). Texts are compared
    as words with A-Z in lower case. Null, empty and wordless texts, on either side, match nothing. Rows
    that agree in doc_id, which may be null, and in text are one document.

    Every window start of every document is looked up by the hash of its words in the benchmark's
    windows; a hit counts only if the words themselves are equal. The text is read once and only hits,
    and one row per document, are shuffled.
    """
    windows = written(benchmark_windows(benchmark, size).withColumn("key", F.xxhash64("window")))
    lengths = sorted(r[0] for r in windows.select(F.size("window")).distinct().collect())  # at most `size` values
    small = windows.count() <= BROADCAST_WINDOWS
    doc = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("w"))
    at = doc.select("doc_id", "text_hash", "w", F.size("w").alias("n_words"),
                    F.explode(F.sequence(F.lit(0), F.size("w"))).alias("start"))
    here = F.lit(None).cast("array<string>") if not lengths else F.slice("w", F.col("start") + 1, lengths[-1])
    if len(lengths) > 1:
        at = at.withColumn("length", F.explode(F.array(*map(F.lit, lengths))))
        here = F.slice("w", F.col("start") + 1, F.col("length"))
    at = at.withColumn("key", F.xxhash64(here))
    if not small:  # shuffle each window's words, not the whole text with each
        at, here = at.select("doc_id", "text_hash", "n_words", "start", "key", here.alias("here")), F.col("here")
    hits = at.join(F.broadcast(windows) if small else windows, (at["key"] == windows["key"]) & (here == F.col("window")), "left")
    # The start past the last word never matches; it keeps the documents without a hit.
    hit = F.when(F.col("window").isNotNull(), F.struct("start", (F.col("start") + F.size("window")).alias("end")))
    found = hits.where(F.col("window").isNotNull() | (F.col("start") == F.col("n_words")))
    return found.groupBy("doc_id", "text_hash").agg(
        F.max("n_words").alias("n_words"),
        merged_spans(F.collect_set(hit)).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )


def merged_spans(spans: Column) -> Column:
    """Overlapping and touching spans (start, end) joined, in order.

    Runs are read off the sorted covered words, so the work grows with their number and not with its square.
    """
    covered = F.array_sort(F.array_distinct(F.flatten(F.transform(spans, lambda s: F.sequence(s["start"], s["end"] - 1)))))

    def runs(words: Column) -> Column:
        starts = F.filter(words, lambda w, i: F.coalesce(F.get(words, i - 1) != w - 1, F.lit(True)))
        ends = F.filter(words, lambda w, i: F.coalesce(F.get(words, i + 1) != w + 1, F.lit(True)))
        return F.zip_with(starts, ends, lambda start, last: F.struct(start.alias("start"), (last + 1).alias("end")))

    return F.get(F.transform(F.array(covered), runs), F.lit(0))  # as an element, the sorted array is made only once


def contamination_report(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Per document: doc_id, n_words, n_hit (words in any occurrence), n_items, items_sha256, contaminated."""
    covered = F.aggregate("spans", F.lit(0), lambda n, s: n + s["end"] - s["start"])
    return find_contamination(docs, benchmark, size).select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        covered.cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (covered > 0).alias("contaminated"),
    )


def _with_findings(docs: DataFrame, benchmark: DataFrame, size: int, how: str, name: str) -> DataFrame:
    """Documents joined with the spans, in a column `name`, of those that hold a benchmark window."""
    doc_id, text_hash = f"{name}_doc_id", f"{name}_text_hash"
    found = find_contamination(docs, benchmark, size).where(F.size("spans") > 0).select(
        F.col("doc_id").alias(doc_id), F.col("text_hash").alias(text_hash), F.col("spans").alias(name)
    )
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col(doc_id)) & (F.xxhash64("text") == F.col(text_hash)), how)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """The documents without any benchmark window, with all their columns."""
    return _with_findings(docs, benchmark, size, "left_anti", "_".join(["found", *docs.columns]))


def cut_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """All documents, with the words of benchmark windows, and what follows each up to the next word, cut out.

    Texts without a hit, null ones too, stay as they are.
    """
    name = "_".join(["spans", *docs.columns])  # unlike any column of the documents
    any_case = WORD.replace(r"\x3A-\x60", r"\x3A-\x40\x5B-\x60")
    pieces = F.regexp_extract_all("text", F.lit(f"{any_case}(?:{BETWEEN_WORDS.replace(r'\x3A-\x60', r'\x3A-\x40\x5B-\x60')})?"), F.lit(0))
    rest = F.filter(pieces, lambda _, i: ~F.exists(name, lambda s: (s["start"] <= i) & (i < s["end"])))
    text = F.when(F.col(name).isNull(), F.col("text")).otherwise(F.array_join(rest, ""))
    return _with_findings(docs, benchmark, size, "left", name).withColumn("text", text).select(*docs.columns)
