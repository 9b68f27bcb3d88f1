"""How much each of five document filters removes, in every order in which they can be applied."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorelens.llm.common import written

#: White space between words.
SPACE = r"[\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: One letter per filter. A document's failures are a number whose bit i stands for letter i.
FILTERS = "ABCDE"
ORDERS = factorial(len(FILTERS))
#: What is summed over the documents that a filter removes.
SUMS = ["removed", "good_lost", "toxic_lost"]


def failed_filters(docs: DataFrame, part: str = "lang") -> DataFrame:
    """The filters that each document fails: doc_id, part and failures, one bit per filter.

    A: under 200 words. B: under half of the words distinct. C: over 3% of the characters are A-Z. D: any of
    #$%&*|. E: the same text as a document with a smaller doc_id. Null texts count as empty ones, a null part
    as an empty string; rows without doc_id are never copies. Texts are read once; copies are found by digest.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split("text", SPACE), lambda w: w != "")
    capitals = F.length("text") - F.length(F.translate("text", UPPER, ""))
    tests = [
        F.size("words") < 200,
        100 * F.size(F.array_distinct("words")) < 50 * F.size("words"),
        100 * capitals > 3 * F.length("text"),
        F.col("text").rlike("[#$%&*|]"),
    ]
    bits = sum((F.when(test, 1 << i).otherwise(0) for i, test in enumerate(tests)), F.lit(0))
    named = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), text.alias("text"))
    judged = written(named.withColumn("words", words).select(
        "doc_id", "part", bits.alias("failures"), F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest")
    ))
    # Firsts are joined by document, not by text, so that a text with very many copies stays spread out.
    firsts = judged.where("doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return judged.join(firsts, ["doc_id", "digest"], "left").select(
        "doc_id", "part", F.col("failures").bitwiseOR(F.when(copy, 1 << FILTERS.index("E")).otherwise(0)).alias("failures")
    )


def order_rank(order: tuple[int, ...], n: int) -> int:
    """Place of the first permutation of 0..n-1 that starts with `order`, in lexicographic order: its Lehmer code."""
    smaller = [sum(later < x for later in range(n) if later not in order[:i]) for i, x in enumerate(order)]
    return sum(count * factorial(n - 1 - i) for i, count in enumerate(smaller))


def removal_intervals(n: int) -> Iterator[tuple[int, int, int, int]]:
    """Where a document with each set of failures goes: failures, step, rank, and 1 or -1.

    The filter at a step removes it if it fails that one and none before. All orders with the same start
    lie side by side, so each start is an interval of ranks: 1 at its first rank, -1 behind its last.
    """
    for failures in range(1, 1 << n):
        failed = [i for i in range(n) if failures >> i & 1]
        passed = [i for i in range(n) if i not in failed]
        for step in range(1, len(passed) + 2):
            for before in permutations(passed, step - 1):
                for last in failed:
                    rank = order_rank((*before, last), n)
                    yield failures, step, rank, 1
                    yield failures, step, rank + factorial(n - step), -1


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """What each filter removes at each step of every order, for each value of the column `part`.

    Columns: part, filter_order and step (whose filter is that letter of the order), kept after the step,
    removed by it, redundant (failing the filter but removed before), unique_fails (failing this filter
    only), good_lost and toxic_lost (removed ones that `labels` (doc_id, quality, toxic) rate 1), and shapley,
    the filter's removals summed over all orders. Documents are counted per set of failures, of which there
    are 32; the orders are filled by difference arrays over their ranks. A document rated several times
    has its highest ratings; no documents give no rows. `failed_filters` says how odd values are judged.
    """
    spark = docs.sparkSession
    rated = labels.groupBy("doc_id").agg(*[F.max(c).alias(c) for c in ("quality", "toxic")])
    counts = written(failed_filters(docs, part).join(rated, "doc_id", "left").groupBy("part", "failures").agg(
        F.count(F.lit(1)).alias("removed"), F.count_if(F.col("quality") == 1).alias("good_lost"),
        F.count_if(F.col("toxic") == 1).alias("toxic_lost"),
    ))
    failing = [F.sum(F.when(F.col("failures").bitwiseAND(1 << i) > 0, F.col("removed")).otherwise(0)) for i in range(len(FILTERS))]
    only = [F.sum(F.when(F.col("failures") == 1 << i, F.col("removed")).otherwise(0)) for i in range(len(FILTERS))]
    parts = counts.groupBy("part").agg(
        F.sum("removed").alias("documents"), F.array(*failing).alias("failing"), F.array(*only).alias("only")
    )

    intervals = spark.createDataFrame(list(removal_intervals(len(FILTERS))), "failures int, step int, rank int, sign int")
    changes = counts.join(F.broadcast(intervals), "failures").groupBy("part", "step", "rank").agg(
        *[F.sum(F.col(c) * F.col("sign")).alias(c) for c in SUMS]
    )
    orders = [(rank, "".join(order)) for rank, order in enumerate(permutations(FILTERS))]
    steps = parts.withColumn("rank", F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1)))).withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS))))
    )
    along_ranks = Window.partitionBy("part", "step").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    totals = steps.join(changes, ["part", "step", "rank"], "left").select(
        "part", "documents", "failing", "only", "step", "rank", *[F.coalesce(F.sum(c).over(along_ranks), F.lit(0)).alias(c) for c in SUMS]
    )
    along_steps = Window.partitionBy("part", "filter_order").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    place = F.instr(F.lit(FILTERS), F.col("letter"))
    return totals.join(F.broadcast(spark.createDataFrame(orders, "rank int, filter_order string")), "rank").withColumn("letter", letter).select(
        "part",
        "filter_order",
        "step",
        (F.col("documents") - F.sum("removed").over(along_steps)).alias("kept"),
        "removed",
        (F.element_at("failing", place) - F.col("removed")).alias("redundant"),
        F.element_at("only", place).alias("unique_fails"),
        "good_lost",
        "toxic_lost",
        F.sum("removed").over(Window.partitionBy("part", "letter")).alias("shapley"),
    )
