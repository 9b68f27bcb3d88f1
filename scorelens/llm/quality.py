"""Tell documents worth training on from junk and abuse, learned from weak labels."""

from __future__ import annotations

import itertools
import operator
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Word bytes in lower case, everything else as a space.
WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
UPPER, MARKS = bytes(range(65, 91)), b"!#$%&*|"
#: Hashed features are numbered below this.
FEATURES = 1 << 18
ABSTAIN, KEEP, REJECT = 0, 1, 2


def shares(text: bytes, words: list[bytes]) -> tuple[float, float, float]:
    """Shares of capitals and of marks in a text's bytes, and of repeats in its sentences or next words."""
    n, sentences = max(1, len(text)), text.split(b".")
    return (
        (len(text) - len(text.translate(None, UPPER))) / n,
        (len(text) - len(text.translate(None, MARKS))) / n,
        max(1 - len(set(sentences)) / len(sentences), sum(map(operator.eq, words, words[1:])) / max(1, len(words))),
    )


def votes(text: bytes) -> list[int]:
    """What each heuristic says: shouting, noise marks and repetition reject, or else abstain."""
    words = text.translate(WORDS).split()
    upper, marks, repeats = shares(text, words)
    return [REJECT if said else ABSTAIN for said in (upper > 0.3, marks > 0.05, repeats > 0.3)]


def features(text: bytes) -> np.ndarray:
    """Hashed features: the distinct words, their distinct 7-byte beginnings, and the shares in steps."""
    ordered = text.translate(WORDS).split()
    words = set(ordered)
    begins = {w[:7] + b"-" for w in words if len(w) > 7}
    steps = [b"%d:%d" % (k, min(10, int(20 * share))) for k, share in enumerate(shares(text, ordered))]
    return np.fromiter(map(crc32, itertools.chain(words, begins, steps)), np.int64) % FEATURES


def labeller_model(ballots: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Chance that each row should be rejected, by expectation-maximisation over its votes.

    Starts from the majority of the votes cast. Each round estimates how often every labeller casts
    each vote on rows to reject and on rows to keep, then weighs each row's votes by that.
    """
    cast = (ballots == REJECT).sum(1) - (ballots == KEEP).sum(1)
    reject = np.where(cast > 0, 0.9, 0.1)
    for _ in range(rounds):
        odds = np.log((reject.sum() + 1) / ((1 - reject).sum() + 1))
        for column in ballots.T:
            on_bad = np.bincount(column, reject, 3) + 0.5
            on_good = np.bincount(column, 1 - reject, 3) + 0.5
            odds = odds + np.log(on_bad / on_bad.sum() / (on_good / on_good.sum()))[column]
        reject = 1 / (1 + np.exp(-odds))
    return reject


def linear_model(rows: list[np.ndarray], reject: np.ndarray, rounds: int = 150) -> tuple[np.ndarray, float]:
    """Weights of hashed features and a bias for the log odds of rejection.

    A feature enters with its own log odds, shrunk by 1.5 standard errors, so that words seen by chance
    on one side weigh nothing; logistic regression then scales them together.
    """
    row, feature = np.repeat(np.arange(len(rows)), np.array([len(r) for r in rows], int)), np.concatenate([*rows, np.zeros(0, np.int64)])
    bad = np.bincount(feature, reject[row], FEATURES) + 1
    good = np.bincount(feature, 1 - reject[row], FEATURES) + 1
    odds = np.log(bad / (reject.sum() + 2)) - np.log(good / ((1 - reject).sum() + 2))
    odds = np.sign(odds) * np.maximum(0, np.abs(odds) - 1.5 * np.sqrt(1 / bad + 1 / good))
    row, feature = row[odds[feature] != 0], feature[odds[feature] != 0]
    scale, bias, seen = np.full(FEATURES, 0.5), -1.0, np.full(FEATURES, 1e-8)
    for _ in range(rounds):
        z = np.bincount(row, odds[feature] * scale[feature], len(rows)) + bias
        error = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - reject
        step = np.bincount(feature, odds[feature] * error[row], FEATURES) + 1e-3 * len(rows) * scale
        seen += step**2
        scale -= 0.1 * step / np.sqrt(seen)
        bias -= 0.3 * error.mean() if len(rows) else 0
    return (odds * scale).astype(np.float32), float(bias)


def taught_votes(rows: list[np.ndarray], ratings: np.ndarray) -> np.ndarray:
    """What the words of each row say, as ratings of other rows teach them: reject, or else abstain.

    So abuse is known in any language that raters read, without a list of insults. The rows are halved
    by their features, which keeps equal texts together, and each half is judged by what the other taught.
    """
    half = np.array([crc32(r.tobytes()) & 1 for r in rows], int)
    says = np.full(len(rows), ABSTAIN)
    for k in (0, 1):
        others = np.flatnonzero((half != k) & (ratings != ABSTAIN))
        weights, bias = linear_model([rows[i] for i in others], (ratings[others] == REJECT).astype(float))
        for i in np.flatnonzero(half == k):
            if weights[rows[i]].sum(dtype=float) + bias > 0:
                says[i] = REJECT
    return says


def train(docs: DataFrame, ratings: DataFrame, sample: int = 10_000) -> tuple[np.ndarray, float]:
    """Learn to reject documents (doc_id, text) from heuristics and people's ratings (doc_id, quality, toxic).

    Fits on at most `sample` rated documents, chosen by the hash of their id. Ratings are one more
    labeller, which may err: quality 0 or toxic 1 rejects, null values say nothing. The words they teach
    are another, which tells abuse that no heuristic sees from slips of the raters.
    """
    rating = F.when((F.col("quality") == 0) | (F.col("toxic") == 1), REJECT).when(
        F.coalesce("quality", "toxic").isNotNull(), KEEP).otherwise(ABSTAIN)
    rated = ratings.groupBy("doc_id").agg(F.max(rating).alias("rating")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            texts = [(t.as_py() or "").encode() for t in rows["text"]]
            ballots = [votes(t) + [r] for t, r in zip(texts, rows["rating"].to_pylist(), strict=True)]
            hashed = [features(t).astype(np.int32).tobytes() for t in texts]
            yield pa.RecordBatch.from_arrays([pa.array(ballots, pa.list_(pa.int32())), pa.array(hashed)], ["votes", "features"])

    chosen = docs.select("doc_id", "text").join(F.broadcast(rated), "doc_id")
    rows = chosen.mapInArrow(read, "votes array<int>, features binary").toArrow()
    ballots = np.array(rows["votes"].to_pylist(), np.int64).reshape(len(rows), 4)
    hashed = [np.frombuffer(x.as_py(), np.int32).astype(np.int64) for x in rows["features"]]
    return linear_model(hashed, labeller_model(np.column_stack([ballots, taught_votes(hashed, ballots[:, -1])])))


def rejection(texts: pa.Array, weights: np.ndarray, bias: float) -> np.ndarray:
    """The scorer's chance that each text is junk or abuse; null texts count as empty."""
    z = np.array([weights[features((t.as_py() or "").encode())].sum(dtype=float) + bias for t in texts], float)
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def score_quality(docs: DataFrame, ratings: DataFrame, sample: int = 10_000) -> DataFrame:
    """Judge every whole text (doc_id, text) with a scorer trained by `train`.

    Returns doc_id, reject_score (chance from 0 to 1 that it is junk or abuse) and kept (score below
    one half). Null texts count as empty. Without any rated document all texts are kept.
    """
    weights, bias = train(docs, ratings, sample)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            score = rejection(rows["text"], weights, bias)
            yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(score), pa.array(score < 0.5)], ["doc_id", "reject_score", "kept"])

    return docs.select("doc_id", "text").mapInArrow(judge, "doc_id bigint, reject_score double, kept boolean")


def drop_rejected(docs: DataFrame, ratings: DataFrame, sample: int = 10_000) -> DataFrame:
    """The documents that the scorer keeps, with all their columns.

    Each row is judged where it is read, so texts are not shuffled and doc_id may be null or repeated.
    """
    weights, bias = train(docs, ratings, sample)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            yield rows.filter(pa.array(rejection(rows["text"], weights, bias) < 0.5))

    return docs.mapInArrow(keep, docs.schema)
