"""Remove passages that an earlier document already has, byte for byte."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from scorelens.llm.common import written

#: Bytes of the first digit by which passages are sorted.
DIGIT = 16
MIX = np.uint64(0x9E3779B97F4A7C15)


def digits(text: bytes) -> np.ndarray:
    """A hash of the 16 bytes from each place of the text on."""
    data = np.frombuffer(text, np.uint8)
    eights = np.lib.stride_tricks.as_strided(data[:8].view("<u8"), (len(text) - 7,), (1,))
    first = eights[:-8] * MIX
    first ^= first >> np.uint64(29)
    first += eights[8:]
    first *= MIX
    first ^= first >> np.uint64(32)
    return first.view(np.int64)


def window_digits(text: bytes, length: int) -> np.ndarray:
    """For each window of `length` bytes, the smallest hash of 16 bytes within it.

    Equal windows have the same one wherever they stand, and neighbouring windows mostly share it, so it
    serves as a first digit that holds for about 18 windows at once.
    """
    if len(text) < length:
        return np.zeros(0, np.int64)
    low, span, width = digits(text), 1, length - DIGIT + 1
    while 2 * span <= width:
        low, span = np.minimum(low[:-span], low[span:]), 2 * span
    return np.minimum(low[: len(low) - width + span], low[width - span :]) if span < width else low


def first_digits(docs: DataFrame, length: int) -> DataFrame:
    """The distinct first digits of each document's windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            if not rows.num_rows:
                continue
            found = [np.unique(window_digits((t.as_py() or "").encode(), length)) for t in rows["text"]]
            ids = np.repeat(rows["doc_id"].to_numpy(), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(ids)], ["digit", "doc_id"])

    return docs.select("doc_id", "text").mapInArrow(run, "digit bigint, doc_id bigint")


def open_pieces(docs: DataFrame, length: int) -> DataFrame:
    """The pieces of text whose windows share a first digit that other documents have too.

    `docs` has doc_id, text, digits, the document's repeated first digits, and busy, those of them that are
    dealt to several groups and to how many. Returns digit (or a number for the group of a busy one),
    doc_id, start, piece, the bytes that the windows cover, and dealt, whether its digit is busy.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for doc_id, text, repeated, busy in zip(rows["doc_id"], rows["text"], rows["digits"], rows["busy"], strict=True):
                text = text.as_py().encode()
                low = window_digits(text, length)
                changes = np.r_[True, low[1:] != low[:-1]]
                changes[:: 1 << 16] = True  # one character repeated for megabytes makes many pieces, not a huge one
                begins = np.flatnonzero(changes)
                ends = np.r_[begins[1:], len(low)] + length - 1
                live = np.isin(low[begins], repeated.values.to_numpy())
                begins, ends = begins[live], ends[live]
                pieces = [text[a:b] for a, b in zip(begins.tolist(), ends.tolist(), strict=True)]
                digit, dealt = low[begins], np.zeros(len(begins), bool)
                for part in busy.as_py():
                    own = low[begins] == part["digit"]
                    digit[own] ^= xxh64_intdigest(b"%d" % doc_id.as_py()) % part["groups"] << 32
                    dealt |= own
                yield pa.RecordBatch.from_arrays(
                    [pa.array(digit), pa.repeat(doc_id, len(begins)), pa.array(begins), pa.array(pieces, pa.binary()), pa.array(dealt)],
                    ["digit", "doc_id", "start", "piece", "dealt"],
                )

    return docs.mapInArrow(run, "digit bigint, doc_id bigint, start bigint, piece binary, dealt boolean")


def sorted_repeats(pieces: list[bytes], group: np.ndarray, doc: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Piece and place of each window of `length` bytes that a smaller document of its group has too.

    Pieces come ordered by group and document. Their windows are sorted by one digit of eight bytes after
    another, the most significant first, and no further than `length` bytes. After each pass only windows
    that still agree with one of another document go on, so those left at the end are exactly the repeats.
    """
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    data, begins, windows = np.frombuffer(b"".join(pieces), np.uint8), np.cumsum(sizes) - sizes, sizes - length + 1
    eights = np.lib.stride_tricks.as_strided(data[:8].view("<u8"), (len(data) - 7,), (1,))
    piece = np.repeat(np.arange(len(pieces)), windows)
    at = np.arange(len(piece)) + (begins - np.cumsum(windows) + windows)[piece]
    group, doc, first = group[piece], doc[piece], doc[:0]
    for depth in [*range(0, length - 8, 8), length - 8]:
        digit = eights[at + depth]
        order = np.lexsort((digit, group))  # stable, so documents stay in order
        digit, group = digit[order], group[order]
        starts = np.flatnonzero(np.r_[True, (digit[1:] != digit[:-1]) | (group[1:] != group[:-1])][: len(order)])
        ends, doc = np.r_[starts[1:], len(order)][: len(starts)], doc[order]
        shared = doc[starts] < doc[ends - 1]
        live, runs = np.repeat(shared, ends - starts), (ends - starts)[shared]
        piece, at, doc = piece[order][live], at[order][live], doc[live]
        group, first = np.repeat(np.arange(len(runs)), runs), np.repeat(doc[np.cumsum(runs) - runs], runs)
    late = first < doc
    return piece[late], at[late] - begins[piece[late]]


def repeated_spans(pieces: DataFrame, length: int, room: int = 1 << 20) -> DataFrame:
    """Spans (doc_id, start, end) of windows that also occur in a document with a smaller doc_id.

    Pieces come sorted by first digit and document. A whole piece that an earlier document has is done;
    the windows of the others are sorted by their further digits, about `room` bytes of pieces at a time.
    A first digit that goes on beyond that carries its distinct pieces along. Where a digit's documents are
    dealt to groups, each group passes on only the windows of the first document in it that has them, and
    these are compared again.
    """

    def compare(rows: list[tuple[int, int, int, bytes, bool]]) -> Iterator[tuple[int, int, int, bytes | None]]:
        """Repeated spans of the pieces, and the other windows of dealt ones; carried pieces start at -1."""
        digit, doc = (np.fromiter((r[k] for r in rows), np.int64, len(rows)) for k in (0, 1))
        starts = np.flatnonzero(np.r_[True, digit[1:] != digit[:-1]])
        ends = np.r_[starts[1:], len(rows)]
        several = np.flatnonzero(np.repeat(doc[starts] < doc[ends - 1], ends - starts))
        late: dict[int, list[int]] = {}
        if len(several):
            piece, at = sorted_repeats([rows[k][3] for k in several], digit[several], doc[several], length)
            order = np.lexsort((at, piece))
            for k, place in zip(several[piece[order]].tolist(), at[order].tolist(), strict=True):
                late.setdefault(k, []).append(place)
        for k, places in late.items():
            _, doc_id, start, _, _ = rows[k]
            if start >= 0:
                begin = end = places[0]
                for place in places:
                    if place > end:
                        yield doc_id, start + begin, start + end, None
                        begin = place
                    end = place + length
                yield doc_id, start + begin, start + end, None
        for k, (_, doc_id, start, piece, dealt) in enumerate(rows):
            if dealt and start >= 0:
                for at in sorted(set(range(len(piece) - length + 1)).difference(late.get(k, ()))):
                    yield doc_id, start + at, start + at + length, piece[at : at + length]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(found: list[tuple[int, int, int, bytes | None]]) -> pa.RecordBatch:
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            return pa.RecordBatch.from_arrays([*map(pa.array, [*zip(*found, strict=True)] or [()] * 4, kinds)], ["doc_id", "start", "end", "window"])

        digit, seen = None, {}  # the first document of each piece of this digit
        rows, size, most = [], 0, room
        for part in batches:
            found = []
            for row in zip(*(c.to_pylist() for c in part.columns), strict=True):
                now, doc_id, start, piece, _ = row
                if now != digit:
                    digit, seen = now, {}
                if seen.setdefault(piece, doc_id) < doc_id:
                    found.append((doc_id, start, start + len(piece), None))
                    continue
                rows.append(row)
                size += len(piece)
                if size >= most:
                    found.extend(compare(rows))
                    rows = [(digit, first, -1, known, False) for known, first in seen.items()]
                    size = sum(map(len, seen))
                    most = max(room, 2 * size)
            yield batch(found)
        if rows:
            yield batch([*compare(rows)])

    ordered = pieces.repartition("digit").sortWithinPartitions("digit", "doc_id")
    spans = written(ordered.mapInArrow(run, "doc_id bigint, start bigint, end bigint, window binary"))
    undecided = spans.where("window IS NOT NULL")
    earliest = undecided.groupBy("window").agg(F.min("doc_id").alias("earliest"))
    late = undecided.join(earliest, "window").where("earliest < doc_id")
    return spans.where("window IS NULL").drop("window").union(late.select("doc_id", "start", "end"))


def cut_repeats(docs: DataFrame, length: int = 50, group: int = 20_000) -> DataFrame:
    """Cut every byte that lies in a `length`-byte string which a document with a smaller doc_id also has.

    Texts (doc_id, text) are taken as UTF-8 and judged as given, not by what is left of them. Returns one
    row per document: doc_id, n_bytes, spans (start and end of each removed run, in order) and kept (the
    remaining bytes joined; they need not be valid UTF-8). Null texts count as empty; texts shorter than
    `length` stay whole, and so do rows without doc_id, which also count as no one's earlier document. Rows
    that share a doc_id must share the text; they are cut alike.

    Windows of `length` bytes are sorted by most significant digits. The first digit is a hash that about
    18 neighbouring windows share, so that a row moves for all of them; it deals windows out to tasks.
    Windows whose digit only one document has are done; each task sorts the rest by their bytes, eight at a
    time, up to `length`, and equal groups are the repeats. A digit of more than `group` documents is dealt
    to several groups, so that no task gets all of a common passage.
    """
    digit = first_digits(docs.where("doc_id IS NOT NULL"), length)
    groups = F.ceil(F.count("*") / group)
    shared = written(
        digit.groupBy("digit").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), groups.alias("groups")).where("a < b")
        .select("digit", F.when(F.col("groups") > 1, F.col("groups")).alias("groups"))
    )
    by_doc = written(digit.join(shared, "digit").select("doc_id", "digit", "groups"))
    busy = F.collect_list(F.when(F.col("groups").isNotNull(), F.struct("digit", "groups"))).alias("busy")
    opened = written(
        docs.select("doc_id", "text").join(by_doc.groupBy("doc_id").agg(F.collect_list("digit").alias("digits"), busy), "doc_id")
    )
    spans = repeated_spans(open_pieces(opened, length), length)
    merged = spans.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("found"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for rows in batches:
            sizes, runs, rest = [], [], []
            for text, found in zip(rows["text"], rows["found"], strict=True):
                text, own, kept, done = (text.as_py() or "").encode(), [], [], 0
                for span in found.as_py() or []:
                    if own and span["start"] <= own[-1]["end"]:
                        own[-1]["end"] = max(own[-1]["end"], span["end"])
                    else:
                        own.append(span)
                for span in own:
                    kept.append(text[done : span["start"]])
                    done = span["end"]
                sizes.append(len(text))
                runs.append(own)
                rest.append(b"".join([*kept, text[done:]]))
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], pa.array(sizes, pa.int64()), pa.array(runs, kind), pa.array(rest, pa.binary())],
                ["doc_id", "n_bytes", "spans", "kept"],
            )

    return docs.select("doc_id", "text").join(merged, "doc_id", "left").mapInArrow(
        cut, "doc_id bigint, n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary"
    )


def repeats_report(docs: DataFrame, length: int = 50) -> DataFrame:
    """Per document: bytes, removed bytes and runs, and the SHA-256 of what stays."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut_repeats(docs, length).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
