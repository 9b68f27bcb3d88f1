"""Pack tokenized documents into training sequences of fixed length."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelens.llm.tokens import PieceMemory, in_batches

PACKED = "doc_id bigint, piece int, start bigint, length bigint, sequence_id bigint, offset bigint, ids binary"


@cache
def id_memory(definition: str) -> PieceMemory:
    """One memory of token ids for all tasks of a Python worker."""
    return PieceMemory(definition, lambda ids: np.array(ids, "<u4").tobytes(), lower=True)


class OpenBins:
    """Online best fit over a bounded number of open bins.

    Bit f of `fits` is set while some open bin has f tokens free, so the best bin for a piece is the
    lowest set bit at or above its length. When every bin is open and none fits, the fullest closes.
    """

    def __init__(self, capacity: int, most: int):
        self.capacity, self.most = capacity, most
        self.fits, self.free = 0, [[] for _ in range(capacity + 1)]
        self.open = self.made = 0

    def _take(self, at_least: int) -> tuple[int, int]:
        above = self.fits >> at_least
        free = at_least + (above & -above).bit_length() - 1
        number = self.free[free].pop()
        if not self.free[free]:
            self.fits ^= 1 << free
        self.open -= 1
        return number, free

    def place(self, length: int) -> tuple[int, int]:
        """The bin for a piece and its offset there."""
        if self.fits >> length:
            number, free = self._take(length)
        else:
            if self.open == self.most:
                self._take(1)
            number, free = self.made, self.capacity
            self.made += 1
        if free > length:
            self.free[free - length].append(number)
            self.fits |= 1 << (free - length)
            self.open += 1
        return number, self.capacity - free


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, open_bins: int = 4096, end_id: int = 0
) -> DataFrame:
    """Pack all documents (doc_id, text) into sequences of at most `capacity` tokens.

    A document is its token ids and then `end_id`; null and empty texts are `end_id` alone. Only
    documents longer than a sequence are cut, into full pieces and a rest. Returns one row per piece:
    doc_id, piece (from 0), start (ids of the document before it), length, sequence_id, offset (place
    in the sequence, without gaps) and ids (little-endian unsigned 32-bit). The tokenizer must be
    one that ignores case and drops white space, so that words can be encoded one by one.

    Each task packs the documents of its input split by itself, so nothing is shuffled; at the end of a
    split the bins still open stay as they are. Larger splits leave fewer of those.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")  # a few MB; executors need no file
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = id_memory(definition)
        bins = OpenBins(capacity, open_bins)
        first = TaskContext.get().partitionId() << 40
        for rows in batches:
            doc_ids = iter(rows["doc_id"].to_pylist())
            for texts in in_batches(t.as_py() or "" for t in rows["text"]):
                cut = [t.replace("\n", " ").split(" ") for t in texts]
                known.learn(set().union(*cut))
                pieces = []
                for words in cut:
                    ids, doc_id = b"".join(map(known.__getitem__, words)) + end, next(doc_ids)
                    for at in range(0, len(ids), 4 * capacity):
                        part = ids[at : at + 4 * capacity]
                        pieces.append((doc_id, at // (4 * capacity), at // 4, len(part) // 4, part))
                pieces.sort(key=lambda p: -p[3])  # long pieces first leave the short ones to fill gaps
                placed = [bins.place(p[3]) for p in pieces]
                columns = [*zip(*pieces, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()),
                        pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.int64()),
                        pa.array([first + n for n, _ in placed], pa.int64()),
                        pa.array([offset for _, offset in placed], pa.int64()), pa.array(columns[4], pa.binary()),
                    ],
                    ["doc_id", "piece", "start", "length", "sequence_id", "offset", "ids"],
                )

    return docs.select("doc_id", "text").mapInArrow(pack, PACKED)


def packing_digest(packed: DataFrame) -> DataFrame:
    """Packed pieces with the CRC-32 of their ids in place of the ids."""
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
