"""Sum-of-squares packing of documents into training sequences of a fixed length."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotplan.llm.batches import documents, in_slices
from slotplan.llm.encoding import definition, encoder, tokenizer_file

LENGTH = 2048
IDS_OF_TASK = 1 << 33
PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


class Packer:
    """Places pieces online so that the squared counts of partly filled windows stay small.

    ``levels[f]`` counts the open windows with ``f`` tokens. A piece goes where the sum of
    squares of these counts is smallest afterwards, which keeps windows of many fill levels
    at hand and so finds close fits for later pieces.
    """

    def __init__(self, length: int):
        self.length = length
        self.levels = np.zeros(length + 1, np.int64)
        self.open: dict[int, list[list]] = defaultdict(list)

    def place(self, size: int, piece: object) -> list | None:
        """Add a piece of 1 to ``length`` tokens; returns the window's pieces once it is full."""
        levels, level = self.levels, 0
        if size < self.length:
            have, get = levels[1:self.length - size + 1], levels[1 + size:]
            change = np.where(have > 0, 2 * (get - have) + 2, np.iinfo(np.int64).max)
            if have[-1]:
                change[-1] = 1 - 2 * have[-1]  # the window is full and counts no more
            best = len(change) - 1 - int(change[::-1].argmin())
            if change[best] <= 2 * levels[size] + 1:
                level = best + 1
        window = self.open[level].pop() if level else []
        levels[level] -= level > 0
        window.append(piece)
        if level + size == self.length:
            return window
        levels[level + size] += 1
        self.open[level + size].append(window)
        return None

    def pairs(self) -> Iterator[list]:
        """Full windows, each joined from two open ones whose fill levels add up to the length."""
        for level in range(1, self.length // 2 + 1):
            low, high = self.open[level], self.open[self.length - level]
            while low and high and (low is not high or len(low) > 1):
                yield high.pop() + low.pop()
        self.levels[:] = [len(self.open[level]) for level in range(self.length + 1)]

    def rest(self) -> Iterator[object]:
        """The pieces of windows still open, fullest first."""
        for level in sorted(self.open, reverse=True):
            for window in self.open[level]:
                yield from window


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int, length: int = LENGTH) -> DataFrame:
    """Encode every text and deal its ids to sequences of ``length``; one row for each piece.

    A document is its ids and ``end_id``; a missing or empty text gives that id alone. Whole
    sequences are cut off long documents first, and what remains is packed by
    :class:`Packer`. Of the windows a task still has open at its end, those that fill each other
    are joined. Only the others are cut anew, so that each task leaves one sequence with padding
    at most. ``start`` counts the document's
    ids before the piece and ``offset`` those of the sequence; ``ids`` are little-endian
    unsigned 32-bit integers. Rows that repeat an id are separate documents.

    Tasks pack what they read, so no row is shuffled.
    """
    def task(batches):
        encode, packer = encoder(vocabulary).encode, Packer(length)
        sequence = TaskContext.get().partitionId() * IDS_OF_TASK
        end = np.array([end_id], "<u4").tobytes()
        rows: list[tuple] = []

        def add(pieces):
            nonlocal sequence
            offset = 0
            for doc_id, start, total, ids in pieces:
                rows.append((doc_id, start, len(ids) // 4, total, sequence, offset, ids))
                offset += len(ids) // 4
            sequence += 1

        def taken():
            batch = pa.RecordBatch.from_arrays(
                [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), [pa.int64()] * 6 + [pa.binary()], strict=True)],
                names=[x.split()[0] for x in PIECES.split(", ")])
            rows.clear()
            return batch

        for batch in in_slices(batches, "text"):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode(texts), strict=True):
                ids += end
                total = len(ids) // 4
                whole = total // length * length
                for start in range(0, whole, length):
                    add([(doc_id, start, total, ids[4 * start:4 * (start + length)])])
                if whole < total and (full := packer.place(total - whole, (doc_id, whole, total, ids[4 * whole:]))):
                    add(full)
            if rows:
                yield taken()
        for window in packer.pairs():
            add(window)
        pieces, room = [], length
        for doc_id, start, total, ids in packer.rest():
            while ids:
                pieces.append((doc_id, start, total, ids[:4 * room]))
                start, ids, room = start + room, ids[4 * room:], room - len(pieces[-1][3]) // 4
                if not room:
                    add(pieces)
                    pieces, room = [], length
        if pieces:
            add(pieces)
        if rows:
            yield taken()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(task, PIECES)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where the ids of every document lie in the training sequences."""
    pieces = pack_documents(documents(spark, folder), definition(tokenizer_file("byte_bpe_50k.json")), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
