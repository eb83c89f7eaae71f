"""Byte-level BPE by merge ranks: encoding with a queue of ranks, and decoding."""

from __future__ import annotations

import base64
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotplan.llm.batches import documents, in_slices, kept_alone
from slotplan.llm.encoding import WordEncoder, tokenizer_file

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
GROUP_BITS = 8
GROUP_MASK = (1 << GROUP_BITS) - 1
LETTERS_AT_ONCE = 50_000


def merge(pieces: list[bytes], ranks: dict[bytes, int]) -> list[list[int]]:
    """The ids of each piece: its parts are merged in order of rank, then from left to right.

    All pieces share one queue, as no pair spans two of them. The queue is a bucket of
    positions for each rank in use and a bitmap in two levels: one number marks the groups of
    256 ranks that have buckets, another one for each group marks its ranks. The next rank is
    the first bit set in both, however long the pieces. Parts are a linked list over positions,
    and an entry whose pair has changed since is skipped.
    """
    text = b"".join(pieces)
    n = len(text)
    first = bytearray(n + 1)  # where a piece starts
    for start in accumulate(map(len, pieces), initial=0):
        first[start] = 1
    rank_of = ranks.get
    after, before = list(range(1, n + 2)), list(range(-1, n))
    pair = [None if first[i + 1] else rank_of(text[i:i + 2]) for i in range(n)]
    buckets: dict[int, list[int]] = {}
    for start, rank in enumerate(pair):
        if rank is not None:
            if rank in buckets:
                buckets[rank].append(start)
            else:
                buckets[rank] = [start]
    marks: dict[int, int] = {}
    for rank in buckets:
        marks[rank >> GROUP_BITS] = marks.get(rank >> GROUP_BITS, 0) | 1 << (rank & GROUP_MASK)
    groups = sum(1 << group for group in marks)
    while groups:
        group = (groups & -groups).bit_length() - 1
        lowest = marks[group] & -marks[group]
        current = (group << GROUP_BITS) + lowest.bit_length() - 1
        bucket = buckets[current]
        bucket.sort(reverse=True)
        least = current
        while bucket and least == current:  # a new pair of lower rank goes before the rest
            start = bucket.pop()
            if pair[start] != current:
                continue
            middle = after[start]
            end = after[start] = after[middle]
            pair[middle] = None
            left = before[start]
            if first[end]:
                pair[start] = rank = None
            else:
                before[end] = start
                rank = pair[start] = rank_of(text[start:after[end]])
            if first[start]:
                rank_left = None
            else:
                rank_left = pair[left] = rank_of(text[left:end])
            for at, rank in ((start, rank), (left, rank_left)):
                if rank is None:
                    continue
                if rank in buckets:
                    buckets[rank].append(at)
                else:
                    buckets[rank] = [at]
                    marks[rank >> GROUP_BITS] = marks.get(rank >> GROUP_BITS, 0) | 1 << (rank & GROUP_MASK)
                    groups |= 1 << (rank >> GROUP_BITS)
                if rank < least:
                    least = rank
        if not bucket:
            del buckets[current]
            marks[group] ^= lowest
            if not marks[group]:
                groups ^= 1 << group
    ids: list[list[int]] = []
    start = 0
    while start < n:
        if first[start]:
            ids.append([])
        ids[-1].append(ranks[text[start:after[start]]])
        start = after[start]
    return ids


class ByteEncoder(WordEncoder):
    """Encodes as the tiktoken library's ``encode_ordinary`` does.

    ``rank_file`` is the content of a file with a base64 token and its rank on each line.
    """

    def __init__(self, rank_file: bytes, pattern: str = PATTERN):
        super().__init__()
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(pattern).findall

    def encode_parts(self, parts: list[str]) -> list[bytes]:
        split = [self.split(part) for part in parts]
        ids: dict[str, bytes] = {}
        waiting: list[str] = []
        size = 0

        def merge_waiting():
            for piece, own in zip(waiting, merge([x.encode() for x in waiting], self.ranks), strict=True):
                ids[piece] = np.array(own, "<u4").tobytes()
            waiting.clear()

        for piece in set().union(*split):
            if (whole := self.ranks.get(piece.encode())) is not None:
                ids[piece] = whole.to_bytes(4, "little")
                continue
            waiting.append(piece)
            size += len(piece)
            if size >= LETTERS_AT_ONCE:
                merge_waiting()
                size = 0
        merge_waiting()
        return [b"".join(map(ids.__getitem__, pieces)) for pieces in split]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@kept_alone
def byte_encoder(rank_file: bytes) -> ByteEncoder:
    """One encoder for each Python process and vocabulary, so that tasks share its words."""
    return ByteEncoder(rank_file)


def encode_and_decode(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """``doc_id``, the token ``ids`` of each whole text and the bytes ``decoded`` from them.

    A missing or empty text has no ids. Rows that repeat an id are encoded one by one; other
    columns are ignored.
    """
    def task(batches):
        own = byte_encoder(rank_file)
        for batch in in_slices(batches, "text"):
            encoded = own.encode([text or "" for text in batch.column("text").to_pylist()])
            offsets = np.cumsum([0, *(len(ids) // 4 for ids in encoded)])
            flat = np.frombuffer(b"".join(encoded), "<i4")
            decoded = [own.decode(np.frombuffer(ids, "<u4").tolist()) for ids in encoded]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat)),
                 pa.array(decoded, pa.binary())], names=["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(task, "doc_id long, ids array<int>, decoded binary")


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the byte-level ids of every document and of the text decoded from them."""
    ranks = Path(tokenizer_file("byte_bpe_50k.tiktoken")).read_bytes()
    return encode_and_decode(documents(spark, folder), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
