"""Token ids in compressed binary blocks with an index for access to single documents.

A folder holds two tables that Spark writes, so any store it reaches will do and the work of
a lost executor is simply done again:

* ``dictionary``: one row with the zstandard dictionary shared by all documents and its hash.
* ``blocks``: documents in ascending order. Each row holds the ids of documents, where each
  document's frame starts, the frames, and the hash of the dictionary they need. Each
  document is a frame of its own: 16-bit ids if the vocabulary allows, else 32-bit ones.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotplan.llm.batches import documents, in_slices
from slotplan.llm.encoding import definition, encoder, tokenizer_file
from slotplan.session import run_dir

BLOCK_BYTES = 1_000_000
LEVEL = 3
BLOCKS = ("part int, start_in_part long, tokens long, id_bytes int, dictionary_sha256 string, "
          "doc_ids array<long>, n_tokens array<long>, offsets array<long>, frames binary")


def token_dictionary(docs: DataFrame, vocabulary: str, end_id: int, id_type: str, *,
                     most_documents: int = 1000, most_characters: int = 8000, size: int = 65_536) -> bytes:
    """A zstandard dictionary from the ids of a bounded sample of short documents.

    The dictionary only affects the size of frames, never what they hold. It pays for short
    documents, so texts of over ``most_characters`` are left to the others. Without enough
    samples to train on, the samples themselves serve.
    """
    # A few times as many rows as needed pass the first test, whatever the number of documents.
    share = min(1.0, 20 * most_documents / max(docs.count(), 1))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))
    rows = (docs.where(chosen & F.length("text").between(1, most_characters)).select("text")
            .orderBy(F.xxhash64("text"), "text").limit(most_documents).collect())
    samples = [np.append(np.frombuffer(ids, "<u4"), end_id).astype(id_type).tobytes()
               for ids in encoder(vocabulary).encode([row.text for row in rows])]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int) -> None:
    """Encode every text and write the ids, in ascending order of ``doc_id``, under ``path``.

    ``vocabulary`` is the content of a tokenizer's JSON file; ``end_id`` closes each document.
    A missing or empty text gives that id alone. Rows without an id come first, and rows that
    share one are all written, next to each other. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    largest = max(encoder(vocabulary).tokenizer.get_vocab_size() - 1, end_id)
    id_type = "<u2" if largest < 65_536 else "<u4"
    shared = token_dictionary(docs, vocabulary, end_id, id_type)
    digest = hashlib.sha256(shared).hexdigest()
    spark.createDataFrame([(digest, bytearray(shared))], "sha256 string, dictionary binary").coalesce(1) \
        .write.parquet(f"{path}/dictionary")

    def task(batches):
        encode = encoder(vocabulary).encode
        packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(shared))
        part, start, block = TaskContext.get().partitionId(), 0, []

        def closed():
            ids, counts, frames = zip(*block, strict=True)
            offsets = np.cumsum([0, *map(len, frames)])
            row = (part, start, sum(counts), int(id_type[-1]), digest, ids, counts, offsets.tolist(), b"".join(frames))
            return pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row, types, strict=True)],
                                              names=names)

        names = [x.split()[0] for x in BLOCKS.split(", ")]
        types = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.list_(pa.int64()),
                 pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
        size = 0
        for batch in in_slices(batches, "text"):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode(texts), strict=True):
                ids = np.append(np.frombuffer(ids, "<u4"), end_id)
                block.append((doc_id, len(ids), packer.compress(ids.astype(id_type).tobytes())))
                size += len(block[-1][2])
                if size >= BLOCK_BYTES:
                    yield closed()
                    start, size, block = start + sum(x[1] for x in block), 0, []
        if block:
            yield closed()

    (docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(task, BLOCKS)
     .write.parquet(f"{path}/blocks"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).

    The running total over the parts has one row for each task that wrote, whatever the
    number of documents, so it is small enough for one task and for a broadcast.
    """
    digest, shared = spark.read.parquet(f"{path}/dictionary").first()
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (blocks.groupBy("part").agg(F.sum("tokens").alias("all_tokens"))
             .select("part", F.coalesce(F.sum("all_tokens").over(before), F.lit(0)).alias("before_part")))

    def task(batches):
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(shared)))
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary_sha256"] != digest:
                    raise ValueError(f"the block needs dictionary {row['dictionary_sha256']}, not {digest}")
                frames, offsets = memoryview(row["frames"]), row["offsets"]
                ids = [np.frombuffer(reader.decompress(frames[a:b]), f"<u{row['id_bytes']}").astype("<u4").tobytes()
                       for a, b in zip(offsets, offsets[1:], strict=False)]
                starts = row["before_part"] + row["start_in_part"] + np.cumsum([0, *row["n_tokens"][:-1]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts), pa.array(row["n_tokens"], pa.int64()),
                     pa.array(ids, pa.binary())], names=["doc_id", "start", "n_tokens", "ids"])

    return (blocks.join(F.broadcast(parts), "part")
            .mapInArrow(task, "doc_id long, start long, n_tokens long, ids binary"))


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[int] | None:
    """The ids of one document, or None. Only its frame is decompressed."""
    digest, shared = spark.read.parquet(f"{path}/dictionary").first()
    at = F.array_position("doc_ids", F.lit(doc_id)).cast("int")
    row = (spark.read.schema(BLOCKS).parquet(f"{path}/blocks").where(F.array_contains("doc_ids", F.lit(doc_id)))
           .withColumns({"first": F.element_at("offsets", at).cast("int"), "last": F.element_at("offsets", at + 1).cast("int")})
           .select("id_bytes", "dictionary_sha256", F.col("frames").substr(F.col("first") + 1, F.col("last") - F.col("first")).alias("frame"))
           .first())
    if row is None:
        return None
    if row.dictionary_sha256 != digest:
        raise ValueError(f"the block needs dictionary {row.dictionary_sha256}, not {digest}")
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(shared)))
    return np.frombuffer(reader.decompress(bytes(row.frame)), f"<u{row.id_bytes}").tolist()


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of every document to files and describe what they hold."""
    path = run_dir(spark, "token-files")
    write_token_files(documents(spark, folder), path, definition(tokenizer_file("word_bpe_49k.json")), end_id=1)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
