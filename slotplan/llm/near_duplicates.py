"""Near-duplicate documents by MinHash with tensored banding and exact confirmation.

Two small collections of band hashes stand for many tables: the key of table (i, j) is the
pair of the i-th hash of the first collection and the j-th of the second. With 20 hashes of
six minima in each, 240 minima give 400 tables of twelve minima. They miss one in 200 pairs of
documents at a similarity of 0.8, and one in 5,000 at 0.85.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotplan.llm.batches import documents, in_slices, text_bytes
from slotplan.operators.components import connected_components
from slotplan.session import run_dir

BANDS = 20
MINIMA = 6
PERCENT = 80
SHINGLES_AT_ONCE = 2048
SKETCH_BITS = 11
MOST_WORDS_KEPT = 300_000
SKETCH = (1 << SKETCH_BITS) // 64  # 64-bit numbers in a bitmap
MULTIPLIERS, MASKS = np.random.default_rng(20).integers(0, 1 << 63, (2, 2 * BANDS * MINIMA, 1), np.uint64) * 2 + 1
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, alike in every process."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MOST_WORDS_KEPT:
            self.clear()
        value = self[word] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return value


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * MIX
    return values ^ (values >> np.uint64(29))


def shingle_set(text: bytes | None, width: int, hashes: WordHashes) -> np.ndarray:
    """The sorted hashes of a text's distinct word runs of ``width``; of all words if fewer."""
    words = (text or b"").lower().split()
    own = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    runs = max(len(words) - width + 1, min(len(words), 1))
    result = np.zeros(runs, np.uint64)
    for step in range(min(width, len(words))):
        result = mixed(result + own[step:step + runs])
    return np.unique(result if len(words) >= width else mixed(result + np.uint64(len(words))))


def band_hashes(shingles: np.ndarray) -> np.ndarray:
    """Both collections: 2 * ``BANDS`` hashes of ``MINIMA`` minima each."""
    least = np.full(len(MASKS), np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), SHINGLES_AT_ONCE):
        least = np.minimum(least, ((shingles[start:start + SHINGLES_AT_ONCE] ^ MASKS) * MULTIPLIERS).min(axis=1))
    rows = least.reshape(2 * BANDS, MINIMA)
    bands = np.arange(2 * BANDS, dtype=np.uint64)
    for column in rows.T:
        bands = mixed(bands + column)
    return bands


def sketch(shingles: np.ndarray) -> np.ndarray:
    """A bitmap with the bits that the shingles' highest bits name."""
    bits = np.zeros(64 * SKETCH, bool)
    bits[(shingles >> np.uint64(64 - SKETCH_BITS)).astype(int)] = True
    return np.packbits(bits, bitorder="little").view("<u8")


def lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)])
    flat = np.concatenate([np.empty(0, np.uint64), *arrays]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))


def signatures(docs: DataFrame, width: int) -> DataFrame:
    def task(batches):
        hashes = WordHashes()
        for batch in in_slices(batches, "text"):
            sets = [shingle_set(text, width, hashes) for text in text_bytes(batch.column("text"))]
            bands = [band_hashes(own) if len(own) else own for own in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, sets), pa.int64()),
                 pa.array([blake2b(own.tobytes(), digest_size=16).digest() for own in sets], pa.binary()),
                 lists([x[:BANDS] for x in bands]), lists([x[BANDS:] for x in bands])],
                names=["doc_id", "n_shingles", "set_hash", "first", "second"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        task, "doc_id long, n_shingles long, set_hash binary, first array<long>, second array<long>")


def full_sets(docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """``node``, its whole shingle set and the set's bitmap, for the documents in ``nodes``."""
    def task(batches):
        hashes = WordHashes()
        for batch in in_slices(batches, "text"):
            sets = [shingle_set(text, width, hashes) for text in text_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("node"), lists(sets), lists([sketch(x) for x in sets])],
                                             names=["node", "shingles", "sketch"])

    chosen = docs.select(F.col("doc_id").cast("long").alias("node"), "text").join(nodes, "node", "left_semi")
    return chosen.mapInArrow(task, "node long, shingles array<long>, sketch array<long>")


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets share enough: 100 * common >= 80 * all."""
    common = F.size(F.array_intersect("x", "y"))
    return (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
            .where(100 * common >= PERCENT * (F.size("x") + F.size("y") - common)).select("a", "b"))


def gathered(keys: DataFrame) -> DataFrame:
    """One row for each node with all its ``places`` in tables: rows of ``keys`` without the node's own columns."""
    own = ["node", "component"]
    return keys.groupBy(*own).agg(F.collect_list(F.struct(*(column for column in keys.columns if column not in own))).alias("places"))


def find_near_duplicates(docs: DataFrame, width: int = 5) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Documents are linked if their sets of ``width``-word shingles have a Jaccard similarity of
    0.8 or more, and ``component_id`` is the smallest id that links lead to. ``kept`` marks the
    document with that id. Words are separated by ASCII white space, and A-Z count as a-z. A
    text with fewer words is one shingle; without words it has none and is linked to nothing.
    Rows that share an id count as one document and share its component. Rows without an id
    are linked to nothing and kept. Other columns are ignored.

    Equal sets are merged first. Within a table key, each document is compared with the
    smallest and the largest id, not with all others. Where a key still joins separate
    components, small bitmaps of the sets show for further pairs how many shingles one has
    alone at least. Only pairs with room for a link are compared in full, and each only once.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "near-duplicates")

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    signed = written(signatures(docs, width), "signatures")
    nodes = (signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_hash")
             .agg(F.min("doc_id").alias("node"), F.first("first").alias("first"), F.first("second").alias("second")))
    nodes = written(nodes, "nodes")

    # A pair of band hashes can only be shared where the first one is, so others need no key.
    half_keys = nodes.select("node", F.posexplode("first").alias("i", "half"))
    shared = half_keys.groupBy("half").count().where("count > 1").select("half")
    halves = written(half_keys.join(shared, "half"), "halves")
    keys = (halves.join(nodes.select("node", "second"), "node").select("node", "half", F.explode("second").alias("other"))
            .select("node", "half", F.xxhash64("half", "other").alias("key")))
    keys = written(keys, "keys")
    ends = keys.groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most")
    tables = written(keys.join(ends, "key"), "tables")

    sets = written(full_sets(docs, tables.select("node").distinct(), width), "sets")
    stars = tables.select(F.explode(F.array("least", "most")).alias("a"), F.col("node").alias("b")).where("a <> b")
    stars = stars.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    twins = (signed.where("n_shingles > 0 and doc_id is not null").join(nodes.select("set_hash", "node"), "set_hash")
             .select(F.col("node").alias("a"), F.col("doc_id").alias("b")).where("a <> b"))
    found = written(connected_components(confirmed(stars, sets)), "found")

    # Keys that still hold several components. Their documents meet once for each first hash
    # that they share, not for each table, so a document has ``BANDS`` places at most.
    component = F.coalesce("component", "node").alias("component")
    apart = (tables.join(found, "node", "left").groupBy("half", "key").agg(F.min(component).alias("low"), F.max(component).alias("high"))
             .where("low < high").select("half").distinct())
    shapes = sets.select("node", F.size("shingles").alias("size"), *(F.get("sketch", F.lit(i)).alias(f"bits{i}") for i in range(SKETCH)))
    places = halves.join(apart, "half").join(found, "node", "left").select("half", "node", "i", component)
    largest = (places.groupBy("half", "component").count()
               .groupBy("half").agg(F.max_by("component", F.struct("count", "component")).alias("largest")))
    # Each document meets its bitmap and its band hashes once, however many places it has.
    described = gathered(places.join(largest, "half")).join(shapes, "node").join(nodes.select("node", "first", "second"), "node")
    # The first hashes before a place's own tell whether two documents meet earlier.
    earlier = F.slice("first", F.lit(1), F.col("i"))
    members = written(described.select("*", F.inline("places")).drop("places").withColumn("first", earlier), "members")
    # A pair of two components has a member outside the largest one. With g shingles in
    # x only and h in y only, |x| - g are common and |x| + h are in either.
    x, y = members.where("component <> largest").alias("x"), members.alias("y")
    only = lambda one, other: sum(F.bit_count(F.col(f"{one}.bits{i}").bitwiseAND(F.bitwise_not(f"{other}.bits{i}"))) for i in range(SKETCH))
    rest = (x.join(y, (F.col("x.half") == F.col("y.half")) & (F.col("x.component") != F.col("y.component"))
                   & (100 * only("x", "y") + PERCENT * only("y", "x") <= (100 - PERCENT) * F.col("x.size"))
                   & F.arrays_overlap("x.second", "y.second") & ~F.arrays_overlap("x.first", "y.first"))
            .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct())
    links = confirmed(rest, sets).union(found.select(F.col("node").alias("a"), F.col("component").alias("b")))
    final = connected_components(links.union(twins))
    return (signed.join(final.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame, width: int = 5) -> DataFrame:
    """The rows of ``docs`` with one row of each group of near duplicates, all columns kept.

    Each row is a document of its own, whatever its id: copies that share an id or have none
    leave one row, and different texts under one id are judged apart. The row with the
    smallest id stays. Rows are numbered in a written copy, so that each keeps its number.
    """
    spark = docs.sparkSession
    target = f"{run_dir(spark, 'numbered-documents')}/rows"
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")).write.parquet(target)
    rows = spark.read.parquet(target)
    groups = find_near_duplicates(rows.select(F.col("row").alias("doc_id"), F.col("doc.text").alias("text")), width)
    kept = (groups.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", F.col("doc.doc_id").alias("id")), "row")
            .groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("best")).select("best.row"))
    return rows.join(kept, "row", "left_semi").select("doc.*")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents by shingles of two words."""
    return find_near_duplicates(documents(spark, folder), width=2)
