"""Benchmark passages in training documents, found through a positional inverted index.

The index is a table of segments. A segment covers a few megabytes of text and holds, for each
of its terms, the ascending places where the term occurs. A phrase is looked up from its rarest
term on: the places of each term, less its distance from the start of the phrase, are
intersected. A segment answers for its own documents, so no list of places is ever shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotplan.llm.batches import documents, in_slices, text_bytes
from slotplan.session import run_dir

SEGMENT_BYTES = 4_000_000
BLOCK_BYTES = 16_000_000
SEGMENTS_AT_ONCE = 4  # that a task holds in memory while it writes or reads the index
GAP = 1024  # empty places between two documents, so that no phrase reaches from one into the next
SEGMENTS = ("segment long, doc_ids array<long>, starts array<long>, n_words array<long>, "
            "terms array<binary>, ends array<long>, places binary")
# Every ASCII character but digits and small letters parts two words; others belong to words.
BETWEEN_WORDS = bytes(x if x >= 0x80 or chr(x).isdigit() or chr(x).islower() else 0x20 for x in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters and digits and all characters beyond ASCII, with A-Z as a-z."""
    return (text or b"").lower().translate(BETWEEN_WORDS).split()


def write_index(docs: DataFrame, path: str) -> None:
    """Write where each word of every text occurs, under ``path``.

    Missing and empty texts have no words. Rows that repeat an id, or have none, are documents
    of their own. Other columns are ignored.
    """
    def task(batches):
        part = TaskContext.get().partitionId()
        kinds = [pa.int64(), *[pa.list_(pa.int64())] * 3, pa.list_(pa.binary()), pa.list_(pa.int64()), pa.binary()]
        for number, batch in enumerate(in_slices(batches, "text", SEGMENT_BYTES)):
            known = defaultdict(count().__next__)
            codes = [np.fromiter(map(known.__getitem__, own), np.int32, len(own))
                     for own in map(words_of, text_bytes(batch.column("text")))]
            sizes = np.array([len(x) for x in codes], np.int64)
            starts = np.cumsum(sizes + GAP) - sizes - GAP
            places = np.concatenate([np.arange(a, a + n, dtype=np.uint32) for a, n in zip(starts, sizes, strict=True)])
            terms = np.concatenate(codes)
            ends = np.cumsum(np.bincount(terms, minlength=len(known)))
            row = ((part << 32) + number, batch.column("doc_id").to_pylist(), starts, sizes, list(known), ends,
                   places[np.argsort(terms, kind="stable")].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row, kinds, strict=True)],
                                             names=[x.split()[0] for x in SEGMENTS.split(", ")])

    # Spark's writer looks at its memory after 100 rows at first, and a segment has megabytes.
    (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(task, SEGMENTS)
     .write.option("parquet.block.row.count.limit", SEGMENTS_AT_ONCE).parquet(path))


def windows_of(items: list[tuple], width: int) -> Iterator[tuple[int, tuple[bytes, ...]]]:
    """The number of the item and the words, for every ``width`` words that follow each other.
    An item with fewer words is one window, and one without words has none."""
    for number, (_, text) in enumerate(items):
        own = words_of((text or "").encode())
        for start in range(max(len(own) - width + 1, min(len(own), 1))):
            yield number, tuple(own[start:start + width])


class Phrases:
    """Windows of test items, ready to be looked up in segments of the index."""

    def __init__(self, items: list[tuple], width: int, slack: int):
        self.ids, self.slack = [item_id for item_id, _ in items], slack
        windows = defaultdict(list)
        for number, window in windows_of(items, width):
            windows[window].append(number)
        self.items = list(windows.values())
        known = defaultdict(count(1).__next__)  # 0 fills up short windows
        self.terms = np.zeros((len(windows), width), np.int64)
        for row, window in enumerate(windows):
            self.terms[row, :len(window)] = [known[word] for word in window]
        self.lengths = (self.terms > 0).sum(axis=1)
        self.known = dict(known)

    def look_up(self, terms: list[bytes], ends: np.ndarray, places: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each window found and the ascending places where it starts.

        With ``slack``, every word may lie up to so many places from where the phrase has it.
        """
        at = np.full(len(self.known) + 1, -1)
        for number, term in enumerate(terms):
            if own := self.known.get(term):
                at[own] = number
        sizes = np.where(at >= 0, np.diff(ends, prepend=0)[at], 0)
        sizes[0] = np.iinfo(np.int64).max
        for row in np.flatnonzero(sizes[self.terms].min(axis=1) > 0) if len(self.terms) else ():
            own = self.terms[row, :self.lengths[row]]
            found = None
            for distance in np.argsort(sizes[own], kind="stable"):
                term = at[own[distance]]
                # Unsigned places would wrap around below zero.
                listed = places[ends[term] - sizes[own[distance]]:ends[term]].astype(np.int64) - distance
                if found is None:
                    found = np.unique(listed[:, None] + np.arange(-self.slack, self.slack + 1))
                after = np.searchsorted(listed, found - self.slack)
                found = found[(after < len(listed)) & (listed[np.minimum(after, len(listed) - 1)] <= found + self.slack)]
                if not len(found):
                    break
            if len(found):
                yield int(row), found


def find_passages(spark: SparkSession, path: str, items: DataFrame, width: int = 10, slack: int = 0) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit`` and ``passages`` for each document of the index at ``path``.

    A passage is a run of ``width`` words of an item (``item_id``, ``text``), found in the
    document as it is or, with ``slack``, with each word up to so many places away. Each
    element of ``passages`` names the item, the first word (from 0) and the number of words;
    passages of one item that overlap or touch are joined. ``n_hit`` counts the words inside
    any passage. An item with fewer words is looked for as a whole; one without words, or
    without an id, is never found. Items are dealt to blocks of bounded size, and each block is
    sent to all tasks, so there may be any number of items.
    """
    if width < 1 or slack < 0 or width + 2 * slack > GAP:
        raise ValueError(f"width must be at least 1, and width + 2 * slack at most {GAP}")
    items = items.where("item_id is not null").select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // BLOCK_BYTES + 1
    index = spark.read.schema(SEGMENTS).parquet(path)

    def finder(phrases: Phrases):
        def task(batches):
            for batch in batches:
                for i in range(batch.num_rows):
                    row = {name: batch.column(name)[i] for name in ("segment", "starts", "n_words", "terms", "ends", "places")}
                    starts, n_words, ends = (np.array(row[x].values) for x in ("starts", "n_words", "ends"))
                    spans = defaultdict(list)
                    places = np.frombuffer(row["places"].as_buffer(), np.uint32)
                    for window, found in phrases.look_up(row["terms"].as_py(), ends, places):
                        length = phrases.lengths[window]
                        document = np.searchsorted(starts, found + phrases.slack, "right") - 1
                        first = np.maximum(found - starts[document], 0)
                        last = np.minimum(found - starts[document] + length, n_words[document])
                        for item in phrases.items[window]:
                            for own in zip(document.tolist(), first.tolist(), last.tolist(), strict=True):
                                spans[own[0], phrases.ids[item]].append(own[1:])
                    rows = [(row["segment"].as_py(), document, item, joined(own)) for (document, item), own in spans.items()]
                    if rows:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)],
                            names=["segment", "number", "item_id", "spans"])
        kinds = [pa.int64(), pa.int32(), pa.string(), pa.list_(pa.list_(pa.int64()))]
        return task

    found = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        part = index.mapInArrow(finder(Phrases([tuple(x) for x in own], width, slack)),
                                "segment long, number int, item_id string, spans array<array<long>>")
        found = part if found is None else found.union(part)
    passages = F.transform("spans", lambda x: F.struct(F.col("item_id"), x[0].alias("first"), (x[1] - x[0]).alias("words")))
    hits = (found.select("segment", "number", "spans", passages.alias("passages")).groupBy("segment", "number")
            .agg(F.array_sort(F.flatten(F.collect_list("passages"))).alias("passages"),
                 F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans")))
    # Words that an earlier span has covered count once.
    step = lambda state, x: F.struct((state["hit"] + F.greatest(x[1] - F.greatest(x[0], state["end"]), F.lit(0))).alias("hit"),
                                     F.greatest(state["end"], x[1]).alias("end"))
    start = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("end"))
    hits = hits.select("segment", "number", "passages", F.aggregate("spans", start, step)["hit"].alias("n_hit"))
    docs = (index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "n_words")).alias("number", "doc"))
            .select("segment", "number", F.col("doc.doc_ids").alias("doc_id"), F.col("doc.n_words").alias("n_words")))
    none = F.array().cast("array<struct<item_id: string, first: bigint, words: bigint>>")
    return docs.join(hits, ["segment", "number"], "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("passages", none).alias("passages"))


def joined(spans: list[tuple[int, int]]) -> list[list[int]]:
    """The same places as spans that neither overlap nor touch."""
    result: list[list[int]] = []
    for first, last in sorted(spans):
        if result and first <= result[-1][1]:
            result[-1][1] = max(result[-1][1], last)
        else:
            result.append([first, last])
    return result


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and in which."""
    path = run_dir(spark, "word-index")
    write_index(documents(spark, folder), path)
    found = find_passages(spark, path, spark.read.parquet(f"{folder}/benchmark.parquet"))
    items = F.array_sort(F.array_distinct(F.transform("passages", lambda x: x["item_id"])))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
