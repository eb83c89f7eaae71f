"""Quality rules: document statistics, fixed base rules and boosted trees learned from labels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotplan.llm.batches import documents, filter_rows, in_slices, labels, text_bytes
from slotplan.llm.boosting import Trees, fit_trees

WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
BLANKS = b"\x20\x09\x0a\x0b\x0c\x0d"
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_distinct_words", "n_lines", "n_capitals", "n_exclamations")
# What the trees see, and whether a higher value may only lower the score (-1).
FEATURES = {
    "words": 0,
    "letters a word": 0,
    "symbols a word": -1,
    "share of repeated lines": -1,
    "share of repeated words": -1,
    "distinct words a word": 0,
    "words a line": 0,
    "capitals a letter": 0,
    "exclamation marks a word": 0,
}


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of eight words which the text has twice or more."""
    n = len(words)
    if n <= WINDOW:
        return 0
    number = {word: i for i, word in enumerate(words)}
    code = np.fromiter(map(number.__getitem__, words), np.int64, n)
    mixed = code.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for step in (1, 2, 4):
        mixed = (mixed[:-step] * np.uint64(0xD6E8FEB86659FD93)) ^ (mixed[step:] >> np.uint64(7)) ^ mixed[step:]
    mixed.sort()
    if not (mixed[1:] == mixed[:-1]).any():
        return 0  # equal windows have equal mixes, so there are none
    for step in (1, 2, 4):  # exact: number the distinct windows of 2, 4 and 8 words
        code = np.unique(code[:-step] * n + code[step:], return_inverse=True)[1]
    inside = np.zeros(n + 1, np.int64)
    starts = np.flatnonzero(np.bincount(code)[code] > 1)
    inside[starts] += 1
    np.subtract.at(inside, starts + WINDOW, 1)
    return int((np.cumsum(inside) > 0).sum())


def count_text(text: bytes | None) -> tuple[int, ...]:
    """``COUNTS`` of one text; a missing text counts as one without words."""
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    without = lambda kinds: len(text) - len(text.translate(None, kinds))
    return (len(words), len(text) - without(CONTINUATION_BYTES + BLANKS), without(SYMBOLS),
            len(lines) - len(set(lines)), repeated_words(words),
            len(set(words)), len(lines), without(CAPITALS), text.count(b"!"))


def base_failed(counts: np.ndarray) -> np.ndarray:
    return (counts[:, 0] < LEAST_WORDS) | (100 * counts[:, 4] > MOST_REPEATED_PERCENT * counts[:, 0])


def features(counts: np.ndarray) -> np.ndarray:
    words, chars, symbols, dup_lines, repeated, distinct, lines, capitals, marks = counts.T.astype(float)
    per = lambda x, y: x / np.maximum(y, 1)
    return np.stack([words, per(chars, words), per(symbols, words), per(dup_lines, lines), per(repeated, words),
                     per(distinct, words), per(words, lines), per(capitals, chars), per(marks, words)], axis=1)


def counts_of(column: pa.Array) -> np.ndarray:
    return np.array([count_text(x) for x in text_bytes(column)], np.int64).reshape(-1, len(COUNTS))


def learn_quality(docs: DataFrame, marks: DataFrame, most_rows: int = 20_000) -> Trees:
    """Fit trees to ``quality`` labels (0 or 1) of ``marks`` by the texts in ``docs``.

    At most ``most_rows`` labelled documents are used, those whose ids hash lowest. Rows
    without an id or a label are left out. The statistics are counted in Spark; only these
    few numbers for each sampled document reach the driver.
    """
    sample = (marks.where("doc_id is not null and quality in (0, 1)")
              .select(F.col("doc_id").alias("marked_id"), F.col("quality").cast("double").alias("label"))
              .orderBy(F.xxhash64("marked_id"), "marked_id", "label").limit(most_rows))
    texts = (docs.select(F.col("doc_id"), F.col("text"))
             .join(F.broadcast(sample), F.col("doc_id") == F.col("marked_id")).select("text", "label"))

    def task(batches):
        for batch in in_slices(batches, "text"):
            table = features(counts_of(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(x) for x in table.T), batch.column("label")], names=[*(f"f{i}" for i in range(len(FEATURES))), "label"])

    names = ", ".join(f"f{i} double" for i in range(len(FEATURES)))
    table = texts.mapInArrow(task, f"{names}, label double").toPandas().to_numpy(float)
    table = table[np.lexsort(table.T)]
    return fit_trees(table[:, :-1], table[:, -1], tuple(FEATURES.values()))


def judge_quality(docs: DataFrame, model: Trees, least_score: float = 0.5) -> DataFrame:
    """One row for each document with its counts, score and verdict.

    ``base_failed`` marks texts under 20 words, or with over 30 % of their words in repeated
    windows. ``kept`` needs the base rules to pass and a score of at least ``least_score``.
    A missing or empty text has no words and fails. Rows that repeat an id are judged one by
    one; other columns of ``docs`` are ignored.
    """
    def task(batches):
        for batch in in_slices(batches, "text"):
            counts = counts_of(batch.column("text"))
            failed, score = base_failed(counts), model.probability(features(counts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(x) for x in counts.T), pa.array(failed), pa.array(score),
                 pa.array(~failed & (score >= least_score))],
                names=["doc_id", *COUNTS, "base_failed", "score", "kept"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        task, f"doc_id long, {', '.join(f'{x} long' for x in COUNTS)}, base_failed boolean, score double, kept boolean")


def keep_good(docs: DataFrame, model: Trees, least_score: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps, with all their columns."""
    def make_keep():
        def keep(column):
            counts = counts_of(column)
            return ~base_failed(counts) & (model.probability(features(counts)) >= least_score)
        return keep

    return filter_rows(docs, make_keep)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, base rules and learned verdict for every document."""
    docs = documents(spark, folder)
    return judge_quality(docs, learn_quality(docs, labels(spark, folder)))
