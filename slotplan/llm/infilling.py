"""Fill-in-the-middle examples: a text is cut in three and its middle moved to the end.

The text is matched as one or more repetitions of a unit. The regex library keeps where each
repetition ended, so the number of units and both cuts are read from the match itself.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotplan.llm.batches import documents, in_slices

CHARACTER = r"(?s:.)"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
UNITS_AT_ONCE = 250_000  # a match takes about 130 bytes for each repetition that it keeps


def unit_ends(text: str, units: regex.Pattern) -> list[int] | None:
    """Where each unit of ``text`` ends; None if the units don't cover it.

    One match covers a text of up to ``UNITS_AT_ONCE`` units; the next one goes on from there.
    """
    found = units.match(text)
    ends = found.ends(1) if found else []
    while ends and ends[-1] < len(text) and (found := units.match(text, ends[-1])):
        ends += found.ends(1)
    return ends if (ends[-1] if ends else 0) == len(text) else None


def infill(docs: DataFrame, seed: int = 1, unit: str = CHARACTER, plain_percent: int = 10,
           suffix_first_percent: int = 20) -> DataFrame:
    """One example for each row: ``doc_id``, ``n_units``, ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``.

    Both cuts are drawn from the units' borders, and so is the form: ``psm`` puts prefix and
    suffix before the middle, ``spm`` starts with the suffix, and ``plain`` leaves the text as
    it is. The draws depend on the seed and ``doc_id`` alone. A missing text counts as empty.
    Empty texts, texts that hold one of the marks, and texts that ``unit`` (a pattern that
    matches at least one character) doesn't cover stay plain; the last have no ``n_units``.
    Rows that repeat an id share their draws, and so do rows without one. Other columns are
    ignored.
    """
    def task(batches):
        units = regex.compile(f"({unit}){{1,{UNITS_AT_ONCE}}}")
        for batch in in_slices(batches, "text"):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                text = text or ""
                ends = unit_ends(text, units)
                n = None if ends is None else len(ends)
                digest = sha256(f"{seed}:{doc_id}".encode()).digest()
                one, other, share, order = (int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4))
                if not n or share % 100 >= 100 - plain_percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
                    rows.append((n, "plain", None, None, text))
                    continue
                a, b = (ends[cut - 1] if cut else 0 for cut in sorted((one % (n + 1), other % (n + 1))))
                prefix, middle, suffix = text[:a], text[a:b], text[b:]
                if order % 100 < suffix_first_percent:
                    rows.append((n, "spm", a, b - a, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"))
                else:
                    rows.append((n, "psm", a, b - a, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"))
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True))],
                names=["doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        task, "doc_id long, n_units long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text from which an example was made."""
    return (F.when(form == "psm", F.regexp_replace(output, f"(?s)^{PREFIX}(.*){SUFFIX}(.*){MIDDLE}(.*)$", "$1$3$2"))
            .when(form == "spm", F.regexp_replace(output, f"(?s)^{SUFFIX}(.*){PREFIX}(.*){MIDDLE}(.*)$", "$2$3$1"))
            .otherwise(output))


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How every document was cut, with hashes of the example and of the text rebuilt from it."""
    return infill(documents(spark, folder)).select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
