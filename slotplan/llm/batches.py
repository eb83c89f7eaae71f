"""Helpers shared by the operators that work on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps
from typing import TypeVar

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession

TEXT_BYTES_AT_ONCE = 8_000_000
Made = TypeVar("Made")
_kept: list[tuple] = []


def kept_alone(make: Callable[..., Made]) -> Callable[..., Made]:
    """Keep what ``make`` returns for later tasks of the same Python process.

    A process keeps one such result in all, the last one made by any of these functions. What
    one operator has learned about words is thus freed once another operator starts.
    """
    @wraps(make)
    def get(*arguments: object) -> Made:
        if not _kept or _kept[0][:2] != (make.__qualname__, arguments):
            _kept.clear()  # before the next one takes its place
            _kept.append((make.__qualname__, arguments, make(*arguments)))
        return _kept[0][2]

    return get


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def text_bytes(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of a string column; NULL stays None."""
    return column.cast(pa.large_binary()).to_pylist()


def in_slices(batches: Iterator[pa.RecordBatch], text: str, most: int = TEXT_BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a batch of long texts isn't held in many
    forms at once. A slice ends once its texts pass ``most`` bytes; one text is never cut."""
    for batch in batches:
        start = size = 0
        for row, length in enumerate(pa.compute.binary_length(batch.column(text)).to_pylist()):
            size += length or 0
            if size >= most:
                yield batch.slice(start, row + 1 - start)
                start, size = row + 1, 0
        if start < batch.num_rows:
            yield batch.slice(start)


def filter_rows(frame: DataFrame, make_keep: Callable[[], Callable[[pa.Array], list[bool]]],
                text: str = "text") -> DataFrame:
    """Keep the rows of ``frame`` whose texts pass; all columns stay as they are.

    ``make_keep`` runs once in each task and returns the function that judges the texts.
    """
    def task(batches):
        keep = make_keep()
        for batch in in_slices(batches, text):
            yield batch.filter(pa.array(keep(batch.column(text)), pa.bool_()))

    return frame.mapInArrow(task, frame.schema)
