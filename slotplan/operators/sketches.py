"""One-pass heavy hitters with bounded per-task summaries.

Each task counts the values of its own rows with pandas and keeps only its ``summary``
largest counts (plus its row count). A value that a task drops had at most n_task /
(summary + 1) rows there, so summed over tasks an estimate falls short of the truth
by at most n / (summary + 1). Only the summaries are shuffled.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_TOTAL = "__rows_in_task__"


def _summaries(column: str, summary: int):
    def summarise(batches):
        counts: pd.Series | None = None
        total = 0
        for pdf in batches:
            total += len(pdf)
            vc = pdf[column].value_counts(dropna=True)
            counts = vc if counts is None else counts.add(vc, fill_value=0)
        top = (counts.nlargest(summary) if counts is not None else pd.Series(dtype="int64")).astype("int64")
        out = pd.DataFrame({"value": top.index.astype(object), "n": top.values, "is_total": False})
        yield pd.concat([out, pd.DataFrame({"value": [None], "n": [total], "is_total": [True]})], ignore_index=True)
    return summarise


def heavy_hitters(df: DataFrame, column: str, min_share: float = 0.01, max_error_share: float = 0.001) -> DataFrame:
    """Values holding at least ``min_share`` of all rows, with estimated counts.

    Estimates are below the truth by at most ``max_error_share`` x n; values are
    reported when the estimate reaches ``min_share - max_error_share`` of n, so every
    value above ``min_share`` is found and none far below it. NULL is not a value.
    """
    summary = int(1 / max_error_share) + 1
    parts = df.select(F.col(column).cast("string").alias(column)).mapInPandas(
        _summaries(column, summary), "value string, n long, is_total boolean")
    merged = parts.groupBy("value", "is_total").agg(F.sum("n").alias("n"))
    # Summaries hold at most (summary + 1) rows per task, so one window over them is small.
    total = F.sum(F.when(F.col("is_total"), F.col("n"))).over(Window.partitionBy())
    found = merged.withColumn("_total", total).where(
        ~F.col("is_total") & (F.col("n") >= (min_share - max_error_share) * F.col("_total")))
    return found.select(F.col("value").alias(column), F.col("n").alias("rows"))
