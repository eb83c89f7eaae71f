"""Ordering operators that return the order as data (a position column)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotplan.functions.text import row_hash63
from slotplan.operators.indexing import global_row_index


def order_by_population(density: DataFrame, key: str = "city", out: str = "position") -> DataFrame:
    """Number a density table 1..n by population descending, then key ascending (NULL last)."""
    ranked = density.withColumn("_ob_k", -F.col("population"))
    ranked = ranked.withColumn("_ob_null", F.col(key).isNull())
    numbered = global_row_index(ranked, ["_ob_k", "_ob_null", key], out=out)
    return numbered.drop("_ob_k", "_ob_null")


def shuffle_rows(df: DataFrame, seed: int, out: str = "draw") -> DataFrame:
    """A repeatable lottery: every row once, ``out`` = its 1-based place in a random order.

    The order depends only on the seed and the row's content, so it does not change with
    input order or partitioning; identical rows are interchangeable.
    """
    cols = df.columns
    keyed = df.withColumn("_sh_k", row_hash63(F.lit(int(seed)), *cols))
    numbered = global_row_index(keyed, ["_sh_k"], out=out)
    return numbered.drop("_sh_k")


def preview_rows(df: DataFrame, order: Sequence, n: int = 20) -> DataFrame:
    """The first ``n`` rows in ``order`` (a top-k, planned as TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(int(n))


__all__ = ["order_by_population", "preview_rows", "shuffle_rows"]
