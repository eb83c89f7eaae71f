"""Idempotent micro-batch sinks for Structured Streaming ``foreachBatch``.

A micro-batch can be replayed after a failure, so every sink here gives the same
table whether a batch is applied once or twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from slotplan.session import ensure_checkpoint_dir
from slotplan.sources.roster_table import _exists


def replace_table(batch: DataFrame, path: str) -> None:
    """Write the batch as the whole table (for complete-mode aggregates)."""
    batch.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)


def upsert_by_key(batch: DataFrame, path: str, keys: Sequence[str], partition_col: str) -> None:
    """Replace the rows of ``path`` whose ``keys`` appear in ``batch`` by the batch's rows.

    Only partitions (``partition_col``) present in the batch are read and rewritten.
    """
    spark = batch.sparkSession
    changed = batch.dropDuplicates(list(keys))
    if not _exists(spark, f"{path}/_SUCCESS"):
        changed.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(partition_col).parquet(path)
        return
    ensure_checkpoint_dir(spark)
    touched = changed.select(partition_col).distinct()
    old = spark.read.schema(changed.schema).parquet(path).join(touched, partition_col, "left_semi")
    merged = (old.join(changed.select(*keys), list(keys), "left_anti")
              .unionByName(changed.select(*old.columns))).checkpoint(eager=True)
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path)


def append_new(batch: DataFrame, path: str, key: str, partition_col: str) -> None:
    """Append batch rows whose ``key`` is not yet in the table (nor twice in the batch).

    Rows with the same key must share ``partition_col``, so the check reads only the
    partitions the batch touches.
    """
    spark = batch.sparkSession
    fresh = batch.dropDuplicates([key])
    if _exists(spark, path):
        seen = (spark.read.schema(fresh.schema).parquet(path)
                .join(fresh.select(partition_col).distinct(), partition_col, "left_semi").select(key))
        ensure_checkpoint_dir(spark)
        fresh = fresh.join(seen, key, "left_anti").checkpoint(eager=True)
    fresh.write.mode("append").partitionBy(partition_col).parquet(path)


__all__ = ["append_new", "replace_table", "upsert_by_key"]
