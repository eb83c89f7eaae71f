"""Distributed numbering: row numbers over the whole table and within groups.

A ranking window without a partition key, or with one that a third of the rows share, sorts
all of these rows in a single task. Here Spark deals the rows to ranges of the full sort key
instead. It takes the borders of the ranges from a sample of that key, so ranges hold like
numbers of rows however the key is distributed. Each range is sorted by its own task, and a
row's number is its place in its range plus the rows in earlier ranges.

The sorted rows are written to the shared work folder, because all later steps must see the
same ranges. Lost executors then cost no new sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotplan.session import run_dir

# Spark's increasing ids hold the partition above these bits and the row's place below.
PLACE_BITS = 33
# A task sorts about so many rows at most, so its memory doesn't grow with the table.
ROWS_OF_RANGE = 500_000


def sorted_ranges(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """The rows of ``df`` with ``_range``, ascending in ``order``, and ``_place``, from 0 in each range."""
    spark = df.sparkSession
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), df.count() // ROWS_OF_RANGE + 1)
    # The random part of the key splits rows that are equal in all of ``order``.
    placed = (df.withColumn("_split", F.rand(0)).repartitionByRange(ranges, *order, "_split")
              .sortWithinPartitions(*order).drop("_split").withColumn("_id", F.monotonically_increasing_id()))
    target = run_dir(spark, "sorted-ranges")
    placed.write.parquet(target)
    return (spark.read.schema(placed.schema).parquet(target)
            .withColumns({"_range": F.shiftright("_id", PLACE_BITS), "_place": F.col("_id").bitwiseAND((1 << PLACE_BITS) - 1)})
            .drop("_id"))


def global_row_index(df: DataFrame, order: Sequence[str | Column], out: str = "row_idx") -> DataFrame:
    """Number all rows 1..n without gaps in ``order``; rows that tie take their numbers in any order."""
    rows = sorted_ranges(df, order)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each range, so the broadcast stays small.
    starts = (rows.groupBy("_range").count()
              .select("_range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start")))
    return rows.join(F.broadcast(starts), "_range").select(*df.columns, (F.col("_start") + F.col("_place") + 1).alias(out))


def join_groups(rows: DataFrame, groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Attach a table with one row for each group; a NULL key is a group like any other."""
    renamed = groups.select(*(F.col(key).alias(f"_group_{key}") for key in keys),
                            *(column for column in groups.columns if column not in keys))
    same = F.lit(True)
    for key in keys:
        same = same & F.col(key).eqNullSafe(F.col(f"_group_{key}"))
    return rows.join(renamed, same).drop(*(f"_group_{key}" for key in keys))


def group_row_index(df: DataFrame, groups: Sequence[str], order: Sequence[str | Column],
                    out: str = "row_in_group") -> DataFrame:
    """Number the rows of each group 1..n in ``order``. A group of any size is sorted by many tasks."""
    numbered = global_row_index(df, [*groups, *order], "_number")
    firsts = numbered.groupBy(*groups).agg(F.min("_number").alias("_first"))
    return join_groups(numbered, firsts, groups).select(*df.columns, (F.col("_number") - F.col("_first") + 1).alias(out))
