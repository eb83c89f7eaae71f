"""As-of join: each row with the latest row of another table that is not after it.

Both tables are sorted together by key and time, dealt to even ranges (see
``operators.indexing``). The latest row of the other table is then the last one above, in the
same range or in the nearest earlier range that has one. A key of any size is thus split over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotplan.operators.indexing import sorted_ranges


def asof_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str, right_tie: str,
              out: str = "found") -> DataFrame:
    """Add ``out``, a struct with the row of ``right`` that has the same ``key`` and the greatest
    (``right_time``, ``right_tie``) with a time not after ``left_time``; NULL without such a row.

    Every row of ``left`` is kept once. A NULL key or time matches nothing.
    """
    none = lambda frame: F.lit(None).cast(frame.schema)
    tie = right.schema[right_tie].dataType
    both = left.select(F.col(key).alias("_key"), F.col(left_time).alias("_time"), F.lit(1).alias("_side"),
                       F.lit(None).cast(tie).alias("_tie"), F.struct("*").alias("_left"), none(right).alias("_right"))
    both = both.union(right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull()).select(
        key, right_time, F.lit(0), right_tie, none(left), F.struct("*")))
    rows = sorted_ranges(both, ["_key", "_time", "_side", "_tie"])
    lasts = rows.groupBy("_range").agg(F.max_by("_right", F.when(F.col("_right").isNotNull(), F.col("_place"))).alias("_last"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = lasts.select("_range", F.last("_last", ignorenulls=True).over(earlier).alias("_before"))
    above = Window.partitionBy("_range").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    found = F.coalesce(F.last("_right", ignorenulls=True).over(above), F.col("_before"))
    matches = F.col("_time").isNotNull() & (F.col("_found")[key] == F.col("_key"))
    return (rows.join(F.broadcast(before), "_range").withColumn("_found", found).where("_side = 1")
            .select("_left.*", F.when(matches, F.col("_found")).alias(out)))
