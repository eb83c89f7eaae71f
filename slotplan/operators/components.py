"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotplan.session import run_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for every node with an edge.

    ``edges`` has two columns of longs, ``a`` and ``b``; loops and repeated edges do no harm,
    and rows with a NULL are left out. Neighbours are moved to the smallest node around them,
    in turns from above and from below, until each component is a star. That takes about the
    logarithm of the longest path in rounds. Each round is written to the shared folder.
    """
    spark = edges.sparkSession
    folder = run_dir(spark, "components")
    state = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))

    def written(frame: DataFrame, name: object) -> tuple[DataFrame, tuple]:
        frame.distinct().write.parquet(f"{folder}/{name}")
        frame = spark.read.parquet(f"{folder}/{name}")
        return frame, tuple(frame.agg(state.alias("state")).first().state)

    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current, before = written(ordered.where("a <> b"), "start")
    turn = 0
    while before[0]:
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        above = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        above = above.where("a <> b").distinct()
        least = above.groupBy("a").agg(F.min("b").alias("least"))
        below = above.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
        current, after = written(below.union(least), turn)
        if after == before:
            break
        before, turn = after, turn + 1
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
