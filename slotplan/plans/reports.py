"""Per-group reports of a drive, computed from group counts alone.

Under a serial drive a group occupies positions [offset, offset + population), so its
first day is ``start + offset div k`` and its last ``start + (offset + population - 1)
div k``. Under a parallel drive each group starts on ``start`` and ends on ``start +
(population - 1) div k``. No per-row schedule has to be built for a report, so its
cost is one aggregation of the roster however many copies are planned.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotplan.functions.dates import (
    as_date, check_capacity, date_span, day_of_position, int_div, span_label,
)
from slotplan.operators.ranking import queue_groups

REPORT_COLUMNS = ["first_day", "last_day", "span_days", "time_taken"]


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _finish(df: DataFrame, keys: list[str], first: Column, last: Column) -> DataFrame:
    return (df.select(*keys, first.alias("first_day"), last.alias("last_day"))
            .withColumn("span_days", date_span("first_day", "last_day"))
            .withColumn("time_taken", span_label("span_days")))


def serial_spans(groups: DataFrame, capacity: int | Column, drop_partial_day: bool | Column = False) -> DataFrame:
    """Add ``_from`` and ``_to`` (0-based first and one-past-last positions) to a queue
    group table, dropping unscheduled groups and, for full days only, groups entirely
    past the last full day."""
    k = F.lit(capacity) if isinstance(capacity, int) else capacity
    drop = F.lit(bool(drop_partial_day)) if isinstance(drop_partial_day, bool) else F.coalesce(drop_partial_day, F.lit(False))
    full = int_div(F.col("total"), k) * k
    end = F.col("offset") + F.col("population")
    end = F.when(drop, F.least(end, full)).otherwise(end)
    return (groups.where(F.col("offset").isNotNull())
            .withColumn("_from", F.col("offset")).withColumn("_to", end)
            .where(F.col("_to") > F.col("_from")))


def serial_report_from_groups(groups: DataFrame, key: str | Sequence[str], start: dt.date | str,
                              capacity: int, drop_partial_day: bool = False) -> DataFrame:
    """Serial report over a queue group table (see ``operators.ranking.queue_groups``)."""
    keys = _keys(key)
    check_capacity(capacity)
    start = as_date(start)
    spans = serial_spans(groups, capacity, drop_partial_day)
    return _finish(spans, keys, day_of_position(start, F.col("_from"), capacity),
                   day_of_position(start, F.col("_to") - 1, capacity))


def serial_report(rows: DataFrame, key: str | Sequence[str] = "city", start: dt.date | str = "2021-08-25",
                  capacity: int = 100, copies: int = 1, drop_partial_day: bool = False) -> DataFrame:
    """First day, last day, span and span label per group under the serial drive."""
    keys = _keys(key)
    return serial_report_from_groups(queue_groups(rows, keys, copies=copies), keys, start, capacity, drop_partial_day)


def parallel_report(rows: DataFrame, key: str | Sequence[str] = "city", start: dt.date | str = "2021-08-25",
                    capacity: int = 100, copies: int = 1) -> DataFrame:
    """First day, last day, span and span label per group under the parallel drive."""
    keys = _keys(key)
    check_capacity(capacity)
    start = as_date(start)
    groups = rows
    for k in keys:
        groups = groups.where(F.col(k).isNotNull())
    pop = groups.groupBy(*keys).agg((F.count(F.lit(1)) * copies).alias("population"))
    return _finish(pop, keys, F.lit(start), day_of_position(start, F.col("population") - 1, capacity))


def serial_daily_usage(rows: DataFrame, key: str | Sequence[str] = "city", start: dt.date | str = "2021-08-25",
                       capacity: int = 100, copies: int = 1) -> DataFrame:
    """People and groups per used day under the serial drive.

    Each group's span of days is generated from its positions (a group covers at most
    its population / capacity + 2 days) and the overlap of the group with each day is
    summed per day.
    """
    keys = _keys(key)
    check_capacity(capacity)
    start = as_date(start)
    spans = serial_spans(queue_groups(rows, keys, copies=copies), capacity)
    spans = spans.select(*keys, "_from", "_to",
                         int_div(F.col("_from"), capacity).alias("_d0"),
                         int_div(F.col("_to") - 1, capacity).alias("_d1"))
    days = spans.withColumn("_d", F.explode(F.sequence("_d0", "_d1")))
    d = F.col("_d")
    overlap = F.least(F.col("_to"), (d + 1) * capacity) - F.greatest(F.col("_from"), d * capacity)
    per_day = days.select(d.alias("_d"), overlap.alias("_people"))
    return (per_day.groupBy("_d").agg(F.sum("_people").cast("long").alias("people"),
                                      F.count(F.lit(1)).cast("long").alias("cities"))
            .select(F.date_add(F.lit(start), F.col("_d").cast("int")).alias("slot_day"), "people", "cities"))


def parallel_daily_load(rows: DataFrame, key: str | Sequence[str] = "city", start: dt.date | str = "2021-08-25",
                        capacity: int = 100, copies: int = 1) -> DataFrame:
    """Total people and active groups per day under the parallel drive."""
    keys = _keys(key)
    check_capacity(capacity)
    start = as_date(start)
    groups = rows
    for k in keys:
        groups = groups.where(F.col(k).isNotNull())
    pop = groups.groupBy(*keys).agg((F.count(F.lit(1)) * copies).alias("_pop"))
    days = pop.withColumn("_d", F.explode(F.sequence(F.lit(0).cast("long"), int_div(F.col("_pop") - 1, capacity))))
    people = F.least(F.lit(capacity).cast("long"), F.col("_pop") - F.col("_d") * capacity)
    return (days.groupBy("_d").agg(F.sum(people).cast("long").alias("people"),
                                   F.count(F.lit(1)).cast("long").alias("cities"))
            .select(F.date_add(F.lit(start), F.col("_d").cast("int")).alias("slot_day"), "people", "cities"))


def plan_comparison(rows: DataFrame, key: str = "city", start: dt.date | str = "2021-08-25",
                    capacity: int = 100, copies: int = 1) -> DataFrame:
    """Per group, the last day under the serial and under the parallel drive."""
    serial = serial_report(rows, key, start, capacity, copies).select(key, F.col("last_day").alias("serial_last"))
    parallel = parallel_report(rows, key, start, capacity, copies).select(key, F.col("last_day").alias("parallel_last"))
    return (serial.join(parallel, key)
            .withColumn("days_saved", date_span("parallel_last", "serial_last")))


def capacity_for_deadline_serial(rows: DataFrame, key: str = "city", start: dt.date | str = "2021-08-25",
                                 deadline: dt.date | str = "2021-12-31") -> DataFrame:
    """Smallest daily capacity with which the serial drive ends by ``deadline``.

    With n scheduled rows and D usable days the answer is ``(n - 1) div D + 1``.
    """
    start, deadline = as_date(start), as_date(deadline)
    usable = (deadline - start).days + 1
    if usable < 1:
        raise ValueError("deadline is before the start")
    n = rows.where(F.col(key).isNotNull()).agg(F.count(F.lit(1)).alias("n"))
    k = F.when(F.col("n") > 0, int_div(F.col("n") - 1, usable) + 1).otherwise(F.lit(1)).cast("long")
    return n.select(k.alias("capacity"), "n").select(
        "capacity", F.when(F.col("n") > 0, day_of_position(start, F.col("n") - 1, F.col("capacity"))).alias("last_day"))


def capacity_for_deadline_parallel(rows: DataFrame, key: str = "city", start: dt.date | str = "2021-08-25",
                                   deadline: dt.date | str = "2021-09-07") -> DataFrame:
    """Smallest per-group daily capacity with which every group's queue ends by ``deadline``,
    the resulting last day, and how many groups end on it."""
    start, deadline = as_date(start), as_date(deadline)
    usable = (deadline - start).days + 1
    if usable < 1:
        raise ValueError("deadline is before the start")
    pop = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_pop"))
    # Fold groups into tiers of equal size (fewer than sqrt(2n) of them) so that the
    # global maximum is a window over tiers, not over groups.
    tiers = pop.groupBy("_pop").agg(F.count(F.lit(1)).alias("_groups"))
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tiers = tiers.withColumn("_max", F.max("_pop").over(everything))
    tiers = tiers.withColumn("_k", int_div(F.col("_max") - 1, usable) + 1)
    tiers = tiers.withColumn("_dmax", int_div(F.col("_max") - 1, F.col("_k")))
    ends = F.when(int_div(F.col("_pop") - 1, F.col("_k")) == F.col("_dmax"), F.col("_groups")).otherwise(0)
    one = tiers.agg(F.max("_k").alias("_k"), F.max("_dmax").alias("_dmax"), F.sum(ends).alias("_b"))
    return one.select(
        F.coalesce(F.col("_k"), F.lit(1)).cast("long").alias("capacity"),
        F.date_add(F.lit(start), F.col("_dmax").cast("int")).alias("last_day"),
        F.coalesce(F.col("_b"), F.lit(0)).cast("long").alias("bottleneck"))
