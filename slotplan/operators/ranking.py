"""Group sizes and priority ranks.

A rank over every group needs one global order. Groups are first folded into *tiers*
of equal size: with n rows there are fewer than sqrt(2n) distinct sizes, so the one
unpartitioned window runs over the tiers, never over groups or rows, and the result
is joined back on the size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotplan.operators.indexing import global_row_index


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def group_population(df: DataFrame, key: str | Sequence[str], out: str = "population",
                     copies: int = 1) -> DataFrame:
    """Rows per group (repeats included, NULL is a group), times ``copies``."""
    if copies < 1:
        raise ValueError(f"copies must be at least 1, got {copies}")
    return df.groupBy(*_keys(key)).agg((F.count(F.lit(1)) * F.lit(copies)).cast("long").alias(out))


def rank_desc(df: DataFrame, value: str, out: str = "sequence") -> DataFrame:
    """Add ``out`` = 1 + number of rows of ``df`` with a larger ``value`` (ties share, gaps follow)."""
    tiers = df.groupBy(value).agg(F.count(F.lit(1)).alias("_rk_n"))
    larger = Window.orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    tiers = tiers.select(value, (F.coalesce(F.sum("_rk_n").over(larger), F.lit(0)) + 1).cast("long").alias(out))
    return df.join(tiers, value)


def density(df: DataFrame, key: str | Sequence[str], copies: int = 1) -> DataFrame:
    """Each group's population and its priority rank ``sequence`` (largest first)."""
    keys = _keys(key)
    pop = group_population(df, keys, copies=copies)
    return rank_desc(pop, "population").select(*keys, "population", "sequence")


def _schedulable(keys: Sequence[str]):
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def population_tiers(pop: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Tiers of equal population over a group table ``(keys..., population)``.

    Columns: population, groups (all groups with that size), cities (schedulable groups,
    i.e. no NULL key part), rows = cities x population, first_sequence (rank of the
    tier, NULL groups counted), larger (schedulable groups in larger tiers), offset (their
    rows) and total (schedulable rows overall).
    """
    sched = _schedulable(keys)
    tiers = pop.groupBy("population").agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum(F.when(sched, 1).otherwise(0)).cast("long").alias("cities"))
    larger = Window.orderBy(F.desc("population")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = F.col("cities") * F.col("population")
    return tiers.select(
        "population", "groups", "cities", rows.alias("rows"),
        (F.coalesce(F.sum("groups").over(larger), F.lit(0)) + 1).cast("long").alias("first_sequence"),
        F.coalesce(F.sum("cities").over(larger), F.lit(0)).cast("long").alias("larger"),
        F.coalesce(F.sum(rows).over(larger), F.lit(0)).cast("long").alias("offset"),
        F.coalesce(F.sum(rows).over(everything), F.lit(0)).cast("long").alias("total"),
    )


def queue_groups(df: DataFrame, key: str | Sequence[str], copies: int = 1) -> DataFrame:
    """The group table of a serial queue.

    One row per group: population (rows x copies), sequence, offset (rows queued before
    the group, NULL when the group is not scheduled because a key part is NULL) and
    total (rows scheduled overall). The queue visits groups by (sequence, key).
    """
    keys = _keys(key)
    pop = group_population(df, keys, copies=copies)
    return queue_groups_from_population(pop, keys)


def queue_groups_from_population(pop: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``queue_groups`` over an existing ``(keys..., population)`` table."""
    keys = list(keys)
    tiers = population_tiers(pop, keys).select(
        "population", F.col("first_sequence").alias("sequence"), "larger", F.col("offset").alias("_tier"), "total")
    # Groups that are not scheduled come last, so the others are numbered without gaps.
    numbered = global_row_index(pop, [~_schedulable(keys), F.desc("population"), *keys], "_number").join(tiers, "population")
    offset = F.col("_tier") + (F.col("_number") - 1 - F.col("larger")) * F.col("population")
    return numbered.select(*keys, "population", "sequence", F.when(_schedulable(keys), offset).alias("offset"), "total")
