"""Roster quality and maintenance: deduplication, conflicts, shape rules, audits and
applying the change feed.

All of it is grouping and equi-joins. Where a count per group is needed after
removing repeats, identical rows are first collapsed with a count (map-side combined),
so a row exported a million times is one entry per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotplan.functions.text import bad_phone, bad_zip, fold_key, is_blank, trim_space
from slotplan.sources.tables import CURRENT_ROSTER_COLUMNS, ROSTER_TEXT_COLUMNS

RULES = ("no_city", "bad_zip", "bad_phone")
OPS = ("insert", "update", "delete")


def dedup(employees: DataFrame) -> DataFrame:
    """Distinct rows: rows equal in every column (NULLs equal) are kept once."""
    return employees.dropDuplicates()


def conflicts(employees: DataFrame) -> DataFrame:
    """Employee ids exported with two or more differing versions of their record.

    A version is a distinct combination of the twelve text columns (source file
    ignored). Reports versions, rows and distinct non-NULL cities per id.
    """
    versions = employees.groupBy("emp_id", *ROSTER_TEXT_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_id = versions.groupBy("emp_id").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("_n").alias("rows"), F.countDistinct("city").alias("cities"))
    return per_id.where(F.col("versions") >= 2)


def rule_violations(employees: DataFrame) -> DataFrame:
    """Rows that break a shape rule, with the broken rules in order (``reasons``)."""
    checks = F.array(F.when(is_blank("city"), F.lit("no_city")),
                     F.when(bad_zip("zip"), F.lit("bad_zip")),
                     F.when(bad_phone("phone1"), F.lit("bad_phone")))
    flagged = employees.withColumn("reasons", F.filter(checks, lambda r: r.isNotNull()))
    return flagged.where(F.size("reasons") > 0)


def split_usable(employees: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept rows, quarantined rows with reason 'no_city') -- a row is quarantined when its
    city is NULL or blank. Kept rows are unchanged; together they are the input."""
    blank = is_blank("city")
    kept = employees.where(~blank)
    quarantined = employees.where(blank).withColumn("reason", F.lit("no_city"))
    return kept, quarantined


def ingest_audit(employees: DataFrame) -> DataFrame:
    """Per export file: rows, rows without a city, distinct employees and repeated rows."""
    distinct = employees.groupBy(*employees.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_file = distinct.groupBy("source_file").agg(
        F.sum("_n").alias("rows"),
        F.sum(F.when(is_blank("city"), F.col("_n")).otherwise(0)).alias("no_city"),
        F.countDistinct("emp_id").alias("employees"),
        F.count(F.lit(1)).alias("_distinct"))
    return per_file.select("source_file", F.col("rows").cast("long"), F.col("no_city").cast("long"),
                           "employees", (F.col("rows") - F.col("_distinct")).cast("long").alias("repeats"))


def unknown_places(employees: DataFrame, cities: DataFrame) -> DataFrame:
    """(city, state) pairs of the roster missing from the city directory, with row counts.

    Rows are counted per pair before the anti-join, so the join sees one row per place.
    """
    pairs = employees.groupBy("city", "state").agg(F.count(F.lit(1)).alias("rows"))
    directory = cities.select("city", "state").distinct()
    return pairs.join(directory, ["city", "state"], "left_anti")


def city_variants(employees: DataFrame) -> DataFrame:
    """Raw city spellings that share a trimmed, lower-cased key with another spelling."""
    spelled = employees.select(fold_key("city").alias("city_key"), "city").where(F.col("city_key").isNotNull())
    per_raw = spelled.groupBy("city_key", "city").agg(F.count(F.lit(1)).alias("rows"))
    keys = per_raw.groupBy("city_key").agg(F.count(F.lit(1)).alias("_variants")).where(F.col("_variants") >= 2)
    return per_raw.join(keys.select("city_key"), "city_key").select("city_key", "city", "rows")


def shared_emails(employees: DataFrame) -> DataFrame:
    """Email addresses (trimmed, lower-cased) used by two or more employee ids."""
    keyed = employees.where(F.col("email").isNotNull()).select(
        F.lower(trim_space("email")).alias("email_key"), "emp_id")
    per_key = keyed.groupBy("email_key").agg(F.countDistinct("emp_id").alias("ids"), F.count(F.lit(1)).alias("rows"))
    return per_key.where(F.col("ids") >= 2)


def approx_distinct_emails(employees: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct (trimmed, lower-cased) emails per city, HyperLogLog++ with
    relative standard deviation ``rsd``."""
    keyed = employees.where(F.col("city").isNotNull()).select(
        "city", F.lower(trim_space("email")).alias("_e"))
    return keyed.groupBy("city").agg(F.approx_count_distinct("_e", rsd).alias("emails"))


def latest_changes(changes: DataFrame) -> DataFrame:
    """The deciding change per employee: greatest changed_at, ties by greatest change_id.

    Redelivered messages repeat the whole row, so they cannot change the maximum. The
    maximum of a struct is a combinable aggregate: a hot employee id is reduced in
    every task before the shuffle.
    """
    image = F.struct("changed_at", "change_id", "op", *ROSTER_TEXT_COLUMNS)
    latest = changes.groupBy("emp_id").agg(F.max(image).alias("_c"))
    return latest.select("emp_id", *[F.col(f"_c.{c}").alias(c) for c in ["changed_at", "change_id", "op", *ROSTER_TEXT_COLUMNS]])


def apply_changes(roster: DataFrame, deciding: DataFrame) -> DataFrame:
    """Roster after the deciding changes: untouched ids keep every row, deleted ids
    vanish and inserted or updated ids have exactly one row with the change's image."""
    kept = roster.select(*CURRENT_ROSTER_COLUMNS).join(deciding.select("emp_id"), "emp_id", "left_anti")
    images = deciding.where(F.col("op") != "delete").select(*CURRENT_ROSTER_COLUMNS)
    return kept.unionByName(images)


def upsert(employees: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a whole change feed to the roster (latest change per id wins)."""
    return apply_changes(employees, latest_changes(changes))


__all__ = ["OPS", "RULES", "apply_changes", "approx_distinct_emails", "city_variants",
           "conflicts", "dedup", "ingest_audit", "latest_changes", "rule_violations", "shared_emails",
           "split_usable", "unknown_places", "upsert"]
