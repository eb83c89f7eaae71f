"""Monthly roster versions: all stay readable, whatever is added, repeated or stopped later."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import helpers
from slotplan.jobs import roster
from slotplan.sources import tables
from slotplan.sources.roster_versions import RosterVersions


@pytest.fixture()
def stored(spark, small, scratch):
    versions = RosterVersions(spark, os.path.join(scratch, "roster"))
    versions.start(tables.employees(spark, small))
    return versions


def test_last_version_is_the_current_roster(spark, small, stored):
    changes = tables.roster_changes(spark, small)
    stored.add_months(changes)
    last = stored.populations().agg(F.max("version")).first()[0]
    helpers.assert_same(stored.read(last), small, roster.ROSTER_UPSERT_SQL)
    columns = ", ".join(tables.CURRENT_ROSTER_COLUMNS)
    helpers.assert_same(stored.read(0), small, f"SELECT {columns} FROM employees")
    middle = stored.populations().where(f"version = {last // 2}").select("city", "population")
    assert helpers.rows_of(middle) == helpers.rows_of(stored.read(last // 2).groupBy("city").count())


def test_runs_month_by_month_and_again(spark, small, stored):
    changes = tables.roster_changes(spark, small)
    assert {row.version for row in stored.populations().collect()} == {0}
    stored.add_months(changes.where("changed_at < '2022-03-01'"))
    stored.start(tables.employees(spark, small).limit(1))
    stored.add_months(changes)
    stored.add_months(changes)
    helpers.assert_same(stored.populations(), small, roster.ROSTER_VERSIONS_SQL)


def test_stopped_write_counts_for_nothing(spark, small, stored):
    changes = tables.roster_changes(spark, small)
    # A made-up leftover: rows without the mark of a finished write.
    left = os.path.join(stored.path, "changes", "stopped")
    stored.add_months(changes.where("changed_at < '2022-03-01'"))
    spark.read.parquet(*tables.complete_folders(spark, f"{stored.path}/changes")).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(left)
    assert not os.path.exists(os.path.join(left, "_SUCCESS"))
    stored.add_months(changes)
    helpers.assert_same(stored.populations(), small, roster.ROSTER_VERSIONS_SQL)


def test_late_message_joins_the_next_version(spark, scratch):
    def changes(*rows):
        texts = {c: None for c in tables.ROSTER_TEXT_COLUMNS}
        return spark.createDataFrame([(i, emp, op, city, at) for i, emp, op, city, at in rows],
                                     "change_id long, emp_id long, op string, city string, at string").select(
            "change_id", "emp_id", "op", *[F.col("city") if c == "city" else F.lit(v).cast("string").alias(c) for c, v in texts.items()],
            F.col("at").cast("timestamp").alias("changed_at"), F.col("at").cast("timestamp").alias("received_at"))

    first = changes((1, 1, "insert", "A", "2022-01-05"), (2, 2, "insert", "A", "2022-01-20"))
    late = changes((3, 2, "update", "B", "2022-01-10"), (4, 1, "update", "B", "2022-01-30"))
    versions = RosterVersions(spark, os.path.join(scratch, "late"))
    versions.start(first.where("false"))
    versions.add_months(first)
    versions.add_months(first.union(late))
    assert {(r.version, r.city, r.population) for r in versions.populations().collect()} == {(1, "A", 2)}
    versions.add_months(first.union(late).union(changes((5, 3, "insert", None, "2022-03-01"))))
    assert {(r.version, r.city, r.population) for r in versions.populations().collect()} == {
        (1, "A", 2), (2, "A", 1), (2, "B", 1), (2, None, 1)}
