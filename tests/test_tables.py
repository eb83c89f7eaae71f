"""Jobs that write tables: in-place roster merges, restartable campaign runs, ingest."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

import helpers
from slotplan.jobs import campaigns, roster
from slotplan.sources import tables
from slotplan.sources.roster_table import RosterTable


def test_merge_is_idempotent_and_ignores_older_changes(spark, small, scratch):
    changes = tables.roster_changes(spark, small)
    table = RosterTable(spark, os.path.join(scratch, "roster"), buckets=8).seed(tables.employees(spark, small))
    newest = changes.where(F.col("changed_at") >= "2022-06-01")
    older = changes.where(F.col("changed_at") < "2022-06-01")
    table.merge(newest)
    table.merge(older)
    table.merge(changes)
    helpers.assert_same(table.current(), small, roster.ROSTER_UPSERT_SQL)


def test_merge_reads_touched_buckets_and_survives_a_stop(spark, small, scratch):
    changes = tables.roster_changes(spark, small)
    table = RosterTable(spark, os.path.join(scratch, "roster"), buckets=8).seed(tables.employees(spark, small))
    table.merge(changes.where("change_id % 2 = 0"))
    before, places = helpers.rows_of(table.current()), {p.bucket: p.written for p in table._places()}

    # A write that fails half-way: its rows can't all be computed.
    broken = changes.withColumn("city", F.when(F.col("change_id") % 50 == 1, F.raise_error(F.lit("made-up failure"))).otherwise(F.col("city")))
    with pytest.raises(Exception, match="made-up failure"):
        table.merge(broken)
    assert helpers.rows_of(RosterTable(spark, table.path).current()) == before

    one = changes.where("change_id % 2 = 1").orderBy("change_id").limit(1)
    table.merge(one)
    assert sum(places[p.bucket] != p.written for p in table._places()) == 1
    table.merge(changes)
    helpers.assert_same(table.current(), small, roster.ROSTER_UPSERT_SQL)


def test_merge_writes_no_more_than_the_changes(spark, small, scratch):
    """Employees without changes are written once, whatever is merged later."""
    changes = tables.roster_changes(spark, small)
    path = os.path.join(scratch, "roster")
    table = RosterTable(spark, path, buckets=8).seed(tables.employees(spark, small))
    seeded = set(glob.glob(f"{path}/**/*.parquet", recursive=True))
    table.merge(changes)
    written = [file for file in glob.glob(f"{path}/**/*.parquet", recursive=True) if file not in seeded and "/places/" not in file]
    assert sum(spark.read.parquet(file).count() for file in written) == changes.select("emp_id").distinct().count()


def test_reopened_table_keeps_its_buckets(spark, small, scratch):
    path = os.path.join(scratch, "roster")
    RosterTable(spark, path, buckets=5).seed(tables.employees(spark, small))
    assert RosterTable(spark, path).buckets == 5
    with pytest.raises(ValueError):
        RosterTable(spark, path, buckets=6)


def test_campaign_run_restarts_without_rewriting(spark, small, scratch):
    emp, plan = tables.employees(spark, small), tables.campaigns(spark, small)
    out = os.path.join(scratch, "run")
    first = campaigns.run_campaigns(emp, plan, out)
    helpers.assert_same(first, small, campaigns.CAMPAIGN_BATCH_RUN_SQL)
    written = lambda: {path: os.path.getmtime(path) for path in glob.glob(os.path.join(out, "reports", "campaign_id=*", "*"))}
    stamps = written()
    assert stamps
    again = campaigns.run_campaigns(emp, plan, out)
    helpers.assert_same(again, small, campaigns.CAMPAIGN_BATCH_RUN_SQL)
    assert written() == stamps
    rejected = {r.campaign_id: r.reason for r in spark.read.parquet(os.path.join(out, "rejected")).collect()}
    assert sorted(set(rejected.values())) == ["bad_capacity", "bad_start"]


def test_ingest_splits_input_and_reruns_cleanly(spark, small, scratch):
    emp = tables.employees(spark, small)
    out = os.path.join(scratch, "ingest")
    roster.ingest(emp, out)
    kept = roster.ingest(emp, out)
    quarantined = spark.read.parquet(os.path.join(out, "quarantine"))
    assert kept.count() + quarantined.count() == emp.count()
    assert {r.reason for r in quarantined.collect()} <= {"no_city"}
    assert sorted(kept.unionByName(quarantined.drop("reason")).collect()) == sorted(emp.collect())
