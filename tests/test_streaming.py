"""Streams over files that keep arriving: results equal the batch answers, and a
restart from the checkpoint neither loses nor double-counts anything."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import helpers
from slotplan.jobs import roster as roster_jobs
from slotplan.sources import tables
from slotplan.sources.roster_table import RosterTable
from slotplan.streaming import jobs


def _drop(df, folder, n_files):
    """Write ``df`` into ``folder`` as ``n_files`` new files."""
    df.repartition(n_files).write.mode("append").parquet(folder)


def test_population_restart(spark, small, scratch):
    emp = tables.employees(spark, small)
    first, second = emp.randomSplit([0.5, 0.5], seed=1)
    src, out, ckpt = (os.path.join(scratch, x) for x in ("src", "out", "ckpt"))
    _drop(first, src, 2)
    jobs.population_stream(spark, src, out, ckpt).awaitTermination()
    _drop(second, src, 3)
    jobs.population_stream(spark, src, out, ckpt, files_per_batch=1).awaitTermination()
    jobs.population_stream(spark, src, out, ckpt).awaitTermination()
    helpers.assert_same(spark.read.parquet(out).select("city", "population"), small,
                        "SELECT city, count(*) FROM employees GROUP BY city")


def test_checkin_counts_with_redelivery_and_restart(spark, small, scratch):
    msgs = tables.checkins(spark, small)
    early = msgs.where(F.col("received_at") < "2022-01-01")
    late = msgs.where(F.col("received_at") >= "2022-01-01")
    src, out, ckpt = (os.path.join(scratch, x) for x in ("src", "out", "ckpt"))
    _drop(early, src, 2)
    jobs.checkin_counts_stream(spark, src, out, ckpt).awaitTermination()
    # Redeliver some early messages along with the late ones.
    _drop(late.unionByName(early.limit(50)), src, 2)
    jobs.checkin_counts_stream(spark, src, out, ckpt, files_per_batch=1).awaitTermination()
    helpers.assert_same(spark.read.parquet(out).select("city", "day", "vaccinated"), small, """
        SELECT city, CAST(timezone('UTC', event_time) AS DATE) AS day, count(*) FROM
        (SELECT DISTINCT ON (checkin_id) * FROM checkins) WHERE status = 'vaccinated' GROUP BY city, day""")


def test_checkin_ingest_keeps_each_message_once(spark, small, scratch):
    msgs = tables.checkins(spark, small)
    src, table, ckpt = (os.path.join(scratch, x) for x in ("src", "table", "ckpt"))
    _drop(msgs, src, 3)
    jobs.checkin_ingest_stream(spark, src, table, ckpt, files_per_batch=1).awaitTermination()
    _drop(msgs.limit(100), src, 1)
    jobs.checkin_ingest_stream(spark, src, table, ckpt).awaitTermination()
    helpers.assert_same(jobs.read_checkin_table(spark, table), small, "SELECT DISTINCT ON (checkin_id) * FROM checkins")


def test_roster_stream_equals_batch_upsert(spark, small, scratch):
    changes = tables.roster_changes(spark, small)
    src, ckpt = os.path.join(scratch, "src"), os.path.join(scratch, "ckpt")
    table = RosterTable(spark, os.path.join(scratch, "roster"), buckets=4).seed(tables.employees(spark, small))
    # Newest messages arrive first, so older changes arrive late.
    late_first = changes.orderBy(F.desc("received_at"))
    _drop(late_first.limit(80), src, 2)
    jobs.roster_upsert_stream(spark, src, table, ckpt, files_per_batch=1).awaitTermination()
    _drop(changes, src, 2)
    jobs.roster_upsert_stream(spark, src, table, ckpt, files_per_batch=1).awaitTermination()
    helpers.assert_same(table.current(), small, roster_jobs.ROSTER_UPSERT_SQL)
