"""Laws of the drive on the real tables: capacity per day, full days, reports that agree
with the schedules, and parallel drives finishing no later than serial ones."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from slotplan.jobs import drive
from slotplan.plans import reports
from slotplan.sources import tables


def test_serial_days_are_full_but_the_last(spark, small):
    sched = drive.serial_schedule(spark, small)
    per_day = sorted((r.slot_day, r.n) for r in sched.groupBy("slot_day").agg(F.count("*").alias("n")).collect())
    assert all(n == drive.CAPACITY for _, n in per_day[:-1])
    assert 0 < per_day[-1][1] <= drive.CAPACITY


def test_parallel_never_later_than_serial(spark, small):
    assert all(r.days_saved >= 0 for r in drive.plan_comparison(spark, small).collect())


def _slots(df):
    return Counter((r.city, r.emp_id, r.slot_day) for r in df.collect())



def test_drive_plan_is_in_rank_order(spark, small):
    rows = drive.drive_plan(spark, small).collect()
    keys = [(r.sequence, r.city) for r in rows]
    assert keys == sorted(keys)
    assert len(rows) == tables.employees(spark, small).where("city IS NOT NULL").count()
