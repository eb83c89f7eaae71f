"""Attendance jobs over the tables folder: no-show forecast and no-show rescheduling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotplan.plans import attendance
from slotplan.sources import tables

START = "2021-08-25"
CAPACITY = 100
LAST_DAY = "2023-01-06"


def no_show_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Chance of not showing up for every row of the serial schedule."""
    return attendance.no_show_forecast(tables.employees(spark, root), tables.checkins(spark, root), START, CAPACITY)


def reschedule_no_shows(spark: SparkSession, root: str) -> DataFrame:
    """Per employee: planned day, misses, and the day they finally come (or 'unserved')."""
    return attendance.reschedule_no_shows(tables.employees(spark, root), tables.checkins(spark, root),
                                          START, CAPACITY, LAST_DAY)
