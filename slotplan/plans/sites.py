"""Queues at vaccination sites, each with its own daily capacity.

People are numbered within their site by ``operators.indexing``, so a busy site is sorted by
many tasks. What a person's number means in days is worked out per site and day, and a site
has no more rows there than days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotplan.functions.dates import as_date, date_span, day_of_position, int_div, utc_day
from slotplan.operators.indexing import group_row_index
from slotplan.plans.checkins import NO_SHOW, VACCINATED, distinct_messages

BEFORE = (Window.unboundedPreceding, -1)


def open_sites(sites: DataFrame) -> DataFrame:
    """``site_id`` and ``capacity`` of the sites that take people."""
    return sites.where(F.col("daily_capacity") >= 1).select("site_id", F.col("daily_capacity").cast("long").alias("capacity"))


def site_parallel_schedule(employees: DataFrame, assignments: DataFrame, sites: DataFrame,
                           start: dt.date | str = "2021-08-25") -> DataFrame:
    """A day for every roster row at an open site; all sites start together.

    Rows queue by ``emp_id`` at the site their employee is assigned to. Rows without such a
    site are left out. ``population`` counts the rows queueing at the site.
    """
    queue = employees.select("emp_id").join(assignments, "emp_id").join(open_sites(sites), "site_id")
    numbered = group_row_index(queue, ["site_id"], ["emp_id"], "number")
    sizes = numbered.groupBy("site_id").agg(F.max("number").alias("population"))
    return numbered.join(sizes, "site_id").select(
        "emp_id", "site_id", "population", day_of_position(as_date(start), F.col("number") - 1, F.col("capacity")).alias("slot_day"))


def site_report(schedule: DataFrame) -> DataFrame:
    """First day, last day and days between them for each site of a schedule."""
    days = schedule.where("slot_day is not null").groupBy("site_id").agg(F.min("slot_day").alias("first_day"), F.max("slot_day").alias("last_day"))
    return days.withColumn("span_days", date_span("first_day", "last_day"))


def second_dose_schedule(checkins: DataFrame, assignments: DataFrame, sites: DataFrame,
                         start: dt.date | str = "2023-01-09", weeks: int = 4) -> DataFrame:
    """A day for the second dose of everyone who had the first one only.

    The dose is due some weeks after the first. At each site people are taken by due day, then
    ``emp_id``, and get the first day with a free slot that is neither before their due day nor
    before ``start``. ``slot_day`` is NULL without an open site.

    With k slots a day, those due on day d take the slots from max(k * d, end of the queue so
    far) on. If A people are due earlier, that is A + max(k * d' - A') over all due days d' up
    to d, a running maximum over the due days of a site.
    """
    doses = checkins.where(F.col("status") == VACCINATED).groupBy("emp_id").agg(
        F.min(F.when(F.col("dose") == 1, F.col("event_time"))).alias("first"), F.max((F.col("dose") == 2).cast("int")).alias("second"))
    people = (doses.where("first is not null and coalesce(second, 0) = 0")
              .select("emp_id", F.date_add(utc_day("first"), 7 * weeks).alias("due_day"))
              .join(assignments, "emp_id", "left").join(open_sites(sites), "site_id", "left"))
    numbered = group_row_index(people, ["site_id", "due_day"], ["emp_id"], "number")
    start = F.lit(as_date(start))
    site = Window.partitionBy("site_id").orderBy("due_day")
    day = F.greatest(F.datediff("due_day", start), F.lit(0)).cast("long")
    days = (numbered.where("capacity is not null").groupBy("site_id", "due_day", "capacity").count()
            .withColumn("earlier", F.coalesce(F.sum("count").over(site.rowsBetween(*BEFORE)), F.lit(0)))
            .withColumn("begin", F.col("earlier") + F.max(F.col("capacity") * day - F.col("earlier")).over(site))
            .select("site_id", "due_day", "begin"))
    slot = int_div(F.col("begin") + F.col("number") - 1, F.col("capacity")).cast("int")
    return numbered.join(days, ["site_id", "due_day"], "left").select("emp_id", "site_id", "due_day", F.date_add(start, slot).alias("slot_day"))


def mid_drive_replan(assignments: DataFrame, sites: DataFrame, appointments: DataFrame, checkins: DataFrame,
                     changes: DataFrame, today: dt.date | str = "2022-07-01") -> DataFrame:
    """A new day from ``today`` on for everyone still waiting at an open site.

    Left out are people vaccinated before ``today``, those whose latest roster change deleted
    them, and those with an appointment still ahead. Only what was known before ``today``
    counts. People are taken by ``emp_id`` and get the first slot at their site that the
    appointments leave free.
    """
    today = as_date(today)
    known = lambda frame, time: frame.where(utc_day(time) < F.lit(today))
    booked = known(appointments, "booked_at").where(F.col("planned_day") >= F.lit(today))
    vaccinated = known(checkins, "event_time").where(F.col("status") == VACCINATED)
    gone = (known(changes, "changed_at").groupBy("emp_id").agg(F.max_by("op", F.struct("changed_at", "change_id")).alias("op"))
            .where("op = 'delete'"))
    waiting = assignments.join(open_sites(sites), "site_id")
    for out in (vaccinated, gone, booked):
        waiting = waiting.join(out.select("emp_id"), "emp_id", "left_anti")
    numbered = group_row_index(waiting, ["site_id"], ["emp_id"], "number")
    taken = booked.groupBy("site_id", F.col("planned_day").alias("slot_day")).agg(F.count("*").alias("taken"))
    # As many days as the site would need if every booking took a slot from those waiting.
    needed = (numbered.groupBy("site_id", "capacity").agg(F.max("number").alias("people"))
              .join(taken.groupBy("site_id").agg(F.sum("taken").alias("booked")), "site_id", "left"))
    last = int_div(F.col("people") + F.coalesce("booked", F.lit(0)), F.col("capacity")).cast("int")
    days = needed.select("site_id", "capacity", F.explode(F.sequence(F.lit(today), F.date_add(F.lit(today), last))).alias("slot_day"))
    free = F.greatest(F.col("capacity") - F.coalesce("taken", F.lit(0)), F.lit(0))
    earlier = Window.partitionBy("site_id").orderBy("slot_day").rowsBetween(*BEFORE)
    slots = (days.join(taken, ["site_id", "slot_day"], "left").withColumn("free", free)
             .withColumn("before", F.coalesce(F.sum("free").over(earlier), F.lit(0))).where("free > 0")
             .select("site_id", "slot_day", F.explode(F.sequence(F.col("before") + 1, F.col("before") + F.col("free"))).alias("number")))
    return numbered.join(slots, ["site_id", "number"]).select("emp_id", "site_id", "slot_day")


def planned_day_attendance(appointments: DataFrame, checkins: DataFrame) -> DataFrame:
    """Appointments per campaign and site by what became of them.

    ``unrecorded`` ones have no check-in message; cancelled ones count in ``appointments`` only.
    """
    outcomes = distinct_messages(checkins).select("checkin_id", "status", utc_day("event_time").alias("day"))
    came, on_day = F.col("status") == VACCINATED, F.col("day") == F.col("planned_day")
    count = lambda test: F.count(F.when(test, 1))
    counts = appointments.join(outcomes, "checkin_id", "left").groupBy("campaign_id", "site_id").agg(
        F.count("*").alias("appointments"), count(came & on_day).alias("on_day"), count(came & ~on_day).alias("other_day"),
        count(F.col("status") == NO_SHOW).alias("missed"), count(F.col("status").isNull()).alias("unrecorded"))
    return counts.withColumn("on_day_share", F.col("on_day") / F.col("appointments"))
