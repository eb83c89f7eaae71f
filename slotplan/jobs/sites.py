"""Site jobs over the tables folder: schedules by site, second doses, replanning, attendance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotplan.plans import sites as plans
from slotplan.session import run_dir
from slotplan.sources import tables
from slotplan.sources.csv import write_csv


def _with_report(schedule: DataFrame, name: str) -> DataFrame:
    write_csv(plans.site_report(schedule).orderBy("site_id"), f"{run_dir(schedule.sparkSession, name)}/report")
    return schedule


def site_parallel_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Slot day of every roster row at its own site; also writes a report per site."""
    return _with_report(plans.site_parallel_schedule(
        tables.employees(spark, root), tables.site_assignments(spark, root), tables.sites(spark, root)), "site_parallel_schedule")


def second_dose_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Slot day of the second dose of everyone who had the first one only."""
    return plans.second_dose_schedule(tables.checkins(spark, root), tables.site_assignments(spark, root), tables.sites(spark, root))


def mid_drive_replan(spark: SparkSession, root: str) -> DataFrame:
    """New days for everyone still waiting in mid-drive; also writes a report per site."""
    return _with_report(plans.mid_drive_replan(
        tables.site_assignments(spark, root), tables.sites(spark, root), tables.appointments(spark, root),
        tables.checkins(spark, root), tables.roster_changes(spark, root)), "mid_drive_replan")


def planned_day_attendance(spark: SparkSession, root: str) -> DataFrame:
    """How many people of each campaign and site came on the day they were given."""
    return plans.planned_day_attendance(tables.appointments(spark, root), tables.checkins(spark, root))


SITE_PARALLEL_SCHEDULE_SQL = """
SELECT emp_id, site_id, count(*) OVER (PARTITION BY site_id) AS population,
       DATE '2021-08-25' + CAST((row_number() OVER (PARTITION BY site_id ORDER BY emp_id) - 1) // daily_capacity AS INTEGER) AS slot_day
FROM employees JOIN site_assignments USING (emp_id) JOIN sites USING (site_id) WHERE daily_capacity >= 1
"""

SECOND_DOSE_SCHEDULE_SQL = """
WITH people AS (
  SELECT emp_id, CAST(timezone('UTC', min(event_time) FILTER (WHERE dose = 1)) AS DATE) + 28 AS due_day
  FROM checkins WHERE status = 'vaccinated' GROUP BY emp_id HAVING bool_or(dose = 1) AND NOT coalesce(bool_or(dose = 2), false)),
queue AS (
  SELECT p.emp_id, a.site_id, due_day, CASE WHEN daily_capacity >= 1 THEN daily_capacity END AS k,
         greatest(due_day - DATE '2023-01-09', 0) AS d,
         row_number() OVER (PARTITION BY a.site_id ORDER BY due_day, p.emp_id) - 1 AS i
  FROM people p LEFT JOIN site_assignments a USING (emp_id) LEFT JOIN sites s ON a.site_id = s.site_id)
SELECT emp_id, site_id, due_day, DATE '2023-01-09' + CAST(
  (i + max(k * d - i) OVER (PARTITION BY site_id ORDER BY due_day, emp_id)) // k AS INTEGER) AS slot_day
FROM queue
"""

MID_DRIVE_REPLAN_SQL = """
WITH booked AS (
  SELECT * FROM appointments WHERE booked_at < TIMESTAMPTZ '2022-07-01 00:00:00+00' AND planned_day >= DATE '2022-07-01'),
waiting AS (
  SELECT emp_id, site_id, daily_capacity AS k, row_number() OVER (PARTITION BY site_id ORDER BY emp_id) AS n
  FROM site_assignments JOIN sites USING (site_id)
  WHERE daily_capacity >= 1
    AND emp_id NOT IN (SELECT emp_id FROM checkins WHERE status = 'vaccinated' AND event_time < TIMESTAMPTZ '2022-07-01 00:00:00+00')
    AND emp_id NOT IN (SELECT emp_id FROM booked)
    AND emp_id NOT IN (
      SELECT emp_id FROM roster_changes WHERE changed_at < TIMESTAMPTZ '2022-07-01 00:00:00+00'
      GROUP BY emp_id HAVING arg_max(op, (changed_at, change_id)) = 'delete')),
days AS (
  SELECT DISTINCT site_id, k, DATE '2022-07-01' + CAST(i AS INTEGER) AS slot_day FROM waiting, range(3000) t(i)),
free AS (
  SELECT site_id, slot_day, greatest(k - (SELECT count(*) FROM booked b WHERE b.site_id = d.site_id AND b.planned_day = d.slot_day), 0) AS free
  FROM days d),
sums AS (SELECT *, sum(free) OVER (PARTITION BY site_id ORDER BY slot_day) AS upto FROM free)
SELECT emp_id, w.site_id, slot_day FROM waiting w JOIN sums s ON w.site_id = s.site_id AND n > upto - free AND n <= upto
"""

PLANNED_DAY_ATTENDANCE_SQL = """
WITH c AS (SELECT DISTINCT ON (checkin_id) checkin_id, status, CAST(timezone('UTC', event_time) AS DATE) AS day FROM checkins)
SELECT campaign_id, site_id, count(*) AS appointments,
       count(*) FILTER (WHERE status = 'vaccinated' AND day = planned_day) AS on_day,
       count(*) FILTER (WHERE status = 'vaccinated' AND day <> planned_day) AS other_day,
       count(*) FILTER (WHERE status = 'no_show') AS missed, count(*) FILTER (WHERE c.checkin_id IS NULL) AS unrecorded,
       count(*) FILTER (WHERE status = 'vaccinated' AND day = planned_day) / count(*) AS on_day_share
FROM appointments LEFT JOIN c USING (checkin_id) GROUP BY campaign_id, site_id
"""
