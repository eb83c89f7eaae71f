"""Check-in analyses over the tables folder, with DuckDB statements of the same results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotplan.plans import checkins as plans
from slotplan.plans import delays
from slotplan.session import run_dir
from slotplan.sources import tables

START = "2021-08-25"
BATCH_SIZE = 100


def checkin_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Vaccinated, no-show and cancelled messages per city and UTC day."""
    return plans.daily_counts(tables.checkins(spark, root))


def no_show_rate(spark: SparkSession, root: str) -> DataFrame:
    """No-show share of messages per campaign and city."""
    return plans.no_show_rate(tables.checkins(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Messages received more than a day after the event, per city."""
    return plans.late_arrivals(tables.checkins(spark, root))


def dose_completion(spark: SparkSession, root: str) -> DataFrame:
    """Employees with both doses per city of their first second dose."""
    return plans.dose_completion(tables.checkins(spark, root))


def group_date_bounds(spark: SparkSession, root: str) -> DataFrame:
    """First and last check-in day per city."""
    return plans.date_bounds(tables.checkins(spark, root))


def date_span(spark: SparkSession, root: str) -> DataFrame:
    """Days between the first and last check-in day per city."""
    return plans.date_spans(tables.checkins(spark, root)).select("city", "span_days")


def span_label(spark: SparkSession, root: str) -> DataFrame:
    """Check-in span per city with its legacy interval text."""
    return plans.date_spans(tables.checkins(spark, root))


def site_daily_load(spark: SparkSession, root: str) -> DataFrame:
    """Vaccinations and distinct employees per site and day."""
    return plans.site_daily_load(tables.checkins(spark, root))


def rank_groups(spark: SparkSession, root: str) -> DataFrame:
    """Cities ranked by vaccinations, ties sharing a rank with gaps after."""
    return plans.rank_cities_by_vaccinations(tables.checkins(spark, root))


def over_capacity_days(spark: SparkSession, root: str) -> DataFrame:
    """City days above a parallel campaign's daily capacity."""
    return plans.over_capacity_days(tables.checkins(spark, root), tables.campaigns(spark, root))


def vaccination_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of each city's roster vaccinated at least once."""
    return plans.vaccination_coverage(tables.employees(spark, root), tables.checkins(spark, root))


def approx_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate delivery-delay quantiles (0.5, 0.9, 0.99, 0.999) in seconds."""
    return plans.delay_quantiles(tables.checkins(spark, root))


def home_city_at_vaccination(spark: SparkSession, root: str) -> DataFrame:
    """The city in which each vaccinated employee was living at that moment."""
    return plans.home_city_at_vaccination(tables.checkins(spark, root), tables.roster_changes(spark, root), tables.employees(spark, root))


def delay_quantiles_for_dates(spark: SparkSession, root: str) -> DataFrame:
    """How late each site's messages arrived over the whole drive, one winter and one week,
    answered from stored daily summaries."""
    path = run_dir(spark, "delay-summaries")
    delays.write_delay_summaries(tables.checkins(spark, root), path)
    return delays.delay_quantiles(spark, path, [("2021-08-25", "2023-01-06"), ("2021-12-01", "2022-02-28"), ("2022-07-04", "2022-07-10")])


def global_row_index(spark: SparkSession, root: str) -> DataFrame:
    """Every check-in row numbered 1..n in event order."""
    return plans.number_messages(tables.checkins(spark, root))


def group_row_index(spark: SparkSession, root: str) -> DataFrame:
    """Check-in rows numbered 1..n within each city in event order."""
    return plans.number_in_city(tables.checkins(spark, root))


def batch_number(spark: SparkSession, root: str) -> DataFrame:
    """Batch of 100 of each check-in within its city."""
    return plans.city_batches(tables.checkins(spark, root), BATCH_SIZE)


def batch_to_date(spark: SparkSession, root: str) -> DataFrame:
    """Batch of each check-in with the dd/MM/yyyy day of that batch from the drive start."""
    return plans.city_batch_days(tables.checkins(spark, root), START, BATCH_SIZE)


_DISTINCT = "(SELECT DISTINCT ON (checkin_id) * FROM checkins)"
_DAY = "CAST(timezone('UTC', event_time) AS DATE)"

CHECKIN_DAILY_COUNTS_SQL = f"""
SELECT city, {_DAY} AS day,
       count(*) FILTER (WHERE status = 'vaccinated') AS vaccinated,
       count(*) FILTER (WHERE status = 'no_show') AS no_show,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
       count(*) FILTER (WHERE status IN ('vaccinated', 'no_show', 'cancelled')) AS total
FROM {_DISTINCT} GROUP BY city, day
"""

NO_SHOW_RATE_SQL = f"""
SELECT campaign_id, city, count(*) AS total, count(*) FILTER (WHERE status = 'no_show') AS no_shows,
       (count(*) FILTER (WHERE status = 'no_show')) / count(*) AS rate
FROM {_DISTINCT} GROUP BY campaign_id, city
"""

LATE_ARRIVALS_SQL = f"""
SELECT city, count(*) AS late, max((epoch_us(received_at) - epoch_us(event_time)) // 1000000) AS max_delay_seconds
FROM {_DISTINCT} WHERE epoch_us(received_at) - epoch_us(event_time) > 86400000000 GROUP BY city
"""

DOSE_COMPLETION_SQL = """
WITH v AS (SELECT * FROM checkins WHERE status = 'vaccinated'),
done AS (
  SELECT emp_id FROM v GROUP BY emp_id HAVING bool_or(dose = 1) AND bool_or(dose = 2)),
second AS (
  SELECT v.emp_id, v.city, row_number() OVER (PARTITION BY v.emp_id ORDER BY v.event_time, v.checkin_id) AS rn
  FROM v JOIN done USING (emp_id) WHERE v.dose = 2)
SELECT city, count(*) AS completed FROM second WHERE rn = 1 GROUP BY city
"""

GROUP_DATE_BOUNDS_SQL = f"""
SELECT city, min({_DAY}) AS first_day, max({_DAY}) AS last_day FROM checkins GROUP BY city
"""

DATE_SPAN_SQL = f"""
SELECT city, date_diff('day', min({_DAY}), max({_DAY})) AS span_days FROM checkins GROUP BY city
"""

SPAN_LABEL_SQL = f"""
SELECT city, span_days, CASE WHEN span_days = 0 THEN '0 seconds' ELSE CAST(24 * span_days AS VARCHAR) || ' hours' END AS time_taken
FROM (SELECT city, date_diff('day', min({_DAY}), max({_DAY})) AS span_days FROM checkins GROUP BY city)
"""

SITE_DAILY_LOAD_SQL = f"""
SELECT site_code, {_DAY} AS day, count(*) AS vaccinated, count(DISTINCT emp_id) AS employees
FROM {_DISTINCT} WHERE status = 'vaccinated' GROUP BY site_code, day
"""

RANK_GROUPS_SQL = f"""
SELECT city, count(*) AS vaccinated, rank() OVER (ORDER BY count(*) DESC) AS rank
FROM {_DISTINCT} WHERE status = 'vaccinated' GROUP BY city
"""

OVER_CAPACITY_DAYS_SQL = f"""
WITH c AS (
  SELECT campaign_id, daily_capacity FROM campaigns
  WHERE lower(trim(mode)) = 'parallel' AND daily_capacity >= 1),
v AS (
  SELECT campaign_id, city, {_DAY} AS day, count(*) AS vaccinated
  FROM {_DISTINCT} WHERE status = 'vaccinated' GROUP BY campaign_id, city, day)
SELECT v.campaign_id, v.city, v.day, v.vaccinated, c.daily_capacity, v.vaccinated - c.daily_capacity AS excess
FROM v JOIN c USING (campaign_id) WHERE v.vaccinated > c.daily_capacity
"""

VACCINATION_COVERAGE_SQL = """
WITH r AS (SELECT DISTINCT city, emp_id FROM employees WHERE city IS NOT NULL),
v AS (SELECT DISTINCT emp_id FROM checkins WHERE status = 'vaccinated')
SELECT r.city, count(*) AS roster, count(v.emp_id) AS vaccinated, count(v.emp_id) / count(*) AS coverage
FROM r LEFT JOIN v USING (emp_id) GROUP BY r.city
"""

GLOBAL_ROW_INDEX_SQL = """
SELECT *, row_number() OVER (ORDER BY event_time, checkin_id) AS row_idx FROM checkins
"""

GROUP_ROW_INDEX_SQL = """
SELECT checkin_id, city, event_time, row_number() OVER (PARTITION BY city ORDER BY event_time, checkin_id) AS row_in_city
FROM checkins
"""

BATCH_NUMBER_SQL = """
SELECT checkin_id, city, row_in_city, (row_in_city - 1) // 100 + 1 AS batch FROM (
  SELECT checkin_id, city, row_number() OVER (PARTITION BY city ORDER BY event_time, checkin_id) AS row_in_city
  FROM checkins)
"""

BATCH_TO_DATE_SQL = """
SELECT checkin_id, city, row_in_city, batch,
       strftime(DATE '2021-08-25' + CAST(batch - 1 AS INTEGER), '%d/%m/%Y') AS slot_text FROM (
  SELECT checkin_id, city, row_in_city, (row_in_city - 1) // 100 + 1 AS batch FROM (
    SELECT checkin_id, city, row_number() OVER (PARTITION BY city ORDER BY event_time, checkin_id) AS row_in_city
    FROM checkins))
"""

HOME_CITY_AT_VACCINATION_SQL = """
WITH v AS (SELECT DISTINCT ON (checkin_id) checkin_id, emp_id, event_time, city AS site_city FROM checkins WHERE status = 'vaccinated'),
c AS (
  SELECT v.checkin_id, arg_max({'op': op, 'city': r.city}, (changed_at, change_id)) AS change
  FROM v JOIN roster_changes r ON v.emp_id = r.emp_id AND changed_at <= event_time GROUP BY v.checkin_id),
e AS (SELECT emp_id, min(city) AS city FROM employees GROUP BY emp_id HAVING count(DISTINCT city) = 1)
SELECT v.*, CASE WHEN change IS NULL THEN e.city WHEN change.op <> 'delete' THEN change.city END AS home_city,
       CASE WHEN change.op = 'delete' THEN 'left' WHEN change IS NOT NULL THEN 'change'
            WHEN e.city IS NOT NULL THEN 'roster' ELSE 'unclear' END AS basis
FROM v LEFT JOIN c USING (checkin_id) LEFT JOIN e USING (emp_id)
"""
