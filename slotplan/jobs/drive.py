"""Drive planning over the roster tables: ranks, schedules and reports.

Each function takes a session and the folder holding the tables and returns a lazy
DataFrame. The defaults are the standard drive: 100 people a day from 2021-08-25,
one copy of the roster. SQL constants state the same results for DuckDB over the raw
tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotplan.functions.text import fold_key, row_hash63
from slotplan.operators import ranking
from slotplan.operators.joins import enrich_with_density
from slotplan.plans import reports, schedule
from slotplan.sources import tables

START = "2021-08-25"
CAPACITY = 100
LOTTERY_SEED = 20210825

SCHEDULE_COLUMNS = [*tables.ROSTER_COLUMNS, "population", "sequence", "slot_day"]


def density_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Head count and priority rank per exact city value, NULL city included."""
    return ranking.density(tables.employees(spark, root), "city")


def density_by_city_state(spark: SparkSession, root: str) -> DataFrame:
    """Head count and rank per (city, state) place; same-named cities stay apart."""
    return ranking.density(tables.employees(spark, root), ["city", "state"])


def normalized_density(spark: SparkSession, root: str) -> DataFrame:
    """Head count and rank after folding city spelling (trimmed, lower-cased, '' as NULL)."""
    emp = tables.employees(spark, root).select(fold_key("city").alias("city_key"))
    return ranking.density(emp, "city_key")


def population_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Cities grouped by equal head count with each tier's rank and queue offset."""
    pop = ranking.group_population(tables.employees(spark, root), "city")
    return (ranking.population_tiers(pop, ["city"]).where(F.col("cities") > 0)
            .select("population", "cities", "rows", "first_sequence", "offset"))


def drive_plan(spark: SparkSession, root: str) -> DataFrame:
    """Every roster row with its city's population and rank, in rank order.

    A random number ends the sort key, so that the sort can split even a city holding a
    third of the roster over many tasks.
    """
    employees = tables.employees(spark, root)
    ranked = enrich_with_density(employees, ranking.density(employees, "city"), "city")
    return (ranked.withColumn("_split", F.rand(0)).orderBy("sequence", "city", "_split")
            .select(*tables.ROSTER_COLUMNS, "population", "sequence"))


def serial_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Slot day of every roster row in one shared queue, 100 a day in total."""
    return schedule.serial_schedule(tables.employees(spark, root), "city", "emp_id", START, CAPACITY)


def serial_schedule_full_days(spark: SparkSession, root: str) -> DataFrame:
    """The serial schedule without the people of an unfilled last day."""
    return schedule.serial_schedule(tables.employees(spark, root), "city", "emp_id", START, CAPACITY,
                                    drop_partial_day=True)


def parallel_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Slot day of every roster row in its own city's queue, 100 a day per city."""
    return schedule.parallel_schedule(tables.employees(spark, root), "city", "emp_id", START, CAPACITY)


def lottery_serial_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Serial schedule with a seeded lottery deciding the order inside each city."""
    emp = tables.employees(spark, root)
    # The draw depends on the whole row; the queue itself needs only the key and the draw.
    drawn = emp.select("emp_id", "city", row_hash63(F.lit(LOTTERY_SEED), *emp.columns).alias("draw"))
    sched = schedule.serial_schedule(drawn, "city", "draw", START, CAPACITY)
    return sched.select("emp_id", "city", "slot_day")


def serial_report(spark: SparkSession, root: str) -> DataFrame:
    """First and last day, span and label per city under the serial drive."""
    return reports.serial_report(tables.employees(spark, root), "city", START, CAPACITY)


def serial_report_full_days(spark: SparkSession, root: str) -> DataFrame:
    """Serial report when the unfilled last day is left out."""
    return reports.serial_report(tables.employees(spark, root), "city", START, CAPACITY, drop_partial_day=True)


def serial_report_by_city_state(spark: SparkSession, root: str) -> DataFrame:
    """Serial report whose queue unit is the (city, state) place."""
    return reports.serial_report(tables.employees(spark, root), ["city", "state"], START, CAPACITY)


def parallel_report(spark: SparkSession, root: str) -> DataFrame:
    """First and last day, span and label per city under the parallel drive."""
    return reports.parallel_report(tables.employees(spark, root), "city", START, CAPACITY)


def daily_slot_usage(spark: SparkSession, root: str) -> DataFrame:
    """People and cities per day under the serial drive."""
    return reports.serial_daily_usage(tables.employees(spark, root), "city", START, CAPACITY)


def parallel_daily_load(spark: SparkSession, root: str) -> DataFrame:
    """People and active cities per day under the parallel drive."""
    return reports.parallel_daily_load(tables.employees(spark, root), "city", START, CAPACITY)


def plan_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Per city, the serial and parallel last days and the days saved."""
    return reports.plan_comparison(tables.employees(spark, root), "city", START, CAPACITY)


def capacity_for_deadline_serial(spark: SparkSession, root: str) -> DataFrame:
    """Smallest daily capacity that ends the serial drive by 2021-12-31."""
    return reports.capacity_for_deadline_serial(tables.employees(spark, root), "city", START, "2021-12-31")


def capacity_for_deadline_parallel(spark: SparkSession, root: str) -> DataFrame:
    """Smallest per-city capacity that ends every city's queue by 2021-09-07."""
    return reports.capacity_for_deadline_parallel(tables.employees(spark, root), "city", START, "2021-09-07")


# DuckDB statements of the same results over the raw tables (views named as the tables).

DENSITY_RANKING_SQL = """
SELECT city, count(*) AS population, rank() OVER (ORDER BY count(*) DESC) AS sequence
FROM employees GROUP BY city
"""

DRIVE_PLAN_SQL = """
WITH d AS (SELECT city, count(*) AS population, rank() OVER (ORDER BY count(*) DESC) AS sequence FROM employees GROUP BY city)
SELECT e.*, d.population, d.sequence FROM employees e JOIN d ON e.city = d.city
"""

DENSITY_BY_CITY_STATE_SQL = """
SELECT city, state, count(*) AS population, rank() OVER (ORDER BY count(*) DESC) AS sequence
FROM employees GROUP BY city, state
"""

NORMALIZED_DENSITY_SQL = """
WITH k AS (
  SELECT nullif(lower(regexp_replace(city, '^\\s+|\\s+$', '', 'g')), '') AS city_key FROM employees)
SELECT city_key, count(*) AS population, rank() OVER (ORDER BY count(*) DESC) AS sequence
FROM k GROUP BY city_key
"""

POPULATION_TIERS_SQL = """
WITH pop AS (SELECT city, count(*) AS population FROM employees GROUP BY city),
tiers AS (
  SELECT population, count(*) AS groups, count(city) AS cities FROM pop GROUP BY population)
SELECT * FROM (
  SELECT population, cities, cities * population AS rows,
         1 + coalesce(sum(groups) OVER (ORDER BY population DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS first_sequence,
         coalesce(sum(cities * population) OVER (ORDER BY population DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS "offset"
  FROM tiers) WHERE cities > 0
"""

_SERIAL_SLOTS = """
WITH dens AS (
  SELECT city, count(*) AS population, rank() OVER (ORDER BY count(*) DESC) AS sequence
  FROM employees GROUP BY city),
slots AS (
  SELECT e.*, d.population, d.sequence,
         row_number() OVER (ORDER BY d.sequence, e.city, e.emp_id,
           e.first_name NULLS FIRST, e.last_name NULLS FIRST, e.company_name NULLS FIRST, e.address NULLS FIRST, e.county NULLS FIRST, e.state NULLS FIRST,
           e.zip NULLS FIRST, e.phone1 NULLS FIRST, e.phone2 NULLS FIRST, e.email NULLS FIRST, e.web NULLS FIRST, e.source_file NULLS FIRST) AS p,
         count(*) OVER () AS n
  FROM employees e JOIN dens d ON e.city = d.city)
"""

SERIAL_REPORT_SQL = _SERIAL_SLOTS + """
SELECT city, min(slot_day) AS first_day, max(slot_day) AS last_day,
       date_diff('day', min(slot_day), max(slot_day)) AS span_days,
       CASE WHEN date_diff('day', min(slot_day), max(slot_day)) = 0 THEN '0 seconds'
            ELSE CAST(24 * date_diff('day', min(slot_day), max(slot_day)) AS VARCHAR) || ' hours' END AS time_taken
FROM (SELECT city, DATE '2021-08-25' + CAST((p - 1) // 100 AS INTEGER) AS slot_day FROM slots) GROUP BY city
"""

SERIAL_REPORT_FULL_DAYS_SQL = _SERIAL_SLOTS + """
SELECT city, min(slot_day) AS first_day, max(slot_day) AS last_day,
       date_diff('day', min(slot_day), max(slot_day)) AS span_days,
       CASE WHEN date_diff('day', min(slot_day), max(slot_day)) = 0 THEN '0 seconds'
            ELSE CAST(24 * date_diff('day', min(slot_day), max(slot_day)) AS VARCHAR) || ' hours' END AS time_taken
FROM (SELECT city, DATE '2021-08-25' + CAST((p - 1) // 100 AS INTEGER) AS slot_day FROM slots
      WHERE p <= (n // 100) * 100) GROUP BY city
"""

SERIAL_SCHEDULE_SQL = _SERIAL_SLOTS + """
SELECT emp_id, first_name, last_name, company_name, address, city, county, state, zip, phone1, phone2,
       email, web, source_file, population, sequence, DATE '2021-08-25' + CAST((p - 1) // 100 AS INTEGER) AS slot_day
FROM slots
"""

SERIAL_SCHEDULE_FULL_DAYS_SQL = SERIAL_SCHEDULE_SQL.rstrip() + "\nWHERE p <= (n // 100) * 100\n"

SERIAL_REPORT_BY_CITY_STATE_SQL = """
WITH dens AS (
  SELECT city, state, rank() OVER (ORDER BY count(*) DESC) AS sequence FROM employees GROUP BY city, state),
slots AS (
  SELECT e.city, e.state,
         DATE '2021-08-25' + CAST((row_number() OVER (ORDER BY d.sequence, e.city, e.state, e.emp_id) - 1) // 100 AS INTEGER) AS slot_day
  FROM employees e JOIN dens d ON e.city = d.city AND e.state = d.state)
SELECT city, state, min(slot_day) AS first_day, max(slot_day) AS last_day,
       date_diff('day', min(slot_day), max(slot_day)) AS span_days,
       CASE WHEN date_diff('day', min(slot_day), max(slot_day)) = 0 THEN '0 seconds'
            ELSE CAST(24 * date_diff('day', min(slot_day), max(slot_day)) AS VARCHAR) || ' hours' END AS time_taken
FROM slots GROUP BY city, state
"""

_PARALLEL_SLOTS = """
WITH dens AS (
  SELECT city, count(*) AS population, rank() OVER (ORDER BY count(*) DESC) AS sequence
  FROM employees GROUP BY city),
slots AS (
  SELECT e.*, d.population, d.sequence,
         DATE '2021-08-25' + CAST((row_number() OVER (PARTITION BY e.city ORDER BY e.emp_id,
           e.first_name NULLS FIRST, e.last_name NULLS FIRST, e.company_name NULLS FIRST, e.address NULLS FIRST, e.county NULLS FIRST, e.state NULLS FIRST,
           e.zip NULLS FIRST, e.phone1 NULLS FIRST, e.phone2 NULLS FIRST, e.email NULLS FIRST, e.web NULLS FIRST, e.source_file NULLS FIRST) - 1) // 100 AS INTEGER) AS slot_day
  FROM employees e JOIN dens d ON e.city = d.city)
"""

PARALLEL_SCHEDULE_SQL = _PARALLEL_SLOTS + """
SELECT emp_id, first_name, last_name, company_name, address, city, county, state, zip, phone1, phone2,
       email, web, source_file, population, sequence, slot_day
FROM slots
"""

PARALLEL_REPORT_SQL = _PARALLEL_SLOTS + """
SELECT city, min(slot_day) AS first_day, max(slot_day) AS last_day,
       date_diff('day', min(slot_day), max(slot_day)) AS span_days,
       CASE WHEN date_diff('day', min(slot_day), max(slot_day)) = 0 THEN '0 seconds'
            ELSE CAST(24 * date_diff('day', min(slot_day), max(slot_day)) AS VARCHAR) || ' hours' END AS time_taken
FROM slots GROUP BY city
"""

DAILY_SLOT_USAGE_SQL = _SERIAL_SLOTS + """
SELECT slot_day, count(*) AS people, count(DISTINCT city) AS cities
FROM (SELECT city, DATE '2021-08-25' + CAST((p - 1) // 100 AS INTEGER) AS slot_day FROM slots) GROUP BY slot_day
"""

PARALLEL_DAILY_LOAD_SQL = _PARALLEL_SLOTS + """
SELECT slot_day, count(*) AS people, count(DISTINCT city) AS cities FROM slots GROUP BY slot_day
"""

PLAN_COMPARISON_SQL = """
WITH dens AS (
  SELECT city, rank() OVER (ORDER BY count(*) DESC) AS sequence FROM employees GROUP BY city),
s AS (
  SELECT e.city, DATE '2021-08-25' + CAST((row_number() OVER (ORDER BY d.sequence, e.city, e.emp_id) - 1) // 100 AS INTEGER) AS slot_day
  FROM employees e JOIN dens d ON e.city = d.city),
p AS (
  SELECT city, DATE '2021-08-25' + CAST((row_number() OVER (PARTITION BY city ORDER BY emp_id) - 1) // 100 AS INTEGER) AS slot_day
  FROM employees WHERE city IS NOT NULL),
sl AS (SELECT city, max(slot_day) AS serial_last FROM s GROUP BY city),
pl AS (SELECT city, max(slot_day) AS parallel_last FROM p GROUP BY city)
SELECT city, serial_last, parallel_last, date_diff('day', parallel_last, serial_last) AS days_saved
FROM sl JOIN pl USING (city)
"""

CAPACITY_FOR_DEADLINE_SERIAL_SQL = """
WITH n AS (SELECT count(*) AS n FROM employees WHERE city IS NOT NULL),
k AS (SELECT n, CASE WHEN n > 0 THEN (n - 1) // 129 + 1 ELSE 1 END AS capacity FROM n)
SELECT capacity, CASE WHEN n > 0 THEN DATE '2021-08-25' + CAST((n - 1) // capacity AS INTEGER) END AS last_day FROM k
"""

CAPACITY_FOR_DEADLINE_PARALLEL_SQL = """
WITH pop AS (SELECT city, count(*) AS p FROM employees WHERE city IS NOT NULL GROUP BY city),
k AS (SELECT (max(p) - 1) // 14 + 1 AS capacity FROM pop),
ends AS (SELECT pop.city, (p - 1) // capacity AS d FROM pop, k)
SELECT k.capacity, DATE '2021-08-25' + CAST(max(d) AS INTEGER) AS last_day,
       count(*) FILTER (WHERE d = (SELECT max(d) FROM ends)) AS bottleneck
FROM ends, k GROUP BY k.capacity
"""


def serial_report_normalized(spark: SparkSession, root: str) -> DataFrame:
    """Serial report whose queue unit is the cleaned city key (trimmed, case-folded, '' as
    missing), so spelling variants of one city are planned together."""
    emp = tables.employees(spark, root).select("emp_id", fold_key("city").alias("city_key"))
    return reports.serial_report(emp, "city_key", START, CAPACITY)


SERIAL_REPORT_NORMALIZED_SQL = """
WITH e AS (SELECT emp_id, nullif(lower(regexp_replace(city, '^\\s+|\\s+$', '', 'g')), '') AS city_key FROM employees),
dens AS (SELECT city_key, rank() OVER (ORDER BY count(*) DESC) AS sequence FROM e GROUP BY city_key),
slots AS (
  SELECT e.city_key, DATE '2021-08-25' + CAST((row_number() OVER (ORDER BY d.sequence, e.city_key, e.emp_id) - 1) // 100 AS INTEGER) AS slot_day
  FROM e JOIN dens d ON e.city_key = d.city_key)
SELECT city_key, min(slot_day) AS first_day, max(slot_day) AS last_day,
       date_diff('day', min(slot_day), max(slot_day)) AS span_days,
       CASE WHEN date_diff('day', min(slot_day), max(slot_day)) = 0 THEN '0 seconds'
            ELSE CAST(24 * date_diff('day', min(slot_day), max(slot_day)) AS VARCHAR) || ' hours' END AS time_taken
FROM slots GROUP BY city_key
"""
