"""Building blocks of a drive applied to the roster: counting, projection, replication,
ordering, SQL over named views, slot calendars and positional pairing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotplan.operators import ranking
from slotplan.operators.calendar import slot_calendar as build_calendar
from slotplan.operators.indexing import global_row_index
from slotplan.operators.joins import enrich_with_density as enrich
from slotplan.operators.joins import zip_by_position as zip_rows
from slotplan.operators.ordering import order_by_population, preview_rows as top_rows, shuffle_rows as draw
from slotplan.operators.replicate import append_copies as append, replicate_rows as replicate
from slotplan.operators.ranking import queue_groups
from slotplan.plans.reports import serial_report_from_groups
from slotplan.session import run_dir
from slotplan.sources import tables
from slotplan.sources.csv import read_csv, text_schema, with_text_columns, write_csv

START = "2021-08-25"
CAPACITY = 100
COPIES = 3
SEED = 7
PREVIEW = 20

# The density statement of the drive, run over the roster registered as a view. Rows
# are counted per city, then sizes are folded into tiers so the ranking window never
# sees more than the distinct sizes.
DENSITY_STATEMENT = """
WITH pop AS (SELECT city, count(*) AS population FROM sampleEmployee GROUP BY city),
tiers AS (
  SELECT population,
         1 + coalesce(sum(count(*)) OVER (ORDER BY population DESC
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS sequence
  FROM pop GROUP BY population)
SELECT pop.city, pop.population, CAST(tiers.sequence AS BIGINT) AS sequence
FROM pop JOIN tiers ON pop.population = tiers.population
"""


def row_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of roster rows, repeats and NULL cities included."""
    return tables.employees(spark, root).agg(F.count(F.lit(1)).alias("rows"))


def group_population(spark: SparkSession, root: str) -> DataFrame:
    """Roster rows per exact city value, NULL being one group."""
    return ranking.group_population(tables.employees(spark, root), "city")


def project_columns(spark: SparkSession, root: str) -> DataFrame:
    """Every roster column plus ``city_name``, without the ``source_file`` helper."""
    emp = tables.employees(spark, root)
    return emp.withColumn("city_name", F.col("city")).drop("source_file")


def enrich_with_density(spark: SparkSession, root: str) -> DataFrame:
    """Roster rows with their city's population and rank; NULL cities drop out."""
    emp = tables.employees(spark, root)
    joined = enrich(emp, ranking.density(emp, "city"), "city")
    return joined.select(*tables.ROSTER_COLUMNS, "population", "sequence")


def sql_over_views(spark: SparkSession, root: str) -> DataFrame:
    """The density statement in SQL over the roster registered as ``sampleEmployee``."""
    tables.employees(spark, root).createOrReplaceTempView("sampleEmployee")
    return spark.sql(DENSITY_STATEMENT)


def replicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Exactly three copies of every roster row, tagged 0..2."""
    return replicate(tables.employees(spark, root), COPIES)


def append_copies(spark: SparkSession, root: str) -> DataFrame:
    """The roster with three more copies appended, tagged 0..3."""
    return append(tables.employees(spark, root), COPIES)


def shuffle_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every roster row with its draw in a repeatable seeded lottery."""
    return draw(tables.employees(spark, root), SEED)


def order_rows(spark: SparkSession, root: str) -> DataFrame:
    """The density table numbered by population descending, then city."""
    ordered = order_by_population(ranking.density(tables.employees(spark, root), "city"))
    return ordered.select("position", "city", "population", "sequence")


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    """The 20 largest cities of the density ranking."""
    dens = ranking.density(tables.employees(spark, root), "city")
    return top_rows(dens, [F.desc("population"), F.asc_nulls_last("city")], PREVIEW)


def slot_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Full-day slot calendar sized by the roster: 100 slots a day from the start."""
    return build_calendar(tables.employees(spark, root), CAPACITY, START, full_days=True)


def zip_by_position(spark: SparkSession, root: str) -> DataFrame:
    """The n-th distinct employee id paired with the n-th slot of a full-day calendar."""
    ids = tables.employees(spark, root).select("emp_id").distinct()
    numbered = global_row_index(ids, ["emp_id"], out="row_idx")
    calendar = build_calendar(ids, CAPACITY, START, full_days=True)
    return zip_rows(numbered, calendar, "row_idx").select("emp_id", "row_idx", "slot_day")


def export_serial_report(employees: DataFrame, out: str, start=START, capacity: int = CAPACITY) -> DataFrame:
    """Write the serial report as one CSV folder in queue order with a 0-based ``idx``
    and return the file read back as text."""
    groups = queue_groups(employees, "city")
    report = serial_report_from_groups(groups, "city", start, capacity)
    ranked = report.join(groups.select("city", "sequence"), "city")
    numbered = global_row_index(ranked, ["sequence", "city"], out="_pos")
    rows = numbered.select((F.col("_pos") - 1).alias("idx"), "city", "first_day", "last_day", "span_days", "time_taken")
    write_csv(with_text_columns(rows.orderBy("idx")), out)
    return read_csv(employees.sparkSession, out, text_schema(rows.columns), keep_empty=True)


def csv_export(spark: SparkSession, root: str) -> DataFrame:
    """The serial report exported as CSV with a leading row index, read back as text."""
    return export_serial_report(tables.employees(spark, root), f"{run_dir(spark, 'csv_export')}/serial_report")


ROW_COUNT_SQL = "SELECT count(*) AS rows FROM employees"

GROUP_POPULATION_SQL = "SELECT city, count(*) AS population FROM employees GROUP BY city"

PROJECT_COLUMNS_SQL = """
SELECT emp_id, first_name, last_name, company_name, address, city, county, state, zip, phone1, phone2, email, web,
       city AS city_name FROM employees
"""

ENRICH_WITH_DENSITY_SQL = """
WITH d AS (SELECT city, count(*) AS population, rank() OVER (ORDER BY count(*) DESC) AS sequence FROM employees GROUP BY city)
SELECT e.*, d.population, d.sequence FROM employees e JOIN d ON e.city = d.city
"""

SQL_OVER_VIEWS_SQL = """
SELECT city, count(*) AS population, rank() OVER (ORDER BY count(*) DESC) AS sequence FROM employees GROUP BY city
"""

REPLICATE_ROWS_SQL = "SELECT e.*, t.copy_id FROM employees e, range(3) t(copy_id)"

APPEND_COPIES_SQL = "SELECT e.*, t.copy_id FROM employees e, range(4) t(copy_id)"

ORDER_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY population DESC, city ASC NULLS LAST) AS position, city, population, sequence
FROM (SELECT city, count(*) AS population, rank() OVER (ORDER BY count(*) DESC) AS sequence FROM employees GROUP BY city)
"""

PREVIEW_ROWS_SQL = """
SELECT city, population, sequence
FROM (SELECT city, count(*) AS population, rank() OVER (ORDER BY count(*) DESC) AS sequence FROM employees GROUP BY city)
ORDER BY population DESC, city ASC NULLS LAST LIMIT 20
"""

SLOT_CALENDAR_SQL = """
SELECT i + 1 AS row_idx, DATE '2021-08-25' + CAST(i // 100 AS INTEGER) AS slot_day
FROM range((SELECT (count(*) // 100) * 100 FROM employees)) t(i)
"""

ZIP_BY_POSITION_SQL = """
WITH ids AS (SELECT emp_id, row_number() OVER (ORDER BY emp_id) AS row_idx FROM (SELECT DISTINCT emp_id FROM employees))
SELECT emp_id, row_idx, DATE '2021-08-25' + CAST((row_idx - 1) // 100 AS INTEGER) AS slot_day
FROM ids WHERE row_idx <= ((SELECT count(*) FROM ids) // 100) * 100
"""

CSV_EXPORT_SQL = """
WITH dens AS (
  SELECT city, count(*) AS population, rank() OVER (ORDER BY count(*) DESC) AS sequence FROM employees GROUP BY city),
slots AS (
  SELECT e.city, d.sequence,
         DATE '2021-08-25' + CAST((row_number() OVER (ORDER BY d.sequence, e.city, e.emp_id) - 1) // 100 AS INTEGER) AS slot_day
  FROM employees e JOIN dens d ON e.city = d.city),
rep AS (
  SELECT city, min(sequence) AS sequence, min(slot_day) AS first_day, max(slot_day) AS last_day,
         date_diff('day', min(slot_day), max(slot_day)) AS span_days FROM slots GROUP BY city)
SELECT CAST(row_number() OVER (ORDER BY sequence, city) - 1 AS VARCHAR) AS idx, city,
       strftime(first_day, '%Y-%m-%d') AS first_day, strftime(last_day, '%Y-%m-%d') AS last_day,
       CAST(span_days AS VARCHAR) AS span_days,
       CASE WHEN span_days = 0 THEN '0 seconds' ELSE CAST(24 * span_days AS VARCHAR) || ' hours' END AS time_taken
FROM rep
"""
