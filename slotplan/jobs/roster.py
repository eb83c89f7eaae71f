"""Roster jobs over the tables folder: cleaning, audits, upserts and approximate profiles.

Jobs that produce tables write them under a fresh folder in the shared work area and
return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotplan.operators.sketches import heavy_hitters
from slotplan.plans import people, reports, roster
from slotplan.session import run_dir
from slotplan.sources import tables
from slotplan.sources.roster_table import RosterTable
from slotplan.sources.roster_versions import RosterVersions

START = "2021-08-25"
CAPACITY = 100


def roster_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Roster rows with exact repeats removed."""
    return roster.dedup(tables.employees(spark, root))


def roster_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Employee ids with two or more differing versions of their record."""
    return roster.conflicts(tables.employees(spark, root))


def ingest_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows, rows without a city, employees and repeats per export file."""
    return roster.ingest_audit(tables.employees(spark, root))


def unknown_cities(spark: SparkSession, root: str) -> DataFrame:
    """Roster places missing from the city directory, with their row counts."""
    return roster.unknown_places(tables.employees(spark, root), tables.cities(spark, root))


def city_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """City spellings that differ from another only in case or surrounding spaces."""
    return roster.city_variants(tables.employees(spark, root))


def shared_emails(spark: SparkSession, root: str) -> DataFrame:
    """Email addresses used by more than one employee id."""
    return roster.shared_emails(tables.employees(spark, root))


def approx_distinct_emails(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct emails per city."""
    return roster.approx_distinct_emails(tables.employees(spark, root))


def approx_top_cities(spark: SparkSession, root: str) -> DataFrame:
    """Cities holding at least 1% of roster rows, with approximate counts, in one pass."""
    return heavy_hitters(tables.employees(spark, root), "city", 0.01, 0.001)


def write_validation(employees: DataFrame, out: str) -> DataFrame:
    """Write rows breaking a shape rule, with their reasons, as a quarantine table."""
    roster.rule_violations(employees).write.mode("overwrite").parquet(out)
    return employees.sparkSession.read.parquet(out)


def roster_validation(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking the export's shape rules, with the rules they break (written as a quarantine)."""
    return write_validation(tables.employees(spark, root), f"{run_dir(spark, 'roster_validation')}/quarantine")


def ingest(employees: DataFrame, out: str) -> DataFrame:
    """Load roster rows into ``out/roster`` and rows without a usable city into
    ``out/quarantine`` (reason 'no_city'). Both are replaced on a rerun."""
    spark = employees.sparkSession
    typed = employees.select(*[F.col(f.name).cast(f.dataType) for f in tables.EMPLOYEES_SCHEMA.fields])
    kept, quarantined = roster.split_usable(typed)
    kept.write.mode("overwrite").parquet(f"{out}/roster")
    quarantined.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.schema(tables.EMPLOYEES_SCHEMA).parquet(f"{out}/roster")


def roster_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Clean roster table (rows with a usable city) from the raw exports."""
    raw = spark.read.schema(tables.EMPLOYEES_SCHEMA).parquet(tables.table_path(root, "employees"))
    return ingest(raw, run_dir(spark, "roster_ingest"))


def roster_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The roster after merging the whole change feed into a roster table in place."""
    table = RosterTable(spark, f"{run_dir(spark, 'roster_upsert')}/roster")
    table.seed(tables.employees(spark, root))
    table.merge(tables.roster_changes(spark, root))
    return table.current()


def people_with_several_ids(spark: SparkSession, root: str) -> DataFrame:
    """Employee ids that belong to one person, found despite typing errors."""
    return people.people_with_several_ids(tables.employees(spark, root))


def roster_versions(spark: SparkSession, root: str) -> DataFrame:
    """Head count of every city in every monthly version of the roster."""
    versions = RosterVersions(spark, f"{run_dir(spark, 'roster_versions')}/roster")
    versions.start(tables.employees(spark, root))
    versions.add_months(tables.roster_changes(spark, root))
    return versions.populations()


def current_roster_serial_report(spark: SparkSession, root: str) -> DataFrame:
    """Serial report re-planned on the roster after the change feed is applied."""
    current = roster.upsert(tables.employees(spark, root), tables.roster_changes(spark, root))
    return reports.serial_report(current, "city", START, CAPACITY)


ROSTER_DEDUP_SQL = "SELECT DISTINCT * FROM employees"

ROSTER_CONFLICTS_SQL = """
WITH v AS (
  SELECT emp_id, city, count(*) AS n FROM employees
  GROUP BY emp_id, first_name, last_name, company_name, address, city, county, state, zip, phone1, phone2, email, web)
SELECT emp_id, count(*) AS versions, sum(n) AS rows, count(DISTINCT city) AS cities
FROM v GROUP BY emp_id HAVING count(*) >= 2
"""

INGEST_AUDIT_SQL = """
SELECT source_file, count(*) AS rows,
       count(*) FILTER (WHERE city IS NULL OR trim(city) = '') AS no_city,
       count(DISTINCT emp_id) AS employees,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM employees e2 WHERE e2.source_file = e.source_file)) AS repeats
FROM employees e GROUP BY source_file
"""

UNKNOWN_CITIES_SQL = """
SELECT e.city, e.state, count(*) AS rows FROM employees e
WHERE NOT EXISTS (SELECT 1 FROM cities c WHERE c.city = e.city AND c.state = e.state)
GROUP BY e.city, e.state
"""

CITY_NAME_VARIANTS_SQL = """
WITH k AS (
  SELECT nullif(lower(trim(city)), '') AS city_key, city FROM employees),
raw AS (SELECT city_key, city, count(*) AS rows FROM k WHERE city_key IS NOT NULL GROUP BY city_key, city)
SELECT city_key, city, rows FROM raw
WHERE city_key IN (SELECT city_key FROM raw GROUP BY city_key HAVING count(*) >= 2)
"""

SHARED_EMAILS_SQL = """
SELECT lower(trim(email)) AS email_key, count(DISTINCT emp_id) AS ids, count(*) AS rows
FROM employees WHERE email IS NOT NULL GROUP BY email_key HAVING count(DISTINCT emp_id) >= 2
"""

ROSTER_VALIDATION_SQL = """
SELECT * FROM (
  SELECT *, list_filter([
      CASE WHEN city IS NULL OR trim(city) = '' THEN 'no_city' END,
      CASE WHEN zip IS NULL OR NOT regexp_full_match(zip, '[0-9]{5}') THEN 'bad_zip' END,
      CASE WHEN phone1 IS NULL OR NOT regexp_full_match(phone1, '[0-9]{3}-[0-9]{3}-[0-9]{4}') THEN 'bad_phone' END],
    lambda x: x IS NOT NULL) AS reasons
  FROM employees) WHERE len(reasons) > 0
"""

ROSTER_INGEST_SQL = "SELECT * FROM employees WHERE city IS NOT NULL AND trim(city) <> ''"

_DECIDING = """
WITH c AS (SELECT DISTINCT * FROM roster_changes),
d AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY changed_at DESC, change_id DESC) = 1),
cur AS (
  SELECT emp_id, first_name, last_name, company_name, address, city, county, state, zip, phone1, phone2, email, web
  FROM employees WHERE emp_id NOT IN (SELECT emp_id FROM d)
  UNION ALL
  SELECT emp_id, first_name, last_name, company_name, address, city, county, state, zip, phone1, phone2, email, web
  FROM d WHERE op <> 'delete')
"""

ROSTER_UPSERT_SQL = _DECIDING + "SELECT * FROM cur\n"

# In each version, an employee's last change up to its month decides.
ROSTER_VERSIONS_SQL = """
WITH c AS (SELECT DISTINCT *, CAST(date_trunc('month', timezone('UTC', changed_at)) AS DATE) AS month FROM roster_changes),
v AS (SELECT month, row_number() OVER (ORDER BY month) AS version FROM (SELECT DISTINCT month FROM c)
      UNION ALL SELECT NULL, 0),
d AS (SELECT v.version, c.emp_id, c.op, c.city FROM v JOIN c ON c.month <= v.month
      QUALIFY row_number() OVER (PARTITION BY v.version, c.emp_id ORDER BY changed_at DESC, change_id DESC) = 1),
r AS (SELECT version, city FROM d WHERE op <> 'delete'
      UNION ALL
      SELECT v.version, e.city FROM v CROSS JOIN employees e
      WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.version = v.version AND d.emp_id = e.emp_id))
SELECT version, month, city, count(*) AS population FROM r JOIN v USING (version) GROUP BY ALL
"""

CURRENT_ROSTER_SERIAL_REPORT_SQL = _DECIDING + """,
dens AS (SELECT city, rank() OVER (ORDER BY count(*) DESC) AS sequence FROM cur GROUP BY city),
slots AS (
  SELECT cur.city, DATE '2021-08-25' + CAST((row_number() OVER (ORDER BY d2.sequence, cur.city, cur.emp_id) - 1) // 100 AS INTEGER) AS slot_day
  FROM cur JOIN dens d2 ON cur.city = d2.city)
SELECT city, min(slot_day) AS first_day, max(slot_day) AS last_day,
       date_diff('day', min(slot_day), max(slot_day)) AS span_days,
       CASE WHEN date_diff('day', min(slot_day), max(slot_day)) = 0 THEN '0 seconds'
            ELSE CAST(24 * date_diff('day', min(slot_day), max(slot_day)) AS VARCHAR) || ' hours' END AS time_taken
FROM slots GROUP BY city
"""
