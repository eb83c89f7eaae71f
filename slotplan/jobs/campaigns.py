"""Campaign jobs: parameter checks, date functions over planned starts, spans, and the
batch runner that plans every valid campaign over the roster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotplan.functions import dates
from slotplan.plans import campaigns as plans
from slotplan.session import ensure_checkpoint_dir, run_dir
from slotplan.sources import tables
from slotplan.sources.roster_table import _exists

# Day offsets reported for every valid start.
OFFSETS = (0, 1, 6, 365)


def parse_day(spark: SparkSession, root: str) -> DataFrame:
    """Each campaign's start text parsed as a day-first date (NULL when malformed)."""
    return tables.campaigns(spark, root).select("campaign_id", "start_day", dates.parse_day("start_day").alias("start_date"))


def offset_day(spark: SparkSession, root: str) -> DataFrame:
    """Each valid start moved by 0, 1, 6 and 365 calendar days."""
    starts = tables.campaigns(spark, root).select("campaign_id", dates.parse_day("start_day").alias("_d"))
    starts = starts.where(F.col("_d").isNotNull())
    n = F.explode(F.array(*[F.lit(i) for i in OFFSETS])).alias("n")
    return starts.select("campaign_id", "_d", n).select("campaign_id", "n", dates.offset_day("_d", "n").alias("day"))


def format_day(spark: SparkSession, root: str) -> DataFrame:
    """Each parsed start as dd/MM/yyyy text and as a midnight stamp text."""
    starts = tables.campaigns(spark, root).select("campaign_id", dates.parse_day("start_day").alias("_d"))
    return starts.select("campaign_id", dates.format_day("_d").alias("start_text"), dates.midnight_text("_d").alias("stamp_text"))


def campaign_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every campaign's parsed parameters, validity and the reason it is rejected."""
    return plans.validate_campaigns(tables.campaigns(spark, root))


def campaign_spans(spark: SparkSession, root: str) -> DataFrame:
    """First and last day, days and people of every valid campaign over the roster."""
    return plans.campaign_spans(tables.employees(spark, root), tables.campaigns(spark, root))


def run_campaigns(employees: DataFrame, campaigns: DataFrame, out: str) -> DataFrame:
    """Validate every campaign and write each valid one's report to its own folder.

    ``out/rejected`` lists rejected campaigns with their reason. Reports go to
    ``out/reports/campaign_id=<id>`` together with the parameters they were made from. On a
    restart, campaigns whose report is there with the same parameters are skipped; others are
    made anew and replace their own folder only. All reports are made by one plan. Returns the
    reports of all valid campaigns, read back.
    """
    spark = employees.sparkSession
    plans.validate_campaigns(campaigns).where(~F.col("valid")).write.mode("overwrite").parquet(f"{out}/rejected")
    valid = plans.valid_campaigns(campaigns).drop("valid", "reason")
    parameters = valid.columns
    schema = plans.campaign_reports(plans.roster_groups(employees.limit(0)), valid).schema
    stored = lambda: spark.read.schema(schema).parquet(f"{out}/reports").select(*schema.names)
    if _exists(spark, f"{out}/reports"):
        # Rows with all their parameters in common; copied so that the folder can be written to.
        ensure_checkpoint_dir(spark)
        todo = valid.join(stored().select(*parameters).distinct(), parameters, "left_anti").checkpoint()
    else:
        todo = valid
    (plans.campaign_reports(plans.roster_groups(employees), todo).repartition("campaign_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("campaign_id").parquet(f"{out}/reports"))
    return (stored().join(valid, parameters, "left_semi")
            .select("campaign_id", "city", "first_day", "last_day", "span_days", "time_taken"))


def plan_adherence(employees: DataFrame, campaigns: DataFrame, checkins: DataFrame) -> DataFrame:
    """Per valid campaign and city: the planned last day against the last day a
    vaccination for that campaign was recorded there, and the delay in days."""
    planned = plans.campaign_reports(plans.roster_groups(employees), plans.valid_campaigns(campaigns)).select(
        "campaign_id", "city", F.col("last_day").alias("planned_last"))
    vac = checkins.where(F.col("status") == "vaccinated").dropDuplicates(["checkin_id"])
    actual = vac.groupBy("campaign_id", "city").agg(F.max(dates.utc_day("event_time")).alias("actual_last"))
    joined = planned.join(actual, ["campaign_id", "city"], "left")
    return joined.withColumn("delay_days", dates.date_span("planned_last", "actual_last"))


def campaign_plan_adherence(spark: SparkSession, root: str) -> DataFrame:
    """Planned against recorded last vaccination day per campaign and city."""
    return plan_adherence(tables.employees(spark, root), tables.campaigns(spark, root), tables.checkins(spark, root))


def campaign_batch_run(spark: SparkSession, root: str) -> DataFrame:
    """Run every valid planned campaign over the roster; one report per campaign."""
    return run_campaigns(tables.employees(spark, root), tables.campaigns(spark, root), run_dir(spark, "campaign_batch_run"))


_START = r"""CASE WHEN regexp_full_match(start_day, '\s*[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\s*')
                THEN try_strptime(trim(start_day), '%d/%m/%Y')::DATE END"""

PARSE_DAY_SQL = f"SELECT campaign_id, start_day, {_START} AS start_date FROM campaigns"

OFFSET_DAY_SQL = f"""
SELECT campaign_id, n, CAST(start_date + n AS DATE) AS day
FROM (SELECT campaign_id, {_START} AS start_date FROM campaigns), (VALUES (0), (1), (6), (365)) t(n)
WHERE start_date IS NOT NULL
"""

FORMAT_DAY_SQL = f"""
SELECT campaign_id, strftime(start_date, '%d/%m/%Y') AS start_text, strftime(start_date, '%Y-%m-%d 00:00:00') AS stamp_text
FROM (SELECT campaign_id, {_START} AS start_date FROM campaigns)
"""

CAMPAIGN_VALIDATION_SQL = f"""
SELECT campaign_id, start_date, mode_key, reason IS NULL AS valid, reason FROM (
  SELECT campaign_id, start_date, mode_key,
    CASE WHEN start_date IS NULL THEN 'bad_start'
         WHEN daily_capacity IS NULL OR daily_capacity < 1 THEN 'bad_capacity'
         WHEN copies IS NULL OR copies < 1 THEN 'bad_copies'
         WHEN mode_key IS NULL OR mode_key NOT IN ('serial', 'parallel') THEN 'bad_mode' END AS reason
  FROM (SELECT *, {_START} AS start_date, lower(trim(mode)) AS mode_key FROM campaigns))
"""

_CAMPAIGN_SLOTS = f"""
WITH v AS (
  SELECT campaign_id, start_date, mode_key, daily_capacity AS k, copies,
         coalesce(drop_partial_day, false) AS drop_partial_day
  FROM (SELECT *, {_START} AS start_date, lower(trim(mode)) AS mode_key FROM campaigns)
  WHERE start_date IS NOT NULL AND daily_capacity >= 1 AND copies >= 1 AND mode_key IN ('serial', 'parallel')),
emp AS (
  SELECT v.campaign_id, e.city, e.emp_id, unnest(range(v.copies)) AS copy_id FROM employees e, v),
dens AS (
  SELECT campaign_id, city, rank() OVER (PARTITION BY campaign_id ORDER BY count(*) DESC) AS sequence
  FROM emp GROUP BY campaign_id, city),
ser AS (
  SELECT emp.campaign_id, emp.city,
         row_number() OVER (PARTITION BY emp.campaign_id ORDER BY d.sequence, emp.city, emp.emp_id, emp.copy_id) AS p,
         count(*) OVER (PARTITION BY emp.campaign_id) AS n
  FROM emp JOIN dens d ON emp.campaign_id = d.campaign_id AND emp.city = d.city),
par AS (
  SELECT campaign_id, city, row_number() OVER (PARTITION BY campaign_id, city ORDER BY emp_id, copy_id) AS p
  FROM emp WHERE city IS NOT NULL),
slots AS (
  SELECT ser.campaign_id, ser.city, v.start_date + CAST((p - 1) // v.k AS INTEGER) AS slot_day
  FROM ser JOIN v USING (campaign_id)
  WHERE v.mode_key = 'serial' AND (NOT v.drop_partial_day OR p <= (n // v.k) * v.k)
  UNION ALL
  SELECT par.campaign_id, par.city, v.start_date + CAST((p - 1) // v.k AS INTEGER) AS slot_day
  FROM par JOIN v USING (campaign_id) WHERE v.mode_key = 'parallel')
"""

CAMPAIGN_BATCH_RUN_SQL = _CAMPAIGN_SLOTS + """
SELECT campaign_id, city, min(slot_day) AS first_day, max(slot_day) AS last_day,
       date_diff('day', min(slot_day), max(slot_day)) AS span_days,
       CASE WHEN date_diff('day', min(slot_day), max(slot_day)) = 0 THEN '0 seconds'
            ELSE CAST(24 * date_diff('day', min(slot_day), max(slot_day)) AS VARCHAR) || ' hours' END AS time_taken
FROM slots GROUP BY campaign_id, city
"""

CAMPAIGN_SPANS_SQL = _CAMPAIGN_SLOTS + """
SELECT v.campaign_id, min(s.slot_day) AS first_day, max(s.slot_day) AS last_day,
       date_diff('day', min(s.slot_day), max(s.slot_day)) + 1 AS days, count(s.slot_day) AS people
FROM v LEFT JOIN slots s USING (campaign_id) GROUP BY v.campaign_id
"""

CAMPAIGN_PLAN_ADHERENCE_SQL = _CAMPAIGN_SLOTS + """,
planned AS (SELECT campaign_id, city, max(slot_day) AS planned_last FROM slots GROUP BY campaign_id, city),
actual AS (
  SELECT campaign_id, city, max(CAST(timezone('UTC', event_time) AS DATE)) AS actual_last
  FROM (SELECT DISTINCT ON (checkin_id) * FROM checkins) WHERE status = 'vaccinated' GROUP BY campaign_id, city)
SELECT p.campaign_id, p.city, p.planned_last, a.actual_last, date_diff('day', p.planned_last, a.actual_last) AS delay_days
FROM planned p LEFT JOIN actual a ON p.campaign_id = a.campaign_id AND p.city = a.city
"""
