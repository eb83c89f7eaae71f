"""Declared schemas of the drive's tables and readers for a folder of Parquet tables.

Every reader takes the folder as an argument; nothing here knows where data lives.
Schemas are declared rather than inferred so that a stream, a CSV export and a Parquet
table of the same data always agree on column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The twelve text columns of a roster record, in export order.
ROSTER_TEXT_COLUMNS = [
    "first_name", "last_name", "company_name", "address", "city", "county",
    "state", "zip", "phone1", "phone2", "email", "web",
]
ROSTER_COLUMNS = ["emp_id", *ROSTER_TEXT_COLUMNS, "source_file"]
CURRENT_ROSTER_COLUMNS = ["emp_id", *ROSTER_TEXT_COLUMNS]

EMPLOYEES_SCHEMA = T.StructType(
    [T.StructField("emp_id", T.LongType(), False)]
    + [T.StructField(c, T.StringType(), True) for c in ROSTER_TEXT_COLUMNS]
    + [T.StructField("source_file", T.StringType(), False)]
)

# Roster files as exported: every column text, nothing inferred.
ROSTER_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in ROSTER_COLUMNS])

ROSTER_CHANGES_SCHEMA = T.StructType(
    [T.StructField("change_id", T.LongType(), False),
     T.StructField("emp_id", T.LongType(), False),
     T.StructField("op", T.StringType(), False)]
    + [T.StructField(c, T.StringType(), True) for c in ROSTER_TEXT_COLUMNS]
    + [T.StructField("changed_at", T.TimestampType(), False),
       T.StructField("received_at", T.TimestampType(), False)]
)

CHECKINS_SCHEMA = T.StructType([
    T.StructField("checkin_id", T.LongType(), False),
    T.StructField("emp_id", T.LongType(), False),
    T.StructField("campaign_id", T.LongType(), False),
    T.StructField("city", T.StringType(), False),
    T.StructField("state", T.StringType(), False),
    T.StructField("site_code", T.StringType(), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("dose", T.IntegerType(), True),
    T.StructField("event_time", T.TimestampType(), False),
    T.StructField("received_at", T.TimestampType(), False),
])

CITIES_SCHEMA = T.StructType([
    T.StructField("city_id", T.LongType(), False),
    T.StructField("city", T.StringType(), False),
    T.StructField("county", T.StringType(), False),
    T.StructField("state", T.StringType(), False),
])

CAMPAIGNS_SCHEMA = T.StructType([
    T.StructField("campaign_id", T.LongType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("start_day", T.StringType(), False),
    T.StructField("daily_capacity", T.IntegerType(), True),
    T.StructField("copies", T.IntegerType(), False),
    T.StructField("mode", T.StringType(), False),
    T.StructField("drop_partial_day", T.BooleanType(), True),
    T.StructField("created_at", T.TimestampType(), False),
])

SITES_SCHEMA = T.StructType([
    T.StructField("site_id", T.LongType(), False),
    T.StructField("site_code", T.StringType(), False),
    T.StructField("city", T.StringType(), False),
    T.StructField("state", T.StringType(), False),
    T.StructField("daily_capacity", T.IntegerType(), True),
])

SITE_ASSIGNMENTS_SCHEMA = T.StructType([
    T.StructField("emp_id", T.LongType(), False),
    T.StructField("site_id", T.LongType(), True),
])

APPOINTMENTS_SCHEMA = T.StructType([
    T.StructField("appointment_id", T.LongType(), False),
    T.StructField("emp_id", T.LongType(), False),
    T.StructField("campaign_id", T.LongType(), False),
    T.StructField("site_id", T.LongType(), False),
    T.StructField("booked_at", T.TimestampType(), False),
    T.StructField("planned_day", T.DateType(), False),
    T.StructField("reminders", T.IntegerType(), True),
    T.StructField("channel", T.StringType(), True),
    T.StructField("checkin_id", T.LongType(), True),
])

SCHEMAS = {
    "employees": EMPLOYEES_SCHEMA,
    "roster_changes": ROSTER_CHANGES_SCHEMA,
    "checkins": CHECKINS_SCHEMA,
    "cities": CITIES_SCHEMA,
    "campaigns": CAMPAIGNS_SCHEMA,
    "sites": SITES_SCHEMA,
    "site_assignments": SITE_ASSIGNMENTS_SCHEMA,
    "appointments": APPOINTMENTS_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def complete_folders(spark: SparkSession, parent: str) -> list[str]:
    """Folders under ``parent``, by name, whose write Spark has marked as complete."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{parent}/*/_SUCCESS")
    marks = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(mark.getPath().getParent().toString() for mark in marks or [])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the Parquet folder ``root``.

    Known tables are read with their declared schema, in declared column order, so
    callers always see the same types; column pruning and filters still reach the
    Parquet scan.
    """
    schema = SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(table_path(root, name))
    return spark.read.schema(schema).parquet(table_path(root, name)).select(*schema.fieldNames())


def employees(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "employees")


def roster_changes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "roster_changes")


def checkins(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "checkins")


def cities(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cities")


def campaigns(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "campaigns")


def sites(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sites")


def site_assignments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "site_assignments")


def appointments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "appointments")
