"""The roster with all its monthly versions, each readable for good.

Version 0 holds the rows the roster started with. Every later version adds one month of change
messages, and nothing written is ever changed. A version is therefore stored in the size of its
changes, and its rows follow from the latest change of each employee up to it. Each write goes
to a folder of its own that counts once Spark has marked it as complete, so a stop in mid-write
leaves all earlier versions as they were.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotplan.functions.dates import utc_day
from slotplan.plans.roster import apply_changes, latest_changes
from slotplan.sources.tables import CURRENT_ROSTER_COLUMNS, ROSTER_CHANGES_SCHEMA, ROSTER_TEXT_COLUMNS, complete_folders

_START_SCHEMA = T.StructType([T.StructField("emp_id", T.LongType())] + [T.StructField(c, T.StringType()) for c in ROSTER_TEXT_COLUMNS])
_CHANGES_SCHEMA = T.StructType([*ROSTER_CHANGES_SCHEMA.fields, T.StructField("month", T.DateType()), T.StructField("version", T.LongType())])


class RosterVersions:
    """The versions stored at ``path``. One job at a time may write to them."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _write(self, rows: DataFrame, part: str) -> None:
        rows.write.parquet(f"{self.path}/{part}/{uuid.uuid4().hex}")

    def _start(self) -> DataFrame:
        return self.spark.read.schema(_START_SCHEMA).parquet(*complete_folders(self.spark, f"{self.path}/start"))

    def _changes(self) -> DataFrame:
        folders = complete_folders(self.spark, f"{self.path}/changes")
        return self.spark.read.schema(_CHANGES_SCHEMA).parquet(*folders) if folders else self.spark.createDataFrame([], _CHANGES_SCHEMA)

    def start(self, roster: DataFrame) -> None:
        """Store ``roster`` as version 0, unless there is one already."""
        if not complete_folders(self.spark, f"{self.path}/start"):
            self._write(roster.select(*CURRENT_ROSTER_COLUMNS), "start")

    def add_months(self, changes: DataFrame) -> None:
        """Add a version for each month (UTC, by ``changed_at``) after the last stored one.

        Messages already stored change nothing. One that arrives after its month was stored joins
        the next version made, where it counts only if no newer change of the employee does.
        """
        stored = self._changes()
        last = stored.agg(F.max("month").alias("month"), F.max("version").alias("version")).first()
        fresh = (changes.select(*ROSTER_CHANGES_SCHEMA.fieldNames()).withColumn("month", F.trunc(utc_day("changed_at"), "month").cast("date"))
                 .join(stored.select("change_id"), "change_id", "left_anti").dropDuplicates(["change_id"]))
        later = fresh.where(F.col("month") > F.lit(last.month)) if last.month else fresh
        # One value for each calendar month.
        months = [row.month for row in later.select("month").distinct().orderBy("month").collect()]
        if not months:
            return
        month = F.greatest("month", F.lit(months[0]))
        version = F.lit(last.version or 0) + F.array_position(F.array(*map(F.lit, months)), month)
        self._write(fresh.withColumns({"month": month, "version": version.cast("long")}), "changes")

    def read(self, version: int) -> DataFrame:
        """The roster as it stood in ``version``: emp_id and the twelve text columns."""
        return apply_changes(self._start(), latest_changes(self._changes().where(F.col("version") <= version)))

    def populations(self) -> DataFrame:
        """``version``, ``month``, ``city`` and ``population`` for each city with a row in a version.

        Each row of the roster counts from the version that brings it to the one that replaces it,
        so all versions are counted in one pass. A missing city is a group like any other.
        """
        changes = self._changes()
        by_version = Window.partitionBy("emp_id").orderBy("version")
        # A late message doesn't replace a newer one of an earlier version.
        deciding = (changes.groupBy("emp_id", "version").agg(F.max(F.struct("changed_at", "change_id", "op", "city")).alias("change"))
                    .withColumns({"change": F.max("change").over(by_version), "until": F.lead("version").over(by_version)}))
        replaced = changes.groupBy("emp_id").agg(F.min("version").alias("until"))
        spans = (deciding.where("change.op <> 'delete'").select(F.col("change.city").alias("city"), F.col("version").alias("since"), "until")
                 .unionByName(self._start().select("emp_id", "city").join(replaced, "emp_id", "left")
                              .select("city", F.lit(0).cast("long").alias("since"), "until")))
        steps = (spans.groupBy("city", "since", "until").agg(F.count("*").alias("rows"))
                 .select("city", F.explode(F.array(F.struct(F.col("since").alias("version"), F.col("rows").alias("more")),
                                                   F.struct(F.col("until").alias("version"), (-F.col("rows")).alias("more")))).alias("step"))
                 .where("step.version IS NOT NULL").groupBy("city", "step.version").agg(F.sum("step.more").alias("more")))
        versions = (changes.select("version", "month").distinct()
                    .unionByName(self.spark.createDataFrame([(0, None)], "version long, month date")))
        by_city = Window.partitionBy("city").orderBy("version")
        held = steps.select("city", "version", F.sum("more").over(by_city).alias("population"),
                            F.lead("version").over(by_city).alias("next")).where("population > 0")
        final = versions.agg(F.max("version").alias("final")).scalar()
        return (held.withColumn("version", F.explode(F.sequence("version", F.coalesce(F.col("next") - 1, final))))
                .join(versions, "version").select("version", "month", "city", "population"))
