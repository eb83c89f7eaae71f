"""The roster as a Parquet table that batches of changes are merged into.

The rows that the table starts with are written once. Changes lie beside them, one row for each
changed employee, dealt to buckets by employee id. A merge reads only the buckets that its
changes touch and writes them anew, beside the old ones, so it costs no more than the changes do,
however large the roster is. A small list of where each part now lies is written last. Readers
follow the newest complete list, so a stop in mid-write leaves the table as it was.

Each changed employee keeps the time and id of the change applied last, deleted ones too. Only a
newer change replaces it, so redelivered and late messages are harmless and merging the same
batch twice changes nothing.

Folders named in no list that is still needed can be deleted while no job uses the table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotplan.plans.roster import apply_changes, latest_changes
from slotplan.sources.tables import CURRENT_ROSTER_COLUMNS, ROSTER_TEXT_COLUMNS, complete_folders

DEFAULT_BUCKETS = 16

START = -1  # stands for the bucket in the place of the rows that the table started with

_START_SCHEMA = T.StructType([T.StructField("emp_id", T.LongType(), False)]
                             + [T.StructField(c, T.StringType(), True) for c in ROSTER_TEXT_COLUMNS])
_CHANGES_SCHEMA = T.StructType(
    [*_START_SCHEMA.fields, T.StructField("op", T.StringType(), True), T.StructField("changed_at", T.TimestampType(), True),
     T.StructField("change_id", T.LongType(), True), T.StructField("bucket", T.IntegerType(), True)])
_PLACES = "bucket int, written string, buckets int"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


class RosterTable:
    """A roster table at ``path`` that change feeds are merged into, by one job at a time."""

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        places = self._places()
        stored = places[0].buckets if places else None
        if stored is not None and buckets is not None and int(buckets) != stored:
            raise ValueError(f"table at {self.path} has {stored} buckets, not {buckets}")
        # New tables get as many buckets as the session has shuffle partitions, which
        # whoever runs the job sizes for the data; the count is stored with the table.
        configured = int(spark.conf.get("spark.sql.shuffle.partitions", str(DEFAULT_BUCKETS)))
        self.buckets = stored or int(buckets or max(configured, 1))

    def _places(self) -> list:
        """Where each part lies now: the starting rows and each bucket that has ever held changes."""
        lists = complete_folders(self.spark, f"{self.path}/places")
        return self.spark.read.schema(_PLACES).parquet(lists[-1]).collect() if lists else []

    def exists(self) -> bool:
        return bool(complete_folders(self.spark, f"{self.path}/places"))

    def _start(self, places: list) -> DataFrame:
        """The rows that the table started with."""
        folders = [f"{self.path}/start/{place.written}" for place in places if place.bucket == START]
        return self.spark.read.schema(_START_SCHEMA).parquet(*folders) if folders else self.spark.createDataFrame([], _START_SCHEMA)

    def _changes(self, places: list) -> DataFrame:
        """The change applied last to each changed employee, from the buckets in ``places``."""
        folders = [f"{self.path}/changes/written={place.written}/bucket={place.bucket}" for place in places
                   if place.written and place.bucket != START]
        if not folders:
            return self.spark.createDataFrame([], _CHANGES_SCHEMA).drop("bucket")
        return (self.spark.read.schema(_CHANGES_SCHEMA).option("basePath", f"{self.path}/changes").parquet(*folders)
                .select(*_CHANGES_SCHEMA.fieldNames()).drop("bucket"))

    def _switch(self, places: list[tuple]) -> None:
        """Make ``places`` (bucket, folder) the table."""
        number = len(complete_folders(self.spark, f"{self.path}/places"))
        (self.spark.createDataFrame([(*place, self.buckets) for place in places], _PLACES).coalesce(1)
         .write.parquet(f"{self.path}/places/{number:012d}-{uuid.uuid4().hex}"))

    def seed(self, roster: DataFrame) -> "RosterTable":
        """Replace the table with ``roster`` (emp_id and the twelve text columns)."""
        written = uuid.uuid4().hex
        roster.select(*CURRENT_ROSTER_COLUMNS).write.parquet(f"{self.path}/start/{written}")
        self._switch([(START, written)])
        return self

    def current(self) -> DataFrame:
        """The roster as it stands: emp_id and the twelve text columns."""
        places = self._places()
        return apply_changes(self._start(places), self._changes(places))

    def merge(self, changes: DataFrame) -> None:
        """Merge a batch of change messages (roster_changes columns) into the table."""
        bucket = F.pmod(F.xxhash64("emp_id"), F.lit(self.buckets)).cast("int")
        # At most one value per bucket.
        touched = {row.bucket for row in changes.select(bucket.alias("bucket")).distinct().collect()}
        if not touched:
            return
        places = self._places()
        applied = self._changes([place for place in places if place.bucket in touched])
        written = uuid.uuid4().hex
        (latest_changes(changes.select(*applied.columns).unionByName(applied)).withColumn("bucket", bucket)
         .repartition("bucket").write.partitionBy("bucket").parquet(f"{self.path}/changes/written={written}"))
        self._switch([(place.bucket, place.written) for place in places if place.written and place.bucket not in touched]
                     + [(number, written) for number in touched])
