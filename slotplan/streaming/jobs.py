"""Streaming jobs of the drive.

Sources are folders of files that keep receiving new files (roster exports, check-in
and change-message drops), read with declared schemas. Each job runs until the files
present are processed (``availableNow``) or forever, and can be stopped and restarted
from its checkpoint folder without losing or double-counting anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from slotplan.functions.dates import utc_day
from slotplan.sources.roster_table import RosterTable
from slotplan.sources.tables import CHECKINS_SCHEMA, EMPLOYEES_SCHEMA, ROSTER_CHANGES_SCHEMA
from slotplan.streaming.sinks import append_new, replace_table, upsert_by_key

LATENESS = "14 days"


def _source(spark: SparkSession, folder: str, schema, files_per_batch: int | None, fmt: str = "parquet") -> DataFrame:
    reader = spark.readStream.schema(schema).format(fmt)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(folder)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def population_stream(spark: SparkSession, source: str, result: str, checkpoint: str,
                      files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep rows per exact city value (NULL included) current in ``result`` as roster
    export files arrive in ``source``. The counts live in the checkpointed state store;
    each micro-batch rewrites the (one row per city) result table."""
    counts = _source(spark, source, EMPLOYEES_SCHEMA, files_per_batch).groupBy("city").agg(
        F.count(F.lit(1)).alias("population"))
    writer = counts.writeStream.outputMode("complete").foreachBatch(lambda df, _: replace_table(df, result))
    return _start(writer, checkpoint, available_now)


def checkin_counts_stream(spark: SparkSession, source: str, result: str, checkpoint: str,
                          files_per_batch: int | None = None, available_now: bool = True,
                          lateness: str = LATENESS) -> StreamingQuery:
    """Vaccinations per (city, UTC day) from check-in messages arriving up to ``lateness``
    late. Redeliveries are dropped by id while their event time is within the
    watermark; updated counts replace the stored ones, so a replayed batch changes
    nothing."""
    msgs = _source(spark, source, CHECKINS_SCHEMA, files_per_batch).withWatermark("event_time", lateness)
    distinct = msgs.dropDuplicates(["checkin_id", "event_time"])
    vaccinated = distinct.where(F.col("status") == "vaccinated")
    counts = (vaccinated.groupBy("city", F.window("event_time", "1 day").alias("w"))
              .agg(F.count(F.lit(1)).alias("vaccinated"))
              .select("city", utc_day(F.col("w.start")).alias("day"), "vaccinated"))
    # The result is partitioned by month: a batch of messages up to two weeks late
    # rewrites at most a couple of partitions.
    counts = counts.withColumn("month", F.trunc("day", "month"))
    writer = counts.writeStream.outputMode("update").foreachBatch(
        lambda df, _: upsert_by_key(df, result, ["city", "day"], "month"))
    return _start(writer, checkpoint, available_now)


def checkin_ingest_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                          files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep a table of distinct check-ins, partitioned by UTC event day, from a stream of
    message files. A message is written once whatever its lateness: each batch appends
    only ids not yet present in the event days it touches."""
    msgs = _source(spark, source, CHECKINS_SCHEMA, files_per_batch).withColumn("event_day", utc_day("event_time"))
    writer = msgs.writeStream.foreachBatch(lambda df, _: append_new(df, table, "checkin_id", "event_day"))
    return _start(writer, checkpoint, available_now)


def roster_upsert_stream(spark: SparkSession, source: str, roster: RosterTable, checkpoint: str,
                         files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Merge change messages into ``roster`` as they arrive; a change older than one
    already applied to the same employee is ignored, and replays change nothing."""
    changes = _source(spark, source, ROSTER_CHANGES_SCHEMA, files_per_batch)
    writer = changes.writeStream.foreachBatch(lambda df, _: roster.merge(df))
    return _start(writer, checkpoint, available_now)


def read_checkin_table(spark: SparkSession, table: str) -> DataFrame:
    """The distinct check-ins written by ``checkin_ingest_stream``, in table column order."""
    schema = T.StructType([*CHECKINS_SCHEMA.fields, T.StructField("event_day", T.DateType(), True)])
    return spark.read.schema(schema).parquet(table).select(*CHECKINS_SCHEMA.fieldNames())
