"""Alerts for missed appointments, from streams of appointments and check-in messages.

The clock of the job is the latest arrival of a check-in message. An appointment is missed if no
check-in for its day has arrived ``GRACE_DAYS`` after that day. Then a timer fires, and one alert
is written. Timers and open appointments live in Spark's checkpointed state and alerts in its file
sink, so a restart neither repeats nor loses one. Employees share ``GROUPS`` timers, since calling
Python for each employee takes far longer than looking through the appointments of many at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from slotplan.functions.dates import utc_day
from slotplan.sources.tables import APPOINTMENTS_SCHEMA, CHECKINS_SCHEMA
from slotplan.streaming.jobs import _source, _start

GRACE_DAYS = 3
# How long a check-in waits for an appointment that the other stream delivers later.
KEPT_DAYS = 730
DAY = 86_400_000
# Spark leaves out rows older than its watermark. It trails the clock by this many days, so that
# none is left out, and timers are set as much earlier. Appointments never move the clock.
TRAIL_DAYS = 7300
NO_DAY = -(1 << 31)
# A checkpoint can only be used with the number of groups that it was made with.
GROUPS = 256

ALERTS = "appointment_id long, emp_id long, campaign_id long, site_id long, planned_day date, alert_time timestamp"
_FOUND = "appointment_id long, emp_id long, campaign_id long, site_id long, day int"
_STATE = "waiting binary, answered binary"
_VISIT = ["emp_id", "campaign_id", "day"]
_BOOKED = [*_VISIT, "appointment_id", "site_id"]


def _watch(_: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Open appointments and answered days of a group of employees; gives those now missed."""
    kept = state.get if state.exists else (b"", b"")
    waiting, answered = ([np.frombuffer(rows, np.int64).reshape(-1, len(names))] for rows, names in zip(kept, (_BOOKED, _VISIT), strict=True))
    for batch in batches:
        booked = batch["booked"].to_numpy(bool)
        waiting.append(batch.loc[booked, _BOOKED].to_numpy(np.int64))
        answered.append(batch.loc[~booked, _VISIT].to_numpy(np.int64))
    waiting, answered = np.unique(np.concatenate(waiting), axis=0), np.unique(np.concatenate(answered), axis=0)
    clock = state.getCurrentWatermarkMs() + TRAIL_DAYS * DAY if state.getCurrentWatermarkMs() > 0 else 0
    if len(waiting) and len(answered):
        visits = np.unique(np.concatenate([answered, waiting[:, :3]]), axis=0, return_inverse=True)[1].reshape(-1)
        waiting = waiting[~np.isin(visits[len(answered):], visits[:len(answered)])]
    due, forgotten = (waiting[:, 2] + GRACE_DAYS + 1) * DAY, (answered[:, 2] + KEPT_DAYS) * DAY
    missed, waiting, answered = waiting[due <= clock], waiting[due > clock], answered[forgotten > clock]
    if len(waiting) or len(answered):
        state.update((waiting.tobytes(), answered.tobytes()))
        next_time = int(np.concatenate([due[due > clock], forgotten[forgotten > clock]]).min())
        # A timer fires once the watermark is past it.
        state.setTimeoutTimestamp(max(next_time - TRAIL_DAYS * DAY - 1, state.getCurrentWatermarkMs() + 1, 1))
    elif state.exists:
        state.remove()
    if len(missed):
        yield pd.DataFrame(missed, columns=_BOOKED)[["appointment_id", "emp_id", "campaign_id", "site_id", "day"]].astype({"day": np.int32})


def _alert_time(day: Column) -> Column:
    return F.timestamp_seconds((F.unix_date(day) + GRACE_DAYS + 1).cast("long") * (DAY // 1000))


def missed_appointments(appointments: DataFrame, checkins: DataFrame) -> DataFrame:
    """Stream of appointments without a check-in ('vaccinated' or 'cancelled') on their day.

    Check-ins that arrive later than ``GRACE_DAYS`` after the day answer nothing and take no alert
    back. Redelivered ones change nothing.
    """
    booked = appointments.select("emp_id", "campaign_id", F.lit(True).alias("booked"), "appointment_id", "site_id", F.unix_date("planned_day").alias("day"),
                                 (F.col("booked_at") - F.expr(f"INTERVAL {TRAIL_DAYS // 2} DAYS")).alias("clock"))
    # Messages that answer nothing still move the clock. They are left out after that, by a filter
    # on the clock too, as Spark would move any other filter ahead of it.
    day = utc_day("event_time")
    answers = F.col("status").isin("vaccinated", "cancelled") & (F.col("received_at") < _alert_time(day))
    came = checkins.select("emp_id", "campaign_id", F.lit(False).alias("booked"), F.lit(0).cast("long").alias("appointment_id"),
                           F.lit(0).cast("long").alias("site_id"),
                           F.when(answers, F.unix_date(day)).otherwise(NO_DAY).alias("day"), F.col("received_at").alias("clock"))
    found = (booked.unionByName(came).withWatermark("clock", f"{TRAIL_DAYS} days").where((F.col("day") != NO_DAY) | (F.unix_micros("clock") == NO_DAY))
             .withColumn("group", F.pmod(F.xxhash64("emp_id"), F.lit(GROUPS))).groupBy("group")
             .applyInPandasWithState(_watch, _FOUND, _STATE, "append", GroupStateTimeout.EventTimeTimeout))
    return (found.withColumn("planned_day", F.date_from_unix_date("day")).drop("day")
            .withColumn("alert_time", _alert_time(F.col("planned_day"))))


def missed_appointments_stream(spark: SparkSession, appointments: str, checkins: str, result: str, checkpoint: str,
                               files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Write alerts to ``result`` while files of appointments (by ``booked_at``) and of check-in
    messages (by ``received_at``) arrive in their folders."""
    alerts = missed_appointments(_source(spark, appointments, APPOINTMENTS_SCHEMA, files_per_batch),
                                 _source(spark, checkins, CHECKINS_SCHEMA, files_per_batch))
    return _start(alerts.writeStream.format("parquet").option("path", result), checkpoint, available_now)


def read_alerts(spark: SparkSession, result: str) -> DataFrame:
    """The alerts written so far."""
    return spark.read.schema(ALERTS).parquet(result)
