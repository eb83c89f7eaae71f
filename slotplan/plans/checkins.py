"""Analyses of site check-ins recorded during drives.

Check-in messages can be redelivered; a redelivered message repeats the whole row, so
one row per ``checkin_id`` is kept before counting. That deduplication is an
aggregation with map-side combining, so a message delivered a million times costs one
entry per task, not a hot key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotplan.functions.dates import (
    as_date, batch_day, batch_number, date_span, format_day, int_div, span_label, utc_day,
)
from slotplan.functions.text import fold_key
from slotplan.operators.asof import asof_join
from slotplan.operators.indexing import global_row_index, group_row_index
from slotplan.operators.ranking import rank_desc

VACCINATED, NO_SHOW, CANCELLED = "vaccinated", "no_show", "cancelled"
MICROS_PER_SECOND = 1_000_000
DAY_MICROS = 86_400 * MICROS_PER_SECOND


def distinct_messages(checkins: DataFrame) -> DataFrame:
    """One row per check-in message (redeliveries dropped)."""
    return checkins.dropDuplicates(["checkin_id"])


def _delay_micros() -> F.Column:
    return F.unix_micros("received_at") - F.unix_micros("event_time")


def daily_counts(checkins: DataFrame) -> DataFrame:
    """Per (city, UTC day): vaccinated, no-show, cancelled and total messages."""
    msgs = distinct_messages(checkins).select("city", utc_day("event_time").alias("day"), "status")
    counts = msgs.groupBy("city", "day").agg(
        F.count_if(F.col("status") == VACCINATED).alias("vaccinated"),
        F.count_if(F.col("status") == NO_SHOW).alias("no_show"),
        F.count_if(F.col("status") == CANCELLED).alias("cancelled"))
    return counts.withColumn("total", F.col("vaccinated") + F.col("no_show") + F.col("cancelled"))


def no_show_rate(checkins: DataFrame) -> DataFrame:
    """Share of no-show messages per (campaign, city)."""
    msgs = distinct_messages(checkins)
    return (msgs.groupBy("campaign_id", "city")
            .agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("status") == NO_SHOW).alias("no_shows"))
            .withColumn("rate", F.col("no_shows") / F.col("total")))


def late_arrivals(checkins: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per city, messages that arrived more than ``late_after_hours`` after the event."""
    msgs = distinct_messages(checkins).withColumn("_delay", _delay_micros())
    late = msgs.where(F.col("_delay") > late_after_hours * 3600 * MICROS_PER_SECOND)
    return late.groupBy("city").agg(
        F.count(F.lit(1)).alias("late"),
        int_div(F.max("_delay"), MICROS_PER_SECOND).alias("max_delay_seconds"))


def dose_completion(checkins: DataFrame) -> DataFrame:
    """Employees with both doses, counted per city of their earliest second dose."""
    vac = checkins.where(F.col("status") == VACCINATED)
    per_emp = vac.groupBy("emp_id").agg(
        F.max(F.when(F.col("dose") == 1, True)).alias("_d1"),
        F.min(F.when(F.col("dose") == 2, F.struct("event_time", "checkin_id", "city"))).alias("_d2"))
    done = per_emp.where(F.col("_d1") & F.col("_d2").isNotNull())
    return done.groupBy(F.col("_d2.city").alias("city")).agg(F.count(F.lit(1)).alias("completed"))


def date_bounds(checkins: DataFrame) -> DataFrame:
    """Earliest and latest UTC check-in day per city."""
    return checkins.groupBy("city").agg(F.min(utc_day("event_time")).alias("first_day"),
                                        F.max(utc_day("event_time")).alias("last_day"))


def date_spans(checkins: DataFrame) -> DataFrame:
    """Days between each city's first and last check-in day, with the legacy label."""
    return (date_bounds(checkins).select("city", date_span("first_day", "last_day").alias("span_days"))
            .withColumn("time_taken", span_label("span_days")))


def site_daily_load(checkins: DataFrame) -> DataFrame:
    """Vaccinations and distinct vaccinated employees per (site, UTC day)."""
    vac = distinct_messages(checkins.where(F.col("status") == VACCINATED))
    vac = vac.select("site_code", utc_day("event_time").alias("day"), "emp_id")
    return vac.groupBy("site_code", "day").agg(F.count(F.lit(1)).alias("vaccinated"),
                                               F.countDistinct("emp_id").alias("employees"))


def rank_cities_by_vaccinations(checkins: DataFrame) -> DataFrame:
    """Cities ranked by vaccinated messages, largest first; ties share a rank."""
    vac = distinct_messages(checkins.where(F.col("status") == VACCINATED))
    counts = vac.groupBy("city").agg(F.count(F.lit(1)).alias("vaccinated"))
    return rank_desc(counts, "vaccinated", "rank").select("city", "vaccinated", "rank")


def over_capacity_days(checkins: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Days on which a city vaccinated more people for a parallel campaign than its capacity."""
    parallel = campaigns.where((fold_key("mode") == "parallel") & (F.col("daily_capacity") >= 1))
    parallel = parallel.select("campaign_id", "daily_capacity")
    vac = distinct_messages(checkins.where(F.col("status") == VACCINATED))
    per_day = (vac.groupBy("campaign_id", "city", utc_day("event_time").alias("day"))
               .agg(F.count(F.lit(1)).alias("vaccinated")))
    joined = per_day.join(parallel, "campaign_id")
    return (joined.where(F.col("vaccinated") > F.col("daily_capacity"))
            .withColumn("excess", F.col("vaccinated") - F.col("daily_capacity"))
            .select("campaign_id", "city", "day", "vaccinated", "daily_capacity", "excess"))


def vaccination_coverage(employees: DataFrame, checkins: DataFrame) -> DataFrame:
    """Share of each city's distinct roster employees vaccinated at least once anywhere."""
    roster = employees.where(F.col("city").isNotNull()).select("city", "emp_id").distinct()
    vaccinated = (checkins.where(F.col("status") == VACCINATED).select("emp_id").distinct()
                  .withColumn("_vac", F.lit(1)))
    joined = roster.join(vaccinated, "emp_id", "left")
    return (joined.groupBy("city").agg(F.count(F.lit(1)).alias("roster"), F.count("_vac").alias("vaccinated"))
            .withColumn("coverage", F.col("vaccinated") / F.col("roster")))


def delay_quantiles(checkins: DataFrame, quantiles=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of delivery delay in seconds (rank error about 1/accuracy).

    ``percentile_approx`` keeps a bounded summary per task and merges them, so the cost
    does not depend on how the delays are distributed.
    """
    delays = distinct_messages(checkins).select((_delay_micros() / F.lit(float(MICROS_PER_SECOND))).alias("d"))
    qs = [float(q) for q in quantiles]
    summary = delays.agg(F.percentile_approx("d", qs, accuracy).alias("v"))
    return summary.select(F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"),
                                                  F.col("v").alias("delay_seconds"))).alias("z")) \
        .select(F.col("z.q").alias("q"), F.col("z.delay_seconds").cast("double").alias("delay_seconds"))


def number_messages(checkins: DataFrame, out: str = "row_idx") -> DataFrame:
    """Every check-in row numbered 1..n in (event_time, checkin_id) order."""
    return global_row_index(checkins, ["event_time", "checkin_id"], out=out)


def number_in_city(checkins: DataFrame, out: str = "row_in_city") -> DataFrame:
    """Check-in rows numbered 1..n within each city in (event_time, checkin_id) order."""
    slim = checkins.select("checkin_id", "city", "event_time")
    return group_row_index(slim, ["city"], ["event_time", "checkin_id"], out=out)


def city_batches(checkins: DataFrame, capacity: int = 100) -> DataFrame:
    """Each check-in's 1-based batch of size ``capacity`` within its city."""
    numbered = number_in_city(checkins)
    return numbered.select("checkin_id", "city", "row_in_city",
                           batch_number("row_in_city", capacity).alias("batch"))


def city_batch_days(checkins: DataFrame, start: dt.date | str = "2021-08-25", capacity: int = 100) -> DataFrame:
    """Batch numbers with the day text of each batch counted from ``start``."""
    start = as_date(start)
    return city_batches(checkins, capacity).withColumn("slot_text", format_day(batch_day(start, "batch")))


def home_city_at_vaccination(checkins: DataFrame, changes: DataFrame, employees: DataFrame) -> DataFrame:
    """Where each vaccinated employee was living, by the roster as it stood at that moment.

    The latest roster change up to the vaccination decides (``basis`` 'change', or 'left' after
    a deletion). Without one, the exported roster does if all its rows of the employee name one
    city ('roster'); otherwise the city stays NULL ('unclear').
    """
    visits = distinct_messages(checkins.where(F.col("status") == VACCINATED)).select(
        "checkin_id", "emp_id", "event_time", F.col("city").alias("site_city"))
    moves = changes.select("emp_id", "changed_at", "change_id", "op", "city")
    exported = employees.groupBy("emp_id").agg(F.min("city").alias("_least"), F.max("city").alias("_most"))
    known = asof_join(visits, moves, "emp_id", "event_time", "changed_at", "change_id", "_change").join(exported, "emp_id", "left")
    changed, one_city = F.col("_change").isNotNull(), F.col("_least") == F.col("_most")
    left = F.col("_change.op") == "delete"
    return known.select(
        "checkin_id", "emp_id", "event_time", "site_city",
        F.when(changed, F.when(~left, F.col("_change.city"))).when(one_city, F.col("_least")).alias("home_city"),
        F.when(left, "left").when(changed, "change").when(one_city, "roster").otherwise("unclear").alias("basis"))
