"""Delivery delays of check-in messages, summarised by site and day for later questions.

A summary is a KLL sketch. Sketches can be merged, so the quantiles of any range of days come
from the summaries of these days, and the messages need not be read again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotplan.functions.dates import as_date, utc_day
from slotplan.plans.checkins import distinct_messages

# With this size a quantile's rank is off by 0.3 % at most, in 99 of 100 cases.
SKETCH_SIZE = 1000
SUMMARY = "site_code string, day date, messages long, delays binary"


def write_delay_summaries(checkins: DataFrame, path: str) -> None:
    """Write one summary for each site and UTC day, replacing those under ``path``."""
    delay = (F.unix_micros("received_at") - F.unix_micros("event_time")) / 1e6
    (distinct_messages(checkins).groupBy("site_code", utc_day("event_time").alias("day"))
     .agg(F.count("*").alias("messages"), F.kll_sketch_agg_double(delay, SKETCH_SIZE).alias("delays"))
     .write.mode("overwrite").parquet(path))


def delay_quantiles(spark: SparkSession, path: str, ranges: Sequence[tuple[dt.date | str, dt.date | str]],
                    quantiles: Sequence[float] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Quantiles of the delay in seconds for each range of days (both ends included) and site."""
    spans = F.array(*(F.struct(F.lit(as_date(a)).alias("first_day"), F.lit(as_date(b)).alias("last_day")) for a, b in ranges))
    days = spark.read.schema(SUMMARY).parquet(path)
    asked = F.filter(spans, lambda x: F.col("day").between(x["first_day"], x["last_day"]))
    merged = (days.select("site_code", "messages", "delays", F.explode(asked).alias("range")).groupBy("range", "site_code")
              .agg(F.sum("messages").alias("messages"), F.kll_merge_agg_double("delays", SKETCH_SIZE).alias("delays")))
    ranks = F.array(*map(F.lit, map(float, quantiles)))
    found = F.arrays_zip(ranks.alias("q"), F.kll_sketch_get_quantile_double("delays", ranks).alias("delay_seconds"))
    return merged.select("range.first_day", "range.last_day", "site_code", "messages", F.explode(found).alias("found")).select(
        "first_day", "last_day", "site_code", "found.q", "messages", "found.delay_seconds")
