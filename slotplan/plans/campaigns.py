"""Planned campaigns: parameter checks, per-campaign drive reports and campaign spans.

The campaign table holds planner entries (one row per planned drive). Checks and
spans are plain column expressions over it; roster-wide figures enter as scalar
subqueries, so the roster is aggregated once and no table is multiplied by another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotplan.functions.dates import int_div, parse_day
from slotplan.operators.ranking import queue_groups
from slotplan.functions.dates import date_span, span_label

MODES = ("serial", "parallel")
REASONS = ("bad_start", "bad_capacity", "bad_copies", "bad_mode")


def validate_campaigns(campaigns: DataFrame) -> DataFrame:
    """Per campaign: parsed start, normalised mode, whether it is valid and the first reason not to be."""
    start = parse_day("start_day")
    mode_key = F.lower(F.regexp_replace("mode", r"(?U)^\s+|\s+$", ""))
    reason = (F.when(start.isNull(), "bad_start")
              .when(F.col("daily_capacity").isNull() | (F.col("daily_capacity") < 1), "bad_capacity")
              .when(F.col("copies").isNull() | (F.col("copies") < 1), "bad_copies")
              .when(~mode_key.isin(*MODES) | mode_key.isNull(), "bad_mode"))
    return campaigns.select(
        "campaign_id", start.alias("start_date"), mode_key.alias("mode_key"),
        reason.isNull().alias("valid"), reason.alias("reason"))


def valid_campaigns(campaigns: DataFrame) -> DataFrame:
    """Valid campaigns with typed parameters: start_date, mode_key, capacity, copies, drop."""
    checked = validate_campaigns(campaigns).where("valid")
    return checked.join(campaigns.select(
        "campaign_id", F.col("daily_capacity").cast("long").alias("capacity"),
        F.col("copies").cast("long").alias("copies"),
        F.coalesce(F.col("drop_partial_day"), F.lit(False)).alias("drop_partial_day")), "campaign_id")


def campaign_spans(employees: DataFrame, campaigns: DataFrame, key: str = "city") -> DataFrame:
    """Whole-campaign first and last day, length in days and people for each valid campaign.

    With n scheduled roster rows, c copies and k a day, a serial drive fills positions
    0..c*n-1 (only whole days when the last one is dropped) and a parallel drive ends
    when its largest group does.
    """
    scheduled = employees.where(F.col(key).isNotNull())
    sizes = scheduled.groupBy(key).agg(F.count(F.lit(1)).alias("_p"))
    roster = sizes.agg(F.struct(F.sum("_p").alias("n"), F.max("_p").alias("largest"))).scalar()
    n, largest = F.coalesce(roster.getField("n"), F.lit(0)), roster.getField("largest")
    v = valid_campaigns(campaigns)
    k, c = F.col("capacity"), F.col("copies")
    serial_people = F.when(F.col("drop_partial_day"), int_div(c * n, k) * k).otherwise(c * n)
    people = F.when(F.col("mode_key") == "serial", serial_people).otherwise(c * n)
    last_pos = F.when(F.col("mode_key") == "serial", people - 1).otherwise(c * largest - 1)
    has = people > 0
    first = F.when(has, F.col("start_date"))
    last = F.when(has, F.date_add("start_date", int_div(last_pos, k).cast("int")))
    return v.select("campaign_id", first.alias("first_day"), last.alias("last_day"),
                    F.when(has, date_span(first, last) + 1).alias("days"),
                    F.coalesce(people, F.lit(0)).cast("long").alias("people"))


def campaign_reports(groups: DataFrame, campaigns: DataFrame, key: str = "city") -> DataFrame:
    """The reports of all ``campaigns`` (see :func:`valid_campaigns`), with their parameters.

    ``groups`` is a one-copy queue group table. Copies scale every population, offset and
    total by the same factor, so its ranks and its queue order hold for any number of copies.
    The campaigns, which planners enter by hand, are sent along as one array.
    """
    names = [column for column in campaigns.columns if column != key]
    plans = campaigns.agg(F.collect_list(F.struct(*names))).scalar()
    rows = (groups.where(F.col("offset").isNotNull()).select(key, "population", "offset", "total", F.explode(plans).alias("plan"))
            .select(key, "population", "offset", "total", "plan.*"))
    k, copies, serial = F.col("capacity"), F.col("copies"), F.col("mode_key") == "serial"
    begin = F.when(serial, F.col("offset") * copies).otherwise(0)
    end = begin + F.col("population") * copies
    whole_days = int_div(F.col("total") * copies, k) * k
    rows = rows.withColumns({"_from": begin, "_to": F.when(serial & F.col("drop_partial_day"), F.least(end, whole_days)).otherwise(end)})
    day = lambda position: F.date_add("start_date", int_div(position, k).cast("int"))
    return (rows.where("_to > _from")
            .select(*names, key, day(F.col("_from")).alias("first_day"), day(F.col("_to") - 1).alias("last_day"))
            .withColumn("span_days", date_span("first_day", "last_day")).withColumn("time_taken", span_label("span_days")))


def roster_groups(employees: DataFrame, key: str = "city") -> DataFrame:
    """The one-copy queue group table every campaign report starts from."""
    return queue_groups(employees.select(key), key, copies=1)


__all__ = ["campaign_reports", "campaign_spans", "roster_groups", "valid_campaigns", "validate_campaigns"]
