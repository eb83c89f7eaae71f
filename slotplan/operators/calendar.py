"""The slot calendar: ``capacity`` numbered slots a day from a start day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotplan.functions.dates import check_capacity, day_of_position


def slot_calendar(sized_by: DataFrame, capacity: int, start: dt.date | str, full_days: bool = True) -> DataFrame:
    """A calendar with one slot per row of ``sized_by``: ``row_idx`` 1.. and its ``slot_day``.

    With ``full_days`` only whole days are kept: (n div capacity) x capacity slots.
    Weekends and holidays count as days. Only the row count passes through the driver.
    """
    check_capacity(capacity)
    slots = sized_by.count()
    if full_days:
        slots = slots // capacity * capacity
    position = F.col("id")
    return sized_by.sparkSession.range(slots).select((position + 1).alias("row_idx"),
                                                     day_of_position(start, position, capacity).alias("slot_day"))
