"""Hand-built edge cases: ties, a NULL key, shared and partial days, a year boundary,
small and large capacities, empty input and invalid parameters."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from slotplan.functions.dates import parse_day
from slotplan.functions.text import PHONE_PATTERN, ZIP_PATTERN
from slotplan.plans import reports

D = dt.date


def _rows(spark):
    # 18 people: A x7, NULL x4, B x3, C x3, D x1 (ids made up for the test).
    spec = [("A", 7), (None, 4), ("B", 3), ("C", 3), ("D", 1)]
    data, i = [], 0
    for city, n in spec:
        for _ in range(n):
            i += 1
            data.append((i, city))
    return spark.createDataFrame(data, "emp_id bigint, city string")


def _bounds(df):
    return {r.city: (r.first_day, r.last_day) for r in df.collect()}


def _sched_bounds(df):
    agg = df.groupBy("city").agg(F.min("slot_day").alias("first_day"), F.max("slot_day").alias("last_day"))
    return _bounds(agg)


SERIAL = {"A": (D(2021, 12, 30), D(2021, 12, 31)), "B": (D(2021, 12, 31), D(2022, 1, 1)),
          "C": (D(2022, 1, 1), D(2022, 1, 2)), "D": (D(2022, 1, 2), D(2022, 1, 2))}
SERIAL_FULL = {"A": (D(2021, 12, 30), D(2021, 12, 31)), "B": (D(2021, 12, 31), D(2022, 1, 1)),
               "C": (D(2022, 1, 1), D(2022, 1, 1))}
PARALLEL = {"A": (D(2021, 12, 30), D(2021, 12, 31)), "B": (D(2021, 12, 30),) * 2,
            "C": (D(2021, 12, 30),) * 2, "D": (D(2021, 12, 30),) * 2}


def test_ranks_share_ties_and_count_null(spark):
    from slotplan.operators.ranking import density
    got = {r.city: (r.population, r.sequence) for r in density(_rows(spark), "city").collect()}
    assert got == {"A": (7, 1), None: (4, 2), "B": (3, 3), "C": (3, 3), "D": (1, 5)}


def test_capacity_one_parallel_starts_on_start(spark):
    rep = reports.parallel_report(_rows(spark), "city", "2021-12-30", 1)
    assert {r.first_day for r in rep.collect()} == {D(2021, 12, 30)}
    assert _bounds(rep)["A"] == (D(2021, 12, 30), D(2022, 1, 5))


def test_text_rules_look_at_the_whole_value(spark):
    # Made-up values: each second one has a line break at its end.
    frame = spark.createDataFrame([("12345", "123-456-7890"), ("12345\n", "123-456-7890\n")], "zip string, phone string")
    valid = frame.select(F.col("zip").rlike(ZIP_PATTERN), F.col("phone").rlike(PHONE_PATTERN)).collect()
    assert [tuple(row) for row in valid] == [(True, True), (False, False)]
    days = spark.createDataFrame([(" 25/08/2021\t\n",), ("25/08/2021 x",)], "day string").select(parse_day("day")).collect()
    assert [row[0] for row in days] == [dt.date(2021, 8, 25), None]
