"""As-of joins and stored delay summaries against plain searches, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from slotplan.operators.asof import asof_join
from slotplan.plans import delays
from slotplan.sources import tables


def test_latest_earlier_row_of_a_busy_key(spark):
    random.seed(6)
    key = lambda: random.choice([1, 1, 1, 2, 3, None])  # half of the rows share a key
    left = [(i, key(), random.choice([*range(200), None])) for i in range(900)]
    right = [(i, key(), random.randrange(0, 200, 9), f"r{i}") for i in range(60)]
    right += right[:9]  # delivered twice
    got = asof_join(spark.createDataFrame(left, "id long, k long, t long"),
                    spark.createDataFrame(right, "tie long, k long, at long, name string"), "k", "t", "at", "tie").collect()
    assert len(got) == len(left)
    for row in got:
        fits = [x for x in right if x[1] == row.k is not None and row.t is not None and x[2] <= row.t]
        assert (row.found and row.found.name) == (max(fits, key=lambda x: (x[2], x[0]))[3] if fits else None)


def test_stored_summaries_answer_any_range(spark, small, scratch):
    checkins = tables.checkins(spark, small)
    delays.write_delay_summaries(checkins.union(checkins.limit(50)), f"{scratch}/summaries")
    ranges = [("2021-08-25", "2023-01-06"), ("2022-01-10", "2022-03-09")]
    rows = delays.delay_quantiles(spark, f"{scratch}/summaries", ranges, [0.1, 0.5, 0.99]).collect()
    own = {}
    for row in checkins.dropDuplicates(["checkin_id"]).select(
            "site_code", F.to_date("event_time").alias("day"), (F.unix_micros("received_at") - F.unix_micros("event_time")).alias("d")).collect():
        for first, last in ranges:
            if dt.date.fromisoformat(first) <= row.day <= dt.date.fromisoformat(last):
                own.setdefault((first, row.site_code), []).append(row.d / 1e6)
    assert len(rows) == 3 * len(own)
    for row in rows:
        known = own[str(row.first_day), row.site_code]
        n = row.messages
        assert n == len(known)
        assert sum(x <= row.delay_seconds for x in known) >= (row.q - 0.01) * n - 1
        assert sum(x >= row.delay_seconds for x in known) >= (1 - row.q - 0.01) * n - 1
