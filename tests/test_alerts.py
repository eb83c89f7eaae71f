"""Missed-appointment alerts: the same whatever arrives together, twice, late or after a restart."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

from slotplan.sources import tables
from slotplan.streaming import alerts


def _plain(appointments, checkins) -> list:
    """Each appointment looked up among all check-ins."""
    came = defaultdict(list)
    for c in checkins:
        if c.status != "no_show":
            came[c.emp_id, c.campaign_id, c.event_time.date()].append(c.received_at)
    now = max(c.received_at for c in checkins)
    found = []
    for a in appointments:
        due = dt.datetime.combine(a.planned_day + dt.timedelta(days=4), dt.time())
        if due <= now and not any(at < due for at in came[a.emp_id, a.campaign_id, a.planned_day]):
            found.append((a.appointment_id, a.emp_id, a.campaign_id, a.site_id, a.planned_day, due))
    return sorted(found)


def _run(spark, folder, files=None):
    alerts.missed_appointments_stream(spark, f"{folder}/booked", f"{folder}/came", f"{folder}/out", f"{folder}/state", files).awaitTermination()
    return sorted(tuple(row) for row in alerts.read_alerts(spark, f"{folder}/out").collect())


def _drop(df, folder, name):
    df.coalesce(1).write.mode("append").parquet(os.path.join(folder, name))


def test_restarts_and_redelivery(spark, small, scratch):
    booked, came = tables.appointments(spark, small), tables.checkins(spark, small)
    want = _plain(booked.collect(), came.collect())
    assert want
    _drop(booked.where("booked_at < '2022-03-01'"), scratch, "booked")
    _drop(came.where("received_at < '2022-01-01'"), scratch, "came")
    early = _run(spark, scratch)
    assert set(early) < set(want)
    assert _run(spark, scratch) == early
    _drop(booked.where("booked_at >= '2022-03-01'"), scratch, "booked")
    _drop(came.where("received_at >= '2022-01-01' AND received_at < '2022-06-01'").union(came.where("received_at < '2021-10-01'")), scratch, "came")
    _drop(came.where("received_at >= '2022-06-01'"), scratch, "came")
    assert _run(spark, scratch, files=1) == want


def test_edges_of_the_grace_time(spark, scratch):
    """Made-up messages around the moment at which an alert is due."""
    day, due = dt.date(2022, 1, 10), dt.datetime(2022, 1, 14)
    tick = dt.timedelta(microseconds=1)
    large = (1 << 60) + 1  # ids that a float can't hold
    booked = [(large + i, i, 1, large, dt.datetime(2022, 1, 1), day, None, None, None) for i in range(5)]
    booked.append((9, 9, 1, 1, dt.datetime(2022, 1, 1), day + dt.timedelta(days=1), None, None, None))
    at = dt.datetime(2022, 1, 10, 9)
    came = [(1, 0, 1, "A", "NY", "S", "vaccinated", 1, at, due - tick), (2, 1, 1, "A", "NY", "S", "vaccinated", 1, at, due),
            (3, 2, 1, "A", "NY", "S", "cancelled", None, at, at), (4, 3, 1, "A", "NY", "S", "no_show", None, at, at),
            (5, 4, 2, "A", "NY", "S", "vaccinated", 1, at, at)]
    booked = spark.createDataFrame(booked, tables.APPOINTMENTS_SCHEMA)
    came = spark.createDataFrame(came, tables.CHECKINS_SCHEMA)
    _drop(booked, scratch, "booked")
    _drop(came.where(f"received_at < '{due}'"), scratch, "came")
    assert not os.path.exists(f"{scratch}/out") and _run(spark, scratch) == []
    _drop(came.where(f"received_at >= '{due}'"), scratch, "came")
    got = _run(spark, scratch)
    assert [row[1] for row in got] == [1, 3, 4] and got == _plain(booked.collect(), came.collect())
    # Only a message that answers nothing moves the clock on.
    _drop(spark.createDataFrame([(6, 7, 1, "A", "NY", "S", "no_show", None, at, due + dt.timedelta(days=1))], tables.CHECKINS_SCHEMA), scratch, "came")
    assert sorted(row[1] for row in _run(spark, scratch)) == [1, 3, 4, 9]


def test_python_runs_for_groups_not_for_each_employee(spark, scratch):
    """Made-up appointments of many employees: the number of stored states stays bounded."""
    day = dt.date(2022, 1, 10)
    booked = spark.range(3 * alerts.GROUPS).selectExpr("id AS appointment_id", "id AS emp_id", "1L AS campaign_id", "1L AS site_id", "timestamp'2022-01-01' AS booked_at",
                                                       f"date'{day}' AS planned_day")
    _drop(booked, scratch, "booked")
    _drop(spark.createDataFrame([(1, 5, 1, "A", "NY", "S", "vaccinated", 1, dt.datetime(2022, 1, 10, 9), dt.datetime(2022, 1, 10, 9))],
                                tables.CHECKINS_SCHEMA), scratch, "came")
    query = alerts.missed_appointments_stream(spark, f"{scratch}/booked", f"{scratch}/came", f"{scratch}/out", f"{scratch}/state")
    query.awaitTermination()
    assert 0 < max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress) <= alerts.GROUPS
    _drop(spark.createDataFrame([(2, 5, 1, "A", "NY", "S", "no_show", None, dt.datetime(2022, 1, 14), dt.datetime(2022, 1, 14))],
                                tables.CHECKINS_SCHEMA), scratch, "came")
    assert [row[1] for row in _run(spark, scratch)] == [i for i in range(3 * alerts.GROUPS) if i != 5]
