"""No-show forecast (held-out accuracy) and no-show rescheduling (against a brute-force
round-by-round simulation)."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

from pyspark.sql import functions as F

from slotplan.jobs import attendance as jobs
from slotplan.plans import attendance
from slotplan.sources import tables


def _log_loss(pairs):
    eps = 1e-9
    return -sum(y * math.log(max(p, eps)) + (1 - y) * math.log(max(1 - p, eps)) for p, y in pairs) / len(pairs)


def test_forecast_beats_overall_rate_on_later_visits(spark, medium):
    msgs = tables.checkins(spark, medium)
    cutoff = "2022-03-01"
    history = attendance.attendance_history(msgs.where(F.col("event_time") < cutoff))
    later = attendance.attendance_history(msgs.where(F.col("event_time") >= cutoff))
    visits = later.select("emp_id", "city", F.to_date("event_time").alias("slot_day"), "missed")
    scored = attendance.predict_no_show(visits, history).collect()
    base = history.agg(F.avg("missed")).first()[0]
    model = _log_loss([(r.p_no_show, r.missed) for r in scored])
    constant = _log_loss([(base, r.missed) for r in scored])
    assert model <= constant + 1e-9
    assert all(0.0 <= r.p_no_show <= 1.0 for r in scored)


def test_forecast_follows_real_differences(spark):
    # Made-up history: city A misses half its visits, city B never misses.
    rows = []
    for i in range(400):
        city = "A" if i % 2 else "B"
        missed = 1 if (city == "A" and i % 4 == 1) else 0
        rows.append((i, city, 2, missed))
    history = spark.createDataFrame(rows, "emp_id bigint, city string, weekday int, missed int")
    planned = spark.createDataFrame([(1000, "A", dt.date(2021, 8, 30)), (1001, "B", dt.date(2021, 8, 30))],
                                    "emp_id bigint, city string, slot_day date")
    got = {r.city: r.p_no_show for r in attendance.predict_no_show(planned, history).collect()}
    assert got["A"] > 0.4 and got["B"] < 0.1


def test_forecast_covers_every_scheduled_row(spark, small):
    out = jobs.no_show_forecast(spark, small)
    emp = tables.employees(spark, small).where("city IS NOT NULL")
    assert out.count() == emp.count()
    assert out.where(F.col("p_no_show").isNull()).count() == 0


def test_forecast_uses_earlier_visits_only(spark):
    # Made-up visits: city A misses half of them, city B none; all weekdays alike.
    start = dt.date(2021, 8, 2)
    visits = [(i % 90, "A" if i % 2 else "B", start + dt.timedelta(i % 28), int(i % 4 == 1)) for i in range(1200)]
    planned = spark.createDataFrame([(e, city, start + dt.timedelta(d)) for e, city, d in
                                     ((1, "A", 20), (2, "B", 20), (1, "A", 0), (500, "C", 27), (None, "A", 20))],
                                    "emp_id bigint, city string, slot_day date")

    def forecast(rows):
        history = spark.createDataFrame(rows, "emp_id bigint, city string, day date, missed int")
        history = history.withColumn("weekday", F.dayofweek("day"))
        return {(r.emp_id, r.city, r.slot_day): (r.p_no_show, r.visits, r.missed_before)
                for r in attendance.forecast_from_earlier_visits(planned, history).collect()}

    got = forecast(visits)
    assert len(got) == 5 and all(0 <= p <= 1 for p, _, _ in got.values())
    assert got[1, "A", start][1:] == (0, 0) and got[1, "A", start][0] == 0.5
    for (emp, _, day), (_, n, missed) in got.items():
        own = [v[3] for v in visits if v[0] == emp and v[2] < day]
        assert (n, missed) == (len(own), sum(own))
    day = start + dt.timedelta(20)
    changed = forecast([(*v[:3], 1 - v[3]) if v[2] >= day else v for v in visits])
    assert all(changed[key] == got[key] for key in got if key[2] <= day)
    assert got[1, "A", day][0] > got[2, "B", day][0]


def _brute_force(people, outcomes, start, capacity, slots):
    need = {}
    for e, *_ in people:
        m = 0
        for status in outcomes.get(e, []):
            if status == "vaccinated":
                break
            m += 1
        need[e] = m
    final = {e: p for e, _, p in people}
    attempt = {e: 0 for e in final}
    nxt = len(people)
    active = list(final)
    while True:
        missed = [e for e in sorted(active, key=final.get) if attempt[e] < need[e] and final[e] < slots]
        if not missed:
            break
        nxt = -(-nxt // capacity) * capacity  # a round starts on a new day
        for e in missed:
            attempt[e] += 1
            final[e] = nxt
            nxt += 1
        active = missed
    return {e: (need[e], start + dt.timedelta(days=final[e] // capacity) if final[e] < slots else None) for e in final}


def test_rescheduling_equals_round_by_round_simulation(spark):
    # Made-up roster and check-in outcomes: two cities, capacity 2, 4 days of slots.
    emp = spark.createDataFrame([(i, "A" if i <= 4 else "B") for i in range(1, 8)], "emp_id bigint, city string")
    events = []
    statuses = {1: ["no_show", "vaccinated"], 2: ["no_show", "no_show"], 5: ["vaccinated"], 6: ["no_show"],
                7: ["cancelled", "no_show", "no_show", "no_show"]}
    cid = 0
    for e, seq in statuses.items():
        for j, s in enumerate(seq):
            cid += 1
            events.append((cid, e, 1, "A", "QQ", "S", s, None, dt.datetime(2021, 9, 1 + j, 10), dt.datetime(2021, 9, 1 + j, 11)))
    checks = spark.createDataFrame(events, tables.CHECKINS_SCHEMA)
    start, capacity, last = dt.date(2021, 8, 25), 2, dt.date(2021, 8, 28)
    got = {r.emp_id: (r.misses, r.final_day) for r in attendance.reschedule_no_shows(emp, checks, start, capacity, last).collect()}
    outcomes = defaultdict(list)
    for _, e, *_, s, _, t, _ in sorted(events, key=lambda x: (x[1], x[8], x[0])):
        if s in ("vaccinated", "no_show"):
            outcomes[e].append(s)
    people = [(e, c, p) for p, (e, c) in enumerate([(1, "A"), (2, "A"), (3, "A"), (4, "A"), (5, "B"), (6, "B"), (7, "B")])]
    assert got == _brute_force(people, outcomes, start, capacity, 4 * capacity)


def test_a_missed_day_is_followed_by_a_later_one(spark):
    # Made-up roster: one of five people misses twice, and every day has free places.
    emp = spark.createDataFrame([(i, "A") for i in range(5)], "emp_id bigint, city string")
    missed = [(i, 3, 1, "A", "QQ", "S", "no_show", None, dt.datetime(2021, 9, i, 10), dt.datetime(2021, 9, i, 11)) for i in (1, 2)]
    checks = spark.createDataFrame(missed, tables.CHECKINS_SCHEMA)
    rows = {r.emp_id: r.final_day for r in attendance.reschedule_no_shows(emp, checks).collect()}
    assert rows == {**dict.fromkeys(range(5), dt.date(2021, 8, 25)), 3: dt.date(2021, 8, 27)}
