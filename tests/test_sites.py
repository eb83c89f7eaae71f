"""Site queues against people served one by one, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from slotplan.plans import sites

DAY = dt.timedelta(days=1)


def _first_free(taken, site, capacity, day):
    while taken[site, day] >= capacity:
        day += DAY
    taken[site, day] += 1
    return day


def test_second_doses_match_a_plain_queue(spark):
    random.seed(3)
    capacity = {1: 2, 2: 1, 3: 5, 4: 0, 5: None}
    start, people = dt.date(2022, 3, 1), []
    for emp_id in range(300):
        first = dt.datetime(2022, 1, 1) + random.randint(0, 90) * DAY * (emp_id % 4 > 0)
        people.append((emp_id, random.choice([1, 1, 1, 2, 3, 4, 5, 6, None]), first))
    visits = [(i, emp_id, "vaccinated", 1, first) for i, (emp_id, _, first) in enumerate(people)]
    visits += visits[:20]  # delivered twice
    visits += [(900 + i, i * 7, "vaccinated", 2, dt.datetime(2022, 5, 1)) for i in range(20)] + [(999, 1000, "no_show", None, dt.datetime(2022, 5, 1))]
    got = sites.second_dose_schedule(
        spark.createDataFrame(visits, "checkin_id long, emp_id long, status string, dose int, event_time timestamp"),
        spark.createDataFrame([x[:2] for x in people if x[0] % 11], "emp_id long, site_id long"),
        spark.createDataFrame(list(capacity.items()), "site_id long, daily_capacity int"), start).collect()
    done, taken, want = {i * 7 for i in range(20)}, Counter(), {}
    for emp_id, site, first in sorted(people, key=lambda x: (x[2], x[0])):
        if emp_id not in done:
            site, due = site if emp_id % 11 else None, first.date() + 28 * DAY
            day = _first_free(taken, site, capacity[site], max(due, start)) if capacity.get(site) else None
            want[emp_id] = (emp_id, site, due, day)
    assert sorted(map(tuple, got)) == sorted(want.values())


def test_replanning_leaves_booked_slots_alone(spark):
    random.seed(4)
    today, capacity = dt.date(2022, 7, 1), {1: 3, 2: 1, 3: 0}
    early, late = dt.datetime(2022, 6, 1), dt.datetime(2022, 7, 2)
    people = [(i, random.choice([1, 1, 2, 3, None])) for i in range(120)]
    # People 0 to 39 hold appointments; some lie behind, and some were booked only later.
    booked = [(i, random.choice([1, 2]), late if i % 9 == 0 else early, today + random.randint(-2, 6) * DAY) for i in range(40)]
    visits = [(i, i, "vaccinated", late if i % 2 else early) for i in range(40, 60)]
    changes = [(1, 61, "delete", early), (2, 62, "delete", early), (3, 62, "insert", early), (4, 63, "delete", late)]
    got = sites.mid_drive_replan(
        spark.createDataFrame(people, "emp_id long, site_id long"),
        spark.createDataFrame(list(capacity.items()), "site_id long, daily_capacity int"),
        spark.createDataFrame(booked, "emp_id long, site_id long, booked_at timestamp, planned_day date"),
        spark.createDataFrame(visits, "checkin_id long, emp_id long, status string, event_time timestamp"),
        spark.createDataFrame(changes, "change_id long, emp_id long, op string, changed_at timestamp"), today).collect()
    ahead = [x for x in booked if x[2] == early and x[3] >= today]
    taken = Counter((site, day) for _, site, _, day in ahead)
    out = {x[0] for x in ahead} | {x[0] for x in visits if x[3] == early} | {61}
    want = [(i, site, _first_free(taken, site, capacity[site], today)) for i, site in people if capacity.get(site) and i not in out]
    assert sorted(map(tuple, got)) == want
