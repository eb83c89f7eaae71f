"""Approximate answers stay within their stated error bounds, checked against exact
computation on the same tables."""

from __future__ import annotations

from collections import Counter

import helpers
from slotplan.jobs import checkins, roster
from slotplan.sources import tables


def test_distinct_emails_within_five_percent(spark, medium):
    got = {r.city: r.emails for r in roster.approx_distinct_emails(spark, medium).collect()}
    exact = helpers.sql_rows(medium, """
        SELECT city, count(DISTINCT lower(trim(email))) FROM employees WHERE city IS NOT NULL GROUP BY city""")
    exact = {city: n for (city, n) in exact}
    assert set(got) == set(exact)
    for city, n in exact.items():
        assert abs(got[city] - n) <= 0.05 * max(n, 1), city


def test_delay_quantiles_rank_error(spark, medium):
    got = {r.q: r.delay_seconds for r in checkins.approx_delay_quantiles(spark, medium).collect()}
    delays = sorted(v for (v,) in helpers.sql_rows(medium, """
        SELECT (epoch_us(received_at) - epoch_us(event_time)) / 1e6 FROM (SELECT DISTINCT ON (checkin_id) * FROM checkins)
    """).elements())
    n = len(delays)
    assert set(got) == {0.5, 0.9, 0.99, 0.999}
    for q, v in got.items():
        below = sum(1 for d in delays if d < v)
        at_most = sum(1 for d in delays if d <= v)
        assert below - 0.01 * n <= q * n <= at_most + 0.01 * n, q


def test_top_cities_bounds(spark, medium):
    got = {r.city: r.rows for r in roster.approx_top_cities(spark, medium).collect()}
    emp = tables.employees(spark, medium)
    n = emp.count()
    exact = Counter(r.city for r in emp.select("city").collect() if r.city is not None)
    for city, c in exact.items():
        if c >= 0.01 * n:
            assert city in got
        if c < 0.005 * n:
            assert city not in got
    for city, est in got.items():
        assert abs(est - exact[city]) <= 0.001 * n
