"""Attendance: forecasting no-shows and rescheduling people who missed their day.

Both start from the check-in history: per employee, the messages that say whether
they came (``vaccinated``) or not (``no_show``), redeliveries removed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotplan.functions.dates import as_date, check_capacity, day_of_position, int_div, utc_day
from slotplan.operators.indexing import group_row_index
from slotplan.plans.checkins import NO_SHOW, VACCINATED, distinct_messages
from slotplan.plans.schedule import serial_schedule
from slotplan.session import ensure_checkpoint_dir


def attendance_history(checkins: DataFrame) -> DataFrame:
    """Visits with a known outcome: emp_id, city, UTC day and weekday (1 = Sunday), missed
    (0/1), event_time and checkin_id."""
    msgs = distinct_messages(checkins.where(F.col("status").isin(VACCINATED, NO_SHOW)))
    return msgs.select("emp_id", "city", utc_day("event_time").alias("day"),
                       F.dayofweek(utc_day("event_time")).alias("weekday"),
                       (F.col("status") == NO_SHOW).cast("int").alias("missed"), "event_time", "checkin_id")


# Prior strength used when groups differ no more than chance alone explains.
NO_SPREAD_STRENGTH = 1e12


def prior_strength(groups: DataFrame, missed: str, visits: str, overall) -> F.Column:
    """Empirical-Bayes weight, in visits, of the overall rate against a group's own rate.

    The chi-square statistic X = sum n (r - p)^2 / (p (1 - p)) over G groups is about G
    when groups differ only by chance. Only when X exceeds G by three standard
    deviations (sqrt(2G)) is the spread between groups taken as real; then, by the
    method of moments for a beta-binomial, the between-group variance is
    p (1 - p) (X - G) / N and the weight is p (1 - p) / variance - 1. Otherwise every
    group gets the overall rate.
    """
    rate = F.col(missed) / F.col(visits)
    pq = overall * (F.lit(1.0) - overall)
    stats = groups.agg((F.sum(F.col(visits) * (rate - overall) * (rate - overall)) / pq).alias("_x"),
                       F.sum(visits).alias("_n"), F.count(F.lit(1)).alias("_g"))
    return stats.select(strength_of(F.col("_x"), F.col("_g"), F.col("_n"), pq)).scalar()


def strength_of(x: F.Column, groups: F.Column, visits: F.Column, pq) -> F.Column:
    """The weight that :func:`prior_strength` describes, from its statistics."""
    real = x > groups + 3 * F.sqrt(2 * groups)
    spread = pq * (x - groups) / visits
    return F.greatest(F.when(real & (spread > 0), pq / spread - 1).otherwise(F.lit(NO_SPREAD_STRENGTH)), F.lit(0.0))


def fit_no_show_model(history: DataFrame) -> tuple[DataFrame, DataFrame, F.Column, F.Column]:
    """No-show rates shrunk toward broader rates (empirical Bayes).

    Returns (rate per city and weekday, per-employee visit counts, overall rate,
    person prior strength). Each level is pulled toward the level above it with a
    strength estimated from the data.
    """
    overall = history.agg(F.avg("missed")).scalar()
    per_place = history.groupBy("city", "weekday").agg(F.sum("missed").alias("_m"), F.count(F.lit(1)).alias("_n"))
    place_strength = prior_strength(per_place, "_m", "_n", overall)
    per_place = per_place.select("city", "weekday",
                                 ((F.col("_m") + place_strength * overall) / (F.col("_n") + place_strength)).alias("place_rate"))
    per_person = history.groupBy("emp_id").agg(F.sum("missed").alias("missed_before"), F.count(F.lit(1)).alias("visits"))
    person_strength = prior_strength(per_person, "missed_before", "visits", overall)
    return per_place, per_person, overall, person_strength


def predict_no_show(planned: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``p_no_show`` to planned visits (emp_id, city, slot_day) that all lie after ``history``.

    The estimate starts from the rate of the city on that weekday (the overall rate
    where the place has no history) and moves toward the person's own record as far as
    the spread between people in the history supports.
    """
    per_place, per_person, overall, person_strength = fit_no_show_model(history)
    planned = planned.withColumn("weekday", F.dayofweek("slot_day"))
    joined = planned.join(per_place, ["city", "weekday"], "left").join(per_person, "emp_id", "left")
    prior = F.coalesce(F.col("place_rate"), overall)
    m = F.coalesce(F.col("missed_before"), F.lit(0))
    n = F.coalesce(F.col("visits"), F.lit(0))
    p = (m + person_strength * prior) / (n + person_strength)
    return joined.withColumn("p_no_show", p.cast("double")).withColumn("visits", n.cast("long")) \
        .withColumn("missed_before", m.cast("long")).drop("weekday", "place_rate")


def counts_before(history: DataFrame, planned: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """What was known before each day: ``m`` missed of ``n`` visits per group, and over all groups
    the totals ``all_m`` and ``all_n``, the number of ``groups`` and ``squares``, the sum of m * m / n.

    Visits are counted by group and day first, so a window holds no more rows than there are days.
    """
    before = lambda window: window.orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    earlier = lambda column, window: F.coalesce(F.sum(column).over(before(window)), F.lit(0))
    visits = history.select(*keys, "day", F.col("missed").cast("long").alias("_m"), F.lit(1).cast("long").alias("_n"))
    points = planned.select(*keys, "day", F.lit(0).cast("long").alias("_m"), F.lit(0).cast("long").alias("_n"))
    daily = visits.union(points).dropna(subset=keys).groupBy(*keys, "day").agg(F.sum("_m").alias("_m"), F.sum("_n").alias("_n"))
    groups = daily.withColumns({"m": earlier("_m", Window.partitionBy(*keys)), "n": earlier("_n", Window.partitionBy(*keys))})
    square = lambda m, n: m * m / F.greatest(n, F.lit(1))
    m, n = F.col("m"), F.col("n")
    days = groups.groupBy("day").agg(
        F.sum("_m").alias("_m"), F.sum("_n").alias("_n"), F.sum(((n == 0) & (F.col("_n") > 0)).cast("long")).alias("_new"),
        F.sum(square(m + F.col("_m"), n + F.col("_n")) - square(m, n)).alias("_more"))
    names = {"all_m": "_m", "all_n": "_n", "groups": "_new", "squares": "_more"}
    return groups.select(*keys, "day", "m", "n"), days.select(
        "day", *(earlier(column, Window.partitionBy()).alias(name) for name, column in names.items()))


def forecast_from_earlier_visits(planned: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``p_no_show``, ``visits`` and ``missed_before`` to planned visits (emp_id, city, slot_day).

    Rates are drawn together as in :func:`predict_no_show`, but for each planned day only visits
    on earlier days count, in the rates as well as in their weights. The overall rate starts at
    one half, as if one of two visits had been missed.
    """
    out = planned.withColumns({"day": F.col("slot_day"), "weekday": F.dayofweek("slot_day")})
    rate = None
    for keys in (["city", "weekday"], ["emp_id"]):
        groups, days = counts_before(history, out, keys)
        out = out.join(groups, [*keys, "day"], "left").join(days, "day", "left")
        m, n, all_m, all_n, count = (F.coalesce(x, F.lit(0)) for x in ("m", "n", "all_m", "all_n", "groups"))
        overall = (all_m + 1) / (all_n + 2)
        pq = overall * (1 - overall)
        x = (F.coalesce("squares", F.lit(0.0)) - 2 * overall * all_m + overall * overall * all_n) / pq
        strength = F.greatest(strength_of(x, count, F.greatest(all_n, F.lit(1)), pq), F.lit(1e-6))
        rate = (m + strength * (overall if rate is None else F.col("p_no_show"))) / (n + strength)
        out = out.withColumns({"p_no_show": rate, "visits": n, "missed_before": m}).drop(
            "m", "n", "all_m", "all_n", "groups", "squares")
    return out.drop("day", "weekday")


def no_show_forecast(employees: DataFrame, checkins: DataFrame, start: dt.date | str = "2021-08-25",
                     capacity: int = 100) -> DataFrame:
    """For every row of the serial schedule, the chance that the person does not come,
    judged by visits before the planned day."""
    # Only (emp_id, city) decide a row's day, so the schedule is computed on that projection.
    planned = serial_schedule(employees.select("emp_id", "city"), "city", "emp_id", start, capacity)
    # The schedule is read several times below: compute it once, in the shared folder.
    ensure_checkpoint_dir(employees.sparkSession)
    planned = planned.select("emp_id", "city", "slot_day").checkpoint()
    scored = forecast_from_earlier_visits(planned, attendance_history(checkins))
    return scored.select("emp_id", "city", "slot_day", "p_no_show", "visits", "missed_before")


def misses_before_attending(checkins: DataFrame) -> DataFrame:
    """Per employee, the no-shows recorded before their first vaccination (all of them
    when there is none): how many times they will miss before they come."""
    history = attendance_history(checkins)
    first = history.where(F.col("missed") == 0).groupBy("emp_id").agg(
        F.min(F.struct("event_time", "checkin_id")).alias("_first"))
    joined = history.where(F.col("missed") == 1).join(first, "emp_id", "left")
    before = F.col("_first").isNull() | (F.struct("event_time", "checkin_id") < F.col("_first"))
    return joined.where(before).groupBy("emp_id").agg(F.count(F.lit(1)).alias("misses"))


def reschedule_no_shows(employees: DataFrame, checkins: DataFrame, start: dt.date | str = "2021-08-25",
                        capacity: int = 100, last_day: dt.date | str = "2023-01-06") -> DataFrame:
    """Move people who missed their day to the next free slots, round after round,
    until everyone has come or the slots up to ``last_day`` are used up.

    People are the distinct employees of the roster (city: the smallest of their
    non-NULL cities) in serial order. In round r the people who missed in round r-1
    take free positions in their original order, starting on the day after round r-1
    ends, so nobody is given the day they have just missed. With N people and M_j the set
    still missing in round j, person e's round-r position is ``[N] + [|M_1|] + ... +
    [|M_(r-1)|] + (number of M_r ahead of e)``, where [n] is n filled up to whole days. That
    closed form is
    evaluated for every (person, round) at once, without a loop over rounds. Output per person: planned_day, misses,
    attempts, final_day (NULL when the slots ran out) and status.
    """
    check_capacity(capacity)
    start, last_day = as_date(start), as_date(last_day)
    slots = ((last_day - start).days + 1) * capacity

    def whole_days(people: F.Column) -> F.Column:
        return int_div(people + (capacity - 1), capacity) * capacity

    people = (employees.where(F.col("city").isNotNull()).groupBy("emp_id").agg(F.min("city").alias("city")))
    planned = serial_schedule(people, "city", "emp_id", start, capacity, position_col="pos")
    planned = planned.select("emp_id", "city", "slot_day", "pos")
    total = people.agg(whole_days(F.count(F.lit(1)))).scalar()
    misses = misses_before_attending(checkins)
    person = planned.join(misses, "emp_id", "left").withColumn("misses", F.coalesce("misses", F.lit(0)).cast("long"))
    # Every round reads the placed people again: cut the lineage once, in the shared folder.
    ensure_checkpoint_dir(employees.sparkSession)
    person = person.checkpoint(eager=True)

    rounds = person.where(F.col("misses") > 0).select("emp_id", "pos", F.explode(F.sequence(F.lit(1), "misses")).alias("round"))
    ranked = group_row_index(rounds, ["round"], ["pos"], out="number")
    sizes = rounds.groupBy("round").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("round").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("round", (F.coalesce(F.sum(whole_days(F.col("_size"))).over(earlier), F.lit(0))).alias("_base"))
    placed = ranked.join(bases, "round").withColumn("_p", F.lit(total) + F.col("_base") + F.col("number") - 1)
    final = placed.groupBy("emp_id").agg(F.max("_p").alias("_final"))

    out = person.join(final, "emp_id", "left")
    final_pos = F.coalesce(F.col("_final"), F.col("pos"))
    served = final_pos < F.lit(slots)
    return out.select(
        "emp_id", "city", F.col("slot_day").alias("planned_day"), "misses",
        (F.col("misses") + 1).alias("attempts"),
        F.when(served, day_of_position(start, final_pos, capacity)).alias("final_day"),
        F.when(served, F.lit("vaccinated")).otherwise(F.lit("unserved")).alias("status"))
