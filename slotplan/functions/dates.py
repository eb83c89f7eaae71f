"""Date functions of the drive, all as native Spark expressions (no Python per row).

Days are ``DateType`` throughout, so session time zones never shift a slot. Timestamps
are turned into their UTC calendar day from epoch microseconds, which does not depend
on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotplan.functions.text import trim_space

# Day-first date text: one or two digits for day and month, four for the year.
DAY_FIRST_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
DAY_FIRST_FORMAT = "d/M/yyyy"
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value: str | _dt.date) -> _dt.date:
    """Parse a start given as a date, ISO ``yyyy-MM-dd`` or day-first ``d/M/yyyy`` text."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    text = value.strip()
    if "/" in text:
        return _dt.datetime.strptime(text, "%d/%m/%Y").date()
    return _dt.date.fromisoformat(text)


def parse_day(text: Column | str) -> Column:
    """Day-first text to a date; anything malformed or impossible gives NULL.

    Surrounding white space is ignored. ``try_to_date`` never raises under ANSI mode,
    and the pattern check rejects what the lenient parser would accept (5-digit years,
    ISO dates).
    """
    t = trim_space(text)
    return F.when(t.rlike(DAY_FIRST_PATTERN), F.try_to_date(t, DAY_FIRST_FORMAT))


def offset_day(day: Column | str, days: Column | str | int) -> Column:
    """Add whole calendar days (leap days count) to a date."""
    n = F.lit(days) if isinstance(days, int) else _col(days)
    return F.date_add(_col(day), n.cast("int"))


def format_day(day: Column | str) -> Column:
    """A date as ``dd/MM/yyyy`` text with zero-padded day and month."""
    return F.date_format(_col(day), "dd/MM/yyyy")


def midnight_text(day: Column | str) -> Column:
    """A date as the midnight stamp text ``yyyy-MM-dd 00:00:00``."""
    return F.concat(F.date_format(_col(day), "yyyy-MM-dd"), F.lit(" 00:00:00"))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    days = F.call_function("div", micros - F.pmod(micros, F.lit(MICROS_PER_DAY)), F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def date_span(first: Column | str, last: Column | str) -> Column:
    """Days from ``first`` to ``last``; one day spans zero."""
    return F.datediff(_col(last), _col(first)).cast("long")


def span_label(span_days: Column | str) -> Column:
    """A span as the legacy interval text: '312 hours' for 13 days, '0 seconds' for none."""
    s = _col(span_days)
    return F.when(s.isNull(), F.lit(None).cast("string")).when(s == 0, F.lit("0 seconds")).otherwise(
        F.concat((s * 24).cast("string"), F.lit(" hours")))


def batch_number(position: Column | str, capacity: int) -> Column:
    """1-based batch of size ``capacity`` for a 1-based position."""
    check_capacity(capacity)
    p = _col(position).cast("long")
    return int_div(p - 1, capacity) + 1


def int_div(value: Column, divisor: int | Column) -> Column:
    """Integral division of non-negative longs (SQL ``div``)."""
    d = F.lit(divisor) if isinstance(divisor, int) else divisor
    return F.call_function("div", value.cast("long"), d.cast("long"))


def day_of_position(start: _dt.date | str, position0: Column, capacity: int | Column) -> Column:
    """The slot day of a 0-based queue position under ``capacity`` people a day."""
    return F.date_add(F.lit(as_date(start)), int_div(position0, capacity).cast("int"))


def batch_day(start: _dt.date | str, batch: Column | str) -> Column:
    """The day of 1-based batch ``batch`` counted from ``start``; NULL stays NULL."""
    return F.date_add(F.lit(as_date(start)), (_col(batch) - 1).cast("int"))


def check_capacity(capacity) -> None:
    if capacity is None or int(capacity) < 1:
        raise ValueError(f"daily capacity must be at least 1, got {capacity!r}")
