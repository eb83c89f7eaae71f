"""Scalar column functions: dates, spans and text rules."""

from slotplan.functions.dates import (
    as_date, batch_day, batch_number, date_span, day_of_position, format_day, int_div,
    midnight_text, offset_day, parse_day, span_label, utc_day,
)
from slotplan.functions.text import (
    bad_phone, bad_zip, fold_key, is_blank, row_hash63, trim_space,
)

__all__ = [
    "as_date", "bad_phone", "bad_zip", "batch_day", "batch_number", "date_span",
    "day_of_position", "fold_key", "format_day", "int_div", "is_blank", "midnight_text",
    "offset_day", "parse_day", "row_hash63", "span_label", "trim_space",
    "utc_day",
]
