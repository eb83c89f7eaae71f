"""Text rules for roster records, as native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape rules of a roster export row, in the order they are reported.
ZIP_PATTERN = r"^[0-9]{5}\z"
PHONE_PATTERN = r"^[0-9]{3}-[0-9]{3}-[0-9]{4}\z"
# Unicode white space at either end of a value (Java regex, Unicode classes on).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(text: Column | str) -> Column:
    """Remove surrounding white space (tabs and line breaks included)."""
    return F.regexp_replace(_col(text), _EDGE_SPACE, "")


def fold_key(text: Column | str) -> Column:
    """Case- and space-insensitive key: trimmed and lower-cased; '' becomes NULL."""
    key = F.lower(trim_space(text))
    return F.when(key != "", key)


def is_blank(text: Column | str) -> Column:
    """True when the text is NULL or only white space."""
    t = _col(text)
    return t.isNull() | (trim_space(t) == "")


def bad_zip(zip_code: Column | str) -> Column:
    """True unless the zip is exactly five ASCII digits."""
    z = _col(zip_code)
    return z.isNull() | ~z.rlike(ZIP_PATTERN)


def bad_phone(phone: Column | str) -> Column:
    """True unless the phone is exactly NNN-NNN-NNNN in ASCII digits."""
    p = _col(phone)
    return p.isNull() | ~p.rlike(PHONE_PATTERN)


def row_hash63(*cols: Column | str) -> Column:
    """A non-negative 63-bit hash of the given columns (NULL-safe, order-sensitive)."""
    return F.xxhash64(*[_col(c) for c in cols]).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
