"""Reading feed texts as numbers, the one rule every ingest and the staging cast share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, or a
# fraction alone ('.458'). No exponent, no 'NaN' or 'Infinity'.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def feed_number_text(col) -> Column:
    """The text a number is read from: trimmed, ',' thousands separators removed."""
    return F.regexp_replace(F.trim(_c(col)), ",", "")


def parse_decimal(col) -> Column:
    """The text as a double: ``'1,234.5'`` -> 1234.5, ``'.458'`` -> 0.458; unreadable -> null."""
    t = feed_number_text(col)
    return F.when(t.rlike(DECIMAL_PATTERN), t.cast("double"))


def parse_integer(col) -> Column:
    """The text as an int when it is a whole number in range (``'12.0'`` -> 12), else null."""
    d = parse_decimal(col)
    whole = (d == F.floor(d)) & d.between(INT_MIN, INT_MAX)
    return F.when(whole, d.cast("int"))


def parse_trimmed_number(col) -> Column:
    """Text read as a number with surrounding white space ignored; other text -> null."""
    t = F.regexp_replace(_c(col), r"^\s+|\s+$", "")
    return F.when(t.rlike(DECIMAL_PATTERN), t.cast("double"))
