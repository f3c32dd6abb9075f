"""Parsing of raw sample text into typed values.

A timestamp is valid when, after trimming, it reads ``yyyy-MM-dd HH:mm:ss`` or
``yyyy-MM-ddTHH:mm:ss``, optionally with a fraction of a second and a ``Z`` or
``+00:00`` suffix, and names a real instant (``2026-02-31`` is invalid). A value is
valid when, after trimming, it is a finite decimal number with an optional sign,
fraction or exponent; tokens such as ``NA``, ``NaN``, ``inf``, ``1d`` or ``12,5``
are not numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted timestamp layout: date, T or space, time, optional fraction, optional UTC suffix.
TIMESTAMP_LAYOUT = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.(\d+))?(Z|\+00:00)?$"
# Accepted number layout: optional sign, digits with optional fraction, optional exponent.
NUMBER_LAYOUT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space removed around raw fields: space, tab, line feed, carriage return, form feed, vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks).

    Trimming a set of characters costs more than parsing a number, so only texts that begin or
    end with a space or control character are trimmed.
    """
    text = _col(c)
    padded = (F.ascii(text) <= 32) | (F.ascii(F.substring(text, -1, 1)) <= 32)
    return F.when(padded, F.trim(text, F.lit(WHITE_SPACE))).otherwise(text)


def parse_timestamp(c: Column | str) -> Column:
    """Parse raw text to a UTC timestamp; null when the text is not a valid instant.

    One anchored pattern check, then the 19 characters of date and time are read without a
    zone (impossible dates and times give null) and counted from the epoch, so no time
    zone is consulted. A fraction keeps microseconds (further digits are dropped).
    """
    text = strip_ws(c)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    since = F.substring(text, 1, 19).try_cast("timestamp_ntz") - epoch
    seconds = since.cast("interval second").cast("long")
    digits = F.substring_index(F.substring_index(F.substring(text, 21, 6), "Z", 1), "+", 1)
    fraction = F.when(F.substring(text, 20, 1) == ".", F.rpad(digits, 6, "0").try_cast("long")).otherwise(F.lit(0))
    return F.when(text.rlike(TIMESTAMP_LAYOUT), F.timestamp_micros(seconds * 1_000_000 + fraction))


def parse_value(c: Column | str) -> Column:
    """Parse raw text to a finite double; null for anything else."""
    text = strip_ws(c)
    number = text.try_cast("double")
    finite = ~F.isnan(number) & (F.abs(number) != F.lit(float("inf")))
    return F.when(text.rlike(NUMBER_LAYOUT) & finite, number)


def host_of(c: Column | str) -> Column:
    """Host part of a ``host:port`` key: text before the first colon, stripped."""
    return strip_ws(F.substring_index(_col(c), ":", 1))
