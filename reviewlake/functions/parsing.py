"""Strict, mode-independent parsing of review text fields.

Spark 4 evaluates casts in ANSI mode, where ``CAST('x' AS INT)`` fails the job, while a lenient
session would turn ``'4.7'`` into 4 and ``'2014'`` into a date. These expressions give the same
answer under either setting: a regular expression decides whether the text has the required
shape, and ``try_cast`` turns the matched text into a value or NULL (out of range, or an invalid
calendar day such as February 30).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A whole number, optionally signed, with surrounding white space.
WHOLE_NUMBER_PATTERN = r"^\s*([+-]?[0-9]+)\s*$"
# A calendar date written year-month-day; month and day may have one digit.
YMD_DATE_PATTERN = r"^\s*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})\s*$"
# Any decimal number, with an optional fraction and exponent.
DECIMAL_PATTERN = r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _cast_match(c: Column | str, pattern: str, target: str) -> Column:
    """Cast the pattern's first group, skipping non-matches: a cast of ``''`` would only fail,
    and a failing cast costs far more than the test for an empty match."""
    text = F.regexp_extract(_col(c), pattern, 1)
    return F.when(text != F.lit(""), text.try_cast(target))


def whole_int(c: Column | str) -> Column:
    """Text as a 32-bit whole number after trimming white space, else NULL.

    ``' 5'`` and ``'05'`` give 5; ``'4.0'``, ``'4.5'``, ``'five'`` and ``''`` give NULL.
    """
    return _cast_match(c, WHOLE_NUMBER_PATTERN, "int")


def whole_long(c: Column | str) -> Column:
    """Text as a 64-bit whole number after trimming white space, else NULL."""
    return _cast_match(c, WHOLE_NUMBER_PATTERN, "bigint")


def decimal_number(c: Column | str) -> Column:
    """Text as a double when it is a decimal number, else NULL."""
    return _cast_match(c, DECIMAL_PATTERN, "double")


def ymd_date(c: Column | str) -> Column:
    """Text as a valid calendar date written year-month-day, else NULL.

    ``'2014-7-9'`` gives 2014-07-09; ``'2015-02-30'``, ``'2014/07/09'``, ``'2014'`` and ``'soon'``
    give NULL.
    """
    return _cast_match(c, YMD_DATE_PATTERN, "date")


def utf8(c: Column | str) -> Column:
    """Bytes decoded as UTF-8 text; NULL stays NULL."""
    return _col(c).cast("string")


def to_type(c: Column, source: T.DataType, target: T.DataType) -> Column:
    """Convert a column to ``target``, parsing text strictly and casting other types safely."""
    if source == target:
        return c
    if isinstance(source, T.StringType):
        if isinstance(target, T.IntegerType):
            return whole_int(c)
        if isinstance(target, T.LongType):
            return whole_long(c)
        if isinstance(target, T.DateType):
            return ymd_date(c)
        if isinstance(target, T.DoubleType):
            return decimal_number(c)
    return c.try_cast(target)


def utc_text(ts: Column | str) -> Column:
    """A timestamp as UTC text ``yyyy-MM-dd HH:mm:ss`` plus its fraction without trailing zeros.

    Independent of the session time zone: the text is counted from the epoch, so two instants an hour
    apart differ even where clocks go back.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), epoch).cast("string")
