"""Lenient parsing of raw text fields into typed values, never raising on bad input."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.text import blank_to_null

_INT_TEXT = r"^[+-]?[0-9]+$"
_MONEY_TEXT = r"^[+-]?[0-9]+(\.[0-9]{1,2})?$"
_NUMBER_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a ``timestamp_ntz``, as written.

    Built from the date and the time-of-day fields, which read the value as
    written; converting to an instant would apply the session time zone and
    shift window edges around daylight-saving changes.
    """
    t = _col(ts)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = F.hour(t).cast("long") * 3600 + F.minute(t).cast("long") * 60
    micros = (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("long")
    return days * 86_400_000_000 + seconds * 1_000_000 + micros


def ntz_literal(value: datetime) -> Column:
    """A ``timestamp_ntz`` literal with exactly the wall-clock fields of ``value``.

    ``lit(datetime)`` goes through the Python process's local zone and the
    session zone before it becomes ``timestamp_ntz``; text does not.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def lenient_int(c: Column | str) -> Column:
    """An integer written in text, after stripping white space; NULL if blank or not an int."""
    s = blank_to_null(c)
    return F.when(s.rlike(_INT_TEXT), s.try_cast("int"))


def lenient_decimal(c: Column | str, precision: int = 12, scale: int = 2) -> Column:
    """A money amount with at most ``scale`` decimals that fits ``decimal(precision, scale)``."""
    s = blank_to_null(c)
    return F.when(s.rlike(_MONEY_TEXT), s.try_cast(f"decimal({precision},{scale})"))


def lenient_double(c: Column | str) -> Column:
    """Any decimal number written in text (``34.0``, `` 41``), as a double; NULL otherwise."""
    s = blank_to_null(c)
    return F.when(s.rlike(_DECIMAL_TEXT), s.try_cast("double"))


def strict_number_double(c: Column | str) -> Column:
    """The whole text as an optional minus, digits and an optional fraction; else NULL.

    ``NaN``, ``inf``, ``abc`` and ``-`` give NULL, unlike a plain cast to double.
    """
    s = _col(c)
    return F.when(s.rlike(_NUMBER_TEXT), s.try_cast("double"))


def kv_field(line: Column | str, key: str) -> Column:
    """The value of ``key`` in a line of space-separated ``key=value`` fields.

    A key starts the line or follows white space; its value runs up to the white
    space before the next ``name=`` or to the end, so values may hold spaces.
    The first occurrence wins; a missing key or an empty value gives NULL.
    """
    pattern = rf"(?:^|\s){key}=(.*?)(?=\s+[A-Za-z0-9_]+=|\s*$)"
    value = F.regexp_extract(_col(line), pattern, 1)
    return F.when(value != "", value)
