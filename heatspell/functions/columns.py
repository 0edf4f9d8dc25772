"""Column expressions used by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

# A decimal number as written in observation files: optional sign, digits with
# an optional fraction (or a bare fraction), optional exponent.
DECIMAL_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# The characters such a number may contain.  Text made only of these that
# Spark's cast accepts is exactly a decimal number in the pattern above: the
# cast's other forms need letters (type suffixes, hex, names) or spaces.
DECIMAL_NUMBER_CHARS = "0123456789+-.eE"

# Texts that name non-finite values; they parse, and are then treated as
# unusable readings by is_usable_temperature.
NON_FINITE_TEXTS = ["NaN", "Infinity", "+Infinity", "-Infinity"]

MICROS_PER_DAY = 86_400_000_000


def fixed_field(value: Column, start: int, width: int, trim: bool = True) -> Column:
    """Characters ``start .. start + width - 1`` (1-based) of a line.

    Positions past the end of the line read as empty text.  With ``trim``
    the trailing spaces are removed; leading spaces and case are kept.
    """
    field = F.substring(value, start, width)
    return F.rtrim(field) if trim else field


def is_comment(value: Column, prefix: str = "#") -> Column:
    """True when the very first character(s) of the line equal ``prefix``."""
    return value.startswith(prefix)


def iso_date(text: Column) -> Column:
    """Text that is exactly ``yyyy-MM-dd`` and names a real date, else null.

    Impossible dates (2019-02-30), other separators, missing zero padding,
    spaces, signs and time parts all give null.
    """
    return F.when(F.length(text) == 10, F.try_to_date(text, "yyyy-MM-dd"))


def iso_text(date: Column) -> Column:
    """A date as ``yyyy-MM-dd`` text."""
    return F.date_format(date, "yyyy-MM-dd")


def decimal_number(text: Column) -> Column:
    """Lenient number parsing: a decimal number, or a non-finite text, else null.

    Blank text and junk such as ``abc``, ``n/a``, ``-``, ``24,5`` or ``--.-``
    give null; ``NaN`` and ``-Infinity`` give NaN and negative infinity.
    Never raises, whatever the session's ANSI setting.
    """
    only_number_chars = F.translate(text, DECIMAL_NUMBER_CHARS, "") == F.lit("")
    readable = only_number_chars | text.isin(NON_FINITE_TEXTS)
    return F.when(readable, text.try_cast("double"))


def is_usable_temperature(t: Column) -> Column:
    """True for a temperature that is present, not NaN and finite; else false or null.

    One comparison covers all three cases: Spark orders NaN above positive
    infinity, so ``abs(NaN) < Infinity`` is false, as it is for both
    infinities, and a null compares as null, which filters and ``CASE WHEN``
    treat as false.  Referencing the value once keeps pushed-down filters
    from repeating the parsing that produced it.
    """
    return F.abs(t) < F.lit(float("inf"))


def utc_date(ts: Column, dtype: DataType) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone.

    ``TIMESTAMP`` values are instants, so the day is taken from the number of
    microseconds since the epoch.  ``TIMESTAMP_NTZ`` values carry their wall
    clock already, and ``DATE`` values are returned as they are.
    """
    if isinstance(dtype, DateType):
        return ts
    if isinstance(dtype, TimestampNTZType):
        return F.to_date(ts)
    if isinstance(dtype, TimestampType):
        micros = F.unix_micros(ts)
        days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
        return F.date_from_unix_date(days.cast("int"))
    raise TypeError(f"cannot take a calendar date from {dtype.simpleString()}")
