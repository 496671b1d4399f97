"""Strict and lenient typing of text and JSON values.

Strict parsers raise (under ANSI mode, the Spark default) on a value that does
not fit its type, failing the job as a load should. Lenient parsers yield NULL
for that value only. Integers are read through ``decimal(38,0)`` so that a
numeric text with a fraction rounds half away from zero instead of failing.
"""

from pyspark.sql import Column, functions as F

_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# ISO 8601: date, optionally T or blank plus clock time, optional fraction,
# optional offset or Z (the offset is ignored: the wall clock is kept).
_ISO_TIMESTAMP = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?$"
)


def strict_integer(value: Column) -> Column:
    """Integer from a number or numeric text; raises on anything else."""
    return value.cast("decimal(38,0)").cast("bigint")


def strict_decimal(value: Column, precision: int, scale: int) -> Column:
    """Decimal rounded half away from zero; raises on non-numbers and overflow."""
    return value.cast(f"decimal({precision},{scale})")


def lenient_integer(value: Column) -> Column:
    """Integer from a number or numeric text; NULL when it cannot be read."""
    return value.try_cast("decimal(38,0)").try_cast("bigint")


def lenient_decimal(value: Column, precision: int, scale: int) -> Column:
    """Decimal rounded half away from zero; NULL when it cannot be read or fit."""
    return value.try_cast(f"decimal({precision},{scale})")


def lenient_text_integer(text: Column) -> Column:
    """Plain integer text (optional sign, digits only) or NULL."""
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("bigint"))


def lenient_text_decimal(text: Column, precision: int, scale: int) -> Column:
    """Plain decimal text rounded half away from zero to ``scale``, or NULL."""
    return F.when(text.rlike(_DECIMAL_TEXT), text.try_cast(f"decimal({precision},{scale})"))


def lenient_text_date(text: Column) -> Column:
    """``yyyy-MM-dd`` text as a date, or NULL (also for impossible dates)."""
    return F.when(text.rlike(_DATE_TEXT), text.try_cast("date"))


def lenient_iso_timestamp(text: Column) -> Column:
    """ISO 8601 text as a zone-less timestamp keeping the local wall clock.

    Accepts ``yyyy-MM-dd`` optionally followed by ``T`` or a blank and
    ``HH:mm:ss`` with an optional fraction and an optional offset or ``Z``;
    the offset is dropped, a missing time is midnight. Anything else, such as
    epoch seconds, ``dd/MM/yyyy HH:mm``, ``n/a`` or '', gives NULL.
    """
    date = F.regexp_extract(text, _ISO_TIMESTAMP, 1)
    clock = F.regexp_extract(text, _ISO_TIMESTAMP, 2)
    fraction = F.substring(F.regexp_extract(text, _ISO_TIMESTAMP, 3), 1, 7)
    normalized = F.concat(
        date, F.lit(" "), F.when(clock == "", F.lit("00:00:00")).otherwise(clock), fraction
    )
    return F.when(text.rlike(_ISO_TIMESTAMP), normalized.try_cast("timestamp_ntz"))


def day_of(ts: Column) -> Column:
    """Calendar day of a timestamp or date, as a date."""
    return ts.cast("date")


def month_of(d: Column) -> Column:
    """First day of the month of a date, as a date."""
    return F.trunc(d, "MONTH")
