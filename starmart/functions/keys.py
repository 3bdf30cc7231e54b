"""Smart keys and calendar attributes, as native column expressions.

Date keys are ``yyyyMMdd`` text and time keys ``HHmm`` text, built from the wall-clock
text of the source so that no session time zone can shift them.  Malformed or
impossible values give NULL, never an empty key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact text shapes: digits are ASCII only and nothing may follow (\z, not $).
DAY_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MOMENT_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_real_day(day_text: Column | str) -> Column:
    """True when ``yyyy-MM-dd`` text names a day that exists (Feb 30 does not)."""
    return _col(day_text).try_cast("date").isNotNull()


def is_valid_day(text: Column | str) -> Column:
    """True for text that is exactly ``yyyy-MM-dd`` and a real calendar day."""
    c = _col(text)
    return c.rlike(DAY_SHAPE) & is_real_day(c)


def date_key(text: Column | str) -> Column:
    """``yyyy-MM-dd`` text to a ``yyyyMMdd`` key; NULL for anything else."""
    c = _col(text)
    return F.when(is_valid_day(c), F.translate(c, "-", ""))


def moment_has_shape(item: Column | str) -> Column:
    """True for text shaped exactly ``yyyy-MM-dd HH:mm:ss`` with two-digit fields."""
    return _col(item).rlike(MOMENT_SHAPE)


def moment_is_valid(item: Column | str) -> Column:
    """True for a well-shaped moment on a real day with hour 00-23 and minute, second 00-59."""
    c = _col(item)
    return (
        moment_has_shape(c)
        & is_real_day(F.substring(c, 1, 10))
        & (F.substring(c, 12, 2) <= F.lit("23"))
        & (F.substring(c, 15, 2) <= F.lit("59"))
        & (F.substring(c, 18, 2) <= F.lit("59"))
    )


def moment_date_key(item: Column | str) -> Column:
    """Date part of a valid moment as ``yyyyMMdd``; NULL when the moment is invalid."""
    c = _col(item)
    return F.when(moment_is_valid(c), F.translate(F.substring(c, 1, 10), "-", ""))


def moment_time_key(item: Column | str) -> Column:
    """Time part of a valid moment as ``HHmm`` (seconds dropped); NULL when invalid."""
    c = _col(item)
    return F.when(moment_is_valid(c), F.concat(F.substring(c, 12, 2), F.substring(c, 15, 2)))


def split_date_time(text: Column | str) -> tuple[Column, Column]:
    """Date text and time text of ``yyyy-MM-dd HH:mm:ss``, cut at the first space."""
    parts = F.split(_col(text), " ", 2)
    return F.get(parts, 0), F.get(parts, 1)


def key_to_date(key: Column | str) -> Column:
    """A ``yyyyMMdd`` key as a DATE (NULL for a malformed key)."""
    return F.try_to_date(_col(key), "yyyyMMdd")


def key_year(key: Column | str) -> Column:
    return F.substring(_col(key), 1, 4).try_cast("int")


def key_month(key: Column | str) -> Column:
    return F.substring(_col(key), 5, 2).try_cast("int")


def key_day(key: Column | str) -> Column:
    return F.substring(_col(key), 7, 2).try_cast("int")


def weekday_name(key: Column | str) -> Column:
    """English three-letter weekday (Mon to Sun) of a ``yyyyMMdd`` key."""
    return F.dayname(key_to_date(key))


def key_year_month(key: Column | str) -> Column:
    """The ``yyyyMM`` prefix of a date key, used to split stored tables by month."""
    return F.substring(_col(key), 1, 6)


def time_hour(key: Column | str) -> Column:
    return F.substring(_col(key), 1, 2).try_cast("int")


def time_minute(key: Column | str) -> Column:
    return F.substring(_col(key), 3, 2).try_cast("int")


_MICROS_PER_DAY = 86_400_000_000


def utc_day(instant: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(instant))
    return F.date_from_unix_date(F.floor(micros / _MICROS_PER_DAY).cast("int"))


def utc_month(instant: Column | str) -> Column:
    """The UTC calendar month of a timestamp as ``yyyy-MM``."""
    return F.date_format(utc_day(instant), "yyyy-MM")


def key_day_start_micros(key: Column | str) -> Column:
    """Microseconds since the epoch of 00:00:00 UTC on the day of a ``yyyyMMdd`` key."""
    return F.unix_date(key_to_date(key)).cast("long") * _MICROS_PER_DAY


def micros_per_day() -> int:
    return _MICROS_PER_DAY
