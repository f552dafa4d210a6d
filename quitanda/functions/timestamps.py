"""Timestamp and calendar expressions.

Timestamps are ``TIMESTAMP_NTZ`` throughout: the exports carry local wall-clock time without a
zone, and differences must not shift across daylight-saving changes of the session zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted text form of a timestamp in the exports.
TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Default calendar of the date dimension, both ends included.
CALENDAR_START = dt.date(2016, 1, 1)
CALENDAR_END = dt.date(2018, 12, 31)


def parse_timestamp(col: Column) -> Column:
    """Text ``yyyy-MM-dd HH:mm:ss`` naming a real date and time, else null.

    ``try_cast`` alone also accepts a ``T`` separator, surrounding spaces or a bare year,
    so the exact shape is checked first; impossible dates then fail the cast.
    """
    return F.when(col.rlike(TIMESTAMP_SHAPE), col.try_cast("timestamp_ntz"))


def parse_timestamp_strict(col: Column) -> Column:
    """Like :func:`parse_timestamp`, but a non-null value that fails to parse raises."""
    return F.when(col.isNull(), F.lit(None).cast("timestamp_ntz")).otherwise(
        F.when(col.rlike(TIMESTAMP_SHAPE), col.cast("timestamp_ntz")).otherwise(
            F.raise_error(F.concat(F.lit("unparseable timestamp: "), col)).cast("timestamp_ntz")
        )
    )


def elapsed_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, truncated toward zero (a bigint).

    From 23:00 on 1 January to 01:00 on 3 January is 1, where ``datediff`` would say 2.
    """
    return F.extract(F.lit("DAY"), (end - start).cast("interval day")).cast("bigint")


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Exact seconds from ``start`` to ``end`` as ``decimal(20,6)``."""
    return (end - start).cast("interval second").cast("decimal(20,6)")


def elapsed_hours(start: Column, end: Column, scale: int = 2) -> Column:
    """Elapsed seconds divided by 3600, rounded half away from zero, as ``decimal(12,scale)``."""
    return F.round(elapsed_seconds(start, end) / F.lit(3600), scale).cast(f"decimal(12,{scale})")


def date_key(ts: Column, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> Column:
    """Calendar key of a timestamp's date: days since ``start`` plus one; null outside the calendar.

    This is the key that :func:`quitanda.plans.warehouse.build_dim_date` assigns, so resolving a
    date needs no join.
    """
    d = F.to_date(ts)
    inside = (d >= F.lit(start)) & (d <= F.lit(end))
    return F.when(inside, (F.datediff(d, F.lit(start)) + 1).cast("bigint"))


def key_to_date(key: Column, start: dt.date = CALENDAR_START) -> Column:
    """Inverse of :func:`date_key`."""
    return F.date_add(F.lit(start), (key - 1).cast("int"))


def month_start(year: Column, month: Column) -> Column:
    """First day of a calendar month."""
    return F.make_date(year, month, F.lit(1))


def month_name(d: Column) -> Column:
    """English month name, e.g. ``January``."""
    return F.date_format(d, "MMMM")


def day_name(d: Column) -> Column:
    """English day name, e.g. ``Monday``."""
    return F.date_format(d, "EEEE")


def iso_day_of_week(d: Column) -> Column:
    """Monday 1 to Sunday 7."""
    return (F.weekday(d) + 1).cast("int")


def format_timestamp(col: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a timestamp."""
    return F.date_format(col, TIMESTAMP_FORMAT)
