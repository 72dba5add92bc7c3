"""Order dates and their calendar parts.

Order payloads carry a date in one of three shapes: ``yyyy-MM-dd``,
``yyyy-MM-dd HH:mm:ss`` or month-first ``M/d/yyyy``. A blank date means
"unknown" and parses to null; any other text, or an impossible calendar date
such as 2020-02-30, is invalid. Timestamps have no time zone, so parsing never
depends on that of the session.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted date shapes: a pattern, and the regex group of year, month, day, hour,
# minute and second (0 when the shape has no such part). ISO text needs no groups.
ISO = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-5][0-9])?\z", None)
MONTH_FIRST_DATE = (r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z", (3, 1, 2, 0, 0, 0))
DATE_SHAPES = (ISO, MONTH_FIRST_DATE)


def _from_shape(text: Column, pattern: str, groups: tuple[int, ...] | None) -> Column:
    """One check of the shape, then a cast of the text in ISO order."""
    iso = text
    if groups is not None:
        date, time = ([f"${g}" if g else "00" for g in part] for part in (groups[:3], groups[3:]))
        iso = F.regexp_replace(text, pattern, "-".join(date) + " " + ":".join(time))
    return F.when(text.rlike(pattern), iso.try_cast("timestamp_ntz"))


def is_blank(text: Column) -> Column:
    return F.trim(text) == ""


def parse_order_date(text: Column, shapes=DATE_SHAPES) -> Column:
    """A timestamp_ntz from an order date field; null if blank or invalid."""
    return F.coalesce(*[_from_shape(text, p, g) for p, g in shapes])


def date_parts(order_ts: Column) -> tuple[Column, Column]:
    """Calendar date and year of an order time (null stays null)."""
    return F.to_date(order_ts), F.year(order_ts)


def timestamp_ntz(value) -> Column:
    """A timestamp_ntz literal from text, a date, a datetime or a Column.

    A date-only text or date means midnight, so an end bound of
    '2022-06-30' excludes later times on that day.
    """
    if value is None:
        return None
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        value = value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")
