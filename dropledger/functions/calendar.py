"""Zone-free calendar expressions over ``TIMESTAMP_NTZ`` columns.

Nothing here reads the session time zone: calendar parts, dates and
formatting of zone-free timestamps are the same in every zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from dropledger.config import DEFAULT_CURSOR_START, MAX_YEAR, MIN_YEAR

# Timestamps the source may send: date, space or T, time, optional 1-6 digit fraction.
SOURCE_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def calendar_parts(ts: Column) -> dict[str, Column]:
    """Year, month and day of a zone-free timestamp."""
    return {
        "year": F.year(ts).cast("int"),
        "month": F.month(ts).cast("int"),
        "day": F.dayofmonth(ts).cast("int"),
    }


def time_of_day(ts: Column) -> Column:
    """Time of day as ``HH:mm:ss.SSSSSS``, keeping microseconds."""
    return F.date_format(ts, "HH:mm:ss.SSSSSS")


def year_in_range(ts: Column, min_year: int = MIN_YEAR, max_year: int = MAX_YEAR) -> Column:
    return F.year(ts).between(min_year, max_year)


def parse_source_timestamp(text: Column) -> Column:
    """Parse a source timestamp; NULL unless it matches the accepted format and is a real time."""
    normalised = F.regexp_replace(text, "T", " ")
    return F.when(text.rlike(SOURCE_TIMESTAMP_PATTERN), normalised.try_cast("timestamp_ntz"))


def cursor_text(max_ts: Column, start: dt.datetime = DEFAULT_CURSOR_START) -> Column:
    """The ingest cursor: ``max_ts`` cut to whole seconds, or ``start`` when NULL."""
    fallback = F.lit(start.strftime("%Y-%m-%d %H:%M:%S"))
    return F.coalesce(F.date_format(max_ts, "yyyy-MM-dd HH:mm:ss"), fallback)


def cursor_timestamp(cursor: Column) -> Column:
    return cursor.cast("timestamp_ntz")
