"""Parsing of month/day/year date-time text.

The feed writes begin dates as ``M/D/YYYY h:m:s`` with one- or two-digit
month, day, hour, minute and second (``4/18/1950 0:00:00`` and
``04/08/1995 00:00:00`` are both valid).  Every other shape - a date without a
time, ISO dates, trailing text, impossible dates such as ``2/30/1995`` or an
hour of 24 - is not a date and gives null.  The value is a wall-clock time with
no zone, so the calendar date never shifts with the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One- or two-digit month/day, four-digit year, one- or two-digit h:m:s, and
# nothing after it (``\z``: a trailing line break is extra text too).
MDY_HMS = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})\z"
# The same fields rearranged as ``YYYY-M-D h:m:s``, which a cast reads.
ISO_ORDER = "$3-$1-$2 $4:$5:$6"


def parse_mdy_timestamp(text: Column | str) -> Column:
    """``timestamp_ntz`` of the text, or null when it is not a valid date-time.

    The shape test and the rearrangement into ISO order are single regular
    expression passes; the cast to ``timestamp_ntz`` then rejects impossible
    dates and times (2/30, hour 24) and never shifts by a time zone.
    """
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(MDY_HMS), F.regexp_replace(t, MDY_HMS, ISO_ORDER).try_cast("timestamp_ntz"))


def parse_mdy_date(text: Column | str) -> Column:
    """Calendar date of :func:`parse_mdy_timestamp`; the time of day is dropped."""
    return parse_mdy_timestamp(text).cast("date")


def utc_date(instant: Column | str) -> Column:
    """The calendar date of a timestamp in UTC, whatever the session's time zone."""
    t = F.col(instant) if isinstance(instant, str) else instant
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(86_400_000_000)).cast("int"))
