"""Rows that arrived long after the feed had moved on to later dates.

A row is late exactly when some event dated more than ``days`` days after it
was loaded strictly earlier.  So it is enough to keep the earliest load time
of each event date: a table with at most one row per calendar day, however many rows
arrive, which can be carried from one batch to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squall.operators.common import lookup_side


def earliest_loads(rows: DataFrame, known: DataFrame | None = None, date: str = "event_date",
                   loaded: str = "loaded_at") -> DataFrame:
    """The earliest load time of each event date in ``rows`` and in ``known``, an earlier result."""
    dated = rows.select(date, loaded).where(F.col(date).isNotNull() & F.col(loaded).isNotNull())
    if known is not None:
        dated = dated.unionByName(known)
    return dated.groupBy(date).agg(F.min(loaded).alias(loaded))


def flag_late(rows: DataFrame, earliest: DataFrame, days: int, date: str = "event_date", loaded: str = "loaded_at") -> DataFrame:
    """Add ``late``; ``earliest`` covers the dates of ``rows``.  Rows without a date or load time are never late."""
    later = Window.orderBy(F.unix_date(date)).rangeBetween(days + 1, Window.unboundedFollowing)
    overtaken = earliest.select(F.col(date).alias("_date"), F.min(loaded).over(later).alias("_overtaken"))
    return (rows.join(lookup_side(overtaken), F.col(date) == F.col("_date"), "left")
            .withColumn("late", F.coalesce(F.col(loaded) > F.col("_overtaken"), F.lit(False)))
            .drop("_date", "_overtaken"))
