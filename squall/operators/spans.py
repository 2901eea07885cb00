"""Spans of days: joining those that touch, and counting how many run on each day.

Rows are first reduced to one per group and first day.  What follows then handles no
more rows per group than there are days, however many events a group has.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_day(date: Column | str, end: Column | str) -> Column:
    """The day a span ends: ``end``, or ``date`` itself where that is null or earlier."""
    return F.greatest(date, end)


def per_first_day(rows: DataFrame, keys: Sequence[str], sums: Mapping[str, Column], first: str = "date", last: str = "last_date",
                  count: str = "n_events") -> DataFrame:
    """Per group and first day: the latest end, the number of rows and the sums, nulls counting as 0."""
    return rows.groupBy(*keys, first).agg(
        F.max(last).alias(last), F.count(F.lit(1)).alias(count), *[F.coalesce(F.sum(value), F.lit(0)).alias(name) for name, value in sums.items()])


def join_touching(days: DataFrame, keys: Sequence[str], sums: Sequence[str], first: str = "date", last: str = "last_date",
                  first_out: str = "first_date") -> DataFrame:
    """Join the spans of each group that share a day or lie on adjacent days, and so on transitively.

    ``days`` has one row per group and first day, as :func:`per_first_day` gives.  In order of the first day, a span opens a
    new stretch when a free day lies before it, that is, when all earlier spans ended more than a day before.
    """
    order = Window.partitionBy(*keys).orderBy(first)
    reached = F.max(last).over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col(first) <= F.date_add(reached, 1), 0).otherwise(1)
    stretches = days.withColumn("_opens", opens).withColumn("_nth", F.sum("_opens").over(order))
    return stretches.groupBy(*keys, "_nth").agg(
        F.min(first).alias(first_out), F.max(last).alias(last), *[F.sum(c).alias(c) for c in sums]).drop("_nth")


def running_per_day(rows: DataFrame, first: str = "date", last: str = "last_date", day: str = "date") -> DataFrame:
    """For every day from the earliest first to the latest last one: spans that run on it and spans that begin on it.

    Each span counts as one more on its first day and one less on the day after its last, so no row is repeated per day; the running
    sum goes over these changes, of which a day has one.
    """
    changes = F.explode(F.array(
        F.struct(F.col(first).alias("day"), F.lit(1).alias("change"), F.lit(1).alias("begun")),
        F.struct(F.date_add(last, 1).alias("day"), F.lit(-1).alias("change"), F.lit(0).alias("begun"))))
    per_day = rows.select(changes.alias("c")).groupBy("c.day").agg(F.sum("c.change").alias("change"), F.sum("c.begun").alias("begun"))
    order = Window.orderBy("day")
    steps = per_day.select("day", "begun", F.sum("change").over(order).alias("n_active"), F.lead("day").over(order).alias("until"))
    # Days on which nothing changes are like the day before, but nothing begins.
    filled = steps.where("until is not null").select(
        "day", "begun", "n_active", F.explode(F.sequence("day", F.date_sub("until", 1))).alias("_each"))
    return filled.select(F.col("_each").alias(day), "n_active", F.when(F.col("_each") == F.col("day"), F.col("begun")).otherwise(0).alias("n_begun"))
