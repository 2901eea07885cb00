"""Totals as they stood at the end of each past period, from one pass over the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def totals_as_of(rows: DataFrame, period: Column, by: str, measures: Sequence[str], counts: Column, out: str = "as_of_year") -> DataFrame:
    """Per period that any row falls in, and per group: the sums over the rows of that period and all before.

    Only rows for which ``counts`` holds are summed; the others just make their period known.  A sum is null when any of its values
    is.  The rows are summed per period and group once.  Each such partial sum then goes to all later periods, so the
    running totals cover groups that got nothing new in a period.
    """
    group = F.when(counts, F.col(by)).alias(by)
    partial = rows.groupBy(period.alias("_period"), group).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(m).alias(m) for m in measures], *[F.count(m).alias(f"_known_{m}") for m in measures])
    periods = F.collect_set("_period").over(Window.partitionBy())
    later = F.explode(F.filter("_periods", lambda p: p >= F.col("_period")))
    spread = partial.withColumn("_periods", periods).where(F.col(by).isNotNull()).withColumn(out, later)
    return spread.groupBy(out, by).agg(*[F.when(F.sum(f"_known_{m}") == F.sum("_n"), F.sum(m)).alias(m) for m in measures])
