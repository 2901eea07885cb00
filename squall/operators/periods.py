"""Periods: date cutoffs, yearly coverage and date-ordered extracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def filter_after_date(df: DataFrame, cutoff: str = "1992-12-31", date: str = "date") -> DataFrame:
    """Rows dated strictly after ``cutoff`` ('YYYY-MM-DD'); null dates drop out.

    The cutoff is compared as a date, so a Parquet scan of a stored date column
    receives the predicate as a pushed filter.
    """
    return df.where(F.col(date) > F.to_date(F.lit(cutoff)))


def with_year(df: DataFrame, date: str = "date", out: str = "year") -> DataFrame:
    return df.withColumn(out, F.year(date).cast("int"))


def distinct_year_type(df: DataFrame, date: str = "date", typ: str = "event_type") -> DataFrame:
    """Distinct (year, type) pairs; a null year is a value of its own."""
    return with_year(df, date).select("year", typ).distinct()


def types_per_year(df: DataFrame, date: str = "date", typ: str = "event_type") -> DataFrame:
    """Distinct types per year (``n_types``), the null year included.

    Planned as a distinct on (year, type) followed by a count per year, so the
    shuffle carries at most one row per pair and partition.
    """
    return (
        distinct_year_type(df, date, typ)
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("n_types"))
    )


def coverage_cutoff(per_year: DataFrame, threshold: int = 3) -> DataFrame:
    """First year with more than ``threshold`` types, and the sparse years before it.

    Works on the per-year table (one row per year), so the global window is
    over a few dozen rows.
    """
    years = per_year.where(F.col("year").isNotNull())
    everything = Window.partitionBy()
    first = F.min(F.when(F.col("n_types") > threshold, F.col("year"))).over(everything)
    marked = years.withColumn("first_year", first)
    sparse = F.col("first_year").isNull() | (F.col("year") < F.col("first_year"))
    return marked.agg(
        F.min("first_year").cast("int").alias("first_year"),
        F.count(F.when(sparse, F.lit(1))).alias("n_sparse_years"),
        F.count_distinct("year").alias("n_years"),
    )


def first_rows(df: DataFrame, order: Sequence[str], n: int, position: str | None = None) -> DataFrame:
    """The first ``n`` rows in ``order`` (ascending, nulls last).

    Planned as a distributed top-k (each task keeps its best ``n``), never a
    sort of the whole table.  ``position`` numbers the kept rows 1..n.
    """
    keys = [F.col(c).asc_nulls_last() for c in order]
    top = df.orderBy(*keys).limit(n)
    if position is None:
        return top
    return top.withColumn(position, F.row_number().over(Window.orderBy(*keys)).cast("int")).select(
        position, *df.columns
    )
