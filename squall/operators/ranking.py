"""Totals per group, rankings and top-k.

The four impact measures are summed in one aggregate, so the fact table is
read and shuffled once however many rankings are built from it.  Rankings
then work on that small table of totals; the fact table is never sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squall.functions.numbers import strict_sum


def grouped_totals(df: DataFrame, by: str | Sequence[str], measures: Sequence[str],
                   skip_nulls: bool = False) -> DataFrame:
    """Sum each measure per group.

    By default a group's total is null when any of its values is null (a
    missing value makes the total unknown); ``skip_nulls=True`` gives SQL
    behaviour.  Decimal inputs stay exact.
    """
    keys = [by] if isinstance(by, str) else list(by)
    agg = [(F.sum(m) if skip_nulls else strict_sum(m)).alias(m) for m in measures]
    return df.groupBy(*keys).agg(*agg)


def rank_measures(totals: DataFrame, by: str, measures: Sequence[str],
                  units: Mapping[str, float] | None = None, k: int | None = None, within: Sequence[str] = ()) -> DataFrame:
    """One row per (measure, group): ``total`` as double and its ``rank``.

    With ``within``, each distinct value of these columns has rankings of its own.

    Order: total descending with nulls last, ties by the group label ascending.
    ``units`` divides a measure's total after summing (report units); ``k``
    keeps ranks 1..k per measure, cutting ties at the boundary.
    """
    units = dict(units or {})
    stacked = totals.select(
        *within,
        by,
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(m).alias("measure"),
                        (F.col(m).cast("double") / F.lit(float(units.get(m, 1)))).alias("total"),
                    )
                    for m in measures
                ]
            )
        ).alias("_m"),
    ).select(*within, F.col("_m.measure").alias("measure"), by, F.col("_m.total").alias("total"))
    w = Window.partitionBy(*within, "measure").orderBy(F.col("total").desc_nulls_last(), F.col(by).asc())
    ranked = stacked.withColumn("rank", F.row_number().over(w).cast("int"))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked


def top_totals(totals: DataFrame, by: str, measure: str, unit: float = 1.0, k: int = 7,
               out: str | None = None) -> DataFrame:
    """``rank, <by>, <out>``: the first ``k`` groups by one measure's total."""
    out = out or f"total_{measure}"
    ranked = rank_measures(totals.select(by, measure), by, [measure], {measure: unit}, k)
    return ranked.select("rank", by, F.col("total").alias(out))


def overlap(a: DataFrame, b: DataFrame, by: str) -> DataFrame:
    """Groups present in both rankings."""
    return a.select(by).intersect(b.select(by))


def top_per_group(df: DataFrame, group: Sequence[str], label: str, value: str, k: int) -> DataFrame:
    """Rank labels within each group by ``value`` descending (ties by label) and keep 1..k.

    Run on aggregated rows: the window partitions by the group, so a group
    with most of the data still holds only one row per label.
    """
    w = Window.partitionBy(*group).orderBy(F.col(value).desc_nulls_last(), F.col(label).asc())
    return (
        df.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select(*group, "rank", label, value)
    )
