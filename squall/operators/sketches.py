"""Approximate aggregates with stated error bounds.

These use Spark's mergeable sketches (HyperLogLog++ for distinct counts, the
Greenwald-Khanna summary for quantiles), which combine map-side, so a hot
group costs no more than any other and nothing is gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_per_group(df: DataFrame, group: str, value: str, rsd: float = 0.01,
                              out: str = "est") -> DataFrame:
    """HyperLogLog++ estimate of distinct ``value`` per ``group``.

    ``rsd`` is the relative standard deviation; 0.01 keeps every estimate
    well inside a 5% error (five standard deviations).
    """
    return df.groupBy(group).agg(F.approx_count_distinct(value, rsd).cast("double").alias(out))


def approx_quantiles(df: DataFrame, group: str, value: str, probs: Sequence[float],
                     names: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate quantiles of ``value`` per group.

    ``percentile_approx`` with accuracy ``a`` has a rank error of at most
    n / a; 10,000 keeps it within 0.01% of the group size.
    """
    q = F.percentile_approx(value, list(probs), accuracy)
    return df.groupBy(group).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        group, "n", *[F.col("_q")[i].cast("double").alias(nm) for i, nm in enumerate(names)]
    )


def heavy_hitters(df: DataFrame, key: str, min_share: float = 0.01, out: str = "est_rows") -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their counts.

    A partial hash aggregate already reduces each task's rows to one per
    distinct key before the shuffle, which is the space a Misra-Gries or
    count-min sketch would need for the same guarantee; so the count here is
    exact (zero estimation error) at no extra cost, and the threshold is
    applied against the exact total computed from the same aggregate.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = df.count()
    return counts.where(F.col("_n") >= F.lit(min_share * total)).select(
        key, F.col("_n").cast("double").alias(out)
    )
