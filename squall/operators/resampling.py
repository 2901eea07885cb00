"""How surely a group belongs at the top: rankings of many resamples, drawn in one pass.

A resample draws each row a random number of times, once on average (a Poisson bootstrap), so
rows are drawn independently of each other on all machines.  Rows with equal values are drawn together:
the number of times that any of n rows is drawn is a Poisson number with mean n.  Most events harm nobody, so few distinct rows remain.
The random numbers follow from the row's own values, and sums are whole numbers, so every run gives the same result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The chance of a place is known to 0.011 (standard error) or better.
RESAMPLES = 2000


def distinct_values(rows: DataFrame, by: str, measures: Sequence[str]) -> DataFrame:
    """The distinct rows of ``by`` and the measures, with ``n``, how often each occurs."""
    return rows.groupBy(by, *measures).agg(F.count(F.lit(1)).alias("n"))


def resampled_totals(values: DataFrame, by: str, measures: Sequence[str], resamples: int = RESAMPLES) -> DataFrame:
    """Per resample and group that it drew: the sum of each measure, null when any drawn value is null.

    ``values`` is what :func:`distinct_values` gives, with whole numbers as measures.  Totals must fit a long.
    """
    count = len(measures)

    def draw(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Per group: how often it was drawn, then each measure's sum and how often a null was drawn.
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            known = np.stack([batch.column(m).is_valid().to_numpy(zero_copy_only=False) for m in measures], 1)
            value = np.stack([batch.column(m).fill_null(0).to_numpy() for m in measures], 1)
            for i, (group, seed, n) in enumerate(zip(*(batch.column(c).to_pylist() for c in (by, "seed", "n")))):
                drawn = np.random.default_rng(seed & (1 << 64) - 1).poisson(n, resamples)
                sums = found.setdefault(group, np.zeros((1 + 2 * count, resamples), np.int64))
                sums[0] += drawn
                sums[1 : 1 + count] += value[i][:, None] * drawn
                sums[1 + count :] += ~known[i][:, None] * drawn
        for group, sums in found.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([group] * resamples, pa.string()), pa.array(np.arange(resamples)), *map(pa.array, sums)], names)

    numbers = ["drawn", *measures, *(f"nulls_{m}" for m in measures)]
    names = [by, "resample", *numbers]
    # Drawing is heavy for a few bytes of input, so the rows are dealt to all cores, not by their size.
    cores = values.sparkSession.sparkContext.defaultParallelism
    seeded = values.select(by, *measures, "n", F.xxhash64(by, *measures).alias("seed")).repartition(cores)
    parts = seeded.mapInArrow(draw, f"`{by}` string, resample long, " + ", ".join(f"`{c}` long" for c in numbers))
    sums = parts.groupBy("resample", by).agg(*[F.sum(c).alias(c) for c in numbers]).where("drawn > 0")
    return sums.select("resample", by, *[F.when(F.col(f"nulls_{m}") == 0, F.col(m)).alias(m) for m in measures])
