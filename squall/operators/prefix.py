"""Positions in a global order without a single-task window.

The position in an order over a whole table would, as one window, pull every row
into one task.  Here the order is cut into pieces: a per-piece summary (one
row per piece) is accumulated with a window over that small table, and the
exact value inside a piece comes from work partitioned by the piece.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squall.session import work_root


def global_row_number(df: DataFrame, order: Sequence[Column], out: str) -> DataFrame:
    """Add ``out``: 1, 2, ... in ``order``, which must be a total order of the rows.

    The rows are range-partitioned and sorted by the whole order (Spark samples
    the keys for the split points, so a value of the leading key shared by many
    rows is still spread over many tasks by the later keys), and each row gets
    its place inside its partition.  The sorted rows are checkpointed so the
    partition a row landed in is fixed; a partition's offset is then the row
    count of all earlier partitions, a running sum over one row per partition.
    """
    work_root(df.sparkSession)
    placed = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_place", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    per_part = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_first"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_part", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return (
        placed.join(F.broadcast(offsets), "_part")
        .withColumn(out, F.col("_offset") + F.col("_place") - F.col("_first") + F.lit(1))
        .drop("_part", "_place", "_first", "_offset")
    )
