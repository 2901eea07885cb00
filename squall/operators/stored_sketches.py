"""Distinct counts that grow with each delivery, from stored sketches that can be merged.

A sketch of the values seen in one month takes a few kilobytes, whatever the number of rows.  Merged, the sketches of
several months count the values they have together, so old rows are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squall.functions.dates import utc_date
from squall.sources.staging import _fs

# Registers of a stored sketch, as a power of two: estimates err by about 0.8%.
SKETCH_BITS = 14
SUMMARY_SCHEMA = "load_month date, n_rows bigint, sketch binary, loaded_to timestamp"


def sketch_new_months(rows: DataFrame, store: str, value: str, loaded: str = "loaded_at") -> None:
    """Add to ``store`` a summary of the distinct ``value`` for each month with rows loaded since the last call.

    A summary is a row with the month, its number of rows and a sketch.  A month that is still going on gets another row
    from each call, as sketches can be merged.  The latest stored load time becomes a filter on ``loaded``, which Parquet scans
    use to skip older data.  Deliveries are taken to be complete: rows loaded at one instant all come in one call.
    """
    seen = read_summaries(rows.sparkSession, store).agg(F.max("loaded_to")).first()[0]
    new = rows if seen is None else rows.where(F.col(loaded) > F.lit(seen))
    (new.groupBy(F.trunc(utc_date(loaded), "month").alias("load_month"))
     .agg(F.count(F.lit(1)).alias("n_rows"), F.hll_sketch_agg(value, SKETCH_BITS).alias("sketch"), F.max(loaded).alias("loaded_to"))
     .write.mode("append").parquet(store))


def read_summaries(spark: SparkSession, store: str) -> DataFrame:
    """The summaries in a store, none if it doesn't exist yet."""
    fs, path = _fs(spark, store)
    return spark.read.schema(SUMMARY_SCHEMA).parquet(store) if fs.exists(path) else spark.createDataFrame([], SUMMARY_SCHEMA)


def running_distinct(spark: SparkSession, store: str) -> DataFrame:
    """Per month in the store: rows, distinct values in it, and distinct values up to its end, the last two estimated.

    Only the summaries are read, one row per month and call.
    """
    months = read_summaries(spark, store).groupBy("load_month").agg(F.sum("n_rows").alias("n_rows"), F.hll_union_agg("sketch").alias("sketch"))
    so_far = F.hll_union_agg("sketch").over(Window.orderBy("load_month"))
    estimate = lambda sketch: F.hll_sketch_estimate(sketch).cast("double")
    return months.withColumn("so_far", so_far).select(
        "load_month", "n_rows", estimate("sketch").alias("n_distinct"), estimate("so_far").alias("n_distinct_so_far"))
