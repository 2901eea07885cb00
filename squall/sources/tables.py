"""Loading the event table and its lookups from a folder of Parquet tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from squall.sources.schema import LOOKUP_SCHEMAS, RAW_SCHEMA

# Lookups of up to so many rows and bytes are read once and become part of the plan.
LOCAL_ROWS = 20_000
LOCAL_BYTES = 16 << 20

def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """``<base>/<name>.parquet`` as a DataFrame (schema from the Parquet footer)."""
    return spark.read.parquet(table_path(base, name))


def read_lookup(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A lookup table, read right away if it is small.

    Its rows are then in the plan, so that Spark knows their number and needs no further job to look at them.
    A larger table stays on storage.
    """
    table = spark.read.schema(LOOKUP_SCHEMAS[name]).parquet(table_path(base, name))
    rows = table.limit(LOCAL_ROWS + 1).toArrow()
    return spark.createDataFrame(rows, table.schema) if rows.num_rows <= LOCAL_ROWS and rows.nbytes <= LOCAL_BYTES else table


class StormTables:
    """The raw event records and the four lookups that clean them.

    Tables are opened on first use, so a job only reads what it needs.  Their schemas are declared, which saves a look at each file.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    @cached_property
    def events(self) -> DataFrame:
        return self.spark.read.schema(RAW_SCHEMA).parquet(table_path(self.base, "storm_events"))

    @cached_property
    def label_map(self) -> DataFrame:
        return read_lookup(self.spark, self.base, "label_map")

    @cached_property
    def event_types(self) -> DataFrame:
        return read_lookup(self.spark, self.base, "event_types")

    @cached_property
    def rank_codes(self) -> DataFrame:
        return read_lookup(self.spark, self.base, "rank_codes")

    @cached_property
    def magnitude_codes(self) -> DataFrame:
        return read_lookup(self.spark, self.base, "magnitude_codes")


def load_storm_tables(spark: SparkSession, base: str) -> StormTables:
    return StormTables(spark, base)
