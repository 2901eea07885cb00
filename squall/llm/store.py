"""Intermediate tables on the storage that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from squall.session import fresh_dir


def written(df: DataFrame, purpose: str, codec: str = "zstd") -> DataFrame:
    """``df`` as a table written under the session's checkpoint folder and read back.

    Later steps then start from files: nothing is computed twice, and lost
    executors lose no more than the tasks they were running.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.option("compression", codec).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
