"""Load once: write an expensive input to Parquet and reuse it afterwards.

A staged copy lives in an attempt folder under the staging location.  Spark's
committer writes ``_SUCCESS`` into the attempt only after every data file is
in place, so an attempt counts as complete exactly when that marker exists.
A run that finds a complete attempt reads it; otherwise it writes a new
attempt.  Partial attempts left by a stopped run are never read, and nothing
is deleted, so the location may sit on shared storage used by several jobs.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def is_complete(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path.rstrip("/") + "/" + MARKER)
    return bool(fs.exists(jpath))


def completed_attempt(spark: SparkSession, location: str) -> str | None:
    """The newest complete attempt under ``location``, or None."""
    fs, jpath = _fs(spark, location)
    if not fs.exists(jpath):
        return None
    names = sorted(
        (s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()),
        reverse=True,
    )
    for name in names:
        if name.startswith("attempt-") and is_complete(spark, f"{location.rstrip('/')}/{name}"):
            return f"{location.rstrip('/')}/{name}"
    return None


def fingerprint(spark: SparkSession, paths: Sequence[str], *parameters: object) -> str:
    """A name for a result: it changes with the files of its inputs (path, size, time of change) and its parameters."""
    known = [repr(parameters)]
    for path in paths:
        fs, jpath = _fs(spark, path)
        files = fs.listFiles(jpath, True)
        while files.hasNext():
            file = files.next()
            known.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(known)).encode("utf-8")).hexdigest()[:16]


def stage_once(
    df: DataFrame,
    location: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Return the staged copy of ``df`` at ``location``, writing it if needed.

    The result is always read back from storage, so later steps start from
    Parquet (column pruning, predicate pushdown, partition pruning) and the
    lineage of ``df`` is cut.

    A partitioned write is rebalanced by its partition columns first when
    adaptive execution is on: each task then writes into few partition
    folders instead of every task writing a small file into every folder,
    and Spark splits a partition value that holds many rows over several
    tasks and merges small ones, so files come out near the advisory size.
    """
    spark = df.sparkSession
    found = completed_attempt(spark, location)
    if found is None:
        found = f"{location.rstrip('/')}/attempt-{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
        if partition_by and spark.conf.get("spark.sql.adaptive.enabled", "true").lower() == "true":
            df = df.hint("rebalance", *partition_by)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(found)
    # An empty partitioned table leaves no file to take the schema from.
    return spark.read.schema(df.schema).parquet(found)
