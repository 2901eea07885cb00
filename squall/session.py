"""Session helpers: a sensible local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "squall") -> SparkSession:
    """A local session for tests and single-machine runs.

    Cluster jobs should use the session their launcher builds; nothing in the
    library depends on the settings made here beyond UTC wall-clock handling.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    It is the session's ``spark.checkpoint.dir``, which a cluster points at
    shared storage.  Only when the session names none (a local run or a test)
    is a fresh temporary folder made and registered as the checkpoint folder;
    on a cluster, whose executors could not share it, that is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
    local = tempfile.mkdtemp(prefix="squall-work-")
    sc.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return (sc.getCheckpointDir() or local).rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the work root for one run's outputs."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def stable_dir(spark: SparkSession, *names: str) -> str:
    """A folder that later applications with the same ``spark.checkpoint.dir`` find again.

    Spark gives each application a subfolder of its own for checkpoints, so the configured path itself is used.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir")
    return "/".join([(configured or work_root(spark)).rstrip("/"), *names])
