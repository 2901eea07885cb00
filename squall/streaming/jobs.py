"""Streaming jobs over a folder of delivery files.

Each ``run_*`` function starts (or resumes, from ``checkpoint``) a streaming
query over the Parquet files in ``landing``, processes everything that has
arrived (``availableNow``), and returns the job's current published result.
Called again after more files arrive, it continues from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from squall.operators.lateness import earliest_loads, flag_late
from squall.operators.quality import repeated_records
from squall.plans import patterns, storm
from squall.sources.schema import RAW_SCHEMA
from squall.streaming.batch_log import BatchLog

LATE_AFTER_DAYS = 30
# Batches between two snapshots of a job that logs changes per key.
SNAPSHOT_EVERY = 20


def raw_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None,
               schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    """The raw records as a stream of delivery files, oldest file first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# ------------------------------------------------------------------ cleaning


def run_clean_events(spark: SparkSession, landing: str, label_map: DataFrame, codes: DataFrame,
                     checkpoint: str, output: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append clean rows to ``output/clean`` and unusable rows to ``output/quarantine``.

    Both are file sinks: Spark's sink log commits each micro-batch exactly
    once, and readers of the folder see only committed files, so neither
    restarts nor replays duplicate or lose rows.
    """
    raw = raw_stream(spark, landing, max_files_per_trigger)
    clean = storm.reported(storm.clean_events(raw, label_map, codes))
    bad = storm.quarantine_rows(raw, codes)
    _run(clean.writeStream.format("parquet").option("path", f"{output}/clean"), f"{checkpoint}/clean")
    _run(bad.writeStream.format("parquet").option("path", f"{output}/quarantine"), f"{checkpoint}/quarantine")
    return spark.read.parquet(f"{output}/clean")


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(f"{output}/quarantine")


# ------------------------------------------------------------------ running totals


def _snapshot_writer(log: BatchLog, publish):
    def write(batch: DataFrame, batch_id: int) -> None:
        log.write(publish(batch), batch_id)

    return write


def run_type_totals(spark: SparkSession, landing: str, label_map: DataFrame, codes: DataFrame,
                    checkpoint: str, output: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-type totals of recent clean rows, kept as streaming aggregation state.

    The state is one row per type; after each micro-batch the whole table
    (complete mode) is published as a new snapshot, and the result is the
    newest snapshot.
    """
    raw = raw_stream(spark, landing, max_files_per_trigger)
    totals = storm.impact_totals(storm.recent_events(storm.clean_events(raw, label_map, codes)))
    log = BatchLog(spark, f"{output}/snapshots")
    _run(totals.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(log, storm.reported)), checkpoint)
    return storm.reported(log.latest())


def run_report_refresh(spark: SparkSession, landing: str, label_map: DataFrame, codes: DataFrame,
                       checkpoint: str, output: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Republish the four top-seven rankings after every micro-batch.

    The running totals are the streaming state; each batch ranks the complete
    totals table (one row per type) and publishes it as the new version.
    Readers take the newest version only, so earlier versions are replaced.
    """
    raw = raw_stream(spark, landing, max_files_per_trigger)
    totals = storm.impact_totals(storm.recent_events(storm.clean_events(raw, label_map, codes)))

    def publish(batch: DataFrame) -> DataFrame:
        from squall.operators.ranking import rank_measures

        return rank_measures(batch, "event_type", storm.MEASURES, storm.UNITS, storm.TOP_K).select(
            "measure", "rank", "event_type", "total"
        )

    log = BatchLog(spark, f"{output}/published")
    _run(totals.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(log, publish)), checkpoint)
    return log.latest()


# ------------------------------------------------------------------ per-key state, update mode


def _latest_per_key(changes: DataFrame, *key: str) -> DataFrame:
    """The newest change of each key, with the batch that made it."""
    pick = F.max_by(F.struct(*[c for c in changes.columns if c not in key]), F.col("_batch"))
    return changes.groupBy(*key).agg(pick.alias("_v")).select(*key, "_v.*")


def _changes_writer(log: BatchLog, *key: str):
    """Write each batch's changes; a snapshot takes in the newest change of every key before."""

    def write(batch: DataFrame, batch_id: int) -> None:
        changes = batch.withColumn("_batch", F.lit(batch_id).cast("bigint"))
        earlier = log.read(before=batch_id) if log.is_snapshot(batch_id) else None
        log.write(changes if earlier is None else _latest_per_key(earlier.unionByName(changes), *key), batch_id)

    return write


def run_first_seen_labels(spark: SparkSession, landing: str, checkpoint: str, output: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """When each raw label was first loaded, from which file, and how often it occurs.

    Update mode: each micro-batch emits only the labels it changed; the
    published table is the newest change per label.
    """
    raw = raw_stream(spark, landing, max_files_per_trigger)
    first = F.min(F.struct("loaded_at", "source_file"))
    state = raw.groupBy("evtype").agg(first.alias("_first"), F.count(F.lit(1)).alias("n_rows")).select(
        "evtype",
        F.col("_first.loaded_at").alias("first_loaded"),
        F.col("_first.source_file").alias("first_file"),
        "n_rows",
    )
    log = BatchLog(spark, f"{output}/changes", SNAPSHOT_EVERY)
    _run(state.writeStream.outputMode("update").foreachBatch(_changes_writer(log, "evtype")), checkpoint)
    changes = log.read()
    return None if changes is None else _latest_per_key(changes, "evtype").drop("_batch")


def run_repeated_records(spark: SparkSession, landing: str, checkpoint: str, output: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Records delivered more than once, with their copy counts, as the stream runs.

    The state holds one row per record number (copies share it), so copies
    arriving in different batches count together.
    """
    raw = raw_stream(spark, landing, max_files_per_trigger)
    groups = repeated_records(raw).select("refnum", "source_file", "n_copies")
    log = BatchLog(spark, f"{output}/changes", SNAPSHOT_EVERY)
    _run(groups.writeStream.outputMode("update").foreachBatch(_changes_writer(log, "refnum")), checkpoint)
    changes = log.read()
    if changes is None:
        return spark.createDataFrame([], "refnum bigint, source_file string, n_copies bigint")
    return _latest_per_key(changes, "refnum").drop("_batch")


OUTBREAK_DAY_SCHEMA = ("state string, event_type string, date date, last_date date, n_events bigint, fatalities bigint, injuries bigint, "
                       "damage decimal(38,2)")


def run_outbreaks(spark: SparkSession, landing: str, label_map: DataFrame, codes: DataFrame,
                  checkpoint: str, output: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The outbreaks per state and event type, as all records so far give them.

    No record is too late: the state has one row per state, event type and first day, whose number the calendar
    bounds, and each batch logs those that it changed.  Outbreaks are joined from these days when the result is read, so one that
    a late record lengthens, or links to another, leaves no older version behind.
    """
    raw = raw_stream(spark, landing, max_files_per_trigger)
    days = patterns.outbreak_days(patterns.recent_spans(raw, label_map, codes))
    key = [*patterns.OUTBREAK, "date"]
    log = BatchLog(spark, f"{output}/changes", SNAPSHOT_EVERY)
    _run(days.writeStream.outputMode("update").foreachBatch(_changes_writer(log, *key)), checkpoint)
    changes = log.read()
    known = spark.createDataFrame([], OUTBREAK_DAY_SCHEMA) if changes is None else _latest_per_key(changes, *key).drop("_batch")
    return patterns.outbreaks(known)


# ------------------------------------------------------------------ arrival lateness


STATE_SCHEMA = "event_date date, loaded_at timestamp"


def _lateness_writer(state: BatchLog, out: BatchLog, summarize):
    """Write each batch's summary; the state is the earliest load time per event date so far."""

    def write(batch: DataFrame, batch_id: int) -> None:
        dated = storm.with_event_date(batch)
        known = state.batch(batch_id - 1, STATE_SCHEMA) if batch_id else None
        state.write(earliest_loads(dated, known), batch_id)
        out.write(summarize(flag_late(dated, state.batch(batch_id, STATE_SCHEMA), LATE_AFTER_DAYS)), batch_id)

    return write


def run_late_events(spark: SparkSession, landing: str, checkpoint: str, output: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Per event year: rows and rows that arrived more than 30 days behind the stream."""
    raw = raw_stream(spark, landing, max_files_per_trigger)

    def summarize(flagged: DataFrame) -> DataFrame:
        return (
            flagged.where(F.col("event_date").isNotNull())
            .groupBy("event_year")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if("late").alias("n_late"))
        )

    state, out = BatchLog(spark, f"{output}/state"), BatchLog(spark, f"{output}/counts")
    _run(raw.writeStream.foreachBatch(_lateness_writer(state, out, summarize)), checkpoint)
    counts = out.read()
    if counts is None:
        return spark.createDataFrame([], "event_year int, n_rows bigint, n_late bigint")
    return counts.groupBy("event_year").agg(F.sum("n_rows").alias("n_rows"), F.sum("n_late").alias("n_late"))


def run_daily_type_counts(spark: SparkSession, landing: str, label_map: DataFrame, codes: DataFrame,
                          checkpoint: str, output: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Recent clean events per (date, type), dropping rows behind a 30-day event-time watermark.

    The watermark is the running maximum event date minus 30 days, advanced
    row by row in load order (rows loaded at the same instant see the same
    watermark).  Spark's built-in watermark advances only between
    micro-batches and drops rows at the boundary itself, so the rule is
    applied explicitly; the counts are then plain per-batch aggregates.
    """
    raw = raw_stream(spark, landing, max_files_per_trigger)

    def summarize(flagged: DataFrame) -> DataFrame:
        kept = flagged.where(~F.col("late"))
        clean = storm.recent_events(storm.clean_events(kept, label_map, codes))
        return clean.groupBy("date", "event_type").agg(F.count(F.lit(1)).alias("n_events"))

    state, out = BatchLog(spark, f"{output}/state"), BatchLog(spark, f"{output}/counts")
    _run(raw.writeStream.foreachBatch(_lateness_writer(state, out, summarize)), checkpoint)
    counts = out.read()
    if counts is None:
        return spark.createDataFrame([], "date date, event_type string, n_events bigint")
    return counts.groupBy("date", "event_type").agg(F.sum("n_events").alias("n_events"))


__all__ = [
    "raw_stream",
    "run_clean_events",
    "read_quarantine",
    "run_type_totals",
    "run_report_refresh",
    "run_first_seen_labels",
    "run_repeated_records",
    "run_outbreaks",
    "run_late_events",
    "run_daily_type_counts",
]
