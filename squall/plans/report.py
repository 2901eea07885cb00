"""The whole storm-impact analysis as one resumable job.

Stages, each written once to the output folder and read back by the next:

``staged``      raw records as Parquet, partitioned by event year
``validation``  failing-row counts per data-quality check
``quarantine``  raw rows that cannot be cleaned, with reasons
``clean``       the clean table (exact decimal dollars), partitioned by year
``coverage``    distinct types per year and the derived coverage cutoff
``report``      chart data and overlaps, partitioned by panel

The stages lie in a subfolder named for the input files and the parameters, so a
changed input or parameter gives a new report.  A stage counts as done when its folder holds a committed attempt; a rerun
after a stop skips the done stages and redoes only the rest, so it returns
the same rows.  Writing each stage also cuts the lineage of the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.operators.periods import coverage_cutoff, types_per_year
from squall.operators.quality import quarantine, validation_counts
from squall.plans import storm
from squall.sources.staging import fingerprint, stage_once
from squall.sources.tables import StormTables, table_path


def run_impact_report(tables: StormTables, output: str, cutoff: str = storm.CUTOFF,
                      threshold: int = storm.COVERAGE_THRESHOLD, k: int = storm.TOP_K) -> DataFrame:
    inputs = [table_path(tables.base, n) for n in ("storm_events", "label_map", "magnitude_codes")]
    out = f"{output.rstrip('/')}/{fingerprint(tables.spark, inputs, cutoff, threshold, k)}"
    staged = stage_once(storm.with_event_date(tables.events), f"{out}/staged", ["event_year"])
    stage_once(validation_counts(staged, tables.magnitude_codes, tables.label_map), f"{out}/validation")
    stage_once(quarantine(staged, tables.magnitude_codes, "event_date"), f"{out}/quarantine")
    clean = stage_once(
        storm.clean_events(staged, tables.label_map, tables.magnitude_codes, extra=("event_year",))
        .withColumnRenamed("event_year", "year"),
        f"{out}/clean",
        ["year"],
    )
    per_year = stage_once(types_per_year(clean), f"{out}/coverage/per_year")
    stage_once(coverage_cutoff(per_year, threshold), f"{out}/coverage/cutoff")
    cutoff_year = int(cutoff[:4])
    recent = storm.recent_events(clean.where(F.col("year") >= cutoff_year), cutoff)
    top = storm.rankings(recent, k, storm.UNITS)
    coverage_panel = per_year.where(F.col("year").isNotNull()).select(
        F.lit("coverage").alias("panel"),
        F.col("year").cast("int").alias("position"),
        F.col("year").cast("string").alias("label"),
        F.col("n_types").cast("double").alias("value"),
    )
    ranking_panels = top.select(
        F.col("measure").alias("panel"),
        F.col("rank").alias("position"),
        F.col("event_type").alias("label"),
        F.col("total").alias("value"),
    )
    panels = coverage_panel.unionByName(ranking_panels).unionByName(storm.overlap_panels(top, storm.OVERLAPS))
    report = stage_once(panels, f"{out}/report", ["panel"])
    return report.select("panel", "position", "label", "value")
