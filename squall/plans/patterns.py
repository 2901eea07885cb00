"""Published jobs on when, where and together with what severe weather strikes, and on how firm the rankings are.

Like the jobs in :mod:`squall.plans.jobs`, each takes a session and the folder of input tables.
*Recent rows* are the clean rows dated after 1992-12-31.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squall.functions.dates import parse_mdy_date, utc_date
from squall.operators import labels as L
from squall.operators.history import totals_as_of
from squall.operators.quality import with_code_flags
from squall.operators.ranking import grouped_totals, rank_measures
from squall.operators.resampling import RESAMPLES, distinct_values, resampled_totals
from squall.operators.spans import join_touching, last_day, per_first_day, running_per_day
from squall.operators.stored_sketches import running_distinct, sketch_new_months
from squall.operators.together import pairs_together
from squall.operators.tracks import cells_on_tracks
from squall.plans import storm
from squall.session import fresh_dir, work_root
from squall.sources.tables import load_storm_tables

OUTBREAK = ["state", "event_type"]
OUTBREAK_SUMS = ["n_events", "fatalities", "injuries", "damage"]
# Side of a cell of the tornado map, in the feed's hundredths of degrees.
CELL = 10


def recent_spans(raw: DataFrame, label_map: DataFrame, codes: DataFrame) -> DataFrame:
    """Recent rows with their state and ``last_date``, the day they ended."""
    clean = storm.recent_events(storm.clean_events(raw, label_map, codes, extra=("state", "end_date")))
    return clean.withColumn("last_date", last_day(F.col("date"), parse_mdy_date("end_date"))).drop("end_date")


def _spans(spark: SparkSession, base: str) -> DataFrame:
    t = load_storm_tables(spark, base)
    return recent_spans(t.events, t.label_map, t.magnitude_codes)


def outbreak_days(spans: DataFrame) -> DataFrame:
    """What outbreaks are joined from: a row per state, event type and first day."""
    damage = F.coalesce("prop_dmg", F.lit(0)) + F.coalesce("crop_dmg", F.lit(0))
    return per_first_day(spans, OUTBREAK, {"fatalities": F.col("fatalities").cast("bigint"), "injuries": F.col("injuries").cast("bigint"),
                                           "damage": damage})


def outbreaks(days: DataFrame) -> DataFrame:
    """One row per outbreak, dollars as doubles."""
    return join_touching(days, OUTBREAK, OUTBREAK_SUMS).select(
        *OUTBREAK, "first_date", "last_date", "n_events", "fatalities", "injuries", F.col("damage").cast("double").alias("damage"))


def severe_outbreaks(spark: SparkSession, base: str) -> DataFrame:
    """Recent events joined into outbreaks: runs of days without a free day between, per state and event type."""
    return outbreaks(outbreak_days(_spans(spark, base)))


def active_events_per_day(spark: SparkSession, base: str) -> DataFrame:
    """How many events were under way, and how many began, on each day since 1993."""
    return running_per_day(_spans(spark, base)).select(
        "date", F.col("n_active").cast("bigint").alias("n_active"), F.col("n_begun").cast("bigint").alias("n_begun"))


def compound_hazards(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of event types that strike a state on the same day, and how much more often than by chance."""
    t = load_storm_tables(spark, base)
    recent = storm.recent_events(storm.clean_events(t.events, t.label_map, t.magnitude_codes, extra=("state",)))
    return pairs_together(recent, ["state", "date"], "event_type").toDF("type_a", "type_b", "n_days", "days_a", "days_b", "lift")


def ranking_history(spark: SparkSession, base: str, k: int = storm.TOP_K) -> DataFrame:
    """The four top-seven rankings as they stood at the end of each year in which records were loaded."""
    t = load_storm_tables(spark, base)
    listed = [f"_listed_{kind}" for kind in ("property", "crop")]
    # Rows that cleaning leaves out still tell in which years something was loaded, so all are kept here and marked.
    rows = storm.clean_events(with_code_flags(t.events, t.magnitude_codes), t.label_map, t.magnitude_codes,
                              extra=("loaded_at", *listed), on_unknown="null")
    counts = F.coalesce(F.col(listed[0]) & F.col(listed[1]) & (F.col("date") > F.to_date(F.lit(storm.CUTOFF))), F.lit(False))
    totals = totals_as_of(rows, F.year(utc_date("loaded_at")), "event_type", storm.MEASURES, counts)
    return rank_measures(totals, "event_type", storm.MEASURES, storm.UNITS, k, within=["as_of_year"]).select(
        "as_of_year", "measure", "rank", "event_type", "total")


def ranking_stability(spark: SparkSession, base: str, k: int = storm.TOP_K) -> DataFrame:
    """Each event type's rank per measure, and the chance that a resample of the records puts it in the top seven."""
    t = load_storm_tables(spark, base)
    recent = storm.recent_events(storm.clean_events(t.events, t.label_map, t.magnitude_codes))
    cents = {c: (F.col(c) * 100).cast("bigint") for c in storm.DOLLAR_COLUMNS}
    counts = {c: F.col(c).cast("bigint") for c in ("fatalities", "injuries")}
    work_root(spark)
    values = distinct_values(recent.withColumns(cents | counts), "event_type", storm.MEASURES).checkpoint()
    strict = lambda m: F.when(F.count(m) == F.count(F.lit(1)), F.sum(F.col(m).cast("decimal(28,0)") * F.col("n")))
    ranked = rank_measures(values.groupBy("event_type").agg(*[strict(m).alias(m) for m in storm.MEASURES]), "event_type", storm.MEASURES)
    drawn = rank_measures(resampled_totals(values, "event_type", storm.MEASURES), "event_type", storm.MEASURES, k=k, within=["resample"])
    chance = drawn.groupBy("measure", "event_type").agg((F.count(F.lit(1)) / RESAMPLES).alias("top_chance"))
    return ranked.join(chance, ["measure", "event_type"], "left").select(
        "measure", "event_type", "rank", F.coalesce("top_chance", F.lit(0.0)).alias("top_chance"))


def _ranks(totals: DataFrame, measures: list[str], units: dict[str, float]) -> DataFrame:
    """Per event type, each measure's ``total_`` and ``rank_``."""
    ranked = rank_measures(totals, "event_type", measures, units)
    of = lambda c, m: F.max(F.when(F.col("measure") == m, F.col(c))).alias(f"{c}_{m}")
    return ranked.groupBy("event_type").agg(*[of(c, m) for m in measures for c in ("total", "rank")])


def top_casualties(spark: SparkSession, base: str, k: int = storm.TOP_K) -> DataFrame:
    """The event types with the most casualties since 1993, beside their ranks by fatalities and by injuries alone."""
    t = load_storm_tables(spark, base)
    totals = storm.impact_totals(storm.recent_events(storm.clean_events(t.events, t.label_map, t.magnitude_codes)))
    both = totals.withColumn("casualties", F.col("fatalities") + F.col("injuries"))
    return _ranks(both, ["casualties", "fatalities", "injuries"], {"casualties": 1_000.0}).where(F.col("rank_casualties") <= k).select(
        F.col("rank_casualties").alias("rank"), "event_type", F.col("total_casualties"),
        F.col("rank_fatalities").alias("fatalities_rank"), F.col("rank_injuries").alias("injuries_rank"))


def measured_cutoff_rankings(spark: SparkSession, base: str, threshold: int = storm.COVERAGE_THRESHOLD, k: int = storm.TOP_K) -> DataFrame:
    """The four rankings over the years from the first one that records more than ``threshold`` event types.

    One pass sums the rows per year and type; both the first year and the totals come from these sums.
    """
    t = load_storm_tables(spark, base)
    clean = storm.clean_events(t.events, t.label_map, t.magnitude_codes).withColumn("year", F.year("date")).where("year is not null")
    sums = clean.groupBy("year", "event_type").agg(F.count(F.lit(1)).alias("n"), *[F.sum(m).alias(m) for m in storm.MEASURES],
                                                   *[F.count(m).alias(f"known_{m}") for m in storm.MEASURES])
    covered = F.when(F.count(F.lit(1)).over(Window.partitionBy("year")) > threshold, F.col("year"))
    since = sums.withColumn("covered", covered).withColumn("first_year", F.min("covered").over(Window.partitionBy())).where("year >= first_year")
    totals = since.groupBy("first_year", "event_type").agg(
        *[F.when(F.sum(f"known_{m}") == F.sum("n"), F.sum(m)).alias(m) for m in storm.MEASURES])
    return rank_measures(totals, "event_type", storm.MEASURES, storm.UNITS, k, within=["first_year"]).select(
        "first_year", "measure", "rank", "event_type", "total")


def digit_code_sensitivity(spark: SparkSession, base: str, k: int = storm.TOP_K) -> DataFrame:
    """The damage rankings under two readings of digit codes: times ten, and as the ones digit after that.

    The types in the top seven under either reading are returned with both ranks and totals.
    """
    t = load_storm_tables(spark, base)
    codes = {"prop_dmg": "propdmgexp", "crop_dmg": "cropdmgexp"}
    raw = t.events.withColumns({f"{m}_code": F.col(c) for m, c in codes.items()})
    recent = storm.recent_events(storm.clean_events(raw, t.label_map, t.magnitude_codes, extra=tuple(f"{m}_code" for m in codes)))
    digit = lambda m: F.when(F.col(f"{m}_code").rlike(r"^[0-9]\z"), F.col(f"{m}_code").try_cast("int")).otherwise(0)
    both = recent.withColumns({f"{m}_digit": F.col(m) + digit(m) for m in codes})
    measures = [f"{m}{reading}" for m in codes for reading in ("", "_digit")]
    ranks = _ranks(grouped_totals(both, "event_type", measures), measures, {m: 1e9 for m in measures})
    each = F.explode(F.array(*[F.struct(
        F.lit(m).alias("measure"), F.col(f"rank_{m}").alias("rank"), F.col(f"rank_{m}_digit").alias("digit_rank"),
        F.col(f"total_{m}").alias("total"), F.col(f"total_{m}_digit").alias("digit_total")) for m in codes]))
    return ranks.select("event_type", each.alias("m")).where((F.col("m.rank") <= k) | (F.col("m.digit_rank") <= k)).select(
        "m.measure", "event_type", "m.rank", "m.digit_rank", "m.total", "m.digit_total")


def damage_cube(spark: SparkSession, base: str) -> DataFrame:
    """Property and crop damage by state, year and event type, with all subtotals.

    The rows are summed over all three first, so that only these sums are repeated for the eight levels.
    """
    t = load_storm_tables(spark, base)
    recent = storm.recent_events(storm.clean_events(t.events, t.label_map, t.magnitude_codes, extra=("state",)))
    levels = ["state", "year", "event_type"]
    sums = [F.sum(c).alias(c) for c in storm.DOLLAR_COLUMNS]
    finest = recent.withColumn("year", F.year("date")).groupBy(*levels).agg(F.count(F.lit(1)).alias("n_events"), *sums)
    return finest.cube(*levels).agg(F.sum("n_events").alias("n_events"), *sums).select(
        *levels, "n_events", *[F.coalesce(c, F.lit(0)).cast("double").alias(c) for c in storm.DOLLAR_COLUMNS]).where("n_events > 0")


def tornado_track_cells(spark: SparkSession, base: str) -> DataFrame:
    """How many tornado tracks crossed each tenth of a degree, and the strongest rating there."""
    t = load_storm_tables(spark, base)
    columns = ["evtype", "f_scale", "latitude", "longitude", "latitude_end", "longitude_end"]
    tornadoes = L.normalize_labels(t.events.select(*columns), t.label_map).where(F.col("event_type") == "Tornado")
    return cells_on_tracks(tornadoes, CELL).toDF("cell_lat", "cell_lon", "n_tornadoes", "max_f_scale")


def label_sketches_by_load(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Distinct raw labels loaded in each month and up to it, estimated from one stored summary per month.

    ``store`` is a folder that keeps the summaries; given again after new deliveries, only these are read.  Without it, a new one is used.
    """
    store = store or fresh_dir(spark, "label_sketches")
    events = load_storm_tables(spark, base).events
    sketch_new_months(events.select("evtype", "loaded_at"), store, "evtype")
    return running_distinct(spark, store).toDF("load_month", "n_rows", "est_labels", "est_labels_so_far")
