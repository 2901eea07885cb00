"""Published jobs of the storm-impact analysis.

Each function takes a session and the folder holding the input tables
(``storm_events``, ``label_map``, ``event_types``, ``rank_codes``,
``magnitude_codes`` as Parquet) and returns the job's result as a DataFrame.
Jobs that write tables put them under the session's checkpoint folder (see
:func:`squall.session.work_root`) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squall.functions.dates import parse_mdy_date, parse_mdy_timestamp
from squall.functions.numbers import truncate_to_int
from squall.operators import labels as L
from squall.operators import magnitudes as M
from squall.operators import periods as P
from squall.operators import quality as Q
from squall.operators import ranking as R
from squall.operators import sketches as S
from squall.operators import summaries as U
from squall.plans import storm
from squall.session import fresh_dir, stable_dir
from squall.sources.schema import RAW_SCHEMA
from squall.sources.staging import fingerprint, stage_once
from squall.sources.tables import load_storm_tables, table_path


def _clean(spark: SparkSession, base: str, extra: tuple[str, ...] = ()) -> DataFrame:
    t = load_storm_tables(spark, base)
    return storm.clean_events(t.events, t.label_map, t.magnitude_codes, extra=extra)


def _recent(spark: SparkSession, base: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return storm.recent_events(_clean(spark, base, extra))


# ---------------------------------------------------------------- cleaning


def clean_events(spark: SparkSession, base: str) -> DataFrame:
    """Write the clean table (and the quarantine of rows it leaves out); return the clean rows."""
    t = load_storm_tables(spark, base)
    out = fresh_dir(spark, "clean_events")
    storm.quarantine_rows(t.events, t.magnitude_codes).write.parquet(f"{out}/quarantine")
    clean = storm.reported(storm.clean_events(t.events, t.label_map, t.magnitude_codes))
    clean.write.parquet(f"{out}/clean")
    return spark.read.parquet(f"{out}/clean")


def parse_event_dates(spark: SparkSession, base: str) -> DataFrame:
    ev = load_storm_tables(spark, base).events
    ts = parse_mdy_timestamp("bgn_date")
    return ev.select("bgn_date").distinct().select("bgn_date", ts.alias("event_ts"), ts.cast("date").alias("event_date"))


def cast_casualty_counts(spark: SparkSession, base: str) -> DataFrame:
    ev = load_storm_tables(spark, base).events
    parts = [ev.groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("n")) for c in ("fatalities", "injuries")]
    return (
        parts[0].unionByName(parts[1])
        .groupBy("value").agg(F.sum("n").alias("n_rows"))
        .select("value", truncate_to_int("value").alias("as_int"), "n_rows")
    )


def quarantine_bad_rows(spark: SparkSession, base: str) -> DataFrame:
    t = load_storm_tables(spark, base)
    out = fresh_dir(spark, "quarantine")
    storm.quarantine_rows(t.events, t.magnitude_codes).write.parquet(out)
    return spark.read.parquet(out)


def validate_raw_events(spark: SparkSession, base: str) -> DataFrame:
    t = load_storm_tables(spark, base)
    return Q.validation_counts(storm.with_event_date(t.events), t.magnitude_codes, t.label_map)


def stage_raw_events(spark: SparkSession, base: str) -> DataFrame:
    """Stage ``storm_events`` once, partitioned by event year, and return the staged rows."""
    t = load_storm_tables(spark, base)
    location = stable_dir(spark, "staged_storm_events", fingerprint(spark, [table_path(base, "storm_events")]))
    columns = [f.name for f in RAW_SCHEMA.fields] + ["event_date", "event_year"]
    return stage_once(storm.with_event_date(t.events), location, ["event_year"]).select(*columns)


def table_preview(spark: SparkSession, base: str) -> DataFrame:
    recent = storm.reported(_recent(spark, base))
    n_rows = recent.count()
    return P.first_rows(recent, storm.CLEAN_COLUMNS, 10).withColumns(
        {"n_rows": F.lit(n_rows).cast("bigint"), "n_cols": F.lit(len(storm.CLEAN_COLUMNS)).cast("int")}
    )


# ---------------------------------------------------------------- labels


def label_frequency(spark: SparkSession, base: str) -> DataFrame:
    return L.label_frequency(load_storm_tables(spark, base).events)


def assign_by_frequency_rank(spark: SparkSession, base: str) -> DataFrame:
    t = load_storm_tables(spark, base)
    return L.assign_by_frequency_rank(t.events, t.rank_codes)


def join_taxonomy(spark: SparkSession, base: str) -> DataFrame:
    t = load_storm_tables(spark, base)
    return L.join_taxonomy(L.assign_by_frequency_rank(t.events, t.rank_codes), t.event_types)


def normalize_by_rank_codebook(spark: SparkSession, base: str) -> DataFrame:
    t = load_storm_tables(spark, base)
    size = t.rank_codes.count()
    mapping = L.top_label_map(t.events, t.rank_codes, t.event_types)
    default = L.default_type_name(t.event_types)
    typed = L.normalize_labels(t.events.select("refnum", "evtype"), mapping, default=default, mapping_bound=size)
    return typed.select("refnum", "evtype", "event_type")


def join_label_map(spark: SparkSession, base: str) -> DataFrame:
    t = load_storm_tables(spark, base)
    return L.join_label_map(t.events.select("refnum", "evtype"), t.label_map).select("refnum", "evtype", "event_type")


def normalize_event_types(spark: SparkSession, base: str) -> DataFrame:
    t = load_storm_tables(spark, base)
    return L.normalize_labels(t.events.select("refnum", "evtype"), t.label_map).select("refnum", "evtype", "event_type")


def label_cardinality(spark: SparkSession, base: str) -> DataFrame:
    t = load_storm_tables(spark, base)
    return L.label_cardinality(t.events, t.event_types)


def unmapped_share(spark: SparkSession, base: str) -> DataFrame:
    return Q.share_of(_clean(spark, base), F.col("event_type") == L.DEFAULT_TYPE)


def unmapped_label_report(spark: SparkSession, base: str) -> DataFrame:
    t = load_storm_tables(spark, base)
    return L.unmapped_labels(t.events, t.label_map)


def label_variants_per_type(spark: SparkSession, base: str) -> DataFrame:
    t = load_storm_tables(spark, base)
    return L.label_variants(L.normalize_labels(t.events.select("evtype"), t.label_map))


def encode_categories(spark: SparkSession, base: str) -> DataFrame:
    per_type = _clean(spark, base).groupBy("event_type").agg(F.count(F.lit(1)).alias("n_rows"))
    code = F.row_number().over(Window.orderBy("event_type")).cast("int")
    return per_type.select("event_type", code.alias("code"), "n_rows")


def unmapped_rows_by_year(spark: SparkSession, base: str) -> DataFrame:
    clean = P.with_year(_clean(spark, base))
    return Q.share_of(clean, F.col("event_type") == L.DEFAULT_TYPE, ["year"])


# ---------------------------------------------------------------- magnitudes


def distinct_levels(spark: SparkSession, base: str) -> DataFrame:
    return M.distinct_levels(load_storm_tables(spark, base).events)


def sort_collated(spark: SparkSession, base: str) -> DataFrame:
    return M.sort_collated(M.distinct_levels(load_storm_tables(spark, base).events))


def assign_by_level_order(spark: SparkSession, base: str) -> DataFrame:
    t = load_storm_tables(spark, base)
    return M.assign_by_level_order(t.events, t.magnitude_codes)


def _multiplier(spark: SparkSession, base: str, kind: str) -> DataFrame:
    t = load_storm_tables(spark, base)
    amount, code = M.DAMAGE_COLUMNS[kind]
    joined = M.attach_multiplier(t.events.select("refnum", amount, code), t.magnitude_codes, kind, amount, code)
    return joined.select("refnum", F.col(amount).alias("amount"), F.col(code).alias("code"),
                         F.col("multiplier").cast("bigint"))


def join_property_multiplier(spark: SparkSession, base: str) -> DataFrame:
    return _multiplier(spark, base, "property")


def join_crop_multiplier(spark: SparkSession, base: str) -> DataFrame:
    return _multiplier(spark, base, "crop")


def _decode(spark: SparkSession, base: str, kind: str, out: str) -> DataFrame:
    t = load_storm_tables(spark, base)
    amount, code = M.DAMAGE_COLUMNS[kind]
    decoded = M.decode_magnitude(t.events.select("refnum", amount, code), t.magnitude_codes, kind, amount, code, out)
    return decoded.select("refnum", F.col(out).cast("double"))


def decode_property_damage(spark: SparkSession, base: str) -> DataFrame:
    return _decode(spark, base, "property", "prop_dmg")


def decode_crop_damage(spark: SparkSession, base: str) -> DataFrame:
    return _decode(spark, base, "crop", "crop_dmg")


def magnitude_code_impact(spark: SparkSession, base: str) -> DataFrame:
    t = load_storm_tables(spark, base)
    return M.code_impact(t.events, t.magnitude_codes)


# ---------------------------------------------------------------- periods


def filter_after_date(spark: SparkSession, base: str, cutoff: str = storm.CUTOFF) -> DataFrame:
    return storm.reported(storm.recent_events(_clean(spark, base), cutoff))


def sort_by_date(spark: SparkSession, base: str) -> DataFrame:
    return P.first_rows(storm.reported(_recent(spark, base)), storm.CLEAN_COLUMNS, 100, "position")


def distinct_year_type(spark: SparkSession, base: str) -> DataFrame:
    return P.distinct_year_type(_clean(spark, base))


def types_per_year(spark: SparkSession, base: str) -> DataFrame:
    return P.types_per_year(_clean(spark, base))


def coverage_cutoff(spark: SparkSession, base: str, threshold: int = storm.COVERAGE_THRESHOLD) -> DataFrame:
    return P.coverage_cutoff(P.types_per_year(_clean(spark, base)), threshold)


def measure_ratio(spark: SparkSession, base: str) -> DataFrame:
    pairs = {"injuries_per_fatality": ("injuries", "fatalities"), "prop_per_crop": ("prop_dmg", "crop_dmg")}
    return Q.measure_ratio(_recent(spark, base), pairs)


# ---------------------------------------------------------------- rankings


def grouped_sums(spark: SparkSession, base: str) -> DataFrame:
    return storm.reported(storm.impact_totals(_recent(spark, base)))


def sort_descending(spark: SparkSession, base: str) -> DataFrame:
    return storm.rankings(_recent(spark, base), k=None).select("measure", "event_type", "total", "rank")


def top_k(spark: SparkSession, base: str) -> DataFrame:
    return storm.rankings(_recent(spark, base), storm.TOP_K, storm.UNITS).select("measure", "rank", "event_type", "total")


def _top(spark: SparkSession, base: str, measure: str) -> DataFrame:
    totals = storm.impact_totals(_recent(spark, base))
    return R.top_totals(totals, "event_type", measure, storm.UNITS[measure], storm.TOP_K)


def top_fatalities(spark: SparkSession, base: str) -> DataFrame:
    return _top(spark, base, "fatalities")


def top_injuries(spark: SparkSession, base: str) -> DataFrame:
    return _top(spark, base, "injuries")


def top_property_damage(spark: SparkSession, base: str) -> DataFrame:
    return _top(spark, base, "prop_dmg")


def top_crop_damage(spark: SparkSession, base: str) -> DataFrame:
    return _top(spark, base, "crop_dmg")


def _overlap(spark: SparkSession, base: str, a: str, b: str) -> DataFrame:
    top = storm.rankings(_recent(spark, base), storm.TOP_K)
    return R.overlap(top.where(F.col("measure") == a), top.where(F.col("measure") == b), "event_type")


def health_overlap(spark: SparkSession, base: str) -> DataFrame:
    return _overlap(spark, base, "fatalities", "injuries")


def economic_overlap(spark: SparkSession, base: str) -> DataFrame:
    return _overlap(spark, base, "prop_dmg", "crop_dmg")


# ---------------------------------------------------------------- reports


def report_tables(spark: SparkSession, base: str) -> DataFrame:
    out = fresh_dir(spark, "report_tables")
    panels = storm.report_panels(_clean(spark, base))
    panels.write.partitionBy("panel").parquet(out)
    return spark.read.schema(panels.schema).parquet(out).select("panel", "position", "label", "value")


# ---------------------------------------------------------------- records and files


def repeated_record_report(spark: SparkSession, base: str) -> DataFrame:
    return Q.repeated_records(load_storm_tables(spark, base).events).select("refnum", "source_file", "n_copies")


def load_audit_by_file(spark: SparkSession, base: str) -> DataFrame:
    t = load_storm_tables(spark, base)
    return Q.load_audit(storm.with_event_date(t.events), t.magnitude_codes)


# ---------------------------------------------------------------- series and shares


def yearly_impact_by_type(spark: SparkSession, base: str) -> DataFrame:
    return storm.reported(U.yearly_impact(_clean(spark, base), storm.MEASURES))


def monthly_event_counts(spark: SparkSession, base: str) -> DataFrame:
    return U.monthly_counts(_recent(spark, base))


def top_types_per_state(spark: SparkSession, base: str) -> DataFrame:
    recent = _recent(spark, base, extra=("state",))
    return U.top_by_group(recent, "state", U.casualties(), "casualties", 3)


def top_types_per_year(spark: SparkSession, base: str) -> DataFrame:
    recent = P.with_year(_recent(spark, base))
    return U.top_by_group(recent, "year", F.col("fatalities"), "fatalities", 3)


def impact_share_by_type(spark: SparkSession, base: str) -> DataFrame:
    return U.impact_share(_recent(spark, base), storm.MEASURES)


def harm_per_event_by_type(spark: SparkSession, base: str) -> DataFrame:
    return U.harm_per_event(_recent(spark, base))


def damage_by_decade(spark: SparkSession, base: str) -> DataFrame:
    return U.damage_by_decade(_clean(spark, base))


def impact_by_state(spark: SparkSession, base: str) -> DataFrame:
    """Casualties and damage per state since 1993, to show where severe weather costs most."""
    return U.impact_by_state(_recent(spark, base, extra=("state",)))


def impact_by_fujita_rating(spark: SparkSession, base: str) -> DataFrame:
    """Harm and damage per tornado intensity rating since 1993, to show how both grow with the rating."""
    return U.impact_by_rating(_recent(spark, base, extra=("f_scale",)))


# ---------------------------------------------------------------- sketches


def approx_distinct_labels_per_year(spark: SparkSession, base: str) -> DataFrame:
    ev = storm.with_event_date(load_storm_tables(spark, base).events).where(F.col("event_date").isNotNull())
    return S.approx_distinct_per_group(ev, "event_year", "evtype", out="est_labels")


def approx_damage_quantiles(spark: SparkSession, base: str) -> DataFrame:
    recent = _recent(spark, base).where(F.col("prop_dmg") > 0).withColumn("prop_dmg", F.col("prop_dmg").cast("double"))
    return S.approx_quantiles(recent, "event_type", "prop_dmg", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def approx_heavy_hitter_labels(spark: SparkSession, base: str) -> DataFrame:
    return S.heavy_hitters(load_storm_tables(spark, base).events, "evtype", 0.01)


def storm_impact_report(spark: SparkSession, base: str) -> DataFrame:
    """Run the whole analysis; a rerun over the same tables resumes from finished stages."""
    from squall.plans.report import run_impact_report

    return run_impact_report(load_storm_tables(spark, base), stable_dir(spark, "storm_impact_report"))


# ---------------------------------------------------------------- curation aids


def label_spelling_clusters(spark: SparkSession, base: str) -> DataFrame:
    from squall.operators.spelling import spelling_clusters

    return spelling_clusters(load_storm_tables(spark, base).events.select("evtype"))


def learn_label_types(spark: SparkSession, base: str) -> DataFrame:
    """Predict types for labels the curated map lacks; the held-out accuracy is logged."""
    import logging

    from squall.operators.learn import fit_label_model, predict_types

    t = load_storm_tables(spark, base)
    official = t.event_types.where(F.col("event_type") != L.DEFAULT_TYPE).select("event_type")
    training = t.label_map.join(L.lookup_side(official), "event_type")
    fitted = fit_label_model(training)
    logging.getLogger("squall.learn").warning(
        "label model: %d training spellings, held-out accuracy %s on %d spellings",
        fitted.n_train, fitted.holdout_accuracy, fitted.n_holdout,
    )
    unknown = t.events.select("evtype").join(L.lookup_side(t.label_map.select("evtype").distinct()), "evtype", "left_anti")
    return predict_types(fitted, unknown)


def event_location_clusters(spark: SparkSession, base: str, cell_deg: float = 1.0, min_events: int = 25) -> DataFrame:
    """Dense areas of begin points; a cell of ``cell_deg`` degrees is dense from ``min_events`` reports on."""
    from squall.operators.geo import dense_areas

    return dense_areas(load_storm_tables(spark, base).events, cell_deg, min_events)


def casualty_outlier_events(spark: SparkSession, base: str) -> DataFrame:
    from squall.operators.outliers import implausible_values, unusable_counts

    t = load_storm_tables(spark, base)
    clean = storm.clean_events(t.events, t.label_map, t.magnitude_codes, extra=("refnum",))
    clean = clean.withColumn("casualties", U.casualties())
    typed = L.normalize_labels(t.events.select("refnum", "evtype", "fatalities", "injuries"), t.label_map)
    # Clean types are the map's official types or the default for unmapped labels.
    n_types = t.label_map.select("event_type").distinct().count() + 1
    return implausible_values(clean, ["casualties", "prop_dmg", "crop_dmg"], n_types=n_types).unionByName(
        unusable_counts(typed, ["fatalities", "injuries"])
    )


def mapping_agreement(spark: SparkSession, base: str) -> DataFrame:
    """How often the frequency-rank codebook gives a raw row the same type as the curated map.

    One row per curated type (``Unmapped`` included): raw rows, rows on which
    the two label maps agree, and the agreement share.  A low share marks the
    types where the positional codebook should not be trusted.
    """
    t = load_storm_tables(spark, base)
    size = t.rank_codes.count()
    ranked = L.top_label_map(t.events, t.rank_codes, t.event_types).withColumnRenamed("event_type", "rank_type")
    default = L.default_type_name(t.event_types)
    rows = L.normalize_labels(t.events.select("evtype"), t.label_map)
    rows = L.normalize_labels(rows, ranked.withColumnRenamed("rank_type", "event_type"), out="rank_type",
                              default=default, mapping_bound=size)
    return Q.share_of(rows, F.col("event_type") == F.col("rank_type"), ["event_type"]).select(
        "event_type", "n_rows", F.col("n_unmapped").alias("n_agree"), F.col("share").alias("agreement")
    )


# ---------------------------------------------------------------- column steps of the cleaning
#
# The cleaning is a chain of column steps.  Spark already has the verbs
# (``withColumns``, ``drop``, ``withColumnsRenamed``), so these jobs call them
# directly on the raw records to expose each step's result on its own.

RAW_ANALYSIS = ["refnum", "bgn_date", "evtype", "fatalities", "injuries", "propdmg", "propdmgexp", "cropdmg",
                "cropdmgexp"]


def _raw(spark: SparkSession, base: str) -> DataFrame:
    return load_storm_tables(spark, base).events.select(*RAW_ANALYSIS)


def derive_columns(spark: SparkSession, base: str) -> DataFrame:
    """Append the parsed ``date`` and replace both counts by their integer form in place."""
    return _raw(spark, base).withColumns({
        "date": parse_mdy_date("bgn_date"),
        "fatalities": truncate_to_int("fatalities"),
        "injuries": truncate_to_int("injuries"),
    })


def drop_columns(spark: SparkSession, base: str) -> DataFrame:
    """Drop the raw date text and both damage pairs once they have been turned into clean columns."""
    return _raw(spark, base).drop("bgn_date", "propdmg", "propdmgexp", "cropdmg", "cropdmgexp")


def rename_columns(spark: SparkSession, base: str) -> DataFrame:
    """Give the raw label and the damage amounts names that say what they hold."""
    return _raw(spark, base).withColumnsRenamed(
        {"evtype": "raw_label", "propdmg": "prop_amount", "cropdmg": "crop_amount"}
    )


def parse_timestamp(spark: SparkSession, base: str) -> DataFrame:
    """Each raw row's begin-date text and its wall-clock timestamp (null when invalid)."""
    return _raw(spark, base).select("refnum", "bgn_date", parse_mdy_timestamp("bgn_date").alias("event_ts"))


def timestamp_to_date(spark: SparkSession, base: str) -> DataFrame:
    """Each raw row's begin-date text and its calendar date, the time of day dropped."""
    return _raw(spark, base).select("refnum", "bgn_date", parse_mdy_timestamp("bgn_date").cast("date").alias("event_date"))


def extract_year(spark: SparkSession, base: str) -> DataFrame:
    """Each raw row's begin-date text and the year of its event date."""
    return _raw(spark, base).select("refnum", "bgn_date", F.year(parse_mdy_date("bgn_date")).cast("int").alias("year"))


def cast_to_integer(spark: SparkSession, base: str) -> DataFrame:
    """Each raw row's casualty values and their integer counts (truncated; null when out of range)."""
    return _raw(spark, base).select(
        "refnum", "fatalities", truncate_to_int("fatalities").alias("fatalities_int"),
        "injuries", truncate_to_int("injuries").alias("injuries_int"),
    )


def multiply_columns(spark: SparkSession, base: str) -> DataFrame:
    """Property amount, code and multiplier of each raw row with a listed code, and the dollars."""
    from squall.functions.numbers import exact_amount

    joined = _multiplier(spark, base, "property")
    return joined.withColumn("dollars", exact_amount("amount", "multiplier").cast("double"))


def scale_units(spark: SparkSession, base: str) -> DataFrame:
    """Per-type totals since 1993 in report units: casualties in thousands, dollars in billions."""
    totals = storm.impact_totals(_recent(spark, base))
    return totals.select(
        "event_type", *[(F.col(m).cast("double") / F.lit(storm.UNITS[m])).alias(m) for m in storm.MEASURES]
    )
