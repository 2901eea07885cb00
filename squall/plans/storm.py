"""The storm-impact analysis as one configuration of the operators.

Question: which event types do most harm to people (fatalities, injuries)
and to the economy (property and crop damage) since records became complete?

Steps, each a lazy DataFrame transformation:

1. parse the begin date (``M/D/YYYY h:m:s`` wall clock, else null);
2. map raw labels onto the official taxonomy through the curated map,
   unknown labels becoming ``Unmapped``;
3. truncate the casualty counts to integers (null when out of range);
4. turn (amount, magnitude code) pairs into exact dollars, leaving out rows
   whose codes are not listed (they go to quarantine instead);
5. keep the years after the coverage cutoff (by default after 1992-12-31);
6. sum the four measures per type in one aggregate and rank each.

Dollars stay ``decimal(31, 2)`` inside the plan so sums are exact whatever
the partitioning, and become doubles only in published outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.functions.dates import parse_mdy_date
from squall.functions.numbers import truncate_to_int
from squall.operators.labels import DEFAULT_TYPE, normalize_labels
from squall.operators.magnitudes import decode_magnitude
from squall.operators.periods import filter_after_date, types_per_year
from squall.operators.quality import quarantine
from squall.operators.ranking import grouped_totals, rank_measures

CUTOFF = "1992-12-31"
COVERAGE_THRESHOLD = 3
TOP_K = 7
MEASURES = ["fatalities", "injuries", "prop_dmg", "crop_dmg"]
# Report units: casualties in thousands, dollars in billions.
UNITS = {"fatalities": 1_000.0, "injuries": 1_000.0, "prop_dmg": 1_000_000_000.0, "crop_dmg": 1_000_000_000.0}
CLEAN_COLUMNS = ["date", "event_type", "fatalities", "injuries", "prop_dmg", "crop_dmg"]
DOLLAR_COLUMNS = ["prop_dmg", "crop_dmg"]
# Panel names of the report table: the coverage series and the four rankings.
RANKING_PANELS = {"fatalities": "fatalities", "injuries": "injuries", "prop_dmg": "prop_dmg", "crop_dmg": "crop_dmg"}


def with_event_date(raw: DataFrame, text: str = "bgn_date", out: str = "event_date") -> DataFrame:
    """Add the parsed event date and its year (both null for bad dates)."""
    return raw.withColumn(out, parse_mdy_date(text)).withColumn("event_year", F.year(out).cast("int"))


def clean_events(raw: DataFrame, label_map: DataFrame, codes: DataFrame,
                 default_type: str = DEFAULT_TYPE, extra: tuple[str, ...] = (), on_unknown: str = "drop") -> DataFrame:
    """The six clean columns for every raw row with listed codes, all years.

    With ``on_unknown='null'``, rows with other codes stay too, with null dollars.
    ``raw`` may already carry ``event_date`` (a staged table); otherwise the
    date is parsed here.  ``extra`` raw columns (for example ``state``) are
    carried along for analyses that need them.
    """
    date = F.col("event_date") if "event_date" in raw.columns else parse_mdy_date("bgn_date")
    base = raw.select(
        date.alias("date"),
        "evtype",
        "fatalities",
        "injuries",
        "propdmg",
        "propdmgexp",
        "cropdmg",
        "cropdmgexp",
        *extra,
    )
    typed = normalize_labels(base, label_map, "evtype", "event_type", default_type)
    decoded = decode_magnitude(typed, codes, "property", "propdmg", "propdmgexp", "prop_dmg", on_unknown)
    decoded = decode_magnitude(decoded, codes, "crop", "cropdmg", "cropdmgexp", "crop_dmg", on_unknown)
    return decoded.select(
        "date",
        "event_type",
        truncate_to_int("fatalities").alias("fatalities"),
        truncate_to_int("injuries").alias("injuries"),
        "prop_dmg",
        "crop_dmg",
        *extra,
    )


def reported(df: DataFrame) -> DataFrame:
    """Dollar columns as doubles, as published."""
    return df.withColumns({c: F.col(c).cast("double") for c in DOLLAR_COLUMNS if c in df.columns})


def recent_events(clean: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    return filter_after_date(clean, cutoff, "date")


def impact_totals(recent: DataFrame) -> DataFrame:
    """Strict sums of the four measures per type (decimal dollars stay exact)."""
    return grouped_totals(recent, "event_type", MEASURES)


def rankings(recent: DataFrame, k: int | None = TOP_K, units: dict | None = None) -> DataFrame:
    """``measure, event_type, total, rank`` for the four measures."""
    return rank_measures(impact_totals(recent), "event_type", MEASURES, units, k)


def quarantine_rows(raw: DataFrame, codes: DataFrame) -> DataFrame:
    dated = raw if "event_date" in raw.columns else with_event_date(raw)
    return quarantine(dated, codes, "event_date")


def report_panels(clean: DataFrame, cutoff: str = CUTOFF, k: int = TOP_K) -> DataFrame:
    """The data behind the five report charts as one long table.

    ``coverage``: distinct types per year.  One panel per measure: the top
    ``k`` types in report units.
    """
    coverage = types_per_year(clean).where(F.col("year").isNotNull()).select(
        F.lit("coverage").alias("panel"),
        F.col("year").cast("int").alias("position"),
        F.col("year").cast("string").alias("label"),
        F.col("n_types").cast("double").alias("value"),
    )
    ranked = rankings(recent_events(clean, cutoff), k, UNITS).select(
        F.col("measure").alias("panel"),
        F.col("rank").alias("position"),
        F.col("event_type").alias("label"),
        F.col("total").alias("value"),
    )
    return coverage.unionByName(ranked)


def overlap_panels(top: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """For each named pair of measures, the types in both top lists, numbered by name."""
    from pyspark.sql import Window

    parts = []
    for name, (a, b) in pairs.items():
        both = (
            top.where(F.col("measure") == a).select("event_type")
            .intersect(top.where(F.col("measure") == b).select("event_type"))
        )
        w = Window.orderBy("event_type")
        parts.append(
            both.select(
                F.lit(name).alias("panel"),
                F.row_number().over(w).cast("int").alias("position"),
                F.col("event_type").alias("label"),
                F.lit(None).cast("double").alias("value"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


OVERLAPS = {"health_overlap": ("fatalities", "injuries"), "economic_overlap": ("prop_dmg", "crop_dmg")}
