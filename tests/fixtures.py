"""Small tables built by the tests.  All rows are made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_8 = "bgn_date string, evtype string, fatalities double, injuries double, propdmg double, " \
        "propdmgexp string, cropdmg double, cropdmgexp string"

# The golden rows: readable by hand, with ties, a rank outside the codebook,
# a pre-cutoff event late on the cutoff day, fractional counts and odd codes.
GOLDEN_ROWS = [
    ("4/18/1950 0:00:00", "TORNADO", 0.0, 15.0, 25.0, "K", 0.0, ""),
    ("6/8/1951 0:00:00", "TORNADO", 1.0, 2.0, 2.5, "K", 0.0, ""),
    ("12/31/1992 23:59:59", "TORNADO", 9.0, 90.0, 1.0, "B", 0.0, ""),
    ("1/1/1993 0:00:00", "TORNADO", 2.0, 20.0, 5.0, "M", 1.0, "k"),
    ("1/1/1993 0:00:00", "HAIL", 0.0, 1.0, 5.0, "K", 2.0, "M"),
    ("3/9/1993 0:00:00", "FLOOD", 3.0, 1.0, 1.5, "B", 0.5, "B"),
    ("5/2/1993 0:00:00", "TSTM WIND", 1.0, 6.0, 2.0, "h", 0.0, ""),
    ("7/4/1995 0:00:00", "HAIL", 0.0, 0.0, 3.0, "5", 4.0, "2"),
    ("7/5/1995 0:00:00", "HAIL", 0.0, 2.9, 7.0, "", 9.0, "?"),
    ("8/1/1995 0:00:00", "FLOOD", 1.0, 0.0, 8.0, "+", 3.0, "m"),
    ("2/29/1996 0:00:00", "TSTM WIND", 0.0, 1.0, 6.0, "-", 0.0, ""),
    ("9/9/2005 0:00:00", "THUNDERSTORM WINDS", 1.0, 0.0, 4.0, "H", 1.0, "K"),
    ("11/30/2011 0:00:00", "UNKNOWN", 5.0, 0.0, 0.01, "m", 0.0, "0"),
]

# Magnitude codes as the storm feed lists them, in level order, with their
# dollar multipliers (a digit means times ten; blank, '-' and '?' mean zero).
PROPERTY_CODES = [
    ("", 0), ("-", 0), ("?", 0), ("+", 1), ("0", 10), ("1", 10), ("2", 10), ("3", 10), ("4", 10),
    ("5", 10), ("6", 10), ("7", 10), ("8", 10), ("B", 1_000_000_000), ("h", 100), ("H", 100),
    ("K", 1_000), ("m", 1_000_000), ("M", 1_000_000),
]
CROP_CODES = [
    ("", 0), ("?", 0), ("0", 10), ("2", 10), ("B", 1_000_000_000), ("k", 1_000), ("K", 1_000),
    ("m", 1_000_000), ("M", 1_000_000),
]

TYPE_NAMES = {15: "Flood", 19: "Hail", 39: "Thunderstorm Wind", 40: "Tornado", 49: "Unmapped"}


def raw8(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, RAW_8)


def magnitude_codes(spark: SparkSession) -> DataFrame:
    rows = [("property", c, i + 1, m) for i, (c, m) in enumerate(PROPERTY_CODES)]
    rows += [("crop", c, i + 1, m) for i, (c, m) in enumerate(CROP_CODES)]
    return spark.createDataFrame(rows, "damage string, code string, level_position int, multiplier bigint")


def taxonomy(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(sorted(TYPE_NAMES.items()), "type_key int, event_type string")


def codebook(spark: SparkSession, keys) -> DataFrame:
    return spark.createDataFrame([(i + 1, k) for i, k in enumerate(keys)], "rank int, type_key int")
