"""Declared schema of the raw event feed (never inferred)."""

from pyspark.sql import types as T

_S, _D, _L, _I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()

# Column name and type of every field of a raw event record, in file order.
RAW_FIELDS = [
    ("refnum", _L), ("state_fips", _D), ("bgn_date", _S), ("bgn_time", _S),
    ("time_zone", _S), ("county", _D), ("county_name", _S), ("state", _S),
    ("evtype", _S), ("bgn_range", _D), ("bgn_azi", _S), ("bgn_location", _S),
    ("end_date", _S), ("end_time", _S), ("county_end", _D), ("county_end_name", _S),
    ("end_range", _D), ("end_azi", _S), ("end_location", _S), ("length", _D),
    ("width", _D), ("f_scale", _I), ("mag", _D), ("fatalities", _D),
    ("injuries", _D), ("propdmg", _D), ("propdmgexp", _S), ("cropdmg", _D),
    ("cropdmgexp", _S), ("wfo", _S), ("state_office", _S), ("zone_names", _S),
    ("latitude", _D), ("longitude", _D), ("latitude_end", _D), ("longitude_end", _D),
    ("remarks", _S), ("source_file", _S), ("loaded_at", T.TimestampType()),
]

RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_FIELDS])
RAW_TEXT_COLUMNS = [n for n, t in RAW_FIELDS if isinstance(t, T.StringType)]

# The eight columns the impact analysis needs, with their 1-based positions in
# the raw file and their declared types.
ANALYSIS_POSITIONS = {
    3: ("bgn_date", _S),
    9: ("evtype", _S),
    24: ("fatalities", _D),
    25: ("injuries", _D),
    26: ("propdmg", _D),
    27: ("propdmgexp", _S),
    28: ("cropdmg", _D),
    29: ("cropdmgexp", _S),
}

# Columns of the lookup tables.
LOOKUP_SCHEMAS = {
    "label_map": "evtype string, event_type string",
    "event_types": "type_key int, event_type string",
    "rank_codes": "rank int, type_key int",
    "magnitude_codes": "damage string, code string, level_position int, multiplier bigint",
}
