"""Behaviours where an obvious translation gives wrong answers without an error."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from squall.functions.dates import parse_mdy_date, parse_mdy_timestamp
from squall.functions.numbers import truncate_to_int
from squall.operators import labels as L
from squall.operators import magnitudes as M
from squall.operators import ranking as R
from squall.plans import storm
from squall.sources.csv import read_by_position, read_csv_table, write_csv_table
from squall.sources.records import csv_records
from squall.sources.staging import stage_once
from tests.fixtures import magnitude_codes, raw8


def _tmp(spark, name):
    return f"{spark.sparkContext.getCheckpointDir()}/{name}-{uuid.uuid4().hex[:8]}"


def test_labels_compare_exactly_and_ties_fold_case(spark):
    ev = spark.createDataFrame([("HAIL",), ("Hail",), (" HAIL",), ("B",), ("a",)], "evtype string")
    freq = {r["evtype"]: r["n"] for r in L.label_frequency(ev).collect()}
    assert freq == {"HAIL": 1, "Hail": 1, " HAIL": 1, "B": 1, "a": 1}
    ranked = {r["evtype"]: r["rank"] for r in L.rank_by_frequency(L.label_frequency(ev)).collect()}
    assert ranked["a"] < ranked["B"]
    assert sorted(ranked.values()) == [1, 2, 3, 4, 5]


def test_rank_is_dense_across_count_groups(spark):
    rows = [("x",)] * 3 + [("y",)] * 3 + [("z",)] * 2 + [("w",)]
    ev = spark.createDataFrame(rows, "evtype string")
    ranked = {r["evtype"]: r["rank"] for r in L.rank_by_frequency(L.label_frequency(ev)).collect()}
    assert ranked == {"x": 1, "y": 2, "z": 3, "w": 4}


@pytest.mark.parametrize("code,dollars", [("5", 30), ("+", 3), ("?", 0), ("h", 300), ("B", 3_000_000_000), ("", 0)])
def test_property_codes(spark, code, dollars):
    raw = raw8(spark, [("1/1/2000 0:00:00", "X", 0.0, 0.0, 3.0, code, 0.0, "")])
    out = M.decode_magnitude(raw, magnitude_codes(spark), "property", "propdmg", "propdmgexp", "prop_dmg")
    assert float(out.first()["prop_dmg"]) == dollars


def test_level_order_is_not_code_point_order(spark):
    raw = spark.createDataFrame([(c,) for c in ["M", "K", "h", "B", "H", "m", "8", "0", "+", "?", "-", ""]],
                                "propdmgexp string").withColumn("cropdmgexp", F.lit(None).cast("string"))
    got = M.sort_collated(M.distinct_levels(raw)).where("damage = 'property'").orderBy("position").collect()
    assert [r["code"] for r in got] == ["", "-", "?", "+", "0", "8", "B", "h", "H", "K", "m", "M"]


def test_level_order_mismatch_fails(spark):
    raw = spark.createDataFrame([("K", "K"), ("M", "")], "propdmgexp string, cropdmgexp string")
    with pytest.raises(M.LevelCountMismatch, match="property"):
        M.assign_by_level_order(raw, magnitude_codes(spark))


def test_unknown_codes(spark):
    raw = raw8(spark, [("1/1/2000 0:00:00", "X", 0.0, 0.0, 3.0, "Z", 0.0, ""),
                       ("1/1/2000 0:00:00", "X", 0.0, 0.0, 3.0, None, 0.0, "")])
    codes = magnitude_codes(spark)
    assert M.decode_magnitude(raw, codes, "property", "propdmg", "propdmgexp", "d").count() == 0
    kept = M.decode_magnitude(raw, codes, "property", "propdmg", "propdmgexp", "d", on_unknown="null").collect()
    assert [r["d"] for r in kept] == [None, None]
    with pytest.raises(Exception, match="unlisted property code"):
        M.decode_magnitude(raw, codes, "property", "propdmg", "propdmgexp", "d", on_unknown="error").collect()


def test_dates(spark):
    texts = ["4/18/1950 0:00:00", "04/08/1950 00:00:00", "2/30/1995 0:00:00", "4/18/1950", "", None,
             "1995-04-08", "4/9/1990 24:05:00", "4/9/1990 0:05:00 x", " 4/9/1990 0:05:00", "12/31/1992 23:59:59",
             "4/9/1990 0:05:00\n", "2/29/1900 0:00:00", "1/1/12345 0:00:00", "2/29/2000 1:2:3"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for zone in ["UTC", "Asia/Tokyo", "America/Los_Angeles"]:
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            got = [r["d"] for r in df.select(parse_mdy_date("t").alias("d")).collect()]
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert got == [dt.date(1950, 4, 18), dt.date(1950, 4, 8), None, None, None, None, None, None, None, None,
                       dt.date(1992, 12, 31), None, None, None, dt.date(2000, 2, 29)]
    ts = df.select(parse_mdy_timestamp("t").alias("ts")).schema["ts"].dataType
    assert isinstance(ts, T.TimestampNTZType)


def test_counts_truncate_and_overflow_to_null(spark):
    df = spark.createDataFrame([(2.7,), (-2.7,), (3e10,), (None,), (float("nan"),), (2147483647.9,), (-2147483648.9,)],
                               "v double")
    got = [r["i"] for r in df.select(truncate_to_int("v").alias("i")).collect()]
    assert got == [2, -2, None, None, None, 2147483647, -2147483648]


def test_null_in_a_group_makes_the_total_null(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), ("b", 2)], "k string, x int")
    strict = {r["k"]: r["x"] for r in R.grouped_totals(df, "k", ["x"]).collect()}
    assert strict == {"a": None, "b": 2}
    loose = {r["k"]: r["x"] for r in R.grouped_totals(df, "k", ["x"], skip_nulls=True).collect()}
    assert loose == {"a": 1, "b": 2}
    ranked = R.rank_measures(R.grouped_totals(df, "k", ["x"]), "k", ["x"]).orderBy("rank").collect()
    assert [r["k"] for r in ranked] == ["b", "a"]


def test_fewer_groups_than_k_and_empty_input(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "event_type string, x int")
    assert R.top_totals(R.grouped_totals(df, "event_type", ["x"]), "event_type", "x", k=7).count() == 2
    empty = df.where("false")
    assert R.top_totals(R.grouped_totals(empty, "event_type", ["x"]), "event_type", "x", k=7).count() == 0


def test_csv_round_trip_keeps_text(spark):
    # Made-up records with every awkward kind of text the feed can hold.
    texts = ['plain', 'comma, inside', 'line\nbreak', 'say ""hi""', 'ends with \\', '  padded  ', 'naïve ☂', '', None]
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("txt", T.StringType()),
                           T.StructField("after", T.StringType()), T.StructField("x", T.DoubleType())])
    df = spark.createDataFrame([(i, t, "after", float(i) if i % 2 else None) for i, t in enumerate(texts)], schema)
    path = _tmp(spark, "csv")
    write_csv_table(df.coalesce(1), path)
    back = sorted(read_csv_table(spark, path, schema).collect(), key=lambda r: r["id"])
    assert [r["txt"] for r in back] == [t if t is not None else "" for t in texts]
    assert all(r["after"] == "after" for r in back)
    assert [r["x"] for r in back] == [float(i) if i % 2 else None for i in range(len(texts))]


def test_records_that_cross_slices_stay_whole(spark):
    # Made-up records; most cross a slice, and one covers several.
    texts = [("x\n" * (i % 7 * 9) + 'say "hi",\n"\n') * (i % 3) + str(i) for i in range(60)] + ["a\r\nb"]
    path = _tmp(spark, "slices")
    write_csv_table(spark.createDataFrame([(t, "") for t in texts], "txt string, last string").repartition(2), path, "none")
    for size in (40, 300, 1 << 20):
        records = csv_records(spark, path, size)
        assert size > 300 or records.getNumPartitions() > 10
        quoted = ['"' + t.replace('"', '""') + '",""' for t in texts]
        assert sorted(records.collect()) == sorted(quoted)


def test_read_by_position_ignores_upper_case_headers(spark):
    path = _tmp(spark, "pos")
    df = spark.createDataFrame([("skip, me\nplease", "1/2/2000 0:00:00", "HAIL", 3.0)],
                               "SKIPPED string, BGN_DATE string, EVTYPE string, FATALITIES double")
    write_csv_table(df.coalesce(1), path)
    keep = {2: ("bgn_date", T.StringType()), 3: ("evtype", T.StringType()), 4: ("fatalities", T.DoubleType())}
    row = read_by_position(spark, path, 4, keep).first()
    assert row.asDict() == {"bgn_date": "1/2/2000 0:00:00", "evtype": "HAIL", "fatalities": 3.0}


def test_staging_ignores_a_partial_copy(spark):
    location = _tmp(spark, "stage")
    df = spark.createDataFrame([(1, 2000), (2, 2001), (3, None)], "id int, year int")
    partial = f"{location}/attempt-9999999999999-partial"
    df.limit(1).write.parquet(partial)
    # Simulate a write that stopped before its completion marker.
    os.remove(os.path.join(partial.removeprefix("file:"), "_SUCCESS"))
    staged = stage_once(df, location, ["year"])
    assert sorted(r["id"] for r in staged.collect()) == [1, 2, 3]
    again = stage_once(df.where("false"), location, ["year"])
    assert sorted(r["id"] for r in again.collect()) == [1, 2, 3]


def test_clean_keeps_repeated_rows_and_blank_codes(spark):
    row = ("1/1/2000 0:00:00", "X", 1.0, 0.0, 2.0, "", 0.0, "")
    clean = storm.clean_events(raw8(spark, [row, row]), spark.createDataFrame([], "evtype string, event_type string"),
                               magnitude_codes(spark))
    got = clean.collect()
    assert len(got) == 2 and all(r["event_type"] == "Unmapped" and r["prop_dmg"] == 0 for r in got)


def test_inline_lookup_sees_every_key_behind_many_copies(spark):
    from squall.operators.common import inline_map

    rows = [("A", 1)] * 150 + [("B", 2)] * 150 + [("C", 3)]
    table = spark.createDataFrame(rows, "code string, multiplier int").repartition(1)
    m = inline_map(table, "code", "multiplier")
    assert m is not None
    probe = spark.createDataFrame([("A",), ("B",), ("C",), ("D",)], "code string")
    got = {r["code"]: r["m"] for r in probe.select("code", F.try_element_at(m, F.col("code")).alias("m")).collect()}
    assert got == {"A": 1, "B": 2, "C": 3, "D": None}


def test_partitioned_staging_writes_few_files_per_folder(spark):
    rows = spark.range(4000).select(F.col("id"), (F.col("id") % 5).cast("int").alias("year")).repartition(8)
    staged = stage_once(rows, _tmp(spark, "rebalanced"), ["year"])
    files = staged.inputFiles()
    per_folder = {}
    for f in files:
        folder = os.path.dirname(f)
        per_folder[folder] = per_folder.get(folder, 0) + 1
    assert len(per_folder) == 5
    # Eight input tasks each holding every year would give eight files per folder.
    assert max(per_folder.values()) < 8
    assert staged.count() == 4000 and staged.select("id").distinct().count() == 4000
