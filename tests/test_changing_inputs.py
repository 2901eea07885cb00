"""Jobs over tables that are empty, rewritten or asked for again with other parameters."""

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from squall.functions.numbers import exact_amount
from squall.operators import magnitudes
from squall.operators.geo import located
from squall.plans import jobs
from squall.plans.report import run_impact_report
from squall.session import fresh_dir
from squall.sources.tables import load_storm_tables, read_table, table_path

TABLES = ["storm_events", "label_map", "event_types", "rank_codes", "magnitude_codes"]


@pytest.fixture
def copied(spark, data_root):
    """A folder with copies of the tables, which a test may rewrite."""
    base = fresh_dir(spark, "copied")
    for name in TABLES:
        read_table(spark, f"{data_root}/sf0.001", name).write.parquet(table_path(base, name))
    return base


@pytest.mark.parametrize("job", [jobs.stage_raw_events, jobs.report_tables, jobs.storm_impact_report])
def test_no_events_give_no_rows(spark, data_root, job):
    base = fresh_dir(spark, "empty")
    for name in TABLES:
        table = read_table(spark, f"{data_root}/sf0.001", name)
        (table.limit(0) if name == "storm_events" else table).write.parquet(table_path(base, name))
    full = job(spark, f"{data_root}/sf0.001")
    got = job(spark, base)
    assert got.dtypes == full.dtypes and got.count() == 0


def test_rewritten_codes_change_the_dollars(spark, copied):
    total = lambda: jobs.decode_property_damage(spark, copied).agg(F.sum("prop_dmg")).first()[0]
    before = total()
    codes = [tuple(r) for r in read_table(spark, copied, "magnitude_codes").collect()]
    schema = read_table(spark, copied, "magnitude_codes").schema
    spark.createDataFrame([(*r[:3], 7 if r[1] == "K" else r[3]) for r in codes], schema).write.mode("overwrite").parquet(
        table_path(copied, "magnitude_codes"))
    assert total() < before


def test_a_report_follows_its_parameters_and_tables(spark, copied):
    out = fresh_dir(spark, "report")
    rows = lambda k: run_impact_report(load_storm_tables(spark, copied), out, k=k).where("panel = 'fatalities'").collect()
    assert (len(rows(7)), len(rows(3))) == (7, 3)
    labels = read_table(spark, copied, "label_map")
    labels.limit(0).write.mode("overwrite").parquet(table_path(copied, "label_map"))
    assert [r["label"] for r in rows(3)] == ["Unmapped"]


def test_another_application_finds_the_staged_copy(spark, copied):
    code = """
import sys
from pyspark.sql import SparkSession
from squall.plans import jobs
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
         .config("spark.checkpoint.dir", sys.argv[2]).getOrCreate())
print("STAGED", jobs.stage_raw_events(spark, sys.argv[1]).inputFiles()[0])
"""
    shared = fresh_dir(spark, "shared").removeprefix("file:")
    run = lambda: subprocess.run([sys.executable, "-c", code, copied, shared], capture_output=True, text=True, cwd=os.getcwd(),
                                 check=True).stdout.rpartition("STAGED")[2]
    assert run() == run() != ""


def test_amounts_are_rounded_after_multiplying(spark):
    row = spark.createDataFrame([(2.505, 1000), (0.125, 1)], "a double, m long").select(exact_amount("a", "m").cast("double")).collect()
    assert [r[0] for r in row] == [2505.0, 0.13]


def test_level_order_pairs_the_listed_codes(spark, data_root):
    codes = read_table(spark, f"{data_root}/sf0.001", "magnitude_codes")
    raw = {kind: [r["code"] for r in codes.where(F.col("damage") == kind).collect()] for kind in ("property", "crop")}
    rows = [(p, raw["crop"][i % len(raw["crop"])]) for i, p in enumerate(raw["property"])]
    events = spark.createDataFrame(rows, "propdmgexp string, cropdmgexp string")
    got = {(r["damage"], r["code"], r["multiplier"]) for r in magnitudes.assign_by_level_order(events, codes).collect()}
    assert got == {(r["damage"], r["code"], r["multiplier"]) for r in codes.collect()}


def test_only_zero_coordinates_are_unknown(spark):
    points = spark.createDataFrame([(1330.0, -14445.0), (0.0, -9000.0), (3500.0, 9700.0)], "latitude double, longitude double")
    assert located(points).count() == 2
