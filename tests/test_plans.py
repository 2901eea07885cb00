"""Physical plans: lookups broadcast, no Python in the hot path, no sort of the fact table."""

import pytest

from squall.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.01"


@pytest.mark.parametrize("name", ["top_fatalities", "top_k", "grouped_sums", "health_overlap"])
def test_rankings_do_not_sort_the_fact_table(spark, base, name):
    df = getattr(jobs, name)(spark, base)
    plan = df._jdf.queryExecution().executedPlan()
    text = plan.toString()
    assert "BroadcastHashJoin" in text
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    # The only sorts allowed are those of windows over the per-type totals,
    # which sit above the aggregate; none may sit between the scan and it.
    below_aggregate = text.split("HashAggregate")[-1]
    assert "Sort [" not in below_aggregate


def test_scan_reads_only_needed_columns(spark, base):
    text = _plan(jobs.top_fatalities(spark, base))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line and "storm_events" in line][0]
    read = scan.split("ReadSchema: ")[1]
    assert "remarks" not in read and "zone_names" not in read and "bgn_date" in read


def test_no_python_udf_anywhere_in_cleaning(spark, base):
    text = _plan(jobs.clean_events(spark, base))
    assert "PythonUDF" not in text


def _storm_scan(text: str) -> str:
    return [line for line in text.splitlines() if "FileScan parquet" in line and "storm_events" in line][0]


def test_rating_summary_pushes_its_filter_and_prunes(spark, base):
    scan = _storm_scan(_plan(jobs.impact_by_fujita_rating(spark, base)))
    assert "IsNotNull(f_scale)" in scan.split("PushedFilters: ")[1]
    read = scan.split("ReadSchema: ")[1]
    assert "f_scale" in read and "state" not in read and "remarks" not in read


def test_state_summary_reads_state_but_not_free_text(spark, base):
    read = _storm_scan(_plan(jobs.impact_by_state(spark, base))).split("ReadSchema: ")[1]
    assert "state:" in read and "remarks" not in read and "f_scale" not in read


@pytest.mark.parametrize("name", ["validate_raw_events", "load_audit_by_file"])
def test_record_numbers_are_shuffled_without_other_counters(spark, base, name):
    keys = lambda line: line.partition("keys=[")[2].partition("]")[0]
    shuffled = [line for line in _plan(getattr(jobs, name)(spark, base)).splitlines() if "refnum" in keys(line) and "partial_" in line]
    assert shuffled and all(line.count("partial_") == 1 for line in shuffled)
