"""Streaming jobs end where the batch jobs are, across restarts and in any batch sizes."""

import uuid

import pytest
from pyspark.sql import functions as F

from squall.operators import quality as Q
from squall.plans import jobs, patterns, storm
from squall.sources.tables import load_storm_tables
from squall.streaming import jobs as S
from tests.compare import rows_of


def _root(spark):
    return f"{spark.sparkContext.getCheckpointDir()}/stream-{uuid.uuid4().hex[:8]}"


def _deliver(spark, events, folder, parts, start_ms):
    """Write ``events`` as files in load order with increasing modification times."""
    events.repartitionByRange(parts, "loaded_at").write.parquet(folder)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(s.getPath().getName() for s in fs.listStatus(path) if s.getPath().getName().startswith("part-"))
    for i, name in enumerate(names):
        fs.setTimes(jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}"), start_ms + 1000 * i, -1)
    return start_ms + 1000 * len(names)


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return load_storm_tables(spark, f"{data_root}/odd")


def _phased(spark, tables, run, files_per_trigger):
    """Deliver the rows loaded up to the median load time, run, deliver the rest, run again."""
    root = _root(spark)
    ev = tables.events.withColumn("_t", F.unix_micros("loaded_at"))
    cut = ev.agg(F.percentile("_t", 0.5)).first()[0]
    clock = 1_600_000_000_000
    result = None
    for i, part in enumerate([ev.where(F.col("_t") <= cut), ev.where(F.col("_t") > cut)]):
        clock = _deliver(spark, part.drop("_t"), f"{root}/landing/phase-{i}", 3, clock)
        result = run(f"{root}/landing/phase-*", f"{root}/checkpoint", f"{root}/out", files_per_trigger)
    return result, root


def _same(a, b):
    assert rows_of([tuple(r) for r in a.collect()]) == rows_of([tuple(r) for r in b.collect()])


def test_clean_stream_equals_batch_clean_and_quarantine(spark, tables, data_root):
    def run(src, ck, out, n):
        return S.run_clean_events(spark, src, tables.label_map, tables.magnitude_codes, ck, out, n)

    result, root = _phased(spark, tables, run, 1)
    _same(result, jobs.clean_events(spark, f"{data_root}/odd"))
    _same(S.read_quarantine(spark, f"{root}/out"), jobs.quarantine_bad_rows(spark, f"{data_root}/odd"))


@pytest.mark.parametrize("per_trigger", [1, 4])
def test_type_totals_and_report_refresh(spark, tables, data_root, per_trigger):
    def totals(src, ck, out, n):
        return S.run_type_totals(spark, src, tables.label_map, tables.magnitude_codes, ck, out, n)

    def report(src, ck, out, n):
        return S.run_report_refresh(spark, src, tables.label_map, tables.magnitude_codes, ck, out, n)

    _same(_phased(spark, tables, totals, per_trigger)[0], jobs.grouped_sums(spark, f"{data_root}/odd"))
    _same(_phased(spark, tables, report, per_trigger)[0], jobs.top_k(spark, f"{data_root}/odd"))


@pytest.mark.parametrize("snapshot_every", [20, 2])
def test_first_seen_and_repeated(spark, tables, monkeypatch, snapshot_every):
    monkeypatch.setattr(S, "SNAPSHOT_EVERY", snapshot_every)
    first, _ = _phased(spark, tables, lambda s, c, o, n: S.run_first_seen_labels(spark, s, c, o, n), 1)
    ev = tables.events
    want = ev.groupBy("evtype").agg(
        F.min(F.struct("loaded_at", "source_file")).alias("f"), F.count(F.lit(1)).alias("n_rows")
    ).select("evtype", "f.loaded_at", "f.source_file", "n_rows")
    _same(first.select("evtype", "first_loaded", "first_file", "n_rows"), want)
    rep, _ = _phased(spark, tables, lambda s, c, o, n: S.run_repeated_records(spark, s, c, o, n), 1)
    _same(rep.select("refnum", "source_file", "n_copies"), Q.repeated_records(ev).select("refnum", "source_file", "n_copies"))


@pytest.mark.parametrize("per_trigger,snapshot_every", [(1, 2), (4, 20)])
def test_outbreaks_equal_those_of_all_records(spark, tables, data_root, monkeypatch, per_trigger, snapshot_every):
    monkeypatch.setattr(S, "SNAPSHOT_EVERY", snapshot_every)
    run = lambda src, ck, out, n: S.run_outbreaks(spark, src, tables.label_map, tables.magnitude_codes, ck, out, n)
    _same(_phased(spark, tables, run, per_trigger)[0], patterns.severe_outbreaks(spark, f"{data_root}/odd"))


def test_a_late_record_joins_two_outbreaks(spark, tables):
    # Three made-up hail reports; the last one, loaded years later, closes the gap between the others.
    root = _root(spark)
    days = [("5/1/2000 0:00:00", 2000), ("5/3/2000 0:00:00", 2000), ("5/2/2000 0:00:00", 2004)]
    found = []
    for i, (day, year) in enumerate(days):
        row = tables.events.where("propdmgexp = 'K' and cropdmgexp = ''").limit(1).withColumns({
            "bgn_date": F.lit(day), "end_date": F.lit(""), "evtype": F.lit("HAIL"), "loaded_at": F.lit(f"{year}-06-0{i + 1}").cast("timestamp")})
        _deliver(spark, row, f"{root}/landing/phase-{i}", 1, 1_600_000_000_000 + 10_000 * i)
        result = S.run_outbreaks(spark, f"{root}/landing/phase-*", tables.label_map, tables.magnitude_codes, f"{root}/ck", f"{root}/out", 1)
        found.append(sorted((r["first_date"].day, r["last_date"].day, r["n_events"]) for r in result.collect()))
    assert found == [[(1, 1, 1)], [(1, 1, 1), (3, 3, 1)], [(1, 3, 3)]]


def _late_brute(rows):
    """Lateness by the definition, in plain Python over (loaded_at, event_date) pairs."""
    by_load = {}
    for loaded, date in rows:
        by_load.setdefault(loaded, []).append(date)
    late, best = {}, None
    import datetime as dt

    for loaded in sorted(by_load):
        dates = by_load[loaded]
        for d in dates:
            if d is not None:
                year = d.year
                n, k = late.get(year, (0, 0))
                late[year] = (n + 1, k + int(best is not None and d < best - dt.timedelta(days=30)))
        known = [d for d in dates if d is not None]
        if known:
            best = max([best] + known) if best is not None else max(known)
    return late


def test_late_events_match_definition(spark, tables):
    got, _ = _phased(spark, tables, lambda s, c, o, n: S.run_late_events(spark, s, c, o, n), 2)
    pairs = storm.with_event_date(tables.events).select("loaded_at", "event_date").collect()
    want = _late_brute([(r[0], r[1]) for r in pairs])
    assert {r["event_year"]: (r["n_rows"], r["n_late"]) for r in got.collect()} == want
    assert sum(v[1] for v in want.values()) > 0
