"""Outbreaks, histories, hazards and tracks against DuckDB statements and plain versions."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from squall.operators.spans import join_touching, per_first_day, running_per_day
from squall.operators.stored_sketches import read_summaries, running_distinct, sketch_new_months
from squall.operators.tracks import crossed_cells
from squall.plans import jobs, patterns, storm
from squall.plans.patterns_sql import statements
from squall.session import fresh_dir
from squall.sources.tables import load_storm_tables, read_table, table_path
from tests.compare import assert_same, duck, rows_of

TABLES = ["storm_events", "label_map", "event_types", "rank_codes", "magnitude_codes"]
JOBS = [patterns.severe_outbreaks, patterns.active_events_per_day, patterns.compound_hazards, patterns.ranking_history,
        patterns.ranking_stability, patterns.damage_cube, patterns.tornado_track_cells, patterns.label_sketches_by_load,
        patterns.top_casualties, patterns.measured_cutoff_rankings, patterns.digit_code_sensitivity]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(statements()))
def test_job_matches_its_statement(spark, data_root, folder, name):
    base = f"{data_root}/{folder}"
    assert_same(getattr(patterns, name)(spark, base), duck(base), statements()[name])


def test_no_events_give_no_rows(spark, data_root):
    base = fresh_dir(spark, "empty")
    for name in TABLES:
        table = read_table(spark, f"{data_root}/sf0.001", name)
        (table.limit(0) if name == "storm_events" else table).write.parquet(table_path(base, name))
    assert [job.__name__ for job in JOBS if job(spark, base).count()] == []


def test_the_last_year_has_the_current_rankings(spark, data_root):
    history = patterns.ranking_history(spark, f"{data_root}/odd")
    last = history.agg(F.max("as_of_year")).first()[0]
    current = jobs.top_k(spark, f"{data_root}/odd")
    assert rows_of(map(tuple, history.where(F.col("as_of_year") == last).drop("as_of_year").collect())) == rows_of(map(tuple, current.collect()))


def test_joined_spans_match_a_list_of_days(spark):
    draw = random.Random(4)
    rows = [(draw.choice("ab"), day := draw.randint(0, 120), day + draw.choice([0, 0, 0, 1, 2, 9]), draw.choice([None, 1, 5])) for _ in range(70)]
    spans = spark.createDataFrame(rows, "k string, a int, b int, v int").select(
        "k", *[F.date_add(F.lit("2000-01-01").cast("date"), c).alias(n) for c, n in (("a", "date"), ("b", "last_date"))], "v")
    got = join_touching(per_first_day(spans, ["k"], {"v": F.col("v")}), ["k"], ["n_events", "v"])
    start = np.datetime64("2000-01-01")
    found = {(r["k"], (np.datetime64(r["first_date"]) - start).astype(int), (np.datetime64(r["last_date"]) - start).astype(int), r["n_events"], r["v"])
             for r in got.collect()}
    want = set()
    for key in "ab":
        mine = [r for r in rows if r[0] == key]
        covered = {d for _, a, b, _ in mine for d in range(a, b + 1)}
        for first in sorted(d for d in covered if d - 1 not in covered):
            last = next(d for d in range(first, 999) if d + 1 not in covered)
            held = [r for r in mine if first <= r[1] <= last]
            want.add((key, first, last, len(held), sum(r[3] or 0 for r in held)))
    assert found == want
    active = {(np.datetime64(r["date"]) - start).astype(int): (r["n_active"], r["n_begun"]) for r in running_per_day(spans).collect()}
    assert active == {d: (sum(a <= d <= b for _, a, b, _ in rows), sum(a == d for _, a, _, _ in rows))
                      for d in range(min(r[1] for r in rows), max(r[2] for r in rows) + 1)}


def crossed(x0, y0, x1, y1, size):
    """Cells by looking at all points where the line meets an edge, and at one point between each two of them."""
    times = {Fraction(0), Fraction(1)}
    for a, b in ((x0, x1), (y0, y1)):
        if a != b:
            times |= {Fraction(edge - a, b - a) for edge in range(min(a, b) // size * size, max(a, b) + size, size)}
    times = sorted(t for t in times if 0 <= t <= 1)
    times += [(a + b) / 2 for a, b in zip(times, times[1:])]
    return {(math.floor((x0 + t * (x1 - x0)) / size), math.floor((y0 + t * (y1 - y0)) / size)) for t in times}


def test_tracks_cross_the_cells_of_a_plain_trace(spark):
    draw = random.Random(8)
    lines = [tuple(draw.randint(-35, 35) for _ in range(4)) for _ in range(600)]
    lines += [tuple(10 * draw.randint(-3, 3) for _ in range(4)) for _ in range(200)] + [(5, 15, 15, 5), (5, 5, 15, 15), (10, 0, 10, 30), (0, 20, 30, 20)]
    table = spark.createDataFrame([(i, *line) for i, line in enumerate(lines)], "i int, x0 long, y0 long, x1 long, y1 long")
    c = F.col
    for r in table.select("i", crossed_cells((c("x0"), c("y0")), (c("x1"), c("y1")), 10).alias("cells")).collect():
        cells = [(x["row"], x["col"]) for x in r["cells"]]
        assert len(cells) == len(set(cells)) and set(cells) == crossed(*lines[r["i"]], 10), lines[r["i"]]


def test_tornado_cells_match_a_plain_trace(spark, data_root):
    base = f"{data_root}/odd"
    t = load_storm_tables(spark, base)
    labels = {r["evtype"] for r in t.label_map.where("event_type = 'Tornado'").collect()}
    want = {}
    for r in t.events.select("evtype", "latitude", "longitude", "latitude_end", "longitude_end", "f_scale").collect():
        if r["evtype"] in labels and r["latitude"] and r["longitude"]:
            begin = (int(r["latitude"]), int(r["longitude"]))
            end = (int(r["latitude_end"]), int(r["longitude_end"])) if r["latitude_end"] and r["longitude_end"] else begin
            for cell in crossed(*begin, *end, 10):
                want.setdefault((cell[0] * 10, cell[1] * 10), []).append(r["f_scale"])
    got = {(r[0], r[1]): (r[2], r[3]) for r in patterns.tornado_track_cells(spark, base).collect()}
    assert got == {cell: (len(f), max((x for x in f if x is not None), default=None)) for cell, f in want.items()} and got


def test_top_chances_match_a_plain_bootstrap(spark, data_root):
    base = f"{data_root}/odd"
    got = {(r["measure"], r["event_type"]): (r["rank"], r["top_chance"]) for r in patterns.ranking_stability(spark, base).collect()}
    # The same rows, however they are spread.
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    again = {(r["measure"], r["event_type"]): (r["rank"], r["top_chance"]) for r in patterns.ranking_stability(spark, base).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert got == again
    assert {k: v[0] for k, v in got.items()} == {(r["measure"], r["event_type"]): r["rank"] for r in jobs.sort_descending(spark, base).collect()}
    t = load_storm_tables(spark, base)
    rows = storm.recent_events(storm.clean_events(t.events, t.label_map, t.magnitude_codes)).collect()
    types = sorted({r["event_type"] for r in rows})
    place = np.array([types.index(r["event_type"]) for r in rows])
    draw, rounds = np.random.default_rng(1), 1000
    picks = [np.bincount(draw.integers(len(rows), size=len(rows)), minlength=len(rows)) for _ in range(rounds)]
    for measure in storm.MEASURES:
        value = np.array([float(r[measure]) if r[measure] is not None else np.nan for r in rows])
        top = np.zeros(len(types))
        for times in picks:
            total = np.bincount(place, np.nan_to_num(value) * times, len(types))
            unknown = np.bincount(place, np.isnan(value) * times, len(types)) > 0
            drawn = np.bincount(place, times, len(types)) > 0
            order = sorted(np.flatnonzero(drawn), key=lambda i: (unknown[i], 0 if unknown[i] else -total[i], types[i]))
            top[order[:7]] += 1
        assert max(abs(top[i] / rounds - got[measure, name][1]) for i, name in enumerate(types)) < 0.07


def test_stored_sketches_count_labels_without_old_rows(spark, data_root):
    events = read_table(spark, f"{data_root}/sf0.01", "storm_events").select("evtype", "loaded_at")
    store, cut = fresh_dir(spark, "sketches"), "2003-06-17 11:00:00"
    sketch_new_months(events.where(F.col("loaded_at") <= cut), store, "evtype")
    # Were old rows read again, this label on all of them would count.
    later = events.withColumn("evtype", F.when(F.col("loaded_at") <= cut, "read twice").otherwise(F.col("evtype")))
    sketch_new_months(later, store, "evtype")
    sketch_new_months(later, store, "evtype")
    assert read_summaries(spark, store).agg(F.sum("n_rows")).first()[0] == events.count()
    got = {r["load_month"]: r for r in running_distinct(spark, store).collect()}
    months, seen = {}, set()
    for r in events.selectExpr("to_date(date_trunc('month', loaded_at)) m", "evtype").collect():
        months.setdefault(r["m"], []).append(r["evtype"])
    assert set(got) == set(months)
    for month in sorted(months):
        seen |= set(months[month])
        assert got[month]["n_rows"] == len(months[month])
        assert got[month]["n_distinct"] == pytest.approx(len(set(months[month])), rel=0.05)
        assert got[month]["n_distinct_so_far"] == pytest.approx(len(seen), rel=0.05)
