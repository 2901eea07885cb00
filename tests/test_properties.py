"""Laws that hold for any input: row counts, totals that add up, partitioning invariance."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from pyspark.sql import functions as F
from hypothesis import strategies as st

from squall.operators.magnitudes import decode_magnitude
from squall.plans import storm
from tests.fixtures import CROP_CODES, PROPERTY_CODES, magnitude_codes, raw8

labels = st.sampled_from(["HAIL", "Hail", " HAIL", "TSTM WIND", "FLOOD", "X" * 40, "ＨＡＩＬ"])
dates = st.sampled_from(["1/1/1990 0:00:00", "2/3/1995 0:00:00", "12/31/1992 0:00:00", "2/30/1995 0:00:00", "", None])
counts = st.one_of(st.none(), st.sampled_from([0.0, 1.0, 2.9, -2.7, 3e10]))
amounts = st.one_of(st.none(), st.decimals(min_value=0, max_value=1000, places=4).map(float))
rows = st.lists(
    st.tuples(dates, labels, counts, counts, amounts, st.sampled_from([c for c, _ in PROPERTY_CODES] + ["Z"]),
              amounts, st.sampled_from([c for c, _ in CROP_CODES] + ["H"])),
    min_size=0, max_size=40,
)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows)
def test_cleaning_keeps_rows_with_listed_codes(spark, data):
    prop = {c for c, _ in PROPERTY_CODES}
    crop = {c for c, _ in CROP_CODES}
    mapping = spark.createDataFrame([("HAIL", "Hail")], "evtype string, event_type string")
    clean = storm.clean_events(raw8(spark, data), mapping, magnitude_codes(spark))
    assert clean.count() == sum(1 for r in data if r[5] in prop and r[7] in crop)


@SETTINGS
@given(st.lists(st.tuples(st.decimals(min_value=0, max_value=9999, places=11), st.sampled_from(PROPERTY_CODES)), max_size=30))
def test_dollars_are_exact_to_the_cent(spark, data):
    data = data + [(Decimal("1.123456789"), ("B", 1_000_000_000)), (Decimal("0.00000000001"), ("B", 1_000_000_000))]
    raw = spark.createDataFrame([(i, float(a), code) for i, (a, (code, _)) in enumerate(data)], "i int, propdmg double, propdmgexp string")
    got = decode_magnitude(raw, magnitude_codes(spark), "property", "propdmg", "propdmgexp", "dollars").collect()
    assert {r["i"]: r["dollars"] for r in got} == {
        i: (Decimal(repr(float(a))) * times).quantize(Decimal("0.01"), ROUND_HALF_UP) for i, (a, (_, times)) in enumerate(data)}


@SETTINGS
@given(rows, st.integers(min_value=1, max_value=7))
def test_totals_add_up_and_ignore_partitioning(spark, data, parts):
    mapping = spark.createDataFrame([("HAIL", "Hail"), ("FLOOD", "Flood")], "evtype string, event_type string")
    clean = storm.clean_events(raw8(spark, data).repartition(parts), mapping, magnitude_codes(spark))
    recent = storm.recent_events(clean)
    totals = storm.impact_totals(recent).collect()
    again = storm.impact_totals(storm.recent_events(
        storm.clean_events(raw8(spark, data), mapping, magnitude_codes(spark)))).collect()
    assert sorted(map(tuple, totals), key=repr) == sorted(map(tuple, again), key=repr)
    for m in storm.MEASURES:
        complete = [r[m] for r in totals if r[m] is not None]
        if len(complete) == len(totals):
            grand = sum((r[m] for r in recent.collect() if r[m] is not None), Decimal(0))
            assert sum(complete, Decimal(0)) == grand


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.text(alphabet="aAbB c", max_size=4)),
                          st.sampled_from([1, 1, 1, 2, 5])), max_size=60),
       st.integers(min_value=1, max_value=9))
def test_frequency_rank_matches_a_plain_sort(spark, data, parts):
    from squall.operators import labels as L

    counts = {}
    for label, n in data:
        counts[label] = counts.get(label, 0) + n
    rows = [(label,) for label, n in counts.items() for _ in range(n)]
    events = spark.createDataFrame(rows, "evtype string").repartition(parts)
    got = {r["evtype"]: r["rank"] for r in L.rank_by_frequency(L.label_frequency(events)).collect()}
    # Most frequent first; ties by lower-cased label, then label; a null label sorts first among its ties.
    order = sorted(counts, key=lambda s: (-counts[s], s is not None, (s or "").lower(), s or ""))
    assert got == {label: i + 1 for i, label in enumerate(order)}


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), max_size=40), st.integers(0, 40))
def test_components_match_a_union_find(spark, pairs, extra_nodes):
    from squall.operators.graph import connected_components

    nodes = sorted({n for p in pairs for n in p} | set(range(extra_nodes)))
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    node_df = spark.createDataFrame([(n,) for n in nodes], "id int")
    edge_df = spark.createDataFrame(pairs, "src int, dst int")
    got = {r["id"]: r["component"] for r in connected_components(node_df, edge_df).collect()}
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    assert got == {n: min(members[find(n)]) for n in nodes}


def test_components_of_a_long_chain(spark):
    from squall.operators.graph import connected_components

    n = 200
    nodes = spark.range(n).select(F.col("id").cast("int").alias("id"))
    # A path 199 - 198 - ... - 0 with a second path from 300 upward hanging off its far end.
    edges = spark.createDataFrame([(i, i - 1) for i in range(1, n)] + [(199, 300), (300, 301)], "src int, dst int")
    got = connected_components(nodes, edges, max_rounds=40).collect()
    assert {r["component"] for r in got} == {0}
    assert len(got) == n


def test_late_rows_match_brute_force_with_a_hot_instant(spark):
    import datetime as dt

    from squall.operators.lateness import earliest_loads, flag_late

    t0, d0 = dt.datetime(2020, 1, 1), dt.date(2019, 1, 1)
    # A third of the rows share one load instant; some dates and load times are null.
    rows = [(i, t0 + dt.timedelta(minutes=(i % 7) * 50), None if i % 11 == 0 else d0 + dt.timedelta((i * 37) % 101)) for i in range(60)]
    rows += [(100 + i, t0 + dt.timedelta(minutes=125), d0 + dt.timedelta((i * 13) % 97)) for i in range(30)]
    rows += [(200, None, d0), (201, t0 + dt.timedelta(days=9), d0 + dt.timedelta(70)), (202, t0 + dt.timedelta(days=9), d0 + dt.timedelta(69))]
    df = spark.createDataFrame(rows, "id int, loaded_at timestamp, event_date date")
    known = earliest_loads(df.where("id < 40"))
    got = {r["id"]: r["late"] for r in flag_late(df, earliest_loads(df.where("id >= 40"), known), 30).collect()}

    def expected(at, date):
        return bool(at and date) and any(a and d and a < at and d > date + dt.timedelta(30) for _, a, d in rows)

    assert got == {i: expected(a, d) for i, a, d in rows}
    assert 5 < sum(got.values()) < len(rows) - 5
