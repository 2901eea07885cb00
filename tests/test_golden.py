"""The 13-row golden table, checked against totals worked out by hand."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from squall.operators import labels as L
from squall.operators import periods as P
from squall.plans import storm
from tests.fixtures import GOLDEN_ROWS, codebook, magnitude_codes, raw8, taxonomy


@pytest.fixture(scope="module")
def clean(spark):
    raw = raw8(spark, GOLDEN_ROWS)
    mapping = L.top_label_map(raw, codebook(spark, [40, 19, 15, 39, 39]), taxonomy(spark))
    return storm.clean_events(raw, mapping, magnitude_codes(spark)).cache()


def test_cleaning_keeps_every_row_and_cutoff_keeps_ten(clean):
    assert clean.count() == 13
    assert storm.recent_events(clean).count() == 10


def test_totals_by_hand(clean):
    got = {r["event_type"]: r for r in storm.impact_totals(storm.recent_events(clean)).collect()}
    want = {
        "Flood": (4, 1, Decimal("1500000008"), Decimal("503000000")),
        "Hail": (0, 3, Decimal("5030"), Decimal("2000040")),
        "Thunderstorm Wind": (2, 7, Decimal("600"), Decimal("1000")),
        "Tornado": (2, 20, Decimal("5000000"), Decimal("1000")),
        "Unmapped": (5, 0, Decimal("10000"), Decimal("0")),
    }
    assert set(got) == set(want)
    for t, (f, i, p, c) in want.items():
        r = got[t]
        assert (r["fatalities"], r["injuries"], r["prop_dmg"], r["crop_dmg"]) == (f, i, p, c)


def test_top3_ties_go_by_label(clean):
    top = storm.rankings(storm.recent_events(clean), k=3)
    by = {m: [r["event_type"] for r in top.where(F.col("measure") == m).orderBy("rank").collect()]
          for m in storm.MEASURES}
    assert by["fatalities"] == ["Unmapped", "Flood", "Thunderstorm Wind"]
    assert by["crop_dmg"] == ["Flood", "Hail", "Thunderstorm Wind"]
    assert by["injuries"] == ["Tornado", "Thunderstorm Wind", "Hail"]
    assert by["prop_dmg"] == ["Flood", "Tornado", "Unmapped"]
    panels = storm.overlap_panels(top, storm.OVERLAPS).collect()
    assert {(r["panel"], r["label"]) for r in panels} == {
        ("health_overlap", "Thunderstorm Wind"), ("economic_overlap", "Flood")}


def test_types_per_year(clean):
    got = {r["year"]: r["n_types"] for r in P.types_per_year(clean).collect()}
    assert got == {1950: 1, 1951: 1, 1992: 1, 1993: 4, 1995: 2, 1996: 1, 2005: 1, 2011: 1}
    cut = P.coverage_cutoff(P.types_per_year(clean)).first()
    assert (cut["first_year"], cut["n_sparse_years"], cut["n_years"]) == (1993, 3, 8)


def test_report_units(clean):
    top = storm.rankings(storm.recent_events(clean), k=1, units=storm.UNITS)
    got = {r["measure"]: r["total"] for r in top.collect()}
    assert got == {"fatalities": 0.005, "injuries": 0.02, "prop_dmg": 1.500000008, "crop_dmg": 0.503}
