"""Approximate jobs checked against exact answers within their stated error."""

import bisect
import math

import pytest

from squall.plans import jobs
from squall.plans.reference_sql import EVENT_DATE, FILTER_AFTER_DATE_SQL
from tests.compare import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_root):
    base = f"{data_root}/{request.param}"
    return base, duck(base)


def test_distinct_labels_per_year_within_five_percent(spark, dataset):
    base, con = dataset
    exact = dict(con.execute(f"""
        SELECT CAST(year({EVENT_DATE.format(c='bgn_date')}) AS INTEGER) AS y, count(DISTINCT evtype)
        FROM storm_events WHERE {EVENT_DATE.format(c='bgn_date')} IS NOT NULL GROUP BY 1""").fetchall())
    got = {r["event_year"]: r["est_labels"] for r in jobs.approx_distinct_labels_per_year(spark, base).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[y] - exact[y]) <= 0.05 * exact[y] for y in exact)


def test_damage_quantiles_within_one_percent_of_rank(spark, dataset):
    base, con = dataset
    values = {}
    for t, v in con.execute(f"SELECT event_type, prop_dmg FROM ({FILTER_AFTER_DATE_SQL}) WHERE prop_dmg > 0").fetchall():
        values.setdefault(t, []).append(v)
    got = {r["event_type"]: r for r in jobs.approx_damage_quantiles(spark, base).collect()}
    assert set(got) == set(values)
    for t, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[t]["n"] == n
        tol = max(1, math.floor(0.01 * n))
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            lo, hi = bisect.bisect_left(vs, got[t][name]) + 1, bisect.bisect_right(vs, got[t][name])
            assert lo <= hi and lo - tol <= target <= hi + tol, (t, name)


def test_heavy_hitters(spark, dataset):
    base, con = dataset
    n = con.execute("SELECT count(*) FROM storm_events").fetchone()[0]
    exact = dict(con.execute("SELECT evtype, count(*) FROM storm_events GROUP BY 1").fetchall())
    got = {r["evtype"]: r["est_rows"] for r in jobs.approx_heavy_hitter_labels(spark, base).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.009 * n and abs(v - exact[k]) <= 0.001 * n for k, v in got.items())
