"""Curation aids checked against brute-force versions on small made-up inputs."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from squall.operators.geo import dense_areas
from squall.operators.learn import fit_label_model, predict_types
from squall.operators.spelling import spelling_clusters
from squall.sources.tables import load_storm_tables


def _lev1(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    s, t = (a, b) if len(a) < len(b) else (b, a)
    return any(t[:i] + t[i + 1:] == s for i in range(len(t)))


def _norm(s: str) -> str:
    return re.sub(" {2,}", " ", s.upper().strip())


def brute_clusters(labels, min_length=5):
    parent = {x: x for x in labels}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in itertools.combinations(labels, 2):
        if _norm(a) == _norm(b) or (len(a) >= min_length and len(b) >= min_length and _lev1(a, b)):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for x in labels:
        comps.setdefault(find(x), []).append(x)
    return {x: (min(members), len(members)) for members in comps.values() for x in members}


def test_spelling_clusters_match_brute_force(spark):
    # Made-up label spellings: typos, plurals, case and space variants, short labels.
    labels = ["TSTM WIND", "TSTM WINDS", "TSTM  WIND", "tstm wind", "THUNDERSTORM WIND", "THUNDERSTORM WINDS",
              "THUNDERSTROM WIND", "HAIL", "HAIL ", "HALL", "Hail", "FLOOD", "FLOOD/FLASH", "FLOODS", "FLOOS",
              "SUMMARY OF MAY 3", "SUMMARY OF MAY 4", "SUMMARY OF MAY 40", "ＨＡＩＬ", "LABEL 1", "LABEL 2", "LABEL 12",
              "ABCDE", "ABCD", "XBCDE", "A" * 300, "A" * 299 + "B"]
    rng = random.Random(7)
    for _ in range(60):
        base = rng.choice(["HEAVY SNOW", "HIGH WIND", "RIP CURRENT", "DUST"])
        i = rng.randrange(len(base))
        labels.append(base[:i] + rng.choice("XYZ ") + base[i + 1:])
    labels = sorted(set(labels))
    got = {r["evtype"]: (r["cluster"], r["cluster_size"])
           for r in spelling_clusters(spark.createDataFrame([(x,) for x in labels], "evtype string")).collect()}
    assert got == brute_clusters(labels)


def test_dense_areas_match_brute_force(spark):
    rng = random.Random(3)
    points = []
    for lat, lon, n in [(3500, 9700, 400), (3520, 9850, 300), (4100, 7400, 200), (2900, 8200, 3)]:
        points += [(lat + rng.randint(-60, 60), lon + rng.randint(-60, 60)) for _ in range(n)]
    points += [(0.0, 0.0)] * 20
    df = spark.createDataFrame([(float(a), float(b)) for a, b in points], "latitude double, longitude double")
    got = sorted((r["n_cells"], r["n_events"]) for r in dense_areas(df, 1.0, 10).collect())
    cells = {}
    for a, b in points:
        if a > 0 and b > 0:
            key = (int(a // 100), int(b // 100))
            cells[key] = cells.get(key, 0) + 1
    dense = {k for k, v in cells.items() if v >= 10}
    seen, want = set(), []
    for c in dense:
        if c in seen:
            continue
        stack, members = [c], []
        seen.add(c)
        while stack:
            x = stack.pop()
            members.append(x)
            for dr, dc in itertools.product((-1, 0, 1), repeat=2):
                y = (x[0] + dr, x[1] + dc)
                if y in dense and y not in seen:
                    seen.add(y)
                    stack.append(y)
        want.append((len(members), sum(cells[m] for m in members)))
    assert got == sorted(want)


def test_label_model_holds_out_accuracy(spark, data_root):
    t = load_storm_tables(spark, f"{data_root}/sf0.01")
    training = t.label_map.where(F.col("event_type") != "Unmapped")
    fitted = fit_label_model(training)
    assert fitted.holdout_accuracy is not None and fitted.holdout_accuracy >= 0.8
    again = fit_label_model(training)
    assert again.holdout_accuracy == fitted.holdout_accuracy
    pred = predict_types(fitted, spark.createDataFrame([("TSTM WND",), ("HAIL 1.75",)], "evtype string")).collect()
    assert all(0.0 <= r["score"] <= 1.0 for r in pred)
