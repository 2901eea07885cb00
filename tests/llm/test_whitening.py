"""Whitening against a singular value decomposition of the whole table."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from squall.llm import whitening
from squall.sources.tables import read_table, table_path
from squall.session import fresh_dir

SCHEMA = "vec_id long, embedding array<double>, vector string"


def plain_axes(distinct):
    """Singular values and axes of the centred rows."""
    rows = np.array(sorted(distinct), float)
    _, deviations, axes = np.linalg.svd(rows - rows.mean(0), full_matrices=False)
    return deviations**2 / len(rows), axes


def written_table(spark, rows):
    base = fresh_dir(spark, "vectors")
    spark.createDataFrame(rows, SCHEMA).write.parquet(table_path(base, "embeddings"))
    return base


def test_all_rows_match_a_plain_decomposition(spark, data_root):
    base = f"{data_root}/odd"
    table = [r for r in read_table(spark, base, "embeddings").collect() if r["embedding"] is not None]
    usable = {r["vec_id"]: [int(np.floor(256.0 * c)) for c in r["embedding"]] for r in table
              if all(c is not None and np.isfinite(c) for c in r["embedding"])}
    distinct = {tuple(v) for v in usable.values()}
    variances, axes = plain_axes(distinct)
    n, sums = len(distinct), np.array(sorted(distinct)).sum(0)
    got = whitening.whiten_embeddings(spark, base).collect()
    assert sorted((r["vec_id"], r["component"]) for r in got) == sorted((v, c) for v in usable for c in range(1, 5))
    sign = {}
    for r in got:
        x, c = np.array(usable[r["vec_id"]]), r["component"] - 1
        want = (x - sums / n) @ axes[c] / np.sqrt(variances[c])
        if abs(want) > 0.1:
            assert sign.setdefault(c, np.sign(want * r["whitened"])) == np.sign(want * r["whitened"])
        assert abs(r["whitened"]) == pytest.approx(abs(want), abs=1e-9)
        assert r["n"] == n and r["deviation"] == int(((n * x - sums) ** 2).sum())
        assert r["explained"] == pytest.approx(variances[c] / variances.sum(), rel=1e-9)
        assert r["identity_error"] < 1e-9


def test_axes_of_very_different_lengths(spark):
    draw = np.random.default_rng(3)
    turn = np.linalg.qr(draw.normal(size=(5, 5)))[0]
    rows = np.rint(draw.normal(size=(300, 5)) * [2e9, 1e6, 1e3, 40, 3] @ turn / 2).astype(int)
    variances, axes = plain_axes(map(tuple, rows.tolist()))
    vectors = spark.createDataFrame([(r,) for r in rows.tolist()], "vector array<long>").repartition(3)
    model = whitening.fit(vectors)
    assert model.variances == pytest.approx(variances, rel=1e-6)
    assert np.abs(np.abs(model.axes.T @ axes.T) - np.eye(5)).max() < 1e-5
    assert whitening.identity_error(vectors, model, 5) < 1e-5


def test_odd_vectors(spark):
    nan, infinite = float("nan"), float("inf")
    line = [(i, [i / 256, 2 * i / 256, 0.0], "x") for i in (1, 2, 2, 5)]
    odd = [(10, None, None), (11, [1.0, None], "x"), (12, [nan], "x"), (13, [infinite], None), (14, [], "x"), (15, [-0.0], "x")]
    got = whitening.whiten_embeddings(spark, written_table(spark, line + odd)).collect()
    # All vectors lie on one line, so there is one axis; short ones go on with zeros.
    assert sorted((r["vec_id"], r["component"]) for r in got) == [(i, 1) for i in (1, 2, 2, 5, 14, 15)]
    assert {r["n"] for r in got} == {5} and all(abs(r["explained"] - 1) < 1e-12 for r in got)
    assert whitening.whiten_embeddings(spark, written_table(spark, [])).count() == 0
    assert whitening.whiten_embeddings(spark, written_table(spark, [(1, [1.0, 2.0], "x")] * 3)).count() == 0


def test_numbers_too_large_to_add_up(spark):
    with pytest.raises(Exception, match="31 bits"):
        whitening.whiten_embeddings(spark, written_table(spark, [(1, [1e30], "x"), (2, [0.0], "x")])).collect()
    vectors = spark.createDataFrame([([2**30 * (i % 2)],) for i in range(40)], "vector array<long>")
    model = whitening.fit(vectors)
    assert [r[0] for r in whitening.whiten(vectors, model, 1).select("deviation").distinct().collect()] == [None]
    assert whitening.whiten(vectors, model, 1).agg(F.count("*")).first()[0] == 40
