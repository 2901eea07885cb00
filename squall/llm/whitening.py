"""Whiten vectors: project them on the principal axes of their covariance, at unit variance.

The centred rows are never multiplied out into a covariance whose small
eigenvalues rounding would drown.  Instead, passes over the rows make them orthogonal:
a pass sums the rows' Gram matrix, whose Cholesky factor R the next pass solves for
(triangular solves, a block of rows at a time).  The first factor is that of a shifted
matrix, so that it exists for ill-conditioned rows too.  The product of all factors has
the rows' singular values and right singular vectors, which a decomposition of that
small matrix gives.

Only sums of the size of a Gram matrix leave the tasks, and these are added up by Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.llm.store import written
from squall.sources.tables import read_table

COMPONENTS = 4
SCALE = 256
PASSES = 4
# Passes end once the rows are orthogonal to this precision.
PRECISION = 1e-13
# Axes whose deviation is below this share of the largest one's hold rounding errors only.
LEAST_SHARE = 1e-10
BLOCK_ROWS = 8192


@dataclass
class Axes:
    """Principal axes of ``count`` vectors with these ``sums``, as columns, with their variances, largest first."""

    count: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.count, 1)

    def whitened(self, rows: np.ndarray, components: int) -> np.ndarray:
        return (rows - self.mean) @ (self.axes / np.sqrt(self.variances))[:, :components]


def blocks(batch: pa.RecordBatch, column: str, width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Parts of a batch with their vectors as rows of an array; short vectors are filled up with zeros."""
    for start in range(0, batch.num_rows, BLOCK_ROWS):
        part = batch.slice(start, BLOCK_ROWS)
        lists = part.column(column)
        size = np.diff(lists.offsets.to_numpy())
        rows = np.zeros((len(size), width), np.int64)
        rows[np.arange(width) < size[:, None]] = lists.flatten().to_numpy()
        yield part, rows


def summed(vectors: DataFrame, width: int, kind: str, of_block: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of what ``of_block`` gives for a block of them: one partial sum per task, added up by place."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for _, rows in blocks(batch, "vector", width):
                part = of_block(rows).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    sums = (vectors.select("vector").mapInArrow(run, f"place long, value {kind}")
            .groupBy("place").agg(F.sum("value").alias("value")).toArrow().sort_by("place"))
    return sums["value"].to_numpy()


def solved(rows: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """``rows`` times the inverse of each upper triangular factor in turn, column by column."""
    for factor in factors:
        out = np.zeros_like(rows)
        for i in range(len(factor)):
            if factor[i, i]:
                out[:, i] = (rows[:, i] - out[:, :i] @ factor[:i, i]) / factor[i, i]
        rows = out
    return rows


def _factor(gram: np.ndarray, count: int, shifted: bool) -> np.ndarray:
    """The upper Cholesky factor; a shift of some rounding errors makes up for a matrix that has none."""
    width = len(gram)
    shift = 11 * (count * width + width * (width + 1)) * 2.0**-53 * np.trace(gram)
    if not shifted:
        try:
            return np.linalg.cholesky(gram).T
        except np.linalg.LinAlgError:
            pass
    return np.linalg.cholesky(gram + shift * np.eye(width)).T


def fit(vectors: DataFrame) -> Axes:
    """The principal axes of the column ``vector`` (arrays of whole numbers).

    Only axes along which the rows differ are returned, so there may be fewer than dimensions, and none without rows.
    """
    size = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    count, width = size[0], max(size[1] or 0, 0)
    if not width:
        return Axes(count, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    sums = summed(vectors, width, "long", lambda rows: rows.sum(0))
    mean = sums / count

    def gram(factors: list[np.ndarray]) -> np.ndarray:
        def of_block(rows: np.ndarray) -> np.ndarray:
            flat = solved(rows - mean, factors)
            return flat.T @ flat

        return summed(vectors, width, "double", of_block).reshape(width, width)

    factors: list[np.ndarray] = []
    product, now = np.eye(width), gram([])
    total = float(np.trace(now)) / count
    while total and len(factors) < PASSES and np.abs(now - np.eye(width)).max() > PRECISION * width:
        factors.append(_factor(now, count, shifted=not factors))
        product, now = factors[-1] @ product, gram(factors)
    # What is left of the last Gram matrix, nearly the identity, goes into the product too.
    left, turn = np.linalg.eigh((now + now.T) / 2)
    _, deviations, axes = np.linalg.svd(np.sqrt(np.maximum(left, 0))[:, None] * turn.T @ product)
    kept = deviations > LEAST_SHARE * deviations[0]
    return Axes(count, sums, axes.T[:, kept], deviations[kept] ** 2 / count, total)


def identity_error(vectors: DataFrame, model: Axes, components: int) -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    components = min(components, len(model.variances))
    if not components:
        return 0.0

    def of_block(rows: np.ndarray) -> np.ndarray:
        flat = model.whitened(rows, components)
        return np.concatenate([flat.sum(0), (flat.T @ flat).ravel()])

    found = summed(vectors, len(model.sums), "double", of_block) / model.count
    mean, square = found[:components], found[components:].reshape(components, components)
    return float(np.abs(square - np.outer(mean, mean) - np.eye(components)).max())


def whiten(vectors: DataFrame, model: Axes, components: int) -> DataFrame:
    """The rows of ``vectors`` with ``whitened``, their first ``components`` coordinates, and ``deviation``.

    ``deviation`` is the squared distance from the mean times the squared count, a whole number; null where it is too large for a long.
    """
    width, sums = len(model.sums), model.sums
    kept = min(components, len(model.variances))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, rows in blocks(batch, "vector", width):
                away = rows * model.count - sums
                rough = ((rows * float(model.count) - sums) ** 2).sum(1)
                flat = model.whitened(rows, kept)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * kept, pa.int32()), pa.array(flat.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, lists, pa.array((away**2).sum(1), mask=rough >= 2.0**63)],
                    [*part.schema.names, "whitened", "deviation"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema.fields)
    return vectors.mapInArrow(run, f"{columns}, whitened array<double>, deviation long")


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    """Each component times ``scale``, rounded down; null for vectors that are null or hold null or non-finite components.

    Components of more than 31 bits after scaling are an error: sums of them could not be held exactly.
    """
    values = F.transform(vector, lambda c: c.cast("double"))
    usable = F.forall(values, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    fits = F.forall(values, lambda c: F.abs(c * scale) < float(1 << 31))
    numbers = F.transform(values, lambda c: F.floor(c * scale))
    too_large = F.raise_error(F.lit(f"a component times {scale} needs more than 31 bits")).cast("array<bigint>")
    return F.when(F.coalesce(usable, F.lit(False)), F.when(fits, numbers).otherwise(too_large))


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their four principal axes, learned from the distinct ones; a row per vector and axis."""
    table = read_table(spark, data_dir, "embeddings")
    vectors = table.select("vec_id", whole_numbers(F.col("embedding")).alias("vector")).where("vector is not null")
    distinct = written(vectors.select("vector").distinct(), "distinct-vectors")
    model = fit(distinct)
    error = identity_error(distinct, model, COMPONENTS)
    shares = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances[:COMPONENTS]]).cast("array<double>")
    return whiten(vectors, model, COMPONENTS).select("vec_id", "deviation", F.posexplode("whitened").alias("nth", "whitened")).select(
        "vec_id", (F.col("nth") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
        shares[F.col("nth")].alias("explained"), F.lit(error).alias("identity_error"))
