"""Connected components by contracting the graph, a share of its edges per task at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.llm.store import written

EDGES_PER_TASK = 1 << 20


def smallest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of the edges from ``a`` to ``b``, and the smallest node that each reaches."""
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    one, two = place[: len(a)], place[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low, high = np.minimum(root[one], root[two]), np.maximum(root[one], root[two])
        if (low == high).all():
            return nodes, nodes[root]
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]


def _contract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [(b.column("a").to_numpy(), b.column("b").to_numpy()) for b in batches]
    if edges:
        nodes, roots = smallest_reachable(*(np.concatenate(x) for x in zip(*edges)))
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(roots)], ["node", "root"])


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (a, b: long), with the smallest node of its component.

    Each task contracts its edges on its own.  Nodes that got several roots link
    these, which makes a smaller graph for the next level; its answer is then
    looked up.  A level has a task for every ``EDGES_PER_TASK`` edges.
    """
    count = edges.count()
    shares = edges.select("a", "b").coalesce(-(-max(1, count) // EDGES_PER_TASK))
    found = shares.mapInArrow(_contract, "node long, root long").groupBy("node").agg(F.collect_set("root").alias("roots"))
    found = written(found.select("node", F.array_min("roots").alias("component"), "roots"), "contracted")
    labels = found.select("node", "component")
    links = found.where(F.size("roots") > 1).select(F.col("component").alias("a"), F.explode("roots").alias("b")).where("a <> b").distinct()
    if links.isEmpty():
        return labels
    above = components(written(links, "links")).select(F.col("node").alias("via"), F.col("component").alias("top"))
    return labels.join(above, F.col("component") == F.col("via"), "left").select("node", F.coalesce("top", "component").alias("component"))
