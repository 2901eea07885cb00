"""Connected components of a graph held as an edge table.

Minimum-label propagation with pointer jumping: every node starts with its
own id as its component; each round a node takes the smallest component
among itself and its neighbours, and then the current component of that
component (a node's label is always a node of its own component, so this is
safe).  The jump lets labels travel along a path faster than one edge per
round, so long chains need far fewer rounds than their length; callers should
still hand in edges that keep paths short (a star per group rather than a
chain).  Rounds run until no label changes.  Each round's labels
are checkpointed to the shared checkpoint folder, so lineage stays flat and a
lost executor only costs the current round.  Edges and labels are both
hash-partitioned by node before they are checkpointed, and a checkpoint keeps
that partitioning, so the per-round join of edges to labels runs in place:
the edge table, the largest input, is shuffled once rather than every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.session import work_root


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "id",
                         src: str = "src", dst: str = "dst", max_rounds: int = 200) -> DataFrame:
    """``node, component`` where ``component`` is the smallest node id of its component.

    ``edges`` is read as undirected; self-loops and repeats are harmless.
    ``max_rounds`` only guards against a runaway loop: the job fails rather
    than return labels that have not settled.
    """
    spark = nodes.sparkSession
    work_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    both = (
        edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
        .unionByName(edges.select(F.col(dst).alias("a"), F.col(src).alias("b")))
        .where(F.col("a") != F.col("b"))
        .distinct()
        .repartition(parts, "a")
        .checkpoint()
    )
    labels = nodes.select(F.col(node).alias("a")).distinct().withColumn("c", F.col("a")).repartition(parts, "a").checkpoint()
    for _ in range(max_rounds):
        offered = both.join(labels, "a").groupBy(F.col("b").alias("a")).agg(F.min("c").alias("_offer"))
        stepped = labels.join(offered, "a", "left").select(
            "a", F.col("c").alias("_old"), F.least("c", F.coalesce("_offer", "c")).alias("_step")
        )
        via = labels.select(F.col("a").alias("_step"), F.col("c").alias("_via"))
        updated = (
            stepped.join(via, "_step", "left")
            .select("a", "_old", F.least("_step", F.coalesce("_via", "_step")).alias("c"))
            .repartition(parts, "a")
            .checkpoint()
        )
        changed = updated.where(F.col("c") != F.col("_old")).limit(1).count()
        labels = updated.select("a", "c")
        if changed == 0:
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    return labels.select(F.col("a").alias(node), F.col("c").alias("component"))
