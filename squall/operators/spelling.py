"""Clusters of near-duplicate label spellings.

Two labels link when their normal forms (upper case, trimmed, single inner
spaces) are equal, or when both have at least ``min_length`` characters and
one edit (insert, delete or substitute a character) turns one into the other.
Clusters are the connected components of those links.

Edit-distance-1 pairs are found without comparing all pairs: deleting one
character from each label gives its deletion variants.  Two labels of equal
length differ by one substitution exactly when deleting the same position
gives the same variant; a label is one insert away from another exactly when
one of its variants is that other label.  So labels are grouped by variant,
and each group is linked as a star to its smallest member, which keeps the
edge table linear in the number of variants however large a group is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.functions.text import normal_form
from squall.operators.graph import connected_components
from squall.session import work_root

_REST = 1 << 30


def _star_edges(members: DataFrame, group: list[str], label: str) -> DataFrame:
    roots = members.groupBy(*group).agg(F.min(label).alias("_root"))
    return members.join(roots, group).where(F.col(label) != F.col("_root")).select(
        F.col(label).alias("src"), F.col("_root").alias("dst")
    )


def spelling_links(labels: DataFrame, label: str = "evtype", min_length: int = 5) -> DataFrame:
    """``src, dst`` links between labels (not all pairs; enough for the same components)."""
    nodes = labels.select(label).where(F.col(label).isNotNull()).distinct()
    by_form = _star_edges(nodes.withColumn("_form", normal_form(label)), ["_form"], label)
    longer = nodes.where(F.length(label) >= min_length)
    c = F.col(label)
    deletions = longer.select(label, F.explode(F.sequence(F.lit(1), F.length(c))).alias("_i")).select(
        label, "_i", F.concat(F.substring(c, F.lit(1), F.col("_i") - 1), F.substring(c, F.col("_i") + 1, F.lit(_REST))).alias("_v")
    )
    substitutions = _star_edges(deletions, ["_i", "_v"], label)
    inserts = deletions.join(longer.select(F.col(label).alias("_v")), "_v").select(
        F.col(label).alias("src"), F.col("_v").alias("dst")
    )
    return by_form.unionByName(substitutions).unionByName(inserts)


def spelling_clusters(labels: DataFrame, label: str = "evtype", min_length: int = 5) -> DataFrame:
    """``label, cluster, cluster_size`` for every distinct label.

    The distinct labels are checkpointed, so ``labels`` is read once.
    """
    work_root(labels.sparkSession)
    nodes = labels.select(label).where(F.col(label).isNotNull()).distinct().checkpoint()
    comps = connected_components(nodes.select(F.col(label).alias("id")), spelling_links(nodes, label, min_length))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").select(
        F.col("id").alias(label), F.col("component").alias("cluster"), "cluster_size"
    )
