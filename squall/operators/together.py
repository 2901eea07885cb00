"""Which items occur together, and how much more often than by chance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def pairs_together(rows: DataFrame, group: Sequence[str], item: str) -> DataFrame:
    """Per pair of different items that share a group: ``item_a, item_b, n_groups, groups_a, groups_b, lift``.

    ``item_a`` comes first in code-point order.  ``lift`` compares the groups that have both with what independent items would give.
    Repeated rows change nothing.  Items are to be few, as types are: a group's distinct items make one list, from which its
    pairs follow, so the rows are never joined with themselves.  Each item is also paired with itself and
    each group counted once, which gives all other numbers in the same pass.
    """
    sets = rows.select(*group, item).distinct().groupBy(*group).agg(F.array_sort(F.collect_list(item)).alias("items"))
    here = F.transform("items", lambda a, i: F.transform(F.slice("items", i + 1, F.size("items")), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    one = F.array(F.struct(F.lit(None).cast("string").alias("a"), F.lit(None).cast("string").alias("b")))
    counts = sets.select(F.explode(F.concat(F.flatten(here), one)).alias("p")).groupBy("p.a", "p.b").agg(F.count(F.lit(1)).alias("n"))
    alone = F.when(F.col("a") == F.col("b"), F.col("n"))
    counted = counts.select(
        "a", "b", "n", F.max(F.when(F.col("a").isNull(), F.col("n"))).over(Window.partitionBy()).alias("all"),
        F.max(alone).over(Window.partitionBy("a")).alias("with_a"), F.max(alone).over(Window.partitionBy("b")).alias("with_b"))
    lift = (F.col("n") * F.col("all")).cast("double") / (F.col("with_a") * F.col("with_b")).cast("double")
    return counted.where("a <> b").select(
        F.col("a").alias("item_a"), F.col("b").alias("item_b"), F.col("n").alias("n_groups"), F.col("with_a").alias("groups_a"),
        F.col("with_b").alias("groups_b"), lift.alias("lift"))
