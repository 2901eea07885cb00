"""Place documents on shards by descending a weighted tree of regions, racks and shards.

At each level every child draws a number from the document's id and the
child's name, scaled by the child's weight, and the largest draw wins.  A
child's draw depends on nothing but itself, so a changed weight moves rows
only into or out of the subtree whose weight changed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squall.llm.store import written
from squall.sources.tables import read_table

SHARDS = 8
ROWS_PER_BUCKET = 20_000


@dataclass(frozen=True)
class Node:
    """A shard (``shard`` set) or a group of children; a group weighs as much as its children."""

    name: str
    own_weight: float = 1.0
    shard: int | None = None
    children: tuple[Node, ...] = field(default=())

    @property
    def weight(self) -> float:
        return self.own_weight if self.shard is not None else sum(c.weight for c in self.children)


def region(name: str, shards: range, per_rack: int = 2) -> Node:
    """A region whose racks hold ``per_rack`` shards of weight 1 each."""
    racks = [shards[i : i + per_rack] for i in range(0, len(shards), per_rack)]
    return Node(name, children=tuple(
        Node(f"{name}/{r}", children=tuple(Node(f"{name}/{r}/{s}", shard=s) for s in rack))
        for r, rack in enumerate(racks)
    ))


def topology(shards: int, added: int = 0, per_region: int = 4) -> Node:
    """A tree over ``shards`` shards, then ``added`` later ones.

    Each shard added later forms a region of its own, so that it takes rows
    from the others and no row moves between those.
    """
    regions = [region(f"r{i}", range(i, min(i + per_region, shards))) for i in range(0, shards, per_region)]
    regions += [region(f"r{s}", range(s, s + 1)) for s in range(shards, shards + added)]
    return Node("", children=tuple(regions))


def shard_of(key: Column, node: Node) -> Column:
    """The shard that ``key`` reaches from ``node``; children without weight get nothing."""
    if node.shard is not None:
        return F.lit(node.shard)
    open_children = [c for c in node.children if c.weight > 0]
    if not open_children:
        raise ValueError(f"no weight below {node.name!r}")
    if len(open_children) == 1:
        return shard_of(key, open_children[0])
    draws = []
    for child in open_children:
        # 53 random bits as a number in (0, 1]; its logarithm over the weight wins in proportion to the weight.
        unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(child.name)), 11) + 1) / F.lit(float(1 << 53))
        draws.append(F.struct((F.log(unit) / child.weight).alias("draw"), F.lit(child.name).alias("name"),
                              shard_of(key, child).alias("shard")))
    return F.array_max(F.array(*draws))["shard"]


def place(docs: DataFrame, now: Node, grown: Node, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's size, shard, place within its shard and shard in the ``grown`` tree.

    A null text has size 1 and the checksum of the empty text.  Rows with equal
    or null ids share a shard.  Places run from 0 without gaps: rows are numbered
    within small hash buckets of a shard, offset by the buckets before, so
    no shard is ever sorted in one task.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.col(id_col)
    rows = written(docs.select(
        key.alias("doc_id"),
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of(key, now).alias("shard"),
        shard_of(key, grown).alias("grown_shard"),
    ), "shards")
    buckets = -(-max(1, rows.count()) // ROWS_PER_BUCKET)
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(buckets)))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("shard", "bucket").count().select(
        "shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32")
    return (rows.withColumn("nth", F.row_number().over(within)).join(offsets, ["shard", "bucket"])
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                    (F.col("offset") + F.col("nth") - 1).alias("slot"), "grown_shard"))


def shard_documents(spark, data_dir: str) -> DataFrame:
    """All documents on eight shards, and where each would be with a ninth."""
    return place(read_table(spark, data_dir, "documents"), topology(SHARDS), topology(SHARDS, added=1))
