"""Link texts whose sets of word n-grams overlap strongly, exactly, with prefix trees.

Equal sets are one node.  To bring nodes that may link together, each set is
looked up in a forest of prefix trees, every tree with its own global order of
n-grams: sets that share the first ``DEPTH`` steps of a path meet there.  Sets
that meet, directly or through others, form a block.  In a block the sets, most
frequent n-grams first, make one compressed prefix tree.  A set walks down it once:
what it shares with a branch is counted once for all sets below, and a branch
is left as soon as the lengths that remain can't reach the similarity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.llm import linking
from squall.llm.rolling import joined, mixed, pieces, shingle_hashes, word_hashes, word_spans
from squall.llm.store import written
from squall.sources.tables import read_table

DEPTH = 5
# Chance that a pair of just the similarity asked for meets in no tree.
MISS = 1e-12
# Sets up to this size meet by single n-grams instead, which misses nothing;
# sets from SMALL on also use the trees, so that pairs across the border meet.
SMALL, SMALL_PARTNER = 24, 32
PART_BYTES = 4 << 20
PIVOTS = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORD = np.ones(256, bool)
_WORD[[32, 9, 10, 11, 12, 13]] = False


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's distinct ``words``-word shingles as sorted hashes.

    A text with fewer words has one shingle of all of them, one without words none.
    """
    data, offsets = joined(texts)
    data = _LOWER[data]
    start, end, first = word_spans(data, offsets, _WORD)
    hashes = word_hashes(data, start, end)
    shingles = shingle_hashes(hashes, words)
    for a, b in zip(first, first[1:]):
        if b - a < words:
            yield shingle_hashes(hashes[a:b], int(b - a)) if b > a else hashes[:0]
        else:
            yield np.unique(shingles[a : b - words + 1])


def trees_for(similarity: float) -> int:
    return math.ceil(math.log(MISS) / math.log(1 - similarity**DEPTH))


def meeting_keys(shingles: np.ndarray, similarity: float) -> np.ndarray:
    """Keys of which two sets share one if they may be as similar as asked for."""
    keys = []
    if len(shingles) <= SMALL_PARTNER:
        prefix = len(shingles) - math.ceil(similarity * len(shingles) - 1e-9) + 1
        keys.append(shingles[:prefix])
    if len(shingles) > SMALL:
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        salts = mixed(np.arange(1, trees_for(similarity) + 1, dtype=np.uint64))
        at_once = max(1, (1 << 17) // len(short))
        steps = np.uint64(0x9E3779B97F4A7C15) ** np.arange(DEPTH, dtype=np.uint64)
        for i in range(0, len(salts), at_once):
            salt = salts[i : i + at_once, None]
            order = (short[None] ^ salt.astype(np.uint32)) * ((salt >> np.uint64(32)).astype(np.uint32) | np.uint32(1))
            head = np.sort(np.partition(order, DEPTH - 1, axis=1)[:, :DEPTH], axis=1)
            keys.append(mixed((head * steps).sum(1, dtype=np.uint64) + salt[:, 0]))
    return np.concatenate(keys)


class PrefixTree:
    """Sets of hashes as a compressed prefix tree over their n-grams, most frequent first."""

    def __init__(self, sets: list[np.ndarray]):
        tokens, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rank = np.empty(len(tokens), np.int64)
        rank[np.argsort(-count, kind="stable")] = np.arange(len(tokens))
        paths = [np.sort(p) for p in np.split(rank[place], np.cumsum([len(s) for s in sets])[:-1])]
        self.order = sorted(range(len(paths)), key=lambda i: paths[i].astype(">u4").tobytes())
        self.paths = [paths[i] for i in self.order]
        self.size = np.array([len(p) for p in self.paths])
        self.marked = np.zeros(len(tokens), bool)
        low, high, begin, end, own, child, children = [0], [len(sets)], [0], [], [], [], []
        node = 0
        while node < len(low):
            a, b = low[node], high[node]
            one, two = self.paths[a][begin[node] :], self.paths[b - 1][begin[node] :]
            shared = min(len(one), len(two))
            apart = np.flatnonzero(one[:shared] != two[:shared])
            stop = begin[node] + (int(apart[0]) if len(apart) else shared)
            inner = a
            while inner < b and len(self.paths[inner]) == stop:
                inner += 1
            end.append(stop)
            own.append(inner - a)
            child.append(len(low))
            if inner < b:
                heads = np.array([self.paths[i][stop] for i in range(inner, b)])
                cuts = [inner, *(np.flatnonzero(heads[1:] != heads[:-1]) + inner + 1).tolist(), b]
                low += cuts[:-1]
                high += cuts[1:]
                begin += [stop] * (len(cuts) - 1)
            children.append(len(low) - child[-1])
            node += 1
        self.low, self.begin, self.end, self.own, self.child, self.children = map(np.array, (low, begin, end, own, child, children))
        self.steps = np.concatenate([self.paths[a][b:c] for a, b, c in zip(low, begin, end)])
        self.first_step = np.cumsum(self.end - self.begin) - (self.end - self.begin)
        self.last = np.array([self.paths[a][c - 1] if c else -1 for a, c in zip(low, end)])
        self.shortest = np.array([self.size[a:b].min() for a, b in zip(low, high)])
        self.longest = np.array([self.size[a:b].max() for a, b in zip(low, high)])

    def similar(self, path: np.ndarray, part: int, whole: int) -> np.ndarray:
        """Places of the sets whose similarity to ``path`` is at least ``part / whole``."""
        self.marked[path] = True
        found, nodes, shared = [], np.array([0]), np.array([0])
        while len(nodes):
            length = self.end[nodes] - self.begin[nodes]
            hits = np.concatenate([[0], np.cumsum(self.marked[self.steps[_ranges(self.first_step[nodes], length)]])])
            upto = np.cumsum(length)
            shared = shared + hits[upto] - hits[upto - length]
            left = len(path) - np.searchsorted(path, self.last[nodes], "right")
            reach = shared + np.minimum(left, self.longest[nodes] - self.end[nodes])
            open_ = (part + whole) * reach >= part * (len(path) + self.shortest[nodes])
            nodes, shared = nodes[open_], shared[open_]
            here = (self.own[nodes] > 0) & ((part + whole) * shared >= part * (len(path) + self.end[nodes]))
            found.append(_ranges(self.low[nodes[here]], self.own[nodes[here]]))
            shared = np.repeat(shared, self.children[nodes])
            nodes = _ranges(self.child[nodes], self.children[nodes])
        self.marked[path] = False
        return np.concatenate(found)

    def links(self, part: int, whole: int, asks: np.ndarray | None = None) -> list[tuple[int, int]]:
        """Links that connect exactly the sets that all links of the sets that ask (by default all) connect.

        Sets of one component need not ask about each other, so the walk ends when
        all sets that haven't asked are in one component.
        """
        component = np.arange(len(self.paths))
        waiting = np.ones(len(self.paths), bool)
        asks = waiting.copy() if asks is None else asks[self.order]
        out = []
        while True:
            count = np.bincount(component[waiting])
            may = np.flatnonzero(waiting & asks)
            if np.count_nonzero(count) < 2 or not len(may):
                return out
            # First those outside the largest component.
            asking = int(may[np.argmax(component[may] != np.argmax(count))])
            waiting[asking] = False
            for other in np.unique(component[self.similar(self.paths[asking], part, whole)]).tolist():
                if other != component[asking]:
                    out.append((self.order[asking], self.order[other]))
                    component[component == component[asking]] = other


def _ranges(first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after another."""
    return np.repeat(first - (np.cumsum(length) - length), length) + np.arange(length.sum())


def _links(texts: DataFrame, words: int, part: int, whole: int) -> DataFrame:
    """Links (a, b) that connect the texts (node, block, text) of each block as all its links do.

    A large block is cut into parts.  First each part is compared within itself
    and with some ``PIVOTS`` texts of the block, which brings most copies of one text
    together.  Then only the texts outside the block's largest component are compared with all parts.
    """
    def compare(key: tuple, group: pa.Table) -> pa.Table:
        ids = group["node"].to_pylist()
        tree = PrefixTree(list(shingle_sets(group["text"].combine_chunks(), words)))
        links = tree.links(part, whole, group["asks"].to_numpy())
        return pa.table({"a": pa.array([ids[a] for a, _ in links], pa.int64()), "b": pa.array([ids[b] for _, b in links], pa.int64())})

    def compared(cells: DataFrame) -> DataFrame:
        return cells.groupBy("block", "i", "j").applyInArrow(compare, "a long, b long")

    parts_of = lambda size: F.ceil(F.sum(size) / PART_BYTES).cast("int")
    size = F.octet_length("text")
    slot = lambda seed, parts: F.pmod(F.xxhash64("node", F.lit(seed)), F.greatest(F.col(parts), F.lit(1))).cast("int")
    upto = lambda parts: F.sequence(F.lit(0), F.col(parts) - 1)
    sizes = texts.groupBy("block").agg(parts_of(size).alias("parts"), F.ceil(F.count("*") / PIVOTS).alias("every"))
    dealt = texts.join(sizes, "block").withColumn("slot", slot(1, "parts"))
    pivot = (F.col("parts") > 1) & (F.pmod(F.xxhash64("node", F.lit(2)), F.col("every")) == 0)
    first = written(compared(dealt.select(
        "block", F.explode(F.when(pivot, upto("parts")).otherwise(F.array("slot"))).alias("i"), F.lit(0).alias("j"),
        "node", "text", F.lit(True).alias("asks"))), "shingle-links")

    large = dealt.where("parts > 1")
    if large.isEmpty():
        return first
    found = linking.components(first)
    large = large.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    largest = (large.groupBy("block", "component").count().groupBy("block")
               .agg(F.max_by("component", F.struct("count", "component")).alias("largest")))
    large = written(large.join(largest, "block").withColumn("rest", F.col("component") != F.col("largest")).drop("every"), "shingle-rest")
    rest = large.where("rest").groupBy("block").agg(parts_of(size).alias("rest_parts"))
    large = large.join(rest, "block").withColumn("own", slot(3, "rest_parts"))
    told = large.select("block", F.col("slot").alias("i"), F.explode(upto("rest_parts")).alias("j"), "node", "text",
                        (F.col("rest") & (F.col("own") == F.col("j"))).alias("asks"))
    asking = large.where("rest").select("block", F.explode(upto("parts")).alias("i"), F.col("own").alias("j"), "node", "text",
                                        F.lit(True).alias("asks"), "slot").where("i <> slot").drop("slot")
    return written(first.unionAll(compared(told.unionAll(asking))), "shingle-links")


def components(docs: DataFrame, words: int = 4, similarity: tuple[int, int] = (85, 100), id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """Per row: id, n_shingles and component_id, the smallest id that links reach from it.

    Two rows link when the share of their common shingles in all of theirs is
    at least ``similarity``.  Null texts and texts without words have no
    shingles and link with nothing.  Rows that share an id count as one document with several
    texts.  Blocks beyond ``PART_BYTES`` of text are cut into parts, see ``_links``.
    """
    part, whole = similarity
    level = part / whole

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            sets = list(shingle_sets(batch.column("text"), words))
            sums = [(int(s.sum(dtype=np.uint64)), int(mixed(s).sum(dtype=np.uint64))) for s in sets]
            keys = [meeting_keys(s, level).view(np.int64) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array([len(s) for s in sets], pa.int64()),
                *[pa.array(np.array(x, np.uint64).view(np.int64)) for x in (zip(*sums) if sums else ([], []))],
                pa.array(keys, pa.list_(pa.int64())),
            ], ["id", "n_shingles", "one", "two", "keys"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = written(rows.mapInArrow(heads, "id long, n_shingles long, one long, two long, keys array<long>"), "shingle-heads")
    same = ["n_shingles", "one", "two"]
    nodes = found.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("node"))
    met = (found.join(nodes, same).where("id = node").select("node", F.explode("keys").alias("key")))
    hubs = met.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("other")).where("hub < other").select("key", "hub")
    pairs = written(met.join(hubs, "key").where("node <> hub").select("hub", "node").distinct(), "shingle-pairs")
    blocks = linking.components(pairs.select(F.col("hub").alias("a"), F.col("node").alias("b")))
    texts = written(rows.join(blocks.withColumnRenamed("component", "block").hint("shuffle_hash"), F.col("id") == F.col("node"))
                    .select("node", "block", "text"), "shingle-blocks")
    joined_ = linking.components(_links(texts, words, part, whole))
    class_of = nodes.join(joined_, "node", "left").select(*same, F.coalesce("component", "node").alias("component_id"))
    return found.join(class_of, same, "left").select(F.col("id").alias(id_col), "n_shingles",
                                                     F.coalesce("component_id", "id").alias("component_id"))


def link_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the component of those that share 85 % of their four-word shingles."""
    return components(read_table(spark, data_dir, "documents"))
