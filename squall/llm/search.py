"""Exact top-k search by inner product, term by term.

Queries and candidates are cut into blocks and every pair of blocks is scored
on its own.  Within a pair, each component is a term: its postings are the
candidates where it is not zero, and each query adds its weight times the
postings to a dense row of scores.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squall.sources.tables import read_table

QUERY_BLOCK = 2048
CANDIDATE_BLOCK = 2048
ROWS_AT_ONCE = 32
HIT = "query_id long, vec_id long, score long"


def integer_vectors(vectors: DataFrame, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, weights): each component x as floor(scale * x).

    Rows whose vector is null or holds a null, infinite or undefined component are left out.
    A scaled component of more than 26 bits is an error, as scores could then leave the range of a long.
    """
    whole = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    fits = F.forall(vector_col, lambda x: F.abs(x.cast("double") * scale) < float(1 << 26))
    too_large = F.raise_error(F.lit(f"a component times {scale} needs more than 26 bits")).cast("array<bigint>")
    weights = F.when(fits, F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))).otherwise(too_large)
    return vectors.where(F.col(vector_col).isNotNull() & whole).select(F.col(id_col).cast("long").alias("vec_id"), weights.alias("weights"))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of weights, the missing last components of shorter vectors as zeros."""
    lists = column.combine_chunks()
    sizes = pa.compute.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(sizes), width), np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _best(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    out = {"query_id": [], "vec_id": [], "score": []}
    if len(queries) and len(candidates):
        longest = lambda t: pa.compute.max(pa.compute.list_value_length(t["weights"])).as_py()
        width = max(longest(queries), longest(candidates))
        candidates = candidates.sort_by("vec_id")
        ids, asked = candidates["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
        weights, columns = _matrix(queries["weights"], width), _matrix(candidates["weights"], width).T.copy()
        postings = []
        for term in range(width):
            held = np.flatnonzero(columns[term])
            postings.append((slice(None), columns[term]) if len(held) == len(ids) else (held, columns[term][held]))
        for first in range(0, len(asked), ROWS_AT_ONCE):
            part = weights[first : first + ROWS_AT_ONCE]
            scores = np.zeros((len(part), len(ids)), np.int64)
            for term, (where, weight) in enumerate(postings):
                scores[:, where] += part[:, term, None] * weight
            for query, row in zip(asked[first : first + ROWS_AT_ONCE], scores):
                others = np.flatnonzero(ids != query)
                row = row[others]
                if len(row) > k:
                    near = np.flatnonzero(row >= np.partition(row, len(row) - k)[len(row) - k])
                    others, row = others[near], row[near]
                order = np.argsort(-row, kind="stable")[:k]  # candidates are in order of vec_id, which settles ties
                out["query_id"].append(np.full(len(order), query))
                out["vec_id"].append(ids[others[order]])
                out["score"].append(row[order])
    return pa.table({c: pa.array(np.concatenate(v) if v else [], pa.int64()) for c, v in out.items()})


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` best candidates other than itself: query_id, rank (from 1), vec_id, score.

    Both sides have the columns of ``integer_vectors``.  Ties go to the smaller
    vec_id.  Vectors of different lengths are compared as if the shorter went on with zeros.
    """
    blocks = lambda df, size: -(-max(1, df.count()) // size)
    n_query, n_candidate = blocks(queries, QUERY_BLOCK), blocks(candidates, CANDIDATE_BLOCK)
    in_block = lambda n: F.pmod(F.xxhash64("vec_id", F.lit(n)), F.lit(n))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    asked = queries.select("vec_id", "weights", in_block(n_query).alias("q"), each(n_candidate).alias("c"))
    held = candidates.select("vec_id", "weights", each(n_query).alias("q"), in_block(n_candidate).alias("c"))
    best = asked.groupBy("q", "c").cogroup(held.groupBy("q", "c")).applyInArrow(lambda a, b: _best(a, b, k), HIT)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = integer_vectors(read_table(spark, data_dir, "embeddings"))
    return top_k(vectors.where("vec_id % 50 = 0"), vectors, 5)
