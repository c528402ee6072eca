"""Exact top-k inner products by the threshold algorithm.

For each dimension, the candidates are read in order of their value, from both
ends at once.  Whatever is read in any list is scored in full.  No candidate
still unread can score more than the sum, over the dimensions, of the query's
weight times the next value of the list.  Once that bound is below a query's
k-th best score, the query is done.

Candidates lie in blocks with lists of their own, queries in blocks too; every
pair of blocks is one group, and the results per block are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CANDIDATES_PER_BLOCK = 8_192
QUERIES_PER_BLOCK = 2_048
QUERIES_AT_ONCE = 512
FIRST_DEPTH = 16


def threshold_top_k(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, candidate id and score of the k best of every query; its own id is no candidate.

    Integer vectors; ties go to the smaller id.
    """
    n, dims = vectors.shape
    order = np.argsort(vectors, axis=0, kind="stable")
    ranks = np.empty_like(order)
    np.put_along_axis(ranks, order, np.arange(n)[:, None], axis=0)
    depth = np.minimum(ranks, n - 1 - ranks).min(axis=1)  # at which each candidate is first read
    read_order = np.argsort(depth, kind="stable")
    depth = depth[read_order]
    lists = np.take_along_axis(vectors, order, axis=0)
    # Products of doubles are exact while they stay below 2 ** 53.
    exact = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * dims < 2**53
    kind = np.float64 if exact else np.int64
    lowest = -np.inf if exact else np.iinfo(np.int64).min
    vectors, lists, ids, queries = vectors[read_order].astype(kind), lists.astype(kind), ids[read_order], queries.astype(kind)

    best = [np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=kind)]
    kth, active = np.full(len(queries), lowest, dtype=kind), np.arange(len(queries))
    done, level = 0, FIRST_DEPTH
    while done < n and len(active):
        stop = int(np.searchsorted(depth, level))
        for start in range(0, len(active) if stop > done else 0, QUERIES_AT_ONCE):
            rows = active[start : start + QUERIES_AT_ONCE]
            scores = queries[rows] @ vectors[done:stop].T
            scores[query_ids[rows][:, None] == ids[None, done:stop]] = lowest
            least = kth[rows]
            if stop - done > k:
                least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
            row, column = np.nonzero((scores >= least[:, None]) & (scores > lowest))
            best = [np.concatenate(pair) for pair in zip(best, (rows[row], ids[done:stop][column], scores[row, column]), strict=True)]
        by = np.lexsort((best[1], -best[2], best[0]))
        best = [x[by] for x in best]
        first = np.searchsorted(best[0], best[0])
        keep = np.arange(len(first)) - first < k
        best = [x[keep] for x in best]
        full = np.flatnonzero(np.arange(len(best[0])) - np.searchsorted(best[0], best[0]) == k - 1)
        kth[best[0][full]] = best[2][full]
        done = stop
        if done < n:
            low, high = lists[min(level, n - 1)], lists[max(n - 1 - level, 0)]
            bound = np.maximum(queries[active] * low, queries[active] * high).sum(axis=1)
            active = active[bound >= kth[active]]
            level *= 2
    return best[0], best[1], best[2].astype(np.int64)


def _matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().values.to_numpy(zero_copy_only=False).reshape(len(table), -1)


def top_k_products(queries: DataFrame, candidates: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """The k highest integer inner products of every query: query_id, rank (from 1), the candidate's id, score.

    Vectors are arrays of integers.  Null ones, empty ones and those that hold a
    null take no part; only vectors of equal length are compared.  A row is no
    candidate for a query of the same id.  With fewer candidates, all are returned.
    """
    def usable(rows: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<bigint>")
        return rows.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")).where(
            "id is not null and size(vector) > 0 and not exists(vector, x -> x is null)"
        )

    asked, offered = usable(queries), usable(candidates)
    query_blocks = max(1, math.ceil(asked.count() / QUERIES_PER_BLOCK))
    blocks = max(1, math.ceil(offered.count() / CANDIDATES_PER_BLOCK))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = asked.withColumn("query_block", own(query_blocks)).withColumn("block", every(blocks)).withColumn("dims", F.size("vector"))
    offered = offered.withColumn("block", own(blocks)).withColumn("query_block", every(query_blocks)).withColumn("dims", F.size("vector"))
    keys = ["dims", "block", "query_block"]

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = (np.zeros(0, dtype=np.int64),) * 3
        if len(left) and len(right):
            query_ids = left["id"].to_numpy()
            row, ids, scores = threshold_top_k(query_ids, _matrix(left), right["id"].to_numpy(), _matrix(right), k)
            found = query_ids[row], ids, scores
        return pa.table(dict(zip(("query_id", "id", "score"), found, strict=True)))

    found = asked.groupBy(*keys).cogroup(offered.groupBy(*keys)).applyInArrow(search, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
