"""Exact nearest neighbours by cosine, as a block matrix join.

Queries and candidates are dealt into blocks, and every two blocks meet as one tile.
In a tile, vectors are rounded to 8-bit integers and multiplied; the rounding error of
each vector bounds how far such a product can be from the cosine.  Only pairs that
could still be among the nearest are computed again in double precision.  Each
tile keeps a heap of the nearest of each query, and the heaps are merged.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from exportlake.llm.common import stage
from exportlake.sources.tables import read_table

QUERY_BLOCK = 2048
CANDIDATE_BLOCK = 8192
#: Queries of a tile that are multiplied together; bounds a task's memory.
QUERIES_AT_ONCE = 128
PAIRS_AT_ONCE = 20_000


def _rounded(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers, their scale, and the length of the rounding error of unit vectors."""
    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
    whole = np.rint(unit / scale).astype(np.int8)
    return whole, scale[:, 0], np.linalg.norm(unit - whole * scale, axis=1)


def nearest_in_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                    k: int) -> list[tuple[int, int, float]]:
    """The k nearest candidates of each query: (query, candidate, cosine)."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], np.ascontiguousarray(vectors[order])
    # Of equal vectors only the k + 1 smallest ids can be among the nearest of any query.
    rows = vectors.view(np.dtype((np.void, vectors.dtype.itemsize * vectors.shape[1])))[:, 0]
    _, group = np.unique(rows, return_inverse=True)
    by_group = np.argsort(group, kind="stable")
    first = np.flatnonzero(np.diff(group[by_group], prepend=-1))
    place = np.arange(len(ids)) - np.repeat(first, np.diff(np.append(first, len(ids))))
    keep = np.sort(by_group[place <= k])
    ids, vectors = ids[keep], vectors[keep]

    lengths, query_lengths = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)
    whole, scale, error = _rounded(vectors / lengths[:, None])
    whole = whole.astype(np.float32)  # products of 8-bit integers stay exact in it
    out = []
    for low in range(0, len(queries), QUERIES_AT_ONCE):
        part = slice(low, low + QUERIES_AT_ONCE)
        own, own_scale, own_error = _rounded(queries[part] / query_lengths[part, None])
        near = (own.astype(np.float32) @ whole.T) * own_scale[:, None] * scale[None, :]
        bound = own_error[:, None] + (1 + own_error[:, None]) * error[None, :] + 1e-6
        near[query_ids[part, None] == ids[None, :]] = -np.inf
        floor = near - bound
        least = np.partition(floor, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(own), -np.inf)
        at, to = np.nonzero((near + bound >= least[:, None]) & np.isfinite(near))
        scores = np.concatenate([np.zeros(0), *(
            (queries[low + at[i:i + PAIRS_AT_ONCE]] * vectors[to[i:i + PAIRS_AT_ONCE]]).sum(axis=1)
            / (query_lengths[low + at[i:i + PAIRS_AT_ONCE]] * lengths[to[i:i + PAIRS_AT_ONCE]])
            for i in range(0, len(at), PAIRS_AT_ONCE))])
        ends = np.searchsorted(at, np.arange(len(own) + 1))
        for q, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True)):
            best = heapq.nsmallest(k, zip(-scores[a:b], ids[to[a:b]], strict=True))
            out += [(int(query_ids[low + q]), int(i), float(-s)) for s, i in best]
    return out


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """The k nearest other vectors of each query: (query_id, rank, vec_id, score), ties to the smaller id.

    Rows without an id, and vectors that are null, empty, zero or hold null or
    non-finite components take no part, nor do vectors of another length than the query's.
    Rows that repeat an id count once, with the least vector.
    """
    whole = (F.size("v") > 0) & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)) \
        & F.exists("v", lambda x: x != 0)
    rows = (vectors.where(F.col(vec_id).isNotNull() & F.col(vector).isNotNull())
            .select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("q"))
            .where(whole).groupBy("id").agg(F.min("v").alias("v"), F.max("q").alias("q")))
    rows = stage(rows.withColumn("d", F.size("v")), "vectors")
    counts = rows.agg(F.count("*"), F.count_if("q")).first()
    across, down = (math.ceil(n / size) or 1 for n, size in zip(counts, (CANDIDATE_BLOCK, QUERY_BLOCK), strict=True))
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    queries = rows.where("q").withColumn("down", block(down)).withColumn("across", F.explode(F.sequence(F.lit(0), F.lit(across - 1))))
    others = rows.withColumn("across", block(across)).withColumn("down", F.explode(F.sequence(F.lit(0), F.lit(down - 1))))

    def tile(left: pa.Table, right: pa.Table) -> pa.Table:
        matrix = lambda t: t["v"].combine_chunks().flatten().to_numpy().reshape(len(t), -1)
        found = nearest_in_tile(left["id"].to_numpy(), matrix(left), right["id"].to_numpy(), matrix(right), k) \
            if len(left) and len(right) else []
        return pa.table({"query_id": pa.array([f[0] for f in found], pa.int64()),
                         "vec_id": pa.array([f[1] for f in found], pa.int64()),
                         "score": pa.array([f[2] for f in found], pa.float64())})

    at, columns = ("d", "down", "across"), ("id", "v", "d", "down", "across")
    tiles = (queries.select(*columns).groupBy(*at).cogroup(others.select(*columns).groupBy(*at))
             .applyInArrow(tile, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return tiles.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all others."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
