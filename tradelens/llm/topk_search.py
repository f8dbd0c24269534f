"""Exact top-k search by inner product with an impact-ordered index.

Blocks of vectors are indexed by component. A posting is a component's value
in one vector, and postings are processed for all queries at once in order
of descending quantised impact. What is still to come is bounded by the
norms of the rest (Cauchy-Schwarz). A query stops when the bound proves that
all but a few vectors cannot be among its best, and those few are scored
exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.sources.tables import read_table


def quantised(embeddings: DataFrame) -> DataFrame:
    """vec_id and vector with components floor(256 * x); rows without an id, or with null or non-finite components, go."""
    unusable = F.exists("embedding", lambda x: F.coalesce(F.isnan(x) | (F.abs(x) == float("inf")), F.lit(True)))
    return embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~unusable).select(
        F.col("vec_id").cast("long"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long")).alias("vector"))


def matrix(table: pa.Table, width: int) -> np.ndarray:
    """Vectors as rows of equal length; missing components are 0."""
    vectors = table.column("vector").combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    rows = np.repeat(np.arange(len(sizes)), sizes)
    places = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.zeros((len(sizes), width), np.int64)
    out[rows, places] = vectors.flatten().to_numpy()
    return out


def possible_members(vectors: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int) -> list[np.ndarray]:
    """For each query the rows of ``vectors`` that can be among its ``k`` best.

    ``own`` marks (row, query) pairs of a vector with itself, which don't count.
    """
    impact = np.frexp(np.abs(vectors).astype(float))[1]  # quantised to powers of two
    norms = np.sqrt((queries.astype(float) ** 2).sum(axis=1))
    scores = np.zeros((len(vectors), len(queries)))
    scores[own] = -np.inf
    members: list[np.ndarray] = [np.zeros(0, np.int64)] * len(queries)
    active = np.arange(len(queries))
    for level in range(int(impact.max(initial=0)), -1, -1):
        for component in range(vectors.shape[1]) if level else ():
            rows = np.flatnonzero(impact[:, component] == level)
            scores[rows] += np.outer(vectors[rows, component], queries[active, component])
        rest = np.sqrt((np.where(impact < level, vectors, 0).astype(float) ** 2).sum(axis=1))
        if level and 2 * np.median(rest) > np.median(np.sqrt((vectors.astype(float) ** 2).sum(axis=1))):
            continue  # too much is open for a proof
        bound = np.outer(rest, norms[active]) + 1e-6 * np.abs(np.where(np.isfinite(scores), scores, 0))
        if len(vectors) > k:
            proven = np.partition(scores - bound, len(vectors) - k, axis=0)[len(vectors) - k]
        else:
            proven = np.full(len(active), -np.inf)
        possible = (scores + bound >= proven) & np.isfinite(scores)
        done = (possible.sum(axis=0) <= 8 * k) | (level == 0)
        for column in np.flatnonzero(done):
            members[active[column]] = np.flatnonzero(possible[:, column])
        active, scores = active[~done], scores[:, ~done]
        if not len(active):
            break
    return members


def best_matches(vectors: DataFrame, queries: DataFrame, k: int = 5, block: int = 4096,
                 query_block: int = 1024) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query.

    Both have vec_id and vector. A query never finds rows with its own
    vec_id. Every block of queries meets every block of vectors; no task
    holds more than one of each. Returns query_id, rank from 1, vec_id and
    score, ties to the smaller vec_id. Fewer than ``k`` others give fewer rows.
    Repeated rows are vectors of their own: each can be a match, and a
    repeated query is still answered with ``k`` rows in all.
    """
    sizes = [x.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first() for x in (vectors, queries)]
    blocks, query_blocks = max(1, math.ceil(sizes[0][0] / block)), max(1, math.ceil(sizes[1][0] / query_block))
    width = max(1, sizes[0][1], sizes[1][1])

    def search(some: pa.Table, asked: pa.Table) -> pa.Table:
        ids, query_ids = some.column("vec_id").to_numpy(), asked.column("vec_id").to_numpy()
        rows, wanted, out = matrix(some, width), matrix(asked, width), []
        own = np.equal.outer(ids, query_ids)
        for query, members in enumerate(possible_members(rows, wanted, own, k) if len(ids) and len(query_ids) else []):
            score = rows[members] @ wanted[query]
            best = np.lexsort([ids[members], -score])[:k]
            out += zip([query_ids[query]] * k, ids[members[best]], score[best])
        columns = zip(*out) if out else [[]] * 3
        return pa.table([pa.array(x, pa.int64()) for x in columns], ["query_id", "vec_id", "score"])

    def dealt(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        """Each row once for every block of the other side."""
        return rows.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id", F.lit(own)), F.lit(own_blocks)).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))).alias(other))

    found = (dealt(vectors, "block", blocks, "query_block", query_blocks).groupBy("block", "query_block")
             .cogroup(dealt(queries, "query_block", query_blocks, "block", blocks).groupBy("block", "query_block"))
             .applyInArrow(search, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all the others."""
    vectors = quantised(read_table(spark, data_dir, "embeddings"))
    return best_matches(vectors, vectors.where(F.col("vec_id") % 50 == 0))
