"""Exact top-k search by inner product, pruned by segment statistics from coarse to fine.

The sum and the spread of each segment of two vectors bound their distance from below, and so,
with their lengths, their inner product from above. Coarse segments rule out most candidates
cheaply, finer ones most of the rest, and only survivors are compared component by component.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.llm.tables import list_column

#: Rows of a comparison: so many queries against so many candidates.
QUERY_BLOCK, CANDIDATE_BLOCK = 4096, 16384
#: Segments of each resolution.
SEGMENTS = (4, 16)


def quantized(vector: str, scale: int = 1024) -> Column:
    """Each component times ``scale``, rounded down; null for a vector that holds null, NaN or infinity."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(whole, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def top_k_inner_products(vectors: DataFrame, queries: Column, k: int = 10, id_col: str = "vec_id",
                         vector_col: str = "vector") -> DataFrame:
    """The ``k`` largest inner products of each query with all other vectors.

    ``vectors`` holds integer ids and integer vectors; ``queries`` marks the rows to search for.
    Returns ``query_id``, ``rank`` (from 1), the id and ``score``; ties go to the smaller id.
    Null and empty vectors and null ids take no part, vectors are compared with those of their
    length, and of rows that repeat an id the one with the smallest vector counts. Inner products
    must fit 64 bits.

    Queries and candidates are dealt to blocks of bounded size by a hash of their ids, and each
    pair of blocks is one task of the same cost.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("vector"),
                          queries.alias("asked")).where("id is not null and size(vector) > 0")
    rows = rows.groupBy("id").agg(F.min("vector").alias("vector"), F.max("asked").alias("asked"))
    asked, held = rows.agg(F.count_if("asked"), F.count("*")).first()
    query_blocks, candidate_blocks = -(-asked // QUERY_BLOCK) or 1, -(-held // CANDIDATE_BLOCK) or 1

    def dealt(side: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return side.select("id", "vector", F.size("vector").alias("size"),
                           F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    keys = ["size", "query_block", "candidate_block"]
    best = dealt(rows.where("asked"), "query_block", query_blocks, "candidate_block", candidate_blocks).groupBy(*keys).cogroup(
        dealt(rows, "candidate_block", candidate_blocks, "query_block", query_blocks).groupBy(*keys)).applyInArrow(
        _searcher(k), "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")


def _searcher(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = [np.empty((3, 0), np.int64)]
        if queries.num_rows and candidates.num_rows:
            query_ids, ids = queries.column("id").to_numpy(), candidates.column("id").to_numpy()
            asked, held = (list_column(t.column("vector"))[0].reshape(t.num_rows, -1) for t in (queries, candidates))
            order = np.argsort(ids)
            ids, held = ids[order], held[order]
            summaries = [(_summary(asked, n), _summary(held, n)) for n in SEGMENTS if n <= held.shape[1]]
            for at in range(0, len(asked), 128):
                part = slice(at, at + 128)
                found += _search_part(query_ids[part], asked[part], ids, held, [(a[part], b) for a, b in summaries], k)
        query_id, near, score = np.concatenate(found, axis=1)
        return pa.table({"query_id": query_id, "id": near, "score": score})
    return search


def _summary(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of all segments, scaled so that two summaries' inner product is a bound.

    Over a segment of n components the inner product is n times the product of the means plus
    that of the deviations from them, which is at most n times the product of the spreads.
    """
    parts = np.array_split(vectors.astype(float), segments, axis=1)
    means = np.stack([p.mean(axis=1) * np.sqrt(p.shape[1]) for p in parts], axis=1)
    spreads = np.stack([p.std(axis=1) * np.sqrt(p.shape[1]) for p in parts], axis=1)
    return np.hstack([means, spreads])


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products: in floating point while every partial sum is a whole number there."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[-1]
    if largest < 2 ** 53:
        return np.einsum("ij,ij->i", a.astype(float), b.astype(float)).astype(np.int64)
    return (a * b).sum(axis=1)


def _search_part(query_ids: np.ndarray, asked: np.ndarray, ids: np.ndarray, held: np.ndarray,
                 summaries: list[tuple[np.ndarray, np.ndarray]], k: int) -> list[np.ndarray]:
    bounds = summaries[0][0] @ summaries[0][1].T if summaries else np.full((len(asked), len(held)), np.inf)
    slack = 1e-9 * np.linalg.norm(asked.astype(float), axis=1) * np.linalg.norm(held.astype(float), axis=1).max() + 1e-6
    found = []
    first = min(k + 1, len(held))
    for row, query in enumerate(asked):
        # The best k of a few promising candidates set the score that the others have to reach.
        bound = bounds[row]
        promising = np.argpartition(-bound, first - 1)[:first]
        promising = promising[ids[promising] != query_ids[row]]
        scores = _products(held[promising], np.broadcast_to(query, (len(promising), len(query))))
        least = np.sort(scores)[-k] if len(scores) >= k else -np.inf
        left = np.flatnonzero(bound >= least - slack[row])
        for fine_query, fine in summaries[1:]:
            left = left[fine[left] @ fine_query[row] >= least - slack[row]]
        left = left[ids[left] != query_ids[row]]
        scores = _products(held[left], np.broadcast_to(query, (len(left), len(query))))
        best = np.argsort(-scores, kind="stable")[:k]
        found.append(np.stack([np.full(len(best), query_ids[row]), ids[left[best]], scores[best]]))
    return found
