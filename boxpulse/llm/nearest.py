"""Exact search for the vectors with the highest inner products, by segment statistics at several resolutions.

A vector is cut into segments; the means and deviations of two vectors' segments give a lower bound of their distance,
and with their lengths an upper bound of their inner product.  A few wide segments rule out most rows, narrow ones most of
the rest, and only the survivors are compared component by component.  Nothing is sampled: the result is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxpulse.llm.vectors import best, compared, highest, in_blocks, matrix, one_row_per_id, whole_vectors

SEGMENTS = (4, 16)


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of each segment, times the root of its length.

    Products of two such rows are at least the vectors' inner product: the distance of their means and deviations is at
    most the vectors' distance, and both have the vectors' lengths.
    """
    edges = np.linspace(0, vectors.shape[1], min(segments, max(1, vectors.shape[1])) + 1).astype(int)
    parts = [vectors[:, a:b] for a, b in zip(edges[:-1], edges[1:])]
    return np.column_stack([f(p, axis=1) * np.sqrt(p.shape[1]) for p in parts for f in (np.mean, np.std)])


def search(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """For each query, the places of its ``k`` best rows (``own`` excluded by id) and their scores."""
    levels = [(segment_statistics(queries, s), segment_statistics(vectors, s)) for s in SEGMENTS]
    slack = 1e-9 * np.linalg.norm(vectors, axis=1).max(initial=0)
    for q, query in enumerate(queries):
        left = np.flatnonzero(ids != own[q])
        bounds = levels[0][1][left] @ levels[0][0][q]
        # The rows that look best set the score that others have to reach.
        first = left[np.argpartition(bounds, -k)[-k:]] if len(left) > k else left
        least = (vectors[first] @ query).min(initial=np.inf) if len(first) == k else -np.inf
        least -= slack * np.linalg.norm(query) + 1e-6
        left = left[bounds >= least]
        for of_queries, of_vectors in levels[1:]:
            left = left[of_vectors[left] @ of_queries[q] >= least]
        scores = vectors[left] @ query
        top = highest(scores, ids[left], k)
        yield left[top], scores[top]


def _search(k: int):
    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and rows.num_rows:
            vectors = matrix(rows["vector"])
            wanted = matrix(queries["vector"], vectors.shape[1])
            vectors = np.pad(vectors, ((0, 0), (0, wanted.shape[1] - vectors.shape[1])))
            own, ids = queries["query_id"].to_numpy(), rows["vec_id"].to_numpy()
            found = [(np.full(len(at), own[q]), ids[at], scores)
                     for q, (at, scores) in enumerate(search(wanted, own, vectors, ids, k))]
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0)] * 3
        return pa.table({name: pa.array(c.astype(np.int64)) for name, c in zip(("query_id", "vec_id", "score"), columns)})
    return run


def nearest_rows(queries: DataFrame, rows: DataFrame, k: int = 5, steps: int = 256) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows with the highest inner product for each of ``queries``.

    Both tables hold ``vec_id`` and ``vector``; components count in whole ``steps``-ths, rounded down, so scores are exact
    whole numbers.  Ties go to the smaller ``vec_id``, and a query never finds a row with its own.

    Rows without an id, without a vector or with a NULL or non-finite component take no part.  A shorter vector counts as
    ending in zeros.  Of rows that repeat an id, the one with the smallest vector counts.
    """
    rows, queries = (one_row_per_id(whole_vectors(df.select("vec_id", "vector"), steps=steps), "vec_id")
                     for df in (rows, queries))
    rows, blocks = in_blocks(rows, "vec_id")
    found = compared(queries.select(F.col("vec_id").alias("query_id"), "vector"), "query_id", rows, blocks, _search(k),
                     "query_id bigint, vec_id bigint, score bigint")
    return best(found, ["query_id"], "score", "vec_id", k).select("query_id", "rank", "vec_id", "score")
