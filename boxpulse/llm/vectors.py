"""Vectors as rows, and exact searches that compare blocks of queries with blocks of rows."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxpulse.llm.storage import small_side, stored

BLOCK_VECTORS = 50_000


def whole_vectors(rows: DataFrame, vector: str = "vector", steps: int = 256) -> DataFrame:
    """``rows`` with each component x of ``vector`` as floor(``steps`` * x), so that sums of products are exact.

    Rows without a vector, or with a NULL, NaN or infinite component, are left out.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast("double"))
    return rows.where(F.col(vector).isNotNull() & finite).withColumn(vector, whole)


def one_row_per_id(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` without NULL keys; of rows that repeat a key, the smallest by their other columns."""
    rest = [c for c in rows.columns if c != key]
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(F.struct(*rest)).alias("row")).select(key, "row.*")


def matrix(column: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """A column of vectors as one matrix; shorter vectors end in zeros."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    offsets = lists.offsets.to_numpy().astype(np.int64)
    sizes = np.diff(offsets)
    values = lists.values.to_numpy(zero_copy_only=False)[offsets[0]:offsets[-1]]
    out = np.zeros((len(sizes), max(width, int(sizes.max(initial=0)))))
    owner = np.repeat(np.arange(len(sizes)), sizes)
    out[owner, np.arange(len(values)) - np.repeat(offsets[:-1] - offsets[0], sizes)] = values
    return out


def in_blocks(rows: DataFrame, key: str, like: str | None = None) -> tuple[DataFrame, int]:
    """``rows`` with ``block``, numbered from 0, and the number of blocks; ``like`` names a column to keep apart.

    A value of ``like`` that many rows share fills several blocks.  Small tables have a block for each core.
    """
    cores, code = rows.sparkSession.sparkContext.defaultParallelism, F.xxhash64(key)
    if like is None:
        blocks = max(cores, rows.count() // BLOCK_VECTORS + 1)
        return rows.withColumn("block", F.pmod(code, F.lit(blocks)).cast("int")), blocks
    counts = stored(rows.groupBy(like).agg(F.count("*").alias("n")))
    size = min(BLOCK_VECTORS, (counts.agg(F.sum("n")).first()[0] or 0) // cores + 1)
    parts = counts.withColumn("parts", F.ceil(F.col("n") / size))
    earlier = Window.orderBy(like).rowsBetween(Window.unboundedPreceding, -1)
    parts = stored(parts.select(like, "parts", F.coalesce(F.sum("parts").over(earlier), F.lit(0)).alias("first")))
    block = (F.col("first") + F.pmod(code, "parts")).cast("int")
    blocks = parts.agg(F.sum("parts")).first()[0] or 0
    return rows.join(small_side(parts), like).withColumn("block", block).drop(like, "parts", "first"), int(blocks)


def compared(queries: DataFrame, query_key: str, rows: DataFrame, blocks: int,
             compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """What ``compare`` finds in every block of ``queries`` with every block of ``rows(block, ...)``.

    Either side of a comparison has a bounded number of vectors, however many there are in all.
    """
    teams = queries.count() // BLOCK_VECTORS + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(max(n, 1) - 1)))
    queries = queries.withColumn("team", F.pmod(F.xxhash64(query_key), F.lit(teams)).cast("int")) \
        .withColumn("block", every(blocks))
    rows = rows.withColumn("team", every(teams))
    return queries.groupBy("block", "team").cogroup(rows.groupBy("block", "team")).applyInArrow(compare, schema)


def best(rows: DataFrame, groups: list[str], score: str, key: str, k: int) -> DataFrame:
    """The ``k`` rows of each group with the highest ``score`` (ties: smallest ``key``), with ``rank`` from 1."""
    order = Window.partitionBy(*groups).orderBy(F.desc(score), F.asc(key))
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def highest(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties by smallest id."""
    at = np.arange(len(scores))
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return at[np.lexsort((ids[at], -scores[at]))[:k]]
