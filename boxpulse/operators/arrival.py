"""Running maximum in stored order, distributed.

Event tables are written in the order rows arrive, and their keys are handed
out in that order.  The largest event time among the rows stored *before* a
row is therefore a lower bound of the time that row arrived at: a row stored
after a row dated Tuesday cannot have arrived before Tuesday.

A plain running window would move the whole table through one task, so the
prefix is built in three levels: a window per chunk of consecutive keys, an
exclusive prefix of chunk maxima within a group of chunks, and one small
window over group maxima.  Chunks are ranges of key values whose width is
chosen from the key span and count, so dense and sparse keys alike give about
``rows_per_chunk`` keys per chunk and about one group row per
``rows_per_chunk * chunks_per_group`` keys.  Every level shuffles only its own
summary rows; the table itself is shuffled once, by chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_MAX_WIDTH = 1 << 62


def chunk_width(df: DataFrame, order_col: str, rows_per_chunk: int = 1 << 14) -> int:
    """A key-range width that puts about ``rows_per_chunk`` rows of ``df`` in each chunk.

    Costs one aggregate of the key column (three numbers reach the driver).
    """
    lo, hi, n = df.agg(F.min(order_col), F.max(order_col), F.count(order_col)).first()
    if not n:
        return 1
    span = int(hi) - int(lo) + 1
    return int(max(1, min(span, span * rows_per_chunk // n, _MAX_WIDTH)))


def prior_max(df: DataFrame, order_col: str, value: str, out: str = "prior_max", width: int | None = None,
              rows_per_chunk: int = 1 << 14, chunks_per_group: int = 1 << 10) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows whose ``order_col`` is smaller (NULL for none).

    Rows sharing an ``order_col`` value see the same prefix (none of each
    other).  ``order_col`` must be an integral, non-NULL column.  ``width`` is
    the key range of one chunk; by default it is taken from ``df`` with
    ``chunk_width``.  Chunk numbers are keys divided by the width (truncated,
    which keeps them in key order), so gaps in the keys only make chunks
    smaller.
    """
    if chunks_per_group < 1 or rows_per_chunk < 1:
        raise ValueError("rows_per_chunk and chunks_per_group must be positive")
    if width is None:
        width = chunk_width(df, order_col, rows_per_chunk)
    if width < 1:
        raise ValueError("width must be positive")
    keyed = df.withColumn("_chunk", F.expr(f"`{order_col}` div {int(width)}"))
    per_chunk = (keyed.groupBy("_chunk").agg(F.max(value).alias("_chunk_max"))
                 .withColumn("_group", F.expr(f"_chunk div {int(chunks_per_group)}")))
    per_group = per_chunk.groupBy("_group").agg(F.max("_chunk_max").alias("_group_max"))
    # one row per group of chunks: a table bounded by keys / (rows_per_chunk * chunks_per_group),
    # so one ordered window over it is cheap
    before_group = per_group.select(
        "_group", F.max("_group_max").over(
            Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)).alias("_before_group"))
    before_chunk = (per_chunk
                    .withColumn("_in_group", F.max("_chunk_max").over(
                        Window.partitionBy("_group").orderBy("_chunk")
                        .rowsBetween(Window.unboundedPreceding, -1)))
                    .join(before_group, "_group")
                    .select("_chunk", F.greatest("_in_group", "_before_group").alias("_before_chunk")))
    in_chunk = Window.partitionBy("_chunk").orderBy(F.col(order_col)).rangeBetween(Window.unboundedPreceding, -1)
    return (keyed.join(before_chunk, "_chunk")
            .withColumn(out, F.greatest(F.max(value).over(in_chunk), F.col("_before_chunk")))
            .drop("_chunk", "_before_chunk"))
