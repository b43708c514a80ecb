"""Gapless row numbers within groups of any size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxpulse.llm.storage import small_side

BLOCK_ROWS = 4_000_000


def block_of(key: Column, rows: int) -> Column:
    """One of as many blocks as keep each near ``BLOCK_ROWS`` of ``rows`` rows, the same one for the same key."""
    return F.pmod(F.xxhash64(key, F.lit("block")), F.lit(rows // BLOCK_ROWS + 1))


def running_counts(counts: DataFrame, group: list[str], blocks: list[str]) -> DataFrame:
    """``counts(group, blocks, n)`` with ``before``: the rows of the group in earlier blocks."""
    earlier = Window.partitionBy(*group).orderBy(*blocks).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))


def number_rows(rows: DataFrame, counts: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """``rows`` with the columns of ``counts`` and ``position``, their number in the group from 0.

    ``counts`` comes from ``running_counts``; ``keys`` are its group and block columns.  Only the rows of one block
    are ever sorted together, so a group may hold any share of the table.
    """
    within = Window.partitionBy(*keys).orderBy(*order)
    ranked = rows.withColumn("rank", F.row_number().over(within) - 1)
    other = counts.select(*[F.col(k).alias(f"{k}_of_block") for k in keys],
                          *[c for c in counts.columns if c not in keys])
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"{k}_of_block")) for k in keys])
    return ranked.join(small_side(other), same).withColumn("position", F.col("before") + F.col("rank"))
