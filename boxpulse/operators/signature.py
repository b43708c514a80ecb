"""Ordered distinct set of a column per group, as text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def set_signature(df: DataFrame, keys: Sequence[str], col: str, name: str = "signature",
                  size: str | None = "stores") -> DataFrame:
    """Per ``keys``, the distinct non-NULL values of ``col`` sorted ascending and joined by commas.

    Values sort in their own type before the cast to text, so integers give
    ``2,10`` and not ``10,2``.  The set per group is bounded by the column's
    domain (a handful of store ids), so ``collect_set`` stays small.
    """
    values = F.sort_array(F.collect_set(col))
    out = df.groupBy(*keys).agg(values.alias("_set"))
    cols = [*keys, F.array_join(F.col("_set").cast("array<string>"), ",").alias(name)]
    if size:
        cols.append(F.size("_set").cast("bigint").alias(size))
    return out.select(*cols)
