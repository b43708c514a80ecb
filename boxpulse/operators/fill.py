"""Zero-filled counts.

A dashboard tile must show 0 rather than vanish when nothing matched.  Instead
of left-joining results onto a grid of expected keys, the grid (the *spine*)
is unioned into the rows before the one aggregation that produces the value:
spine rows carry no entity, so they add nothing to a count but guarantee the
key exists.  The aggregation stays a single partial + final hash aggregate,
and no join is planned.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def key_spine(spark: SparkSession, dims: Mapping[str, Sequence] | None = None, buckets=None,
              combos: Sequence[Mapping] | None = None) -> DataFrame:
    """Every combination of the given dimension values (and buckets, when given).

    Dimension domains are small literal lists (segments, measures, markets),
    so their product (or the explicit ``combos``, when not every combination
    is a key) is built in Python and expanded on the JVM with ``inline``; the buckets side may be a long date sequence and is expanded
    by Spark the same way, with no join.
    """
    if combos is None:
        names = list(dims or {})
        combos = [dict(zip(names, c)) for c in itertools.product(*[list(dims[n]) for n in names])]
    else:
        names = list(combos[0]) if combos else []
    structs = [F.struct(*[F.lit(combo[n]).alias(n) for n in names]) for combo in combos]
    if buckets is None:
        if not names:
            raise ValueError("a spine needs dimensions or buckets")
        return spark.range(1).select(F.inline(F.array(*structs)))
    base = buckets.spine(spark)
    if not names:
        return base
    return base.select(buckets.column, F.inline(F.array(*structs)))


def tally(df: DataFrame, keys: Sequence[str], spine: DataFrame, distinct: str | Column | None = None,
          value: str = "value", approx_rsd: float | None = None, weight: str | Column | None = None) -> DataFrame:
    """Rows (or distinct values of ``distinct``) per key, with 0 for every spine key.

    Rows of ``df`` whose key is not in the spine should be filtered out first;
    they would otherwise appear as extra keys.  With ``approx_rsd`` the distinct
    count is a HyperLogLog++ estimate of that relative standard deviation: a
    fixed-size sketch per key instead of a shuffle of every distinct value.
    With ``weight`` each row adds that (integer) column instead of 1.
    """
    keys = list(keys)
    if distinct is None:
        w = F.lit(1) if weight is None else (F.col(weight) if isinstance(weight, str) else weight)
        data = df.select(*keys, w.cast("bigint").alias("_n"))
        filler = spine.select(*keys, F.lit(0).cast("bigint").alias("_n"))
        agg = F.sum("_n")
    else:
        d = F.col(distinct) if isinstance(distinct, str) else distinct
        data = df.select(*keys, d.alias("_k"))
        k_type = data.schema["_k"].dataType
        filler = spine.select(*keys, F.lit(None).cast(k_type).alias("_k"))
        agg = (F.count_distinct("_k") if approx_rsd is None
               else F.approx_count_distinct("_k", approx_rsd))
    return (data.unionByName(filler)
            .groupBy(*keys)
            .agg(agg.cast("bigint").alias(value)))
