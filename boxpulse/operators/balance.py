"""Signed balances per entity.

Cancellation-style metrics count entities whose signed events (a suspension
-1, a reactivation +1) sum below zero *within* a period.  Sums do not add
across periods - the sign is taken after summing - so the per-entity sum is
kept per bucket and only then turned into a count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def signed(col: str | Column, signs: Mapping[str, int]) -> Column:
    """Sign of a text action, matched ignoring case; other actions give NULL."""
    c = F.lower(F.col(col) if isinstance(col, str) else col)
    expr = None
    for action, sign in signs.items():
        cond = c == F.lit(action.lower())
        expr = F.when(cond, F.lit(sign)) if expr is None else expr.when(cond, F.lit(sign))
    return expr


def net_balance(df: DataFrame, keys: Sequence[str], entity: str, sign: str | Column,
                net: str = "net") -> DataFrame:
    """Sum of ``sign`` per ``keys`` and ``entity`` (NULL entities form one group).

    Partial aggregation combines each entity's rows before the shuffle, so an
    entity that holds a large share of all rows costs one row per task.
    """
    s = F.col(sign) if isinstance(sign, str) else sign
    return df.groupBy(*keys, entity).agg(F.sum(s).cast("bigint").alias(net))


def count_negative(per_entity: DataFrame, keys: Sequence[str], spine: DataFrame, net: str = "net",
                   value: str = "value") -> DataFrame:
    """Number of entities with a negative net per key, 0 for every spine key."""
    keys = list(keys)
    filler = spine.select(*keys, F.lit(None).cast("bigint").alias(net))
    return (per_entity.select(*keys, net).unionByName(filler)
            .groupBy(*keys)
            .agg(F.count_if(F.col(net) < 0).cast("bigint").alias(value)))
