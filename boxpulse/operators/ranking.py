"""Best row per group without a window.

``first_per_group`` keeps, per key, the row that sorts first by a list of
ordering columns.  It is a ``min`` over a struct of (ordering columns, carried
columns), which Spark evaluates as a hash aggregate with map-side partial
aggregation: a group that holds a third of all rows is reduced to one row per
task before the shuffle, where a ``row_number`` window would sort the whole
group inside one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rank_key(*order: tuple[str | Column, str], carry: Sequence[str] = ()) -> Column:
    """A struct that compares like ``ORDER BY`` over ``order``, carrying extra fields.

    Each item is ``(column, mode)`` with mode ``asc_nulls_first``,
    ``asc_nulls_last``, ``desc_nulls_first`` or ``desc_nulls_last``.  NULL
    placement is made explicit with a leading flag per column, so the struct
    comparison never depends on how NULL fields compare.
    """
    fields = []
    for i, (col, mode) in enumerate(order):
        c = F.col(col) if isinstance(col, str) else col
        if mode not in ("asc_nulls_first", "asc_nulls_last", "desc_nulls_first", "desc_nulls_last"):
            raise ValueError(f"unknown order mode {mode}")
        nulls_first = mode.endswith("nulls_first")
        fields.append((c.isNotNull() if nulls_first else c.isNull()).alias(f"_o{i}n"))
        fields.append((-c if mode.startswith("desc") else c).alias(f"_o{i}"))
    for name in carry:
        fields.append(F.col(name).alias(name))
    return F.struct(*fields)


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str | Column, str]],
                    carry: Sequence[str], where: Column | None = None, name: str = "_best") -> DataFrame:
    """Per ``keys``, the carried columns of the first row by ``order`` (numeric order columns).

    ``where`` limits which rows compete; groups with no competing row are
    dropped.  Include a unique column last in ``order`` for a deterministic pick.
    """
    key = rank_key(*order, carry=carry)
    pick = F.min(F.when(where, key)) if where is not None else F.min(key)
    best = df.groupBy(*keys).agg(pick.alias(name)).where(F.col(name).isNotNull())
    return best.select(*keys, *[F.col(f"{name}.{c}").alias(c) for c in carry])
