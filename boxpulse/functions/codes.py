"""Case-insensitive matching of business codes.

The shop stores codes in mixed case (``COMPLETE`` and ``complete``) but the
business treats them as equal, so every comparison lower-cases both sides.
Accents and surrounding spaces are kept as stored.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def lowered(col: str | Column) -> Column:
    return F.lower(F.col(col) if isinstance(col, str) else col)


def code_in(col: str | Column, values: Iterable[str]) -> Column:
    """``col`` equals one of ``values``, ignoring case; NULL stays NULL (drops in a filter)."""
    return lowered(col).isin([v.lower() for v in values])


def code_is(col: str | Column, value: str) -> Column:
    return lowered(col) == F.lit(value.lower())


def code_starts(col: str | Column, prefix: str | Column) -> Column:
    """``col`` starts with ``prefix``, ignoring case."""
    pre = F.lower(prefix) if isinstance(prefix, Column) else F.lit(prefix.lower())
    return lowered(col).startswith(pre)


def label(col: str | Column, mapping: dict, default: str | None = None) -> Column:
    """Map code values to labels with one CASE expression (values not listed give ``default``)."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for code, name in mapping.items():
        expr = (F.when(c == F.lit(code), F.lit(name)) if expr is None
                else expr.when(c == F.lit(code), F.lit(name)))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)
