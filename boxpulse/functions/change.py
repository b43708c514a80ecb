"""Period-over-period change as the number tiles show it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_change(current: Column, last: Column) -> Column:
    """``|floor(100 * (current - last) / last + 0.5)|``: rounded percent change, halves rounding up.

    So (7, 8) gives 12 and (9, 8) gives 13.  NULL when ``last`` is 0 or NULL.
    ``100 * (current - last)`` is an exact integer and the quotient of two
    integers is correctly rounded, so a true half stays a half.
    """
    pct = (current - last).cast("bigint") * 100 / last.cast("double")
    return F.when(last.isNotNull() & (last != 0), F.abs(F.floor(pct + F.lit(0.5))).cast("bigint"))


def direction(current: Column, last: Column) -> Column:
    """``up`` when current exceeds last, else ``down`` (no change shows down); NULL when last is 0 or NULL."""
    return F.when(last.isNotNull() & (last != 0),
                  F.when(current > last, F.lit("up")).otherwise(F.lit("down")))
