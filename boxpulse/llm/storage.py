"""Cutting lineage at results that are small beside the texts they come from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxpulse.session import checkpoint_root

BROADCAST_ROWS = 1_000_000


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder, so that a lost executor loses nothing."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for a broadcast join if it has at most ``max_rows`` rows; else unmarked, for a shuffled join.

    Takes a stored frame of a few numbers a row, as it counts the rows.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
