"""Partial results that streams keep, by day.

Each batch adds its part to the days that it touches, and a day with many parts is combined into one.  So a long-running
stream has a bounded number of files, and a period reads only its days.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from boxpulse.schemas import struct_of
from boxpulse.store import VersionedTable, partition_values, read_text

# Parts of one day beyond which they are combined.
MOST_PARTS = 8


@dataclass(frozen=True)
class DayState:
    """What a kind of stream stores: its columns, and how several parts of a day make one.

    With ``waiting``, rows also have a ``kind``: those ``waiting`` for a row of another table are replaced by each batch.
    """
    columns: str
    combine: Callable[[DataFrame], DataFrame]
    waiting: bool = False

    def table(self, spark: SparkSession, path: str) -> VersionedTable:
        return VersionedTable(spark, path, struct_of(self.columns), ["kind", "day"] if self.waiting else ["day"])


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id of the stream that keeps this checkpoint; a new checkpoint has a new one."""
    return json.loads(read_text(spark, f"{checkpoint.rstrip('/')}/metadata"))["id"]


def store_batch(state: DayState, table: VersionedTable, stream: str, batch_id: int,
                rows: Callable[[DataFrame], DataFrame]) -> None:
    """Add a batch's part, which ``rows`` makes from what is stored so far.

    The part and the batch's number are stored in one step, so a batch that runs again after a crash counts once.  A
    stream that starts with a new checkpoint reads everything again, and its first batch replaces what is stored.
    """
    with table.claimed():
        before = table.version()
        going_on = before.notes.get("stream") == stream
        if going_on and before.notes["batch"] >= batch_id:
            return
        new = rows(table.read(before) if going_on else table.read(type(before)())).hint("rebalance", "day")
        replaced = (lambda p: p.get("kind") == "waiting") if going_on else (lambda p: True)
        now = table.write(new, replaced, cluster=False, notes={"stream": stream, "batch": batch_id})
        crowded = [partition_values(p) for p, parts in now.parts.items() if len(parts) > MOST_PARTS]
        if crowded:
            whole = state.combine(table.read(now, wanted=lambda p: p in crowded))
            table.write(whole.hint("rebalance", "day"), replaced=lambda p: p in crowded, cluster=False)
        table.forget()
