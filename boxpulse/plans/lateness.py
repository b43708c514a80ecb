"""Late rows: event rows that arrived after their period had closed, and what they changed.

The daily refresh stores yesterday's values shortly after midnight and the
monthly refresh last month's shortly after the first; an event row that
arrives later is missing from the stored value until everything is
recomputed.  The tables carry no arrival time, but they are written in
arrival order and their keys are handed out in that order, so the largest
event time among rows with smaller keys bounds a row's arrival from below
(``prior_max``).  A row is late for its day (or month) when a row stored
before it is dated after that day's refresh.

For every closed day and month that received late rows, the audit reports
the metric the table feeds as it was stored at close (the same plan over the
table without the rows that came late for that bucket) next to its value
now.  Only the audited event table is held at its close state; tables it is
joined to are taken as they are.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxpulse.functions.periods import Grain, add_months, month_start
from boxpulse.operators.arrival import chunk_width, prior_max
from boxpulse.plans.kpi import KpiRules, period_rows
from boxpulse.schemas import TIME_COLUMNS
from boxpulse.sources import SourceSet

# Stored closed-period values are written this long after the period ends (the refreshes run at 00:01).
REFRESH_DELAY = dt.timedelta(minutes=1)

AUDIT_COLUMNS = ("grain", "period_start", "table", "market", "segment", "metric", "measure", "late_rows",
                 "value_at_close", "value_now", "change")


@dataclass(frozen=True)
class Audited:
    """An event table, its arrival-ordered key and the period metric it feeds."""

    table: str
    key: str
    markets: tuple[str, ...]
    metric: str
    market_column: str | None = None  # None: every row belongs to the one market in ``markets``


AUDITED = (
    Audited("sub_cancellations", "cancellation_id", ("us",), "cancellations"),
    Audited("invitations", "invitation_id", ("us",), "waitlist_joins"),
    Audited("ledger_history", "history_id", ("es", "uk"), "cancellations", "market"),
    Audited("fr_history", "id", ("fr",), "cancellations"),
)


def _shifted(moment: dt.datetime, offset_hours: int, delay: dt.timedelta) -> dt.date:
    return (moment - dt.timedelta(hours=offset_hours) - delay).date()


def last_closed(unit: str, as_of: dt.datetime, offset_hours: int, delay: dt.timedelta = REFRESH_DELAY) -> dt.date:
    """The latest day (or month start) whose refresh has run by ``as_of``."""
    current = _shifted(as_of, offset_hours, delay)
    if unit == "day":
        return current - dt.timedelta(days=1)
    return add_months(month_start(current), -1)


def close_time(bucket: str, unit: str, offset_hours: int, delay: dt.timedelta = REFRESH_DELAY) -> Column:
    """When the stored value of the day or month in ``bucket`` was written."""
    end = f"date_add(`{bucket}`, 1)" if unit == "day" else f"add_months(`{bucket}`, 1)"
    seconds = int(offset_hours) * 3600 + int(delay.total_seconds())
    return F.expr(f"cast({end} as timestamp_ntz) + INTERVAL {seconds} SECONDS")


def arrival_bounds(events: DataFrame, audited: Audited, as_of: dt.datetime) -> DataFrame:
    """One row per key: ``key, event_time, market, copies, seen`` (latest time stored before the key).

    Repeated rows share a key; they collapse in a map-side aggregate before
    any shuffle, so a key with many copies costs one row per task.  Rows
    dated after ``as_of`` are clock errors and do not move the bound.
    """
    ts, _ = TIME_COLUMNS[audited.table]
    market = (F.lower(F.trim(F.col(audited.market_column))) if audited.market_column
              else F.lit(audited.markets[0]))
    per_key = events.groupBy(audited.key).agg(
        F.max(ts).alias("event_time"), F.max(market).alias("market"), F.count(F.lit(1)).alias("copies"))
    clock = F.when(F.col("event_time") <= F.lit(as_of).cast("timestamp_ntz"), F.col("event_time"))
    width = chunk_width(events, audited.key)  # from the stored rows, so the per-key aggregate runs only once
    return prior_max(per_key.withColumn("_clock", clock), audited.key, "_clock", out="seen",
                     width=width).drop("_clock")


def late_keys(bounds: DataFrame, audited: Audited, grain: Grain, delay: dt.timedelta = REFRESH_DELAY) -> DataFrame:
    """Keys that arrived after the refresh of their bucket: ``key, <bucket>, market, copies``."""
    _, offset = TIME_COLUMNS[audited.table]
    tagged = grain.tag(bounds, "event_time", offset)
    return (tagged.where(F.col("seen") > close_time(grain.column, grain.unit, offset, delay))
            .select(audited.key, grain.column, "market", "copies"))


def audit_table(src: SourceSet, audited: Audited, as_of: dt.datetime, first: dt.date,
                rules: KpiRules = KpiRules(), delay: dt.timedelta = REFRESH_DELAY) -> DataFrame | None:
    """Audit rows of one event table for every closed day and month from ``first``."""
    events = src.table(audited.table)
    _, offset = TIME_COLUMNS[audited.table]
    bounds = arrival_bounds(events, audited, as_of)
    keys = ["market", "segment", "metric", "measure"]
    parts = []
    for unit in ("day", "month"):
        last = last_closed(unit, as_of, offset, delay)
        start = first if unit == "day" else month_start(first)
        if last < start:
            continue
        grain = Grain(unit, start, last)
        late = late_keys(bounds, audited, grain, delay)
        late_rows = late.groupBy(unit, "market").agg(F.sum("copies").cast("bigint").alias("late_rows"))
        on_time = events.join(late.select(audited.key), audited.key, "left_anti")
        now = period_rows(src, grain, rules, audited.markets, (audited.metric,))
        at_close = period_rows(src.with_table(audited.table, on_time), grain, rules, audited.markets,
                               (audited.metric,))
        values = (now.withColumnRenamed("value", "value_now")
                  .join(at_close.withColumnRenamed("value", "value_at_close"), [unit, *keys], "full"))
        parts.append(
            values.join(late_rows, [unit, "market"])
            .select(F.lit(unit).alias("grain"), F.col(unit).alias("period_start"),
                    F.lit(audited.table).alias("table"), *keys, "late_rows",
                    F.coalesce("value_at_close", F.lit(0)).cast("bigint").alias("value_at_close"),
                    F.coalesce("value_now", F.lit(0)).cast("bigint").alias("value_now"))
            .withColumn("change", F.col("value_now") - F.col("value_at_close")))
    return reduce(DataFrame.unionByName, parts) if parts else None


def late_row_audit(src: SourceSet, as_of: dt.datetime, first: dt.date, rules: KpiRules = KpiRules(),
                   audited: tuple[Audited, ...] = AUDITED, delay: dt.timedelta = REFRESH_DELAY) -> DataFrame:
    """Per closed day and month with late rows: the late row count and the stored, current and changed values.

    Returns ``grain, period_start, table, market, segment, metric, measure,
    late_rows, value_at_close, value_now, change``.
    """
    parts = [p for p in (audit_table(src, a, as_of, first, rules, delay) for a in audited) if p is not None]
    if not parts:
        raise ValueError("no closed period to audit")
    return reduce(DataFrame.unionByName, parts).select(*AUDIT_COLUMNS)
