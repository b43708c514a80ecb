"""Watching the dashboard itself: late events, overdue refreshes and unusual values."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxpulse.sources import SourceSet

# Event tables with their key and the column of the arrival log that holds it.
LOGGED_EVENTS = {
    "sub_cancellations": ("cancellation_id", "cancellation_id"),
    "invitations": ("invitation_id", "invitation_id"),
    "ledger_history": ("history_id", "history_id"),
    "fr_history": ("id", "fr_history_id"),
}
TIERS = ("tick", "daily", "monthly")
TICK_SECONDS = 300
USUAL_WEEKS = 8
SERIES_KEY = ("market", "segment", "metric", "measure")


def logged_events(src: SourceSet) -> DataFrame:
    """``source, key, happened, arrived`` of every event, with NULL where a time is not known.

    Events and arrivals meet in one aggregate per key, which also counts repeated rows once.
    """
    arrivals = src.event_arrivals.select("arrived_at", F.inline(F.array(*[
        F.struct(F.lit(table).alias("source"), F.col(logged).alias("key"))
        for table, (_, logged) in LOGGED_EVENTS.items()]))).where(F.col("key").isNotNull())
    rows = reduce(DataFrame.unionByName, [
        src.table(table).select(F.lit(table).alias("source"), F.col(key).alias("key"), "created_at",
                                F.lit(None).cast("timestamp_ntz").alias("arrived_at"))
        for table, (key, _) in LOGGED_EVENTS.items()],
        arrivals.select("source", "key", F.lit(None).cast("timestamp_ntz").alias("created_at"), "arrived_at"))
    return rows.groupBy("source", "key").agg(F.min("created_at").alias("happened"), F.min("arrived_at").alias("arrived"))


def event_arrival_delay(src: SourceSet) -> DataFrame:
    """``source, delay_days, events, arrived, share``: how many events arrive within so many days."""
    delays = (logged_events(src).where(F.col("happened").isNotNull() & F.col("arrived").isNotNull())
              .select("source", F.date_diff(F.to_date("arrived"), F.to_date("happened")).alias("delay_days"))
              .groupBy("source", "delay_days").agg(F.count("*").alias("events")))
    source = Window.partitionBy("source")
    return (delays.withColumn("arrived", F.sum("events").over(source.orderBy("delay_days")))
            .withColumn("share", F.col("arrived") / F.sum("events").over(source)))


def _next_start(at: Column, day: Column, following: Column) -> Column:
    """00:01 on ``day``, or on ``following`` if ``at`` is not before that."""
    def minute_past(date: Column) -> Column:
        return date.cast("timestamp_ntz") + F.expr("INTERVAL 1 MINUTE")
    return F.when(at < minute_past(day), minute_past(day)).otherwise(minute_past(following))


def refresh_schedule_audit(refresh_runs: DataFrame, as_of: dt.datetime) -> DataFrame:
    """``snapshot_id, market, tier, as_of, due_at, next_as_of, late_seconds`` of every completed refresh.

    ``late_seconds`` is how long the stored periods were overdue before the tier's next run, or are by ``as_of``.
    """
    at, tier = F.col("as_of"), F.lower("tier")
    complete = reduce(Column.__and__, [F.col(c).isNotNull() for c in refresh_runs.columns])
    runs = (refresh_runs.where(complete & (F.lower("status") == "done") & (at <= F.lit(as_of)))
            .select("snapshot_id", F.lower("market").alias("market"), "as_of", F.explode(
                F.when(tier == "boot", F.array(*[F.lit(t) for t in TIERS])).otherwise(F.array(tier))).alias("tier"))
            .where(F.col("tier").isin(*TIERS)).distinct())
    day, month = F.to_date(at), F.trunc(at, "month")
    due = (F.when(F.col("tier") == "tick", at + F.expr(f"INTERVAL {TICK_SECONDS} SECONDS"))
           .when(F.col("tier") == "daily", _next_start(at, day, F.date_add(day, 1)))
           .otherwise(_next_start(at, month, F.add_months(month, 1))))
    following = F.lead("as_of").over(Window.partitionBy("snapshot_id", "market", "tier").orderBy("as_of"))
    late = F.coalesce("next_as_of", F.lit(as_of).cast("timestamp_ntz")) - F.col("due_at")
    return runs.select("snapshot_id", "market", "tier", "as_of", due.alias("due_at"), following.alias("next_as_of")) \
        .withColumn("late_seconds", F.greatest(F.lit(0), late.cast("interval second").cast("bigint")))


def _median(ordered: Column) -> Column:
    """The median of a sorted array of ``USUAL_WEEKS`` numbers, an even count."""
    return (F.get(ordered, USUAL_WEEKS // 2 - 1) + F.get(ordered, USUAL_WEEKS // 2)) / 2


def kpi_alerts(series: DataFrame, limit: float = 5) -> DataFrame:
    """Days of a complete daily ``series`` on which a KPI is far from the same weekday's last eight values.

    ``expected`` is their median and ``spread`` the median distance from it; a day is far from it if it is more than
    ``limit`` times the spread away, or ``limit`` where the spread is below 1.
    """
    weekday = Window.partitionBy(*SERIES_KEY, F.dayofweek("day")).orderBy("day")
    judged = (series.withColumn("usual", F.collect_list("value").over(weekday.rowsBetween(-USUAL_WEEKS, -1)))
              .where(F.size("usual") == USUAL_WEEKS)
              .withColumn("expected", _median(F.array_sort("usual")))
              .withColumn("spread", _median(F.array_sort(F.transform(
                  "usual", lambda value: F.abs(value - F.col("expected")))))))
    away = F.col("value") - F.col("expected")
    return (judged.where(F.abs(away) > limit * F.greatest("spread", F.lit(1.0)))
            .select("day", *SERIES_KEY, "value", "expected", "spread",
                    F.when(away > 0, "up").otherwise("down").alias("direction")))
