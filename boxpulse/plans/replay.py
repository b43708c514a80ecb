"""What the dashboard's event tiles showed after each refresh, as events arrived."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxpulse.functions.codes import label
from boxpulse.functions.periods import PERIODS, Grain, shifted_date
from boxpulse.plans import esuk
from boxpulse.plans.kpi import KpiRules
from boxpulse.plans.monitoring import LOGGED_EVENTS
from boxpulse.plans.snapshots import TIERS
from boxpulse.schemas import TIME_COLUMNS
from boxpulse.sources import SourceSet

TILE = ("market", "segment", "metric")
BUCKET = (*TILE, "unit", "start")


def refreshed_periods(refresh_runs: DataFrame) -> DataFrame:
    """``market, as_of, period, unit, start`` of every period that a completed run refreshed, once each.

    ``unit`` and ``start`` name the day or month that the period stood for.
    """
    complete = reduce(Column.__and__, [F.col(c).isNotNull() for c in refresh_runs.columns])
    day, month = F.to_date("as_of"), F.trunc("as_of", "month")
    stood_for = {"today": ("day", day), "yesterday": ("day", F.date_sub(day, 1)),
                 "this_month": ("month", month), "last_month": ("month", F.add_months(month, -1))}
    refreshed = [F.when(F.lower("tier").isin([tier for tier, periods in TIERS.items() if period in periods]), F.struct(
        F.lit(period).alias("period"), F.lit(unit).alias("unit"), start.alias("start")))
        for period, (unit, start) in stood_for.items() if period in PERIODS]
    return (refresh_runs.where(complete & (F.lower("status") == "done"))
            .select(F.lower("market").alias("market"), "as_of", F.inline(F.array_compact(F.array(*refreshed)))).distinct())


def _arrived(src: SourceSet, table: str, events: DataFrame) -> DataFrame:
    """``events`` by ``day``, with the time ``at`` from which the dashboard could see each, both on the reporting clock."""
    key, logged = LOGGED_EVENTS[table]
    time, offset = TIME_COLUMNS[table]
    log = (src.event_arrivals.where(F.col(logged).isNotNull()).groupBy(F.col(logged).alias(key))
           .agg(F.min("arrived_at").alias("arrived_at")))
    return (events.join(log, key, "left")
            .withColumn("at", F.coalesce("arrived_at", time) - F.expr(f"INTERVAL {offset} HOURS"))
            .withColumn("day", shifted_date(time, offset)))


def _by_bucket(events: DataFrame, market: Column, segment: Column, metric: str, *columns: Column) -> DataFrame:
    """One row for the day and one for the month of each event."""
    return events.select(market.alias("market"), segment.alias("segment"), F.lit(metric).alias("metric"), "at", *columns,
                         F.inline(F.array(*[F.struct(F.lit(unit).alias("unit"), start.alias("start")) for unit, start in (
                             ("day", F.col("day")), ("month", F.trunc("day", "month")))])))


def first_seen(events: DataFrame) -> DataFrame:
    """``at, change`` where an ``entity`` begins to count: with its first event to arrive."""
    return events.groupBy(*BUCKET, "entity").agg(F.min("at").alias("at")).select(*BUCKET, "at", F.lit(1).alias("change"))


def turned_negative(events: DataFrame) -> DataFrame:
    """``at, change`` where an ``entity``'s balance of signs turns negative (1) or back (-1), in order of arrival.

    Events that arrive in the same second are added up first, so an entity has a bounded number of rows per month.
    """
    arrivals = Window.partitionBy(*BUCKET, "entity").orderBy("at")
    negative = F.sum("sign").over(arrivals) < 0
    return (events.groupBy(*BUCKET, "entity", "at").agg(F.sum("sign").alias("sign"))
            .withColumn("negative", negative.cast("int"))
            .withColumn("change", F.col("negative") - F.lag("negative", 1, 0).over(arrivals))
            .where("change <> 0").select(*BUCKET, "at", "change"))


def event_changes(src: SourceSet, first: dt.date, last: dt.date, rules: KpiRules = KpiRules()) -> DataFrame:
    """``market, segment, metric, unit, start, at, change``: every step of the event tiles' values as events arrived."""
    us, lines, ledger = rules.profile, rules.lines, rules.ledger
    days = Grain("day", first, last)

    def stored(table: str) -> DataFrame:
        time, offset = TIME_COLUMNS[table]
        return src.table(table).where(days.within(time, offset))
    cancelled = _arrived(src, "sub_cancellations", stored("sub_cancellations").where(
        F.col("reason") != us.not_cancelled_reason))
    segments = src.subscriptions.select(F.col("id").alias("subscription_id"),
                                        label("vertical_id", us.verticals).alias("segment")).where("segment is not null")
    joined = _arrived(src, "invitations", stored("invitations").where(
        F.col("waitlist_id").isin(*us.waitlists) & F.col("email").isNotNull()))
    paused = _arrived(src, "ledger_history", esuk.signed_history(stored("ledger_history"), ledger))
    stopped = _arrived(src, "fr_history", stored("fr_history").where(F.col("action").isNotNull()))
    return reduce(DataFrame.unionByName, [
        first_seen(_by_bucket(cancelled.join(segments, "subscription_id"), F.lit(us.market), F.col("segment"),
                              "cancellations", F.col("subscription_id").alias("entity"))),
        first_seen(_by_bucket(joined, F.lit(us.market), label("waitlist_id", us.waitlists), "waitlist_joins",
                              F.lower("email").alias("entity"))),
        turned_negative(_by_bucket(paused, F.col("market"), F.lit(ledger.segment), "cancellations",
                                   F.col("profile_id").alias("entity"), F.col("sign"))),
        turned_negative(_by_bucket(stopped.join(src.fr_lines.select("line_id", "order_id"), "line_id"), F.lit(lines.market),
                                   F.lit(lines.segment), "cancellations", F.col("order_id").alias("entity"),
                                   F.col("action").alias("sign")))])


def dashboard_replay(src: SourceSet, rules: KpiRules = KpiRules()) -> DataFrame:
    """``market, segment, metric, period, as_of, shown, final`` of the cancellation and waitlist tiles after every refresh.

    ``shown`` counts the events that had arrived by ``as_of``, ``final`` all of them.  An event whose arrival was not logged
    arrived when it happened.  Subscriptions and order lines are taken as stored now.

    Each day's and month's value is kept as its changes over time, added up by second, and a run reads their running sum;
    nothing is computed once per run.
    """
    runs = refreshed_periods(src.refresh_runs)
    first, last = runs.agg(F.min("start"), F.max(F.when(F.col("unit") == "day", F.col("start"))
                                                 .otherwise(F.last_day("start")))).first()
    us, ledger, lines = rules.profile, rules.ledger, rules.lines
    tiles = [*[(us.market, s, "cancellations") for s in us.verticals.values()],
             *[(us.market, s, "waitlist_joins") for s in us.waitlists.values()],
             *[(m, ledger.segment, "cancellations") for m in ledger.markets], (lines.market, lines.segment, "cancellations")]
    shown_on = F.inline(F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(("tile_market", *TILE[1:]), tile)])
                                  for tile in tiles]))
    rows = runs.select("*", shown_on).where("market = tile_market").select(
        *BUCKET, F.col("as_of").alias("at"), F.lit(0).cast("bigint").alias("change"), "period")
    if first is not None:
        changes = event_changes(src, first, last, rules).groupBy(*BUCKET, "at").agg(F.sum("change").alias("change"))
        rows = rows.unionByName(changes, allowMissingColumns=True)
    bucket = Window.partitionBy(*BUCKET)
    return (rows.withColumn("shown", F.sum("change").over(bucket.orderBy("at"))).withColumn("final", F.sum("change").over(bucket))
            .where(F.col("period").isNotNull()).select(*TILE, "period", F.col("at").alias("as_of"), "shown", "final"))
