"""Streaming queries and the batch reads that finish their results per period.

Each ``start_*`` function starts a streaming query and returns it; the
trigger is a processing-time interval (``"300 seconds"``) or ``None`` for
"all available rows, then stop".  Each ``*_result`` function reads the stored
state and turns it into the metric at an ``as_of``; it equals the batch metric
over the rows read so far.

The event streams use no watermark: a single row dated into the future by a
clock error would move it, and every ordinary row after would be too late.
Instead each batch adds its partial result to the days it touches.  No row is
ever too late, and nothing is held in memory between batches.

Cancellations are joined to the subscription or order line that they end.  An
event that comes before it waits in the state: each batch tries it again with
the table as it is by then, and so does every read of the result.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boxpulse.functions.codes import label
from boxpulse.functions.periods import Periods
from boxpulse.operators import count_negative, key_spine, signed, tally
from boxpulse.plans.instant import kpis_at
from boxpulse.plans.kpi import KpiRules
from boxpulse.plans.snapshots import TIERS, refresh, store_refresh
from boxpulse.rules import LedgerRules, ProfileRules
from boxpulse.sources import SourceSet
from boxpulse.streaming.sources import event_time, table_stream
from boxpulse.streaming.state import DayState, store_batch, stream_id


def _start(df: DataFrame, checkpoint: str, trigger: str | None, batch_fn) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.foreachBatch(batch_fn).start()


def _keep(state: DayState, events: DataFrame, path: str, checkpoint: str, trigger: str | None,
          part: Callable[[DataFrame, DataFrame], DataFrame]) -> StreamingQuery:
    """Store ``part(batch, what is stored so far)`` of each batch of ``events`` in the state at ``path``."""
    table = state.table(events.sparkSession, path)

    def store(batch: DataFrame, batch_id: int) -> None:
        store_batch(state, table, stream_id(batch.sparkSession, checkpoint), batch_id, lambda before: part(batch, before))
    return _start(events, checkpoint, trigger, store)


def _days_of(state: DayState, spark: SparkSession, path: str, periods: Periods) -> DataFrame:
    """The stored rows of the days that ``periods`` hold, once for each such period."""
    starts, ends = zip(*periods.bounds().values())
    rows = state.table(spark, path).read(wanted=lambda p: str(min(starts)) <= p["day"] < str(max(ends)))
    return periods.tag(rows.withColumn("_day_ts", F.col("day").cast("timestamp_ntz")), "_day_ts").drop("_day_ts")


def _matched(events: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """``events`` with the columns of ``lookup``, and ``kind``: ``counted``, or ``waiting`` where no row has the key yet."""
    known = lookup.withColumn("kind", F.lit("counted"))
    return events.join(known, key, "left").withColumn("kind", F.coalesce("kind", F.lit("waiting")))


# -- new active subscriptions per day ------------------------------------------------------------

DAILY_COUNTS = DayState("day date, segment string, measure string, value bigint",
                        lambda rows: rows.groupBy("day", "segment", "measure").agg(F.sum("value").alias("value")))


def start_daily_counts(spark: SparkSession, location: str, state: str, checkpoint: str,
                       trigger: str | None = None,
                       rules: ProfileRules = ProfileRules()) -> StreamingQuery:
    """Count new active recurring (self) and gift subscriptions per shifted day, segment and measure."""
    subs = table_stream(spark, "subscriptions", location)
    rows = (subs.where(F.col("subscription_type").isin(rules.recurring_type, rules.gift_type)
                       & (F.col("is_active") == 1) & F.col("created_at").isNotNull())
            .select(label("vertical_id", rules.verticals).alias("segment"),
                    F.when(F.col("subscription_type") == rules.gift_type, F.lit("gift")).otherwise(F.lit("self"))
                    .alias("measure"),
                    F.to_date(event_time("created_at", rules.offset_hours)).alias("day"), F.lit(1).alias("value"))
            .where(F.col("segment").isNotNull()))
    return _keep(DAILY_COUNTS, rows, state, checkpoint, trigger, lambda batch, _: DAILY_COUNTS.combine(batch))


def daily_counts_result(spark: SparkSession, state: str) -> DataFrame:
    return DAILY_COUNTS.combine(DAILY_COUNTS.table(spark, state).read())


# -- distinct keys per day: waitlist emails, cancelled subscriptions --------------------------------

WAITLIST_JOINS = DayState("day date, segment string, email string", DataFrame.distinct)
CANCELLATIONS = DayState("kind string, day date, segment string, subscription_id bigint", DataFrame.distinct, waiting=True)


def start_waitlist_joins(spark: SparkSession, location: str, state: str, checkpoint: str,
                         trigger: str | None = None,
                         rules: ProfileRules = ProfileRules()) -> StreamingQuery:
    """Keep the distinct (day, segment, lower-cased email) joins of the women's and men's waitlists."""
    return _keep(WAITLIST_JOINS, _waitlist_rows(spark, location, rules), state, checkpoint, trigger,
                 lambda batch, _: batch.distinct())


def _waitlist_rows(spark: SparkSession, location: str, rules: ProfileRules) -> DataFrame:
    inv = table_stream(spark, "invitations", location)
    return (inv.where(F.col("waitlist_id").isin(*rules.waitlists) & F.col("email").isNotNull()
                      & F.col("created_at").isNotNull())
            .select(F.to_date(event_time("created_at", rules.offset_hours)).alias("day"),
                    label("waitlist_id", rules.waitlists).alias("segment"), F.lower("email").alias("email")))


def waitlist_joins_result(spark: SparkSession, state: str, as_of: dt.datetime) -> DataFrame:
    periods = Periods(as_of)
    return _distinct_keys(_days_of(WAITLIST_JOINS, spark, state, periods), "email", periods)


def _segments(subscriptions: DataFrame, rules: ProfileRules) -> DataFrame:
    return subscriptions.select(F.col("id").alias("subscription_id"), label("vertical_id", rules.verticals).alias("segment"))


def start_cancellations(spark: SparkSession, location: str, subscriptions: Callable[[], DataFrame], state: str,
                        checkpoint: str, trigger: str | None = None,
                        rules: ProfileRules = ProfileRules()) -> StreamingQuery:
    """Keep the distinct (day, segment, subscription) cancellations.

    ``subscriptions`` reads the table as it is when called; each batch calls it.
    """
    return _keep(CANCELLATIONS, _cancellation_rows(spark, location, rules), state, checkpoint, trigger,
                 lambda batch, before: _with_segments(batch, before, subscriptions(), rules))


def _cancellation_rows(spark: SparkSession, location: str, rules: ProfileRules) -> DataFrame:
    canc = table_stream(spark, "sub_cancellations", location)
    return (canc.where(F.col("reason").isNotNull() & (F.col("reason") != rules.not_cancelled_reason)
                       & F.col("created_at").isNotNull() & F.col("subscription_id").isNotNull())
            .select(F.to_date(event_time("created_at", rules.offset_hours)).alias("day"), "subscription_id"))


def _with_segments(batch: DataFrame, before: DataFrame, subscriptions: DataFrame, rules: ProfileRules) -> DataFrame:
    """The cancellations of a batch and those waiting, with the segment of each subscription that is known by now."""
    waiting = before.where("kind = 'waiting'").select("day", "subscription_id")
    return _matched(batch.union(waiting).distinct(), _segments(subscriptions, rules), "subscription_id") \
        .where("segment is not null or kind = 'waiting'")


def cancellations_result(spark: SparkSession, state: str, as_of: dt.datetime, subscriptions: DataFrame,
                         rules: ProfileRules = ProfileRules()) -> DataFrame:
    periods = Periods(as_of)
    rows = _days_of(CANCELLATIONS, spark, state, periods)
    late = rows.where("kind = 'waiting'").drop("segment", "kind").join(_segments(subscriptions, rules), "subscription_id")
    rows = rows.where("kind = 'counted'").drop("kind").unionByName(late.where("segment is not null"))
    return _distinct_keys(rows, "subscription_id", periods)


def _distinct_keys(rows: DataFrame, key: str, periods: Periods, segments: tuple[str, ...] = ("women", "men")) -> DataFrame:
    """Distinct keys per segment and period, zero-filled."""
    spine = key_spine(rows.sparkSession, {"segment": segments}, periods)
    return tally(rows, ["period", "segment"], spine, distinct=key).select("segment", "period", "value")


# -- approximate distinct keys: one mergeable sketch per day and segment ------------------------------

# 2**14 registers: a standard error of 0.8%, and exact counts of small sets.
SKETCH_SIZE = 14


def _merged(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.hll_union_agg("sketch").alias("sketch"))


def _sketched(rows: DataFrame, key: str, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.hll_sketch_agg(key, SKETCH_SIZE).alias("sketch"))


JOIN_SKETCHES = DayState("day date, segment string, sketch binary", lambda rows: _merged(rows, "day", "segment"))


def start_join_sketches(spark: SparkSession, location: str, state: str, checkpoint: str, trigger: str | None = None,
                        rules: ProfileRules = ProfileRules()) -> StreamingQuery:
    """Keep a sketch of the emails that join each waitlist per day: a few kilobytes, however many there are."""
    return _keep(JOIN_SKETCHES, _waitlist_rows(spark, location, rules), state, checkpoint, trigger,
                 lambda batch, _: _sketched(batch, "email", "day", "segment"))


def join_sketches_result(spark: SparkSession, state: str, as_of: dt.datetime) -> DataFrame:
    """Approximate waitlist joins of any period, from the merged sketches of its days."""
    periods = Periods(as_of)
    return _estimated(_days_of(JOIN_SKETCHES, spark, state, periods), periods)


def _cancellation_sketches(rows: DataFrame) -> DataFrame:
    merged = _merged(rows.where("kind = 'counted'"), "kind", "day", "segment")
    return merged.unionByName(rows.where("kind = 'waiting'").drop("sketch").distinct(), allowMissingColumns=True)


CANCELLATION_SKETCHES = DayState("kind string, day date, segment string, subscription_id bigint, sketch binary",
                                 _cancellation_sketches, waiting=True)


def start_cancellation_sketches(spark: SparkSession, location: str, subscriptions: Callable[[], DataFrame], state: str,
                                checkpoint: str, trigger: str | None = None,
                                rules: ProfileRules = ProfileRules()) -> StreamingQuery:
    """Keep a sketch of the subscriptions cancelled per day and segment; see ``start_cancellations``."""
    def part(batch: DataFrame, before: DataFrame) -> DataFrame:
        rows = _with_segments(batch, before, subscriptions(), rules)
        sketches = _sketched(rows.where("kind = 'counted'"), "subscription_id", "kind", "day", "segment")
        return sketches.unionByName(rows.where("kind = 'waiting'"), allowMissingColumns=True)
    return _keep(CANCELLATION_SKETCHES, _cancellation_rows(spark, location, rules), state, checkpoint, trigger, part)


def cancellation_sketches_result(spark: SparkSession, state: str, as_of: dt.datetime, subscriptions: DataFrame,
                                 rules: ProfileRules = ProfileRules()) -> DataFrame:
    """Approximate cancellations of any period, from the merged sketches of its days."""
    periods = Periods(as_of)
    rows = _days_of(CANCELLATION_SKETCHES, spark, state, periods)
    late = rows.where("kind = 'waiting'").select("period", "subscription_id").join(
        _segments(subscriptions, rules), "subscription_id").where("segment is not null")
    sketches = rows.where("kind = 'counted'").select("period", "segment", "sketch")
    return _estimated(sketches.unionByName(_sketched(late, "subscription_id", "period", "segment")), periods)


def _estimated(rows: DataFrame, periods: Periods, segments: tuple[str, ...] = ("women", "men")) -> DataFrame:
    """The estimate of each segment's and period's merged sketches, zero-filled."""
    counts = _merged(rows, "period", "segment").select("period", "segment", F.hll_sketch_estimate("sketch").alias("n"))
    spine = key_spine(rows.sparkSession, {"segment": segments}, periods)
    return tally(counts, ["period", "segment"], spine, weight="n").select("segment", "period", "value")


# -- signed sums per day and entity ------------------------------------------------------------------

NET_SUSPENSIONS = DayState("day date, market string, profile_id bigint, history_id bigint, net bigint", DataFrame.distinct)


def _order_sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy("kind", "day", "order_id", "line_id").agg(F.sum("net").alias("net"))


NET_CANCELLATIONS = DayState("kind string, day date, order_id bigint, line_id bigint, net bigint", _order_sums, waiting=True)


def start_net_suspensions(spark: SparkSession, location: str, state: str, checkpoint: str,
                          trigger: str | None = None,
                          rules: LedgerRules = LedgerRules()) -> StreamingQuery:
    """Keep the signed suspension events of each profile and day.

    Events are told apart by their history id, so a redelivered row changes nothing, and a profile that is
    toggled very often is many small rows, never one growing one.
    """
    hist = table_stream(spark, "ledger_history", location)
    rows = (hist.where(F.col("market").isin(*rules.markets) & F.col("created_at").isNotNull())
            .withColumn("sign", signed("action", rules.action_signs))
            .where(F.col("sign").isNotNull())
            .select(F.to_date(event_time("created_at")).alias("day"), "market", "profile_id", "history_id",
                    F.col("sign").cast("bigint").alias("net")))
    return _keep(NET_SUSPENSIONS, rows, state, checkpoint, trigger, lambda batch, _: batch.distinct())


def net_suspensions_result(spark: SparkSession, state: str, as_of: dt.datetime,
                           rules: LedgerRules = LedgerRules()) -> DataFrame:
    periods = Periods(as_of)
    rows = _days_of(NET_SUSPENSIONS, spark, state, periods).distinct()
    per_profile = rows.groupBy("period", "market", "profile_id").agg(F.sum("net").alias("net"))
    spine = key_spine(spark, {"market": rules.markets}, periods)
    return count_negative(per_profile, ["period", "market"], spine).select("market", "period", "value")


def start_net_cancellations(spark: SparkSession, location: str, fr_lines: Callable[[], DataFrame], state: str,
                            checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Keep each order's per-day sum of signed line history; ``fr_lines`` reads the lines as they are when called."""
    hist = table_stream(spark, "fr_history", location)
    rows = (hist.where(F.col("action").isNotNull() & F.col("created_at").isNotNull() & F.col("line_id").isNotNull())
            .select(F.to_date(event_time("created_at")).alias("day"), "line_id", F.col("action").cast("bigint").alias("net")))

    def part(batch: DataFrame, before: DataFrame) -> DataFrame:
        waiting = before.where("kind = 'waiting'").select("day", "line_id", "net")
        sums = batch.union(waiting).groupBy("day", "line_id").agg(F.sum("net").alias("net"))
        rows = _matched(sums, fr_lines().select("line_id", "order_id"), "line_id")
        return _order_sums(rows.withColumn("line_id", F.when(F.col("kind") == "waiting", F.col("line_id"))))
    return _keep(NET_CANCELLATIONS, rows, state, checkpoint, trigger, part)


def net_cancellations_result(spark: SparkSession, state: str, as_of: dt.datetime, fr_lines: DataFrame) -> DataFrame:
    periods = Periods(as_of)
    rows = _days_of(NET_CANCELLATIONS, spark, state, periods)
    late = rows.where("kind = 'waiting'").drop("order_id").join(fr_lines.select("line_id", "order_id"), "line_id")
    orders = rows.where("kind = 'counted'").unionByName(late).groupBy("period", "order_id").agg(F.sum("net").alias("net"))
    return count_negative(orders, ["period"], periods.spine(spark)).select("period", "value")


# -- the tick as a stream ----------------------------------------------------------------------------

def start_kpi_refresh(src: SourceSet, folder: str, snapshot: str, checkpoint: str,
                      as_of: dt.datetime | None = None, trigger: str | None = "300 seconds",
                      rules: KpiRules = KpiRules()) -> StreamingQuery:
    """Refresh the tick periods of the KPI snapshot whenever new source files arrive.

    The stream watches the source folder for new Parquet files (paths only,
    contents are not read by the stream); each batch recomputes the tick
    tier from the tables and replaces those snapshot partitions.  Batches run
    one after another, so refreshes never overlap.  A given ``as_of`` takes
    ``rules`` as the tick job does.  ``as_of`` None uses the current time of each
    batch, on each market's own clock and with the box cycle that its shop has
    set by then.
    """
    spark = src.spark
    arrivals = (spark.readStream.format("binaryFile")
                .schema("path string, modificationTime timestamp, length bigint, content binary")
                .option("pathGlobFilter", "*.parquet")
                .option("recursiveFileLookup", "true").load(folder).select("path"))

    def tick(_batch: DataFrame, _batch_id: int) -> None:
        fresh = src.reread()
        if as_of:
            refresh(fresh, as_of, "tick", snapshot, rules)
        else:
            now = dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None)
            store_refresh(spark, kpis_at(fresh, now, TIERS["tick"]), "tick", snapshot)
    return _start(arrivals, checkpoint, trigger, tick)

