"""Runnable jobs: each takes a session and the folder holding the source tables.

Every job reads the tables it needs with their declared schemas, builds one
lazy plan and returns its DataFrame; jobs that keep state (snapshots, stream
checkpoints, quarantines) write it under the session's shared checkpoint
folder (``spark.checkpoint.dir``).  ``as_of`` is the reporting instant in
market wall-clock time; it defaults to the instant the bundled sample tables
are cut at, and live use passes the current time.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxpulse.functions.periods import Periods
from boxpulse.plans import cohorts, esuk, fr, instant, kpi, monitoring, terms, us
from boxpulse.plans.kpi import KpiRules
from boxpulse.rules import LedgerRules, LineRules, ProfileRules
from boxpulse.schemas import TIME_COLUMNS
from boxpulse.sources import SourceSet

DEFAULT_AS_OF = dt.datetime(2027, 1, 10, 12, 0, 0)
# The box cycle at that instant: parameters of every job that counts live subscribers.
CURRENT_SKU, NEXT_SKU, CURRENT_BOX = LedgerRules().current_sku, LedgerRules().next_sku, LineRules().current_box


def _src(spark: SparkSession, root: str) -> SourceSet:
    return SourceSet.from_folder(spark, root)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# -- the flagship and the per-market jobs ------------------------------------------------------

def kpi_table(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
              rules: KpiRules = KpiRules()) -> DataFrame:
    """Every dashboard value for every market, segment and period at one ``as_of`` (97 rows), as stored in the snapshot."""
    return _stored_kpis(spark, root, as_of, rules)


def us_market_kpis(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return kpi.us_market_kpis(_src(spark, root), as_of)


def esuk_market_kpis(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                     current_sku: str = CURRENT_SKU, next_sku: str = NEXT_SKU) -> DataFrame:
    return kpi.esuk_market_kpis(_src(spark, root), as_of, LedgerRules(current_sku=current_sku, next_sku=next_sku))


def fr_market_kpis(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                   current_box: int = CURRENT_BOX) -> DataFrame:
    return kpi.fr_market_kpis(_src(spark, root), as_of, LineRules(current_box=current_box))


# -- US profile model ---------------------------------------------------------------------------

def live_subs_ranked(spark: SparkSession, root: str) -> DataFrame:
    return us.live_subs_ranked(_src(spark, root).subscriptions)


def stored_live_subs(spark: SparkSession, root: str, rules: ProfileRules = ProfileRules()) -> DataFrame:
    """``live_subs_ranked`` from stored leaders, with which only new subscriptions and their profiles are compared."""
    from boxpulse.plans import leaders
    from boxpulse.session import path_key, work_path
    return leaders.stored_live_subs(_src(spark, root), work_path(spark, "live_subs", path_key(root)), rules)


def live_subs_one_per_profile(spark: SparkSession, root: str) -> DataFrame:
    return us.live_subs_one_per_profile(_src(spark, root).subscriptions)


def top_subscription_per_profile(spark: SparkSession, root: str) -> DataFrame:
    return us.top_subscription_per_profile(_src(spark, root).subscriptions)


def new_subs_by_type(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return us.new_subs_by_type(_src(spark, root).subscriptions, Periods(as_of)).select(
        "segment", "period", "measure", "value")


def orders_by_store_mix(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    s = _src(spark, root)
    return us.orders_by_store_mix(s.shop_orders, s.shop_items, Periods(as_of)).select("segment", "period", "value")


def order_store_signature(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return us.order_store_signature(s.shop_orders, s.shop_items)


def cancellations_by_reason(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                            approx_rsd: float | None = None) -> DataFrame:
    s = _src(spark, root)
    return us.cancellations_by_reason(s.sub_cancellations, s.subscriptions, Periods(as_of),
                                      approx_rsd=approx_rsd).select("segment", "period", "value")


def waitlist_joins(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                   approx_rsd: float | None = None) -> DataFrame:
    return us.waitlist_joins(_src(spark, root).invitations, Periods(as_of), approx_rsd=approx_rsd).select(
        "segment", "period", "value")


def approx_waitlist_joins(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Waitlist joins from stored sketches, one per day; only files that are new since the last run are read."""
    from boxpulse.streaming import queries
    state, checkpoint = _stream_paths(spark, "join_sketches", root)
    _drain(queries.start_join_sketches(spark, _src(spark, root).locations["invitations"], state, checkpoint))
    return queries.join_sketches_result(spark, state, as_of)


def approx_cancelled_subscriptions(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Cancelled subscriptions from stored sketches, one per day; only new cancellation files are read."""
    from boxpulse.streaming import queries
    s = _src(spark, root)
    state, checkpoint = _stream_paths(spark, "cancellation_sketches", root)
    _drain(queries.start_cancellation_sketches(spark, s.locations["sub_cancellations"], lambda: s.reread().subscriptions,
                                               state, checkpoint))
    return queries.cancellation_sketches_result(spark, state, as_of, s.subscriptions)


# -- ES and UK ledger ---------------------------------------------------------------------------

def live_subs_ledger(spark: SparkSession, root: str, current_sku: str = CURRENT_SKU,
                     next_sku: str = NEXT_SKU) -> DataFrame:
    s = _src(spark, root)
    return esuk.live_subs_ledger(s.ledger_subs, s.ledger_boxes, s.ledger_history,
                                 LedgerRules(current_sku=current_sku, next_sku=next_sku))


def live_cohort_union(spark: SparkSession, root: str, current_sku: str = CURRENT_SKU,
                      next_sku: str = NEXT_SKU) -> DataFrame:
    s = _src(spark, root)
    return esuk.live_cohort(s.ledger_subs, s.ledger_boxes, s.ledger_history,
                            LedgerRules(current_sku=current_sku, next_sku=next_sku))


def new_subs_by_giftcard(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    s = _src(spark, root)
    return esuk.new_subs_by_giftcard(s.ledger_subs, s.giftcards, Periods(as_of)).select(
        "market", "period", "measure", "value")


def new_subs_by_giftcard_dedup(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    s = _src(spark, root)
    return esuk.new_subs_by_giftcard(s.ledger_subs, s.giftcards, Periods(as_of), dedupe=True).select(
        "market", "period", "measure", "value")


def orders_excluding_skus(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    s = _src(spark, root)
    return esuk.orders_excluding_skus(s.shop_orders, s.shop_items, Periods(as_of)).select("market", "period", "value")


def net_suspensions(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return esuk.net_suspensions(_src(spark, root).ledger_history, Periods(as_of)).select("market", "period", "value")


def profile_suspension_balance(spark: SparkSession, root: str) -> DataFrame:
    return esuk.profile_suspension_balance(_src(spark, root).ledger_history)


def never_shipped(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return esuk.never_shipped(s.ledger_subs, s.ledger_boxes)


def boxes_remaining(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return esuk.boxes_remaining(s.ledger_subs, s.ledger_boxes)


def giftcard_fanout_audit(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return esuk.giftcard_fanout_audit(s.ledger_subs, s.giftcards)


# -- FR order lines -----------------------------------------------------------------------------

def live_subs_order_lines(spark: SparkSession, root: str, current_box: int = CURRENT_BOX) -> DataFrame:
    s = _src(spark, root)
    return fr.live_subs_order_lines(s.fr_lines, s.fr_line_boxes, LineRules(current_box=current_box))


def fr_live_cohort(spark: SparkSession, root: str, current_box: int = CURRENT_BOX) -> DataFrame:
    s = _src(spark, root)
    return fr.live_cohort(s.fr_lines, s.fr_line_boxes, LineRules(current_box=current_box))


def new_subs_by_term(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return fr.new_subs_by_term(_src(spark, root).fr_lines, Periods(as_of))


def orders_with_product(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return fr.orders_with_product(_src(spark, root).fr_lines, Periods(as_of))


def net_cancellations(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    s = _src(spark, root)
    return fr.net_cancellations(s.fr_history, s.fr_lines, Periods(as_of))


# -- across markets -----------------------------------------------------------------------------

def net_balance(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Signed balance per entity and period for the ledger (profiles) and FR (orders)."""
    s = _src(spark, root)
    p = Periods(as_of)
    ledger = esuk.ledger_net_balance(s.ledger_history, p).select("market", "period", "entity_id", "net")
    lines = fr.line_net_balance(s.fr_history, s.fr_lines, p).select(
        F.lit(LineRules().market).alias("market"), "period", "entity_id", "net")
    return ledger.unionByName(lines)


def current_cycle_boxes(spark: SparkSession, root: str, current_sku: str = CURRENT_SKU, next_sku: str = NEXT_SKU,
                        current_box: int = CURRENT_BOX) -> DataFrame:
    s = _src(spark, root)
    ledger = esuk.current_cycle_boxes(s.ledger_boxes, LedgerRules(current_sku=current_sku, next_sku=next_sku))
    return ledger.unionByName(fr.current_cycle_boxes(s.fr_line_boxes, LineRules(current_box=current_box)))


def live_subs_by_term(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    ledger = esuk.live_cohort(s.ledger_subs, s.ledger_boxes, s.ledger_history).select(
        "market", F.col("duration").alias("term"))
    lines = fr.live_cohort(s.fr_lines, s.fr_line_boxes).select(
        F.lit(LineRules().market).alias("market"), F.col("quantity").alias("term"))
    return terms.live_by_term(ledger.unionByName(lines), LedgerRules().markets + (LineRules().market,))


def period_counts(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                  table: str = "subscriptions", time_column: str | None = None,
                  offset_hours: int | None = None) -> DataFrame:
    """Rows of one timed source per reporting period, repeated rows each time (default: subscriptions).

    ``time_column`` and ``offset_hours``, the shift of its reporting day, are the table's own unless given.
    """
    from boxpulse.operators import tally
    df = _src(spark, root).table(table)
    ts, offset = TIME_COLUMNS.get(table, (None, 0))
    ts, offset = time_column or ts, offset if offset_hours is None else offset_hours
    p = Periods(as_of)
    if table == "shop_orders" and offset_hours is None:
        us_rows = p.tag(df.where(F.col("market") == ProfileRules().market), ts, ProfileRules().offset_hours)
        other = p.tag(df.where(F.col("market") != ProfileRules().market), ts, 0)
        tagged = us_rows.unionByName(other)
    else:
        tagged = p.tag(df, ts, offset)
    return tally(tagged, ["period"], p.spine(spark))


# -- dashboard views ----------------------------------------------------------------------------

def market_board(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                 markets: tuple[str, ...] = ("us", "es", "uk", "fr")) -> DataFrame:
    """The metric by period grid of the chosen markets (one market for one dashboard page)."""
    from boxpulse.plans import report
    return report.market_board(kpi.kpi_rows(_src(spark, root), as_of, markets=markets))


def us_summary_board(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    from boxpulse.plans import report
    return report.us_summary_board(kpi.kpi_rows(_src(spark, root), as_of, markets=("us",)))


def all_markets_live(spark: SparkSession, root: str) -> DataFrame:
    from boxpulse.plans import report
    return report.all_markets_live(kpi.live_rows(_src(spark, root)).withColumn("period", F.lit("now")))


def target_attainment(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    from boxpulse.plans import report
    rows = kpi.kpi_rows(_src(spark, root), as_of, periods=("this_month",), metrics=("orders",))
    return report.target_attainment(rows, report.targets_frame(spark))


def period_change(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    from boxpulse.plans import report
    rows = kpi.kpi_rows(_src(spark, root), as_of, periods=Periods(as_of).labels)
    return report.period_change(rows)


def tile_payloads(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    from boxpulse.plans import report
    return report.tile_payloads(kpi.kpi_rows(_src(spark, root), as_of), report.targets_frame(spark))


# -- series and backfill ------------------------------------------------------------------------

SERIES_FIRST = dt.date(2025, 1, 1)
SERIES_LAST = dt.date(2027, 1, 10)


def daily_series(spark: SparkSession, root: str, first: dt.date = SERIES_FIRST,
                 last: dt.date = SERIES_LAST) -> DataFrame:
    from boxpulse.plans import series
    return series.daily_series(_src(spark, root), first, last)


def stored_daily_series(spark: SparkSession, root: str, first: dt.date = SERIES_FIRST,
                        last: dt.date = SERIES_LAST) -> DataFrame:
    """The daily series from a stored table, in which only the days that new source files touch are computed again."""
    from boxpulse.plans import restate
    from boxpulse.session import path_key, work_path
    return restate.stored_daily_series(_src(spark, root), work_path(spark, "daily_series", path_key(root)), first, last)


def monthly_series(spark: SparkSession, root: str, first: dt.date = SERIES_FIRST,
                   last: dt.date = SERIES_LAST) -> DataFrame:
    from boxpulse.plans import series
    return series.monthly_series(_src(spark, root), first, last)


def kpi_history_backfill(spark: SparkSession, root: str, first: dt.date = SERIES_FIRST,
                         last: dt.date = SERIES_LAST) -> DataFrame:
    """Rebuild the period KPIs at the end of every day and store them as one snapshot per day.

    The snapshots are a table partitioned by day under the shared checkpoint
    folder; days outside the range stay as stored.
    """
    from boxpulse.plans import series
    from boxpulse.schemas import struct_of
    from boxpulse.session import path_key, work_path
    from boxpulse.store import VersionedTable
    rows = series.history_backfill(_src(spark, root), first, last)
    table = VersionedTable(spark, work_path(spark, "kpi_history", path_key(root)), struct_of(
        "day date, market string, segment string, metric string, period string, measure string, value bigint"), ["day"])
    with table.claimed():
        version = table.write(rows)
    return table.read(version, wanted=lambda p: str(first) <= p["day"] <= str(last))


def late_row_audit(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                   first: dt.date = SERIES_FIRST) -> DataFrame:
    """Closed days and months that received rows after their refresh, with the values stored and now."""
    from boxpulse.plans import lateness
    return lateness.late_row_audit(_src(spark, root), as_of, first)


def kpi_alerts(spark: SparkSession, root: str, first: dt.date = SERIES_FIRST, last: dt.date = SERIES_LAST,
               limit: float = 5) -> DataFrame:
    """Days on which a KPI lies far from its usual level for that weekday."""
    return monitoring.kpi_alerts(daily_series(spark, root, first, last), limit)


def kpi_forecast(spark: SparkSession, root: str, cutoff: dt.date = dt.date(2026, 12, 13),
                 last: dt.date = SERIES_LAST) -> DataFrame:
    """Expected values of every daily KPI for the four weeks after ``cutoff``, beside the actual ones up to ``last``."""
    from boxpulse.plans import forecast
    return forecast.kpi_forecast(_src(spark, root), cutoff, last)


def dashboard_replay(spark: SparkSession, root: str) -> DataFrame:
    """What the cancellation and waitlist tiles showed after every refresh, and what they would show with all events."""
    from boxpulse.plans import replay
    return replay.dashboard_replay(_src(spark, root))


# -- subscribers over time, and the dashboard's own health --------------------------------------

def kpi_at_instant(spark: SparkSession, root: str, at: dt.datetime = dt.datetime(2026, 12, 1, 2)) -> DataFrame:
    """The KPI table at a UTC time, with each market on its own clock and with the box cycle set there then."""
    return instant.kpis_at(_src(spark, root), at)


def gift_conversion(spark: SparkSession, root: str) -> DataFrame:
    """How many US profiles that began with a gift later subscribed."""
    return cohorts.gift_conversion(_src(spark, root).subscriptions)


def subscription_retention(spark: SparkSession, root: str, last_month: dt.date = dt.date(2027, 1, 1)) -> DataFrame:
    """How many recurring subscribers of each signup month still pay in every later month."""
    s = _src(spark, root)
    return cohorts.subscription_retention(s.ledger_subs, s.ledger_boxes, s.fr_lines, s.fr_line_boxes, last_month)


def suspension_recovery(spark: SparkSession, root: str) -> DataFrame:
    """How many suspended subscribers came back, and after how long."""
    return cohorts.suspension_recovery(_src(spark, root).ledger_history)


def subscriber_movement(spark: SparkSession, root: str, first_month: dt.date = dt.date(2025, 1, 1),
                        last_month: dt.date = dt.date(2027, 1, 1)) -> DataFrame:
    """How the number of paying subscriptions moves from month to month."""
    s = _src(spark, root)
    return cohorts.subscriber_movement(s.ledger_subs, s.ledger_boxes, s.fr_lines, s.fr_line_boxes, first_month, last_month)


def subscription_lifetime(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """After how many days recurring subscriptions are cancelled, and for which reasons."""
    s = _src(spark, root)
    return cohorts.subscription_lifetime(s.subscriptions, s.sub_cancellations, as_of)


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Which products are bought in the same order, and how much more often than by chance."""
    from boxpulse.plans import baskets
    s = _src(spark, root)
    return baskets.products_bought_together(s.shop_orders, s.shop_items)


def event_arrival_delay(spark: SparkSession, root: str) -> DataFrame:
    """How many days after they happen events arrive."""
    return monitoring.event_arrival_delay(_src(spark, root))


def refresh_schedule_audit(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """When each refresh tier ran, and for how long its stored periods were overdue."""
    return monitoring.refresh_schedule_audit(_src(spark, root).refresh_runs, as_of)


# -- snapshots and refresh tiers ----------------------------------------------------------------

def snapshot_path(spark: SparkSession, root: str) -> str:
    """Where the KPI snapshot of the tables under ``root`` is kept (in the shared checkpoint folder)."""
    from boxpulse.session import path_key, work_path
    return work_path(spark, "kpi_snapshot", path_key(root))


def snapshot_sink(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                  rules: KpiRules = KpiRules()) -> DataFrame:
    """Write the KPI table into the snapshot, replacing only its (market, period) partitions."""
    return _stored_kpis(spark, root, as_of, rules).select(*kpi.KPI_COLUMNS)


def _stored_kpis(spark: SparkSession, root: str, as_of: dt.datetime, rules: KpiRules) -> DataFrame:
    from boxpulse.plans import snapshots
    path = snapshot_path(spark, root)
    rows = kpi.kpi_table(_src(spark, root), as_of, rules)
    return snapshots.write_snapshot(rows, path)


def refresh_tick(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                 rules: KpiRules = KpiRules()) -> DataFrame:
    from boxpulse.plans import snapshots
    return snapshots.refresh(_src(spark, root), as_of, "tick", snapshot_path(spark, root), rules,
                             us_ranked=stored_live_subs(spark, root, rules.profile))


def refresh_daily(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                  rules: KpiRules = KpiRules()) -> DataFrame:
    from boxpulse.plans import snapshots
    return snapshots.refresh(_src(spark, root), as_of, "daily", snapshot_path(spark, root), rules)


def refresh_monthly(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                    rules: KpiRules = KpiRules()) -> DataFrame:
    from boxpulse.plans import snapshots
    return snapshots.refresh(_src(spark, root), as_of, "monthly", snapshot_path(spark, root), rules)


def refresh_late_periods(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                         rules: KpiRules = KpiRules()) -> DataFrame:
    """Recompute yesterday and last month in the snapshot if events of theirs arrived after they were stored."""
    from boxpulse.plans import restate
    return restate.refresh_late_periods(_src(spark, root), as_of, snapshot_path(spark, root), rules)


def boot_recompute(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                   rules: KpiRules = KpiRules()) -> DataFrame:
    from boxpulse.plans import snapshots
    return snapshots.refresh(_src(spark, root), as_of, "boot", snapshot_path(spark, root), rules)


def kpi_snapshot_upsert(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Merge the KPI table at ``as_of`` into the stored KPI table by key."""
    from boxpulse.plans import snapshots
    from boxpulse.session import path_key, work_path
    path = work_path(spark, "kpi_store", path_key(root))
    return snapshots.upsert_kpi(spark, kpi.kpi_table(_src(spark, root), as_of), path)


# -- sources and data quality -------------------------------------------------------------------

def source_scan(spark: SparkSession, root: str) -> DataFrame:
    """Check the files that are new since the last scan, and count the rows of every table."""
    from boxpulse.session import path_key, work_path
    from boxpulse.sources import quality
    from boxpulse.sources.files import CheckedFiles
    return quality.source_scan(_src(spark, root), CheckedFiles(spark, work_path(spark, "checked_files", path_key(root))))


def multi_market_scan(spark: SparkSession, root: str, markets: tuple[str, ...] | None = None) -> DataFrame:
    from boxpulse.sources import markets as market_sources
    return market_sources.multi_market_scan(_src(spark, root), markets)


def validate_sources(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Count rule failures per table and rule; failing rows go to a quarantine folder by table."""
    from boxpulse.schemas import struct_of
    from boxpulse.session import path_key, work_path
    from boxpulse.sources import quality
    from boxpulse.store import VersionedTable
    result = quality.validate(_src(spark, root), as_of)
    table = VersionedTable(spark, work_path(spark, "quarantine", path_key(root)),
                           struct_of("row string, table string, rule string"), ["table", "rule"])
    with table.claimed():
        # failing rows can be many and one rule may catch most of them: no clustering, each task writes its own rows
        version = table.write(result.quarantine, replaced=lambda p: True, cluster=False)
    return result.summary(table.read(version))


def dedupe_source_rows(spark: SparkSession, root: str) -> DataFrame:
    """Write each duplicate-prone table without its exact repeats and report the copies removed."""
    from boxpulse.schemas import schema_of
    from boxpulse.session import path_key, work_path
    from boxpulse.sources import quality
    from boxpulse.store import VersionedTable
    s = _src(spark, root)
    parts = []
    for name in quality.DUPLICATE_PRONE:
        table = VersionedTable(spark, work_path(spark, "deduplicated", path_key(root), name), schema_of(name))
        with table.claimed():
            kept = table.read(table.write(quality.deduplicate(s.table(name)), replaced=lambda p: True))
        counts = (s.table(name).select(F.lit(1).alias("stored"), F.lit(0).alias("kept"))
                  .unionByName(kept.select(F.lit(0).alias("stored"), F.lit(1).alias("kept")))
                  .agg(F.sum("stored").cast("bigint").alias("rows"), F.sum("kept").cast("bigint").alias("distinct_rows")))
        parts.append(counts.select(F.lit(name).alias("table"), "rows", "distinct_rows",
                                   (F.col("rows") - F.col("distinct_rows")).alias("removed")))
    return _union(parts)


# -- streams ------------------------------------------------------------------------------------

def _stream_paths(spark: SparkSession, name: str, root: str) -> tuple[str, str]:
    from boxpulse.session import path_key, work_path
    return (work_path(spark, "stream_state", name, path_key(root)),
            work_path(spark, "stream_checkpoints", name, path_key(root)))


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Run the new-subscription day counter over all available rows and return its stored counts."""
    from boxpulse.streaming import queries
    state, checkpoint = _stream_paths(spark, "daily_counts", root)
    _drain(queries.start_daily_counts(spark, _src(spark, root).locations["subscriptions"], state, checkpoint))
    return queries.daily_counts_result(spark, state)


def stream_waitlist_joins(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    from boxpulse.streaming import queries
    state, checkpoint = _stream_paths(spark, "waitlist_joins", root)
    _drain(queries.start_waitlist_joins(spark, _src(spark, root).locations["invitations"], state, checkpoint))
    return queries.waitlist_joins_result(spark, state, as_of)


def stream_cancellations(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    from boxpulse.streaming import queries
    s = _src(spark, root)
    state, checkpoint = _stream_paths(spark, "cancellations", root)
    _drain(queries.start_cancellations(spark, s.locations["sub_cancellations"], lambda: s.reread().subscriptions, state,
                                       checkpoint))
    return queries.cancellations_result(spark, state, as_of, s.reread().subscriptions)


def stream_net_suspensions(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    from boxpulse.streaming import queries
    state, checkpoint = _stream_paths(spark, "net_suspensions", root)
    _drain(queries.start_net_suspensions(spark, _src(spark, root).locations["ledger_history"], state, checkpoint))
    return queries.net_suspensions_result(spark, state, as_of)


def stream_net_cancellations(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    from boxpulse.streaming import queries
    s = _src(spark, root)
    state, checkpoint = _stream_paths(spark, "net_cancellations", root)
    _drain(queries.start_net_cancellations(spark, s.locations["fr_history"], lambda: s.reread().fr_lines, state,
                                           checkpoint))
    return queries.net_cancellations_result(spark, state, as_of, s.reread().fr_lines)


def stream_kpi_refresh(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                       rules: KpiRules = KpiRules()) -> DataFrame:
    """Run the tick as a stream over all available source files; return the snapshot's tick rows.

    If no file is new but the snapshot stands at another ``as_of``, it is refreshed all the same.
    """
    from boxpulse.plans import snapshots
    from boxpulse.streaming import queries
    _, checkpoint = _stream_paths(spark, "kpi_refresh", root)
    path, src = snapshot_path(spark, root), _src(spark, root)
    _drain(queries.start_kpi_refresh(src, root, path, checkpoint, as_of, trigger=None, rules=rules))
    tick = snapshots.read_snapshot(spark, path).where(F.col("period").isin(*snapshots.TIERS["tick"]))
    if {r.as_of for r in tick.select("as_of").distinct().collect()} != {as_of}:
        return snapshots.refresh(src.reread(), as_of, "tick", path, rules)
    return tick.select(*kpi.KPI_COLUMNS)
