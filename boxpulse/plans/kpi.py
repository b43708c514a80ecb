"""The long KPI table: every metric for every market, segment and period.

``kpi(market, segment, metric, period, measure, value, as_of)`` where period
is ``now`` (live counts) or one of the four reporting periods, and measure is
``total``, ``self`` or ``gift``.  Per-market parts are unions of the metric
plans; all of it is one lazy plan whose only action is the caller's sink.

Period metrics are written against a bucketing, so the same code yields the
dashboard periods (``Periods``) and daily or monthly series (``Grain``).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxpulse.functions.periods import PERIODS, Periods
from boxpulse.plans import esuk, fr, shop, us
from boxpulse.rules import LedgerRules, LineRules, ProfileRules
from boxpulse.sources import SourceSet

LONG_COLUMNS = ("market", "segment", "metric", "measure", "value")
KPI_COLUMNS = ("market", "segment", "metric", "period", "measure", "value")


@dataclass(frozen=True)
class KpiRules:
    profile: ProfileRules = field(default_factory=ProfileRules)
    ledger: LedgerRules = field(default_factory=LedgerRules)
    lines: LineRules = field(default_factory=LineRules)

    @classmethod
    def for_cycle(cls, as_of: dt.datetime) -> KpiRules:
        """Rules whose box cycles are those of ``as_of``'s month."""
        return cls(ledger=LedgerRules.for_cycle(as_of), lines=LineRules.for_cycle(as_of))


def _long(df: DataFrame, bucket: str | None, market, segment, metric: str, measure="total") -> DataFrame:
    """Shape a metric result as long KPI rows; arguments are column names or literal values."""
    def col(v, name):
        if isinstance(v, tuple):
            return F.col(v[0]).alias(name)
        return F.lit(v).alias(name)
    cols = ([F.col(bucket)] if bucket else []) + [
        col(market, "market"), col(segment, "segment"), F.lit(metric).alias("metric"),
        col(measure, "measure"), F.col("value").cast("bigint").alias("value")]
    return df.select(*cols)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# -- period metrics, per bucketing ------------------------------------------------------------

PERIOD_METRICS = ("new_subscriptions", "orders", "cancellations", "waitlist_joins")


def us_period_rows(src: SourceSet, buckets, rules: ProfileRules = ProfileRules(),
                   metrics: tuple[str, ...] = PERIOD_METRICS) -> DataFrame | None:
    b = buckets.column
    m = rules.market
    parts = []
    if "new_subscriptions" in metrics:
        parts.append(_long(us.new_subs_by_type(src.subscriptions, buckets, rules), b, m, ("segment",),
                           "new_subscriptions", ("measure",)))
    if "orders" in metrics:
        parts.append(_long(us.orders_by_store_mix(src.shop_orders, src.shop_items, buckets, rules), b, m,
                           ("segment",), "orders"))
    if "cancellations" in metrics:
        parts.append(_long(us.cancellations_by_reason(src.sub_cancellations, src.subscriptions, buckets, rules),
                           b, m, ("segment",), "cancellations"))
    if "waitlist_joins" in metrics:
        parts.append(_long(us.waitlist_joins(src.invitations, buckets, rules), b, m, ("segment",), "waitlist_joins"))
    return _union(parts) if parts else None


def esuk_period_rows(src: SourceSet, buckets, rules: LedgerRules = LedgerRules(),
                     metrics: tuple[str, ...] = PERIOD_METRICS) -> DataFrame | None:
    b = buckets.column
    seg = rules.segment
    parts = []
    if "new_subscriptions" in metrics:
        parts.append(_long(esuk.new_subs_by_giftcard(src.ledger_subs, src.giftcards, buckets, rules), b,
                           ("market",), seg, "new_subscriptions", ("measure",)))
    if "orders" in metrics:
        parts.append(_long(esuk.orders_excluding_skus(src.shop_orders, src.shop_items, buckets, rules), b,
                           ("market",), seg, "orders"))
    if "cancellations" in metrics:
        parts.append(_long(esuk.net_suspensions(src.ledger_history, buckets, rules), b, ("market",), seg,
                           "cancellations"))
    return _union(parts) if parts else None


def fr_period_rows(src: SourceSet, buckets, rules: LineRules = LineRules(),
                   metrics: tuple[str, ...] = PERIOD_METRICS) -> DataFrame | None:
    b = buckets.column
    m, seg = rules.market, rules.segment
    parts = []
    if "new_subscriptions" in metrics:
        new = (fr.new_subs_by_term(src.fr_lines, buckets, rules)
               .groupBy(b, "measure").agg(F.sum("value").alias("value")))
        parts.append(_long(new, b, m, seg, "new_subscriptions", ("measure",)))
    if "orders" in metrics:
        parts.append(_long(fr.orders_with_product(src.fr_lines, buckets, rules), b, m, seg, "orders"))
    if "cancellations" in metrics:
        parts.append(_long(fr.net_cancellations(src.fr_history, src.fr_lines, buckets), b, m, seg, "cancellations"))
    return _union(parts) if parts else None


def period_rows(src: SourceSet, buckets, rules: KpiRules = KpiRules(),
                markets: tuple[str, ...] = ("us", "es", "uk", "fr"),
                metrics: tuple[str, ...] = PERIOD_METRICS) -> DataFrame:
    """Period metrics of the chosen markets, per bucket: ``bucket, market, segment, metric, measure, value``."""
    parts = []
    ledger = [m for m in markets if m in rules.ledger.markets]
    lr = rules.ledger if tuple(ledger) == rules.ledger.markets else replace(rules.ledger, markets=tuple(ledger))
    shop_metrics = metrics
    if "orders" in metrics and "us" in markets and ledger:
        # both web-shop models: one pass over the order tables for all their markets
        orders = shop.orders_all_markets(src.shop_orders, src.shop_items, buckets, rules.profile, lr)
        parts.append(_long(orders, buckets.column, ("market",), ("segment",), "orders"))
        shop_metrics = tuple(m for m in metrics if m != "orders")
    if "us" in markets:
        parts.append(us_period_rows(src, buckets, rules.profile, shop_metrics))
    if ledger:
        parts.append(esuk_period_rows(src, buckets, lr, shop_metrics))
    if "fr" in markets:
        parts.append(fr_period_rows(src, buckets, rules.lines, metrics))
    parts = [p for p in parts if p is not None]
    if not parts:
        raise ValueError("no period metric for the chosen markets and metrics")
    return _union(parts)


# -- live counts ------------------------------------------------------------------------------

def us_live_rows(src: SourceSet, rules: ProfileRules = ProfileRules(), ranked: DataFrame | None = None) -> DataFrame:
    """US live subscribers, from their counts by segment and measure if those are ``ranked`` already."""
    ranked = us.live_subs_ranked(src.subscriptions, rules) if ranked is None else ranked
    return _long(ranked.groupBy("segment").agg(F.sum("value").alias("value")), None, rules.market, ("segment",), "live_subscribers")


def esuk_live_rows(src: SourceSet, rules: LedgerRules = LedgerRules()) -> DataFrame:
    live = (esuk.live_subs_ledger(src.ledger_subs, src.ledger_boxes, src.ledger_history, rules)
            .groupBy("market").agg(F.sum("value").alias("value")))
    return _long(live, None, ("market",), rules.segment, "live_subscribers")


def fr_live_rows(src: SourceSet, rules: LineRules = LineRules()) -> DataFrame:
    live = fr.live_subs_order_lines(src.fr_lines, src.fr_line_boxes, rules).agg(F.sum("value").alias("value"))
    return _long(live, None, rules.market, rules.segment, "live_subscribers")


def live_rows(src: SourceSet, rules: KpiRules = KpiRules(), markets: tuple[str, ...] = ("us", "es", "uk", "fr"),
              us_ranked: DataFrame | None = None) -> DataFrame:
    """Live subscribers now per market and segment: ``market, segment, metric, measure, value``."""
    parts = []
    if "us" in markets:
        parts.append(us_live_rows(src, rules.profile, us_ranked))
    ledger = [m for m in markets if m in rules.ledger.markets]
    if ledger:
        lr = rules.ledger if tuple(ledger) == rules.ledger.markets else replace(rules.ledger, markets=tuple(ledger))
        parts.append(esuk_live_rows(src, lr))
    if "fr" in markets:
        parts.append(fr_live_rows(src, rules.lines))
    return _union(parts)


# -- market jobs and the full table -----------------------------------------------------------

def _with_period(live: DataFrame, periods: DataFrame) -> DataFrame:
    return _union([live.select(F.lit("now").alias("period"), *LONG_COLUMNS), periods]).select(*KPI_COLUMNS)


def us_market_kpis(src: SourceSet, as_of: dt.datetime, rules: ProfileRules = ProfileRules()) -> DataFrame:
    """All US tiles: live, new, orders, cancellations and waitlist joins (46 rows)."""
    return _with_period(us_live_rows(src, rules), us_period_rows(src, Periods(as_of), rules))


def esuk_market_kpis(src: SourceSet, as_of: dt.datetime, rules: LedgerRules = LedgerRules()) -> DataFrame:
    """All ES and UK tiles: live, new, orders and cancellations (17 rows per market)."""
    return _with_period(esuk_live_rows(src, rules), esuk_period_rows(src, Periods(as_of), rules))


def fr_market_kpis(src: SourceSet, as_of: dt.datetime, rules: LineRules = LineRules()) -> DataFrame:
    """All FR tiles: live, new, orders and cancellations (17 rows)."""
    return _with_period(fr_live_rows(src, rules), fr_period_rows(src, Periods(as_of), rules))


def kpi_rows(src: SourceSet, as_of: dt.datetime, rules: KpiRules = KpiRules(),
             periods: tuple[str, ...] | None = None, markets: tuple[str, ...] = ("us", "es", "uk", "fr"),
             metrics: tuple[str, ...] | None = None, us_ranked: DataFrame | None = None) -> DataFrame:
    """KPI rows without the as_of column, for the chosen periods (``now`` = live counts), markets and metrics.

    ``us_ranked`` are the counts of ``us.live_subs_ranked``, if they are known already.
    """
    wanted = set(periods or ("now",) + PERIODS)
    labels = tuple(p for p in PERIODS if p in wanted)
    metrics = tuple(metrics or ("live_subscribers",) + PERIOD_METRICS)
    parts = []
    if "now" in wanted and "live_subscribers" in metrics:
        parts.append(live_rows(src, rules, markets, us_ranked).select(F.lit("now").alias("period"), *LONG_COLUMNS))
    period_metrics = tuple(m for m in metrics if m in PERIOD_METRICS)
    if labels and period_metrics:
        parts.append(period_rows(src, Periods(as_of, labels=labels), rules, markets, period_metrics))
    if not parts:
        raise ValueError("nothing to compute for the chosen periods, markets and metrics")
    return _union(parts).select(*KPI_COLUMNS)


def kpi_table(src: SourceSet, as_of: dt.datetime, rules: KpiRules = KpiRules()) -> DataFrame:
    """The flagship: 97 rows, every dashboard value at one ``as_of``, never NULL."""
    return kpi_rows(src, as_of, rules).withColumn("as_of", F.lit(as_of).cast("timestamp_ntz"))
