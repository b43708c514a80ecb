"""The KPIs of all markets at one moment, each on its own clock and with the box cycle its shop has set."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import reduce
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxpulse.functions.periods import PERIODS
from boxpulse.plans.kpi import KpiRules, kpi_rows
from boxpulse.sources import SourceSet

CLOCKS = {"us": "America/New_York", "es": "Europe/Paris", "uk": "Europe/Paris", "fr": "Europe/Paris"}
CURRENT_BOX, NEXT_BOX = "cms/box/current_sku", "sales/box/next_debit_sku"


def market_time(market: str, instant: dt.datetime) -> dt.datetime:
    """The wall-clock time of a market at ``instant``, a UTC time without zone."""
    return instant.replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo(CLOCKS[market])).replace(tzinfo=None)


def cycle_rules(src: SourceSet, instant: dt.datetime, rules: KpiRules = KpiRules()) -> dict[str, KpiRules]:
    """The rules of each market with the box cycle that its shop has set at ``instant``.

    The ledger shops log their settings, of which the latest holds; the order-line shop sells the earliest box that is in
    stock and not sent yet.  Only these few values come to the driver.  A cycle that is not set matches no box.
    """
    change = F.struct("changed_at", "change_id")
    asked = [(F.lower("market") == m) & (F.col("changed_at") <= F.lit(market_time(m, instant))) for m in rules.ledger.markets]
    settings = (src.settings_log.where(reduce(lambda a, b: a | b, asked))
                .groupBy(F.lower("market").alias("market"), F.lower("path").alias("path"))
                .agg(F.max_by("value", change).alias("value")).where(F.col("path").isin(CURRENT_BOX, NEXT_BOX)))
    stored = {(row["market"], row["path"]): row["value"] for row in settings.collect()}
    box = src.fr_box_stock.where((F.col("stock") > 0) & (F.col("shipping_status_id") <= max(rules.lines.unsent_statuses))) \
        .agg(F.min("box_id")).first()[0]
    found = {m: replace(rules, ledger=replace(rules.ledger, current_sku=stored.get((m, CURRENT_BOX)),
                                              next_sku=stored.get((m, NEXT_BOX)))) for m in rules.ledger.markets}
    return {rules.profile.market: rules, **found, rules.lines.market: replace(rules, lines=replace(
        rules.lines, current_box=box))}


def kpis_at(src: SourceSet, instant: dt.datetime, periods: tuple[str, ...] = ("now", *PERIODS),
            rules: KpiRules = KpiRules()) -> DataFrame:
    """The KPI table's rows for ``periods`` at ``instant``, a UTC time, with each market's own ``as_of``.

    Markets that share a clock share the plan of their period metrics; only live counts depend on the box cycle.
    """
    clocks, parts = {}, []
    for market in CLOCKS:
        clocks.setdefault(market_time(market, instant), []).append(market)

    def add(as_of: dt.datetime, rules: KpiRules, periods: tuple[str, ...], markets: tuple[str, ...]) -> None:
        parts.append(kpi_rows(src, as_of, rules, periods, markets).withColumn("as_of", F.lit(as_of).cast("timestamp_ntz")))
    for as_of, markets in clocks.items():
        if closed := tuple(p for p in periods if p != "now"):
            add(as_of, rules, closed, tuple(markets))
    if "now" in periods:
        for market, own in cycle_rules(src, instant, rules).items():
            add(market_time(market, instant), own, ("now",), (market,))
    return reduce(DataFrame.unionByName, parts)
