"""Web-shop orders of every market in one pass over the order tables.

The US store-mix tiles and the ES and UK product-order tiles are both "orders
per bucket that hold a qualifying line", over the same two tables; only the
line rule, the status rule and the reporting-day shift differ by market.
Computing them apart scans and shuffles the order lines - the largest table -
once per model.  Here each row carries its own market's rules: one scan of
each table, one join on ``(market, order_id)``, one per-order aggregate and
one zero-filled tally give every market's values.  For the dashboard periods
the line scan is also cut to the order-id range of each market's orders in
the periods, which lets an append-only line table skip old row groups.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxpulse.functions.periods import Periods
from boxpulse.operators import key_spine, tally
from boxpulse.plans import esuk, us
from boxpulse.rules import LedgerRules, ProfileRules


def _tags(buckets, ts: str, profile: ProfileRules) -> Column:
    """The buckets holding ``ts``, on the US shifted day for US rows and the plain day for the others."""
    return (F.when(F.col("market") == F.lit(profile.market), buckets.tags(ts, profile.offset_hours))
            .otherwise(buckets.tags(ts, 0)))


def order_id_ranges(heads: DataFrame) -> Column:
    """Lines that can join one of ``heads``: per market, order ids between the smallest and largest head.

    Exact for any data (a joining line carries one of those ids).  The range
    is a literal predicate, so it reaches the Parquet scan and skips row
    groups of an append-only line table whose orders all lie outside the
    period; one small aggregate (a row per market) reaches the driver.
    """
    ranges = [(F.col("market") == F.lit(r["market"])) & F.col("order_id").between(r["lo"], r["hi"])
              for r in heads.groupBy("market").agg(F.min("order_id").alias("lo"), F.max("order_id").alias("hi"))
              .collect() if r["lo"] is not None]
    return reduce(Column.__or__, ranges) if ranges else F.lit(False)


def orders_all_markets(shop_orders: DataFrame, shop_items: DataFrame, buckets,
                       profile: ProfileRules = ProfileRules(), ledger: LedgerRules = LedgerRules(),
                       prune_lines: bool | None = None) -> DataFrame:
    """``bucket, market, segment, value``: US orders by store mix and ES/UK orders with a product, per bucket.

    Equal to ``us.orders_by_store_mix`` and ``esuk.orders_excluding_skus``
    side by side.  A line qualifies under its own market's rule only, so every
    joined line of a US order is a store-mix line and every joined line of an
    ES or UK order is a product line; an order appears when it has one.
    """
    is_us = F.col("market") == F.lit(profile.market)
    within = (is_us & buckets.within("created_at", profile.offset_hours)) | (~is_us & buckets.within("created_at"))
    heads = (shop_orders.where((us.us_order_head(profile) | esuk.order_head(ledger)) & within)
             .select("market", "order_id", "created_at"))
    lines = shop_items.where(us.us_item(profile) | esuk.product_item(ledger))
    if prune_lines if prune_lines is not None else isinstance(buckets, Periods):
        lines = lines.where(order_id_ranges(heads))
    lines = lines.select("market", "order_id", "store_id")
    per_order = (heads.join(lines, ["market", "order_id"])
                 .groupBy("market", "order_id")
                 .agg(F.max("created_at").alias("created_at"), *us.store_flags(profile)))
    segment = F.when(F.col("market") == F.lit(profile.market), us.store_mix_segment(profile)) \
        .otherwise(F.lit(ledger.segment))
    rows = (per_order.select("market", "created_at", segment.alias("segment"))
            .where(F.col("segment").isNotNull())
            .withColumn(buckets.column, F.explode(_tags(buckets, "created_at", profile))))
    combos = ([{"market": profile.market, "segment": s} for s in dict.fromkeys(profile.stores.values())]
              + [{"market": m, "segment": ledger.segment} for m in ledger.markets])
    spine = key_spine(rows.sparkSession, buckets=buckets, combos=combos)
    return tally(rows, [buckets.column, "market", "segment"], spine)
