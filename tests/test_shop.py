"""One pass over the order tables gives the same values as the per-model order plans."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from boxpulse.functions.periods import Grain, Periods
from boxpulse.plans import esuk, shop, us
from boxpulse.sources import SourceSet
from tests.conftest import data_dir, rows_of
from tests.helpers import AS_OF, sources, ts


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("buckets", [Periods(AS_OF), Grain("day", dt.date(2026, 10, 1), dt.date(2027, 1, 10)),
                                     Grain("month", dt.date(2025, 1, 1), dt.date(2027, 1, 1))])
def test_all_markets_in_one_pass_equal_the_model_plans(spark, scale, buckets):
    src = SourceSet.from_folder(spark, data_dir(scale))
    b = buckets.column
    together = shop.orders_all_markets(src.shop_orders, src.shop_items, buckets)
    us_part = us.orders_by_store_mix(src.shop_orders, src.shop_items, buckets).select(
        b, F.lit("us").alias("market"), "segment", "value")
    esuk_part = esuk.orders_excluding_skus(src.shop_orders, src.shop_items, buckets).select(
        b, "market", F.lit("women").alias("segment"), "value")
    cols = [b, "market", "segment", "value"]
    assert rows_of(together, cols) == rows_of(us_part.unionByName(esuk_part), cols)


@pytest.mark.parametrize("prune", [True, False])
def test_order_id_ranges_keep_every_joining_line(spark, prune):
    src = SourceSet.from_folder(spark, data_dir("odd"))
    grain = Grain("day", dt.date(2026, 12, 20), dt.date(2027, 1, 10))
    pruned = shop.orders_all_markets(src.shop_orders, src.shop_items, grain, prune_lines=prune)
    full = shop.orders_all_markets(src.shop_orders, src.shop_items, grain, prune_lines=False)
    assert rows_of(pruned) == rows_of(full)


def test_order_id_ranges_reach_the_scan(spark):
    src = SourceSet.from_folder(spark, data_dir("sf0.001"))
    df = shop.orders_all_markets(src.shop_orders, src.shop_items, Periods(AS_OF))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "shop_items" in line and "PushedFilters" in line]
    assert scan and "GreaterThanOrEqual(order_id" in scan[0]


def test_a_market_without_orders_in_the_periods_keeps_its_zero_rows(spark):
    orders = [
        {"order_id": 5, "market": "us", "status": "complete", "created_at": ts("2027-01-09 12:00:00")},
        {"order_id": 5, "market": "us", "status": "complete", "created_at": ts("2027-01-09 12:00:00")},
        # an ES order long before the periods, and a UK order with a status that does not count
        {"order_id": 5, "market": "es", "status": "complete", "created_at": ts("2025-03-01 12:00:00")},
        {"order_id": 9, "market": "uk", "status": "canceled", "created_at": ts("2027-01-09 12:00:00")},
    ]
    items = [
        {"item_id": 1, "market": "us", "order_id": 5, "store_id": 1, "product_type": "SIMPLE", "price": 10,
         "sku": "SKU-1"},
        {"item_id": 2, "market": "us", "order_id": 5, "store_id": None, "product_type": "simple", "price": 10,
         "sku": "SKU-2"},
        {"item_id": 1, "market": "es", "order_id": 5, "store_id": None, "product_type": None, "price": None,
         "sku": "SKU-3"},
        {"item_id": 1, "market": "uk", "order_id": 9, "store_id": None, "product_type": None, "price": None,
         "sku": "SKU-4"},
    ]
    src = sources(spark, shop_orders=orders, shop_items=items)
    out = shop.orders_all_markets(src.shop_orders, src.shop_items, Periods(AS_OF))
    got = {(r["period"], r["market"], r["segment"]): r["value"] for r in out.collect()}
    assert len(got) == 4 * 5
    assert got[("yesterday", "us", "women")] == 1 and got[("this_month", "us", "women")] == 1
    assert sum(got.values()) == 2
