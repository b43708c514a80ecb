"""Order tables stored side by side join without a shuffle, with the same results."""

from __future__ import annotations

import os
import tempfile

import pytest

from boxpulse.functions.periods import Periods
from boxpulse.plans import shop
from boxpulse.sources import SourceSet
from boxpulse.sources.layout import ORDER_TABLES, OrderLayout
from tests.conftest import data_dir, rows_of
from tests.helpers import AS_OF


@pytest.fixture
def without_broadcasts(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def shuffles_of_orders(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return sum("hashpartitioning(market" in line and "order_id" in line for line in plan.splitlines())


def test_orders_meet_their_lines_without_a_shuffle(spark, without_broadcasts):
    source = SourceSet.from_folder(spark, data_dir("sf0.01"))
    folder = tempfile.mkdtemp(prefix="layout-", dir=spark.conf.get("spark.checkpoint.dir", None))
    layout = OrderLayout(spark, os.path.join(folder, "orders"), buckets=4)
    for _ in range(2):  # nothing is new the second time
        for name in ORDER_TABLES:
            query = layout.follow(source, name, os.path.join(folder, f"checkpoint-{name}"))
            query.awaitTermination()
            assert query.exception() is None
    plain, side_by_side = (shop.orders_all_markets(s.shop_orders, s.shop_items, Periods(AS_OF))
                           for s in (source, layout.sources(source)))
    assert rows_of(side_by_side) == rows_of(plain)
    assert shuffles_of_orders(plain) == 2 and shuffles_of_orders(side_by_side) == 0
    layout.add("shop_orders", source.shop_orders)  # a batch that runs again
    again = layout.sources(source)
    assert rows_of(shop.orders_all_markets(again.shop_orders, again.shop_items, Periods(AS_OF))) == rows_of(plain)
