"""Rows set aside by the source checks."""

from __future__ import annotations

import json
from collections import Counter

from boxpulse.sources import SourceSet
from boxpulse.sources.quality import validate
from tests.helpers import AS_OF, table, ts

DAY = ts("2027-01-01")


def test_each_broken_rule_sets_the_row_aside(spark):
    subscription = {"profile_id": 1, "vertical_id": 1, "subscription_type": 3, "status": 1, "created_at": DAY}
    invitation = {"email": "made-up@example.com", "waitlist_id": 11, "created_at": DAY}
    src = SourceSet.from_frames(spark, {
        "subscriptions": table(spark, "subscriptions", [
            {"id": 1, **subscription}, {"id": 2, **subscription, "subscription_type": None, "status": 9},
            {"id": 3, **subscription}, {"id": 3, **subscription, "created_at": ts("2027-03-01")},
            {**subscription, "profile_id": None, "vertical_id": None, "created_at": None}]),
        "sub_cancellations": table(spark, "sub_cancellations", [
            {"cancellation_id": 1, "subscription_id": 1, "reason": 201, "created_at": DAY},
            {"cancellation_id": 2, "subscription_id": 7, "reason": 300, "created_at": DAY},
            {"cancellation_id": 3, "subscription_id": None, "reason": None, "created_at": DAY}]),
        "invitations": table(spark, "invitations", [{"invitation_id": 1, **invitation}] * 3 + [
            {"invitation_id": 2, **invitation, "email": " A@example.com", "waitlist_id": None}])})
    found = validate(src, AS_OF, ["subscriptions", "sub_cancellations", "invitations"])
    key = {"subscriptions": "id", "sub_cancellations": "cancellation_id", "invitations": "invitation_id"}
    rows = [(r["rule"], json.loads(r["row"]).get(key[r["table"]])) for r in found.quarantine.collect()]
    assert Counter(rows) == Counter([
        ("unknown_subscription_type", 2), ("unknown_status", 2), ("repeated_key", 3), ("repeated_key", 3), ("future_time", 3),
        ("missing_key", None), ("missing_profile", None), ("unknown_vertical", None), ("missing_time", None),
        ("reason_out_of_range", 2), ("unknown_subscriptions", 2), ("missing_reason", 3),
        ("repeated_row", 1), ("repeated_row", 1), ("email_not_normalised", 2), ("unknown_waitlist", 2)])
    summary = {(r["table"], r["rule"]): r["failed"] for r in found.summary().collect()}
    assert summary["invitations", "repeated_row"] == 2 and summary["invitations", "missing_email"] == 0
    assert sum(summary.values()) == len(rows)


def _shuffled(node, column: str) -> int:
    """Rows that the exchanges at and below ``node`` of an executed plan wrote with ``column``."""
    metrics, names = node.metrics(), [node.output().apply(i).name() for i in range(node.output().size())]
    own = metrics.apply("shuffleRecordsWritten").value() if metrics.contains("shuffleRecordsWritten") and column in names else 0
    return own + sum(_shuffled(node.children().apply(i), column) for i in range(node.children().size()))


def test_only_rows_that_fail_are_shuffled_whole(spark):
    item = {"market": "es", "store_id": 1, "product_type": "simple", "price": 1, "sku": "SKU-1"}
    src = SourceSet.from_frames(spark, {
        "shop_orders": table(spark, "shop_orders", [
            {"order_id": i, "market": "es", "status": "complete", "created_at": DAY} for i in range(500)]),
        "shop_items": table(spark, "shop_items", [{"item_id": i, "order_id": i // 4, **item} for i in range(2000)] + [
            {"item_id": 7, "order_id": 3, **item}, {"item_id": 7, "order_id": None, **item},
            {"item_id": None, "order_id": 900, **item}, {"item_id": 3000, "order_id": 901, **item},
            {"item_id": 3001, "order_id": 901, **item}, {"item_id": 3002, "order_id": 1, **item, "market": "uk"}])})
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = validate(src, AS_OF, ["shop_items"]).quarantine
        rows = Counter((r["rule"], json.loads(r["row"]).get("item_id")) for r in found.collect())
        shuffled = _shuffled(found._jdf.queryExecution().executedPlan(), "sku")
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert rows == Counter({("repeated_key", 7): 3, ("missing_key", None): 1, ("unknown_shop_orders", None): 1,
                            ("unknown_shop_orders", 3000): 1, ("unknown_shop_orders", 3001): 1,
                            ("unknown_shop_orders", 3002): 1})
    assert shuffled < 20
