"""US profile-model metrics on hand-built rows."""

from __future__ import annotations

from boxpulse.functions.periods import Periods
from boxpulse.plans import us
from tests.helpers import AS_OF, as_dict, table, ts

P = Periods(AS_OF)


def sub(i, profile=1, t=3, status=1, boxes=0, billing=None, gift=None, vertical=1, active=1, created=None):
    return {"id": i, "profile_id": profile, "vertical_id": vertical, "subscription_type": t, "status": status,
            "is_active": active, "boxes_remaining": boxes, "billing_status": billing, "gift_status": gift,
            "created_at": created}


def ranked(spark, rows):
    df = table(spark, "subscriptions", rows)
    return (as_dict(us.live_subs_ranked(df), ["segment", "measure"]),
            as_dict(us.live_subs_one_per_profile(df), ["segment", "measure"]))


def test_live_recurring_and_gift_both_count_unless_one_per_profile(spark):
    r, one = ranked(spark, [sub(1, t=3, billing=1), sub(2, t=4, gift=2)])
    assert r[("women", "self")] == 1 and r[("women", "gift")] == 1
    assert one[("women", "self")] == 1 and one[("women", "gift")] == 0


def test_dead_top_row_hides_live_sibling(spark):
    r, one = ranked(spark, [sub(1, t=3, status=0, boxes=0, billing=1), sub(2, t=3, status=1, boxes=5, billing=1)])
    assert r[("women", "self")] == 0
    assert one[("women", "self")] == 1


def test_other_type_needs_to_top_all_candidates(spark):
    r, one = ranked(spark, [sub(1, t=1, status=1), sub(2, t=3, status=0, billing=1)])
    assert r[("women", "self")] == 0
    assert one[("women", "self")] == 1


def test_null_status_passes_and_unranked_type_never_counts(spark):
    r, _ = ranked(spark, [sub(1, profile=1, t=3, status=None, billing=1), sub(2, profile=2, t=2, status=1)])
    assert r[("women", "self")] == 1 and sum(r.values()) == 1


def test_unknown_boxes_rank_first(spark):
    df = table(spark, "subscriptions", [sub(5, t=4, gift=5, boxes=1), sub(9, t=4, gift=2, boxes=None)])
    top = us.top_subscription_per_profile(df).collect()
    assert [(r["subscription_id"], r["candidates"]) for r in top] == [(9, 2)]


def test_subtype_status_on_other_type_is_ignored(spark):
    # a gift row carrying a billing status must not enter the recurring pool
    r, _ = ranked(spark, [sub(1, t=4, billing=1, gift=None)])
    assert sum(r.values()) == 0


def test_men_segment_and_empty_result_zero_filled(spark):
    r, _ = ranked(spark, [sub(1, t=3, billing=1, vertical=2), sub(2, profile=None, t=3, billing=1)])
    assert r == {("women", "self"): 0, ("women", "gift"): 0, ("men", "self"): 1, ("men", "gift"): 0}


def test_new_subscriptions_gift_type_switch(spark):
    df = table(spark, "subscriptions", [sub(1, t=3, created=ts("2027-01-10 06:00:00")),
                                         sub(2, t=3, active=0, created=ts("2027-01-10 06:00:00"))])
    default = as_dict(us.new_subs_by_type(df, P), ["period", "segment", "measure"])
    swapped = as_dict(us.new_subs_by_type(df, P, gift_type=3), ["period", "segment", "measure"])
    assert default[("today", "women", "self")] == 1 and default[("today", "women", "gift")] == 0
    assert swapped[("today", "women", "gift")] == 1


def item(i, o, store, price=5, ptype="simple", market="us", sku="SKU-1"):
    return {"item_id": i, "market": market, "order_id": o, "store_id": store, "product_type": ptype,
            "price": price, "sku": sku}


def test_store_mix_signatures(spark):
    t = ts("2027-01-10 12:00:00")
    orders = table(spark, "shop_orders", [
        {"order_id": o, "market": "us", "status": s, "created_at": t}
        for o, s in [(1, "COMPLETE"), (2, "processing"), (3, "complete"), (4, "canceled")]]
        + [{"order_id": 1, "market": "us", "status": "COMPLETE", "created_at": t}])  # a repeated order row
    items = table(spark, "shop_items", [
        item(1, 1, 4), item(2, 1, 1), item(3, 1, 1),
        item(4, 2, 1), item(5, 2, 4, price=0),
        item(6, 3, 2), item(7, 3, 10),
        item(8, 4, 1)])
    got = as_dict(us.orders_by_store_mix(orders, items, P), ["period", "segment"])
    assert got[("today", "mixed")] == 1 and got[("today", "women")] == 1 and got[("today", "men")] == 0
    sig = {r["order_id"]: r["signature"] for r in us.order_store_signature(orders, items).collect()}
    assert sig == {1: "1,4", 2: "1", 3: "2,10"}


def test_cancellations_distinct_and_reason_filter(spark):
    subs = table(spark, "subscriptions", [sub(1), sub(2), sub(3)])
    t = ts("2027-01-10 08:00:00")
    canc = table(spark, "sub_cancellations", [
        {"cancellation_id": 1, "subscription_id": 1, "reason": 201, "created_at": t},
        {"cancellation_id": 2, "subscription_id": 1, "reason": 202, "created_at": t},
        {"cancellation_id": 3, "subscription_id": 2, "reason": 209, "created_at": t},
        {"cancellation_id": 4, "subscription_id": 3, "reason": None, "created_at": t},
        {"cancellation_id": 5, "subscription_id": 99, "reason": 201, "created_at": t}])
    got = as_dict(us.cancellations_by_reason(canc, subs, P), ["period", "segment"])
    assert got[("today", "women")] == 1 and got[("this_month", "women")] == 1


def test_waitlist_emails_ignore_case_only(spark):
    t = ts("2027-01-10 08:00:00")
    # made-up addresses for the test
    inv = table(spark, "invitations", [
        {"invitation_id": 1, "email": "A@example.com", "waitlist_id": 11, "created_at": t},
        {"invitation_id": 2, "email": "a@example.com", "waitlist_id": 11, "created_at": t},
        {"invitation_id": 3, "email": None, "waitlist_id": 11, "created_at": t},
        {"invitation_id": 4, "email": " a@example.com", "waitlist_id": 11, "created_at": t},
        {"invitation_id": 5, "email": "b@example.com", "waitlist_id": 20, "created_at": t}])
    got = as_dict(us.waitlist_joins(inv, P), ["period", "segment"])
    assert got[("today", "women")] == 2 and got[("today", "men")] == 0
