"""ES/UK ledger and FR order-line metrics on hand-built rows."""

from __future__ import annotations

from boxpulse.functions.periods import Periods
from boxpulse.plans import esuk, fr
from tests.helpers import AS_OF, as_dict, table, ts

P = Periods(AS_OF)


def lsub(i, duration, profile=None, market="uk", order=None, created=None):
    return {"subscription_id": i, "market": market, "order_id": order, "duration": duration, "profile_id": profile,
            "created_at": created}


def box(i, sub_id, sku, pay, ship, market="uk"):
    return {"detail_id": i, "market": market, "subscription_id": sub_id, "box_sku": sku, "payment_status": pay,
            "shipping_status": ship}


def hist(i, profile, action, when, market="uk"):
    return {"history_id": i, "market": market, "profile_id": profile, "action": action, "created_at": ts(when)}


def states(spark, subs, boxes, history=()):
    df = esuk.live_cohort(table(spark, "ledger_subs", subs), table(spark, "ledger_boxes", boxes),
                          table(spark, "ledger_history", list(history)))
    return {r["subscription_id"]: r["state"] for r in df.collect()}


def test_recurring_settled_for_both_cycles_is_current_once(spark):
    got = states(spark, [lsub(1, -1)], [box(1, 1, "box-2701", "PAID_AT", "pending"),
                                        box(2, 1, "BOX-2702", "paid_at_time_of_order", None)])
    assert got == {1: "current"}


def test_suspension_balance_decides_recurring(spark):
    subs = [lsub(1, -1, profile=10), lsub(2, -1, profile=20), lsub(3, -1, profile=30)]
    boxes = [box(i, i, "BOX-2701", "paid_at", None) for i in (1, 2, 3)]
    history = [hist(1, 20, "SUSPEND", "2026-05-01 10:00:00"),
               hist(2, 30, "suspend", "2026-05-01 10:00:00"), hist(3, 30, "REACTIVATE", "2026-06-01 10:00:00"),
               hist(3, 30, "REACTIVATE", "2026-06-01 10:00:00")]  # an exact repeated row counts once
    assert states(spark, subs, boxes, history) == {1: "current", 3: "current"}


def test_paid_late_is_paid_but_not_settled(spark):
    got = states(spark, [lsub(1, -1), lsub(2, 3)],
                 [box(1, 1, "BOX-2701", "paid_late", None), box(2, 2, "BOX-2612", "paid_late", "shipped")])
    assert got == {2: "in_progress"}


def test_unshipped_fixed_terms(spark):
    got = states(spark, [lsub(1, 3), lsub(2, 3), lsub(3, 3)],
                 [box(1, 1, "BOX-2612", "paid_at", "pending"), box(2, 1, "BOX-2701", "paid_at", "pending"),
                  box(3, 2, "BOX-2612", "paid_at", "pending"), box(4, 2, "BOX-2701", "paid_at", "pending"),
                  box(5, 2, "BOX-2702", "paid_at", "pending"),
                  box(6, 3, "BOX-2612", "paid_at", "pending"), box(7, 3, "BOX-2701", "unpaid", "shipped")])
    assert got == {1: "not_started"}


def test_gift_cards_fan_out_unless_deduplicated(spark):
    subs = table(spark, "ledger_subs", [lsub(1, 3, order=7, created=ts("2027-01-10 09:00:00")),
                                        lsub(2, 3, order=None, created=ts("2027-01-10 09:00:00"))])
    cards = table(spark, "giftcards", [{"giftcard_id": 1, "market": "uk", "order_id": 7},
                                       {"giftcard_id": 2, "market": "uk", "order_id": 7},
                                       {"giftcard_id": 2, "market": "uk", "order_id": 7},
                                       {"giftcard_id": 3, "market": "uk", "order_id": None}])
    fan = as_dict(esuk.new_subs_by_giftcard(subs, cards, P), ["period", "market", "measure"])
    once = as_dict(esuk.new_subs_by_giftcard(subs, cards, P, dedupe=True), ["period", "market", "measure"])
    assert fan[("today", "uk", "gift")] == 2 and fan[("today", "uk", "self")] == 1
    assert once[("today", "uk", "gift")] == 1 and once[("today", "uk", "self")] == 1
    audit = esuk.giftcard_fanout_audit(subs, cards).collect()
    assert [(r["order_id"], r["cards"], r["extra"]) for r in audit] == [(7, 2, 1)]


def test_own_market_box_and_giftcard_skus_do_not_count(spark):
    t = ts("2027-01-10 09:00:00")
    orders = table(spark, "shop_orders", [{"order_id": o, "market": "uk", "status": "Complete", "created_at": t}
                                          for o in (1, 2, 3)])
    items = table(spark, "shop_items", [
        {"item_id": 1, "market": "uk", "order_id": 1, "sku": "uk-jbx-2701"},
        {"item_id": 2, "market": "uk", "order_id": 1, "sku": "GIFTCARD-25"},
        {"item_id": 3, "market": "uk", "order_id": 2, "sku": "ES-JBX-2701"},
        {"item_id": 4, "market": "uk", "order_id": 3, "sku": None}])
    got = as_dict(esuk.orders_excluding_skus(orders, items, P), ["period", "market"])
    assert got[("today", "uk")] == 1 and got[("today", "es")] == 0


def test_net_suspensions_do_not_add_across_days(spark):
    history = table(spark, "ledger_history", [hist(1, 5, "SUSPEND", "2027-01-09 10:00:00"),
                                              hist(2, 5, "reactivate", "2027-01-10 10:00:00"),
                                              hist(3, None, "suspend", "2027-01-10 11:00:00"),
                                              hist(4, None, "suspend", "2027-01-10 11:30:00"),
                                              hist(5, None, "reactivate", "2027-01-10 11:45:00")])
    got = as_dict(esuk.net_suspensions(history, P), ["period", "market"])
    assert got[("yesterday", "uk")] == 1
    assert got[("today", "uk")] == 1  # the NULL profiles form one entity: -1 -1 +1
    assert got[("this_month", "uk")] == 1


def line(i, order, q, typ="SUB", active="YES", status=1, user=2, gift=0, when="2027-01-10 09:00:00"):
    return {"line_id": i, "order_id": order, "user_id": user, "order_status_id": status, "ordered_at": ts(when),
            "type": typ, "quantity": q, "sub_active": active, "gift_card_id": gift}


def lbox(i, line_id, box_id, ship, pay):
    return {"id": i, "line_id": line_id, "box_id": box_id, "shipping_status_id": ship, "payment_status_id": pay}


def test_line_states(spark):
    lines = table(spark, "fr_lines", [line(1, 1, -1), line(2, 2, -1), line(3, 3, -1, active="yes"),
                                      line(4, 4, 3, active="NO"), line(5, 5, 3, status=2)])
    boxes = table(spark, "fr_line_boxes", [lbox(1, 1, 25, 1, 7), lbox(2, 2, 25, 1, None), lbox(3, 3, 25, 1, 1),
                                           lbox(4, 4, 24, 4, 1), lbox(5, 5, 24, 4, 1)])
    got = {r["line_id"]: r["state"] for r in fr.live_cohort(lines, boxes).collect()}
    assert got == {3: "current", 4: "in_progress"}


def test_new_lines_drop_odd_terms_recurring_gifts_test_user_and_unknown_cards(spark):
    lines = table(spark, "fr_lines", [line(1, 1, 2), line(2, 2, -1, gift=9), line(3, 3, 3, user=1),
                                      line(4, 4, 3, gift=None), line(5, 5, 3, typ="sub"), line(6, 6, 6, gift=4)])
    got = as_dict(fr.new_subs_by_term(lines, P), ["period", "measure", "quantity"])
    assert got[("today", "self", 3)] == 1 and got[("today", "gift", 6)] == 1
    assert sum(v for (p, _, _), v in got.items() if p == "today") == 2


def test_product_orders_count_once_with_test_user(spark):
    lines = table(spark, "fr_lines", [line(1, 1, 1, typ="PROD", user=1), line(2, 1, 1, typ="prod", user=1)])
    assert as_dict(fr.orders_with_product(lines, P), ["period"])["today"] == 1


def test_order_history_nets_across_lines(spark):
    lines = table(spark, "fr_lines", [line(1, 1, -1), line(2, 1, -1), line(3, 2, -1)])
    history = table(spark, "fr_history", [
        {"id": 1, "line_id": 1, "action": -1, "created_at": ts("2027-01-10 08:00:00")},
        {"id": 2, "line_id": 2, "action": 1, "created_at": ts("2027-01-10 09:00:00")},
        {"id": 3, "line_id": 3, "action": -1, "created_at": ts("2027-01-10 09:00:00")},
        {"id": 4, "line_id": 99, "action": -1, "created_at": ts("2027-01-10 09:00:00")},
        {"id": 5, "line_id": 3, "action": None, "created_at": ts("2027-01-10 09:00:00")}])
    assert as_dict(fr.net_cancellations(history, lines, P), ["period"])["today"] == 1
