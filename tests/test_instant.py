"""KPIs of all markets at one moment: clocks, box cycles, and the jobs' cycle parameters."""

from __future__ import annotations

import datetime as dt

from boxpulse import jobs
from boxpulse.plans import kpi
from boxpulse.plans.instant import CURRENT_BOX, NEXT_BOX, cycle_rules, kpis_at, market_time
from boxpulse.rules import LedgerRules, LineRules
from boxpulse.sources import SourceSet
from tests.conftest import data_dir, rows_of
from tests.helpers import sources, ts

INSTANT = dt.datetime(2026, 12, 1, 2)


def settings(*rows):
    return [dict(zip(("change_id", "market", "path", "value", "changed_at"), r)) for r in rows]


def test_markets_keep_their_own_clocks():
    assert market_time("us", INSTANT) == ts("2026-11-30 21:00:00")
    assert market_time("fr", INSTANT) == ts("2026-12-01 03:00:00")
    assert market_time("us", dt.datetime(2026, 7, 1, 2)) == ts("2026-06-30 22:00:00")


def test_latest_setting_before_the_instant_holds(spark):
    src = sources(spark, settings_log=settings(
        (1, "es", CURRENT_BOX, "BOX-2611", ts("2026-11-01 00:01")),
        (2, "ES", CURRENT_BOX.upper(), "BOX-1226", ts("2026-12-01 00:01")),
        (3, "es", CURRENT_BOX, "box-2612", ts("2026-12-01 00:01")),
        (4, "es", CURRENT_BOX, "BOX-2701", ts("2026-12-01 03:01")),
        (5, "es", NEXT_BOX, None, ts("2026-12-01 00:01")),
        (6, "uk", "cms/other", "BOX-2612", ts("2026-11-01 00:01")), (7, None, CURRENT_BOX, "BOX-1", ts("2026-11-01"))),
        fr_box_stock=[{"lot_id": 1, "box_id": 23, "stock": 0, "shipping_status_id": 1},
                      {"lot_id": 2, "box_id": 24, "stock": 5, "shipping_status_id": 2},
                      {"lot_id": 3, "box_id": 22, "stock": 5, "shipping_status_id": 4},
                      {"lot_id": 4, "box_id": 21, "stock": None, "shipping_status_id": 1}])
    found = cycle_rules(src, INSTANT)
    assert (found["es"].ledger.current_sku, found["es"].ledger.next_sku) == ("box-2612", None)
    assert (found["uk"].ledger.current_sku, found["uk"].ledger.next_sku) == (None, None)
    assert found["fr"].lines.current_box == 24


def test_no_cycle_matches_no_box(spark):
    src = sources(spark, ledger_subs=[{"market": "es", "subscription_id": 1, "duration": -1}],
                  ledger_boxes=[{"market": "es", "subscription_id": 1, "detail_id": 1, "payment_status": "paid_at"}])
    rows = kpis_at(src, INSTANT).collect()
    assert len(rows) == 97 and {r["value"] for r in rows} == {0}


def test_rows_are_those_of_each_market_at_its_time(spark):
    src, periods = SourceSet.from_folder(spark, data_dir("sf0.001")), ("now", "this_month")
    rules = cycle_rules(src, INSTANT)
    got = kpis_at(src, INSTANT, periods).where("market in ('us', 'es') and metric <> 'orders'")
    want = []
    for market in ("us", "es"):
        want += rows_of(kpi.kpi_rows(src, market_time(market, INSTANT), rules[market], periods, (market,), (
            "live_subscribers", "new_subscriptions", "cancellations", "waitlist_joins")), kpi.KPI_COLUMNS)
    assert rows_of(got, kpi.KPI_COLUMNS) == sorted(want)


def test_cycle_parameters_choose_the_box(spark):
    root = data_dir("sf0.001")
    december = dt.date(2026, 12, 10)
    ledger, lines = LedgerRules.for_cycle(december), LineRules.for_cycle(december)
    boxes = jobs.current_cycle_boxes(spark, root, ledger.current_sku, ledger.next_sku, lines.current_box).collect()
    assert {r["box"] for r in boxes} == {"BOX-2612", "BOX-2701", "24"}
    assert rows_of(jobs.live_subs_ledger(spark, root, ledger.current_sku, ledger.next_sku)) != rows_of(
        jobs.live_subs_ledger(spark, root))
