"""What the tiles showed after each refresh equals the KPI table over the events that had arrived."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from boxpulse.plans import kpi
from boxpulse.plans.monitoring import LOGGED_EVENTS
from boxpulse.plans.replay import dashboard_replay
from boxpulse.schemas import TIME_COLUMNS
from boxpulse.sources import SourceSet
from tests.conftest import data_dir, rows_of
from tests.helpers import sources, ts


def run(run_id, market, tier, as_of, status="done"):
    return {"run_id": run_id, "snapshot_id": 1, "market": market, "tier": tier, "as_of": ts(as_of), "status": status}


def arrived_by(src: SourceSet, as_of) -> SourceSet:
    """The sources without the events that arrived after ``as_of``."""
    for table, (key, logged) in LOGGED_EVENTS.items():
        time, offset = TIME_COLUMNS[table]
        log = src.event_arrivals.where(f"{logged} is not null").groupBy(F.col(logged).alias(key)).agg(
            F.min("arrived_at").alias("arrived"))
        seen = F.coalesce("arrived", time) - F.expr(f"INTERVAL {offset} HOURS") <= F.lit(as_of)
        src = src.with_table(table, src.table(table).join(log, key, "left").where(seen).drop("arrived"))
    return src


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_equals_the_kpi_table_over_arrived_events(spark, scale):
    src = SourceSet.from_folder(spark, data_dir(scale))
    got = dashboard_replay(src).cache()
    assert got.groupBy("market", "segment", "metric", "period", "as_of").count().where("count > 1").isEmpty()
    changed = got.where("shown <> final").groupBy("market", "as_of", "period").count().orderBy("as_of", "market", "period")
    moments = changed.collect()
    for market, as_of, period, _ in moments[::max(1, len(moments) // 8)]:
        def tiles(of: SourceSet) -> list:
            rows = kpi.kpi_rows(of, as_of, periods=(period,), markets=(market,), metrics=(
                ("cancellations", "waitlist_joins") if market == "us" else ("cancellations",)))
            return rows_of(rows, ["segment", "metric", "value"])
        there = got.where((F.col("market") == market) & (F.col("as_of") == F.lit(as_of)) & (F.col("period") == period))
        assert rows_of(there.withColumnRenamed("final", "value"), ["segment", "metric", "value"]) == tiles(src)
        assert rows_of(there.withColumnRenamed("shown", "value"), ["segment", "metric", "value"]) == tiles(
            arrived_by(src, as_of))


def test_balances_follow_the_order_of_arrival(spark):
    events = [(1, "SUSPEND", "2027-01-05 10:00"), (2, "reactivate", "2027-01-05 11:00")]
    src = sources(
        spark, ledger_history=[{"history_id": i, "market": "es", "profile_id": 7, "action": a, "created_at": ts(t)}
                               for i, a, t in events],
        event_arrivals=[{"arrival_id": 1, "history_id": 2, "arrived_at": ts("2027-01-05 11:00")},
                        {"arrival_id": 2, "history_id": 1, "arrived_at": ts("2027-01-07 09:00")},
                        {"arrival_id": 3, "history_id": 1, "arrived_at": ts("2027-01-06 09:00")}],
        refresh_runs=[run(1, "ES", "tick", "2027-01-05 10:30"), run(2, "es", "Daily", "2027-01-06 00:01"),
                      run(3, "es", "tick", "2027-01-05 12:00", "failed"), run(4, "es", "boot", "2027-01-06 09:00"),
                      run(5, "es", "boot", "2027-01-06 09:00"), run(6, None, "tick", "2027-01-05 12:00")])
    rows = {(str(r.as_of)[5:16], r.period): (r.shown, r.final) for r in dashboard_replay(src).collect()}
    assert rows == {("01-05 10:30", "today"): (0, 0), ("01-05 10:30", "this_month"): (0, 0), ("01-06 00:01", "yesterday"): (0, 0),
                    **{("01-06 09:00", p): (0, 0) for p in ("today", "yesterday", "this_month", "last_month")}}


def test_a_late_cancellation_shows_from_its_arrival(spark):
    src = sources(
        spark, subscriptions=[{"id": 1, "vertical_id": 1}],
        sub_cancellations=[{"cancellation_id": 1, "subscription_id": 1, "reason": 201, "created_at": ts("2027-01-05 04:00")}],
        event_arrivals=[{"arrival_id": 1, "cancellation_id": 1, "arrived_at": ts("2027-01-06 04:00")}],
        refresh_runs=[run(1, "us", "daily", "2027-01-05 00:01"), run(2, "us", "boot", "2027-01-05 23:00")])
    shown = {(str(r.as_of)[5:16], r.period): (r.shown, r.final) for r in dashboard_replay(src).where(
        "segment = 'women' and metric = 'cancellations'").collect()}
    assert shown == {("01-05 00:01", "yesterday"): (0, 1), ("01-05 23:00", "yesterday"): (1, 1),
                     ("01-05 23:00", "today"): (0, 0), ("01-05 23:00", "this_month"): (1, 1),
                     ("01-05 23:00", "last_month"): (0, 0)}


def test_no_runs(spark):
    assert dashboard_replay(sources(spark)).isEmpty()
