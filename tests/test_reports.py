"""KPI table shape, dashboard views and change arithmetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from boxpulse.functions.change import direction, percent_change
from boxpulse.plans import kpi, report
from tests.helpers import AS_OF, sources


@pytest.mark.parametrize("current,last,pct,arrow", [(7, 8, 12, "down"), (9, 8, 13, "up"), (5, 5, 0, "down"),
                                                     (5, 0, None, None), (3, None, None, None), (1, 3, 67, "down")])
def test_percent_change(spark, current, last, pct, arrow):
    df = spark.createDataFrame([(current, last)], "c bigint, l bigint")
    row = df.select(percent_change(F.col("c"), F.col("l")).alias("p"), direction(F.col("c"), F.col("l")).alias("d")).first()
    assert (row["p"], row["d"]) == (pct, arrow)


def test_empty_inputs_give_all_97_rows_zero(spark):
    rows = kpi.kpi_table(sources(spark), AS_OF).collect()
    assert len(rows) == 97
    assert all(r["value"] == 0 for r in rows)
    keys = {(r["market"], r["segment"], r["metric"], r["period"], r["measure"]) for r in rows}
    assert len(keys) == 97


def test_board_and_targets_on_empty_inputs(spark):
    rows = kpi.kpi_rows(sources(spark), AS_OF)
    board = report.market_board(rows, ("es",)).collect()
    assert {r["metric"] for r in board} == {"live_subscribers", "new_subscriptions", "orders", "cancellations"}
    live = [r for r in board if r["metric"] == "live_subscribers"][0]
    assert live["now"] == 0 and live["today"] is None
    targets = {r["market"]: r for r in report.target_attainment(rows, report.targets_frame(spark)).collect()}
    assert targets["es"]["target"] == 245 and targets["es"]["shown"] == 0 and targets["es"]["ratio"] == 0.0
    assert targets["fr"]["target"] is None and targets["fr"]["ratio"] is None


def test_target_gauge_clamps(spark):
    rows = spark.createDataFrame([("uk", "women", "orders", "this_month", "total", 80),
                                  ("es", "women", "orders", "this_month", "total", 10)],
                                 "market string, segment string, metric string, period string, measure string, value bigint")
    got = {r["market"]: (r["shown"], r["ratio"]) for r in
           report.target_attainment(rows, report.targets_frame(spark)).collect()}
    assert got["uk"] == (55, 80 / 55) and got["es"] == (10, 10 / 245)


def test_tile_ids_and_payloads(spark):
    rows = kpi.kpi_rows(sources(spark), AS_OF)
    tiles = {r["tile_id"]: r["payload"] for r in report.tile_payloads(rows, report.targets_frame(spark)).collect()}
    assert len(tiles) == 77
    assert tiles["sub_us_w"] == '{"current":0}'
    assert tiles["sub_delta_fr_tday"] == '{"num1":0,"num2":0}'
    assert tiles["orders_uk_w_month"] == '{"current":0,"max":55}'
    assert tiles["orders_us_mixed_lmonth"] == '{"current":0}'
    assert tiles["list_joins_us_m_yday"] == '{"current":0}'
