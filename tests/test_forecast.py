"""Forecasts beat last week's values, hold their range, and see weekdays only where there are any."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from boxpulse import jobs
from boxpulse.plans.forecast import forecast
from boxpulse.plans.monitoring import SERIES_KEY
from tests.conftest import data_dir

CUTOFF = dt.date(2026, 12, 13)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecasts_are_good_enough(spark, scale):
    root = data_dir(scale)
    rows = jobs.kpi_forecast(spark, root).cache()
    assert rows.count() == 28 * 23 and rows.where("value is null").isEmpty()
    assert rows.where("not (0 <= low and low <= forecast and forecast <= high)").isEmpty()
    week = jobs.daily_series(spark, root, CUTOFF - dt.timedelta(days=6), CUTOFF).select(
        *SERIES_KEY, F.dayofweek("day").alias("weekday"), F.col("value").alias("repeated"))
    away = F.col("forecast") - F.col("value")
    found = rows.withColumn("weekday", F.dayofweek("day")).join(week, [*SERIES_KEY, "weekday"]).agg(
        F.sum(away * away).alias("squares"), F.sum(F.pow(F.col("repeated") - F.col("value"), 2)).alias("naive"),
        F.avg(F.col("value").between(F.col("low"), F.col("high")).cast("int")).alias("held"),
        F.avg(F.col("high") - F.col("low")).alias("width"), F.avg(F.abs(away)).alias("error")).first()
    assert found["squares"] <= found["naive"]
    assert found["held"] >= 0.75
    assert found["width"] <= 5 * found["error"] + 1


def series(spark, value):
    """A made-up series of eight weeks, of which the last four are to be forecast."""
    days = [CUTOFF + dt.timedelta(days=i) for i in range(-27, 29)]
    return spark.createDataFrame([(d, "us", "women", "orders", "total", value(d)) for d in days],
                                 "day date, market string, segment string, metric string, measure string, value bigint")


def test_weekdays_count_as_far_as_they_differ(spark):
    weekly = forecast(series(spark, lambda d: 100 if d.weekday() == 6 else 10), CUTOFF).collect()
    assert {(r.day.weekday() == 6, r.forecast) for r in weekly} == {(True, 100.0), (False, 10.0)}
    # Weeks take turns: each weekday has the same average.
    turns = forecast(series(spark, lambda d: 20 * ((CUTOFF - d).days // 7 % 2)), CUTOFF).collect()
    assert {r.forecast for r in turns} == {10.0}


def test_later_values_change_nothing(spark):
    plain = forecast(series(spark, lambda d: d.day), CUTOFF).drop("value").collect()
    assert forecast(series(spark, lambda d: d.day if d <= CUTOFF else 999), CUTOFF).drop("value").collect() == plain


def test_nothing_happened(spark):
    assert {(r.forecast, r.low, r.high) for r in forecast(series(spark, lambda d: 0), CUTOFF).collect()} == {(0.0, 0.0, 0.0)}


def test_values_after_the_end_are_unknown(spark):
    rows = jobs.kpi_forecast(spark, data_dir("sf0.001"), last=dt.date(2026, 12, 31)).collect()
    assert {r.value is None for r in rows if r.day > dt.date(2026, 12, 31)} == {True}
    assert {r.value is None for r in rows if r.day <= dt.date(2026, 12, 31)} == {False}
