"""Reporting periods: overlapping labels, the US 5-hour shift, month and leap-day boundaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from boxpulse.functions.periods import Grain, Periods, add_months
from tests.helpers import AS_OF, ts


def labels(spark, as_of, times, offset):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "i int, t timestamp_ntz")
    p = Periods(as_of)
    out = df.select("i", p.tags("t", offset).alias("tags")).collect()
    return {r["i"]: set(r["tags"]) for r in out}


def test_shifted_day_boundary(spark):
    got = labels(spark, AS_OF, [ts("2027-01-10 04:59:59"), ts("2027-01-10 05:00:00"), ts("2027-01-01 04:00:00")], 5)
    assert got[0] == {"yesterday", "this_month"}
    assert got[1] == {"today", "this_month"}
    assert got[2] == {"last_month"}


def test_whole_month_counts_and_null_time(spark):
    got = labels(spark, AS_OF, [ts("2027-01-20 00:00:00"), None, ts("2026-11-30 23:59:59")], 0)
    assert got[0] == {"this_month"}
    assert got[1] == set()
    assert got[2] == set()


def test_first_of_month_yesterday_is_last_month(spark):
    got = labels(spark, dt.datetime(2024, 3, 1, 9), [ts("2024-02-29 10:00:00")], 0)
    assert got[0] == {"yesterday", "last_month"}


def test_range_filter_is_pushed_to_scan(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame([(ts("2027-01-05 00:00:00"),)], "created_at timestamp_ntz").write.parquet(path)
    df = spark.read.parquet(path)
    plan = df.where(Periods(AS_OF).within("created_at", 5))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at,2026-12-01T05:00)" in plan


def test_month_arithmetic_and_grain_spine(spark):
    assert add_months(dt.date(2027, 1, 10), -1) == dt.date(2026, 12, 1)
    assert add_months(dt.date(2026, 12, 31), 1) == dt.date(2027, 1, 1)
    days = Grain("day", dt.date(2024, 2, 27), dt.date(2024, 3, 1)).spine(spark).collect()
    assert [r["day"] for r in days] == [dt.date(2024, 2, 27), dt.date(2024, 2, 28), dt.date(2024, 2, 29),
                                         dt.date(2024, 3, 1)]
    months = Grain("month", dt.date(2026, 11, 15), dt.date(2027, 1, 2)).spine(spark).select(
        F.col("month").cast("string")).collect()
    assert [r[0] for r in months] == ["2026-11-01", "2026-12-01", "2027-01-01"]
