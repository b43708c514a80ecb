"""Period metrics over the whole history: daily and monthly series, and a per-day backfill.

The metric plans take a bucketing, so a series is the same plan with a
``Grain`` instead of the four dashboard periods: each row lands in exactly one
day or month, distinct counts and net signs are taken per bucket, and the
spine gives every bucket and key a row (0 when empty).

The backfill ("the four periods as they stood at the end of day d") needs no
recomputation per day: because periods cover whole days and months, today
at d is the daily value of d, yesterday the daily value of d-1, and the two
month periods are monthly values.  So it is two series joined on bucket
keys - never a loop over days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxpulse.functions.periods import Grain, add_months, month_start
from boxpulse.plans.kpi import KpiRules, period_rows
from boxpulse.sources import SourceSet

SERIES_COLUMNS = ("market", "segment", "metric", "measure", "value")


def daily_series(src: SourceSet, first: dt.date, last: dt.date, rules: KpiRules = KpiRules()) -> DataFrame:
    """``day, market, segment, metric, measure, value`` for every day from ``first`` to ``last``."""
    return period_rows(src, Grain("day", first, last), rules).select("day", *SERIES_COLUMNS)


def monthly_series(src: SourceSet, first: dt.date, last: dt.date, rules: KpiRules = KpiRules()) -> DataFrame:
    """``month, market, segment, metric, measure, value`` for every month from ``first``'s to ``last``'s."""
    return period_rows(src, Grain("month", month_start(first), month_start(last)), rules).select(
        "month", *SERIES_COLUMNS)


def history_backfill(src: SourceSet, first: dt.date, last: dt.date, rules: KpiRules = KpiRules()) -> DataFrame:
    """The period KPIs as they stood at the end of every day from ``first`` to ``last``.

    Returns ``day, market, segment, metric, period, measure, value``.
    """
    keys = ["market", "segment", "metric", "measure"]
    daily = daily_series(src, first - dt.timedelta(days=1), last, rules)
    monthly = monthly_series(src, add_months(first, -1), last, rules)
    # each daily value is today's value on its day and yesterday's value on the next day
    by_day = (daily.select(F.inline(F.array(
                  F.struct(F.col("day").alias("at"), F.lit("today").alias("period")),
                  F.struct(F.date_add("day", 1).alias("at"), F.lit("yesterday").alias("period")))),
                  *keys, "value")
              .where(F.col("at").between(F.lit(first), F.lit(last)))
              .withColumnRenamed("at", "day"))
    # each day reads this month's and last month's value: one join of the day-month pairs with the series
    days = Grain("day", first, last).spine(daily.sparkSession)
    month = F.trunc("day", "month")
    day_months = days.select("day", F.inline(F.array(
        F.struct(month.alias("month"), F.lit("this_month").alias("period")),
        F.struct(F.add_months(month, -1).alias("month"), F.lit("last_month").alias("period")))))
    by_month = day_months.join(monthly, "month").select("day", *keys, "period", "value")
    return (by_day.unionByName(by_month)
            .select("day", "market", "segment", "metric", "period", "measure", "value"))
