"""Expected values of the dashboard's daily KPIs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxpulse.plans.kpi import KpiRules
from boxpulse.plans.monitoring import SERIES_KEY
from boxpulse.plans.series import daily_series
from boxpulse.sources import SourceSet

WEEKS = 4  # weeks of history behind a forecast
FOUR_IN_FIVE = 1.2816  # standard deviations on either side that hold a normal value four times in five


def forecast(series: DataFrame, cutoff: dt.date, weeks: int = WEEKS) -> DataFrame:
    """``day, market, segment, metric, measure, value, forecast, low, high`` of the days after ``cutoff`` in a daily ``series``.

    The series must hold every day of the ``weeks`` (2 or more) up to ``cutoff``; later values are passed on, not used.

    A KPI is expected at its average of those weeks, moved towards the average of its weekday as far as the weekdays
    differ by more than chance: by ``1 - 1/F``, where F compares the variance between weekdays with that within them.
    The range has room for the variance within weekdays, and for that of a count if this is larger.  Sums are of whole
    numbers, so each run gives the same result.
    """
    days = 7 * weeks
    key, weekday = Window.partitionBy(*SERIES_KEY), Window.partitionBy(*SERIES_KEY, F.dayofweek("day"))
    start, end = F.lit(cutoff - dt.timedelta(days=days)), F.lit(cutoff)
    rows = (series.withColumn("known", F.when((F.col("day") > start) & (F.col("day") <= end), F.col("value")))
            .withColumn("on_weekday", F.sum("known").over(weekday))
            .withColumn("total", F.sum("known").over(key))
            .withColumn("squares", F.sum(F.col("known") * F.col("known")).over(key))
            .withColumn("weekday_squares", F.sum(F.col("known") * F.col("on_weekday")).over(key))
            .where(F.col("day") > end))
    within = (weeks * F.col("squares") - F.col("weekday_squares")) / (days * (weeks - 1))
    between = (7 * F.col("weekday_squares") - F.col("total") * F.col("total")) / (days * 6)
    level, usual = F.col("total") / days, F.col("on_weekday") / weeks
    trust = F.when(between > within, 1 - within / between).otherwise(0.0)
    expected = F.col("forecast")
    room = FOUR_IN_FIVE * F.sqrt(F.greatest(within, expected) * (1 + 1 / days))
    return (rows.withColumn("forecast", level + trust * (usual - level))
            .select("day", *SERIES_KEY, "value", "forecast",
                    F.greatest(F.floor(expected - room).cast("double"), F.lit(0.0)).alias("low"),
                    F.ceil(expected + room).cast("double").alias("high")))


def kpi_forecast(src: SourceSet, cutoff: dt.date, last: dt.date, ahead: int = 28, rules: KpiRules = KpiRules()) -> DataFrame:
    """The forecast of every daily KPI for the days after ``cutoff``; values after ``last`` are not known yet.

    Reads only the weeks that it needs.
    """
    series = daily_series(src, cutoff - dt.timedelta(days=7 * WEEKS - 1), cutoff + dt.timedelta(days=ahead), rules)
    return forecast(series, cutoff).withColumn("value", F.when(F.col("day") <= F.lit(last), F.col("value")))
