"""Reporting periods and time grains.

A metric is computed per *bucket* of its event time.  Three bucketings exist:

* ``Periods(as_of)`` - the dashboard's four overlapping periods: ``today``
  (as_of's date), ``yesterday``, ``this_month`` and ``last_month``.  A row
  counts in every period whose whole day or month holds its time, also after
  as_of, so one row can carry two labels (today lies inside this_month).
* ``Grain(unit, first, last)`` - one bucket per calendar day or month, for
  series and backfills; every row gets exactly one label.
* ``Days(days)`` - one bucket for each of some days, to compute them again.

Times can be moved back by ``offset_hours`` before bucketing (the US profile
model reports on a fixed 5-hour shift).  The shift is applied to the literal
bounds, never to the column, so the range predicate reaches the Parquet scan
as a pushed filter on the stored timestamp.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PERIODS: tuple[str, ...] = ("today", "yesterday", "this_month", "last_month")


def month_start(day: dt.date) -> dt.date:
    return day.replace(day=1)


def add_months(day: dt.date, months: int) -> dt.date:
    """First day of the month ``months`` after ``day``'s month."""
    index = day.year * 12 + day.month - 1 + months
    return dt.date(index // 12, index % 12 + 1, 1)


def _at(day: dt.date, offset_hours: int) -> dt.datetime:
    return dt.datetime.combine(day, dt.time()) + dt.timedelta(hours=offset_hours)


def _col(ts: str | Column) -> Column:
    return F.col(ts) if isinstance(ts, str) else ts


def _sql_ts(value: dt.datetime) -> str:
    return f"TIMESTAMP_NTZ'{value:%Y-%m-%d %H:%M:%S}'"


def _sql_between(ts: str, start: dt.datetime, end: dt.datetime) -> str:
    return f"(`{ts}` >= {_sql_ts(start)} AND `{ts}` < {_sql_ts(end)})"


def _between(ts: str | Column, start: dt.datetime, end: dt.datetime) -> Column:
    """``start <= ts < end`` on zone-less timestamps.

    For a column name the predicate is built as one SQL expression (one call
    into the JVM instead of one per literal and operator).
    """
    if isinstance(ts, str):
        return F.expr(_sql_between(ts, start, end))
    return (ts >= F.lit(start)) & (ts < F.lit(end))


def shifted_date(ts: str | Column, offset_hours: int) -> Column:
    """Calendar date of ``ts`` after moving it back ``offset_hours``."""
    c = _col(ts)
    if offset_hours:
        c = c - F.expr(f"INTERVAL {int(offset_hours)} HOURS")
    return F.to_date(c)


@dataclass(frozen=True)
class Periods:
    """The overlapping reporting periods around ``as_of`` (market wall-clock time): all four, or those in ``labels``."""

    as_of: dt.datetime
    column: str = "period"
    labels: tuple[str, ...] = PERIODS

    def bounds(self) -> dict[str, tuple[dt.date, dt.date]]:
        """Half-open ``[start, end)`` calendar bounds of each period."""
        today = self.as_of.date()
        month = month_start(today)
        one = dt.timedelta(days=1)
        every = {
            "today": (today, today + one),
            "yesterday": (today - one, today),
            "this_month": (month, add_months(month, 1)),
            "last_month": (add_months(month, -1), month),
        }
        return {label: every[label] for label in self.labels}

    def within(self, ts: str | Column, offset_hours: int = 0) -> Column:
        """Range predicate from the first period's start to the last one's end, on the stored column."""
        starts, ends = zip(*self.bounds().values())
        return _between(ts, _at(min(starts), offset_hours), _at(max(ends), offset_hours))

    def tags(self, ts: str | Column, offset_hours: int = 0) -> Column:
        """``array<string>`` of the periods holding ``ts`` (empty outside all of them)."""
        if isinstance(ts, str):
            cases = ", ".join(
                f"CASE WHEN {_sql_between(ts, _at(s, offset_hours), _at(e, offset_hours))} THEN '{name}' END"
                for name, (s, e) in self.bounds().items())
            return F.expr(f"array_compact(array({cases}))")
        flags = [F.when(_between(ts, _at(s, offset_hours), _at(e, offset_hours)), F.lit(name))
                 for name, (s, e) in self.bounds().items()]
        return F.array_compact(F.array(*flags))

    def tag(self, df: DataFrame, ts: str, offset_hours: int = 0) -> DataFrame:
        """Rows of ``df`` within the periods, one per period they fall in, labelled in ``column``."""
        return (df.where(self.within(ts, offset_hours))
                .withColumn(self.column, F.explode(self.tags(ts, offset_hours))))

    def spine(self, spark: SparkSession) -> DataFrame:
        return spark.range(1).select(F.explode(F.array(*[F.lit(p) for p in self.labels])).alias(self.column))


@dataclass(frozen=True)
class Grain:
    """One bucket per calendar ``day`` or ``month`` from ``first`` to ``last`` inclusive."""

    unit: str
    first: dt.date
    last: dt.date

    def __post_init__(self):
        if self.unit not in ("day", "month"):
            raise ValueError("unit must be 'day' or 'month'")
        if self.last < self.first:
            raise ValueError("last must not precede first")

    @property
    def column(self) -> str:
        return self.unit

    def _range(self) -> tuple[dt.date, dt.date]:
        if self.unit == "day":
            return self.first, self.last + dt.timedelta(days=1)
        return month_start(self.first), add_months(self.last, 1)

    def within(self, ts: str | Column, offset_hours: int = 0) -> Column:
        lo, hi = self._range()
        return _between(ts, _at(lo, offset_hours), _at(hi, offset_hours))

    def bucket(self, ts: str | Column, offset_hours: int = 0) -> Column:
        day = shifted_date(ts, offset_hours)
        return day if self.unit == "day" else F.trunc(day, "month")

    def tags(self, ts: str | Column, offset_hours: int = 0) -> Column:
        return F.when(self.within(ts, offset_hours), F.array(self.bucket(ts, offset_hours))) \
            .otherwise(F.array().cast("array<date>"))

    def tag(self, df: DataFrame, ts: str, offset_hours: int = 0) -> DataFrame:
        return df.where(self.within(ts, offset_hours)).withColumn(self.column, self.bucket(ts, offset_hours))

    def spine(self, spark: SparkSession) -> DataFrame:
        lo, hi = self._range()
        last = hi - dt.timedelta(days=1) if self.unit == "day" else add_months(hi, -1)
        step = "1 day" if self.unit == "day" else "1 month"
        return spark.range(1).select(
            F.explode(F.sequence(F.lit(lo), F.lit(last), F.expr(f"INTERVAL {step}"))).alias(self.column))


@dataclass(frozen=True)
class Days:
    """One bucket for each of some calendar days, which need not follow each other."""

    days: tuple[dt.date, ...]
    column: str = "day"

    def runs(self) -> list[tuple[dt.date, dt.date]]:
        """Half-open ranges of days that follow each other."""
        one, runs = dt.timedelta(days=1), []
        for day in sorted(set(self.days)):
            if runs and runs[-1][1] == day:
                runs[-1] = (runs[-1][0], day + one)
            else:
                runs.append((day, day + one))
        return runs

    def within(self, ts: str | Column, offset_hours: int = 0) -> Column:
        return reduce(Column.__or__, [_between(ts, _at(lo, offset_hours), _at(hi, offset_hours)) for lo, hi in self.runs()])

    def tags(self, ts: str | Column, offset_hours: int = 0) -> Column:
        return F.when(self.within(ts, offset_hours), F.array(shifted_date(ts, offset_hours))) \
            .otherwise(F.array().cast("array<date>"))

    def tag(self, df: DataFrame, ts: str, offset_hours: int = 0) -> DataFrame:
        return df.where(self.within(ts, offset_hours)).withColumn(self.column, shifted_date(ts, offset_hours))

    def spine(self, spark: SparkSession) -> DataFrame:
        return spark.range(1).select(F.explode(F.array(*[F.lit(d) for d in sorted(set(self.days))])).alias(self.column))
