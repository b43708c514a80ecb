"""The stored KPI snapshot and the jobs that refresh it.

The snapshot is partitioned by ``market`` and ``period``.  Refreshes recompute
one tier of periods and replace exactly those partitions, so the tiers can run
on their own schedules:

* ``tick``    every 5 minutes: ``now``, ``today`` and ``this_month``;
* ``daily``   after midnight: ``yesterday``;
* ``monthly`` on the 1st: ``last_month``;
* ``boot``    on start or restart: every period, replacing the whole snapshot,
  which also re-counts late rows that closed periods missed.

Every refresh makes a new version (``boxpulse.store``): rows once returned can
be read after later refreshes, and a crash leaves the values of the last run.
Runs of one snapshot never overlap.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxpulse.functions.periods import PERIODS
from boxpulse.plans.kpi import KPI_COLUMNS, KpiRules, kpi_rows
from boxpulse.schemas import KPI_KEY, kpi_schema
from boxpulse.session import checkpoint_root
from boxpulse.sources import SourceSet
from boxpulse.store import VersionedTable

TIERS: dict[str, tuple[str, ...]] = {
    "tick": ("now", "today", "this_month"),
    "daily": ("yesterday",),
    "monthly": ("last_month",),
    "boot": ("now",) + PERIODS,
}


class RepeatedKeys(ValueError):
    """An update holds one KPI key more than once."""


def snapshot_table(spark: SparkSession, path: str) -> VersionedTable:
    """The KPI rows stored at ``path`` (``market, segment, metric, period, measure, value, as_of``)."""
    return VersionedTable(spark, path, kpi_schema(), ["market", "period"])


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The KPI rows that the newest version holds."""
    return snapshot_table(spark, path).read()


def write_snapshot(kpi: DataFrame, path: str) -> DataFrame:
    """Replace the (market, period) partitions present in ``kpi``, keep the others, and return all as stored."""
    table = snapshot_table(kpi.sparkSession, path)
    with table.claimed():
        return table.read(table.write(kpi))


def refresh(src: SourceSet, as_of: dt.datetime, tier: str, path: str, rules: KpiRules = KpiRules(),
            us_ranked: DataFrame | None = None) -> DataFrame:
    """Recompute one tier's periods at ``as_of`` and replace them in the snapshot at ``path``.

    Returns the refreshed rows as stored.  ``boot`` rewrites the whole snapshot.  ``us_ranked`` are the live US counts, if
    they are known already (``boxpulse.plans.leaders``).
    """
    if tier not in TIERS:
        raise ValueError(f"unknown tier {tier}; one of {sorted(TIERS)}")
    periods = TIERS[tier]
    spark = src.spark
    rows = kpi_rows(src, as_of, rules, periods=periods, us_ranked=us_ranked).withColumn("as_of", F.lit(as_of).cast("timestamp_ntz"))
    return store_refresh(spark, rows, tier, path)


def store_refresh(spark: SparkSession, rows: DataFrame, tier: str, path: str) -> DataFrame:
    """Replace a tier's periods in the snapshot at ``path`` by ``rows`` and return them as stored."""
    table, periods = snapshot_table(spark, path), TIERS[tier]
    with table.claimed():
        version = table.write(rows, replaced=lambda p: tier == "boot" or p["period"] in periods)
    return table.read(version, wanted=lambda p: p["period"] in periods).select(*KPI_COLUMNS)


def upsert_kpi(spark: SparkSession, updates: DataFrame, path: str) -> DataFrame:
    """Merge ``updates`` into the KPI table at ``path`` by key and return the merged table.

    New keys are inserted, existing keys take the new value and as_of, keys
    only stored are kept.  An update holding a key twice fails the job before
    anything is written.  The updates are computed once.
    """
    checkpoint_root(spark)
    updates = updates.select(*kpi_schema().names).checkpoint()
    if not updates.groupBy(*KPI_KEY).count().where("count > 1").isEmpty():
        raise RepeatedKeys("the update holds some KPI keys more than once")
    table = snapshot_table(spark, path)
    with table.claimed():
        either = table.read().withColumn("fresh", F.lit(False)).unionByName(updates.withColumn("fresh", F.lit(True)))
        merged = either.groupBy(*KPI_KEY).agg(F.max_by(F.struct("value", "as_of"), "fresh").alias("row"))
        version = table.write(merged.select(*KPI_KEY, "row.*"), replaced=lambda p: True)
    return table.read(version)
