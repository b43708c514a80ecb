"""Snapshot sink, refresh tiers, upsert and the no-overlap claim."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile
import time

import pytest
from pyspark.sql import functions as F
from boxpulse.plans import kpi, snapshots
from tests.conftest import data_dir, rows_of
from tests.helpers import AS_OF, sources


def fresh_path(spark, name):
    return os.path.join(tempfile.mkdtemp(prefix="snap-", dir=spark.conf.get("spark.checkpoint.dir", None)), name)


@pytest.fixture(scope="module")
def src(spark):
    from boxpulse.sources import SourceSet
    return SourceSet.from_folder(spark, data_dir("sf0.001"))


def test_tiers_replace_only_their_periods_and_rerun_changes_nothing(spark, src):
    path = fresh_path(spark, "snapshot")
    # a stored snapshot from a later day, where every value is 999
    stale = kpi.kpi_table(sources(spark), AS_OF + dt.timedelta(days=1)).withColumn("value", F.lit(999).cast("bigint"))
    snapshots.write_snapshot(stale, path)
    tick = snapshots.refresh(src, AS_OF, "tick", path)
    stored = snapshots.read_snapshot(spark, path)
    assert {r["period"] for r in tick.collect()} == {"now", "today", "this_month"}
    others = stored.where(~F.col("period").isin("now", "today", "this_month"))
    assert {r["value"] for r in others.collect()} == {999}
    before = rows_of(stored)
    snapshots.refresh(src, AS_OF, "tick", path)
    assert rows_of(snapshots.read_snapshot(spark, path)) == before
    snapshots.refresh(src, AS_OF, "daily", path)
    snapshots.refresh(src, AS_OF, "monthly", path)
    fresh = rows_of(kpi.kpi_table(src, AS_OF))
    assert rows_of(snapshots.read_snapshot(spark, path)) == fresh


def test_boot_replaces_everything(spark, src):
    path = fresh_path(spark, "snapshot")
    extra = kpi.kpi_table(sources(spark), AS_OF).withColumn("market", F.lit("xx"))
    snapshots.write_snapshot(extra, path)
    snapshots.refresh(src, AS_OF, "boot", path)
    stored = snapshots.read_snapshot(spark, path)
    assert stored.where(F.col("market") == "xx").count() == 0
    assert rows_of(stored) == rows_of(kpi.kpi_table(src, AS_OF))


@pytest.mark.parametrize("tier", ["tick", "daily", "monthly"])
def test_a_tier_computes_only_its_periods(spark, tier):
    periods = snapshots.TIERS[tier]
    every = kpi.kpi_rows(sources(spark), AS_OF)
    assert rows_of(kpi.kpi_rows(sources(spark), AS_OF, periods=periods)) == rows_of(
        every.where(F.col("period").isin(*periods)))


def test_the_daily_refresh_reads_one_day(spark, src):
    plan = kpi.kpi_rows(src, AS_OF, periods=("yesterday",))._jdf.queryExecution().optimizedPlan().toString()
    assert set(re.findall(r"(?:created_at|ordered_at)#\d+ >= (\d{4}-\d\d-\d\d)", plan)) == {"2027-01-09"}


def test_the_flagship_job_stores_what_it_returns(spark):
    from boxpulse import jobs
    root = data_dir("sf0.001")
    first = rows_of(jobs.kpi_table(spark, root))
    assert len(first) == 97
    assert rows_of(snapshots.read_snapshot(spark, jobs.snapshot_path(spark, root))) == first
    assert rows_of(jobs.kpi_table(spark, root)) == first


def test_upsert_inserts_updates_keeps_and_rejects_repeats(spark):
    path = fresh_path(spark, "store")
    base = kpi.kpi_table(sources(spark), AS_OF)
    snapshots.upsert_kpi(spark, base.where(F.col("market") == "us"), path)
    later = AS_OF + dt.timedelta(hours=1)
    update = (kpi.kpi_table(sources(spark), later).where(F.col("market").isin("us", "fr"))
              .where(F.col("metric") == "orders").withColumn("value", F.lit(7).cast("bigint")))
    merged = snapshots.upsert_kpi(spark, update, path)
    rows = merged.collect()
    first = rows_of(merged)
    assert len(rows) == 46 + 4  # all US rows kept, FR orders inserted
    us_orders = [r for r in rows if r["market"] == "us" and r["metric"] == "orders"]
    assert {r["value"] for r in us_orders} == {7} and {r["as_of"] for r in us_orders} == {later}
    assert rows_of(snapshots.upsert_kpi(spark, update, path)) == first
    with pytest.raises(snapshots.RepeatedKeys):
        snapshots.upsert_kpi(spark, update.unionByName(update), path)
    assert rows_of(merged) == rows_of(snapshots.read_snapshot(spark, path)) == first


def test_upserts_of_real_tables_repeat(spark):
    from boxpulse import jobs
    root = data_dir("sf0.001")
    runs = [jobs.kpi_snapshot_upsert(spark, root) for _ in range(3)]
    later = jobs.kpi_snapshot_upsert(spark, root, AS_OF + dt.timedelta(days=1))
    first = rows_of(runs[0])
    assert len(first) == 97 and all(rows_of(run) == first for run in runs)
    assert {r.as_of for r in later.collect()} == {AS_OF + dt.timedelta(days=1)}


def test_tables_for_two_dates_can_both_be_read(spark):
    from boxpulse import jobs
    root, day = data_dir("sf0.001"), dt.timedelta(days=1)
    first, second = jobs.kpi_table(spark, root), jobs.kpi_table(spark, root, AS_OF - day)
    assert {r.as_of for r in first.collect()} == {AS_OF} and {r.as_of for r in second.collect()} == {AS_OF - day}
