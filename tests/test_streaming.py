"""Streams: drained results equal the batch metrics, and restarts neither lose nor double-count rows."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from boxpulse import jobs
from boxpulse.functions.periods import Periods
from boxpulse.plans import esuk, fr, kpi, snapshots, us
from boxpulse.sources import SourceSet
from boxpulse.streaming import queries
from boxpulse.streaming import state as state_module
from tests.conftest import data_dir, rows_of
from tests.helpers import AS_OF, table

P = Periods(AS_OF)


def scratch(spark, name):
    base = tempfile.mkdtemp(prefix=f"{name}-", dir=spark.conf.get("spark.checkpoint.dir", None))
    return os.path.join(base, "state"), os.path.join(base, "checkpoint")


def drain(query):
    query.awaitTermination()
    assert query.exception() is None


def split_copy(spark, table, tmp_path, parts=3):
    """Write ``table`` of the smallest sample as ``parts`` files in a fresh folder, in stored order."""
    folder = tmp_path / table
    folder.mkdir()
    src = os.path.join(data_dir("sf0.001"), f"{table}.parquet")
    df = spark.read.parquet(src)
    rows = df.collect()
    size = len(rows) // parts + 1
    staged = []
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        out = tmp_path / f"stage-{table}-{i}"
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(str(out))
        staged.append(out)
    return folder, staged


def move_in(folder, staged_dir, index):
    for name in os.listdir(staged_dir):
        if name.endswith(".parquet"):
            shutil.copy(os.path.join(staged_dir, name), os.path.join(folder, f"part-{index}-{name}"))


def test_waitlist_stream_restarts_batch_by_batch(spark, tmp_path):
    folder, staged = split_copy(spark, "invitations", tmp_path)
    state, checkpoint = scratch(spark, "waitlist")
    for i, part in enumerate(staged):
        move_in(folder, part, i)
        drain(queries.start_waitlist_joins(spark, str(folder), state, checkpoint))  # a restart per file
    drain(queries.start_waitlist_joins(spark, str(folder), state, checkpoint))  # nothing new
    got = queries.waitlist_joins_result(spark, state, AS_OF)
    want = us.waitlist_joins(SourceSet.from_folder(spark, data_dir("sf0.001")).invitations, P)
    assert rows_of(got, ["segment", "period", "value"]) == rows_of(want, ["segment", "period", "value"])


def test_net_suspension_stream_ignores_redelivered_rows(spark, tmp_path):
    folder, staged = split_copy(spark, "ledger_history", tmp_path, parts=2)
    state, checkpoint = scratch(spark, "suspensions")
    move_in(folder, staged[0], 0)
    drain(queries.start_net_suspensions(spark, str(folder), state, checkpoint))
    move_in(folder, staged[1], 1)
    move_in(folder, staged[0], 2)  # the first file delivered again under a new name
    drain(queries.start_net_suspensions(spark, str(folder), state, checkpoint))
    got = queries.net_suspensions_result(spark, state, AS_OF)
    want = esuk.net_suspensions(SourceSet.from_folder(spark, data_dir("sf0.001")).ledger_history, P)
    assert rows_of(got, ["market", "period", "value"]) == rows_of(want, ["market", "period", "value"])


def test_daily_count_stream_sums_to_month(spark):
    root = data_dir("sf0.01")
    state, checkpoint = scratch(spark, "daily")
    drain(queries.start_daily_counts(spark, os.path.join(root, "subscriptions.parquet"), state, checkpoint))
    days = queries.daily_counts_result(spark, state)
    month = {(r["segment"], r["measure"]): r["value"] for r in
             us.new_subs_by_type(SourceSet.from_folder(spark, root).subscriptions, P).collect()
             if r["period"] == "this_month"}
    summed = {}
    for r in days.collect():
        if r["day"].year == 2027 and r["day"].month == 1:
            summed[(r["segment"], r["measure"])] = summed.get((r["segment"], r["measure"]), 0) + r["value"]
    assert summed == {k: v for k, v in month.items() if v}


def test_net_cancellation_stream_equals_batch(spark):
    root = data_dir("sf0.01")
    s = SourceSet.from_folder(spark, root)
    state, checkpoint = scratch(spark, "fr-net")
    drain(queries.start_net_cancellations(spark, os.path.join(root, "fr_history.parquet"), lambda: s.fr_lines, state,
                                          checkpoint))
    got = queries.net_cancellations_result(spark, state, AS_OF, s.fr_lines)
    assert rows_of(got) == rows_of(fr.net_cancellations(s.fr_history, s.fr_lines, P).select("period", "value"))


def test_rows_after_a_future_dated_one_still_count(spark, tmp_path):
    """Three files with a restart after each; a clock error in the first file must not silence the others."""
    folder, staged = split_copy(spark, "subscriptions", tmp_path)
    state, checkpoint = scratch(spark, "future")
    rows = spark.read.parquet(str(staged[0]))
    future = rows.where("is_active = 1 and subscription_type = 3 and vertical_id = 1").limit(1) \
        .withColumn("created_at", F.expr("timestamp_ntz'2029-01-01 12:00:00'"))
    future.coalesce(1).write.parquet(str(tmp_path / "future"))
    for i, part in enumerate([tmp_path / "future", *staged]):
        move_in(folder, part, i)
        drain(queries.start_daily_counts(spark, str(folder), state, checkpoint))
    whole, again = scratch(spark, "whole")
    drain(queries.start_daily_counts(spark, str(folder), whole, again))
    counted = spark.read.parquet(str(folder)).where(
        "is_active = 1 and subscription_type in (3, 4) and vertical_id in (1, 2) and created_at is not null").count()
    got = queries.daily_counts_result(spark, state)
    assert sum(r["value"] for r in got.collect()) == counted
    assert rows_of(got) == rows_of(queries.daily_counts_result(spark, whole))


def test_tick_stream_sees_files_added_after_its_first_batch(spark, tmp_path):
    source = SourceSet.from_folder(spark, data_dir("sf0.001"))
    for table in source.locations:
        rows = source.table(table)
        first = rows.where(F.xxhash64(*rows.columns) % 2 == 0) if table in ("invitations", "subscriptions") else rows
        first.coalesce(1).write.parquet(str(tmp_path / "shop" / f"{table}.parquet"))
    live = SourceSet.from_folder(spark, str(tmp_path / "shop"))
    state, checkpoint = scratch(spark, "tick")
    drain(queries.start_kpi_refresh(live, str(tmp_path / "shop"), state, checkpoint, AS_OF, trigger=None))
    for table in ("invitations", "subscriptions"):
        rows = source.table(table)
        rows.where(F.xxhash64(*rows.columns) % 2 != 0).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "shop" / f"{table}.parquet"))
    drain(queries.start_kpi_refresh(live, str(tmp_path / "shop"), state, checkpoint, AS_OF, trigger=None))
    want = kpi.kpi_table(source, AS_OF).where(F.col("period").isin(*snapshots.TIERS["tick"]))
    columns = ["market", "segment", "metric", "period", "measure", "value"]
    assert rows_of(snapshots.read_snapshot(spark, state), columns) == rows_of(want, columns)


def test_events_count_whether_they_come_before_or_after_what_they_end(spark, tmp_path):
    """A running stream sees two cancellations: of a subscription that arrives later, and of one that has just arrived."""
    subs, events = tmp_path / "subscriptions", tmp_path / "cancellations"
    state, checkpoint = scratch(spark, "order")
    today = AS_OF - dt.timedelta(hours=1)

    def arrive(folder, name, rows):
        table(spark, name, rows).coalesce(1).write.mode("append").parquet(str(folder))

    def cancelled(query=None):
        if query:
            query.processAllAvailable()
        got = queries.cancellations_result(spark, state, AS_OF, source.reread().subscriptions)
        return {r.segment: r.value for r in got.collect() if r.period == "today"}

    arrive(subs, "subscriptions", [{"id": 1, "vertical_id": 1}])
    arrive(events, "sub_cancellations", [{"cancellation_id": 1, "subscription_id": 1, "reason": 201, "created_at": today}])
    source = SourceSet(spark, {"subscriptions": str(subs)})
    query = queries.start_cancellations(spark, str(events), lambda: source.reread().subscriptions, state, checkpoint, "1 second")
    try:
        assert cancelled(query) == {"women": 1, "men": 0}
        arrive(subs, "subscriptions", [{"id": 2, "vertical_id": 2}])
        arrive(events, "sub_cancellations", [
            {"cancellation_id": i, "subscription_id": i, "reason": 201, "created_at": today} for i in (2, 3)])
        assert cancelled(query) == {"women": 1, "men": 1}
        arrive(subs, "subscriptions", [{"id": 3, "vertical_id": 2}])
        assert cancelled() == {"women": 1, "men": 2}  # without another event
        arrive(events, "sub_cancellations", [{"cancellation_id": 9, "subscription_id": 1, "reason": 201, "created_at": today}])
        assert cancelled(query) == {"women": 1, "men": 2}
        assert {r.kind for r in queries.CANCELLATIONS.table(spark, state).read().collect()} == {"counted"}
    finally:
        query.stop()


def test_an_order_line_may_arrive_after_its_history(spark, tmp_path):
    history, lines = tmp_path / "history", tmp_path / "lines"
    state, checkpoint = scratch(spark, "lines")
    rows = [(1, 10, -1), (2, 10, 1), (3, 11, -1), (4, 12, -1), (5, None, -1)]
    source = SourceSet(spark, {"fr_lines": str(lines)})

    def run():
        drain(queries.start_net_cancellations(spark, str(history), lambda: source.reread().fr_lines, state, checkpoint))
        got = queries.net_cancellations_result(spark, state, AS_OF, source.reread().fr_lines)
        return {r.period: r.value for r in got.collect()}["today"]

    table(spark, "fr_lines", [{"line_id": 10, "order_id": 5}]).write.parquet(str(lines))
    table(spark, "fr_history", [{"id": i, "line_id": line, "action": a, "created_at": AS_OF} for i, line, a in rows]) \
        .write.parquet(str(history))
    assert run() == 0  # order 5 nets 0
    table(spark, "fr_lines", [{"line_id": 11, "order_id": 5}, {"line_id": 12, "order_id": 6}]).write.mode("append").parquet(str(lines))
    assert run() == 2
    table(spark, "fr_history", [{"id": 6, "line_id": 11, "action": 1, "created_at": AS_OF}]).write.mode("append").parquet(str(history))
    assert run() == 1


def test_many_batches_leave_few_files_and_count_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(state_module, "MOST_PARTS", 3)
    state, checkpoint = scratch(spark, "parts")
    query = None
    for i in range(12):
        table(spark, "subscriptions", [{"id": i, "vertical_id": 1, "subscription_type": 3, "is_active": 1, "created_at": AS_OF}]) \
            .coalesce(1).write.mode("append").parquet(str(tmp_path / "subs"))
        query = query or queries.start_daily_counts(spark, str(tmp_path / "subs"), state, checkpoint, "1 second")
        query.processAllAvailable()
    query.stop()
    stored = queries.DAILY_COUNTS.table(spark, state)
    assert [r.value for r in queries.daily_counts_result(spark, state).collect()] == [12]
    assert max(map(len, stored.version().parts.values())) <= 3
    assert len(stored.unused()) <= 13
    # A batch that runs again after a crash is not counted again; a new checkpoint begins anew.
    last = stored.version().notes
    state_module.store_batch(queries.DAILY_COUNTS, stored, last["stream"], last["batch"], lambda before: before)
    drain(queries.start_daily_counts(spark, str(tmp_path / "subs"), state, checkpoint + "-new"))
    assert [r.value for r in queries.daily_counts_result(spark, state).collect()] == [12]


def test_the_tick_stream_follows_as_of_without_new_files(spark):
    root = data_dir("sf0.001")
    for as_of in (AS_OF, AS_OF - dt.timedelta(days=31)):
        assert rows_of(jobs.stream_kpi_refresh(spark, root, as_of)) == rows_of(jobs.refresh_tick(spark, root, as_of))


def test_sketches_of_days_merge_to_periods_within_their_bound(spark):
    """At most 5% from the exact count, or 2 below 40, at several dates from the same stored days."""
    root = data_dir("sf0.1")
    for approximate, exact in ((jobs.approx_waitlist_joins, jobs.waitlist_joins),
                               (jobs.approx_cancelled_subscriptions, jobs.cancellations_by_reason)):
        for as_of in (AS_OF, AS_OF - dt.timedelta(days=100)):
            got, want = ({(r.segment, r.period): r.value for r in job(spark, root, as_of).collect()} for job in (approximate, exact))
            assert got.keys() == want.keys()
            for key, value in want.items():
                assert abs(got[key] - value) <= (max(2, 0.05 * value) if value < 40 else 0.05 * value), key
