"""Late rows: the stored-order running maximum and the audit of closed periods."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from boxpulse.operators import prior_max
from boxpulse.plans import lateness
from boxpulse.sources import SourceSet
from tests.conftest import data_dir, rows_of
from tests.helpers import AS_OF, sources, ts


def brute_prior_max(pdf: pd.DataFrame, key: str, value: str) -> dict:
    """For each key, the largest value among rows with a smaller key (None when there is none)."""
    out, best = {}, None
    per_key = pdf.groupby(key)[value].max()
    for k in sorted(per_key.index):
        out[k] = best
        v = per_key[k]
        if pd.notna(v):
            best = v if best is None else max(best, v)
    return out


@pytest.mark.parametrize("width,chunks_per_group", [(1, 1), (3, 2), (7, 3), (1 << 14, 1 << 10), (None, 2)])
def test_prior_max_equals_a_running_maximum(spark, width, chunks_per_group):
    # keys with gaps, negative keys, repeated keys and NULL values
    rows = [(-9, 5), (-3, None), (-1, 2), (0, 1), (0, 7), (2, 3), (3, None), (8, 4), (9, 11), (10, 0),
            (11, 6), (25, 2), (26, 30), (40, 1), (41, None)]
    df = spark.createDataFrame(rows, "k bigint, v int")
    got = {r["k"]: r["prior"] for r in prior_max(df, "k", "v", out="prior", width=width, rows_per_chunk=2,
                                                  chunks_per_group=chunks_per_group).collect()}
    expected = brute_prior_max(pd.DataFrame(rows, columns=["k", "v"]), "k", "v")
    assert got == expected


def test_prior_max_on_a_sample_event_table(spark):
    src = SourceSet.from_folder(spark, data_dir("sf0.01"))
    hist = src.ledger_history.select("history_id", "created_at")
    got = {r["history_id"]: r["seen"] for r in
           prior_max(hist, "history_id", "created_at", out="seen", width=64, chunks_per_group=4).collect()}
    assert got == brute_prior_max(hist.toPandas(), "history_id", "created_at")


def test_prior_max_with_sparse_keys_sizes_chunks_by_count(spark):
    import random
    rng = random.Random(7)
    keys = sorted({rng.randint(-(1 << 62), 1 << 62) for _ in range(400)})
    rows = [(k, rng.randint(0, 1000)) for k in keys]
    df = spark.createDataFrame(rows, "k bigint, v int")
    from boxpulse.operators.arrival import chunk_width
    width = chunk_width(df, "k", rows_per_chunk=20)
    chunks = df.select(F.expr(f"k div {width}").alias("c")).distinct().count()
    assert 5 <= chunks <= 80
    got = {r["k"]: r["p"] for r in prior_max(df, "k", "v", out="p", rows_per_chunk=20, chunks_per_group=3).collect()}
    assert got == brute_prior_max(pd.DataFrame(rows, columns=["k", "v"]), "k", "v")


def test_prior_max_keeps_every_row(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (2, 5), (2, 5), (3, 0)], "k bigint, v int")
    out = prior_max(df, "k", "v", width=2, chunks_per_group=2)
    assert rows_of(out, ["k", "v", "prior_max"]) == [(1, 1, None), (1, 1, None), (2, 5, 1), (2, 5, 1), (3, 0, 5)]


FR = next(a for a in lateness.AUDITED if a.table == "fr_history")
INVITATIONS = next(a for a in lateness.AUDITED if a.table == "invitations")


def test_late_history_rows_change_the_days_and_months_they_belong_to(spark):
    lines = [{"line_id": 10, "order_id": 100}, {"line_id": 11, "order_id": 101}]
    history = [
        {"id": 1, "line_id": 10, "action": -1, "created_at": ts("2026-12-05 10:00:00")},
        {"id": 2, "line_id": 11, "action": -1, "created_at": ts("2026-12-08 09:00:00")},
        # stored after a row dated 8 December: late for 6 December, on time for December
        {"id": 3, "line_id": 11, "action": -1, "created_at": ts("2026-12-06 12:00:00")},
        {"id": 4, "line_id": 10, "action": -1, "created_at": ts("2027-01-02 08:00:00")},
        # stored after a row dated 2 January: late for 31 December and for December
        {"id": 5, "line_id": 10, "action": 1, "created_at": ts("2026-12-31 23:00:00")},
        # a clock error after as_of must not make the next row late
        {"id": 6, "line_id": 10, "action": -1, "created_at": ts("2027-01-15 00:00:00")},
        {"id": 7, "line_id": 11, "action": -1, "created_at": ts("2027-01-03 10:00:00")},
    ]
    src = sources(spark, fr_lines=lines, fr_history=history)
    out = lateness.late_row_audit(src, AS_OF, dt.date(2026, 12, 1), audited=(FR,))
    assert rows_of(out, ["grain", "period_start", "late_rows", "value_at_close", "value_now", "change"]) == [
        ("day", dt.date(2026, 12, 6), 1, 0, 1, 1),
        ("day", dt.date(2026, 12, 31), 1, 0, 0, 0),
        ("month", dt.date(2026, 12, 1), 1, 2, 1, -1),
    ]


def test_us_rows_close_on_the_shifted_day_and_copies_count_as_rows(spark):
    invitations = [
        {"invitation_id": 1, "email": "a@example.com", "waitlist_id": 11, "created_at": ts("2026-12-06 04:00:00")},
        # earlier time, same shifted day (5 December): on time
        {"invitation_id": 2, "email": "b@example.com", "waitlist_id": 11, "created_at": ts("2026-12-06 03:00:00")},
        {"invitation_id": 3, "email": "c@example.com", "waitlist_id": 16, "created_at": ts("2026-12-07 06:00:00")},
        # two copies of one row, stored after 7 December: late for the shifted day 5 December
        {"invitation_id": 4, "email": "D@example.com", "waitlist_id": 16, "created_at": ts("2026-12-06 04:30:00")},
        {"invitation_id": 4, "email": "D@example.com", "waitlist_id": 16, "created_at": ts("2026-12-06 04:30:00")},
    ]
    src = sources(spark, invitations=invitations)
    out = lateness.late_row_audit(src, AS_OF, dt.date(2026, 12, 1), audited=(INVITATIONS,))
    assert rows_of(out, ["grain", "period_start", "segment", "late_rows", "value_at_close", "value_now"]) == [
        ("day", dt.date(2026, 12, 5), "men", 2, 0, 1),
        ("day", dt.date(2026, 12, 5), "women", 2, 2, 2),
    ]


def test_last_closed_periods_respect_the_refresh_delay_and_shift():
    assert lateness.last_closed("day", dt.datetime(2027, 1, 10, 0, 0, 30), 0) == dt.date(2027, 1, 8)
    assert lateness.last_closed("day", dt.datetime(2027, 1, 10, 0, 1, 0), 0) == dt.date(2027, 1, 9)
    assert lateness.last_closed("day", dt.datetime(2027, 1, 10, 4, 0, 0), 5) == dt.date(2027, 1, 8)
    assert lateness.last_closed("month", dt.datetime(2027, 1, 1, 0, 0, 0), 0) == dt.date(2026, 11, 1)
    assert lateness.last_closed("month", AS_OF, 0) == dt.date(2026, 12, 1)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_audit_late_counts_and_current_values_agree_with_brute_force(spark, scale):
    root = data_dir(scale)
    src = SourceSet.from_folder(spark, root)
    first = dt.date(2025, 1, 1)
    out = lateness.late_row_audit(src, AS_OF, first)
    from boxpulse.plans import series
    daily = {(r["day"], r["market"], r["segment"], r["metric"], r["measure"]): r["value"]
             for r in series.daily_series(src, first, dt.date(2027, 1, 9)).collect()}
    for r in out.where("grain = 'day'").collect():
        assert r["value_now"] == daily[(r["period_start"], r["market"], r["segment"], r["metric"], r["measure"])]
    got = {(r["table"], r["grain"], r["period_start"], r["market"]): r["late_rows"]
           for r in out.select("table", "grain", "period_start", "market", "late_rows").distinct().collect()}
    expected = {}
    for a in lateness.AUDITED:
        time_col, offset = ("created_at", 5 if a.table in ("sub_cancellations", "invitations") else 0)
        pdf = src.table(a.table).toPandas()
        pdf["market"] = pdf[a.market_column].str.strip().str.lower() if a.market_column else a.markets[0]
        clock = pdf[[a.key, time_col]].copy()
        clock.loc[clock[time_col] > AS_OF, time_col] = None
        seen = brute_prior_max(clock, a.key, time_col)
        for _, row in pdf.iterrows():
            t = row[time_col]
            if pd.isna(t) or seen[row[a.key]] is None:
                continue
            day = (t - dt.timedelta(hours=offset)).date()
            for grain, start, end in (("day", day, day + dt.timedelta(days=1)),
                                      ("month", day.replace(day=1), lateness.add_months(day, 1))):
                if start < first or end > (AS_OF - dt.timedelta(hours=offset, minutes=1)).date():
                    continue
                close = dt.datetime.combine(end, dt.time()) + dt.timedelta(hours=offset, minutes=1)
                if seen[row[a.key]] > close:
                    k = (a.table, grain, start, row["market"])
                    expected[k] = expected.get(k, 0) + 1
    assert got == expected
