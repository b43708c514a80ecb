"""Stored values are computed again where rows came late, and only there."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from boxpulse.plans import kpi, restate, snapshots
from boxpulse.schemas import ALL_TABLES
from tests.conftest import rows_of
from tests.helpers import AS_OF, sources, table

FIRST, LAST = dt.date(2027, 1, 1), dt.date(2027, 1, 10)


@pytest.fixture
def shop(spark):
    """A folder of tables that hold nothing yet, and a way to add rows to them."""
    folder = tempfile.mkdtemp(prefix="restate-", dir=spark.conf.get("spark.checkpoint.dir", None))

    def add(name, *rows):
        table(spark, name, rows).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
    for name in ALL_TABLES:
        add(name)
    return folder, add


def test_a_closed_period_is_restated_only_if_an_event_of_it_came_late(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="late-", dir=spark.conf.get("spark.checkpoint.dir", None)), "snapshot")
    midnight, hour = dt.datetime(2027, 1, 10, 0, 1), dt.timedelta(hours=1)
    events = [{"history_id": i, "market": "es", "profile_id": i, "action": "SUSPEND", "created_at": at}
              for i, at in enumerate([midnight - hour, midnight - 2 * hour, midnight - dt.timedelta(days=50)])]
    arrivals = [{"arrival_id": i, "history_id": i, "arrived_at": e["created_at"]} for i, e in enumerate(events)]

    def restated(known, as_of=AS_OF):
        src = sources(spark, ledger_history=events[:known], event_arrivals=arrivals[:known])
        return {(r.market, r.period): r.value for r in restate.refresh_late_periods(src, as_of, path).collect()
                if r.metric == "cancellations" and r.market == "es"}
    assert restated(1, midnight) == {("es", "yesterday"): 1, ("es", "last_month"): 0}
    assert restated(1) == {}
    arrivals[1]["arrived_at"] = midnight + hour
    assert restated(2) == {("es", "yesterday"): 2}
    assert restated(2) == {}
    arrivals[2]["arrived_at"] = AS_OF + hour
    assert restated(3, AS_OF + 2 * hour) == {}  # it belongs to an earlier month
    stored = snapshots.read_snapshot(spark, path)
    want = kpi.kpi_rows(sources(spark, ledger_history=events[:2]), AS_OF, periods=("yesterday", "last_month"))
    assert rows_of(stored.select(want.columns)) == rows_of(want)
