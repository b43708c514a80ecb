"""Computing stored values again where rows came late, and only there."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxpulse.functions.periods import Days, Periods, shifted_date
from boxpulse.plans.kpi import KPI_COLUMNS, KpiRules, kpi_rows, period_rows
from boxpulse.plans.monitoring import logged_events
from boxpulse.plans.series import SERIES_COLUMNS
from boxpulse.plans.snapshots import snapshot_table
from boxpulse.schemas import TIME_COLUMNS, struct_of
from boxpulse.sources import SourceSet
from boxpulse.sources.files import CheckedFiles
from boxpulse.store import VersionedTable

# Tables whose new rows change the values of rows that other tables date: (table, dated table, columns of either).
DATED_BY = [
    ("shop_items", "shop_orders", ["market", "order_id"], ["market", "order_id"]),
    ("giftcards", "ledger_subs", ["market", "order_id"], ["market", "order_id"]),
    ("subscriptions", "sub_cancellations", ["id"], ["subscription_id"]),
    ("fr_lines", "fr_history", ["line_id"], ["line_id"]),
]
SERIES_TABLES = tuple(dict.fromkeys([*TIME_COLUMNS, *[table for table, *_ in DATED_BY]]))


def touched_days(src: SourceSet, new: Mapping[str, DataFrame]) -> DataFrame:
    """``day``: the reporting days whose values the ``new`` rows of some tables can change."""
    def days(table: str, rows: DataFrame) -> DataFrame:
        time, offset = TIME_COLUMNS[table]
        own = shifted_date(time, offset)
        if table == "shop_orders":  # orders of the US shop count on the shifted day
            own = F.when(F.col("market") == "us", shifted_date(time, TIME_COLUMNS["subscriptions"][1])).otherwise(own)
        return rows.select(own.alias("day"))
    parts = [days(table, rows) for table, rows in new.items() if table in TIME_COLUMNS]
    for table, dated, keys, own in DATED_BY:
        if table in new:
            changed = new[table].select(*[F.col(k).alias(o) for k, o in zip(keys, own)]).distinct()
            parts.append(days(dated, src.table(dated).join(changed, own, "left_semi")))
    return reduce(DataFrame.union, parts).where("day is not null").distinct()


def stored_daily_series(src: SourceSet, path: str, first: dt.date, last: dt.date, rules: KpiRules = KpiRules()) -> DataFrame:
    """``series.daily_series`` from a table at ``path`` that is kept current.

    Files that are new since the last run name the days to compute again; the other days are read as stored.  A run that
    crashes leaves its files to the next one.  Another range or other ``rules`` compute what the table lacks.
    """
    spark = src.spark
    table = VersionedTable(spark, f"{path}/days", struct_of(
        "day date, market string, segment string, metric string, measure string, value bigint"), ["day"])
    dealt_with = CheckedFiles(spark, f"{path}/files")
    wanted = {first + dt.timedelta(days=i) for i in range((last - first).days + 1)}
    with table.claimed():
        listings = [dealt_with.list(name, src.locations[name]) for name in SERIES_TABLES]
        version = table.version()
        same_rules = version.notes.get("rules") == repr(rules)
        stored = {dt.date.fromisoformat(p.removeprefix("day=")) for p in version.parts} if same_rules else set()
        new = {listing.table: listing.new_rows(spark) for listing in listings if listing.fresh}
        stale = {row["day"] for row in touched_days(src, new).collect()} if new and stored else set()
        # Stored days outside the range are dropped once they are stale, and computed when somebody asks for them.
        missing = wanted - (stored - stale)
        if missing or stale:
            gone = {str(day) for day in missing | stale}
            rows = period_rows(src, Days(tuple(missing)), rules) if missing else table.read(type(version)())
            version = table.write(rows.select("day", *SERIES_COLUMNS), notes={"rules": repr(rules)},
                                  replaced=lambda p: p["day"] in gone or not same_rules)
        for listing in listings:
            if listing.fresh:
                dealt_with.remember(listing)
    return table.read(version, wanted=lambda p: str(first) <= p["day"] <= str(last))


def late_periods(src: SourceSet, as_of: dt.datetime, stored_at: Mapping[str, dt.datetime]) -> tuple[str, ...]:
    """Of the periods stored at some time, those with an event that arrived later, by ``as_of``."""
    periods = Periods(as_of, labels=tuple(stored_at))
    day = F.to_date(reduce(lambda other, table: F.when(F.col("source") == table, F.col("happened") - F.expr(
        f"INTERVAL {TIME_COLUMNS[table][1]} HOURS")).otherwise(other), ("sub_cancellations", "invitations"), F.col("happened")))
    late = [((day >= F.lit(start)) & (day < F.lit(end)) & (F.col("arrived") > F.lit(stored_at[period]))).alias(period)
            for period, (start, end) in periods.bounds().items()]
    found = logged_events(src).where(F.col("arrived") <= F.lit(as_of)).agg(*[
        F.coalesce(F.bool_or(c), F.lit(False)).alias(p) for c, p in zip(late, periods.labels)]).first()
    return tuple(p for p in periods.labels if found[p])


def refresh_late_periods(src: SourceSet, as_of: dt.datetime, path: str, rules: KpiRules = KpiRules()) -> DataFrame:
    """Recompute ``yesterday`` and ``last_month`` in the snapshot at ``path`` where late events changed them.

    A closed period is computed again if events of it arrived after it was stored, or if the snapshot holds it for another
    day or month.  Returns the recomputed rows, none if nothing was late.
    """
    table, closed = snapshot_table(src.spark, path), ("yesterday", "last_month")
    with table.claimed():
        held = {row["period"]: row["as_of"] for row in table.read(wanted=lambda p: p["period"] in closed)
                .groupBy("period").agg(F.min("as_of").alias("as_of")).collect()}
        current = {p: at for p, at in held.items()
                   if Periods(at, labels=(p,)).bounds() == Periods(as_of, labels=(p,)).bounds()}
        due = tuple(p for p in closed if p not in current)
        due += late_periods(src, as_of, current) if current else ()
        if not due:
            return table.read(table.version(), wanted=lambda p: False).select(*KPI_COLUMNS)
        rows = kpi_rows(src, as_of, rules, periods=due).withColumn("as_of", F.lit(as_of).cast("timestamp_ntz"))
        version = table.write(rows, replaced=lambda p: p["period"] in due)
    return table.read(version, wanted=lambda p: p["period"] in due).select(*KPI_COLUMNS)
