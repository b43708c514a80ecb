"""Live subscriptions by term length across the ledger and order-line markets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxpulse.operators import key_spine


def live_by_term(cohorts: DataFrame, markets: tuple[str, ...]) -> DataFrame:
    """Live subscriptions per ``market`` and ``term`` plus a total row (term NULL) per market.

    ``cohorts`` holds one row per live subscription with ``market, term``.  One
    ``rollup`` pass yields both the breakdown and the totals; spine rows make
    a market with no live subscription still report a total of 0, and are
    dropped again at the breakdown level.
    """
    spine = key_spine(cohorts.sparkSession, {"market": markets})
    rows = (cohorts.select("market", F.col("term").cast("int").alias("term"), F.lit(1).alias("n"))
            .unionByName(spine.select("market", F.lit(None).cast("int").alias("term"), F.lit(0).alias("n"))))
    agg = rows.rollup("market", "term").agg(F.sum("n").cast("bigint").alias("value"),
                                            F.grouping_id().alias("_level"))
    keep = F.col("market").isNotNull() & ~((F.col("_level") == 0) & F.col("term").isNull())
    return agg.where(keep).select("market", "term", "value")
