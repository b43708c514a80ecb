"""One input across markets.

Shop and ledger tables number their ids per market.  Where each market keeps
its own copy of a table (one folder or database schema per country), the
copies are read with their declared schema, tagged with a ``market`` column
and unioned by name; where the table already carries ``market`` (a shared
store, possibly partitioned by ``market=`` folders) the choice of markets is a
filter that Spark pushes into the scan or prunes by partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxpulse.schemas import MARKET_TABLE_IDS, schema_of
from boxpulse.sources.tables import SourceSet, check_schema


def read_market_copies(spark: SparkSession, table: str, locations: Mapping[str, str]) -> DataFrame:
    """Union per-market copies of ``table`` (``{market: path}``), each tagged with its market."""
    declared = schema_of(table)
    frames = []
    for market, path in locations.items():
        df = spark.read.parquet(path)
        without_market = [f for f in declared.fields if f.name != "market"]
        check_schema(table, df.schema, type(declared)(without_market))
        frames.append(df.select(*[F.lit(market).alias("market") if f.name == "market" else F.col(f.name)
                                  for f in declared.fields]))
    return reduce(DataFrame.unionByName, frames)


def choose_markets(df: DataFrame, markets: Sequence[str] | None) -> DataFrame:
    return df if not markets else df.where(F.col("market").isin(*markets))


def multi_market_scan(src: SourceSet, markets: Sequence[str] | None = None) -> DataFrame:
    """Rows and distinct ids per table and market for the six per-market tables.

    Returns ``table, market, rows, keys``; ids are counted within a market
    since they repeat across markets.
    """
    parts = []
    for table, key in MARKET_TABLE_IDS.items():
        df = choose_markets(src.table(table), markets)
        parts.append(df.groupBy("market").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("keys"))
                     .select(F.lit(table).alias("table"), "market", F.col("rows").cast("bigint"),
                             F.col("keys").cast("bigint")))
    return reduce(DataFrame.unionByName, parts)
