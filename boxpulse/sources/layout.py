"""Web-shop orders and their lines stored side by side.

Both tables are bucketed and sorted by market and order, so a join of an order with its lines finds both in one place:
the lines, the largest table of all, are neither shuffled nor sorted again, and a range of order ids skips most of each
file.  New files are added as they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from boxpulse.schemas import SOURCE_DDL
from boxpulse.session import path_key
from boxpulse.sources.tables import SourceSet
from boxpulse.streaming.sources import table_stream

ORDER_TABLES = ("shop_orders", "shop_items")
KEY = ("market", "order_id")


class OrderLayout:
    """The bucketed copy of the order tables under ``path``; all its writers and readers give the same ``buckets``."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 200):
        self.spark, self.path, self.buckets = spark, path.rstrip("/"), buckets

    def table(self, name: str) -> str:
        """The session's name of a table, which is created on first use."""
        known, keys = f"{name}_{path_key(self.path)}", ", ".join(KEY)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS `{known}` ({SOURCE_DDL[name]}) USING parquet CLUSTERED BY ({keys}) "
                       f"SORTED BY ({keys}) INTO {self.buckets} BUCKETS LOCATION '{self.path}/{name}'")
        return known

    def add(self, name: str, rows: DataFrame) -> None:
        """Append rows, one file a bucket."""
        known = self.table(name)
        rows.select(*self.spark.table(known).columns).repartition(self.buckets, *KEY).write.insertInto(known)
        self.spark.catalog.refreshTable(known)

    def follow(self, src: SourceSet, name: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
        """Add the files of ``src``'s table as they arrive, or those that are there if there is no ``trigger``.

        A batch that runs again after a crash may add its rows twice: order metrics take such rows as copies.
        """
        writer = table_stream(self.spark, name, src.locations[name]).writeStream.option("checkpointLocation", checkpoint)
        writer = writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)
        return writer.foreachBatch(lambda batch, _: self.add(name, batch)).start()

    def sources(self, src: SourceSet) -> SourceSet:
        """``src`` with the order tables read from here."""
        for name in ORDER_TABLES:
            src = src.with_table(name, self.spark.table(self.table(name)))
        return src
