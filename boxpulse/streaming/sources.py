"""Source tables read as streams, and event time for watermarks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxpulse.schemas import schema_of


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def table_stream(spark: SparkSession, table: str, location: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` at ``location`` with its declared schema.

    ``location`` is a folder that receives new files, or a single file (then
    its folder is watched for that file name).
    """
    reader = spark.readStream.schema(schema_of(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, location):
        folder, name = location.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(location)


def event_time(ts: str, offset_hours: int = 0) -> Column:
    """Watermark-ready event time: the zone-less time moved back ``offset_hours``, as a timestamp.

    Watermarks need ``timestamp``; sessions run in UTC, so the cast keeps the
    wall-clock value and the day boundaries stay those of the market.
    """
    c = F.col(ts)
    if offset_hours:
        c = c - F.expr(f"INTERVAL {int(offset_hours)} HOURS")
    return c.cast("timestamp")
