"""Checking each file of the source tables once."""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from boxpulse.schemas import schema_of, struct_of
from boxpulse.session import checkpoint_root
from boxpulse.sources.tables import SchemaMismatch, check_schema
from boxpulse.store import VersionedTable

# What a column reads as in files that lack it, by type.  A file may store one of two such values throughout, not both.
ABSENT = (
    {"bigint": f"{-2 ** 63 + 1}L", "int": str(-2 ** 31 + 1), "string": "'(column absent from file)'",
     "timestamp_ntz": "TIMESTAMP_NTZ '0001-01-01 00:00:01'", "decimal(12,4)": "-99999999.9999BD"},
    {"bigint": f"{-2 ** 63 + 2}L", "int": str(-2 ** 31 + 2), "string": "'(file without this column)'",
     "timestamp_ntz": "TIMESTAMP_NTZ '0001-01-01 00:00:02'", "decimal(12,4)": "-99999999.9998BD"},
)


def rows_by_file(spark: SparkSession, table: str, paths: list[str], base: str | None) -> DataFrame:
    """``(file, rows)`` of the table's files at ``paths``; fails if one lacks a declared column or has another type.

    The footers are compared in executors.  A missing column shows by a value that stands for it in every row.
    """
    declared = schema_of(table)
    reader = lambda: spark.read.option("basePath", base) if base else spark.read
    try:
        check_schema(table, reader().option("mergeSchema", "true").parquet(*paths).schema, declared)
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" in str(error):
            raise SchemaMismatch(f"{table}: its files store a column with different types") from error
        raise
    checkpoint_root(spark)
    counts, suspects = None, paths
    for absent in ABSENT:
        values = {f.name: absent[f.dataType.simpleString()] for f in declared.fields}
        marked = StructType([StructField(f.name, f.dataType, True, {
            "CURRENT_DEFAULT": values[f.name], "EXISTS_DEFAULT": values[f.name]}) for f in declared.fields])
        lacking = F.array_compact(F.array(*[F.when(F.bool_and(F.col(name) == F.expr(value)), F.lit(name))
                                            for name, value in values.items()]))
        found = reader().schema(marked).parquet(*suspects).groupBy(F.col("_metadata.file_path").alias("file")).agg(
            F.count("*").alias("rows"), lacking.alias("lacking")).checkpoint()
        counts = counts or found
        missing = found.where("size(lacking) > 0").select("file", "lacking").collect()
        if not missing:
            return counts.select("file", "rows")
        suspects = [unquote(row["file"]) for row in missing]
    raise SchemaMismatch(f"{table}: missing column {missing[0]['lacking'][0]} in {suspects[0]}")


@dataclass(frozen=True)
class Listing:
    """The files of a table at one moment, and the paths of those that are new or changed."""
    table: str
    files: DataFrame
    fresh: list[str]
    base: str | None

    def new_rows(self, spark: SparkSession) -> DataFrame | None:
        """The rows of the new files."""
        reader = spark.read.option("basePath", self.base) if self.base else spark.read
        return reader.schema(schema_of(self.table)).parquet(*self.fresh) if self.fresh else None


class CheckedFiles:
    """The source files that a job has dealt with, with their rows, kept from run to run."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.log = VersionedTable(spark, path, struct_of(
            "table string, file string, length bigint, modified bigint, rows bigint"), ["table"])

    def list(self, table: str, location: str) -> Listing:
        """What is at ``location`` now; if nothing is known of the table yet, all of it is new."""
        checkpoint_root(self.spark)
        listed = self.spark.read.format("binaryFile").load(location).select(
            F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("length"),
            F.unix_micros("_metadata.file_modification_time").alias("modified"))
        known = self.log.read(wanted=lambda p: p["table"] == table)
        files = listed.join(known.drop("table"), ["file", "length", "modified"], "left").checkpoint()
        if known.isEmpty():
            return Listing(table, files, [location], None)
        fresh = [unquote(row["file"]) for row in files.where("rows is null").select("file").collect()]
        single = fresh and fresh[0].endswith(location.split(":")[-1])
        return Listing(table, files, fresh, None if single else location)

    def lost(self, listing: Listing) -> bool:
        """Whether a file dealt with earlier has gone or changed, so that results from its rows no longer hold."""
        known = self.log.read(wanted=lambda p: p["table"] == listing.table)
        return not known.join(listing.files, ["file", "length", "modified"], "left_anti").isEmpty()

    def remember(self, listing: Listing, rows: DataFrame | None = None) -> DataFrame:
        """Note the listed files as dealt with, with their ``rows(file, rows)`` (default: none), and return them."""
        files = listing.files
        if rows is not None:
            files = files.withColumnRenamed("rows", "before").join(rows, "file", "left") \
                .withColumn("rows", F.coalesce("before", "rows"))
        seen = files.select(F.lit(listing.table).alias("table"), "file", "length", "modified",
                            F.coalesce("rows", F.lit(0)).alias("rows"))
        with self.log.claimed():
            return self.log.read(self.log.write(seen, cluster=False), wanted=lambda p: p["table"] == listing.table)

    def check(self, table: str, location: str) -> DataFrame:
        """``(file, rows)`` of every file of ``table`` at ``location``, after checking those that are new or changed."""
        listing = self.list(table, location)
        if not listing.fresh:
            return listing.files.select("file", "rows")
        return self.remember(listing, rows_by_file(self.spark, table, listing.fresh, listing.base)).select("file", "rows")
