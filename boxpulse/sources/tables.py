"""Declared-schema reads of the source tables.

A ``SourceSet`` maps table names to locations (one Parquet file or folder per
table) and hands out DataFrames whose columns are exactly the declared ones.
Each table is read once per set, so a plan that uses a table in several
branches shares one relation and Spark can reuse the exchanges above it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boxpulse.schemas import ALL_TABLES, schema_of


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def check_schema(table: str, actual: StructType, declared: StructType) -> None:
    """Raise ``SchemaMismatch`` unless every declared column is stored with its type."""
    stored = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def read_table(spark: SparkSession, table: str, path: str, declared: StructType | None = None) -> DataFrame:
    """Read one table with its declared columns, after checking one of its files.

    Opening every file of a large table would take longer than most jobs; ``boxpulse.sources.files`` checks each file once.
    """
    declared = declared or schema_of(table)
    check_schema(table, spark.read.parquet(path).schema, declared)
    return spark.read.schema(declared).parquet(path).select(*[F.col(f.name) for f in declared.fields])


class SourceSet:
    """The source tables of the shop and its logs, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, locations: Mapping[str, str]):
        self.spark = spark
        self.locations = dict(locations)
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, suffix: str = ".parquet",
                    tables: Iterable[str] = ALL_TABLES) -> SourceSet:
        """Tables stored as ``<folder>/<table><suffix>`` (a file or a folder of files)."""
        folder = folder.rstrip("/")
        return cls(spark, {t: f"{folder}/{t}{suffix}" for t in tables})

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> SourceSet:
        """A set over DataFrames already at hand (tables built in memory, stream batches)."""
        out = cls(spark, {})
        out._frames = {name: df.select(*[F.col(f.name) for f in schema_of(name).fields])
                       for name, df in frames.items()}
        return out

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in self.locations:
                raise KeyError(f"no location for table {name}")
            self._frames[name] = read_table(self.spark, name, self.locations[name])
        return self._frames[name]

    def reread(self) -> SourceSet:
        """A set over the same locations that sees files added since this one first read them."""
        return SourceSet(self.spark, self.locations) if self.locations else self

    def with_table(self, name: str, df: DataFrame) -> SourceSet:
        """A copy of this set with one table replaced by a given DataFrame (e.g. a stream batch)."""
        other = SourceSet(self.spark, self.locations)
        other._frames = dict(self._frames)
        other._frames[name] = df
        return other

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in ALL_TABLES:
            raise AttributeError(name)
        return self.table(name)
