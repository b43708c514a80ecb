"""Reading source tables from a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxpulse.schemas import schema_of
from boxpulse.sources.tables import check_schema


def read_jdbc_table(spark: SparkSession, url: str, table: str, dbtable: str | None = None,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` over JDBC, split into ``num_partitions`` range reads on ``partition_column``.

    Splitting on a numeric key (an id column) lets each task read one slice,
    so a large table is not pulled through a single connection.  Columns are
    checked against the declared schema after the database types map to
    Spark's; filters and column choices made later are pushed into the query.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", dbtable or table)
    if partition_column is not None:
        if None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound)).option("numPartitions", str(num_partitions)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    df = reader.load()
    declared = schema_of(table)
    lowered = {c.lower(): c for c in df.columns}
    df = df.select(*[F.col(lowered.get(f.name.lower(), f.name)).alias(f.name) for f in declared.fields
                     if f.name.lower() in lowered])
    check_schema(table, df.schema, declared)
    return df
