"""From raw documents to sharded training data, in five stages.

``run(spark, folder)`` applies the stages to ``documents`` in order.  Each stage works on all that its predecessor kept,
which is written as Parquet under the session's shared checkpoint folder and read again, so a lost executor costs one
stage's tasks at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from boxpulse.llm.decontamination import remove_benchmark_passages
from boxpulse.llm.line_rules import clean_documents
from boxpulse.llm.mixing import mix_sources
from boxpulse.llm.near_duplicates import drop_near_duplicates
from boxpulse.llm.sharding import assign_shards
from boxpulse.session import work_path

SHARDS = 24


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without their failing lines."""
    return clean_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return remove_benchmark_passages(docs, spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sources mixed to their weights; a document stands in the mix up to twice."""
    return mix_sources(docs)


def shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with the shard that each belongs to."""
    return assign_shards(docs, [1.0] * SHARDS)


STAGES = [("quality rules", quality), ("near duplicates", near_duplicates), ("decontamination", decontamination),
          ("mixture", mixture), ("sharding", shards)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The sharded mix of the documents in ``folder``."""
    docs, out = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet"), work_path(spark, "corpus", uuid.uuid4().hex)
    for name, stage in STAGES[:-1]:
        path = f"{out}/{name.replace(' ', '_')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, folder)
