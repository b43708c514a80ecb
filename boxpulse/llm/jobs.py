"""Runnable jobs over a folder of ``<table>.parquet`` files: each takes a session and the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxpulse.llm import (decontamination, languages, licences, line_rules, mixing, near_duplicates, nearest, passages,
                          sharding, site_lines, surrogates)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Every paragraph that states a licence, with its family."""
    return licences.find_licences(_table(spark, root, "documents"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document stands in benchmark items."""
    return decontamination.contamination_report(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of the sources by weight takes of each document."""
    return mixing.mixture_report(_table(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of each document, on pairs of words."""
    return near_duplicates.near_duplicate_groups(_table(spark, root, "documents"), shingle_words=2)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document."""
    return languages.language_report(_table(spark, root, "documents"))


def personal_data_surrogates(spark: SparkSession, root: str) -> DataFrame:
    """The documents with surrogates for personal data, under the key in ``spark.boxpulse.surrogateKey``.

    Without that setting a fixed key serves for trials; anybody can undo its surrogates.
    """
    key = spark.conf.get("spark.boxpulse.surrogateKey", "trial key")
    return surrogates.with_surrogates(_table(spark, root, "documents"), key)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of each document among 24 shards."""
    return sharding.shard_manifest(_table(spark, root, "documents"))


def site_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """The text of each page without the lines that its site repeats."""
    return site_lines.drop_site_lines(_table(spark, root, "pages"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict for each document."""
    return line_rules.quality_report(_table(spark, root, "documents"))


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """The documents without later copies of passages that several documents share."""
    return passages.drop_repeated_passages(_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str, every: int = 50) -> DataFrame:
    """The five vectors with the highest inner products for each vector whose id ``every`` divides, among all vectors."""
    rows = _table(spark, root, "embeddings").withColumnRenamed("embedding", "vector")
    return nearest.nearest_rows(rows.where(F.col("vec_id") % every == 0), rows)
