"""Sharding by weighted rendezvous hashing.

Every shard draws a number for a record from the record's key and its own, scaled by its weight; the record goes to the
highest draw.  A shard's draws do not depend on the other shards, so one more shard takes records only into itself, and
each shard's share follows its weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxpulse.llm.columns import unit_interval
from boxpulse.llm.numbering import block_of, number_rows, running_counts
from boxpulse.llm.storage import stored


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, of a key; a NULL key has a shard as any other key has."""
    named = F.coalesce(key.cast("string"), F.lit(""))
    draws = [F.struct((F.lit(float(w)) / -F.log(unit_interval(F.xxhash64(named, F.lit(shard))))).alias("draw"),
                      F.lit(shard).alias("shard")) for shard, w in enumerate(weights)]
    return F.array_max(F.array(*draws))["shard"]


def assign_shards(docs: DataFrame, weights: Sequence[float], key: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard``, which replaces a column of that name.  No row moves between tasks.

    Rows with equal keys share a shard.
    """
    return docs.withColumn("shard", rendezvous_shard(F.col(key), weights))


def shard_manifest(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Where each document of ``docs(doc_id, text)`` lies when ``shards`` equal shards hold them.

    ``size`` is the text's UTF-8 bytes plus 8 for the key, ``text_crc32`` the checksum of those bytes (of none for a
    NULL text), ``slot`` the document's place in its shard, without gaps from 0, and ``grown_shard`` its shard once
    there is one more.  Rows that repeat a ``doc_id`` lie in one shard, in slots of their own.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).cast("long").alias("text_crc32"),
        rendezvous_shard(F.col("doc_id"), [1.0] * shards).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"),
        block_of(F.col("doc_id"), docs.count()).alias("block"))
    counts = stored(running_counts(rows.groupBy("shard", "block").agg(F.count("*").alias("n")), ["shard"], ["block"]))
    return number_rows(rows, counts, ["shard", "block"], ["doc_id", "size", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("position").alias("slot"),
        "grown_shard")
