"""Mixing sources to target weights by systematic sampling.

A source's target over its size is the number of copies expected of each of its documents.  Along the documents of the
source that expectation is summed up, one random offset is added, and a document is emitted once for every whole number
that its own share crosses.  Documents are lined up by length, so every length is taken at the source's rate and the
words taken come near the target, however uneven the documents are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxpulse.llm.columns import spaced_words, unit_interval
from boxpulse.llm.numbering import block_of, number_rows, running_counts
from boxpulse.llm.storage import stored

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_COPIES = 2.0


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   most: float = MOST_COPIES) -> DataFrame:
    """``sizes(source, source_size)``, one row a source, with its ``target``.

    Sources in code-point order, NULL last, take ``weights`` in turn and share out ``share`` times the total size.  No
    target exceeds ``most`` times its source's size; what is left over goes to the other sources by weight.
    """
    in_order, everything = Window.orderBy(F.col("source").asc_nulls_last()), Window.partitionBy()
    turn = F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights))).cast("int")
    weighed = sizes.withColumn("weight", F.array(*[F.lit(float(w)) for w in weights])[turn]) \
        .withColumn("limit", F.lit(float(most)) * F.col("source_size"))
    # Sources fill up in the order of limit over weight.  The level is what a unit of weight gets after the full ones.
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = (F.lit(float(share)) * F.sum("source_size").over(everything) - full) / open_weight
    levels = weighed.withColumn("level", level).withColumn(
        "level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everything))
    return levels.select("source", "source_size", F.coalesce(
        F.least("limit", F.col("level") * F.col("weight")), "limit").alias("target"))


def planned_copies(rows: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   most: float = MOST_COPIES, seed: int = 17) -> DataFrame:
    """``rows(doc_id, source, size, ...)`` with ``source_size``, ``target`` and ``copies``.

    Reruns with one ``seed`` agree.  Documents of size 0 are sampled like others and take no words.
    """
    step = F.when(F.col("size") > 0, F.floor(4 * F.log2("size")).cast("int") + 1).otherwise(0)
    rows = rows.withColumn("step", step).withColumn("block", block_of(F.col("doc_id"), rows.count()))
    counts = stored(rows.groupBy("source", "step", "block").agg(F.count("*").alias("n"), F.sum("size").alias("words")))
    targets = source_targets(counts.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    placed = running_counts(counts.drop("words"), ["source"], ["step", "block"])
    placed = stored(placed.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
                    .drop("of", "n"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    numbered = number_rows(rows, placed, ["source", "step", "block"], ["size", "doc_id"])
    return numbered.withColumn("copies", _crossings(F.col("position"), rate, unit_interval(F.xxhash64(F.lit(seed))))) \
        .select(*[c for c in rows.columns if c not in ("step", "block")], "source_size", "target", "copies")


def _crossings(position: Column, rate: Column, offset: Column) -> Column:
    crossed = F.floor((position + 1) * rate + offset) - F.floor(position * rate + offset)
    return F.least(crossed, F.ceil(rate)).cast("int")


def mixture_report(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """What the mix takes of every row of ``docs(doc_id, source, text)``, measured in words split at white space."""
    sizes = stored(docs.select("doc_id", "source", F.size(spaced_words(F.col("text"))).cast("long").alias("size")))
    return planned_copies(sizes, weights, share).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken."""
    rows = docs.select(F.struct(*docs.columns).alias("document"), "doc_id", "source",
                       F.size(spaced_words(F.col("text"))).cast("long").alias("size"))
    taken = planned_copies(rows, weights, share).where("copies > 0")
    return taken.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")
