"""Near-duplicate documents by HyperMinHash sketches, confirmed on whole shingle sets.

1. One pass over the texts turns each document's set of word shingles into a HyperMinHash sketch: every bucket holds
   the leading-zero count and a few mantissa bits of its smallest hash.  Documents with equal sets form one class.
2. Bands of registers bring similar classes together.  Each class is tied to the first one of every band it shares,
   unless the sketches' Jaccard estimate, corrected for chance collisions, rules out a common family.
3. The families, which are small beside the corpus, are compared on their whole sets.  A family beyond a block's size
   is cut into blocks that meet pairwise, so no task holds an unbounded group, and only the links that join a family
   together leave a task, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxpulse.llm.components import components
from boxpulse.llm.storage import small_side, stored
from boxpulse.llm.words import SPACED, mix, small_batches, text_bytes, word_codes

BANDS = 48
BAND_REGISTERS = 7
REGISTERS = BANDS * BAND_REGISTERS
MANTISSA_BITS = 10
# Two different smallest hashes agree in leading zeros once in three times, and in all mantissa bits.
CHANCE = 1 / 3 / 2 ** MANTISSA_BITS
FAMILY_SIMILARITY = 0.3
BLOCK_DOCUMENTS = 2000
BLOCK_SHINGLES = 1_000_000


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle codes of each text, end to end, and where each text's begin.

    A text of fewer words is one shingle; a text without words has none.
    """
    found = word_codes(*text_bytes(texts), SPACED)
    counts = found.counts()
    codes = found.codes.copy()
    for step in range(1, words):
        codes[:-step] = mix(codes[:-step]) + found.codes[step:]
    # The last words of a text begin no shingle, unless the text is shorter than one.
    left = np.repeat(found.first[1:], counts) - np.arange(len(codes))
    whole = left >= words
    for text in np.flatnonzero((counts > 0) & (counts < words)):
        own = found.codes[found.first[text]:found.first[text + 1]]
        code = np.uint64(len(own))
        for word in own:
            code = mix(np.array([code]))[0] ^ word
        codes[found.first[text]] = code
        whole[found.first[text]] = True
    owner, codes = found.text_of_word()[whole], mix(codes[whole])
    order = np.lexsort((codes, owner))
    owner, codes = owner[order], codes[order]
    new = np.ones(len(codes), dtype=bool)
    new[1:] = (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1])
    return codes[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def set_codes(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One code for each set, equal for equal sets; different sets share one with probability 2**-64."""
    total = np.concatenate(([np.uint64(0)], np.cumsum(mix(codes), dtype=np.uint64)))
    return mix(total[first[1:]] - total[first[:-1]]).view(np.int64)


def sketches(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """HyperMinHash registers, one row of ``REGISTERS`` for each set; all 0 for an empty set."""
    sets, high, low = len(first) - 1, codes >> np.uint64(32), codes & np.uint64(0xFFFFFFFF)
    owner = np.repeat(np.arange(sets), np.diff(first))
    least = np.full(sets * REGISTERS, 1 << 32, dtype=np.int64)
    np.minimum.at(least, owner * REGISTERS + (high * np.uint64(REGISTERS) >> np.uint64(32)).astype(np.int64),
                  low.astype(np.int64))
    # Leading zeros and mantissa: the smallest hash as a short floating-point number.
    fraction, exponent = np.frexp(least + 1.0)
    registers = ((32 - exponent).astype(np.int64) + 1 << MANTISSA_BITS) \
        + ((fraction - 0.5) * 2 ** (MANTISSA_BITS + 1)).astype(np.int64)
    registers = np.where(least < 1 << 32, registers, 0).astype(np.uint16).reshape(sets, REGISTERS)
    # An empty bucket borrows from a bucket that a hash of its number and the attempt names, alike in every document.
    filled = registers.copy()
    at, bucket = np.nonzero((registers == 0) & (np.diff(first) > 0)[:, None])
    attempt = 0
    while len(at):
        attempt += 1
        lender = mix(bucket.astype(np.uint64) + np.uint64(attempt * REGISTERS)) % np.uint64(REGISTERS)
        lent = registers[at, lender.astype(np.int64)]
        filled[at, bucket] = lent
        at, bucket = at[lent == 0], bucket[lent == 0]
    return filled


def estimate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Jaccard similarity of sketches row by row, corrected for registers that agree by chance."""
    return np.maximum(0, ((left == right).mean(axis=1) - CHANCE) / (1 - CHANCE))


def _sketch(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in small_batches(whole, "text"):
                codes, first = shingle_sets(batch["text"], words)
                sizes = np.diff(first)
                registers = [r.tobytes() if n else None for r, n in zip(sketches(codes, first), sizes)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array(sizes.astype(np.int64)), pa.array(set_codes(codes, first)),
                     pa.array(registers, pa.binary())], names=["doc_id", "n_shingles", "node", "registers"])
    return run


def _related(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right = (np.frombuffer(b"".join(batch[c].to_pylist()), dtype=np.uint16).reshape(-1, REGISTERS)
                       for c in ("registers", "first_registers"))
        yield batch.select(["a", "b"]).filter(pa.array(estimate(left, right) >= FAMILY_SIMILARITY))


def _links(words: int, similarity_percent: int):
    """Links that connect what is connected within a block, or within two blocks that meet."""
    def run(table: pa.Table) -> pa.Table:
        codes, first = shingle_sets(pa.concat_arrays(table["text"].chunks), words)
        ids = set_codes(codes, first)
        sizes = np.diff(first)
        _, shingle = np.unique(codes, return_inverse=True)
        order = np.argsort(shingle, kind="stable")
        holders = np.repeat(np.arange(len(ids)), sizes)[order]
        begin = np.searchsorted(shingle[order], np.arange(shingle.max(initial=-1) + 2))
        open_, found = np.ones(len(ids), dtype=bool), []
        for root in range(len(ids)):
            if not open_[root]:
                continue
            open_[root], reached = False, [root]
            while reached and open_.any():
                at = reached.pop()
                own = shingle[first[at]:first[at + 1]]
                shared = np.bincount(np.concatenate([holders[begin[s]:begin[s + 1]] for s in own]),
                                     minlength=len(ids))
                near = open_ & (100 * shared >= similarity_percent * (sizes + sizes[at] - shared))
                new = np.flatnonzero(near)
                open_[new] = False
                reached.extend(new)
                found.extend((ids[at], ids[x]) for x in new)
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, similarity_percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs(doc_id, text)``.

    Documents are linked if their sets of distinct ``shingle_words``-word shingles (words: lower-cased A-Z, split at
    ASCII white space) have a Jaccard similarity of ``similarity_percent`` or more.  ``component_id`` is the smallest
    ``doc_id`` that links lead to, and ``kept`` marks that document.

    A document of fewer words is one shingle.  A NULL, empty or blank text has no shingles and links with nothing.
    Rows that repeat a ``doc_id`` are each judged by their own text.  A row without ``doc_id`` takes the component of
    the documents with its very set; without any, its component is NULL and it is kept.
    Two documents at the similarity bound miss each other in all bands about once in 10**5 times.
    """
    docs = docs.select("doc_id", "text")
    sketch = stored(docs.mapInArrow(_sketch(shingle_words),
                                    "doc_id bigint, n_shingles bigint, node bigint, registers binary"))
    sets = stored(sketch.where("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("head"), F.first("n_shingles").alias("n_shingles"),
        F.first("registers").alias("registers")).where("head is not null"))
    families = components(_family_edges(sets))
    groups = components(_confirmed(docs, sets, families, shingle_words, similarity_percent))
    named = sets.select("node", "head").join(groups, "node", "left")
    first = named.where("component is not null").groupBy("component").agg(F.min("head").alias("first"))
    named = named.join(first, "component", "left").select("node", F.coalesce("first", "head").alias("component_id"))
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return sketch.drop("registers").join(named, "node", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def _family_edges(sets: DataFrame) -> DataFrame:
    """Classes that share a band with the first class of that band and may belong to its family."""
    width = 2 * BAND_REGISTERS
    bands = sets.select("node", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda i: F.xxhash64(i, F.substring(F.col("registers"), i * width + 1, F.lit(width))))).alias("band"))
    first = bands.groupBy("band").agg(F.min("node").alias("b"), F.max("node").alias("last")).where("b < last")
    pairs = bands.join(first.select("band", "b"), "band").where("node <> b").select(F.col("node").alias("a"), "b")
    left = sets.select(F.col("node").alias("a"), "registers")
    right = sets.select(F.col("node").alias("b"), F.col("registers").alias("first_registers"))
    return pairs.distinct().join(left, "a").join(right, "b").select("a", "b", "registers", "first_registers") \
        .mapInArrow(_related, "a bigint, b bigint")


def _confirmed(docs: DataFrame, sets: DataFrame, families: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between classes of a family, from the whole sets of one document of each class."""
    members = families.join(sets.select("node", "head", "n_shingles"), "node")
    blocks = members.groupBy("component").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    members = stored(members.join(blocks, "component").select(
        F.col("head").alias("doc_id"), "component", "blocks",
        F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block")))
    # Each block meets itself and every other block of its family; a family of one block is one task's work.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    met = docs.join(small_side(members), "doc_id").select("text", "component", "block", other).select(
        "text", "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    return met.groupBy("component", "low", "high").applyInArrow(_links(words, percent), "a bigint, b bigint")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity_percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest ``doc_id``.

    Of rows that repeat a kept ``doc_id`` and its text, one stays, as of rows without ``doc_id`` that have one text.
    """
    groups = near_duplicate_groups(docs, shingle_words, similarity_percent)
    ids = stored(groups.groupBy("doc_id").agg(F.max("kept").alias("kept"), (F.count("*") > 1).alias("repeated"))
                 .where("not kept and doc_id is not null or repeated"))
    repeated = ids.where("repeated and (kept or doc_id is null)").select(F.col("doc_id").alias("id"))
    dropped = ids.where("doc_id is not null and (repeated or not kept)").select("doc_id")
    left = docs.join(small_side(dropped), "doc_id", "left_anti").select(docs.columns)
    if repeated.isEmpty():
        return left
    if not repeated.where("id is null").isEmpty():
        left = left.where("doc_id is not null")
    again = docs.join(small_side(repeated), F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")
    return left.unionByName(again.dropDuplicates(["doc_id", "text"]))
