"""Removing passages that stand in several documents, by content-defined chunks.

A gear hash rolls over each text's words, and a text is cut where the hash is smaller than at the words around.  Cuts
thus depend on the nearby words alone: words inserted before a passage don't move the cuts within it, and equal passages
fall into equal chunks.  Chunks are compared by digest over the whole corpus, and then spans of neighbouring repeated
chunks, each long enough to count as a passage: phrases that only stand apart elsewhere make no repeated span.
Overlapping repeated spans form a run.  A run stays whole if it is the longest, or the first of the longest, to hold one
of its spans; all others are cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxpulse.llm.columns import rewritten
from boxpulse.llm.storage import stored
from boxpulse.llm.words import SPACED, Words, mix, run_codes, small_batches, text_bytes, word_codes

ROLLING_WORDS = 3
REACH = 4
LEAST_WORDS = 16
MOST_WORDS = 24
# The low bits of a chunk's digest hold its number of words, at most MOST_WORDS.
SIZE_BITS = np.uint64(31)


def chunk_starts(words: Words) -> np.ndarray:
    """The first words of all chunks, in order; every text with words begins one.

    Cuts that the hash makes lie more than ``REACH`` words apart.  Where it makes none for ``MOST_WORDS`` words, as in
    one word said over and over, cuts follow the last one at that distance.
    """
    owner = words.text_of_word()
    gear, rolled = mix(words.codes + np.uint64(1)), np.zeros(len(owner), dtype=np.uint64)
    for back in range(1, ROLLING_WORDS + 1):
        rolled[back:] += np.where(owner[back:] == owner[:-back], gear[:-back] << np.uint64(back), np.uint64(0))
    rolled, cut = mix(rolled), np.ones(len(owner), dtype=bool)
    for away in range(1, REACH + 1):
        other = owner[away:] != owner[:-away]
        cut[away:] &= (rolled[away:] < rolled[:-away]) & ~other
        cut[:-away] &= (rolled[:-away] <= rolled[away:]) | other
    # A text's first words have no full distance behind them.
    cut[words.first[:-1][words.counts() > 0]] = True
    starts = np.flatnonzero(cut)
    more = np.maximum(np.diff(np.append(starts, len(cut))) - 1, 0) // MOST_WORDS
    nth = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more) + 1
    return np.sort(np.concatenate((starts, np.repeat(starts, more) + nth * MOST_WORDS)))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in small_batches(whole, "text"):
            words = word_codes(*text_bytes(batch["text"]), SPACED)
            starts = chunk_starts(words)
            codes = mix(run_codes(words.codes, starts)) if len(starts) else np.zeros(0, dtype=np.uint64)
            sizes = np.diff(np.append(starts, len(words.codes))).astype(np.uint64)
            codes = (codes & ~SIZE_BITS | sizes).view(np.int64)
            first = np.searchsorted(starts, words.first)
            yield pa.RecordBatch.from_arrays(
                [batch["document"], pa.ListArray.from_arrays(first.astype(np.int32), codes)],
                names=["document", "chunks"])


def _flat(lists: pa.ListArray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The row of each struct in ``lists``, and the structs' fields."""
    rows = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    return rows, [field.to_numpy(zero_copy_only=False) for field in lists.flatten().flatten()]


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shortest spans of ``LEAST_WORDS`` words or more in each document's sorted ``chunks(at, digest)``.

    Spans of one chunk find passages of one chunk.  Those of two or more begin and end at every chunk, so together they
    cover a passage to both its ends and tie its chunks to each other.
    """
    for batch in batches:
        row, (at, digest) = _flat(batch["chunks"])
        digest, place = digest.view(np.uint64), np.arange(len(at))
        words = np.concatenate(([0], np.cumsum((digest & SIZE_BITS).astype(np.int64))))
        edge = np.flatnonzero(np.concatenate(([True], (np.diff(row) != 0) | (np.diff(at) != 1), [True])))
        stretch = np.searchsorted(edge, place, side="right")
        ahead = np.maximum(np.searchsorted(words, words[:-1] + LEAST_WORDS), place + 2)
        behind = np.minimum(np.searchsorted(words, words[1:] - LEAST_WORDS, side="right") - 1, place - 1)
        on, back, alone = map(np.flatnonzero, (
            ahead <= edge[stretch], behind >= edge[stretch - 1], np.diff(words) >= LEAST_WORDS))
        begin, end = np.unique(np.stack((np.concatenate((on, behind[back], alone)),
                                         np.concatenate((ahead[on], back + 1, alone + 1)))), axis=1)
        code = np.zeros(len(begin), dtype=np.uint64)
        for step in range((end - begin).max(initial=0)):
            within = begin + step < end
            code[within] = mix(code[within] + digest[begin[within] + step])
        yield pa.RecordBatch.from_arrays(
            [batch["document"].take(pa.array(row[begin])), pa.array(at[begin], pa.int32()),
             pa.array(at[begin] + end - begin, pa.int32()), pa.array(code.view(np.int64))],
            names=["document", "begin", "end", "code"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs that each document's sorted repeated ``spans(begin, end, code)`` form where they overlap.

    ``marks`` has 2 * chunk for the run's chunks, and 2 * chunk + 1 for those that repeat a span of the run itself.
    """
    for batch in batches:
        row, (begin, end, code) = _flat(batch["spans"])
        begin, end = begin.astype(np.int64), end.astype(np.int64)
        reach = np.maximum.accumulate((row << 32) + end)
        new = np.ones(len(row), dtype=bool)
        new[1:] = (row[1:] << 32) + begin[1:] >= reach[:-1]
        first, run = np.flatnonzero(new), np.cumsum(new) - 1
        last = np.append(first[1:], len(row)) - 1
        size = (reach[last] & 0xFFFFFFFF) - begin[first]
        offset = np.concatenate(([0], np.cumsum(size)))
        again = np.ones(len(row), dtype=bool)
        order = np.lexsort((begin, code, run))
        again[order[:1]] = False
        again[order[1:]] = (code[order[1:]] == code[order[:-1]]) & (run[order[1:]] == run[order[:-1]])
        place, change = offset[run] + begin - begin[first][run], np.zeros(offset[-1] + 1, dtype=np.int64)
        np.add.at(change, place[again], 1)
        np.add.at(change, (place + end - begin)[again], -1)
        chunk = np.arange(offset[-1]) - np.repeat(offset[:-1] - begin[first], size)
        marks = 2 * chunk + (np.cumsum(change)[:-1] > 0)
        yield pa.RecordBatch.from_arrays(
            [batch["document"].take(pa.array(row[first])), pa.array(begin[first], pa.int32()),
             pa.array(size, pa.int32()),
             pa.ListArray.from_arrays(np.append(first, len(row)).astype(np.int32), pa.array(code, pa.int64())),
             pa.ListArray.from_arrays(offset.astype(np.int32), pa.array(marks, pa.int32()))],
            names=["document", "begin", "size", "codes", "marks"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the later copies in ``repeats``, which has 2 * chunk + 1 for those and 2 * chunk for a first copy."""
    for whole in batches:
        for batch in small_batches(whole, "text"):
            words = word_codes(*(content := text_bytes(batch["text"])), SPACED)
            starts = np.append(chunk_starts(words), len(words.codes))
            texts, repeated, removed = batch["text"].to_pylist(), [0] * batch.num_rows, [0] * batch.num_rows
            for text, marks in enumerate(batch["repeats"].to_pylist()):
                if not marks:
                    continue
                marks, base = np.sort(np.array(marks)), int(np.searchsorted(starts, words.first[text]))
                chunks, later = base + (marks >> 1), marks & 1 == 1
                begin, end, pieces, at = starts[chunks], starts[chunks + 1], [], content[1][text]
                for run in np.split(np.arange(len(chunks)), np.flatnonzero(np.diff(chunks) > 1) + 1):
                    if end[run[-1]] - begin[run[0]] < LEAST_WORDS:
                        continue
                    repeated[text] += int(end[run[-1]] - begin[run[0]])
                    for chunk in run[later[run]]:
                        removed[text] += int(end[chunk] - begin[chunk])
                        pieces.append(content[0][at:words.starts[begin[chunk]]].tobytes())
                        at = words.starts[end[chunk]] if end[chunk] < words.first[text + 1] else content[1][text + 1]
                texts[text] = (b"".join(pieces) + content[0][at:content[1][text + 1]].tobytes()).decode()
            own = {"text": pa.array(texts, pa.string()), "n_repeated": pa.array(repeated, pa.int64()),
                   "n_removed": pa.array(removed, pa.int64())}
            yield pa.RecordBatch.from_arrays([own.get(n, batch[n]) for n in batch.schema.names],
                                             names=batch.schema.names)


def _document_code():
    return F.xxhash64("doc_id", "text")


def repeated_chunks(docs: DataFrame) -> DataFrame:
    """``(document, repeats)``: the chunks of each document in passages that stand elsewhere too, in it or in others.

    A document is named by a hash of its row.  Of the runs that hold a span, the longest keeps it, and of equally long
    ones that in the document with the smallest name.  A run that keeps a span stays whole, so a passage is not torn
    because a part of it also stands alone.  Spans are only formed of digests that occur twice.
    """
    chunks = stored(docs.select(_document_code().alias("document"), "text").mapInArrow(
        _digests, "document bigint, chunks array<bigint>"))
    placed = chunks.select("document", F.posexplode("chunks").alias("at", "digest"))
    shared = placed.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1").select("digest")
    copies = placed.join(shared, "digest").groupBy("document").agg(
        F.sort_array(F.collect_set(F.struct("at", "digest"))).alias("chunks"))
    spans = stored(copies.mapInArrow(_spans, "document bigint, begin int, end int, code bigint"))
    shared = spans.groupBy("code").agg(F.count("*").alias("n")).where("n > 1").select("code")
    runs = stored(spans.join(shared, "code").groupBy("document").agg(
        F.sort_array(F.collect_list(F.struct("begin", "end", "code"))).alias("spans")).mapInArrow(
        _runs, "document bigint, begin int, size int, codes array<bigint>, marks array<int>"))
    keepers = runs.select(F.explode("codes").alias("code"), F.struct(
        (-F.col("size")).alias("size"), "document", "begin").alias("run")).groupBy("code").agg(F.min("run").alias("run"))
    kept = keepers.select("run.document", "run.begin", F.lit(0).alias("later")).distinct()
    later = F.coalesce("later", F.lit(1))
    return runs.join(kept, ["document", "begin"], "left").select("document", F.transform(
        "marks", lambda mark: mark.bitwiseOR(later)).alias("marks")).groupBy("document").agg(
        F.flatten(F.collect_list("marks")).alias("repeats"))


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text, ...)`` with later copies of passages cut out, and ``n_repeated`` and ``n_removed``.

    These count words in passages of ``LEAST_WORDS`` words or more that stand elsewhere too, and those cut out here.
    A copy of a whole document keeps no words.  Letter case and white space don't tell passages apart.  Rows that repeat
    both ``doc_id`` and text are one document, so they lose nothing to each other.  A NULL text stays NULL.
    """
    repeats = repeated_chunks(docs).withColumnRenamed("document", "code")
    marked = docs.select(F.struct(*docs.columns).alias("document"), "text", _document_code().alias("code")).join(
        repeats, "code", "left").select("document", "text", "repeats", F.lit(0).cast("long").alias("n_repeated"),
                                        F.lit(0).cast("long").alias("n_removed"))
    cut = marked.mapInArrow(_cut, marked.schema)
    own = ["n_repeated", "n_removed"]
    return cut.select(*rewritten([c for c in docs.columns if c not in own], F.col("text")), *own)
