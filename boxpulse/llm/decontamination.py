"""Removing benchmark passages from training texts.

The benchmark's items become a suffix automaton, which every task streams its documents through, tracking the longest
run of words that also stands in an item.  Runs of ten words, or of a whole shorter item, are hits.  Hit passages are cut
out, and documents that consist of them for the most part are dropped.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxpulse.llm.columns import rewritten
from boxpulse.llm.storage import stored
from boxpulse.llm.suffix_automaton import SuffixAutomaton
from boxpulse.llm.words import ALPHANUMERIC, mix, small_batches, text_bytes, word_codes

WINDOW = 10
PART_WORDS = 500_000
MOST_COVERED = 0.5


def _parts(items: DataFrame) -> Iterator[list[tuple[str, list[int]]]]:
    """The items' words, in parts of bounded size."""
    part, words = [], 0
    for row in items.select(F.col("item_id").cast("string"), "text").where("text is not null").toLocalIterator():
        codes = word_codes(*text_bytes(pa.array([row[1]])), ALPHANUMERIC).codes
        part.append((row[0], codes.tolist()))
        words += len(codes)
        if words >= PART_WORDS:
            yield part
            part, words = [], 0
    if part:
        yield part


def _pairs(codes: np.ndarray) -> np.ndarray:
    return mix(codes[:-1]) + codes[1:]


class _Screen:
    """Finds the stretches of a text whose every pair of neighbours also stands in an item: no match leaves them."""

    def __init__(self, part: list[tuple[str, list[int]]]) -> None:
        self.least = min((min(WINDOW, len(words)) for _, words in part if words), default=WINDOW)
        known = [np.array(words, dtype=np.uint64) for _, words in part]
        if self.least > 1:
            known = [_pairs(words) for words in known if len(words) > 1]
        self.known = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *known]))
        self.table = np.zeros(1 << 20, dtype=bool)
        self.table[self.known & np.uint64((1 << 20) - 1)] = True

    def stretches(self, codes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int]]:
        steps = _pairs(codes) if self.least > 1 else codes
        good = self.table[steps & np.uint64((1 << 20) - 1)]
        some = np.flatnonzero(good)
        if not len(some):
            return
        at = np.minimum(np.searchsorted(self.known, steps[some]), len(self.known) - 1)
        good[some] = self.known[at] == steps[some]
        if self.least > 1:
            ends = first[1:] - 1
            good[ends[(ends >= 0) & (ends < len(good))]] = False
        edges = np.flatnonzero(np.diff(np.concatenate(([0], good.astype(np.int8), [0]))))
        begins, stops = edges[::2], edges[1::2] + (self.least > 1)
        long = stops - begins >= self.least
        # Stretches of single words may run on into the next text.
        for begin, stop in zip(begins[long], stops[long]):
            cuts = first[np.searchsorted(first, begin, side="right"):np.searchsorted(first, stop)]
            yield from zip([begin, *cuts], [*cuts, stop])


def _find(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, screen = shared.value
        for whole in batches:
            for batch in small_batches(whole, "text"):
                found = word_codes(*(content := text_bytes(batch["text"])), ALPHANUMERIC)
                hit, names = np.zeros(len(found.codes), dtype=bool), {}
                for begin, stop in screen.stretches(found.codes, found.first):
                    text = int(np.searchsorted(found.first, begin, side="right")) - 1
                    for end, size, items in automaton.matches(found.codes[begin:stop].tolist()):
                        hit[begin + end - size:begin + end] = True
                        names.setdefault(text, set()).update(items)
                yield _with_hits(batch, found, content[1], hit, names)
    return run


def _with_hits(batch: pa.RecordBatch, found, offsets: np.ndarray, hit: np.ndarray, names: dict) -> pa.RecordBatch:
    """The batch with this part's hits added to those of earlier parts, as ranges of bytes."""
    ranges, items = batch["hits"].to_pylist(), batch["items"].to_pylist()
    total = np.zeros(batch.num_rows, dtype=np.int64)
    for text in {*names, *(i for i, r in enumerate(ranges) if r)}:
        own = slice(found.first[text], found.first[text + 1])
        starts, ends = found.starts[own] - offsets[text], found.ends[own] - offsets[text]
        marked = hit[own]
        for r in ranges[text]:
            marked |= (starts >= r["start"]) & (ends <= r["stop"])
        edges = np.flatnonzero(np.diff(np.concatenate(([0], marked.astype(np.int8), [0]))))
        ranges[text] = [{"start": int(starts[a]), "stop": int(ends[b - 1])} for a, b in zip(edges[::2], edges[1::2])]
        items[text] = sorted({*items[text], *names.get(text, ())}, key=lambda name: (name is None, name))
        total[text] = marked.sum()
    own = {"hits": pa.array(ranges, batch.schema.field("hits").type), "items": pa.array(items, pa.list_(pa.string())),
           "n_words": pa.array(found.counts().astype(np.int64)), "n_hit": pa.array(total)}
    return pa.RecordBatch.from_arrays([own.get(n, batch[n]) for n in batch.schema.names], names=batch.schema.names)


def find_benchmark_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs(text, ...)`` in ``document``, with what they share with ``items(item_id, text)``.

    ``n_words`` and ``n_hit`` count words (lower-cased letters, digits and non-ASCII characters) in all and in hits,
    ``hits`` are the byte ranges of hits and ``items`` the items hit, in the order of their names.  Texts that are NULL
    or have no words are never hit, and such items hit nothing.  Items that share an ``item_id`` count as one.

    A benchmark of more than ``PART_WORDS`` words is taken in parts, each of which passes over the documents once.  What is
    found is written to the checkpoint folder before the next part is loaded, so a task holds one part at a time.
    Repeated rows are searched alike.
    """
    content = [F.col("text"), F.struct(*docs.columns).alias("document")]
    found = docs.select(*content, *[F.lit(None if "array" in kind else 0).cast(kind).alias(name) for name, kind in (
        ("n_words", "bigint"), ("n_hit", "bigint"))], F.expr("cast(array() as array<struct<start: bigint, stop: bigint>>)")
        .alias("hits"), F.expr("cast(array() as array<string>)").alias("items"))
    shared = None
    for part in itertools.chain(_parts(items), [None]):
        if shared and part:
            found = stored(found)
            shared.destroy()
        if part or not shared:
            shared = docs.sparkSession.sparkContext.broadcast((SuffixAutomaton.of(part or [], WINDOW), _Screen(part or [])))
            found = found.mapInArrow(_find(shared), found.schema)
    return found


def contamination_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """For every row of ``docs(doc_id, text)``: its words, those in benchmark passages, and a digest of the items hit."""
    found = find_benchmark_passages(docs.select("doc_id", "text"), items)
    return found.select("document.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def remove_benchmark_passages(docs: DataFrame, items: DataFrame, most_covered: float = MOST_COVERED) -> DataFrame:
    """``docs`` without hit passages, and without documents of which hits cover more than ``most_covered``."""
    found = find_benchmark_passages(docs, items).where(F.col("n_hit") <= most_covered * F.col("n_words"))
    content = F.col("text").cast("binary")
    starts = F.concat(F.array(F.lit(0).cast("long")), F.col("hits.stop"))
    stops = F.concat(F.col("hits.start"), F.array(F.octet_length("text").cast("long")))
    left = F.transform(F.arrays_zip(starts.alias("a"), stops.alias("b")), lambda gap: F.substring(
        content, gap["a"].cast("int") + 1, (gap["b"] - gap["a"]).cast("int")).cast("string"))
    text = F.when(F.size("hits") > 0, F.array_join(left, "")).otherwise(F.col("text"))
    return found.select("document", text.alias("text")).select(rewritten(docs.columns, F.col("text")))
