"""Language identification by unigram pieces, summed over all segmentations.

A language is a probability for each piece of a fixed public vocabulary.  The probability of a word is the sum over all
ways to cut it into pieces, which a forward pass finds without listing them; a text's is the product over its words.
Pieces of unseen words still count, so a short text of rare words is told apart as well.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxpulse.llm.columns import unit_interval
from boxpulse.llm.words import WordRule, mix, run_codes, small_batches, text_bytes, word_codes

LETTERS = WordRule.of([(0x00, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])
SAMPLE_DOCUMENTS = 1000
LONGEST_PIECE = 16
LONGEST_WORD = 64
# The probability of a piece that a language was never seen with, and of a byte outside all pieces: one for all languages,
# so that other scripts and odd words speak for none.
UNSEEN = 1e-7
BYTE = 1e-7
# Probabilities are kept times this for each byte, so that those of the longest words stay within a double's range.
_SCALE = 1000.0
_WORD_START = np.uint64(0x632BE59BD9B4E019)
_SLOTS = np.uint64((1 << 20) - 1)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def letters_only(text: Column) -> Column:
    """``text`` with a space for each run of anything but letters and their marks."""
    return F.regexp_replace(text, r"[^\p{L}\p{M}]+", " ")


@dataclass
class LanguageModel:
    """Piece probabilities by language: row ``i`` of ``chances`` is for the piece with the code ``codes[i]``."""
    languages: list[str]
    codes: np.ndarray
    chances: np.ndarray

    def word_scores(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Log probabilities of words in each language."""
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        # The words from the longest down, so those that reach a place are always the first ones.
        reach = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0) + 1), side="right")
        scores = np.empty((len(order), len(self.languages)))
        sums, chances = [np.zeros(len(order), dtype=np.uint64)], [np.ones((len(order), len(self.languages)))]
        hit = np.zeros(len(_SLOTS_RANGE), dtype=bool)
        hit[self.codes & _SLOTS] = True
        for to in range(1, len(reach)):
            alive = reach[to]
            sums.append(sums[-1][:alive] + LETTERS.values[data[starts[:alive] + to - 1]] * _POWERS[to - 1])
            total = chances[-1][:alive] * (BYTE * _SCALE)
            for at in range(max(0, to - LONGEST_PIECE), to):
                code = mix((sums[to] - sums[at][:alive]) * _INVERSES[at])
                if not at:
                    code ^= _WORD_START
                rows = np.flatnonzero(hit[code & _SLOTS])
                piece = np.minimum(np.searchsorted(self.codes, code[rows]), len(self.codes) - 1)
                found = self.codes[piece] == code[rows]
                rows, piece = rows[found], piece[found]
                total[rows] += chances[at][rows] * self.chances[piece] * _SCALE ** (to - at)
            chances.append(total)
            if to > LONGEST_PIECE:
                chances[to - LONGEST_PIECE - 1] = sums[to - LONGEST_PIECE - 1] = None
            done = slice(reach[to + 1] if to + 1 < len(reach) else 0, alive)
            scores[order[done]] = np.log(total[done]) - to * np.log(_SCALE)
        return scores

    def text_scores(self, texts: pa.Array) -> np.ndarray:
        """Log probabilities of texts in each language; words beyond ``LONGEST_WORD`` bytes count in parts."""
        data, offsets = text_bytes(texts)
        words = word_codes(data, offsets, LETTERS)
        starts, ends, codes, owner = words.starts, words.ends, words.codes, words.text_of_word()
        more = (ends - starts - 1) // LONGEST_WORD
        if more.any():
            part = np.arange(len(starts) + more.sum()) - np.repeat(np.cumsum(more + 1) - more - 1, more + 1)
            starts, owner = np.repeat(starts, more + 1) + part * LONGEST_WORD, np.repeat(owner, more + 1)
            ends = np.minimum(np.repeat(ends, more + 1), starts + LONGEST_WORD)
            codes = mix(run_codes(LETTERS.values[data], starts))
        _, first, same = np.unique(codes, return_index=True, return_inverse=True)
        scores = self.word_scores(data, starts[first], (ends - starts)[first])
        return np.stack([np.bincount(owner, weights=column[same], minlength=len(texts)) for column in scores.T], axis=1)


_SLOTS_RANGE = range(1 << 20)
_POWERS = np.multiply.accumulate(np.array([1] + [0xD1342543DE82EF95] * LONGEST_WORD, dtype=np.uint64))
_INVERSES = np.multiply.accumulate(
    np.array([1] + [pow(0xD1342543DE82EF95, -1, 1 << 64)] * LONGEST_WORD, dtype=np.uint64))


def _piece_counts(vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor
        pieces = SentencePieceProcessor(model_proto=vocabulary.value)
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                ids, counts = np.unique(np.array(pieces.encode(text.lower()), dtype=np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(ids), pa.string()), pa.array(ids), pa.array(counts)],
                                                 names=["lang", "piece", "n"])
    return run


def learn_languages(labelled: DataFrame, sample: int = SAMPLE_DOCUMENTS, vocabulary: str | None = None) -> LanguageModel:
    """A model of the languages in ``labelled(doc_id, lang, text)``, from about ``sample`` documents of each.

    Rows without a language or a text teach nothing.  ``vocabulary`` is the path of a sentencepiece model.
    """
    from sentencepiece import SentencePieceProcessor
    with open(vocabulary or default_vocabulary(), "rb") as file:
        content = file.read()
    known = labelled.where("lang is not null and text is not null").select(
        "doc_id", "lang", letters_only(F.col("text")).alias("text"))
    sizes = {lang: n for lang, n in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros(0, dtype=np.uint64), np.zeros((0, 0)))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, sample / n)])
    chosen = known.where(unit_interval(F.xxhash64("doc_id", F.lit("sample"))) < share[F.col("lang")])
    shared = labelled.sparkSession.sparkContext.broadcast(content)
    counts = chosen.mapInArrow(_piece_counts(shared), "lang string, piece bigint, n bigint") \
        .groupBy("lang", "piece").agg(F.sum("n").alias("n")).collect()
    pieces, languages = SentencePieceProcessor(model_proto=content), sorted(sizes)
    table = np.zeros((pieces.get_piece_size(), len(languages)))
    for lang, piece, n in counts:
        table[piece, languages.index(lang)] = n
    table = UNSEEN + (1 - UNSEEN * len(table)) * table / np.maximum(1, table.sum(axis=0))
    names = [pieces.id_to_piece(i) for i in range(len(table))]
    usable = [i for i, name in enumerate(names) if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i))
              and re.fullmatch(r"▁?[^\x00-\x40\x5B-\x60\x7B-\x7F▁]+", name)
              and len(name.lstrip("▁").encode()) <= LONGEST_PIECE]
    codes = word_codes(*text_bytes(pa.array([names[i].lstrip("▁") for i in usable])), LETTERS).codes
    codes = np.where([names[i][0] == "▁" for i in usable], codes ^ _WORD_START, codes)
    # Pieces that differ in letter case alone are one.
    codes, same = np.unique(codes, return_inverse=True)
    chances = np.full((len(codes), len(languages)), UNSEEN)
    np.add.at(chances, same, table[usable] - UNSEEN)
    return LanguageModel(languages, codes, chances)


def _predict(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for whole in batches:
            for batch in small_batches(whole, "text"):
                scores = model.text_scores(batch["text"])
                chances = np.exp(scores - scores.max(axis=1, keepdims=True))
                best = scores.argmax(axis=1)
                own = {"lang_pred": pa.array([model.languages[i] for i in best], pa.string()),
                       "score": pa.array(1 / chances.sum(axis=1))}
                yield pa.RecordBatch.from_arrays([own.get(n, batch[n]) for n in batch.schema.names],
                                                 names=batch.schema.names)
    return run


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs(text, ...)`` in ``document``, with ``lang_pred`` and its probability ``score``.

    A text that is NULL or has no letter is ``und`` with score 0, as is every text if the model knows no language.
    Repeated rows get the same answer.
    """
    rows = docs.select(F.struct(*docs.columns).alias("document"), letters_only(F.col("text")).alias("text"),
                       F.lit(None).cast("string").alias("lang_pred"),
                       F.lit(None).cast("double").alias("score"))
    if model.languages:
        rows = rows.mapInArrow(_predict(docs.sparkSession.sparkContext.broadcast(model)), rows.schema)
    told = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.col("lang_pred").isNotNull()
    return rows.select("document", F.when(told, F.col("lang_pred")).otherwise("und").alias("lang_pred"),
                       F.when(told, F.col("score")).otherwise(0.0).alias("score"))


def language_report(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The language of every row of ``docs(doc_id, text, lang)``, learnt from two thirds of the labelled rows.

    ``held_out`` marks the last third, whose labels the model never saw.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = learn_languages(docs.where(~held_out), vocabulary=vocabulary)
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "document.doc_id", F.coalesce(F.crc32(F.col("document.doc_id").cast("string").cast("binary")) % 3 == 1,
                                      F.lit(False)).alias("held_out"), "lang_pred", "score")
