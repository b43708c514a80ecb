"""Spelling variants against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from boxpulse.llm import spelling
from tests.llm.corpus import ODD_TEXTS, documents


def one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def expected(counts: dict[str, int], ratio: int = 10) -> dict[str, tuple]:
    near = {w: [v for v in counts if v != w and one_edit_apart(v, w)] for w in counts}
    form = {}
    for w in counts:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= ratio * counts[w] else None
    result = {}
    for w in counts:
        root = w
        while form[root] is not None:
            root = form[root]
        result[w] = (form[w], root, counts[w], len(near[w]), counts.get(form[w]))
    return result


def found(spark, counts) -> dict[str, tuple]:
    rows = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n bigint")).collect()
    assert len(rows) == len(counts)
    return {r.word: tuple(r)[1:] for r in rows}


def made_up_words(seed: int) -> dict[str, int]:
    """Words over few letters, so that many are near, with runs of one letter and chains of forms."""
    rng, words = random.Random(seed), {}
    for _ in range(500):
        word = "".join(rng.choices("abé", k=rng.randint(1, 12)))
        words[word] = 10 ** rng.randint(0, 4) * rng.randint(1, 3)
    return words | {"a" * k: 10 ** (k % 5) for k in range(1, 15)}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_variants_equal_a_comparison_of_all_pairs(spark, seed):
    counts = made_up_words(seed)
    assert found(spark, counts) == expected(counts)


def test_states_with_many_words_are_cut_without_losing_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "GROUP_WORDS", 5)
    monkeypatch.setattr(spelling, "BUCKET_LETTERS", 500)
    counts = made_up_words(4)
    assert found(spark, counts) == expected(counts)


def test_very_long_words_and_one_word_or_none(spark):
    long = "ab" * 20_000
    counts = {long: 50, long[:-1]: 5, long[1:]: 3, "c" + long: 1}
    assert {w: v[:2] for w, v in found(spark, counts).items()} == {
        long: (None, long), long[:-1]: (long, long), long[1:]: (long, long), "c" + long: (long, long)}
    assert found(spark, {"alone": 3}) == {"alone": (None, "alone", 3, 0, None)}
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n bigint")).collect() == []


def test_rows_without_a_word_go_and_repeated_words_add_up(spark):
    words = spark.createDataFrame([(None, 5), ("mistake", 6), ("mistake", 6), ("mistoke", 1)], "word string, n bigint")
    assert {tuple(r) for r in spelling.spelling_variants(words).collect()} == {
        ("mistake", None, "mistake", 12, 1, None), ("mistoke", "mistake", "mistake", 1, 1, 12)}


def test_vocabulary_counts_whole_texts(spark):
    texts = ODD_TEXTS + ["Strassen STRASSEN straßen, straßen; Éléphant Éléphant xćreading reading"] * 2
    counts = Counter()
    for text in texts:
        counts.update(re.sub("[A-Z]", lambda m: m[0].lower(), run)
                      for run in re.findall("[A-Za-zÀ-ÿ]+", text or "") if len(run) >= 7)
    docs = documents(spark, texts).withColumnsRenamed({"source": "word", "n_chars": "n"})
    assert {r.word: r.n for r in spelling.vocabulary(docs).collect()} == {w: n for w, n in counts.items() if n > 1}
