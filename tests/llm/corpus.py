"""Small corpora made up for the tests, and brute-force versions of what operators compute."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Texts that operators must take without harm: none, empty, blank, one word, symbols, non-ASCII, one long word, long.
ODD_TEXTS = [None, "", " \n\t ", "word", "*** ### |", "überraschung café 北京 \U0001F600", "x" * 5000, "of " * 3000,
             "a\n\na\nb\n", "tab\tand\rreturn\x0b\x0c end"]


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 6))) for _ in range(words))


def documents(spark, texts, **columns):
    """``documents`` with these texts, numbered from 0, in two sources and without a language unless given."""
    rows = [(i, t, columns.get("lang", [None] * len(texts))[i], [None, "b", "a"][i % 3], len(t or ""))
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def near_copies(seed: int = 5) -> list[str]:
    """Texts with exact copies, and families of copies with few to many words changed."""
    rng, texts = random.Random(seed), []
    for _ in range(12):
        base = sentence(rng, rng.choice([6, 40, 200])).split()
        for _ in range(6):
            copy = [sentence(rng, 1) if rng.random() < 0.02 * rng.randint(0, 6) else w for w in base]
            texts.append(" ".join(copy))
    return texts + texts[:5]


def spaced(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
