"""Cases that once went wrong: other scripts, blank lines, repeated rows, small sites and large benchmarks."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from boxpulse.llm import decontamination, languages, line_rules, near_duplicates, site_lines
from boxpulse.llm.words import text_bytes, word_codes
from tests.llm.corpus import documents, near_copies, sentence


@pytest.fixture(scope="module")
def model(spark):
    """Two made-up languages, one with far less text."""
    rng = random.Random(1)
    texts = [" ".join(rng.choices(words, k=60)) for words, n in (
        (["the", "house", "where", "thing", "other"], 90), (["das", "haus", "wohin", "dinge", "andere"], 6)) for _ in range(n)]
    return languages.learn_languages(documents(spark, texts, lang=["en"] * 90 + ["de"] * 6))


def test_word_scores_equal_the_sum_over_all_segmentations(model):
    chance = dict(zip(model.codes.tolist(), model.chances))

    def piece(text: str, first: bool):
        code = word_codes(*text_bytes(languages.pa.array([text])), languages.LETTERS).codes[0]
        return chance.get(int(code ^ languages._WORD_START if first else code))

    def total(word: str, at: int = 0):
        if at == len(word):
            return np.ones(len(model.languages))
        out = languages.BYTE * total(word, at + 1)
        for to in range(at + 1, len(word) + 1):
            if (p := piece(word[at:to], at == 0)) is not None:
                out = out + p * total(word, to)
        return out
    for word in ("house", "andere", "wherethe", "qxz", "a"):
        assert model.text_scores(languages.pa.array([word]))[0] == pytest.approx(np.log(total(word)))


def test_symbols_and_other_scripts_change_no_language(spark, model):
    english = "the house where the other thing"
    texts = [english, english + "▬" * 40, english + "＿" * 30, english + " ສະບາຍດີຕອນເຊົ້າທຸກຄົນມື້ນີ້ອາກາດດີ",
             english + " สวัสดีตอนเช้าทุกคนวันนี้อากาศดีมาก", "ສະບາຍດີຕອນເຊົ້າ" * 40, "▬" * 9]
    rows = languages.identify_languages(documents(spark, texts), model).collect()
    assert [r.lang_pred for r in rows[:5]] == ["en"] * 5 and all(r.score > 0.99 for r in rows[:5])
    assert all(0 <= r.score <= 1 and not math.isnan(r.score) for r in rows)
    assert (rows[6].lang_pred, rows[6].score) == ("und", 0)


def test_blank_lines_reject_no_document(spark):
    rng = random.Random(2)
    text = ("\n" + " " * 200 + "\n").join(sentence(rng, 20) + "." for _ in range(5))
    assert [r.text for r in line_rules.clean_documents(documents(spark, [text])).collect()] == [text]


def test_a_table_delivered_twice_loses_its_repeats(spark):
    docs = documents(spark, near_copies())
    nameless = docs.limit(3).selectExpr("cast(null as bigint) doc_id", "concat('other ', text) text", "lang", "source", "n_chars")
    once = sorted(r.doc_id for r in near_duplicates.drop_near_duplicates(docs).collect())
    twice = near_duplicates.drop_near_duplicates(docs.union(docs).union(nameless).union(nameless)).collect()
    assert sorted(r.doc_id for r in twice if r.doc_id is not None) == once
    texts = [r.text for r in twice if r.doc_id is None]
    assert len(texts) == len(set(texts)) > 0


def test_small_sites_lose_menus_and_single_pages_nothing(spark):
    pages = [(i, f"http://two.example/{i}", f"<p>Menu</p><p>Text {i}</p>") for i in range(2)]
    pages += [(2, "http://one.example/", "<p>Menu</p><p>Text 2</p>")]
    pages += [(3 + i, f"http://ten.example/{i}", f"<p>{'Said twice' if i < 2 else i}</p>") for i in range(10)]
    rows = site_lines.drop_site_lines(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()
    text = {r.page_id: r.text for r in rows}
    assert [text[i] for i in range(5)] == ["Text 0", "Text 1", "Menu\nText 2", "Said twice", "Said twice"]


def test_a_benchmark_in_parts_finds_what_one_part_finds(spark, monkeypatch):
    rng = random.Random(3)
    items = [sentence(rng, 30) for _ in range(12)]
    texts = [f"{sentence(rng, 20)} {' '.join(items[i % 12].split()[5:5 + i])} {items[-1]}" for i in range(25)]
    frame = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    run = lambda: sorted(map(tuple, decontamination.contamination_report(documents(spark, texts), frame).collect()))
    whole = run()
    monkeypatch.setattr(decontamination, "PART_WORDS", 100)
    assert run() == whole
