"""Corpus operators against brute force, and on odd rows."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from boxpulse.llm import (decontamination, languages, licences, line_rules, mixing, near_duplicates, passages, sharding,
                          site_lines, surrogates)
from tests.llm.corpus import ODD_TEXTS, SCHEMA, documents, near_copies, sentence, spaced


def by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def test_near_duplicates_equal_the_components_of_all_pairs(spark):
    texts = near_copies() + ODD_TEXTS
    sets = []
    for text in texts:
        w = [x.lower() for x in spaced(text)]
        sets.append({tuple(w[i:i + 2]) for i in range(max(1, len(w) - 1))} if w else set())
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = [new if c == old else c for c in component]
    found = by_id(near_duplicates.near_duplicate_groups(documents(spark, texts), shingle_words=2))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {
        i: (len(sets[i]), component[i], component[i] == i) for i in range(len(texts))}


def test_families_beyond_a_block_are_compared_block_by_block(spark, monkeypatch):
    docs = documents(spark, near_copies(8))
    whole = by_id(near_duplicates.near_duplicate_groups(docs, 2))
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 2)
    assert by_id(near_duplicates.near_duplicate_groups(docs, 2)) == whole


def test_contamination_equals_a_search_for_every_window(spark):
    rng = random.Random(3)
    items = [sentence(rng, n) for n in (30, 12, 10, 4, 1)] + [None, "", "..."]
    items.append(items[0] + " " + items[1])
    texts = ODD_TEXTS + [sentence(rng, 60) for _ in range(5)]
    for item in items:
        words = (item or "").split()
        texts += [sentence(rng, 9) + " " + " ".join(words[:k]).upper() + ", " + sentence(rng, 5) for k in (3, 9, 11, 40)]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    split = lambda text: word.findall((text or "").translate(lower))
    found = by_id(decontamination.contamination_report(
        documents(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")))
    for i, text in enumerate(texts):
        words, hit, names = split(text), set(), set()
        for name, item in enumerate(map(split, items)):
            size = min(10, len(item))
            windows = {tuple(item[k:k + size]) for k in range(len(item) - size + 1)} if size else ()
            for k in range(len(words) - size + 1) if size else ():
                if tuple(words[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    names.add(str(name))
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        assert tuple(found[i])[1:] == (len(words), len(hit), len(names), digest, bool(hit)), text


def test_benchmark_passages_are_cut_and_the_rest_stays(spark):
    rng = random.Random(4)
    item, before, after = sentence(rng, 20), sentence(rng, 30), sentence(rng, 30)
    docs = documents(spark, [f"{before} é {item} ü {after}", before, item, None])
    left = by_id(decontamination.remove_benchmark_passages(
        docs, spark.createDataFrame([(1, item)], "item_id bigint, text string")))
    assert {i: r.text for i, r in left.items()} == {0: f"{before} é  ü {after}", 1: before, 3: None}
    assert left[0].n_chars == len(left[0].text)


def test_quality_measures_equal_a_plain_count(spark):
    rng = random.Random(6)
    texts = ODD_TEXTS + near_copies() + [sentence(rng, 20) + " x y z " + sentence(rng, 20) + " x y z"]
    found = by_id(line_rules.quality_report(documents(spark, texts)))
    for i, text in enumerate(texts):
        words, lines = spaced(text), [line for line in (text or "").split("\n") if spaced(line)]
        runs = list(zip(words, words[1:], words[2:]))
        times = Counter(runs)
        again = {k + j for k, run in enumerate(runs) if times[run] > 1 for j in range(3)}
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                    len(lines) - len(set(lines)), len(again))
        assert tuple(found[i])[1:6] == expected, text
        assert found[i].base_failed == (len(words) < 50 or 2 * len(again) > len(words))


def test_failing_lines_go_and_documents_of_them_are_rejected(spark):
    rng = random.Random(7)
    good, menu = sentence(rng, 80) + ".", " | ".join(sentence(rng, 10).split())
    menus = [" | ".join(sentence(rng, 10).split()) for _ in range(9)]
    left = by_id(line_rules.clean_documents(documents(spark, [f"{good}\n{menu}", good, "\n".join([*menus, good[:300]])])))
    assert {i: r.text for i, r in left.items()} == {0: good, 1: good}
    assert {r.n_chars for r in left.values()} == {len(good)}


def test_a_long_line_may_mention_a_notice_but_a_notice_goes(spark):
    rng = random.Random(12)
    article = f"{sentence(rng, 60)} changed its privacy policy {sentence(rng, 60)}."
    notice = "By continuing you accept our Terms of Service and Privacy Policy."
    left = by_id(line_rules.clean_documents(documents(spark, [article, f"{article}\n{notice}\n  All rights reserved"])))
    assert {i: r.text for i, r in left.items()} == {0: article, 1: article}


def test_mix_comes_near_its_targets_and_repeats_itself(spark):
    rng = random.Random(8)
    short = [text for text in ODD_TEXTS if len(spaced(text)) < 200]
    docs = documents(spark, short + [sentence(rng, rng.choice([5, 30, 200])) for _ in range(900)])
    rows = mixing.mixture_report(docs).collect()
    source = {r.doc_id: r.source for r in docs.collect()}
    taken, target, size = Counter(), {}, Counter()
    for r in rows:
        taken[source[r.doc_id]] += r.taken
        size[source[r.doc_id]] += r["size"]
        target[source[r.doc_id]] = r.target
        assert r.taken in (0, r["size"], 2 * r["size"])
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(abs(taken[s] - target[s]) < 0.05 * target[s] + 200 and target[s] <= 2 * size[s] for s in target)
    assert sorted(map(tuple, mixing.mixture_report(docs.repartition(5)).collect())) == sorted(map(tuple, rows))


def test_targets_share_out_what_full_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), (None, 1000)], "source string, source_size bigint")
    # a would get 3150 / 6 * 3 and stops at 200; b and NULL share the rest 1 : 2, and NULL stops at 2000.
    assert {r.source: r.target for r in mixing.source_targets(sizes).collect()} == pytest.approx(
        {"a": 200, "b": 2950 / 3, None: 2 * 2950 / 3})


def test_shards_are_gapless_and_growth_moves_records_only_into_the_new_one(spark):
    texts = ODD_TEXTS + ["same"] * 500
    rows = sharding.shard_manifest(documents(spark, texts)).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r.slot)
        content = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(content) + 8, zlib.crc32(content))
        assert r.grown_shard in (r["shard"], 24)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_passages_keep_one_copy_even_where_words_are_inserted(spark):
    rng = random.Random(9)
    passage, texts = sentence(rng, 70), [sentence(rng, 100) for _ in range(10)]
    for i in range(6):
        texts[i] = f"{texts[i]} {sentence(rng, i)} {passage} {sentence(rng, 40)}"
    found = by_id(passages.drop_repeated_passages(documents(spark, texts + ODD_TEXTS)))
    middle = " ".join(passage.split()[25:45])
    assert sum(middle in (found[i].text or "") for i in found) == 1
    assert all(found[i].n_repeated > 0 for i in range(6))
    assert all(found[i].text == texts[i] for i in range(6, 10))


def test_phrases_shared_with_different_documents_are_no_passage(spark):
    rng = random.Random(13)
    phrases = [sentence(rng, 15) for _ in range(300)]
    texts = [" ".join(phrases), *(f"{sentence(rng, 30)} {phrase} {sentence(rng, 30)}" for phrase in phrases)]
    found = by_id(passages.drop_repeated_passages(documents(spark, texts)))
    assert {i: (r.text, r.n_repeated) for i, r in found.items()} == {i: (text, 0) for i, text in enumerate(texts)}


def test_one_document_keeps_a_passage_whole_though_parts_of_it_stand_alone(spark):
    rng = random.Random(14)
    passage = sentence(rng, 120)
    texts = [f"{sentence(rng, 30)} {passage} {sentence(rng, 30)}" for _ in range(3)]
    texts += [f"{sentence(rng, 30)} {' '.join(passage.split()[k:k + 40])} {sentence(rng, 30)}" for k in range(0, 81, 8)]
    found = by_id(passages.drop_repeated_passages(documents(spark, texts)))
    assert sum(passage in r.text for r in found.values()) == 1
    assert all(found[i].n_removed > 0 for i in range(3, len(texts)))


def test_a_passage_said_again_and_again_in_one_text_stays_once(spark):
    rng = random.Random(15)
    passage = sentence(rng, 100)
    found = by_id(passages.drop_repeated_passages(documents(spark, [" ".join([passage] * 4)])))
    assert " ".join(passage.split()[20:80]) in found[0].text and len(found[0].text.split()) < 150


def test_languages_are_told_apart_on_held_out_rows(spark):
    # Made-up languages: words over two alphabets that share most letters.
    rng, letters = random.Random(10), {"xa": "abcdefg", "xb": "defghij"}
    langs = [rng.choice(["xa", "xb"]) for _ in range(300)]
    texts = [" ".join("".join(rng.choices(letters[lang], k=4)) for _ in range(20)) for lang in langs]
    docs = documents(spark, texts + ODD_TEXTS, lang=langs + [None] * len(ODD_TEXTS))
    found = by_id(languages.language_report(docs))
    held_out = [i for i in range(300) if found[i].held_out]
    assert 50 < len(held_out) < 150 and sum(found[i].lang_pred == langs[i] for i in held_out) > 0.95 * len(held_out)
    assert [found[300 + i].lang_pred for i in (0, 1, 2, 4)] == ["und"] * 4


def test_licences_are_found_and_ordinary_text_is_not(spark):
    rng = random.Random(11)
    texts = [sentence(rng, 40) + ".\n" + sentence(rng, 9) for _ in range(200)] + ODD_TEXTS
    texts[0] += "\nReleased under the MIT License."
    texts[1] = "Licensed under the Apache License, Version 2.0.\n" + texts[1]
    found = {(r.doc_id, r.paragraph, r.family) for r in licences.find_licences(documents(spark, texts)).collect()}
    assert found == {(0, 2, "MIT"), (1, 0, "Apache-2.0")}


def test_relatives_of_known_licences_are_unknown(spark):
    rng = random.Random(16)
    gpl = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General"
           " Public License as published by the Free Software Foundation, either version {} of the License, or any later"
           " version.")
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
           " the following conditions are met:\n1. Keep this notice.\n2. Repeat this notice.")
    cc = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    notices = {
        gpl.format("", 3): "GPL-3.0", gpl.format("", 2): "unknown", gpl.format("Lesser ", 3): "unknown",
        gpl.format("Affero ", 3): "unknown", bsd: "unknown", "Released under the BSD 2-Clause License.": "unknown",
        f"{bsd}\n3. Neither the name of the holder may be used.": "BSD-3-Clause", cc.format(""): "CC-BY-4.0",
        cc.format("-NoDerivatives"): "unknown", cc.format("-NonCommercial"): "CC-BY-NC-4.0",
        "Licensed under CC BY-ND 4.0.": "unknown", "Licensed under the Eclipse Public License, version 2.0.": "unknown",
        "This work is released under the terms of the Artistic License.": "unknown"}
    texts = [*notices, *(sentence(rng, 40) + "." for _ in range(200))]
    found = {r.doc_id: r.family for r in licences.find_licences(documents(spark, texts)).where("paragraph = 0").collect()}
    assert found == dict(enumerate(notices.values()))


def test_surrogates_keep_format_identity_and_distinctness(spark):
    # Personal data made up for the test.
    text = "Mr. John Smith (a.b@mail.example.com) and Mrs Anna Smith, 4111 1111 1111 1111, 10.0.0.1; A.B@mail.example.com"
    docs = documents(spark, [text, "again a.b@mail.example.com", *ODD_TEXTS])
    found = by_id(surrogates.with_surrogates(docs, "test key"))
    first, again = found[0].text, found[1].text.split()[1]
    assert again in first and again.upper().split("@")[0] in first and "a.b@" not in first
    shape = lambda t: re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d+", "9", t)))
    assert shape(first).split("@")[1].split(")")[0] == "aaaa.aaaaaaa.aaa"
    card = [int(c) for c in re.search(r"\d{4} \d{4} \d{4} \d{4}", first)[0] if c.isdigit()]
    assert sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(card)) % 10 == 0
    assert re.match(r"Mr\. (\w+)", first)[1] in surrogates.GIVEN_NAMES[1]
    assert [found[2 + i].text for i in range(len(ODD_TEXTS))] == ODD_TEXTS


def test_every_value_has_its_own_surrogate():
    made = surrogates.Surrogates("test key")
    assert sorted(made.successor(i, 300, "x") for i in range(300)) == list(range(300))
    assert all(made.successor(i, 300, "x") != i for i in range(300))


def test_lines_on_most_pages_of_a_site_go(spark):
    page = "<html><nav><a>Home</a></nav><script>x</script><p>Text {0}</p><p>A &amp; B</p></html>"
    rows = [(i, f"http://Site.example/{i}", page.format(i)) for i in range(5)]
    rows += [(5, "http://other.example/", page.format(5)), (6, None, page.format(6)), (7, "http://site.example/", None)]
    found = by_id(site_lines.drop_site_lines(spark.createDataFrame(rows, "page_id bigint, url string, html string")),
                  "page_id")
    assert [found[i].text for i in range(8)] == [*(f"Text {i}" for i in range(5)), *(f"Home\nText {i}\nA & B" for i in (5, 6)), ""]


OPERATORS = {
    "near duplicates": near_duplicates.drop_near_duplicates, "mix": mixing.mix_sources,
    "quality": line_rules.clean_documents, "passages": passages.drop_repeated_passages,
    "shards": lambda docs: sharding.assign_shards(docs, [1, 2, 3]),
    "surrogates": lambda docs: surrogates.with_surrogates(docs, "k"),
    "benchmark": lambda docs: decontamination.remove_benchmark_passages(docs, docs.selectExpr("doc_id item_id", "text")),
    "languages": languages.language_report, "licences": licences.find_licences,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_and_rows_with_nulls_repeats_and_clashing_names(spark, name):
    operator = OPERATORS[name]
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, None, None, None, None), (1, "some words here", "en", "a", 1), (1, "some words here", "en", "a", 1),
            (1, "other words", None, None, None), (None, "some words here", "en", "b", 2)]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", *[f"1 as {c}" for c in ("shard", "size", "copies", "node", "document", "hits", "component", "step", "code",
                                     "replaced", "n_removed", "rank", "words", "_text", "block")])
    operator(docs).collect()
