"""Finding licence notices in texts.

A logistic regression over word n-grams names the licence family of each paragraph, another licence, or ordinary text.  Its
training rows are public notices, each with words left out in turn, and a bounded sample of the corpus's own paragraphs.
The bound on the probability of any licence is calibrated: hardly any held-out ordinary paragraph passes it, while notices
of licences that the model was not trained with do.  A named family is confirmed by comparing the paragraph with that
family's notices, and by the terms that tell it from its relatives, such as its version; what reads like a licence but
matches none is "unknown".
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxpulse.llm.columns import bound, unit_interval

# Public short notices, by SPDX identifier of the family.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance"
        " with the License."],
    "BSD-3-Clause": [
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
        " following conditions are met:"],
    "CC-BY-4.0": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0."],
    "CC-BY-NC-4.0": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0."],
    "CC-BY-SA-4.0": [
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under CC BY-SA 4.0."],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public"
        " License as published by the Free Software Foundation, either version 3 of the License, or any later version."],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files, to deal in the Software without restriction."],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}
# Public short notices of licences outside those families; every third one calibrates the bound.
OTHER_NOTICES = [
    "Distributed under the Boost Software License, Version 1.0.",
    "Available under the Open Database License.",
    "This is free and unencumbered software released into the public domain.",
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License"
    " version 2 as published by the Free Software Foundation.",
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public"
    " License.",
    "Licensed under the GNU Affero General Public License, version 3.",
    "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0.",
    "Licensed under the European Union Public Licence, version 1.2.",
    "This Font Software is licensed under the SIL Open Font License, Version 1.1.",
    "Released under the BSD 2-Clause License.",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    "This software is provided as is, without any express or implied warranty. Permission is granted to anyone to use this"
    " software for any purpose.",
    "This package is distributed under the terms of the Artistic License 2.0.",
    "To the extent possible under law, the author has waived all copyright and related rights to this work.",
    "The contents of this file are subject to the terms of the Common Development and Distribution License.",
    "This data is made available under the Public Domain Dedication and License v1.0.",
    "Licensed under the Creative Commons Attribution-NoDerivatives 4.0 International License.",
    "Use of this source code is governed by a license that can be found in the LICENSE file.",
    "This code is licensed under the zlib License.",
    "This work is published under the GNU Free Documentation License.",
    "The software is licensed under the PostgreSQL License.",
]
# Ordinary sentences with the words of notices.
OTHER_USES = [
    "He lost his driving licence after the accident.", "The restaurant was granted a license to serve alcohol.",
    "A fishing license costs ten dollars at the counter.", "She was released under the terms of the agreement.",
    "The film was released in the spring and distributed abroad.", "Permission to enter the building is granted at the desk.",
    "The public may use the library free of charge.", "The first version of the work was published under another name.",
    "The council will modify the conditions of the permit.", "The team played without its general manager.",
    "The foundation gave its permission to copy the painting.", "All materials are provided by the school.",
]
_NC = ["nc", "noncommercial", "non commercial"]
_ND = ["nd", "noderivatives", "noderivs", "no derivatives", "no derivs"]
_SA = ["sa", "sharealike", "share alike"]
_CC = ["creative commons", "cc"]
_CC_4 = ["4.0", "by 4", "nc 4", "sa 4", "version 4"]
# What tells a family from other licences: terms of which it has one, for each list, and terms that it has none of.
TELLING_TERMS = {
    "Apache-2.0": ([["apache"], ["2.0", "v2.0", "v2", "version 2", "apache 2", "license 2"]], ["1.0", "1.1"]),
    "BSD-3-Clause": ([["bsd", "binary forms"], ["3 clause", "three clause", "neither the"]],
                     ["2 clause", "two clause", "4 clause", "four clause", "advertising materials"]),
    "CC-BY-4.0": ([_CC, _CC_4], _NC + _ND + _SA),
    "CC-BY-NC-4.0": ([_CC, _CC_4, _NC], _ND + _SA),
    "CC-BY-SA-4.0": ([_CC, _CC_4, _SA], _NC + _ND),
    "GPL-3.0": ([["general public", "gpl", "gplv3"],
                 ["version 3", "version 3.0", "v3", "v3.0", "gplv3", "gpl 3", "gpl 3.0", "license 3", "license 3.0"]],
                ["lesser", "library", "affero", "lgpl", "agpl", "version 2", "version 2.0", "version 2.1", "v2"]),
    "MIT": ([["mit", "granted free"]], ["no attribution", "mit 0", "or organization"]),
    "MPL-2.0": ([["mozilla", "mpl"], ["2.0", "v2.0", "v2", "version 2", "mpl 2"]], ["1.0", "1.1"]),
}
# The BSD licences begin alike and differ in the conditions, which may follow on lines of their own.
CONDITIONS_FOLLOW = "(?i)redistribution and use in source and binary forms"
ORDINARY, OTHER = "ordinary", "other"
SAMPLE_PARAGRAPHS = 20_000
LEAST_ALIKE = 0.6
# Shares of held-out ordinary paragraphs above the bound, and of notices of held-out licences below it.
FALSE_ALARMS = 0.0005
MISSES = 0.05


def paragraph_terms(paragraph: Column) -> Column:
    """The distinct words and pairs of words of a paragraph, in lower case."""
    words = F.array_remove(F.split(F.lower(paragraph), r"[^a-z0-9.]+|\.(?![0-9])"), "")
    return bound(words, lambda w: F.array_distinct(F.concat(
        w, F.zip_with(w, F.slice(w, 2, F.size(w)), lambda a, b: F.concat_ws(" ", a, b)))))


def _paragraphs(docs: DataFrame) -> DataFrame:
    """Each line with letters, and in ``conditions`` the lines up to the next notice where they tell its licence."""
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike("[A-Za-z]"))

    def conditions(lines: Column, i: Column) -> Column:
        return bound(F.slice(lines, i + 2, F.size(lines)), lambda rest: F.array_join(F.slice(rest, 1, F.coalesce(F.array_min(
            F.transform(rest, lambda line, j: F.when(line.rlike(CONDITIONS_FOLLOW), j))), F.size(rest))), " "))
    told = bound(lines, lambda lines: F.transform(lines, lambda line, i: F.struct(line.alias("line"), F.when(
        line.rlike(CONDITIONS_FOLLOW), conditions(lines, i)).alias("conditions"))))
    return docs.select("doc_id", F.posexplode(told).alias("paragraph", "told")).select("doc_id", "paragraph", "told.*")


class LicenceModel:
    """A fitted classifier with its vocabulary and the least probability it takes for an answer."""

    def __init__(self, terms: CountVectorizerModel, classes: LogisticRegressionModel, names: list[str], least: float):
        self.terms, self.classes, self.names, self.least = terms, classes, names, least

    def scored(self, paragraphs: DataFrame) -> DataFrame:
        """``paragraphs(terms, ...)`` with the likeliest ``family``, and the ``probability`` of any licence at all."""
        out = self.classes.transform(self.terms.transform(paragraphs)).withColumn("p", vector_to_array("probability"))
        best = F.array_max(F.slice("p", 2, len(self.names) - 2))  # neither ordinary text nor another licence
        family = F.element_at(F.array(*[F.lit(n) for n in self.names]), F.array_position("p", best).cast("int"))
        return out.select(*paragraphs.columns, family.alias("family"), (1 - F.col("p")[0]).alias("probability"))


def family_notices(family: str) -> list[str]:
    return [*NOTICES[family], f"SPDX-License-Identifier: {family}"]


def fit_licences(docs: DataFrame, sample: int = SAMPLE_PARAGRAPHS) -> LicenceModel:
    """A model for the paragraphs of ``docs(doc_id, text)``, fitted on about ``sample`` of them and the notices."""
    spark, names = docs.sparkSession, [ORDINARY, *sorted(NOTICES), OTHER]
    known = [(float(names.index(f)), text, False) for f in NOTICES for text in family_notices(f)]
    known += [(float(names.index(OTHER)), text, i % 3 == 0) for i, text in enumerate(OTHER_NOTICES)]
    words = F.split("line", " ")
    notices = spark.createDataFrame(known, "label double, line string, held_out boolean").select(
        "label", F.explode(F.concat(F.array("line"), F.transform(
            F.sequence(F.lit(0), F.size(words) - 1), lambda out: F.array_join(F.filter(words, lambda w, i: i != out), " "))))
        .alias("line"), "held_out")
    # About one paragraph of each sampled document; those that speak of licences are not ordinary text.
    chosen = docs.where(unit_interval(F.xxhash64("doc_id", F.lit("licences"))) < F.lit(sample / max(1, docs.count())))
    place = unit_interval(F.xxhash64("doc_id", F.lit("line")))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike("[A-Za-z]"))
    one = F.get(lines, F.floor(place * F.size(lines)).cast("int"))
    ordinary = chosen.select(F.lit(0.0).alias("label"), one.alias("line"), (F.xxhash64("doc_id") % 4 == 0).alias("held_out")) \
        .where(F.col("line").isNotNull() & ~F.lower("line").rlike("licen[cs]e"))
    uses = spark.createDataFrame([(0.0, text, False) for text in OTHER_USES], notices.schema)
    rows = notices.union(ordinary).union(uses).select("label", paragraph_terms(F.col("line")).alias("terms"), "held_out").cache()
    terms = CountVectorizer(inputCol="terms", outputCol="features", binary=True, vocabSize=1 << 14, minDF=2.0).fit(
        rows.where("label > 0"))

    def fitted(rows: DataFrame, least: float) -> LicenceModel:
        regression = LogisticRegression(maxIter=40, regParam=0.001, family="multinomial")
        return LicenceModel(terms, regression.fit(terms.transform(rows)), names, least)
    trial = fitted(rows.where("not held_out"), 0.5).scored(rows.where("held_out"))
    false_alarm = trial.where("label = 0").approxQuantile("probability", [1 - FALSE_ALARMS], 0.0001)
    missed = trial.where("label > 0").approxQuantile("probability", [MISSES], 0.001)
    # Between the two; where they overlap, false alarms count more.
    least = max([(sum(false_alarm) + missed[0]) / (len(false_alarm) + 1), *false_alarm])
    model = fitted(rows.where("label > 0 or not held_out"), min(0.9, least))
    rows.unpersist()
    return model


def find_licences(docs: DataFrame, model: LicenceModel | None = None) -> DataFrame:
    """``(doc_id, paragraph, family, probability, alike)`` for every paragraph of ``docs(doc_id, text)`` with a licence.

    ``paragraph`` counts the text's lines with letters from 0.  ``alike`` is the share of the nearest notice's terms
    that the paragraph holds.  Below ``LEAST_ALIKE``, or where ``TELLING_TERMS`` speak for another licence, the family is
    ``unknown``.  ``probability`` is that of any licence.  A NULL or empty text has no rows, and
    repeated rows have the same ones.
    """
    model = model or fit_licences(docs)
    rows = _paragraphs(docs).select("doc_id", "paragraph", "conditions", paragraph_terms(F.col("line")).alias("terms"))
    found = model.scored(rows).where(F.col("probability") >= model.least)

    def share(text: str) -> Column:
        notice = paragraph_terms(F.lit(text))
        return F.size(F.array_intersect("terms", notice)) / F.size(notice)
    alike = reduce(lambda rest, family: F.when(F.col("family") == family, F.greatest(
        F.lit(0.0), *[share(text) for text in family_notices(family)])).otherwise(rest), NOTICES, F.lit(0.0))
    told = F.when(F.col("conditions").isNull(), F.col("terms")).otherwise(
        F.concat("terms", paragraph_terms(F.col("conditions"))))

    def agrees(family: str) -> Column:
        needed, barred = TELLING_TERMS[family]
        return reduce(Column.__and__, [F.arrays_overlap("told", F.lit(terms)) for terms in needed],
                      ~F.arrays_overlap("told", F.lit(barred)))
    confirmed = (F.col("alike") >= LEAST_ALIKE) & reduce(
        Column.__or__, [(F.col("family") == family) & agrees(family) for family in NOTICES])
    return found.select("*", alike.alias("alike"), told.alias("told")).select(
        "doc_id", "paragraph", F.when(confirmed, F.col("family")).otherwise("unknown").alias("family"),
        "probability", "alike")
