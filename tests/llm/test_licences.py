"""Licence notices among real prose."""

from __future__ import annotations

import pytest

from boxpulse.llm import licences
from tests.llm.corpus import documents

# Sentences of ordinary English, written for the test; some use the words of notices.
SUBJECTS = ["The committee", "Her younger brother", "A group of students", "The old lighthouse keeper", "Most of the villagers",
            "The new software", "An engineer from Leeds", "The museum", "Nobody at the station", "The weekly newspaper"]
ENDINGS = ["decided to wait until the rain had stopped.", "was released from hospital on the following morning.",
           "has been open to the public since the summer of 1987.", "worked under difficult conditions for several years.",
           "gave permission to use the hall for the concert.", "described the source of the river in great detail.",
           "will be distributed to all schools in the county.", "made a copy of the map and sent it to the mayor.",
           "is subject to the same rules as everybody else.", "walked home along the canal without saying a word.",
           "found the general idea convincing, but not the details.", "published a second version of the report in May."]
PROSE = [f"{subject} {ending}" for subject in SUBJECTS for ending in ENDINGS]
NOTICES = {
    "Distributed under the Boost Software License, Version 1.0.": "unknown", "SPDX-License-Identifier: MIT": "MIT",
    "SPDX-License-Identifier: Apache-2.0": "Apache-2.0", "SPDX-License-Identifier: EUPL-1.2": "unknown",
    "Available under the Open Database License.": "unknown",
    "This is free and unencumbered software released into the public domain.": "unknown",
    "This project is licensed under the Academic Free License version 3.0.": "unknown",
    "Licensed under the Apache License, Version 2.0": "Apache-2.0", "Released under the MIT License.": "MIT",
    "The documentation is licensed under the GNU General Public License, version 3.": "GPL-3.0",
}


@pytest.fixture(scope="module")
def found(spark):
    condition = "3. Neither the name of the holder nor the names of its contributors may be used to promote products."
    bsd = ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
           " following conditions are met:", *(f"* Condition {i} of the notice." for i in range(40)), condition]
    texts = [f"{PROSE[i]}\n{notice}\n{PROSE[-i]}" for i, notice in enumerate(NOTICES, 1)] + ["\n".join(bsd)]
    texts += [f"{one}\n{other}" for one, other in zip(PROSE, PROSE[7:] + PROSE[:7])] * 4
    return {(r.doc_id, r.paragraph): r.family for r in licences.find_licences(documents(spark, texts)).collect()}


def test_notices_have_rows_with_their_family(found):
    assert {notice: found.get((i, 1)) for i, notice in enumerate(NOTICES)} == NOTICES


def test_conditions_are_read_to_their_end(found):
    assert found[len(NOTICES), 0] == "BSD-3-Clause"


def test_prose_has_no_licence(found):
    assert [key for key in found if key[0] > len(NOTICES) or key[0] < len(NOTICES) and key[1] != 1] == []
