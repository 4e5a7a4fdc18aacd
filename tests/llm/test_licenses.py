"""License notices in wordings and texts of many kinds, all made up or shortened for the tests."""

import random
from pathlib import Path

from pitchside.llm import licenses

WORDINGS = {
    "Licensed under the MIT License": "MIT",
    "The code is made available under the MIT licence, er, the MIT License. It is under the MIT license": "MIT",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
    "This program is licensed under the GNU General Public License, version 3": "GPL-3.0",
    "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
    "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License": "LGPL-2.1",
    "You may use it under the GNU Affero General Public License v3.0.": "AGPL-3.0",
    "Dedicated to all, released under CC0 1.0": "CC0-1.0",
    "Text is available under the Creative Commons Attribution-ShareAlike 4.0 International License": "CC-BY-SA-4.0",
    "Distributed under the ISC license.": "ISC",
    "We talked about the license of the boat and the public version of it.": None,
}


def test_wordings_and_full_texts(spark):
    texts = list(WORDINGS.items())
    for path in sorted((Path(licenses.__file__).parent / "license_texts").glob("*.txt")):
        lines = path.read_text().splitlines()
        lines[len(lines) // 2] += " some words put in between"
        texts.append(("Some words before. " + "\n# ".join(lines), path.stem))
        # An early phrase is quoted in the middle.
        words = path.read_text().split()
        texts.append((" ".join([*words[: len(words) // 2], *words[12:30], *words[len(words) // 2 :]]), path.stem))
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(texts)], "doc_id long, text string")
    found = {}
    for row in licenses.find_licenses(docs).collect():
        found.setdefault(row.doc_id, set()).add(row.license)
    assert found == {i: {name} for i, (_, name) in enumerate(texts) if name}


def test_like_a_plain_search(spark):
    """Every place where a whole notice stands, between words that stand in it as well."""
    notices = {"A": ["one two three four"], "B": ["two three four five six"], "C": ["alpha beta gamma"]}
    pick, words = random.Random(1), "one two three four five six alpha beta gamma other".split()
    texts = [[w for _ in range(12) for w in (pick.choice([*notices["A"], *notices["B"], *notices["C"], *words])).split()] for _ in range(200)]
    expected = set()
    for i, text in enumerate(texts):
        places = [(name, at, len(own.split())) for name, (own,) in notices.items() for at in range(len(text)) if text[at : at + len(own.split())] == own.split()]
        taken = []
        for name, at, size in sorted(places, key=lambda p: (-p[2], p[1])):
            if all(at + size <= x or y <= at for x, y in taken):
                taken.append((at, at + size))
                expected.add((i, name, len(" ".join(text[:at])) + (at > 0)))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {(r.doc_id, r.license, r.start) for r in licenses.find_licenses(docs, notices).collect()} == expected
