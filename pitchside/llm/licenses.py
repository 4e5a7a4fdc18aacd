"""License notices inside documents.

Every license has its full text, where there is one, and many short wordings as
templates.  An index of the templates' shingles retrieves those that share one with a
text; the shingles in a row then tell exactly how much of a template stands there.
Where templates overlap, the one with the most words there names the license, which
tells versions and relatives apart.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.encoding import slices
from pitchside.llm.words import hash_words, shingles
from pitchside.session import ship_python_code

WORDS = 3
#: Share of a full text's shingles that must stand in a document.
CONTAINED = 0.8
#: Templates of fewer shingles must stand there whole: one word may be the version.
SHORT = 20
#: What licenses are called in notices.
NAMES = {
    "0BSD": ["BSD Zero Clause License", "0BSD License"],
    "Apache": ["Apache License", "Apache Software License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License, Version 2", "Apache License 2.0", "Apache License v2.0", "Apache License v2", "Apache 2.0 License", "Apache 2 License", "Apache-2.0", "Apache 2.0", "Apache Software License 2.0", "Apache Software License, Version 2.0"],
    "Artistic-2.0": ["Artistic License 2.0", "Artistic License, Version 2.0"],
    "BSD": ["BSD License", "BSD-style License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "two-clause BSD License", "Simplified BSD License", "FreeBSD License", "BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "three-clause BSD License", "New BSD License", "Modified BSD License", "Revised BSD License", "BSD-3-Clause"],
    "BSL-1.0": ["Boost Software License", "Boost Software License, Version 1.0", "Boost Software License 1.0", "BSL-1.0"],
    "CC0-1.0": ["CC0", "CC0 1.0", "CC0 License", "CC0 1.0 Universal", "Creative Commons Zero License", "Creative Commons CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License, Version 2.0", "Eclipse Public License v. 2.0", "EPL-2.0"],
    "ISC": ["ISC License", "ISC"],
    "MIT": ["MIT License", "MIT", "MIT/X11 License", "X11 License", "Expat License", "MIT-style License"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "Mozilla Public License v2.0", "Mozilla Public License, Version 2.0", "MPL 2.0", "MPL v2.0", "MPL2"],
    "Unlicense": ["Unlicense", "Unlicense License"],
    "Zlib": ["zlib License", "zlib/libpng License"],
}
GNU = {"GPL": ("General Public License", ["2", "3"]), "LGPL": ("Lesser General Public License", ["2.1", "3"]), "AGPL": ("Affero General Public License", ["3"])}
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
                    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
#: What stands before a name; a name without the word "license" needs a verb.
VERBS = ["licensed", "released", "distributed", "available", "published", "provided", "shared"]
BEFORE = ["under", "under the", "under a", "under an", "under terms of the", "under the terms of the", "under the terms and conditions of the", "subject to the terms of the"]
#: Notices that don't follow the pattern.
OTHERS = {
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "MIT": ["The MIT License (MIT)", "MIT License Copyright (c)",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
            "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted"],
}
FOUND = "doc_id long, license string, start long, end long, contained double"


def license_names() -> dict[str, list[str]]:
    """NAMES, and those of the GNU and Creative Commons licenses in all versions."""
    names = dict(NAMES)
    for short, (long, versions) in GNU.items():
        names[short] = [f"GNU {long}", f"GNU {short}", f"{short} License", short]
        for v in versions:
            forms = [f"version {x}" for x in (v, f"{v}.0")] + [f"v{v}", f"v{v}.0", f"v. {v}", v, f"{v}.0"]
            own = [f"{name} {form}" for name in (f"GNU {long}", f"GNU {short}", short, long) for form in forms]
            own += [f"{short}{form}" for form in (f"v{v}", v)] + [f"GNU {short}v{v}", f"version {v} of the GNU {long}", f"GNU {long} ({short}) version {v}"]
            own += [f"GNU {long} as published by the Free Software Foundation{form} version {v}" for form in (",", ", either", "; either")]
            names[f"{short}-{v}" if "." in v else f"{short}-{v}.0"] = own
    for short, long in CREATIVE_COMMONS.items():
        for v in ("2.0", "2.5", "3.0", "4.0"):
            full = f"Creative Commons {long}"
            names[f"CC-{short}-{v}"] = [f"CC {short} {v}", f"CC {short} {v} License", f"{full} {v}", f"{full} {v} License", f"{full} {v} International License",
                                        f"{full} {v} International", f"{full} {v} Unported License", f"{full} License {v}", f"{full} License, version {v}"]
    return names


def common_notices() -> dict[str, list[str]]:
    """Templates of each license: its wordings and its full text."""
    notices = {key: list(own) for key, own in OTHERS.items()}
    for key, names in license_names().items():
        own = notices.setdefault(key, [])
        own.append(f"SPDX-License-Identifier: {key}")
        for name in names:
            own += [f"{verb} {before} {name}" for verb in VERBS for before in BEFORE[:4]]
            if "license" in name.lower():
                own += [f"{before} {name}" for before in BEFORE]
    for path in (Path(__file__).parent / "license_texts").glob("*.txt"):
        notices.setdefault(path.stem, []).append(path.read_text())
    return notices


def find_licenses(docs: DataFrame, notices: dict[str, list[str]] | None = None) -> DataFrame:
    """One row per notice found: doc_id, ``license``, ``start`` and ``end`` (code
    points) and ``contained``, the share of the template's shingles found there.

    ``notices`` has the templates of each license, by default ``common_notices``; those
    under three words are left out.  Null and empty texts hold none.  Repeated rows and
    null doc_ids stay, other columns are ignored.
    """
    ship_python_code()
    pairs = sorted({(name, text) for name, own in (common_notices() if notices is None else notices).items() for text in own})
    names, template_words = [name for name, _ in pairs], hash_words(pa.array([text for _, text in pairs], pa.string()))
    long_enough = np.bincount(template_words.text, minlength=len(pairs)) >= WORDS
    hashes, owner, _ = shingles(template_words, WORDS)
    order = np.arange(len(hashes)) - np.searchsorted(owner, owner)
    # Shingles that a template repeats don't tell a place in it.
    by_hash = np.lexsort((hashes, owner))
    same = (np.diff(owner[by_hash]) == 0) & (np.diff(hashes[by_hash]) == 0)
    single = ~np.concatenate([[False], same]) & ~np.concatenate([same, [False]])
    kept = by_hash[single & long_enough[owner[by_hash]]]
    kept = kept[np.argsort(hashes[kept], kind="stable")]
    keys, owner, order = hashes[kept], owner[kept], order[kept]
    size = np.bincount(owner, minlength=len(pairs))
    least = np.where(size < SHORT, size, CONTAINED * size)
    filled = np.zeros(1 << 20, bool)
    filled[(keys >> np.uint64(44)).astype(np.int64)] = True

    def occurrences(hashes: np.ndarray, text: np.ndarray):
        """(text, template, first and last shingle, number of shingles) of each notice."""
        at = np.flatnonzero(filled[(hashes >> np.uint64(44)).astype(np.int64)])
        low, high = np.searchsorted(keys, hashes[at]), np.searchsorted(keys, hashes[at], side="right")
        n = high - low
        entry = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        at, template, step = np.repeat(at, n), owner[entry], order[entry]
        # One occurrence: shingles that would have its template start at about the same word.
        # A phrase quoted elsewhere points to another start and neither adds nor cuts.
        start = at - step
        by = np.lexsort((start, template, text[at]))
        at, template, step, start = at[by], template[by], step[by], start[by]
        cut = (np.diff(template) != 0) | (np.diff(text[at]) != 0) | (np.diff(start) > size[template[1:]] / 4)
        new = np.concatenate([[True], cut]) if len(at) else np.zeros(0, bool)
        first, occurrence = np.flatnonzero(new), np.cumsum(new) - 1
        different = np.unique(np.stack([occurrence, step]), axis=1)[0]
        n = np.bincount(different, minlength=len(first))
        whole = n >= least[template[first]]
        low, high = (f.reduceat(at, first)[whole] if len(at) else at for f in (np.minimum, np.maximum))
        first = first[whole]
        return zip(text[at[first]].tolist(), template[first].tolist(), low.tolist(), high.tolist(), n[whole].tolist())

    def scan(batches):
        for batch in (x for whole in batches for x in slices(whole, "text")):
            words = hash_words(batch["text"])
            hashes, text, place = shingles(words, WORDS)
            rows, taken = [], {}
            for doc, template, a, b, n in sorted(occurrences(hashes, text), key=lambda x: (x[0], -x[4], x[2], x[1])):
                first, last = place[a], place[b] + WORDS - 1
                others = taken.setdefault(doc, [])
                if any(first <= y and x <= last for x, y in others):
                    continue
                others.append((first, last))
                base = words.first_byte[doc]
                points = lambda upto: int(((words.data[base:upto] & 0xC0) != 0x80).sum())
                rows.append((batch["doc_id"][doc].as_py(), names[template], points(words.start[first]), points(words.end[last]), n / int(size[template])))
            yield pa.RecordBatch.from_pylist([dict(zip(("doc_id", "license", "start", "end", "contained"), r)) for r in rows],
                                             schema=pa.schema([("doc_id", pa.int64()), ("license", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("contained", pa.float64())]))

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, FOUND)
