"""Licences of small made-up file trees with stated answers."""

import math
import re
from collections import Counter
from pathlib import Path

import pytest

from motionlake.llm import licenses


def test_notices_inheritance_and_odd_rows(spark):
    mit, gpl = "Released under the MIT License.", "This work is licensed under the GNU General Public License, version 3."
    rows = [
        ("a/LICENSE", f"Some words.\n{mit}"), ("a/b/x.txt", "no notice here"), ("a/b/c/COPYING.md", gpl), ("a/b/c/d/e/y", None), ("a/b/c/d/e/y", None),
        ("a/b/z", f"long text\n\n{'word ' * 3000}\nAll rights reserved."), ("other/w", "the MIT of all the people under version 3 has a long story"),
        ("top", ""), (None, gpl), (None, None), ("ab/q", "prefix of a name, not a folder"),
    ]
    df = spark.createDataFrame(rows, "path string, text string").selectExpr("*", "'x' AS licence", "1 AS row")
    got = sorted((r.path or "", r.licence or "", r.inherited_from or "") for r in licenses.scan(df).collect())
    assert got == sorted([
        ("a/LICENSE", "MIT", ""), ("a/b/x.txt", "MIT", "a"), ("a/b/c/COPYING.md", "GPL-3.0", ""), ("a/b/c/d/e/y", "GPL-3.0", "a/b/c"),
        ("a/b/c/d/e/y", "GPL-3.0", "a/b/c"), ("a/b/z", "Proprietary", ""), ("other/w", "", ""), ("top", "", ""), ("", "GPL-3.0", ""), ("", "", ""), ("ab/q", "", ""),
    ])
    assert licenses.scan(df.where("false")).count() == 0


def test_similarity_depends_on_shares_of_lines(spark):
    # Made-up lines; the notices stand among ever more of the same other text.
    found = ["This file is released under the MIT License.", "Acme: All rights reserved."]
    text = "\n".join([*found, "Released under the Acme License.", *(f"the file is a word{i} of this and that" for i in range(3000))])
    once = spark.createDataFrame([(text,)], "text string").selectExpr("0 AS row", "explode(split(text, '\n')) AS text")
    often = once.selectExpr("explode(sequence(1, 30)) AS row", "text")
    small, large = ({(r.licence, r.similarity) for r in licenses.notices(t).collect()} for t in (once, often))
    assert small == large and {licence for licence, _ in small} == {"MIT", "Proprietary"}


def test_licence_files_headers_and_short_forms(spark):
    # Made-up holders and files around the standard texts.
    texts = {n: (Path(licenses.__file__).with_name("licence_texts") / f"{n}.txt").read_text() for n in licenses.TEXTS}
    held = {n: f"Copyright (c) 2021 Acme Inc. All rights reserved.\n\n{t}" for n, t in texts.items()}
    gpl = """This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or\n# (at your option) any later version."""
    cases = [*texts.items(), *held.items()] + [
        ("MIT", "MIT License"), ("MIT", "Licensed under the MIT License."), ("MIT", "SPDX-License-Identifier: MIT"), ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy"),
        ("GPL-1.0-or-later", "GNU GENERAL PUBLIC LICENSE"), ("GPL-3.0", "\n".join(texts["GPL-3.0"].split("\n")[:2])),
        ("Proprietary", "Copyright (c) 2021 Acme Inc. All rights reserved."), ("GPL-2.0", f"#!/bin/sh\n# Tool of Acme\n#\n# {gpl}\n\necho 1"),
        ("BSD-2-Clause", f"/*\n{held['BSD-2-Clause']}*/\n" + "int main() { return call(some, other, words); }\n" * 50),
        ("MIT", "".join(f"// {line}\n" for line in held["MIT"].split("\n")) + "let a = some + other * words;\n" * 50),
        ("CC-BY-ND-4.0", "Attribution-NoDerivatives 4.0 International"), ("LGPL-3.0", "// SPDX-License-Identifier: LGPL-3.0-or-later"),
        ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
        (None, "License"), (None, "MIT"), (None, "SPDX-License-Identifier: Zlib"), (None, "a story of a license that MIT gave to its people long ago, as all say"),
    ]
    rows = [(i, text) for i, (_, text) in enumerate(cases)]
    got = {r.id: r.licence for r in licenses.scan(spark.createDataFrame(rows, "id int, text string").selectExpr("*", "concat(id, '/x') AS path")).collect()}
    wrong = [(got[i], *c) for i, c in enumerate(cases) if got[i] != c[0]]
    assert not wrong


def test_similarity_against_a_plain_cosine(spark):
    # Made-up lines around some notices.
    texts = ["Released under the MIT License.", "this is released under the MIT license, as all files of the tool are", "All rights reserved.",
             "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "the license of the tool", "", "all rights to this tool are reserved"]
    texts += [f"the tool is under word{i}" for i in range(40)]
    terms = lambda text: Counter(re.findall("[a-z0-9]+", text.lower()))
    lines = Counter(w for t in texts for w in terms(t))
    weight = lambda w: math.log(1 + min(len(texts) / lines[w], licenses.RARE)) if lines[w] else math.log(1 + licenses.RARE)
    vector = lambda text: {w: n * weight(w) for w, n in terms(text).items()}
    expected = {}
    for row, text in enumerate(texts):
        own = vector(text)
        for licence, _, notice, full in licenses.templates():
            other = vector(notice)
            if not full and own:
                cosine = sum(x * other.get(w, 0) for w, x in own.items()) / math.hypot(*own.values()) / math.hypot(*other.values())
                if cosine >= licenses.LEAST_COSINE:
                    expected[row, licence] = max(cosine, expected.get((row, licence), 0))
    found = {}
    for r in licenses.notices(spark.createDataFrame([*enumerate(texts)], "row int, text string")).where("NOT whole").collect():
        found[r.row, r.licence] = max(r.similarity, found.get((r.row, r.licence), 0))
    assert len(found) >= 4 and found == pytest.approx(expected, abs=1e-8)
