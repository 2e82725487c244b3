"""Find the licence of every file from notices in its text or from its directory.

Texts are compared with licence templates by the cosine of sparse TF-IDF
vectors: every line and every paragraph with the usual notices, and the whole
text and the comment at its head with the full licence texts in
``licence_texts``. Document frequencies of all words are counted over all lines;
a word in fewer than one of ``RARE`` lines weighs as much as one in just so many,
so a cosine depends on shares of lines and not on the size of the table. What is
compared must also hold the words that name the licence, as other licences are
announced in the same phrases.

A file takes the licence whose full text it holds, else that of its most similar
notice. "All rights reserved" and names without a version count only where
nothing says more. Files without a notice inherit from the nearest directory
above them that holds a licence file with one (``LICENSE``, ``LICENCE``,
``COPYING`` or ``NOTICE``, with any ending).

Null or empty texts have no notice of their own. A null path has no directory.
Ties go to the licence that sorts first. Columns of the input other than
``path`` and ``text`` are kept.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionlake.scratch import stored

LEAST_COSINE = 0.7
#: Words in fewer than one of so many lines all weigh the same.
RARE = 1000

#: Licence identifiers, the words that a notice of each can't lack, rarest first, and the name.
NAMES = [
    ("0BSD", "0bsd", "0BSD License"),
    ("Apache-2.0", "apache 2", "Apache License, Version 2.0"),
    ("AGPL-3.0", "affero 3", "GNU Affero General Public License, version 3"),
    ("AGPL-1.0-or-later", "affero", "GNU Affero General Public License"),
    ("BSD-2-Clause", "bsd 2", "BSD 2-Clause License"),
    ("BSD-3-Clause", "bsd 3", "BSD 3-Clause License"),
    ("BSL-1.0", "boost 1", "Boost Software License, Version 1.0"),
    ("CC0-1.0", "cc0", "CC0 1.0 Universal"),
    ("GPL-2.0", "gnu general 2", "GNU General Public License, version 2"),
    ("GPL-2.0", "gplv2", "GPLv2"),
    ("GPL-3.0", "gnu general 3", "GNU General Public License, version 3"),
    ("GPL-3.0", "gplv3", "GPLv3"),
    ("GPL-1.0-or-later", "gnu general", "GNU General Public License"),
    ("ISC", "isc license", "ISC License"),
    ("LGPL-2.1", "lesser gnu 2 1", "GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "lesser gnu 3", "GNU Lesser General Public License, version 3"),
    ("LGPL-2.0-or-later", "lesser gnu", "GNU Lesser General Public License"),
    ("MIT", "license mit", "MIT License"),
    ("MPL-1.1", "mozilla 1", "Mozilla Public License, Version 1.1"),
    ("MPL-2.0", "mozilla 2", "Mozilla Public License, Version 2.0"),
]
for _code, _name in {
    "BY": "Attribution", "BY-NC": "Attribution-NonCommercial", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-SA": "Attribution-ShareAlike",
}.items():
    _words = _name.lower().replace("-", " ")
    NAMES += [
        (f"CC-{_code}-4.0", f"cc {_code.lower().replace('-', ' ')} 4", f"CC {_code} 4.0"),
        (f"CC-{_code}-4.0", f"{_words} 4 international", f"{_name} 4.0 International"),
        (f"CC-{_code}-4.0", f"{_words} creative 4", f"Creative Commons {_name} 4.0 International Public License"),
    ]
PHRASES = ["{}", "Licensed under the {}.", "Released under the {}.", "This work is licensed under the {}."]
_GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {} as published by"
    " the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
_MIT = "Permission is hereby granted, free of charge, to any person obtaining a copy"

#: Licence identifiers, words that can't be lacking, and notices.
NOTICES = [(licence, words, phrase.format(name)) for licence, words, name in NAMES for phrase in PHRASES]
NOTICES += [
    (licence, f"spdx {licence.lower().replace('-', ' ')}", f"SPDX-License-Identifier: {licence}") for licence in sorted({n[0] for n in NAMES})
]
NOTICES += [
    (licence, f"spdx {licence.lower().replace('-', ' ')} {end}", f"SPDX-License-Identifier: {licence}-{end.replace(' ', '-')}")
    for licence in sorted({n[0] for n in NAMES if "GPL" in n[0] and not n[0].endswith("-or-later")}) for end in ("only", "or later")
]
NOTICES += [
    (licence, words, _GNU.format(name.split(",")[0], name.split()[-1])) for licence, words, name in NAMES if name.startswith("GNU") and "," in name
]
NOTICES += [
    ("AGPL-3.0", "affero 3", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("GPL-2.0", "gnu general 2", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "gnu general 3", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", "lesser gnu 2 1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "lesser gnu 3", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("Apache-2.0", "apache 2", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("Apache-2.0", "apache 2", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("BSD-3-Clause", "bsd", "Use of this source code is governed by a BSD-style license."),
    ("BSD-3-Clause", "bsd", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("MIT", "obtaining hereby granted charge", _MIT),
    ("MIT", "sublicense hereby granted charge", f"""{_MIT} of this software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
        of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""),
    ("MPL-2.0", "mozilla 2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "mozilla 2", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("Proprietary", "reserved rights", "All rights reserved."),
    ("Proprietary", "reserved rights copyright", "Copyright (c) All rights reserved."),
]

#: Words that each full licence text can't lack, rarest first; the texts are files of the same names.
TEXTS = {
    "0BSD": "disclaims fee", "Apache-2.0": "apache contributor 2", "BSD-2-Clause": "redistributions reproduce", "BSD-3-Clause": "redistributions endorse",
    "BSL-1.0": "boost", "CC0-1.0": "cc0 waiver", "GPL-1.0": "gnu general 1989", "GPL-2.0": "gnu general 1991", "GPL-3.0": "gnu general 29 june 2007",
    "ISC": "disclaims fee appear", "LGPL-2.0": "gnu library 1991", "LGPL-2.1": "lesser gnu 1999", "LGPL-3.0": "lesser gnu 2007", "MIT": "sublicense hereby granted charge",
    "MPL-1.1": "mozilla 1", "MPL-2.0": "mozilla 2",
}
_LICENCE_FILE = r"(?i)^(licen[sc]e|copying|notice)([.-].*)?$"


def templates() -> list[tuple[str, str, str, bool]]:
    """Licence, words that can't be lacking, text, and whether it is a full licence text."""
    folder = Path(__file__).with_name("licence_texts")
    texts = [(licence, words, (folder / f"{licence}.txt").read_text(encoding="utf-8"), True) for licence, words in TEXTS.items()]
    return [(*notice, False) for notice in NOTICES] + texts


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")


def word_weights(lines: DataFrame) -> DataFrame:
    """``(term, idf)`` of the words in at least one of ``RARE`` lines; their number is bounded by the words of a line, not by the table."""
    # The empty word stands in every line once and so counts them.
    words = lines.select(F.explode_outer(F.array_distinct(F.concat(F.array(F.lit("")), _terms(F.coalesce("line", F.lit("")))))).alias("term"))
    counts = stored(words.groupBy("term").agg(F.count(F.lit(1)).alias("df")))
    total = counts.where("term = ''").agg(F.max("df")).first()[0] or 0
    common = counts.where((F.col("term") != "") & (F.col("df") * RARE >= total))
    return stored(common.select("term", F.log(1 + F.lit(float(total)) / F.col("df")).alias("idf")))


def _passages(text: Column) -> Column:
    """Lines and paragraphs of a text, and as ``whole`` the text itself and the comment at its head."""
    # Years and the holder say nothing about the licence.
    text = F.regexp_replace(text, r"(?i)copyright[^\n]*?all rights reserved", "Copyright (c) All rights reserved")
    lines, start = F.split(text, "\n"), F.regexp_replace(text, r"^\s+", "")
    # A line without letters or digits ends a paragraph, also inside a comment.
    paragraphs = F.filter(F.split(text, r"\n[^\p{L}\p{N}\n]*\n"), lambda p: F.contains(p, F.lit("\n")))
    code = F.array_position(F.transform(lines, lambda x: x.rlike(r"^\s*[^\s#/;%*-]")), F.lit(True)).cast("int")
    head = F.array_join(F.slice(lines, F.lit(1), F.greatest(code - 1, F.lit(0))), "\n")
    for opening, closing in (("/*", "*/"), ("<!--", "-->"), ('"""', '"""')):
        inside = F.substring_index(F.substring(start, len(opening) + 1, 2**31 - 1), closing, 1)
        head = F.when(F.startswith(start, F.lit(opening)), inside).otherwise(head)
    marked = lambda parts, whole: F.transform(parts, lambda p: F.struct(p.alias("passage"), F.lit(whole).alias("whole")))
    return F.concat(marked(lines, False), marked(paragraphs, False), marked(F.array(text, F.coalesce(head, F.lit(""))), True))


def notices(texts: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """``(row, licence, similarity, whole)`` for every passage of ``texts (row, text)`` close enough to a template."""
    known = templates()
    lines = texts.select(F.explode_outer(F.split("text", "\n")).alias("line"))
    weights, rarest = F.broadcast(word_weights(lines)), F.log(F.lit(1.0 + RARE))
    weighed = lambda counted: counted.join(weights, "term", "left").withColumn("own", F.col("tf") * F.coalesce("idf", rarest)).drop("idf", "tf")
    wanted = texts.sparkSession.createDataFrame([(i, t[0], t[2]) for i, t in enumerate(known)], "template int, licence string, notice string")
    wanted = wanted.select("template", "licence", F.explode(_terms(F.col("notice"))).alias("term"))
    wanted = stored(weighed(wanted.groupBy("template", "licence", "term").agg(F.count(F.lit(1)).alias("tf"))).withColumnRenamed("own", "wanted"))
    norms = wanted.groupBy("template").agg(F.sqrt(F.sum(F.col("wanted") ** 2)).alias("norm"))
    vectors = F.broadcast(stored(wanted.join(norms, "template")))

    # Few texts hold the first word of any name; only their passages are split and looked at for all of them.
    names = [re.findall("[a-z0-9]+", t[1]) for t in known]
    hint = f"(?<![a-z0-9])(?:{'|'.join(sorted({n[0] for n in names}))})(?![a-z0-9])"
    named = F.array(*[
        F.struct(F.lit(i).alias("template"), F.array(*map(F.lit, n)).alias("name"), F.lit(t[3]).alias("full")) for i, (n, t) in enumerate(zip(names, known))
    ])
    holds = lambda t: (t["full"] == F.col("whole")) & F.forall(t["name"], lambda w: F.array_contains("terms", w))
    passages = texts.where(F.lower("text").rlike(hint)).select("row", F.explode_outer(_passages(F.col("text"))).alias("p")).select("row", "p.*")
    # Unlike a plain column, what a generator puts out isn't computed again at each use.
    once = lambda column: F.explode_outer(F.array(column))
    hinted = passages.where(F.lower("passage").rlike(hint)).select("row", "whole", once(_terms(F.col("passage"))).alias("terms"))
    hinted = hinted.select("row", "whole", "terms", once(F.filter(named, holds)["template"]).alias("may")).where(F.size("may") > 0)
    unit = ["row", "whole", "at", "may"]
    counted = hinted.withColumn("at", F.monotonically_increasing_id()).select(*unit, F.explode_outer("terms").alias("term"))
    counted = weighed(counted.groupBy(*unit, "term").agg(F.count(F.lit(1)).alias("tf")))
    lengths = counted.groupBy(*unit).agg(F.sqrt(F.sum(F.col("own") ** 2)).alias("length"), F.collect_list(F.struct("term", "own")).alias("all"))
    shared = lengths.select(*unit, "length", F.explode("all").alias("s")).select(*unit, "length", "s.*")
    cosine = F.sum(F.col("own") * F.col("wanted")) / (F.first("length") * F.first("norm"))
    likeness = shared.join(vectors, "term").where(F.array_contains("may", F.col("template")))
    likeness = likeness.groupBy("row", "whole", "at", "template", "licence").agg(F.round(cosine, 9).alias("similarity"))
    return likeness.where(F.col("similarity") >= least_cosine).select("row", "licence", "similarity", "whole")


def scan(files: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """``files`` without ``text``, with ``licence``, ``similarity`` and the directory it is ``inherited_from``."""
    # Written once: a second count of the rows could number them otherwise.
    rows = stored(files.withColumn("_row", F.monotonically_increasing_id()))
    found = notices(rows.select(F.col("_row").alias("row"), "text"), least_cosine)
    exact = ~(F.col("licence").endswith("-or-later") | (F.col("licence") == "Proprietary"))
    first = F.transform(F.split("licence", ""), lambda c: -F.ascii(c))
    best = F.max(F.struct("whole", exact.alias("exact"), "similarity", first.alias("_first"), "licence")).alias("best")
    own = found.groupBy("row").agg(best).select(F.col("row").alias("_row"), "best.licence", "best.similarity")
    named = stored(rows.drop("text", "licence", "similarity", "inherited_from").join(own, "_row", "left"))

    parts = F.split("path", "/")
    named = named.withColumn("_folder", F.when(F.col("path").isNotNull(), F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/")))
    licensed = named.where(F.col("licence").isNotNull() & F.element_at(parts, -1).rlike(_LICENCE_FILE))
    by_folder = stored(licensed.groupBy("_folder").agg(F.min("licence").alias("_given")))
    # Each distinct directory looks up all directories above it; the deepest match is the nearest.
    folders = named.where("licence IS NULL AND _folder IS NOT NULL").select(F.col("_folder").alias("_below")).distinct()
    steps = F.split("_below", "/")
    above = folders.withColumn("_depth", F.explode(F.sequence(F.lit(0), F.size(steps))))
    above = above.withColumn("_folder", F.array_join(F.slice(steps, F.lit(1), F.col("_depth")), "/"))
    nearest = above.join(by_folder, "_folder").groupBy("_below").agg(F.max(F.struct("_depth", "_folder", "_given")).alias("_from"))
    joined = named.join(stored(nearest), F.col("_folder") == F.col("_below"), "left")
    inherits = F.col("licence").isNull()
    return joined.withColumn("inherited_from", F.when(inherits, F.col("_from._folder"))).withColumn(
        "licence", F.coalesce("licence", "_from._given")
    ).drop("_row", "_folder", "_below", "_from")
