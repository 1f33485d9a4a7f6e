"""Licence detection by canonical digests.

A text unit is a whole document, a paragraph or a line.  Each unit is brought to a canonical
form (:func:`canonical`) and hashed, and the hashes are joined with those of known licence
texts in the same form: a unit matches only as a whole, never by resemblance.  Known texts of
:data:`_LONG` words or more, such as file headers and entire licences, are compared with whole
documents in this way.  Inside longer documents they are found word for word, however lines and
paragraphs are broken.

Everything is DataFrame expressions; the known texts, a table that the caller passes or those
of :func:`known_licences`, are the only broadcast side.

Defined results: null, empty and symbol-only texts match nothing.  Repeated rows that share a
doc_id are reported once, with all their places counted.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from functools import reduce
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# SPDX identifier and a notice that stands for it.  Copyright lines are left out.
KNOWN_TEXTS = (
    ("MIT", "MIT License"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions:""",
    ),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    (
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0""",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("LicenseRef-all-rights-reserved", "All rights reserved."),
    *(
        (
            f"{short}-{version}",
            f"""you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software
            Foundation; either version {number} of the License, or (at your option) any later version.""",
        )
        for short, name, version, number in (
            ("GPL", "General Public License", "2.0", "2"),
            ("GPL", "General Public License", "3.0", "3"),
            ("LGPL", "Library General Public License", "2.0", "2"),
            ("LGPL", "Lesser General Public License", "2.1", "2.1"),
            ("LGPL", "Lesser General Public License", "3.0", "3"),
        )
    ),
    (
        "MPL-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    ),
)

# Titles that stand above licences whose text doesn't hold its own.
_TITLES = {
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)"),
    "ISC": ("ISC License", "The ISC License", "ISC License (ISC)"),
    "BSD-2-Clause": ("BSD 2-Clause License", "The BSD 2-Clause License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "The BSD 3-Clause License"),
}
_LONG = 20

# Spellings that mean the same in a licence text, and the form that is compared.
_SPELLINGS = (
    ("licence", "license"),
    ("sub license", "sublicense"),
    ("non commercial", "noncommercial"),
    ("https ", "http "),
    ("organisation", "organization"),
    ("favour", "favor"),
    ("copyright owner", "copyright holder"),
    ("by the regents and contributors", "by the copyright holders and contributors"),
    ("the regents or contributors", "the copyright holder or contributors"),
)
_HOLDER = "(neither\\s+the\\s+name\\s+of)\\s[^;]{1,200}?\\s(nor\\s+the\\s+names\\s+of)"
_COPYRIGHT_LINE = "(?im)^[^\\p{L}\\n]*(copyright|\\(c\\)|©)[^\\n]*[0-9]{4}[^\\n]*$"


def _plain(text: Column) -> Column:
    """Lower case, without lines that state a copyright and year, and with one space for all but letters, digits and line ends."""
    marked = text.rlike("(?i)copyright|\\(c\\)|©")
    kept = F.when(marked, F.regexp_replace(text, _COPYRIGHT_LINE, " ")).otherwise(text)
    plain = F.regexp_replace(F.lower(kept), "[^a-z0-9\\n\\x{80}-\\x{10FFFF}]+", " ")
    return F.when(text.rlike("(?i)neither\\s+the\\s+name"), F.regexp_replace(plain, _HOLDER, "$1 the copyright holder $2")).otherwise(plain)


def _spelled(plain: Column) -> Column:
    """One spelling and one space between words."""
    flat = F.replace(plain, F.lit("\n"), F.lit(" "))
    single = F.when(flat.contains("  "), F.regexp_replace(flat, " +", " ")).otherwise(flat)
    return F.trim(reduce(lambda x, pair: F.replace(x, *map(F.lit, pair)), _SPELLINGS, single))


def canonical(text: Column) -> Column:
    """The form in which texts are compared."""
    return _spelled(_plain(text))


def entire_texts() -> dict[str, str]:
    """SPDX identifier and entire text of the licences in the folder ``licence_texts``."""
    files = (resources.files(__package__) / "licence_texts").iterdir()
    return {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in sorted(files, key=lambda f: f.name) if f.name.endswith(".txt")}


def known_licences(spark: SparkSession) -> DataFrame:
    """(licence, text): notices and file headers, entire licences, and these in the other ways they are passed on.

    These are: with a title, with bullets for numbers, and the terms without what is above and below them.
    """
    rows = list(KNOWN_TEXTS)
    for licence, text in entire_texts().items():
        terms = re.search("TERMS AND CONDITIONS.*END OF TERMS AND CONDITIONS|(?<=changing it is not allowed[.])(?!.*END OF TERMS).*", text, re.DOTALL)
        bodies = [text, *([terms[0]] if terms else []), *([re.sub("(?m)^[0-9][.] ", "* ", text)] if licence.startswith("BSD") else [])]
        rows += [(licence, body) for body in bodies]
        for title in ("", *_TITLES[licence]) if licence in _TITLES else ():
            rows += [(licence, f"{title}\n{reserved}\n{body}") for body in bodies for reserved in ("", "All rights reserved.") if title or reserved]
    return spark.createDataFrame(rows, "licence string, text string")


def _marks(forms: list[str]) -> list[str]:
    """A few words of which every form has one, so that texts without them need no search; an empty one if a form has none."""
    altered = set(" ".join(x for pair in _SPELLINGS for x in pair).split())
    words = {form: {w for w in form.split() if len(w) >= 8 and w.isascii()} - altered for form in forms}
    if not all(words.values()):
        return [""]
    marks: list[str] = []
    while words:
        counts = Counter(w for own in words.values() for w in own)
        marks.append(max(counts, key=lambda w: (counts[w], w)))
        words = {form: own for form, own in words.items() if marks[-1] not in own}
    return marks


def find_licences(documents: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """(doc_id, licence, n_places, whole_text) for each licence found in a document of (doc_id, text).

    ``n_places``: units that match, and places of long texts.  ``whole_text``: the document is
    nothing but that text.  ``known``: (licence, text), small enough to be sent to every task.
    """
    spark = documents.sparkSession
    texts = known if known is not None else known_licences(spark)
    forms = sorted({(r.licence, r.form) for r in texts.select("licence", canonical(F.col("text")).alias("form")).collect() if r.form})
    short = [x for x in forms if x[1].count(" ") + 1 < _LONG]
    long = [(licence, f" {form} ") for licence, form in forms if form.count(" ") + 1 >= _LONG]
    digests = spark.createDataFrame(forms, "licence string, form string").select(
        "licence", F.sha2("form", 256).alias("digest"), (F.size(F.split("form", " ")) >= _LONG).alias("long")
    )
    longest = max((len(form.replace(" ", "")) for _, form in short), default=0)

    # A text that holds another one of its licence is found by that one, inside longer documents.
    least = [(licence, form) for licence, form in long if not any(licence == x and form != y and y in form for x, y in long)]
    marked = reduce(lambda x, y: x | y, (F.lower("text").contains(w) for w in _marks([form for _, form in least])), F.lit(False))

    plain, none = F.col("plain"), F.array().cast("array<string>")
    lines, paragraphs = F.split(plain, "\n", -1), F.split(plain, "\n ?\n", -1)
    parts = F.concat(F.when(F.size(lines) > 1, lines).otherwise(none), F.when(F.size(paragraphs) > 1, F.filter(paragraphs, lambda x: x.contains("\n"))).otherwise(none))
    units = F.concat(
        F.array(F.struct(F.lit(True).alias("whole"), plain.alias("unit"))),
        F.transform(parts, lambda x: F.struct(F.lit(False).alias("whole"), x.alias("unit"))),
    )
    visible = F.length(F.replace(F.replace("unit", F.lit("\n"), F.lit("")), F.lit(" "), F.lit("")))
    as_units = (
        documents.where("text is not null").select("doc_id", marked.alias("marked"), _plain(F.col("text")).alias("plain"))
        .select("doc_id", "marked", F.inline_outer(units))  # without "outer" Spark also filters on the units, and so makes them twice
        .where((visible <= 2 * longest + 2) | (F.col("whole") & F.col("marked")))  # one spelling never halves a text
        .select("doc_id", "whole", F.sha2(_spelled(F.col("unit")), 256).alias("digest"))
        .join(F.broadcast(digests), "digest").where("whole or not long").select("doc_id", "licence", F.lit(1).alias("places"), "whole")
    )

    entire = {licence: [hashlib.sha256(form.encode()).hexdigest() for x, form in long if x == licence] for licence, _ in long}
    searched = spark.createDataFrame([(licence, form, entire[licence]) for licence, form in least], "licence string, form string, entire array<string>")
    held, form = F.col("held"), F.col("form")
    anywhere = (
        documents.where(marked).select("doc_id", F.concat(F.lit(" "), canonical(F.col("text")), F.lit(" ")).alias("held"))
        .join(F.broadcast(searched), held.contains(form))
        .where(~F.array_contains("entire", F.sha2(held, 256)))  # found by its digest
        .select(
            "doc_id", "licence", ((F.length(held) - F.length(F.replace(held, form, F.lit("")))) / F.length(form)).cast("int").alias("places"),
            F.lit(False).alias("whole"),
        )
    )
    found = as_units.unionByName(anywhere)
    return found.groupBy("doc_id", "licence").agg(F.sum("places").alias("n_places"), F.max("whole").alias("whole_text"))
