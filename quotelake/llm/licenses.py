"""License notices in texts, found by patience alignment with known templates.

Words that occur once in the text and once in the template are anchors.  The longest run of
anchors in rising order (patience sorting) is kept, and the gaps between them are aligned the
same way, where more words have become unique.  Coverage is the share of the template's words
that were aligned.  Extra words inside a notice, such as names and years, do not break it.

Words are runs of letters and digits, in lower case.  A null text has none.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, DoubleType, IntegerType, StringType, StructField, StructType)

from quotelake.llm.tables import read_table

BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met: 1. Redistributions of source code must retain "
    "the above copyright notice, this list of conditions and the following disclaimer. 2. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution.")

# License identifiers and the words of their usual notices.  Words in brackets tell the license
# from others and must stand in the text as they are.
NOTICES = [
    ("Apache-2.0", "Licensed under the [Apache License, Version 2.0] (the \"License\"); you may not "
     "use this file except in compliance with the License. You may obtain a copy of the License "
     "at http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", "[Apache License Version 2.0], January 2004"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
     "software and associated documentation files (the \"Software\"), to deal in the Software "
     "without restriction, including without limitation the rights to use, copy, modify, merge, "
     "publish, distribute, sublicense, and/or sell copies of the Software"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons "
     "[Attribution-NonCommercial 4.0] International License."),
    ("BSD", "Redistribution and use in source and binary forms, with or without "
     "modification, are permitted provided that the following conditions are met"),
    ("BSD-2-Clause", BSD_CONDITIONS),
    ("BSD-3-Clause", BSD_CONDITIONS + " 3. Neither the name of the copyright holder nor the names of "
     "its contributors may be used to [endorse or promote products] derived from this software "
     "without specific prior written permission."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with "
     "or without fee is hereby granted."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
     "without fee is hereby granted, provided that the above copyright notice and this permission "
     "notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the [Mozilla Public License, v. "
     "2.0]. If a copy of the MPL was not distributed with this file, You can obtain one at"),
    ("MPL-2.0", "[Mozilla Public License Version 2.0] 1. Definitions"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("BSL-1.0", "Distributed under the [Boost Software License, Version 1.0]."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event "
     "will the authors be held liable for any damages arising from the use of this software. "
     "Permission is granted to anyone to use this software for any purpose"),
]
# Passages from the bodies of long licenses, so that a copy without its title is known too.  Where such
# a body names another license, the passage around that name shows that it is only mentioned.
PASSAGES = [
    ("Apache-2.0", "You must retain, in the Source form of any Derivative Works that You distribute, all "
     "copyright, patent, trademark, and attribution notices from the Source form of the Work, excluding "
     "those notices that do not pertain to any part of the Derivative Works"),
    ("Apache-2.0", "Unless You explicitly state otherwise, any Contribution intentionally submitted for "
     "inclusion in the Work by You to the Licensor shall be under the terms and conditions of this "
     "License, without any additional terms or conditions"),
    ("GPL-2.0", "You must cause any work that you distribute or publish, that in whole or in part "
     "[contains or is derived from the Program] or any part thereof, to be licensed as a whole at no "
     "charge to all third parties under the terms of this License"),
    ("GPL-2.0", "if a patent license would not permit royalty-free redistribution of the Program by all "
     "those who receive copies directly or indirectly through you, then the only way you could satisfy "
     "both it and this License would be to refrain entirely from [distribution of the Program]"),
    ("GPL-3.0", "The [GNU General Public License is a free, copyleft license] for software and other kinds "
     "of works"),
    ("GPL-3.0", "you have permission to link or combine any covered work with a work licensed under "
     "[version 3 of the GNU Affero General Public License] into a single combined work, and to convey the "
     "resulting work"),
    ("AGPL-3.0", "if you modify the Program, your modified version must prominently offer all users "
     "[interacting with it remotely through a computer network] (if your version supports such "
     "interaction) an opportunity to receive the Corresponding Source of your version"),
    ("LGPL-2.1", "you may also [combine or link a \"work that uses the Library\"] with the Library to "
     "produce a work containing portions of the Library, and distribute that work under terms of your "
     "choice"),
    ("LGPL-2.0", "you may also [compile or link a \"work that uses the Library\"] with the Library to "
     "produce a work containing portions of the Library, and distribute that work under terms of your "
     "choice"),
    ("CC0-1.0", "Affirmer hereby [overtly, fully, permanently, irrevocably and unconditionally waives], "
     "abandons, and surrenders all of Affirmer's Copyright and Related Rights"),
    ("LGPL-3.0", "You may convey a covered work under sections 3 and 4 of this License without being "
     "[bound by section 3 of the GNU GPL]"),
    ("MPL-2.0", "\"Secondary License\" means either the [GNU General Public License, Version 2.0, the GNU "
     "Lesser General Public License, Version 2.1, the GNU Affero General Public License, Version 3.0], or "
     "any later versions of those licenses"),
    ("MPL-2.0", "You must inform recipients that the Source Code Form of the [Covered Software is governed "
     "by the terms of this License], and how they can obtain a copy of this License"),
]
# Names by which short notices call a license.
NAMES = {
    "Apache-1.1": ["Apache License, Version 1.1", "Apache License 1.1"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "MIT": ["MIT License"], "ISC": ["ISC License"], "BSD": ["BSD License"], "Zlib": ["zlib License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License"],
    "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License v1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0"],
    "MPL-1.1": ["Mozilla Public License 1.1", "Mozilla Public License, version 1.1"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0"],
    "Artistic-2.0": ["Artistic License 2.0"], "OFL-1.1": ["SIL Open Font License, Version 1.1"],
    "CC0-1.0": ["CC0 1.0"],
}
GNU = [("GPL", "General", ["1", "2", "3"]), ("LGPL", "Lesser General", ["2.1", "3"]),
       ("LGPL", "Library General", ["2"]), ("AGPL", "Affero General", ["3"])]
CC_TERMS = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}


def all_notices() -> list[tuple[str, str]]:
    # The second form is the end of a notice that offers a choice of licenses.
    found = [(license, form.format(name)) for license, names in NAMES.items() for name in names
             for form in ("Licensed under the [{}].", "or the [{}].")]
    found.append(("MIT", "Released under the [MIT License]."))
    for short, kind, versions in GNU:
        for version in versions:
            license = f"{short}-{version if '.' in version else version + '.0'}"
            name = f"GNU {kind} Public License"
            found += [
                (license, f"This work is licensed under the [{name}, version {version}]."),
                (license, f"Licensed under the [{name}, version {version}]."),
                (license, f"Licensed under the [{name} v{version}]."),
                (license, f"Licensed under the [{short}v{version}]."),
                (license, f"[{name} Version {version}], Copyright (C) Free Software Foundation, Inc."),
                (license, "you can redistribute it and/or modify it under the terms of the "
                 f"[{name}] as published by the Free Software Foundation, either [version {version}] "
                 "of the License, or (at your option) any later version.")]
    for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
        words = "-".join(CC_TERMS[t] for t in terms.split("-"))
        for version in ("2.0", "2.5", "3.0", "4.0"):
            found += [(f"CC-{terms}-{version}", f"Licensed under [CC {terms} {version}]."),
                      (f"CC-{terms}-{version}", "This work is licensed under a Creative Commons "
                       f"[{words} {version}] International License.")]
    return found + NOTICES + PASSAGES


TEMPLATES = all_notices()
MIN_COVERAGE = 0.8
WORD = re.compile(r"[^\W_]+")
# A notice may take so many times its template's words of the text.
STRETCHES = (1, 1.25, 2)
SPAN_TYPE = ArrayType(StructType([
    StructField("license", StringType()), StructField("coverage", DoubleType()),
    StructField("start", IntegerType()), StructField("end", IntegerType())]))


class Notice(NamedTuple):
    license: str
    coverage: float
    start: int
    end: int


def rising(places: list[int]) -> list[int]:
    """Indices of a longest increasing subsequence, by patience sorting."""
    tops: list[int] = []          # last value of each pile
    piles: list[int] = []         # index of that value
    previous = [-1] * len(places)
    for i, value in enumerate(places):
        pile = bisect_left(tops, value)
        if pile == len(tops):
            tops.append(value)
            piles.append(i)
        else:
            tops[pile], piles[pile] = value, i
        previous[i] = piles[pile - 1] if pile else -1
    found, i = [], piles[-1] if piles else -1
    while i >= 0:
        found.append(i)
        i = previous[i]
    return found[::-1]


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Aligned (text, template) positions, rising in both."""
    pairs = []
    work = [(0, len(text), 0, len(template))]
    while work:
        a, b, c, d = work.pop()
        while a < b and c < d and text[a] == template[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        counts, wanted = Counter(text[a:b]), Counter(template[c:d])
        at = {w: i for i, w in enumerate(template[c:d], c) if wanted[w] == 1 and counts[w] == 1}
        anchors = [(i, at[w]) for i, w in enumerate(text[a:b], a) if w in at]
        anchors = [anchors[i] for i in rising([t for _, t in anchors])]
        if anchors:
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            pairs += anchors
            work += [(p + 1, q, r + 1, s) for (p, r), (q, s) in zip(edges, edges[1:])]
    return sorted(pairs)


class Template(NamedTuple):
    license: str
    words: list[str]
    fixed: list[tuple[int, int]]  # stretches of words that must stand in the text as they are
    by_length: list[str]          # all words, the longest first
    spare: int                    # so many words may be missing


class Place(NamedTuple):
    aligned: int
    start: int
    end: int
    # What tells the license from others: the first fixed words, or else the whole place.
    name_start: int
    name_end: int
    template: Template


def templates(texts: list[tuple[str, str]]) -> list[Template]:
    known = []
    for license, text in texts:
        words, fixed = [], []
        for i, part in enumerate(re.split(r"[\[\]]", text.lower())):
            found = WORD.findall(part)
            if i % 2:
                fixed.append((len(words), len(words) + len(found)))
            words += found
        spare = int(len(words) * (1 - MIN_COVERAGE) + 1e-9)
        known.append(Template(license, words, fixed, sorted(words, key=len, reverse=True), spare))
    return known


def may_occur(template: Template, has: Callable[[str], bool]) -> bool:
    missing = 0
    for word in template.by_length:
        missing += not has(word)
        if missing > template.spare:
            return False
    return True


def places(words: list[str], where: dict[str, list[int]], template: Template) -> Iterator[Place]:
    """Every place of the text that covers the template.

    Alignment starts from the template's fixed words.  Without any, it starts from its rarest
    words, one more than may be missing, so that every covered place has one of them.
    """
    wanted = template.words
    if template.fixed:
        first, last = template.fixed[0]
        starts = [(i, first, last) for i in where.get(wanted[first], [])
                  if words[i:i + last - first] == wanted[first:last]]
    else:
        rarest = sorted(range(len(wanted)), key=lambda k: len(where.get(wanted[k], [])))
        starts = [(i, k, k + 1) for k in rarest[:template.spare + 1]
                  for i in where.get(wanted[k], [])]
    for i, first, last in starts:
        after = i + last - first
        best: list[tuple[int, int]] = []
        for stretch in STRETCHES:
            low = max(0, i - int(first * stretch))
            high = after + int((len(wanted) - last) * stretch)
            pairs = ([(low + p, k) for p, k in align(words[low:i], wanted[:first])]
                     + [(i + k, first + k) for k in range(last - first)]
                     + [(after + p, last + k) for p, k in align(words[after:high], wanted[last:])])
            at = {k: p for p, k in pairs}
            if len(pairs) > len(best) and all(
                    at.get(k, -1) == at.get(a, -2) + k - a for a, b in template.fixed
                    for k in range(a, b)):
                best = pairs
            if len(best) == len(wanted):
                break
        if best and len(best) >= len(wanted) - template.spare:
            start, end = best[0][0], best[-1][0] + 1
            name = (i, after) if template.fixed else (start, end)
            yield Place(len(best), start, end, *name, template)


def find_notices(text: str | None, known: list[Template]) -> list[Notice]:
    """All license notices of the text, with their spans in code points.

    A notice whose name lies within a longer one is part of that one.
    """
    lower = (text or "").lower()
    has = cache(lower.__contains__)
    likely = [t for t in known if may_occur(t, has)]
    if not likely:
        return []
    spots = [m.span() for m in WORD.finditer(text)]
    words = [text[a:b].lower() for a, b in spots]
    where: dict[str, list[int]] = {}
    for i, word in enumerate(words):
        where.setdefault(word, []).append(i)
    found = {p[:5] + (p.template.license,): p for t in likely for p in places(words, where, t)}
    kept: list[Place] = []
    taken: dict[int, list[Place]] = {}  # by the words that a kept place spans
    for place in sorted(found.values(), key=lambda p: (-p.aligned, p.end - p.start, p.start)):
        license = place.template.license
        rivals = [k for i in range(place.start, place.end) for k in taken.get(i, [])]
        if not any(k.template.license == license
                   or k.start <= place.name_start and place.name_end <= k.end for k in rivals):
            kept.append(place)
            for i in range(place.start, place.end):
                taken.setdefault(i, []).append(place)
    return sorted((Notice(p.template.license, p.aligned / len(p.template.words), spots[p.start][0],
                          spots[p.end - 1][1]) for p in kept), key=lambda n: (n.start, n.license))


def with_licenses(docs: DataFrame, texts: list[tuple[str, str]] = TEMPLATES,
                  column: str = "licenses") -> DataFrame:
    """All rows with the license notices found in their whole text."""
    @F.pandas_udf(SPAN_TYPE)
    def scan(column: pd.Series) -> pd.Series:
        known = templates(texts)
        return pd.Series([[n._asdict() for n in find_notices(t, known)] for t in column])

    return docs.withColumn(column, scan("text"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per stored document: the licenses it names, how well each is covered, and where."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_licenses(docs).select(
        "doc_id", F.size("licenses").cast("long").alias("n_licenses"), "licenses")
