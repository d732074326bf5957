"""Known licence texts in a corpus, found by the digest of their canonical form.

Two spellings of a licence differ in case, punctuation, line breaks, copyright lines and a few
words. After these are made equal, an entire text is a known licence exactly if their digests
are equal, so the search is one equi-join. Each document is looked up as a whole, and so is
each of its lines and paragraphs, where notices such as "Licensed under the ..." stand.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrat.llm.common import columns, stage
from quadrat.llm.license_digests import DIGESTS

#: Equivalent spellings, from the licence-matching guidelines of the SPDX project, in part.
SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense",
    "organisation": "organization", "favour": "favor", "honour": "honor", "fulfil": "fulfill",
    "acknowledgement": "acknowledgment", "noninfringement": "non infringement",
    "v1": "version 1", "v2": "version 2", "v3": "version 3", "v4": "version 4",
    "copyright owner": "copyright holder", "per cent": "percent", "analogue": "analog",
    "https": "http", "gpl": "gnu general public license",
}

#: Standard notices: short texts that name the licence of the document they stand in.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC0-1.0", "Released under CC0 1.0 Universal."),
    *(("Apache-2.0", f'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this {thing} except in compliance with the License. '
       f"You may obtain a copy of the License at{url}") for thing in ("file", "work", "software") for url in ("", " http://www.apache.org/licenses/LICENSE-2.0")),
    *((f"{kind}GPL-{version}", f"This {what} is free software{mark} you can redistribute it and/or modify it under the terms of the GNU {name}General Public License "
       f"as published by the Free Software Foundation{mark2} either version {version.removesuffix('.0')} of the License, or (at your option) any later version.")
      for what in ("program", "library", "file") for mark, mark2 in ((":", ","), (";", ";"))
      for kind, name, version in (("", "", "2.0"), ("", "", "3.0"), ("L", "Lesser ", "2.1"), ("L", "Lesser ", "3.0"), ("A", "Affero ", "3.0"))),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, "
                "You can obtain one at https://mozilla.org/MPL/2.0/."),
)

#: Entire licences; those of license_digests are known by their digests only.
TEXTS = (
    ("MIT", """MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """ISC License

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
)


def canonical(text: Column) -> Column:
    """``text`` line by line in canonical form: lower case, single spaces, no punctuation, no
    copyright lines, one spelling of each word. Line breaks stay."""
    lower = F.lower(text)
    # Either with a year, or with the sign and a name, but not the blank form "copyright (c) <year> <name>" that some licences end with.
    copyright_line = r"(?m)^[^\p{L}\p{N}\n]*(?:(?:copyright\b|\(c\)|©)[^\n]*\d{4}[^\n]*|(?:copyright\s*(?:\(c\)|©)|©)[^\n<\[{]*)$"
    # Copyright lines and rare spellings are sought with plain searches before any rewriting.
    noted = lower.contains("copyright") | lower.contains("(c)") | lower.contains("©")
    plain = F.regexp_replace(F.when(noted, F.regexp_replace(lower, copyright_line, "")).otherwise(lower), r"[^\p{L}\p{N}\n]+", " ")
    return _once(plain, _respelled)


def _respelled(plain: Column) -> Column:
    found = reduce(Column.__or__, (plain.contains(spelling) for spelling in SPELLINGS))
    return F.when(found, reduce(lambda c, s: F.regexp_replace(c, rf"\b{s}\b", SPELLINGS[s]), SPELLINGS, plain)).otherwise(plain)


def _once(value: Column, function: Callable[[Column], Column]) -> Column:
    """``function(value)`` with ``value`` computed once, however often the function uses it."""
    return F.element_at(F.transform(F.array(value), function), 1)


def _digest(canonical_text: Column) -> Column:
    """Digest of a canonical text, whatever its line breaks and the owner it names; null if it has no word."""
    def digest(c: Column) -> Column:
        owner = F.regexp_replace(c, r"neither the names? of .{1,200}? (?:nor|or) the names of (?:its|the|any|other)?\b", "neither the name of the copyright holder nor the names of its")
        return F.when(c != "", F.sha2(F.when(c.contains("neither the name"), owner).otherwise(c), 256))

    return _once(F.trim(F.regexp_replace(canonical_text, r"\s+", " ")), digest)


def known_licenses(spark: SparkSession) -> DataFrame:
    """The built-in licences and notices: license_id, and text or its digest."""
    rows = [*((name, text, None) for name, text in dict.fromkeys((*NOTICES, *TEXTS))), *((name, None, digest) for name, digests in DIGESTS.items() for digest in digests.split())]
    return spark.createDataFrame(rows, "license_id string, text string, digest string")


def _units(canonical_text: Column) -> Column:
    """The whole text (line 0), its lines, and its paragraphs of several lines by their first line."""
    def unit(line: Column, text: Column) -> Column:
        return F.struct(line.cast("long").alias("line"), text.alias("unit"))

    def paragraphs(lines: Column) -> Column:
        # Each paragraph starts with a form feed, its line number and a tab, which canonical texts don't hold.
        starts = F.transform(lines, lambda line, at: F.when(
            (at == 0) | (F.trim(F.get(lines, at - 1)) == ""), F.concat(F.lit("\f"), (at + 1).cast("string"), F.lit("\t"), line)).otherwise(line))
        several = F.filter(F.split(F.array_join(starts, "\n"), "\f"), lambda p: F.trim(p).rlike(r"\n *[^\s]"))
        return F.transform(several, lambda p: unit(F.substring_index(p, "\t", 1), F.substring_index(p, "\t", -1)))

    def parts(lines: Column) -> Column:
        single = F.transform(lines, lambda line, at: unit(at + 1, line))
        return F.when(canonical_text.rlike(r"\n *\n"), F.concat(single, paragraphs(lines))).otherwise(single)

    whole = F.array(unit(F.lit(0), canonical_text))
    return F.when(canonical_text.contains("\n"), F.concat(whole, _once(F.split(canonical_text, "\n"), parts))).otherwise(whole)


def find_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """The documents (doc_id, text) that are, or hold a line or paragraph that is, a text of ``known``.

    ``known`` has license_id and text, or the digest of its canonical form in place of the text.
    Returns doc_id, license_id, line (0 for the document as a whole, else the number, from 1, of
    the line or of the paragraph's first line) and digest, once for each place. Null and empty
    texts match nothing; known texts that are equal in canonical form but name two licences give
    a row for each.
    """
    known = columns(known, license_id="string", text="string", digest="string").select("license_id", F.coalesce(_digest(canonical(F.col("text"))), "digest").alias("digest"))
    # Staged, so that its size is known and decides how it is joined.
    known = stage(known.where("digest IS NOT NULL").distinct(), "licenses")
    texts = columns(docs, doc_id="long", text="string").where("text IS NOT NULL")
    units = texts.select("doc_id", F.explode(_once(canonical(F.col("text")), _units)).alias("place"))
    return (units.select("doc_id", F.col("place.line").alias("line"), _digest(F.col("place.unit")).alias("digest"))
            .join(known, "digest").select("doc_id", "license_id", "line", "digest"))
