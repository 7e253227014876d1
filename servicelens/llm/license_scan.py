"""Licence statements found by the digest of their canonical text.

Whole texts and whole lines are brought to a canonical form and looked up in a table of
digests of known licences. Wording must match in full: a text that merely mentions a
licence is not reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Full texts and file headers of further licences. A file is named after the SPDX identifier, which a space ends.
TEXTS_DIR = Path(__file__).parent / "licenses"
#: Short licence texts are in use under each of these titles, and without any.
TITLES = {
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)"),
    "ISC": ("ISC License", "The ISC License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "The BSD 2-Clause License", 'BSD 2-Clause "Simplified" License'),
    "BSD-3-Clause": ("BSD 3-Clause License", "The BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License'),
    "Unlicense": ("The Unlicense", "Unlicense"),
}
#: Long licence texts end here or go on with advice on how to apply them.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"
#: Licence texts and customary notices, by SPDX identifier. Copyright lines are left out, as they are in scanned texts.
KNOWN_TEXTS = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("MIT", """MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """ISC License

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
)
#: Spellings that count as equal, after lower-casing and removal of punctuation and spaces.
SAME_SPELLING = (("licence", "license"), ("sublicence", "sublicense"), ("copyrightowner", "copyrightholder"), ("organisation", "organization"), ("noncommercial", "nc"), ("version", "v"), ("https", "http"))
#: Everything but letters and digits of ASCII is left out of the canonical form, and other characters stay.
PUNCTUATION = "".join(chr(c) for c in range(128) if not chr(c).isalnum()) + " –—‘’“”•"


#: A copyright line names an owner. A line of a wrapped licence text may also begin with the word, but goes on otherwise.
COPYRIGHT_LINE = (r"(?im)^[\p{Punct}\t –—•]*(?:copyright(?![a-z])|©)"
                  r"(?![\t ]+(?:holders?|owners?|ownership|notices?|laws?|licenses?|disclaimers?|permission|interests?|treaty|statements?|doctrines"
                  r"|and|or|of|on|in|if|is|are|the (?:software|library|program))(?![a-z])).*$")


def _canonical_lines(text: Column) -> Column:
    """The lines of a text in canonical form, without copyright lines and empty lines."""
    squeezed = F.translate(F.lower(F.regexp_replace(text, COPYRIGHT_LINE, "")), PUNCTUATION.replace("\n", ""), "")
    for other, usual in SAME_SPELLING:
        squeezed = F.replace(squeezed, F.lit(other), F.lit(usual))
    return F.filter(F.split(squeezed, "\n"), lambda line: ~line.isin("", "allrightsreserved"))


def _editions(license_id: str, text: str) -> Iterator[str]:
    """A known text in the forms it is in use: with other titles, without numbers or without the advice at its end."""
    yield text
    terms, end, _ = text.partition(END_OF_TERMS)
    if end:
        yield from (terms, terms + end)
    title, _, body = text.partition("\n")
    if body and license_id in TITLES:
        body = body if title in TITLES[license_id] else text
        for form in (body, re.sub(r"(?m)^\d\. ", "", body)):
            yield from (form, *(f"{title}\n{form}" for title in TITLES[license_id]))


def known_texts() -> list[tuple[str, str]]:
    """(license_id, text) of all known licence texts, file headers and notices."""
    files = [(file.stem.split(" ")[0], file.read_text(encoding="utf-8")) for file in sorted(TEXTS_DIR.glob("*.txt"))]
    return [(license_id, form) for license_id, text in (*KNOWN_TEXTS, *files) for form in _editions(license_id, text)]


def known_licenses(spark: SparkSession, texts=None) -> DataFrame:
    """(license_id, digest) of licence texts, of `known_texts` if none are given."""
    known = spark.createDataFrame(known_texts() if texts is None else list(texts), "license_id string, text string")
    return known.select("license_id", F.sha2(F.array_join(_canonical_lines(F.col("text")), ""), 256).alias("digest")).distinct()


def license_statements(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find texts and lines that are a known licence or notice in full.

    Canonical form: lower case; no punctuation, spaces, copyright lines ("All rights reserved" is
    one too) or empty lines; one spelling for equivalent words. `known` comes from `known_licenses` and is small by nature.

    Returns one row per finding: the id, license_id, scope ("text" for a whole text, "line" for
    a whole line of a longer one) and line (its number among the non-empty lines that are no
    copyright lines, from 1; null for a whole text). Null and empty texts have no findings. Rows of
    `docs` that repeat an id are scanned one by one; other columns are not read.
    """
    lines = docs.select(F.col(id_col).alias("id"), _canonical_lines(F.col(text_col)).alias("lines"))
    whole = F.struct(F.array_join("lines", "").alias("canonical"), F.lit(None).cast("int").alias("line"))
    single = F.when(F.size("lines") > 1, F.transform("lines", lambda line, k: F.struct(line.alias("canonical"), (k + 1).alias("line"))))
    parts = lines.where(F.size("lines") > 0).select("id", F.explode(F.concat(F.array(whole), F.coalesce(single, F.array()))).alias("part"))
    digests = parts.select("id", "part.line", F.sha2(F.col("part.canonical"), 256).alias("digest"))
    return (digests.join(F.broadcast(known), "digest")
            .select(F.col("id").alias(id_col), "license_id", F.when(F.col("line").isNull(), "text").otherwise("line").alias("scope"), "line"))
