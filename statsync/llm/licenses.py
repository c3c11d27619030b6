"""Find texts that are a known software or content licence, by the digest of their canonical form.

Canonical form: lower case, copyright lines removed, punctuation and white space as single
spaces, and one spelling for words that licences spell in several ways. A text is looked up
whole, and each of its lines is looked up as a text of its own, which finds notices such as
"Released under the MIT License.".
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statsync.sources.tables import read_table

#: Spellings that count as equal, as (written, canonical).
SPELLINGS = [
    ("licence", "license"), ("organisation", "organization"), ("merchantibility", "merchantability"), ("non infringement", "noninfringement"),
    ("sub license", "sublicense"), ("acknowledgement", "acknowledgment"), ("http ", "https "), (" v2 0", " version 2 0"), (" v3", " version 3"),
]

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation
the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""
_MIT_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT,
OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
_BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF
THE POSSIBILITY OF SUCH DAMAGE."""

#: Full texts of short licences, by SPDX identifier. Titles are optional, so both forms are listed. Long ones are files in ``license_texts``.
TEXTS = [
    ("MIT", f"{_MIT_GRANT}\n{_MIT_WARRANTY}"),
    ("MIT", f"MIT License\n{_MIT_GRANT}\n{_MIT_WARRANTY}"),
    ("MIT", f"The MIT License (MIT)\n{_MIT_GRANT}\n{_MIT_WARRANTY}"),
    ("ISC", f"{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.\n{_ISC_WARRANTY}"),
    ("ISC", f"ISC License\n{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.\n{_ISC_WARRANTY}"),
    ("0BSD", f"{_ISC_GRANT}.\n{_ISC_WARRANTY}"),
    ("BSD-2-Clause", f"{_BSD_GRANT}\n{_BSD_WARRANTY}"),
    ("BSD-2-Clause", f"BSD 2-Clause License\n{_BSD_GRANT}\n{_BSD_WARRANTY}"),
    ("BSD-3-Clause", f"{_BSD_GRANT}\n{_BSD_NAMES}\n{_BSD_WARRANTY}"),
    ("BSD-3-Clause", f"BSD 3-Clause License\n{_BSD_GRANT}\n{_BSD_NAMES}\n{_BSD_WARRANTY}"),
]
#: Names by which notices call a licence.
NAMES = [
    ("MIT", "the MIT License"), ("MIT", "MIT"), ("ISC", "the ISC License"), ("BSD-2-Clause", "the BSD 2-Clause License"), ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("Apache-2.0", "the Apache License, Version 2.0"), ("Apache-2.0", "the Apache License 2.0"), ("Apache-2.0", "Apache-2.0"),
    ("GPL-2.0", "the GNU General Public License, version 2"), ("GPL-3.0", "the GNU General Public License, version 3"), ("GPL-3.0", "the GNU General Public License v3.0"),
    ("LGPL-3.0", "the GNU Lesser General Public License, version 3"), ("AGPL-3.0", "the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "the Mozilla Public License, version 2.0"), ("CC0-1.0", "CC0 1.0"), ("CC-BY-4.0", "CC BY 4.0"), ("CC-BY-SA-4.0", "CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "CC BY-NC 4.0"), ("CC-BY-ND-4.0", "CC BY-ND 4.0"), ("CC-BY-NC-SA-4.0", "CC BY-NC-SA 4.0"), ("CC-BY-NC-ND-4.0", "CC BY-NC-ND 4.0"),
]
#: Sentences in which notices name it.
NOTICES = [
    "Released under {}.", "Licensed under {}.", "Distributed under {}.", "Available under {}.", "This work is licensed under {}.", "This software is licensed under {}.",
    "This project is licensed under {}.", "SPDX-License-Identifier: {}",
]
_COPYRIGHT_LINE = r"(?im)^[^\p{L}\n(©]*(?:copyright\b(?! (?:notice|holder|owner|law))|\(c\)|©|all rights reserved).*$"


def long_texts() -> list[tuple[str, str]]:
    """Identifier and text of the licences in ``license_texts``, in the forms in which they are passed on.

    Their advice on how to apply them, after the end of the terms, is often left out. Lines may be
    wrapped or hold a paragraph each, which decides what a copyright line is.
    """
    found = []
    for file in sorted(files("statsync.llm").joinpath("license_texts").iterdir(), key=lambda file: file.name):
        text = file.read_text("utf-8")
        terms = re.match(r"(?s).*?END OF TERMS AND CONDITIONS", text)
        for form in [text, terms[0]] if terms else [text]:
            paragraphs = re.sub(r"(?m)^(?!\s*Copyright [(\[])(.*\S)[ \t]*\n(?=[ \t]*\S)", r"\1 ", form)
            found += [(file.name.removesuffix(".txt"), form), (file.name.removesuffix(".txt"), paragraphs)]
    return found


def known_licenses() -> list[tuple[str, str]]:
    """Identifier and text of every licence text and notice that is looked up."""
    return TEXTS + long_texts() + [(license_id, notice.format(name)) for license_id, name in NAMES for notice in NOTICES]


def canonical_lines(text: Column) -> Column:
    """The canonical form of a text, its lines kept apart and empty ones left out."""
    body = F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), _COPYRIGHT_LINE, "")
    body = F.regexp_replace(F.lower(body), r"[^\p{L}\p{N}\n]+", " ")
    for written, canonical in SPELLINGS:
        body = F.replace(body, F.lit(written), F.lit(canonical))
    return F.filter(F.transform(F.split(body, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def scan_licenses(docs: DataFrame, known: list[tuple[str, str]], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Look up every text of ``docs``, and every line of it, among ``known`` (identifier, text) pairs.

    Returns one row for each key: ``key``, ``license_id`` (of the licence that the whole text is,
    else null), ``notice_ids`` (sorted identifiers of licences that single lines are) and
    ``n_notices`` (lines that are one). Null and empty texts are no licence. Of several
    identifiers with one canonical text, the first in the alphabet counts. ``known`` is
    sent to every executor, so it should stay within some thousand entries.
    """
    spark = docs.sparkSession
    whole = F.array_join("lines", " ")
    digests = spark.createDataFrame(known, "license_id string, text string").select("license_id", canonical_lines(F.col("text")).alias("lines")).select(
        "license_id", F.sha2(whole, 256).alias("digest")).groupBy("digest").agg(F.min("license_id").alias("license_id"))
    lines = docs.select(F.col(key).alias("key"), canonical_lines(F.col(text)).alias("lines"))
    units = lines.select("key", F.posexplode(F.concat(F.array(whole), "lines")).alias("at", "unit")).select("key", "at", F.sha2("unit", 256).alias("digest"))
    found = units.join(F.broadcast(digests), "digest", "left")
    notice = F.when(F.col("at") > 0, F.col("license_id"))
    return found.groupBy("key").agg(
        F.max(F.when(F.col("at") == 0, F.col("license_id"))).alias("license_id"), F.sort_array(F.collect_set(notice)).alias("notice_ids"), F.count(notice).alias("n_notices"),
    ).withColumnRenamed("key", key)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licence, if any, every document is or names in a notice."""
    return scan_licenses(read_table(spark, data_dir, "documents"), known_licenses())
