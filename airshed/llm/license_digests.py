"""Recognise licence texts by the digest of their canonical form.

Case, punctuation, white space, copyright statements, titles and equivalent
spellings do not count. Both a whole text and each of its lines are looked up, so a document that
is a licence and one that merely carries a licence notice are told apart.

Everything is built from DataFrame operations. A null text has no licence.
"""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_PERMISSION = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""
_ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

# Short licence texts and notices by SPDX identifier. Longer texts are files in ``license_texts``.
KNOWN = (
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", _PERMISSION + """, provided that the above copyright notice and this permission notice appear in all
copies. """ + _ISC_WARRANTY),
    ("0BSD", _PERMISSION + ". " + _ISC_WARRANTY),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License");"""),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("LicenseRef-all-rights-reserved", "All rights reserved."),
)

# Titles that may stand above a text, by licence.
TITLES = {
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)", "License: MIT"),
    "ISC": ("ISC License", "The ISC License", "ISC License (ISC)", "The ISC License (ISC)", "License: ISC"),
    "0BSD": ("BSD Zero Clause License", "Zero-Clause BSD", "BSD Zero Clause License (0BSD)", "License: 0BSD"),
    "BSD-2-Clause": ("BSD 2-Clause License", "The BSD 2-Clause License", 'BSD 2-Clause "Simplified" License',
                     "Simplified BSD License", "BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "The BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License',
                     "New BSD License", "Modified BSD License", "BSD License"),
    "BSL-1.0": ("Boost Software License - Version 1.0 - August 17th, 2003", "Boost Software License 1.0"),
    "Unlicense": ("The Unlicense", "Unlicense"),
    "Zlib": ("zlib License", "The zlib License"),
}
RESERVED = "All rights reserved."  # often a line of its own below the copyright

# What notices call each licence, and how they begin.
NAMES = {
    "MIT": ("MIT License", "MIT"),
    "ISC": ("ISC License",),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0",
                "MPL 2.0"),
    **{f"{short}GPL-{version}": (f"GNU {long}General Public License, version {number}",
                                 f"GNU {long}General Public License v{number}", f"{short}GPL-{version}",
                                 f"{short}GPLv{number}")
       for short, long, version, number in (("", "", "2.0", "2"), ("", "", "3.0", "3"), ("L", "Lesser ", "2.1", "2.1"),
                                            ("L", "Lesser ", "3.0", "3"), ("A", "Affero ", "3.0", "3"))},
    **{f"CC-{kind}-4.0": (f"CC {kind} 4.0", f"CC-{kind}-4.0", f"Creative Commons {long} 4.0 International License")
       for kind, long in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"),
                          ("BY-NC", "Attribution-NonCommercial"))},
    "CC0-1.0": ("CC0 1.0", "CC0"),
}
OPENINGS = [f"{subject}{verb} under {terms}" for terms in ("", "the ", "the terms of the ") for subject, verbs in (
    ("", ("Licensed", "Released", "Distributed", "Available", "Published")),
    *[(f"This {thing} is ", ("licensed", "released", "distributed", "available", "published"))
      for thing in ("work", "project", "software", "program", "file", "code", "document")]) for verb in verbs]
OPENINGS += ["SPDX-License-Identifier: ", "License: "]

# Spellings that mean the same in canonical text, each with the form that stands for them.
SPELLINGS = (
    ("licence", "license"), ("sub license", "sublicense"), ("non infringement", "noninfringement"),
    ("non commercial", "noncommercial"), ("copyright owner", "copyright holder"),
    ("copyright holders", "copyright holder"), (" and or ", " or "), ("https", "http"),
    ("merchantibility", "merchantability"),
)
# Clauses that name the owner.
_NAMED = "neither the names? of .{1,200}? nor the names of (?:its|any) contributors"
_UNNAMED = "neither the name of the copyright holder nor the names of its contributors"

# A line that states a copyright. Sentences of a licence can begin a line with the
# same word; these are the ways in which they go on.
_SENTENCE = (r"[^\p{L}\p{N}\n]*(?:(?:holder|owner|notice|law|disclaimer|interest|doctrine|statement|treat|licen[cs]e"
             r"|permission)\p{L}*|and|or|on|of|if|are|also|those|like|line|patent|the (?:software|library|program))\b")
_YEAR = r"[\[<{(]?(?:[0-9]{4}|yyyy|year)\b"
_STATEMENT = (rf"(?m)^[^\p{{L}}\n(©]*+(?:copyright\b(?!{_SENTENCE})[^\n]*[\p{{L}}\p{{N}}]|©"
              rf"|\(c\)[\x20\t]*copyright\b|\(c\)[^\n]*{_YEAR})[^\n]*$")


def canonical(text: Column) -> Column:
    """Lower-case words, parted by single blanks, without lines that state a copyright."""
    plain = F.replace(F.regexp_replace(F.lower(text), _STATEMENT, ""), F.lit("&"), F.lit(" and "))
    plain = F.trim(F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " "))
    for spelling, standard in SPELLINGS:
        plain = F.replace(plain, F.lit(spelling), F.lit(standard))
    return F.regexp_replace(plain, _NAMED, _UNNAMED)


def digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def full_texts() -> list[tuple[str, str]]:
    """The licence files by SPDX identifier, in the forms in which they are handed on.

    Apart from the whole file: without the advice on use after the terms, with
    former addresses of the Free Software Foundation, and with unnumbered clauses.
    """
    texts = []
    for file in sorted(resources.files("airshed.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name):
        license, text = file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
        terms, mark, _ = text.partition("END OF TERMS AND CONDITIONS")
        forms = {text, terms, terms + mark}
        for address in ("59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "675 Mass Ave, Cambridge, MA 02139, USA"):
            forms |= {re.sub(r"51 Franklin St(reet)?, Fifth Floor, Boston,? MA\s+02110-1301,?\s+USA", address, form)
                      for form in forms if "51 Franklin" in form}
        if license.startswith("BSD"):
            forms.add(re.sub(r"(?m)^\s*[0-9]\. ", "", text))
        texts += [(license, form) for form in sorted(forms)]
    return texts


def notices() -> list[tuple[str, str]]:
    """Common one-line notices of each licence."""
    return [(license, opening + name) for license, names in NAMES.items() for name in names for opening in OPENINGS]


def with_headings(license: str, text: str) -> list[str]:
    """The text alone, and below its titles and the reservation of rights in either order."""
    titles = TITLES.get(license, ())
    if not titles or len(text) < 400:  # a text that begins with its title, or a notice
        return [text]
    heads = ["", RESERVED, *titles, *[f"{t}\n{RESERVED}" for t in titles], *[f"{RESERVED}\n{t}" for t in titles]]
    return [f"{head}\n{text}" for head in heads]


def known_digests(spark: SparkSession, known: tuple[tuple[str, str], ...] | None = None) -> DataFrame:
    """``digest`` and ``license`` of each known text, with and without headings; a few thousand short rows at most.

    Without ``known``, of all texts and notices that come with this module.
    """
    if known is None:
        known = (*KNOWN, *full_texts(), *notices())
    rows = [(license, form) for license, text in known for form in with_headings(license, text)]
    if len(rows) > 10_000:
        raise ValueError("too many licence texts to send to every task")
    texts = spark.createDataFrame(rows, "license string, text string")
    return texts.select(digest(F.col("text")).alias("digest"), "license").distinct()


def find_licenses(documents: DataFrame, known: DataFrame) -> DataFrame:
    """The licences of every document.

    Result, a row for each row of ``documents``: ``doc_id``, ``license`` (of the
    whole text, null if it is none) and ``notices`` (sorted licences of single
    lines, comma-joined, empty if there are none). Rows that share a ``doc_id``
    share their notices.
    """
    known = F.broadcast(known)
    whole = documents.select("doc_id", digest(F.col("text")).alias("digest")).join(known, "digest", "left").select(
        "doc_id", "digest", "license")
    lines = documents.select("doc_id", F.explode(F.split("text", "\n")).alias("line")).where("line != ''")
    notices = lines.select("doc_id", digest(F.col("line")).alias("digest")).join(known, "digest").groupBy(
        "doc_id").agg(F.array_join(F.array_sort(F.collect_set("license")), ",").alias("notices"))
    return whole.alias("w").join(notices.alias("n"), F.col("w.doc_id").eqNullSafe(F.col("n.doc_id")), "left").select(
        "w.doc_id", "w.license", F.coalesce("n.notices", F.lit("")).alias("notices"), "w.digest")
