"""Licence scan: recognise known licence sentences, then the licences they spell out in order.

A text is cut into sentences, each is reduced to lower-case words, and known ones are replaced by
short identifiers. The sequence of identifiers is then matched against ordered rules, the most
specific first; sentences used by one rule are not available to later ones.

Covered are the usual texts or notices of Apache-2.0, MIT, ISC, BSD-2-Clause, BSD-3-Clause, MPL-2.0,
GPL-2.0, GPL-3.0, LGPL-2.1, LGPL-3.0 and AGPL-3.0 (each "only" or "or later"), the Unlicense, CC0-1.0,
CC-BY-4.0, CC-BY-SA-4.0 and CC-BY-NC-4.0, and the SPDX tags of all of them. Callers can add their own.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sentences of licence texts and notices, by identifier. Several identifiers may start alike.
SENTENCES = {
    "ApacheNotice": "Licensed under the Apache License, Version 2.0",
    "ApacheNoticeDefined": 'Licensed under the Apache License, Version 2.0 (the "License")',
    "ApacheComply": "you may not use this file except in compliance with the License",
    "ApacheCopyAt": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "ApacheNoWarranty": 'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied',
    "ApacheSeeLicense": "See the License for the specific language governing permissions and limitations under the License",
    "MitNotice": "Released under the MIT License",
    "MitLicensed": "Licensed under the MIT License",
    "MitGrant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions',
    "MitKeepNotice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "MitAsIs": 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT',
    "IscGrant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "BsdGrant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "BsdSource": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "BsdBinary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "BsdNoEndorsing": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "Gpl3Notice": "This work is licensed under the GNU General Public License, version 3",
    "CcByNotice": "Licensed under CC BY 4.0",
    "CcByNcNotice": "Licensed under CC BY-NC 4.0",
    "CcBySaNotice": "Licensed under CC BY-SA 4.0",
    "CcByLong": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CcBySaLong": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "CcByNcLong": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    "Cc0Notice": "Licensed under CC0 1.0",
    "Cc0Title": "CC0 1.0 Universal",
    "MplNotice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "Unlicense": "This is free and unencumbered software released into the public domain",
}

#: Licences with the identifiers that must follow one another; earlier rules go first.
RULES = [
    ("Apache-2.0", ["ApacheNoticeDefined", "ApacheComply", "ApacheCopyAt", "ApacheNoWarranty", "ApacheSeeLicense"]),
    ("BSD-3-Clause", ["BsdGrant", "BsdSource", "BsdBinary", "BsdNoEndorsing"]),
    ("BSD-2-Clause", ["BsdGrant", "BsdSource", "BsdBinary"]),
    ("MIT", ["MitGrant", "MitKeepNotice", "MitAsIs"]),
    ("MIT", ["MitGrant", "MitKeepNotice"]),
    ("ISC", ["IscGrant"]),
    ("GPL-3.0-only", ["Gpl3Notice"]),
    ("Apache-2.0", ["ApacheNotice"]),
    ("Apache-2.0", ["ApacheNoticeDefined"]),
    ("MIT", ["MitNotice"]),
    ("MIT", ["MitLicensed"]),
    ("CC-BY-NC-4.0", ["CcByNcNotice"]),
    ("CC-BY-4.0", ["CcByNotice"]),
    ("CC-BY-4.0", ["CcByLong"]),
    ("CC-BY-SA-4.0", ["CcBySaNotice"]),
    ("CC-BY-SA-4.0", ["CcBySaLong"]),
    ("CC-BY-NC-4.0", ["CcByNcLong"]),
    ("CC0-1.0", ["Cc0Notice"]),
    ("CC0-1.0", ["Cc0Title"]),
    ("MPL-2.0", ["MplNotice"]),
    ("Unlicense", ["Unlicense"]),
]

#: Licences of the GNU family: identifier, licence, and what notices call it.
GNU = [("Gpl2", "GPL-2.0", "General", "2"), ("Gpl3", "GPL-3.0", "General", "3"), ("Lgpl21", "LGPL-2.1", "Lesser General", "2.1"),
       ("Lgpl3", "LGPL-3.0", "Lesser General", "3"), ("Agpl3", "AGPL-3.0", "Affero General", "3")]


def _add(license: str, identifier: str, sentence: str) -> None:
    SENTENCES[identifier] = sentence
    RULES.append((license, [identifier]))


for _id, _license, _name, _version in GNU:
    _terms = f"you can redistribute it and/or modify it under the terms of the GNU {_name} Public License"
    _by = "as published by the Free Software Foundation"
    _add(f"{_license}-or-later", f"{_id}OrLater", f"{_terms} {_by}, either version {_version} of the License, or (at your option) any later version")
    _add(f"{_license}-only", f"{_id}Only", f"{_terms} version {_version} {_by}")
    _add(f"{_license}-only", f"{_id}OnlyOfLicense", f"{_terms} {_by}, version {_version} of the License")
    _add(f"{_license}-only", f"Spdx{_id}Short", f"SPDX-License-Identifier {_license}")

for _license in sorted({name for name, _ in RULES}):
    _short = {"Apache-2.0": "Apache", "MIT": "Mit", "GPL-3.0-only": "Gpl3"}.get(_license, _license)
    _add(_license, f"Spdx{_short}", f"SPDX-License-Identifier {_license}")

#: Every known sentence holds one of these words, so texts without any need no closer look.
HINT = r"(?i)licen[cs]|permission|permitted|warrant|redistribut|public domain|cc0"
SENTENCE_END = r"(?<=[.;:!?])\s+|\n\s*\n"
#: Rewritten before a text is cut into sentences.
REWRITTEN = [
    # Marks of comment lines that consist of letters; all others vanish with the punctuation.
    (r"(?im)^[ \t]*@?(?:rem|dnl|c)[ \t]+", ""),
    # A tag may name several licences, and "+" stands for later versions.
    (r"[ \t]+(?:OR|AND)[ \t]+(?<=SPDX-License-Identifier:[^\n]{1,200})", "\nSPDX-License-Identifier: "),
    (r"(GPL-[0-9.]+)\+", "$1-or-later"),
    # Whoever holds the copyright may be named here, also with a full stop as in "Inc.".
    (r"(?i)\bneither[^a-z0-9]+the[^a-z0-9]+names?[^a-z0-9]+of\b(?s:.{1,200}?)\bnor[^a-z0-9]+the[^a-z0-9]+names?[^a-z0-9]+of"
     r"[^a-z0-9]+(?:(?:its|their|the|any)[^a-z0-9]+)?contributors\b",
     "Neither the name of the copyright holder nor the names of its contributors"),
    # Punctuation that ends no sentence.
    (r"(?i)(SPDX-License-Identifier):", "$1"),
    (r"(?i)(Software[^a-z0-9]+Foundation);", "$1,"),
    (r"(?i)\b(v)\.\s+(?=[0-9])", "$1 "),
]


def plain_words(sentence: str) -> str:
    """What a known sentence looks like after normalisation."""
    return re.sub(r"[^a-z0-9]+", " ", sentence.lower()).strip()


def _plain_words(sentence: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " "))


def _whole_lines(known: Iterable[str]) -> str:
    """Pattern of known sentences that begin and end with a line, however they are wrapped."""
    wrapped = "|".join(s.replace(" ", "[^a-zA-Z0-9]++") for s in sorted(known, key=len, reverse=True))
    return rf"(?i)(?:^|\n)[^a-zA-Z0-9\n]*+({wrapped})(?=[^a-zA-Z0-9\n]*+(?:\n|\z))"


def _identifiers(text: Column, sentences: dict[str, str], hint: str) -> Column:
    names = {plain_words(s): name for name, s in sentences.items()}
    known = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
    for pattern, plain in REWRITTEN:
        text = F.regexp_replace(text, pattern, plain)
    # A sentence may run over several lines, or follow lines without a full stop, such as a copyright
    # line, a title or an empty line of a comment.
    pieces = F.flatten(F.transform(F.filter(F.split(text, SENTENCE_END), lambda s: s.rlike(hint)), lambda s: F.when(
        F.contains(s, F.lit("\n")) & F.try_element_at(known, _plain_words(s)).isNull(), F.regexp_extract_all(s, F.lit(_whole_lines(names)), 1)).otherwise(F.array(s))))
    return F.filter(F.transform(pieces, lambda s: F.try_element_at(known, _plain_words(s))), lambda x: x.isNotNull())


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sentences: dict[str, str] = SENTENCES,
         rules: list[tuple[str, list[str]]] = RULES) -> DataFrame:
    """One row per input row: ``doc_id``, ``sentences`` (identifiers in the order of the text),
    ``licenses`` (sorted, each once) and ``unexplained`` (identifiers that no rule used).

    Texts without licence sentences, empty and null ones have empty lists. ``sentences`` and ``rules``
    replace the known ones; ``SENTENCES | {...}`` and ``[..., *RULES]`` add to them."""
    hint = HINT if all(re.search(HINT, s) for s in sentences.values()) else ""
    none = F.array().cast("array<string>")
    found = docs.select(F.col(id_col).alias("doc_id"),
                        F.when(F.col(text_col).rlike(hint), _identifiers(F.col(text_col), sentences, hint)).otherwise(none).alias("sentences"))
    rules = F.array(*[F.struct(F.lit(name).alias("license"), F.lit("".join(f"<{x}>" for x in ids)).alias("ids")) for name, ids in rules])
    start = F.struct(F.concat_ws("", F.transform("sentences", lambda x: F.concat(F.lit("<"), x, F.lit(">")))).alias("left"), none.alias("licenses"))
    used = F.aggregate(rules, start, lambda state, rule: F.when(
        F.contains(state["left"], rule["ids"]),
        F.struct(F.replace(state["left"], rule["ids"], F.lit("|")).alias("left"),
                 F.array_union(state["licenses"], F.array(rule["license"])).alias("licenses"))).otherwise(state))
    matched = found.withColumn("matched", F.when(F.size("sentences") > 0, used))
    return matched.select("doc_id", "sentences",
                          F.coalesce(F.sort_array("matched.licenses"), none).alias("licenses"),
                          F.coalesce(F.regexp_extract_all("matched.left", F.lit("<([^>]*)>"), 1), none).alias("unexplained"))
