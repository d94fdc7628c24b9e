"""Finding licences in documents by their sentences.

Sentences of licence texts are found by their words alone, whatever line breaks,
punctuation and comment signs stand between them. Short declarations must be whole
sentences: texts are cut into sentences, and each is normalised to lower case, no
punctuation and one spelling. Lines that give an SPDX identifier count as declarations
of every licence in their expression. Known sentences have identifiers; a licence is
recognised where the identifiers found in a document contain the sequence of one of its rules. Rules are tried in order, longer texts before the short notices that
they may contain, and every sentence counts for one licence only.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Families of GNU licences: short name, words in their notices, versions.
GNU_FAMILIES = (("GPL", "gnu general", ("2.0", "3.0")), ("LGPL", "gnu lesser general", ("2.1", "3.0")), ("AGPL", "gnu affero general", ("3.0",)))


def gnu_notices() -> dict[str, str]:
    """Identifier -> the notice that puts a program under one version of a GNU licence, or also later ones."""
    start, publisher = "this * is free software you can redistribute it and or modify it under the terms of the", "as published by the free software foundation"
    found = {}
    for family, words, versions in GNU_FAMILIES:
        for version in versions:
            number = version.removesuffix(".0").replace(".", " ")
            later = f"version {number} of the license or at your option any later version"
            found[f"{family}-{version}-or-later 1"] = f"{start} {words} public license {publisher} either {later}"
            found[f"{family}-{version}-or-later 2"] = f"{start} {words} public license {publisher} {later}"
            found[f"{family}-{version}-only 1"] = f"{start} {words} public license {publisher} version {number}"
            found[f"{family}-{version}-only 2"] = f"{start} {words} public license version {number} {publisher}"
    return found


#: Sentences of licence texts: identifier -> normalised sentence. A star stands for one to twelve words, such as a holder's name.
LICENCE_SENTENCES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
                 "documentation files the software to deal in the software without restriction including without limitation the "
                 "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
                 "persons to whom the software is furnished to do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions "
                  "of the software",
    "mit-notice-next": "the above copyright notice and this permission notice including the next paragraph shall be included in all "
                       "copies or substantial portions of the software",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
                 "granted provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the "
                 "following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the "
                  "following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
                  "following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-names": "neither the name of * nor the names of its contributors may be used to endorse or promote "
                 "products derived from this software without specific prior written permission",
    "apache-notice": "licensed under the apache license version 2 0 the license you may not use this file except in compliance with "
                     "the license",
    "apache-use": "you may not use this file except in compliance with the license",
    "mpl-terms": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "unlicense": "this is free and unencumbered software released into the public domain",
    **gnu_notices(),
}

#: Names under which licences are declared in a single sentence: identifier -> normalised names.
LICENCE_NAMES = {
    "MIT": ("mit license", "mit"),
    "Apache-2.0": ("apache license version 2 0", "apache license 2 0", "apache 2 0"),
    "GPL-3.0": ("gnu general public license version 3", "gnu general public license v3", "gpl 3 0", "gplv3"),
    "GPL-2.0": ("gnu general public license version 2", "gnu general public license v2", "gpl 2 0", "gplv2"),
    "LGPL-3.0": ("gnu lesser general public license version 3", "lgpl 3 0", "lgplv3"),
    "AGPL-3.0": ("gnu affero general public license version 3", "agpl 3 0", "agplv3"),
    "BSD-3-Clause": ("bsd 3 clause license", "3 clause bsd license", "bsd 3 clause"),
    "BSD-2-Clause": ("bsd 2 clause license", "2 clause bsd license", "bsd 2 clause"),
    "MPL-2.0": ("mozilla public license version 2 0", "mpl 2 0"),
    "CC0-1.0": ("cc0 1 0", "cc0"),
    "CC-BY-4.0": ("cc by 4 0", "creative commons attribution 4 0 international license"),
    "CC-BY-SA-4.0": ("cc by sa 4 0", "creative commons attribution sharealike 4 0 international license"),
    "CC-BY-NC-4.0": ("cc by nc 4 0", "creative commons attribution noncommercial 4 0 international license"),
    "CC-BY-NC-SA-4.0": ("cc by nc sa 4 0",),
    "CC-BY-ND-4.0": ("cc by nd 4 0",),
}

#: How a sentence declares a licence; ``{}`` is its name, with or without "the".
DECLARATIONS = (
    "licensed under {}", "released under {}", "distributed under {}", "available under {}", "this work is licensed under {}",
    "this software is licensed under {}", "this project is licensed under {}", "this file is licensed under {}",
    "this text is licensed under {}",
)

#: Identifiers that a line "SPDX-License-Identifier:" may name.
SPDX_NAMES = (*LICENCE_NAMES, "ISC", "0BSD", "Zlib", "Unlicense", "LGPL-2.1", *(
    f"{family}-{version}-{which}" for family, _, versions in GNU_FAMILIES for version in versions for which in ("only", "or-later")))

#: Licence -> sentence identifiers that show it, in order of the text. Tried from top to bottom.
LICENCE_RULES = (
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("mit-grant", "mit-notice-next")),
    ("ISC", ("isc-grant",)),
    ("Apache-2.0", ("apache-notice",)),
    ("Apache-2.0", ("declares Apache-2.0", "apache-use")),
    *((name.split()[0], (name,)) for name in gnu_notices()),
    ("MPL-2.0", ("mpl-terms",)),
    ("Unlicense", ("unlicense",)),
    *((name, (f"declares {name}",)) for name in SPDX_NAMES),
)

#: Every known sentence has one of these, so texts without any need no further look.
HINTS = r"(?i)licen[cs]e|permi(ssion|tted)|redistribut|unencumbered|(released|distributed|available)\W+under|free\W+software"

_SENTENCE = re.compile(r"(?:[^.!?;:\n]|[.:](?=\S)|\n(?!\s*(?:\n|[A-Z0-9*(-])))+")
_MARKS = re.compile(r"[\W_]+")
_WORDS = re.compile(r"[^\W_]+")
_SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*(\(*[\w.+-]+\)*(?:[ \t]+(?:OR|AND|WITH)[ \t]+\(*[\w.+-]+\)*)*)", re.IGNORECASE)
_SPDX_NAME = re.compile(r"(?:\bWITH[ \t]+)?[\w.+-]+", re.IGNORECASE)


def normalise(sentence: str) -> str:
    """Lower case, American spelling, and words only."""
    return _MARKS.sub(" ", sentence.lower()).replace("licence", "license").strip()


def known_sentences() -> dict[str, str]:
    """Normalised sentence -> identifier, declarations included."""
    known = {text: name for name, text in LICENCE_SENTENCES.items()}
    for licence, names in LICENCE_NAMES.items():
        for form in DECLARATIONS:
            for name in names:
                known[form.format(name)] = known[form.format(f"the {name}")] = f"declares {licence}"
    return known


def notice_pattern() -> re.Pattern:
    """Finds the sentences of ``LICENCE_SENTENCES`` in words parted by single spaces, one group for each in their order."""
    forms = (text.replace("*", r"(?:[^ ]+ ){0,11}?[^ ]+") for text in LICENCE_SENTENCES.values())
    return re.compile("(?<![^ ])(?:" + "|".join(f"({form})" for form in forms) + ")(?![^ ])")


def notice_sentences(text: str, notices: re.Pattern) -> list[tuple[str, int, int]]:
    """Sentences of licence texts, looked up in the words of ``text`` alone."""
    spans = [m.span() for m in _WORDS.finditer(text)]
    words = [text[a:b].lower().replace("licence", "license") for a, b in spans]
    ends = list(accumulate(len(word) + 1 for word in words))  # where the next word starts in the joined text
    names, found = list(LICENCE_SENTENCES), []
    for m in notices.finditer(" ".join(words)):
        found.append((names[m.lastindex - 1], spans[bisect_right(ends, m.start())][0], spans[bisect_right(ends, m.end() - 1)][1]))
    return found


def spdx_names(text: str) -> list[tuple[str, int, int]]:
    """Licences named in identifier lines, each part of an expression with OR and AND on its own; exceptions are skipped."""
    known = {name.lower(): name for name in SPDX_NAMES}
    known |= {name.removesuffix("-or-later") + "+": full for name, full in known.items() if name.endswith("-or-later")}
    return [(f"declares {known[name]}", line.start(1) + m.start(), line.start(1) + m.start() + len(name))
            for line in _SPDX.finditer(text) for m in _SPDX_NAME.finditer(line[1])
            if (name := m[0].lower().rstrip(".")) in known]


def find_sentences(text: str, notices: re.Pattern, known: dict[str, str]) -> list[tuple[str, int, int]]:
    """(identifier, start, end) of the known sentences in order of the text."""
    hits = sorted(notice_sentences(text, notices) + spdx_names(text), key=lambda hit: hit[1])
    starts = [start for _, start, _ in hits]
    for m in _SENTENCE.finditer(text):
        if (sentence := normalise(m[0])) in known:
            # Hits don't overlap each other, so only the last one that starts before the sentence's end can overlap it.
            before = bisect_left(starts, m.end(), hi=len(starts)) - 1
            if before < 0 or hits[before][2] <= m.start():
                hits.append((known[sentence], m.start(), m.end()))
    return sorted(hits, key=lambda hit: hit[1])


def find_rules(found: list[str], rules=LICENCE_RULES) -> list[tuple[int, str, int]]:
    """(position, licence, sentences) of every rule that matches a run of ``found`` not used by an earlier rule."""
    used, matches = [False] * len(found), []
    for licence, wanted in rules:
        size = len(wanted)
        for at in range(len(found) - size + 1):
            if tuple(found[at:at + size]) == tuple(wanted) and not any(used[at:at + size]):
                used[at:at + size] = [True] * size
                matches.append((at, licence, size))
    return sorted(matches)


def find_licences(docs: DataFrame) -> DataFrame:
    """One row per licence found in a document: ``doc_id``, ``licence``, ``start``, ``end`` and ``sentences``.

    ``start`` and ``end`` are the code points of the licence's sentences in the text,
    ``sentences`` their identifiers. A document with a licence twice has two rows;
    one without any, or with a null or empty text, has none. Repeated rows are
    searched each; other columns are ignored.
    """
    known, notices = known_sentences(), notice_pattern()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            out = []
            for doc_id, text in zip(rows["doc_id"].to_pylist(), rows["text"]):
                hits = find_sentences(text.as_py(), notices, known)
                for at, licence, size in find_rules([name for name, _, _ in hits]):
                    part = hits[at:at + size]
                    out.append({"doc_id": doc_id, "licence": licence, "start": part[0][1], "end": part[-1][2],
                                "sentences": [name for name, _, _ in part]})
            if out:
                yield pa.RecordBatch.from_pylist(out, pa.schema([
                    ("doc_id", pa.int64()), ("licence", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                    ("sentences", pa.list_(pa.string()))]))

    return docs.select("doc_id", "text").where(F.rlike("text", F.lit(HINTS))).mapInArrow(
        search, "doc_id long, licence string, start long, end long, sentences array<string>")
