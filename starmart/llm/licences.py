"""Licences named or quoted in texts, recognised sentence by sentence.

A text is cut into sentences, which may run over several lines of a comment, and those with a word that licences use are normalised:
lower case, no punctuation, single spaces. Headings of a fixed wording are looked up in a
map of whole lines. Expressions find sentences with parts that vary, such as a version, which are
kept beside the identifier. The sequence of identifiers is then matched against ordered licence
rules: the first rule that fits at a place names the licence there and consumes its sentences.
Of licences to choose from, each is named. A text that denies a licence doesn't name it.

Only texts with such a word leave the JVM. Defined results: null and empty texts, and
those without a known sentence, have no licence. A licence that occurs repeatedly is
named once. Repeated documents are treated alike, row by row.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Every known sentence contains one of these.
EVIDENCE = ("licen", "copyright", "permission", "warrant", "redistribut", "liable", "endorse", "rights reserved", "public domain", "cc0")

#: Licences that an SPDX tag may name; others are ignored.
SPDX_IDS = (
    "0BSD", "AFL-3.0", "AGPL-3.0", "AGPL-3.0-only", "AGPL-3.0-or-later", "Apache-1.1", "Apache-2.0", "Artistic-2.0", "BSD-2-Clause", "BSD-3-Clause",
    "BSD-4-Clause", "BSL-1.0", "CC-BY-4.0", "CC-BY-NC-4.0", "CC-BY-SA-4.0", "CC0-1.0", "CDDL-1.0", "ECL-2.0", "EPL-1.0", "EPL-2.0", "EUPL-1.2",
    "GPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0", "GPL-3.0-only", "GPL-3.0-or-later", "ISC", "LGPL-2.1", "LGPL-2.1-only",
    "LGPL-2.1-or-later", "LGPL-3.0", "LGPL-3.0-only", "LGPL-3.0-or-later", "MIT", "MIT-0", "MPL-1.1", "MPL-2.0", "MS-PL", "NCSA", "OFL-1.1",
    "PostgreSQL", "PSF-2.0", "Unlicense", "UPL-1.0", "Zlib",
)
_SPDX = {name.lower(): name for name in SPDX_IDS}

#: Whole lines, normalised, that head a licence text.
HEADINGS = {
    "mit license": "MIT", "the mit license": "MIT", "mit license mit": "MIT", "the mit license mit": "MIT",
    "isc license": "ISC", "the isc license": "ISC", "isc license isc": "ISC",
    "bsd 2-clause license": "BSD-2-Clause", "the 2-clause bsd license": "BSD-2-Clause", "bsd 2-clause simplified license": "BSD-2-Clause",
    "bsd 3-clause license": "BSD-3-Clause", "the 3-clause bsd license": "BSD-3-Clause", "new bsd license": "BSD-3-Clause",
    "the unlicense": "Unlicense", "zlib license": "Zlib", "the zlib license": "Zlib",
    "boost software license version 1.0": "BSL-1.0", "boost software license version 1.0 august 17th 2003": "BSL-1.0",
    "eclipse public license v 2.0": "EPL-2.0", "eclipse public license v2.0": "EPL-2.0", "mozilla public license version 2.0": "MPL-2.0",
    "sil open font license version 1.1": "OFL-1.1", "the postgresql license": "PostgreSQL",
}

#: Normalised licence sentences by identifier, as expressions. A group holds the part that varies.
SENTENCES = {
    "spdx": r"spdx-license-identifier (.+)",
    "apache": r"(?:(?:licensed|released|distributed|available) under (?:either )?(?:the )?(?:terms of the )?|^(?:the )?)apache (?:software )?license (?:version |v)?(\d[\d.]*)",
    "apache-compliance": r"you may not use this file except in compliance with the license",
    "apache-as-is": r"software distributed under the license is distributed on an as is basis",
    "mit": r"(?:licensed|released|distributed|available) under (?:either )?(?:the )?(?:terms of the )?mit license",
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": r"the above copyright notice and this permission notice shall be included in all copies",
    "isc-grant": r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "as-is": r"(?:the|this) software is provided (?:by .* )?as is",
    "no-liability": r"in no event shall .* be liable",
    "bsd": r"(?:licensed|released|distributed) under (?:the |a )?(?:(2|3)[ -]clause )?bsd license",
    "bsd-use": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": r"redistributions of source code must retain the above copyright notice",
    "bsd-binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd-endorse": r"neither the name of .* may be used to endorse or promote products",
    "lgpl": r"gnu lesser general public license(?: as published by the free software foundation)?(?: either)? version (\d[\d.]*)",
    "agpl": r"gnu affero general public license(?: as published by the free software foundation)?(?: either)? version (\d[\d.]*)",
    "gpl": r"gnu general public license(?: as published by the free software foundation)?(?: either)? (?:version |v)(\d[\d.]*)",
    "gpl-no-warranty": r"this program is distributed in the hope that it will be useful but without any warranty",
    "gpl-copy": r"you should have received a copy of the gnu (?:lesser |affero )?general public license",
    "mpl": r"subject to the terms of the mozilla public license v(?:ersion)? ?(\d[\d.]*)",
    "cc": r"licensed under (?:a |the )?(?:cc|creative commons) (by(?:[ -](?:nc|sa|nd))*[ -]\d[\d.]*)",
    "unlicense": r"free and unencumbered software released into the public domain",
    "cc0": r"\bcc0[ -](?:1\.0|universal|licen[cs]e|waiver|dedication)|(?:under|licen[cs]e|identifier) (?:the |a )?(?:creative commons )?cc0\b|dedicated to the public domain|released into the public domain",
    "reserved": r"all rights reserved",
    "copyright": r"copyright (?:c )?\d{4}",
}
#: Names of licences as they follow another with "or" or "and".
ALTERNATIVES = {
    "mit": r"mit license",
    "apache": r"apache (?:software )?license (?:version |v)?(\d[\d.]*)",
    "bsd": r"(?:(2|3)[ -]clause )?bsd license",
}
_ALSO = [(name, re.compile(r" (?:or|and|and or)(?: at your option)?(?: under)?(?: the| a)?(?: terms of the)? " + pattern)) for name, pattern in ALTERNATIVES.items()]
#: Identifiers that name a licence, which a text may also deny.
_NAMING = {"apache", "mit", "bsd", "lgpl", "agpl", "gpl", "mpl", "cc", "cc0", "unlicense"}
_DENIED = re.compile(r"\b(?:not|never|no longer|isn t|aren t|wasn t|nor)(?! only)(?: (?:been|be|is|yet|currently|longer|licen[cs]ed|released|distributed|available|dedicated))*"
                     r"(?: under)?(?: the| a)?(?: terms of the)? ?$")
_KNOWN = [(name, re.compile(pattern)) for name, pattern in SENTENCES.items()]

#: Rules in order: the licence and its sentences; one with a question mark may be missing. ``{}`` takes the part that varies.
RULES = (
    ("{}", ("spdx",)),
    ("{}", ("heading",)),
    ("Unlicense", ("unlicense",)),
    ("Apache-{}", ("apache", "apache-compliance?", "apache?", "apache-as-is?")),
    ("MIT", ("mit-grant", "mit-notice?", "as-is?", "no-liability?")),
    ("MIT", ("mit",)),
    ("ISC", ("isc-grant", "as-is?", "no-liability?")),
    ("BSD-3-Clause", ("bsd-use", "bsd-source", "bsd-binary", "bsd-endorse", "as-is?", "no-liability?")),
    ("BSD-2-Clause", ("bsd-use", "bsd-source", "bsd-binary", "as-is?", "no-liability?")),
    ("BSD-{}-Clause", ("bsd",)),
    ("LGPL-{}", ("lgpl", "gpl-no-warranty?", "gpl-copy?")),
    ("AGPL-{}", ("agpl", "gpl-no-warranty?", "gpl-copy?")),
    ("GPL-{}", ("gpl", "gpl-no-warranty?", "gpl-copy?")),
    ("MPL-{}", ("mpl",)),
    ("CC-{}", ("cc",)),
    ("CC0-1.0", ("cc0",)),
    ("All-Rights-Reserved", ("copyright?", "reserved")),
)
#: A stop before a blank, or a line without words. Headers are wrapped anywhere, so other line ends don't count.
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n[\s*#/%;-]*\n")
_COMMENT_WORD = re.compile(r"^[ \t]*(?:dnl|@?rem)\b", re.I | re.M)
_EVIDENCE = re.compile("|".join(EVIDENCE), re.I)


def normalise(sentence: str) -> str:
    """Lower case without comment marks and punctuation; points and hyphens stay inside words and numbers."""
    return " ".join(re.sub(r"[^\w.-]|(?<!\w)[.-]+|[.-]+(?!\w)", " ", sentence.lower()).split())


def _known_parts(plain: str) -> list[tuple[str, str]]:
    """Identifiers and varying parts in one normalised sentence."""
    known: list[tuple[int, int, str, str]] = []

    def add(name: str, match: re.Match) -> None:
        if all(match.end() <= start or end <= match.start() for start, end, *_ in known):
            known.append((match.start(), match.end(), name, (match[1] or "") if match.re.groups else ""))

    for name, pattern in _KNOWN:
        for match in pattern.finditer(plain):
            add(name, match)
    known = [k for k in known if k[2] not in _NAMING or not _DENIED.search(plain, max(0, k[0] - 100), k[0])]
    for _, end, name, _ in known:  # grows while alternatives follow one another
        if name in _NAMING:
            for other, pattern in _ALSO:
                if match := pattern.match(plain, end):
                    add(other, match)
    found = []
    for _, _, name, part in sorted(known):
        found += [(name, spdx) for spdx in _tagged(part)] if name == "spdx" else [(name, part)]
    return found


def _tagged(tag: str) -> list[str]:
    """The licences of an SPDX expression; it ends at the first word that can't belong to it."""
    words, found = tag.split(), []
    while words and words[0].strip(".") in _SPDX:
        found.append(_SPDX[words.pop(0).strip(".")])
        if words[:1] == ["with"]:
            words = words[2:]
        if words[:1] not in (["or"], ["and"]):
            break
        words = words[1:]
    return found


def recognise(text: str) -> list[tuple[str, str]]:
    """Identifier and varying part of each known sentence, in order."""
    found = []
    for sentence in _SENTENCE_END.split(_COMMENT_WORD.sub("", text)):
        if _EVIDENCE.search(sentence):
            headings = [HEADINGS.get(normalise(line)) for line in sentence.split("\n") if len(line) < 100]
            found += [("heading", name) for name in headings if name]
            found += _known_parts(normalise(sentence))
    return found


def match_rules(sentences: list[tuple[str, str]]) -> list[str]:
    """The licences that a sequence of identifiers stands for, each once, in order."""
    licences, at = [], 0
    while at < len(sentences):
        for licence, wanted in RULES:
            end, part = at, ""
            for name in wanted:
                if end < len(sentences) and sentences[end][0] == name.rstrip("?"):
                    part = part or sentences[end][1]
                    end += 1
                elif not name.endswith("?"):
                    break
            else:
                if licence == "{}":
                    licences.append(part)
                    at = end
                    break
                version = re.sub(r"[ -]+", "-", part).upper().strip(".") or "unversioned"
                licences.append(licence.format(version + ".0" if version.isdigit() and "Clause" not in licence else version))
                at = end
                break
        else:
            at += 1
    return list(dict.fromkeys(licences))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = pa.list_(pa.string())
    for batch in batches:
        found = [recognise(t.as_py() or "") for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array([match_rules(f) for f in found], names), pa.array([[n for n, _ in f] for f in found], names)],
            ["key", "licences", "sentences"])


def scan_licences(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, the ``licences`` and the identifiers of the known ``sentences`` of every document."""
    lowered, hint = F.lower(docs[text]), F.lit(False)
    for word in EVIDENCE:
        hint = hint | F.contains(lowered, F.lit(word))
    kind = docs.schema[key].dataType.simpleString()
    return docs.select(docs[key].alias("key"), F.when(hint, docs[text]).alias("text")).mapInArrow(
        _scan, f"key {kind}, licences array<string>, sentences array<string>").withColumnRenamed("key", key)
