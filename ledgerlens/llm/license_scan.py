"""License notices in texts, by how much a known notice helps to compress them.

Sentences that speak of licensing are candidates, alone and with the text that follows, as far
as a notice can reach. Lines are joined for this, without comment marks, as most notices are
wrapped. Each candidate is compressed once on its own and once with every template as a zstandard
raw dictionary. A dictionary that holds the same wording saves most of the bytes, whatever the
order of its parts, so the reduction ranks the templates without any rule for the language. They
are confirmed in this order by the exact differences in wording, until no further template is long
enough to explain more words. Of notices that overlap, the one that explains most words stays.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.rows import unpacked
from ledgerlens.llm.sequences import text_of

_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
_BSD_CLAUSES = (
    " Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
    " Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
)
_BSD_NAMES = " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
_BSD_DISCLAIMER = ' THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.'
_APACHE = 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'
_MIT = 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction'
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_UNLICENSE = "This is free and unencumbered software released into the public domain."


def _gnu(license: str, version: str, work: str = "program") -> str:
    return (
        f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {license} as published by the Free Software Foundation, "
        f"either version {version} of the License, or (at your option) any later version."
    )


def _named_gnu(license: str, version: str) -> str:
    return f"This work is licensed under the GNU {license}, version {version}."


#: Public notices by SPDX identifier, as projects print them: short lines, headers and whole texts.
#: ``BSD`` is the opening that the licenses of this family share, where the clauses don't follow.
TEMPLATES = {
    "AGPL-3.0": (_named_gnu("Affero General Public License", "3"), _gnu("Affero General Public License", "3")),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        _APACHE,
        _APACHE + " You may obtain a copy of the License at Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an"
        ' "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.',
    ),
    "BSD": (_BSD,),
    "BSD-2-Clause": ("Released under the BSD 2-Clause License.", _BSD + _BSD_CLAUSES, _BSD + _BSD_CLAUSES + _BSD_DISCLAIMER),
    "BSD-3-Clause": (
        "Released under the BSD 3-Clause License.", _BSD + _BSD_CLAUSES + _BSD_NAMES, _BSD + _BSD_CLAUSES + _BSD_NAMES + _BSD_DISCLAIMER,
    ),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "GPL-2.0": (_named_gnu("General Public License", "2"), _gnu("General Public License", "2")),
    "GPL-3.0": (_named_gnu("General Public License", "3"), _gnu("General Public License", "3")),
    "ISC": (
        "Released under the ISC License.",
        _ISC,
        _ISC + ", provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "LGPL-2.0": (_named_gnu("Library General Public License", "2"), _gnu("Library General Public License", "2", "library")),
    "LGPL-2.1": (_named_gnu("Lesser General Public License", "2.1"), _gnu("Lesser General Public License", "2.1", "library")),
    "LGPL-3.0": (_named_gnu("Lesser General Public License", "3"), _gnu("Lesser General Public License", "3", "library")),
    "MIT": (
        "Released under the MIT License.",
        _MIT,
        _MIT + ", including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the"
        " Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "Unlicense": (
        "Released under the Unlicense.",
        _UNLICENSE,
        _UNLICENSE + " Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,"
        " for any purpose, commercial or non-commercial, and by any means.",
    ),
}
#: Titles of license texts, which count only on lines of their own.
TITLES = {
    "Apache License Version 2.0": "Apache-2.0",
    "BSD 2-Clause License": "BSD-2-Clause",
    "BSD 3-Clause License": "BSD-3-Clause",
    "GNU Affero General Public License Version 3": "AGPL-3.0",
    "GNU General Public License Version 2": "GPL-2.0",
    "GNU General Public License Version 3": "GPL-3.0",
    "GNU Lesser General Public License Version 2.1": "LGPL-2.1",
    "GNU Lesser General Public License Version 3": "LGPL-3.0",
    "GNU Library General Public License Version 2": "LGPL-2.0",
    "ISC License": "ISC",
    "MIT License": "MIT",
    "The MIT License": "MIT",
    "The MIT License (MIT)": "MIT",
    "Mozilla Public License Version 2.0": "MPL-2.0",
}
#: Words that tell licenses apart. A notice that lacks its template's or adds another is of another license.
NAMES = frozenset(
    "affero agpl apache attribution-noncommercial attribution-noncommercial-noderivatives attribution-noncommercial-sharealike attribution-noderivatives attribution-sharealike"
    " bsd by-nc by-nc-nd by-nc-sa by-nd by-sa gpl isc lesser lgpl mit mozilla mpl unlicense".split()
)
SPEAKS_OF_LICENSING = r"(?i)licen[sc]e|copyright|permission (?:is|to use)|redistribut|\bCC BY|SPDX|unencumbered"
FINDING = "array<struct<license:string,line:int,text:string,reduction:double,missing:array<string>,added:array<string>>>"
Batches = Iterator[pa.RecordBatch]
sentences = re.compile(r"(?<=[.!?])\s+(?=[A-Z])").split
words_in = re.compile(r"\w(?:[\w.+-]*\w)?")
find_words = words_in.findall
speaks_of_licensing = re.compile(SPEAKS_OF_LICENSING).search
#: What can begin a line of a comment.
comment_mark = re.compile(r"(?:/\*+|\*+/?|//+!?|#+|--+|;+|%+|<!--+|>+|\(\*|(?:dnl|rem)\b|\.\. )?\s*", re.I).match
without_date = re.compile(r",\s+(?:\d+\s+)?\w+\s+\d{4}$").sub
#: Where a sentence in joined lines ends.
ends_in = re.compile(r"(?<=[.!?])\s+(?=[A-Z])|\n\s*\n").finditer


def scan_licenses(
    docs: DataFrame, text_col: str = "text", templates: dict[str, tuple[str, ...]] = TEMPLATES, least_reduction: float = 0.3, most_different: float = 0.25
) -> DataFrame:
    """``docs`` with ``licenses``: every notice found, in the order of the text.

    A notice may be one sentence or a whole text over many lines, also in a comment. It matches
    the template that explains most of its words if that saves at least ``least_reduction`` of
    its compressed size and at most ``most_different`` of the template's words are missing. A
    template's numbers, such as a version, must all be there, and no word may name another
    license. ``missing`` and ``added`` list the exact differences in words; words around the
    notice aren't counted as added. ``line``, where the notice begins, counts from 1. The title of
    a license on a line of its own counts if all its words agree, whatever ``reduction`` it reaches.

    A null or empty text has no notices. A column named ``licenses`` is replaced.
    """
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    schema = T.StructType([rows.schema["row"], T.StructField("licenses", T._parse_datatype_string(FINDING))])
    return unpacked(rows.mapInArrow(_scanned(text_col, templates, least_reduction, most_different), schema), "licenses")


class LicenseMatcher:
    def __init__(self, templates: dict[str, tuple[str, ...]], least_reduction: float, most_different: float):
        self.least_reduction, self.most_different = least_reduction, most_different
        options = {"level": 3, "write_content_size": False, "write_checksum": False, "write_dict_id": False}
        self.plain = zstandard.ZstdCompressor(**options)

        def template(name: str, wording: str) -> tuple[str, list[str], zstandard.ZstdCompressor]:
            known = zstandard.ZstdCompressionDict(wording.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            return name, find_words(wording.lower()), zstandard.ZstdCompressor(dict_data=known, **options)

        self.templates = [template(name, wording) for name, wordings in templates.items() for wording in wordings]
        self.titles = [template(name, title) for title, name in TITLES.items() if name in templates]
        self.longest = max((len(words) for _, words, _ in self.templates), default=0)
        self.reach = self.longest + self.longest // 4  # with a few added words
        self.known: dict[str, tuple | None] = {}

    def notices(self, content: str) -> list[dict]:
        """All notices in a text, in its order."""
        lines = [_uncommented(line) for line in content.split("\n")]
        text = "\n".join(lines)
        found = []
        at = 0
        for line, following in zip(lines, [*lines[1:], ""]):
            if speaks_of_licensing(line):
                for title in (line, f"{line}\n{following}"):
                    if len(title) < 100 and (match := self._title(title)):
                        found.append((match[0], at, at + len(title), match[1] | {"text": title}))
                start = at
                for sentence in sentences(line):
                    start = text.index(sentence, start)
                    # Longer sentences hold notices among other words, which are looked for below.
                    short = speaks_of_licensing(sentence) and len(find_words(sentence)) <= self.reach
                    if short and (match := self.match(sentence.strip())):
                        found.append((match[0], start, start + len(sentence), match[1] | {"text": sentence.strip()}))
                    start += len(sentence)
            at += len(line) + 1
        start = 0
        for end, spoken in self._beginnings(text):
            while start < end and speaks_of_licensing(text, start, spoken) and (match := self._from(text, start, end)):
                found.append(match)
                start = match[2]
            start = max(start, end)
        chosen: list[tuple] = []  # by place; none overlap
        for match in sorted(found, key=lambda x: -x[0]):
            place = bisect_left(chosen, match[1], key=lambda x: x[1])
            if (place == 0 or chosen[place - 1][2] <= match[1]) and (place == len(chosen) or match[2] <= chosen[place][1]):
                chosen.insert(place, match)
        notices = []
        line, counted = 1, 0
        for _, start, _, notice in chosen:
            line, counted = line + text.count("\n", counted, start), start
            notices.append(notice | {"line": line})
        return notices

    def _beginnings(self, text: str) -> Iterator[tuple[int, int]]:
        """Where each stretch ends in which a notice may begin, and up to where it must speak of licensing.

        These are the sentences. Where one has more words than the longest notice, it is cut, so that
        no notice is compared with more than its surroundings.
        """
        start = 0
        for end in [*(m.start() for m in ends_in(text)), len(text)]:
            if speaks_of_licensing(text, start, end):
                stops = [m.end() for i, m in enumerate(words_in.finditer(text, start, end), 1) if i % max(self.longest, 1) == 0]
                for stop, following in zip(stops, stops[1:]):
                    yield stop, following
                if stops:
                    yield stops[-1], end
            yield end, end
            start = end

    def _title(self, title: str) -> tuple[int, dict] | None:
        """The license whose title a line holds, and the number of its words."""
        words = find_words(without_date("", title).lower())
        data = " ".join(words).encode("utf-8", "replace")
        for reduction, i in self._ranked(data, self.titles):
            name, wording, _ = self.titles[i]
            if words == wording:
                return len(words), {"license": name, "reduction": reduction, "missing": [], "added": []}
        return None

    def _ranked(self, data: bytes, templates: list[tuple]) -> list[tuple[float, int]]:
        """By how much each template's wording reduces the compressed size, the best first."""
        alone = len(self.plain.compress(data))
        return sorted(((1 - len(c.compress(data)) / alone, i) for i, (_, _, c) in enumerate(templates)), key=lambda x: (-x[0], x[1]))

    def match(self, line: str) -> tuple[int, dict] | None:
        """The notice in a sentence on one line and how many words it explains, if there is one."""
        if line not in self.known:
            if len(self.known) > 20_000:
                self.known.clear()
            best = self._best(line)
            self.known[line] = best and (best[0], best[3])
        return self.known[line]

    def _from(self, text: str, start: int, end: int) -> tuple[int, int, int, dict] | None:
        """The best notice that begins in the sentence from ``start`` to ``end``, with its place."""
        reach = end
        for _, word in zip(range(self.reach), words_in.finditer(text, end)):
            reach = word.end()
        sentence = end - start
        found = [self._best(text[start:end], sentence), self._best(text[start:reach], sentence)]
        best = max(filter(None, found), key=lambda b: b[0], default=None)
        if best is None:
            return None
        score, first, last, notice = best
        return score, start + first, start + last, notice | {"text": text[start + first : start + last]}

    def _best(self, block: str, sentence: int | None = None) -> tuple[int, int, int, dict] | None:
        """The words explained less the differences, the notice's place in ``block``, and the notice.

        With ``sentence``, the notice is a part of the block that begins in its first ``sentence`` characters.
        """
        data = block.lower().encode("utf-8", "replace")
        places = [(m.start(), m.end()) for m in words_in.finditer(block)]
        words = [block[a:b].lower() for a, b in places]
        known = set(words)
        best = None
        for reduction, i in self._ranked(data, self.templates):
            if sentence is None and reduction < self.least_reduction:
                break
            name, wording, compressor = self.templates[i]
            if best and len(wording) <= best[0]:
                continue  # can't explain more words
            if self._differs([w for w in wording if w not in known], wording):
                continue  # whatever the order of the words
            same = [x for x in SequenceMatcher(None, wording, words, autojunk=False).get_matching_blocks() if x.size]
            if sentence is not None:
                same = _together(same)
            held = {k for a, _, n in same for k in range(a, a + n)}
            missing = [w for k, w in enumerate(wording) if k not in held]
            if not held or self._differs(missing, wording):
                continue
            matched = {k for _, b, n in same for k in range(b, b + n)}
            added = [words[k] for k in range(min(matched), max(matched)) if k not in matched]
            # "MIT or Apache License" names two licenses, "Lesser General Public License" another one.
            if not NAMES.isdisjoint(added) and {"or", "and"}.isdisjoint(added):
                continue
            first, last = places[min(matched)][0], places[max(matched)][1]
            if sentence is not None:
                own = block[first:last].lower().encode("utf-8", "replace")
                reduction = 1 - len(compressor.compress(own)) / len(self.plain.compress(own))
                if first >= sentence or reduction < self.least_reduction:
                    continue
            score = len(held) - len(missing) - len(added)
            if best is None or score > best[0]:
                best = score, first, last, {"license": name, "reduction": reduction, "missing": missing, "added": added}
        return best

    def _differs(self, missing: list[str], wording: list[str]) -> bool:
        return len(missing) > self.most_different * len(wording) or any(w in NAMES or re.search(r"\d", w) for w in missing)


def _uncommented(line: str) -> str:
    line = line.strip()
    line = line[comment_mark(line).end() :]
    for mark in ("*/", "-->", "*)"):
        line = line.removesuffix(mark)
    return line.rstrip("*# \t")


def _together(same: list) -> list:
    """Matching runs of words around the longest, without outer ones that are further off than they are long."""
    if not same:
        return []
    low = high = max(range(len(same)), key=lambda k: same[k].size)
    for k in range(low - 1, -1, -1):
        if same[low].b - same[k].b - same[k].size <= same[k].size:
            low = k
    for k in range(high + 1, len(same)):
        if same[k].b - same[high].b - same[high].size <= same[k].size:
            high = k
    return same[low : high + 1]


def _scanned(text: str, templates: dict, least_reduction: float, most_different: float) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        matcher = LicenseMatcher(templates, least_reduction, most_different)
        for batch in batches:
            found = [matcher.notices(content) if content and speaks_of_licensing(content) else [] for content in text_of(batch, text).to_pylist()]
            kind = pa.struct([("license", pa.string()), ("line", pa.int32()), ("text", pa.string()), ("reduction", pa.float64()), ("missing", pa.list_(pa.string())), ("added", pa.list_(pa.string()))])
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(found, pa.list_(kind))], ["row", "licenses"])

    return run
