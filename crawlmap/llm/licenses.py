"""License notices in documents, measured by patience alignment with known notices.

Words that occur once in both a stretch of text and a notice anchor their alignment; the longest
increasing run of anchors is kept, and the gaps between anchors are aligned the same way.  The
share of a notice's words that are aligned is its coverage.

The words that tell a notice from those of other licenses (name, variant, version) stand in
braces.  They must occur in the text exactly, one after the other; only stretches around them are
aligned.  Around a notice without braces these are its longest words, so many that no text can
reach ``COVERAGE`` without one.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlmap.llm.storage import read_corpus
from crawlmap.llm.text_arrays import BYTE_CLASS, runs, text_slices
from crawlmap.session import ship_library

COVERAGE = 0.8

_BSD = "{Redistribution and use in source and binary forms}, with or without modification, are permitted provided that the following conditions are met"
_BSD_CONDITIONS = "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. Redistributions {in binary form must reproduce} the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
_BSD_NAMES = "{Neither the name of} the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
_GNU = "you can redistribute it and/or modify it under the terms of the {GNU %s Public License} as published by the Free Software Foundation, either {version %s} of the License, or (at your option) any later version."

#: Common license notices: SPDX identifier (or family, where no version is named) and wording, identifying words in braces.
NOTICES = [
    ("Apache-2.0", "Licensed under the {Apache License, Version 2.0}."),
    ("Apache-2.0", "Licensed under the {Apache License, Version 2.0} (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the {MIT} License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to {deal in the Software} without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("GPL-3.0", "This work is licensed under the {GNU General Public License, version 3}."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the {GNU General Public License} as published by the Free Software Foundation, either {version 3} of the License, or (at your option) any later version."),
    ("BSD", _BSD),
    ("BSD-2-Clause", f"{_BSD}: {_BSD_CONDITIONS}"),
    ("BSD-3-Clause", f"{_BSD}: {_BSD_CONDITIONS} {_BSD_NAMES}"),
    ("BSD-4-Clause", f"{_BSD}: {_BSD_CONDITIONS} All {{advertising materials mentioning}} features or use of this software must display the following acknowledgement: This product includes software developed by {_BSD_NAMES}"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}."),
    ("CC-BY-NC-4.0", "Licensed under {CC BY-NC 4.0}."),
    ("CC-BY-4.0", "This work is licensed under a {Creative Commons Attribution 4.0} International License."),
    *((f"{family}-{version}", "This program is free software: " + _GNU % (kind, version.removesuffix(".0")))
      for family, kind, version in [("GPL", "General", "2.0"), ("LGPL", "Library General", "2.0"), ("LGPL", "Lesser General", "2.1"),
                                    ("LGPL", "Lesser General", "3.0"), ("AGPL", "Affero General", "3.0")]),
    ("ISC", "Permission to use, copy, modify, and/or {distribute this software for any purpose with or without fee} is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Unlicense", "This is {free and unencumbered software} released into the public domain."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to {alter it and redistribute it freely}, subject to the following restrictions"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and {accompanying documentation covered by this license}"),
]

#: What short notices call a license.
_NAMES = {
    "MIT": ["MIT License"], "ISC": ["ISC License"], "Zlib": ["zlib License"], "Unlicense": ["Unlicense"], "BSL-1.0": ["Boost Software License"],
    "Apache-2.0": ["Apache License 2.0", "Apache License, Version 2.0", "Apache 2.0"],
    "BSD": ["BSD License"], "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD"], "BSD-4-Clause": ["BSD 4-Clause", "4-Clause BSD"],
    "CC0-1.0": ["CC0", "Creative Commons Zero"],
}
for _family, _kind, _versions in [("GPL", "General", "23"), ("LGPL", "Lesser General", ["2.1", "3"]), ("AGPL", "Affero General", "3"),
                                  ("MPL", "Mozilla", ["1.1", "2.0"]), ("EPL", "Eclipse", ["1.0", "2.0"])]:
    _long = f"{'GNU ' * (_family[-3:] == 'GPL')}{_kind} Public License"
    _NAMES[_family] = [_long, _family, f"GNU {_family}"]
    for _version in _versions:
        _NAMES[f"{_family}-{_version if '.' in _version else _version + '.0'}"] = [
            f"{name}{link}{_version}" for name in _NAMES[_family] for link in (" ", " v", "v", ", version ")]
for _code, _long in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
                     "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items():
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        _NAMES[f"CC-{_code}-{_version}"] = [f"CC {_code} {_version}", f"Creative Commons {_long} {_version}"]
NOTICES += [(license, f"under {{{name}}}") for license, names in _NAMES.items() for name in names]
NOTICES += [(license, f"SPDX-License-Identifier: {{{license}}}") for license in _NAMES]

_WORDS = re.compile(r"[^\W\d_]+|\d+")
_LETTERS = (BYTE_CLASS == 1).astype(np.uint8) + 2 * (BYTE_CLASS == 2).astype(np.uint8)


def patience(text: list[str], notice: list[str]) -> list[tuple[int, int]]:
    """Aligned word positions (in text, in notice), increasing in both."""
    pairs: list[tuple[int, int]] = []
    todo = [(0, len(text), 0, len(notice))]
    while todo:
        a, b, c, d = todo.pop()
        while a < b and c < d and text[a] == notice[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == notice[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        if a == b or c == d:
            continue
        here, there = Counter(text[a:b]), Counter(notice[c:d])
        place = {word: c + i for i, word in enumerate(notice[c:d]) if there[word] == 1}
        anchors = [(a + i, place[word]) for i, word in enumerate(text[a:b]) if here[word] == 1 and word in place]
        tops: list[int] = []
        ends: list[int] = []
        links: list[int] = []
        for i, (_, at) in enumerate(anchors):
            pile = bisect_left(tops, at)
            links.append(ends[pile - 1] if pile else -1)
            tops[pile:pile + 1], ends[pile:pile + 1] = [at], [i]
        i, chain = ends[-1] if ends else -1, []
        while i >= 0:
            chain.append(anchors[i])
            i = links[i]
        for x, y in chain:  # from the last anchor to the first
            pairs.append((x, y))
            todo.append((x + 1, b, y + 1, d))
            b, d = x, y
        if chain:
            todo.append((a, b, c, d))
    return sorted(pairs)


class Notices:
    """Known notices with their trigger words; read-only."""

    def __init__(self, notices: list[tuple[str, str]], coverage: float):
        self.coverage = coverage
        self.names = [name for name, _ in notices]
        self.words: list[list[str]] = []
        self.marks: list[list[tuple[int, int]]] = []  # ranges of identifying words
        self.triggers: dict[str, list[tuple[int, int]]] = defaultdict(list)  # word: notices, and its place in their first mark
        for no, (_, text) in enumerate(notices):
            words, marks = [], []
            for k, part in enumerate(re.split("[{}]", text)):
                start = len(words)
                words += [w.lower() for w in _WORDS.findall(part)]
                if k % 2:
                    marks.append((start, len(words)))
            self.words.append(words)
            self.marks.append(marks)
            if marks:
                first = words[slice(*marks[0])]
                longest = max(first, key=len)
                self.triggers[longest].append((no, first.index(longest)))
                continue
            needed, covered, counts = len(words) - math.ceil(coverage * len(words)) + 1, 0, Counter(words)
            for word in sorted(counts, key=lambda w: (-len(w), w)):
                if covered < needed:
                    self.triggers[word].append((no, 0))
                    covered += counts[word]
        joined = "".join(f" {word}" for word in self.triggers).encode()
        hashes, _ = runs(np.frombuffer(joined, np.uint8), np.array([0, len(joined)]), _LETTERS, lower=True)
        self.hashes = np.unique(hashes)

    def find(self, text: str) -> list[tuple[str, float, int, int]]:
        """(license, coverage, start, end) of every notice in the text; of overlapping ones the longest aligned."""
        spans = [m.span() for m in _WORDS.finditer(text)]
        words = [text[a:b].lower() for a, b in spans]
        found = []
        seen: dict[int, int] = {}
        for at, word in enumerate(words):
            for no, place in self.triggers.get(word, ()):
                notice, marks = self.words[no], self.marks[no]
                start, done = at - place, seen.get(no, 0)
                if start < done:
                    continue
                low, high = max(start - len(notice), done), start + len(notice) + 1
                if marks:
                    a, b = marks[0]
                    end = start + b - a
                    if words[start:end] != notice[a:b]:
                        continue
                    pairs = (patience(words[low:start], notice[:a]) + [(start - low + i, a + i) for i in range(b - a)]
                             + [(end - low + x, b + y) for x, y in patience(words[end:high], notice[b:])])
                    where = {y: x for x, y in pairs}
                    if any(where.get(y) != where.get(a, -len(words)) + y - a for a, b in marks for y in range(a, b)):
                        continue
                else:
                    pairs = patience(words[low:high], notice)
                share = len(pairs) / len(notice)
                if share >= self.coverage:
                    first, last = low + pairs[0][0], low + pairs[-1][0]
                    found.append((len(pairs), share, first, last, self.names[no]))
                    seen[no] = last + 1
        taken: list[tuple] = []
        for item in sorted(found, key=lambda f: (-f[0], -f[1], f[2], f[4])):
            if all(item[3] < t[2] or item[2] > t[3] for t in taken):
                taken.append(item)
        return [(name, share, spans[first][0], spans[last][1]) for _, share, first, last, name in sorted(taken, key=lambda t: t[2])]


def _scan(batches: Iterator[pa.RecordBatch], notices: Notices) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for first, data, offsets in text_slices(batch.column(1)):
            hashes, rows = runs(data, offsets, _LETTERS, lower=True)
            at = np.minimum(np.searchsorted(notices.hashes, hashes), len(notices.hashes) - 1)
            for row in np.unique(rows[notices.hashes[at] == hashes]):
                text = data[offsets[row]:offsets[row + 1]].tobytes().decode("utf-8", "replace")
                out += [(first + int(row), *found) for found in notices.find(text)]
        columns = [list(c) for c in zip(*out)] or [[] for _ in range(5)]
        types = [pa.string(), pa.float64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(columns[0], pa.int64())), *(pa.array(c, t) for c, t in zip(columns[1:], types))],
            ["doc_id", "license", "coverage", "start", "end"])


def license_notices(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, coverage: float = COVERAGE) -> DataFrame:
    """License notices in docs(doc_id, text): doc_id, license, coverage, start and end in characters.

    Case and punctuation don't count.  Null and empty texts hold none; a notice that occurs
    several times gives a row each time; rows that repeat a doc_id report their own.
    """
    ship_library()
    known = Notices(notices, coverage)
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        lambda batches: _scan(batches, known), "doc_id bigint, license string, coverage double, start bigint, end bigint")


def license_notices_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in all documents."""
    return license_notices(read_corpus(spark, tables_dir, "documents"))
