"""Finds licence notices in documents.

Winnowed three-word fingerprints of the notices form an inverted index.  Words
of a document that hit it pick candidate notices and their places; an
alignment of the notice with the words there reports how much of it matches
and where.  Punctuation only parts words, so comment markers, quotes and
hyphens make no difference.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from varejo.llm.hashing import split_words, text_slices, window_hashes

GRAM = 3
WINNOW = 2
BAND = 6
#: Words of a long notice that may stand before its first or after its last
#: fingerprint in a document.
EDGE = 20
#: Notices of fewer words must have all words that tell licences apart.
SHORT = 15
PLAIN = "general international is licence license licensed public released the this under version work"

#: ASCII punctuation as spaces.
PARTED = np.arange(256, dtype=np.uint8)
PARTED[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 32

#: Standard notices as their licences give them.
NOTICES = {
    "All rights reserved": "All rights reserved.",
    "MIT": "Released under the MIT License.",
    "MIT grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software."),
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version."),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:"),
    "Apache-2.0 header": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software "
        "distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY "
        "KIND, either express or implied. See the License for the specific language governing permissions and "
        "limitations under the License."),
    "MPL-2.0 header": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "Public domain": "released into the public domain",
    "CC0-1.0": "Licensed under CC0 1.0.",
    "CC0-1.0 name": "Creative Commons CC0 1.0 Universal",
}
NOTICES |= {
    f"{name} header": (
        f"This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {kind} Public "
        f"License as published by the Free Software Foundation; either version {version} of the License, or (at your "
        "option) any later version.")
    for name, work, kind, version in [
        ("GPL-2.0", "program", "General", "2"), ("LGPL-2.0", "library", "Library General", "2"),
        ("LGPL-2.1", "library", "Lesser General", "2.1"), ("LGPL-3.0", "library", "Lesser General", "3"),
        ("AGPL-3.0", "program", "Affero General", "3")]}
NOTICES |= {
    f"{name} name": f"under the {title}" for name, title in {
        "MIT": "MIT License", "Apache": "Apache License", "BSD": "BSD License", "BSD-2-Clause": "BSD 2-Clause License",
        "BSD-3-Clause": "BSD 3-Clause License", "ISC": "ISC License", "Zlib": "zlib License",
        "BSL-1.0": "Boost Software License", "Unlicense": "Unlicense", "EPL": "Eclipse Public License",
        "MPL": "Mozilla Public License", "MPL-2.0": "Mozilla Public License, version 2.0",
        "GPL": "GNU General Public License", "GPL-2.0": "GNU General Public License, version 2",
        "LGPL": "GNU Lesser General Public License", "LGPL-2.1": "GNU Lesser General Public License, version 2.1",
        "LGPL-3.0": "GNU Lesser General Public License, version 3", "AGPL": "GNU Affero General Public License",
        "AGPL-3.0": "GNU Affero General Public License, version 3", "GFDL": "GNU Free Documentation License",
    }.items()}
for kind, title in {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        NOTICES[f"CC-{kind}-{version}"] = f"Licensed under CC {kind} {version}."
        NOTICES[f"CC-{kind}-{version} name"] = f"Creative Commons {title} {version}"
#: The terms of whole licences.
NOTICES |= {f"{path.stem} text": path.read_text("utf-8") for path in sorted((Path(__file__).parent / "notices").glob("*.txt"))}


def parted_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Words between white space and punctuation, and where each text begins."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:][:len(texts) + 1]
    data = PARTED[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]]
    offsets = offsets - offsets[0]
    plain = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return split_words(plain, lower=True), offsets


def word_lists(texts: list[str]) -> list[np.ndarray]:
    words, _ = parted_words(pa.array(texts, pa.large_string()))
    return [words.hashes[i:j] for i, j in zip(words.bounds[:-1], words.bounds[1:])]


def winnowed(hashes: np.ndarray) -> set[int]:
    """Positions of the smallest fingerprint of every ``WINNOW`` neighbours."""
    grams = window_hashes(hashes, GRAM)
    width = max(1, min(WINNOW, len(grams)))
    return {i + int(np.argmin(grams[i:i + width])) for i in range(len(grams) - width + 1)} if len(grams) else set()


class Index:
    """Inverted index from fingerprint to (notice, position)."""

    def __init__(self, notices: dict[str, str], min_coverage: float):
        self.names = list(notices)
        self.words = word_lists(list(notices.values()))
        plain = set(word_lists([PLAIN])[0].tolist())
        self.telling = [set(own.tolist()) - plain if len(own) < SHORT else set() for own in self.words]
        entries = sorted((int(window_hashes(own, GRAM)[at]), n, at)
                         for n, own in enumerate(self.words) for at in winnowed(own))
        self.grams = np.array([e[0] for e in entries], np.uint64)
        self.notices, self.places = np.array([e[1:] for e in entries], np.int64).reshape(-1, 2).T
        # Words that match in order, however the others are spread, leave twice as many fingerprints intact.
        self.least = [max(1, int(((4 * min_coverage - 3) * len(own) - 3) / 4)) for own in self.words]

    def candidates(self, hashes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(notice, first, end): runs of words where a notice may stand."""
        grams = window_hashes(hashes, GRAM)
        low, high = (np.searchsorted(self.grams, grams, side) for side in ("left", "right"))
        hits = np.flatnonzero(high > low)
        low, times = low[hits], (high - low)[hits]
        entry = np.arange(times.sum()) + np.repeat(low - np.cumsum(times) + times, times)
        at, notices = np.repeat(hits, times), self.notices[entry]
        begins = at - self.places[entry]
        order = np.lexsort((begins, notices))
        at, notices, begins = at[order], notices[order], begins[order]
        found, first = np.unique(notices, return_index=True)
        for notice, i, j in zip(found.tolist(), first.tolist(), [*first[1:].tolist(), len(notices)]):
            size, least = len(self.words[notice]), self.least[notice]
            band = BAND + size // 8
            while j - i >= least:
                begin = int(begins[i])
                after = i + int(np.searchsorted(begins[i:j], begin + band, "right"))
                if after - i >= least:
                    near = at[i:i + int(np.searchsorted(begins[i:j], begin + 2 * band, "right"))]
                    yield (notice, max(0, begin - band, int(near.min()) - EDGE),
                           min(begin + size + 2 * band, int(near.max()) + GRAM + EDGE))
                i = after


def in_common(notice: list[int], words: list[int]) -> tuple[int, int]:
    """Length of the longest common subsequence, and the first word by which it
    is complete.  One integer holds a row of the table, a bit for each word of
    the notice."""
    places: dict[int, int] = {}
    for i, word in enumerate(notice):
        places[word] = places.get(word, 0) | 1 << i
    every = row = (1 << len(notice)) - 1
    best, last = 0, -1
    for j, word in enumerate(words):
        if word in places:
            both = row & places[word]
            row = ((row + both) | (row - both)) & every
            count = len(notice) - row.bit_count()
            if count > best:
                best, last = count, j
    return best, last


def align(notice: list[int], words: list[int]) -> tuple[int, int, int]:
    """Most words in common, in order; returns that count and the first and
    last word matched."""
    matched, last = in_common(notice, words)
    return matched, last - in_common(notice[::-1], words[last::-1])[1], last


def license_spans(docs: DataFrame, notices: dict[str, str] | None = None, min_coverage: float = 0.8) -> DataFrame:
    """One row for each notice found in a whole text: doc_id, license, coverage
    (share of the notice's words matched in order), matched_words, and start
    and end of the matched span in code points.

    Words compare without regard to the case of A-Z.  A notice is found where
    four of its words in a row are intact and at least ``min_coverage`` match,
    among them, in a short notice, those that name the licence.  Of notices that
    overlap, the one with most words matched beyond those missed counts.
    Null and empty texts have none.
    """
    index = Index(notices or NOTICES, min_coverage)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            (words, origins), out = parted_words(texts), []
            hit = np.isin(window_hashes(words.hashes, GRAM), index.grams)
            rows = np.unique(np.searchsorted(words.bounds, np.flatnonzero(hit), "right") - 1)
            for row in rows.tolist():
                first, end = words.bounds[row:row + 2].tolist()
                own, found, taken = words.hashes[first:end], [], []
                for notice, begin, stop in index.candidates(own):
                    wanted, near = index.words[notice].tolist(), own[begin:stop].tolist()
                    matched, low, high = align(wanted, near)
                    if matched >= min_coverage * len(wanted) and index.telling[notice] <= set(near[low:high + 1]):
                        found.append((2 * matched - len(wanted), matched, matched / len(wanted), begin + low, begin + high,
                                      index.names[notice]))
                text = texts[row].as_py().encode() if found else b""
                for _, matched, coverage, low, high, name in sorted(found, key=lambda f: (-f[0], -f[2], f[3:])):
                    if all(high < a or low > b for a, b in taken):
                        taken.append((low, high))
                        a, b = (int(x) - int(origins[row]) for x in (words.starts[first + low], words.ends[first + high]))
                        b = len(text) - len(text[b:].lstrip(b".,;:!?)\"'"))
                        start = len(text[:a].decode())
                        out.append((row, name, coverage, matched, start, start + len(text[a:b].decode())))
            if out:
                rows, *columns = zip(*out)
                yield pa.record_batch([batch.column("doc_id").take(pa.array(rows)), *map(pa.array, columns)],
                                      ["doc_id", "license", "coverage", "matched_words", "start", "end"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {key}, license string, coverage double, matched_words long, start long, end long")
