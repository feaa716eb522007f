"""Find license notices in documents.

Template notices and documents are cut into five-word shingles. Windows of a document, as many
shingles long as a template and overlapping by half, are reduced to minimum hashes, and a window
that shares a band with its template is a candidate. With one hash a band and ``BANDS`` bands, a
window that holds half of a notice at the least similarity asked for is missed about once in
ten thousand times. A candidate is verified on the exact shingles around it: a match holds at
least ``percent`` hundredths of the template's shingles.

A band can only be shared where a template's shingle occurs, so windows without one are never
hashed.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text import IS_SPACE, Words, map_texts, shingles, utf8, words_of

WIDTH = 5
BANDS = 24
PERCENT = 80

_APACHE = (
    "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
    "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required "
    "by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
    "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
    "governing permissions and limitations under the License."
)
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
    "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
    "copies of the Software, and to permit persons to whom the Software is furnished to do so"
)
_MIT_REST = (
    ", subject to the following conditions: The above copyright notice and this permission notice shall be included in all "
    "copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, "
    "EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE "
    "AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER "
    "LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE "
    "OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
    "provided that the above copyright notice and this permission notice appear in all copies."
)
_ISC_REST = (
    " THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL "
    "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, "
    "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN "
    "ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF "
    "THIS SOFTWARE."
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met"
)
_BSD_2 = _BSD + (
    ": 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution."
)
_BSD_3 = _BSD_2 + (
    " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_BSD_REST = (
    " THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF "
    "THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_MPL = (
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
    "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
)


def _named(*names: str) -> list[str]:
    """One-line statements that a work is under a license of these names."""
    return [f"{start} the {name}" for name in names for start in ("Licensed under", "Released under", "Distributed under", "Available under", "under the terms of")]


def _gnu(kind: str, version: str) -> list[str]:
    """The header of files under a GNU license, for one version or later ones, and one-line statements."""
    name = f"GNU {kind}General Public License"
    start = "This program is free software: you can redistribute it and/or modify it under the terms of the"
    return [
        f"This work is licensed under the {name}, version {version}.",
        *_named(f"{name} version {version}", f"{name} v{version}"),
        f"{start} {name} as published by the Free Software Foundation, either version {version} of the License, or (at your "
        "option) any later version.",
        f"{start} {name} as published by the Free Software Foundation, version {version} of the License.",
        f"{start} {name} version {version} as published by the Free Software Foundation.",
    ]


def _creative_commons(short: str, long: str, version: str, reach: str) -> list[str]:
    """Statements of a Creative Commons license, and the sentence that opens its legal text."""
    return [
        f"Licensed under CC {short} {version}.",
        f"Licensed under a Creative Commons {long} {version} {reach} License.",
        f"Licensed under the Creative Commons {long} {version} {reach} License.",
        "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of "
        f"this Creative Commons {long} {version} {reach} Public License (\"Public License\").",
    ]


#: Notices by which files and pages state their license; ``license_texts`` holds the long licenses in full.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", *_named("Apache License 2.0", "Apache 2.0 License"), _APACHE],
    "MIT": ["Released under the MIT License.", _MIT, _MIT + _MIT_REST, *_named("MIT License")],
    "ISC": [_ISC, _ISC + _ISC_REST, *_named("ISC License")],
    "BSD-2-Clause": [_BSD, _BSD_2, _BSD_2 + _BSD_REST, *_named("BSD 2-Clause License")],
    "BSD-3-Clause": [_BSD_3, _BSD_3 + _BSD_REST, *_named("BSD 3-Clause License")],
    "MPL-2.0": [_MPL, *_named("Mozilla Public License 2.0", "Mozilla Public License, version 2.0")],
    "GPL-2.0": _gnu("", "2"),
    "GPL-3.0": _gnu("", "3"),
    "LGPL-2.0": _gnu("Library ", "2"),
    "LGPL-2.1": _gnu("Lesser ", "2.1"),
    "LGPL-3.0": _gnu("Lesser ", "3"),
    "AGPL-3.0": _gnu("Affero ", "3"),
} | {
    f"CC-{short}-{version}": _creative_commons(short, long, version, reach)
    for version, reach in (("4.0", "International"), ("3.0", "Unported"))
    for short, long in {
        "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
        "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
        "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    }.items()
}


def standard_notices() -> dict[str, list[str]]:
    """``NOTICES`` and the full texts of the licenses that are too long to stand there."""
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in (files("tillroll.llm") / "license_texts").iterdir()}
    return {k: v + [texts[k]] if k in texts else v for k, v in NOTICES.items()}


_random = np.random.default_rng(17)
_FLIPS = _random.integers(0, 2**63, BANDS, dtype=np.uint64)
_FACTORS = _random.integers(0, 2**63, BANDS, dtype=np.uint64) | np.uint64(1)


def _signature(found: np.ndarray) -> np.ndarray:
    return ((found[:, None] ^ _FLIPS) * _FACTORS).min(axis=0)


_MARKS = np.isin(np.arange(256), [b for b in range(33, 127) if not chr(b).isalnum()])


def bare_words(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, Words, np.ndarray]:
    """Words at white space, words without the marks around them, and which of the former each of the latter is.

    Words of marks alone, such as those that begin comment lines, are none of the latter.
    """
    words = words_of(data, offsets, caseless=True)
    mark = _MARKS[data] | IS_SPACE[data]
    # Typographic quotes, dashes and bullets: U+2000 to U+203F, and the signs of Latin-1.
    wide = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))
    mark[np.concatenate([wide, wide + 1, wide + 2])] = True
    wide = np.flatnonzero(data[:-1] == 0xC2)
    mark[np.concatenate([wide, wide + 1])] = True
    letters = np.flatnonzero(~mark)
    low, high = np.searchsorted(letters, words.starts), np.searchsorted(letters, words.ends)
    which = np.flatnonzero(low < high)
    edges = np.zeros(len(data) + 1, np.int8)
    edges[letters[low[which]]] += 1
    edges[letters[high[which] - 1] + 1] -= 1
    inside = np.cumsum(edges[:-1], dtype=np.int8) > 0
    return words, words_of(np.where(inside, data, np.uint8(32)), offsets, caseless=True), which


@dataclass
class Template:
    license: str
    shingles: np.ndarray  # distinct, sorted
    length: int  # shingles from first to last
    signature: np.ndarray


def templates(notices: dict[str, list[str]]) -> list[Template]:
    out = []
    for license, texts in notices.items():
        for text in texts:
            found = shingles(bare_words(*utf8(pa.array([text])))[1].hashes, WIDTH)
            if len(found):
                out.append(Template(license, np.unique(found), len(found), _signature(found)))
    return out


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in a sorted array."""
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values if len(known) else np.zeros(len(values), bool)


def _fullest(places: list[int], items: list[int], length: int) -> tuple[int, int]:
    """Most distinct items in a window of ``length`` that begins at one of the places, and the first such place."""
    held, most, first, end = Counter(), 0, 0, 0
    for begin, item in zip(places, items):
        while end < len(places) and places[end] < begin + length:
            held[items[end]] += 1
            end += 1
        if len(held) > most:
            most, first = len(held), begin
        held[item] -= 1
        if not held[item]:
            del held[item]
    return most, first


def matches(found: np.ndarray, known: list[Template], percent: int = PERCENT, marked: np.ndarray | None = None) -> list[tuple[str, int, int, float]]:
    """(license, first shingle, end, containment) of each notice in one text's shingles.

    ``marked`` are the places of all shingles that any template holds, if known. Licenses quote
    and resemble each other: where matches cover the same words, the one with most shingles counts.
    """
    out = []
    marked = np.arange(len(found)) if marked is None else marked
    for t in known:
        hits = marked[_among(found[marked], t.shingles)]
        if 100 * len(hits) < percent * len(t.shingles):
            continue
        half = max(1, t.length // 2)
        done = 0
        for start in np.unique(np.concatenate([hits // half, np.maximum(hits // half - 1, 0)])) * half:
            window = found[start : start + t.length]
            if start + t.length <= done or not (_signature(window) == t.signature).any():
                continue
            # The notice may begin before the window or end after it: verify the best place around it.
            near = hits[slice(*np.searchsorted(hits, [max(start - t.length + 1, done), start + 2 * t.length]))]
            most, first = _fullest(near.tolist(), found[near].tolist(), t.length)
            if most and 100 * most >= percent * len(t.shingles):
                done = int(near[near < t.length + first].max()) + 1
                out.append((most, t.license, first, done, most / len(t.shingles)))
    covered, best = np.zeros(len(found), bool), []
    for most, license, a, b, share in sorted(out, key=lambda m: (-m[0], -m[4], m[2])):
        if 2 * covered[a:b].sum() <= b - a:
            covered[a:b] = True
            best.append((license, a, b, share))
    return sorted(best, key=lambda m: m[1])


def scan(docs: DataFrame, id: str = "doc_id", text: str = "text", *, notices: dict[str, list[str]] | None = None,
         percent: int = PERCENT) -> DataFrame:
    """One row per notice found: id, license, first_word, words, containment and excerpt.

    ``first_word`` and ``words`` count words split at white space, the former from 0. Notices are
    compared without regard to upper and lower case A-Z, to the marks around words and to words of
    marks alone. Of notices that cover the same words, the fullest is returned. Null, empty and
    notice-free texts return no row; repeated rows return theirs again.
    """
    known = templates(standard_notices() if notices is None else notices)
    anywhere = np.unique(np.concatenate([t.shingles for t in known])) if known else np.zeros(0, np.uint64)

    def work(column: pa.Array) -> dict[str, object]:
        data, offsets = utf8(column)
        words, bare, which = bare_words(data, offsets)
        every = shingles(bare.hashes, WIDTH)
        marked = np.flatnonzero(_among(every, anywhere)) if len(bare.hashes) >= WIDTH else np.arange(0)
        # Texts too short for a whole shingle are one shingle and are looked at as they are.
        short = np.flatnonzero((np.diff(bare.first) < WIDTH) & (np.diff(bare.first) > 0))
        likely = set(np.searchsorted(bare.first, marked, "right") - 1) | set(short)
        out = []
        for k in range(len(column)):
            rows = []
            if k in likely:
                low, high = bare.first[k], bare.first[k + 1]
                own = shingles(bare.hashes[low:high], WIDTH)
                places = marked[slice(*np.searchsorted(marked, [low, low + len(own)]))] - low if high - low >= WIDTH else None
                for license, a, b, share in matches(own, known, percent, places):
                    first, last = which[low + a], which[min(low + b + WIDTH - 1, high) - 1]
                    span = data[words.starts[first] : words.ends[last]]
                    rows.append({"license": license, "first_word": first - words.first[k], "words": last + 1 - first,
                                 "containment": share, "excerpt": span.tobytes().decode()})
            out.append(rows)
        return {"found": pa.array(out, pa.list_(pa.struct([
            ("license", pa.string()), ("first_word", pa.int64()), ("words", pa.int64()),
            ("containment", pa.float64()), ("excerpt", pa.string()),
        ])))}

    kind = "found array<struct<license: string, first_word: bigint, words: bigint, containment: double, excerpt: string>>"
    return map_texts(docs, [id], text, kind, work).select(id, F.explode("found").alias("found")).select(id, "found.*")
