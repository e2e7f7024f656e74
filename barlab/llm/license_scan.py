"""Licences in documents, found by comparing texts with templates.

A document is compared as a whole, by paragraph and by line, so that licence files, headers and
one-line notices are all found. Words are compared without case and punctuation, by the Dice
coefficient of the sets of word pairs: twice the pairs in common over the pairs of both. A passage
can only reach the threshold with templates of similar size, and only if enough of its pairs occur in
any template at all; these bounds leave few comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlab.llm.words import Block, find_words, span_hashes, text_blocks, window_hashes
from barlab.session import ship_package

THRESHOLD = 0.8

#: Names by which notices refer to a licence, by SPDX identifier.
NAMES = {
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "Apache 2.0"],
    "MIT": ["the MIT License", "the MIT license", "MIT"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the Simplified BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the New BSD License"],
    "ISC": ["the ISC License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2", "GPLv2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "GPLv3"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0", "the Creative Commons Zero License"],
    "CC-BY-4.0": ["CC BY 4.0", "the Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "the Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "the Creative Commons Attribution-NonCommercial 4.0 International License"],
}
#: How notices begin.
OPENINGS = ["Licensed under", "Released under", "Distributed under", "This work is licensed under", "This project is licensed under"]
#: Licences and headers that are given in full.
FULL_TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall
be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND,
EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER
IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS"
AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION,
ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0. Unless required by applicable
law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations
under the License.""",
    "GPL-3.0": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version. This
program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details. You should have received
a copy of the GNU General Public License along with this program. If not, see http://www.gnu.org/licenses/.""",
}

_PLAIN = np.zeros(256, dtype=bool)
_PLAIN[48:58] = _PLAIN[65:91] = _PLAIN[97:123] = _PLAIN[128:] = True
_WHOLE, _PARAGRAPH, _LINE = "document", "paragraph", "line"


def known_templates() -> list[tuple[str, str]]:
    """``(licence, text)`` of all notices and full texts."""
    notices = [(spdx, f"{opening} {name}") for spdx, names in NAMES.items() for name in names for opening in OPENINGS]
    return notices + list(FULL_TEXTS.items())


class Pairs:
    """Hashes of the word pairs of a block, and where its words and passages begin."""

    def __init__(self, block: Block) -> None:
        words = find_words(block)
        plain = _PLAIN[block.data]
        total = np.concatenate(([0], np.cumsum(plain)))
        use = total[words.ends] > total[words.starts]
        self.starts, self.ends = words.starts[use], words.ends[use]
        self.hashes = window_hashes(span_hashes(block.data, self.starts, self.ends, lower=True, keep=plain), 2)
        self.texts = np.searchsorted(self.starts, block.bounds)
        lines = np.flatnonzero(block.data == 10)
        blank = lines[1:][np.searchsorted(words.starts, lines[1:]) == np.searchsorted(words.starts, lines[:-1])]
        self.passages = {
            kind: np.union1d(self.texts, np.searchsorted(self.starts, breaks))
            for kind, breaks in ((_WHOLE, lines[:0]), (_PARAGRAPH, blank), (_LINE, lines))
        }


class LicenseIndex:
    """Templates by size, and all their word pairs."""

    def __init__(self, templates: list[tuple[str, str]], threshold: float) -> None:
        sets = []
        for spdx, text in templates:
            block = next(text_blocks(pa.array([text])))
            sets.append((spdx, np.unique(Pairs(block).hashes)))
        sets.sort(key=lambda t: len(t[1]))
        self.names, self.pairs = [s for s, _ in sets], [p for _, p in sets]
        self.sizes = np.array([len(p) for p in self.pairs])
        self.all_pairs = np.unique(np.concatenate(self.pairs))
        self.threshold = threshold

    def best(self, pairs: np.ndarray) -> tuple[float, str]:
        """The template most like a set of pairs, among those of a size that can reach the threshold."""
        t = self.threshold
        low = np.searchsorted(self.sizes, len(pairs) * t / (2 - t) - 1e-9)
        high = np.searchsorted(self.sizes, len(pairs) * (2 - t) / t + 1e-9, side="right")
        scores = [
            (2 * len(np.intersect1d(pairs, self.pairs[k], assume_unique=True)) / (len(pairs) + self.sizes[k]), self.names[k])
            for k in range(low, high)
        ]
        return max(scores, default=(0.0, ""))

    def scan(self, block: Block) -> Iterator[tuple[int, str, str, float, int, int]]:
        """Row, kind of passage, licence, score, first byte and end of each match."""
        words = Pairs(block)
        if not len(words.hashes):
            return
        place = np.minimum(np.searchsorted(self.all_pairs, words.hashes), len(self.all_pairs) - 1)
        known = np.concatenate(([0], np.cumsum(self.all_pairs[place] == words.hashes)))
        for kind, first in words.passages.items():
            begin, end = first[:-1], first[1:] - 1
            hits = known[np.maximum(end, begin)] - known[begin]
            least = self.threshold / (2 - self.threshold)
            for k in np.flatnonzero(hits >= least * self.sizes[0]):
                pairs = np.unique(words.hashes[begin[k] : end[k]])
                if np.isin(pairs, self.all_pairs, assume_unique=True).sum() < least * len(pairs):
                    continue
                score, name = self.best(pairs)
                if score >= self.threshold:
                    row = int(np.searchsorted(words.texts, begin[k], side="right")) - 1
                    yield row, kind, name, score, int(words.starts[begin[k]]), int(words.ends[end[k]])


def find_licenses(
    documents: DataFrame,
    templates: list[tuple[str, str]] | None = None,
    threshold: float = THRESHOLD,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Passages of documents that match a licence template.

    Returns a row for each match and none for other documents: ``doc_id``, ``license`` (SPDX
    identifier), ``score``, ``scope`` (document, paragraph or line), ``first_char`` and ``n_chars``.
    A passage that is a line, a paragraph and the whole text at once is given once, in the widest
    scope. ``templates`` are ``(licence, text)`` and replace the known ones. Null and empty texts
    match nothing; repeated rows match each.
    """
    ship_package(documents.sparkSession)
    index = LicenseIndex(templates or known_templates(), threshold)
    names = ["doc_id", "license", "score", "scope", "first_char", "n_chars"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                chars = np.concatenate(([0], np.cumsum((block.data & 0xC0) != 0x80)))
                found: dict[tuple[int, int], tuple] = {}
                for row, kind, name, score, a, b in index.scan(block):
                    first = int(chars[a] - chars[block.bounds[row]])
                    found.setdefault((a, b), (block.first_row + row, name, score, kind, first, int(chars[b] - chars[a])))
                columns = list(zip(*found.values(), strict=True)) or [()] * 6
                ids = batch.column(0).take(pa.array(columns[0], pa.int64()))
                types = [pa.string(), pa.float64(), pa.string(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(c, t) for c, t in zip(columns[1:], types, strict=True))], names=names)

    texts = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(scan, f"doc_id {id_type}, license string, score double, scope string, first_char long, n_chars long")


def run_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence passage in all documents."""
    return find_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
