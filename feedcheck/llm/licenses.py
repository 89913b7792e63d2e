"""License scan by conditional compression."""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AS_IS = 'THE SOFTWARE IS PROVIDED "AS IS"'
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom
the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice
shall be included in all copies or substantial portions of the Software."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
BSD_NAMES = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
BSD_AS_IS = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"'
ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
GNU = "you can redistribute it and/or modify it under the terms of the GNU {} License as published by the Free Software Foundation, either version {} of the License"

# Identifiers and wording: the terms of short licences, the standard notices and titles of long
# ones, and common one-line notices.
TEMPLATES = (
    ("MIT", MIT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("BSD-2-Clause", f"{BSD} {BSD_AS_IS}"),
    ("BSD-2-Clause", "Released under the 2-Clause BSD License."),
    ("BSD-3-Clause", f"{BSD} {BSD_NAMES}"),
    ("BSD-3-Clause", "Released under the 3-Clause BSD License."),
    ("ISC", f"{ISC}, provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", f"{ISC}. {AS_IS}"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", GNU.format("General Public", "3")),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", GNU.format("General Public", "2")),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", GNU.format("Lesser General Public", "3")),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", GNU.format("Lesser General Public", "2.1")),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-2.0", GNU.format("Library General Public", "2")),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", GNU.format("Affero General Public", "3")),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)

# Words that make another licence of a wording, or deny it, wherever they are added.
TELLING = {"affero", "lesser", "library", "not", "never", "except"}
DENIALS = {"not", "never", "cannot", "no", "t", "neither", "nor"}  # "t" ends "isn't"
CUES = r"(?i)licen[sc]|permission|permitted|redistribut|copyright|domain"  # every template holds one, long ones two
FOUND = [
    ("line_no", pa.int32()), ("last_line_no", pa.int32()), ("start", pa.int64()), ("end", pa.int64()),
    ("notice", pa.string()), ("license", pa.string()), ("saved", pa.float64()), ("missing", pa.string()),
]
WORD = re.compile(r"\w+(?:[.-]\w+)*")  # versions and hyphenated terms stay whole


def words(text: str) -> list[str]:
    """Words of a text in lower case."""
    return WORD.findall(text.lower())


class Matcher:
    """Finds the notices in a text that repeat a template."""

    def __init__(self, templates=TEMPLATES):
        self.plain = zstandard.ZstdCompressor(level=19)
        self.known, self.places = [], {}
        for i, (name, text) in enumerate(templates):
            wanted = words(text)
            data = zstandard.ZstdCompressionDict(" ".join(wanted).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            self.known.append((name, wanted, zstandard.ZstdCompressor(level=19, dict_data=data)))
            for place, word in enumerate(wanted):
                if re.search(CUES, word):
                    self.places.setdefault(word, []).append((i, place))
        self.compare = lru_cache(50_000)(self._compare)

    def _compare(self, i: int, block: str) -> tuple | None:
        """First and last word of template ``i`` in a block, bytes saved, their share and missing words.

        A template used as raw dictionary shortens a block that repeats it. Blocks that it
        shortens are compared word by word. The template is confirmed if the block holds its
        words in order, up to one in twenty and every number among them, and adds no more words
        than that and none that tells licences apart.
        """
        _, wanted, compressor = self.known[i]
        alone = len(self.plain.compress(block.encode("utf-8", "surrogatepass")))
        gain = alone - len(compressor.compress(block.encode("utf-8", "surrogatepass")))
        if gain <= 0:
            return None
        own = block.split(" ")
        same = [m for m in SequenceMatcher(None, wanted, own, autojunk=False).get_matching_blocks() if m.size]
        held = {k for m in same for k in range(m.a, m.a + m.size)}
        missing = [w for k, w in enumerate(wanted) if k not in held]
        if 20 * len(missing) > len(wanted) or any(c.isdigit() for w in missing for c in w):
            return None
        first, end = same[0].b, same[-1].b + same[-1].size
        matched = {k for m in same for k in range(m.b, m.b + m.size)}
        added = [own[k] for k in range(first, end) if k not in matched]
        if 20 * len(added) > len(wanted) or TELLING.intersection(added):
            return None
        return first, end, gain, gain / alone, missing

    @staticmethod
    def _denied(text: str, spans: np.ndarray, first: int) -> bool:
        """Whether one of the three words before a notice, in its sentence, denies it."""
        start = spans[max(first - 3, 0), 0]
        before = re.split(r"[.!?;:]", text[start : spans[first, 0]])[-1]
        return bool(DENIALS.intersection(words(before)))

    def __call__(self, text: str) -> list[tuple]:
        """``(start, end, licence, saved, missing)`` of every notice, in text order.

        Around each licence word, one block is cut per template that has this word, as wide as
        the template and laid so that the word has its place. Block and template are thus
        of one size, however long the text is. Where notices overlap, the one whose template
        saves most bytes is taken, then the one with the fewest missing words. Notices that the
        words before them deny ("not released under") do not count.
        """
        spans = np.fromiter((x for m in WORD.finditer(text) for x in m.span()), np.int64).reshape(-1, 2)
        found = set()
        for at in np.unique(np.searchsorted(spans[:, 0], [m.start() for m in re.finditer(CUES, text)], "right") - 1).tolist():
            for i, place in self.places.get(text[spans[at, 0] : spans[at, 1]].lower(), ()):
                size = len(self.known[i][1])
                first = max(at - place - size // 20, 0)
                block = " ".join(text[a:b].lower() for a, b in spans[first : at - place + size + size // 20].tolist())
                if hit := self.compare(i, block):
                    found.add((-hit[2], len(hit[4]), -size, first + hit[0], first + hit[1], i, hit[3], " ".join(hit[4])))
        taken, notices = bytearray(len(spans)), []
        for _, _, _, first, end, i, saved, missing in sorted(found):
            if not any(taken[first:end]):
                taken[first:end] = b"\1" * (end - first)
                if self._denied(text, spans, first):
                    continue
                notices.append((int(spans[first, 0]), int(spans[end - 1, 1]), self.known[i][0], saved, missing))
        return sorted(notices)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence notices in every whole text, one row per notice.

    Returns ``doc_id``, ``line_no`` and ``last_line_no`` (from 0), ``start`` and ``end`` (places
    in the text, from 0, the end not included), ``notice`` (the text between them), ``license``,
    ``saved`` (share of the compressed size that the template saves) and ``missing`` (template
    words not found). A notice may run over several lines, with comment marks between them, and
    a line may hold several. Null and empty texts have none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        match = Matcher()
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch.column(1)):
                text, line, at = text.as_py(), 0, 0
                for start, end, name, saved, missing in match(text):
                    line, at = line + text.count("\n", at, start), start
                    rows.append(row)
                    found.append((line, line + text.count("\n", start, end), start, end, text[start:end], name, saved, missing))
            columns = zip(*found, strict=True) if found else [[]] * len(FOUND)
            arrays = [pa.array(c, t) for c, (_, t) in zip(columns, FOUND, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), *arrays], names=["doc_id", *(n for n, _ in FOUND)])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.where(F.col("text").rlike(CUES)).select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, line_no int, last_line_no int, start long, end long, notice string, license string, saved double, missing string"
    )
