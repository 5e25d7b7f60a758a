"""Find licence texts and notices in documents.

A document is one sequence of lower-case words, so comment signs, line breaks
and text around a notice don't matter. Its passages are compared with templates
by the Dice coefficient of their sets of word bigrams. Only places where enough
of a template's bigrams stand close together are compared. Where templates of
several licences match, the one with the most matched bigrams counts, less the
unmatched ones, so a longer text decides between licences that begin alike.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructType

#: Least Dice coefficient of a match.
THRESHOLD = 0.8

#: SPDX identifiers with the notices and key paragraphs by which each licence is known.
TEMPLATES = (
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("AGPL-3.0-only", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, version 3."),
    ("AGPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0'),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-4-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. All advertising materials mentioning features or use of this software must display the following acknowledgement: This product includes software developed by the copyright holder. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("BSL-1.0", 'Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following:'),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("CC-BY-NC-ND-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC0-1.0", "Licensed under CC0 1.0 Universal."),
    ("CC0-1.0", "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide."),
    ("CC0-1.0", "The person who associated a work with this deed has dedicated the work to the public domain by waiving all of his or her rights to the work worldwide under copyright law, including all related and neighboring rights, to the extent allowed by law."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0-only", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."),
    ("GPL-2.0-or-later", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, version 3."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("LGPL-2.0-or-later", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("LGPL-2.1-only", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; version 2.1."),
    ("LGPL-2.1-or-later", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0-only", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, version 3."),
    ("LGPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("MIT", "Released under the MIT License."),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:'),
    ("MIT-0", "Released under the MIT-0 License."),
    ("MIT-0", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so.'),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software. Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:"),
)

#: Words that mark a licence with further conditions. A passage that has one is no match for a template without it.
STRICTER = {"advertising", "affero", "nc", "nd", "noderivatives", "noderivs", "noncommercial", "sa", "sharealike"}

WORD = re.compile(r"[^\W_]+")
BLANK_LINES = re.compile(r"\n\s*\n")


class Template:
    """A template's bigrams, and the words it shares with its licence's identifier, such as the version."""

    def __init__(self, license: str, text: str, threshold: float):
        words = WORD.findall(text.lower())
        self.license, self.threshold = license, threshold
        self.pairs = set(zip(words, words[1:], strict=False))
        self.telling = set(words) & set(WORD.findall(license.lower()))
        self.foreign = STRICTER - set(words)
        self.fewest = math.ceil(len(self.pairs) * threshold / (2 - threshold) - 1e-9)
        self.longest = math.floor(len(words) * (2 - threshold) / threshold)

    def matches(self, words: list[str], places: list[int]) -> Iterator[tuple[int, float, str, int, int]]:
        """(-score, -similarity, license, first word, last word) of the best passage from each of the places of its bigrams."""
        for k in range(len(places) - self.fewest + 1):
            start = places[k]
            if places[k + self.fewest - 1] - start >= self.longest:
                continue
            seen, shared, best = set(), 0, None
            for i in range(start, min(len(words) - 1, start + self.longest)):
                pair = (words[i], words[i + 1])
                if pair in seen:
                    continue
                seen.add(pair)
                if pair in self.pairs:
                    shared += 1
                    similarity = 2 * shared / (len(seen) + len(self.pairs))
                    found = (len(seen) + len(self.pairs) - 3 * shared, -similarity, self.license, start, i + 1)
                    if similarity >= self.threshold and (best is None or found < best):
                        best = found
            if best:
                passage = set(words[start : best[4] + 1])
                if self.telling <= passage and not self.foreign & passage:
                    yield best


def licenses_in(text: str, templates: list[Template], known: dict[tuple[str, str], list[int]]) -> list[tuple[str, int, str, float]]:
    """(unit, position, license, similarity) of the passages of a text that match, none overlapping another."""
    lower = text.lower()
    words = WORD.findall(lower)
    places = defaultdict(list)
    for i, pair in enumerate(zip(words, words[1:], strict=False)):
        if pair in known:
            for t in known[pair]:
                places[t].append(i)
    matches = sorted(m for t, at in places.items() if len(at) >= templates[t].fewest for m in templates[t].matches(words, at))
    if not matches:
        return []
    starts = [m.start() for m in WORD.finditer(lower)]
    line_ends, block_ends = [m.start() for m in re.finditer("\n", lower)], [m.start() for m in BLANK_LINES.finditer(lower)]
    taken, found = bytearray(len(words)), []
    for _, similarity, license, first, last in matches:
        if any(taken[first : last + 1]):
            continue
        taken[first : last + 1] = b"\1" * (last + 1 - first)
        line, block = bisect_left(line_ends, starts[first]), bisect_left(block_ends, starts[first])
        if line == bisect_left(line_ends, starts[last]):
            found.append(("line", line, license, -similarity))
        else:
            found.append(("paragraph" if block == bisect_left(block_ends, starts[last]) else "text", block, license, -similarity))
    return found


def find_licenses(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, unit, position, license, similarity) of every passage that matches a template.

    ``unit`` tells whether the passage lies in a line, in a paragraph or in
    several paragraphs (text). ``position`` numbers the document's lines, or
    the blocks between its blank lines, from 0; it is that of the passage's
    start. Null texts match nothing; a document row that repeats matches again.
    """
    key = docs.schema["doc_id"]
    schema = StructType([key]).add("unit", StringType()).add("position", IntegerType()).add("license", StringType()).add("similarity", DoubleType())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prepared, known = [Template(license, text, threshold) for license, text in templates], defaultdict(list)
        for t, template in enumerate(prepared):
            for pair in template.pairs:
                known[pair].append(t)
        types = [pa.string(), pa.int32(), pa.string(), pa.float64()]
        for batch in batches:
            found = [(row, *match) for row, text in enumerate(batch.column(1)) for match in licenses_in(text.as_py() or "", prepared, known)]
            rows, *columns = zip(*found, strict=True) if found else [()] * 5
            ids = batch.column(0).take(pa.array(rows, pa.int32()))
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns, types)], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(scan, schema)
