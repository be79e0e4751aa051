"""Find licence notices in texts by comparing them with templates.

Texts and templates are normalised to lower-case words. Every line and every
paragraph of a text is compared with the templates by the Dice coefficient
over word bigrams. A template whose number of bigrams is too far from the
passage's cannot reach the threshold and is not compared. As notices also stand
amid other words, a window of each template's length slides over the whole
text, wherever enough bigrams of the template are near.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marketlake.llm.frames import map_batches, with_fields, without
from marketlake.llm.words import ALPHANUMERIC, window_hashes, word_chunks

#: Notices by which works state their licence: a name and its usual wording.
#: All BSD licences begin alike; the clause on names, found besides, tells the one with three clauses.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]


def _bigrams(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each chunk its first row, the words before it, and of all bigrams the hash, the row and the first word."""
    before = 0
    for chunk in word_chunks(column, ALPHANUMERIC, lower=True):
        starts = chunk.windows(2)
        yield chunk.rows.start, before, window_hashes(chunk.hashes, starts, 2), chunk.text_of(starts), starts
        before += len(chunk.hashes)


def _window_starts(hits: np.ndarray, row: np.ndarray, edges: np.ndarray, size: int, fewest: float) -> np.ndarray:
    """Where windows of ``size`` bigrams start that hold enough of the hits; near the end of a text they end with it."""
    first, end = edges[row[hits]], edges[row[hits] + 1]
    starts = np.unique(np.maximum(first, np.minimum(hits, end - size)))
    ends = np.minimum(starts + size, edges[row[starts] + 1])
    return starts[np.searchsorted(hits, ends) - np.searchsorted(hits, starts) >= fewest - 1e-9]


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """Add ``licenses``, the sorted names found, and ``license_score``, the best match.

    A template is found where a line, a paragraph or any run of as many words
    as it has itself has a Dice coefficient of at least ``least`` with it. Of
    several templates that fit the same words the best counts, and the first
    in the list among equals. Texts without a notice, null and empty texts have
    an empty list and score 0. Texts of any length are searched whole, and repeated rows are treated alike. All columns stay; columns of these names are
    replaced.
    """
    docs = without(docs, "licenses", "license_score")
    at = docs.columns.index("text")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = [b for _, text in templates for _, _, b, _, _ in _bigrams(pa.array([text]))]
        wanted = [set(b.tolist()) for b in passages]
        known = np.zeros(1 << 20, dtype=bool)
        known[[b & 0xFFFFF for own in wanted for b in own]] = True
        # Dice at least t needs sizes within a factor of t / (2 - t), and a least number of known bigrams.
        factor = least / (2 - least)
        fewest = least / 2 * (1 + factor) * min(map(len, wanted))
        for batch in batches:
            found: list[tuple[float, int, int, int, int]] = []
            text = batch.column(at).cast(pa.large_string()).fill_null("")
            for parts in (pc.split_pattern_regex(text, r"\r\n?|\n"), pc.split_pattern_regex(text, r"(\r\n?|\n)[ \t]*(\r\n?|\n)")):
                owner = pc.list_parent_indices(parts).to_numpy()
                for first, before, bigrams, row, word in _bigrams(parts.flatten()):
                    hits = np.bincount(row[known[(bigrams & np.uint64(0xFFFFF)).astype(np.int64)]])
                    edges = np.searchsorted(row, np.arange(len(hits) + 1))
                    for i in np.flatnonzero(hits >= fewest - 1e-9):
                        own = set(bigrams[edges[i] : edges[i + 1]].tolist())
                        fits = [(2 * len(own & t) / (len(own) + len(t)), -k) for k, t in enumerate(wanted) if factor <= len(own) / len(t) <= 1 / factor]
                        best, k = max(fits, default=(0.0, 0))
                        if best >= least:
                            found.append((-best, -k, before + word[edges[i]], before + word[edges[i + 1] - 1] + 2, owner[first + i]))
            for first, before, bigrams, row, word in _bigrams(text):
                near = np.flatnonzero(known[(bigrams & np.uint64(0xFFFFF)).astype(np.int64)])
                edges = np.searchsorted(row, np.arange(row[-1] + 2 if len(row) else 1))
                for k, (passage, t) in enumerate(zip(passages, wanted, strict=True)):
                    hits = near[np.isin(bigrams[near], passage)]
                    for i in _window_starts(hits, row, edges, len(passage), factor * len(t)):
                        end = min(i + len(passage), edges[row[i] + 1])
                        own = set(bigrams[i:end].tolist())
                        score = 2 * len(own & t) / (len(own) + len(t))
                        if score >= least:
                            found.append((-score, k, before + word[i], before + word[end - 1] + 2, first + row[i]))
            names: list[set[str]] = [set() for _ in range(len(batch))]
            scores = np.zeros(len(batch))
            taken = np.zeros(max((end for *_, end, _ in found), default=0), dtype=bool)
            for score, k, start, end, doc in sorted(found):
                if 2 * np.count_nonzero(taken[start:end]) <= end - start:
                    taken[start:end] = True
                    names[doc].add(templates[k][0])
                    scores[doc] = max(scores[doc], -score)
            columns = [*batch.columns, pa.array([sorted(n) for n in names], pa.list_(pa.string())), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "licenses", "license_score"])

    return map_batches(docs, scan, with_fields(docs.schema, licenses="array<string>", license_score="double"))
