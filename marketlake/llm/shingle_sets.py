"""Sets of word shingles of whole texts, and signatures that similar sets share.

The signatures follow the PartEnum scheme for Jaccard similarity. Sets are put
into size bands such that similar sets lie in the same or in neighbouring
bands. Two similar sets of a band differ in at most k elements. The domain of
hashed shingles is cut into more than k ranges, so that some ranges hold the
same elements of both sets; the hash of a set's elements in one range is a
signature. Unrelated sets agree in ranges where both have nothing, so that
empty ranges give no signature. To make up for them there are a few spare
ranges. Should a set have more empty ranges than that, its shingles are hashed
anew and cut again, and those signatures are added.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np

from marketlake.llm.words import Chunk, mix, window_hashes


def shingle_sets(chunk: Chunk, n: int) -> Iterator[np.ndarray]:
    """The distinct hashed shingles of each text of a chunk, in order.

    A text of fewer than n words has its whole sequence as one shingle, one
    without words has none.
    """
    counts = chunk.counts
    hashes = window_hashes(chunk.hashes, np.arange(max(0, len(chunk.hashes) - n + 1)), n)
    short = np.flatnonzero((counts > 0) & (counts < n))
    whole = dict(zip(short.tolist(), window_hashes(chunk.hashes, chunk.first[short], counts[short]), strict=True))
    for i, (at, count) in enumerate(zip(chunk.first[:-1].tolist(), counts.tolist(), strict=True)):
        if count >= n:
            own = np.sort(hashes[at : at + count - n + 1])
            yield own[np.concatenate(([True], own[1:] != own[:-1]))]
        else:
            yield np.array([whole[i]] if count else [], dtype=np.uint64)


ATTEMPTS = 8
#: The cuts of one set: some attempts in each of two neighbouring bands.
CUTS = 2 * ATTEMPTS


class SizeBands:
    """Size bands and numbers of ranges for a similarity of ``percent`` in 100.

    A band spans sizes up to 1 / similarity**2 times its least. Its signatures
    are also given by the sets just above it that can be similar to one in it.
    """

    def __init__(self, percent: int):
        self.percent = percent
        self.lows = [1]

    def _band(self, size: int) -> int:
        while self.lows[-1] <= size:
            self.lows.append(self.lows[-1] * 10_000 // self.percent**2 + 1)
        return int(np.searchsorted(self.lows, size, side="right")) - 1

    @cache
    def _ranges(self, band: int) -> tuple[int, int]:
        """Number of ranges of a band and how many of them are spare.

        The spare ones outnumber the empty ranges of nearly all sets. Small sets
        get so many ranges that most elements have one to themselves.
        """
        top = self.lows[band + 1] - 1
        over = top * 100 // self.percent
        differences = (100 - self.percent) * (top + over) // (100 + self.percent)
        if not differences:
            return 0, 0
        spare = 0
        while True:
            ranges = differences + 1 + spare
            empty = ranges * math.exp(-self.lows[band] / ranges)
            needed = math.ceil(empty + 3 * math.sqrt(empty) + 1)
            if spare >= needed or ranges > 16 * self.lows[band]:
                return ranges, spare
            spare = needed

    def signatures(self, elements: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Signatures of a set, at least one of which each similar set has too.

        With each signature comes its slack, ``spare * CUTS + cut``: of the
        signatures of one cut, any similar set shares more than ``spare``.
        Equal sets have all signatures in common; sets so small that only equal
        ones are similar may have none.
        """
        out = [(np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int32))]
        if size := len(elements):
            band = self._band(size)
            out += self._signed(elements, band)
            if band and size * self.percent <= 100 * (self.lows[band] - 1):
                out += self._signed(elements, band - 1)
        signatures, slack = zip(*out, strict=True)
        return np.concatenate(signatures), np.concatenate(slack)

    def _signed(self, elements: np.ndarray, band: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        ranges, spare = self._ranges(band)
        numbers = np.arange(ranges, dtype=np.uint64)
        for attempt in range(ATTEMPTS if ranges else 0):
            edges = np.append(np.searchsorted(elements, numbers * np.uint64((1 << 64) // ranges)), len(elements))
            sums = np.append(np.uint64(0), np.cumsum(mix(elements), dtype=np.uint64))
            filled = np.diff(edges) > 0
            left = spare - int(ranges - filled.sum())
            if attempt == ATTEMPTS - 1 and left < 0:
                filled[:] = True
            parts = sums[edges[1:]] - sums[edges[:-1]]
            signatures = mix(parts + mix(numbers + np.uint64((band + 1) << 40 | attempt << 32)))[filled]
            yield signatures, np.full(len(signatures), max(0, left) * CUTS + band % 2 * ATTEMPTS + attempt, dtype=np.int32)
            if left >= 0:
                break
            elements = np.sort(mix(elements))
