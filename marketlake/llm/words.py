"""Words and word windows of whole text columns, as numpy arrays.

A text column is cut into chunks of whole texts. Each chunk is one byte
buffer in which the words of all texts are found and hashed at once, so that
no Python code runs per word. Hashes have 64 bits and are the same in every
process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_BASE = 0xD6E8FEB86659FD93
_powers: list[tuple[np.ndarray, np.ndarray]] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all others."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: The low bytes of a 64-bit value that belong to a word, by their number.
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def _word_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the words that lie between the given bytes.

    Each eight bytes of a word are scrambled together with their place in it,
    and their sum is scrambled with the word's length.
    """
    sizes = ends - starts
    blocks = (sizes + 7) // 8
    edges = np.concatenate(([0], np.cumsum(blocks)))
    place = np.arange(edges[-1]) - np.repeat(edges[:-1], blocks)
    padded = np.concatenate((raw, np.zeros(8, dtype=np.uint8)))
    eights = np.ndarray(len(raw) + 1, dtype="<u8", buffer=padded, strides=(1,))
    values = eights[np.repeat(starts, blocks) + 8 * place] & _LOW_BYTES[np.minimum(np.repeat(sizes, blocks) - 8 * place, 8)]
    values = mix(values ^ mix((place + 1).astype(np.uint64)))
    sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(values, dtype=np.uint64)))
    return mix(sums[edges[1:]] - sums[edges[:-1]] + mix(sizes.astype(np.uint64)))


def byte_class(separators: bytes) -> np.ndarray:
    """Table of 256 flags: which bytes belong to words, all but the separators."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


#: Words are runs of anything but space, tab, line feeds, form feed and carriage return.
SPACED = byte_class(b" \t\n\v\f\r")
#: Words are runs of ASCII letters and digits and of all characters outside ASCII.
ALPHANUMERIC = byte_class(bytes(b for b in range(128) if not chr(b).isalnum()))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _powers_of(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base modulo 2**64, and of its inverse."""
    if not _powers or len(_powers[0][0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        both = []
        for b in (_BASE, pow(_BASE, -1, 1 << 64)):
            p = np.full(size, b, dtype=np.uint64)
            p[0] = 1
            both.append(np.cumprod(p, dtype=np.uint64))
        if size > 8 * CHUNK_BYTES:  # one huge text must not hold memory for good
            return both[0], both[1]
        _powers[:] = [(both[0], both[1])]
    return _powers[0]


@dataclass
class Chunk:
    """The words of some whole texts.

    ``first[i]`` is the index of the first word of text i, ``first[-1]`` the
    number of words; ``hashes`` has one value per word. ``rows`` is the range
    of the texts in the column.
    """

    rows: range
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, n: int) -> np.ndarray:
        """Indexes of the words at which n consecutive words of one text start."""
        if len(self.hashes) < n:
            return np.empty(0, dtype=np.int64)
        inside = np.zeros(len(self.hashes) + 1, dtype=np.int32)
        long = self.counts >= n
        np.add.at(inside, self.first[:-1][long], 1)
        np.add.at(inside, self.first[1:][long] - (n - 1), -1)
        return np.flatnonzero(np.cumsum(inside[:-1]) > 0)

    def text_of(self, words: np.ndarray) -> np.ndarray:
        """The text, counted from the start of the chunk, of each word index."""
        return np.searchsorted(self.first, words, side="right") - 1


def text_chunks(column: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES) -> Iterator[tuple[range, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts of about ``limit`` bytes.

    Gives the rows, their bytes and the offsets of each text in them. A longer
    text is a chunk of its own. Null counts as an empty text.
    """
    for part in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        part = part.cast(pa.large_string()).fill_null("")
        if not len(part):
            continue
        _, offsets, data = part.buffers()
        ends = np.frombuffer(offsets, dtype=np.int64)[part.offset : part.offset + len(part) + 1]
        raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
        at = 0
        while at < len(part):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, side="right")) - 1)
            yield range(at, to), raw[ends[at] : ends[to]], ends[at : to + 1] - ends[at]
            at = to


def word_chunks(column: pa.Array, words: np.ndarray = SPACED, lower: bool = False) -> Iterator[Chunk]:
    """Find and hash the words of a text column, chunk by chunk.

    ``words`` tells which bytes belong to words; with ``lower`` the letters
    A to Z count as a to z.
    """
    for rows, raw, offsets in text_chunks(column):
        if lower:
            raw = _LOWER[raw]
        n = len(raw)
        inside = words[raw]
        edges = offsets[1:-1]
        edges = edges[(edges > 0) & (edges < n)]
        before = np.zeros(n, dtype=bool)
        before[1:] = inside[:-1]
        before[edges] = False
        starts = np.flatnonzero(inside & ~before)
        after = np.zeros(n, dtype=bool)
        after[:-1] = inside[1:]
        after[edges - 1] = False
        ends = np.flatnonzero(inside & ~after) + 1
        yield Chunk(rows, np.searchsorted(starts, offsets), _word_hashes(raw, starts, ends))


def window_hashes(hashes: np.ndarray, starts: np.ndarray, n: int | np.ndarray) -> np.ndarray:
    """Hash the sequences of n words that begin at the given word indexes."""
    power, inverse = _powers_of(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * power[: len(hashes)], out=sums[1:])
    return mix((sums[starts + n] - sums[starts]) * inverse[starts])


def sliding_minimum(values: np.ndarray, n: int) -> np.ndarray:
    """The least of n neighbours from each position on, as far as n are left."""
    done = 1
    while done < n:
        step = min(done, n - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def anchors(chunk: Chunk, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Winnow the windows of a chunk: each selects its least ``gram``-word hash.

    Equal windows select the same words at the same place, wherever they
    stand. Gives the windows' first words, the words they select and the
    hashes of all grams.
    """
    windows = chunk.windows(window)
    if not len(windows):
        return windows, windows, np.empty(0, dtype=np.uint64)
    grams = window_hashes(chunk.hashes, np.arange(len(chunk.hashes) - gram + 1), gram)
    low = np.uint64((1 << len(grams).bit_length()) - 1)
    ranked = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    least = sliding_minimum(ranked, window - gram + 1)
    return windows, (least[windows] & low).astype(np.int64), grams


def signed(values: np.ndarray) -> pa.Array:
    """64-bit hashes as the signed integers that Spark stores."""
    return pa.array(values.view(np.int64))
