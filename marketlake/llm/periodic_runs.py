"""Find passages that repeat the same words over and over.

A run is a stretch of words in which words a fixed distance (its period) apart
are equal, and which cannot be extended. Each text gets a dictionary of its
basic factors, the sequences of 16, 32, 64, ... words:

* A factor's name is a 64-bit hash; the name of a factor comes from the names
  of its halves, and only factors whose halves both occur again are named.
* Where the next occurrence of a factor overlaps or touches it, their distance
  is the least period of the words that both cover.
* Neighbouring factors with the same distance form one run. They reach exactly
  as far as the run does, so each run is found once, with its whole length.

A factor of k words serves the periods above k / 2 up to k, the shortest one
all smaller periods too. All texts of a chunk are searched at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketlake.llm.frames import map_batches, with_fields, without
from marketlake.llm.words import Chunk, mix, window_hashes, word_chunks

_PAIR = np.uint64(0x9E3779B97F4A7C15)


def chunk_runs(chunk: Chunk, least_words: int, least_periods: int) -> np.ndarray:
    """The runs of a chunk as rows of first word, length and period, by first word and period."""
    size, done = 1 << ((2 * least_words // 3).bit_length() - 1), 0
    at = chunk.windows(size)
    text = chunk.text_of(at)
    # The text is part of the name, so that no factor recurs in another text.
    names = mix(window_hashes(chunk.hashes, at, size) + mix(text.astype(np.uint64)))
    found = [np.empty((0, 3), dtype=np.int64)]
    while len(at):
        order = np.argsort(names, kind="stable")
        again = np.flatnonzero(names[order[1:]] == names[order[:-1]])
        this, following = order[again], order[again + 1]
        distance = at[following] - at[this]
        near = (distance > done) & (distance <= size)
        place = np.argsort(this[near])
        first, period = at[this[near][place]], distance[near][place]
        begins = np.flatnonzero((np.diff(first, prepend=-2) != 1) | (np.diff(period, prepend=-1) != 0))
        steps = np.diff(begins, append=len(first))
        runs = np.stack([first[begins], steps - 1 + size + period[begins], period[begins]], axis=1)
        found.append(runs[runs[:, 1] >= np.maximum(least_words, least_periods * runs[:, 2])])
        # Factors of twice the length: both halves occur more than once in the text.
        left = np.union1d(this, following)
        half = np.minimum(np.searchsorted(at[left], at[left] + size), len(left) - 1) if len(left) else left
        whole = (at[left[half]] == at[left] + size) & (text[left[half]] == text[left])
        left, half = left[whole], left[half[whole]]
        at, text, names = at[left], text[left], mix(names[left] * _PAIR + names[half])
        size, done = 2 * size, size
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words but those that a run repeats, joined by one space."""
    if len(runs):
        edges = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
    return b" ".join(words)


def _with_runs(text_at: int, least_words: int, least_periods: int):
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_at)
            counts, sizes, runs, collapsed = [], [], [], []
            for chunk in word_chunks(texts):
                own = chunk_runs(chunk, least_words, least_periods)
                edges = np.searchsorted(own[:, 0], chunk.first)
                own[:, 0] -= chunk.first[chunk.text_of(own[:, 0])]
                counts.append(chunk.counts)
                sizes.append(np.diff(edges))
                runs.append(own)
                for i, row in enumerate(chunk.rows):
                    words = texts[row].as_buffer().to_pybytes().split() if texts[row].is_valid else []
                    collapsed.append(_collapsed(words, own[edges[i] : edges[i + 1]]))
            if not counts:
                continue
            start, length, period = np.concatenate(runs).T
            offsets = np.append(0, np.cumsum(np.concatenate(sizes))).astype(np.int32)
            fields = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in (start, length, period)], fields=list(kind.value_type))
            more = [pa.array(np.concatenate(counts), pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), fields),
                    pa.array(collapsed, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *more], names=[*batch.schema.names, "n_words", "runs", "collapsed_text"])

    return rows


def find_periodic_runs(docs: DataFrame, least_words: int = 24, least_periods: int = 3) -> DataFrame:
    """Find the runs of each text and collapse them to their first period.

    Words are runs of characters other than ASCII white space. A run has at
    least ``least_words`` words and ``least_periods`` (three or more) periods.
    All columns stay, and these are added (columns of the same names are
    replaced): ``n_words``; ``runs``, a list of ``start`` (word number from 0),
    ``length`` and ``period``, by start and period; and ``collapsed_text``, the
    words that no run contains after its first period, joined by one space.

    Null and empty texts have no words and no runs. Texts of any length are
    searched whole. Each row is treated by itself, repeated rows alike.
    """
    if least_periods < 3 or least_words < 3:
        raise ValueError("a run needs three periods and three words at least")
    docs = without(docs, "n_words", "runs", "collapsed_text")
    schema = with_fields(docs.schema, n_words="long", runs="array<struct<start: long, length: long, period: long>>", collapsed_text="string")
    return map_batches(docs, _with_runs(docs.columns.index("text"), least_words, least_periods), schema)
