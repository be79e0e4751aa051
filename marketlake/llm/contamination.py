"""Find benchmark passages in a corpus by winnowed fingerprints.

Every window of ``window`` words, in benchmark items and documents alike, is
represented by the least hash among its short word grams. Equal windows choose
equal grams, so a shared span of at least ``window`` words always shares a
fingerprint. Hits are then extended: each window behind a shared fingerprint
is compared by a hash of all its words.

The fingerprints of the benchmark are folded into a bit table of fixed size
that every task holds. It only spares documents without any candidate the
join; the join decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.words import ALPHANUMERIC, Chunk, anchors, mix, signed, window_hashes, word_chunks

GRAM = 5
TABLE_BITS = 24


def _fingerprints(chunk: Chunk, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The first word and the fingerprint of each window of a length."""
    starts, selected, grams = anchors(chunk, length, min(GRAM, length))
    return starts, grams[selected]


def _item_rows(window: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in word_chunks(batch.column(1), ALPHANUMERIC, lower=True):
                lengths = np.minimum(chunk.counts, window)
                for length in np.unique(lengths[lengths > 0]):
                    starts, prints = _fingerprints(chunk, int(length))
                    items = chunk.text_of(starts)
                    own = lengths[items] == length
                    hashes = window_hashes(chunk.hashes, starts, int(length))
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).take(pa.array(items[own] + chunk.rows.start)),
                            pa.array(np.full(own.sum(), length, dtype=np.int32)),
                            signed(prints[own]),
                            signed(hashes[own]),
                        ],
                        names=["item_id", "length", "fingerprint", "window"],
                    )

    return rows


def _document_rows(lengths: list[int], table: bytes):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(np.frombuffer(table, dtype=np.uint8), bitorder="little").view(bool)
        low = np.uint64(len(bits) - 1)
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            for chunk in word_chunks(batch.column(1), ALPHANUMERIC, lower=True):
                # A row for each text, with a window that no item has, then one for each candidate window.
                own = np.arange(len(chunk.rows))
                spread = mix((own + number).astype(np.uint64))
                found = [(own, np.zeros_like(own), np.zeros_like(own), spread, spread)]
                for length in lengths:
                    starts, prints = _fingerprints(chunk, length)
                    near = bits[(prints & low).astype(np.int64)]
                    starts, prints = starts[near], prints[near]
                    text = chunk.text_of(starts)
                    found.append((text, starts - chunk.first[text], np.full_like(text, length), prints, window_hashes(chunk.hashes, starts, length)))
                text, start, size, prints, windows = map(np.concatenate, zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(text + number),
                        batch.column(0).take(pa.array(text + chunk.rows.start)),
                        pa.array(chunk.counts[text]),
                        pa.array(start.astype(np.int32)),
                        pa.array(size.astype(np.int32)),
                        signed(prints),
                        signed(windows),
                    ],
                    names=["row", "doc_id", "n_words", "start", "length", "fingerprint", "window"],
                )
                number += len(own)

    return rows


def _bit_table(items: DataFrame) -> tuple[list[int], bytes]:
    """The window lengths in use, at most ``window``, and the table of fingerprints.

    The table has 2 ** TABLE_BITS bits however large the benchmark is.
    """
    lengths = [r.length for r in items.select("length").distinct().collect()]
    slot = F.col("fingerprint").bitwiseAND((1 << TABLE_BITS) - 1)
    words = items.groupBy(F.shiftright(slot, 5).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(fingerprint & 31 AS INT))")).alias("bits")
    )
    table = np.zeros(1 << (TABLE_BITS - 5), dtype=np.uint32)
    for r in words.toLocalIterator():
        table[r.word] = r.bits
    return sorted(lengths), table.tobytes()


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = 13, one_in: int = 20) -> DataFrame:
    """Count for each document the words that lie in benchmark passages.

    Words are runs of ASCII letters and digits and of all other characters
    outside ASCII; A-Z count as a-z. An item of fewer than ``window`` words is
    one passage as a whole. Gives ``doc_id``, ``n_words``, ``n_hit`` (words
    inside any passage), ``items`` (the ids found, as sorted text) and
    ``contaminated``: at least one word in ``one_in`` is hit.

    Null and empty texts have no words and are clean; null and empty items
    are found nowhere. Every input row has its own result row, repeated rows
    and rows without an id too. Items that repeat an id count once.
    """
    kind = benchmark.schema["item_id"].dataType.simpleString()
    items = benchmark.select("item_id", "text").mapInArrow(
        _item_rows(window), f"item_id {kind}, length int, fingerprint long, window long"
    ).withColumn("passage", F.lit(True))
    lengths, table = _bit_table(items)
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text").mapInArrow(
        _document_rows(lengths, table),
        f"row long, doc_id {kind}, n_words long, start int, length int, fingerprint long, window long",
    )
    found = (
        rows.join(items.distinct(), ["length", "fingerprint", "window"], "left")
        .withColumn("found", F.expr("IF(passage, struct(start, start + length AS end), NULL)"))
        .groupBy("row", "doc_id", "n_words")
        .agg(
            F.array_sort(F.collect_set("found")).alias("spans"),
            F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
        )
    )
    covered = F.expr(
        "aggregate(spans, struct(0 AS end, 0L AS n), (a, s) -> struct(greatest(a.end, s.end) AS end,"
        " a.n + greatest(0, s.end - greatest(a.end, s.start)) AS n), a -> a.n)"
    )
    return found.withColumn("n_hit", covered).select(
        "doc_id", "n_words", "n_hit", "items",
        ((F.col("n_hit") > 0) & (one_in * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13, one_in: int = 20) -> DataFrame:
    """The documents that are not contaminated by the benchmark, unchanged.

    Rows without a ``doc_id`` stay. Where rows repeat a ``doc_id``, all of them
    go if one is contaminated.
    """
    found = contamination_report(docs, benchmark, window, one_in).where("contaminated").select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti")
