"""Remove long passages that already occur earlier in the corpus.

The corpus is read as a De Bruijn graph over words: a window of ``window``
words is an edge between its first and its last ``window - 1`` words. Storing
every edge would multiply the corpus, so edges travel in paths. Each window
selects its least short word gram (the anchor); neighbouring windows that
select the same words form one path and are one row. Equal passages give equal
paths, whatever surrounds them.

* Anchors that occur once cannot lie in a repeated window and are dropped.
* Where all paths through an anchor are equal, the path does not branch there
  and stays compact: one comparison settles all its windows.
* Where they differ (a passage begins or ends, or a text varies), the path is
  opened into its single windows.

The earliest source coordinate of each path or window, smallest document id
and then earliest word, is kept; every other place that holds it is removed.
Anchors and path or window hashes must agree together, and both describe the
same words, so that unrelated passages are not confused.

Paths cross the network by anchor, with their coordinates but without their
windows. Those are worked out afterwards, at their source, for the few paths that
branch. Tasks first settle the copies among the texts they hold and send each
path once, so that a passage in a third of all documents does not gather in one
task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.frames import stored, with_fields, without
from marketlake.llm.words import SPACED, Chunk, anchors, mix, signed, window_hashes, word_chunks

GRAM = 4
HELD_WORDS = 1 << 22


def _paths(chunk: Chunk, window: int) -> tuple[np.ndarray, ...] | None:
    """Anchor, path hash, row, first word and window count of each path, and all window hashes."""
    windows, selected, grams = anchors(chunk, window, min(GRAM, window))
    if not len(windows):
        return None
    begins = np.flatnonzero(np.diff(selected, prepend=-1))
    sizes = np.diff(begins, append=len(windows))
    first = windows[begins]
    text = chunk.text_of(first)
    whole = window_hashes(chunk.hashes, first, sizes + (window - 1))
    short = window_hashes(chunk.hashes, windows, window).view(np.int64)
    return grams[selected[begins]], whole, text + chunk.rows.start, first - chunk.first[text], sizes, short


def _path_batch(ids: pa.Array, held: list[tuple[np.ndarray, ...]], window: int) -> pa.RecordBatch:
    """Rows for the paths of some texts; a path that these texts repeat is settled here.

    A settled copy has an anchor of its own.
    """
    anchor, whole, row, start, sizes = map(np.concatenate, zip(*held, strict=True))
    rank = pc.rank(ids, "ascending", tiebreaker="dense").to_numpy()[row]
    order = np.lexsort((start, rank, whole))
    same = np.diff(whole[order].view(np.int64), prepend=~whole[order[:1]].view(np.int64)) == 0
    lead = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
    again = np.zeros(len(order), dtype=bool)
    again[order] = same & ((rank[order] != rank[order][lead]) | (start[order] != start[order][lead]))
    anchor = np.where(again, mix(whole + mix(row.astype(np.uint64) << np.uint64(32) | start.astype(np.uint64))), anchor)
    return pa.RecordBatch.from_arrays(
        [
            signed(anchor),
            signed(whole),
            ids.take(pa.array(row)),
            pa.array(start.astype(np.int32)),
            pa.array((sizes + (window - 1)).astype(np.int32)),
            pa.array(again),
        ],
        names=["anchor", "path", "doc_id", "start", "n_words", "settled"],
    )


def _path_rows(window: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, words = [], 0
            for chunk in word_chunks(batch.column(1), SPACED):
                if (found := _paths(chunk, window)) is not None:
                    held.append(found[:5])
                    words += len(chunk.hashes)
                if held and words >= HELD_WORDS:
                    yield _path_batch(batch.column(0), held, window)
                    held, words = [], 0
            if held:
                yield _path_batch(batch.column(0), held, window)

    return rows


def _opened_rows(window: int):
    """The windows of the paths that begin at the listed words, one row per path."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed = batch.column(2)
            wanted = np.repeat(np.arange(len(listed)), listed.value_lengths()) << 32 | listed.flatten().to_numpy()
            for chunk in word_chunks(batch.column(1), SPACED):
                if (found := _paths(chunk, window)) is None:
                    continue
                anchor, _, row, start, sizes, windows = found
                open_ = np.isin(row << 32 | start, wanted)
                offsets = np.append(0, np.cumsum(sizes[open_])).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [signed(anchor[open_]), batch.column(0).take(pa.array(row[open_])), pa.array(start[open_].astype(np.int32)),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(windows[np.repeat(open_, sizes)]))],
                    names=["anchor", "doc_id", "start", "windows"],
                )

    return rows


def repeated_places(docs: DataFrame, window: int = 20) -> DataFrame:
    """Where windows stand that also start earlier in the corpus.

    One row per document that has any: ``doc_id`` and ``places``, a list of
    first words and word counts.
    """
    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    kind = texts.schema["doc_id"].dataType.simpleString()
    paths = texts.mapInArrow(
        _path_rows(window), f"anchor long, path long, doc_id {kind}, start int, n_words int, settled boolean"
    ).repartition("anchor")
    through = Window.partitionBy("anchor")
    place = F.struct("doc_id", "start")
    repeated = stored(
        paths.withColumn("compact", F.min("path").over(through) == F.max("path").over(through))
        .withColumn("earliest", F.min(place).over(through))
        .withColumn("n", F.count("*").over(through))
        .where("n > 1 OR settled")
        .select("doc_id", "start", "n_words", "settled", "compact", (place == F.col("earliest")).alias("first"))
    )
    # Settled copies are alone at their anchors; all others of a compact path but the first go.
    whole = repeated.where("settled OR compact AND NOT first").select("doc_id", "start", "n_words")
    branching = repeated.where("NOT compact").groupBy("doc_id").agg(F.collect_list("start").alias("starts"))
    opened = texts.join(branching, "doc_id").select("doc_id", "text", "starts").mapInArrow(
        _opened_rows(window), f"anchor long, doc_id {kind}, start int, windows array<long>"
    ).repartition("anchor")
    spans = opened.select("anchor", "doc_id", "start", F.posexplode("windows").alias("step", "span")).select(
        "anchor", "span", F.struct("doc_id", (F.col("start") + F.col("step")).alias("start")).alias("place"))
    single = (
        spans.withColumn("earliest", F.min("place").over(Window.partitionBy("anchor", "span")))
        .where("place != earliest").select("place.doc_id", "place.start", F.lit(window).alias("n_words"))
    )
    return whole.unionByName(single).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n_words")).alias("places"))


_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _without_words(text: bytes, keep: np.ndarray) -> bytes:
    """The text without some of its words and the white space behind them; all else stays as it is."""
    begins = np.array([m.start() for m in _WORD.finditer(text)] + [len(text)])
    edges = np.flatnonzero(np.diff(keep.astype(np.int8), prepend=1, append=1))
    bounds = [0, *begins[edges].tolist(), len(text)]
    return b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True))


def _cut(names: list[str], text_at: int, layout: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, places in zip(batch.column(text_at), batch.column(batch.num_columns - 1), strict=True):
                whole = text.as_buffer().to_pybytes() if text.is_valid else b""
                words = whole.split()
                counts.append(len(words))
                if places.is_valid:
                    pairs = places.values.flatten()
                    edges = np.zeros(len(words) + 1, dtype=np.int64)
                    begins, sizes = (np.asarray(p) for p in pairs)
                    np.add.at(edges, np.minimum(begins, len(words)), 1)
                    np.add.at(edges, np.minimum(begins + sizes, len(words)), -1)
                    keep = np.cumsum(edges[:-1]) == 0
                    words = [words[i] for i in np.flatnonzero(keep)]
                    if layout:
                        whole = _without_words(whole, keep)
                removed.append(counts[-1] - len(words))
                kept.append(whole if layout else b" ".join(words))
            more = [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *more], names=[*names, "n_words", "n_removed", "kept_text"]
            )

    return cut


def remove_repeated_spans(docs: DataFrame, window: int = 20, layout: bool = False) -> DataFrame:
    """Cut every word that lies in a window of ``window`` words seen earlier.

    Words are runs of characters other than ASCII white space. Windows are
    judged on the texts as given, so that the result does not depend on the
    order of removal. All columns stay, and these are added (columns of the
    same names are replaced): ``n_words``, ``n_removed`` and ``kept_text``, the
    kept words joined by one space. With ``layout`` it is the text itself without
    the removed words, so that lines and indents stay. Long texts are judged whole.

    Null and empty texts have no words. Texts shorter than the window stay
    whole, and so do rows without a ``doc_id``, which take no part in the
    comparison. Rows that repeat a ``doc_id`` count as one document: exact
    copies of a row are treated alike, and neither is removed for the other.
    """
    docs = without(docs, "n_words", "n_removed", "kept_text")
    names = docs.columns
    plain = docs.toDF(*(f"c{i}" for i in range(len(names))))  # any names are fine in the join
    own = f"c{names.index('doc_id')}"
    joined = plain.join(repeated_places(docs, window).withColumnRenamed("doc_id", own), own, "left").select(*plain.columns, "places")
    schema = with_fields(docs.schema, n_words="long", n_removed="long", kept_text="string")
    return joined.mapInArrow(_cut(names, names.index("text"), layout), schema)
