"""Mine hard negatives: rows close to an anchor, but of another label.

Vectors become integers, and all scores are exact integer inner products,
worked out by the method of the Four Russians. Dimensions are taken in groups of
eight. An anchor gets a table of the sums of all 256 subsets of each group. A
candidate is cut into its binary digits: the digits of one place in one group
make up one byte. That byte looks up the digits' share of the score, and the
shares of all places are shifted and added.

The work is a grid. Each cell compares a group of anchors with a block of
candidates and keeps the few best of each anchor, so that no pair of rows is
ever stored. Cells have a bounded size whatever the size of the table; a lost
executor costs the cells it was at.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.frames import stored

CELL_ANCHORS = 256
CELL_VECTORS = 1 << 16
PACK = 1 << 13
_STRIP = 64  # anchors whose tables stay in a processor's cache

#: Components from here on take no part: their scores might not fit into 64 bits.
TOO_LARGE = 1 << 18


def _integers(vectors: pa.Array, scale: int) -> np.ndarray:
    """Vectors as rows of whole numbers, padded with zeros to a multiple of eight."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), -(-int(sizes.max(initial=1)) // 8) * 8), dtype=np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    return out


def digit_bytes(values: np.ndarray) -> np.ndarray:
    """Two's complement digits of rows of integers: place, group of eight columns, row.

    The last place is that of the sign.
    """
    places = int(max(values.max(initial=0), ~values.min(initial=0))).bit_length() + 1
    groups = values.reshape(len(values), -1, 8)
    return np.stack([np.packbits((groups >> k) & 1 == 1, axis=2, bitorder="little")[:, :, 0].T for k in range(places)])


def subset_sums(values: np.ndarray) -> np.ndarray:
    """The sums of all subsets of each eight columns: group, subset, row."""
    groups = values.reshape(len(values), -1, 8).transpose(1, 2, 0)
    sums = np.zeros((groups.shape[0], 256, len(values)), dtype=np.int64)
    for bit in range(8):
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + groups[:, bit, None]
    return sums


def inner_products(digits: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Scores of all candidates (rows) with all anchors (columns)."""
    total = np.zeros((digits.shape[2], sums.shape[2]), dtype=np.int64)
    for k in range(len(digits) - 1, -1, -1):
        total <<= 1
        for table, subset in zip(sums, digits[k], strict=False):
            share = table[subset]
            if k == len(digits) - 1:
                total -= share
            else:
                total += share
    return total


def _pack(scale: int):
    """Vectors of a task as rows of up to PACK candidates, digits in one binary value."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, PACK):
                ids, labels, vectors = batch.slice(at, PACK).columns
                digits = digit_bytes(_integers(vectors, scale))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([len(ids)], pa.int64()), pa.array([ids.to_pylist()], pa.list_(pa.int64())),
                     pa.array([labels.to_pylist()], pa.list_(pa.string())), pa.array([digits.shape[1]], pa.int32()), pa.array([digits.tobytes()])],
                    names=["n", "ids", "labels", "groups", "digits"],
                )

    return rows


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, best first, ties by smaller id."""
    near = np.arange(len(scores))
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return near[np.lexsort((ids[near], -scores[near]))][:k]


#: For an anchor's position in the group, candidate ids, which of them have its label, and scores: keys and chosen places.
Choice = Callable[[int, np.ndarray, np.ndarray, np.ndarray], Iterator[tuple[tuple, np.ndarray]]]


def _cell(scale: int, k: int, choice: Callable[[pa.Table], Choice], names: list[str]):
    """Compare the anchors and the candidates of one cell; keep what ``choice`` picks."""

    def rows(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        out: dict[tuple, list[tuple[np.ndarray, np.ndarray]]] = {}
        labels = pa.concat_arrays([anchors["label"].combine_chunks(), *(x.values for x in candidates["labels"])])
        codes = labels.dictionary_encode().indices.to_numpy()
        own_labels, codes = np.split(codes, [len(anchors)])
        own_ids = anchors["vec_id"].to_pylist()
        values = _integers(anchors["embedding"].combine_chunks(), scale) if len(own_ids) else np.zeros((0, 8), dtype=np.int64)
        pick = choice(anchors)
        blocks = []
        for ids, groups, digits in zip(*(candidates[c] for c in ("ids", "groups", "digits")), strict=True):
            ids = ids.values.to_numpy()
            raw = np.frombuffer(digits.as_buffer(), dtype=np.uint8)
            blocks.append((ids, codes[: len(ids)], raw.reshape(-1, groups.as_py(), len(ids))))
            codes = codes[len(ids) :]
        for at in range(0, len(own_ids), _STRIP):
            sums = subset_sums(values[at : at + _STRIP])
            for ids, labels, digits in blocks:
                scores = np.ascontiguousarray(inner_products(digits, sums).T)
                for i, own in enumerate(scores, start=at):
                    for key, chosen in pick(i, ids, labels == own_labels[i], own):
                        out.setdefault((own_ids[i], *key), []).append((ids[chosen], own[chosen]))
        found = []
        for key, parts in out.items():
            ids, scores = (np.concatenate(p) for p in zip(*parts, strict=True))
            found += [(*key, int(ids[j]), int(scores[j])) for j in _best(ids, scores, k)]
        columns = zip(*found, strict=True) if found else [[]] * len(names)
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(names, columns, strict=True)})

    return rows


def _closest(k: int):
    """The k best of an anchor's own label, itself left out."""

    def choice(anchors: pa.Table) -> Choice:
        own = anchors["vec_id"].to_pylist()

        def pick(i, ids, same, scores):
            places = np.flatnonzero(same & (ids != own[i]))
            yield (), places[_best(ids[places], scores[places], k)]

        return pick

    return choice


def _between(k: int, low: int, high: int):
    """For each positive, the k best of other labels with scores in its band."""

    def choice(anchors: pa.Table) -> Choice:
        positives = anchors["positives"].to_pylist()

        def pick(i, ids, same, scores):
            others = np.flatnonzero(~same)
            theirs = scores[others]
            for p in positives[i]:
                least, most = -(-low * p["score"] // 100), high * p["score"] // 100
                places = others[(theirs >= least) & (theirs <= most)]
                if len(places):
                    yield (p["id"], p["score"]), places[_best(ids[places], scores[places], k)]

        return pick

    return choice


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the closest rows of other labels.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``, and ``is_anchor`` is
    a condition on them. A component x counts as floor(scale * x), and a row's
    score is its inner product with the anchor. Positives are the ``positives``
    best other rows of the anchor's label. Their negatives are the ``negatives``
    best rows of other labels with a score from ``low`` to ``high`` percent of
    the positive's score: closer rows may be positives with a wrong label. Gives
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Higher scores come first, ties go by smaller ``vec_id``. Rows without an id,
    a label or a vector take no part, nor do vectors with a component that is
    null, not finite, or 2**18 or more in size. Short vectors count as padded
    with zeros. Of rows that repeat a ``vec_id``, the one with the least label
    and vector counts. Other columns are not used.
    """
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) >= TOO_LARGE))
    rows = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").where(~odd)
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.struct("label", "embedding").alias("row"))
    rows = stored(rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.label", "row.embedding"))
    labelled = F.col("label").cast("string").alias("label")
    packs = rows.select("vec_id", labelled, "embedding").mapInArrow(
        _pack(scale), "n long, ids array<long>, labels array<string>, groups int, digits binary")
    anchors = rows.where(is_anchor).select("vec_id", labelled, "embedding")
    n_blocks = -(-rows.count() // CELL_VECTORS) or 1
    n_groups = -(-anchors.count() // CELL_ANCHORS) or 1
    packs = stored(packs.withColumn("block", F.pmod(F.xxhash64("ids"), F.lit(n_blocks))))
    anchors = anchors.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(n_groups)))

    def compare(anchors: DataFrame, k: int, choice: Callable, names: list[str]) -> DataFrame:
        every_part = packs.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_groups - 1).cast("long"))))
        every_block = anchors.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))))
        cells = every_block.groupBy("part", "block").cogroup(every_part.groupBy("part", "block"))
        found = cells.applyInArrow(_cell(scale, k, choice, names), ", ".join(f"{n} long" for n in names))
        best = Window.partitionBy(*names[:-2]).orderBy(F.desc(names[-1]), names[-2])
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    close = compare(anchors, positives, _closest(positives), ["vec_id", "id", "score"])
    close = close.groupBy("vec_id").agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    found = compare(anchors.join(stored(close), "vec_id"), negatives, _between(negatives, low, high),
                    ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
