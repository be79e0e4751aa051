"""Find the documents that match keyword queries best, exactly.

Documents are scored by BM25 with statistics of the whole corpus. Queries are
whole texts, so nearly every document shares some word with each of them. What
keeps the work down are bounds (block-max WAND):

* Each task puts its documents into blocks of similar ones, and notes for each
  frequent term the most that it adds to any score in the block.
* An inverted index adds up the scores of the other terms.
* A block whose greatest possible score for a search is below the k-th best
  found so far is passed over; the documents of the others are scored.

All of this runs for many searches at once in single precision. Documents that
can be among the k best, rounding errors allowed for, are then scored in double
precision. As all tasks score alike, with statistics of the whole corpus,
merging their k best gives the k best of the corpus.

Queries that ask for the same terms are one search. Searches go to the tasks in
groups of bounded size, one group after the other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.frames import stored
from marketlake.llm.words import ALPHANUMERIC, signed, word_chunks

K1, B = 1.2, 0.75
#: Terms with bounds for each block; documents and searches that are scored at once; documents of a block.
FREQUENT, DOCUMENTS, SEARCHES, BLOCK = 512, 4096, 512, 64
#: Scores of other terms that are added at once, terms of a group of searches, documents of a task on a large corpus.
ADDED, QUERY_TERMS, TASK_DOCUMENTS = 1 << 20, 1 << 22, 1 << 17
STATISTICS = "term long, n long, words long, docs long"


def _distinct(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each term of each text once, by term and text, with its count."""
    order = np.lexsort((text, words))
    words, text = words[order], text[order]
    head = np.flatnonzero(np.append(True, (words[1:] != words[:-1]) | (text[1:] != text[:-1]))[: len(words)])
    return words[head], text[head], np.diff(np.append(head, len(words)))


def _statistic_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        held, words, docs = [], 0, 0
        for chunk in word_chunks(batch.column(0), ALPHANUMERIC, lower=True):
            terms, _, _ = _distinct(chunk.hashes, np.repeat(np.arange(len(chunk.rows)), chunk.counts))
            held.append(terms)
            words += len(chunk.hashes)
            docs += len(chunk.rows)
        terms, n = np.unique(np.concatenate(held), return_counts=True) if held else (np.empty(0, np.uint64), np.empty(0, np.int64))
        nulls = pa.nulls(len(terms), pa.int64())
        total = [pa.array([x], pa.int64()) for x in (None, None, words, docs)]
        yield pa.RecordBatch.from_arrays(
            [pa.concat_arrays([c, t]) for c, t in zip((signed(terms), pa.array(n), nulls, nulls), total, strict=True)],
            names=["term", "n", "words", "docs"],
        )


def _term_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in word_chunks(batch.column(1), ALPHANUMERIC, lower=True):
            terms, text, counts = _distinct(chunk.hashes, np.repeat(np.arange(len(chunk.rows)), chunk.counts))
            ids = batch.column(0).take(pa.array(text + chunk.rows.start))
            yield pa.RecordBatch.from_arrays([ids, signed(terms), pa.array(counts)], names=["query_id", "term", "count"])


def similar_order(rows: np.ndarray, size: int) -> np.ndarray:
    """An order of the rows in which each ``size`` neighbours are alike.

    Rows are halved again and again along the direction in which they differ most.
    """
    done, parts = [], [np.arange(len(rows))]
    while parts:
        part = parts.pop()
        if len(part) <= size:
            done.append(part)
            continue
        own = rows[part]
        own -= own.mean(axis=0)
        direction = own[np.argmax(np.einsum("ij,ij->i", own, own))]
        for _ in range(3):
            direction = (own @ direction) @ own
            direction /= np.linalg.norm(direction) + 1e-9
        part = part[np.argsort(own @ direction, kind="stable")]
        half = -(-len(part) // (2 * size)) * size
        parts += [part[half:], part[:half]]
    return np.concatenate(done) if done else np.empty(0, np.int64)


class Shard:
    """The scored terms of some documents, of those terms that searches ask for."""

    def __init__(self, column: pa.Array, wanted: np.ndarray, weights: np.ndarray, place: np.ndarray, mean_words: float):
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for chunk in word_chunks(column, ALPHANUMERIC, lower=True):
            names, text, counts = _distinct(chunk.hashes, np.repeat(np.arange(len(chunk.rows)), chunk.counts))
            terms = np.minimum(np.searchsorted(wanted, names), len(wanted) - 1)
            hit = wanted[terms] == names
            terms, text, counts = terms[hit], text[hit], counts[hit]
            length = chunk.counts[text]
            scores = weights[terms] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * length / mean_words))
            order = np.argsort(text, kind="stable")
            found.append((terms[order], text[order] + chunk.rows.start, scores[order]))
        self.terms, docs, self.scores = map(np.concatenate, zip(*found, strict=True))
        self.edges = np.searchsorted(docs, np.arange(len(column) + 1))
        common = place[self.terms] >= 0
        table = np.zeros((len(column), FREQUENT), dtype=np.float32)
        table[docs[common], place[self.terms[common]]] = self.scores[common]
        #: Documents in the order of their blocks; columns of scores follow it.
        self.order = similar_order(table, BLOCK)
        self.common = table[self.order]
        self.most = np.maximum.reduceat(self.common, np.arange(0, len(column), BLOCK), axis=0)
        column_of = np.argsort(self.order)
        rare = np.flatnonzero(~common)
        rare = rare[np.argsort(self.terms[rare], kind="stable")]
        self.rare_docs, self.rare_scores = column_of[docs[rare]], self.scores[rare].astype(np.float32)
        self.rare_edges = np.searchsorted(self.terms[rare], np.arange(len(wanted) + 1))

    def near_scores(self, search: np.ndarray, terms: np.ndarray, place: np.ndarray, floor: np.ndarray) -> np.ndarray:
        """The scores of all documents for some searches, in single precision.

        Documents of blocks that cannot reach a search's ``floor`` get less than their score.
        """
        common = place[terms] >= 0
        asked = np.zeros((len(floor), FREQUENT), dtype=np.float32)
        asked[search[common], place[terms[common]]] = 1
        scores = np.zeros((len(floor), len(self.common)), dtype=np.float32)
        search, terms = search[~common], terms[~common]
        begins, ends = self.rare_edges[terms], self.rare_edges[terms + 1]
        for a, b in _portions(ends - begins):
            at = _ranges(begins[a:b], ends[a:b])
            cells = np.repeat(search[a:b] * scores.shape[1], ends[a:b] - begins[a:b]) + self.rare_docs[at]
            np.add.at(scores.reshape(-1), cells, self.rare_scores[at])
        firsts = np.arange(0, scores.shape[1], BLOCK)
        bounds = asked @ self.most.T + np.maximum.reduceat(scores, firsts, axis=1)
        reach = (bounds >= floor[:, None]).T
        for first, who in zip(firsts, reach, strict=True):
            who = np.flatnonzero(who)
            scores[who, first : first + BLOCK] += asked[who] @ self.common[first : first + BLOCK].T
        return scores

    def exact_scores(self, search: np.ndarray, docs: np.ndarray, terms: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """The scores of pairs of a search and a document, added in the order of the terms.

        Long documents are among the best for many searches: each is laid out once for all of them.
        """
        scores = np.zeros(len(docs))
        order = np.argsort(docs, kind="stable")
        heads = np.flatnonzero(np.diff(docs[order], prepend=-1))
        laid_out = np.zeros(len(self.rare_edges) - 1)
        for own in np.split(order, heads)[1:]:
            doc = slice(*self.edges[docs[own[0]] :][:2])
            laid_out[self.terms[doc]] = self.scores[doc]
            begins, ends = edges[search[own]], edges[search[own] + 1]
            for a, b in _portions(ends - begins):
                pair = np.repeat(np.arange(b - a), ends[a:b] - begins[a:b])
                scores[own[a:b]] = np.bincount(pair, weights=laid_out[terms[_ranges(begins[a:b], ends[a:b])]], minlength=b - a)
            laid_out[self.terms[doc]] = 0
        return scores


def _ranges(begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one after the other."""
    sizes = ends - begins
    return np.arange(sizes.sum()) + np.repeat(begins - (np.cumsum(sizes) - sizes), sizes)


def _portions(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut a list of ranges into portions of about ``ADDED`` numbers."""
    ends = np.cumsum(sizes)
    cuts = np.searchsorted(ends, np.arange(0, ends.max(initial=0), ADDED), side="right")
    return pairwise([*cuts, len(ends)])


def _candidates(scores: np.ndarray, floor: np.ndarray, slack: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Searches and columns of documents that may be among the k best, given the least score that counts."""
    many = np.flatnonzero(np.count_nonzero(scores >= floor[:, None], axis=1) > k)
    if scores.shape[1] > k and len(many):
        own = np.partition(scores[many], -k, axis=1)[:, -k]
        floor[many] = np.maximum(floor[many], own * (1 - slack[many]) - 1e-8)
    return np.nonzero((scores >= floor[:, None].astype(np.float32)) & (scores > 0))


def _search(queries: tuple, mean_words: float, k: int):
    names, edges, terms, wanted, weights = queries

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.full(len(wanted), -1)
        frequent = np.argsort(weights, kind="stable")[:FREQUENT]
        place[frequent] = np.arange(len(frequent))
        # Both the k-th best score and a document's own may be off by a rounding for each term.
        slack = (np.diff(edges) + 4) * 2.0**-23
        least = np.zeros(len(names))
        best = None
        for batch in (b.slice(at, DOCUMENTS) for b in batches for at in range(0, len(b), DOCUMENTS)):
            shard = Shard(batch.column(1), wanted, weights, place, mean_words)
            found = []
            for a in range(0, len(names), SEARCHES):
                b = min(a + SEARCHES, len(names))
                own = terms[edges[a] : edges[b]]
                floor = least[a:b] * (1 - slack[a:b]) - 1e-8
                near = shard.near_scores(np.repeat(np.arange(b - a), np.diff(edges[a : b + 1])), own, place, floor)
                query, docs = _candidates(near, floor, slack[a:b], k)
                found.append((a + query, shard.order[docs]))
                if b < len(names) and sum(len(q) for q, _ in found) < ADDED:
                    continue
                query, docs = map(np.concatenate, zip(*found, strict=True))
                found = []
                scores = np.round(shard.exact_scores(query, docs, terms, edges), 9)
                keep = scores >= least[query]
                query, ids, scores = query[keep], batch.column(0).take(pa.array(docs[keep])), scores[keep]
                if best:
                    query, ids, scores = np.append(best[0], query), pa.concat_arrays([best[1], ids]), np.append(best[2], scores)
                order = np.lexsort((pc.rank(ids, "ascending", null_placement="at_start").to_numpy(), -scores, query))
                heads = np.searchsorted(query[order], np.arange(len(names)))
                rank = np.arange(len(order)) - heads[query[order]]
                order, rank = order[rank < k], rank[rank < k]
                best = query[order], ids.take(pa.array(order)), scores[order]
                least[best[0][rank == k - 1]] = best[2][rank == k - 1]
        if best:
            yield pa.RecordBatch.from_arrays([names.take(pa.array(best[0])), best[1], pa.array(best[2])], names=["search", "doc_id", "score"])

    return search


def keyword_search(docs: DataFrame, queries: DataFrame, k: int = 10, keywords: int | None = None) -> DataFrame:
    """The ``k`` best documents for each query: ``query_id``, ``rank``, ``doc_id``, ``score``.

    ``queries`` has ``query_id`` and ``text``. A query asks for all
    terms of its whole text, or with ``keywords`` for so many of the rarest, of
    equally rare ones those it has most. Terms are lower-cased runs of letters,
    digits and characters outside ASCII. Every document that has any of them can be found, the query's
    own text too. Documents of equal score (to nine decimals) rank by id.

    Null and empty texts are never found, and as queries find nothing; so do
    queries without an id. Rows that repeat a ``doc_id`` are found once each.
    """
    texts = docs.select("doc_id", "text").where("text IS NOT NULL")
    rows = texts.select("text").mapInArrow(_statistic_rows, STATISTICS)
    counted = stored(rows.groupBy("term").agg(F.sum("n").alias("n"), F.sum("words").alias("words"), F.sum("docs").alias("docs")))
    total = counted.where("term IS NULL").first()
    kinds = {c: f.schema[c].dataType.simpleString() for f, c in ((docs, "doc_id"), (queries, "query_id"))}
    result = f"search long, doc_id {kinds['doc_id']}, score double"
    if total is None or not total.words:
        return docs.sparkSession.createDataFrame([], f"query_id {kinds['query_id']}, rank int, doc_id {kinds['doc_id']}, score double")
    rarity = F.log(1 + (total.docs - F.col("n") + 0.5) / (F.col("n") + 0.5))
    own = queries.select("query_id", "text").where("query_id IS NOT NULL").mapInArrow(_term_rows, f"query_id {kinds['query_id']}, term long, count long")
    best = Window.partitionBy("query_id").orderBy(F.desc("weight"), F.desc("count"), "term")
    own = own.join(counted.select("term", rarity.alias("weight")), "term")
    if keywords is not None:
        own = own.withColumn("place", F.row_number().over(best)).where(F.col("place") <= keywords)
    asked = stored(
        own.groupBy("query_id").agg(F.array_sort(F.collect_set(F.struct("term", "weight"))).alias("terms"))
        .withColumn("search", F.xxhash64("terms"))
    )
    searches = stored(asked.groupBy("search").agg(F.first("terms").alias("terms")).select("search", F.inline("terms")))
    groups = math.ceil(searches.count() / QUERY_TERMS)
    # Each task returns k documents a search: tasks are few, but of a bounded size.
    shards = texts.coalesce(max(docs.sparkSession.sparkContext.defaultParallelism, total.docs // TASK_DOCUMENTS))
    order = Window.partitionBy("search").orderBy(F.desc("score"), "doc_id")
    found = []
    for group in range(groups):
        part = searches.where(F.pmod("search", F.lit(groups)) == group).orderBy("search").toArrow()
        ids = part["search"].combine_chunks()
        names = ids.dictionary_encode()
        edges = np.searchsorted(names.indices.to_numpy(), np.arange(len(names.dictionary) + 1))
        terms, at, inverse = np.unique(part["term"].to_numpy().view(np.uint64), return_index=True, return_inverse=True)
        inverse = inverse[np.lexsort((inverse, names.indices.to_numpy()))].astype(np.int32)
        block = (names.dictionary, edges, inverse, terms, part["weight"].to_numpy()[at])
        best = shards.mapInArrow(_search(block, total.words / total.docs, k), result)
        found.append(stored(best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)))
    if not found:
        return docs.sparkSession.createDataFrame([], f"query_id {kinds['query_id']}, rank int, doc_id {kinds['doc_id']}, score double")
    return asked.select("query_id", "search").join(reduce(DataFrame.union, found), "search").select("query_id", "rank", "doc_id", "score")
