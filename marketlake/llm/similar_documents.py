"""Join documents whose sets of word shingles are similar, and group them.

Sets meet by the signatures of ``shingle_sets``: similar sets always share one.
Documents with equal sets count as one node throughout.

1. Similar nodes share more signatures than their slack. So each node leaves
   out as many of its most frequent signatures, which mostly stem from passages
   that many texts quote; the rarest one that two similar nodes share stays
   with both. Every signature left links its nodes to the least of them. The
   components of these links hold all pairs that can be similar.
2. Inside a component, nodes are compared by their whole sets. A component is
   cut into blocks of bounded size and each pair of blocks is a task's work of
   its own, so that no task holds an unbounded group. Pairs that are connected
   already need no comparison, and pairs whose sets differ too much are told
   by parity bits: each differing bit takes at least one differing element.
3. The components of the links found are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from marketlake.llm.components import components
from marketlake.llm.frames import stored
from marketlake.llm.shingle_sets import CUTS, SizeBands, shingle_sets
from marketlake.llm.words import SPACED, mix, signed, word_chunks

BLOCK_ELEMENTS = 1 << 22
BLOCK_NODES = 8000
BROADCAST_MEMBERS = 200_000


def _node(elements: np.ndarray) -> int:
    """A hash of a whole set."""
    return int(mix(np.array([mix(elements).sum(dtype=np.uint64) + np.uint64(len(elements))], dtype=np.uint64)).view(np.int64)[0])


def _node_rows(n: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), _node(s)) for chunk in word_chunks(batch.column(1), SPACED, lower=True) for s in shingle_sets(chunk, n)]
            sizes, nodes = (np.array(x, dtype=np.int64) for x in zip(*sets, strict=True)) if sets else (np.empty(0, np.int64),) * 2
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.array(nodes)], names=["doc_id", "n_shingles", "node"])

    return rows


def _signature_rows(n: int, percent: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = SizeBands(percent)
        for batch in batches:
            found: dict[int, tuple[np.ndarray, np.ndarray]] = {}
            for chunk in word_chunks(batch.column(0), SPACED, lower=True):
                for elements in shingle_sets(chunk, n):
                    if (node := _node(elements)) not in found:
                        found[node] = bands.signatures(elements)
            if not found:
                continue
            signatures, slack = map(np.concatenate, zip(*found.values(), strict=True))
            nodes = np.repeat(np.array(list(found), dtype=np.int64), [len(s) for s, _ in found.values()])
            # The least node of a signature speaks for the others here, which travel by keys of their own.
            order = np.lexsort((nodes, signatures))
            signatures, slack, nodes = signatures[order], slack[order], nodes[order]
            head = np.append(True, signatures[1:] != signatures[:-1])[: len(signatures)]
            count = np.zeros(len(head), dtype=np.int32)
            count[head] = np.diff(np.append(np.flatnonzero(head), len(head)))
            key = np.where(head, signatures, mix(signatures + mix(nodes.view(np.uint64))))
            yield pa.RecordBatch.from_arrays(
                [signed(key), pa.array(signatures.view(np.int64), mask=head), pa.array(nodes), pa.array(slack), pa.array(count)],
                names=["key", "signature", "node", "slack", "n"],
            )

    return rows


def _element_rows(n: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for chunk in word_chunks(batch.column(0), SPACED, lower=True) for s in shingle_sets(chunk, n)]
            names = [*batch.schema.names[1:], "elements"]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(sets, pa.binary())], names=names)

    return rows


def _compare(percent: int):
    def links(table: pa.Table) -> pa.Table:
        nodes, home = table["node"].to_numpy(), table["home"].to_numpy()
        sets = [np.frombuffer(e.as_buffer(), dtype=np.uint64) for e in table["elements"]]
        sizes = np.array([len(s) for s in sets])
        order = np.argsort(sizes, kind="stable")
        nodes, home, sizes, sets = nodes[order], home[order], sizes[order], [sets[i] for i in order]
        bits = min(1 << 15, max(64, 1 << int(2 * sizes.max() - 1).bit_length()))
        parity = np.array([np.packbits(np.bincount((s & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1) for s in sets]).view(np.uint64)
        group = np.arange(len(sets))
        across = len(np.unique(home)) > 1
        found = []
        for i, own in enumerate(sets):
            to = int(np.searchsorted(sizes, sizes[i] * 100 // percent, side="right"))
            near = np.arange(i + 1, to)
            near = near[group[near] != group[i]]
            if across:
                near = near[home[near] != home[i]]
            differ = np.bitwise_count(parity[near] ^ parity[i]).sum(axis=1, dtype=np.int64)
            for j in near[(100 + percent) * differ <= (100 - percent) * (sizes[near] + sizes[i])]:
                if group[j] == group[i]:
                    continue
                at = np.minimum(np.searchsorted(sets[j], own), sizes[j] - 1)
                shared = int((sets[j][at] == own).sum())
                if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                    found.append((nodes[i], nodes[j]))
                    group[group == group[j]] = group[i]
        a, b = zip(*found, strict=True) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return links


def _candidate_links(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` whose components hold all similar nodes together."""
    rows = docs.select("text").mapInArrow(_signature_rows(n, percent), "key long, signature long, node long, slack int, n int")
    same = Window.partitionBy("key")
    seen = stored(
        rows.repartition("key")
        .withColumn("before", F.lag("node").over(same.orderBy("node")))
        .withColumn("total", F.sum("n").over(same))
        .withColumn("least", F.min("node").over(same))
        .where("(signature IS NOT NULL OR total > 1) AND (before IS NULL OR before != node)")
        .select("key", "signature", "node", "slack", "total", "least")
    )
    heads = seen.where("signature IS NULL").withColumn("signature", F.col("key"))
    known = stored(heads.groupBy("signature").agg(F.max("total").alias("total"), F.min("least").alias("least")))
    others = seen.where("signature IS NOT NULL").select("signature", "node", "slack").join(known, "signature")
    frequent = Window.partitionBy("node", "slack").orderBy(F.desc("total"), "signature")
    return (
        heads.select(others.columns).union(others)
        .withColumn("place", F.dense_rank().over(frequent))
        .where(F.col("place") > F.floor(F.col("slack") / CUTS))
        .select(F.col("node").alias("a"), F.col("least").alias("b"))
        .where("a != b")
    )


def _similar_nodes(docs: DataFrame, nodes: DataFrame, n: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all nodes that similarity connects."""
    near = components(_candidate_links(docs, n, percent))

    members = stored(nodes.join(near, "node").groupBy("component", "node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size")))
    blocks = members.groupBy("component").agg(
        F.ceil(F.greatest(F.sum("size") / BLOCK_ELEMENTS, F.count("*") / BLOCK_NODES)).cast("int").alias("blocks")
    )
    placed = members.join(blocks, "component").select(
        "doc_id", "component", "node", "blocks", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("home")
    )
    if members.count() <= BROADCAST_MEMBERS:
        placed = F.broadcast(placed)
    elements = docs.join(placed, "doc_id").select("text", "component", "node", "blocks", "home").mapInArrow(
        _element_rows(n), "component long, node long, blocks int, home int, elements binary"
    )
    cells = elements.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).select(
        "component", "node", "home", "elements", F.least("home", "other").alias("low"), F.greatest("home", "other").alias("high")
    )
    return cells.groupBy("component", "low", "high").applyInArrow(_compare(percent), "a long, b long")


def similar_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Group documents by similarity: ``doc_id``, ``n_shingles``, ``component_id``.

    Words are runs of characters other than ASCII white space, A-Z counting as
    a-z. Two documents are linked if their sets of distinct n-word shingles
    have a Jaccard similarity of at least ``percent`` in 100; a text of fewer
    words has its whole sequence as its one shingle. ``component_id`` is the
    least ``doc_id`` that links lead to.

    Null and empty texts have no shingles and are groups of their own. Rows
    that repeat a ``doc_id`` keep a row each. Rows without a ``doc_id`` are in
    the result but lend no group their id.
    """
    texts = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    nodes = stored(texts.mapInArrow(_node_rows(n), f"doc_id {kind}, n_shingles long, node long"))
    known = texts.where("doc_id IS NOT NULL AND text IS NOT NULL")
    groups = components(_similar_nodes(known, nodes.where("doc_id IS NOT NULL AND n_shingles > 0"), n, percent))
    named = nodes.where("n_shingles > 0").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    alone = nodes.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return named.join(least, "component").select("doc_id", "n_shingles", "component_id").union(alone)


def one_of_each_group(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The document with the least ``doc_id`` of each group, unchanged.

    Rows without a ``doc_id`` stay.
    """
    others = similar_groups(docs, n, percent).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti")
