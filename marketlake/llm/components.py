"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.frames import stored


def components(links: DataFrame) -> DataFrame:
    """Give each node of the links ``a``, ``b`` its component: ``node``, ``component``.

    A component is named by one of its nodes. Each round moves every node to
    its least neighbour, if that is less than itself, and the links with it,
    until none is left. Nodes are best named by hashes: then a round leaves a
    fraction of the nodes, whatever the shape of the graph. Nodes without links
    and null ends are not part of the result.
    """
    links = links.where("a != b")
    links = stored(links.select("a", "b").union(links.select("b", "a")).distinct())
    moves = []
    while not moves or not links.isEmpty():
        moves.append(stored(links.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("to"))))
        a, b = (moves[-1].select(F.col("node").alias(end), F.col("to").alias(f"to_{end}")) for end in "ab")
        links = stored(links.join(a, "a").join(b, "b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).where("a != b").distinct())
    found = moves.pop().withColumnRenamed("to", "component")
    for move in reversed(moves):
        found = move.join(found.withColumnRenamed("node", "to"), "to", "left").select("node", F.coalesce("component", "to").alias("component"))
    return stored(found)
