"""Mix sources to target weights by repeating documents at random.

Each source has a repetition rate: the mean number of times its documents
must appear for the source to reach its target share. A document's count is
drawn from the Poisson distribution with that mean, by inverting the
distribution at a uniform number hashed from the seed and the document. The
draw needs no shuffle and no random state, and gives the same counts under any
partitioning. The copies are then dealt out in a random order over the whole
corpus.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.llm.frames import without

BROADCAST_SOURCES = 50_000


def source_rates(docs: DataFrame, weights: DataFrame | None = None, exponent: float = 0.7, epochs: float = 1.0) -> DataFrame:
    """The mean repetition of each source: ``source`` and ``rate``.

    ``weights`` has ``source`` and ``weight``; its weights are taken relative to
    their sum, and a source it does not name gets none. Without it, a source
    weighs as its size to the power ``exponent``, which lifts small sources.
    Sizes are characters. The mixed corpus has ``epochs`` times the characters
    of the input on average. A null source is a source of its own; one without
    any character keeps rate 1.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).cast("double").alias("size"))
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow("size", F.lit(exponent)))
    else:
        named = weights.groupBy(F.col("source").alias("named")).agg(F.sum("weight").cast("double").alias("weight"))
        weighed = sizes.join(named, F.col("source").eqNullSafe(F.col("named")), "left").drop("named").fillna(0.0, ["weight"])
    totals = weighed.agg(F.sum("size").alias("all"), F.sum("weight").alias("weights")).first()
    total, weight = totals["all"] or 0.0, totals["weights"] or 1.0
    return weighed.select(
        "source",
        F.when(F.col("size") > 0, F.col("weight") / weight * total * epochs / F.nullif("size", F.lit(0.0))).otherwise(1.0).alias("rate"),
    )


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _cumulative(rates: pd.Series) -> pd.Series:
    """Chances of at most 0, 1, 2, ... copies, as far as they differ from 1."""

    def steps(rate: float) -> list[float]:
        out, total, k = [], 0.0, 0
        while total < 1 - 2**-50 and k < rate + 60 * math.sqrt(rate + 1):
            total += math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) if rate > 0 else 1.0
            out.append(total)
            k += 1
        return out

    return rates.map(steps)


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Repeat each document by its Poisson count and shuffle all copies.

    ``rates`` has ``source`` (once each) and ``rate``; documents of other
    sources keep rate 1. All columns stay; ``copy`` numbers the copies of a row
    from 0 and replaces a column of that name. Rows that are alike in id and
    text are drawn alike. The order of the result is random within and across
    partitions.
    """
    docs = without(docs, "copy")
    chances = rates.select(F.col("source").alias("_mixed"), _cumulative(F.col("rate")).alias("_chances"))
    if rates.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES:
        chances = F.broadcast(chances)
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) * F.lit(2.0**-53)
    natural = F.array(*[F.lit(sum(math.exp(-1) / math.factorial(i) for i in range(k + 1))) for k in range(19)])
    drawn = (
        docs.join(chances, F.col("source").eqNullSafe(F.col("_mixed")), "left")
        .withColumn("_uniform", uniform)
        .withColumn("_count", F.size(F.filter(F.coalesce("_chances", natural), lambda c: c <= F.col("_uniform"))))
        .where("_count > 0")
    )
    copies = drawn.select(*docs.columns, F.explode(F.sequence(F.lit(0), F.col("_count") - 1)).alias("copy"))
    order = F.xxhash64(F.lit(seed + 1), "doc_id", "text", "copy")
    return copies.withColumn("_order", order).repartition("_order").sortWithinPartitions("_order").drop("_order")
