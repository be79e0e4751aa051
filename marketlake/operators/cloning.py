"""Sampling and cloning orders to append a demonstration batch.

Randomness comes from hashes of a seed and the rows themselves, never from a
row's position, so the same seed draws the same rows under any partitioning
and a recomputed plan (after a lost executor, say) yields the same batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.timefns import as_date, same_time_on_day
from marketlake.schemas import RAW_SCHEMAS
from marketlake.sources import store

ORDER_COLUMNS = tuple(f.name for f in RAW_SCHEMAS["orders"].fields)
ITEM_COLUMNS = tuple(f.name for f in RAW_SCHEMAS["order_items"].fields)


def _copies(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """One row per input row with ``_copy`` numbering exact repeats 1..k.

    Identical rows are collapsed by an aggregation (combined before the
    shuffle, so a row repeated very often costs one partial row per task)
    and then expanded again with a copy number, which makes every input row
    distinguishable without relying on its position.
    """
    counted = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    return counted.select(*columns, F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_copy"))


# Up to this many rows, a sample is a plain top-n of the hash keys; beyond it
# the cutoff key is found first, so no task ever holds n rows.
TOP_N_LIMIT = 100_000
_BUCKETS = 1 << 16


def _sample_key(seed: int) -> Column:
    return F.xxhash64(F.lit(int(seed)), F.lit("sample"), *[F.col(c) for c in ORDER_COLUMNS])


def _cutoff(keyed: DataFrame, n: int) -> tuple[int, int] | None:
    """The n-th smallest ``_key`` and how many rows holding it are needed.

    Each round counts the candidate keys in 65,536 equal ranges (an
    aggregation whose result is at most 65,536 rows), keeps the range that
    holds the n-th key and narrows to it; four rounds at most cover the
    64-bit key space. ``None`` when there are no more than ``n`` rows.
    """
    lo, hi, need = -(1 << 63), (1 << 63) - 1, n
    key = F.col("_key").cast("decimal(20,0)")
    while True:
        width = -(-(hi - lo + 1) // _BUCKETS)
        bucket = F.floor((key - F.lit(lo)) / F.lit(width)).cast("bigint")
        counts = (keyed.where((F.col("_key") >= F.lit(lo)) & (F.col("_key") <= F.lit(hi)))
                  .groupBy(bucket.alias("b")).count().orderBy("b").collect())
        seen = 0
        for row in counts:
            if seen + row["count"] >= need:
                lo, hi = lo + row["b"] * width, min(hi, lo + (row["b"] + 1) * width - 1)
                need -= seen
                break
            seen += row["count"]
        else:
            return None
        if lo == hi:
            return lo, need


def sample_orders(orders: DataFrame, n: int, seed: int) -> DataFrame:
    """``min(n, rows)`` header rows drawn at random without replacement.

    Each row gets a hash of the seed and its values; the ``n`` smallest
    hashes win. Exact repeats share a hash, so they sit side by side in the
    ranking and each copy counts as its own row. A small ``n`` runs as a
    per-task partial top-n followed by a merge; a large one first finds the
    cutoff hash (``_cutoff``) and then only filters, so the table is never
    shuffled whole and no task holds more than its own rows.
    """
    keyed = orders.select(*ORDER_COLUMNS).withColumn("_key", _sample_key(seed))
    if n <= TOP_N_LIMIT:
        return keyed.orderBy("_key", *ORDER_COLUMNS).limit(int(n)).select(*ORDER_COLUMNS)
    cut = _cutoff(keyed, int(n))
    if cut is None:
        return keyed.select(*ORDER_COLUMNS)
    key, need = cut
    below = keyed.where(F.col("_key") < F.lit(key))
    # Rows sharing the cutoff hash are repeats of one row (or rare collisions).
    at = keyed.where(F.col("_key") == F.lit(key)).orderBy(*ORDER_COLUMNS).limit(need)
    return below.unionByName(at).select(*ORDER_COLUMNS)


def _uuid_layout(hex32: Column) -> Column:
    """A 32-digit hex string laid out as a UUID (8-4-4-4-12)."""
    return F.concat_ws("-", F.substring(hex32, 1, 8), F.substring(hex32, 9, 4),
                       F.substring(hex32, 13, 4), F.substring(hex32, 17, 4),
                       F.substring(hex32, 21, 12))


def clone_orders(sample: DataFrame, as_of: dt.date | str, seed: int) -> DataFrame:
    """New ids for sampled orders, with the purchase moved to ``as_of`` at the same time of day.

    Only the purchase time moves, so a clone's delivery dates may precede its
    purchase. The new id is an MD5 of the seed, the day and the row, in UUID
    layout, so it cannot collide with the 32-digit ids of real orders.
    """
    day = as_date(as_of)
    rows = _copies(sample.select(*ORDER_COLUMNS), ORDER_COLUMNS)
    ident = F.md5(F.concat_ws("|", F.lit(str(seed)), F.lit(day.isoformat()),
                              F.coalesce(F.col("order_id"), F.lit("")),
                              F.xxhash64(*[F.col(c) for c in ORDER_COLUMNS]).cast("string"),
                              F.col("_copy").cast("string")))
    return rows.select(
        _uuid_layout(ident).alias("new_order_id"),
        F.col("order_id").alias("original_order_id"),
        "customer_id", "order_status",
        same_time_on_day(F.col("order_purchase_timestamp"), day).alias("order_purchase_timestamp"),
        "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date",
        "order_estimated_delivery_date")


def _factor(seed: int, purpose: str) -> Column:
    """A factor in [0.8, 1.2] from a hash of the line, as a decimal with 9 places."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), F.col("order_id"), F.col("order_item_id"),
                   F.col("product_id"), F.col("seller_id"), F.col("_copy"))
    unit = F.pmod(h, F.lit(1_000_000_001)).cast("decimal(10,0)") / F.lit(1_000_000_000)
    return (F.lit(0.8).cast("decimal(2,1)") + F.lit(0.4).cast("decimal(2,1)") * unit) \
        .cast("decimal(11,9)")


def clone_order_items(clones: DataFrame, items: DataFrame, seed: int) -> DataFrame:
    """The lines of the cloned orders under their new ids, price and freight varied by ±20%.

    Price and freight get independent factors; NULL stays NULL. The clones
    are few next to the lines, and the join lets Catalyst broadcast them when
    their measured size allows.
    """
    c = clones.select("new_order_id", F.col("original_order_id").alias("order_id"))
    lines = _copies(items.select(*ITEM_COLUMNS).join(c, "order_id", "inner"),
                    ITEM_COLUMNS + ("new_order_id",))
    return lines.select(
        F.col("new_order_id").alias("order_id"), "order_item_id", "product_id", "seller_id",
        "shipping_limit_date",
        F.round(F.col("price") * _factor(seed, "price"), 2).cast("decimal(12,2)").alias("price"),
        F.round(F.col("freight_value") * _factor(seed, "freight"), 2).cast("decimal(12,2)")
         .alias("freight_value"))


def generate_incremental_orders(spark: SparkSession, root: str, n: int = 500,
                                as_of: dt.date | str | None = None, seed: int = 0,
                                batch_id: int | None = None) -> DataFrame:
    """Clone ``n`` random stored orders and their lines, appending both as one raw batch.

    The batch id defaults to one past the newest stored batch; passing the id
    of an earlier run replays that batch, which replaces its own rows. Returns
    one row: ``orders_inserted, items_inserted, message``, counted from the
    stored batch.
    """
    day = as_date(as_of) if as_of is not None else spark.range(1).select(F.current_date()).first()[0]
    if batch_id is None:
        latest = store.latest_batch(spark, root)
        batch_id = 0 if latest is None else latest + 1
    # Only batches before this one are sampled, so recomputing the sample
    # (for the second append, or after a failure) always sees the same rows.
    orders = store.read_raw(spark, root, "orders", upto=batch_id - 1)
    items = store.read_raw(spark, root, "order_items", upto=batch_id - 1)
    # Each batch draws other orders and gives other ids; a replay repeats its own.
    seed = seed * 1_000_003 + batch_id
    clones = clone_orders(sample_orders(orders, n, seed), day, seed)
    store.append_raw_batch(clones.withColumnRenamed("new_order_id", "order_id")
                           .drop("original_order_id")
                           .select(*ORDER_COLUMNS), root, "orders", batch_id)
    store.append_raw_batch(clone_order_items(clones, items, seed), root, "order_items",
                           batch_id)
    o = store.read_raw(spark, root, "orders", after=batch_id - 1, upto=batch_id) \
        .select(F.lit("o").alias("kind"))
    i = store.read_raw(spark, root, "order_items", after=batch_id - 1, upto=batch_id) \
        .select(F.lit("i").alias("kind"))
    counts = o.unionByName(i).agg(
        F.count_if(F.col("kind") == "o").alias("orders_inserted"),
        F.count_if(F.col("kind") == "i").alias("items_inserted"))
    return counts.select(
        "orders_inserted", "items_inserted",
        F.format_string("Inserted %d orders and %d order items.", F.col("orders_inserted"),
                        F.col("items_inserted")).alias("message"))
