"""Incremental refresh: recompute only what newly arrived raw rows touch.

Raw tables are append-only, so every row a derived table ever held for an
order came from raw rows that are still stored. That gives exact change sets:

* The changed orders are those named by new header, line, payment or review
  rows, plus those reached through new customer, product, seller or
  category-translation rows (``changed_orders``).
* Silver rows are replaced order by order: a refresh writes all rows of the
  changed orders as a further part of the table, and nothing else.
* Gold groups are patched. The totals of a group lose what the old fact rows of
  changed orders gave and gain what the new ones give. Two things do not add up
  and are settled apart: whether a customer still has another order in the
  group, and the new least or greatest price once the old one is gone. Only
  then are other fact rows read, and only those of the groups in question.

All functions here write new parts and alter none, so a refresh that stops at any
point leaves the tables as they were and can simply be run again.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import gold, silver
from marketlake.plans.parallel import run_concurrently
from marketlake.plans.versions import KEYS, MONTH, read_parts, same_keys, with_prefix, write_change
from marketlake.sources import store

# ---------------------------------------------------------------- change sets

def _ids(df: DataFrame, col: str = "order_id") -> DataFrame:
    return df.select(F.col(col).alias("order_id")).where(F.col("order_id").isNotNull())


def orders_changed_for_headers(all_raw: dict[str, DataFrame],
                               new_raw: dict[str, DataFrame]) -> DataFrame:
    """Orders whose enriched header rows may change: new headers or new customers."""
    new_customers = new_raw["customers"].select("customer_id")
    via_customers = all_raw["orders"].join(new_customers, "customer_id", "left_semi")
    return _ids(new_raw["orders"]).unionByName(_ids(via_customers))


def orders_changed_for_lines(all_raw: dict[str, DataFrame],
                             new_raw: dict[str, DataFrame]) -> DataFrame:
    """Orders whose enriched lines may change: new lines, products, sellers or translations."""
    items = all_raw["order_items"]
    via_products = items.join(new_raw["products"].select("product_id"), "product_id", "left_semi")
    via_sellers = items.join(new_raw["sellers"].select("seller_id"), "seller_id", "left_semi")
    new_categories = new_raw["product_category_name_translation"].select("product_category_name")
    recategorised = all_raw["products"].join(new_categories, "product_category_name", "left_semi") \
        .select("product_id")
    via_translation = items.join(recategorised, "product_id", "left_semi")
    return (_ids(new_raw["order_items"]).unionByName(_ids(via_products))
            .unionByName(_ids(via_sellers)).unionByName(_ids(via_translation)))


def changed_orders(all_raw: dict[str, DataFrame], new_raw: dict[str, DataFrame]) -> DataFrame:
    """Distinct orders touched by new raw rows of any of the eight tables.

    ``all_raw`` holds every row (previous and new), ``new_raw`` only the new
    ones. New payments and reviews touch their own orders; new dimension rows
    reach orders through matching headers or lines. Matching is exact.
    """
    return (orders_changed_for_headers(all_raw, new_raw)
            .unionByName(orders_changed_for_lines(all_raw, new_raw))
            .unionByName(_ids(new_raw["order_payments"]))
            .unionByName(_ids(new_raw["order_reviews"]))
            .distinct())


# ----------------------------------------------------------- table refreshes

def _restrict(df: DataFrame, orders: DataFrame) -> DataFrame:
    return df.join(orders, "order_id", "left_semi")


@dataclass
class Changes:
    """What new raw batches touch, stored once per refresh run and read back.

    ``headers``: orders whose enriched header rows may change; ``lines``:
    orders whose enriched lines may change; ``orders``: all changed orders.
    Each is small next to the tables, and storing them cuts the lineage that
    every table refresh would otherwise recompute.
    """
    headers: DataFrame
    lines: DataFrame
    orders: DataFrame
    folder: str


def _store_small(df: DataFrame, path: str) -> DataFrame:
    store.packed(df).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _store_orders(orders: DataFrame, folder: str) -> DataFrame:
    return store.read_by_order(orders.sparkSession, store.write_by_order(orders, folder), orders.schema)


def compute_changes(all_raw: dict[str, DataFrame], new_raw: dict[str, DataFrame], folder: str) -> Changes:
    """Compute the change sets of the batches in ``new_raw`` and store them in a new folder."""
    headers, lines = run_concurrently([
        lambda: _store_orders(orders_changed_for_headers(all_raw, new_raw).distinct(), f"{folder}/headers"),
        lambda: _store_orders(orders_changed_for_lines(all_raw, new_raw).distinct(), f"{folder}/lines")])
    orders = _store_orders(
        headers.unionByName(lines).unionByName(_ids(new_raw["order_payments"]))
        .unionByName(_ids(new_raw["order_reviews"])).distinct(), f"{folder}/orders")
    return Changes(headers, lines, orders, folder)


def refresh_orders_enriched(root: str, all_raw: dict[str, DataFrame], changes: Changes, number: int = 1) -> str:
    """Write all enriched rows of orders touched by new headers or customers, as part ``number`` of the table."""
    headers = _restrict(all_raw["orders"], changes.headers)
    rows = silver.orders_enriched(headers, all_raw["customers"])
    return write_change(rows, changes.headers, root, "orders_enriched", number)


def refresh_order_items_enriched(root: str, all_raw: dict[str, DataFrame], changes: Changes, number: int = 1) -> str:
    """Write all enriched lines of orders touched by new lines or line dimensions, as part ``number`` of the table."""
    items = _restrict(all_raw["order_items"], changes.lines)
    rows = silver.order_items_enriched(items, all_raw["products"], all_raw["sellers"],
                                       all_raw["product_category_name_translation"])
    return write_change(rows, changes.lines, root, "order_items_enriched", number)


def refresh_order_fact(root: str, all_raw: dict[str, DataFrame], orders_enriched: DataFrame,
                       items_enriched: DataFrame, changes: Changes, number: int = 1) -> str:
    """Write all fact rows of changed orders from the refreshed silver tables, as part ``number`` of the table."""
    changed = changes.orders
    rows = silver.order_fact(_restrict(orders_enriched, changed), _restrict(items_enriched, changed),
                             _restrict(all_raw["order_payments"], changed), _restrict(all_raw["order_reviews"], changed))
    return write_change(rows, changed, root, "order_fact", number)


@dataclass
class FactChange:
    """How a refresh changes the fact table.

    ``lines`` has the fact rows of changed orders as they were, with ``_sign``
    -1, and as they are now, with 1; ``fact`` is the whole table after the refresh,
    and ``others`` its rows of unchanged orders.
    """
    lines: DataFrame
    fact: DataFrame
    others: DataFrame


def fact_change(spark: SparkSession, before: tuple[str, ...], after: tuple[str, ...], changes: Changes) -> FactChange:
    """The change between two versions of the fact table; its lines are looked up once and stored."""
    columns = sorted({*gold.DAILY_INPUT, *gold.PRODUCT_INPUT, *gold.ORDER_MARKS})
    fact = read_parts(spark, "order_fact", after)
    # The last part alone holds the new rows if one refresh lies between the versions.
    added = read_parts(spark, "order_fact", after[-1:]) if after[:-1] == before else _restrict(fact, changes.orders)
    old = read_parts(spark, "order_fact", before)
    removed = _restrict(old, changes.orders)
    lines = removed.select(*columns, F.lit(-1).alias("_sign")).unionByName(added.select(*columns, F.lit(1).alias("_sign")))
    return FactChange(_store_small(lines, f"{changes.folder}/lines-{uuid.uuid4().hex}"), fact,
                      old.join(changes.orders, "order_id", "left_anti"))


def _customer_moves(change: FactChange) -> DataFrame:
    """How many customers each daily group gains or loses, as ``unique_customers``.

    Only customers whose last changed order left a group, or whose first one
    came into it, are looked up among the other orders of those groups.
    """
    table, keys = "daily_sales_metrics", gold.DAILY_KEYS
    moved = change.lines.where("customer_id IS NOT NULL").groupBy(*keys, "customer_id") \
        .agg(F.expr("CAST(max(_sign = 1) AS INT) - CAST(max(_sign = -1) AS INT) AS unique_customers")) \
        .where("unique_customers != 0").withColumn(MONTH, F.trunc("order_date", "month"))
    others = with_prefix(change.others.select(*keys, "customer_id", MONTH), table, "_of_") \
        .withColumnsRenamed({"customer_id": "_customer", MONTH: "_of_month"})
    same = same_keys(table, "_of_") & F.expr(f"customer_id = _customer AND {MONTH} <=> _of_month")
    known = others.join(moved, same, "left_semi").select(*["_of_" + k for k in keys], "_customer").distinct()
    return moved.join(known, same_keys(table, "_of_") & F.expr("customer_id = _customer"), "left_anti") \
        .select(*keys, "unique_customers")


def _signed(sums: dict[str, str]) -> list[str]:
    return [f"_sign * {c} AS {c}" for c in sums]


def _touched(stored: DataFrame, change: FactChange, table: str) -> tuple[DataFrame, DataFrame]:
    """The groups that changed orders were or are in, and their stored rows."""
    touched = change.lines.select(*KEYS[table]).distinct()
    return touched, stored.join(with_prefix(touched, table, "_of_"), same_keys(table, "_of_"), "left_semi")


def refresh_daily_sales_metrics(root: str, stored: DataFrame, change: FactChange, number: int = 1) -> str:
    """Patch the daily groups that changed orders touch; ``stored`` is the table so far, of ``number`` parts."""
    keys, sums = gold.DAILY_KEYS, gold.DAILY_SUMS
    touched, old = _touched(stored, change, "daily_sales_metrics")
    lines = gold.daily_sums(change.lines, "_sign").selectExpr(*keys, *_signed(sums))
    parts = old.select(*keys, "unique_customers", *sums).unionByName(lines, allowMissingColumns=True) \
        .unionByName(_customer_moves(change), allowMissingColumns=True)
    merged = gold.add_up(parts, keys, sums | {"unique_customers": "bigint"}).where("_lines > 0")
    return write_change(gold.daily_metrics(merged), touched, root, "daily_sales_metrics", number)


def refresh_product_performance_metrics(root: str, stored: DataFrame, change: FactChange,
                                        number: int = 1) -> tuple[str, ...]:
    """Patch the product groups that changed orders touch; ``stored`` is the table so far, of ``number`` parts.

    A second part follows where a group lost its least or greatest price.
    """
    table, keys, sums = "product_performance_metrics", gold.PRODUCT_KEYS, gold.PRODUCT_SUMS
    _, old = _touched(stored, change, table)
    lines = gold.product_sums(change.lines, "_sign").selectExpr(*keys, *_signed(sums), "_sign", "min_price", "max_price")
    parts = old.selectExpr(*keys, *sums, "0 AS _sign", "min_price", "max_price").unionByName(lines)
    prices = [F.expr(f"{f}(IF(_sign = {sign}, {f}_price, NULL)) AS {name}_{f}")
              for name, sign in (("old", 0), ("removed", -1), ("added", 1)) for f in ("min", "max")]
    # One row for each touched group, those without lines left included; read three times below.
    touched = _store_small(gold.add_up(parts, keys, sums, *prices), f"{root.rstrip('/')}/_work/{uuid.uuid4().hex}")
    merged = touched.where("_lines > 0").selectExpr(
        "*", "least(old_min, added_min) AS min_price", "greatest(old_max, added_max) AS max_price")
    # The old extreme went and no new line reaches it: another line of the group may hold the next one.
    gone = """coalesce(removed_min = old_min AND NOT coalesce(added_min <= old_min, false)
                       OR removed_max = old_max AND NOT coalesce(added_max >= old_max, false), false)"""
    lost = merged.where(gone).select(*keys)
    path = write_change(gold.product_metrics(merged), touched, root, table, number)
    if lost.isEmpty():
        return (path,)
    rows = change.fact.join(with_prefix(lost, table, "_of_"), same_keys(table, "_of_"), "left_semi")
    return path, write_change(gold.product_totals(rows), lost, root, table, number + 1)
