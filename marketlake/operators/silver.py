"""Silver tables: enriched orders, enriched lines and the line-level fact table.

Nothing is deduplicated: a repeated row on either side of a join multiplies
the output, exactly as an inner or left join of the raw tables does.

Plan notes. The joins are plain equi-joins and the join method is left to
Catalyst, which broadcasts a side only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles both sides.
Payments and reviews are rolled up to one row per order
before they meet the lines, so they cannot fan out. The three joins of the
fact table share the key ``order_id``, so the lines are shuffled once on it.
Lines without a seller are spread over all tasks of the seller join; adaptive execution splits what remains skewed (one seller may hold a
large share of all lines).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.timefns import calendar_day_diff

ORDERS_ENRICHED_COLUMNS = (
    "order_id", "customer_id", "order_status", "order_timestamp", "order_date", "day_name",
    "order_hour", "order_delivered_customer_date", "order_estimated_delivery_date",
    "delivery_delay_days", "is_delivered", "customer_unique_id", "customer_city",
    "customer_state", "customer_zip_code_prefix",
)

ORDER_ITEMS_ENRICHED_COLUMNS = (
    "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price",
    "freight_value", "total_item_value", "freight_ratio", "product_category_name",
    "category_english", "product_weight_g", "product_photos_qty", "seller_city", "seller_state",
    "seller_zip_code_prefix",
)

ORDER_FACT_COLUMNS = (
    "order_id", "customer_id", "customer_unique_id", "customer_city", "customer_state",
    "customer_zip_code_prefix", "order_status", "order_timestamp", "order_date", "day_name",
    "order_hour", "is_delivered", "delivery_delay_days", "order_estimated_delivery_date",
    "order_delivered_customer_date", "order_item_id", "product_id", "seller_id", "seller_city",
    "seller_state", "product_category_name", "category_english", "product_weight_g",
    "product_photos_qty", "shipping_limit_date", "price", "freight_value", "total_item_value",
    "freight_ratio", "payment_type", "payment_installments", "payment_value", "review_score",
    "has_review", "is_positive_review",
)


def orders_enriched(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders with customer geography, calendar fields, delivery delay and delivered flag.

    Inner join on ``customer_id``: orders without a known customer drop out.
    ``delivery_delay_days`` counts calendar days from the estimate to the
    delivery, positive when late. ``is_delivered`` is an exact match on
    ``'delivered'`` and NULL when the status is NULL.
    """
    o = orders.where(F.col("order_id").isNotNull()).select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        "order_delivered_customer_date", "order_estimated_delivery_date")
    c = customers.select("customer_id", "customer_unique_id", "customer_city",
                         "customer_state", "customer_zip_code_prefix")
    ts = F.col("order_purchase_timestamp")
    joined = o.join(c, "customer_id", "inner")
    return joined.select(
        "order_id",
        "customer_id",
        "order_status",
        ts.alias("order_timestamp"),
        F.to_date(ts).alias("order_date"),
        F.dayname(ts).alias("day_name"),
        F.hour(ts).alias("order_hour"),
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        calendar_day_diff(F.col("order_delivered_customer_date"),
                          F.col("order_estimated_delivery_date")).alias("delivery_delay_days"),
        (F.col("order_status") == F.lit("delivered")).alias("is_delivered"),
        "customer_unique_id",
        "customer_city",
        "customer_state",
        "customer_zip_code_prefix",
    )


def _left_join_spreading_nulls(left: DataFrame, right: DataFrame, key: str, by: str) -> DataFrame:
    """``left`` left-joined to ``right`` on a text ``key``, with NULL keys spread over all tasks.

    A NULL key never matches, yet a join on the key alone would send every such
    row to one task. A second join column has the length of the key, which equal
    keys share, and a hash of ``by`` where the key is NULL.
    """
    spread = F.coalesce(F.length(key), F.hash(by))
    return (left.withColumn("_spread", spread)
            .join(right.withColumn("_spread", F.length(key)), [key, "_spread"], "left")
            .drop("_spread"))


def order_items_enriched(items: DataFrame, products: DataFrame, sellers: DataFrame,
                         translation: DataFrame) -> DataFrame:
    """Order lines with product, seller, English category, line total and freight ratio.

    Lines need an order and a product id. Products, sellers and the category
    translation are all left-joined, so unmatched lookups leave NULLs and
    repeated dimension rows multiply lines.
    """
    i = items.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).select(
        "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date",
        "price", "freight_value")
    p = products.select("product_id", "product_category_name", "product_weight_g",
                        "product_photos_qty")
    s = sellers.select("seller_id", "seller_city", "seller_state", "seller_zip_code_prefix")
    t = translation.select("product_category_name", "product_category_name_english")
    with_product = i.join(p, "product_id", "left")
    joined = _left_join_spreading_nulls(with_product, s, "seller_id", by="order_id") \
        .join(t, "product_category_name", "left")
    price = F.col("price")
    freight = F.col("freight_value")
    return joined.select(
        "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date",
        price.alias("price"), freight.alias("freight_value"),
        (price + freight).alias("total_item_value"),
        F.round(F.try_divide(freight, F.nullif(price, F.lit(0))), 4)
         .cast("decimal(16,4)").alias("freight_ratio"),
        "product_category_name",
        F.coalesce(F.col("product_category_name_english"),
                   F.col("product_category_name")).alias("category_english"),
        "product_weight_g", "product_photos_qty", "seller_city", "seller_state",
        "seller_zip_code_prefix",
    )


def payments_by_order(payments: DataFrame) -> DataFrame:
    """One row per order: greatest payment type, greatest instalments, summed value.

    The type and the instalment count are separate maxima and may come from
    different payments; repeated payment rows count twice in the sum.
    """
    return payments.groupBy("order_id").agg(
        F.max("payment_type").alias("payment_type"),
        F.max("payment_installments").alias("payment_installments"),
        F.sum("payment_value").cast("decimal(22,2)").alias("payment_value"),
    )


def reviews_by_order(reviews: DataFrame) -> DataFrame:
    """One row per order with its best review score (not its latest)."""
    return reviews.groupBy("order_id").agg(F.max("review_score").alias("review_score"))


def order_fact(orders_enriched_df: DataFrame, items_enriched_df: DataFrame,
               payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """The wide fact table: one row per enriched order paired with each of its lines.

    Payments and reviews are rolled up per order first, so each line carries
    its order's whole payment value and best review score.
    """
    o = orders_enriched_df.select(
        "order_id", "customer_id", "customer_unique_id", "customer_city", "customer_state",
        "customer_zip_code_prefix", "order_status", "order_timestamp", "order_date", "day_name",
        "order_hour", "is_delivered", "delivery_delay_days", "order_estimated_delivery_date",
        "order_delivered_customer_date")
    i = items_enriched_df.where(F.col("product_id").isNotNull()).select(
        "order_id", "order_item_id", "product_id", "seller_id", "seller_city", "seller_state",
        "product_category_name", "category_english", "product_weight_g", "product_photos_qty",
        "shipping_limit_date", "price", "freight_value", "total_item_value", "freight_ratio")
    p = payments_by_order(payments)
    r = reviews_by_order(reviews)
    score = F.col("review_score")
    joined = (o.join(i, "order_id", "inner")
               .join(p, "order_id", "left")
               .join(r, "order_id", "left"))
    return joined.select(
        *[c for c in ORDER_FACT_COLUMNS if c not in ("has_review", "is_positive_review")],
        score.isNotNull().alias("has_review"),
        (score >= F.lit(4)).alias("is_positive_review"),
    )


def build_silver(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The three silver tables from the eight raw tables, as lazy frames."""
    oe = orders_enriched(raw["orders"], raw["customers"])
    ie = order_items_enriched(raw["order_items"], raw["products"], raw["sellers"],
                              raw["product_category_name_translation"])
    fact = order_fact(oe, ie, raw["order_payments"], raw["order_reviews"])
    return {"orders_enriched": oe, "order_items_enriched": ie, "order_fact": fact}
