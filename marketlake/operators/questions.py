"""Answers to the business questions the analysts ask of the marketplace tables.

Each answer is one aggregation over a gold table or the fact table. Questions
about lines (delays, scores, freight shares) read the fact table; questions
about sellers, categories and days read the gold tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.numeric import double_mean
from marketlake.functions.timefns import as_date, month_start

WEEKEND_DAYS = ("Sat", "Sun")


def daily_revenue_trend(daily: DataFrame, as_of: dt.date | str, days: int = 30) -> DataFrame:
    """Revenue and orders per date in the ``days`` days up to and including ``as_of``."""
    end = as_date(as_of)
    start = end - dt.timedelta(days=days)
    d = F.col("order_date")
    return (daily.where((d > F.lit(start)) & (d <= F.lit(end)))
            .groupBy("order_date").agg(
                F.sum("total_revenue").cast("decimal(32,2)").alias("revenue"),
                F.sum("total_orders").alias("orders"))
            .orderBy("order_date"))


def _delivered_lines(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("is_delivered") & F.col("delivery_delay_days").isNotNull())


def state_delivery_delays(fact: DataFrame) -> DataFrame:
    """Line-weighted mean delivery delay of delivered lines per customer state, worst first."""
    return (_delivered_lines(fact).groupBy("customer_state").agg(
                double_mean("delivery_delay_days").alias("avg_delay_days"),
                F.count("*").alias("delivered_lines"))
            .orderBy(F.desc_nulls_last("avg_delay_days"), F.asc_nulls_last("customer_state")))


def category_delivery_delays(fact: DataFrame) -> DataFrame:
    """Line-weighted mean delivery delay of delivered lines per category, worst first."""
    return (_delivered_lines(fact).groupBy("category_english").agg(
                double_mean("delivery_delay_days").alias("avg_delay_days"),
                F.count("*").alias("delivered_lines"))
            .orderBy(F.desc_nulls_last("avg_delay_days"), F.asc_nulls_last("category_english")))


def weekend_vs_weekday(daily: DataFrame, as_of: dt.date | str | None = None,
                       months: int | None = None) -> DataFrame:
    """Orders and orders per active day on weekends against weekdays.

    With ``as_of`` and ``months``, only dates in the ``months`` months up to
    ``as_of`` count.
    """
    d = daily
    if as_of is not None and months is not None:
        end = as_date(as_of)
        d = d.where((F.col("order_date") > F.add_months(F.lit(end), -months))
                    & (F.col("order_date") <= F.lit(end)))
    period = F.when(F.col("day_name").isin(*WEEKEND_DAYS), F.lit("weekend")) \
              .otherwise(F.lit("weekday"))
    agg = d.groupBy(period.alias("period")).agg(
        F.sum("total_orders").alias("orders"),
        F.count_distinct("order_date").alias("active_days"))
    return agg.select("period", "orders", "active_days",
                      F.try_divide(F.col("orders").cast("double"),
                                   F.col("active_days").cast("double")).alias("orders_per_day"))


def top_sellers_by_satisfaction(product: DataFrame, min_reviews: int = 50) -> DataFrame:
    """Sellers by share of positive reviews, among sellers with at least ``min_reviews``."""
    agg = product.groupBy("seller_id").agg(
        F.sum("reviews_received").alias("reviews"),
        F.sum("positive_reviews").alias("positive"))
    return (agg.where(F.col("reviews") >= F.lit(min_reviews))
            .select("seller_id", "reviews", "positive",
                    F.try_divide(F.col("positive").cast("double"),
                                 F.col("reviews").cast("double")).alias("satisfaction"))
            .orderBy(F.desc_nulls_last("satisfaction"), F.asc_nulls_last("seller_id")))


def top_sellers_by_revenue(product: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` sellers with most revenue, with their share of positive reviews."""
    agg = product.groupBy("seller_id").agg(
        F.sum("total_revenue").cast("decimal(32,2)").alias("revenue"),
        F.sum("reviews_received").alias("reviews"),
        F.sum("positive_reviews").alias("positive"))
    return (agg.select("seller_id", "revenue", "reviews",
                       F.try_divide(F.col("positive").cast("double"),
                                    F.col("reviews").cast("double")).alias("satisfaction"))
            .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("seller_id"))
            .limit(n))


def high_value_payment_types(fact: DataFrame, min_order_value: float | str = "1000.00") -> DataFrame:
    """Orders whose summed line price reaches ``min_order_value``, counted per payment type.

    Order value is the sum of line prices, not the payment value, which
    repeats on every line. An order's lines share one payment type, the
    greatest of its payments, so each order lands in one group.
    """
    orders = fact.groupBy("order_id", "payment_type").agg(F.sum("price").alias("order_value"))
    high = orders.where(F.col("order_value") >= F.lit(min_order_value).cast("decimal(22,2)"))
    return high.groupBy("payment_type").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("order_value").cast("decimal(32,2)").alias("order_value"))


def categories_over_freight_ratio(product: DataFrame, ratio: float = 0.20) -> DataFrame:
    """Categories whose unweighted mean of ``avg_freight_ratio`` exceeds ``ratio``."""
    agg = product.groupBy("category_english").agg(
        double_mean("avg_freight_ratio").alias("avg_freight_ratio"),
        F.count("*").alias("product_rows"))
    return agg.where(F.col("avg_freight_ratio") > F.lit(float(ratio)))


def review_score_by_state(fact: DataFrame) -> DataFrame:
    """Line-level mean review score per customer state; a reviewed line counts once per line."""
    return fact.groupBy("customer_state").agg(
        double_mean("review_score").alias("avg_review_score"),
        F.count("review_score").alias("scored_lines"))


def freight_ratio_by_state(fact: DataFrame, side: str = "customer") -> DataFrame:
    """Summed freight over summed price per customer (or seller) state, highest first."""
    if side not in ("customer", "seller"):
        raise ValueError("side must be 'customer' or 'seller'")
    key = f"{side}_state"
    agg = fact.groupBy(key).agg(
        F.sum("freight_value").cast("decimal(22,2)").alias("total_freight"),
        F.sum("price").cast("decimal(22,2)").alias("total_price"))
    return (agg.select(key, "total_freight", "total_price",
                       F.try_divide(F.col("total_freight").cast("double"),
                                    F.nullif(F.col("total_price"), F.lit(0)).cast("double"))
                       .alias("freight_ratio"))
            .orderBy(F.desc_nulls_last("freight_ratio"), F.asc_nulls_last(key)))


def monthly_revenue_by_payment(fact: DataFrame) -> DataFrame:
    """Line revenue and distinct orders per month and payment type."""
    return (fact.groupBy(month_start(F.col("order_date")).alias("month"), "payment_type").agg(
                F.sum("price").cast("decimal(22,2)").alias("revenue"),
                F.count_distinct("order_id").alias("orders"))
            .orderBy("month", F.asc_nulls_last("payment_type")))
