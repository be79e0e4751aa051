"""Written reports over the gold tables.

Means here are unweighted means of gold rows, which are themselves rounded
means; that is the definition of these reports, not an approximation.
Rankings put NULL last and break ties by the group keys so that a cut at
``n`` is repeatable. Top-n reports plan as ``TakeOrderedAndProject``: each
task keeps its own n best rows and only those reach the final merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.numeric import exact_ratio, mean_of, rounded_sum
from marketlake.functions.timefns import month_start


def revenue_by_state(daily: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` customer states by revenue, with orders and mean daily review score."""
    return (daily.groupBy("customer_state").agg(
                rounded_sum("total_revenue", precision=32).alias("revenue"),
                F.sum("total_orders").alias("orders"),
                mean_of("avg_review_score", 2).alias("avg_score"))
            .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("customer_state"))
            .limit(n))


def top_categories(product: DataFrame, n: int = 15) -> DataFrame:
    """Top ``n`` categories by revenue, with units, mean score and satisfaction percentage."""
    return (product.groupBy("category_english").agg(
                rounded_sum("total_revenue", precision=32).alias("revenue"),
                F.sum("total_units_sold").alias("units_sold"),
                mean_of("avg_review_score", 2).alias("avg_score"),
                mean_of("satisfaction_rate", 1, scale_by=100).alias("satisfaction_pct"))
            .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("category_english"))
            .limit(n))


def delivery_by_weekday(daily: DataFrame) -> DataFrame:
    """Orders, mean delay, late orders and late percentage per weekday, worst delay first."""
    agg = daily.groupBy("day_name").agg(
        F.sum("total_orders").alias("orders"),
        mean_of("avg_delay_days", 2).alias("avg_delay"),
        F.sum("late_orders").alias("late_orders"))
    return (agg.select(
                "day_name", "orders", "avg_delay", "late_orders",
                exact_ratio(F.col("late_orders"), F.col("orders"), 1, integral=True, scale_by=100)
                .alias("late_pct"))
            .orderBy(F.desc_nulls_last("avg_delay"), F.asc_nulls_last("day_name")))


def high_freight_categories(product: DataFrame, min_orders: int = 10, n: int = 10) -> DataFrame:
    """Categories whose freight is the largest share of price, over rows with enough orders.

    The order threshold filters product-seller rows before they are grouped.
    """
    return (product.where(F.col("order_count") >= F.lit(min_orders))
            .groupBy("category_english").agg(
                mean_of("avg_freight_ratio", 1, scale_by=100).alias("avg_freight_pct_of_price"),
                mean_of("avg_freight", 2).alias("avg_freight_brl"),
                mean_of("avg_price", 2).alias("avg_price_brl"))
            .orderBy(F.desc_nulls_last("avg_freight_pct_of_price"),
                     F.asc_nulls_last("category_english"))
            .limit(n))


def seller_scorecards(product: DataFrame, min_units: int = 50, n: int = 20) -> DataFrame:
    """Per seller: units, revenue, score, satisfaction and delay; best satisfaction, then units."""
    return (product.groupBy("seller_id", "seller_state").agg(
                F.sum("total_units_sold").alias("units"),
                rounded_sum("total_revenue", precision=32).alias("revenue"),
                mean_of("avg_review_score", 2).alias("avg_score"),
                mean_of("satisfaction_rate", 1, scale_by=100).alias("satisfaction_pct"),
                mean_of("avg_delivery_delay_days", 2).alias("avg_delay"))
            .where(F.col("units") >= F.lit(min_units))
            .orderBy(F.desc_nulls_last("satisfaction_pct"), F.desc_nulls_last("units"),
                     F.asc_nulls_last("seller_id"), F.asc_nulls_last("seller_state"))
            .limit(n))


def monthly_revenue(daily: DataFrame) -> DataFrame:
    """Orders, revenue and mean daily review score per calendar month, oldest first."""
    return (daily.groupBy(month_start(F.col("order_date")).alias("month")).agg(
                F.sum("total_orders").alias("orders"),
                rounded_sum("total_revenue", precision=32).alias("revenue"),
                mean_of("avg_review_score", 2).alias("avg_score"))
            .orderBy(F.asc_nulls_last("month")))


def latest_daily_metrics(daily: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest daily rows (rows, not dates)."""
    return daily.orderBy(F.desc_nulls_last("order_date"), F.asc_nulls_last("customer_state"),
                         F.asc_nulls_last("day_name")).limit(n)


def top_products(product: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` product-seller rows with the most revenue."""
    return (product.select("product_id", "category_english", "seller_id", "seller_state",
                           "order_count", "total_units_sold", "total_revenue",
                           "avg_review_score", "satisfaction_rate")
            .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("product_id"),
                     F.asc_nulls_last("seller_id"), F.asc_nulls_last("category_english"),
                     F.asc_nulls_last("seller_state"))
            .limit(n))
