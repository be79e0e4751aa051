"""Gold tables: daily sales metrics and product performance metrics.

Both aggregate the fact table's lines. The measures keep the source
definitions even where a name suggests otherwise: ``total_line_items`` and
``total_units_sold`` add up line numbers, ``avg_order_value`` is the mean line
price, and review and delay means weigh each line, so one review of a
three-line order counts three times.

Each table is built in two steps. The totals of a group are sums, counts and
extremes; the metrics are worked out from them. Totals of different orders add
up, so a refresh can take those of changed orders out of a group and put the
new ones in, without reading the group's other lines.

Plan notes. Totals are partially aggregated before the shuffle, so a hot key (a
state or seller with a large share of lines) ships one partial row per task, not
its lines. One line of each order is marked in each group (``mark_orders``), while
the lines still lie together by order: distinct orders become plain sums then, and
only customers are counted as distinct values. The stored fact table keeps the marks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.numeric import decimal_type, exact_ratio

DAILY_KEYS = ("order_date", "day_name", "customer_state")
PRODUCT_KEYS = ("product_id", "category_english", "seller_id", "seller_state")

DAILY_COLUMNS = DAILY_KEYS + (
    "total_orders", "unique_customers", "total_line_items", "total_revenue", "avg_order_value",
    "total_freight", "total_gmv", "delivered_orders", "late_orders", "avg_delay_days",
    "avg_review_score", "reviews_received", "positive_reviews",
)

PRODUCT_COLUMNS = PRODUCT_KEYS + (
    "order_count", "total_units_sold", "total_revenue", "avg_price", "min_price", "max_price",
    "total_freight", "avg_freight", "avg_freight_ratio", "avg_review_score", "reviews_received",
    "positive_reviews", "satisfaction_rate", "avg_delivery_delay_days",
)

# Fact columns each gold table reads; selecting them first prunes the scan.
DAILY_INPUT = DAILY_KEYS + (
    "order_id", "customer_id", "order_item_id", "price", "freight_value", "total_item_value",
    "is_delivered", "delivery_delay_days", "review_score", "has_review", "is_positive_review",
)
PRODUCT_INPUT = PRODUCT_KEYS + (
    "order_id", "order_item_id", "price", "freight_value", "freight_ratio", "is_delivered",
    "delivery_delay_days", "review_score", "has_review", "is_positive_review",
)

# Marks on the one line that stands for its order in a daily group, for a delivered or late order there, and in a product group.
ORDER_MARKS = ("_day_order", "_delivered_order", "_late_order", "_product_order")


# Stored next to the metrics: how many values a sum has, and sums that only means show.
DAILY_SUMS = {
    "total_orders": "bigint", "total_line_items": "bigint", "total_revenue": "decimal(22,2)",
    "total_freight": "decimal(22,2)", "total_gmv": "decimal(23,2)", "delivered_orders": "bigint",
    "late_orders": "bigint", "reviews_received": "bigint", "positive_reviews": "bigint",
    "_lines": "bigint", "_prices": "bigint", "_freights": "bigint", "_gmvs": "bigint",
    "_delays": "bigint", "_delay_days": "bigint", "_scores": "bigint", "_score_sum": "bigint",
}
PRODUCT_SUMS = {
    "order_count": "bigint", "total_units_sold": "bigint", "total_revenue": "decimal(22,2)",
    "total_freight": "decimal(22,2)", "reviews_received": "bigint", "positive_reviews": "bigint",
    "_lines": "bigint", "_prices": "bigint", "_freights": "bigint", "_ratios": "bigint",
    "_ratio_sum": "decimal(26,4)", "_delays": "bigint", "_delay_days": "bigint", "_scores": "bigint",
    "_score_sum": "bigint",
}


def _delivered_delay() -> Column:
    return F.when(F.col("is_delivered"), F.col("delivery_delay_days"))


def _line_sums(units: str) -> dict[str, Column]:
    """Sums and counts over lines that both tables hold."""
    return {
        "_lines": F.count(F.lit(1)),
        units: F.sum("order_item_id"),
        "total_revenue": F.sum("price"), "_prices": F.count("price"),
        "total_freight": F.sum("freight_value"), "_freights": F.count("freight_value"),
        "_delay_days": F.sum(_delivered_delay()), "_delays": F.count(_delivered_delay()),
        "_score_sum": F.sum("review_score"), "_scores": F.count("review_score"),
        "reviews_received": F.count_if(F.col("has_review")),
        "positive_reviews": F.count_if(F.col("is_positive_review")),
    }


def _named(columns: dict[str, Column]) -> list[Column]:
    return [c.alias(name) for name, c in columns.items()]


def _mean(total: str, count: str, places: int, integral: bool = False) -> Column:
    """An exact mean from a sum and its count; NULL without values."""
    value = F.col(total).cast("decimal(20,0)") if integral else F.col(total)
    return exact_ratio(value, F.col(count).cast("decimal(20,0)"), places)


def _sum_or_null(total: str, count: str, precision: int = 22) -> Column:
    return F.when(F.col(count) > 0, F.col(total)).cast(decimal_type(precision, 2))


def add_up(totals: DataFrame, keys: tuple[str, ...], sums: dict[str, str], *more: Column) -> DataFrame:
    """Add up totals of the same groups."""
    return totals.groupBy(*keys).agg(
        *[F.expr(f"CAST(coalesce(sum({c}), 0) AS {kind}) AS {c}") for c, kind in sums.items()], *more)


def mark_orders(fact: DataFrame) -> DataFrame:
    """``fact`` with ``ORDER_MARKS``; all lines of an order must be there, or have their marks already."""
    if set(ORDER_MARKS) <= set(fact.columns):
        return fact
    day = Window.partitionBy("order_id", *DAILY_KEYS).orderBy("order_item_id")
    product = Window.partitionBy("order_id", *PRODUCT_KEYS).orderBy("order_item_id")
    whole = day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first = F.row_number().over(day) == 1

    def of_any_line(test: Column) -> Column:
        return first & F.coalesce(F.bool_or(test).over(whole), F.lit(False))

    marks = (first, of_any_line(F.col("is_delivered")), of_any_line(F.col("delivery_delay_days") > 0),
             F.col("order_id").isNotNull() & (F.row_number().over(product) == 1))
    return fact.select("*", *[c.alias(name) for name, c in zip(ORDER_MARKS, marks)])


def daily_sums(fact: DataFrame, *by: str) -> DataFrame:
    """The totals of each purchase date and customer state (and ``by``)."""
    return mark_orders(fact).groupBy(*DAILY_KEYS, *by).agg(*_named(_line_sums("total_line_items") | {
        "total_gmv": F.sum("total_item_value"), "_gmvs": F.count("total_item_value"),
        "total_orders": F.count_if("_day_order"), "delivered_orders": F.count_if("_delivered_order"),
        "late_orders": F.count_if("_late_order"),
    }))


def daily_totals(fact: DataFrame) -> DataFrame:
    """The metrics and all sums behind them per purchase date and customer state."""
    customers = daily_sums(fact, "customer_id")
    return daily_metrics(add_up(customers, DAILY_KEYS, DAILY_SUMS, F.count("customer_id").alias("unique_customers")))


def daily_metrics(totals: DataFrame) -> DataFrame:
    """Work out the daily metrics from totals; the sums behind them stay as further columns."""
    metrics = {
        "total_revenue": _sum_or_null("total_revenue", "_prices"),
        "avg_order_value": _mean("total_revenue", "_prices", 2),
        "total_freight": _sum_or_null("total_freight", "_freights"),
        "total_gmv": _sum_or_null("total_gmv", "_gmvs", 23),
        "avg_delay_days": _mean("_delay_days", "_delays", 2, integral=True),
        "avg_review_score": _mean("_score_sum", "_scores", 2, integral=True),
    }
    hidden = [c for c in DAILY_SUMS if c.startswith("_")]
    return totals.select(*[metrics.get(c, F.col(c)).alias(c) for c in DAILY_COLUMNS], *hidden)


def daily_sales_metrics(fact: DataFrame) -> DataFrame:
    """Sales, delivery and review measures per purchase date and customer state."""
    return daily_totals(fact).select(*DAILY_COLUMNS)


def product_sums(fact: DataFrame, *by: str) -> DataFrame:
    """The totals of each product, category, seller and state (and ``by``)."""
    return mark_orders(fact).groupBy(*PRODUCT_KEYS, *by).agg(*_named(_line_sums("total_units_sold") | {
        "order_count": F.count_if("_product_order"),
        "min_price": F.min("price"), "max_price": F.max("price"),
        "_ratio_sum": F.sum("freight_ratio"), "_ratios": F.count("freight_ratio"),
    })).select(*PRODUCT_KEYS, *by, "min_price", "max_price",
               *[F.expr(f"CAST(coalesce({c}, 0) AS {kind}) AS {c}") for c, kind in PRODUCT_SUMS.items()])


def product_metrics(totals: DataFrame) -> DataFrame:
    """Work out the product metrics from totals; the sums behind them stay as further columns."""
    metrics = {
        "total_revenue": _sum_or_null("total_revenue", "_prices"),
        "avg_price": _mean("total_revenue", "_prices", 2),
        "total_freight": _sum_or_null("total_freight", "_freights"),
        "avg_freight": _mean("total_freight", "_freights", 2),
        "avg_freight_ratio": _mean("_ratio_sum", "_ratios", 4),
        "avg_review_score": _mean("_score_sum", "_scores", 2, integral=True),
        "satisfaction_rate": exact_ratio(F.col("positive_reviews"), F.col("reviews_received"), 4, integral=True),
        "avg_delivery_delay_days": _mean("_delay_days", "_delays", 2, integral=True),
    }
    hidden = [c for c in PRODUCT_SUMS if c.startswith("_")]
    return totals.select(*[metrics.get(c, F.col(c)).alias(c) for c in PRODUCT_COLUMNS], *hidden)


def product_totals(fact: DataFrame) -> DataFrame:
    """The metrics and all sums behind them per product, category, seller and state."""
    return product_metrics(product_sums(fact))


def product_performance_metrics(fact: DataFrame) -> DataFrame:
    """Volume, price, freight, satisfaction and delay per product, category, seller and state."""
    return product_totals(fact).select(*PRODUCT_COLUMNS)
