"""Audits across the raw tables: late deliveries, payments, lost lines, returning customers.

Nothing is deduplicated: a repeated raw row counts each time. Every side of a
join is combined per key before it is shuffled, unless its single rows matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.timefns import month_start

OUTCOMES = ("no product id", "unknown order", "unknown customer", "kept once", "multiplied")


def late_delivery_causes(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller, the delivered lines that came late and who held them up.

    A line is late when its order arrived on a later calendar day than
    estimated. The seller is the cause when the carrier got the parcel after the
    shipping limit, else the carrier; the cause is unknown without either time.
    """
    headers = orders.where("order_status = 'delivered'").select(
        "order_id", "order_delivered_carrier_date",
        (F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")).alias("late"))
    lines = items.select("order_id", "seller_id", "shipping_limit_date").join(headers, "order_id")
    overdue = F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")
    return lines.groupBy("seller_id").agg(
        F.count("*").alias("delivered_lines"),
        F.count_if("late").alias("late_lines"),
        F.count_if(F.col("late") & overdue).alias("late_by_seller"),
        F.count_if(F.col("late") & ~overdue).alias("late_by_carrier"),
        F.count_if(F.col("late") & overdue.isNull()).alias("late_unknown"))


def reconcile_order_payments(items: DataFrame, payments: DataFrame) -> DataFrame:
    """What each order is worth, what was paid for it, and the difference.

    Orders with lines only or payments only are listed too. Both tables go
    through one aggregation, so lines and payments cannot multiply each other.
    """
    value = items.select("order_id", (F.col("price") + F.col("freight_value")).alias("value"))
    paid = payments.select("order_id", F.col("payment_value").alias("paid"))
    totals = value.unionByName(paid, allowMissingColumns=True).groupBy("order_id").agg(
        F.sum("value").cast("decimal(23,2)").alias("order_value"),
        F.sum("paid").cast("decimal(22,2)").alias("paid_value"))
    none = F.lit(0).cast("decimal(22,2)")
    difference = F.coalesce("paid_value", none) - F.coalesce("order_value", none)
    return totals.withColumn("difference", difference.cast("decimal(24,2)"))


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    """How many customers of each first month order again, by months since then.

    ``fact`` is read twice, so pass a stored table.
    """
    rows = fact.where("customer_unique_id IS NOT NULL AND order_date IS NOT NULL").select(
        "customer_unique_id", "order_id", "price", month_start(F.col("order_date")).alias("month"))
    first = rows.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int")
    groups = rows.join(first, "customer_unique_id").groupBy("cohort_month", since.alias("months_since")).agg(
        F.count_distinct("customer_unique_id").alias("customers"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("price").cast("decimal(22,2)").alias("revenue"))
    # A cohort is largest in its first month, where all of its customers ordered.
    size = F.max("customers").over(Window.partitionBy("cohort_month"))
    return groups.withColumn("retention", F.col("customers") / size)


def _matches(name: str) -> Column:
    """Rows that a left join yields per row, by the number of matches."""
    return F.greatest(F.coalesce(name, F.lit(0)), F.lit(1))


def trace_lines_to_fact(raw: dict[str, DataFrame]) -> DataFrame:
    """What becomes of every raw order line on its way into the fact table.

    One row per outcome, in lines and revenue. The fact rows of a line are the
    product of its matches in each table, so the fact table is not built.
    """
    customers = raw["customers"].groupBy("customer_id").agg(F.count("*").alias("customers"))
    headers = raw["orders"].select("order_id", "customer_id").join(customers, "customer_id", "left") \
        .groupBy("order_id").agg(F.coalesce(F.sum("customers"), F.lit(0)).alias("headers"))
    names = raw["product_category_name_translation"].groupBy("product_category_name").agg(
        F.count("*").alias("names"))
    products = raw["products"].select("product_id", "product_category_name") \
        .join(names, "product_category_name", "left") \
        .groupBy("product_id").agg(F.sum(_matches("names")).alias("products"))
    sellers = raw["sellers"].groupBy("seller_id").agg(F.count("*").alias("sellers"))
    # Equal lines meet the other tables once, however often they occur.
    lines = raw["order_items"].groupBy("order_id", "product_id", "seller_id").agg(
        F.count("*").alias("lines"), F.sum("price").alias("revenue"))
    kept = F.col("headers") * _matches("products") * _matches("sellers")
    outcome = (F.when(F.col("product_id").isNull(), OUTCOMES[0])
               .when(F.col("headers").isNull(), OUTCOMES[1])
               .when(F.col("headers") == 0, OUTCOMES[2])
               .when(kept == 1, OUTCOMES[3]).otherwise(OUTCOMES[4]))
    traced = (lines.join(headers, "order_id", "left").join(products, "product_id", "left")
              .join(sellers, "seller_id", "left")
              .select(outcome.alias("outcome"), "lines", "revenue",
                      F.when(outcome.isin(*OUTCOMES[3:]), kept).otherwise(0).alias("copies")))
    found = traced.groupBy("outcome").agg(
        F.sum("lines").alias("raw_lines"), F.sum("revenue").alias("raw_revenue"),
        F.sum(F.col("lines") * F.col("copies")).alias("fact_lines"),
        F.sum(F.col("revenue") * F.col("copies")).alias("fact_revenue"))
    outcomes = found.sparkSession.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    types = {"raw_lines": "bigint", "raw_revenue": "decimal(22,2)", "fact_lines": "bigint",
             "fact_revenue": "decimal(22,2)"}
    return outcomes.join(found, "outcome", "left").select(
        "outcome", *[F.coalesce(F.col(c), F.lit(0)).cast(t).alias(c) for c, t in types.items()])
