"""Refresh monitoring and data validation.

``history`` is the append-only refresh log (one row per table per refresh) and
``status`` the per-table lag and scheduling state. Only rows of the analytics
schema are reported. Durations count whole-second boundaries crossed, so a
refresh from 0.9 s to 1.1 s lasted one second.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.timefns import as_instant, second_boundaries
from marketlake.operators.gold import DAILY_KEYS

ANALYTICS = "ANALYTICS"


def _analytics(df: DataFrame) -> DataFrame:
    return df.where(F.col("schema_name") == F.lit(ANALYTICS))


def _duration() -> F.Column:
    return second_boundaries(F.col("refresh_start_time"), F.col("refresh_end_time")) \
        .alias("duration_seconds")


def latest_refresh(history: DataFrame) -> DataFrame:
    """The newest refresh of each analytics table, sorted by name.

    ``row_number`` over a per-name window; Catalyst turns the ``rn = 1``
    filter into a per-partition group limit before the shuffle.
    """
    w = Window.partitionBy("name").orderBy(F.col("refresh_start_time").desc(),
                                           F.col("refresh_end_time").desc_nulls_first(),
                                           F.col("refresh_action"), F.col("state"))
    ranked = _analytics(history).select(
        "name", "refresh_action", "state", "refresh_trigger", _duration(),
        "refresh_start_time", F.row_number().over(w).alias("rn"))
    return ranked.where(F.col("rn") == 1).drop("rn").orderBy("name")


def pipeline_health(status: DataFrame) -> DataFrame:
    """Target lag and scheduling state of each analytics table, sorted by name."""
    return _analytics(status).select("name", "target_lag", "scheduling_state",
                                     "last_suspended_on").orderBy("name")


def _hours_before(as_of: dt.datetime | str | None, hours: int) -> F.Column:
    instant = F.current_timestamp() if as_of is None else as_instant(as_of)
    return instant - F.make_dt_interval(F.lit(0), F.lit(hours))


def recent_refreshes(history: DataFrame, as_of: dt.datetime | str | None = None, hours: int = 24,
                     errors: bool = False) -> DataFrame:
    """Analytics refreshes started at or after ``as_of - hours``, newest first.

    ``as_of`` is the present moment unless given. With ``errors`` the error
    message is included, to investigate failures.
    """
    cutoff = _hours_before(as_of, hours)
    rows = _analytics(history).where(F.col("refresh_start_time") >= cutoff)
    cols = ["name", "refresh_action", "state"]
    if errors:
        cols.append("error_message")
    return rows.select(*cols, _duration(), "refresh_start_time") \
        .orderBy(F.desc_nulls_last("refresh_start_time"))


def recent_refresh_errors(history: DataFrame, as_of: dt.datetime | str | None = None,
                          hours: int = 24) -> DataFrame:
    """Recent analytics refreshes with their error messages and durations."""
    return recent_refreshes(history, as_of, hours, errors=True)


def last_refreshes(history: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recent analytics refreshes."""
    return (_analytics(history)
            .orderBy(F.desc_nulls_last("refresh_start_time"), F.asc("name"))
            .limit(n)
            .select("name", "refresh_action", "state", "refresh_trigger", _duration()))


def monitoring_summary(status: DataFrame, history: DataFrame) -> DataFrame:
    """Each analytics table's lag and state with its latest refresh action, state and duration."""
    latest = latest_refresh(history).select(
        "name", "refresh_action", "state", "duration_seconds")
    return (_analytics(status).select("name", "target_lag", "scheduling_state")
            .join(latest, "name", "left")
            .select("name", "target_lag", "scheduling_state", "refresh_action", "state",
                    "duration_seconds")
            .orderBy("name"))


def table_counts(tables: dict[str, DataFrame], label: str = "name",
                 value: str = "row_count") -> DataFrame:
    """One ``(label, value)`` row per named table with its row count.

    Each table is counted by its own aggregate; the one-row results are
    stacked with ``unionByName``.
    """
    parts = [df.agg(F.count(F.lit(1)).alias(value)).select(F.lit(name).alias(label), value)
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_overview(status: DataFrame, derived: dict[str, DataFrame]) -> DataFrame:
    """Each analytics table's target lag, scheduling state and current row count."""
    counts = table_counts(derived)
    return (_analytics(status).select("name", "target_lag", "scheduling_state")
            .join(F.broadcast(counts), "name", "left")
            .select("name", "target_lag", "scheduling_state", "row_count")
            .orderBy("name"))


def store_overview(status: DataFrame, history: DataFrame, derived: dict[str, DataFrame],
                   as_of: dt.datetime | str | None = None, hours: int = 24) -> DataFrame:
    """Everything to know about each derived table of a store at a glance.

    Lag and scheduling state, action and state of the latest refresh, how many
    refreshes started in the last ``hours`` (up to the present moment unless
    ``as_of`` is given), and the rows now stored. A table that was never
    refreshed or stored has NULL or 0 there.
    """
    recent = _analytics(history).groupBy("name").agg(
        F.count_if(F.col("refresh_start_time") >= _hours_before(as_of, hours)).alias("recent_refreshes"))
    latest = latest_refresh(history).select("name", "refresh_action", "state")
    return (pipeline_health(status).join(latest, "name", "left").join(recent, "name", "left")
            .join(table_counts(derived), "name", "left")
            .select("name", "target_lag", "scheduling_state", "last_suspended_on", "refresh_action", "state",
                    F.coalesce("recent_refreshes", F.lit(0)).alias("recent_refreshes"), "row_count")
            .orderBy("name"))


def daily_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What a refresh changed in the daily table: one row per group that differs.

    ``change`` is ``added``, ``removed`` or ``changed``; orders and revenue are
    given before and after. NULL keys and values count as equal to each other.
    """
    values = [c for c in before.columns if c not in DAILY_KEYS]

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(*[F.col(k).alias(f"{name}_{k}") for k in DAILY_KEYS], F.struct(*values).alias(name))

    same = reduce(F.Column.__and__, [F.col(f"before_{k}").eqNullSafe(F.col(f"after_{k}")) for k in DAILY_KEYS])
    both = side(before, "before").join(side(after, "after"), same, "full")
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    return both.where(~F.col("before").eqNullSafe(F.col("after"))).select(
        *[F.when(F.col("after").isNull(), F.col(f"before_{k}")).otherwise(F.col(f"after_{k}")).alias(k) for k in DAILY_KEYS],
        change.alias("change"),
        F.col("before.total_orders").alias("orders_before"), F.col("after.total_orders").alias("orders_after"),
        F.col("before.total_revenue").alias("revenue_before"), F.col("after.total_revenue").alias("revenue_after"))


def raw_row_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """Row counts of the eight raw tables, repeats included, sorted by table name."""
    return table_counts(raw, label="tbl", value="rows").orderBy("tbl")


def derived_table_counts(fact: DataFrame, daily: DataFrame, product: DataFrame) -> DataFrame:
    """Row counts and distinct keys of the fact and gold tables."""
    f = fact.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("order_id").alias("keys"))
    d = daily.agg(F.count(F.lit(1)).alias("rows"))
    p = product.agg(F.count(F.lit(1)).alias("rows"),
                    F.count_distinct("product_id").alias("keys"))
    return (f.select(F.lit("order_fact rows").alias("metric"), F.col("rows").alias("value"))
            .unionByName(d.select(F.lit("daily_sales_metrics rows").alias("metric"),
                                  F.col("rows").alias("value")))
            .unionByName(p.select(F.lit("product_performance rows").alias("metric"),
                                  F.col("rows").alias("value")))
            .unionByName(f.select(F.lit("distinct orders in fact").alias("metric"),
                                  F.col("keys").alias("value")))
            .unionByName(p.select(F.lit("distinct products in perf").alias("metric"),
                                  F.col("keys").alias("value"))))


def validate_refresh(derived: dict[str, DataFrame], top_categories_df: DataFrame) -> DataFrame:
    """Row counts of the five derived tables, distinct fact orders, newest date, top 3 categories.

    ``top_categories_df`` is the category report ranked by revenue; its first
    three rows are listed. Values are text.
    """
    counts = table_counts(derived).select(
        F.concat(F.col("name"), F.lit(" rows")).alias("metric"),
        F.col("row_count").cast("string").alias("value"))
    fact_orders = derived["order_fact"].agg(
        F.count_distinct("order_id").cast("string").alias("value")) \
        .select(F.lit("distinct orders in fact").alias("metric"), "value")
    newest = derived["daily_sales_metrics"].agg(
        F.date_format(F.max("order_date"), "yyyy-MM-dd").alias("value")) \
        .select(F.lit("latest order_date").alias("metric"), "value")
    # The report holds at most three rows; ranking them in one sorted array
    # avoids a window without partitions. NULL revenue sorts last.
    ranked = top_categories_df.select("category_english", "revenue").limit(3).agg(
        F.sort_array(F.collect_list(F.struct(
            F.col("revenue").isNull().alias("no_revenue"),
            (-F.col("revenue")).alias("neg_revenue"),
            F.col("category_english").isNull().alias("no_category"),
            F.col("category_english").alias("category_english")))).alias("ranked"))
    top3 = ranked.select(F.posexplode("ranked").alias("pos", "row")).select(
        F.concat(F.lit("top category "), (F.col("pos") + 1).cast("string")).alias("metric"),
        F.col("row.category_english").alias("value"))
    return counts.unionByName(fact_orders).unionByName(newest).unionByName(top3)


def reconcile_gold_revenue(fact: DataFrame, daily: DataFrame, product: DataFrame) -> DataFrame:
    """Revenue, freight and units summed over the fact table and both gold tables.

    Gold groups hold sums rounded to the cent of cent values, so the three
    totals must agree exactly; ``agrees`` flags a difference.
    """
    f = fact.agg(F.sum("price").alias("revenue"), F.sum("freight_value").alias("freight"),
                 F.sum("order_item_id").alias("units"))
    d = daily.agg(F.sum("total_revenue").alias("revenue"),
                  F.sum("total_freight").alias("freight"),
                  F.sum("total_line_items").alias("units"))
    p = product.agg(F.sum("total_revenue").alias("revenue"),
                    F.sum("total_freight").alias("freight"),
                    F.sum("total_units_sold").alias("units"))

    def stack(df: DataFrame, source: str) -> DataFrame:
        return df.select(F.lit(source).alias("source"), F.stack(
            F.lit(3),
            F.lit("revenue"), F.col("revenue").cast("decimal(32,2)"),
            F.lit("freight"), F.col("freight").cast("decimal(32,2)"),
            F.lit("units"), F.col("units").cast("decimal(32,2)")).alias("measure", "total"))

    long = stack(f, "fact").unionByName(stack(d, "daily")).unionByName(stack(p, "product"))
    wide = long.groupBy("measure").agg(
        F.max(F.when(F.col("source") == "fact", F.col("total"))).alias("fact_total"),
        F.max(F.when(F.col("source") == "daily", F.col("total"))).alias("daily_total"),
        F.max(F.when(F.col("source") == "product", F.col("total"))).alias("product_total"))
    agrees = (F.col("fact_total").eqNullSafe(F.col("daily_total"))
              & F.col("fact_total").eqNullSafe(F.col("product_total")))
    return wide.select("measure", "fact_total", "daily_total", "product_total",
                       agrees.alias("agrees"))
