"""Reference SQL (DuckDB dialect) for the gold tables over the stored fact table ``order_fact``."""


def exact_mean_sql(expr: str, scale_in: int, places: int, precision: int = 16,
                   factor: int = 1) -> str:
    """``factor`` times the mean of ``expr`` (a decimal of scale ``scale_in``).

    Rounded half away from zero to ``places`` from the exact value.
    """
    unit = 10 ** scale_in
    out = 10 ** places
    s = f"sum(CAST(({expr}) * {unit} AS HUGEINT))"
    d = f"(count({expr}) * {unit})"
    return (f"CASE WHEN count({expr}) > 0 THEN CAST(CAST(sign({s}) * ((2 * abs({s}) * {out * factor}"
            f" + {d}) // (2 * {d})) AS DECIMAL(38,0)) / {out} AS DECIMAL({precision},{places})) END")


def exact_ratio_sql(num: str, den: str, places: int, precision: int = 16) -> str:
    """Integer ``num / den`` rounded half away from zero; NULL when ``den`` is 0."""
    out = 10 ** places
    return (f"CASE WHEN ({den}) <> 0 THEN CAST(CAST(sign({num}) * sign({den}) * "
            f"((2 * abs(CAST({num} AS HUGEINT)) * {out} + abs({den})) // (2 * abs({den})))"
            f" AS DECIMAL(38,0)) / {out} AS DECIMAL({precision},{places})) END")


GOLD_CTES = f"""daily_sales_metrics AS (
  SELECT order_date, day_name, customer_state,
         CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
         CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers,
         CAST(sum(order_item_id) AS BIGINT) AS total_line_items,
         CAST(sum(price) AS DECIMAL(22,2)) AS total_revenue,
         {exact_mean_sql('price', 2, 2)} AS avg_order_value,
         CAST(sum(freight_value) AS DECIMAL(22,2)) AS total_freight,
         CAST(sum(total_item_value) AS DECIMAL(23,2)) AS total_gmv,
         CAST(count(DISTINCT CASE WHEN is_delivered THEN order_id END) AS BIGINT)
           AS delivered_orders,
         CAST(count(DISTINCT CASE WHEN delivery_delay_days > 0 THEN order_id END) AS BIGINT)
           AS late_orders,
         {exact_mean_sql('CASE WHEN is_delivered THEN delivery_delay_days END', 0, 2)}
           AS avg_delay_days,
         {exact_mean_sql('review_score', 0, 2)} AS avg_review_score,
         CAST(count(CASE WHEN has_review THEN 1 END) AS BIGINT) AS reviews_received,
         CAST(count(CASE WHEN is_positive_review THEN 1 END) AS BIGINT) AS positive_reviews
  FROM order_fact
  GROUP BY order_date, day_name, customer_state
),
product_performance_metrics AS (
  SELECT product_id, category_english, seller_id, seller_state,
         CAST(count(DISTINCT order_id) AS BIGINT) AS order_count,
         CAST(sum(order_item_id) AS BIGINT) AS total_units_sold,
         CAST(sum(price) AS DECIMAL(22,2)) AS total_revenue,
         {exact_mean_sql('price', 2, 2)} AS avg_price,
         min(price) AS min_price,
         max(price) AS max_price,
         CAST(sum(freight_value) AS DECIMAL(22,2)) AS total_freight,
         {exact_mean_sql('freight_value', 2, 2)} AS avg_freight,
         {exact_mean_sql('freight_ratio', 4, 4)} AS avg_freight_ratio,
         {exact_mean_sql('review_score', 0, 2)} AS avg_review_score,
         CAST(count(CASE WHEN has_review THEN 1 END) AS BIGINT) AS reviews_received,
         CAST(count(CASE WHEN is_positive_review THEN 1 END) AS BIGINT) AS positive_reviews,
         {exact_ratio_sql('count(CASE WHEN is_positive_review THEN 1 END)',
                          'count(CASE WHEN has_review THEN 1 END)', 4)} AS satisfaction_rate,
         {exact_mean_sql('CASE WHEN is_delivered THEN delivery_delay_days END', 0, 2)}
           AS avg_delivery_delay_days
  FROM order_fact
  GROUP BY product_id, category_english, seller_id, seller_state
)
"""

DAILY_SALES_METRICS_SQL = f"WITH {GOLD_CTES} SELECT * FROM daily_sales_metrics"

PRODUCT_PERFORMANCE_METRICS_SQL = f"WITH {GOLD_CTES} SELECT * FROM product_performance_metrics"
