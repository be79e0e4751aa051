"""Reference SQL (DuckDB dialect) for the reports, used to test the Spark code."""

from marketlake.operators.gold_sql import GOLD_CTES, exact_mean_sql, exact_ratio_sql

REVENUE_BY_STATE_SQL = f"""WITH {GOLD_CTES}
SELECT customer_state, CAST(sum(total_revenue) AS DECIMAL(32,2)) AS revenue,
       CAST(sum(total_orders) AS BIGINT) AS orders,
       {exact_mean_sql('avg_review_score', 2, 2)} AS avg_score
FROM daily_sales_metrics GROUP BY customer_state
ORDER BY revenue DESC NULLS LAST, customer_state ASC NULLS LAST LIMIT 10"""

TOP_CATEGORIES_SQL = f"""WITH {GOLD_CTES}
SELECT category_english, CAST(sum(total_revenue) AS DECIMAL(32,2)) AS revenue,
       CAST(sum(total_units_sold) AS BIGINT) AS units_sold,
       {exact_mean_sql('avg_review_score', 2, 2)} AS avg_score,
       {exact_mean_sql('satisfaction_rate', 4, 1, factor=100)} AS satisfaction_pct
FROM product_performance_metrics GROUP BY category_english
ORDER BY revenue DESC NULLS LAST, category_english ASC NULLS LAST LIMIT 15"""

DELIVERY_BY_WEEKDAY_SQL = f"""WITH {GOLD_CTES}
SELECT day_name, CAST(sum(total_orders) AS BIGINT) AS orders,
       {exact_mean_sql('avg_delay_days', 2, 2)} AS avg_delay,
       CAST(sum(late_orders) AS BIGINT) AS late_orders,
       {exact_ratio_sql('sum(late_orders) * 100', 'sum(total_orders)', 1)} AS late_pct
FROM daily_sales_metrics GROUP BY day_name
ORDER BY avg_delay DESC NULLS LAST, day_name ASC NULLS LAST"""

HIGH_FREIGHT_CATEGORIES_SQL = f"""WITH {GOLD_CTES}
SELECT category_english,
       {exact_mean_sql('avg_freight_ratio', 4, 1, factor=100)} AS avg_freight_pct_of_price,
       {exact_mean_sql('avg_freight', 2, 2)} AS avg_freight_brl,
       {exact_mean_sql('avg_price', 2, 2)} AS avg_price_brl
FROM product_performance_metrics WHERE order_count >= 10 GROUP BY category_english
ORDER BY avg_freight_pct_of_price DESC NULLS LAST, category_english ASC NULLS LAST LIMIT 10"""

SELLER_SCORECARDS_SQL = f"""WITH {GOLD_CTES}
SELECT * FROM (
  SELECT seller_id, seller_state, CAST(sum(total_units_sold) AS BIGINT) AS units,
         CAST(sum(total_revenue) AS DECIMAL(32,2)) AS revenue,
         {exact_mean_sql('avg_review_score', 2, 2)} AS avg_score,
         {exact_mean_sql('satisfaction_rate', 4, 1, factor=100)} AS satisfaction_pct,
         {exact_mean_sql('avg_delivery_delay_days', 2, 2)} AS avg_delay
  FROM product_performance_metrics GROUP BY seller_id, seller_state
) WHERE units >= 50
ORDER BY satisfaction_pct DESC NULLS LAST, units DESC NULLS LAST,
         seller_id ASC NULLS LAST, seller_state ASC NULLS LAST LIMIT 20"""

MONTHLY_REVENUE_SQL = f"""WITH {GOLD_CTES}
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
       CAST(sum(total_orders) AS BIGINT) AS orders,
       CAST(sum(total_revenue) AS DECIMAL(32,2)) AS revenue,
       {exact_mean_sql('avg_review_score', 2, 2)} AS avg_score
FROM daily_sales_metrics GROUP BY 1 ORDER BY month"""

LATEST_DAILY_METRICS_SQL = f"""WITH {GOLD_CTES}
SELECT * FROM daily_sales_metrics
ORDER BY order_date DESC NULLS LAST, customer_state ASC NULLS LAST, day_name ASC NULLS LAST
LIMIT 5"""

TOP_PRODUCTS_SQL = f"""WITH {GOLD_CTES}
SELECT product_id, category_english, seller_id, seller_state, order_count, total_units_sold,
       total_revenue, avg_review_score, satisfaction_rate
FROM product_performance_metrics
ORDER BY total_revenue DESC NULLS LAST, product_id ASC NULLS LAST, seller_id ASC NULLS LAST,
         category_english ASC NULLS LAST, seller_state ASC NULLS LAST
LIMIT 10"""
