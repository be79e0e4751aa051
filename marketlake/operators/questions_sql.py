"""Reference SQL (DuckDB dialect) for the business questions, used to test the Spark code."""

from marketlake.operators.gold_sql import GOLD_CTES

DAILY_REVENUE_TREND_SQL = f"""WITH {GOLD_CTES}
SELECT order_date, CAST(sum(total_revenue) AS DECIMAL(32,2)) AS revenue,
       CAST(sum(total_orders) AS BIGINT) AS orders
FROM daily_sales_metrics
WHERE order_date > DATE '2024-05-31' AND order_date <= DATE '2024-06-30'
GROUP BY order_date ORDER BY order_date"""

STATE_DELIVERY_DELAYS_SQL = f"""WITH {GOLD_CTES}
SELECT customer_state, avg(delivery_delay_days) AS avg_delay_days,
       CAST(count(*) AS BIGINT) AS delivered_lines
FROM order_fact WHERE is_delivered AND delivery_delay_days IS NOT NULL
GROUP BY customer_state ORDER BY avg_delay_days DESC NULLS LAST, customer_state ASC NULLS LAST"""

CATEGORY_DELIVERY_DELAYS_SQL = f"""WITH {GOLD_CTES}
SELECT category_english, avg(delivery_delay_days) AS avg_delay_days,
       CAST(count(*) AS BIGINT) AS delivered_lines
FROM order_fact WHERE is_delivered AND delivery_delay_days IS NOT NULL
GROUP BY category_english
ORDER BY avg_delay_days DESC NULLS LAST, category_english ASC NULLS LAST"""

WEEKEND_VS_WEEKDAY_SQL = f"""WITH {GOLD_CTES}
SELECT CASE WHEN day_name IN ('Sat', 'Sun') THEN 'weekend' ELSE 'weekday' END AS period,
       CAST(sum(total_orders) AS BIGINT) AS orders,
       CAST(count(DISTINCT order_date) AS BIGINT) AS active_days,
       sum(total_orders) / count(DISTINCT order_date) AS orders_per_day
FROM daily_sales_metrics GROUP BY 1"""

TOP_SELLERS_BY_SATISFACTION_SQL = f"""WITH {GOLD_CTES}
SELECT * FROM (
  SELECT seller_id, CAST(sum(reviews_received) AS BIGINT) AS reviews,
         CAST(sum(positive_reviews) AS BIGINT) AS positive,
         CAST(sum(positive_reviews) AS DOUBLE) / sum(reviews_received) AS satisfaction
  FROM product_performance_metrics GROUP BY seller_id
) WHERE reviews >= 50 ORDER BY satisfaction DESC NULLS LAST, seller_id ASC NULLS LAST"""

TOP_SELLERS_BY_REVENUE_SQL = f"""WITH {GOLD_CTES}
SELECT seller_id, CAST(sum(total_revenue) AS DECIMAL(32,2)) AS revenue,
       CAST(sum(reviews_received) AS BIGINT) AS reviews,
       CASE WHEN sum(reviews_received) > 0
            THEN CAST(sum(positive_reviews) AS DOUBLE) / sum(reviews_received) END AS satisfaction
FROM product_performance_metrics GROUP BY seller_id
ORDER BY revenue DESC NULLS LAST, seller_id ASC NULLS LAST LIMIT 10"""

HIGH_VALUE_PAYMENT_TYPES_SQL = f"""WITH {GOLD_CTES},
orders AS (SELECT order_id, payment_type, sum(price) AS order_value
           FROM order_fact GROUP BY order_id, payment_type)
SELECT payment_type, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(sum(order_value) AS DECIMAL(32,2)) AS order_value
FROM orders WHERE order_value >= 1000.00 GROUP BY payment_type"""

CATEGORIES_OVER_FREIGHT_RATIO_SQL = f"""WITH {GOLD_CTES}
SELECT * FROM (
  SELECT category_english, avg(CAST(avg_freight_ratio AS DOUBLE)) AS avg_freight_ratio,
         CAST(count(*) AS BIGINT) AS product_rows
  FROM product_performance_metrics GROUP BY category_english
) WHERE avg_freight_ratio > 0.20"""

REVIEW_SCORE_BY_STATE_SQL = f"""WITH {GOLD_CTES}
SELECT customer_state, avg(review_score) AS avg_review_score,
       CAST(count(review_score) AS BIGINT) AS scored_lines
FROM order_fact GROUP BY customer_state"""

FREIGHT_RATIO_BY_STATE_SQL = f"""WITH {GOLD_CTES}
SELECT customer_state, CAST(sum(freight_value) AS DECIMAL(22,2)) AS total_freight,
       CAST(sum(price) AS DECIMAL(22,2)) AS total_price,
       CASE WHEN sum(price) <> 0
            THEN CAST(sum(freight_value) AS DOUBLE) / CAST(sum(price) AS DOUBLE) END
         AS freight_ratio
FROM order_fact GROUP BY customer_state
ORDER BY freight_ratio DESC NULLS LAST, customer_state ASC NULLS LAST"""

MONTHLY_REVENUE_BY_PAYMENT_SQL = f"""WITH {GOLD_CTES}
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, payment_type,
       CAST(sum(price) AS DECIMAL(22,2)) AS revenue,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM order_fact GROUP BY 1, 2 ORDER BY 1, 2 NULLS LAST"""
