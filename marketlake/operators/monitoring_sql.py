"""Reference SQL (DuckDB dialect) for monitoring and validation, used to test the Spark code."""

from marketlake.operators.gold_sql import GOLD_CTES

_DURATION = ("CAST(epoch(date_trunc('second', refresh_end_time))"
             " - epoch(date_trunc('second', refresh_start_time)) AS BIGINT)")

LATEST_REFRESH_SQL = f"""
SELECT name, refresh_action, state, refresh_trigger, duration_seconds, refresh_start_time
FROM (
  SELECT name, refresh_action, state, refresh_trigger, {_DURATION} AS duration_seconds,
         refresh_start_time,
         row_number() OVER (PARTITION BY name ORDER BY refresh_start_time DESC,
                            refresh_end_time DESC NULLS FIRST, refresh_action, state) AS rn
  FROM refresh_history WHERE schema_name = 'ANALYTICS'
) WHERE rn = 1 ORDER BY name"""

REFRESH_HEALTH_SQL = """
SELECT name, target_lag, scheduling_state, last_suspended_on
FROM refresh_status WHERE schema_name = 'ANALYTICS' ORDER BY name"""

RECENT_REFRESHES_SQL = f"""
SELECT name, refresh_action, state, {_DURATION} AS duration_seconds, refresh_start_time
FROM refresh_history
WHERE schema_name = 'ANALYTICS'
  AND refresh_start_time >= TIMESTAMPTZ '2024-07-01 00:00:00+00' - INTERVAL 24 HOUR
ORDER BY refresh_start_time DESC"""

RECENT_REFRESH_ERRORS_SQL = f"""
SELECT name, refresh_action, state, error_message, {_DURATION} AS duration_seconds,
       refresh_start_time
FROM refresh_history
WHERE schema_name = 'ANALYTICS'
  AND refresh_start_time >= TIMESTAMPTZ '2024-07-01 00:00:00+00' - INTERVAL 24 HOUR
ORDER BY refresh_start_time DESC"""

MONITORING_SUMMARY_SQL = f"""
WITH latest AS ({LATEST_REFRESH_SQL})
SELECT s.name, s.target_lag, s.scheduling_state, l.refresh_action, l.state, l.duration_seconds
FROM refresh_status s LEFT JOIN latest l ON s.name = l.name
WHERE s.schema_name = 'ANALYTICS' ORDER BY s.name"""

RAW_ROW_COUNTS_SQL = """
SELECT tbl, CAST(rows AS BIGINT) AS rows FROM (
  SELECT 'orders' AS tbl, count(*) AS rows FROM order_headers
  UNION ALL SELECT 'order_items', count(*) FROM order_items
  UNION ALL SELECT 'order_payments', count(*) FROM order_payments
  UNION ALL SELECT 'order_reviews', count(*) FROM order_reviews
  UNION ALL SELECT 'customers', count(*) FROM customers
  UNION ALL SELECT 'sellers', count(*) FROM sellers
  UNION ALL SELECT 'products', count(*) FROM products
  UNION ALL SELECT 'product_category_name_translation', count(*)
            FROM product_category_name_translation
) ORDER BY tbl"""

DERIVED_TABLE_COUNTS_SQL = f"""WITH {GOLD_CTES}
SELECT 'order_fact rows' AS metric, CAST(count(*) AS BIGINT) AS value FROM order_fact
UNION ALL SELECT 'daily_sales_metrics rows', count(*) FROM daily_sales_metrics
UNION ALL SELECT 'product_performance rows', count(*) FROM product_performance_metrics
UNION ALL SELECT 'distinct orders in fact', count(DISTINCT order_id) FROM order_fact
UNION ALL SELECT 'distinct products in perf', count(DISTINCT product_id)
          FROM product_performance_metrics"""

RECONCILE_GOLD_REVENUE_SQL = f"""WITH {GOLD_CTES},
f AS (SELECT sum(price) AS r, sum(freight_value) AS fr, sum(order_item_id) AS u FROM order_fact),
d AS (SELECT sum(total_revenue) AS r, sum(total_freight) AS fr, sum(total_line_items) AS u
      FROM daily_sales_metrics),
p AS (SELECT sum(total_revenue) AS r, sum(total_freight) AS fr, sum(total_units_sold) AS u
      FROM product_performance_metrics),
t AS (
  SELECT 'revenue' AS measure, CAST(f.r AS DECIMAL(32,2)) AS fact_total,
         CAST(d.r AS DECIMAL(32,2)) AS daily_total, CAST(p.r AS DECIMAL(32,2)) AS product_total
  FROM f, d, p
  UNION ALL
  SELECT 'freight', CAST(f.fr AS DECIMAL(32,2)), CAST(d.fr AS DECIMAL(32,2)),
         CAST(p.fr AS DECIMAL(32,2)) FROM f, d, p
  UNION ALL
  SELECT 'units', CAST(f.u AS DECIMAL(32,2)), CAST(d.u AS DECIMAL(32,2)),
         CAST(p.u AS DECIMAL(32,2)) FROM f, d, p)
SELECT measure, fact_total, daily_total, product_total,
       (fact_total IS NOT DISTINCT FROM daily_total
        AND fact_total IS NOT DISTINCT FROM product_total) AS agrees
FROM t"""

TABLE_OVERVIEW_SQL = f"""WITH {GOLD_CTES},
counts AS (
  SELECT 'orders_enriched' AS name, count(*) AS n FROM orders_enriched
  UNION ALL SELECT 'order_items_enriched', count(*) FROM order_items_enriched
  UNION ALL SELECT 'order_fact', count(*) FROM order_fact
  UNION ALL SELECT 'daily_sales_metrics', count(*) FROM daily_sales_metrics
  UNION ALL SELECT 'product_performance_metrics', count(*) FROM product_performance_metrics)
SELECT s.name, s.target_lag, s.scheduling_state, CAST(c.n AS BIGINT) AS row_count
FROM refresh_status s LEFT JOIN counts c ON s.name = c.name
WHERE s.schema_name = 'ANALYTICS' ORDER BY s.name"""

LAST_REFRESHES_SQL = f"""
SELECT name, refresh_action, state, refresh_trigger, duration_seconds FROM (
  SELECT name, refresh_action, state, refresh_trigger, {_DURATION} AS duration_seconds,
         refresh_start_time
  FROM refresh_history WHERE schema_name = 'ANALYTICS'
  ORDER BY refresh_start_time DESC NULLS LAST, name ASC
  LIMIT 10)"""

VALIDATE_REFRESH_SQL = f"""WITH {GOLD_CTES},
top3 AS (
  SELECT category_english, row_number() OVER (
           ORDER BY revenue DESC NULLS LAST, category_english ASC NULLS LAST) AS rank
  FROM (SELECT category_english, sum(total_revenue) AS revenue
        FROM product_performance_metrics GROUP BY category_english)
  QUALIFY rank <= 3)
SELECT 'orders_enriched rows' AS metric, CAST(count(*) AS VARCHAR) AS value FROM orders_enriched
UNION ALL SELECT 'order_items_enriched rows', CAST(count(*) AS VARCHAR) FROM order_items_enriched
UNION ALL SELECT 'order_fact rows', CAST(count(*) AS VARCHAR) FROM order_fact
UNION ALL SELECT 'daily_sales_metrics rows', CAST(count(*) AS VARCHAR) FROM daily_sales_metrics
UNION ALL SELECT 'product_performance_metrics rows', CAST(count(*) AS VARCHAR)
          FROM product_performance_metrics
UNION ALL SELECT 'distinct orders in fact', CAST(count(DISTINCT order_id) AS VARCHAR)
          FROM order_fact
UNION ALL SELECT 'latest order_date', strftime(max(order_date), '%Y-%m-%d')
          FROM daily_sales_metrics
UNION ALL SELECT 'top category ' || CAST(rank AS VARCHAR), category_english FROM top3"""
