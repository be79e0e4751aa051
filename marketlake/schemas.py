"""Declared schemas of the eight raw marketplace tables and the derived tables.

Raw tables are append-only and carry no declared key; only the identifier
columns listed in ``REQUIRED`` must be present. Business times have no zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(12, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The raw tables, each with its columns in declared order.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", TS), ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS)),
    "order_items": _schema(
        ("order_id", S), ("order_item_id", L), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", TS), ("price", MONEY), ("freight_value", MONEY)),
    "order_payments": _schema(
        ("order_id", S), ("payment_sequential", L), ("payment_type", S),
        ("payment_installments", L), ("payment_value", MONEY)),
    "order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", L),
        ("review_comment_title", S), ("review_comment_message", S),
        ("review_creation_date", TS), ("review_answer_timestamp", TS)),
    "customers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
        ("customer_city", S), ("customer_state", S)),
    "sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S),
        ("seller_state", S)),
    # The misspelling "lenght" is the source data's own column name.
    "products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_lenght", L),
        ("product_description_lenght", L), ("product_photos_qty", L),
        ("product_weight_g", L), ("product_length_cm", L), ("product_height_cm", L),
        ("product_width_cm", L)),
    "product_category_name_translation": _schema(
        ("product_category_name", S), ("product_category_name_english", S)),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Columns that must not be NULL; a row missing one is rejected on load.
REQUIRED: dict[str, tuple[str, ...]] = {
    "orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id",),
    "order_reviews": ("review_id",),
    "customers": ("customer_id",),
    "sellers": ("seller_id",),
    "products": ("product_id",),
    "product_category_name_translation": ("product_category_name",),
}

# Landing folder of each raw table; the translation table lands in "categories".
LANDING_FOLDERS: dict[str, str] = {
    "orders": "orders",
    "order_items": "order_items",
    "order_payments": "order_payments",
    "order_reviews": "order_reviews",
    "customers": "customers",
    "sellers": "sellers",
    "products": "products",
    "product_category_name_translation": "categories",
}

# Name of each raw table in a folder of Parquet exports; headers are "order_headers".
PARQUET_NAMES: dict[str, str] = {
    "orders": "order_headers",
    "order_items": "order_items",
    "order_payments": "order_payments",
    "order_reviews": "order_reviews",
    "customers": "customers",
    "sellers": "sellers",
    "products": "products",
    "product_category_name_translation": "product_category_name_translation",
}

# Derived tables in dependency order: silver first, then gold.
SILVER_TABLES: tuple[str, ...] = ("orders_enriched", "order_items_enriched", "order_fact")
GOLD_TABLES: tuple[str, ...] = ("daily_sales_metrics", "product_performance_metrics")
DERIVED_TABLES: tuple[str, ...] = SILVER_TABLES + GOLD_TABLES

# The derived tables' columns and types, in order.
DERIVED_SCHEMAS: dict[str, str] = {
    "orders_enriched": """
        order_id string, customer_id string, order_status string, order_timestamp timestamp_ntz,
        order_date date, day_name string, order_hour int, order_delivered_customer_date
        timestamp_ntz, order_estimated_delivery_date timestamp_ntz, delivery_delay_days int,
        is_delivered boolean, customer_unique_id string, customer_city string, customer_state
        string, customer_zip_code_prefix string""",
    "order_items_enriched": """
        order_id string, order_item_id bigint, product_id string, seller_id string,
        shipping_limit_date timestamp_ntz, price decimal(12,2), freight_value decimal(12,2),
        total_item_value decimal(13,2), freight_ratio decimal(16,4), product_category_name string,
        category_english string, product_weight_g bigint, product_photos_qty bigint, seller_city
        string, seller_state string, seller_zip_code_prefix string""",
    "order_fact": """
        order_id string, customer_id string, customer_unique_id string, customer_city string,
        customer_state string, customer_zip_code_prefix string, order_status string, order_timestamp
        timestamp_ntz, order_date date, day_name string, order_hour int, is_delivered boolean,
        delivery_delay_days int, order_estimated_delivery_date timestamp_ntz,
        order_delivered_customer_date timestamp_ntz, order_item_id bigint, product_id string,
        seller_id string, seller_city string, seller_state string, product_category_name string,
        category_english string, product_weight_g bigint, product_photos_qty bigint,
        shipping_limit_date timestamp_ntz, price decimal(12,2), freight_value decimal(12,2),
        total_item_value decimal(13,2), freight_ratio decimal(16,4), payment_type string,
        payment_installments bigint, payment_value decimal(22,2), review_score bigint, has_review
        boolean, is_positive_review boolean""",
    "daily_sales_metrics": """
        order_date date, day_name string, customer_state string, total_orders bigint,
        unique_customers bigint, total_line_items bigint, total_revenue decimal(22,2),
        avg_order_value decimal(16,2), total_freight decimal(22,2), total_gmv decimal(23,2),
        delivered_orders bigint, late_orders bigint, avg_delay_days decimal(16,2), avg_review_score
        decimal(16,2), reviews_received bigint, positive_reviews bigint""",
    "product_performance_metrics": """
        product_id string, category_english string, seller_id string, seller_state string,
        order_count bigint, total_units_sold bigint, total_revenue decimal(22,2), avg_price
        decimal(16,2), min_price decimal(12,2), max_price decimal(12,2), total_freight
        decimal(22,2), avg_freight decimal(16,2), avg_freight_ratio decimal(16,4), avg_review_score
        decimal(16,2), reviews_received bigint, positive_reviews bigint, satisfaction_rate
        decimal(16,4), avg_delivery_delay_days decimal(16,2)""",
}

# Monitoring tables: the append-only refresh log and the per-table status.
REFRESH_HISTORY_SCHEMA = _schema(
    ("name", S), ("schema_name", S), ("refresh_action", S), ("state", S),
    ("refresh_trigger", S), ("refresh_start_time", T.TimestampType()),
    ("refresh_end_time", T.TimestampType()), ("error_message", S))

REFRESH_STATUS_SCHEMA = _schema(
    ("name", S), ("schema_name", S), ("target_lag", S), ("scheduling_state", S),
    ("last_suspended_on", T.TimestampType()))
