"""Each query against its reference SQL run in DuckDB over the same export tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck
from conftest import data_dir
from marketlake import jobs
from marketlake.operators import (gold_sql, monitoring_sql, questions_sql, reports_sql)

CASES = {
    "build_daily_sales_metrics": (jobs.build_daily_sales_metrics,
                                  gold_sql.DAILY_SALES_METRICS_SQL),
    "build_product_performance_metrics": (jobs.build_product_performance_metrics,
                                          gold_sql.PRODUCT_PERFORMANCE_METRICS_SQL),
    "revenue_by_state": (jobs.revenue_by_state, reports_sql.REVENUE_BY_STATE_SQL),
    "top_categories": (jobs.top_categories, reports_sql.TOP_CATEGORIES_SQL),
    "delivery_by_weekday": (jobs.delivery_by_weekday, reports_sql.DELIVERY_BY_WEEKDAY_SQL),
    "high_freight_categories": (jobs.high_freight_categories,
                                reports_sql.HIGH_FREIGHT_CATEGORIES_SQL),
    "seller_scorecards": (jobs.seller_scorecards, reports_sql.SELLER_SCORECARDS_SQL),
    "monthly_revenue": (jobs.monthly_revenue, reports_sql.MONTHLY_REVENUE_SQL),
    "latest_daily_metrics": (jobs.latest_daily_metrics, reports_sql.LATEST_DAILY_METRICS_SQL),
    "top_products": (jobs.top_products, reports_sql.TOP_PRODUCTS_SQL),
    "last_refreshes": (jobs.last_refreshes, monitoring_sql.LAST_REFRESHES_SQL),
    "daily_revenue_trend": (jobs.daily_revenue_trend, questions_sql.DAILY_REVENUE_TREND_SQL),
    "state_delivery_delays": (jobs.state_delivery_delays,
                              questions_sql.STATE_DELIVERY_DELAYS_SQL),
    "category_delivery_delays": (jobs.category_delivery_delays,
                                 questions_sql.CATEGORY_DELIVERY_DELAYS_SQL),
    "weekend_vs_weekday": (jobs.weekend_vs_weekday, questions_sql.WEEKEND_VS_WEEKDAY_SQL),
    "top_sellers_by_satisfaction": (jobs.top_sellers_by_satisfaction,
                                    questions_sql.TOP_SELLERS_BY_SATISFACTION_SQL),
    "top_sellers_by_revenue": (jobs.top_sellers_by_revenue,
                               questions_sql.TOP_SELLERS_BY_REVENUE_SQL),
    "high_value_payment_types": (jobs.high_value_payment_types,
                                 questions_sql.HIGH_VALUE_PAYMENT_TYPES_SQL),
    "categories_over_freight_ratio": (jobs.categories_over_freight_ratio,
                                      questions_sql.CATEGORIES_OVER_FREIGHT_RATIO_SQL),
    "review_score_by_state": (jobs.review_score_by_state, questions_sql.REVIEW_SCORE_BY_STATE_SQL),
    "freight_ratio_by_state": (jobs.freight_ratio_by_state,
                               questions_sql.FREIGHT_RATIO_BY_STATE_SQL),
    "monthly_revenue_by_payment": (jobs.monthly_revenue_by_payment,
                                   questions_sql.MONTHLY_REVENUE_BY_PAYMENT_SQL),
    "latest_refresh": (jobs.latest_refresh, monitoring_sql.LATEST_REFRESH_SQL),
    "refresh_health": (jobs.refresh_health, monitoring_sql.REFRESH_HEALTH_SQL),
    "recent_refreshes": (jobs.recent_refreshes, monitoring_sql.RECENT_REFRESHES_SQL),
    "recent_refresh_errors": (jobs.recent_refresh_errors, monitoring_sql.RECENT_REFRESH_ERRORS_SQL),
    "monitoring_summary": (jobs.monitoring_summary, monitoring_sql.MONITORING_SUMMARY_SQL),
    "table_overview": (jobs.table_overview, monitoring_sql.TABLE_OVERVIEW_SQL),
    "validate_refresh": (jobs.validate_refresh, monitoring_sql.VALIDATE_REFRESH_SQL),
    "raw_row_counts": (jobs.raw_row_counts, monitoring_sql.RAW_ROW_COUNTS_SQL),
    "derived_table_counts": (jobs.derived_table_counts, monitoring_sql.DERIVED_TABLE_COUNTS_SQL),
    "reconcile_gold_revenue": (jobs.reconcile_gold_revenue,
                               monitoring_sql.RECONCILE_GOLD_REVENUE_SQL),
}


@pytest.fixture(scope="module")
def reference(spark):
    """DuckDB over the exports of a scale and the silver tables built from them."""
    opened = {}

    def connect(scale: str):
        if scale not in opened:
            opened[scale] = duck(data_dir(scale))
            for build in (jobs.build_orders_enriched, jobs.build_order_items_enriched,
                          jobs.build_order_fact):
                table = build.__name__.removeprefix("build_")
                files = [f.removeprefix("file://") for f in build(spark, data_dir(scale)).inputFiles()]
                opened[scale].execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet({files})")
        return opened[scale]

    return connect


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, reference, scale, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, data_dir(scale)), reference(scale), sql)


def test_ordered_reports_keep_their_order(spark, reference):
    folder = data_dir("sf0.01")
    con = reference("sf0.01")
    for job, sql in [(jobs.delivery_by_weekday, reports_sql.DELIVERY_BY_WEEKDAY_SQL),
                     (jobs.monthly_revenue, reports_sql.MONTHLY_REVENUE_SQL),
                     (jobs.seller_scorecards, reports_sql.SELLER_SCORECARDS_SQL)]:
        assert_same_rows(job(spark, folder), con, sql, ordered=True)


def test_gold_revenue_reconciles(spark):
    rows = jobs.reconcile_gold_revenue(spark, data_dir("odd")).collect()
    assert {r["measure"] for r in rows} == {"revenue", "freight", "units"}
    assert all(r["agrees"] for r in rows)
