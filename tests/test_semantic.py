"""The semantic model: labels, relationships, slicing and question routing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from marketlake import jobs
from marketlake.operators import gold, questions, reports, semantic, silver
from marketlake.sources.tables import read_parquet_tables


@pytest.fixture(scope="module")
def tables(spark):
    s = silver.build_silver(read_parquet_tables(spark, data_dir("odd")))
    fact = s["order_fact"]
    return {**s, "daily_sales_metrics": gold.daily_sales_metrics(fact),
            "product_performance_metrics": gold.product_performance_metrics(fact)}


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_semantic_view_uses_business_labels(tables):
    view = semantic.semantic_view(tables, "fact")
    assert "Item price (BRL)" in view.columns and "Customer state" in view.columns
    assert view.count() == tables["order_fact"].count()
    daily = semantic.semantic_view(tables, "daily_metrics")
    assert daily.columns == ["Daily total revenue (BRL)", "Daily total orders",
                             "Daily avg review score"]


def test_slice_metrics_matches_a_plain_aggregation(tables):
    got = semantic.slice_metrics(tables, "fact", [("sum", "Item price (BRL)"),
                                                  ("count", "review_score")],
                                 ["Customer state"])
    want = tables["order_fact"].groupBy(F.col("customer_state").alias("Customer state")).agg(
        F.sum("price").alias("sum of Item price (BRL)"),
        F.count("review_score").alias("count of Review score (1-5)"))
    assert _same(got, want)
    top = semantic.slice_metrics(tables, "fact", [("sum", "price")], ["seller_state"], top=3)
    assert top.count() == 3


def test_slice_metrics_rejects_unknown_labels(tables):
    with pytest.raises(KeyError):
        semantic.slice_metrics(tables, "fact", [("sum", "Daily total orders")], [])
    with pytest.raises(KeyError):
        semantic.slice_metrics(tables, "daily_metrics", [("sum", "total_orders")], ["total_revenue"])


def test_slice_metrics_takes_labels_on_gold_tables(tables):
    got = semantic.slice_metrics(tables, "daily_metrics", [("sum", "Daily total orders")], ["Customer state"])
    want = tables["daily_sales_metrics"].groupBy("customer_state").agg(F.sum("total_orders"))
    assert got.columns == ["Customer state", "sum of Daily total orders"]
    assert _same(got, want)


def test_related_attributes_keeps_the_fact_grain(tables):
    out = semantic.related_attributes(tables, "order_items", ["seller_zip_code_prefix"])
    assert out.count() == tables["order_fact"].count()
    by_order = semantic.related_attributes(tables, "orders", ["customer_zip_code_prefix"])
    assert by_order.count() == tables["order_fact"].count()
    # Brute force: every filled value comes from a line with the same keys.
    keys = ["order_id", "order_item_id", "product_id", "seller_id"]
    lines = tables["order_items_enriched"].select(*keys, "seller_zip_code_prefix")
    filled = out.where(F.col("seller_zip_code_prefix").isNotNull()).select(
        *keys, "seller_zip_code_prefix").distinct()
    assert filled.join(lines, keys + ["seller_zip_code_prefix"], "left_anti").count() == 0


def test_ask_routes_to_the_catalogue(tables):
    top = semantic.ask(tables, "What are the top 10 product categories by revenue?")
    assert _same(top, reports.top_categories(tables["product_performance_metrics"], 10))
    weekend = semantic.ask(tables, "Compare weekend vs weekday order volumes")
    assert _same(weekend, questions.weekend_vs_weekday(tables["daily_sales_metrics"]))
    freight = semantic.ask(tables, "Show me categories where freight is more than 20% of the "
                                   "item price")
    assert _same(freight, questions.categories_over_freight_ratio(
        tables["product_performance_metrics"], 0.20))
    recent = semantic.ask(tables, "Compare weekend vs weekday order volumes over the last 3 months")
    latest = tables["daily_sales_metrics"].agg(F.max("order_date")).first()[0]
    assert _same(recent, questions.weekend_vs_weekday(tables["daily_sales_metrics"], latest, 3))
    assert recent.agg(F.sum("orders")).first()[0] < weekend.agg(F.sum("orders")).first()[0]
    with pytest.raises(ValueError):
        semantic.ask(tables, "How is the weather?")


@pytest.mark.parametrize("question", ["Which category has the lowest revenue?", "Revenue by category in 2018"])
def test_ask_rejects_what_the_catalogue_lacks(tables, question):
    with pytest.raises(ValueError):
        semantic.ask(tables, question)


def test_ask_answers_each_question_of_the_analysts(tables):
    product, daily, fact = (tables[t] for t in ("product_performance_metrics", "daily_sales_metrics", "order_fact"))
    latest = daily.agg(F.max("order_date")).first()[0]
    for question, want in {
        "Show me daily revenue trends for the past 7 days": questions.daily_revenue_trend(daily, latest, 7),
        "Which customer states have the worst average delivery delays?": questions.state_delivery_delays(fact),
        "Which sellers have the highest satisfaction rate with at least 5 reviews?": questions.top_sellers_by_satisfaction(product, 5),
        "What payment types are most common for high-value orders?": questions.high_value_payment_types(fact),
        "Which product categories have the worst average delivery delays?": questions.category_delivery_delays(fact),
        "Top 3 sellers by total revenue - show satisfaction rate alongside": questions.top_sellers_by_revenue(product, 3),
        "What's the average review score by customer state?": questions.review_score_by_state(fact),
        "Which states have the highest freight-to-price ratios?": questions.freight_ratio_by_state(fact),
        "Show me revenue trend by month with a breakdown by payment type": questions.monthly_revenue_by_payment(fact),
        "Monthly revenue": reports.monthly_revenue(daily),
    }.items():
        assert _same(semantic.ask(tables, question), want), question


@pytest.mark.parametrize("question", [
    "Which sellers have the worst delivery delay?", "How many orders were cancelled per month?",
    "Which category has the worst revenue?", "Which states have the most customers?", "Monthly revenue of SP",
    "Top 10 categories by revenue in the last 30 days", "Average review score by seller", "Revenue", "",
    "Which payment types do sellers prefer?", "Top 5 product categories by revenue and delay"])
def test_ask_gives_no_similar_answer(question):
    with pytest.raises(ValueError):
        semantic.ask({}, question)


def test_related_attributes_job_columns(spark):
    df = jobs.related_attributes(spark, data_dir("sf0.001"))
    assert df.columns == ["order_id", "order_item_id", "product_id", "seller_id", "price",
                          "seller_zip_code_prefix"]
