"""Audits and enriched tables against rows worked out by hand from the five-order marketplace."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from conftest import data_dir
from golden import ROWS, frames
from marketlake import jobs
from marketlake.operators import audits, silver
from marketlake.sources.tables import read_parquet_tables


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_enriched_orders(spark):
    raw = frames(spark)
    got = silver.orders_enriched(raw["orders"], raw["customers"]).select(
        "order_id", "order_date", "day_name", "order_hour", "delivery_delay_days", "is_delivered",
        "customer_unique_id", "customer_state")
    assert rows(got) == [
        ("o1", dt.date(2018, 1, 1), "Mon", 10, 1, True, "u1", "SP"),
        ("o2", dt.date(2018, 1, 1), "Mon", 23, 3, False, "u1", "SP"),
        ("o3", dt.date(2018, 1, 6), "Sat", 0, -2, True, "u3", None),
        ("o5", dt.date(2018, 1, 2), "Tue", 9, None, None, "u1", "SP")]


def enriched_lines(raw):
    return silver.order_items_enriched(raw["order_items"], raw["products"], raw["sellers"],
                                       raw["product_category_name_translation"])


def test_enriched_lines(spark):
    got = enriched_lines(frames(spark)).select(
        "order_id", "order_item_id", "product_category_name", "category_english",
        "total_item_value", "freight_ratio", "seller_state")
    assert rows(got) == [
        ("o1", 1, "livros", "books", D("12.00"), D("0.2000"), "SP"),
        ("o1", 2, "livros", "books", D("12.00"), D("0.2000"), "SP"),
        ("o1", 3, "jogos", "jogos", D("1.00"), None, "SP"),
        ("o2", 1, "livros", "books", D("25.02"), D("0.2498"), "SP"),
        ("o3", 1, None, None, D("9.00"), D("0.1250"), None),
        ("o4", 1, "livros", "books", D("108.00"), D("0.0909"), "SP")]


def test_lines_without_a_seller_stay(spark):
    lines = [("o1", n, "p1", None, None, D("1.00"), D("1.00")) for n in range(3)]
    got = enriched_lines(frames(spark, ROWS | {
        "order_items": lines, "sellers": [(None, None, None, "SP")]}))
    assert rows(got.select("order_item_id", "seller_id", "seller_state")) == [
        (0, None, None), (1, None, None), (2, None, None)]


def test_late_delivery_causes(spark):
    raw = frames(spark)
    assert rows(audits.late_delivery_causes(raw["orders"], raw["order_items"])) == [
        ("s1", 5, 3, 0, 0, 3), ("s9", 1, 0, 0, 0, 0)]


def test_late_lines_are_laid_to_seller_or_carrier(spark):
    day = [dt.datetime(2018, 1, d) for d in range(1, 10)]
    raw = frames(spark, {
        "orders": [("o1", "c1", "delivered", day[0], None, day[3], day[7], day[6])],
        "order_items": [("o1", 1, "p1", "s1", day[2], None, None),
                        ("o1", 2, "p1", "s1", day[3], None, None)]})
    assert rows(audits.late_delivery_causes(raw["orders"], raw["order_items"])) == [
        ("s1", 2, 2, 1, 1, 0)]


def test_reconcile_order_payments(spark):
    raw = frames(spark, ROWS | {"order_payments": ROWS["order_payments"] + [
        ("o7", 1, "boleto", 1, D("3.00")), ("o8", 1, "boleto", 1, None)]})
    assert rows(audits.reconcile_order_payments(raw["order_items"], raw["order_payments"])) == [
        ("o1", D("25.00"), D("25.00"), D("0.00")), ("o2", D("25.02"), D("25.02"), D("0.00")),
        ("o3", D("15.00"), None, D("-15.00")), ("o4", D("108.00"), None, D("-108.00")),
        ("o7", None, D("3.00"), D("3.00")), ("o8", None, None, D("0.00"))]


def test_customer_cohort_retention(spark):
    fact = spark.createDataFrame([
        ("u1", "o1", dt.date(2018, 1, 31), D("5.00")), ("u1", "o1", dt.date(2018, 1, 31), None),
        ("u1", "o2", dt.date(2018, 2, 1), D("7.00")), ("u2", "o3", dt.date(2018, 1, 2), None),
        ("u3", "o4", dt.date(2018, 2, 28), None), (None, "o5", dt.date(2018, 1, 1), D("9.00")),
        ("u3", "o6", None, D("9.00"))],
        "customer_unique_id string, order_id string, order_date date, price decimal(12,2)")
    january, february = dt.date(2018, 1, 1), dt.date(2018, 2, 1)
    assert rows(audits.customer_cohort_retention(fact)) == [
        (january, 0, 2, 2, D("5.00"), 1.0), (january, 1, 1, 1, D("7.00"), 0.5),
        (february, 0, 1, 1, None, 1.0)]


def test_trace_lines_to_fact(spark):
    none = D("0.00")
    assert rows(audits.trace_lines_to_fact(frames(spark))) == [
        ("kept once", 5, D("48.02"), 5, D("48.02")), ("multiplied", 0, none, 0, none),
        ("no product id", 1, D("5.00"), 0, none), ("unknown customer", 1, D("99.00"), 0, none),
        ("unknown order", 0, none, 0, none)]


def test_traced_lines_add_up_over_repeated_keys(spark):
    folder = data_dir("odd")
    traced = jobs.trace_lines_to_fact(spark, folder).collect()
    fact = jobs.build_order_fact(spark, folder)
    assert sum(r["raw_lines"] for r in traced) == read_parquet_tables(spark, folder)["order_items"].count()
    assert sum(r["fact_lines"] for r in traced) == fact.count()
    assert sum(r["fact_revenue"] for r in traced) == fact.agg({"price": "sum"}).first()[0]


def test_building_again_keeps_the_earlier_rows_readable(spark):
    folder = data_dir("sf0.001")
    first = jobs.build_order_fact(spark, folder)
    second = jobs.build_order_fact(spark, folder)
    assert first.count() == second.count() == first.intersectAll(second).count()


def test_lines_are_read_once(spark, capsys):
    raw = read_parquet_tables(spark, data_dir("sf0.001"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        enriched_lines(raw).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 4
    assert "hashpartitioning(seller_id" in plan and "_spread" in plan
