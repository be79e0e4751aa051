"""Metric definitions on the five-order golden case, built and refreshed."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from golden import DAILY, LATE_ROWS, PRODUCT, ROWS, frames, one_row
from marketlake.operators import gold, silver
from marketlake.plans import incremental, pipeline, refresh_log, versions
from marketlake.schemas import DERIVED_TABLES
from marketlake.sources import store


def _build_all(raw):
    s = silver.build_silver(raw)
    return {**s, "daily_sales_metrics": gold.daily_sales_metrics(s["order_fact"]),
            "product_performance_metrics": gold.product_performance_metrics(s["order_fact"])}


def test_silver_row_counts(spark):
    built = _build_all(frames(spark))
    assert built["orders_enriched"].count() == 4
    assert built["order_items_enriched"].count() == 6
    assert built["order_fact"].count() == 5


def test_fact_carries_order_rollups(spark):
    fact = _build_all(frames(spark))["order_fact"]
    o1 = fact.where("order_id = 'o1'").collect()
    assert len(o1) == 3
    for r in o1:
        assert r["payment_type"] == "voucher"
        assert r["payment_installments"] == 3
        assert r["payment_value"] == D("25.00")
        assert r["review_score"] == 5
        assert r["delivery_delay_days"] == 1
    o3 = fact.where("order_id = 'o3'").collect()
    assert [r["has_review"] for r in o3] == [False]
    assert [r["is_positive_review"] for r in o3] == [None]


def test_daily_metrics(spark):
    daily = _build_all(frames(spark))["daily_sales_metrics"]
    assert sorted(map(tuple, daily.collect()), key=str) == sorted(DAILY, key=str)


def test_product_metrics(spark):
    product = _build_all(frames(spark))["product_performance_metrics"]
    assert sorted(map(tuple, product.collect()), key=str) == sorted(PRODUCT, key=str)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_late_rows_refresh_incrementally(spark, scratch):
    root = scratch
    pipeline.load_tables(frames(spark), root, batch_id=0)
    first = {r["name"]: r for r in pipeline.refresh_pipeline(spark, root).collect()}
    assert {r["refresh_action"] for r in first.values()} == {"FULL"}
    assert all(r["state"] == "SUCCEEDED" for r in first.values())

    rows = {t: list(v) for t, v in ROWS.items()}
    for batch, (table, row) in enumerate(LATE_ROWS, start=1):
        pipeline.load_tables(one_row(spark, table, row), root, batch_id=batch)
        rows.setdefault(table, []).append(row)
        log = {r["name"]: r for r in pipeline.refresh_pipeline(spark, root).collect()}
        assert all(r["state"] == "SUCCEEDED" for r in log.values()), log
        assert log["order_fact"]["refresh_action"] == "INCREMENTAL"
        want = _build_all(frames(spark, rows))
        for name in DERIVED_TABLES:
            got = versions.read_derived(spark, root, name)
            assert _same(got, want[name].select(*got.columns)), (table, name)

    daily = {(r["order_date"], r["customer_state"]): r
             for r in versions.read_derived(spark, root, "daily_sales_metrics").collect()}
    assert daily[(dt.date(2018, 1, 6), None)]["avg_review_score"] == D("4.00")
    assert daily[(dt.date(2018, 1, 1), "SP")]["total_revenue"] == D("139.02")
    assert daily[(dt.date(2018, 1, 2), "SP")]["delivered_orders"] == 0
    product = versions.read_derived(spark, root, "product_performance_metrics")
    keys = {(r["product_id"], r["category_english"]) for r in product.collect()}
    assert ("p9", "books") in keys and ("p9", None) not in keys

    # Nothing new: every table logs NO_DATA and stays as it is.
    again = {r["name"]: r for r in pipeline.refresh_pipeline(spark, root).collect()}
    assert {r["refresh_action"] for r in again.values()} == {"NO_DATA"}
    history = refresh_log.history(spark, root)
    assert history.count() == 5 * (len(LATE_ROWS) + 2)


def test_replayed_batch_is_stored_once(spark, scratch):
    pipeline.load_tables(frames(spark), scratch, batch_id=0)
    late = one_row(spark, "order_reviews", LATE_ROWS[0][1])
    pipeline.load_tables(late, scratch, batch_id=1)
    pipeline.load_tables(late, scratch, batch_id=1)
    assert store.read_raw(spark, scratch, "order_reviews").count() == len(ROWS["order_reviews"]) + 1


def test_full_products_rebuild_matches_incremental(spark, scratch):
    pipeline.load_tables(frames(spark), scratch, batch_id=0)
    pipeline.refresh_pipeline(spark, scratch)
    pipeline.load_tables(one_row(spark, *LATE_ROWS[1]), scratch, batch_id=1)
    log = {r["name"]: r["refresh_action"] for r in pipeline.refresh_pipeline(
        spark, scratch, full_tables=("product_performance_metrics",)).collect()}
    assert log["product_performance_metrics"] == "FULL"
    assert log["daily_sales_metrics"] == "INCREMENTAL"
    rows = {t: list(v) for t, v in ROWS.items()}
    rows["products"] = rows["products"] + [LATE_ROWS[1][1]]
    want = _build_all(frames(spark, rows))["product_performance_metrics"]
    got = versions.read_derived(spark, scratch, "product_performance_metrics")
    assert _same(got, want)


def test_a_stopped_refresh_completes_on_the_next_run(spark, scratch, monkeypatch):
    pipeline.load_tables(frames(spark), scratch, batch_id=0)
    pipeline.refresh_pipeline(spark, scratch)
    table, row = LATE_ROWS[2]
    pipeline.load_tables(one_row(spark, table, row), scratch, batch_id=1)

    def stop(*args, **kwargs):
        raise RuntimeError("executor lost")

    monkeypatch.setattr(incremental, "refresh_daily_sales_metrics", stop)
    log = {r["name"]: r for r in pipeline.refresh_pipeline(spark, scratch).collect()}
    assert log["daily_sales_metrics"]["state"] == "FAILED"
    assert log["order_fact"]["state"] == "SUCCEEDED"
    monkeypatch.undo()

    log = {r["name"]: r for r in pipeline.refresh_pipeline(spark, scratch).collect()}
    assert log["daily_sales_metrics"]["refresh_action"] == "INCREMENTAL"
    assert log["order_fact"]["refresh_action"] == "NO_DATA"
    rows = {t: list(v) for t, v in ROWS.items()}
    rows[table] = rows[table] + [row]
    want = _build_all(frames(spark, rows))
    for name in DERIVED_TABLES:
        got = versions.read_derived(spark, scratch, name)
        assert _same(got, want[name].select(*got.columns)), name
    errors = refresh_log.history(spark, scratch).where("state = 'FAILED'").collect()
    assert len(errors) == 1 and "executor lost" in errors[0]["error_message"]
