"""Sampling and cloning orders: determinism, bounds and the appended batch."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from conftest import data_dir
from marketlake.operators import cloning
from marketlake.plans import pipeline
from marketlake.sources import store
from marketlake.sources.tables import read_parquet_tables


def _tables(spark):
    return read_parquet_tables(spark, data_dir("odd"), ("orders", "order_items"))


def test_sample_is_stable_under_any_partitioning(spark):
    orders = _tables(spark)["orders"]
    a = cloning.sample_orders(orders, 300, seed=5)
    b = cloning.sample_orders(orders.repartition(7, "order_status"), 300, seed=5)
    assert a.count() == 300
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = cloning.sample_orders(orders, 300, seed=6)
    assert c.exceptAll(a).count() > 0
    assert a.exceptAll(orders).count() == 0


def test_sample_takes_everything_when_n_is_large(spark):
    orders = _tables(spark)["orders"]
    everything = cloning.sample_orders(orders, 10 ** 9, seed=1)
    assert everything.exceptAll(orders).count() == 0 and orders.exceptAll(everything).count() == 0


def test_sample_is_not_file_order(spark):
    orders = _tables(spark)["orders"]
    first = orders.limit(200)
    picked = cloning.sample_orders(orders, 200, seed=3)
    assert picked.exceptAll(first).count() > 100


def test_clones_keep_time_of_day_and_get_fresh_ids(spark):
    orders = _tables(spark)["orders"]
    sample = cloning.sample_orders(orders, 500, seed=2)
    clones = cloning.clone_orders(sample, dt.date(2024, 7, 1), seed=2)
    rows = clones.collect()
    assert len(rows) == 500
    assert len({r["new_order_id"] for r in rows}) == 500
    assert clones.join(orders, clones["new_order_id"] == orders["order_id"], "left_semi").count() == 0
    # The odd tables repeat order ids with different rows, so match on all copied columns.
    originals = {}
    for r in sample.collect():
        originals.setdefault(r["order_id"], []).append(r)
    for r in rows:
        candidates = [
            src for src in originals[r["original_order_id"]]
            if src["order_delivered_customer_date"] == r["order_delivered_customer_date"]
            and src["order_status"] == r["order_status"]
            and (src["order_purchase_timestamp"] is None) == (r["order_purchase_timestamp"] is None)
            and (src["order_purchase_timestamp"] is None
                 or (r["order_purchase_timestamp"].date() == dt.date(2024, 7, 1)
                     and r["order_purchase_timestamp"].time()
                     == src["order_purchase_timestamp"].time()))]
        assert candidates, r


def test_cloned_lines_stay_within_twenty_percent(spark):
    t = _tables(spark)
    clones = cloning.clone_orders(cloning.sample_orders(t["orders"], 500, 4), "2024-07-01", 4)
    lines = cloning.clone_order_items(clones, t["order_items"], 4)
    expected = t["order_items"].join(
        clones.select(F.col("original_order_id").alias("order_id")), "order_id").count()
    assert lines.count() == expected
    new_to_old = {r["new_order_id"]: r["original_order_id"] for r in clones.collect()}
    originals = {}
    for r in t["order_items"].collect():
        originals.setdefault((r["order_id"], r["order_item_id"], r["product_id"], r["seller_id"]),
                             []).append(r)
    half_cent = D("0.005")

    def within(new, old):
        if old is None:
            return new is None
        return new is not None and D("0.8") * old - half_cent <= new <= D("1.2") * old + half_cent

    # Repeated line keys may carry different prices, so any original line may match.
    for r in lines.collect():
        key = (new_to_old[r["order_id"]], r["order_item_id"], r["product_id"], r["seller_id"])
        assert any(within(r["price"], o["price"]) and within(r["freight_value"], o["freight_value"])
                   for o in originals[key]), r


def test_generate_appends_one_batch_and_replays_cleanly(spark, scratch):
    t = read_parquet_tables(spark, data_dir("sf0.001"))
    pipeline.load_tables(t, scratch, batch_id=0)
    out = cloning.generate_incremental_orders(spark, scratch, 100, "2024-07-01", seed=9).first()
    assert out["orders_inserted"] == 100
    assert out["message"] == (f"Inserted 100 orders and {out['items_inserted']} order items.")
    before = store.read_raw(spark, scratch, "order_items").count()
    assert before == t["order_items"].count() + out["items_inserted"]
    replay = cloning.generate_incremental_orders(spark, scratch, 100, "2024-07-01", seed=9,
                                                 batch_id=1).first()
    assert replay["items_inserted"] == out["items_inserted"]
    assert store.read_raw(spark, scratch, "order_items").count() == before
    assert store.read_raw(spark, scratch, "orders").count() == t["orders"].count() + 100
    cloning.generate_incremental_orders(spark, scratch, 100, "2024-07-01", seed=9)
    new = store.read_raw(spark, scratch, "orders", after=0)
    assert new.count() == new.select("order_id").distinct().count() == 200


def test_large_sample_uses_the_cutoff_path(spark, monkeypatch):
    orders = _tables(spark)["orders"]
    small = cloning.sample_orders(orders, 700, seed=11)
    monkeypatch.setattr(cloning, "TOP_N_LIMIT", 10)
    large = cloning.sample_orders(orders, 700, seed=11)
    assert large.count() == 700
    assert small.exceptAll(large).count() == 0 and large.exceptAll(small).count() == 0
