"""Reading and loading CSV landing folders: quoting, NULL tokens, rejects, reruns."""

from __future__ import annotations

import datetime as dt
import gzip
import os
from decimal import Decimal as D

from pyspark.sql import functions as F

from conftest import data_dir
from marketlake.schemas import RAW_SCHEMAS
from marketlake.sources import landing, store
from marketlake.sources.tables import conform_raw, read_parquet_tables

CUSTOMER_HEADER = "customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\n"


def _write(path: str, text: str, compress: bool = False) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = text.encode("utf-8")
    if compress:
        with gzip.open(path, "wb") as f:
            f.write(data)
    else:
        with open(path, "wb") as f:
            f.write(data)


def test_quoting_and_null_tokens(spark, scratch):
    # Made-up customer rows covering the quoting and NULL-token cases.
    body = (CUSTOMER_HEADER
            + 'c1,u1,01310,"sao paulo, centro",SP\n'
            + 'c2,u2,00001,"say ""hi""","MG"\n'
            + 'c3,u3,NULL,"line one\r\nline two",null\n'
            + 'c4,u4,\\N,"ends with \\",""\n'
            + 'c5,u5,,Null,RJ\n')
    _write(f"{scratch}/landing/customers/a.csv", body)
    _write(f"{scratch}/landing/customers/b.csv.gz",
           CUSTOMER_HEADER + 'c6,u6,99999,"NULL ",SP\n', compress=True)
    text = landing.read_csv_folder(spark, f"{scratch}/landing/customers", "customers")
    raw = {r["customer_id"]: r for r in text.collect()}
    assert raw["c1"]["customer_city"] == "sao paulo, centro"
    assert raw["c2"]["customer_city"] == 'say "hi"'
    assert raw["c3"]["customer_city"] == "line one\r\nline two"
    assert raw["c4"]["customer_city"] == "ends with \\"
    assert raw["c4"]["customer_state"] == ""
    assert raw["c5"]["customer_zip_code_prefix"] is None
    norm = {r["customer_id"]: r for r in landing.normalize_null_tokens(text).collect()}
    assert norm["c3"]["customer_zip_code_prefix"] is None
    assert norm["c3"]["customer_state"] is None
    assert norm["c4"]["customer_zip_code_prefix"] is None
    assert norm["c4"]["customer_state"] is None
    assert norm["c5"]["customer_city"] == "Null"
    assert norm["c6"]["customer_city"] == "NULL "
    assert norm["c1"]["customer_zip_code_prefix"] == "01310"


ITEM_HEADER = ("order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,"
               "freight_value\n")


def test_split_rejects_and_rounding(spark, scratch):
    # Made-up lines: good ones, a three-decimal price, and each kind of bad row.
    body = (ITEM_HEADER
            + "o1,1,p1,s1,2018-01-02 10:00:00,1.005,2.00\n"
            + "o1,2,p1,s1,2018-01-02 10:00:00,10,0\n"
            + "o2,1.5,p1,s1,2018-01-02 10:00:00,1.00,1.00\n"
            + "o2,2,p1,s1,2018-02-30 00:00:00,1.00,1.00\n"
            + "o2,3,p1,s1,2018-01-02 10:00:00,abc,1.00\n"
            + ",4,p1,s1,2018-01-02 10:00:00,1.00,1.00\n"
            + "o2,5,p1\n"
            + "o2,6,p1,s1,2018-01-02 10:00:00,1.00,1.00,extra\n"
            + "o3,1,p1,s1,,12345678901.00,1.00\n")
    _write(f"{scratch}/order_items/a.csv", body)
    text = landing.read_csv_folder(spark, f"{scratch}/order_items", "order_items",
                                   with_source=True)
    good, bad = landing.split_rejects(landing.normalize_null_tokens(
        text, [f.name for f in RAW_SCHEMAS["order_items"].fields]), "order_items")
    rows = {(r["order_id"], r["order_item_id"]): r for r in good.collect()}
    assert set(rows) == {("o1", 1), ("o1", 2)}
    assert rows[("o1", 1)]["price"] == D("1.01")
    assert rows[("o1", 1)]["shipping_limit_date"] == dt.datetime(2018, 1, 2, 10, 0)
    assert bad.count() == 7
    assert good.schema == RAW_SCHEMAS["order_items"]


def test_load_skips_loaded_files(spark, scratch):
    landing_root = f"{scratch}/landing"
    _write(f"{landing_root}/customers/a.csv", CUSTOMER_HEADER + "c1,u1,01310,x,SP\nc2,u2,01311,y,SP\n")
    _write(f"{landing_root}/customers/bad.csv", CUSTOMER_HEADER + ",u9,1,z,SP\nc9,u9\n")
    root = f"{scratch}/store"
    counts = {r["tbl"]: r for r in landing.load_raw_landing(spark, landing_root, root).collect()}
    assert (counts["customers"]["rows_loaded"], counts["customers"]["rows_rejected"]) == (2, 2)
    again = {r["tbl"]: r for r in landing.load_raw_landing(spark, landing_root, root).collect()}
    assert (again["customers"]["rows_loaded"], again["customers"]["rows_rejected"]) == (2, 2)
    _write(f"{landing_root}/customers/b.csv", CUSTOMER_HEADER + "c3,u3,01312,w,RJ\n")
    third = {r["tbl"]: r for r in landing.load_raw_landing(spark, landing_root, root).collect()}
    assert third["customers"]["rows_loaded"] == 3
    stored = store.read_raw(spark, root, "customers")
    assert sorted(r["customer_id"] for r in stored.collect()) == ["c1", "c2", "c3"]
    assert stored.where(F.col("customer_zip_code_prefix") == "01310").count() == 1


def test_a_load_parses_new_files_only(spark, scratch, monkeypatch):
    folder, root = f"{scratch}/landing/customers", f"{scratch}/store"
    _write(f"{folder}/a [1] 50% {{x}}.csv", CUSTOMER_HEADER + "c1,u1,01310,x,SP\n")
    _write(f"{folder}/a 1 50% x.csv", CUSTOMER_HEADER + "c2,u2,01310,x,SP\n")
    parsed = []
    read = landing.read_csv_folder

    def record(spark, path, *args, **kwargs):
        parsed.append(len(path))
        return read(spark, path, *args, **kwargs)

    monkeypatch.setattr(landing, "read_csv_folder", record)
    for new in (True, False, True):
        if new and parsed:
            _write(f"{folder}/b.csv", CUSTOMER_HEADER + "c3,u3,01310,x,SP\n")
        landing.load_raw_landing(spark, f"{scratch}/landing", root, tables=("customers",))
    assert parsed == [2, 1]
    stored = store.read_raw(spark, root, "customers").collect()
    assert sorted(r["customer_id"] for r in stored) == ["c1", "c2", "c3"]


def test_csv_round_trip_of_reviews(spark, scratch):
    reviews = read_parquet_tables(spark, data_dir("odd"), ("order_reviews",))["order_reviews"]
    path = f"{scratch}/reviews"
    (reviews.write.option("header", "true").option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false")
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path))
    back = conform_raw(landing.read_csv_folder(spark, path, "order_reviews"), "order_reviews")
    assert back.exceptAll(reviews).count() == 0
    assert reviews.exceptAll(back).count() == 0


def test_conform_raw_reorders_and_casts(spark):
    items = read_parquet_tables(spark, data_dir("odd"), ("order_items",))["order_items"]
    text = items.select(*[F.col(c).cast("string").alias(c) for c in reversed(items.columns)])
    back = conform_raw(text, "order_items")
    assert back.columns == items.columns
    assert back.exceptAll(items).count() == 0 and items.exceptAll(back).count() == 0


def test_materialize_round_trip_and_empty(spark, scratch):
    items = read_parquet_tables(spark, data_dir("odd"), ("order_items",))["order_items"]
    back = store.materialize(items, f"{scratch}/items")
    assert back.exceptAll(items).count() == 0 and items.exceptAll(back).count() == 0
    empty = store.materialize(items, f"{scratch}/empty", empty=True)
    assert empty.count() == 0 and empty.schema == items.schema
