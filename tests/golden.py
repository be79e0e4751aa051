"""A five-order marketplace that exercises the edge cases of the metric definitions.

Made up for the tests: o1 is one day late by calendar days although only 90
minutes late; o2 is late but cancelled; o3 is early with no payment or review
and has a line without a product; o4 names an unknown customer; o5 has no
status and no lines.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import DataFrame, SparkSession

from marketlake.schemas import RAW_SCHEMAS


def ts(s: str | None) -> dt.datetime | None:
    return None if s is None else dt.datetime.fromisoformat(s)


ROWS = {
    "orders": [
        ("o1", "c1", "delivered", ts("2018-01-01 10:00"), None, None, ts("2018-01-11 00:30"),
         ts("2018-01-10 23:00")),
        ("o2", "c2", "canceled", ts("2018-01-01 23:59"), None, None, ts("2018-01-13 08:00"),
         ts("2018-01-10 00:00")),
        ("o3", "c3", "delivered", ts("2018-01-06 00:00"), None, None, ts("2018-01-08 12:00"),
         ts("2018-01-10 00:00")),
        ("o4", "c9", "delivered", ts("2018-01-01 09:00"), None, None, None, None),
        ("o5", "c1", None, ts("2018-01-02 09:00"), None, None, None, None),
    ],
    "order_items": [
        ("o1", 1, "p1", "s1", None, D("10.00"), D("2.00")),
        ("o1", 2, "p1", "s1", None, D("10.00"), D("2.00")),
        ("o1", 3, "p2", "s1", None, D("0.00"), D("1.00")),
        ("o2", 1, "p1", "s1", None, D("20.02"), D("5.00")),
        ("o3", 1, "p9", "s9", None, D("8.00"), D("1.00")),
        ("o3", 2, None, "s1", None, D("5.00"), D("1.00")),
        ("o4", 1, "p1", "s1", None, D("99.00"), D("9.00")),
    ],
    "order_payments": [
        ("o1", 1, "credit_card", 3, D("15.00")),
        ("o1", 2, "voucher", 1, D("10.00")),
        ("o2", 1, "boleto", 1, D("25.02")),
    ],
    "order_reviews": [
        ("r1", "o1", 5, None, None, None, None),
        ("r2", "o1", 2, None, None, None, None),
        ("r3", "o2", 3, None, None, None, None),
    ],
    "customers": [("c1", "u1", None, None, "SP"), ("c2", "u1", None, None, "SP"),
                  ("c3", "u3", None, None, None)],
    "sellers": [("s1", None, None, "SP")],
    "products": [("p1", "livros") + (None,) * 7, ("p2", "jogos") + (None,) * 7],
    "product_category_name_translation": [("livros", "books")],
}

# Rows that arrive late, one at a time, with the change each must cause.
LATE_ROWS = [
    ("order_reviews", ("r4", "o3", 4, None, None, None, None)),
    ("products", ("p9", "livros") + (None,) * 7),
    ("customers", ("c9", "u9", None, None, "SP")),
    ("order_items", ("o5", 1, "p2", "s1", None, D("4.00"), D("1.00"))),
]

DAILY = [
    (dt.date(2018, 1, 1), "Mon", "SP", 2, 2, 7, D("40.02"), D("10.01"), D("10.00"), D("50.02"),
     1, 2, D("1.00"), D("4.50"), 4, 3),
    (dt.date(2018, 1, 6), "Sat", None, 1, 1, 1, D("8.00"), D("8.00"), D("1.00"), D("9.00"),
     1, 0, D("-2.00"), None, 0, 0),
]

PRODUCT = [
    ("p1", "books", "s1", "SP", 2, 4, D("40.02"), D("13.34"), D("10.00"), D("20.02"), D("9.00"),
     D("3.00"), D("0.2166"), D("4.33"), 3, 2, D("0.6667"), D("1.00")),
    ("p2", "jogos", "s1", "SP", 1, 3, D("0.00"), D("0.00"), D("0.00"), D("0.00"), D("1.00"),
     D("1.00"), None, D("5.00"), 1, 1, D("1.0000"), D("1.00")),
    ("p9", None, "s9", None, 1, 1, D("8.00"), D("8.00"), D("8.00"), D("8.00"), D("1.00"),
     D("1.00"), D("0.1250"), None, 0, 0, None, D("-2.00")),
]


def frames(spark: SparkSession, rows: dict | None = None) -> dict[str, DataFrame]:
    rows = rows or ROWS
    return {t: spark.createDataFrame(rows.get(t, []), RAW_SCHEMAS[t]) for t in RAW_SCHEMAS}


def one_row(spark: SparkSession, table: str, row: tuple) -> dict[str, DataFrame]:
    return {t: spark.createDataFrame([row] if t == table else [], RAW_SCHEMAS[t])
            for t in RAW_SCHEMAS}
