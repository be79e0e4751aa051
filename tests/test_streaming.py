"""Streaming ingestion and refresh cycles over landing files that arrive over time."""

from __future__ import annotations

import os

import pytest

from golden import LATE_ROWS, ROWS, frames
from marketlake.operators import gold, silver
from marketlake.plans import versions
from marketlake.schemas import DERIVED_TABLES, LANDING_FOLDERS, RAW_SCHEMAS
from marketlake.streaming.ingest import ingest_available, ingest_counts
from marketlake.streaming.refresh import refresh_cycle


def _csv_value(v) -> str:
    if v is None:
        return ""
    text = str(v)
    return '"' + text.replace('"', '""') + '"'


def _land(landing: str, table: str, name: str, rows: list[tuple]) -> None:
    folder = f"{landing}/{LANDING_FOLDERS[table]}"
    os.makedirs(folder, exist_ok=True)
    header = ",".join(f.name for f in RAW_SCHEMAS[table].fields)
    lines = [header] + [",".join(_csv_value(v) for v in row) for row in rows]
    with open(f"{folder}/{name}.csv", "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def _build_all(raw):
    s = silver.build_silver(raw)
    return {**s, "daily_sales_metrics": gold.daily_sales_metrics(s["order_fact"]),
            "product_performance_metrics": gold.product_performance_metrics(s["order_fact"])}


def test_files_arriving_over_time_end_equal_to_a_full_build(spark, scratch):
    landing, root = f"{scratch}/landing", f"{scratch}/store"
    # First wave: every table except the order headers, whose lines arrive first.
    for table, rows in ROWS.items():
        if table != "orders":
            _land(landing, table, "wave1", rows)
    refresh_cycle(spark, landing, root)
    # Second wave: the headers, the late rows, a bad line, and a file offered again.
    _land(landing, "orders", "wave2", ROWS["orders"])
    for i, (table, row) in enumerate(LATE_ROWS):
        _land(landing, table, f"late{i}", [row])
    _land(landing, "sellers", "bad", [("", "x", "y", "z")])
    _land(landing, "customers", "wave1", ROWS["customers"])
    refresh_cycle(spark, landing, root)

    rows = {t: list(v) for t, v in ROWS.items()}
    for table, row in LATE_ROWS:
        rows[table].append(row)
    want = _build_all(frames(spark, rows))
    for name in DERIVED_TABLES:
        got = versions.read_derived(spark, root, name)
        w = want[name].select(*got.columns)
        assert got.exceptAll(w).count() == 0 and w.exceptAll(got).count() == 0, name

    counts = {r["tbl"]: r for r in ingest_counts(spark, root).collect()}
    assert counts["customers"]["rows_loaded"] == len(ROWS["customers"]) + 1
    assert counts["sellers"]["rows_rejected"] == 1

    # A restart with nothing new changes nothing.
    log = {r["name"]: r["refresh_action"] for r in refresh_cycle(spark, landing, root).collect()}
    assert set(log.values()) == {"NO_DATA"}


def test_stream_refresh_runs_cycles_and_logs_each(spark, scratch):
    from marketlake.plans import refresh_log
    from marketlake.streaming.refresh import stream_refresh
    landing, root = f"{scratch}/landing", f"{scratch}/store"
    for table, rows in ROWS.items():
        _land(landing, table, "all", rows)
    stream_refresh(spark, landing, root, interval_seconds=0, max_cycles=2)
    log = refresh_log.history(spark, root).collect()
    assert len(log) == 2 * len(DERIVED_TABLES)
    assert {r["refresh_trigger"] for r in log} == {"SCHEDULED"}
    assert sorted(r["refresh_action"] for r in log if r["name"] == "order_fact") == \
        ["FULL", "NO_DATA"]


def test_old_files_are_loaded_once_however_late_they_arrive(spark, scratch):
    from marketlake.sources import store
    landing, root = f"{scratch}/landing", f"{scratch}/store"
    _land(landing, "customers", "new", ROWS["customers"][:1])
    ingest_available(spark, landing, root)
    _land(landing, "customers", "old", ROWS["customers"][1:2])
    os.utime(f"{landing}/{LANDING_FOLDERS['customers']}/old.csv", (1_000_000_000, 1_000_000_000))
    ingest_available(spark, landing, root)
    os.utime(f"{landing}/{LANDING_FOLDERS['customers']}/old.csv")
    ingest_available(spark, landing, root)
    assert store.read_raw(spark, root, "customers").count() == 2


def test_a_stream_takes_over_a_folder_that_was_loaded_in_bulk(spark, scratch):
    from marketlake.sources import store
    from marketlake.sources.landing import load_raw_landing
    landing, root = f"{scratch}/landing", f"{scratch}/store"
    _land(landing, "customers", "bulk", ROWS["customers"][:2])
    load_raw_landing(spark, landing, root)
    assert ingest_available(spark, landing, root) is None
    _land(landing, "customers", "new", ROWS["customers"][2:])
    os.utime(f"{landing}/customers/bulk.csv")
    assert ingest_available(spark, landing, root) == 1
    load_raw_landing(spark, landing, root)
    got = [r.customer_id for r in store.read_raw(spark, root, "customers").collect()]
    assert sorted(got) == sorted(r[0] for r in ROWS["customers"])


def test_files_of_a_load_that_stopped_before_registering_them_count_once(spark, scratch, monkeypatch):
    from marketlake.sources import landing as loader
    from marketlake.sources import store
    landing, root = f"{scratch}/landing", f"{scratch}/store"
    _land(landing, "customers", "a", ROWS["customers"][:1])
    _land(landing, "sellers", "a", ROWS["sellers"])
    append = store.append_raw_batch

    def stop(df, root, table, batch):
        if table == "sellers":
            raise RuntimeError("stopped")
        append(df, root, table, batch)

    monkeypatch.setattr(store, "append_raw_batch", stop)
    with pytest.raises(RuntimeError):
        loader.load_raw_landing(spark, landing, root)
    monkeypatch.undo()
    for _ in range(2):
        _land(landing, "customers", "b", ROWS["customers"][1:])
        ingest_available(spark, landing, root)
    assert store.read_raw(spark, root, "customers").count() == len(ROWS["customers"])
    assert store.read_raw(spark, root, "sellers").count() == len(ROWS["sellers"])
