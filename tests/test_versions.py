"""Versions of the stored tables: what a refresh writes, what readers see, and what a stop leaves behind."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from golden import LATE_ROWS, ROWS, frames, one_row
from marketlake.operators import gold, monitoring, silver
from marketlake.plans import incremental, pipeline, refresh_log, versions
from marketlake.schemas import DERIVED_TABLES


def same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def build_all(raw):
    s = silver.build_silver(raw)
    return {**s, "daily_sales_metrics": gold.daily_sales_metrics(s["order_fact"]),
            "product_performance_metrics": gold.product_performance_metrics(s["order_fact"])}


def with_late(spark, *late):
    rows = {t: list(v) for t, v in ROWS.items()}
    for table, row in late:
        rows[table].append(row)
    return build_all(frames(spark, rows))


def test_declared_schemas_are_those_of_the_built_tables(spark):
    built = build_all(frames(spark))
    built["daily_sales_metrics"] = gold.daily_totals(built["order_fact"])
    built["product_performance_metrics"] = gold.product_totals(built["order_fact"])
    for name, df in built.items():
        declared = {f.name: f.dataType for f in versions.stored_schema(name) if f.name not in (versions.MONTH, versions.MARKER)}
        assert declared == {f.name: f.dataType for f in df.schema}, name


def test_a_refresh_writes_rows_of_changed_orders_only(spark, scratch):
    pipeline.load_tables(frames(spark), scratch)
    pipeline.refresh_pipeline(spark, scratch)
    pipeline.load_tables(one_row(spark, *LATE_ROWS[0]), scratch, batch_id=1)  # a review of o3
    pipeline.refresh_pipeline(spark, scratch)
    found, _ = refresh_log.versions(spark, scratch)
    new = {t: versions.read_parts(spark, t, v.parts[1:]) for t, v in found.items() if len(v.parts) > 1}
    assert [r.order_id for r in new["order_fact"].collect()] == ["o3"]
    assert new["orders_enriched"].isEmpty() and new["order_items_enriched"].isEmpty()
    assert [(r.order_date, r.customer_state) for r in new["daily_sales_metrics"].collect()] == [(dt.date(2018, 1, 6), None)]
    assert [r.product_id for r in new["product_performance_metrics"].collect()] == ["p9"]
    assert {t: v.row_count for t, v in found.items()} == {t: df.count() for t, df in with_late(spark, LATE_ROWS[0]).items()}


@pytest.mark.parametrize("stopped_at", ["first table", "fact table", "switch"])
def test_a_stopped_rebuild_leaves_the_old_version(spark, scratch, monkeypatch, stopped_at):
    pipeline.load_tables(frames(spark), scratch)
    pipeline.refresh_pipeline(spark, scratch)
    pipeline.load_tables(one_row(spark, *LATE_ROWS[2]), scratch, batch_id=1)
    write = versions.write_base

    def killed(df, root, table):
        if stopped_at == "first table" or table == "order_fact":
            raise KeyboardInterrupt
        return write(df, root, table)

    def not_logged(*args):
        raise KeyboardInterrupt

    if stopped_at == "switch":
        monkeypatch.setattr(refresh_log, "append_run", not_logged)
    else:
        monkeypatch.setattr(versions, "write_base", killed)
    with pytest.raises(KeyboardInterrupt):
        pipeline.refresh_pipeline(spark, scratch, full=True)
    monkeypatch.undo()
    assert all(same(df, with_late(spark)[t]) for t, df in versions.read_derived_tables(spark, scratch).items())
    log = pipeline.refresh_pipeline(spark, scratch).collect()
    assert {r.refresh_action for r in log} == {"INCREMENTAL"}
    assert all(same(df, with_late(spark, LATE_ROWS[2])[t]) for t, df in versions.read_derived_tables(spark, scratch).items())


def test_readers_see_tables_of_the_same_run(spark, scratch, monkeypatch):
    pipeline.load_tables(frames(spark), scratch)
    pipeline.refresh_pipeline(spark, scratch)
    pipeline.load_tables(one_row(spark, *LATE_ROWS[2]), scratch, batch_id=1)

    def stop(*args):
        raise RuntimeError("executor lost")

    monkeypatch.setattr(incremental, "refresh_daily_sales_metrics", stop)
    pipeline.refresh_pipeline(spark, scratch)
    monkeypatch.undo()
    assert all(same(df, with_late(spark)[t]) for t, df in versions.read_derived_tables(spark, scratch).items())
    # More rows arrive before the failed table is refreshed; the two catch up from different batches.
    pipeline.load_tables(one_row(spark, *LATE_ROWS[1]), scratch, batch_id=2)
    pipeline.refresh_pipeline(spark, scratch)
    want = with_late(spark, LATE_ROWS[2], LATE_ROWS[1])
    assert all(same(df, want[t]) for t, df in versions.read_derived_tables(spark, scratch).items())


def made_up_fact(spark, draw, orders):
    """Made-up fact lines: few dates, states, products and customers, so that groups overlap."""
    rows = []
    for order in orders:
        day, state = dt.date(2024, draw.choice([1, 2]), draw.choice([1, 2])), draw.choice(["SP", "RJ", None])
        customers = [f"c{draw.randrange(8)}" for _ in range(draw.choice([1, 1, 1, 2]))]
        score, delay, done = draw.choice([None, 1, 5]), draw.choice([None, -2, 3]), draw.choice([True, False, None])
        for n in range(1, draw.randint(2, 4)):
            price = draw.choice([None, D("1.00"), D("2.50"), D("9.99"), D("0.10")])
            product = draw.choice(["p1", "p2", None])
            for customer in customers:
                rows.append((order, customer, day, "Mon", state, n, product, draw.choice(["s1", None]), price, D("1.10"),
                             score, score is not None, None if score is None else score > 3, delay, done))
    names = ("order_id customer_id order_date day_name customer_state order_item_id product_id seller_id price freight_value "
             "review_score has_review is_positive_review delivery_delay_days is_delivered").split()
    kinds = {f.name: f.dataType.simpleString() for f in versions.stored_schema("order_fact")}
    given = spark.createDataFrame(rows, ", ".join(f"{n} {kinds[n]}" for n in names))
    total = F.col("price") + F.col("freight_value")
    given = given.withColumns({"total_item_value": total, "freight_ratio": F.lit(D("0.1234")), "seller_state": F.lit("SP"), "category_english": F.lit(None)})
    return given.select(*[(F.col(c) if c in given.columns else F.lit(None)).cast(kinds[c]).alias(c) for c in versions.COLUMNS["order_fact"]])


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_patched_groups_equal_a_full_build(spark, scratch, seed):
    """Orders vanish, change and appear; groups lose their extremes, their customers or all lines."""
    draw = random.Random(seed)
    base = versions.write_base(made_up_fact(spark, draw, [f"o{i}" for i in range(40)]), scratch, "order_fact")
    orders = spark.createDataFrame([(f"o{i}",) for i in range(25, 48)], "order_id string")
    new = made_up_fact(spark, draw, [f"o{i}" for i in range(33, 48)])
    part = versions.write_change(new, orders, scratch, "order_fact")
    change = incremental.fact_change(spark, (base,), (base, part), incremental.Changes(orders, orders, orders, f"{scratch}/changes"))
    before, after = (versions.read_parts(spark, "order_fact", p) for p in ((base,), (base, part)))
    assert after.where("order_id = 'o30'").isEmpty() and not before.where("order_id = 'o30'").isEmpty()

    table = "daily_sales_metrics"
    old = versions.write_base(gold.daily_totals(before), scratch, table)
    patch = incremental.refresh_daily_sales_metrics(scratch, versions.read_parts(spark, table, (old,)), change)
    assert same(versions.read_parts(spark, table, (old, patch)), gold.daily_totals(after))
    seen = {(r.order_date, r.customer_state): r for r in after.groupBy("order_date", "customer_state").agg(
        F.count_distinct("customer_id").alias("c"), F.count_distinct("order_id").alias("o")).collect()}
    for r in versions.read_parts(spark, table, (old, patch)).collect():
        assert (r.unique_customers, r.total_orders) == (seen[r.order_date, r.customer_state].c, seen[r.order_date, r.customer_state].o)

    table = "product_performance_metrics"
    old = versions.write_base(gold.product_totals(before), scratch, table)
    patches = incremental.refresh_product_performance_metrics(scratch, versions.read_parts(spark, table, (old,)), change)
    assert same(versions.read_parts(spark, table, (old, *patches)), gold.product_totals(after))


def test_compaction_keeps_the_content_and_lists_what_is_outdated(spark, scratch):
    pipeline.load_tables(frames(spark), scratch)
    pipeline.refresh_pipeline(spark, scratch)
    pipeline.load_tables(one_row(spark, *LATE_ROWS[1]), scratch, batch_id=1)
    pipeline.refresh_pipeline(spark, scratch)
    before, want = refresh_log.versions(spark, scratch)[0], with_late(spark, LATE_ROWS[1])
    assert versions.outdated_parts(spark, scratch, 0).isEmpty()
    assert set(versions.compact(spark, scratch)) == set(t for t, v in before.items() if len(v.parts) > 1)
    assert versions.compact(spark, scratch) == []
    assert all(same(df, want[t]) for t, df in versions.read_derived_tables(spark, scratch).items())
    gone = {r.part for r in versions.outdated_parts(spark, scratch, 0).collect()}
    assert gone == {p for v in before.values() if len(v.parts) > 1 for p in v.parts}
    assert versions.outdated_parts(spark, scratch, 1).isEmpty()
    assert refresh_log.history(spark, scratch).where("schema_name = 'ANALYTICS'").count() == 10
    pipeline.load_tables(one_row(spark, *LATE_ROWS[0]), scratch, batch_id=2)
    pipeline.refresh_pipeline(spark, scratch)
    want = with_late(spark, LATE_ROWS[1], LATE_ROWS[0])
    assert all(same(df, want[t]) for t, df in versions.read_derived_tables(spark, scratch).items())


def test_overview_changes_and_suspended_tables(spark, scratch):
    pipeline.load_tables(frames(spark), scratch)
    pipeline.refresh_pipeline(spark, scratch)
    refresh_log.set_scheduling(spark, scratch, ("order_fact",), refresh_log.SUSPENDED)
    pipeline.load_tables(one_row(spark, *LATE_ROWS[2]), scratch, batch_id=1)
    log = pipeline.refresh_pipeline(spark, scratch, trigger="SCHEDULED").collect()
    assert {r.name for r in log} == {"orders_enriched", "order_items_enriched"}
    refresh_log.set_scheduling(spark, scratch, ("order_fact",))
    assert len(pipeline.refresh_pipeline(spark, scratch, trigger="SCHEDULED").collect()) == 5

    tables = versions.read_derived_tables(spark, scratch)
    got = {r.name: r for r in monitoring.store_overview(
        refresh_log.status(spark, scratch), refresh_log.history(spark, scratch), tables).collect()}
    assert {t: r.row_count for t, r in got.items()} == {t: df.count() for t, df in tables.items()}
    assert [got[t].recent_refreshes for t in DERIVED_TABLES] == [3, 3, 2, 2, 2]
    assert got["order_fact"].scheduling_state == "ACTIVE" and got["order_fact"].last_suspended_on is not None
    assert (got["order_fact"].target_lag, got["daily_sales_metrics"].target_lag) == ("DOWNSTREAM", "1 hour")

    before = versions.read_derived(spark, scratch, "daily_sales_metrics", before=refresh_log.last_run_id(spark, scratch))
    changes = monitoring.daily_changes(before, tables["daily_sales_metrics"]).collect()
    # The late customer makes order o4 visible: 99.00 more on 1 January in SP.
    assert [tuple(r) for r in changes] == [(dt.date(2018, 1, 1), "Mon", "SP", "changed", 2, 3, D("40.02"), D("139.02"))]
    back = monitoring.daily_changes(tables["daily_sales_metrics"], before.where("customer_state IS NULL")).collect()
    assert [(r.change, r.orders_after) for r in back] == [("removed", None)]


def test_rows_are_written_without_another_shuffle(spark, scratch):
    from marketlake.sources import store
    orders = frames(spark)["orders"].repartition(3)
    held = [n for n in orders.rdd.glom().map(len).collect() if n]
    store.append_raw_batch(orders, scratch, "orders", 0)
    files = store.read_raw(spark, scratch, "orders").groupBy(F.input_file_name()).count().collect()
    assert sorted(r["count"] for r in files) == sorted(held) and len(held) > 1


def test_joins_on_orders_reuse_the_shuffle_of_a_changed_table(spark, scratch):
    fact = made_up_fact(spark, random.Random(3), [f"o{i}" for i in range(40)])
    keys = fact.select("order_id").distinct().limit(5)
    parts = (versions.write_base(fact, scratch, "order_fact"),
             versions.write_change(fact.join(keys, "order_id", "left_semi"), keys, scratch, "order_fact"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = versions.read_parts(spark, "order_fact", parts)
        plan = rows.join(keys, "order_id", "left_semi")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "coalesce(order_id" not in plan
    assert rows.count() == fact.count()


def test_gold_tables_count_orders_without_a_shuffle_by_order(spark, scratch):
    path = versions.write_base(made_up_fact(spark, random.Random(4), [f"o{i}" for i in range(40)]), scratch, "order_fact")
    totals = gold.product_totals(versions.read_parts(spark, "order_fact", (path,)))
    plan = totals._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_stored_rows_are_packed_with_zstd(spark, scratch):
    path = versions.write_base(made_up_fact(spark, random.Random(5), ["o1"]), scratch, "order_fact")
    files = [r.f for r in spark.read.parquet(path).select(F.input_file_name().alias("f")).distinct().collect()]
    assert files and all(f.endswith(".zstd.parquet") for f in files)


def test_rows_of_unchanged_orders_are_read_from_the_old_parts_alone(spark, scratch):
    draw = random.Random(6)
    base = versions.write_base(made_up_fact(spark, draw, [f"o{i}" for i in range(9)]), scratch, "order_fact")
    orders = spark.createDataFrame([("o1",), ("o2",)], "order_id string")
    part = versions.write_change(made_up_fact(spark, draw, ["o1"]), orders, scratch, "order_fact")
    change = incremental.fact_change(spark, (base,), (base, part), incremental.Changes(orders, orders, orders, f"{scratch}/changes"))
    assert all(base in f for f in change.others.inputFiles())
    assert {r.order_id for r in change.others.collect()} == {f"o{i}" for i in (0, *range(3, 9))}


def test_parts_are_put_together_by_order_without_a_shuffle(spark, scratch):
    draw = random.Random(7)
    parts = [versions.write_base(made_up_fact(spark, draw, [f"o{i}" for i in range(30)]), scratch, "order_fact")]
    for number, ids in enumerate((range(5), range(3, 9)), start=1):
        keys = spark.createDataFrame([(f"o{i}",) for i in ids], "order_id string")
        parts.append(versions.write_change(made_up_fact(spark, draw, [f"o{i}" for i in ids]), keys, scratch, "order_fact", number))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = versions.read_parts(spark, "order_fact", tuple(parts))
        assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    newest = {i: 2 if 3 <= i < 9 else 1 if i < 5 else 0 for i in range(30)}
    for number, path in enumerate(parts):
        ids = [f"o{i}" for i, n in newest.items() if n == number]
        held = spark.read.parquet(path).where(F.col("order_id").isin(ids) & F.col(versions.MARKER).isNull())
        assert same(rows.where(F.col("order_id").isin(ids)), held)
    # Another session knows the folders only.
    before = rows.collect()
    for path in parts:
        spark.sql(f"DROP TABLE by_order_{path.rsplit('/', 1)[-1].split('-')[0]}")
    assert sorted(versions.read_parts(spark, "order_fact", tuple(parts)).collect(), key=str) == sorted(before, key=str)
