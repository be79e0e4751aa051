"""Refreshing the five derived tables in dependency order, with a refresh log.

``refresh_pipeline`` brings the derived tables up to the newest raw batch:
silver first (enriched orders, enriched lines, fact), then gold (daily and
product metrics). A table that has never been built, or any table when
``full`` is set, is rebuilt from all raw rows (``FULL``); otherwise only what
new batches touch is recomputed (``INCREMENTAL``), and a table that is
already current logs ``NO_DATA``.

A run writes new folders only. Its last step appends one log row per table,
failures included, and this switches all tables over at once: readers see them
as they were before the run or as they are after it, and a run that stops on the
way changes nothing.
"""

from __future__ import annotations

import threading
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import gold, silver
from marketlake.plans import incremental as inc
from marketlake.plans import refresh_log as rlog
from marketlake.plans import versions
from marketlake.plans.parallel import run_concurrently
from marketlake.schemas import DERIVED_TABLES
from marketlake.sources import store

FULL = "FULL"
INCREMENTAL = "INCREMENTAL"
NO_DATA = "NO_DATA"

UPSTREAM: dict[str, tuple[str, ...]] = {
    "orders_enriched": (),
    "order_items_enriched": (),
    "order_fact": ("orders_enriched", "order_items_enriched"),
    "daily_sales_metrics": ("order_fact",),
    "product_performance_metrics": ("order_fact",),
}

# Tables of one stage depend only on earlier stages, so their Spark jobs can
# run at the same time.
STAGES: tuple[tuple[str, ...], ...] = (
    ("orders_enriched", "order_items_enriched"),
    ("order_fact",),
    ("daily_sales_metrics", "product_performance_metrics"),
)


def with_upstream(targets: tuple[str, ...]) -> set[str]:
    """The tables and all that they are built from."""
    wanted = set(targets)
    for stage in reversed(STAGES):
        for table in stage:
            if table in wanted:
                wanted.update(UPSTREAM[table])
    return wanted


class _Run:
    """One refresh run: the versions it found and the ones it has written so far."""

    def __init__(self, spark: SparkSession, root: str, upto: int):
        self.spark, self.root, self.upto = spark, root, upto
        self.found, self.last_run = rlog.versions(spark, root, settled=False)
        self.current = dict(self.found)
        self.raw = store.read_raw_tables(spark, root, upto=upto)
        self.work = f"{root.rstrip('/')}/_work/{uuid.uuid4().hex}"
        # Tables that saw the same batches share their change sets; the first to need one computes it.
        self.lock = threading.Lock()
        self.changes: dict[int, inc.Changes] = {}
        self.fact_changes: dict[int, inc.FactChange] = {}

    def rows(self, table: str) -> DataFrame:
        return versions.read_parts(self.spark, table, self.current[table].parts)

    def build(self, table: str) -> tuple[str, ...]:
        raw = self.raw
        if table == "orders_enriched":
            df = silver.orders_enriched(raw["orders"], raw["customers"])
        elif table == "order_items_enriched":
            df = silver.order_items_enriched(raw["order_items"], raw["products"], raw["sellers"],
                                             raw["product_category_name_translation"])
        elif table == "order_fact":
            df = silver.order_fact(self.rows("orders_enriched"), self.rows("order_items_enriched"),
                                   raw["order_payments"], raw["order_reviews"])
        elif table == "daily_sales_metrics":
            df = gold.daily_totals(self.rows("order_fact"))
        else:
            df = gold.product_totals(self.rows("order_fact"))
        return (versions.write_base(df, self.root, table),)

    def changes_after(self, batch: int) -> inc.Changes:
        with self.lock:
            if batch not in self.changes:
                new_raw = store.read_raw_tables(self.spark, self.root, after=batch, upto=self.upto)
                self.changes[batch] = inc.compute_changes(self.raw, new_raw, f"{self.work}/after-{batch}")
            return self.changes[batch]

    def fact_change_after(self, batch: int) -> inc.FactChange:
        changes = self.changes_after(batch)
        with self.lock:
            if batch not in self.fact_changes:
                before = self.found["order_fact"]
                if before.last_batch != batch:  # an earlier run refreshed the fact table but not this one
                    before = rlog.version_at(self.spark, self.root, "order_fact", batch)
                self.fact_changes[batch] = inc.fact_change(
                    self.spark, before.parts, self.current["order_fact"].parts, changes)
            return self.fact_changes[batch]

    def patch(self, table: str) -> tuple[str, ...]:
        """Write what changed since the table's last batch; returns the parts it has then."""
        old = self.current[table]
        changes, number = self.changes_after(old.last_batch), len(old.parts)
        if table == "orders_enriched":
            new = (inc.refresh_orders_enriched(self.root, self.raw, changes, number),)
        elif table == "order_items_enriched":
            new = (inc.refresh_order_items_enriched(self.root, self.raw, changes, number),)
        elif table == "order_fact":
            new = (inc.refresh_order_fact(self.root, self.raw, self.rows("orders_enriched"),
                                          self.rows("order_items_enriched"), changes, number),)
        elif table == "daily_sales_metrics":
            change = self.fact_change_after(old.last_batch)
            new = (inc.refresh_daily_sales_metrics(self.root, self.rows(table), change, number),)
        else:
            change = self.fact_change_after(old.last_batch)
            new = inc.refresh_product_performance_metrics(self.root, self.rows(table), change, number)
        return old.parts + new


def refresh_pipeline(spark: SparkSession, root: str, targets: tuple[str, ...] = DERIVED_TABLES,
                     full: bool = False, full_tables: tuple[str, ...] = (),
                     trigger: str = "MANUAL") -> DataFrame:
    """Bring ``targets`` and what they depend on up to the newest raw batch.

    ``full`` rebuilds every table; ``full_tables`` rebuilds only the named
    ones (for instance the product metrics, which are often refreshed whole).
    A scheduled run leaves suspended tables alone, and those built from them.
    Returns this run's log rows: ``name, refresh_action, state, row_count``.
    """
    upto = store.latest_batch(spark, root)
    if upto is None:
        raise ValueError(f"no raw rows are stored under {root}")
    run = _Run(spark, root, upto)
    if not run.last_run:
        rlog.set_scheduling(spark, root)
    held = rlog.suspended(spark, root) if trigger == "SCHEDULED" and run.last_run else set()
    wanted = {t for t in with_upstream(targets) if not with_upstream((t,)) & held}
    done: dict[str, rlog.Refresh] = {}

    def action_of(table: str) -> str:
        found = run.found.get(table)
        if full or table in full_tables or found is None or found.last_batch is None:
            return FULL
        return NO_DATA if found.last_batch >= upto else INCREMENTAL

    def refresh_one(table: str, action: str) -> None:
        start = rlog.now()
        try:
            missing = [t for t in UPSTREAM[table] if done[t].version is None]
            if missing:
                raise RuntimeError(f"upstream table {missing[0]} was not refreshed")
            version = run.current.get(table)
            if action != NO_DATA:
                parts = run.build(table) if action == FULL else run.patch(table)
                version = rlog.Version(parts, upto, None)
            done[table] = rlog.Refresh(table, action, start, rlog.now(), version)
        except Exception as exc:  # every failure is logged, then the run goes on
            done[table] = rlog.Refresh(table, action, start, rlog.now(), None, f"{type(exc).__name__}: {exc}")

    # Rows are counted while later stages run.
    pool, counts = ThreadPoolExecutor(len(DERIVED_TABLES)), {}
    for stage in STAGES:
        tables = [t for t in stage if t in wanted]
        actions = {t: action_of(t) for t in tables}
        run_concurrently([lambda t=t: refresh_one(t, actions[t]) for t in tables])
        run.current.update({t: done[t].version for t in tables if done[t].version})
        counts |= {t: pool.submit(run.rows(t).count) for t in tables if done[t].version and actions[t] != NO_DATA}
    for t, rows in counts.items():
        done[t] = replace(done[t], version=replace(done[t].version, row_count=rows.result()))
    pool.shutdown()
    run_id = uuid.uuid4().hex
    rlog.append_run(spark, root, [done[t] for t in DERIVED_TABLES if t in done], trigger, run_id, run.last_run + 1)
    if any(r.version and len(r.version.parts) > versions.MOST_PARTS for r in done.values()):
        versions.compact(spark, root, versions.MOST_PARTS)
    return (rlog.read_log(spark, root).where(F.col("run_id") == F.lit(run_id))
            .select("name", "refresh_action", "state", "row_count"))


def load_tables(tables: dict[str, DataFrame], root: str, batch_id: int = 0) -> None:
    """Store already typed raw tables as one batch (an initial load from exports)."""
    run_concurrently([lambda name=name, df=df: store.append_raw_batch(df, root, name, batch_id)
                      for name, df in tables.items()])
