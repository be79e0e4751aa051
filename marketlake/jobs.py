"""Ready-to-run jobs: each takes a session and a folder of Parquet exports.

A job reads the raw tables from ``<folder>/<name>.parquet``, runs one query
with its default parameters and returns the result as a DataFrame, without
collecting it. Jobs that store tables write inside the shared location named by
``spark.checkpoint.dir`` (or, when that is unset, the session's warehouse folder)
and return what they read back from storage: ``build_*`` jobs replace the current
version of their table in ``tables_root``, the others start a store of their own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import audits, cloning, gold, monitoring, questions, reports, semantic, silver
from marketlake.plans import pipeline, versions
from marketlake.plans.parallel import run_concurrently
from marketlake.plans import refresh_log as rlog
from marketlake.schemas import DERIVED_TABLES
from marketlake.session import apply_job_conf, checkpoint_root, new_run_folder
from marketlake.sources import store
from marketlake.sources.tables import read_monitoring_table, read_parquet_tables

# Fixed arguments of the default runs: the end of the data's time span, and
# the instant monitoring reports look back from.
REPORT_AS_OF = dt.date(2024, 6, 30)
MONITOR_AS_OF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
CLONE_AS_OF = dt.date(2024, 7, 1)
CLONE_SEED = 42


def work_root(spark: SparkSession) -> str:
    """A fresh folder for one job's stored tables, in the cluster's shared location."""
    base = checkpoint_root(spark)
    if base is None:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/marketlake"
    return new_run_folder(base, "job")


def _raw(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    apply_job_conf(spark)
    return read_parquet_tables(spark, folder)


def _silver(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return silver.build_silver(_raw(spark, folder))


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return _silver(spark, folder)["order_fact"]


def _daily(spark: SparkSession, folder: str) -> DataFrame:
    return gold.daily_sales_metrics(_fact(spark, folder))


def _product(spark: SparkSession, folder: str) -> DataFrame:
    return gold.product_performance_metrics(_fact(spark, folder))


def _stored(frames: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write tables side by side and read them back."""
    tables = run_concurrently([lambda n=n, df=df: store.materialize(df, store.table_path(root, n))
                               for n, df in frames.items()])
    return dict(zip(frames, tables))


def _derived(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All derived tables, each built once from the stored tables before it."""
    raw, root = _raw(spark, folder), work_root(spark)
    lazy = silver.build_silver(raw)
    tables = _stored({t: lazy[t] for t in ("orders_enriched", "order_items_enriched")}, root)
    fact = silver.order_fact(tables["orders_enriched"], tables["order_items_enriched"],
                             raw["order_payments"], raw["order_reviews"])
    marked = _stored({"order_fact": gold.mark_orders(fact)}, root)["order_fact"]
    return tables | {"order_fact": marked.drop(*gold.ORDER_MARKS)} | _stored({
        "daily_sales_metrics": gold.daily_sales_metrics(marked),
        "product_performance_metrics": gold.product_performance_metrics(marked)}, root)


# ------------------------------------------------------------ tables

def tables_root(spark: SparkSession) -> str:
    """The store that holds the current version of each table built by these jobs."""
    base = checkpoint_root(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/marketlake-tables"


def build_orders_enriched(spark: SparkSession, folder: str) -> DataFrame:
    return versions.replace_table(_silver(spark, folder)["orders_enriched"], tables_root(spark), "orders_enriched")


def build_order_items_enriched(spark: SparkSession, folder: str) -> DataFrame:
    return versions.replace_table(_silver(spark, folder)["order_items_enriched"], tables_root(spark), "order_items_enriched")


def build_order_fact(spark: SparkSession, folder: str) -> DataFrame:
    return versions.replace_table(_fact(spark, folder), tables_root(spark), "order_fact")


def build_daily_sales_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return versions.replace_table(gold.daily_totals(_fact(spark, folder)), tables_root(spark), "daily_sales_metrics")


def build_product_performance_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return versions.replace_table(gold.product_totals(_fact(spark, folder)), tables_root(spark), "product_performance_metrics")


def payments_by_order(spark: SparkSession, folder: str) -> DataFrame:
    return silver.payments_by_order(_raw(spark, folder)["order_payments"])


def reviews_by_order(spark: SparkSession, folder: str) -> DataFrame:
    return silver.reviews_by_order(_raw(spark, folder)["order_reviews"])


# ------------------------------------------------------------ reports

def revenue_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_state(_daily(spark, folder))


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_categories(_product(spark, folder))


def delivery_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return reports.delivery_by_weekday(_daily(spark, folder))


def high_freight_categories(spark: SparkSession, folder: str) -> DataFrame:
    return reports.high_freight_categories(_product(spark, folder))


def seller_scorecards(spark: SparkSession, folder: str) -> DataFrame:
    return reports.seller_scorecards(_product(spark, folder))


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_revenue(_daily(spark, folder))


def latest_daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return reports.latest_daily_metrics(_daily(spark, folder))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_products(_product(spark, folder))


# ------------------------------------------------------------ questions

def daily_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    return questions.daily_revenue_trend(_daily(spark, folder), REPORT_AS_OF)


def state_delivery_delays(spark: SparkSession, folder: str) -> DataFrame:
    return questions.state_delivery_delays(_fact(spark, folder))


def weekend_vs_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return questions.weekend_vs_weekday(_daily(spark, folder))


def top_sellers_by_satisfaction(spark: SparkSession, folder: str) -> DataFrame:
    return questions.top_sellers_by_satisfaction(_product(spark, folder))


def high_value_payment_types(spark: SparkSession, folder: str) -> DataFrame:
    return questions.high_value_payment_types(_fact(spark, folder))


def categories_over_freight_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return questions.categories_over_freight_ratio(_product(spark, folder))


def category_delivery_delays(spark: SparkSession, folder: str) -> DataFrame:
    return questions.category_delivery_delays(_fact(spark, folder))


def top_sellers_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return questions.top_sellers_by_revenue(_product(spark, folder))


def review_score_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return questions.review_score_by_state(_fact(spark, folder))


def freight_ratio_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return questions.freight_ratio_by_state(_fact(spark, folder))


def monthly_revenue_by_payment(spark: SparkSession, folder: str) -> DataFrame:
    return questions.monthly_revenue_by_payment(_fact(spark, folder))


# ------------------------------------------------------------ monitoring

def _history(spark: SparkSession, folder: str) -> DataFrame:
    apply_job_conf(spark)
    return read_monitoring_table(spark, folder, "refresh_history")


def _status(spark: SparkSession, folder: str) -> DataFrame:
    apply_job_conf(spark)
    return read_monitoring_table(spark, folder, "refresh_status")


def latest_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.latest_refresh(_history(spark, folder))


def refresh_health(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.pipeline_health(_status(spark, folder))


def recent_refreshes(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.recent_refreshes(_history(spark, folder), MONITOR_AS_OF)


def recent_refresh_errors(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.recent_refresh_errors(_history(spark, folder), MONITOR_AS_OF)


def last_refreshes(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.last_refreshes(_history(spark, folder))


def monitoring_summary(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.monitoring_summary(_status(spark, folder), _history(spark, folder))


def table_overview(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.table_overview(_status(spark, folder), _derived(spark, folder))


def raw_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.raw_row_counts(_raw(spark, folder))


def derived_table_counts(spark: SparkSession, folder: str) -> DataFrame:
    d = _derived(spark, folder)
    return monitoring.derived_table_counts(d["order_fact"], d["daily_sales_metrics"],
                                           d["product_performance_metrics"])


def validate_refresh(spark: SparkSession, folder: str) -> DataFrame:
    d = _derived(spark, folder)
    return monitoring.validate_refresh(
        d, reports.top_categories(d["product_performance_metrics"], n=3))


def reconcile_gold_revenue(spark: SparkSession, folder: str) -> DataFrame:
    d = _derived(spark, folder)
    return monitoring.reconcile_gold_revenue(d["order_fact"], d["daily_sales_metrics"],
                                             d["product_performance_metrics"])


# ------------------------------------------------------------ audits

def late_delivery_causes(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return audits.late_delivery_causes(raw["orders"], raw["order_items"])


def reconcile_order_payments(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return audits.reconcile_order_payments(raw["order_items"], raw["order_payments"])


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return audits.customer_cohort_retention(build_order_fact(spark, folder))


def trace_lines_to_fact(spark: SparkSession, folder: str) -> DataFrame:
    return audits.trace_lines_to_fact(_raw(spark, folder))


# ------------------------------------------------------------ semantic model

def semantic_view(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table's facts and dimensions under their business labels."""
    return semantic.semantic_view({"order_fact": _fact(spark, folder)}, "fact")


def slice_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and mean review score by customer state and product category."""
    return semantic.slice_metrics(
        {"order_fact": _fact(spark, folder)}, "fact",
        [("sum", "Item price (BRL)"), ("mean", "Review score (1-5)")],
        by=["Customer state", "Product category"])


def related_attributes(spark: SparkSession, folder: str) -> DataFrame:
    d = _silver(spark, folder)
    return semantic.related_attributes(
        d, "order_items", ["seller_zip_code_prefix"],
        keep=("order_id", "order_item_id", "product_id", "seller_id", "price"))


def ask_business_question(spark: SparkSession, folder: str) -> DataFrame:
    return semantic.ask(_derived(spark, folder),
                        "What are the top 10 product categories by revenue?")


# ------------------------------------------------------------ stored pipeline

def _load(spark: SparkSession, folder: str) -> str:
    root = work_root(spark)
    pipeline.load_tables(_raw(spark, folder), root, batch_id=0)
    return root


def full_refresh_all(spark: SparkSession, folder: str) -> DataFrame:
    """Load the exports as the first raw batch, then build all five tables."""
    root = _load(spark, folder)
    return pipeline.refresh_pipeline(spark, root, DERIVED_TABLES, full=True)


def incremental_refresh_all(spark: SparkSession, folder: str) -> DataFrame:
    """Full build, then a demo batch of 500 cloned orders, then an incremental refresh."""
    root = _load(spark, folder)
    pipeline.refresh_pipeline(spark, root, DERIVED_TABLES, full=True)
    cloning.generate_incremental_orders(spark, root, 500, CLONE_AS_OF, CLONE_SEED)
    return pipeline.refresh_pipeline(spark, root, DERIVED_TABLES)


def generate_incremental_orders(spark: SparkSession, folder: str) -> DataFrame:
    root = _load(spark, folder)
    return cloning.generate_incremental_orders(spark, root, 500, CLONE_AS_OF, CLONE_SEED)


def sample_orders(spark: SparkSession, folder: str) -> DataFrame:
    return cloning.sample_orders(_raw(spark, folder)["orders"], 500, CLONE_SEED)


def clone_orders(spark: SparkSession, folder: str) -> DataFrame:
    sample = cloning.sample_orders(_raw(spark, folder)["orders"], 500, CLONE_SEED)
    return cloning.clone_orders(sample, CLONE_AS_OF, CLONE_SEED)


def clone_order_items(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    sample = cloning.sample_orders(raw["orders"], 500, CLONE_SEED)
    clones = cloning.clone_orders(sample, CLONE_AS_OF, CLONE_SEED)
    return cloning.clone_order_items(clones, raw["order_items"], CLONE_SEED)


def refresh_log(spark: SparkSession, root: str) -> DataFrame:
    """The refresh log of a stored pipeline, in the monitoring layout."""
    return rlog.history(spark, root)
