"""Stored derived tables: a base and the changes made to it since.

A table is a list of parts, each a folder of its own that is written once and
never altered. The first part is the base. Each later part holds the new rows of some keys (orders, or groups of a
gold table) and a marker row for every one of these keys. A reader takes the
rows of a key from the last part that marks it, so that a refresh writes the
rows of changed keys only. ``compact`` folds the parts into a new base.

Tables with rows of orders are stored in buckets by order. Their parts are put together,
and joined by order, without a shuffle. That takes a plain union: each row has the number
of its part in the files, as Spark forgets the buckets where a union's columns are computed.

Which parts are current is written in the refresh log. Parts that no version
needs any more are left in place: frames of earlier versions stay readable, and
``outdated_parts`` lists what may be deleted.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.timefns import month_start
from marketlake.operators import gold, silver
from marketlake.plans import refresh_log as rlog
from marketlake.plans.parallel import run_concurrently
from marketlake.schemas import DERIVED_SCHEMAS, DERIVED_TABLES
from marketlake.sources import store

MARKER = "_marker"

#: The number of a row's part: 0 for the base, then one more for each change.
PART = "_part"

#: Parts beyond this number are folded into a new base after a refresh.
MOST_PARTS = 12

COLUMNS: dict[str, tuple[str, ...]] = {
    "orders_enriched": silver.ORDERS_ENRICHED_COLUMNS,
    "order_items_enriched": silver.ORDER_ITEMS_ENRICHED_COLUMNS,
    "order_fact": silver.ORDER_FACT_COLUMNS,
    "daily_sales_metrics": gold.DAILY_COLUMNS,
    "product_performance_metrics": gold.PRODUCT_COLUMNS,
}

KEYS: dict[str, tuple[str, ...]] = {
    "orders_enriched": ("order_id",),
    "order_items_enriched": ("order_id",),
    "order_fact": ("order_id",),
    "daily_sales_metrics": gold.DAILY_KEYS,
    "product_performance_metrics": gold.PRODUCT_KEYS,
}

#: The month of a row, and the time it is taken from.
MONTH = "_month"
TIMES = {"orders_enriched": "order_date", "order_items_enriched": "shipping_limit_date", "order_fact": "order_date"}

_schemas: dict[str, T.StructType] = {}


def stored_schema(table: str) -> T.StructType:
    """The columns of a stored table, those for later refreshes included."""
    if table not in _schemas:
        sums = {"daily_sales_metrics": gold.DAILY_SUMS, "product_performance_metrics": gold.PRODUCT_SUMS}.get(table, {})
        more = [f"{c} {kind}" for c, kind in sums.items() if c.startswith("_")]
        more += [f"{MONTH} date"] if table in TIMES else []
        _schemas[table] = T.StructType.fromDDL(", ".join([DERIVED_SCHEMAS[table], *more, f"{MARKER} boolean"]))
    return _schemas[table]


def part_schema(table: str) -> T.StructType:
    """The columns in the files of a part; the fact table also keeps the marks its gold tables count orders by."""
    marks = [T.StructField(c, T.BooleanType()) for c in gold.ORDER_MARKS] if table == "order_fact" else []
    return T.StructType(stored_schema(table).fields + marks + [T.StructField(PART, T.IntegerType())])


def _stored_rows(df: DataFrame, table: str) -> DataFrame:
    """``df`` with the columns that the store adds; rows of orders lie together by order."""
    rows = df.withColumn(MONTH, month_start(F.col(TIMES[table]))) if table in TIMES else df
    if table == "order_fact":
        return gold.mark_orders(rows)
    return rows.repartition("order_id") if table in TIMES else rows


def _write_part(rows: DataFrame, root: str, table: str, number: int) -> str:
    rows, folder = rows.withColumn(PART, F.lit(number)).to(part_schema(table)), store.table_path(root, table)
    if table in TIMES:
        return store.write_by_order(rows, folder)
    path = f"{folder}/{uuid.uuid4().hex}"
    store.packed(rows).parquet(path)
    return path


def write_base(df: DataFrame, root: str, table: str) -> str:
    """Store a whole table as a new part and return its folder."""
    return _write_part(_stored_rows(df, table), root, table, 0)


def write_change(rows: DataFrame, keys: DataFrame, root: str, table: str, number: int = 1) -> str:
    """Store the new rows of ``keys``, and nothing else; a key may have no rows left.

    ``number`` is that of the part in its table: how many parts come before it.
    """
    marks = keys.select(*KEYS[table], F.lit(True).alias(MARKER))
    return _write_part(_stored_rows(rows, table).unionByName(marks, allowMissingColumns=True), root, table, number)


def same_keys(table: str, prefix: str) -> Column:
    """Equal keys, NULL included, where the other side's names have a prefix.

    Changed orders always have an id. Plain equality on it leaves the rows dealt
    by ``order_id``, so that later joins on it need no further shuffle.
    """
    if KEYS[table] == ("order_id",):
        return F.col("order_id") == F.col(prefix + "order_id")
    return reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(prefix + k)) for k in KEYS[table]])


def with_prefix(keys: DataFrame, table: str, prefix: str) -> DataFrame:
    return keys.select(*[F.col(k).alias(prefix + k) for k in KEYS[table]],
                       *[c for c in keys.columns if c not in KEYS[table]])


def read_parts(spark: SparkSession, table: str, parts: tuple[str, ...]) -> DataFrame:
    """The current rows of a table with all stored columns."""
    schema = part_schema(table)
    read = [store.read_by_order(spark, p, schema) for p in parts]
    rows = reduce(DataFrame.unionByName, read).where(F.col(MARKER).isNull())
    if len(read) > 1:
        marked = reduce(DataFrame.unionByName, read[1:]).where(MARKER)
        newest = with_prefix(marked.groupBy(*KEYS[table]).agg(F.max(PART).alias("_newest")), table, "_of_")
        rows = rows.join(newest, same_keys(table, "_of_"), "left").where(f"_newest IS NULL OR _newest = {PART}")
    return rows.select(*[c for c in schema.fieldNames() if c not in (MARKER, PART)])


def read_derived(spark: SparkSession, root: str, table: str, before: str | None = None) -> DataFrame | None:
    """A stored derived table with its declared columns; ``None`` if there is none yet.

    ``before`` names a run and gives the table as that run found it.
    """
    found = rlog.versions(spark, root, before=before)[0].get(table)
    return None if found is None else read_parts(spark, table, found.parts).select(*COLUMNS[table])


def read_derived_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The stored derived tables, all of the same run."""
    found, _ = rlog.versions(spark, root)
    return {t: read_parts(spark, t, found[t].parts).select(*COLUMNS[t]) for t in DERIVED_TABLES if t in found}


def replace_table(df: DataFrame, root: str, table: str) -> DataFrame:
    """Store ``df`` as the current version of a derived table and scan it back.

    Earlier versions stay readable for frames that were made from them. The
    version is not tied to raw batches, so the next refresh rebuilds the table.
    """
    spark, start = df.sparkSession, rlog.now()
    path = write_base(df, root, table)
    rows = read_parts(spark, table, (path,))
    done = rlog.Refresh(table, "FULL", start, rlog.now(), rlog.Version((path,), None, rows.count()))
    _, run = rlog.versions(spark, root)
    rlog.append_run(spark, root, [done], "MANUAL", uuid.uuid4().hex, run + 1)
    return rows.select(*COLUMNS[table])


def compact(spark: SparkSession, root: str, most_parts: int = 1) -> list[str]:
    """Fold each table of more than ``most_parts`` parts into one base; returns their names.

    The content stays the same, and readers switch over to it at once.
    """
    found, run = rlog.versions(spark, root, settled=False)
    settled, _ = rlog.versions(spark, root)
    names = [t for t in DERIVED_TABLES if t in found and len(found[t].parts) > most_parts and found[t] == settled.get(t)]

    def fold(table: str) -> rlog.Refresh:
        start, old = rlog.now(), found[table]
        path = write_base(read_parts(spark, table, old.parts).drop(MONTH), root, table)
        return rlog.Refresh(table, "COMPACT", start, rlog.now(), rlog.Version((path,), old.last_batch, old.row_count))

    if names:
        done = run_concurrently([lambda t=t: fold(t) for t in names])
        rlog.append_run(spark, root, done, "MANUAL", uuid.uuid4().hex, run + 1, rlog.MAINTENANCE)
    return names


def outdated_parts(spark: SparkSession, root: str, older_than_hours: int = 24 * 7) -> DataFrame:
    """Folders of versions that were replaced at least so many hours ago: ``name`` and ``part``.

    No current version needs them. They hold nothing but Parquet files and can
    be deleted once no job reads an earlier version.
    """
    log = rlog.read_log(spark, root).where("parts IS NOT NULL")
    parts = log.select("name", "run", "refresh_end_time", F.explode("parts").alias("part"))
    current, _ = rlog.versions(spark, root, settled=False)
    settled, _ = rlog.versions(spark, root)
    needed = sorted({p for v in [*current.values(), *settled.values()] for p in v.parts})
    last = parts.groupBy("name", "part").agg(F.max("run").alias("run"))
    after = log.select(F.col("name").alias("n"), F.col("run").alias("later"), "refresh_end_time")
    replaced = last.join(after, (F.col("name") == F.col("n")) & (F.col("later") > F.col("run"))).groupBy("name", "part") \
        .agg(F.min("refresh_end_time").alias("replaced"))
    limit = F.current_timestamp() - F.make_dt_interval(F.lit(0), F.lit(older_than_hours))
    return replaced.where(~F.col("part").isin(needed) & (F.col("replaced") <= limit)).select("name", "part")
