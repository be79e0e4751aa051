"""Storage layout of raw and derived tables under one root folder.

``<root>/raw/<table>``        raw rows, Parquet, partitioned by ``_batch_id``
``<root>/analytics/<table>``  derived tables, a folder for each part of a version
``<root>/_files``             the landing files that raw rows came from
``<root>/_log``               the refresh log, which names current versions, and the status table
``<root>/_work``              what a refresh works out once and reads again

Rows refused on load are kept in the raw table too, flagged by ``_rejected``
(their text fields), and every read of raw rows leaves them out.

Raw tables are append-only. Every write of new rows carries a batch id; a
replayed batch overwrites its own partition (dynamic partition overwrite), so
it is stored once.
"""

from __future__ import annotations

import re
import threading
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.schemas import RAW_SCHEMAS

BATCH = "_batch_id"
SOURCE_FILE = "_source_file"
REJECTED = "_rejected"


def raw_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/raw/{table}"


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/analytics/{table}"


def stored_raw_schema(table: str) -> T.StructType:
    """Declared columns plus the source file, the text of a rejected row and the batch id."""
    fields = list(RAW_SCHEMAS[table].fields)
    fields.append(T.StructField(SOURCE_FILE, T.StringType(), True))
    fields.append(T.StructField(REJECTED, T.ArrayType(T.StringType()), True))
    fields.append(T.StructField(BATCH, T.LongType(), True))
    return T.StructType(fields)


def try_read(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """Read a Parquet folder, or ``None`` when nothing has been written there yet."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    try:
        df = reader.parquet(path)
        # Resolving the file list is lazy for some sources; touch the schema.
        df.schema
        return df
    except AnalysisException as missing:
        if missing.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def packed(df: DataFrame) -> DataFrameWriter:
    """A writer for stored rows. Ids are random text, which zstd halves and Spark's usual codec leaves as it is."""
    return df.write.option("compression", "zstd")


_tables_lock = threading.Lock()


def write_by_order(df: DataFrame, folder: str) -> str:
    """Store rows in buckets by ``order_id`` in a new folder under ``folder``, and return its path.

    Joins and sums by order need no shuffle over such rows. There are as many buckets as
    shuffle partitions, so rows that lie together by order are written where they are.
    Spark keeps buckets for catalog tables only, and sets a relative path of one against its
    warehouse; rows under such a path are stored without buckets.
    """
    name = uuid.uuid4().hex
    if not re.match(r"/|\w+:", folder):
        packed(df).parquet(f"{folder}/{name}")
        return f"{folder}/{name}"
    buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    path = f"{folder}/{name}-{buckets}"
    packed(df).format("parquet").bucketBy(buckets, "order_id").option("path", path).saveAsTable(f"by_order_{name}")
    return path


def read_by_order(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows that ``write_by_order`` stored, in this session or an earlier one."""
    name, _, buckets = path.rsplit("/", 1)[-1].partition("-")
    if not buckets:
        return spark.read.schema(schema).parquet(path)
    table = f"by_order_{name}"
    with _tables_lock:
        if not spark.catalog.tableExists(table):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
            location = path.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet CLUSTERED BY (order_id) INTO {int(buckets)} BUCKETS "
                      f"LOCATION '{location}'")
    return spark.table(table)


def append_raw_batch(df: DataFrame, root: str, table: str, batch_id: int,
                     source_file: str | None = None) -> None:
    """Store ``df`` as batch ``batch_id`` of raw ``table``.

    The batch lands in its own ``_batch_id`` partition and is written with
    dynamic partition overwrite: writing the same batch again, as after a
    restart, replaces its earlier rows instead of adding them twice. Each task
    writes the rows it has, as a shuffle would cost more than the write.
    """
    rows = stored_rows(df, table, batch_id, source_file)
    (packed(rows).mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH).parquet(raw_path(root, table)))


def stored_rows(df: DataFrame, table: str, batch_id: int | Column,
                source_file: str | None = None) -> DataFrame:
    """``df`` in the stored raw layout: declared columns, source file, rejected text, batch."""
    cols = []
    for f in RAW_SCHEMAS[table].fields:
        if f.name not in df.columns:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif df.schema[f.name].dataType == f.dataType:
            cols.append(F.col(f.name))
        else:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
    source = F.col(SOURCE_FILE) if SOURCE_FILE in df.columns else F.lit(source_file)
    rejected = F.col(REJECTED) if REJECTED in df.columns else F.lit(None)
    batch = batch_id if isinstance(batch_id, Column) else F.lit(int(batch_id))
    return df.select(*cols, source.cast("string").alias(SOURCE_FILE),
                     rejected.cast("array<string>").alias(REJECTED),
                     batch.cast("bigint").alias(BATCH))


def read_raw(spark: SparkSession, root: str, table: str, after: int | None = None,
             upto: int | None = None, with_batch: bool = False,
             include_rejected: bool = False) -> DataFrame:
    """Raw ``table`` with batch ids in ``(after, upto]``; all batches when both are None.

    The batch filter prunes whole partitions. Rejected rows are left out
    unless ``include_rejected``, which also keeps the bookkeeping columns.
    """
    schema = stored_raw_schema(table)
    df = try_read(spark, raw_path(root, table), schema)
    if df is None:
        df = spark.createDataFrame([], schema)
    if after is not None:
        df = df.where(F.col(BATCH) > F.lit(after))
    if upto is not None:
        df = df.where(F.col(BATCH) <= F.lit(upto))
    if include_rejected:
        return df
    df = df.where(F.col(REJECTED).isNull())
    cols = [f.name for f in RAW_SCHEMAS[table].fields]
    if with_batch:
        cols.append(BATCH)
    return df.select(*cols)


def read_raw_tables(spark: SparkSession, root: str, after: int | None = None,
                    upto: int | None = None) -> dict[str, DataFrame]:
    return {t: read_raw(spark, root, t, after, upto) for t in RAW_SCHEMAS}


def latest_batch(spark: SparkSession, root: str) -> int | None:
    """The highest batch id stored in any raw table, or ``None`` when all are empty.

    Only the partition column is read, so the scan touches file footers, not
    data pages.
    """
    parts = []
    for table in RAW_SCHEMAS:
        df = try_read(spark, raw_path(root, table), stored_raw_schema(table))
        if df is not None:
            parts.append(df.select(BATCH))
    if not parts:
        return None
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p)
    value = df.agg(F.max(BATCH).alias("b")).first()["b"]
    return None if value is None else int(value)


def balanced(df: DataFrame, partition_by: str | None) -> DataFrame:
    """Rows grouped by output partition into tasks of a sensible size.

    The ``rebalance`` hint lets adaptive execution co-locate each partition
    value and split an oversized one, so a big month is written by several
    tasks and small ones are not scattered over every task as tiny files.
    """
    return df.hint("rebalance", partition_by) if partition_by else df.hint("rebalance")


def materialize(df: DataFrame, path: str, partition_by: str | None = None,
                empty: bool = False) -> DataFrame:
    """Create or replace a stored table at ``path`` and scan it back.

    With ``empty`` only the schema is stored, as for a table that exists but
    has not been filled yet. The returned frame reads the stored files, so
    its lineage starts there.
    """
    rows = df.limit(0) if empty else balanced(df, partition_by)
    writer = packed(rows).mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
