"""The refresh log and the status table that a store keeps about itself.

The log has one row per table and refresh, failures included, with the
monitoring columns (name, schema, action, state, trigger, start, end, error).
It is also what switches tables over: a row names the folders (parts) that make
up the table from then on, the last raw batch they reflect and their row count.
All rows of a run are appended as one file, so a run takes effect as a whole or
not at all, however many tables it refreshed and wherever it was stopped.

The status table says how fresh each table is meant to be and whether scheduled
refreshes include it. It is append-only too; the newest row of a table counts.
"""

from __future__ import annotations

import datetime as dt
import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.schemas import DERIVED_TABLES, GOLD_TABLES, REFRESH_HISTORY_SCHEMA, REFRESH_STATUS_SCHEMA
from marketlake.sources.store import try_read

SCHEMA_NAME = "ANALYTICS"
MAINTENANCE = "MAINTENANCE"
ACTIVE, SUSPENDED = "ACTIVE", "SUSPENDED"

#: Business users read the gold tables; all others only need to be as fresh as these.
TARGET_LAG = {t: "1 hour" if t in GOLD_TABLES else "DOWNSTREAM" for t in DERIVED_TABLES}

LOG_SCHEMA = T.StructType(list(REFRESH_HISTORY_SCHEMA.fields) + [
    T.StructField("run_id", T.StringType(), True),
    T.StructField("run", T.LongType(), True),
    T.StructField("settled", T.BooleanType(), True),
    T.StructField("last_batch_id", T.LongType(), True),
    T.StructField("row_count", T.LongType(), True),
    T.StructField("parts", T.ArrayType(T.StringType()), True),
])

STATUS_SCHEMA = T.StructType(list(REFRESH_STATUS_SCHEMA.fields) + [
    T.StructField("changed_at", T.TimestampType(), True)])

# Appends to one folder must not overlap: each write commits through the
# folder's shared temporary directory.
_APPEND_LOCK = threading.Lock()


@dataclass(frozen=True)
class Version:
    """A table as one run left it: its folders, the last raw batch in them and their rows."""
    parts: tuple[str, ...]
    last_batch: int | None
    row_count: int | None


@dataclass(frozen=True)
class Refresh:
    """What one run did to one table; without a version it failed."""
    name: str
    action: str
    start: dt.datetime
    end: dt.datetime
    version: Version | None = None
    error: str | None = None


def log_path(root: str) -> str:
    return f"{root.rstrip('/')}/_log/refresh_history"


def status_path(root: str) -> str:
    return f"{root.rstrip('/')}/_log/refresh_status"


def now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _append(spark: SparkSession, rows: list[tuple], schema: T.StructType, path: str) -> None:
    """Append rows as a single file, which its writer moves into place whole."""
    with _APPEND_LOCK:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def append_run(spark: SparkSession, root: str, refreshes: list[Refresh], trigger: str, run_id: str,
               run: int, schema_name: str = SCHEMA_NAME) -> None:
    """Log a run and thereby make its versions the current ones."""
    if not refreshes:
        return
    settled = all(r.version for r in refreshes)
    rows = []
    for r in refreshes:
        v = r.version or Version((), None, None)
        rows.append((r.name, schema_name, r.action, "SUCCEEDED" if r.version else "FAILED", trigger,
                     r.start, r.end, r.error, run_id, run, settled, v.last_batch, v.row_count,
                     list(v.parts) or None))
    _append(spark, rows, LOG_SCHEMA, log_path(root))


def read_log(spark: SparkSession, root: str) -> DataFrame:
    df = try_read(spark, log_path(root), LOG_SCHEMA)
    return df if df is not None else spark.createDataFrame([], LOG_SCHEMA)


def versions(spark: SparkSession, root: str, settled: bool = True,
             before: str | None = None) -> tuple[dict[str, Version], int]:
    """The current version of each derived table, and the number of the last run.

    With ``settled``, runs in which a table failed do not count, so that all
    tables agree with each other; a refresh goes on from the others as well.
    ``before`` names a run and gives the versions that it found.
    """
    log = read_log(spark, root)
    counts = F.col("parts").isNotNull()
    if settled:
        counts = counts & F.col("settled")
    if before is not None:
        found = log.where(F.col("run_id") == before).agg(F.min("run")).first()[0]
        log = log.where(F.col("run") < F.lit(found))
    newest = F.max_by(F.struct("parts", "last_batch_id", "row_count"), F.when(counts, F.col("run")))
    rows = log.groupBy("name").agg(newest.alias("v"), F.max("run").alias("run")).collect()
    tables = {r["name"]: Version(tuple(r["v"]["parts"]), r["v"]["last_batch_id"], r["v"]["row_count"])
              for r in rows if r["v"] is not None}
    return tables, max((r["run"] for r in rows), default=0)


def last_run_id(spark: SparkSession, root: str) -> str | None:
    """The id of the newest refresh run."""
    log = read_log(spark, root).where(F.col("schema_name") == SCHEMA_NAME)
    return log.agg(F.max_by("run_id", "run")).first()[0]


def version_at(spark: SparkSession, root: str, table: str, batch: int) -> Version:
    """The newest version of a table that reflects the raw rows up to ``batch`` and no others."""
    row = read_log(spark, root).where((F.col("name") == table) & (F.col("last_batch_id") == batch)) \
        .agg(F.max_by(F.struct("parts", "last_batch_id", "row_count"), "run").alias("v")).first()["v"]
    if row is None:
        raise LookupError(f"no version of {table} ends with batch {batch}")
    return Version(tuple(row["parts"]), row["last_batch_id"], row["row_count"])


def history(spark: SparkSession, root: str) -> DataFrame:
    """The log with the monitoring columns only, as ``refresh_history`` reports expect."""
    return read_log(spark, root).select(*REFRESH_HISTORY_SCHEMA.fieldNames())


def set_scheduling(spark: SparkSession, root: str, tables: tuple[str, ...] = DERIVED_TABLES,
                   state: str = ACTIVE) -> None:
    """Include tables in scheduled refreshes, or suspend them."""
    if state not in (ACTIVE, SUSPENDED) or not set(tables) <= set(DERIVED_TABLES):
        raise ValueError(f"cannot set {tables} to {state}")
    at = now()
    _append(spark, [(t, SCHEMA_NAME, TARGET_LAG[t], state, at if state == SUSPENDED else None, at)
                    for t in tables], STATUS_SCHEMA, status_path(root))


def status(spark: SparkSession, root: str) -> DataFrame:
    """Target lag and scheduling state of each derived table, as ``refresh_status`` reports expect.

    ``last_suspended_on`` stays after a suspended table is resumed.
    """
    rows = try_read(spark, status_path(root), STATUS_SCHEMA)
    if rows is None:
        return spark.createDataFrame([], REFRESH_STATUS_SCHEMA)
    newest = Window.partitionBy("name").orderBy(F.desc("changed_at"))
    last = F.max("last_suspended_on").over(Window.partitionBy("name"))
    return (rows.withColumn("last_suspended_on", last).withColumn("n", F.row_number().over(newest))
            .where("n = 1").select(*REFRESH_STATUS_SCHEMA.fieldNames()))


def suspended(spark: SparkSession, root: str) -> set[str]:
    return {r["name"] for r in status(spark, root).where(F.col("scheduling_state") == SUSPENDED).collect()}
