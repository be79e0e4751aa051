"""Continuous ingestion of CSV landing folders with Structured Streaming.

One stream watches all landing folders and writes down the files that arrive;
its checkpoint remembers them across stops and restarts. It lists files without
opening them. The files are then loaded by the same code and against the same
register as a bulk load, so that a stream can take over folders that were loaded
in bulk before: each file counts once, whichever way it came.

Files count as new by name alone, however old they are when they arrive. Rows
that arrive late (a review months after its order) are kept, never dropped.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketlake.schemas import RAW_TABLES
from marketlake.sources import landing, store

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
ARRIVALS_SCHEMA = f"path string, tbl string, {store.SOURCE_FILE} string"


def arrivals_path(root: str) -> str:
    return f"{root.rstrip('/')}/_arrivals/files"


def start_watching(spark: SparkSession, landing_root: str, root: str, interval: str | None = None) -> StreamingQuery:
    """Start the stream that writes down new landing files.

    It ends once all present files are written down, or looks again every ``interval``.
    """
    listed = (spark.readStream.format("binaryFile").schema(FILE_SCHEMA).option("maxFileAge", "36500d")
              .load(landing.landing_glob(landing_root)))
    writer = landing.name_files(listed).writeStream.format("parquet").option(
        "checkpointLocation", f"{root.rstrip('/')}/_arrivals/checkpoint")
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    return writer.start(arrivals_path(root))


def load_arrived(spark: SparkSession, root: str) -> int | None:
    """Load the files that the stream wrote down and nobody has loaded yet; returns their batch."""
    arrived = store.try_read(spark, arrivals_path(root), ARRIVALS_SCHEMA)
    return None if arrived is None else landing.load_files(spark, root, arrived)


def ingest_available(spark: SparkSession, landing_root: str, root: str) -> int | None:
    """Take every landing file not yet taken, for all tables; returns the batch, if any.

    It can be called on a schedule. Folders may be missing at first.
    """
    try:
        query = start_watching(spark, landing_root, root)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"the stream of landing files failed: {query.exception()}")
    return load_arrived(spark, root)


def ingest_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per landing folder: rows ingested from files and rows rejected."""
    return landing.landing_counts(spark, root, RAW_TABLES)
