"""Small helpers for frames that the corpus operators share."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder name that all executors see, for this call alone.

    It lies in the folder that ``spark.checkpoint.dir`` names; only a session
    without one gets a temporary folder.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="corpus-"))
    return f"{context.getCheckpointDir()}/{name}-{uuid.uuid4().hex}"


def stored(frame: DataFrame) -> DataFrame:
    """Write a frame that several later steps read to shared storage.

    This cuts its lineage, and its size is known when later joins are planned.
    """
    spark = frame.sparkSession
    path = shared_folder(spark, "rows")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def column(frame: DataFrame, name: str) -> Column:
    """A column by its exact name, dots and spaces included."""
    return F.col("`" + name.replace("`", "``") + "`")


def without(frame: DataFrame, *names: str) -> DataFrame:
    """The frame without the columns that an operator is about to add.

    Spark ignores case in names, so ``Score`` makes room for ``score`` too.
    """
    taken = {n.lower() for n in names}
    return frame.select([column(frame, c) for c in frame.columns if c.lower() not in taken])


def with_fields(schema: T.StructType, **fields: str) -> T.StructType:
    """A schema with more fields, given as name and type text."""
    return T.StructType([*schema.fields, *(T.StructField(n, T._parse_datatype_string(t)) for n, t in fields.items())])


def map_batches(frame: DataFrame, rows: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: T.StructType | str) -> DataFrame:
    """``mapInArrow`` for frames with any column names, such as ones with dots."""
    names = frame.columns

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows(pa.RecordBatch.from_arrays(b.columns, names=names) for b in batches)

    return frame.toDF(*(f"c{i}" for i in range(len(names)))).mapInArrow(named, schema)
