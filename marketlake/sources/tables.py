"""Reading raw tables from Parquet exports and giving frames the declared shape."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.schemas import PARQUET_NAMES, RAW_SCHEMAS, RAW_TABLES


def conform_raw(df: DataFrame, table: str) -> DataFrame:
    """Give ``df`` the declared columns, order and types of raw ``table``.

    Columns are matched by name, in any order. A value that cannot be read as
    the declared type becomes NULL (``try_cast``); a missing column is NULL.
    """
    schema = RAW_SCHEMAS[table]
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            src = F.col(field.name)
            if df.schema[field.name].dataType == field.dataType:
                cols.append(src.alias(field.name))
            else:
                cols.append(src.try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_parquet_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One raw table from a folder of Parquet exports (``<folder>/<name>.parquet``)."""
    path = f"{folder.rstrip('/')}/{PARQUET_NAMES[table]}.parquet"
    return conform_raw(spark.read.parquet(path), table)


def read_parquet_tables(spark: SparkSession, folder: str,
                        tables: tuple[str, ...] = RAW_TABLES) -> dict[str, DataFrame]:
    """The raw tables of a Parquet export folder, keyed by raw table name."""
    return {t: read_parquet_table(spark, folder, t) for t in tables}


def read_monitoring_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``refresh_history`` or ``refresh_status`` from a Parquet export folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
