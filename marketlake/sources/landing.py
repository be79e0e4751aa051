"""Loading CSV landing folders into typed raw tables.

The load format: one header line per file, fields optionally enclosed in
double quotes (a doubled quote inside stands for one quote), quoted fields
may hold commas, quotes, CR/LF and a trailing backslash, and ``NULL``,
``null``, ``\\N``, the empty field and ``""`` all mean NULL. Plain and gzip
files may sit in one folder. Columns bind by position.

A row is rejected when its field count is wrong, a value does not read as
its declared type, or a required identifier is NULL; loading goes on with
the other rows. Rejected rows are stored next to the good ones, in the same
write, flagged and kept as text, so a file's rows become visible together. A
register lists the files that were loaded: offering them again loads nothing twice.

Quoted fields may span lines, so a file is parsed by one task
(``multiLine``); land many moderate files rather than one huge one.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.plans.parallel import run_concurrently
from marketlake.schemas import LANDING_FOLDERS, RAW_SCHEMAS, RAW_TABLES, REQUIRED
from marketlake.sources import store

# The text tokens the load format reads as NULL, exactly (case and spaces matter).
NULL_TOKENS = ("NULL", "null", "\\N", "")

CORRUPT = "_corrupt_record"
REJECTED = "_rejected"

# A field value no real file holds; the reader maps it to NULL, which leaves
# an empty unquoted field NULL while a quoted empty field stays "".
_NO_NULL_TOKEN = "\u0000"


def text_schema(table: str) -> T.StructType:
    """All declared columns of ``table`` as text, plus the parser's corrupt-record column."""
    fields = [T.StructField(f.name, T.StringType(), True) for f in RAW_SCHEMAS[table].fields]
    fields.append(T.StructField(CORRUPT, T.StringType(), True))
    return T.StructType(fields)


def csv_options() -> dict[str, str]:
    return {
        "header": "true",
        "multiLine": "true",
        "quote": '"',
        "escape": '"',
        "nullValue": _NO_NULL_TOKEN,
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": CORRUPT,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }


def read_csv_folder(spark: SparkSession, path: str | list[str], table: str,
                    with_source: bool = False) -> DataFrame:
    """Every data line of the CSV files in ``path`` as text columns bound by position.

    ``path`` is a folder or a list of files. Header lines are skipped; an empty unquoted field is NULL and every other
    value is kept byte for byte. With ``with_source``, the corrupt-record text
    (set on lines with a wrong field count) and the file name come along.
    """
    df = spark.read.schema(text_schema(table)).options(**csv_options()).csv(path)
    cols = [f.name for f in RAW_SCHEMAS[table].fields]
    if with_source:
        return df.select(*cols, CORRUPT, F.col("_metadata.file_path").alias(store.SOURCE_FILE))
    return df.select(*cols)


def normalize_null_tokens(df: DataFrame, columns: list[str] | None = None,
                          tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Turn the NULL tokens in text columns into real NULLs; other text is kept as is."""
    targets = set(columns if columns is not None else
                  [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)])
    return df.select(*[
        F.when(~F.col(c).isin(*tokens), F.col(c)).alias(c) if c in targets else F.col(c)
        for c in df.columns])


def _typed(c: str, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.col(c)
    return F.col(c).try_cast(dtype)


def _is_bad(table: str, text_cols: list[str], has_corrupt: bool) -> Column:
    bad = F.lit(False)
    for f in RAW_SCHEMAS[table].fields:
        if not isinstance(f.dataType, T.StringType):
            bad = bad | (F.col(f.name).isNotNull() & _typed(f.name, f.dataType).isNull())
    for c in REQUIRED[table]:
        bad = bad | F.col(c).isNull()
    if has_corrupt:
        bad = bad | F.col(CORRUPT).isNotNull()
    return bad


def flag_rejects(text: DataFrame, table: str) -> DataFrame:
    """Typed declared columns, plus ``_rejected`` holding the text fields of a bad row.

    Good rows have ``_rejected`` NULL; bad rows have NULL typed columns and
    their text in ``_rejected``. Other columns of ``text`` are carried along.
    """
    cols = [f.name for f in RAW_SCHEMAS[table].fields]
    has_corrupt = CORRUPT in text.columns
    bad = _is_bad(table, cols, has_corrupt)
    extra = [c for c in text.columns if c not in cols and c != CORRUPT]
    typed = [F.when(~bad, _typed(f.name, f.dataType)).alias(f.name)
             for f in RAW_SCHEMAS[table].fields]
    rejected = F.when(bad, F.array(*[F.col(c) for c in cols]))
    return text.select(*typed, rejected.alias(REJECTED), *extra)


def split_rejects(text: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Split text rows of ``table`` into typed good rows and unchanged bad text rows.

    A row is bad if a non-NULL value fails to read as its declared type
    (bigint: an integer; decimal(12,2): a number with at most ten integer
    digits, rounded half away from zero to the cent; timestamp: a valid
    calendar time), if a required identifier is NULL, or if the parser found
    a wrong field count.
    """
    cols = [f.name for f in RAW_SCHEMAS[table].fields]
    bad = _is_bad(table, cols, CORRUPT in text.columns)
    good = text.where(~bad).select(*[_typed(f.name, f.dataType).alias(f.name)
                                     for f in RAW_SCHEMAS[table].fields])
    rejected = text.where(bad).select(*cols)
    return good, rejected


def _files_path(root: str) -> str:
    return f"{root.rstrip('/')}/_files"


_FILES_SCHEMA = T.StructType([T.StructField("tbl", T.StringType()),
                              T.StructField(store.SOURCE_FILE, T.StringType()),
                              T.StructField(store.BATCH, T.LongType())])


def landing_glob(landing: str, tables: tuple[str, ...] = RAW_TABLES) -> str:
    """One path for the landing folders of several tables, those that exist."""
    return f"{landing.rstrip('/')}/{{{','.join(LANDING_FOLDERS[t] for t in tables)}}}"


def name_files(listed: DataFrame) -> DataFrame:
    """Path, raw table and source-file name of listed files; no file is opened."""
    folder = F.element_at(F.split("path", "/"), -2)
    table = F.create_map(*[F.lit(x) for t, f in LANDING_FOLDERS.items() for x in (f, t)])[folder]
    return listed.select("path", table.alias("tbl"), F.col("_metadata.file_path").alias(store.SOURCE_FILE))


def _unregistered(spark: SparkSession, root: str, tables: tuple[str, ...], last: int | None) -> DataFrame:
    """Files of raw batches after ``last``: a load that stopped had stored but not registered them."""
    parts = [store.read_raw(spark, root, t, after=last, include_rejected=True)
             .where(F.col(store.SOURCE_FILE).isNotNull())
             .select(F.lit(t).alias("tbl"), store.SOURCE_FILE, store.BATCH) for t in tables]
    return reduce(DataFrame.unionByName, parts).distinct()


def load_files(spark: SparkSession, root: str, offered: DataFrame, batch_id: int | None = None) -> int | None:
    """Load each offered file that is not in the register of loaded files, and register it.

    Bulk loads and streams share the register, so a file counts once whichever
    way it comes and however often. ``offered`` has the columns of
    ``name_files``. New rows, good and rejected, are stored as one batch per
    table. Returns the batch, or ``None`` if there was nothing to load.
    """
    register = store.try_read(spark, _files_path(root), _FILES_SCHEMA)
    last = None if register is None else register.agg(F.max(store.BATCH)).first()[0]
    stray = _unregistered(spark, root, RAW_TABLES, last)
    known = stray if register is None else stray.unionByName(register)
    fresh = offered.join(known, ["tbl", store.SOURCE_FILE], "left_anti").distinct().collect()
    if not fresh:
        return None
    if batch_id is None:
        latest = store.latest_batch(spark, root)
        batch_id = 0 if latest is None else latest + 1
    stray = stray.collect()

    def load_one(table: str) -> None:
        # The reader takes paths as patterns, so special characters in names are escaped.
        files = [re.sub(r"([\\*?\[\]{}])", r"\\\1", r["path"]) for r in fresh if r["tbl"] == table]
        text = read_csv_folder(spark, files, table, with_source=True)
        store.append_raw_batch(parse_landing(text, table), root, table, batch_id)

    # The tables are independent, so their loads run as concurrent Spark jobs.
    run_concurrently([lambda t=t: load_one(t) for t in sorted({r["tbl"] for r in fresh})])
    rows = [tuple(r) for r in stray] + [(r["tbl"], r[store.SOURCE_FILE], batch_id) for r in fresh]
    spark.createDataFrame(rows, _FILES_SCHEMA).coalesce(1).write.mode("append").parquet(_files_path(root))
    return batch_id


def parse_landing(text: DataFrame, table: str) -> DataFrame:
    """Text rows with source file to stored raw rows: typed, NULL tokens applied, rejects flagged."""
    cols = [f.name for f in RAW_SCHEMAS[table].fields]
    normalized = normalize_null_tokens(text, cols)
    return flag_rejects(normalized, table)


def load_raw_landing(spark: SparkSession, landing: str, root: str,
                     batch_id: int | None = None,
                     tables: tuple[str, ...] = RAW_TABLES) -> DataFrame:
    """Bulk-load the landing folders of the raw tables; each file is loaded once.

    Files that were loaded before, in bulk or by a stream, are skipped, and so
    are folders that do not exist. New rows, good and rejected, are stored as one
    batch per table. Returns one row per table: ``tbl`` (landing folder),
    ``rows_loaded`` (rows now in the raw table that came from files) and
    ``rows_rejected``.
    """
    try:
        listed = spark.read.format("binaryFile").load(landing_glob(landing, tables))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        load_files(spark, root, name_files(listed), batch_id)
    return landing_counts(spark, root, tables)


def landing_counts(spark: SparkSession, root: str,
                   tables: tuple[str, ...] = RAW_TABLES) -> DataFrame:
    """Per landing folder: stored rows that came from files, and rejected rows."""
    parts = []
    for table in tables:
        rows = store.read_raw(spark, root, table, include_rejected=True)
        parts.append(rows.where(F.col(store.SOURCE_FILE).isNotNull()).agg(
            F.count_if(F.col(REJECTED).isNull()).alias("rows_loaded"),
            F.count_if(F.col(REJECTED).isNotNull()).alias("rows_rejected"))
            .select(F.lit(LANDING_FOLDERS[table]).alias("tbl"), "rows_loaded", "rows_rejected"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
