"""Parquet tables under one root, partition replacement and CSV export.

Paths may be any Hadoop-compatible URI.  Replacing data is always Spark's
own overwrite: a dynamic partition overwrite for the partitions a run
produces, and an overwrite of the partition folder itself (with an empty
result) for partitions the run owns but leaves empty.  No file is deleted
by hand.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Values may hold line breaks, so an exported file is read back by one task and must stay small.
EXPORT_FILE_ROWS = 500_000


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def full_path(spark: SparkSession, path: str) -> str:
    """The path with its scheme and all folders, as Spark reports the files in it."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toString()


def last_number(spark: SparkSession, path: str, column: str) -> int:
    """The highest of the table's folders ``column=number``, complete or not; 0 if there is none."""
    fs, p = _fs(spark, path)
    names = [f.getPath().getName() for f in fs.listStatus(p)] if fs.exists(p) else []
    return max((int(n.split("=")[1]) for n in names if n.startswith(f"{column}=")), default=0)


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when the folder holds any Parquet file, at any depth."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return False
    it = fs.listFiles(p, True)
    while it.hasNext():
        name = it.next().getPath().getName()
        if name.endswith(".parquet"):
            return True
    return False


def is_complete(spark: SparkSession, path: str) -> bool:
    """An unpartitioned table is complete when its ``_SUCCESS`` marker exists."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def partition_value_text(value) -> str:
    return NULL_PARTITION if value is None else str(value)


def save_table(df: DataFrame, path: str, by: Sequence[str] = (), replace: str = "table", metrics: Sequence[Column] = ()) -> dict:
    """Store a table, optionally partitioned, and return ``metrics`` observed on the way.

    ``replace`` says what makes way for the new rows: the whole ``table``, only
    the ``partitions`` that receive rows, or ``nothing``; the session's own
    overwrite mode never matters.  Rows are brought together by partition
    first, so a partition gets few files; a large one is split again.
    """
    scope = {"table": ("overwrite", "static"), "partitions": ("overwrite", "dynamic"), "nothing": ("append", "static")}
    mode, partitions = scope[replace]
    rows = df.hint("rebalance", *by) if by else df
    watched = Observation()
    if metrics:
        # Above the exchange: below it, the observer of an empty table is optimised away.
        rows = rows.observe(watched, *metrics)
    writer = rows.write.mode(mode).option("partitionOverwriteMode", partitions)
    (writer.partitionBy(*by) if by else writer).parquet(path)
    return dict(watched.get) if metrics else {}


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored table with declared types; partition columns come from folder names.

    A missing or empty table reads as zero rows.
    """
    if not has_data_files(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def replace_partitions(
    df: DataFrame,
    path: str,
    partition_col: str,
    owned: Iterable | None,
    metrics: Sequence = (),
) -> dict:
    """Replace the partitions a run owns and return observed metrics.

    ``owned`` lists the partition values the run is responsible for; ``None``
    means the whole table.  Partitions the run produces are replaced by a
    dynamic overwrite; owned partitions it leaves empty are overwritten with
    an empty result; others are left untouched.  ``metrics`` are aggregate
    columns observed while writing (no extra job); ``rows`` is always
    observed.
    """
    spark = df.sparkSession
    metrics = [F.count(F.lit(1)).alias("rows"), F.collect_set(F.coalesce(F.col(partition_col).cast("string"), F.lit(NULL_PARTITION))).alias("_parts"), *metrics]
    result = save_table(df, path, [partition_col], "table" if owned is None else "partitions", metrics)
    produced = set(result.pop("_parts") or [])
    data_cols = [f for f in df.schema.fields if f.name != partition_col]
    empty = spark.createDataFrame([], T.StructType(data_cols))
    for value in owned or ():
        text = partition_value_text(value)
        if text in produced:
            continue
        folder = f"{path.rstrip('/')}/{partition_col}={text}"
        if path_exists(spark, folder):
            empty.write.mode("overwrite").parquet(folder)
    return result


def replace_partition(df: DataFrame, path: str, partition_col: str, value, metrics: Sequence[Column] = ()) -> dict:
    """Replace one partition with ``df``, whose rows all belong to it and lack ``partition_col``.

    The rows go straight to the partition's folder, so no task has to bring them
    together and sort them by partition first.
    """
    return save_table(df, f"{path.rstrip('/')}/{partition_col}={partition_value_text(value)}", metrics=metrics)


def export_csv(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    schema: T.StructType,
    limit: int | None = None,
    sort_col: str = "reg_date",
) -> bool:
    """Export a stored table as a folder of CSV part files with a header.

    Sorted by ``sort_col`` (NULLs first) when the table has it; a missing
    input is skipped (returns False).  NULL is written as nothing and an
    empty string as ``""``, values keep their spaces, timestamps are
    ``yyyy-MM-dd HH:mm:ss`` in UTC and dates ``yyyy-MM-dd``.
    """
    if not has_data_files(spark, input_path):
        log.info("export skipped, no table at %s", input_path)
        return False
    df = read_parquet(spark, input_path, schema)
    if sort_col in df.columns:
        df = df.orderBy(F.col(sort_col).asc_nulls_first())
    if limit is not None:
        df = df.limit(limit)
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("maxRecordsPerFile", EXPORT_FILE_ROWS)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .option("dateFormat", "yyyy-MM-dd")
        .option("timeZone", "UTC")
        .csv(output_path)
    )
    return True


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str], sort_col: str = "reg_date") -> DataFrame:
    """Read an exported CSV folder back as text: unquoted empty is NULL, ``""`` is ''.

    Spark takes large files first, so the order of the export is restored.
    """
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    rows = (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .option("multiLine", True)
        # Only an unquoted empty field is NULL; a quoted "" stays an empty string.
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .csv(path)
    )
    return rows.orderBy(F.col(sort_col).asc_nulls_first()) if sort_col in columns else rows
