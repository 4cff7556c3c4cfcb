"""Reading the documents and keeping intermediate tables where every executor finds them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from admarts.session import work_dir

# The white space that separates words: space, tab, line feed, vertical tab, form feed, return.
SPACES = " \t\n\u000b\f\r"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the session's shared folder and read it back.

    Lost executors then cost a re-read, not a recomputation, and Spark knows
    the table's size when it plans the joins that follow.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def word_count(text: Column) -> Column:
    """Number of words: runs of characters other than white space."""
    plain = F.translate(F.coalesce(text, F.lit("")), SPACES, " " * len(SPACES))
    return F.size(F.filter(F.split(plain, " "), lambda w: w != "")).cast("long")
