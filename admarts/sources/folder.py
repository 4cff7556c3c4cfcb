"""Landing a folder of delivered CSV files, each file once.

Files are read where they lie.  Their headers are checked before anything is
written; records of the files that pass go to one table per kind.  Each run
adds one numbered batch to the tables and, last of all, to the list of stored
files.  A batch counts once it is complete in that list, so a run that stopped
leaves nothing that anyone reads, and the next one takes its number over.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admarts import preset
from admarts.sources import landing
from admarts.sources.storage import full_path, is_complete, last_number, read_parquet, save_table

HEADER, RECORD = 1, 2

# The stored tables and the files that go there.
SOURCES = {"impressions": landing.impressions_source, "tags": landing.events_source}
STORED_FILE = "file_name string, kind string, reason string, rows long, uids long"


def _name_in(folder: str, path: Column) -> Column:
    """A file's path below the folder."""
    return path.substr(F.locate(folder + "/", path) + len(folder) + 1, F.length(path))


def files_in(spark: SparkSession, folder: str) -> DataFrame:
    """Every file at any depth below the folder: ``file_name`` relative to it and full ``path``.  Contents stay unread."""
    root = full_path(spark, folder)
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    return found.select(_name_in(root, F.col("path")).alias("file_name"), "path")


def _number_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tell headers from records.  Lines come file by file, and only a file's first piece begins at byte 0."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        path, start, line = (batch.column(c) for c in ("path", "start", "line"))
        before = pa.concat_arrays([pa.array([last], path.type), path.slice(0, len(path) - 1)])
        first = pc.and_(pc.fill_null(pc.not_equal(path, before), True), pc.equal(start, 0))
        last = path[-1].as_py()
        yield pa.RecordBatch.from_arrays([path, pc.if_else(first, HEADER, RECORD).cast(pa.int32()), line], ["path", "line_no", "line"])


def read_lines(spark: SparkSession, folder: str, paths: list[str]) -> DataFrame:
    """The lines of some files of a folder: ``file_name``, ``line_no`` (1 for the header, 2 for all others) and ``line``."""
    exactly = [re.sub(r"([\\\[\]{}*?])", r"\\\1", p) for p in paths]
    text = spark.read.option("lineSep", "\n").text(exactly)
    place = F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start")
    numbered = text.select(*place, F.col("value").alias("line")).mapInArrow(_number_lines, "path string, line_no int, line string")
    path = F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))
    return numbered.select(_name_in(re.sub("^[^:/]*:/*", "/", full_path(spark, folder)), path).alias("file_name"), "line_no", "line")


def stored_files(spark: SparkSession, target: str) -> DataFrame:
    """The files stored so far, with their numbers of records and of different uids."""
    files = read_parquet(spark, f"{target}/files", T.StructType.fromDDL(STORED_FILE + ", batch int"))
    return files.where(F.col("batch") <= last_batch(spark, target)).drop("batch")


def last_batch(spark: SparkSession, target: str) -> int:
    """The number of the last complete batch, 0 if there is none."""
    last = last_number(spark, f"{target}/files", "batch")
    return last if is_complete(spark, f"{target}/files/batch={last}") else max(last - 1, 0)


def stored_records(spark: SparkSession, target: str, kind: str) -> DataFrame:
    """The records of all stored files of a kind, each with its ``file_name``."""
    columns = {"impressions": preset.IMPRESSION_SCHEMA, "tags": preset.EVENT_SCHEMA}[kind]
    schema = T.StructType.fromDDL("file_name string, batch int")
    for field in columns:
        schema.add(field)
    return read_parquet(spark, f"{target}/{kind}", schema).where(F.col("batch") <= last_batch(spark, target)).drop("batch")


def land_folder(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Store the records of all new files of a folder under ``target`` and report every file.

    A file is known by its name below the folder.  Names that belong to no
    kind are passed over, and so are empty files until something is in them.
    Files whose header fails are reported with the
    reason and looked at again next time; stored ones are never read again.
    Only names and headers' verdicts of new files come to the driver.
    """
    known = stored_files(spark, target)
    waiting = files_in(spark, folder).where(landing.file_kind("file_name").isNotNull())
    paths = {r.file_name: r.path for r in waiting.join(known, "file_name", "left_anti").collect()}
    if not paths:
        return known
    checked = landing.header_validation(read_lines(spark, folder, list(paths.values())))
    verdicts = spark.createDataFrame(checked.select("file_name", "kind", "reason").collect(), "file_name string, kind string, reason string")
    none = F.lit(0).cast("long")
    refused = verdicts.where("reason <> 'ok'").withColumns({"rows": none, "uids": none})
    valid = [paths[r.file_name] for r in verdicts.where("reason = 'ok'").collect()]
    if not valid:
        return known.unionByName(refused)

    number = last_batch(spark, target) + 1
    lines = read_lines(spark, folder, valid)
    counts = []
    for kind, records in SOURCES.items():
        path = f"{target}/{kind}/batch={number}"
        save_table(records(lines).drop("line_no"), path)
        uids = F.count_distinct("uid").alias("uids")
        counts.append(spark.read.parquet(path).groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"), uids))
    stored = verdicts.where("reason = 'ok'").join(counts[0].unionByName(counts[1]), "file_name", "left").fillna(0)
    save_table(stored, f"{target}/files/batch={number}")
    return stored_files(spark, target).unionByName(refused)
