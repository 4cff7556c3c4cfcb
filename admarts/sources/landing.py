"""Delivered CSV files stored as one row per physical line.

Every step is row-local except attaching each file's header verdict to its
records, a join on ``file_name`` against one row per file.  Lines are parsed
with Spark's regular expressions, never collected or re-assembled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admarts import preset
from admarts.functions import parse_date_text, parse_time

# Declared columns per file kind.
DECLARED = {"impressions": preset.IMPRESSION_COLUMNS, "tags": preset.EVENT_COLUMNS}

# One field per match after a comma is put in front of the line: a quoted
# field (doubled quotes inside, possibly unclosed to the end of the line) or
# plain text up to the next comma.
# Possessive repeats (``++``, ``*+``) keep the match free of recursion, however long a field is.
FIELD_PATTERN = r',("(?:[^"]++|"")*+(?:"[^,]*+|\z)|[^,]*+)'
CLOSED_QUOTED = r'^"(?:[^"]++|"")*+"\z'
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def file_kind(file_name: Column | str) -> Column:
    """'impressions' or 'tags' from the file name after its last '/', else NULL."""
    base = F.regexp_extract(F.col(file_name) if isinstance(file_name, str) else file_name, r"([^/]*)\z", 1)
    return F.when(base.startswith("impressions_"), F.lit("impressions")).when(
        base.startswith("tags_"), F.lit("tags")
    )


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def parse_fields(line: Column) -> Column:
    """The list of field values of one CSV line; empty fields are NULL."""
    tokens = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)

    def one(f: Column) -> Column:
        closed = f.rlike(CLOSED_QUOTED)
        body = F.when(closed, F.substring(f, 2, F.length(f) - 2)).otherwise(F.substring(f, 2, F.length(f)))
        unquoted = F.regexp_replace(body, '""', '"')
        return F.when(f == "", F.lit(None).cast("string")).when(f.startswith('"'), unquoted).otherwise(f)

    return F.transform(tokens, one)


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: file_name, kind and header names (BOM and \\r removed)."""
    first = lines.where(F.col("line_no") == 1)
    text = F.regexp_replace(strip_cr(F.col("line")), "^﻿", "")
    return first.select("file_name", file_kind("file_name").alias("kind"), F.split(text, ",", -1).alias("names"))


def _declared(kind: Column) -> Column:
    return F.when(kind == "impressions", F.array(*[F.lit(c) for c in DECLARED["impressions"]])).when(
        kind == "tags", F.array(*[F.lit(c) for c in DECLARED["tags"]])
    )


def required_columns(lines: DataFrame) -> DataFrame:
    """Per file: the declared columns its header lacks, in declared order."""
    h = headers(lines)
    declared = _declared(F.col("kind"))
    missing = F.filter(declared, lambda c: ~F.array_contains(F.col("names"), c))
    return h.select("file_name", "kind", missing.alias("missing"))


def header_validation(lines: DataFrame) -> DataFrame:
    """Per file: valid when the header starts with the declared columns in order.

    reason: 'ok', 'missing_columns' when a declared name is absent, else
    'wrong_order'.
    """
    h = headers(lines)
    declared = _declared(F.col("kind"))
    n = F.size(declared)
    prefix = F.slice(F.col("names"), 1, n)
    valid = declared.isNotNull() & (F.size("names") >= n) & (prefix == declared)
    missing = F.size(F.filter(declared, lambda c: ~F.array_contains(F.col("names"), c))) > 0
    reason = F.when(valid, "ok").when(declared.isNull() | missing, "missing_columns").otherwise("wrong_order")
    return h.select("file_name", "kind", F.coalesce(valid, F.lit(False)).alias("valid"), reason.alias("reason"))


def records(lines: DataFrame) -> DataFrame:
    """Every non-blank line after the header: file_name, line_no, fields."""
    body = strip_cr(F.col("line"))
    return lines.where((F.col("line_no") > 1) & (body != "")).select(
        "file_name", "line_no", parse_fields(body).alias("fields")
    )


def typed_records(recs: DataFrame, columns: Sequence[str], integer_columns: Sequence[str] = ()) -> DataFrame:
    """Bind fields by position; integer columns take an int only from sign-and-digits text."""
    out = []
    for i, c in enumerate(columns):
        v = F.get(F.col("fields"), i)
        if c in integer_columns:
            v = F.when(v.rlike(INTEGER_TEXT), v.try_cast("int"))
        out.append(v.alias(c))
    return recs.select("file_name", "line_no", *out)


def valid_files(lines: DataFrame, kind: str) -> DataFrame:
    return header_validation(lines).where((F.col("kind") == kind) & F.col("valid")).select("file_name")


def source_records(lines: DataFrame, kind: str) -> DataFrame:
    """Records of the files of one kind whose header passes validation."""
    return records(lines).join(valid_files(lines, kind), "file_name", "left_semi")


def impressions_source(lines: DataFrame) -> DataFrame:
    return typed_records(source_records(lines, "impressions"), preset.IMPRESSION_COLUMNS, preset.INTEGER_COLUMNS)


def events_source(lines: DataFrame) -> DataFrame:
    return typed_records(source_records(lines, "tags"), preset.EVENT_COLUMNS)


def is_bad_integer(field: Column) -> Column:
    """True for a field that holds something other than a 32-bit integer; an empty one holds nothing."""
    return field.isNotNull() & (field != "") & (~field.rlike(INTEGER_TEXT) | field.try_cast("int").isNull())


def bad_integer_fields(lines: DataFrame) -> DataFrame:
    """Integer fields of impression records that are present but not 32-bit integers."""
    recs = source_records(lines, "impressions")
    positions: Mapping[str, int] = {c: preset.IMPRESSION_COLUMNS.index(c) for c in preset.INTEGER_COLUMNS}
    cells = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.get(F.col("fields"), i).alias("value")) for c, i in positions.items()]
    )
    exploded = recs.select("file_name", "line_no", F.inline(cells))
    return exploded.where(is_bad_integer(F.col("value")))


def delivery_date(file_name: str) -> Column:
    """The ``yyyyMMdd`` that follows the kind in an impression file's name as ``yyyy-MM-dd``; NULL if it is no date."""
    digits = F.regexp_extract(file_name, r"(?:^|/)impressions_([0-9]{8})[^/]*\z", 1)
    return parse_date_text(F.regexp_replace(digits, r"^(....)(..)(..)\z", "$1-$2-$3")).cast("string")


def quarantine_counts(lines: DataFrame) -> DataFrame:
    """Per delivery date: impression records, and those with a malformed display time or integer field.

    ``quarantined`` counts a record once, however much is wrong with it.
    """
    field = lambda name: F.get(F.col("fields"), preset.IMPRESSION_COLUMNS.index(name))
    time = field("reg_time")
    judged = source_records(lines, "impressions").select(
        delivery_date("file_name").alias("process_date"),
        (time.isNotNull() & (time != "") & parse_time(time)[0].isNull()).alias("time"),
        reduce(or_, [F.coalesce(is_bad_integer(field(c)), F.lit(False)) for c in preset.INTEGER_COLUMNS]).alias("integer"),
    )
    counts = {"invalid_times": F.col("time"), "bad_integers": F.col("integer"), "quarantined": F.coalesce("time", F.lit(False)) | F.col("integer")}
    return judged.groupBy("process_date").agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(c).alias(n) for n, c in counts.items()])


def file_summary(lines: DataFrame) -> DataFrame:
    """Per file: kind, lines, records, blank lines and whether every line ends in \\r."""
    body_blank = (F.col("line_no") > 1) & (strip_cr(F.col("line")) == "")
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if((F.col("line_no") > 1) & ~(strip_cr(F.col("line")) == "")).cast("long").alias("records"),
        F.count_if(body_blank).cast("long").alias("blank_lines"),
        F.bool_and(F.col("line").endswith("\r")).alias("crlf"),
    ).select("file_name", file_kind("file_name").alias("kind"), "lines", "records", "blank_lines", "crlf")
