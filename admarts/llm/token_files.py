"""Token ids of a corpus as Parquet files with one list column.

Files hold one row per document in ascending id order: ``doc_id``,
``n_tokens``, ``before`` (ids of the earlier documents in the same file) and
``tokens``.  Ids are dictionary-encoded, which packs them into 16 bits or
fewer; the rising columns are delta-encoded.  Row groups are small and pages
are indexed, so a reader of some documents, or of the counts alone, skips the
rest.
"""

from __future__ import annotations

import zlib
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from admarts.llm.arrow import add_columns, gather, string_bytes, word_spans

_KEPT_WORDS = 1_000_000

_LETTER, _MARK = np.zeros(256, bool), np.zeros(256, bool)
_LETTER[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")] = True
_MARK[list(b".,;:!?")] = True


class _Numbers(dict):
    """Numbers words as they are first looked up, and lists them in ``new``."""

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = number = len(self)
        return number


class WordTokenizer:
    """Encodes texts word by word and remembers words.

    It serves tokenizers that lower-case, drop white space and never join
    text across it, nor letters with a mark that ends a word.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        # Words of plain letters need no normalizing or splitting, which takes half the time.
        self.letters = Tokenizer(self.tokenizer.model)
        self.forget()

    def forget(self) -> None:
        self.known = _Numbers()
        self.ids = np.zeros(0, np.int32)
        self.first, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, words: list[str]) -> None:
        plain = np.array([w.isascii() and w.isalpha() for w in words])
        coded = np.empty(len(words), object)
        for tokenizer, which in ((self.letters, plain), (self.tokenizer, ~plain)):
            at = np.flatnonzero(which).tolist()
            batch = [words[i].lower() if tokenizer is self.letters else words[i] for i in at]
            for i, encoding in zip(at, tokenizer.encode_batch_fast(batch, add_special_tokens=False)):
                coded[i] = encoding.ids
        counts = np.fromiter(map(len, coded), np.int64, len(words))
        self.first = np.append(self.first, len(self.ids) + np.cumsum(counts) - counts)
        self.count = np.append(self.count, counts)
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(coded), np.int32, counts.sum()))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each closed by ``end_id``, and the number of ids of each text.

        Only the distinct words of ``texts`` are looked up in Python.
        """
        if len(self.known) > _KEPT_WORDS:
            self.forget()
        data, bounds = string_bytes(texts)
        starts, ends, _ = word_spans(data, bounds)
        # A closing mark is a word of its own, so that a word is the same with and without it.
        marks = (ends - 1)[ends - starts > 1]
        marks = marks[_MARK[data[marks]] & _LETTER[data[marks - 1]]]
        starts = np.sort(np.append(starts, marks))
        # Each word reaches to the next one's start, so the texts' bytes serve without a copy.
        offsets = np.append(starts, len(data))
        words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data))
        words = pc.ascii_trim_whitespace(words).dictionary_encode()
        self.known.new = new = []
        numbers = np.fromiter(map(self.known.__getitem__, words.dictionary.to_numpy(zero_copy_only=False)), np.int64, len(words.dictionary))
        if new:
            self._learn(new)
        which = numbers[words.indices.to_numpy()]
        counts = self.count[which]
        totals = np.append(0, np.cumsum(counts))[np.searchsorted(starts, bounds)]
        ids = np.insert(gather(self.ids, self.first[which], counts), totals[1:], end_id)
        return ids, np.diff(totals) + 1


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def write_token_files(
    df: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
    row_group_bytes: int = 32 << 20,
) -> None:
    """Tokenize every whole text and write the files; a NULL or empty text is its end id alone.

    Rows without a key come first; rows with equal keys are ordered by text.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = df.sparkSession.sparkContext.broadcast(f.read())

    def prepare():
        tokenizer = _tokenizer(definition.value)
        before = 0

        def encode(texts: pa.Array) -> list:
            nonlocal before
            ids, counts = tokenizer.encode(texts, end_id)
            starts = before + np.cumsum(counts) - counts
            before += int(counts.sum())
            return [pa.array(counts), pa.array(starts), pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), ids)]

        return encode

    rows = df.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"), "text")
    coded = add_columns(rows, "text", prepare, "n_tokens long, before long, tokens array<int>", keep=["doc_id"])
    # One file per task, as ``before`` counts from the start of both.
    writer = coded.write.option("maxRecordsPerFile", 0).option("parquet.writer.version", "PARQUET_2_0").option("parquet.block.size", row_group_bytes)
    for column in ("doc_id", "before"):
        writer = writer.option(f"parquet.enable.dictionary#{column}", "false")
    writer.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The files' rows with ``start``: the number of ids of all documents before this one.

    Only counts are read to place the files one after the other; that table has one row per file,
    so it is sent to every task and the ids stay where they are.
    """
    files = spark.read.parquet(path).withColumn("file", F.col("_metadata.file_name"))
    sizes = files.groupBy("file").agg(F.sum("n_tokens").alias("size"), F.min("doc_id").alias("lowest"))
    order = W.orderBy(F.col("lowest").asc_nulls_first(), "file").rowsBetween(W.unboundedPreceding, -1)
    bases = sizes.select("file", F.coalesce(F.sum("size").over(order), F.lit(0)).alias("base"))
    return files.join(F.broadcast(bases), "file").select("doc_id", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "tokens")


def ids_crc32(tokens: str):
    """CRC-32 of a list's ids as little-endian unsigned 32-bit integers."""

    def crc(lists: pa.Array) -> pa.Array:
        data = memoryview(lists.flatten().to_numpy().astype("<u4").tobytes())
        bounds = np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))).astype(int) * 4
        return pa.array([zlib.crc32(data[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], pa.int64())

    return F.arrow_udf(crc, "long")(F.col(tokens))
