"""Exact deduplication by content-defined chunk recipes.

White space is deleted from a text and the rest is cut where its content says
so: after the first punctuation mark past a minimum length.  Each chunk's
content moves once, to prove that its 64-bit identifier stands for this
content alone.  From then on a text is its recipe, the ordered list of chunk
identifiers, about a hundredth of its length; texts are equal exactly when
their recipes are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admarts.operators.skew import attach_groups
from admarts.llm.tables import SPACES, stored

CHUNK_PATTERN = r"(?s).{512,4096}?\p{P}|.{1,4096}"

# Ways to name a chunk, cheapest first; the first that proves unambiguous is used.
IDENTIFIERS = (lambda chunk: F.xxhash64(chunk), lambda chunk: F.sha2(chunk, 256))


def without_spaces(text: Column) -> Column:
    """The text with all white space deleted; NULL counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), SPACES, "")


def chunks(text: Column) -> Column:
    return F.regexp_extract_all(without_spaces(text), F.lit(CHUNK_PATTERN), F.lit(0))


def _ambiguous(pieces: DataFrame, identify) -> bool:
    """True if two different chunks share an identifier.  Equal chunks merge before they are shuffled."""
    contents = pieces.groupBy(identify(F.col("chunk")).alias("id")).agg(F.min("chunk").alias("low"), F.max("chunk").alias("high"))
    return not contents.where("low <> high").isEmpty()


def recipes(df: DataFrame, text: str, keep: dict[str, Column]) -> DataFrame:
    """The columns ``keep`` of every row and ``recipe``, its text's list of verified chunk identifiers."""
    pieces = df.select(F.explode(chunks(F.col(text))).alias("chunk"))
    for identify in IDENTIFIERS:
        if not _ambiguous(pieces, identify):
            named = F.transform(chunks(F.col(text)), identify)
            return df.select(*[c.alias(name) for name, c in keep.items()], named.alias("recipe"))
    raise ValueError("different chunks share every identifier")


def exact_groups(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: which document of its group of equal texts stays.

    Texts are equal when they differ in white space only; NULL equals empty.
    The longest original text stays, then the smallest id; a NULL id is
    smaller than all others.  Returns ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256`` of the text without spaces.
    """
    body = F.col(text)
    keep = {
        "doc_id": F.col(key),
        "length": F.char_length(F.coalesce(body, F.lit(""))),
        "text_sha256": F.sha2(without_spaces(body), 256),
    }
    rows = stored(recipes(df, text, keep), "recipes")
    best = F.min(F.struct(-F.col("length"), F.col("doc_id").alias("id")))["id"]
    groups = rows.groupBy("recipe").agg(best.alias("keep_id"), F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    joined = attach_groups(rows, stored(groups, "equal-texts"), "recipe", "group_size")
    alone = F.col("group_size").isNull()
    return joined.select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )
