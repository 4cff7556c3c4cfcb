"""From raw documents to token ids: the stages a training corpus passes through.

Each stage takes the session, the documents its predecessor kept and the
folder with the tables.  All but the last return documents; every stage's
result is written to the shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admarts.llm import byte_bpe, exact_dedup, jaccard_join, mixing, toxicity
from admarts.llm.jobs import tokenizer_file
from admarts.llm.tables import documents, held_out, labels, stored


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is not in ``dropped``."""
    return docs.join(stored(dropped.select("doc_id").distinct(), "dropped"), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out texts that are more likely toxic than not."""
    test = held_out(F.col("doc_id"))
    model = toxicity.learn(docs.where(~test), labels(spark, data_dir).where(~test))
    return toxicity.score_toxicity(docs, model, score="toxic score").where("`toxic score` < 0.5").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the longest of the texts that differ in white space only."""
    return _without(docs, exact_dedup.exact_groups(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one text of each group linked by 80 % common five-word shingles."""
    groups = jaccard_join.similar_groups(docs, jaccard_join.Rule(words=5, percent=80))
    return _without(docs, groups.where("component_id <> doc_id"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    mixed = mixing.mix_sources(docs, mixing.cycled_weights(docs)).select("doc_id", "copies")
    copies = stored(mixed.where("doc_id is not null and copies <> 1").dropDuplicates(["doc_id"]), "copies")
    # The document travels as one value, so that no column of its can clash.
    rows = docs.select("doc_id", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    times = F.coalesce("copies", F.lit(1)).cast("int")
    counted = rows.join(copies, "doc_id", "left").withColumn("copies", times).where("copies > 0")
    return counted.select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The byte-level BPE ids of each text, with a check that they decode to it."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    coded = byte_bpe.encode_documents(docs.select("doc_id", "source", "text"), ranks, decoded="decoded")
    intact = (F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "utf-8")).alias("intact")
    return coded.select("doc_id", "source", F.size("ids").cast("long").alias("n_tokens"), "ids", intact)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix),
    ("byte tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the whole ``documents`` table."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
