"""The text operators applied to the whole ``documents`` table, one row per document.

Each job takes the session and the folder with the tables.  Tokenizer files
come from the folder named by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admarts.llm import (
    byte_bpe,
    exact_dedup,
    fingerprints,
    jaccard_join,
    language_id,
    mixing,
    personal_data,
    substring_dedup,
    token_files,
    toxicity,
    url_filter,
)
from admarts.llm.tables import documents, held_out, labels
from admarts.session import work_dir

# Pages that are wanted or unwanted whatever links to them.
URL_RULES = (
    url_filter.allow("org"),
    url_filter.block("example.org", "/es/"),
    url_filter.block("example.org", "/en/1"),
    url_filter.allow("com", "/fr/"),
    url_filter.block("com", "/de/"),
)

# Closes each document in the token files.
DOCUMENT_END = 2


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every text is, by a model learned from the documents not held out."""
    docs, known = documents(spark, data_dir), labels(spark, data_dir)
    test = held_out(F.col("doc_id"))
    model = toxicity.learn(docs.where(~test), known.where(~test))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", test.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text's fingerprint, compared with those of an edited version and of the next document."""
    return fingerprints.compare_edits(documents(spark, data_dir))


def personal_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The e-mail and IP addresses, card and phone numbers in every text: counts, and spans as ``kind:start:end``."""
    docs = documents(spark, data_dir)
    found = personal_data.find_personal_data(docs.select("doc_id", "text"), personal_data.learn_weights(docs))
    kinds = F.array(*map(F.lit, personal_data.KINDS))
    name = lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])
    listed = lambda column: F.array_join(F.transform(column, name), ",")
    count = lambda i: F.size(F.filter("base", lambda s: s["kind"] == i)).cast("long")
    counts = [count(i).alias(f"n_{kind}") for i, kind in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of words of every text, of those removed as repeats, and a digest of the words kept."""
    kept = substring_dedup.remove_repeats(documents(spark, data_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of texts whose sets of three-word shingles overlap by 90 % or more of their union."""
    return jaccard_join.similar_groups(documents(spark, data_dir), jaccard_join.Rule(words=3, percent=90))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of every group of texts that differ in white space only."""
    return exact_dedup.exact_groups(documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every text, by profiles learned from the documents not held out."""
    docs = documents(spark, data_dir)
    test = held_out(F.col("doc_id"))
    profiles = language_id.learn_profiles(docs.where(~test))
    found = language_id.predict_language(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", test.alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which the sources weigh 5, 2, 1, 5, 2, 1 and so on."""
    docs = documents(spark, data_dir)
    mixed = mixing.mix_sources(docs, mixing.cycled_weights(docs))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "copies")


def byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every text's byte-level BPE ids and of the bytes decoded from them."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    coded = byte_bpe.encode_documents(documents(spark, data_dir), ranks, decoded="decoded", keep=["doc_id"])
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every text's ids to token files; place, length and checksum of each document as read back."""
    path = work_dir(spark, "tokens")
    token_files.write_token_files(documents(spark, data_dir), path, tokenizer_file("word_bpe_49k.json"), DOCUMENT_END)
    stored = token_files.read_token_files(spark, path)
    return stored.select("doc_id", "start", "n_tokens", token_files.ids_crc32("tokens").alias("ids_crc32"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each web page is allowed or blocked, by the rules for its URL or else by its host's links."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return url_filter.filter_urls(pages, URL_RULES)
