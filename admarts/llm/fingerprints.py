"""Document fingerprints by consistent weighted sampling.

A text is a bag of words, each weighing as often as it occurs.  For every
sample, each word draws from its own fixed gamma variables a level near its
weight and a priority; the word of the best priority, with its level, is the
sample.  Two texts draw the same sample with a probability equal to their
generalised Jaccard similarity, the sum of smaller weights over the sum of
larger ones, so the share of equal samples estimates it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from admarts.llm.tables import SPACES, stored

SAMPLES = 32
BLOCK = 2


def _draws(word: Column, log_weights: list[Column], sample: Column) -> list[Column]:
    """A word's draw in one sample, for each of several weights it may have.

    A draw is one long: priority in the high bits (lower is better), identity
    in the low 24.  Without a weight there is none.
    """
    unit = lambda bits, shift: (F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit(0x3FFFFFF)) + 0.5) / float(1 << 26)
    first, second = F.xxhash64(word, 2 * sample), F.xxhash64(word, 2 * sample + 1)
    gamma = -F.log(unit(first, 0) * unit(first, 26))
    other = F.log(-F.log(unit(second, 0) * unit(second, 26)))
    offset = (F.shiftrightunsigned(first, 52) * 4096 + F.shiftrightunsigned(second, 52) + 0.5) / float(1 << 24)
    found = []
    for log_weight in log_weights:
        level = F.floor(log_weight / gamma + offset)
        priority = F.greatest(other - gamma * (level - offset + 1), F.lit(-63.0))
        identity = (second + level * 0x9E3779B1).bitwiseAND(F.lit(0xFFFFFF))
        found.append(F.shiftleft(((priority + 64) * float(1 << 32)).cast("long"), 24).bitwiseOR(identity))
    return found


def fingerprints(df: DataFrame, key: str, texts: list[str], samples: int = SAMPLES) -> DataFrame:
    """For every distinct ``key`` the fingerprint of each of its ``texts``, an array of 16-bit samples, under the text's name.

    Partition the rows by key first, and nothing is shuffled.  A text without
    words consists of one empty word.
    """
    versions = []
    for i, name in enumerate(texts):
        plain = F.trim(F.translate(F.coalesce(F.col(name), F.lit("")), SPACES, " " * len(SPACES)))
        versions.append(F.struct(F.lit(i).alias("version"), (plain == "").alias("blank"), F.split(plain, " ").alias("words")))
    words = df.select(key, F.explode(F.array(*versions)).alias("v")).select(key, "v.version", "v.blank", F.explode("v.words").alias("word"))
    weights = [F.log(F.nullif(F.count_if(F.col("version") == i), F.lit(0))).alias(f"weight{i}") for i in range(len(texts))]
    bags = words.where("word <> '' or blank").groupBy(key, F.xxhash64("word").alias("word")).agg(*weights)
    columns = [F.col(f"weight{i}") for i in range(len(texts))]
    # Few samples at a time keep the generated code small enough for the JVM to compile.
    blocks = bags.withColumn("block", F.explode(F.array(*map(F.lit, range(0, samples, BLOCK)))))
    places = range(BLOCK)
    draws = [_draws(F.col("word"), columns, F.col("block") + n) for n in places]
    best = blocks.groupBy(key, "block").agg(*[F.min(d).alias(f"s{i}_{n}") for n in places for i, d in enumerate(draws[n])])
    short = lambda i: F.array(*[F.xxhash64(f"s{i}_{n}").bitwiseAND(F.lit(0xFFFF)).cast("int") for n in places])
    parts = F.sort_array(F.collect_list(F.struct("block", *[short(i).alias(name) for i, name in enumerate(texts)])))
    whole = best.groupBy(key).agg(parts.alias("parts"))
    return whole.select(key, *[F.flatten(F.col(f"parts.{name}")).alias(name) for name in texts])


def likeness(one: Column, other: Column) -> Column:
    """The share of equal samples of two fingerprints: 0 for unlike texts, 1 for the same words."""
    return F.aggregate(F.zip_with(one, other, lambda a, b: (a == b).cast("double")), F.lit(0.0), lambda n, x: n + x) / F.size(one)


def as_text(samples: Column) -> Column:
    return F.array_join(F.transform(samples, lambda s: F.lpad(F.lower(F.hex(s)), 4, "0")), "")


def next_lower(ids: DataFrame, key: str) -> DataFrame:
    """Each distinct id with the next lower one (``following``); the lowest is followed by the highest.

    Ids are compared within ranges of 4,096 numbers, so a group has hardly
    more rows than that; ranges are then neighbours in wider ranges, and so on.
    """
    level = ids.where(F.col(key).isNotNull()).select(F.col(key).alias("part")).distinct()
    level = level.select("part", F.col("part").alias("low"), F.col("part").alias("high"))
    found = []
    while True:
        level = stored(level, "id-ranges")
        # The range below zero joins the one above, so that all ranges meet in the end.
        wide = F.when(F.col("part") == -1, F.lit(0)).otherwise(F.shiftright("part", 12))
        lower = F.lag("high").over(W.partitionBy(wide).orderBy("part"))
        found.append(level.select(F.col("low").alias(key), lower.alias("following")).where("following is not null"))
        if len(level.limit(2).collect()) < 2:
            break
        level = level.groupBy(wide.alias("part")).agg(F.min("low").alias("low"), F.max("high").alias("high"))
    pairs = level.select(F.col("low").alias(key), F.col("high").alias("following"))
    for part in found:
        pairs = pairs.unionByName(part)
    return pairs


def compare_edits(df: DataFrame, key: str = "doc_id", text: str = "text", samples: int = SAMPLES) -> DataFrame:
    """Fingerprint every text, and a version whose last third is replaced by the start of the next document.

    The next document has the next lower id; after the lowest comes the
    highest.  Returns ``doc_id``, ``n_chars``, ``edited_sha256``, both
    fingerprints, and the likeness of the text's fingerprint to the edited
    text's (``near_edited``) and to the next document's (``near_next``).
    Ids should be unique; of rows that share one, the first text in order
    counts.  Rows without an id are left out.
    """
    texts = df.where(F.col(key).isNotNull()).select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    third = F.floor(F.char_length("text") / 3).cast("int")
    order = next_lower(texts, "doc_id")
    wanted = texts.select("doc_id", third.alias("third")).join(order, "doc_id")
    wanted = stored(wanted.select(F.col("doc_id").alias("for"), F.col("following").alias("doc_id"), "third"), "edits")
    starts = texts.join(wanted, "doc_id").select(F.col("for").alias("doc_id"), F.expr("substring(text, 1, third)").alias("start"))
    # Merging by id leaves all words of a document in one partition for the steps that follow.
    both = texts.join(starts.hint("merge"), "doc_id")
    edited = F.concat(F.expr("substring(text, 1, char_length(text) - cast(floor(char_length(text) / 3) as int))"), "start")
    both = both.select("doc_id", "text", edited.alias("edited"))
    digests = both.groupBy("doc_id").agg(F.min(F.struct(F.char_length("text").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))).alias("d"))
    prints = fingerprints(both, "doc_id", ["text", "edited"], samples).join(digests, "doc_id").join(order, "doc_id")
    prints = stored(prints.select("doc_id", "following", "d.*", "text", "edited"), "fingerprints")
    following = prints.select(F.col("doc_id").alias("following"), F.col("text").alias("next"))
    return prints.join(following, "following").select(
        "doc_id",
        F.col("n_chars").cast("long").alias("n_chars"),
        "edited_sha256",
        as_text(F.col("text")).alias("fingerprint"),
        as_text(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("text"), F.col("edited")).alias("near_edited"),
        likeness(F.col("text"), F.col("next")).alias("near_next"),
    )
