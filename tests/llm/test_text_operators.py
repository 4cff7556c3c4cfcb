"""The text operators against brute force, exact round trips and held-out accuracy, on rows made up for the tests."""

import base64
import collections
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from admarts.llm import byte_bpe, exact_dedup, fingerprints, jaccard_join, language_id, mixing
from admarts.llm import personal_data as pii
from admarts.llm import substring_dedup, token_files, toxicity
from admarts.llm.components import components
from admarts.llm.tables import held_out
from admarts.session import work_dir

TOKENIZERS = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, lang string, source string, kept boolean, n_words string, block int"


@pytest.fixture(scope="module")
def texts():
    """Random sentences with exact and near copies, shared passages, NULL, empty, repetitive and odd texts."""
    rnd = random.Random(5)
    words = ["".join(rnd.choices("abcdefgh", k=rnd.randint(2, 6))) for _ in range(400)]
    sentence = lambda n: " ".join(rnd.choices(words, k=n))
    found = [sentence(rnd.randint(1, 120)) for _ in range(60)]
    passage, base = sentence(45), sentence(150)
    found += [f"{sentence(15)} {passage} {sentence(9)}" for _ in range(6)]
    for _ in range(25):
        near = base.split(" ")
        for _ in range(rnd.randint(0, 6)):
            near[rnd.randrange(150)] = rnd.choice(words)
        found.append(" ".join(near))
    found += [found[3], found[3].replace(" ", "\n "), None, None, "", " \t\n", "x", "Shti " * 90, "ab cd " * 40, " 　é 日本語 \x1c!"]
    return dict(enumerate(found))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", "s", None, "clash", 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_groups(docs, texts, empty):
    plain = {i: "".join((t or "").translate({9: "", 10: "", 32: ""})) for i, t in texts.items()}
    groups = collections.defaultdict(list)
    for i, p in plain.items():
        groups[p].append((-len(texts[i] or ""), i))
    got = {r.doc_id: r for r in exact_dedup.exact_groups(docs).collect()}
    assert len(got) == len(texts)
    for i, row in got.items():
        assert (row.keep_id, row.group_size) == (min(groups[plain[i]])[1], len(groups[plain[i]]))
        assert row.kept == (row.keep_id == i)
    assert exact_dedup.exact_groups(empty).count() == 0


def test_exact_groups_falls_back_when_identifiers_clash(docs, monkeypatch):
    want = sorted(exact_dedup.exact_groups(docs).collect())
    monkeypatch.setattr(exact_dedup, "IDENTIFIERS", (lambda c: F.length(c).cast("long"), lambda c: F.sha2(c, 256)))
    assert sorted(exact_dedup.exact_groups(docs).collect()) == want


@pytest.mark.parametrize("rule", [jaccard_join.Rule(3, 90), jaccard_join.Rule(5, 80)])
def test_similar_groups(docs, texts, empty, rule, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 900)
    sets = {}
    for i, t in texts.items():
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[j : j + rule.words]) for j in range(max(len(w) - rule.words + 1, 1))} if w else set()
    top = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= rule.percent * len(sets[a] | sets[b]):
                    top[a] = top[b] = min(top[a], top[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(docs, rule).collect()}
    assert got == {i: (len(s), top[i]) for i, s in sets.items()}
    assert jaccard_join.similar_groups(empty, rule).count() == 0


def test_words_made_to_clash_stay_apart(spark):
    # Two words that share every polynomial hash modulo a power of two.
    bits = [bin(i).count("1") % 2 for i in range(2048)]
    one, other = ("".join("ab"[b ^ flip] for b in bits) for flip in (0, 1))
    passage = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(1, f"{passage} {one} {passage}"), (2, f"{passage} {other} {passage}")], "doc_id long, text string")
    assert {r.component_id for r in jaccard_join.similar_groups(docs, jaccard_join.Rule(3, 90)).collect()} == {1, 2}
    assert {r.n_removed for r in substring_dedup.remove_repeats(docs).collect()} == {0}


def test_many_near_copies_of_short_texts(spark):
    words = F.sequence(F.lit(1), F.lit(12))
    notice = lambda i: F.concat_ws(" ", F.transform(words, lambda w: F.when(w == 6, F.concat(F.lit("order"), i)).otherwise(w.cast("string"))))
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), notice((F.col("id") / 2).cast("int").cast("string")).alias("text"))
    found = jaccard_join.similar_groups(docs, jaccard_join.Rule(3, 90))
    assert found.where("component_id <> doc_id - doc_id % 2").isEmpty()


def test_small_blocks_share_comparisons_with_a_large_one(spark):
    small = range(1, 1001)
    loads = spark.createDataFrame([(500_000, 1.0), *((i, 1 / 512) for i in small)], "of long, load double")
    pairs = spark.createDataFrame([(i, 500_000) for i in small], "block long, with long")
    packs = collections.defaultdict(set)
    for row in jaccard_join.packed(pairs, loads).collect():
        packs[row.block, row.pack].add(row.of)
    assert len(packs) <= 4 and all(500_000 in blocks for blocks in packs.values())
    assert set().union(*packs.values()) == {500_000, *small}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(10, 40)] + [(3, 50), (50, 51)], "node long, other long")
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {i: 10 for i in range(11, 41)} | {50: 3, 51: 3}


def test_remove_repeats(docs, texts, empty):
    seen, want = set(), {}
    for i, t in texts.items():
        w = (t or "").encode().split()
        gone = [False] * len(w)
        for p in range(len(w) - 19):
            window = tuple(w[p : p + 20])
            if window in seen:
                gone[p : p + 20] = [True] * 20
            seen.add(window)
        want[i] = (len(w), sum(gone), b" ".join(x for x, g in zip(w, gone) if not g).decode())
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in substring_dedup.remove_repeats(docs).collect()}
    assert got == want
    assert substring_dedup.remove_repeats(empty).count() == 0


def test_fingerprints_estimate_weighted_jaccard(docs, texts, empty):
    got = {r.doc_id: r for r in fingerprints.compare_edits(docs, samples=64).collect()}
    errors = []
    for i, t in texts.items():
        t, after = t or "", texts[i - 1 if i else max(texts)] or ""
        edited = t[: len(t) - len(t) // 3] + after[: len(t) // 3]
        a, b = (collections.Counter(x.split()) for x in (t, edited))
        if a and b:
            errors.append(got[i].near_edited - sum((a & b).values()) / sum((a | b).values()))
    assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.1
    assert got[3].fingerprint == got[91].fingerprint and got[93].n_chars == 0
    assert fingerprints.compare_edits(empty).count() == 0


def test_next_lower_id(spark):
    ids = sorted({-(2**63), -5000, -1, 0, 7, 4095, 4096, 2**40, 2**63 - 1})
    got = {r.doc_id: r.following for r in fingerprints.next_lower(spark.createDataFrame([(i,) for i in ids], "doc_id long"), "doc_id").collect()}
    assert got == {i: ids[n - 1] for n, i in enumerate(ids)}


def test_an_idle_encoder_holds_no_words():
    ranks = byte_bpe.read_ranks(f"{TOKENIZERS}/byte_bpe_50k.tiktoken")
    kept, used = byte_bpe.task_encoder(ranks), byte_bpe.task_encoder(ranks)
    ids, counts = used.encode(["some words, some twice"])
    assert counts.tolist() == [len(ids)] and used.known and not kept.known
    assert not byte_bpe.task_encoder(ranks).known


def test_byte_bpe_matches_reference_library_and_round_trips(docs, texts, empty):
    path = f"{TOKENIZERS}/byte_bpe_50k.tiktoken"
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    coder = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    for row in byte_bpe.decode_ids(byte_bpe.encode_documents(docs, path), path).collect():
        assert row.ids == coder.encode_ordinary(texts[row.doc_id] or "")
        assert row.decoded == (texts[row.doc_id] or "").encode()
    for row in byte_bpe.encode_documents(docs, path, decoded="decoded", keep=["doc_id"]).collect():
        assert row.decoded == (texts[row.doc_id] or "").encode()
    odd = ["a \n  b", "  ", "q" * 3000, "don't  I'll", " \n"]
    ids, counts = byte_bpe.Encoder(byte_bpe.read_ranks(path)).encode(odd)
    assert [p.tolist() for p in np.split(ids, np.cumsum(counts)[:-1])] == [coder.encode_ordinary(t) for t in odd]
    assert byte_bpe.encode_documents(empty, path).count() == 0


def test_token_files(spark, docs, texts, empty):
    definition = f"{TOKENIZERS}/word_bpe_49k.json"
    path = work_dir(spark, "test-tokens")
    # A session's limit on rows per file must not shift the places.
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 5)
    token_files.write_token_files(docs, path, definition, 2)
    spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    tokenizer, start = Tokenizer.from_file(definition), 0
    rows = token_files.read_token_files(spark, path).withColumn("crc", token_files.ids_crc32("tokens")).orderBy("doc_id").collect()
    for row, text in zip(rows, texts.values(), strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, row.tokens) == (start, len(ids), ids)
        assert row.crc == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    token_files.write_token_files(empty, path + "-empty", definition, 2)
    assert token_files.read_token_files(spark, path + "-empty").count() == 0


def test_personal_data_in_a_text_full_of_addresses():
    # Made-up addresses; a scan that looks at all matches for every place would take minutes.
    text = " ".join(f"user{i}@mail.example, 10.0.0.{i % 256};" for i in range(20_000))
    base = pii.pattern_spans(text)
    assert len(base) == 40_000
    assert pii.added_spans(text, base, np.ones((len(pii.KINDS), pii.N_FEATURES))) == []


def test_mix_reaches_targets(spark, empty):
    rnd = random.Random(2)
    rows = [(i, "w " * rnd.randint(0, 60), "en", rnd.choice(["a", "a", "a", "b", None]), None, "", 0) for i in range(900)]
    rows += [(1000 + i, "w " * 5, "en", "tiny", None, "", 0) for i in range(4)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mix_sources(docs, mixing.cycled_weights(docs)).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len(mixed) == len(rows) and max(r.copies for r in mixed) <= 3
    total, taken, target = sum(r.size for r in mixed), collections.Counter(), {}
    for r in mixed:
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
    # Sources in order weigh a 5, b 2, tiny 1, NULL 5; tiny can give no more than three times its 20 words.
    assert target["tiny"] == 60
    assert target["a"] == pytest.approx((total - 60) * 5 / 12) and target["b"] == pytest.approx((total - 60) * 2 / 12)
    assert all(abs(taken[s] - t) <= max(10, 0.02 * t) for s, t in target.items())
    assert mixing.mix_sources(empty, mixing.cycled_weights(empty)).count() == 0


def test_personal_data(spark, docs, empty):
    # Invented numbers; the card numbers only satisfy the check-sum rule.
    phone, card, ip, mail = "+1 (269) 555-3296", "4524132264652876", "10.20.30.40", "ab.c@mail.example.com"
    lines = [f"call {p} now" for p in (phone, ip, mail, card)] * 10
    weights = pii.fit(lines)
    text = f"é {phone} {card} then {mail}, {ip}"
    rows = spark.createDataFrame([(1, text), (2, None), (3, "no 12 data 3.4")], "doc_id long, text string")
    got = {r.doc_id: r for r in pii.find_personal_data(rows, weights).collect()}
    named = lambda spans: [(pii.KINDS[s.kind], text[s.start : s.end]) for s in spans]
    assert named(got[1].base) == [("email", mail), ("ip", ip)]
    assert named(got[1].spans) == [("phone", phone), ("card", card), ("email", mail), ("ip", ip)]
    assert got[2].spans == got[3].spans == []
    assert pii.find_personal_data(empty, pii.learn_weights(empty)).count() == 0


def test_language_and_toxicity_on_held_out_texts(spark, empty):
    rnd = random.Random(3)
    letters = {"aa": "abcdeiou", "bb": "klmnopaz"}
    rows = []
    for i in range(900):
        lang = rnd.choice(["aa", "bb"])
        words = ["".join(rnd.choices(letters[lang], k=5)) for _ in range(40)]
        bad = i % 6 == 0
        if bad:
            words[rnd.randrange(40)] = rnd.choice(["vilxx", "nastyyy"]) + rnd.choice(["", "er", "est"])
            words[rnd.randrange(40)] = "nastyyy"
        rows.append((i, " ".join(words), lang, int(bad)))
    rows += [(900, None, "aa", None), (901, "12 !", None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    test = held_out(F.col("doc_id"))
    found = language_id.predict_language(table, language_id.learn_profiles(table.where(~test))).where(test | (F.col("doc_id") >= 900)).collect()
    assert np.mean([r.lang == r.lang_pred for r in found if r.doc_id < 900]) > 0.98
    assert all(r.lang_pred == "und" and r.score == 0 for r in found if r.doc_id >= 900)
    model = toxicity.learn(table.select("doc_id", "text").where(~test), table.select("doc_id", "toxic").where(~test))
    scored = toxicity.score_toxicity(table, model).where(test & F.col("toxic").isNotNull()).collect()
    assert np.mean([(r.score >= 0.5) == bool(r.toxic) for r in scored]) > 0.97
    assert toxicity.learn(empty, table.select("doc_id", "toxic")).weights == {}
    assert language_id.predict_language(empty, {}).count() == 0
