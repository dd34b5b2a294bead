"""Small hand-made texts against plain brute-force versions. All texts are made up for the tests."""

import hashlib
import os
import random
import re

import pytest
import sentencepiece
from pyspark.sql import functions as F

from h2olake.llm import byte_bpe, chat, decontamination, fingerprints, near_dedup, personal_data, quality, repeats, token_counts

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder of tokenizer files")
SCHEMA = "doc_id long, text string, item string, n long, bands string, `from` string, drops string, cut_id long"


def documents(spark, texts):
    """Rows with ids from 1 and further columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "x", 1, None, None, "y", 7) for i, t in enumerate(texts, 1)], SCHEMA)


def words(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=5)) for _ in range(n)]


ODD = [None, "", " ", "\n\n", "a", "é́ b c  d", "long " * 9000, "x" * 40000, "same text here", "same text here"]


@needs_tokenizers
def test_byte_bpe_round_trip_and_chunks(spark):
    path = os.path.join(TOKENIZERS, byte_bpe.RANKS_FILE)
    encoding = byte_bpe.build_encoding(byte_bpe.read_ranks(path), byte_bpe.SPLIT_PATTERN)
    rows = byte_bpe.decode_documents(byte_bpe.encode_documents(documents(spark, ODD), path), path).collect()
    assert len(rows) == len(ODD)
    for row in rows:
        text = ODD[row.doc_id - 1] or ""
        assert bytes(row.decoded).decode() == text
        assert row.n_tokens == len(encoding.encode_ordinary(text))


@needs_tokenizers
def test_token_counts_equal_whole_encoding(spark):
    path = os.path.join(TOKENIZERS, token_counts.MODEL_FILE)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = token_counts.count_tokens(documents(spark, ODD), path).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {i: len(model.encode(t or "")) for i, t in enumerate(ODD, 1)}
    with open(path, "rb") as file:
        counter = token_counts.TokenCounter(file.read())
    for text in ("one  two three " * 40, " lead", "tail ", "nospaces" * 30, "a ▁ b▁ c" * 9):
        assert counter.count_long(text, chunk=20, overlap=4) == len(model.encode(text))


def test_repeats_match_brute_force(spark):
    base = "".join(words(1, 400))
    texts = [*ODD, base, base[700:1300], "zz" + base[100:499] + "y" * 30, "q" * 900, words(2, 1)[0] + base[650:1101], "é" * 450]
    seen = {}
    for text in texts:
        data = (text or "").encode()
        for i in range(len(data) - 399):
            seen[data[i : i + 400]] = seen.get(data[i : i + 400], 0) + 1
    for row in repeats.remove_repeats(documents(spark, texts)).collect():
        data = (texts[row.doc_id - 1] or "").encode()
        covered = [False] * len(data)
        for i in range(len(data) - 399):
            if seen[data[i : i + 400]] > 1:
                covered[i : i + 400] = [True] * 400
        assert bytes(row.kept) == bytes(b for b, c in zip(data, covered) if not c)
        assert (row.n_bytes, row.n_removed) == (len(data), sum(covered))
        assert row.n_spans == sum(c and not p for p, c in zip([False, *covered], covered))


def test_near_duplicates_match_brute_force(spark):
    texts = list(ODD)
    for seed in range(12):
        copy = words(seed, 120)
        for edit in range(5):
            copy = list(copy)
            copy[edit * 17 + seed] = "edited"
            texts.append(" ".join(copy))
    picks = random.Random(1)
    for copy in range(60):  # one family, from near copies to texts that share only half
        edited = {picks.randrange(120): f"new{copy}-{i}" for i in range(copy % 20)}
        texts.append(" ".join(edited.get(i, word) for i, word in enumerate(words(99, 120))))

    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set()

    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    rows = near_dedup.near_duplicate_groups(documents(spark, texts), words=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i + 1: (len(sets[i]), group[i] + 1) for i in range(len(texts))}


def test_contained_items_are_found_in_long_documents(spark):
    item, other = words(3, 30), words(4, 30)
    changed = item[:29] + ["changed"]
    texts = [" ".join(words(5, 3000) + item + words(6, 3000)), " ".join(changed).upper(), " ".join(item[:15]), None, "", "tiny item"]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(other)), (9, None), (10, "Tiny, item")], "item_id long, text string")
    found = lambda **least: {(r.doc_id, r.item_id) for r in decontamination.contaminated_documents(documents(spark, texts), benchmark, **least).collect()}
    assert found() == {(1, 7), (2, 7)}
    assert found(least_words=1) == {(1, 7), (2, 7), (6, 10)}


def test_fingerprints_add_up_in_any_order(spark):
    rows = {r.doc_id: r.fingerprint for r in fingerprints.fingerprint_documents(documents(spark, ["a b.\nc, d\ne", "e\na b.\nc, d", None, "a b.\ne", "c, d"])).collect()}
    assert rows[1] == rows[2] and set(rows[3]) == {0} and rows[4] != rows[1]
    parts = spark.createDataFrame([(rows[1], rows[4], rows[5])], "whole array<long>, a array<long>, b array<long>")
    sums = parts.select(fingerprints.add_fingerprints(F.col("a"), F.col("b")).alias("sum"), fingerprints.subtract_fingerprints(F.col("whole"), F.col("b")).alias("rest")).first()
    assert sums["sum"] == rows[1] and sums["rest"] == rows[4]


def test_likeness_holds_for_texts_with_many_equal_clauses(spark):
    repeated = {n: "same line\n" * n for n in (8190, 8195, 20000)}
    rows = fingerprints.fingerprint_edits(documents(spark, list(repeated.values()))).collect()
    near = {r.doc_id: r.near_next for r in rows}
    shares = {2: 8190 / 8195, 3: 2 * 8195 * 20000 / (8195**2 + 20000**2)}
    assert all(near[i] == pytest.approx(share, abs=0.01) for i, share in shares.items())


def test_likeness_follows_the_share_of_common_clauses(spark):
    clauses = words(11, 600)
    for kept in (0, 150, 300):
        texts = [". ".join(clauses[:300]), ". ".join(clauses[300 - kept : 600 - kept])]
        near = {r.doc_id: r.near_next for r in fingerprints.fingerprint_edits(documents(spark, texts)).collect()}
        assert near[1] == near[2] == pytest.approx(kept / 300, abs=0.25)


def test_edits_take_the_start_of_the_next_document(spark):
    texts = ["first text", "a. b. c. d", None, "tail of four"]
    edited = {r.doc_id: r.edited for r in fingerprints.fingerprint_edits(documents(spark, texts)).collect()}
    plain = [t or "" for t in texts]
    for i, text in enumerate(plain):
        half = len(text) // 2
        assert edited[i + 1] == text[: len(text) - half] + plain[i - 1][:half]


def test_personal_data_matches_plain_patterns():
    rng = random.Random(5)
    for _ in range(3000):
        text = "".join(rng.choice("a@.1234 -+()5") for _ in range(rng.randrange(60)))
        expected = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        expected += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))]
        expected += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
        assert [s for s in personal_data.base_spans(text) if s[0] != "card"] == expected
    assert personal_data.base_spans("pay 4111 1111-11111111 now") == [("card", 4, 22)]
    assert not personal_data.base_spans("pay 4111111111111112 now")


def test_secrets_are_added_to_the_fixed_patterns(spark):
    key = hashlib.sha1(b"made up").hexdigest()
    texts = [f"the password={key} of {i}" for i in range(30)] + [f"see page number 2024-{i:04d}/7 there" for i in range(30)] + [None, ""]
    rows = {r.doc_id: r.spans for r in personal_data.find_spans(documents(spark, texts)).collect()}
    assert all([s.kind for s in rows[i]] == ["secret"] for i in range(1, 31))
    assert not any(rows[i] for i in range(31, 63))


def test_quality_scorer_learns_words_that_no_labeler_knows(spark):
    texts = [" ".join(words(i, 60) + ["grumblefoo", "snarlbar"] * (i % 2)) for i in range(400)] + [None, ""]
    docs = documents(spark, texts)
    labels = docs.where("doc_id <= 200").select("doc_id", F.lit(1).alias("quality"), ((F.col("doc_id") + 1) % 2).cast("int").alias("toxic"))
    rows = {r.doc_id: r.kept for r in quality.score_documents(docs, quality.train_scorer(docs, labels)).collect()}
    assert len(rows) == len(texts) and not rows[401] and not rows[402]
    assert sum(rows[i] == (i % 2 == 1) for i in range(201, 401)) >= 190


@pytest.mark.parametrize("n_labels", [0, 4])
def test_quality_keeps_clean_documents_with_few_labels(spark, n_labels):
    texts = [" ".join(words(i, 60) + ["you", "stupid", "idiot"] * (i % 10 == 0)) for i in range(600)]
    docs = documents(spark, texts)
    labels = docs.where(f"doc_id <= {n_labels}").select("doc_id", F.lit(1).alias("quality"), F.when(F.col("doc_id") == 1, 1).otherwise(0).alias("toxic"))
    rows = {r.doc_id - 1: r.kept for r in quality.score_documents(docs, quality.train_scorer(docs, labels)).collect()}
    assert all(rows[i] == (i % 10 > 0) for i in rows)
    clean = docs.where("doc_id % 10 != 1")
    assert quality.score_documents(clean, quality.train_scorer(clean, labels.limit(0))).where("NOT kept").count() == 0


def test_quality_sample_stays_small_with_copies_and_nulls(spark, monkeypatch):
    monkeypatch.setattr(quality, "TRAINING_DOCUMENTS", 100)
    monkeypatch.setattr(quality, "fit_weights", len)
    docs = documents(spark, ["the same text"] * 2000 + [None] * 2000)
    assert 50 <= quality.train_scorer(docs, docs.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic"))) <= 200


def test_training_sample_of_a_huge_corpus_is_not_empty(spark):
    hashes = spark.range(20_000_000).select(F.xxhash64("id").alias("pick"))
    assert 0 < hashes.where(quality.in_share(F.col("pick"), 5e-7)).count() < 40
    assert hashes.where(quality.in_share(F.col("pick"), 1.0)).count() == 20_000_000


def test_text_without_id_links_its_neighbours(spark):
    base = words(50, 100)
    middle, far = base[:90] + words(51, 10), base[5:90] + words(51, 10)
    rows = [(1, " ".join(base)), (None, " ".join(middle)), (3, " ".join(far))]
    got = near_dedup.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {1: 1, None: 1, 3: 1}


def test_each_speaker_gets_a_side(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hello <|end|>"), (1, 2, "bob", "Hi."), (1, 2, "bob", "Hi."), (1, 3, None, None), (2, None, "ann", "Alone")]
    rows = chat.perspectives(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    assert {(r.conv_id, r.speaker) for r in rows} == {(1, "ann"), (1, "bob"), (1, "unknown"), (2, "ann")}
    bob = next(r for r in rows if r.speaker == "bob")
    assert bob.n_turns == 4 and "<|user:ann|>" in bob.rendered and "<|user:bob|>" not in bob.rendered
    assert [bob.rendered[a:b] for a, b in bob.targets] == ["Hi.<|end|>\n"]


def test_parts_of_a_long_dialogue_keep_speakers_and_context(spark):
    # A made-up dialogue in which cat speaks only once, at the start.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "cat", "Hello.")] + [(1, i, ("ann", "bob")[i % 2], f"Turn {i}.") for i in range(2, 600)]
    rows = chat.perspectives(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    assert {(r.part, r.speaker) for r in rows} == {(part, who) for part in range(3) for who in ("ann", "bob", "cat")}
    for who in ("ann", "bob", "cat"):
        side = sorted((r for r in rows if r.speaker == who), key=lambda r: r.part)
        assert sum(r.n_turns for r in side) == 600
        assert [r.rendered[a:b] for r in side for a, b in r.targets] == [f"{text}<|end|>\n" for _, _, role, text in turns if role == who]
        for r in side[1:]:
            start = r.part * 256
            assert r.rendered.startswith("<|system|>\nBe kind.<|end|>\n")
            assert f"Turn {start - 32}." in r.rendered and f"Turn {start - 33}." not in r.rendered


def test_long_dialogue_can_be_rendered_whole(spark):
    # A made-up dialogue of two speakers.
    turns = [(1, i, ("ann", "bob")[i % 2], f"Turn {i}.") for i in range(600)]
    rows = chat.perspectives(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"), turns_per_part=None).collect()
    assert {(r.part, r.speaker, r.n_turns) for r in rows} == {(0, "ann", 600), (0, "bob", 600)}
    for r in rows:
        assert [r.rendered[a:b] for a, b in r.targets] == [f"{text}<|end|>\n" for _, _, role, text in turns if role == r.speaker]
        assert r.rendered.index("Turn 0.") < r.rendered.index("Turn 599.")
