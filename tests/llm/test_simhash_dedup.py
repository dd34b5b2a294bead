"""SimHash grouping against a plain comparison of all pairs. All texts are made up for the tests."""

import random
import re

import numpy as np
import xxhash

from h2olake.llm import simhash_dedup
from tests.llm.test_text_operators import ODD, documents, words


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    runs = [" ".join(tokens[i : i + 3]) for i in range(len(tokens) - 2)] or ([" ".join(tokens)] if tokens else [])
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius=3):
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= radius and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_groups_match_all_pairs(spark):
    base = words(3, 300)
    edited = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(0, 300, 7)]
    texts = [*ODD, " ".join(base), *edited, " ".join(base).upper(), *(" ".join(words(i, 40)) for i in range(9, 30)), "A b C", "two words"]
    rows = simhash_dedup.simhash_groups(documents(spark, texts)).collect()
    prints = [plain_fingerprint(t) for t in texts]
    assert {r.doc_id: r.fingerprint for r in rows} == {i: f"{p:016x}" for i, p in enumerate(prints, 1)}
    assert {r.doc_id: r.component_id - 1 for r in rows} == dict(enumerate(plain_groups(prints), 1))


def test_long_text_is_hashed_whole(spark):
    text = " ".join(words(5, 60000)) + "\n" + "z" * 300000 + " the End"
    assert simhash_dedup.fingerprint(text) & (2**64 - 1) == plain_fingerprint(text)


def flipped(rng, value, n):
    for bit in rng.sample(range(64), n):
        value ^= 1 << bit
    return value


def test_split_cells_lose_no_link(spark):
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    prints = sorted({flipped(rng, centre, rng.randrange(9)) for _ in range(400)} | {rng.getrandbits(64) for _ in range(200)} | {0, 7, 2**64 - 1})
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    links = simhash_dedup.near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), chunk_rows=40).collect()
    place = {p: i for i, p in enumerate(signed)}
    assert all((prints[place[r.a]] ^ prints[place[r.b]]).bit_count() <= 3 for r in links)
    group = list(range(len(prints)))
    for r in links:
        low, high = sorted((group[place[r.a]], group[place[r.b]]))
        group = [low if g == high else g for g in group]
    assert group == plain_groups(prints)


def test_empty_tables_null_ids_and_repeats(spark):
    assert simhash_dedup.simhash_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    rows = [(None, "one two three"), (4, "one two three"), (4, "one two three"), (None, "lone text of its own here"), (2, None), (1, " ")]
    got = simhash_dedup.simhash_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 4), (1, 1), (2, 1), (4, 4), (4, 4)]
