"""Quality classifier trained on weak labels.

Heuristic labelers look for capitals, symbols, repeated words and insults, and
annotators have judged some documents. Expectation-maximisation over the votes
of all documents estimates how often each labeler objects to good and to bad
documents, and so how likely each document is bad. A linear scorer over hashed
words and word starts learns from these labels, and so also finds bad texts that
no labeler knows.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from h2olake.llm.arrow import map_texts
from h2olake.llm.hashing import word_hashes

# The scorer is trained on about this many documents, picked by a hash of id and text, so that copies are picked one by one.
TRAINING_DOCUMENTS = 10_000
HASH_BITS = 18
START_BYTES = 5
EPOCHS = 4
STEP = 2.0
LEAST_DOCUMENTS = 20
BAD_ABOVE = 0.5

INSULTS = [
    "clown", "coward", "creep", "disgusting", "dumb", "filth", "freak", "garbage", "idiot", "imbecile", "jerk",
    "loser", "lunatic", "moron", "pathetic", "scum", "stupid", "trash", "ugly", "vermin", "worthless",
]
INSULT_HASHES = word_hashes(" ".join(INSULTS).encode())

ABSTAIN, GOOD, BAD = 0, 1, 2
HEURISTICS = ("capitals", "symbols", "repeats", "insults")

CODES = np.arange(256)
UPPER = (CODES >= 65) & (CODES <= 90)
LETTERS = UPPER | ((CODES >= 97) & (CODES <= 122))
MARKS = (CODES > 32) & (CODES < 127) & ~LETTERS & ~((CODES >= 48) & (CODES <= 57))
#: Lower-cases A-Z and turns punctuation into spaces.
PLAIN = bytes(32 if MARKS[c] else c + 32 if UPPER[c] else c for c in range(256))


def look(text: str | None) -> tuple[int, bytes, np.ndarray, np.ndarray]:
    """Objections of the heuristic labelers, one bit each, with what they were drawn from."""
    raw = (text or "").encode()
    plain = raw.translate(PLAIN)
    words = word_hashes(plain)
    seen = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    objections = (
        seen[UPPER].sum() > 0.4 * seen[LETTERS].sum(),
        seen[MARKS].sum() > 0.07 * len(raw),
        (words[1:] == words[:-1]).sum() > 0.3 * len(words),
        np.isin(INSULT_HASHES, words).any(),
    )
    return sum(1 << i for i, objects in enumerate(objections) if objects), plain, words, seen


def describe(text: str | None) -> tuple[int, np.ndarray]:
    """Objections and hashed terms of a text: words, word starts, objections and frequent punctuation."""
    objections, plain, words, seen = look(text)
    signs = [i for i in range(len(HEURISTICS)) if objections >> i & 1]
    marks = np.flatnonzero(MARKS & (100 * seen > len(plain))) + 256
    hashed = np.concatenate((words, ~word_hashes(plain, START_BYTES))) >> np.uint64(64 - HASH_BITS)
    return objections, np.unique(np.concatenate((signs, marks, hashed.astype(np.int64)))).astype(np.int32)


def bad_probabilities(counts: dict[tuple[int, int], int], rounds: int = 30) -> dict[tuple[int, int], float]:
    """Probability that a document is bad, by (objections, annotation).

    Labelers err independently given the truth. Each heuristic has its own chance
    to object to good and to bad documents. Annotations are trusted throughout
    and so anchor these estimates.
    """
    keys = list(product(range(1 << len(HEURISTICS)), (ABSTAIN, GOOD, BAD)))
    weight = np.array([counts.get(k, 0) for k in keys], float)
    objections, judged = np.array(keys).T
    bad = np.where(objections > 0, 0.8, 0.05)
    for _ in range(rounds):
        bad = np.select([judged == BAD, judged == GOOD], [0.99, 0.01], bad)
        odds = ((weight * bad).sum() + 1.0) / ((weight * (1 - bad)).sum() + 1.0)
        for i in range(len(HEURISTICS)):
            objects = objections >> i & 1 == 1
            rates = [((weight * belief)[objects].sum() + 0.5) / ((weight * belief).sum() + 1.0) for belief in (bad, 1 - bad)]
            odds = odds * np.where(objects, rates[0] / rates[1], (1 - rates[0]) / (1 - rates[1]))
        bad = np.where(judged == ABSTAIN, odds / (1 + odds), bad)
    return dict(zip(keys, bad.tolist()))


def fit_weights(examples: list[tuple[np.ndarray, float]]) -> np.ndarray:
    """Logistic weights of hashed terms, the bias last, by adaptive gradient steps over (terms, probability) examples.

    Terms of fewer than ``LEAST_DOCUMENTS`` examples keep a weight of zero.
    """
    weights, squares = np.zeros((1 << HASH_BITS) + 1), np.full((1 << HASH_BITS) + 1, 1e-2)
    if not examples:
        return weights
    common = np.bincount(np.concatenate([terms for terms, _ in examples]), minlength=1 << HASH_BITS) >= LEAST_DOCUMENTS
    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in order.permutation(len(examples)):
            terms, target = examples[i]
            where = np.append(terms[common[terms]], -1)
            scale = 1 / np.sqrt(len(terms) + 1)
            slope = (1 / (1 + np.exp(-np.clip(scale * weights[where].sum(), -30, 30))) - target) * scale
            squares[where] += slope * slope
            weights[where] -= STEP * slope / np.sqrt(squares[where])
    return weights


def in_share(pick: Column, share: float) -> Column:
    """Whether a 64-bit hash lies in the lowest ``share`` of its range, however small that is."""
    return pick <= F.lit(min(2**63 - 1, int(share * 2**64) - 2**63))


def train_scorer(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights of the scorer, trained on weak labels of ``docs``.

    ``labels`` has ``doc_id``, ``quality`` (0 is bad) and ``toxic`` (1 is bad);
    it may be empty, and NULL says nothing. Where an id has several labels, one
    bad label decides. The votes of all documents are counted by pattern.
    Documents on which every labeler is silent count as what such documents mostly
    are by these votes, so the sample has good and bad ones as the corpus does.
    """
    verdict = F.when((F.col("quality") == 0) | (F.col("toxic") == 1), BAD).when(F.col("quality").isNotNull(), GOOD)
    judged = labels.select("doc_id", verdict.alias("verdict")).groupBy("doc_id").agg(F.max("verdict").alias("verdict"))
    texts = docs.where("text IS NOT NULL").select("doc_id", F.xxhash64("doc_id", "text").alias("pick"), "text")

    def votes(values: list) -> dict:
        return {"objections": pa.array([look(v)[0] for v in values], pa.int32())}

    seen = map_texts(texts, votes, "doc_id long, pick long, objections int", ("doc_id", "pick"))
    seen = seen.join(judged, "doc_id", "left").withColumn("verdict", F.coalesce("verdict", F.lit(ABSTAIN)))
    counts = {(row.objections, row.verdict): row.n for row in seen.groupBy("objections", "verdict").agg(F.count("*").alias("n")).collect()}
    chances = bad_probabilities(counts)

    share = min(1.0, TRAINING_DOCUMENTS / max(1, sum(counts.values())))

    def terms(values: list) -> dict:
        found = [describe(v) for v in values]
        return {
            "objections": pa.array([f[0] for f in found], pa.int32()),
            "terms": pa.array([f[1].tobytes() for f in found], pa.binary()),
        }

    picked = texts.where(in_share(F.col("pick"), share))
    sample = map_texts(picked.select("doc_id", "text"), terms, "doc_id long, objections int, terms binary", ("doc_id",))
    sample = sample.join(judged, "doc_id", "left").withColumn("verdict", F.coalesce("verdict", F.lit(ABSTAIN)))
    rows = sample.select("terms", "objections", "verdict").orderBy(F.xxhash64("terms")).collect()
    return fit_weights([(np.frombuffer(row.terms, np.int32), chances[row.objections, row.verdict]) for row in rows])


def score_documents(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``bad_score`` (0 to 1) and ``kept`` to all rows and columns of ``docs``.

    A text that is NULL or has no words scores 1 and is not kept. A scorer that had
    nothing to learn from keeps all others. Columns that
    already have one of these two names are replaced.
    """
    weights = weights.astype(np.float32)

    def scores(values: list) -> dict:
        found = []
        for value in values:
            terms = describe(value)[1]
            total = float(weights[terms].sum() + weights[-1]) / np.sqrt(len(terms) + 1)
            found.append(1 / (1 + np.exp(-np.clip(total, -30, 30))) if (value or "").strip() else 1.0)
        return {"bad_score": pa.array(found, pa.float64()), "kept": pa.array([f <= BAD_ABOVE for f in found], pa.bool_())}

    carried = docs.drop("bad_score", "kept")
    schema = T.StructType([*carried.schema.fields, T.StructField("bad_score", T.DoubleType()), T.StructField("kept", T.BooleanType())])
    return map_texts(carried.select("*", F.col("text").alias("scored_text")), scores, schema, tuple(carried.columns))


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document and decide whether it is good enough to train on."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    weights = train_scorer(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_documents(docs, weights).select("doc_id", "bad_score", "kept")
