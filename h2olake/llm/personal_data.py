"""Personal data and secrets in whole documents.

Emails, IP addresses, card numbers and phone numbers follow fixed patterns and
are always reported. Other tokens that hold digits are candidates for secrets.
Three labelers vote on each candidate: one knows the shapes of keys, one a word
list, one looks at the characters around. Expectation-maximisation over the
counted votes of all documents estimates how far each labeler can be trusted;
the resulting labels train the classifier that decides on every candidate.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from h2olake.llm.arrow import map_texts

BASE_KINDS = ("email", "ip", "card", "phone")
SECRET = "secret"

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")

# Tokens that may be secrets: long enough and with a digit.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])[A-Za-z0-9_/+-]{8,}+")
KEY_SHAPE = re.compile(r"[0-9a-f]{16,}|[A-Z0-9]{16,}|(sk|pk|ghp|gho|xox[a-z]|AKIA)[-_]?[A-Za-z0-9_-]{12,}|(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9_/+-]{20,}")
NUMBER_SHAPE = re.compile(r"[0-9/+-]+|[A-Za-z]+-?[0-9]{1,4}")
# Words that announce a secret, and words that announce a harmless number.
SECRET_WORDS = re.compile(r"(?i)(api|access|auth|bearer|credential|key|login|passphrase|passwd|password|pin|private|pwd|secret|token)[\w ]{0,12}[^\w]{0,4}$")
PLAIN_WORDS = re.compile(r"(?i)(article|chapter|figure|isbn|issue|law|model|no|number|page|part|section|serial|table|version|year)[^\w]{0,4}$")
CONTEXT_CHARS = 32
# Characters next to an amount or a reference, not to a secret.
AMOUNT_SIGNS = ("#", "$", "€", "£", "%", "°", ".", ")", "(")

N_LABELERS = 3
N_FEATURES = 6
Span = tuple[str, int, int]


def emails(text: str) -> Iterator[Span]:
    """Leftmost addresses, found from their ``@`` so that long words cost no more than short ones."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield "email", start, done
        at = text.find("@", max(done, at + 1))


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def base_spans(text: str) -> list[Span]:
    """Emails, IP addresses, card and phone numbers, in this order and by position."""
    found = list(emails(text))
    if not DIGIT.search(text):
        return found
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return found


def candidates(text: str, taken: list[Span]) -> Iterator[tuple[int, int, int, int]]:
    """Start, end, votes and features of every token that may be a secret.

    Votes hold one base-3 digit per labeler: 0 abstains, 1 says no, 2 says yes.
    Features hold one bit each.
    """
    if not DIGIT.search(text):
        return
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        if any(start < b and a < end for _, a, b in taken):
            continue
        token, before = m[0], text[max(0, start - CONTEXT_CHARS) : start]
        assigned = before.rstrip(" \"'")[-1:] in ("=", ":")
        shape = 2 if KEY_SHAPE.fullmatch(token) else 1 if NUMBER_SHAPE.fullmatch(token) else 0
        words = 2 if SECRET_WORDS.search(before) else 1 if PLAIN_WORDS.search(before) else 0
        around = 2 if assigned else 1 if before[-1:] in AMOUNT_SIGNS or text[end : end + 1] in AMOUNT_SIGNS else 0
        digits = sum(c.isdigit() for c in token)
        bits = (len(token) >= 16, len(token) >= 28, assigned, words == 2, 0 < digits < len(token), token.isdigit())
        yield start, end, shape + 3 * words + 9 * around, sum(1 << i for i, bit in enumerate(bits) if bit)


def posterior_labels(counts: dict[int, float], rounds: int = 50) -> dict[int, float]:
    """Probability of a secret for each vote pattern, by expectation-maximisation.

    Each labeler has one accuracy and errs independently; abstaining says nothing. The
    start trusts the majority; both classes are as likely beforehand, so that
    rare harmless tokens are not swallowed. A token that no labeler speaks for is
    no secret.
    """
    patterns = np.array(list(product(range(3), repeat=N_LABELERS)))[:, ::-1]
    silent = (patterns == 0).all(1)
    weight = np.array([counts.get(i, 0.0) for i in range(len(patterns))]) * ~silent
    score = ((patterns == 2).sum(1) - (patterns == 1).sum(1)) / np.maximum((patterns > 0).sum(1), 1)
    yes = 0.5 + 0.4 * score
    for _ in range(rounds):
        odds = np.ones(len(patterns))
        for votes in patterns.T:
            right = (weight * np.select([votes == 1, votes == 2], [1 - yes, yes], 0.0)).sum() + 4.0
            accuracy = min(right / ((weight * (votes > 0)).sum() + 5.0), 0.99)
            odds *= np.select([votes == 1, votes == 2], [(1 - accuracy) / accuracy, accuracy / (1 - accuracy)], 1.0)
        yes = odds / (1 + odds)
    return dict(enumerate(np.where(silent, 0.0, yes).tolist()))


def train_classifier(rows: list[tuple[int, int, int]], steps: int = 500) -> np.ndarray:
    """Logistic weights over span features from (votes, features, count) rows; the last one is the bias."""
    if not rows:
        return np.zeros(N_FEATURES + 1)
    votes, features, n = (np.array(column) for column in zip(*rows))
    by_votes: dict[int, float] = {}
    for v, count in zip(votes.tolist(), n.tolist()):
        by_votes[v] = by_votes.get(v, 0.0) + count
    labels = posterior_labels(by_votes)
    target = np.array([labels[v] for v in votes.tolist()])
    x = np.column_stack([(features >> i) & 1 for i in range(N_FEATURES)] + [np.ones(len(n))]).astype(float)
    share = np.sqrt(n) / np.sqrt(n).sum()  # a frequent form of token must not outweigh all others
    weights = np.zeros(N_FEATURES + 1)
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-x @ weights))
        weights += 4.0 * (x.T @ (share * (target - guess)) - 1e-4 * weights)
    return weights


def find_spans(docs: DataFrame) -> DataFrame:
    """Personal data in ``docs.text``: ``doc_id`` and ``spans``, an array of (kind, start, end).

    Positions count code points, the end is exclusive. Spans are ordered by
    kind (email, ip, card, phone, secret), then by start. A NULL or empty text
    has none. Every input row gives one row; other columns are ignored. The
    classifier is trained on the votes over all of ``docs``, counted by pattern,
    so what reaches the driver is bounded by the number of patterns.
    """
    texts = docs.select("doc_id", "text")

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[tuple[int, int], int] = {}
            for text in batch.column(0).to_pylist():
                for _, _, vote, bits in candidates(text, base_spans(text)):
                    seen[vote, bits] = seen.get((vote, bits), 0) + 1
            keys = list(seen)
            yield pa.RecordBatch.from_pydict(
                {
                    "votes": pa.array([k[0] for k in keys], pa.int32()),
                    "features": pa.array([k[1] for k in keys], pa.int32()),
                    "n": pa.array(list(seen.values()), pa.int64()),
                }
            )

    with_digits = texts.where(F.col("text").rlike("[0-9]")).select("text")
    counted = with_digits.mapInArrow(votes, "votes int, features int, n long").groupBy("votes", "features").agg(F.sum("n").alias("n"))
    weights = train_classifier(sorted(tuple(row) for row in counted.collect()))

    def spans(text: str | None) -> list[dict]:
        found = base_spans(text or "")
        for start, end, _, bits in candidates(text or "", found[:]):
            if weights[-1] + sum(weights[i] for i in range(N_FEATURES) if bits >> i & 1) > 0:
                found.append((SECRET, start, end))
        return [{"kind": kind, "start": start, "end": end} for kind, start, end in found]

    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    return map_texts(
        texts,
        lambda values: {"spans": pa.array([spans(t) for t in values], kind)},
        "doc_id long, spans array<struct<kind:string,start:long,end:long>>",
        ("doc_id",),
    )


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the personal data of every document by kind, with its positions."""
    found = find_spans(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    is_base = lambda s: s["kind"] != SECRET
    written = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    of_kind = lambda kind: F.filter("spans", lambda s: s["kind"] == kind)
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(F.array_join(F.transform(F.filter("spans", is_base), written), ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join(F.transform("spans", written), ",").alias("spans"),
    )
