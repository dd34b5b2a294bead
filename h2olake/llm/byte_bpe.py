"""Byte-level BPE encoding and decoding of whole documents.

A long text is cut into overlapping chunks that are pre-tokenised on their own.
Where the pre-token boundaries of two neighbouring chunks meet inside their
overlap, both read the text alike from there on, so the text can be cut there
without changing a token. The pieces between the cuts are then encoded.
Decoding concatenates the bytes of the ids.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from h2olake.llm.arrow import map_texts

# Split pattern that belongs to the published rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256


def read_ranks(path: str) -> bytes:
    """The rank file's bytes; read once on the driver and sent to the tasks."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=4)
def build_encoding(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    """A tokenizer without special tokens from the text of a rank file."""
    merges = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=merges, special_tokens={})


def stable_cuts(text: str, splitter: regex.Pattern, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> list[int]:
    """Positions where ``text`` can be cut without changing its pre-tokens.

    ``splitter`` must not look behind, and at most one character ahead. A cut
    follows a visible character, so white-space runs are never divided.
    """

    def boundaries(start: int, end: int) -> list[int]:
        return [start + m.start() for m in splitter.finditer(text[start:end])]

    cuts, known = [0], 0
    while known + chunk + overlap < len(text):
        middle, width = known + chunk, overlap
        while True:
            end = min(middle + width, len(text))
            ahead = set(boundaries(middle, end))
            met = next((p for p in boundaries(known, end) if p > middle and p in ahead and not text[p - 1].isspace()), None)
            if met is not None or end == len(text):
                break
            width *= 4
        if met is None:
            break
        cuts.append(met)
        known = met
    return cuts


def encode_text(text: str | None, encoding: tiktoken.Encoding, splitter: regex.Pattern) -> bytes:
    """Token ids of one text as little-endian unsigned 32-bit integers."""
    text = text or ""
    cuts = [*stable_cuts(text, splitter), len(text)]
    return b"".join(np.asarray(encoding.encode_ordinary(text[a:b]), dtype="<u4").tobytes() for a, b in zip(cuts, cuts[1:]))


def encode_documents(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode ``docs.text``: ``doc_id``, ``n_tokens``, ``ids``.

    ``ids`` packs the token ids as little-endian unsigned 32-bit integers. A
    NULL text counts as empty and gives no ids. Every input row gives one row,
    also where ids repeat; other columns are ignored.
    """
    ranks = read_ranks(ranks_path)

    def rows(texts: list) -> dict:
        encoding, splitter = build_encoding(ranks, pattern), regex.compile(pattern)
        return {"ids": pa.array([encode_text(t, encoding, splitter) for t in texts], pa.binary())}

    encoded = map_texts(docs.select("doc_id", "text"), rows, "doc_id long, ids binary", ("doc_id",))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


def decode_documents(encoded: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``decoded``, the UTF-8 bytes that the packed ``ids`` stand for, to the columns of ``encode_documents``."""
    ranks = read_ranks(ranks_path)

    def rows(packed: list) -> dict:
        encoding = build_encoding(ranks, pattern)
        texts = [encoding.decode_bytes(np.frombuffer(p or b"", "<u4").tolist()) for p in packed]
        return {"ids": pa.array(packed, pa.binary()), "decoded": pa.array(texts, pa.binary())}

    return map_texts(
        encoded.select("doc_id", "n_tokens", "ids"), rows, "doc_id long, n_tokens long, ids binary, decoded binary", ("doc_id", "n_tokens")
    )


def encoding_digests(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; return its token count and digests of ids and decoded bytes."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return decode_documents(encode_documents(docs, path), path).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
