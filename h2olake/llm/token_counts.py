"""Token counts of whole documents under a SentencePiece BPE model.

Long texts are read in overlapping chunks. Each chunk gives the offsets of its
word ends with the tokens up to there. Two chunks are joined at a word end that
both know; a word end is a certain token boundary because no piece of the model
continues past one. Without a shared word end the overlap is widened.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from h2olake.llm.arrow import map_texts

MODEL_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256

SPACE = "▁"  # how the model writes a space
WORD_END = re.compile(f"(?<=[^ {SPACE}]) ")


class TokenCounter:
    """Counts the tokens of whole texts under one model."""

    def __init__(self, model: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in pieces):
            raise ValueError("a piece of this model continues past a word end")
        if self.model.encode("a  b ", out_type=str) != [SPACE + "a", SPACE, SPACE + "b", SPACE]:
            raise ValueError("this model changes white space before encoding")

    def word_ends(self, text: str, start: int, end: int) -> tuple[dict[int, int], int]:
        """Tokens of ``text[start:end]`` up to each word end, by the word end's offset, and in all."""
        words = WORD_END.split(text[start:end])
        at, total, ends = start, 0, {}
        for word, ids in zip(words, self.model.encode(words, num_threads=1)):
            at, total = at + len(word), total + (len(ids) or 1)  # no word: a lone space at the end
            ends[at] = total
            at += 1
        ends.pop(at - 1)  # the chunk may stop inside its last word
        return ends, total

    def count_long(self, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
        """Tokens of one text, read in overlapping chunks."""
        total, start, width = 0, 0, overlap
        while start + chunk + width < len(text):
            middle = start + chunk
            left, _ = self.word_ends(text, start, middle + width)
            right, _ = self.word_ends(text, middle, middle + width)
            met = next((p for p in right if p in left), None)
            if met is None:
                width *= 4
                continue
            total, start, width = total + left[met], met + 1, overlap  # the next word brings its own space
        return total + (self.word_ends(text, start, len(text))[1] if text else 0)

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; short ones are encoded in one call."""
        short = [t if t and len(t) <= CHUNK_CHARS else "" for t in texts]
        counts = map(len, self.model.encode(short, num_threads=1))
        return [n if s or not t else self.count_long(t) for t, s, n in zip(texts, short, counts)]


@lru_cache(maxsize=2)
def token_counter(model: bytes) -> TokenCounter:
    return TokenCounter(model)


def count_tokens(docs: DataFrame, model_path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Count the tokens of ``docs.text``: ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit``.

    A NULL text counts as empty. Every input row gives one row, also where ids
    repeat; other columns are ignored. No begin, end or other special tokens
    are added.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def rows(texts: list) -> dict:
        return {"n_tokens": pa.array(token_counter(model).count(texts), pa.int64())}

    sized = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    counted = map_texts(sized, rows, "doc_id long, n_bytes long, n_tokens long", ("doc_id", "n_bytes"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_count_report(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Size and token count of every document, and whether it exceeds the context length."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), path)
