"""Benchmark items that appear inside training documents.

An item is contained in a document when the document holds at least 80 percent of
the item's word shingles. The search compares min-hashes of the short item with
whole documents of any length: items are sorted into size classes, and each item
keeps so many of its smallest shingle hashes that a document with enough of its
shingles must hold at least one of them. Documents that hold one are compared
with the item's full shingle set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
CONTAINMENT_PERCENT = 80
# Up to this many sketch rows of two longs (about 32 MB in memory) are broadcast; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def word_hashes(text: str) -> Column:
    """Hashes of the words of a text: runs of letters and digits, in lower case."""
    words = F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def shingles(hashes: str, words: int) -> Column:
    """Hashes of all runs of ``words`` words; none where the text is shorter."""
    run = lambda i: F.xxhash64(*(F.get(F.col(hashes), i + k) for k in range(words)))
    count = F.greatest(F.size(hashes) - (words - 1), F.lit(0))
    return F.slice(F.transform(hashes, lambda _, i: run(i)), F.lit(1), count)


def item_shingles(benchmark: DataFrame, least_words: int) -> DataFrame:
    """``item_id``, ``words`` per shingle and distinct ``shingles`` of each item of ``least_words`` words or more.

    An item of fewer than five words is one shingle of that length.
    """
    hashed = benchmark.select("item_id", word_hashes("text").alias("hashes")).where(F.size("hashes") >= max(1, least_words))
    sized = hashed.withColumn("words", F.least(F.size("hashes"), F.lit(SHINGLE_WORDS)))
    per_length = [shingles("hashes", n) for n in range(1, SHINGLE_WORDS + 1)]
    chosen = F.coalesce(*(F.when(F.col("words") == n + 1, column) for n, column in enumerate(per_length)))
    return sized.select("item_id", "words", F.array_distinct(chosen).alias("shingles")).distinct()


def item_sketches(items: DataFrame) -> DataFrame:
    """``words``, ``shingle``: of each item as many smallest hashes as misses are allowed, and one more.

    Items of one size class keep the same number, set by the largest size in it.
    """
    size = F.size("shingles")
    size_class = F.pow(F.lit(2), F.ceil(F.log2(size))).cast("int")
    kept = F.floor(size_class * (100 - CONTAINMENT_PERCENT) / 100).cast("int") + 1
    return items.select("words", F.explode(F.slice(F.array_sort("shingles"), F.lit(1), kept)).alias("shingle"), "item_id")


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, least_words: int = SHINGLE_WORDS) -> DataFrame:
    """Documents that contain items of ``benchmark``: one row per pair.

    Items of fewer than ``least_words`` words are left out: a word or two occur in
    many documents that have nothing to do with the benchmark.

    Returns ``doc_id``, ``item_id``, ``n_shared`` and ``containment`` (shared part
    of the item's distinct shingles). Case and punctuation don't count. Texts and
    items that are NULL or without words contain nothing. Repeated rows give one
    pair; rows that share an id but not the text are searched separately, and
    their best match counts. Other columns are ignored.
    """
    items = item_shingles(benchmark, least_words)
    sketches = item_sketches(items)
    lengths = sorted(row.words for row in items.select("words").distinct().collect())
    if sketches.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        sketches = F.broadcast(sketches)

    keyed = docs.select("doc_id", "text").where("text IS NOT NULL").withColumn("text_hash", F.xxhash64("text"))
    hashed = keyed.select("doc_id", "text_hash", word_hashes("text").alias("hashes"))
    by_length = [F.struct(F.lit(n).alias("words"), shingles("hashes", n).alias("runs")) for n in lengths]
    empty = F.struct(F.lit(0).alias("words"), F.array().cast("array<long>").alias("runs"))
    probes = hashed.select("doc_id", "text_hash", F.inline(F.array(*by_length, empty)))
    probes = probes.select("doc_id", "text_hash", "words", F.explode("runs").alias("shingle"))
    found = probes.join(sketches, ["words", "shingle"]).select(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash"), "item_id").distinct()

    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash"))
    checked = keyed.join(found, same).select("doc_id", "item_id", word_hashes("text").alias("hashes")).join(items, "item_id")
    held = F.coalesce(*(F.when(F.col("words") == n, shingles("hashes", n)) for n in range(1, SHINGLE_WORDS + 1)))
    shared = checked.select("doc_id", "item_id", F.size("shingles").alias("n"), F.size(F.array_intersect("shingles", held)).alias("n_shared"))
    return (
        shared.where(100 * F.col("n_shared") >= CONTAINMENT_PERCENT * F.col("n"))
        .groupBy("doc_id", "item_id")
        .agg(F.max("n_shared").cast("long").alias("n_shared"), F.max(F.col("n_shared") / F.col("n")).alias("containment"))
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return contaminated_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
