"""Document fingerprints that add up: a multiset hash of paragraphs.

A fingerprint is a vector of counters, packed two to a long. Every paragraph is
hashed to such a vector, and a document's fingerprint is their sum, each counter
modulo 2 ** 30, which is more than the clauses that one string can hold. Order doesn't matter, equal paragraph multisets have
equal fingerprints, and a paragraph is inserted or deleted by adding or
subtracting its vector.

The first counters of a paragraph's vector are random and tell texts apart. The
others count its clauses with a random sign. For those, the sum for two texts
stays close as far as they share clauses, which gives a likeness from the
fingerprints alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from h2olake.session import ensure_checkpoint_dir

# Two counters of 30 bits, each with one spare bit above it, in the lower 62 bits of a long.
COUNTERS = 2
WIDTH = 31
MODULUS = 1 << (WIDTH - 1)
VALUES = sum((MODULUS - 1) << (WIDTH * i) for i in range(COUNTERS))
ONES = sum(1 << (WIDTH * i) for i in range(COUNTERS))
SPARE = ONES << (WIDTH - 1)

IDENTITY_LONGS = 12
LIKENESS_HASHES = 2
PARAGRAPH_END = "\n"
CLAUSE_END = "[.,;:!?|\n]"


def add_fingerprints(a: Column, b: Column) -> Column:
    """Fingerprint of two texts' paragraphs together."""
    return F.zip_with(a, b, lambda x, y: (x + y).bitwiseAND(F.lit(VALUES)))


def subtract_fingerprints(a: Column, b: Column) -> Column:
    """Fingerprint of what is left of ``a`` without the paragraphs of ``b``."""
    return F.zip_with(a, b, lambda x, y: (x.bitwiseOR(F.lit(SPARE)) - y).bitwiseAND(F.lit(VALUES)))


def summed(hashes: Column, pick) -> Column:
    """Sum of ``pick(hash)`` over an array of hashes, counter by counter."""
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda total, h: (total + pick(h)).bitwiseAND(F.lit(VALUES)))


def rehashed(hashes: str, seed: int) -> Column:
    """Other hashes of the same items."""
    return F.transform(hashes, lambda h: F.xxhash64(h, F.lit(seed)))


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the fingerprint of the string column ``text`` as an array of longs; NULL counts as empty."""
    paragraphs, clauses = f"{name}_paragraphs", f"{name}_clauses"
    words = lambda end: F.filter(F.split(F.coalesce(F.col(text), F.lit("")), end), lambda part: F.trim(part) != "")
    hashed = df.withColumns(
        {
            paragraphs: F.transform(words(PARAGRAPH_END), lambda part: F.xxhash64(part)),
            clauses: F.transform(words(CLAUSE_END), lambda part: F.xxhash64(F.trim(part))),
        }
    )
    identity = [
        summed(F.col(paragraphs), lambda h, i=i: F.xxhash64(h, F.lit(i)).bitwiseAND(F.lit(VALUES))) for i in range(IDENTITY_LONGS)
    ]
    likeness = []
    for i in range(LIKENESS_HASHES):
        hashed = hashed.withColumn(f"{clauses}_{i}", rehashed(clauses, i))
        likeness += [
            summed(F.col(f"{clauses}_{i}"), lambda h, s=shift: F.shiftright(h, s).bitwiseAND(F.lit(ONES))) for shift in range(WIDTH)
        ]
    count = F.size(clauses).cast("long") % MODULUS
    spare = [paragraphs, clauses, *(f"{clauses}_{i}" for i in range(LIKENESS_HASHES))]
    return hashed.withColumn(name, F.array(*identity, count, *likeness)).drop(*spare)


def signed_counts(fingerprint: Column) -> Column:
    """Clauses with a plus sign less those with a minus sign, for each likeness counter."""
    count = fingerprint[IDENTITY_LONGS]
    longs = F.slice(fingerprint, IDENTITY_LONGS + 2, LIKENESS_HASHES * WIDTH)

    def centred(packed: Column, i: int) -> Column:
        value = F.shiftright(packed, WIDTH * i).bitwiseAND(F.lit(MODULUS - 1))
        return F.pmod(2 * value - count + MODULUS // 2, F.lit(MODULUS)) - MODULUS // 2

    return F.flatten(F.transform(longs, lambda packed: F.array(*(centred(packed, i) for i in range(COUNTERS)))))


def likeness(a: Column, b: Column, a_counts: Column, b_counts: Column) -> Column:
    """Estimated share of common clauses, 0 to 1, from two fingerprints and their signed counts."""
    total = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: (p * q).cast("double")), F.lit(0.0), lambda s, v: s + v)
    size = total(a_counts, a_counts) + total(b_counts, b_counts)
    estimate = F.when(size > 0, 2 * total(a_counts, b_counts) / size).otherwise(0.0)
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), estimate)))


def next_documents(keys: DataFrame) -> DataFrame:
    """For each distinct (doc_id, text_hash), the one that follows in descending order; the first follows the last.

    Rows are dealt out by range. Only the first row of each range meets the
    others' in one task. A NULL id comes last.
    """
    ensure_checkpoint_dir(keys.sparkSession)
    order = [F.col("doc_id").desc_nulls_last(), F.col("text_hash")]
    ranged = keys.distinct().repartitionByRange(*order).withColumn("part", F.spark_partition_id()).checkpoint()
    key = F.struct("doc_id", "text_hash")
    inside = Window.partitionBy("part").orderBy(*order)
    ranked = ranged.select("*", F.lead(key).over(inside).alias("next"), F.row_number().over(inside).alias("rank"))
    firsts = ranked.where("rank = 1").select("part", key.alias("first"))
    along = Window.orderBy("part")
    everywhere = along.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    after = firsts.select("part", F.coalesce(F.lead("first").over(along), F.first("first").over(everywhere)).alias("after"))
    found = ranked.join(after, "part").withColumn("next", F.coalesce("next", "after"))
    return found.select(*keys.columns, F.col("next.doc_id").alias("next_id"), F.col("next.text_hash").alias("next_hash"))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of ``docs.text``: ``doc_id``, ``n_chars`` and ``fingerprint``, an array of longs.

    Every row gives one row; a NULL text counts as empty, whose fingerprint is
    all zeros. Other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return with_fingerprint(texts, "text", "fingerprint").select("doc_id", F.char_length("text").cast("long").alias("n_chars"), "fingerprint")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Compare each text with an edited form and with the next document.

    The edit replaces the last half of the text by as many characters from the
    start of the next document, in descending order of ``doc_id``. Returns
    ``doc_id``, ``n_chars``, ``edited``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``. A NULL text counts as empty. Rows that
    repeat an id with another text are ordered by the text's hash; exact copies
    of a row share their next document. Other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    keys = texts.select("doc_id", "text_hash", F.floor(F.char_length("text") / 2).cast("int").alias("half"))
    links = next_documents(keys).withColumnsRenamed({"doc_id": "to_id", "text_hash": "to_hash"})

    same = lambda a, b: reduce(Column.__and__, (F.col(x).eqNullSafe(F.col(y)) for x, y in zip(a, b)))
    given = texts.join(links, same(("doc_id", "text_hash"), ("next_id", "next_hash")))
    given = with_fingerprint(given, "text", "next_fingerprint").select(
        "to_id", "to_hash", F.struct(F.expr("left(text, half)").alias("start"), "next_fingerprint").alias("given")
    )
    given = given.groupBy("to_id", "to_hash").agg(F.first("given").alias("given"))
    edited = texts.join(given, same(("doc_id", "text_hash"), ("to_id", "to_hash"))).select(
        "doc_id",
        F.char_length("text").cast("long").alias("n_chars"),
        "text",
        F.expr("concat(left(text, char_length(text) - cast(floor(char_length(text) / 2) as int)), given.start)").alias("edited"),
        F.col("given.next_fingerprint").alias("next_fingerprint"),
    )
    prints = with_fingerprint(with_fingerprint(edited, "text", "fingerprint"), "edited", "edited_fingerprint")
    names = ("fingerprint", "edited_fingerprint", "next_fingerprint")
    prints = prints.withColumns({f"{name}_counts": signed_counts(F.col(name)) for name in names})
    near = lambda other: likeness(F.col("fingerprint"), F.col(other), F.col("fingerprint_counts"), F.col(f"{other}_counts"))
    return prints.select(
        "doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint",
        near("edited_fingerprint").alias("near_edited"), near("next_fingerprint").alias("near_next"),
    )


def fingerprint_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint every document and its edited text, written as hexadecimal strings."""
    written = lambda name: F.array_join(F.transform(name, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "").alias(name)
    found = fingerprint_edits(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        written("fingerprint"), written("edited_fingerprint"), "near_edited", "near_next",
    )
