"""Near-duplicate documents by fast similarity sketching.

A sketch has a fixed number of bins. In every round each shingle of a document
falls into one bin by its hash, and bins that are still empty keep the smallest
value that fell into them. Later rounds address one bin each, so every bin is
filled in the end, and bins agree between two documents about as often as their
shingle sets do. Documents that agree in a whole band of bins are compared on
their full shingle sets.

Equal sets are handled as one item. Within a band bucket items are compared with
one member, then only with items that are not yet in the same group, so a large
group of near copies costs a few comparisons per document. The last comparisons are
limited to sets that share one of their rarest shingles, as all similar sets do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from h2olake.llm.arrow import map_texts
from h2olake.llm.components import groups_in_buckets, shared_buckets
from h2olake.llm.hashing import mix, shingle_set
from h2olake.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
# At a similarity of 0.8 a pair shares no band with a chance of 0.2 in a million, at 0.85 far less.
BANDS = 50
BAND_ROWS = 6

EMPTY = np.uint64(2**64 - 1)


def sketches(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """One filled sketch per non-empty shingle set."""
    filled = np.full((len(sets), bins), EMPTY)
    flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for i in range(2 * bins):
        values = mix(flat ^ mix(np.full(1, i + 1, np.uint64)))
        if i < bins:
            slots = owner * bins + (values >> np.uint64(40)).astype(np.int64) % bins
        else:
            slots = owner * bins + i - bins
        fresh = np.full(len(sets) * bins, EMPTY)
        np.minimum.at(fresh, slots, values)
        filled = np.where(filled == EMPTY, fresh.reshape(filled.shape), filled)
        open_rows = (filled == EMPTY).any(1)
        if not open_rows.any():
            break
        keep = open_rows[owner]
        if not keep.all():
            flat, owner = flat[keep], owner[keep]
    return filled


def band_hashes(filled: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per band of each sketch."""
    parts = filled.reshape(len(filled), bands, rows)
    total = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2])
    for i in range(rows):
        total = mix(total + parts[:, :, i])
    return total.view(np.int64)


def digest(shingles: np.ndarray) -> bytes:
    """128 bits that name a shingle set."""
    return np.array([shingles.sum(dtype=np.uint64), mix(shingles ^ EMPTY).sum(dtype=np.uint64) + np.uint64(shingles.size)], np.uint64).tobytes()


def sketch_documents(docs: DataFrame, words: int, bands: int, rows: int) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles``, ``item`` (name of the shingle set, NULL without words) and ``bands`` of each text."""

    def sketch(texts: list) -> dict:
        sets = [shingle_set(t, words) for t in texts]
        full = [s for s in sets if s.size]
        hashed = iter(band_hashes(sketches(full, bands * rows), bands, rows).tolist() if full else [])
        return {
            "n_shingles": pa.array([s.size for s in sets], pa.int64()),
            "item": pa.array([digest(s) if s.size else None for s in sets], pa.binary()),
            "bands": pa.array([next(hashed) if s.size else None for s in sets], pa.list_(pa.int64())),
        }

    schema = "doc_id long, text_hash long, n_shingles long, item binary, bands array<long>"
    return map_texts(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text"), sketch, schema, ("doc_id", "text_hash"))


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """``item`` and ``shingles``, the packed shingle set, of each text with words."""

    def pack(texts: list) -> dict:
        sets = [shingle_set(t, words) for t in texts]
        return {
            "item": pa.array([digest(s) for s in sets], pa.binary()),
            "shingles": pa.array([s.tobytes() for s in sets], pa.binary()),
        }

    return map_texts(docs.select("text"), pack, "item binary, shingles binary", ())


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets overlap by at least ``percent`` of their union."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (batch.column(i).to_pylist() for i in (2, 3))
            keep = []
            for x, y in zip(left, right):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                small, large = sorted((x, y), key=len)
                shared = 0
                if 100 * len(small) >= percent * len(large):
                    at = np.minimum(np.searchsorted(large, small), len(large) - 1)
                    shared = int((large[at] == small).sum())
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return (
        pairs.join(sets.select(F.col("item").alias("a"), F.col("shingles").alias("left")), "a")
        .join(sets.select(F.col("item").alias("b"), F.col("shingles").alias("right")), "b")
        .select("a", "b", "left", "right")
        .mapInArrow(check, "a binary, b binary")
    )


def pairs_by_rare_shingles(items: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of ``items`` (item, of) with different ``of`` that can overlap by ``percent`` of their union.

    Each set is put in one order, rarest shingle first. If the first shingle that two
    sets share comes late in either, too few are left for the overlap. So sets meet on
    their first shingles only, and fewer of these for the smaller set of a pair. What an
    edited copy still has in common with the whole group of copies comes too late to count.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, packed in zip(batch.column(0), batch.column(1).to_pylist()):
                shingles = np.frombuffer(packed, np.int64)
                yield pa.RecordBatch.from_arrays([pa.repeat(item, len(shingles)), pa.array(shingles)], names=["item", "shingle"])

    chosen = sets.join(items, "item").select("item", "of", F.floor(F.octet_length("shingles") / 8).alias("size"), "shingles")
    spread = chosen.select("item", "shingles").mapInArrow(unpack, "item binary, shingle long")
    shared = spread.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    # Shingles of one set alone come first. They match nothing and only move the others back.
    ordered = spread.join(shared, "shingle").groupBy("item").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("shared"))
    ordered = ordered.join(chosen.drop("shingles"), "item")
    alone = F.col("size") - F.size("shared")
    usable = F.floor(F.col("size") * (100 - percent) / 100) + 1 - alone
    firsts = ordered.select("item", "of", "size", alone.alias("alone"), F.posexplode(F.slice("shared", F.lit(1), F.greatest(usable, F.lit(0)).cast("int"))))
    firsts = firsts.select("item", "of", "size", (F.col("alone") + F.col("pos")).alias("place"), F.col("col.shingle").alias("shingle")).checkpoint()

    small = firsts.where((100 + percent) * F.col("place") <= (100 - percent) * F.col("size"))
    large = firsts.select("shingle", *(F.col(c).alias(f"large_{c}") for c in ("item", "of", "size", "place")))
    left = F.least(F.col("size") - F.col("place"), F.col("large_size") - F.col("large_place"))
    return (
        small.join(large, "shingle")
        .where((F.col("of") != F.col("large_of")) & ((F.col("size") < F.col("large_size")) | ((F.col("size") == F.col("large_size")) & (F.col("item") < F.col("large_item")))))
        .where((100 + percent) * left >= percent * (F.col("size") + F.col("large_size")))
        .select(F.col("item").alias("a"), F.col("large_item").alias("b"))
        .distinct()
    )


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Group ``docs`` by linked texts: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``, ``text_hash``.

    Two documents are linked when their sets of ``words``-word shingles overlap
    by at least ``percent`` of their union; a group holds all that links reach.
    ``component_id`` is the group's smallest ``doc_id`` and ``kept`` marks that
    document. A text without words (or NULL) is linked with nothing. Rows keep
    their number, also where ids repeat; a NULL ``doc_id`` never leads a group
    that has another id. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sketched = sketch_documents(docs, words, BANDS, BAND_ROWS).checkpoint()
    items = sketched.where("item IS NOT NULL").groupBy("item").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
    buckets = shared_buckets(items.select("item", F.explode("bands").alias("bucket")))

    chosen = buckets.select("item").distinct()
    # One text of each set is read again, found by its hash: ids may repeat or be NULL.
    one_text = sketched.select("item", "text_hash").join(chosen, "item", "left_semi").groupBy("item").agg(F.min("text_hash").alias("text_hash"))
    texts = docs.select(F.xxhash64("text").alias("text_hash"), "text").join(one_text.select("text_hash"), "text_hash", "left_semi")
    sets = shingle_sets(texts, words).join(chosen, "item", "left_semi").dropDuplicates(["item"]).checkpoint()

    groups = groups_in_buckets(buckets, lambda pairs: similar_pairs(pairs, sets, percent), lambda items: pairs_by_rare_shingles(items, sets, percent))

    named = sketched.select("doc_id", "text_hash", "n_shingles", "item").join(groups.withColumnRenamed("node", "item"), "item", "left")
    named = named.select("doc_id", "text_hash", "n_shingles", F.coalesce("parent", "item").alias("group"))
    lowest = named.where("`group` IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("lowest"))
    component = F.coalesce("lowest", "doc_id")
    return named.join(lowest, "group", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"), "text_hash"
    )


def near_duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-copies among all documents, compared on three-word shingles at 85 percent."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), words=3, percent=85)
