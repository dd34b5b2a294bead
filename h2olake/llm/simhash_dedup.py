"""Near-duplicate documents by SimHash, compared exactly in tiles.

A fingerprint of 64 bits holds, for each bit, what the majority of a text's
shingle hashes say. Two texts are linked when few bits differ. Two fingerprints
that differ in at most ``r`` bits agree in one of ``r + 1`` parts of their bits, so
only rows that share such a part, a cell, are ever put side by side. Within a cell
rows are ordered by how many bits are set and cut into tiles. Pairs of tiles are
compared with exclusive-or and bit counts, all rows at once; where the bit counts of
two tiles lie further apart than the radius, the pair is skipped.

Crowded cells are split into chunks, and each pair of chunks is a cell of its own.
Links leave a task as a forest, so a large group of near copies costs about one row
per member and not one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from h2olake.llm.arrow import map_texts
from h2olake.llm.components import connected_groups
from h2olake.llm.hashing import word_pieces
from h2olake.session import ensure_checkpoint_dir

SHINGLE_WORDS = 3
RADIUS = 3
BITS = 64
HASH_SEED = 42

# Rows of one tile; a pair of tiles is one matrix of this many rows and columns.
TILE_ROWS = 256
# Cells with more rows are split into chunks of about this size.
CHUNK_ROWS = 4096


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as a signed 64-bit number, with A-Z in lower case.

    Every run of ``words`` words counts as often as it occurs. A text with fewer
    words counts as one run; one without words gives zero.
    """
    ones, total, last = np.zeros(BITS, np.int64), 0, []
    for piece in word_pieces((text or "").encode().lower()):
        tokens = last + piece.split()
        if len(tokens) >= words:
            runs = map(b" ".join, zip(*(tokens[i:] for i in range(words))))
            ones += bit_sums([xxhash.xxh64_intdigest(run, HASH_SEED) for run in runs])
            total += len(tokens) - words + 1
        last = tokens[max(0, len(tokens) - words + 1) :]
    if not total and last:
        ones, total = bit_sums([xxhash.xxh64_intdigest(b" ".join(last), HASH_SEED)]), 1
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def bit_sums(hashes: list[int]) -> np.ndarray:
    """How many of the hashes have each bit set, lowest bit first."""
    octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)


def fingerprint_documents(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of each text."""

    def rows(texts: list) -> dict:
        return {"fingerprint": pa.array([fingerprint(t, words) for t in texts], pa.int64())}

    return map_texts(docs.select("doc_id", "text"), rows, "doc_id long, fingerprint long", ("doc_id",))


def cells(prints: DataFrame, radius: int, chunk_rows: int) -> DataFrame:
    """Each fingerprint once per cell in which it must be compared: ``cell``, ``fingerprint``."""
    edges = [BITS * i // (radius + 1) for i in range(radius + 2)]
    parts = [
        F.xxhash64(F.lit(i), F.shiftrightunsigned(F.shiftleft("fingerprint", BITS - high), BITS - high + low))
        for i, (low, high) in enumerate(zip(edges, edges[1:]))
    ]
    placed = prints.select("fingerprint", F.explode(F.array(*parts)).alias("cell"))
    counted = placed.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1")
    chunks = counted.select("cell", F.ceil(F.col("n") / chunk_rows).cast("int").alias("chunks"))
    sized = placed.join(chunks, "cell").withColumn("chunk", F.pmod(F.xxhash64("fingerprint"), "chunks").cast("int"))
    # A pair of chunks also compares the rows within each of them.
    partner = F.when(F.col("chunks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("chunks") - 1), F.col("chunk"))
    )
    paired = sized.select("cell", "fingerprint", "chunk", F.explode(partner).alias("partner"))
    return paired.select(F.xxhash64("cell", F.least("chunk", "partner"), F.greatest("chunk", "partner")).alias("cell"), "fingerprint")


class Forest:
    """Groups of numbered rows, joined link by link."""

    def __init__(self, rows: int):
        self.parent = list(range(rows))

    def root(self, row: int) -> int:
        """The row that stands for a row's group."""
        parent = self.parent
        while parent[row] != row:
            parent[row] = row = parent[parent[row]]
        return row

    def join(self, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
        """Adds links between rows; returns those that joined two groups."""
        joined = []
        while left.size:
            nodes, places = np.unique(np.concatenate((left, right)), return_inverse=True)
            roots = np.array([self.root(n) for n in nodes.tolist()])[places]
            a, b = roots[: left.size], roots[left.size :]
            apart = a != b
            left, right, a = left[apart], right[apart], a[apart]
            # One link of each group at a time: most others then lie within a group.
            for i in np.unique(a, return_index=True)[1].tolist():
                x, y = self.root(int(left[i])), self.root(int(right[i]))
                if x != y:
                    self.parent[x] = y
                    joined.append((int(left[i]), int(right[i])))
        return joined


def linked_rows(cell: np.ndarray, prints: np.ndarray, radius: int, tile_rows: int = TILE_ROWS) -> list[tuple[int, int]]:
    """Links that join all rows within ``radius`` bits of one another in each cell.

    Rows are sorted by cell, then by the number of bits set.
    """
    forest, links, ones = Forest(len(cell)), [], np.bitwise_count(prints).astype(np.int64)
    for i in range(0, len(cell), tile_rows):
        last = min(i + tile_rows, len(cell)) - 1
        for j in range(i, len(cell), tile_rows):
            if j > i and (cell[j] != cell[last] or ones[j] - ones[last] > radius):
                break
            near = np.bitwise_count(prints[i : last + 1, None] ^ prints[None, j : j + tile_rows]) <= radius
            left, right = np.nonzero(np.triu(near, 1) if i == j else near)
            links += forest.join(left + i, right + j)
    return links


def near_links(prints: DataFrame, radius: int = RADIUS, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that connect all that differ in at most ``radius`` bits."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            if not batch.num_rows:
                continue
            cell = np.concatenate((cell, batch.column(0).to_numpy()))
            held = np.concatenate((held, batch.column(1).to_numpy().view(np.uint64)))
            full = int(np.searchsorted(cell, cell[-1]))  # the last cell may go on in the next batch
            yield pairs(cell[:full], held[:full])
            cell, held = cell[full:], held[full:]
        yield pairs(cell, held)

    def pairs(cell: np.ndarray, held: np.ndarray) -> pa.RecordBatch:
        links = np.array(linked_rows(cell, held, radius), np.int64).reshape(-1, 2)
        ends = held.view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(ends[links[:, 0]]), pa.array(ends[links[:, 1]])], names=["a", "b"])

    placed = cells(prints, radius, chunk_rows).repartition("cell")
    ordered = placed.sortWithinPartitions("cell", F.bit_count("fingerprint"), "fingerprint")
    return ordered.mapInArrow(compare, "a long, b long")


def simhash_groups(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Group ``docs`` by near fingerprints: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``.

    Texts are linked when their fingerprints differ in at most ``radius`` bits, and
    ``component_id`` is the smallest ``doc_id`` that links reach. Texts without words
    (also NULL) have fingerprint zero and are linked like any other. Rows keep their
    number, also where ids repeat. A NULL ``doc_id`` never leads a group that has
    another id. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = fingerprint_documents(docs, words).checkpoint()
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_groups(near_links(prints.select("fingerprint"), radius)).withColumnRenamed("node", "fingerprint")
    named = prints.join(groups, "fingerprint", "left").select("fingerprint", "first_id", F.coalesce("parent", "fingerprint").alias("group"))
    lowest = named.groupBy("group").agg(F.min("first_id").alias("component_id"))
    component = named.select("fingerprint", "group").join(lowest, "group").select("fingerprint", "component_id")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return marked.join(component, "fingerprint").select("doc_id", digits, "component_id")


def simhash_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word shingles differ in at most three bits."""
    return simhash_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
