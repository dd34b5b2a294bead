"""Removal of byte strings that repeat anywhere in a corpus.

Which 400-byte strings occur twice is read off the order of all suffixes. To
spread the work, every 400-byte window is filed under its anchor, the 128-byte
string in it with the smallest hash. Equal windows have equal anchors at the same
place, so only texts around one anchor need comparing. Windows next to each other
mostly share an anchor and travel as one segment; equal segments travel once.

The segments around an anchor are aligned and put into suffix order column by
column: each round inserts one symbol per segment, from right to left, and
updates the order (the Burrows-Wheeler transform of the collection) and the
common prefixes of neighbours. The columns are read in turn from an external
file, so that memory holds a few numbers per segment, not the texts. A window
repeats where a neighbour shares at least 400 bytes with it.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from h2olake.llm.hashing import BYTE_CODES, INVERSES, PIECE_BYTES, POWERS, mix
from h2olake.session import ensure_checkpoint_dir

WINDOW = 400
ANCHOR = 128
REACH = WINDOW - ANCHOR + 1  # places of an anchor in a window
COLUMNS = REACH - 1 + WINDOW
# Segments ordered together, more only if one anchor has more.
SEGMENTS_PER_BATCH = 50_000
PLACE = np.uint64(PIECE_BYTES - 1)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` neighbours, from running minima inside blocks of that width."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    table = padded.reshape(blocks, width)
    before = np.minimum.accumulate(table, 1).ravel()
    after = np.minimum.accumulate(table[:, ::-1], 1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(after[:count], before[width - 1 : width - 1 + count])


def segments(text: bytes) -> np.ndarray:
    """Runs of windows that share an anchor: rows (anchor, content, start, lead, windows).

    ``anchor`` and ``content`` are hashes of the anchor and of all bytes the run
    covers, ``lead`` is the way from the run's start to its anchor.
    """
    data, found = np.frombuffer(text, np.uint8), []
    step = PIECE_BYTES - WINDOW
    for base in range(0, len(data) - WINDOW + 1, step):
        piece = data[base : base + step + WINDOW - 1]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE_CODES[piece] * POWERS[: len(piece)], dtype=np.uint64)))
        hashes = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * INVERSES[: len(piece) - ANCHOR + 1])
        places = np.arange(len(hashes), dtype=np.uint64)
        chosen = (sliding_minimum((hashes & ~PLACE) | places, REACH) & PLACE).astype(np.int64)
        starts = np.flatnonzero(np.diff(chosen, prepend=-1))
        windows = np.diff(starts, append=len(chosen))
        content = mix((sums[starts + windows + WINDOW - 1] - sums[starts]) * INVERSES[starts])
        found.append(np.column_stack((hashes[chosen[starts]].view(np.int64), content.view(np.int64), base + starts, chosen[starts] - starts, windows)))
    return np.concatenate(found) if found else np.zeros((0, 5), np.int64)


def repeated_windows(groups: np.ndarray, leads: np.ndarray, windows: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """Which windows of aligned segments occur in another segment of their group, as a (segment, window) table.

    ``groups`` is sorted. Symbols are bytes plus one; zero stands for no symbol.
    """
    n = len(texts)
    first = REACH - 1 - leads
    flags = np.zeros((n, REACH), bool)
    with tempfile.TemporaryFile() as columns:
        table = np.zeros((n, COLUMNS), np.uint16)
        for i, text in enumerate(texts):
            table[i, first[i] : first[i] + len(text)] = np.frombuffer(text, np.uint8)
            table[i, first[i] : first[i] + len(text)] += 1
        table.T.tofile(columns)
        del table
        order, common = np.arange(n), np.zeros(n + 1, np.int32)
        opens = np.diff(groups, prepend=groups[:1] - 1) != 0  # a group's first place, whatever the order inside
        group_of = np.cumsum(opens) - 1
        for column in range(COLUMNS - 1, -1, -1):
            columns.seek(column * n * 2)
            symbols = np.fromfile(columns, np.uint16, n)[order]
            changes = (np.diff(symbols, prepend=symbols[:1]) != 0) & ~opens
            before = np.arange(n)
            if changes.any():
                mixed = np.zeros(group_of[-1] + 1, bool)
                mixed[group_of[changes]] = True
                at = np.flatnonzero(mixed[group_of])
                before[at] = at[np.argsort(group_of[at] * 512 + symbols[at], kind="stable")]
            order, symbols = order[before], symbols[before]
            longer = common[before]
            apart = np.flatnonzero(np.diff(before, prepend=-1) != 1)
            apart = apart[~opens[apart] & (symbols[apart] == symbols[apart - 1])]
            if apart.size:
                # Two segments with the same new symbol share what all between them shared.
                ends = np.column_stack((before[apart - 1] + 1, before[apart] + 1)).ravel()
                longer[apart] = np.minimum.reduceat(common, ends)[::2]
            same = ~opens & (np.diff(symbols, prepend=symbols[:1]) == 0) & (symbols > 0)
            common[:n] = np.where(same, longer + 1, 0)
            if column < REACH:
                enough = np.maximum(common[:n], common[1:]) >= WINDOW
                which = order[enough]
                place = column - first[which]
                inside = (place >= 0) & (place < windows[which])
                flags[which[inside], place[inside]] = True
    return flags


def find_repeats(pieces: DataFrame) -> DataFrame:
    """For segments (anchor, content, lead, windows, bytes), the windows that repeat in another one: ``spans`` of (from, to)."""
    names = ["anchor", "content", "lead", "windows"]

    def solve(rows: pa.Table) -> pa.Table:
        anchors, leads, windows = (rows[c].to_numpy() for c in ("anchor", "lead", "windows"))
        flags = repeated_windows(anchors, leads, windows, rows["bytes"].to_pylist())
        edges = np.diff(np.pad(flags, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        owner, start = np.nonzero(edges == 1)
        end = np.nonzero(edges == -1)[1]
        out = rows.select(names).take(pa.array(owner)).append_column("from", pa.array(start, pa.int64())).append_column("to", pa.array(end, pa.int64()))
        return out.combine_chunks()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) < SEGMENTS_PER_BATCH:
                continue
            rows = pa.Table.from_batches(waiting)
            anchors = rows["anchor"].to_numpy()
            cut = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on in the next batch
            if cut:
                yield from solve(rows.slice(0, cut)).to_batches()
            waiting = rows.slice(cut).to_batches()
        if waiting:
            yield from solve(pa.Table.from_batches(waiting)).to_batches()

    schema = "anchor long, content long, lead long, windows long, `from` long, `to` long"
    return pieces.repartition("anchor").sortWithinPartitions("anchor").select(*names, "bytes").mapInArrow(run, schema)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut every byte that a repeated 400-byte string covers out of ``docs.text``.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and
    ``kept``, the remaining UTF-8 bytes. A string counts as repeated if it also
    starts anywhere else, in the same document too, judged on the texts as given.
    A NULL text counts as empty. Every row gives one row, and a repeated row
    repeats its text. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows = segments(text.as_py().encode())
                if len(rows):
                    columns = [pa.array(np.full(len(rows), key)), *(pa.array(np.ascontiguousarray(c)) for c in rows.T)]
                    yield pa.RecordBatch.from_arrays(columns, names=["key", "anchor", "content", "start", "lead", "windows"])

    found = texts.where(f"octet_length(text) >= {WINDOW}").select("key", "text")
    found = found.mapInArrow(cut, "key long, anchor long, content long, start long, lead long, windows long")
    kind = ["anchor", "content", "lead", "windows"]
    twice = found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    found = found.join(twice, "anchor").checkpoint()

    kinds = found.groupBy(*kind).agg(F.count("*").alias("n"), F.min(F.struct("key", "start")).alias("at"))
    whole = kinds.where("n > 1").select(*kind, F.lit(0).cast("long").alias("from"), F.col("windows").alias("to"))
    several = kinds.groupBy("anchor").agg(F.count("*").alias("n_kinds")).where("n_kinds > 1").select("anchor")
    wanted = kinds.join(several, "anchor").select("at.key", F.struct(*kind, "at.start").alias("segment"))
    wanted = wanted.groupBy("key").agg(F.collect_list("segment").alias("segments"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, rows in zip(batch.column(0), batch.column(1).to_pylist()):
                data = text.as_py().encode()
                columns = {c: pa.array([r[c] for r in rows], pa.int64()) for c in kind}
                parts = [data[r["start"] : r["start"] + r["windows"] + WINDOW - 1] for r in rows]
                yield pa.RecordBatch.from_pydict(columns | {"bytes": pa.array(parts, pa.binary())})

    by_key = texts.join(wanted, "key").dropDuplicates(["key"]).select("text", "segments")
    pieces = by_key.mapInArrow(fetch, "anchor long, content long, lead long, windows long, bytes binary")
    repeats = whole.union(find_repeats(pieces)).checkpoint()

    spans = found.join(repeats, kind).select(
        "key", F.struct((F.col("start") + F.col("from")).alias("from"), (F.col("start") + F.col("to") + WINDOW - 1).alias("to")).alias("span")
    )
    spans = spans.groupBy("key").agg(F.collect_set("span").alias("spans"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                rows = []
                for text, cuts in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
                    data = text.encode()
                    left, n_spans, done, covered = [], 0, 0, -1
                    for span in sorted(cuts or [], key=lambda s: s["from"]):
                        if span["from"] > covered:
                            left.append(data[done : span["from"]])
                            n_spans += 1
                        covered = max(covered, span["to"])
                        done = covered
                    left.append(data[done:])
                    kept = b"".join(left)
                    rows.append((len(data), len(data) - len(kept), n_spans, kept))
                sizes = [pa.array([r[i] for r in rows], pa.int64()) for i in range(3)]
                names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
                yield pa.RecordBatch.from_arrays([part.column(0), *sizes, pa.array([r[3] for r in rows], pa.binary())], names=names)

    joined = texts.join(spans, "key", "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(keep, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeat_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Size of every document, what repeats in it, and a digest of what is left."""
    cut = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
