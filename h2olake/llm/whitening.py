"""Embedding whitening by an incremental eigendecomposition.

Entries are first put on a grid of whole numbers, so that counts and sums are exact
in any order. Each task then keeps a spectrum: count, mean, and the eigenvalues and
eigenvectors of the scatter matrix. A batch of centred rows is reduced to its
triangular factor, which has the same scatter and one row per dimension, and each of
these rows is added as a rank-one update: the new eigenvalues are the roots of a
secular equation, and directions that an update can't change are left out of it
(deflation). Spectra of different tasks are combined in the same way, a few at a time.

Rounding of many updates adds up, so the directions found are refined at the end: all
rows are projected on them, and the covariance of the projections, almost diagonal, is
solved once more (Rayleigh-Ritz). What moves between tasks is one matrix per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GRID_STEPS = 1024
GRID_START = 100_000
COMPONENTS = 8

# Spectra combined by one task in one round.
FAN_IN = 16
# An update moves a direction less than this share of the spectrum: leave it out.
NEGLIGIBLE = 1e-15
# Halvings of an interval that holds one root.
HALVINGS = 56
# Eigenvalues below this share of the total variance count as none.
FLAT = 1e-12


def rank_one_update(values: np.ndarray, vectors: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors (columns) after adding ``row``'s outer product."""
    z = row @ vectors
    weight = float(z @ z)
    scale = max(abs(values).max(initial=0.0), weight)
    if not weight:
        return values, vectors
    values, vectors, z = values.copy(), vectors.copy(), z.copy()
    # Equal eigenvalues leave their directions free: turn each pair so that the row touches one of them.
    for i in np.flatnonzero(np.diff(values) <= NEGLIGIBLE * scale):
        length = np.hypot(z[i], z[i + 1])
        if length:
            c, s = z[i + 1] / length, z[i] / length
            vectors[:, [i, i + 1]] = vectors[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
            z[i], z[i + 1] = 0.0, length
    moved = np.flatnonzero(np.abs(z) * np.sqrt(weight) > NEGLIGIBLE * scale)
    d, y = values[moved], z[moved]
    if not d.size:
        return values, vectors
    values[moved], turned = secular_roots(d, y)
    vectors[:, moved] = vectors[:, moved] @ turned
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


def secular_roots(d: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenpairs of ``diag(d) + y y'`` for rising, different ``d`` and ``y`` without zeros.

    Root i lies between d[i] and d[i + 1]. It is searched as a distance from the
    nearer of the two, which keeps small distances exact.
    """
    squares = y * y
    gaps = np.append(np.diff(d), squares.sum())
    half = 1 + (squares / (d - (d + gaps / 2)[:, None])).sum(axis=1)
    nearer = np.arange(d.size) + (half < 0)  # the root lies in the upper half of its interval
    nearer[-1] = d.size - 1
    upper = nearer > np.arange(d.size)
    low, high = np.where(upper, -gaps / 2, 0.0), np.where(upper, 0.0, gaps / 2)
    low[-1], high[-1] = 0.0, gaps[-1]
    poles = d - d[nearer][:, None]
    for _ in range(HALVINGS):
        middle = (low + high) / 2
        below = 1 + (squares / (poles - middle[:, None])).sum(axis=1) < 0
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    distance = poles - ((low + high) / 2)[:, None]  # d[j] minus root i
    # The row that has exactly these roots gives orthogonal eigenvectors.
    between = d[None, :] - d[:, None]
    np.fill_diagonal(between, 1.0)
    ratio = -distance.T / np.where(np.eye(d.size, dtype=bool), 1.0, between)
    exact = np.sqrt(np.abs(np.prod(ratio, axis=1))) * np.sign(y)
    turned = (exact / distance).T
    return d[nearer] + (low + high) / 2, turned / np.linalg.norm(turned, axis=0)


class Spectrum:
    """Count, exact sums and scatter eigenpairs of the rows seen so far."""

    def __init__(self, size: int, rows: int = 0, sums: np.ndarray | None = None, values=None, vectors=None):
        self.rows = rows
        self.sums = np.zeros(size, np.int64) if sums is None else sums
        self.values = np.zeros(size) if values is None else values
        self.vectors = np.eye(size) if vectors is None else vectors

    def add(self, rows: int, sums: np.ndarray, scatter_rows: np.ndarray) -> None:
        """Adds a block of ``rows`` rows whose centred scatter is that of ``scatter_rows``."""
        updates = list(scatter_rows)
        if self.rows:
            apart = self.sums / self.rows - sums / rows
            updates.append(apart * np.sqrt(self.rows * rows / (self.rows + rows)))
        for row in updates:
            self.values, self.vectors = rank_one_update(self.values, self.vectors, row)
        self.rows, self.sums = self.rows + rows, self.sums + sums

    def add_rows(self, block: np.ndarray) -> None:
        """Adds rows of whole numbers."""
        sums = block.sum(axis=0)
        centred = (len(block) * block - sums) / len(block)
        self.add(len(block), sums, np.linalg.qr(centred, mode="r"))

    def frame(self) -> pd.DataFrame:
        """One row for Spark."""
        return pd.DataFrame([(self.rows, self.sums, self.values, self.vectors.ravel())], columns=["n", "sums", "eigenvalues", "eigenvectors"])


SPECTRUM_SCHEMA = "n long, sums array<long>, eigenvalues array<double>, eigenvectors array<double>"


def on_grid(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows of whole numbers: ``floor(GRID_STEPS * entry) + GRID_START``."""
    return np.floor(GRID_STEPS * np.stack(vectors.to_list()).astype(np.float64)).astype(np.int64) + GRID_START


def _spectra(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    found = None
    for batch in batches:
        if len(batch):
            block = on_grid(batch["vector"])
            found = found or Spectrum(block.shape[1])
            found.add_rows(block)
    if found:
        yield found.frame()


def _combined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    found = None
    for batch in batches:
        for n, sums, values, vectors in batch.itertuples(index=False):
            vectors = vectors.reshape(len(values), -1)
            if found:
                # Each eigenpair is one more row of the other part's scatter.
                found.add(n, sums, np.sqrt(np.maximum(values, 0.0))[:, None] * vectors.T)
            else:
                found = Spectrum(len(values), n, sums, values, vectors)
    if found:
        yield found.frame()


def spectrum(rows: DataFrame) -> Spectrum | None:
    """The spectrum of all rows of column ``vector``; None without rows."""
    parts = rows.mapInPandas(_spectra, SPECTRUM_SCHEMA)
    tasks = rows.rdd.getNumPartitions()
    while tasks > 1:
        tasks = -(-tasks // FAN_IN)
        parts = parts.repartition(tasks).mapInPandas(_combined, SPECTRUM_SCHEMA)
    found = parts.collect()  # one row
    if not found:
        return None
    n, sums, values, vectors = found[0]
    return Spectrum(len(values), n, np.array(sums), np.array(values), np.array(vectors).reshape(len(values), -1))


def projected_covariance(rows: DataFrame, n: int, project: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Covariance of the projections of all rows, each task adding up its own part."""

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                seen = project(on_grid(batch["vector"]))
                total += seen.T @ seen
        yield pd.DataFrame({"place": np.arange(size * size), "part": total.ravel()})

    summed = rows.mapInPandas(products, "place int, part double").groupBy("place").agg(F.sum("part").alias("part"))
    out = np.zeros(size * size)
    for place, part in summed.collect():  # one number per pair of dimensions
        out[place] = part
    return out.reshape(size, size) / n


def fit_rows(vectors: DataFrame, vector_column: str) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows whose vector has only finite entries."""
    held = vectors.select("vec_id", F.col(vector_column).cast("array<double>").alias("vector"))
    return held.where(F.size("vector") > 0).where(F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))))


def whiten(vectors: DataFrame, vector_column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of every vector along the directions of most variance.

    Returns a row per vector and component (numbered from 1, by falling variance):
    ``vec_id``, ``component``, ``n`` (vectors fitted), ``deviation`` (sum over the
    dimensions of ``(n * x - sum of x) ** 2``, exact; NULL beyond 64 bits),
    ``whitened``, ``explained`` (share of the total variance) and ``identity_error``
    (largest entry of the whitened coordinates' covariance minus the identity).

    NULL and empty vectors and those with NULL, NaN or infinite entries are left
    out. All others must have one length. Ids may repeat or be NULL. Components
    without variance have no rows, so equal vectors, or a single one, give no rows.
    Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = fit_rows(vectors, vector_column)
    schema = rows.select("vec_id").schema.add("component", "integer").add("n", "long").add("deviation", "long")
    schema = schema.add("whitened", "double").add("explained", "double").add("identity_error", "double")
    found = spectrum(rows.select("vector"))
    if found is None:
        return spark.createDataFrame([], schema)
    n, sums, basis = found.rows, found.sums, found.vectors

    def centred(block: np.ndarray) -> np.ndarray:
        return (n * block - sums) / n

    covariance = projected_covariance(rows, n, lambda block: centred(block) @ basis, len(sums))
    variances, turned = np.linalg.eigh(covariance)
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > FLAT * max(variances.sum(), 0.0)]
    if not order.size:
        return spark.createDataFrame([], schema)
    explained = variances[order] / variances.sum()
    axes = basis @ turned[:, order] / np.sqrt(variances[order])
    seen = projected_covariance(rows, n, lambda block: centred(block) @ axes, len(order))
    error = float(np.abs(seen - np.eye(len(order))).max())

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        k = len(order)
        for batch in batches:
            if not len(batch):
                continue
            block = on_grid(batch["vector"])
            apart = n * block - sums
            rough = (apart.astype(np.float64) ** 2).sum(axis=1)
            deviation = pd.Series((apart * apart).sum(axis=1), dtype="Int64").mask(rough > 2.0**63 - 2.0**40)
            yield pd.DataFrame(
                {
                    "vec_id": batch["vec_id"].repeat(k).to_numpy(),
                    "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(batch)),
                    "n": n,
                    "deviation": deviation.repeat(k).array,
                    "whitened": (centred(block) @ axes).ravel(),
                    "explained": np.tile(explained, len(batch)),
                    "identity_error": error,
                }
            )

    return rows.mapInPandas(project, schema)


def whitening_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whitened coordinates of all embeddings along the eight directions of most variance."""
    return whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
