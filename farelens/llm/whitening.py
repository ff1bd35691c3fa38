"""Whitening of embeddings: uncorrelated components of unit variance, strongest first.

Entries are quantised to integers, so that sums and products over any number of rows are
exact in whatever order tasks add them. The covariance's eigenvectors are found in single
precision and corrected by the matrix-multiplication iterations of Ogita and Aishima in
extended precision. Eigenvalues too close to be told apart in a round form a cluster; the
small eigenproblem of the cluster's own subspace, shifted by its mean, separates them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm import common

SCALE, OFFSET = 64.0, 1_000_000
COMPONENTS = 32
ROUNDS = 8
# Components with less than this share of the largest variance are rounding, not data.
LEAST_VARIANCE = 1e-14
ROWS = 4_096


def refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric extended-precision matrix."""
    scale = np.abs(matrix).max(initial=0) or 1
    matrix = matrix / scale
    vectors = np.linalg.eigh(matrix.astype(np.float32))[1].astype(np.longdouble)
    one = np.eye(len(matrix), dtype=np.longdouble)
    for _ in range(ROUNDS):
        lack = one - vectors.T @ vectors
        turned = vectors.T @ (matrix @ vectors)
        values = np.diag(turned) / (1 - np.diag(lack))
        order = np.argsort(values)
        vectors, lack, turned, values = vectors[:, order], lack[np.ix_(order, order)], turned[np.ix_(order, order)], values[order]
        size = [np.linalg.norm(m.astype(float), 2) for m in (turned - np.diag(values), matrix, lack)]
        unsure = 2 * (size[0] + size[1] * size[2])
        gap = values - values[:, None]
        near = np.abs(gap) <= unsure
        step = np.where(near, lack / 2, (turned + values * lack) / np.where(near, 1, gap))
        vectors = vectors + vectors @ step
        moved = np.abs(step).max(initial=0)
        edges = np.flatnonzero(np.diff(values) > unsure) + 1
        for cluster in np.split(np.arange(len(values)), edges):
            if len(cluster) > 1:
                space = vectors[:, cluster]
                own = space.T @ (matrix @ space - values[cluster].mean() * space)
                turn = np.linalg.eigh((own / (np.abs(own).max() or 1)).astype(float))[1]
                vectors[:, cluster] = space @ turn
                moved = max(moved, np.abs(np.abs(turn) - np.eye(len(turn))).max())
        if moved < np.finfo(np.longdouble).eps * 64:
            break
    for _ in range(2):  # steps between eigenvalues that rounding hardly tells apart leave the vectors slightly oblique
        vectors = vectors @ (1.5 * one - vectors.T @ vectors / 2)
    values = (vectors * (matrix @ vectors)).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    return values[order] * scale, vectors[:, order]


def quantised(vectors: pa.ListArray, width: int) -> np.ndarray:
    """``floor(64 c) + 1000000`` of every entry, one row per vector; missing last entries count as zero."""
    entries = np.zeros((len(vectors), width))
    entries[np.arange(width) < pc.list_value_length(vectors).to_numpy(zero_copy_only=False)[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.floor(SCALE * entries).astype(np.int64) + OFFSET


def exact_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Matrix product of integers as Python integers, by floating-point units where these are exact."""
    largest = int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0)) * max(1, left.shape[1])
    if largest < 1 << 53:
        return (left.astype(float) @ right.astype(float)).astype(np.int64).astype(object)
    return left.astype(object) @ right.astype(object)


def _total(rows: DataFrame, of: Callable[[pa.ListArray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all rows of a matrix worked out from a batch of vectors.

    Every task passes on one matrix, whose size depends on the vectors' length only.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(of(batch.column("embedding").slice(begin, ROWS)) for batch in batches for begin in range(0, batch.num_rows, ROWS))
        if isinstance(total, np.ndarray):
            i, j = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_pydict({"i": pa.array(i, pa.int32()), "j": pa.array(j, pa.int32()),
                                              "total": pa.array(map(repr, total.ravel().tolist()), pa.string())})

    cells = (rows.select("embedding").mapInArrow(run, "i int, j int, total string")
             .groupBy("i", "j").agg(F.sum(F.col("total").cast(kind)).alias("total")).collect())
    matrix = np.zeros((1 + max(c["i"] for c in cells), 1 + max(c["j"] for c in cells)), object)
    for cell in cells:
        matrix[cell["i"], cell["j"]] = cell["total"] if kind == "double" else int(cell["total"])
    return matrix


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: exact centre, projection and the measured error of its result."""

    n: int
    middle: np.ndarray  # integers near the mean
    rest: np.ndarray  # sums of what is left of the rows after taking ``middle`` away
    projection: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def apply(self, vectors: pa.ListArray) -> np.ndarray:
        return (quantised(vectors, len(self.middle)) - self.middle - (self.rest / self.n).astype(float)) @ self.projection

    def deviations(self, vectors: pa.ListArray) -> pa.Array:
        """Exact sums over dimensions of ``(n x - S)^2``, S being the sum of all rows."""
        far, kind = quantised(vectors, len(self.middle)) - self.middle, pa.decimal128(38, 0)
        if (int(np.abs(far).max(initial=0)) * self.n + max(map(abs, self.rest), default=0)) ** 2 * max(1, far.shape[1]) < 1 << 63:
            return pa.array(((far * self.n - self.rest.astype(np.int64)) ** 2).sum(axis=1)).cast(kind)
        return pa.array([Decimal(int(d)) for d in ((far.astype(object) * self.n - self.rest) ** 2).sum(axis=1)], kind)


def usable(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of the rows whose vector has finite entries only."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return embeddings.select("vec_id", F.col("embedding").cast("array<double>")).filter(F.coalesce(finite, F.lit(False)))


def fit(rows: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on all ``rows`` of :func:`usable`; None if there is no entry.

    The driver receives matrices of the vectors' length squared, whatever the number of rows.
    """
    n, width = rows.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    if not width:
        return None
    sums = _total(rows, lambda v: quantised(v, width).sum(axis=0)[None].astype(object), "decimal(38,0)")[0]
    middle = np.array([(2 * s + n) // (2 * n) for s in sums], np.int64)
    rest = sums - n * middle.astype(object)

    def products(vectors: pa.ListArray) -> np.ndarray:
        centred = quantised(vectors, width) - middle
        return exact_product(centred.T, centred)

    scaled = n * _total(rows, products, "decimal(38,0)") - np.outer(rest, rest)  # n^2 times the covariance
    # Two doubles hold each exact quotient.
    high = (scaled / (n * n)).astype(float)
    low = np.array([[(s * b - a * n * n) / (n * n * b) for s, (a, b) in zip(row, map(float.as_integer_ratio, top))]
                    for row, top in zip(scaled, high.tolist())], float)
    values, vectors = refined_eigenvectors(high.astype(np.longdouble) + low)
    count = min(components, int((values > LEAST_VARIANCE * values[0]).sum())) if values[0] > 0 else 0
    found = Whitening(n, middle, rest, (vectors[:, :count] / np.sqrt(values[:count])).astype(float),
                      (values[:count] / np.trace(high)).astype(float))

    def moments(vectors: pa.ListArray) -> np.ndarray:
        white = found.apply(vectors)
        return np.concatenate([white.T @ white, white.sum(axis=0)[None]])

    if count:
        total = _total(rows, moments, "double").astype(float) / n
        error = np.abs(total[:-1] - np.outer(total[-1], total[-1]) - np.eye(count)).max()
        found = Whitening(n, middle, rest, found.projection, found.explained, float(error))
    return found


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` per vector and component.

    Vectors that are null or hold null or non-finite entries are left out. Shorter vectors count
    as ending in zeros. Components without variance do not exist, so a table of equal rows gives
    no result. Repeated rows and null ids are rows like others.
    """
    rows = usable(embeddings)
    model = fit(rows, components)
    schema = rows.select("vec_id", F.lit(None).cast("decimal(38,0)").alias("deviation"), F.lit(None).cast("array<double>").alias("whitened")).schema
    if model is None:
        white, model = rows.sparkSession.createDataFrame([], schema), Whitening(0, *[np.zeros(0)] * 4)
    else:
        shared = rows.sparkSession.sparkContext.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for begin in range(0, batch.num_rows, ROWS):
                    part = batch.slice(begin, ROWS)
                    values = shared.value.apply(part.column("embedding"))
                    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), pa.array(values.ravel()))
                    yield pa.RecordBatch.from_arrays([part.column("vec_id"), shared.value.deviations(part.column("embedding")), lists],
                                                     names=["vec_id", "deviation", "whitened"])

        white = rows.mapInArrow(run, schema)
    explained = F.lit(model.explained.tolist()).cast("array<double>")
    return (white.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("place")).alias("explained"), F.lit(model.identity_error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 32 strongest whitened components of all embeddings."""
    return whiten(common.read_table(spark, tables_dir, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))
