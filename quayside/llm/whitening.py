"""Whitening of embeddings: their principal components, scaled to unit variance.

Every task reduces its centred vectors to a triangular factor of their width by QR,
block by block, and so are the factors of all tasks until one is left. Its singular
values and vectors are those of all vectors together. No covariance matrix is formed,
as squaring would lose the accuracy of small components.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.bidiagonal import right_singular
from quayside.llm.vectors import matrices, matrix_of, whole_components
from quayside.session import new_run_dir

HALF = 31
# Singular values below this share of the largest are rounding errors of zero.
NO_VARIANCE = 1e-11
RESULT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")


class Centre(NamedTuple):
    """How many vectors there are and the exact sum of each of their components."""

    n: int
    sums: list[int]

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Vectors less their mean; whole parts are subtracted as whole numbers."""
        near = np.array([s // self.n for s in self.sums], "int64")
        return (x - near) - np.array([s % self.n / self.n for s in self.sums])

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Sum of (n * x - sum)^2 of every vector; null where no long holds it."""
        reach = [max(abs(int(x.min())), abs(int(x.max()))) * self.n + abs(s) for s in self.sums]
        if sum(r * r for r in reach) < 1 << 63:
            return ((self.n * x - np.array(self.sums, "int64")) ** 2).sum(axis=1).tolist()
        if max(reach) < 1 << 63:
            apart = (self.n * x - np.array(self.sums, "int64")).astype(object)
        else:
            apart = self.n * x.astype(object) - np.array(self.sums, object)
        exact = (apart * apart).sum(axis=1)
        return [int(v) if v < 1 << 63 else None for v in exact]


def centre(vectors: DataFrame) -> Centre:
    """The centre of the vectors x of the width that most have; of equal ones the larger.

    Sums are taken in halves, so that none can pass the range of a long in a task.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, list] = {}
        for batch in batches:
            x = batch.column("x")
            sizes = np.diff(x.offsets.to_numpy())
            for width in np.unique(sizes):
                part = x.filter(pa.array(sizes == width)).flatten().to_numpy().reshape(-1, width)
                total = totals.setdefault(int(width), [0, 0, 0])
                total[0] += len(part)
                total[1] += (part >> HALF).sum(axis=0)
                total[2] += (part & ((1 << HALF) - 1)).sum(axis=0)
        for width, (n, high, low) in totals.items():
            yield pa.RecordBatch.from_pydict({
                "width": np.full(width, width), "at": np.arange(width), "n": np.full(width, n),
                "high": high, "low": low})

    sums = (vectors.mapInArrow(add, "width long, at long, n long, high long, low long")
            .groupBy("width", "at")
            .agg(*(F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("n", "high", "low"))))
    widths = sums.where("at = 0").orderBy(F.desc("n"), F.desc("width")).limit(1)
    found = sums.join(widths.select("width"), "width", "left_semi").orderBy("at").collect()
    return Centre(int(found[0].n) if found else 0,
                  [(int(r.high) << HALF) + int(r.low) for r in found])


def triangular(rows: DataFrame, width: int, middle: Centre | None = None) -> DataFrame:
    """The triangular factor of each partition's rows x, less ``middle`` if given."""
    def factor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, width))
        for x in matrices(batches, width):
            r = np.linalg.qr(np.vstack([r, middle.centred(x) if middle else x]), mode="r")
        if len(r):
            yield pa.RecordBatch.from_pydict({"x": list(r)})

    return rows.mapInArrow(factor, "x array<double>")


def identity_error(vectors: DataFrame, middle: Centre, axes: np.ndarray) -> float | None:
    """Largest entry of the covariance of vectors projected on ``axes``, less the identity."""
    k = axes.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k))
        for x in matrices(batches, len(axes)):
            white = middle.centred(x) @ axes
            total += np.vstack([white.T @ white, white.sum(axis=0)])
        yield pa.RecordBatch.from_pydict({"at": np.arange(total.size), "total": total.ravel()})

    if not k:
        return None
    sums = (vectors.mapInArrow(add, "at long, total double").groupBy("at").agg(F.sum("total"))
            .orderBy("at").collect())
    total = np.array([r[1] for r in sums]).reshape(k + 1, k) / middle.n
    return float(np.abs(total[:k] - np.outer(total[k], total[k]) - np.eye(k)).max())


def whitened(rows: DataFrame, vec_id: str, vector: str, scale: int, offset: int,
             components: int) -> DataFrame:
    """RESULT for every usable vector and each of the first ``components`` components.

    Entries c count as floor(scale * c) + offset. The components are fitted to each
    distinct vector once. Vectors that are null, empty, hold an entry that is null, not
    finite or too large for a long, or have another width than most, are left out; rows
    that share an id all stay. A component without variance has whitened null and explained
    0 (null if none has any), and no part in the identity error. Nothing usable gives no rows.
    """
    spark = rows.sparkSession
    whole = (whole_components(rows.withColumnRenamed(vec_id, "vec_id"), vector, scale, "vec_id")
             .select(F.col("vec_id").cast("long").alias("vec_id"),
                     F.transform("x", lambda c: c + offset).alias("x")))
    work = new_run_dir(spark, "whitening")
    whole.select("x").distinct().write.parquet(f"{work}/distinct")
    fitted = spark.read.parquet(f"{work}/distinct")
    middle = centre(fitted)
    width = len(middle.sums)
    if not middle.n:
        return spark.createDataFrame([], RESULT)
    fitted = fitted.where(F.size("x") == width)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    factors = triangular(triangular(fitted, width, middle).repartition(tasks), width)
    last = np.array([r.x for r in triangular(factors.repartition(1), width).collect()])
    square = np.vstack([last, np.zeros((width - len(last), width))])
    squares, directions = right_singular(square, components)
    varied = squares > squares[0] * NO_VARIANCE ** 2
    axes = directions[:, varied] * np.sqrt(middle.n / squares[varied])
    all_variance = (square ** 2).sum()
    explained = [float(s / all_variance) if v else 0.0 if varied.any() else None
                 for s, v in zip(squares, varied)]
    error = identity_error(fitted, middle, axes)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(explained)
        for batch in batches:
            x = matrix_of(batch, "x", width)
            size = len(x)
            white = np.full((size, k), np.nan)
            white[:, :axes.shape[1]] = middle.centred(x) @ axes
            deviations = pa.array(middle.deviations(x) if size else [], pa.int64())
            each = np.repeat(np.arange(size), k)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id").take(pa.array(each)),
                "component": pa.array(np.tile(np.arange(1, k + 1, dtype="int32"), size)),
                "n": pa.array(np.full(size * k, middle.n)),
                "deviation": deviations.take(pa.array(each)),
                "whitened": pa.array(white.ravel(), from_pandas=True),
                "explained": pa.array(explained * size, pa.float64()),
                "identity_error": pa.array([error] * (size * k), pa.float64())})

    return whole.where(F.size("x") == width).mapInArrow(project, RESULT)


def whitened_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 16 strongest components of every vector."""
    return whitened(spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding"),
                    "vec_id", "embedding", scale=64, offset=1_000_000, components=16)
