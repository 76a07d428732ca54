"""Compression of vectors to short codes: one codebook entry for each part of a vector.

Codebooks are refined in rounds: every part of every vector goes to the nearest entry of
its codebook, and entries move to the mean of what they got. Each task keeps its vectors
in metric trees, one for each part, which are built once and written. In a round, balls
of parts that lie wholly nearest to one entry are added by their cached sums and counts.
All arithmetic is on whole numbers, so the result does not depend on how rows are dealt
over tasks.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.metric_trees import Tree, build_tree, nearest_entries
from quayside.llm.vectors import matrix_of, whole_components
from quayside.session import new_run_dir

# Vectors in one set of trees: more share more balls, but a task holds them at once.
VECTORS_PER_TREE = 16_384
# Scaled components stay below this, so that every squared distance fits a long.
LARGEST = 1 << 27


class Compressed(NamedTuple):
    """``vectors`` holds (vec_id, label, code, error); ``codebooks`` part, entry, component."""

    vectors: DataFrame
    codebooks: np.ndarray


def first_entries(vectors: DataFrame, entries: int) -> np.ndarray:
    """Vectors of the smallest ids, as many as there are entries.

    They have the width of the very first; rows without an id come last.
    """
    def smallest(rows: DataFrame) -> list[list[int]]:
        return [r.x for r in rows.orderBy(F.asc_nulls_last("vec_id"), "x").limit(entries).collect()]

    found = smallest(vectors)
    if len({len(x) for x in found}) > 1:
        found = smallest(vectors.where(F.size("x") == len(found[0])))
    return np.array(found, "int64")


def split(matrix: np.ndarray, parts: int) -> np.ndarray:
    """(part, row, component): consecutive parts, the last filled up with zeros."""
    width = -(-matrix.shape[1] // parts)
    filled = np.pad(matrix, ((0, 0), (0, width * parts - matrix.shape[1])))
    return filled.reshape(len(matrix), parts, width).swapaxes(0, 1)


def plant(vectors: DataFrame, width: int, parts: int) -> DataFrame:
    """(vec_id, label, trees): trees of up to VECTORS_PER_TREE vectors with their ids and labels."""
    def grown(waiting: list[pa.RecordBatch]) -> pa.RecordBatch:
        held = pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
        trees = [tuple(build_tree(part)) for part in split(matrix_of(held, "x", width), parts)]
        ends = pa.array([0, len(held)], pa.int32())
        return pa.RecordBatch.from_pydict({
            "vec_id": pa.ListArray.from_arrays(ends, held.column("vec_id")),
            "label": pa.ListArray.from_arrays(ends, held.column("label")),
            "trees": pa.array([pickle.dumps(trees, protocol=5)], pa.binary())})

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, VECTORS_PER_TREE - size)
                batch = batch.slice(len(part))
                waiting.append(part)
                size += len(part)
                if size == VECTORS_PER_TREE:
                    yield grown(waiting)
                    waiting, size = [], 0
        if size:
            yield grown(waiting)

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.mapInArrow(grow, f"vec_id array<long>, label array<{label}>, trees binary")


def moved(planted: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks with every entry at the mean of its parts, rounded down; unused ones stay."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, width = codebooks.shape
        total = np.zeros((parts, entries, width + 1), "int64")
        for batch in batches:
            for packed in batch.column("trees"):
                for part, tree in enumerate(pickle.loads(packed.as_py())):
                    _, sums, counts = nearest_entries(Tree(*tree), codebooks[part])
                    total[part] += np.column_stack([sums, counts])
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"at": at, "total": total.ravel()[at]})

    sums = (planted.select("trees").mapInArrow(assign, "at long, total long")
            .groupBy("at").agg(F.sum("total").alias("total")).collect())
    total = np.zeros(codebooks.size // codebooks.shape[2] * (codebooks.shape[2] + 1), "int64")
    total[[r.at for r in sums]] = [r.total for r in sums]
    total = total.reshape(*codebooks.shape[:2], -1)
    counts = total[:, :, -1:]
    return np.where(counts > 0, total[:, :, :-1] // np.maximum(counts, 1), codebooks)


def encoded(planted: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """(vec_id, label, code, error): two hex digits for each part, and the squared distances."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids = batch.column("vec_id")[row].values
                codes = np.empty((len(ids), len(codebooks)), np.uint8)
                error = np.zeros(len(ids), "int64")
                for part, tree in enumerate(pickle.loads(batch.column("trees")[row].as_py())):
                    tree = Tree(*tree)
                    found, _, _ = nearest_entries(tree, codebooks[part])
                    codes[tree.order, part] = found
                    error[tree.order] += ((tree.points - codebooks[part][found]) ** 2).sum(axis=1)
                digits, size = codes.tobytes().hex(), 2 * len(codebooks)
                yield pa.RecordBatch.from_pydict({
                    "vec_id": ids, "label": batch.column("label")[row].values,
                    "code": [digits[i:i + size] for i in range(0, len(digits), size)],
                    "error": error})

    label = planted.schema["label"].dataType.elementType.simpleString()
    return planted.mapInArrow(encode, f"vec_id long, label {label}, code string, error long")


def compress(rows: DataFrame, vec_id: str, vector: str, label: str, scale: int, parts: int = 16,
             entries: int = 64, rounds: int = 2) -> Compressed | None:
    """Codes of all usable vectors, or None if there are none. ``entries`` is 256 at most.

    Components count as floor(scale * component). Vectors that are null or empty, or hold
    a component that is null, not finite or LARGEST once scaled, are left out, and so are
    those of another width than the vector with the smallest id. A width that ``parts`` does
    not divide is filled up with zeros. Rows that share an id are coded one by one. With
    fewer vectors than entries, every vector is an entry at first.
    """
    work = new_run_dir(rows.sparkSession, "vector-codes")
    whole = whole_components(
        rows.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).alias("label"),
                    F.col(vector).alias("vector")), "vector", scale, "vec_id", "label", below=LARGEST)
    first = first_entries(whole, entries)
    if not len(first):
        return None
    width = first.shape[1]
    (plant(whole.where(F.size("x") == width), width, parts)
     .write.option("compression", "zstd").parquet(f"{work}/trees"))
    planted = rows.sparkSession.read.parquet(f"{work}/trees")
    codebooks = split(first, parts)
    for _ in range(rounds):
        codebooks = moved(planted, codebooks)
    encoded(planted, codebooks).write.parquet(f"{work}/codes")
    return Compressed(rows.sparkSession.read.parquet(f"{work}/codes"), codebooks)


def vector_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Code and error of every vector, the error of all vectors with its label, and a digest
    of the codebooks that tells whether two runs agree."""
    found = compress(spark.read.parquet(f"{tables}/embeddings.parquet"),
                     "vec_id", "embedding", "label", scale=256)
    if found is None:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, "
                                         "codebooks_sha256 string")
    components = ",".join(map(str, found.codebooks.ravel().tolist()))
    by_label = (found.vectors.groupBy(F.col("label").alias("of_label"))
                .agg(F.sum("error").alias("label_error")))
    return (found.vectors.join(by_label, F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", "code", "error", "label_error",
                    F.lit(hashlib.sha256(components.encode()).hexdigest()).alias("codebooks_sha256")))
