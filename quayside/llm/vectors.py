"""Vectors as whole numbers, and Arrow batches of them as matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def whole_components(rows: DataFrame, vector: str, scale: int, *kept: str,
                     below: int = 1 << 61) -> DataFrame:
    """``kept`` columns and x: components as floor(scale * component), in double precision.

    Rows are left out whose vector is null or empty, or holds a component that is null,
    not finite or, once scaled, not smaller than ``below`` in size.
    """
    c = F.col(vector).cast("array<double>")
    odd = F.exists(c, lambda v: v.isNull() | F.isnan(v) | (F.abs(v * scale) >= below))
    return (rows.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & ~odd)
            .select(*kept, F.transform(c, lambda v: F.floor(v * scale)).alias("x")))


def matrix_of(batch: pa.RecordBatch, column: str, width: int) -> np.ndarray:
    """An array column whose rows all have ``width`` entries, as a matrix."""
    values = batch.column(column).flatten().to_numpy(zero_copy_only=False)
    return values.reshape(-1, width)


def matrices(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    """Column x of every batch that has rows."""
    for batch in batches:
        if batch.num_rows:
            yield matrix_of(batch, "x", width)
