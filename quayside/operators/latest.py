"""Latest version per key.

Change records hold several versions of a key. The current state keeps, per
key, the version with the greatest ordering value. It is computed as one
grouped ``max`` over a struct of (ordering columns, whole row): the struct
orders lexicographically, NULL lowest, and the whole row breaks ties, so the
choice is deterministic and exact repeats collapse. Being an aggregate, it is
combined map-side before the shuffle, so a key holding a large share of the
records costs one row per map task rather than a hot reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the record with the greatest ``order`` (NULL lowest).

    Ties are broken by the whole record, so equal orderings of different
    records still give a repeatable answer."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
                      F.struct(*[F.col(c) for c in rest]).alias("_row"))
    return (df.groupBy(*keys).agg(F.max(packed).alias("_w"))
            .select(*keys, *[F.col(f"_w._row.{c}").alias(c) for c in rest]))


def state_as_of(df: DataFrame, keys: Sequence[str], version_col: str,
                before: int | Column | None) -> DataFrame:
    """State of a versioned landing table at an instant: per key, the latest
    version whose ``version_col`` (epoch microseconds) is before ``before``.
    ``before=None`` takes every version."""
    rows = df
    if before is not None:
        bound = F.lit(before) if isinstance(before, int) else before
        rows = rows.where(F.col(version_col) < bound)
    return latest_per_key(rows, keys, [version_col])


def distinct_records(df: DataFrame) -> DataFrame:
    """Exact repeats once (all columns equal, NULL equal to NULL)."""
    return df.distinct()
