"""Slowly changing dimension merge with mixed column types.

A dimension row holds a surrogate key, the natural key, attribute columns and
validity columns ``start_date``, ``end_date`` (NULL = open) and
``is_current``. Each attribute follows one rule:

* type 0 - frozen at its first loaded value; a change triggers nothing;
* type 1 - overwritten in place, validity kept;
* type 2 - a change closes the current row at the load date (keeping its old
  values, type 1 included) and opens a new current row from the load date.

Only current rows are compared, null-safely; closed rows never change. Keys
absent from the source keep their rows. The current row's key is the natural
key; rows closed by a load get -1, -2, ... continuing below the lowest key so
far, in natural-key order. Loading the same source again changes nothing.

The merge is one full outer join of the current rows with the source; each
joined pair emits one or two output rows through ``inline``, so the join is
evaluated once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType, TimestampType

from quayside.operators.keys import assign_sequence, key_low_water_mark

VALIDITY = ("start_date", "end_date", "is_current")


@dataclass(frozen=True)
class DimensionSpec:
    """Shape and change rules of one dimension."""

    name: str
    key_col: str
    natural_key: str
    columns: tuple[str, ...]
    type0: tuple[str, ...] = ()
    type1: tuple[str, ...] = ()
    type2: tuple[str, ...] = ()
    checks: tuple = field(default=())

    def output_columns(self) -> list[str]:
        return [self.key_col, self.natural_key, *self.columns, *VALIDITY]

    def rule_of(self, column: str) -> int:
        if column in self.type0:
            return 0
        if column in self.type2:
            return 2
        return 1


def empty_dimension(source: DataFrame, spec: DimensionSpec) -> DataFrame:
    """An empty dimension shaped after the source rows."""
    by_name = {f.name: f for f in source.schema.fields}
    fields = [StructField(spec.key_col, LongType(), True),
              StructField(spec.natural_key, by_name[spec.natural_key].dataType, True)]
    fields += [StructField(c, by_name[c].dataType, True) for c in spec.columns]
    fields += [StructField("start_date", TimestampType(), True),
               StructField("end_date", TimestampType(), True),
               StructField("is_current", BooleanType(), True)]
    return source.sparkSession.createDataFrame([], StructType(fields))


def _any(conds: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds, F.lit(False))


def scd_merge(target: DataFrame | None, source: DataFrame, spec: DimensionSpec,
              load_date: str) -> DataFrame:
    """The dimension's whole new state after loading ``source`` on ``load_date``.

    ``source`` has one row per natural key with the attribute columns; the
    load date is an ISO date, taken as 00:00 UTC."""
    if target is None:
        target = empty_dimension(source, spec)
    types = {f.name: f.dataType for f in target.schema.fields}
    nk, key = spec.natural_key, spec.key_col
    load_ts = F.to_timestamp(F.lit(load_date))

    current = target.where(F.col("is_current"))
    history = target.where(~F.col("is_current"))
    t = current.select(F.lit(True).alias("t__present"),
                       *[F.col(c).alias(f"t_{c}") for c in spec.output_columns()])
    s = source.select(F.lit(True).alias("s__present"),
                      *[F.col(c).cast(types[c]).alias(f"s_{c}") for c in (nk, *spec.columns)])
    joined = t.join(s, F.col(f"t_{nk}").eqNullSafe(F.col(f"s_{nk}")), "full_outer")

    def row(key_c: Column, nk_c: Column, attr: dict[str, Column], start: Column,
            end: Column, cur: Column) -> Column:
        return F.struct(key_c.cast("long").alias(key), nk_c.alias(nk),
                        *[attr[c].cast(types[c]).alias(c) for c in spec.columns],
                        start.cast("timestamp").alias("start_date"),
                        end.cast("timestamp").alias("end_date"),
                        cur.alias("is_current"))

    tv = {c: F.col(f"t_{c}") for c in spec.columns}
    sv = {c: F.col(f"s_{c}") for c in spec.columns}
    null_ts = F.lit(None).cast("timestamp")
    type1_new = {c: sv[c] if spec.rule_of(c) == 1 else tv[c] for c in spec.columns}
    opened_vals = {c: tv[c] if spec.rule_of(c) == 0 else sv[c] for c in spec.columns}

    kept = row(F.col(f"t_{key}"), F.col(f"t_{nk}"), tv, F.col("t_start_date"),
               F.col("t_end_date"), F.col("t_is_current"))
    new = row(F.col(f"s_{nk}"), F.col(f"s_{nk}"), sv, load_ts, null_ts, F.lit(True))
    overwritten = row(F.col(f"t_{key}"), F.col(f"t_{nk}"), type1_new, F.col("t_start_date"),
                      F.col("t_end_date"), F.col("t_is_current"))
    closed = row(F.lit(None), F.col(f"t_{nk}"), tv, F.col("t_start_date"), load_ts, F.lit(False))
    opened = row(F.col(f"t_{key}"), F.col(f"t_{nk}"), opened_vals, load_ts, null_ts, F.lit(True))

    changed2 = _any([~tv[c].eqNullSafe(sv[c]) for c in spec.type2])
    changed1 = _any([~tv[c].eqNullSafe(sv[c]) for c in spec.type1])
    rows = (F.when(F.col("t__present").isNull(), F.array(new))
            .when(F.col("s__present").isNull(), F.array(kept))
            .when(changed2, F.array(closed, opened))
            .when(changed1, F.array(overwritten))
            .otherwise(F.array(kept)))
    merged = joined.select(F.inline(rows))

    newly_closed = merged.where(F.col(key).isNull()).drop(key)
    keyed = merged.where(F.col(key).isNotNull())
    lowest = key_low_water_mark(target, key)
    first = min(0, lowest if lowest is not None else 0) - 1
    numbered = assign_sequence(newly_closed, [nk], key, first=first, step=-1)
    cols = spec.output_columns()
    return history.select(*cols).unionByName(keyed.select(*cols)).unionByName(numbered.select(*cols))


def current_keys(dimension: DataFrame, spec: DimensionSpec) -> DataFrame:
    """(natural key, surrogate key) of the current rows, for fact lookups."""
    return dimension.where(F.col("is_current")).select(spec.natural_key, spec.key_col)


def as_of(dimension: DataFrame, instant: Column) -> DataFrame:
    """Rows valid at an instant: start <= t and (end NULL or end > t).

    Intervals are half-open, so an empty interval [d, d) never matches."""
    return dimension.where((F.col("start_date") <= instant)
                           & (F.col("end_date").isNull() | (F.col("end_date") > instant)))
