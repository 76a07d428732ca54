"""Aggregates over the intervals that contain each point.

Given intervals ``[lo, hi]`` of integer positions carrying values, and a set
of query points, compute for each point an aggregate (count, sum, max, min) of
the values of the intervals that contain it.

Each interval is split into its canonical dyadic blocks: the largest aligned
blocks ``[i * 2^l, (i + 1) * 2^l - 1]`` inside it, at most two per level.
Values are aggregated per block, and a point reads the one block per level that
contains it. Both sides stay distributed: an interval emits at most
``2 * (levels)`` rows and a point ``levels`` rows, and the blocks are combined
by ordinary grouped aggregation, so no interval is ever paired with every
point it covers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMBINE = {"count": F.sum, "sum": F.sum, "max": F.max, "min": F.min}
BLOCK = {"count": F.count, "sum": F.sum, "max": F.max, "min": F.min}


def dyadic_blocks(intervals: DataFrame, lo: str, hi: str, levels: int) -> DataFrame:
    """Explode each interval into its canonical blocks ``(_level, _block)``.

    Positions must lie in ``[0, 2^levels)``."""
    lvl = F.col("_level")
    size = F.expr("shiftleft(CAST(1 AS BIGINT), _level)")
    lo_c, hi_c = F.col(lo).cast("long"), F.col(hi).cast("long")
    first = F.floor((lo_c + size - 1) / size).cast("long")
    last = (F.floor((hi_c + 1) / size) - 1).cast("long")
    with_level = intervals.where(F.col(lo) <= F.col(hi)).withColumn(
        "_level", F.explode(F.sequence(F.lit(0), F.lit(levels))))
    candidates = with_level.withColumn("_first", first).withColumn("_last", last).where(
        F.col("_first") <= F.col("_last"))
    blocks = candidates.withColumn("_block", F.explode(F.array_distinct(F.array("_first", "_last"))))
    parent = F.shiftright(F.col("_block"), 1)
    psize = F.expr("shiftleft(CAST(1 AS BIGINT), _level + 1)")
    parent_inside = ((lvl < levels) & (parent * psize >= lo_c)
                     & ((parent + 1) * psize - 1 <= hi_c))
    return blocks.where(~parent_inside).drop("_first", "_last")


def stab(intervals: DataFrame, lo: str, hi: str, points: DataFrame, pos: str,
         aggs: Sequence[tuple[str, str, str]], levels: int) -> DataFrame:
    """For every point, aggregates of the intervals containing it.

    ``aggs`` lists (output name, kind, value column) with kind one of count,
    sum, max, min; ``count`` counts non-NULL values of its column. Points no
    interval covers get NULL for max/min and 0 for count/sum."""
    blocks = dyadic_blocks(intervals, lo, hi, levels)
    per_block = blocks.groupBy("_level", "_block").agg(
        *[BLOCK[kind](F.col(col)).alias(name) for name, kind, col in aggs])
    probes = (points.select(F.col(pos).cast("long").alias("_pos")).distinct()
              .withColumn("_level", F.explode(F.sequence(F.lit(0), F.lit(levels))))
              .withColumn("_block", F.expr("shiftright(_pos, _level)")))
    joined = probes.join(per_block, ["_level", "_block"], "left")
    out: list[Column] = []
    for name, kind, _ in aggs:
        agg = COMBINE[kind](F.col(name))
        if kind in ("count", "sum"):
            agg = F.coalesce(agg, F.lit(0))
        out.append(agg.alias(name))
    return joined.groupBy(F.col("_pos").alias(pos)).agg(*out)
