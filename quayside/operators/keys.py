"""Surrogate key numbering.

Keys must be dense, repeatable and follow a stated order (for example
``1, 2, ...`` in line-id order, or ``-1, -2, ...`` in natural-key order). A
global ``row_number()`` window would pull every row into one task, so the
numbering is distributed instead:

1. stage the rows, then range-partition them on the order columns and sort
   each partition;
2. tag each row with its partition and its position in the partition, and
   stage the result with a reliable checkpoint, which freezes the sampled
   range boundaries;
3. count the rows per partition (one small row per partition reaches the
   driver) and turn the counts into running offsets;
4. key = first + step x (partition offset + position in partition).

The offsets table has one row per partition, so joining it is a bounded
broadcast regardless of the data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.session import ensure_checkpoint_dir

_PID = "_seq_pid"
_POS = "_seq_pos"


def assign_sequence(df: DataFrame, order: Sequence[str | Column], key_col: str,
                    first: int = 1, step: int = 1, partitions: int | None = None) -> DataFrame:
    """Add ``key_col`` = first, first + step, ... following ``order``.

    ``order`` must be unique across the rows for the numbering to be
    repeatable; callers pass the natural or line key."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "8")))
    # Range partitioning samples its input in a job of its own; materialising
    # the input first keeps an expensive plan from running twice.
    source = df.checkpoint(eager=True)
    ranged = (source.repartitionByRange(n, *order_cols)
              .sortWithinPartitions(*order_cols)
              .withColumn(_PID, F.spark_partition_id())
              .withColumn(_POS, F.monotonically_increasing_id()))
    staged = ranged.checkpoint(eager=True)
    # Within a partition the generated ids are consecutive from pid << 33.
    local = F.col(_POS) - F.shiftleft(F.col(_PID).cast("long"), 33)
    counts = staged.groupBy(_PID).count().collect()
    offsets, running = [], 0
    for row in sorted(counts, key=lambda r: r[_PID]):
        offsets.append((int(row[_PID]), running))
        running += int(row["count"])
    if not offsets:
        return staged.drop(_PID, _POS).withColumn(key_col, F.lit(None).cast("long"))
    offset_df = spark.createDataFrame(offsets, f"{_PID} int, _seq_offset long")
    keyed = staged.join(F.broadcast(offset_df), _PID, "inner")
    value = F.lit(int(first)) + F.lit(int(step)) * (F.col("_seq_offset") + local)
    return keyed.withColumn(key_col, value.cast("long")).drop(_PID, _POS, "_seq_offset")


def key_high_water_mark(df: DataFrame, key_col: str) -> int | None:
    """Largest key so far, or None for an empty table."""
    row = df.agg(F.max(key_col).alias("m")).first()
    return None if row is None or row["m"] is None else int(row["m"])


def key_low_water_mark(df: DataFrame, key_col: str) -> int | None:
    """Smallest key so far, or None for an empty table."""
    row = df.agg(F.min(key_col).alias("m")).first()
    return None if row is None or row["m"] is None else int(row["m"])


def fact_keys(new_rows: DataFrame, order: Sequence[str], key_col: str,
              last_key: int | None) -> DataFrame:
    """Keys for new fact rows: last_key + 1 upward (1 for an empty fact), in
    ``order``."""
    start = 1 if last_key is None else int(last_key) + 1
    return assign_sequence(new_rows, order, key_col, first=start, step=1)
