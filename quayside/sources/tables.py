"""Lake tables on Parquet: append, overwrite, partition overwrite and upserts.

Tables are folders of Parquet files named by their location. A rewrite never
reads and writes the same folder in one job: the new contents are first
written to a staging folder (a written table in the shared work folder, which
also cuts the lineage) and the target is then overwritten from that staging
copy. Partitioned targets are overwritten only in the partitions present in
the staged rows (dynamic partition overwrite).

Publishing this way is replayable from the staging copy but not atomic for
concurrent readers; it assumes one writer per table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from quayside.operators.latest import latest_per_key


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """A table's rows, or an empty frame of ``schema`` when it does not exist."""
    if table_exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows; rows already present are never altered or removed.

    Columns are aligned by name with an existing table, and new columns are
    added (Parquet schema merging on read)."""
    spark = df.sparkSession
    if table_exists(spark, path):
        existing = spark.read.parquet(path).columns
        ordered = [c for c in existing if c in df.columns] + [c for c in df.columns
                                                              if c not in existing]
        df = df.select(*ordered)
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stage(df: DataFrame, staging_path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write rows to a staging folder and return them read back from it.

    Whatever an earlier attempt left there is replaced, all partitions included.
    A partitioned write of no rows leaves no files, so an empty result is
    read back with the frame's own schema."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staging_path)
    try:
        return df.sparkSession.read.parquet(staging_path)
    except AnalysisException:
        return df.sparkSession.read.schema(df.schema).parquet(staging_path).select(*df.columns)


def overwrite_table(df: DataFrame, path: str, staging_path: str,
                    partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace a table's whole contents with ``df`` via a staging copy."""
    staged = stage(df, staging_path, partition_by)
    writer = staged.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    _with_overwrite_mode(df.sparkSession, "static", lambda: writer.parquet(path))
    return df.sparkSession.read.parquet(path)


def publish(staged: DataFrame, path: str, partition_by: Sequence[str] = (),
            whole: bool = False) -> None:
    """Publish rows already staged elsewhere: overwrite the partitions present
    in them, or the whole table when it is not partitioned or ``whole`` is set
    (which also drops partitions that lost all their rows)."""
    mode = "dynamic" if partition_by and not whole else "static"
    writer = staged.write.mode("overwrite").option("partitionOverwriteMode", mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str],
                         staging_path: str | None = None) -> None:
    """Replace only the partitions present in ``df``; others are untouched."""
    src = stage(df, staging_path, partition_by) if staging_path else df
    writer = src.write.mode("overwrite").partitionBy(*partition_by)
    _with_overwrite_mode(df.sparkSession, "dynamic", lambda: writer.parquet(path))


def _with_overwrite_mode(spark: SparkSession, mode: str, action) -> None:
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key, "static")
    spark.conf.set(key, mode)
    try:
        action()
    finally:
        spark.conf.set(key, before)


def _key_condition(left: str, right: str, keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
    return cond


def upsert_rows(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Matched rows replaced whole, the others inserted, nothing deleted.

    Keys compare null-safely, so a key with a NULL part matches itself. The
    source must hold each key once. New source columns are added to the
    result; target columns missing from the source become NULL."""
    kept = target.alias("t").join(source.alias("s"), _key_condition("t", "s", keys), "left_anti")
    return kept.unionByName(source, allowMissingColumns=True)


def upsert_latest(target: DataFrame, source: DataFrame, keys: Sequence[str],
                  order: Sequence[str]) -> DataFrame:
    """Keyed upsert that never lets an older version replace a newer one.

    The stored row is replaced when the incoming row's ``order`` is greater or
    equal; with the batch id last in ``order``, replaying an older batch
    changes nothing. Equivalent to the latest version per key over both."""
    both = target.unionByName(source, allowMissingColumns=True)
    return latest_per_key(both, keys, order)


def assert_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Fail when a key occurs more than once (an upsert source must be keyed)."""
    dup = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"duplicate source keys on {list(keys)}: {dup[0].asDict()}")


def write_report(report: DataFrame, location: str) -> None:
    """Overwrite a quality report as JSON at ``location``."""
    report.coalesce(1).write.mode("overwrite").json(location)
