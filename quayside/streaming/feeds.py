"""Stream sources, the keyed merge sink and the run-to-end runner.

Sources read the landing tables as file streams. The keyed merge sink keeps
each micro-batch as a delta and folds the deltas with an idempotent,
order-insensitive merge per key, so a micro-batch that Spark replays after a
failure, or a restart from the checkpoint, leaves the result as it was. Every
stream keeps its progress in a checkpoint folder below the shared work root.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from quayside.sources.landing import read_table
from quayside.sources.tables import stage


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing table ``<root>/<name>.parquet``, a file or a folder of part
    files, as a file stream.

    Part files added to the folder later are picked up by the running stream.
    The location is given as a pattern, since a plain path must be a folder."""
    schema = read_table(spark, root, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parque[t]")


def stream_files(spark: SparkSession, location: str, schema, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Any folder of files as a stream, with a declared schema."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(location)


def run_to_end(writer: DataStreamWriter, checkpoint: str, restarts: int = 1) -> None:
    """Run a stream over everything available, stop, and restart it from its
    checkpoint ``restarts`` times; each run ends when no new data is left."""
    for _ in range(restarts + 1):
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


class KeyedMergeSink:
    """foreachBatch sink folding micro-batches into a table, per key.

    Each micro-batch is written as its own delta folder ``epoch=<id>``; a
    micro-batch that Spark replays after a failure overwrites the same folder.
    ``merge`` folds rows into one row per key, must give the same answer in
    any order and when a row is seen twice, and is applied when the table is
    read (``table``). A micro-batch therefore costs its own size, not the
    table's."""

    def __init__(self, path: str, staging_root: str,
                 merge: Callable[[DataFrame], DataFrame], keys: Sequence[str]):
        self.path = path
        self.staging_root = staging_root
        self.merge = merge
        self.keys = list(keys)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        if batch.isEmpty():
            return
        batch.write.mode("overwrite").parquet(f"{self.path}/epoch={int(epoch_id)}")

    def table(self, spark: SparkSession) -> DataFrame:
        """The merged table: one row per key over every delta so far."""
        deltas = spark.read.parquet(self.path).drop("epoch")
        return self.merge(deltas)

    def compact(self, spark: SparkSession) -> DataFrame:
        """The merged table staged once, for readers that scan it often."""
        return stage(self.table(spark), f"{self.staging_root}/compacted-{uuid.uuid4().hex[:8]}")
