"""Upkeep of the lake: rows deleted at the source are removed, and raw tables are
compacted into the layouts that readers want."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.plans import facts
from quayside.plans.capture import (
    IN_ENVELOPES, CapturedRecords, for_each_table, ingest_tables, union_all)
from quayside.plans.captured_specs import CAPTURED
from quayside.plans.ingest import RANGE_COLUMN, in_ranges_of, read_keyed
from quayside.plans.publication import publish_tables
from quayside.plans.specs import IngestSpec
from quayside.session import new_run_dir
from quayside.sources.landing import read_table
from quayside.sources.tables import publish, stage, table_exists

# --- deletes ---------------------------------------------------------------------------------

INVOICE_LINES = "sales_invoice_lines"
PURCHASE_ORDER_LINES = "purchasing_purchase_order_lines"


def source_deletes(spark: SparkSession, root: str) -> DataFrame:
    """(table_name, record_id, deleted_version, deleted_at): every key's last deletion.

    Invoice lines have deletions of their own, versioned by time like their edits. Inside
    envelopes a deletion is a change without an after-image, versioned by log position; a
    tombstone tells no time."""
    lines = (read_table(spark, root, "sales_invoice_line_deletes")
             .groupBy(F.col("invoicelineid").alias("record_id"))
             .agg(F.max("deletedwhen").alias("deleted_version"))
             .select(F.lit(INVOICE_LINES).alias("table_name"), "record_id", "deleted_version",
                     F.timestamp_micros("deleted_version").alias("deleted_at")))
    gone = read_table(spark, root, "change_envelopes").where(F.col("after_json").isNull())
    deletion = F.when(F.col("op") == "d", F.struct("position", "ts"))
    enveloped = (gone.groupBy(F.concat_ws("_", "source_schema", "source_table").alias("table_name"),
                              F.get_json_object("record_key", "$.id").cast("long").alias("record_id"))
                 .agg(F.max("position").alias("deleted_version"), F.max(deletion).alias("last"))
                 .select("table_name", "record_id", "deleted_version", F.col("last.ts").alias("deleted_at")))
    return lines.unionByName(enveloped)


def remove_rows(spark: SparkSession, path: str, gone: DataFrame, key: str, part: str,
                staging: str) -> None:
    """Remove the rows whose ``key`` is among ``gone`` (one column) from a stored table.

    Only partitions that hold such rows are rewritten; if one of them is left without
    rows, the whole table is, as a partition cannot be replaced by nothing."""
    if not table_exists(spark, path):
        return
    stored = spark.read.option("mergeSchema", "true").parquet(path)
    ids = gone.toDF("gone_")
    matches = F.col(key) == F.col("gone_")
    hit = stage(stored.join(ids, matches, "left_semi").groupBy(part).count(), f"{staging}/hit")
    if hit.isEmpty():
        return
    left = stage(stored.where(in_ranges_of(hit, part)).join(ids, matches, "left_anti"),
                 f"{staging}/left", [part])
    emptied = hit.join(left.select(F.col(part).alias("left_")).distinct(),
                       F.col(part).eqNullSafe(F.col("left_")), "left_anti")
    whole = not emptied.isEmpty()
    if whole:
        left = stage(stored.join(ids, matches, "left_anti"), f"{staging}/all", [part])
    publish(left, path, [part], whole)


def remove_deleted(spark: SparkSession, root: str, lake: str) -> DataFrame:
    """Remove what the source deleted from the raw and validated tables and the sales and
    purchase facts below ``lake``; returns (table_name, record_id, deleted_at) of the rows.

    A row goes if its last change is a deletion; a later edit has restored it. The order in
    which changes arrived does not matter, and a second run finds nothing left to remove."""
    run = f"{lake}/runs/deletes-{uuid.uuid4().hex}"
    deletes = stage(source_deletes(spark, root), f"{run}/deletes")
    tables = [r.table_name for r in deletes.select("table_name").distinct().collect()
              if table_exists(spark, f"{lake}/raw/{r.table_name}")]
    if not tables:
        return deletes.limit(0).select("table_name", "record_id", "deleted_at")
    raw = union_all([read_keyed(spark, f"{lake}/raw/{table}").select(
        F.lit(table).alias("table_name"), "record_id", "version") for table in tables])
    removed = stage(deletes.join(raw, ["table_name", "record_id"])
                    .where("version is null or deleted_version >= version")
                    .select("table_name", "record_id", "deleted_at"), f"{run}/removed")

    def gone(table: str) -> DataFrame:
        return removed.where(F.col("table_name") == table).select("record_id")

    work = [(f"{zone}/{table}", table, "record_id", RANGE_COLUMN)
            for table in tables for zone in ("raw", "validated")]
    work += [("warehouse/fact_sales", INVOICE_LINES, "invoice_line_id", "_month"),
             ("warehouse/fact_purchase", PURCHASE_ORDER_LINES, "purchase_order_line_id", "_month")]
    for_each_table(lambda w: remove_rows(spark, f"{lake}/{w[0]}", gone(w[1]), w[2], w[3], f"{run}/{w[0]}"),
                   work)
    return removed


def apply_source_deletes(spark: SparkSession, root: str) -> DataFrame:
    """Rows deleted at the source, removed from a lake with the tables that can lose rows and
    the sales and purchase facts."""
    publication = publish_tables(spark, root, "deletes", (INVOICE_LINES, *sorted(IN_ENVELOPES)))
    publication.publish()
    for_each_table(lambda table: publication.upsert("raw", table, publication.candidates(table)),
                   publication.tables)
    facts.load_fact_sales(spark, root, publication.lake)
    facts.load_fact_purchase(spark, root, publication.lake)
    return remove_deleted(spark, root, publication.lake)


# --- compaction ------------------------------------------------------------------------------

PARTITION = "partition_value"


def partition_value(spec: IngestSpec) -> Column | None:
    """The partition of a row as text; None for bucketed and undivided tables."""
    kind = spec.layout[0] if spec.layout else None
    if kind == "identity":
        return F.col(spec.layout[1]).cast("string")
    return F.date_format(spec.layout[1], "yyyy-MM") if kind == "month" else None


def compact(rows: DataFrame, spec: IngestSpec, table: str, location: str) -> None:
    """Replace catalog table ``table`` by ``rows`` in the spec's layout.

    Rows are dealt so that a partition or bucket lies in one file while it is small, and in
    several of even size once it is large. Columns keep their values; a partitioned table
    has its partition once more as text."""
    value = partition_value(spec)
    if value is not None:
        dealt = rows.withColumn(PARTITION, value).hint("rebalance", PARTITION)
        writer = dealt.write.partitionBy(PARTITION)
    elif spec.layout:
        _, buckets, header = spec.layout
        dealt = (rows.withColumn("_bucket", F.pmod(F.hash(header), F.lit(buckets)))
                 .hint("rebalance", "_bucket").drop("_bucket"))
        writer = dealt.write.bucketBy(buckets, header).sortBy(header)
    else:
        writer = rows.hint("rebalance").write
    (writer.mode("overwrite").option("partitionOverwriteMode", "static").option("path", location)
     .saveAsTable(table))


def stored_partitions(table: DataFrame, name: str) -> DataFrame:
    """(table_name, partition_value, row_count, file_count) of a compacted table."""
    value = F.col(PARTITION) if PARTITION in table.columns else F.lit("all")
    return (table.groupBy(value.alias(PARTITION), F.col("_metadata.file_path").alias("file")).count()
            .groupBy(PARTITION).agg(F.sum("count").alias("row_count"), F.count("file").alias("file_count"))
            .select(F.lit(name).alias("table_name"), PARTITION, "row_count", "file_count"))


def compact_tables(spark: SparkSession, lake: str, database: str,
                   tables: tuple[str, ...] = tuple(CAPTURED)) -> DataFrame:
    """Compact the raw tables below ``lake`` into tables of ``database``, made if absent.

    Raw tables are kept by key range, which suits merging. Readers get them by month, by
    value, or in buckets that let headers and lines join without a shuffle. Each run
    replaces what the one before it wrote."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{lake}/{database}'")

    def compact_one(table: str) -> DataFrame:
        name = f"{database}.{table}"
        compact(read_keyed(spark, f"{lake}/raw/{table}"), CAPTURED[table], name,
                f"{lake}/{database}/{table}")
        return stored_partitions(spark.table(name), table)

    return union_all(for_each_table(
        compact_one, [t for t in tables if table_exists(spark, f"{lake}/raw/{t}")]))


def compact_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    """The partitions of all captured tables after compaction, with their rows and files."""
    lake = new_run_dir(spark, "compaction")
    ingest_tables(CapturedRecords(spark, root, lake), lake)
    return compact_tables(spark, lake, f"compacted_{uuid.uuid4().hex[:10]}")


# --- reference SQL (DuckDB) over the landing tables -------------------------------------------

APPLY_SOURCE_DELETES_SQL = """
SELECT 'sales_invoice_lines' AS table_name, invoicelineid AS record_id, make_timestamp(deleted) AS deleted_at
FROM (SELECT invoicelineid, max(deletedwhen) AS deleted FROM sales_invoice_line_deletes GROUP BY 1)
JOIN (SELECT invoicelineid, max(lasteditedwhen) AS edited FROM sales_invoice_lines GROUP BY 1)
USING (invoicelineid) WHERE deleted >= edited
UNION ALL
SELECT source_schema || '_' || source_table, CAST(record_key->>'$.id' AS BIGINT),
       arg_max(ts, position) FILTER (op = 'd')
FROM change_envelopes GROUP BY 1, 2
HAVING max(position) FILTER (after_json IS NULL) > max(position) FILTER (after_json IS NOT NULL)
"""
