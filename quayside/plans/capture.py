"""All captured tables in the raw zone, from landing tables and change envelopes.

Landing tables are read as they lie. The eighteen enveloped tables share one
stream of envelopes, which is read once and written split by table; each table's
after-images are then parsed with its own columns. Every record gets three stamps:
``record_id``, ``version`` (the log position of an envelope, else the source's
version or edit time in microseconds) and ``batch_id``. A raw table holds each
record's greatest version, of equal ones the one that landed last, so hours may be
taken in one by one, together, or again.

Source columns that a spec does not know are added to the raw table: those of
landing tables with their type, those inside envelopes as text.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quayside.plans.captured_specs import CAPTURED, ENVELOPED
from quayside.plans.ingest import read_keyed, upsert_ranges
from quayside.plans.specs import map_columns
from quayside.session import new_run_dir
from quayside.sources.envelopes import AFTER_IMAGE_SCHEMAS
from quayside.sources.landing import batch_id_of, batch_range_filter, read_table
from quayside.sources.tables import table_exists, write_report

STAMPS = ("record_id", "version", "batch_id")
IN_ENVELOPES = {s.landing for s in ENVELOPED}
SCHEMAS = {f"{schema}_{table}": ddl for (schema, table), ddl in AFTER_IMAGE_SCHEMAS.items()}
# Tables worked on at once; most are too small to keep a cluster busy alone.
TABLES_AT_ONCE = 8


def for_each_table(work: Callable[..., object], tables: Sequence) -> list:
    """The results of ``work`` for every table; Spark runs several tables' jobs at once."""
    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        return list(pool.map(work, tables))


def envelope_batch(ts: str = "ts"):
    """The batch id of an envelope: the UTC hour in which the broker got it."""
    return batch_id_of(F.year(ts), F.month(ts), F.day(ts), F.hour(ts))


class CapturedRecords:
    """Decoded records of captured tables below one folder of landing tables.

    ``folder`` takes the envelopes split by table; they are split when the first
    enveloped table is among ``tables``."""

    def __init__(self, spark: SparkSession, root: str, folder: str,
                 tables: Sequence[str] = tuple(CAPTURED)):
        self.spark, self.root, self.tables = spark, root, tuple(tables)
        self.images = f"{folder}/images"
        self.new_keys: dict[str, list[str]] = {}
        if IN_ENVELOPES.intersection(tables):
            self._split_envelopes()

    def _split_envelopes(self) -> None:
        """One pass over the envelopes; a large table is spread over several files."""
        envelopes = read_table(self.spark, self.root, "change_envelopes")
        (envelopes.where(F.col("after_json").isNotNull())
         .select(F.concat_ws("_", "source_schema", "source_table").alias("table_name"),
                 F.get_json_object("record_key", "$.id").cast("long").alias("record_id"),
                 F.col("position").alias("version"), envelope_batch().alias("batch_id"),
                 F.json_object_keys("after_json").alias("keys"), "after_json")
         .hint("rebalance", "table_name")
         .write.partitionBy("table_name").parquet(self.images))
        keys = (self._images().select("table_name", "keys").distinct()
                .select("table_name", F.explode("keys").alias("key")).distinct().collect())
        for row in keys:
            known = {c.split(" ")[0] for c in SCHEMAS.get(row.table_name, "").split(", ")}
            if row.key not in known:
                self.new_keys.setdefault(row.table_name, []).append(row.key)

    def _images(self) -> DataFrame:
        return self.spark.read.schema(
            "record_id long, version long, batch_id long, keys array<string>, after_json string, "
            "table_name string").parquet(self.images)

    def records(self, table: str, first: int | None = None, last: int | None = None) -> DataFrame:
        """Every record that landed in the hours first..last, decoded and stamped."""
        spec = CAPTURED[table]
        if table in IN_ENVELOPES:
            batches = F.col("batch_id").between(first or 0, last or (1 << 62))
            extra = [F.get_json_object("after_json", f"$['{key}']").alias(key)
                     for key in sorted(self.new_keys.get(table, []))]
            rows = (self._images().where((F.col("table_name") == table) & batches)
                    .select(F.from_json("after_json", SCHEMAS[table]).alias("_image"), *extra,
                            *(F.col(c).alias(f"_{c}") for c in STAMPS))
                    .select("_image.*", *(c for c in sorted(self.new_keys.get(table, []))),
                            *(f"_{c}" for c in STAMPS)))
        else:
            rows = (read_table(self.spark, self.root, table).where(batch_range_filter(first, last))
                    .withColumns({"_record_id": F.col(spec.source_of(spec.key)),
                                  "_version": F.col(spec.source_of(spec.order)),
                                  "_batch_id": batch_id_of()}))
        return map_columns(rows, spec).withColumnsRenamed({f"_{c}": c for c in STAMPS})


def ingest_tables(captured: CapturedRecords, lake: str, first: int | None = None,
                  last: int | None = None) -> DataFrame:
    """Merge the hours first..last of all tables into the raw tables below ``lake``.

    Returns and writes how many records each table's batch had and how many rows were
    written, both counted while writing. An hour without records changes nothing."""
    run = f"{lake}/runs/ingest-{uuid.uuid4().hex[:8]}"

    def ingest(table: str) -> tuple[str, int, int]:
        seen = Observation()
        records = captured.records(table, first, last)
        raw = f"{lake}/raw/{table}"
        if records.isEmpty():
            return table, 0, 0
        counted = records.observe(seen, F.count(F.lit(1)).alias("records"))
        written = upsert_ranges(counted, "record_id", ["version", "batch_id"], raw,
                                f"{run}/{table}")
        return table, seen.get["records"], written

    report = captured.spark.createDataFrame(
        for_each_table(ingest, captured.tables), "table_name string, records long, rows_written long")
    write_report(report, f"{run}/report")
    return report


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def ingest_captured_tables(spark: SparkSession, root: str) -> DataFrame:
    """Every landing hour of all captured tables ingested into a new lake: which
    version of every record the raw tables hold, and the batch that brought it."""
    lake = new_run_dir(spark, "captured")
    captured = CapturedRecords(spark, root, lake)
    ingest_tables(captured, lake)
    return union_all([
        read_keyed(spark, f"{lake}/raw/{table}").select(
            F.lit(table).alias("table_name"), "record_id", "version", "last_edited_by", "batch_id")
        for table in captured.tables if table_exists(spark, f"{lake}/raw/{table}")])


# --- reference SQL (DuckDB) over the landing tables -------------------------------------------

def _latest_landing(table: str) -> str:
    spec = CAPTURED[table]
    key, version = spec.source_of(spec.key), spec.source_of(spec.order)
    batch = "year::BIGINT * 1000000 + month * 10000 + day * 100 + hour"
    return (f"SELECT '{table}' AS table_name, {key} AS record_id, {version} AS version, "
            f"lasteditedby AS last_edited_by, {batch} AS batch_id FROM {table} "
            f"QUALIFY row_number() OVER (PARTITION BY {key} "
            f"ORDER BY {version} DESC NULLS LAST, {batch} DESC) = 1")


INGEST_CAPTURED_TABLES_SQL = " UNION ALL ".join(
    [f"({_latest_landing(t)})" for t in CAPTURED if t not in IN_ENVELOPES] + ["""(
SELECT source_schema || '_' || source_table AS table_name,
       CAST(record_key->>'$.id' AS BIGINT) AS record_id, position AS version,
       CAST(after_json->>'$.lasteditedby' AS BIGINT) AS last_edited_by,
       CAST(strftime(ts, '%Y%m%d%H') AS BIGINT) AS batch_id
FROM change_envelopes WHERE after_json IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_schema, source_table, record_key->>'$.id'
                           ORDER BY position DESC) = 1)"""])
