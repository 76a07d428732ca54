"""Which batches of all captured tables reach the validated zone, and what they leave there.

After each landing hour, the rows it wrote into a raw table are upserted into a
candidate of the validated table. The candidate is published only when no error-level
check fails on the whole of it. Here all hours of all tables are judged together:
the rows that each batch wrote are staged as candidates, reduced to what the checks
count, and every batch is audited from running totals. What a batch finds in the
validated table depends on which earlier batches were published, so the decisions are
computed again until they no longer change; each turn settles at least the earliest
open batch of every table.

The staged candidates and the decisions together are the publication history, from
which the validated zone can be read as it stood after any batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce
from itertools import count
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.operators.latest import latest_per_key
from quayside.operators.quality import Check, assertion_holds, row_passes
from quayside.plans.capture import CapturedRecords, for_each_table, union_all
from quayside.plans.captured_specs import CAPTURED
from quayside.plans.ingest import read_keyed, stamped_rows, upsert_ranges
from quayside.plans.specs import IngestSpec
from quayside.session import new_run_dir
from quayside.sources.tables import stage, table_exists

BATCH = ["table_name", "batch_id"]
REPORT_COLUMNS = ("table_name", "batch_id", "rows_checked", "failed_checks", "published")


def row_checks(spec: IngestSpec) -> list[Check]:
    """Error-level checks that a single row can break."""
    return [c for c in spec.checks if c.level == "error" and c.type != "unique"]


def unique_column(spec: IngestSpec) -> str | None:
    """The column, other than the key, whose values must be unique."""
    found = [c.column for c in spec.checks if c.level == "error" and c.type == "unique"
             and c.column != spec.key]
    if len(found) > 1:
        raise ValueError(f"{spec.raw}: one unique column beside the key is supported")
    return found[0] if found else None


WITH_UNIQUE_COLUMN = [table for table, spec in CAPTURED.items() if unique_column(spec)]
SLOTS = max(len(row_checks(spec)) for spec in CAPTURED.values())
COUNTED = [f"{kind}_{i}" for i in range(SLOTS) for kind in ("broken", "valued")]


def breaks(check: Check) -> Column:
    """Whether a row breaks a check. A limit on the largest or smallest value is broken
    by any value beyond it, not by NULL."""
    if check.type in ("max", "min"):
        return F.coalesce(~assertion_holds(check.assertion, check.column), F.lit(False))
    return ~row_passes(check)


def checked_rows(rows: DataFrame, table: str) -> DataFrame:
    """(table_name, record_id, version, batch_id, unique_value) and for every check
    whether the row breaks it and whether it has a value to check."""
    spec = CAPTURED[table]
    flags = []
    for i, check in enumerate(row_checks(spec)):
        valued = F.col(check.column).isNotNull() if check.type in ("max", "min") else F.lit(True)
        flags += [breaks(check), valued]
    flags += [F.lit(False), F.lit(True)] * (SLOTS - len(flags) // 2)
    unique = unique_column(spec)
    return rows.select(
        F.lit(table).alias("table_name"), "record_id", "version", "batch_id",
        (F.col(unique) if unique else F.lit(None)).cast("string").alias("unique_value"),
        *(flag.cast("long").alias(name) for flag, name in zip(flags, COUNTED)))


def before_and_after(writes: DataFrame, failed: DataFrame) -> DataFrame:
    """Every written row with what its record held in the validated table before and after
    it, given the ``failed`` batches (table_name, batch_id), which are not published."""
    earlier = (Window.partitionBy("table_name", "record_id").orderBy("batch_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    published = F.col("failed").isNull() & F.col("batch_id").isNotNull()
    held = F.when(published, F.struct("unique_value", *COUNTED))
    return (writes.join(failed.withColumn("failed", F.lit(True)), BATCH, "left")
            .select(*BATCH, "unique_value", *COUNTED, held.alias("held"),
                    F.last(held, True).over(earlier).alias("before"))
            .withColumn("after", F.coalesce("held", "before")).drop("held"))


def audit_batches(writes: DataFrame, failed: DataFrame) -> DataFrame:
    """(table_name, batch_id, rows_checked, failed_checks) of every batch's candidate, given
    which batches failed.

    A candidate holds the batch's own rows and, of every other record, what was last
    published. Each written row tells what the record held in the validated table before
    and after it, so the candidate's totals are running sums over a table's batches."""
    rows = before_and_after(writes, failed)
    # Most tables have no unique column beside the key; their rows need no second look.
    with_unique = before_and_after(writes.where(F.col("table_name").isin(WITH_UNIQUE_COLUMN)), failed)

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0))

    earlier = (Window.partitionBy("table_name").orderBy("batch_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    sums = rows.groupBy(*BATCH).agg(
        F.count(F.lit(1)).alias("rows_checked"),
        *[c for name in COUNTED for c in (
            (total(name) - total(f"before.{name}")).alias(f"own_{name}"),
            (total(f"after.{name}") - total(f"before.{name}")).alias(f"gain_{name}"))])
    in_candidate = {name: F.col(f"own_{name}") + F.coalesce(F.sum(f"gain_{name}").over(earlier), F.lit(0))
                    for name in COUNTED}
    failed = sum((((in_candidate[f"broken_{i}"] > 0) | (in_candidate[f"valued_{i}"] == 0)).cast("int")
                  for i in range(SLOTS)), F.lit(0))
    return (sums.select(*BATCH, "rows_checked", failed.alias("failed"))
            .join(shared_values(with_unique), BATCH, "left")
            .select(*BATCH, "rows_checked",
                    (F.col("failed") + F.coalesce("shared", F.lit(0))).cast("int").alias("failed_checks")))


def shared_values(rows: DataFrame) -> DataFrame:
    """(table_name, batch_id, shared = 1) of batches that would let two records hold the same
    value of a unique column.

    For every value, the records that hold it are counted over the batches that touch it.
    A published table has no such values, so only a batch's own rows can bring one about."""
    roles = ("own", "before", "after")
    values = {"own": "unique_value", "before": "before.unique_value", "after": "after.unique_value"}
    touched = rows.select(*BATCH, F.inline(F.array(*[
        F.struct(F.col(values[role]).alias("value"), *(F.lit(int(r == role)).alias(r) for r in roles))
        for role in roles]))).where("value is not null")
    earlier = (Window.partitionBy("table_name", "value").orderBy("batch_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    return (touched.groupBy(*BATCH, "value").agg(*(F.sum(r).alias(r) for r in roles))
            .withColumn("holders", F.col("own") - F.col("before")
                        + F.coalesce(F.sum(F.col("after") - F.col("before")).over(earlier), F.lit(0)))
            .where("own > 0 and holders > 1").select(*BATCH, F.lit(1).alias("shared")).distinct())


class Publication:
    """Candidates, decisions and validated tables of captured tables below ``lake``."""

    def __init__(self, captured: CapturedRecords, lake: str):
        self.spark, self.lake, self.tables = captured.spark, lake, captured.tables
        for_each_table(lambda table: self._stage_candidates(captured, table), self.tables)
        writes = union_all([checked_rows(self.candidates(table), table) for table in self.tables])
        self.writes = stage(writes, f"{lake}/checked")
        self.report, self.failed = self._decide()

    def _stage_candidates(self, captured: CapturedRecords, table: str) -> None:
        rows = stamped_rows(captured.records(table), "record_id", "version").drop("_hour_no")
        rows.write.parquet(f"{self.lake}/candidates/{table}")

    def candidates(self, table: str) -> DataFrame:
        """The rows that every batch wrote into a raw table."""
        return self.spark.read.parquet(f"{self.lake}/candidates/{table}")

    def _decide(self) -> tuple[DataFrame, DataFrame]:
        """The report of every batch, and the batches that failed.

        Only the failed batches are passed on and joined; most batches pass."""
        broken = reduce(or_, (F.col(f"broken_{i}") > 0 for i in range(SLOTS)))
        failed = stage(self.writes.where(broken).select(*BATCH).distinct(), f"{self.lake}/failed/0")
        for turn in count(1):
            report = stage(audit_batches(self.writes, failed)
                           .withColumn("published", F.col("failed_checks") == 0),
                           f"{self.lake}/decisions/{turn}")
            before = failed.withColumn("failed", F.lit(True))
            changed = (report.where(F.col("batch_id").isNotNull()).join(before, BATCH, "left")
                       .where(F.col("published") == F.col("failed").isNotNull()))
            if changed.isEmpty():
                return report, failed
            failed = stage(report.where(~F.col("published")).select(*BATCH), f"{self.lake}/failed/{turn}")

    def published(self, table: str, last: int | None = None) -> DataFrame:
        """Rows of the published batches up to ``last``, or of all."""
        failed = self.failed.where(F.col("table_name") == table).select("batch_id")
        return (self.candidates(table).where(F.col("batch_id") <= (last or 1 << 62))
                .join(failed, "batch_id", "left_anti"))

    def state(self, table: str, last: int | None = None) -> DataFrame:
        """The validated table as the batches up to ``last``, or all, leave it."""
        return latest_per_key(self.published(table, last), ["record_id"], ["batch_id"])

    def raw(self, table: str, records: DataFrame | None = None) -> DataFrame:
        """The raw table after the last batch: what was written last for every record, or
        for those of ``records`` (record_id)."""
        rows = self.candidates(table)
        if records is not None:
            rows = rows.join(records, "record_id", "left_semi")
        return latest_per_key(rows, ["record_id"], ["batch_id"])

    def upsert(self, zone: str, table: str, rows: DataFrame) -> None:
        """Merge rows into a table of a zone, by key range."""
        upsert_ranges(rows, "record_id", ["version", "batch_id"], f"{self.lake}/{zone}/{table}",
                      f"{self.lake}/runs/{uuid.uuid4().hex}")

    def publish(self) -> None:
        """Write the validated tables, and the report of every batch by table."""
        (self.report.select(*REPORT_COLUMNS).repartitionByRange("table_name", "batch_id")
         .write.mode("overwrite").partitionBy("table_name").json(f"{self.lake}/reports"))
        for_each_table(lambda table: self.upsert("validated", table, self.published(table)), self.tables)

    def validated(self, table: str) -> DataFrame:
        """The validated table as it is stored; no rows if none of its batches was published."""
        path = f"{self.lake}/validated/{table}"
        return read_keyed(self.spark, path) if table_exists(self.spark, path) else (
            self.candidates(table).limit(0))


def publish_tables(spark: SparkSession, root: str, name: str,
                   tables: Sequence[str] = tuple(CAPTURED)) -> Publication:
    """Judge every batch of the captured tables in a new lake."""
    lake = new_run_dir(spark, name)
    return Publication(CapturedRecords(spark, root, lake, tables), lake)


def validate_captured_tables(spark: SparkSession, root: str) -> DataFrame:
    """Every batch of every captured table: how many rows it wrote, how many checks failed
    on its candidate, and whether it was published."""
    publication = publish_tables(spark, root, "validate-captured")
    publication.publish()
    return publication.report.select(*REPORT_COLUMNS)


# --- rows held back by failed batches ---------------------------------------------------------

HELD_COLUMNS = ("table_name", "record_id", "batch_id", "outcome", "failed_checks")


def held_back_rows(publication: Publication) -> DataFrame:
    """Raw rows whose version the validated tables lack, each judged alone.

    A row fails a check that it breaks itself. The value of a unique column fails if
    another raw row of the table has the same."""
    keys = ["table_name", "record_id"]
    broken = sum((F.col(f"broken_{i}") for i in range(SLOTS)), F.lit(0))
    raw = latest_per_key(publication.writes.select(
        *keys, "version", "batch_id", "unique_value", broken.alias("broken")), keys, ["batch_id"])
    shared = (raw.where(F.col("table_name").isin(WITH_UNIQUE_COLUMN) & F.col("unique_value").isNotNull())
              .groupBy("table_name", "unique_value").count()
              .where("count > 1").select("table_name", "unique_value", F.lit(1).alias("shared")))
    stored = union_all([publication.validated(table).select(
        F.lit(table).alias("table_name"), "record_id", F.col("version").alias("stored_version"),
        F.lit(True).alias("stored")) for table in publication.tables])
    faults = F.col("broken") + F.coalesce("shared", F.lit(0))
    return (raw.join(stored, keys, "left")
            .where("stored is null or not version <=> stored_version")
            .join(shared, ["table_name", "unique_value"], "left")
            .select(*keys, "batch_id", F.when(faults == 0, "recovered").otherwise("quarantined")
                    .alias("outcome"), faults.cast("int").alias("failed_checks")))


def recover(publication: Publication) -> DataFrame:
    """Upsert the held-back rows without faults into the validated tables and write the
    others to quarantine tables; returns the outcome of every held-back row.

    A quarantined record keeps its earlier validated version. Running it again recovers
    nothing more and finds the same rows in quarantine."""
    run = f"{publication.lake}/recoveries/{uuid.uuid4().hex}"
    held = stage(held_back_rows(publication), run)
    found = held.select("table_name", "outcome").distinct().collect()

    def move(work: tuple[str, str]) -> None:
        table, outcome = work
        mine = held.where((F.col("table_name") == table) & (F.col("outcome") == outcome))
        rows = (publication.raw(table, mine.select("record_id"))
                .join(mine.select("record_id", "failed_checks"), "record_id"))
        if outcome == "recovered":
            publication.upsert("validated", table, rows.drop("failed_checks"))
        else:
            stage(rows, f"{publication.lake}/quarantine/{table}")

    for_each_table(move, [tuple(row) for row in found])
    return held


def recover_held_back_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of all captured tables that failed batches held back: which of them were
    recovered into the validated tables, and how many checks the others fail."""
    publication = publish_tables(spark, root, "recover")
    publication.publish()
    return recover(publication).select(*HELD_COLUMNS)
