"""One warehouse batch from landing to published tables.

A batch is a landing hour. Every table with a spec is ingested into the raw zone
and promoted to the validated zone when its checks pass; dimensions and the
sales fact then read the validated zone only. A step whose input was rejected
in this batch is skipped, and its published table stays as it was.

The lake keeps its state between batches: dimensions are merged into their
published history, fact rows keep their surrogate keys, and running a batch
again changes nothing. The first batch of a new lake, or one after a gap,
takes all hours since the last one ingested. Rejected hours are validated again
with the next batch, so they are published once the source has corrected the
rows at fault. Nothing that landed after the newest batch is read.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.keys import key_high_water_mark
from quayside.plans import dimensions as dims
from quayside.plans import facts
from quayside.plans.ingest import ingest, read_keyed, validate_batch
from quayside.plans.specs import SPECS, IngestSpec, encode
from quayside.plans.states import LINE_COLUMNS, Landing
from quayside.session import new_run_dir
from quayside.sources import envelopes as env
from quayside.sources.landing import batch_id_of, split_batch_id
from quayside.sources.tables import table_exists

STEP_COLUMNS = ("step", "table_name", "check", "check_type", "column_name", "level", "metric",
                "passed", "published")


@dataclass(frozen=True)
class DimensionJob:
    """A dimension with the captured tables that its source reads."""

    spec: dims.DimensionSpec
    source: dims.SourceFn
    tables: tuple[str, ...] = ()


DIMENSIONS = (
    DimensionJob(dims.CITY, dims.city_source, ("application_cities",)),
    DimensionJob(dims.CUSTOMER, dims.customer_source, ("sales_customers", "application_people")),
    DimensionJob(dims.EMPLOYEE, dims.employee_source, ("application_people",)),
    DimensionJob(dims.PAYMENT_METHOD, dims.payment_method_source),
    DimensionJob(dims.TRANSACTION_TYPE, dims.transaction_type_source),
    DimensionJob(dims.STOCK_ITEM, dims.stock_item_source, ("warehouse_stock_items",)),
    DimensionJob(dims.SUPPLIER, dims.supplier_source, ("application_people",)),
)
SALES_TABLES = ("sales_invoice_lines", "sales_invoices", "sales_customers", "application_people",
                "application_cities", "warehouse_stock_items")
LOOKED_UP_KEYS = ("city_key", "customer_key", "bill_to_customer_key", "stock_item_key",
                  "salesperson_key")


class ValidatedZone(Landing):
    """The validated tables in landing form, with code tables as of a batch."""

    def __init__(self, spark: SparkSession, root: str, lake_dir: str, batch_id: int):
        super().__init__(spark, root)
        self.lake_dir = lake_dir
        self.batch_id = batch_id

    def rows(self, name: str) -> DataFrame:
        return read_keyed(self.spark, f"{self.lake_dir}/validated/{SPECS[name].raw}")

    def current(self, name: str, before_micros: int | None = None,
                columns: list[str] | None = None) -> DataFrame:
        """The published version per key; earlier versions are not kept here."""
        if before_micros is not None:
            raise ValueError("the validated zone holds current versions only")
        return landing_form(self.rows(name), SPECS[name], columns)

    def images(self, schema_name: str, table: str, as_of: str | None = None) -> DataFrame:
        y, m, d, h = split_batch_id(self.batch_id)
        end = (F.to_timestamp(F.lit(as_of)) if as_of else
               F.make_timestamp(*map(F.lit, (y, m, d, h, 0, 0))) + F.expr("INTERVAL 1 HOUR"))
        return env.latest_images(self.envelopes(), schema_name, table, end)


def landing_form(rows: DataFrame, spec: IngestSpec, columns: Sequence[str] | None) -> DataFrame:
    """Validated rows under their landing names and encodings, key included."""
    return rows.select(*[encode(F.col(target), kind).alias(source)
                         for source, target, kind in spec.columns
                         if columns is None or source in columns or target == spec.key])


def _tagged(report: DataFrame, step: str, table: str, published: bool) -> DataFrame:
    return report.select(F.lit(step).alias("step"), F.lit(table).alias("table_name"),
                         "check", "check_type", "column_name", "level", "metric", "passed",
                         F.lit(published).alias("published"))


def _skipped(spark: SparkSession, step: str, table: str, rejected: Sequence[str]) -> DataFrame:
    """One failed row for a step that did not run, naming the rejected inputs."""
    return spark.range(1).select(
        F.lit(step).alias("step"), F.lit(table).alias("table_name"),
        F.lit("inputs published: " + ", ".join(rejected)).alias("check"),
        F.lit("inputs").alias("check_type"), F.lit(None).cast("string").alias("column_name"),
        F.lit("error").alias("level"), F.lit(None).cast("double").alias("metric"),
        F.lit(False).alias("passed"), F.lit(False).alias("published"))


def _last_batch(spark: SparkSession, path: str) -> int | None:
    """The newest batch that a raw or validated table holds rows of."""
    return (key_high_water_mark(read_keyed(spark, path), "batch_id")
            if table_exists(spark, path) else None)


def _first_open(last: int | None, batch_id: int) -> int:
    """First hour to take with a batch: the one after ``last``, or the batch itself."""
    return 0 if last is None else min(last + 1, batch_id)


def _outdated_lines(zone: ValidatedZone, existing: DataFrame, since: int) -> DataFrame:
    """Validated invoice lines whose stored fact row may differ from a new one.

    That is so if the line, its invoice, or the invoice's customer or salesperson
    changed from batch ``since`` on, if the package got another name, and as long
    as a dimension key is missing, since its record may have landed by now."""
    def changed(name: str, key: str) -> DataFrame:
        return (zone.rows(name).where(F.col("batch_id") >= since)
                .select(F.col(key).alias("_changed_key")).distinct())

    headers = zone.rows("sales_invoices")
    invoices = reduce(DataFrame.union, [
        headers.join(changed(name, key), F.col(role) == F.col("_changed_key"), "left_semi")
        .select(F.col("invoice_id").alias("_changed_id"))
        for name, key, role in (("sales_invoices", "invoice_id", "invoice_id"),
                                ("sales_customers", "customer_id", "customer_id"),
                                ("application_people", "person_id", "salesperson_person_id"))
    ]).distinct()
    missing = reduce(Column.__or__, [F.col(c).isNull() for c in LOOKED_UP_KEYS])
    stored = existing.select(F.col("invoice_line_id").alias("_stored_id"),
                             F.col("package").alias("_stored_package"), missing.alias("_missing"))
    lines = zone.rows("sales_invoice_lines")
    return (lines.join(invoices, F.col("invoice_id") == F.col("_changed_id"), "left")
            .join(stored, F.col("invoice_line_id") == F.col("_stored_id"), "left")
            .join(facts.package_names(zone), F.col("package_type_id") == F.col("_package_id"), "left")
            .where((F.col("batch_id") >= since) | F.col("_changed_id").isNotNull()
                   | F.col("_missing") | ~F.col("_stored_package").eqNullSafe(F.col("package")))
            .select(*lines.columns))


def _merge_sales(zone: ValidatedZone, table_path: str, batch_id: int,
                 run_dir: str) -> facts.FactResult:
    """Merge the lines that are outdated since the batch that the fact last took
    in; a rejected fact is therefore tried again next time."""
    spark = zone.spark
    existing = spark.read.parquet(table_path) if table_exists(spark, table_path) else None
    done = key_high_water_mark(existing, "batch_id") if existing is not None else None
    lines = (zone.rows("sales_invoice_lines") if done is None else
             _outdated_lines(zone, existing, _first_open(done, batch_id)))
    lines = landing_form(lines, SPECS["sales_invoice_lines"], LINE_COLUMNS)
    keys = facts.DimensionKeys(zone, (dims.Load("", None),))
    incoming = (facts.sales_fact_rows(zone, keys, lines)
                .select(*[c for c in facts.SALES_COLUMNS if c != "sale_key"])
                .withColumn("batch_id", F.lit(zone.batch_id).cast("long")))
    merged = facts.merge_fact(existing, incoming, "invoice_line_id", "sale_key")
    return facts.write_audit_publish(
        merged.withColumn("_month", F.trunc("invoice_date_key", "month")), "fact_sales",
        facts.LINE_CHECKS, run_dir, str(batch_id), ["_month"], table_path)


def run_batch(spark: SparkSession, root: str, lake_dir: str, batch_id: int,
              tables: Sequence[IngestSpec] = tuple(SPECS.values()),
              dimensions: Sequence[DimensionJob] = DIMENSIONS) -> DataFrame:
    """Run one batch through ingest, validation, dimensions and the sales fact
    of the lake at ``lake_dir``; returns the reports of every step that had work.

    Staged tables and JSON reports go to a new folder for each attempt."""
    landing = Landing(spark, root)
    run_dir = f"{lake_dir}/runs/{batch_id}-{uuid4().hex[:8]}"
    parts, rejected, newest = [], set(), batch_id
    for spec in tables:
        raw_path = f"{lake_dir}/raw/{spec.raw}"
        validated_path = f"{lake_dir}/validated/{spec.raw}"
        last = _last_batch(spark, raw_path)
        newest = max(newest, last or 0)
        raw = ingest(landing.raw(spec.landing), spec, raw_path, run_dir,
                     _first_open(last, batch_id), batch_id)
        first = _first_open(_last_batch(spark, validated_path), batch_id)
        if not raw.where(F.col("batch_id").between(first, batch_id)).isEmpty():
            report, published = validate_batch(spark, spec, raw_path, validated_path, batch_id,
                                               run_dir, first)
            parts.append(_tagged(report, "validate", spec.raw, published))
            if not published:
                rejected.add(spec.landing)
        if not table_exists(spark, validated_path):
            rejected.add(spec.landing)
    zone = ValidatedZone(spark, root, lake_dir, newest)
    load_date = "{:04d}-{:02d}-{:02d}".format(*split_batch_id(newest)[:3])
    for job in dimensions:
        name = job.spec.name
        if missing := sorted(rejected.intersection(job.tables)):
            parts.append(_skipped(spark, "dimension", name, missing))
            continue
        path = f"{lake_dir}/warehouse/{name}"
        target = spark.read.parquet(path) if table_exists(spark, path) else None
        result = dims.load_dimension(target, job.source(zone, None), job.spec, load_date, path,
                                     run_dir)
        parts.append(_tagged(result.report, "dimension", name, result.published))
    if missing := sorted(rejected.intersection(SALES_TABLES)):
        parts.append(_skipped(spark, "fact", "fact_sales", missing))
    else:
        fact = _merge_sales(zone, f"{lake_dir}/warehouse/fact_sales", batch_id, run_dir)
        parts.append(_tagged(fact.report, "fact", "fact_sales", fact.published))
    return reduce(DataFrame.unionByName, parts).select(*STEP_COLUMNS)


def warehouse_batch_run(spark: SparkSession, root: str) -> DataFrame:
    """All landing hours up to the latest one of invoice lines, run end to end
    as the first batch of a new lake."""
    lines = Landing(spark, root).raw("sales_invoice_lines")
    batch = lines.agg(F.max(batch_id_of()).alias("b")).first()["b"]
    return run_batch(spark, root, new_run_dir(spark, "warehouse_batch"), int(batch))
