"""Landing to raw to validated: ingest, validate-audit-publish and replays.

Ingest (one job for every captured table): read the landing hours of a batch
range, decode and rename by the table's spec, stamp each record with its
batch id, keep per key the latest version by (ordering column, batch id), and
upsert into the raw table so that an older version never replaces a newer
one. Because that rule only ever keeps the greatest (order, batch) pair,
running hours one by one in ascending order, running a range at once, and
replaying any hour again all give the same raw table. An hour with no folder
or no records changes nothing. New landing columns are added to the raw table.

Validate (per batch): the raw rows stamped with the batch are upserted into a
candidate copy of the validated table, the whole candidate is audited, the
report is written as JSON per table and batch, and the candidate is published
only when no error-level check failed; a failed batch leaves the validated
table's rows and schema as they were.

Replaying validation over many hours would be thousands of tiny jobs, so
``replay_validation`` computes every hour's audit at once. The candidate of
hour b is the validated state before b with b's stamped rows replacing their
keys; a published row of a key stays in the candidates of the hours between
its key's consecutive stamps. Those spans are intervals of hour numbers, and
per-hour counts, maxima and minima over them come from ``intervals.stab``.
Whether hour b publishes depends only on earlier hours' decisions, so the
decisions are iterated to their unique fixed point, starting from the
decisions that look at b's own rows only (almost always already exact).
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.decode import decode_epoch_micros, decode_flag, micros_of_date
from quayside.operators.intervals import stab
from quayside.operators.latest import latest_per_key
from quayside.operators.quality import SHARE_TYPES, Check, assertion_holds, audit, row_passes
from quayside.plans import sqlparts as q
from quayside.plans.specs import (
    CUSTOMER_TRANSACTIONS, CUSTOMERS, INVOICE_LINES, IngestSpec, map_columns)
from quayside.plans.states import Landing
from quayside.session import new_run_dir
from quayside.sources.landing import HOUR_COLUMNS, batch_id_of, batch_range_filter, read_table
from quayside.sources.tables import (
    append_table, publish, read_or_empty, stage, table_exists, upsert_latest,
    upsert_rows, write_report)

log = logging.getLogger(__name__)


# --- ingest -------------------------------------------------------------------------------

def decoded_records(landing: DataFrame, spec: IngestSpec, first: int | None = None,
                    last: int | None = None) -> DataFrame:
    """Landing records of hours first..last, decoded, renamed and stamped
    with ``batch_id``."""
    rows = landing.where(batch_range_filter(first, last)).withColumn("_batch", batch_id_of())
    mapped = map_columns(rows, spec)
    extras = [c for c in mapped.columns if c not in spec.target_names() and c != "_batch"]
    if len(extras) >= 2:
        log.warning("%s: %d new landing columns %s", spec.raw, len(extras), extras)
    return mapped.select(*spec.target_names(), *extras, F.col("_batch").alias("batch_id"))


KEY_RANGE = 1_000_000   # keys per raw-table partition
RANGE_COLUMN = "_key_range"


def key_range(c: Column) -> Column:
    """The raw-table partition of a key: consecutive ranges of integral keys.

    Ids grow with time, so an hour's batch lands mostly in the newest ranges;
    late corrections touch a few older ones."""
    return F.floor(c.cast("long") / F.lit(KEY_RANGE)).cast("long")


def in_ranges_of(rows: DataFrame, column: str = RANGE_COLUMN) -> Column:
    """Whether a stored row lies in a key range, or another partition, that ``rows`` touch.

    The range numbers (one per million keys at most) become literals, so that
    the scan prunes the other partitions before it starts."""
    touched = [r[0] for r in rows.select(column).distinct().collect()]
    known = F.col(column).isin([r for r in touched if r is not None])
    return F.coalesce(known, F.lit(None in touched))


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    """A raw or validated table with every column any of its key-range
    partitions gained, without its partition column."""
    return spark.read.option("mergeSchema", "true").parquet(path).drop(RANGE_COLUMN)


def ingest(landing: DataFrame, spec: IngestSpec, raw_path: str, work_dir: str,
           first: int | None = None, last: int | None = None) -> DataFrame:
    """Upsert the landing hours first..last into the raw table at ``raw_path``
    and return the raw table read back. Empty hours change nothing.

    The raw table is partitioned by key range. Only the ranges the batch
    touches are read, merged and rewritten (dynamic partition overwrite from
    a staged copy), so an hourly ingest costs the touched ranges, not the
    whole table."""
    spark = landing.sparkSession
    batch = decoded_records(landing, spec, first, last)
    if batch.isEmpty():
        if table_exists(spark, raw_path):
            return read_keyed(spark, raw_path)
        return spark.createDataFrame([], batch.schema)
    upsert_ranges(batch, spec.key, [spec.order, "batch_id"], raw_path,
                  f"{work_dir}/staging/{spec.raw}-{uuid.uuid4().hex[:8]}")
    return read_keyed(spark, raw_path)


def upsert_ranges(batch: DataFrame, key: str, order: Sequence[str], path: str,
                  staging: str) -> int:
    """Merge records into the table at ``path``, made if absent, which keeps each
    key's greatest ``order``; only the key ranges the records touch are rewritten.

    Returns the number of rows written, counted while they are."""
    spark = batch.sparkSession
    written = Observation()
    rows = F.count(F.lit(1)).alias("rows")
    latest = latest_per_key(batch, [key], order).withColumn(RANGE_COLUMN, key_range(F.col(key)))
    if table_exists(spark, path):
        stored = spark.read.option("mergeSchema", "true").parquet(path)
        latest = stage(latest, f"{staging}/batch")
        merged = upsert_latest(stored.where(in_ranges_of(latest)), latest, [key], order)
        latest = stage(merged.observe(written, rows), f"{staging}/merged", [RANGE_COLUMN])
    else:
        latest = latest.observe(written, rows)
    publish(latest, path, [RANGE_COLUMN])
    return written.get["rows"]


def landing_hours(landing: DataFrame) -> list[int]:
    """The batch ids present in a landing table, ascending. Bounded by the
    number of hours in the landing window, not by the data volume."""
    rows = landing.select(batch_id_of().alias("b")).distinct().orderBy("b").collect()
    return [int(r["b"]) for r in rows]


def ingest_landing_hour(spark: SparkSession, root: str) -> DataFrame:
    """Invoice lines landed into a keyed raw table, latest version per line.

    The first hour is ingested alone, the remaining hours as one catch-up
    range, and the first hour is then replayed to show that replaying an older
    batch changes nothing."""
    landing = read_table(spark, root, "sales_invoice_lines")
    run_dir = new_run_dir(spark, "ingest")
    raw_path = f"{run_dir}/raw/{INVOICE_LINES.raw}"
    first = landing.agg(F.min(batch_id_of()).alias("b")).first()["b"]
    if first is None:
        return read_or_empty(spark, raw_path, decoded_records(landing, INVOICE_LINES).schema)
    ingest(landing, INVOICE_LINES, raw_path, run_dir, first, first)
    ingest(landing, INVOICE_LINES, raw_path, run_dir, first + 1, None)
    return ingest(landing, INVOICE_LINES, raw_path, run_dir, first, first)


REINGEST_COLUMNS = ("customer_id", "customer_name", "bill_to_customer_id", "customer_category_id",
                    "buying_group_id", "credit_limit", "account_opened_date", "is_on_credit_hold",
                    "delivery_city_id", "delivery_postal_code", "valid_from", "valid_to")


def reingest_late_hours(spark: SparkSession, root: str, cutoff: str = "2025-01-01") -> DataFrame:
    """Customers ingested for every hour before the cutoff, then every hour
    replayed after late files arrived; each key ends at its newest version."""
    landing = read_table(spark, root, "sales_customers")
    run_dir = new_run_dir(spark, "reingest")
    raw_path = f"{run_dir}/raw/{CUSTOMERS.raw}"
    y, m, d = (int(x) for x in cutoff.split("-"))
    last_before = int(f"{y:04d}{m:02d}{d:02d}00") - 1
    ingest(landing, CUSTOMERS, raw_path, run_dir, None, last_before)
    raw = ingest(landing, CUSTOMERS, raw_path, run_dir, None, None)
    return raw.select(*REINGEST_COLUMNS)


def raw_state_as_of(spark: SparkSession, root: str, instant: str = "2025-07-01") -> DataFrame:
    """Invoices as the raw table stood at an instant: per invoice, the latest
    version edited before it."""
    t = Landing(spark, root)
    state = t.current("sales_invoices", micros_of_date(instant), [
        "customerid", "invoicedate", "iscreditnote", "confirmeddeliverytime", "lasteditedwhen"])
    return state.select(
        F.col("invoiceid").alias("invoice_id"), F.col("customerid").alias("customer_id"),
        F.date_from_unix_date("invoicedate").alias("invoice_date"),
        decode_flag("iscreditnote").alias("is_credit_note"),
        decode_epoch_micros("confirmeddeliverytime").alias("confirmed_delivery_time"),
        decode_epoch_micros("lasteditedwhen").alias("last_edited_when"))


# --- validate, audit, publish ---------------------------------------------------------------

def validate_batch(spark: SparkSession, spec: IngestSpec, raw_path: str, validated_path: str,
                   batch_id: int, work_dir: str,
                   first: int | None = None) -> tuple[DataFrame, bool]:
    """Promote one raw batch, or the batches from ``first`` to ``batch_id``, to
    the validated zone through an audited candidate.

    The validated table is partitioned by key range like the raw table. The
    key ranges the batch touches are merged and staged; the candidate is those
    staged ranges together with the untouched ranges of the validated table,
    and the whole candidate is audited. Publishing overwrites only the touched
    ranges, so a failed audit leaves the table's rows and schema as they were
    and a passing one writes only what changed. Returns the report and whether
    the candidate was published."""
    raw = read_keyed(spark, raw_path)
    rows = (raw.where(F.col("batch_id").between(batch_id if first is None else first, batch_id))
            .withColumn(RANGE_COLUMN, key_range(F.col(spec.key))))
    staging = f"{work_dir}/candidates/{spec.raw}/batch={batch_id}"
    if table_exists(spark, validated_path):
        stored = spark.read.option("mergeSchema", "true").parquet(validated_path)
        touched = in_ranges_of(rows)
        changed = stage(upsert_rows(stored.where(touched), rows, [spec.key]), staging,
                        [RANGE_COLUMN])
        untouched = stored.where(~touched)
        candidate = changed.unionByName(untouched, allowMissingColumns=True)
    else:
        changed = stage(rows, staging, [RANGE_COLUMN])
        candidate = changed
    report, published = audit(candidate.drop(RANGE_COLUMN), spec.checks)
    write_report(report, f"{work_dir}/reports/{spec.raw}/batch={batch_id}")
    if published:
        publish(changed, validated_path, [RANGE_COLUMN])
    return report, published


def hour_number(batch: Column) -> Column:
    """Hours since 1970-01-01 00:00 UTC of a batch id YYYYMMDDHH."""
    ts = F.make_timestamp((batch / 1000000).cast("int"), (batch / 10000 % 100).cast("int"),
                          (batch / 100 % 100).cast("int"), (batch % 100).cast("int"),
                          F.lit(0), F.lit(0))
    return F.floor(F.unix_seconds(ts) / 3600).cast("long")


def stamped_rows(records: DataFrame, key: str, order: str) -> DataFrame:
    """The rows each hour writes into the raw table, in hour order.

    Within an hour the latest version per key is kept (a combinable
    aggregate); it is written (stamped with that hour) when its ordering value
    is at least every earlier hour's. The running maximum is a window per key
    over those per-hour rows, so a key's window holds at most one row per
    landing hour: its size is bounded by the calendar span of the replay, not
    by how many records the key has. Adds ``_hour_no``, the hour's number since
    1970."""
    per_hour = latest_per_key(records, [key, "batch_id"], [order])
    prior = Window.partitionBy(key).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    best_before = F.max(F.col(order)).over(prior)
    wins = per_hour.withColumn(
        "_wins", best_before.isNull() | F.coalesce(F.col(order) >= best_before, F.lit(False)))
    return (wins.where("_wins").drop("_wins")
            .withColumn("_hour_no", hour_number(F.col("batch_id"))))


HOUR_LEVELS = 21  # hour numbers since 1970 fit in 2^21 until the year 2209
REPLAY_TYPES = (SHARE_TYPES | {"max", "min", "size"})


def _row_value(check: Check) -> Column | None:
    """Per-row value a check aggregates: 1/0 for row-share checks, the
    column for max and min, nothing for size and key uniqueness."""
    if check.type in ("max", "min"):
        return F.col(check.column).cast("double")
    if check.type in ("size", "unique"):
        return None
    return F.when(row_passes(check), F.lit(1)).otherwise(F.lit(0)).cast("long")


def _audit_hours(stamps: DataFrame, hours: DataFrame, published: DataFrame, spec: IngestSpec,
                 checks: Sequence[Check]) -> DataFrame:
    """Metrics of every check over every hour's candidate, given which hours
    publish. ``published`` has (batch_id, published)."""
    key = spec.key
    values = {f"_f{i}": v for i, c in enumerate(checks) if (v := _row_value(c)) is not None}
    kinds = {f"_f{i}": (c.type if c.type in ("max", "min") else "sum")
             for i, c in enumerate(checks) if f"_f{i}" in values}
    rows = stamps.join(published, "batch_id", "left").select(
        key, "batch_id", "_hour_no", F.coalesce("published", F.lit(False)).alias("_pub"),
        *[v.alias(n) for n, v in values.items()])
    # What each key holds in the validated table after each of its stamps,
    # visible to the candidates of the hours up to its next stamp.
    w = Window.partitionBy(key).orderBy("batch_id")
    held = F.struct(*[F.col(n) for n in values], F.lit(True).alias("_present"))
    spans = rows.select(
        F.last(F.when(F.col("_pub"), held), ignorenulls=True)
        .over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_held"),
        (F.col("_hour_no") + 1).alias("_lo"),
        F.coalesce(F.lead("_hour_no").over(w) - 1,
                   F.lit((1 << HOUR_LEVELS) - 1).cast("long")).alias("_hi"))
    intervals = spans.where(F.col("_held").isNotNull()).select("_lo", "_hi", "_held.*")
    aggs = [("_held_n", "count", "_present")] + [(f"h{n}", kinds[n], n) for n in values]
    held_by_hour = stab(intervals, "_lo", "_hi", hours, "_hour_no", aggs, HOUR_LEVELS)
    own = rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("_own_n"),
        *[{"max": F.max, "min": F.min, "sum": F.sum}[kinds[n]](F.col(n)).alias(f"o{n}")
          for n in values])
    per_hour = hours.join(held_by_hour, "_hour_no", "left").join(own, "batch_id", "left")
    total = F.coalesce(F.col("_held_n"), F.lit(0)) + F.coalesce(F.col("_own_n"), F.lit(0))
    base = per_hour.withColumn("_total", total)
    rows_out = []
    for i, c in enumerate(checks):
        n = f"_f{i}"
        if c.type == "unique":
            metric, passed = F.when(F.col("_total") > 0, F.lit(1.0)), F.lit(True)
        elif c.type == "size":
            metric, passed = F.col("_total").cast("double"), None
        elif c.type in ("max", "min"):
            pick = F.greatest if c.type == "max" else F.least
            metric, passed = pick(F.col(f"h{n}"), F.col(f"o{n}")), None
        else:
            good = F.coalesce(F.col(f"h{n}"), F.lit(0)) + F.coalesce(F.col(f"o{n}"), F.lit(0))
            metric = F.try_divide(good.cast("double"), F.col("_total").cast("double"))
            passed = good == F.col("_total")
        base = base.withColumn(f"_m{i}", metric.cast("double"))
        if passed is None:
            nonnull = F.lit(True) if c.type == "size" else F.col(f"_m{i}").isNotNull()
            passed = F.coalesce(nonnull & assertion_holds(c.assertion, f"_m{i}"), F.lit(False))
        rows_out.append(F.struct(F.lit(i).alias("_idx"), F.lit(c.name).alias("check"),
                                 F.lit(c.type).alias("check_type"),
                                 F.lit(c.column).cast("string").alias("column_name"),
                                 F.lit(c.level).alias("level"), F.col(f"_m{i}").alias("metric"),
                                 passed.alias("passed")))
    return base.select("batch_id", F.inline(F.array(*rows_out)))


def _decisions(report: DataFrame) -> DataFrame:
    return report.groupBy("batch_id").agg(
        (F.count_if((F.col("level") == "error") & ~F.col("passed")) == 0).alias("published"))


def replay_validation(records: DataFrame, spec: IngestSpec,
                      work_dir: str) -> tuple[DataFrame, DataFrame]:
    """Every landing hour's validation at once, as if run hour by hour.

    ``records`` are the decoded landing records with ``batch_id``. Returns the
    report (one row per hour and check, with ``published``) and the final
    validated table. Each round settles at least the earliest open hour, so the
    rounds end by themselves."""
    checks = list(spec.checks)
    for c in checks:
        if c.type not in REPLAY_TYPES or (c.type == "unique" and c.column != spec.key):
            raise ValueError(f"replayed validation does not support {c.name}")
    base = f"{work_dir}/replay/{spec.raw}"
    stamps = stage(stamped_rows(records, spec.key, spec.order), f"{base}/stamps")
    hours = stage(records.select("batch_id").distinct()
                  .withColumn("_hour_no", hour_number(F.col("batch_id"))), f"{base}/hours")
    # Start from each hour's decision on its own rows, nothing validated before.
    nothing = hours.select("batch_id", F.lit(False).alias("published"))
    decisions = stage(_decisions(_audit_hours(stamps, hours, nothing, spec, checks)),
                      f"{base}/decisions-0")
    for round_no in count(1):
        report = stage(_audit_hours(stamps, hours, decisions, spec, checks),
                       f"{base}/report-{round_no}")
        new = _decisions(report)
        changed = (new.alias("n").join(decisions.alias("o"), "batch_id")
                   .where(F.col("n.published") != F.col("o.published")).limit(1).count())
        if changed == 0:
            break
        decisions = stage(new, f"{base}/decisions-{round_no}")
    final_report = report.join(decisions, "batch_id")
    published_rows = stamps.join(decisions.where("published"), "batch_id", "left_semi")
    validated = latest_per_key(published_rows.drop("_hour_no"), [spec.key], ["batch_id"])
    return final_report, validated


def write_batch_reports(report: DataFrame, location: str) -> None:
    """JSON reports of many batches, one dataset per table: rows carry their
    batch id, sorted by batch and check, in one folder per month of batches
    (a folder per hour would cost a file per hour for a few rows each)."""
    month = (F.col("batch_id") / 10000).cast("long").alias("report_month")
    (report.select("*", month).repartition("report_month").sortWithinPartitions("batch_id", "check")
     .write.mode("overwrite").partitionBy("report_month").json(location))


VALIDATION_REPORT_COLUMNS = ("batch_id", "check", "check_type", "column_name", "level", "metric",
                             "passed", "published")


def validate_publish_batch(spark: SparkSession, root: str) -> DataFrame:
    """Customer-ledger hours ingested and promoted to the validated zone only
    when their whole candidate passes the error checks; every check of every
    hour is reported, and JSON reports are written per table and hour."""
    landing = read_table(spark, root, "sales_customer_transactions")
    run_dir = new_run_dir(spark, "validate")
    spec = CUSTOMER_TRANSACTIONS
    records = decoded_records(landing, spec)
    report, validated = replay_validation(records, spec, run_dir)
    report = stage(report.select(*VALIDATION_REPORT_COLUMNS), f"{run_dir}/staging/report")
    write_batch_reports(report, f"{run_dir}/reports/{spec.raw}")
    stage(validated, f"{run_dir}/validated/{spec.raw}")
    return report


# --- plain writes ----------------------------------------------------------------------------

TABLE_APPEND_COLUMNS = ("orderid", "customerid", "orderdate", "lasteditedwhen", *HOUR_COLUMNS)


def table_append(spark: SparkSession, root: str) -> DataFrame:
    """A table of the 2024 order records, then the other years appended with
    columns aligned by name; rows already present never change."""
    orders = read_table(spark, root, "sales_orders").select(*TABLE_APPEND_COLUMNS)
    run_dir = new_run_dir(spark, "append")
    path = f"{run_dir}/orders"
    append_table(orders.where(F.col("year") == 2024), path)
    later = orders.where(~F.col("year").eqNullSafe(F.lit(2024)))
    append_table(later.select(*reversed(TABLE_APPEND_COLUMNS)), path)
    return spark.read.parquet(path).select(*TABLE_APPEND_COLUMNS)


# --- reference SQL (DuckDB) over the landing tables -------------------------------------------

def _micros(col: str) -> str:
    return (f"CASE WHEN {col} >= 253402300800000000 THEN TIMESTAMP '9999-12-31 23:59:59.999999' "
            f"ELSE make_timestamp({col}) END")


INGEST_LANDING_HOUR_SQL = f"""
WITH {q.latest("l", "sales_invoice_lines", "invoicelineid", "lasteditedwhen")}
SELECT invoicelineid AS invoice_line_id, invoiceid AS invoice_id, stockitemid AS stock_item_id,
       description, packagetypeid AS package_type_id, quantity,
       CAST(unitprice AS DECIMAL(18,2)) AS unit_price, CAST(taxrate AS DECIMAL(18,3)) AS tax_rate,
       CAST(taxamount AS DECIMAL(18,2)) AS tax_amount,
       CAST(lineprofit AS DECIMAL(18,2)) AS line_profit,
       CAST(extendedprice AS DECIMAL(18,2)) AS extended_price, lasteditedby AS last_edited_by,
       {_micros("lasteditedwhen")} AS last_edited_when, CAST({q.BATCH} AS BIGINT) AS batch_id
FROM l
"""

REINGEST_LATE_HOURS_SQL = f"""
WITH {q.CUSTOMERS}
SELECT customerid AS customer_id, customername AS customer_name,
       billtocustomerid AS bill_to_customer_id, customercategoryid AS customer_category_id,
       buyinggroupid AS buying_group_id, CAST(creditlimit AS DECIMAL(18,2)) AS credit_limit,
       {q.day("accountopeneddate")} AS account_opened_date,
       coalesce(isoncredithold = 1, false) AS is_on_credit_hold, deliverycityid AS delivery_city_id,
       deliverypostalcode AS delivery_postal_code, {_micros("validfrom")} AS valid_from,
       {_micros("validto")} AS valid_to
FROM customers
"""

RAW_STATE_AS_OF_SQL = f"""
WITH {q.latest("i", "sales_invoices", "invoiceid", "lasteditedwhen",
               "lasteditedwhen < epoch_us(TIMESTAMP '2025-07-01')")}
SELECT invoiceid AS invoice_id, customerid AS customer_id, {q.day("invoicedate")} AS invoice_date,
       coalesce(iscreditnote = 1, false) AS is_credit_note,
       {_micros("confirmeddeliverytime")} AS confirmed_delivery_time,
       {_micros("lasteditedwhen")} AS last_edited_when
FROM i
"""

TABLE_APPEND_SQL = """
SELECT orderid, customerid, orderdate, lasteditedwhen, year, month, day, hour FROM sales_orders
"""
