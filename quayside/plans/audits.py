"""Audits: single data-quality checks, the customer suite and its gate, key,
foreign-key and row-rule audits of the source, and load monitoring of the
landing hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.operators.quality import (
    Check, foreign_key_orphans, gate_row, key_constraint_audit as key_audit, row_rule_violations,
    run_checks)
from quayside.functions.patterns import EMAIL_PATTERN, NAME_PATTERN, URL_PATTERN
from quayside.plans import sqlparts as q
from quayside.plans.ingest import hour_number
from quayside.plans.states import Landing
from quayside.sources.landing import batch_id_of


def _single(spark: SparkSession, root: str, table: str, check: Check) -> DataFrame:
    return run_checks(Landing(spark, root).raw(table), [check])


def check_size(spark: SparkSession, root: str) -> DataFrame:
    """Row count of the order landing records, repeats and versions included."""
    return _single(spark, root, "sales_orders", Check("size", assertion="value >= 1"))


def check_sum(spark: SparkSession, root: str) -> DataFrame:
    """Total invoiced quantity over the invoice-line landing records."""
    return _single(spark, root, "sales_invoice_lines",
                   Check("sum", "quantity", "value > 0", level="warning"))


def check_min_length(spark: SparkSession, root: str) -> DataFrame:
    """Shortest customer name (in characters, spaces included)."""
    return _single(spark, root, "sales_customers",
                   Check("min_length", "customername", "value >= 5", level="warning"))


def check_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mean chiller temperature, expected between 2 and 6 degrees."""
    readings = Landing(spark, root).raw("warehouse_vehicle_temperatures")
    as_double = readings.select(F.col("temperature").cast("double").alias("temperature"))
    return run_checks(as_double, [Check("mean", "temperature", "value BETWEEN 2 AND 6",
                                        level="warning")])


def check_stddev(spark: SparkSession, root: str) -> DataFrame:
    """Population standard deviation of chiller temperatures, at most 3."""
    return _single(spark, root, "warehouse_vehicle_temperatures",
                   Check("standard_deviation", "temperature", "value <= 3", level="warning"))


def check_email(spark: SparkSession, root: str) -> DataFrame:
    """Every person record holds an e-mail address."""
    return _single(spark, root, "application_people",
                   Check("email", "emailaddress", level="warning"))


def check_url(spark: SparkSession, root: str) -> DataFrame:
    """Every customer record holds a web address."""
    return _single(spark, root, "sales_customers", Check("url", "websiteurl", level="warning"))


CUSTOMER_SUITE = (Check("unique", "customerid"), Check("name", "customername", level="warning"),
                  Check("complete", "websiteurl", level="warning"))


def quality_suite_customers(spark: SparkSession, root: str) -> DataFrame:
    """The customer checks over the current customers in one pass, plus the
    gate row: passed when no error-level check failed."""
    current = Landing(spark, root).current("sales_customers")
    report = run_checks(current, CUSTOMER_SUITE)
    return report.unionByName(gate_row(report))


def key_constraint_audit(spark: SparkSession, root: str) -> DataFrame:
    """Duplicated and missing values of the source's primary and unique keys
    on the current table states."""
    t = Landing(spark, root)
    parts = [
        key_audit(t.raw("warehouse_vehicle_temperatures"), "pk_vehicle_temperatures",
                  ["vehicletemperatureid"], primary=True),
        key_audit(t.current("sales_customers", columns=["customername"]), "uq_customer_name", ["customername"], False),
        key_audit(t.current("warehouse_stock_items", columns=["stockitemname"]),
                  "uq_stock_item_name", ["stockitemname"],
                  False),
        key_audit(t.current("application_cities", columns=["cityname", "stateprovinceid"]),
                  "uq_city_in_state",
                  ["cityname", "stateprovinceid"], False),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Foreign keys audited: (name, child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    ("fk_invoice_lines_invoice", "sales_invoice_lines", "invoiceid", "sales_invoices", "invoiceid"),
    ("fk_invoices_customer", "sales_invoices", "customerid", "sales_customers", "customerid"),
    ("fk_customers_bill_to", "sales_customers", "billtocustomerid", "sales_customers", "customerid"),
    ("fk_order_lines_order", "sales_order_lines", "orderid", "sales_orders", "orderid"),
    ("fk_orders_backorder", "sales_orders", "backorderorderid", "sales_orders", "orderid"),
    ("fk_stock_transactions_item", "warehouse_stock_item_transactions", "stockitemid",
     "warehouse_stock_items", "stockitemid"),
    ("fk_customers_delivery_city", "sales_customers", "deliverycityid", "application_cities",
     "cityid"),
)


def foreign_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Orphan references per foreign key with the child records holding each."""
    t = Landing(spark, root)
    out = None
    for name, child, ccol, parent, pcol in FOREIGN_KEYS:
        part = foreign_key_orphans(t.raw(child), ccol, t.raw(parent), pcol, name)
        out = part if out is None else out.unionByName(part)
    return out


def special_deal_rule_audit(spark: SparkSession, root: str) -> DataFrame:
    """Deals breaking a row rule: exactly one pricing column set, and a unit
    price only with a stock item."""
    deals = Landing(spark, root).images("sales", "special_deals")
    set_count = (F.col("discountamount").isNotNull().cast("int")
                 + F.col("discountpercentage").isNotNull().cast("int")
                 + F.col("unitprice").isNotNull().cast("int"))
    rules = {"one_pricing": set_count == 1,
             "price_needs_item": F.col("unitprice").isNull() | F.col("stockitemid").isNotNull()}
    return row_rule_violations(deals, "specialdealid", rules).select(
        F.col("specialdealid").alias("special_deal_id"), "rule")


def batch_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per landing hour of invoice lines: records, distinct line ids and exact
    repeats."""
    lines = Landing(spark, root).raw("sales_invoice_lines").withColumn("batch_id", batch_id_of())
    per = lines.groupBy("batch_id").agg(F.count(F.lit(1)).alias("records"),
                                        F.countDistinct("invoicelineid").alias("distinct_keys"))
    distinct = lines.distinct().groupBy("batch_id").agg(F.count(F.lit(1)).alias("_distinct"))
    return per.join(distinct, "batch_id").select(
        "batch_id", "records", "distinct_keys",
        (F.col("records") - F.col("_distinct")).alias("repeats"))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landing hour: records that landed two or more hours after their
    edit hour, and the worst lateness in hours."""
    lines = Landing(spark, root).raw("sales_invoice_lines")
    edit_hour = F.floor(F.col("lasteditedwhen") / F.lit(3_600_000_000)).cast("long")
    late = lines.select(batch_id_of().alias("batch_id"),
                        (hour_number(batch_id_of()) - edit_hour).alias("lateness"))
    return (late.where(F.col("lateness") >= 2).groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("late_records"),
                 F.max("lateness").cast("long").alias("max_lateness_hours")))


def duplicate_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Per captured table: envelopes, distinct log positions, repeated
    deliveries, deletes and tombstones."""
    env = Landing(spark, root).envelopes()
    return env.groupBy("source_table").agg(
        F.count(F.lit(1)).alias("envelopes"), F.countDistinct("position").alias("positions"),
        (F.count(F.lit(1)) - F.countDistinct("position")).alias("repeated"),
        F.countDistinct(F.when(F.col("op") == "d", F.col("position"))).alias("deletes"),
        F.countDistinct(F.when(F.col("op").isNull(), F.col("position"))).alias("tombstones"))


def batch_volume_anomalies(spark: SparkSession, root: str, window_hours: int = 24,
                           sigmas: float = 3.0) -> DataFrame:
    """Landing hours whose record count departs from the preceding 24 hours'
    mean by more than three population standard deviations.

    Hours without records count 0 between the first and last hour present.
    The hour grid is bounded by the landing window's length, not by the data
    volume, so its ordered window runs on one small partition."""
    lines = Landing(spark, root).raw("sales_invoice_lines")
    counts = lines.groupBy(hour_number(batch_id_of()).alias("h")).agg(
        F.count(F.lit(1)).alias("records"))
    span = counts.agg(F.min("h").alias("lo"), F.max("h").alias("hi"))
    grid = span.select(F.explode(F.sequence("lo", "hi")).alias("h"))
    filled = grid.join(counts, "h", "left").select(
        "h", F.coalesce(F.col("records"), F.lit(0)).cast("long").alias("records"))
    w = Window.orderBy("h").rowsBetween(-window_hours, -1)
    stats = filled.select(
        "h", "records", F.count(F.lit(1)).over(w).alias("_n"),
        F.avg("records").over(w).alias("baseline_mean"),
        F.stddev_pop("records").over(w).alias("baseline_stddev"))
    ts = F.timestamp_seconds(F.col("h") * 3600)
    batch = (F.year(ts) * 1000000 + F.month(ts) * 10000 + F.dayofmonth(ts) * 100
             + F.hour(ts)).cast("long")
    diff = F.abs(F.col("records") - F.col("baseline_mean"))
    return stats.where(F.col("_n") == window_hours).select(
        batch.alias("batch_id"), "records", F.col("baseline_mean").cast("double"),
        F.col("baseline_stddev").cast("double"),
        (diff > F.lit(sigmas) * F.col("baseline_stddev")).alias("anomalous"))


# --- reference SQL (DuckDB) over the landing tables -------------------------------------------

def _check_row_sql(check: str, check_type: str, column: str | None, level: str, metric: str,
                   passed: str, source: str) -> str:
    col = "CAST(NULL AS VARCHAR)" if column is None else f"'{column}'"
    return (f"SELECT '{check}' AS \"check\", '{check_type}' AS check_type, {col} AS column_name, "
            f"'{level}' AS level, CAST({metric} AS DOUBLE) AS metric, {passed} AS passed "
            f"FROM {source}")


CHECK_SIZE_SQL = _check_row_sql("size_size", "size", None, "error", "count(*)", "count(*) >= 1",
                                "sales_orders")
CHECK_SUM_SQL = _check_row_sql("quantity_sum", "sum", "quantity", "warning", "sum(quantity)",
                               "coalesce(sum(quantity) > 0, false)", "sales_invoice_lines")
CHECK_MIN_LENGTH_SQL = _check_row_sql(
    "customername_min_length", "min_length", "customername", "warning", "min(length(customername))",
    "coalesce(min(length(customername)) >= 5, false)", "sales_customers")
CHECK_MEAN_SQL = _check_row_sql(
    "temperature_mean", "mean", "temperature", "warning", "avg(CAST(temperature AS DOUBLE))",
    "coalesce(avg(CAST(temperature AS DOUBLE)) BETWEEN 2 AND 6, false)",
    "warehouse_vehicle_temperatures")
CHECK_STDDEV_SQL = _check_row_sql(
    "temperature_standard_deviation", "standard_deviation", "temperature", "warning",
    "stddev_pop(CAST(temperature AS DOUBLE))",
    "coalesce(stddev_pop(CAST(temperature AS DOUBLE)) <= 3, false)",
    "warehouse_vehicle_temperatures")
CHECK_EMAIL_SQL = _check_row_sql(
    "emailaddress_email", "email", "emailaddress", "warning",
    f"count(*) FILTER (WHERE regexp_matches(emailaddress, '{EMAIL_PATTERN}')) / "
    "nullif(count(*), 0)",
    f"count(*) FILTER (WHERE regexp_matches(emailaddress, '{EMAIL_PATTERN}')) = count(*)",
    "application_people")
CHECK_URL_SQL = _check_row_sql(
    "websiteurl_url", "url", "websiteurl", "warning",
    f"count(*) FILTER (WHERE regexp_matches(websiteurl, '{URL_PATTERN}')) / nullif(count(*), 0)",
    f"count(*) FILTER (WHERE regexp_matches(websiteurl, '{URL_PATTERN}')) = count(*)",
    "sales_customers")

QUALITY_SUITE_CUSTOMERS_SQL = f"""
WITH {q.CUSTOMERS},
counts AS (SELECT customerid, count(*) AS n FROM customers WHERE customerid IS NOT NULL GROUP BY 1),
u AS (SELECT coalesce(sum(n) FILTER (WHERE n = 1), 0) AS once, coalesce(sum(n), 0) AS nn
      FROM counts),
checks AS (
    SELECT 'customerid_unique' AS "check", 'unique' AS check_type,
           'customerid' AS column_name, 'error' AS level,
           CAST(once AS DOUBLE) / nullif(nn, 0) AS metric, once = nn AS passed FROM u
    UNION ALL
    SELECT 'customername_name', 'name', 'customername', 'warning',
           CAST(count(*) FILTER (WHERE regexp_full_match(customername, '{NAME_PATTERN[1:-2]}'))
                AS DOUBLE) / nullif(count(*), 0),
           count(*) FILTER (WHERE regexp_full_match(customername, '{NAME_PATTERN[1:-2]}'))
           = count(*) FROM customers
    UNION ALL
    SELECT 'websiteurl_complete', 'complete', 'websiteurl', 'warning',
           CAST(count(websiteurl) AS DOUBLE) / nullif(count(*), 0),
           count(websiteurl) = count(*) FROM customers)
SELECT * FROM checks
UNION ALL
SELECT 'gate', 'gate', CAST(NULL AS VARCHAR), 'error', CAST(NULL AS DOUBLE),
       count(*) FILTER (WHERE level = 'error' AND NOT passed) = 0 FROM checks
"""

KEY_CONSTRAINT_AUDIT_SQL = f"""
WITH {q.CUSTOMERS}, {q.ITEMS}, {q.CITIES},
pk AS (SELECT vehicletemperatureid IS NULL AS null_key, count(*) AS n
       FROM warehouse_vehicle_temperatures GROUP BY vehicletemperatureid, null_key),
uc AS (SELECT count(*) AS n FROM customers WHERE customername IS NOT NULL GROUP BY customername),
ui AS (SELECT count(*) AS n FROM items WHERE stockitemname IS NOT NULL GROUP BY stockitemname),
ucs AS (SELECT count(*) AS n FROM cities WHERE cityname IS NOT NULL AND stateprovinceid IS NOT NULL
        GROUP BY cityname, stateprovinceid)
SELECT 'pk_vehicle_temperatures' AS constraint_name,
       count(*) FILTER (WHERE NOT null_key AND n > 1) AS duplicate_keys,
       CAST(coalesce(sum(n) FILTER (WHERE NOT null_key AND n > 1), 0) AS BIGINT) AS duplicate_rows,
       CAST(coalesce(sum(n) FILTER (WHERE null_key), 0) AS BIGINT) AS null_rows FROM pk
UNION ALL SELECT 'uq_customer_name', count(*) FILTER (WHERE n > 1),
       CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT), 0 FROM uc
UNION ALL SELECT 'uq_stock_item_name', count(*) FILTER (WHERE n > 1),
       CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT), 0 FROM ui
UNION ALL SELECT 'uq_city_in_state', count(*) FILTER (WHERE n > 1),
       CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT), 0 FROM ucs
"""

FOREIGN_KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS foreign_key, c.{ccol} AS orphan_value, count(*) AS child_rows "
    f"FROM {child} c WHERE c.{ccol} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{ccol}) GROUP BY c.{ccol}"
    for name, child, ccol, parent, pcol in FOREIGN_KEYS)

SPECIAL_DEAL_RULE_AUDIT_SQL = f"""
WITH {q.images("deals", "sales", "special_deals", {
    "specialdealid": "BIGINT", "stockitemid": "BIGINT", "discountamount": "DECIMAL(18,2)",
    "discountpercentage": "DECIMAL(18,3)", "unitprice": "DECIMAL(18,2)"})}
SELECT specialdealid AS special_deal_id, 'one_pricing' AS rule FROM deals
WHERE (CAST(discountamount IS NOT NULL AS INTEGER) + CAST(discountpercentage IS NOT NULL AS INTEGER)
       + CAST(unitprice IS NOT NULL AS INTEGER)) <> 1
UNION ALL
SELECT specialdealid, 'price_needs_item' FROM deals
WHERE unitprice IS NOT NULL AND stockitemid IS NULL
"""

BATCH_ROW_COUNTS_SQL = f"""
WITH r AS (SELECT {q.BATCH} AS batch_id, count(*) AS records,
                  count(DISTINCT invoicelineid) AS distinct_keys
           FROM sales_invoice_lines GROUP BY 1),
d AS (SELECT {q.BATCH} AS batch_id, count(*) AS n FROM (SELECT DISTINCT * FROM sales_invoice_lines)
      GROUP BY 1)
SELECT CAST(r.batch_id AS BIGINT) AS batch_id, r.records, r.distinct_keys, r.records - d.n AS repeats
FROM r JOIN d ON d.batch_id = r.batch_id
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH x AS (SELECT CAST({q.BATCH} AS BIGINT) AS batch_id,
                  CAST(epoch(make_timestamp(year, month, day, hour, 0, 0)) / 3600 AS BIGINT)
                  - CAST(floor(lasteditedwhen / 3600000000) AS BIGINT) AS lateness
           FROM sales_invoice_lines)
SELECT batch_id, count(*) AS late_records, max(lateness) AS max_lateness_hours
FROM x WHERE lateness >= 2 GROUP BY 1
"""

DUPLICATE_DELIVERY_REPORT_SQL = """
SELECT source_table, count(*) AS envelopes, count(DISTINCT position) AS positions,
       count(*) - count(DISTINCT position) AS repeated,
       count(DISTINCT position) FILTER (WHERE op = 'd') AS deletes,
       count(DISTINCT position) FILTER (WHERE op IS NULL) AS tombstones
FROM change_envelopes GROUP BY 1
"""

BATCH_VOLUME_ANOMALIES_SQL = """
WITH c AS (SELECT CAST(epoch(make_timestamp(year, month, day, hour, 0, 0)) / 3600 AS BIGINT) AS h,
                  count(*) AS records FROM sales_invoice_lines GROUP BY 1),
grid AS (SELECT unnest(range(min(h), max(h) + 1)) AS h FROM c),
f AS (SELECT g.h, coalesce(c.records, 0) AS records FROM grid g LEFT JOIN c ON c.h = g.h),
w AS (SELECT h, records,
             count(*) OVER (ORDER BY h ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS n,
             avg(records) OVER (ORDER BY h ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS m,
             stddev_pop(records) OVER (ORDER BY h ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS s
      FROM f)
SELECT CAST(strftime(make_timestamp(h * 3600000000), '%Y%m%d%H') AS BIGINT) AS batch_id,
       CAST(records AS BIGINT) AS records, CAST(m AS DOUBLE) AS baseline_mean,
       CAST(s AS DOUBLE) AS baseline_stddev, abs(records - m) > 3 * s AS anomalous
FROM w WHERE n = 24
"""
