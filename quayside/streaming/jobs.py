"""Structured Streaming jobs over the landing tables.

Every job runs with a checkpoint and is run to the end of the available
input, stopped and restarted once from its checkpoint; the restart reprocesses
nothing and double-counts nothing. No watermark is set: late records, however
late, still count, so the state of stateful operators grows with the key
space (RocksDB state store recommended).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.decode import decode_epoch_micros
from quayside.operators.latest import latest_per_key
from quayside.plans import sqlparts as q
from quayside.plans.specs import ORDERS, map_columns
from quayside.session import new_run_dir
from quayside.sources.landing import batch_id_of
from quayside.streaming.feeds import KeyedMergeSink, run_to_end, stream_table


def _run_keyed(stream: DataFrame, mode: str, sink: KeyedMergeSink, checkpoint: str) -> DataFrame:
    writer = stream.writeStream.outputMode(mode).foreachBatch(sink)
    run_to_end(writer, checkpoint)
    return sink.compact(stream.sparkSession)


# --- raw ingest from a stream ---------------------------------------------------------------

ORDER_RAW_COLUMNS = tuple(t for _, t, _ in ORDERS.columns)


def stream_ingest_raw(spark: SparkSession, root: str) -> DataFrame:
    """Order records streamed into the raw table: each micro-batch keeps the
    newest version per order and upserts it unless the stored row is newer, so
    any batching gives the batch ingest's table."""
    run_dir = new_run_dir(spark, "stream_ingest")
    stream = stream_table(spark, root, "sales_orders").withColumn("batch_id", batch_id_of())
    decoded = map_columns(stream, ORDERS)
    order = [ORDERS.order, "batch_id"]
    sink = KeyedMergeSink(f"{run_dir}/raw/{ORDERS.raw}", f"{run_dir}/staging",
                          lambda df: latest_per_key(df, [ORDERS.key], order), [ORDERS.key])
    raw = _run_keyed(decoded, "append", sink, f"{run_dir}/checkpoints/ingest")
    return raw.select(*ORDER_RAW_COLUMNS)


# --- event-time totals -------------------------------------------------------------------------

def stream_hourly_line_totals(spark: SparkSession, root: str) -> DataFrame:
    """Invoice-line records per hour of edit time: distinct records, distinct
    lines and quantity, keeping late records in their own hour."""
    run_dir = new_run_dir(spark, "stream_line_totals")
    lines = stream_table(spark, root, "sales_invoice_lines").dropDuplicates()
    per_line = (lines.withColumn("window_start", F.window(decode_epoch_micros("lasteditedwhen"),
                                                          "1 hour").start)
                .groupBy("window_start", "invoicelineid")
                .agg(F.count(F.lit(1)).alias("records"), F.sum("quantity").alias("quantity")))
    keys = ["window_start", "invoicelineid"]
    sink = KeyedMergeSink(f"{run_dir}/per_line", f"{run_dir}/staging",
                          lambda df: latest_per_key(df, keys, ["records"]), keys)
    table = _run_keyed(per_line, "update", sink, f"{run_dir}/checkpoints/totals")
    return table.groupBy("window_start").agg(
        F.sum("records").cast("long").alias("records"), F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("quantity"))


def stream_chiller_alerts(spark: SparkSession, root: str, limit: str = "8.00") -> DataFrame:
    """Ten-minute windows per van and sensor whose warmest reading exceeds the
    limit, with the readings in the window and the first reading above it."""
    run_dir = new_run_dir(spark, "stream_chiller")
    readings = stream_table(spark, root, "warehouse_vehicle_temperatures")
    when = F.col("recordedwhen").cast("timestamp")
    above = F.col("temperature") > F.lit(limit).cast("decimal(10,2)")
    per_window = (readings.withColumn("window_start", F.window(when, "10 minutes").start)
                  .groupBy(F.col("vehicleregistration").alias("vehicle_registration"),
                           F.col("chillersensornumber").alias("chiller_sensor_number"),
                           "window_start")
                  .agg(F.count(F.lit(1)).alias("readings"),
                       F.max("temperature").alias("max_temperature"),
                       F.min(F.when(above, when)).alias("first_above")))
    keys = ["vehicle_registration", "chiller_sensor_number", "window_start"]
    sink = KeyedMergeSink(f"{run_dir}/windows", f"{run_dir}/staging",
                          lambda df: latest_per_key(df, keys, ["readings"]), keys)
    table = _run_keyed(per_window, "update", sink, f"{run_dir}/checkpoints/chiller")
    return table.where(F.col("max_temperature") > F.lit(limit).cast("decimal(10,2)")).select(
        *keys, "readings", F.col("max_temperature").cast("decimal(10,2)"), "first_above")


def stream_stock_balance(spark: SparkSession, root: str) -> DataFrame:
    """Running stock balance per item from the movement stream; each movement
    id counts once however often it arrives."""
    run_dir = new_run_dir(spark, "stream_stock")
    moves = stream_table(spark, root, "warehouse_stock_item_transactions").dropDuplicates(
        ["stockitemtransactionid"])
    balance = moves.groupBy(F.col("stockitemid").alias("stock_item_id")).agg(
        F.sum("quantity").alias("balance"), F.count_if(F.col("quantity") < 0).alias("issues"),
        F.count_if(F.col("quantity") > 0).alias("receipts"),
        F.max("transactionoccurredwhen").alias("_last"), F.count(F.lit(1)).alias("_n"))
    sink = KeyedMergeSink(f"{run_dir}/balances", f"{run_dir}/staging",
                          lambda df: latest_per_key(df, ["stock_item_id"], ["_n"]),
                          ["stock_item_id"])
    table = _run_keyed(balance, "update", sink, f"{run_dir}/checkpoints/stock")
    return table.select("stock_item_id", F.col("balance").cast("decimal(28,3)"),
                        F.col("issues").cast("long"), F.col("receipts").cast("long"),
                        decode_epoch_micros("_last").alias("last_movement"))


def stream_dedup_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Change envelopes passed on once per log position, across a restart."""
    run_dir = new_run_dir(spark, "stream_dedup")
    envelopes = stream_table(spark, root, "change_envelopes").dropDuplicates(["position"])
    out = f"{run_dir}/changes"
    writer = (envelopes.select("position", "source_table", "op",
                               F.col("ts").cast("timestamp").alias("ts"))
              .writeStream.format("parquet").outputMode("append").option("path", out))
    run_to_end(writer, f"{run_dir}/checkpoints/dedup")
    return spark.read.parquet(out)


def stream_order_invoice_match(spark: SparkSession, root: str) -> DataFrame:
    """Orders and invoices joined as two streams on the order id; each pair
    keeps the dates of the newest order and invoice versions seen."""
    run_dir = new_run_dir(spark, "stream_match")
    orders = stream_table(spark, root, "sales_orders").select(
        F.col("orderid").alias("order_id"), F.col("orderdate").alias("_odate"),
        F.col("lasteditedwhen").alias("_olew"))
    invoices = stream_table(spark, root, "sales_invoices").where(
        F.col("orderid").isNotNull()).select(
        F.col("orderid").alias("_inv_order"), F.col("invoiceid").alias("invoice_id"),
        F.col("invoicedate").alias("_idate"), F.col("lasteditedwhen").alias("_ilew"))
    pairs = orders.join(invoices, F.col("order_id") == F.col("_inv_order"), "inner").select(
        "order_id", "invoice_id",
        F.struct(F.col("_olew").alias("lew"), F.col("_odate").alias("d")).alias("o"),
        F.struct(F.col("_ilew").alias("lew"), F.col("_idate").alias("d")).alias("i"))
    keys = ["order_id", "invoice_id"]

    def newest(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(F.max("o").alias("o"), F.max("i").alias("i"))
    sink = KeyedMergeSink(f"{run_dir}/pairs", f"{run_dir}/staging", newest, keys)
    table = _run_keyed(pairs, "append", sink, f"{run_dir}/checkpoints/match")
    order_date = F.date_from_unix_date(F.col("o.d"))
    invoice_date = F.date_from_unix_date(F.col("i.d"))
    return table.select(*keys, order_date.alias("order_date"), invoice_date.alias("invoice_date"),
                        F.datediff(invoice_date, order_date).alias("days_between"))


# --- reference SQL (DuckDB): the batch result each stream must reach -----------------------------

def _micros(col: str) -> str:
    return (f"CASE WHEN {col} >= 253402300800000000 THEN TIMESTAMP '9999-12-31 23:59:59.999999' "
            f"ELSE make_timestamp({col}) END")


STREAM_INGEST_RAW_SQL = f"""
WITH {q.ORDERS}
SELECT orderid AS order_id, customerid AS customer_id,
       salespersonpersonid AS salesperson_person_id, pickedbypersonid AS picked_by_person_id,
       contactpersonid AS contact_person_id, backorderorderid AS backorder_order_id,
       {q.day("orderdate")} AS order_date, {q.day("expecteddeliverydate")} AS expected_delivery_date,
       customerpurchaseordernumber AS customer_purchase_order_number,
       coalesce(isundersupplybackordered = 1, false) AS is_undersupply_backordered,
       comments, deliveryinstructions AS delivery_instructions,
       internalcomments AS internal_comments,
       {_micros("pickingcompletedwhen")} AS picking_completed_when, lasteditedby AS last_edited_by,
       {_micros("lasteditedwhen")} AS last_edited_when
FROM orders
"""

STREAM_HOURLY_LINE_TOTALS_SQL = """
WITH d AS (SELECT DISTINCT * FROM sales_invoice_lines)
SELECT date_trunc('hour', make_timestamp(lasteditedwhen)) AS window_start, count(*) AS records,
       count(DISTINCT invoicelineid) AS lines, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity
FROM d GROUP BY 1
"""

STREAM_CHILLER_ALERTS_SQL = """
SELECT vehicleregistration AS vehicle_registration, chillersensornumber AS chiller_sensor_number,
       time_bucket(INTERVAL 10 MINUTE, recordedwhen) AS window_start, count(*) AS readings,
       CAST(max(temperature) AS DECIMAL(10,2)) AS max_temperature,
       min(recordedwhen) FILTER (WHERE temperature > 8.00) AS first_above
FROM warehouse_vehicle_temperatures GROUP BY 1, 2, 3 HAVING max(temperature) > 8.00
"""

STREAM_STOCK_BALANCE_SQL = """
WITH m AS (SELECT * FROM warehouse_stock_item_transactions
           QUALIFY row_number() OVER (PARTITION BY stockitemtransactionid) = 1)
SELECT stockitemid AS stock_item_id, CAST(sum(quantity) AS DECIMAL(28,3)) AS balance,
       count(*) FILTER (WHERE quantity < 0) AS issues,
       count(*) FILTER (WHERE quantity > 0) AS receipts,
       make_timestamp(max(transactionoccurredwhen)) AS last_movement
FROM m GROUP BY 1
"""

STREAM_DEDUP_ENVELOPES_SQL = """
SELECT position, source_table, op, ts FROM change_envelopes
QUALIFY row_number() OVER (PARTITION BY position) = 1
"""

STREAM_ORDER_INVOICE_MATCH_SQL = """
WITH o AS (SELECT orderid, arg_max(orderdate, lasteditedwhen) AS od FROM sales_orders GROUP BY 1),
i AS (SELECT invoiceid, orderid, arg_max(invoicedate, lasteditedwhen) AS idate FROM sales_invoices
      WHERE orderid IS NOT NULL GROUP BY 1, 2)
SELECT o.orderid AS order_id, i.invoiceid AS invoice_id,
       DATE '1970-01-01' + CAST(o.od AS INTEGER) AS order_date,
       DATE '1970-01-01' + CAST(i.idate AS INTEGER) AS invoice_date,
       CAST(i.idate - o.od AS INTEGER) AS days_between
FROM o JOIN i ON i.orderid = o.orderid
"""
