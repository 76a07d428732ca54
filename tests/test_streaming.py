"""Streams reach the batch result, across a stop and restart with new files."""

from decimal import Decimal

import pytest
from sqlcheck import assert_same_rows, data_dir

from quayside.operators.latest import latest_per_key
from quayside.plans.specs import ORDERS, map_columns
from quayside.sources.landing import batch_id_of
from quayside.streaming import jobs
from quayside.streaming.feeds import KeyedMergeSink, run_to_end, stream_files, stream_table

STREAM_SQL = sorted(n for n in dir(jobs) if n.endswith("_SQL"))


@pytest.mark.parametrize("sql_name", STREAM_SQL)
def test_stream_matches_sql(spark, sql_name):
    query = getattr(jobs, sql_name[:-4].lower())
    assert_same_rows(query(spark, data_dir("sf0.01")), getattr(jobs, sql_name))


ORDER_SCHEMA = (
    "orderid long, customerid long, salespersonpersonid long, pickedbypersonid long, "
    "contactpersonid long, backorderorderid long, orderdate int, expecteddeliverydate int, "
    "customerpurchaseordernumber string, isundersupplybackordered decimal(1,0), comments string, "
    "deliveryinstructions string, internalcomments string, pickingcompletedwhen long, "
    "lasteditedby long, lasteditedwhen long, year int, month int, day int, hour int")


def _order(oid, edited, hour, customer=1):
    """A made-up order record."""
    return (oid, customer, 2, None, 3, None, 19800, 19803, None, Decimal(1), None, None, None,
            None, 1, edited, 2024, 5, 1, hour)


def test_stream_ingest_restarts_with_new_files(spark, tmp_dir):
    first = [_order(1, 100, 1), _order(2, 100, 1), _order(2, 100, 1)]
    second = [_order(1, 300, 3, customer=9), _order(2, 50, 4, customer=7), _order(3, 10, 4)]
    src = f"{tmp_dir}/orders"
    spark.createDataFrame(first, ORDER_SCHEMA).coalesce(1).write.parquet(src)
    schema = spark.read.parquet(src).schema

    sink = KeyedMergeSink(f"{tmp_dir}/raw", f"{tmp_dir}/staging",
                          lambda df: latest_per_key(df, [ORDERS.key], [ORDERS.order, "batch_id"]),
                          [ORDERS.key])

    def run():
        stream = stream_files(spark, src, schema, max_files_per_trigger=1)
        decoded = map_columns(stream.withColumn("batch_id", batch_id_of()), ORDERS)
        run_to_end(decoded.writeStream.foreachBatch(sink), f"{tmp_dir}/checkpoint", restarts=0)

    run()
    spark.createDataFrame(second, ORDER_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    run()
    run()
    replay = map_columns(spark.createDataFrame(first, ORDER_SCHEMA)
                         .withColumn("batch_id", batch_id_of()), ORDERS)
    sink(replay, 0)
    got = {r["order_id"]: (r["customer_id"], r["batch_id"]) for r in sink.table(spark).collect()}
    assert got == {1: (9, 2024050103), 2: (1, 2024050101), 3: (1, 2024050104)}


def test_table_of_part_files_streams_with_later_files(spark, tmp_dir):
    orders = [_order(i, 1, 0) for i in range(1, 9)]
    table = f"{tmp_dir}/sales_orders.parquet"

    def streamed():
        run_to_end(stream_table(spark, tmp_dir, "sales_orders", 2).writeStream.format("parquet")
                   .option("path", f"{tmp_dir}/out"), f"{tmp_dir}/progress", restarts=0)
        return sorted(r["orderid"] for r in spark.read.parquet(f"{tmp_dir}/out").collect())

    spark.createDataFrame(orders[:6], ORDER_SCHEMA).repartition(3).write.parquet(table)
    assert streamed() == [1, 2, 3, 4, 5, 6]
    spark.createDataFrame(orders[6:], ORDER_SCHEMA).repartition(2).write.mode("append").parquet(table)
    assert streamed() == [1, 2, 3, 4, 5, 6, 7, 8]
