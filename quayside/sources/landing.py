"""Landing tables: hourly folders of change records.

A landing table holds one record per captured change, in landing form
(lower-case names, dates as day numbers, timestamps as epoch microseconds,
flags as numbers), and ends with the UTC hour the record reached the broker as
``year, month, day, hour`` integers. A batch is named by ``YYYYMMDDHH``.

Locations are always arguments. A location is either a Parquet file or folder
of one table, or a folder tree ``<topic>/year=/month=/day=/hour=`` written by
the landing stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The captured tables this warehouse receives, by landing name.
LANDING_TABLES = (
    "application_people",
    "application_cities",
    "warehouse_stock_items",
    "sales_customers",
    "sales_orders",
    "sales_order_lines",
    "sales_invoices",
    "sales_invoice_lines",
    "sales_customer_transactions",
    "warehouse_stock_item_transactions",
    "warehouse_vehicle_temperatures",
    "change_envelopes",
)

HOUR_COLUMNS = ("year", "month", "day", "hour")

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def table_path(root: str, name: str) -> str:
    """Location of one table below a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table from a folder holding ``<name>.parquet``.

    Days and hours are UTC in every job, so the session's time zone is set to
    UTC before anything is derived from the table."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(table_path(root, name))


def batch_id_of(year: Column | str = "year", month: Column | str = "month",
                day: Column | str = "day", hour: Column | str = "hour") -> Column:
    """The batch id YYYYMMDDHH of a landing hour, as a bigint."""
    def c(x):
        return F.col(x) if isinstance(x, str) else x
    return (c(year).cast("long") * 1000000 + c(month).cast("long") * 10000
            + c(day).cast("long") * 100 + c(hour).cast("long"))


def split_batch_id(batch_id: int) -> tuple[int, int, int, int]:
    """YYYYMMDDHH to its year, month, day and hour."""
    b = int(batch_id)
    return b // 1000000, (b // 10000) % 100, (b // 100) % 100, b % 100


def hour_filter(batch_id: int) -> Column:
    """Predicate selecting one landing hour. It reaches partition pruning when
    the hour columns are folder partitions, and row-group statistics when
    they are data columns."""
    y, m, d, h = split_batch_id(batch_id)
    return ((F.col("year") == y) & (F.col("month") == m) & (F.col("day") == d)
            & (F.col("hour") == h))


def batch_range_filter(first: int | None = None, last: int | None = None) -> Column:
    """Predicate selecting the hours first <= batch <= last (either end open).

    Written on the year column first so that whole years prune before the
    finer comparison."""
    cond = F.lit(True)
    bid = batch_id_of()
    if first is not None:
        cond = cond & (F.col("year") >= first // 1000000) & (bid >= F.lit(int(first)))
    if last is not None:
        cond = cond & (F.col("year") <= last // 1000000) & (bid <= F.lit(int(last)))
    return cond


def read_landing_hour(spark: SparkSession, location: str, batch_id: int,
                      fmt: str = "parquet", schema=None) -> DataFrame:
    """Read the records of one landing hour. An hour with no data is an empty
    frame, never an error; other read errors propagate."""
    return read_landing_range(spark, location, batch_id, batch_id, fmt=fmt, schema=schema)


def read_landing_range(spark: SparkSession, location: str, first: int | None, last: int | None,
                       fmt: str = "parquet", schema=None) -> DataFrame:
    """Read the landing hours first..last of one table."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(location)
    return df.where(batch_range_filter(first, last))


def read_avro(spark: SparkSession, location: str, predicate: Column | str | None = None,
              schema=None) -> DataFrame:
    """Read Avro landing files with an optional predicate.

    A location with no files yields an empty frame when a schema is given."""
    reader = spark.read.format(AVRO_FORMAT)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        df = reader.load(location)
    except Exception as exc:  # an absent hour folder is no data
        if schema is not None and "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema)
        raise
    if predicate is not None:
        df = df.where(F.expr(predicate) if isinstance(predicate, str) else predicate)
    return df
