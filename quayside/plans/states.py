"""Current and as-of states of the captured tables.

Landing tables hold every version of every key. Reports and models read a
table's state: per key, the latest version. Transactional tables order their
versions by ``lasteditedwhen`` (NULL lowest); versioned reference tables by
``validfrom``. The landing hour breaks ties, so a version that landed later
wins, as it does in the hourly ingest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.decode import micros_of_date
from quayside.operators.latest import latest_per_key
from quayside.sources import envelopes as env
from quayside.sources.landing import batch_id_of, read_table

# Key column of each landing table.
LANDING_KEYS = {
    "application_people": "personid",
    "application_cities": "cityid",
    "warehouse_stock_items": "stockitemid",
    "sales_customers": "customerid",
    "sales_orders": "orderid",
    "sales_order_lines": "orderlineid",
    "sales_invoices": "invoiceid",
    "sales_invoice_lines": "invoicelineid",
    "sales_customer_transactions": "customertransactionid",
    "warehouse_stock_item_transactions": "stockitemtransactionid",
    "warehouse_vehicle_temperatures": "vehicletemperatureid",
}

# Column that orders the versions of each landing table.
VERSION_COLUMNS = {
    "application_people": "validfrom",
    "application_cities": "validfrom",
    "warehouse_stock_items": "validfrom",
    "sales_customers": "validfrom",
    "sales_orders": "lasteditedwhen",
    "sales_order_lines": "lasteditedwhen",
    "sales_invoices": "lasteditedwhen",
    "sales_invoice_lines": "lasteditedwhen",
    "sales_customer_transactions": "lasteditedwhen",
    "warehouse_stock_item_transactions": "lasteditedwhen",
}


class Landing:
    """Access to the landing tables below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def raw(self, name: str) -> DataFrame:
        """Every record as given, repeats and versions included."""
        return read_table(self.spark, self.root, name)

    def current(self, name: str, before_micros: int | None = None,
                columns: list[str] | None = None) -> DataFrame:
        """Latest version per key, optionally among versions before an instant.

        ``columns`` keeps only those columns (with the key) through the
        latest-version aggregate, which then shuffles less."""
        return current_state(self.raw(name), name, before_micros, columns)

    def envelopes(self) -> DataFrame:
        return self.raw("change_envelopes")

    def images(self, schema_name: str, table: str, as_of: str | None = None) -> DataFrame:
        """Latest after-image per key of an enveloped table; ``as_of`` (ISO date)
        keeps envelopes broker-timed before midnight UTC of that date."""
        bound = F.to_timestamp(F.lit(as_of)) if as_of else None
        return env.latest_images(self.envelopes(), schema_name, table, bound)


def current_state(df: DataFrame, name: str, before_micros: int | None = None,
                  columns: list[str] | None = None) -> DataFrame:
    key, version = LANDING_KEYS[name], VERSION_COLUMNS[name]
    rows = df
    if before_micros is not None:
        rows = rows.where(F.col(version) < F.lit(int(before_micros)))
    rows = rows.withColumn("_batch", batch_id_of())
    if columns is not None:
        keep = [key] + [c for c in columns if c != key]
        rows = rows.select(*keep, *([version] if version not in keep else []), "_batch")
    latest = latest_per_key(rows, [key], [version, "_batch"])
    if columns is not None:
        return latest.select(key, *[c for c in columns if c != key])
    return latest.drop("_batch")


def before_date(date_text: str | None) -> int | None:
    """Microsecond bound of midnight UTC on an ISO date (None = no bound)."""
    return None if date_text is None else micros_of_date(date_text)


# Columns of invoice lines and invoice headers the sales reports and facts use.
LINE_COLUMNS = ["invoicelineid", "invoiceid", "stockitemid", "description", "packagetypeid",
                "quantity", "unitprice", "taxrate", "lineprofit"]
INVOICE_HEADER_COLUMNS = ["invoiceid", "customerid", "billtocustomerid", "salespersonpersonid",
                          "invoicedate", "totaldryitems", "totalchilleritems"]


def sales_lines(t: Landing, priced_only: bool = True) -> DataFrame:
    """Current invoice lines joined to their current invoice.

    Lines without their invoice are left out, and with ``priced_only`` also
    lines with a NULL unit price. Adds ``invoice_date`` (a date) and
    ``invoice_customer_id``."""
    lines = t.current("sales_invoice_lines", columns=LINE_COLUMNS)
    if priced_only:
        lines = lines.where(F.col("unitprice").isNotNull())
    invoices = t.current("sales_invoices", columns=INVOICE_HEADER_COLUMNS).select(
        "invoiceid", F.col("customerid").alias("invoice_customer_id"),
        F.col("billtocustomerid").alias("invoice_bill_to_id"),
        F.col("salespersonpersonid").alias("invoice_salesperson_id"),
        F.date_from_unix_date("invoicedate").alias("invoice_date"))
    return lines.join(invoices, "invoiceid", "inner")


def name_lookup(images: DataFrame, key: str, name: str, alias_key: str, alias_name: str) -> DataFrame:
    return images.select(F.col(key).alias(alias_key), F.col(name).alias(alias_name))


def date_col_of_days(c: str) -> Column:
    return F.date_from_unix_date(F.col(c))
