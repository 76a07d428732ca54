"""Ingest specs of the captured landing tables.

A spec maps each landing column to its raw-zone name and decoding, names the
key and the column that orders versions, the raw table's partitioning and the
checks that gate publication to the validated zone. Decodings:

* ``keep``   - value unchanged;
* ``days``   - days since 1970 to a date;
* ``micros`` - microseconds since 1970 to a UTC timestamp (open end clamped);
* ``flag``   - 1 is true, anything else false;
* any Spark type name - a cast.

Layouts of the lake tables: ``("identity", col)`` partitions by a column's
value, ``("month", col)`` by the month of a date or timestamp column, and
``("bucket", n, col)`` hashes rows into n buckets of a column so that headers
and lines co-locate for joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.decode import (
    decode_epoch_days, decode_epoch_micros, decode_flag, to_epoch_micros)
from quayside.operators.quality import Check
from quayside.sources.landing import HOUR_COLUMNS


@dataclass(frozen=True)
class IngestSpec:
    """How one landing table lands in the raw and validated zones."""

    landing: str
    raw: str
    key: str
    order: str
    columns: tuple[tuple[str, str, str], ...]
    layout: tuple = ()
    checks: tuple[Check, ...] = ()

    def target_names(self) -> list[str]:
        return [t for _, t, _ in self.columns]

    def source_of(self, target: str) -> str:
        return next(s for s, t, _ in self.columns if t == target)


def decode(c: Column, kind: str) -> Column:
    if kind == "keep":
        return c
    if kind == "days":
        return decode_epoch_days(c)
    if kind == "micros":
        return decode_epoch_micros(c)
    if kind == "flag":
        return decode_flag(c)
    return c.cast(kind)


def encode(c: Column, kind: str) -> Column:
    """A decoded value in its landing form again (a clamped open end stays clamped)."""
    if kind == "days":
        return F.unix_date(c)
    if kind == "micros":
        return to_epoch_micros(c)
    if kind == "flag":
        return c.cast("int")
    return c


def map_columns(df: DataFrame, spec: IngestSpec, keep_unmapped: bool = True) -> DataFrame:
    """Select, decode and rename the mapped columns in one projection.

    Landing columns the spec does not know are kept under their own name (so
    the raw table gains them) unless ``keep_unmapped`` is false; the hour
    columns are never carried."""
    known = {s for s, _, _ in spec.columns}
    mapped = [decode(F.col(s), kind).alias(t) for s, t, kind in spec.columns]
    extra = [F.col(c) for c in df.columns
             if keep_unmapped and c not in known and c not in HOUR_COLUMNS]
    return df.select(*mapped, *extra)


def columns_of(text: str) -> tuple[tuple[str, str, str], ...]:
    """(landing name, raw name, decoding) from lines of three words."""
    return tuple(tuple(line.split()) for line in text.splitlines() if line.strip())


INVOICE_LINES = IngestSpec(
    landing="sales_invoice_lines", raw="invoice_lines", key="invoice_line_id",
    order="last_edited_when", layout=("bucket", 10, "invoice_id"),
    columns=columns_of("""
        invoicelineid invoice_line_id keep
        invoiceid invoice_id keep
        stockitemid stock_item_id keep
        description description keep
        packagetypeid package_type_id keep
        quantity quantity keep
        unitprice unit_price decimal(18,2)
        taxrate tax_rate decimal(18,3)
        taxamount tax_amount decimal(18,2)
        lineprofit line_profit decimal(18,2)
        extendedprice extended_price decimal(18,2)
        lasteditedby last_edited_by keep
        lasteditedwhen last_edited_when micros
    """),
    checks=(Check("unique", "invoice_line_id"), Check("complete", "invoice_id"),
            Check("complete", "stock_item_id"), Check("max", "quantity", "value <= 1000"),
            Check("complete", "description", level="warning"),
            Check("complete", "package_type_id", level="warning"),
            Check("max", "unit_price", "value <= 2000", level="warning")))

INVOICES = IngestSpec(
    landing="sales_invoices", raw="invoices", key="invoice_id", order="last_edited_when",
    layout=("bucket", 10, "invoice_id"),
    columns=columns_of("""
        invoiceid invoice_id keep
        customerid customer_id keep
        billtocustomerid bill_to_customer_id keep
        orderid order_id keep
        deliverymethodid delivery_method_id keep
        contactpersonid contact_person_id keep
        accountspersonid accounts_person_id keep
        salespersonpersonid salesperson_person_id keep
        packedbypersonid packed_by_person_id keep
        invoicedate invoice_date days
        customerpurchaseordernumber customer_purchase_order_number keep
        iscreditnote is_credit_note flag
        creditnotereason credit_note_reason keep
        comments comments keep
        deliveryinstructions delivery_instructions keep
        internalcomments internal_comments keep
        totaldryitems total_dry_items keep
        totalchilleritems total_chiller_items keep
        deliveryrun delivery_run keep
        runposition run_position keep
        returneddeliverydata returned_delivery_data keep
        confirmeddeliverytime confirmed_delivery_time micros
        confirmedreceivedby confirmed_received_by keep
        lasteditedby last_edited_by keep
        lasteditedwhen last_edited_when micros
    """),
    checks=(Check("unique", "invoice_id"), Check("complete", "customer_id")))

ORDERS = IngestSpec(
    landing="sales_orders", raw="orders", key="order_id", order="last_edited_when",
    layout=("bucket", 10, "order_id"),
    columns=columns_of("""
        orderid order_id keep
        customerid customer_id keep
        salespersonpersonid salesperson_person_id keep
        pickedbypersonid picked_by_person_id keep
        contactpersonid contact_person_id keep
        backorderorderid backorder_order_id keep
        orderdate order_date days
        expecteddeliverydate expected_delivery_date days
        customerpurchaseordernumber customer_purchase_order_number keep
        isundersupplybackordered is_undersupply_backordered flag
        comments comments keep
        deliveryinstructions delivery_instructions keep
        internalcomments internal_comments keep
        pickingcompletedwhen picking_completed_when micros
        lasteditedby last_edited_by keep
        lasteditedwhen last_edited_when micros
    """),
    checks=(Check("unique", "order_id"), Check("complete", "customer_id"),
            Check("complete", "salesperson_person_id")))

ORDER_LINES = IngestSpec(
    landing="sales_order_lines", raw="order_lines", key="order_line_id", order="last_edited_when",
    layout=("bucket", 10, "order_id"),
    columns=columns_of("""
        orderlineid order_line_id keep
        orderid order_id keep
        stockitemid stock_item_id keep
        description description keep
        packagetypeid package_type_id keep
        quantity quantity keep
        unitprice unit_price decimal(18,2)
        taxrate tax_rate decimal(18,3)
        pickedquantity picked_quantity keep
        pickingcompletedwhen picking_completed_when micros
        lasteditedby last_edited_by keep
        lasteditedwhen last_edited_when micros
    """),
    checks=(Check("unique", "order_line_id"), Check("complete", "order_id"),
            Check("complete", "stock_item_id"), Check("min", "quantity", "value >= 1"),
            Check("max", "unit_price", "value <= 2000.00"), Check("max", "tax_rate", "value <= 15.00")))

CUSTOMERS = IngestSpec(
    landing="sales_customers", raw="customers", key="customer_id", order="valid_from",
    layout=("identity", "buying_group_id"),
    columns=columns_of("""
        customerid customer_id keep
        customername customer_name keep
        billtocustomerid bill_to_customer_id keep
        customercategoryid customer_category_id keep
        buyinggroupid buying_group_id keep
        primarycontactpersonid primary_contact_person_id keep
        alternatecontactpersonid alternate_contact_person_id keep
        deliverymethodid delivery_method_id keep
        deliverycityid delivery_city_id keep
        postalcityid postal_city_id keep
        creditlimit credit_limit decimal(18,2)
        accountopeneddate account_opened_date days
        standarddiscountpercentage standard_discount_percentage decimal(18,3)
        isstatementsent is_statement_sent flag
        isoncredithold is_on_credit_hold flag
        paymentdays payment_days keep
        phonenumber phone_number keep
        faxnumber fax_number keep
        deliveryrun delivery_run keep
        runposition run_position keep
        websiteurl website_url keep
        deliveryaddressline1 delivery_address_line1 keep
        deliveryaddressline2 delivery_address_line2 keep
        deliverypostalcode delivery_postal_code keep
        deliverylocation delivery_location keep
        postaladdressline1 postal_address_line1 keep
        postaladdressline2 postal_address_line2 keep
        postalpostalcode postal_postal_code keep
        lasteditedby last_edited_by keep
        validfrom valid_from micros
        validto valid_to micros
    """),
    checks=(Check("unique", "customer_id"), Check("name", "customer_name", level="warning")))

CUSTOMER_TRANSACTIONS = IngestSpec(
    landing="sales_customer_transactions", raw="customer_transactions",
    key="customer_transaction_id", order="last_edited_when", layout=("month", "transaction_date"),
    columns=columns_of("""
        customertransactionid customer_transaction_id keep
        customerid customer_id keep
        transactiontypeid transaction_type_id keep
        invoiceid invoice_id keep
        paymentmethodid payment_method_id keep
        transactiondate transaction_date days
        amountexcludingtax amount_excluding_tax decimal(18,2)
        taxamount tax_amount decimal(18,2)
        transactionamount transaction_amount decimal(18,2)
        outstandingbalance outstanding_balance decimal(18,2)
        finalizationdate finalization_date days
        isfinalized is_finalized flag
        lasteditedby last_edited_by keep
        lasteditedwhen last_edited_when micros
    """),
    checks=(Check("unique", "customer_transaction_id"), Check("complete", "customer_id"),
            Check("complete", "transaction_type_id"),
            Check("max", "amount_excluding_tax", "value <= 40000.00"),
            Check("max", "tax_amount", "value <= 5000.00", level="warning"),
            Check("max", "transaction_amount", "value <= 45000.00", level="warning")))

STOCK_TRANSACTIONS = IngestSpec(
    landing="warehouse_stock_item_transactions", raw="stock_item_transactions",
    key="stock_item_transaction_id", order="last_edited_when",
    layout=("month", "transaction_occurred_when"),
    columns=columns_of("""
        stockitemtransactionid stock_item_transaction_id keep
        stockitemid stock_item_id keep
        transactiontypeid transaction_type_id keep
        customerid customer_id keep
        invoiceid invoice_id keep
        supplierid supplier_id keep
        purchaseorderid purchase_order_id keep
        transactionoccurredwhen transaction_occurred_when micros
        quantity quantity decimal(18,3)
        lasteditedby last_edited_by keep
        lasteditedwhen last_edited_when micros
    """),
    checks=(Check("unique", "stock_item_transaction_id"), Check("complete", "stock_item_id"),
            Check("complete", "transaction_type_id")))

PEOPLE = IngestSpec(
    landing="application_people", raw="people", key="person_id", order="valid_from",
    columns=columns_of("""
        personid person_id keep
        fullname full_name keep
        preferredname preferred_name keep
        searchname search_name keep
        ispermittedtologon is_permitted_to_logon flag
        logonname logon_name keep
        isexternallogonprovider is_external_logon_provider flag
        hashedpassword hashed_password keep
        issystemuser is_system_user flag
        isemployee is_employee flag
        issalesperson is_sales_person flag
        userpreferences user_preferences keep
        phonenumber phone_number keep
        faxnumber fax_number keep
        emailaddress email_address keep
        photo photo keep
        customfields custom_fields keep
        otherlanguages other_languages keep
        lasteditedby last_edited_by keep
        validfrom valid_from micros
        validto valid_to micros
    """),
    checks=(Check("unique", "person_id"), Check("name", "full_name", level="warning")))

CITIES = IngestSpec(
    landing="application_cities", raw="cities", key="city_id", order="valid_from",
    layout=("identity", "state_province_id"),
    columns=columns_of("""
        cityid city_id keep
        cityname city_name keep
        stateprovinceid state_province_id keep
        location location keep
        latestrecordedpopulation latest_recorded_population keep
        lasteditedby last_edited_by keep
        validfrom valid_from micros
        validto valid_to micros
    """),
    checks=(Check("unique", "city_id"), Check("name", "city_name", level="warning"),
            Check("non_negative", "latest_recorded_population", level="warning")))

STOCK_ITEMS = IngestSpec(
    landing="warehouse_stock_items", raw="stock_items", key="stock_item_id", order="valid_from",
    columns=columns_of("""
        stockitemid stock_item_id keep
        stockitemname stock_item_name keep
        supplierid supplier_id keep
        colorid color_id keep
        unitpackageid unit_package_id keep
        outerpackageid outer_package_id keep
        brand brand keep
        size size keep
        leadtimedays lead_time_days keep
        quantityperouter quantity_per_outer keep
        ischillerstock is_chiller_stock decimal(1,0)
        barcode barcode keep
        taxrate tax_rate decimal(18,3)
        unitprice unit_price decimal(18,2)
        recommendedretailprice recommended_retail_price decimal(18,2)
        typicalweightperunit typical_weight_per_unit decimal(18,3)
        marketingcomments marketing_comments keep
        internalcomments internal_comments keep
        photo photo keep
        customfields custom_fields keep
        tags tags keep
        searchdetails search_details keep
        lasteditedby last_edited_by keep
        validfrom valid_from micros
        validto valid_to micros
    """),
    checks=(Check("unique", "stock_item_id"), Check("complete", "supplier_id"),
            Check("name", "stock_item_name", level="warning")))

SPECS = {s.landing: s for s in (INVOICE_LINES, INVOICES, ORDERS, ORDER_LINES, CUSTOMERS,
                                CUSTOMER_TRANSACTIONS, STOCK_TRANSACTIONS, PEOPLE, CITIES,
                                STOCK_ITEMS)}
