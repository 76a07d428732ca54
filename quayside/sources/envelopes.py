"""Change envelopes: change records before unwrapping.

An envelope names its source schema and table, carries the record key as JSON,
the operation (``r`` snapshot read, ``c`` create, ``u`` update, ``d`` delete,
NULL for a tombstone), the log position that orders changes, the broker time
``ts`` and the before and after images as JSON objects in landing form.
Envelopes equal in position are repeated deliveries of one change.

The after-image schemas below are the landing columns of each enveloped table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.operators.latest import latest_per_key

_VERSIONED = "lasteditedby bigint, validfrom bigint, validto bigint"
_EDITED = "lasteditedby bigint, lasteditedwhen bigint"

# After-image columns of every enveloped table, keyed by (schema, table).
AFTER_IMAGE_SCHEMAS: dict[tuple[str, str], str] = {
    ("application", "countries"):
        "countryid bigint, countryname string, " + _VERSIONED + ", formalname string, "
        "isoalpha3code string, isonumericcode int, countrytype string, "
        "latestrecordedpopulation bigint, continent string, region string, subregion string, "
        "border string",
    ("application", "state_provinces"):
        "stateprovinceid bigint, stateprovincename string, " + _VERSIONED + ", "
        "stateprovincecode string, countryid bigint, salesterritory string, border string, "
        "latestrecordedpopulation bigint",
    ("application", "delivery_methods"):
        "deliverymethodid bigint, deliverymethodname string, " + _VERSIONED,
    ("application", "payment_methods"):
        "paymentmethodid bigint, paymentmethodname string, " + _VERSIONED,
    ("application", "transaction_types"):
        "transactiontypeid bigint, transactiontypename string, " + _VERSIONED,
    ("sales", "buying_groups"):
        "buyinggroupid bigint, buyinggroupname string, " + _VERSIONED,
    ("sales", "customer_categories"):
        "customercategoryid bigint, customercategoryname string, " + _VERSIONED,
    ("purchasing", "supplier_categories"):
        "suppliercategoryid bigint, suppliercategoryname string, " + _VERSIONED,
    ("warehouse", "colors"):
        "colorid bigint, colorname string, " + _VERSIONED,
    ("warehouse", "package_types"):
        "packagetypeid bigint, packagetypename string, " + _VERSIONED,
    ("warehouse", "stock_groups"):
        "stockgroupid bigint, stockgroupname string, " + _VERSIONED,
    ("purchasing", "suppliers"):
        "supplierid bigint, suppliername string, suppliercategoryid bigint, "
        "primarycontactpersonid bigint, alternatecontactpersonid bigint, deliverymethodid bigint, "
        "deliverycityid bigint, postalcityid bigint, supplierreference string, "
        "bankaccountname string, bankaccountbranch string, bankaccountcode string, "
        "bankaccountnumber string, bankinternationalcode string, paymentdays int, "
        "internalcomments string, phonenumber string, faxnumber string, websiteurl string, "
        "deliveryaddressline1 string, deliveryaddressline2 string, deliverypostalcode string, "
        "deliverylocation string, postaladdressline1 string, postaladdressline2 string, "
        "postalpostalcode string, " + _VERSIONED,
    ("warehouse", "stock_item_holdings"):
        "stockitemid bigint, quantityonhand int, binlocation string, laststocktakequantity int, "
        "lastcostprice decimal(18,2), reorderlevel int, targetstocklevel int, " + _EDITED,
    ("warehouse", "stock_item_stock_groups"):
        "stockitemstockgroupid bigint, stockitemid bigint, stockgroupid bigint, " + _EDITED,
    ("sales", "special_deals"):
        "specialdealid bigint, stockitemid bigint, customerid bigint, buyinggroupid bigint, "
        "customercategoryid bigint, stockgroupid bigint, dealdescription string, startdate int, "
        "enddate int, discountamount decimal(18,2), discountpercentage decimal(18,3), "
        "unitprice decimal(18,2), " + _EDITED,
    ("purchasing", "purchase_orders"):
        "purchaseorderid bigint, supplierid bigint, orderdate int, deliverymethodid bigint, "
        "contactpersonid bigint, expecteddeliverydate int, supplierreference string, "
        "isorderfinalized int, comments string, internalcomments string, " + _EDITED,
    ("purchasing", "purchase_order_lines"):
        "purchaseorderlineid bigint, purchaseorderid bigint, stockitemid bigint, "
        "orderedouters int, description string, receivedouters int, packagetypeid bigint, "
        "expectedunitpriceperouter decimal(18,2), lastreceiptdate int, "
        "isorderlinefinalized int, " + _EDITED,
    ("purchasing", "supplier_transactions"):
        "suppliertransactionid bigint, supplierid bigint, transactiontypeid bigint, "
        "purchaseorderid bigint, paymentmethodid bigint, supplierinvoicenumber string, "
        "transactiondate int, amountexcludingtax decimal(18,2), taxamount decimal(18,2), "
        "transactionamount decimal(18,2), outstandingbalance decimal(18,2), "
        "finalizationdate int, isfinalized int, " + _EDITED,
}

# Key column of each enveloped table's after-image.
AFTER_IMAGE_KEYS: dict[tuple[str, str], str] = {
    name: ddl.split(" ", 1)[0] for name, ddl in AFTER_IMAGE_SCHEMAS.items()
}


def schema_of(schema_name: str, table: str) -> StructType:
    return StructType.fromDDL(AFTER_IMAGE_SCHEMAS[(schema_name, table)])


def unwrap(envelopes: DataFrame) -> DataFrame:
    """Flatten envelopes to after-images, one row per log position.

    Deletes and tombstones carry no after-image and are dropped, so they never
    remove anything downstream. Repeated deliveries share a position and are
    exact copies, so one is kept."""
    kept = envelopes.where(F.col("after_json").isNotNull())
    return (kept.select(
        "source_schema", "source_table", "position", "op", "ts",
        F.get_json_object("record_key", "$.id").cast("long").alias("record_id"),
        "after_json", "topic")
        .dropDuplicates(["position"]))


def after_images(envelopes: DataFrame, schema_name: str, table: str,
                 as_of: Column | None = None) -> DataFrame:
    """Parsed after-images of one table with their position and broker time.

    ``as_of`` optionally restricts to envelopes whose broker time is before it.
    Repeated deliveries are left in; ``latest_images`` removes them."""
    rows = envelopes.where((F.col("source_schema") == schema_name)
                           & (F.col("source_table") == table)
                           & F.col("after_json").isNotNull())
    if as_of is not None:
        rows = rows.where(F.col("ts") < as_of)
    parsed = F.from_json("after_json", schema_of(schema_name, table))
    return rows.select(F.col("position").alias("_position"), F.col("ts").alias("_ts"),
                       parsed.alias("_img")).select("_position", "_ts", "_img.*")


def latest_images(envelopes: DataFrame, schema_name: str, table: str,
                  as_of: Column | None = None, keep_meta: bool = False) -> DataFrame:
    """Current state of an enveloped table: per key, the after-image with the
    greatest log position (deletes ignored, so a deleted row keeps its last
    image). With ``as_of``, only envelopes broker-timed before it count."""
    key = AFTER_IMAGE_KEYS[(schema_name, table)]
    imgs = after_images(envelopes, schema_name, table, as_of)
    latest = latest_per_key(imgs, [key], ["_position"])
    if keep_meta:
        return latest
    return latest.drop("_position", "_ts")
