"""Directory views of the source: customers and suppliers with their lookups,
and the chiller sensor readings with one payload column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.plans import sqlparts as q
from quayside.plans.states import Landing
from quayside.sources.landing import read_table


def _people(t: Landing, key: str, name: str) -> DataFrame:
    return t.current("application_people", columns=["fullname"]).select(F.col("personid").alias(key),
                                                  F.col("fullname").alias(name))


def customer_directory(spark: SparkSession, root: str) -> DataFrame:
    """Every current customer with category, primary and alternate contacts,
    buying group, delivery method and delivery city; lookups that find
    nothing give NULL."""
    t = Landing(spark, root)
    customers = t.current("sales_customers", columns=[
        "customername", "customercategoryid", "primarycontactpersonid", "alternatecontactpersonid",
        "phonenumber", "faxnumber", "buyinggroupid", "websiteurl", "deliverymethodid",
        "deliverycityid", "deliverylocation", "deliveryrun", "runposition"])
    categories = t.images("sales", "customer_categories").select(
        "customercategoryid", F.col("customercategoryname").alias("customer_category_name"))
    groups = t.images("sales", "buying_groups").select(
        "buyinggroupid", F.col("buyinggroupname").alias("buying_group_name"))
    methods = t.images("application", "delivery_methods").select(
        "deliverymethodid", F.col("deliverymethodname").alias("delivery_method"))
    cities = t.current("application_cities", columns=["cityname"]).select(
        F.col("cityid").alias("deliverycityid"), F.col("cityname").alias("city_name"))
    rows = (customers.join(categories, "customercategoryid", "left")
            .join(_people(t, "primarycontactpersonid", "primary_contact"),
                  "primarycontactpersonid", "left")
            .join(_people(t, "alternatecontactpersonid", "alternate_contact"),
                  "alternatecontactpersonid", "left")
            .join(groups, "buyinggroupid", "left")
            .join(methods, "deliverymethodid", "left")
            .join(cities, "deliverycityid", "left"))
    return rows.select(
        F.col("customerid").alias("customer_id"), F.col("customername").alias("customer_name"),
        "customer_category_name", "primary_contact", "alternate_contact",
        F.col("phonenumber").alias("phone_number"), F.col("faxnumber").alias("fax_number"),
        "buying_group_name", F.col("websiteurl").alias("website_url"), "delivery_method",
        "city_name", F.col("deliverylocation").alias("delivery_location"),
        F.col("deliveryrun").alias("delivery_run"), F.col("runposition").alias("run_position"))


def supplier_directory(spark: SparkSession, root: str) -> DataFrame:
    """Every current supplier with category, primary and alternate contacts,
    delivery method and delivery city."""
    t = Landing(spark, root)
    suppliers = t.images("purchasing", "suppliers")
    categories = t.images("purchasing", "supplier_categories").select(
        "suppliercategoryid", F.col("suppliercategoryname").alias("supplier_category_name"))
    methods = t.images("application", "delivery_methods").select(
        "deliverymethodid", F.col("deliverymethodname").alias("delivery_method"))
    cities = t.current("application_cities", columns=["cityname"]).select(
        F.col("cityid").alias("deliverycityid"), F.col("cityname").alias("city_name"))
    rows = (suppliers.join(categories, "suppliercategoryid", "left")
            .join(_people(t, "primarycontactpersonid", "primary_contact"),
                  "primarycontactpersonid", "left")
            .join(_people(t, "alternatecontactpersonid", "alternate_contact"),
                  "alternatecontactpersonid", "left")
            .join(methods, "deliverymethodid", "left")
            .join(cities, "deliverycityid", "left"))
    return rows.select(
        F.col("supplierid").alias("supplier_id"), F.col("suppliername").alias("supplier_name"),
        "supplier_category_name", "primary_contact", "alternate_contact",
        F.col("phonenumber").alias("phone_number"), F.col("faxnumber").alias("fax_number"),
        F.col("websiteurl").alias("website_url"), "delivery_method", "city_name",
        F.col("deliverylocation").alias("delivery_location"),
        F.col("supplierreference").alias("supplier_reference"))


def sensor_payload(text: str, compressed: str, flag: str, limit: int = 1000):
    """The text payload, or - when the compressed flag is set and not 0 - the
    binary payload read as UTF-8 and cut to ``limit`` characters. Nothing is
    decompressed; a NULL flag counts as not compressed."""
    is_compressed = F.coalesce(F.col(flag).cast("decimal(10,0)") != 0, F.lit(False))
    # A cast reads the bytes as UTF-8 without rejecting malformed sequences.
    as_text = F.substring(F.col(compressed).cast("string"), 1, limit)
    return F.when(is_compressed, as_text).otherwise(F.col(text))


def sensor_readings(spark: SparkSession, root: str) -> DataFrame:
    """Chiller sensor readings with one payload column."""
    r = read_table(spark, root, "warehouse_vehicle_temperatures")
    return r.select(
        F.col("vehicletemperatureid").alias("vehicle_temperature_id"),
        F.col("vehicleregistration").alias("vehicle_registration"),
        F.col("chillersensornumber").alias("chiller_sensor_number"),
        F.col("recordedwhen").cast("timestamp").alias("recorded_when"), "temperature",
        sensor_payload("fullsensordata", "compressedsensordata", "iscompressed")
        .alias("sensor_data"))


# --- reference SQL (DuckDB) over the landing tables -------------------------------------------

_DELIVERY_METHODS = q.images("methods", "application", "delivery_methods",
                             {"deliverymethodid": "BIGINT", "deliverymethodname": "VARCHAR"})

CUSTOMER_DIRECTORY_SQL = f"""
WITH {q.CUSTOMERS}, {q.PEOPLE}, {q.CITIES}, {_DELIVERY_METHODS},
{q.images("cats", "sales", "customer_categories", {"customercategoryid": "BIGINT",
                                                   "customercategoryname": "VARCHAR"})},
{q.images("groups", "sales", "buying_groups", {"buyinggroupid": "BIGINT",
                                               "buyinggroupname": "VARCHAR"})}
SELECT c.customerid AS customer_id, c.customername AS customer_name,
       cat.customercategoryname AS customer_category_name, p1.fullname AS primary_contact,
       p2.fullname AS alternate_contact, c.phonenumber AS phone_number,
       c.faxnumber AS fax_number, g.buyinggroupname AS buying_group_name,
       c.websiteurl AS website_url, m.deliverymethodname AS delivery_method,
       ct.cityname AS city_name, c.deliverylocation AS delivery_location,
       c.deliveryrun AS delivery_run, c.runposition AS run_position
FROM customers c
LEFT JOIN cats cat ON cat.customercategoryid = c.customercategoryid
LEFT JOIN people p1 ON p1.personid = c.primarycontactpersonid
LEFT JOIN people p2 ON p2.personid = c.alternatecontactpersonid
LEFT JOIN groups g ON g.buyinggroupid = c.buyinggroupid
LEFT JOIN methods m ON m.deliverymethodid = c.deliverymethodid
LEFT JOIN cities ct ON ct.cityid = c.deliverycityid
"""

SUPPLIER_DIRECTORY_SQL = f"""
WITH {q.PEOPLE}, {q.CITIES}, {_DELIVERY_METHODS},
{q.images("suppliers", "purchasing", "suppliers", {
    "supplierid": "BIGINT", "suppliername": "VARCHAR", "suppliercategoryid": "BIGINT",
    "primarycontactpersonid": "BIGINT", "alternatecontactpersonid": "BIGINT",
    "deliverymethodid": "BIGINT", "deliverycityid": "BIGINT", "phonenumber": "VARCHAR",
    "faxnumber": "VARCHAR", "websiteurl": "VARCHAR", "deliverylocation": "VARCHAR",
    "supplierreference": "VARCHAR"})},
{q.images("cats", "purchasing", "supplier_categories", {"suppliercategoryid": "BIGINT",
                                                        "suppliercategoryname": "VARCHAR"})}
SELECT s.supplierid AS supplier_id, s.suppliername AS supplier_name,
       cat.suppliercategoryname AS supplier_category_name, p1.fullname AS primary_contact,
       p2.fullname AS alternate_contact, s.phonenumber AS phone_number, s.faxnumber AS fax_number,
       s.websiteurl AS website_url, m.deliverymethodname AS delivery_method,
       ct.cityname AS city_name, s.deliverylocation AS delivery_location,
       s.supplierreference AS supplier_reference
FROM suppliers s
LEFT JOIN cats cat ON cat.suppliercategoryid = s.suppliercategoryid
LEFT JOIN people p1 ON p1.personid = s.primarycontactpersonid
LEFT JOIN people p2 ON p2.personid = s.alternatecontactpersonid
LEFT JOIN methods m ON m.deliverymethodid = s.deliverymethodid
LEFT JOIN cities ct ON ct.cityid = s.deliverycityid
"""
