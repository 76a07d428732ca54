"""Dimension models: calendar, cities, customers, employees, payment methods,
transaction types, stock items and suppliers.

Each slowly changing dimension is rebuilt by successive loads. A load reads
the source states as of its load date (per key, the latest version before
midnight UTC of that date; enveloped code tables by log position among
envelopes broker-timed before it), joins the lookups, and merges the rows
into the dimension with the SCD rules of ``operators.scd``. The new state is
staged, audited with the dimension's checks, reported as JSON and published
(overwriting the dimension) only when no error-level check failed.

Fact jobs look up current rows only. A current row's key is its natural key,
and a key seen by any load stays current, so ``current_keys`` is the set of
natural keys over the loads' sources; it needs no history.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.calendar import calendar_attributes
from quayside.functions.decode import decode_flag, days_of_date
from quayside.functions.fingerprint import row_fingerprint
from quayside.operators.quality import Check, audit
from quayside.operators.scd import DimensionSpec, as_of, scd_merge
from quayside.plans import sqlparts as q
from quayside.plans.states import Landing, before_date
from quayside.session import new_run_dir
from quayside.sources.tables import overwrite_table, publish, stage, upsert_rows, write_report

# The two loads every dimension query replays: the state at the start of
# 2025, then the state at the end of the captured period.
LOAD_A = "2025-01-01"
LOAD_B = "2026-07-01"

# Continents accepted by the city dimension's warning check.
CONTINENTS = ("Africa", "Asia", "Europe", "North America", "Oceania", "Seven seas (open ocean)",
              "South America")
# Package type names accepted by the stock item dimension's warning checks.
PACKAGE_TYPES = ("Bag", "Block", "Bottle", "Box", "Can", "Carton", "Each", "Kg", "Packet", "Pair",
                 "Pallet", "Tray", "Tub", "Tube")
# Supplier categories accepted by the supplier dimension's warning check.
SUPPLIER_CATEGORIES = ("Other Wholesaler", "Novelty Goods Supplier", "Toy Supplier",
                       "Clothing Supplier", "Packaging Supplier", "Courier Services Supplier",
                       "Financial Services Supplier", "Marketing Services Supplier",
                       "Insurance Services Supplier")

CITY = DimensionSpec(
    name="dim_city", key_col="city_key", natural_key="city_id",
    columns=("city", "state_province", "country", "continent", "sales_territory", "region",
             "subregion", "location", "latest_recorded_population"),
    type1=("city", "state_province", "country", "continent", "sales_territory", "region",
           "subregion", "location", "latest_recorded_population"),
    checks=(Check("complete", "city_id"), Check("max_length", "city", "value < 200"),
            Check("name", "city", level="warning"),
            Check("name", "state_province", level="warning"),
            Check("complete", "state_province", level="warning"),
            Check("complete", "country", level="warning"),
            Check("name", "country", level="warning"),
            Check("contained_in", "continent", level="warning", values=CONTINENTS),
            Check("complete", "sales_territory", level="warning"),
            Check("complete", "region", level="warning"),
            Check("complete", "subregion", level="warning")))

CUSTOMER = DimensionSpec(
    name="dim_customer", key_col="customer_key", natural_key="customer_id",
    columns=("customer", "bill_to_customer", "category", "buying_group", "primary_contact",
             "postal_code"),
    type1=("customer", "buying_group"),
    type2=("bill_to_customer", "category", "primary_contact", "postal_code"),
    checks=(Check("complete", "customer_id"), Check("name", "customer", level="warning"),
            Check("complete", "bill_to_customer"), Check("name", "category", level="warning"),
            Check("complete", "primary_contact"),
            Check("name", "primary_contact", level="warning"),
            Check("max_length", "postal_code", "value = 6", level="warning")))

EMPLOYEE = DimensionSpec(
    name="dim_employee", key_col="employee_key", natural_key="employee_id",
    columns=("employee", "preferred_name", "is_salesperson", "photo"),
    type1=("employee", "photo"), type2=("preferred_name", "is_salesperson"),
    checks=(Check("complete", "employee_id"), Check("name", "employee", level="warning"),
            Check("complete", "employee", level="warning"),
            Check("name", "preferred_name", level="warning"),
            Check("max_length", "preferred_name", "value < 200")))

PAYMENT_METHOD = DimensionSpec(
    name="dim_payment_method", key_col="payment_method_key", natural_key="payment_method_id",
    columns=("payment_method",), type2=("payment_method",),
    checks=(Check("complete", "payment_method_id"),
            Check("name", "payment_method", level="warning")))

TRANSACTION_TYPE = DimensionSpec(
    name="dim_transaction_type", key_col="transaction_type_key", natural_key="transaction_type_id",
    columns=("transaction_type",), type2=("transaction_type",),
    checks=(Check("complete", "transaction_type_id"),
            Check("name", "transaction_type", level="warning")))

STOCK_ITEM = DimensionSpec(
    name="dim_stock_item", key_col="stock_item_key", natural_key="stock_item_id",
    columns=("stock_item", "color", "selling_package", "buying_package", "brand", "size",
             "lead_time_days", "quantity_per_outer", "is_chiller_stock", "barcode", "tax_rate",
             "unit_price", "recommended_retail_price", "typical_weight_per_unit", "photo"),
    type0=("barcode",),
    type1=("stock_item", "brand", "lead_time_days", "quantity_per_outer", "is_chiller_stock",
           "tax_rate", "recommended_retail_price", "typical_weight_per_unit", "photo"),
    type2=("color", "selling_package", "buying_package", "size", "unit_price"),
    checks=(Check("complete", "stock_item_id"), Check("name", "stock_item", level="warning"),
            Check("name", "color", level="warning"),
            Check("contained_in", "buying_package", level="warning", values=PACKAGE_TYPES),
            Check("contained_in", "selling_package", level="warning", values=PACKAGE_TYPES),
            Check("min", "unit_price", "value >= 0")))

SUPPLIER = DimensionSpec(
    name="dim_supplier", key_col="supplier_key", natural_key="supplier_id",
    columns=("supplier", "category", "primary_contact", "supplier_reference", "payment_days",
             "postal_code"),
    type1=("supplier", "payment_days", "postal_code"),
    type2=("category", "primary_contact", "supplier_reference"),
    checks=(Check("complete", "supplier_id"), Check("name", "supplier", level="warning"),
            Check("contained_in", "category", level="warning", values=SUPPLIER_CATEGORIES),
            Check("name", "primary_contact", level="warning")))


# --- source states -----------------------------------------------------------------------

def city_source(t: Landing, as_of_date: str | None) -> DataFrame:
    """Cities with their state province and country as of a date (None = all)."""
    cities = t.current("application_cities", before_date(as_of_date), [
        "cityname", "stateprovinceid", "location", "latestrecordedpopulation"])
    states = t.images("application", "state_provinces", as_of_date).select(
        F.col("stateprovinceid"), F.col("stateprovincename").alias("state_province"),
        F.col("countryid"), F.col("salesterritory").alias("sales_territory"))
    countries = t.images("application", "countries", as_of_date).select(
        "countryid", F.col("countryname").alias("country"), "continent", "region", "subregion")
    return (cities.join(states, "stateprovinceid", "left")
            .join(countries, "countryid", "left")
            .select(F.col("cityid").alias("city_id"), F.col("cityname").alias("city"),
                    "state_province", "country", "continent", "sales_territory", "region",
                    "subregion", "location",
                    F.col("latestrecordedpopulation").alias("latest_recorded_population")))


def customer_source(t: Landing, as_of_date: str | None) -> DataFrame:
    """Customers with bill-to name, category, buying group and primary contact."""
    bound = before_date(as_of_date)
    customers = t.current("sales_customers", bound, [
        "customername", "billtocustomerid", "customercategoryid", "buyinggroupid",
        "primarycontactpersonid", "postalpostalcode"])
    bill_to = customers.select(F.col("customerid").alias("billtocustomerid"),
                               F.col("customername").alias("bill_to_customer"))
    categories = t.images("sales", "customer_categories", as_of_date).select(
        "customercategoryid", F.col("customercategoryname").alias("category"))
    groups = t.images("sales", "buying_groups", as_of_date).select(
        "buyinggroupid", F.col("buyinggroupname").alias("buying_group"))
    people = t.current("application_people", bound, ["fullname"]).select(
        F.col("personid").alias("primarycontactpersonid"),
        F.col("fullname").alias("primary_contact"))
    return (customers.join(bill_to, "billtocustomerid", "left")
            .join(categories, "customercategoryid", "left")
            .join(groups, "buyinggroupid", "left")
            .join(people, "primarycontactpersonid", "left")
            .select(F.col("customerid").alias("customer_id"),
                    F.col("customername").alias("customer"), "bill_to_customer", "category",
                    "buying_group", "primary_contact",
                    F.col("postalpostalcode").alias("postal_code")))


def employee_source(t: Landing, as_of_date: str | None) -> DataFrame:
    """People flagged as employees in the state as of a date."""
    people = t.current("application_people", before_date(as_of_date),
                       ["fullname", "preferredname", "issalesperson", "photo", "isemployee"])
    return (people.where(F.col("isemployee") == 1)
            .select(F.col("personid").alias("employee_id"), F.col("fullname").alias("employee"),
                    F.col("preferredname").alias("preferred_name"),
                    decode_flag("issalesperson").alias("is_salesperson"), "photo"))


def payment_method_source(t: Landing, as_of_date: str | None) -> DataFrame:
    return t.images("application", "payment_methods", as_of_date).select(
        F.col("paymentmethodid").alias("payment_method_id"),
        F.col("paymentmethodname").alias("payment_method"))


def transaction_type_source(t: Landing, as_of_date: str | None) -> DataFrame:
    return t.images("application", "transaction_types", as_of_date).select(
        F.col("transactiontypeid").alias("transaction_type_id"),
        F.col("transactiontypename").alias("transaction_type"))


def stock_item_source(t: Landing, as_of_date: str | None) -> DataFrame:
    """Stock items with colour and package names."""
    items = t.current("warehouse_stock_items", before_date(as_of_date))
    colors = t.images("warehouse", "colors", as_of_date).select(
        "colorid", F.col("colorname").alias("color"))
    packages = t.images("warehouse", "package_types", as_of_date)
    selling = packages.select(F.col("packagetypeid").alias("unitpackageid"),
                              F.col("packagetypename").alias("selling_package"))
    buying = packages.select(F.col("packagetypeid").alias("outerpackageid"),
                             F.col("packagetypename").alias("buying_package"))
    return (items.join(colors, "colorid", "left")
            .join(selling, "unitpackageid", "left")
            .join(buying, "outerpackageid", "left")
            .select(F.col("stockitemid").alias("stock_item_id"),
                    F.col("stockitemname").alias("stock_item"), "color", "selling_package",
                    "buying_package", "brand", "size",
                    F.col("leadtimedays").alias("lead_time_days"),
                    F.col("quantityperouter").alias("quantity_per_outer"),
                    decode_flag("ischillerstock").alias("is_chiller_stock"), "barcode",
                    F.col("taxrate").cast("decimal(18,3)").alias("tax_rate"),
                    F.col("unitprice").cast("decimal(18,2)").alias("unit_price"),
                    F.col("recommendedretailprice").cast("decimal(18,2)")
                    .alias("recommended_retail_price"),
                    F.col("typicalweightperunit").cast("decimal(18,3)")
                    .alias("typical_weight_per_unit"), "photo"))


def supplier_source(t: Landing, as_of_date: str | None) -> DataFrame:
    """Suppliers with category name and primary contact."""
    suppliers = t.images("purchasing", "suppliers", as_of_date)
    categories = t.images("purchasing", "supplier_categories", as_of_date).select(
        "suppliercategoryid", F.col("suppliercategoryname").alias("category"))
    people = t.current("application_people", before_date(as_of_date), ["fullname"]).select(
        F.col("personid").alias("primarycontactpersonid"),
        F.col("fullname").alias("primary_contact"))
    return (suppliers.join(categories, "suppliercategoryid", "left")
            .join(people, "primarycontactpersonid", "left")
            .select(F.col("supplierid").alias("supplier_id"),
                    F.col("suppliername").alias("supplier"), "category", "primary_contact",
                    F.col("supplierreference").alias("supplier_reference"),
                    F.col("paymentdays").alias("payment_days"),
                    F.col("deliverypostalcode").alias("postal_code")))


SourceFn = Callable[[Landing, "str | None"], DataFrame]


# Natural keys of each dimension's source rows, without the lookups: the
# lookups are left joins on unique keys, so they never add or drop rows.
def city_ids(t: Landing, as_of_date: str | None) -> DataFrame:
    return t.current("application_cities", before_date(as_of_date), ["cityid"]).select(
        F.col("cityid").alias("city_id"))


def customer_ids(t: Landing, as_of_date: str | None) -> DataFrame:
    return t.current("sales_customers", before_date(as_of_date), ["customerid"]).select(
        F.col("customerid").alias("customer_id"))


def employee_ids(t: Landing, as_of_date: str | None) -> DataFrame:
    people = t.current("application_people", before_date(as_of_date), ["personid", "isemployee"])
    return people.where(F.col("isemployee") == 1).select(F.col("personid").alias("employee_id"))


def stock_item_ids(t: Landing, as_of_date: str | None) -> DataFrame:
    return t.current("warehouse_stock_items", before_date(as_of_date), ["stockitemid"]).select(
        F.col("stockitemid").alias("stock_item_id"))


def supplier_ids(t: Landing, as_of_date: str | None) -> DataFrame:
    return t.images("purchasing", "suppliers", as_of_date).select(
        F.col("supplierid").alias("supplier_id"))


def payment_method_ids(t: Landing, as_of_date: str | None) -> DataFrame:
    return payment_method_source(t, as_of_date).select("payment_method_id")


def transaction_type_ids(t: Landing, as_of_date: str | None) -> DataFrame:
    return transaction_type_source(t, as_of_date).select("transaction_type_id")


@dataclass(frozen=True)
class Load:
    """One dimension load: the load date and the as-of date of its sources
    (None reads every version)."""

    load_date: str
    as_of: str | None


TWO_LOADS = (Load(LOAD_A, LOAD_A), Load(LOAD_B, LOAD_B))
TWO_LOADS_B_ALL = (Load(LOAD_A, LOAD_A), Load(LOAD_B, None))


@dataclass
class LoadResult:
    """Outcome of a dimension load: the new state, its report and the gate."""

    state: DataFrame
    report: DataFrame
    published: bool


def load_dimension(target: DataFrame | None, source: DataFrame, spec: DimensionSpec,
                   load_date: str, table_path: str, run_dir: str) -> LoadResult:
    """Merge one load, stage the new state, audit it, write the report and
    overwrite the published dimension only when the audit passes."""
    candidate = scd_merge(target, source, spec, load_date)
    staged = stage(candidate, f"{run_dir}/staging/{spec.name}/{load_date}")
    report, published = audit(staged, spec.checks)
    write_report(report, f"{run_dir}/reports/{spec.name}/load_date={load_date}")
    if published:
        publish(staged, table_path)
    return LoadResult(staged, report, published)


def replay_loads(spark: SparkSession, root: str, spec: DimensionSpec, source: SourceFn,
                 loads: Sequence[Load] = TWO_LOADS) -> LoadResult:
    """Run the loads in order into a fresh dimension and return the last one.

    Each load starts from the state the previous load built; the audit of
    each load decides whether that state is published."""
    t = Landing(spark, root)
    run_dir = new_run_dir(spark, spec.name)
    table_path = f"{run_dir}/warehouse/{spec.name}"
    state, result = None, None
    for load in loads:
        result = load_dimension(state, source(t, load.as_of), spec, load.load_date, table_path,
                                run_dir)
        state = result.state
    return result


def current_keys(t: Landing, spec: DimensionSpec, source: SourceFn,
                 loads: Sequence[Load] = TWO_LOADS) -> DataFrame:
    """(natural key, key) of the dimension's current rows after the loads.

    Every key a load saw stays current, and its current key is the natural
    key, so this is the distinct natural keys of the loads' sources."""
    ids = None
    for load in loads:
        part = source(t, load.as_of).select(spec.natural_key)
        ids = part if ids is None else ids.unionByName(part)
    ids = ids.where(F.col(spec.natural_key).isNotNull()).distinct()
    return ids.select(spec.natural_key, F.col(spec.natural_key).cast("long").alias(spec.key_col))


# --- queries -------------------------------------------------------------------------------

def _dimension_rows(result: LoadResult, spec: DimensionSpec) -> DataFrame:
    return result.state.select(*spec.output_columns())


def load_dim_city(spark: SparkSession, root: str) -> DataFrame:
    """City dimension, all attributes type 1, after loads A and B."""
    return _dimension_rows(replay_loads(spark, root, CITY, city_source, TWO_LOADS_B_ALL), CITY)


def load_dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension with mixed type 1 and type 2 attributes."""
    return _dimension_rows(replay_loads(spark, root, CUSTOMER, customer_source), CUSTOMER)


def load_dim_employee(spark: SparkSession, root: str) -> DataFrame:
    """Employee dimension from people flagged as employees."""
    return _dimension_rows(replay_loads(spark, root, EMPLOYEE, employee_source), EMPLOYEE)


def load_dim_payment_method(spark: SparkSession, root: str) -> DataFrame:
    """Payment-method dimension versioning every name change."""
    return _dimension_rows(replay_loads(spark, root, PAYMENT_METHOD, payment_method_source,
                                        TWO_LOADS_B_ALL), PAYMENT_METHOD)


def load_dim_transaction_type(spark: SparkSession, root: str) -> DataFrame:
    """Transaction-type dimension versioning every name change."""
    return _dimension_rows(replay_loads(spark, root, TRANSACTION_TYPE, transaction_type_source,
                                        TWO_LOADS_B_ALL), TRANSACTION_TYPE)


def load_dim_stock_item(spark: SparkSession, root: str) -> DataFrame:
    """Stock-item dimension: barcode frozen, descriptive attributes type 1,
    colour, packages, size and unit price type 2."""
    return _dimension_rows(replay_loads(spark, root, STOCK_ITEM, stock_item_source), STOCK_ITEM)


def load_dim_supplier(spark: SparkSession, root: str) -> DataFrame:
    """Supplier dimension: name, payment days and postal code type 1;
    category, primary contact and reference type 2."""
    return _dimension_rows(replay_loads(spark, root, SUPPLIER, supplier_source), SUPPLIER)


def calendar(spark: SparkSession, first: str = "2000-01-01", last: str = "2030-12-31") -> DataFrame:
    """One row per day from ``first`` to ``last`` inclusive with its attributes."""
    start = days_of_date(first)
    n = days_of_date(last) - start + 1
    dates = spark.range(n).select(F.date_from_unix_date((F.col("id") + start).cast("int"))
                                  .alias("date_key"))
    return dates.select("date_key", *calendar_attributes(F.col("date_key")))


def dates_outside(t: Landing, first: str, last: str) -> DataFrame:
    """How many non-NULL order, expected delivery and invoice dates fall
    outside the calendar's range."""
    lo, hi = days_of_date(first), days_of_date(last)

    def outside(df, c, label):
        return df.agg(F.lit(label).alias("column_name"),
                      F.count_if(F.col(c).isNotNull() & ((F.col(c) < lo) | (F.col(c) > hi)))
                      .alias("outside_range"))
    orders = t.raw("sales_orders")
    return (outside(orders, "orderdate", "orderdate")
            .unionByName(outside(orders, "expecteddeliverydate", "expecteddeliverydate"))
            .unionByName(outside(t.raw("sales_invoices"), "invoicedate", "invoicedate")))


def write_calendar(days: DataFrame, table_path: str, staging_path: str) -> DataFrame:
    """Upsert calendar rows by date: only the dates present are replaced."""
    spark = days.sparkSession
    from quayside.sources.tables import read_or_empty
    existing = read_or_empty(spark, table_path, days.schema)
    merged = upsert_rows(existing, days, ["date_key"])
    return overwrite_table(merged, table_path, staging_path)


def load_dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Calendar dimension 2000-01-01..2030-12-31, written so that a rewrite
    replaces only the dates present; reports order and invoice dates that
    fall outside the range."""
    t = Landing(spark, root)
    run_dir = new_run_dir(spark, "dim_date")
    first, last = "2000-01-01", "2030-12-31"
    write_report(dates_outside(t, first, last), f"{run_dir}/reports/dim_date")
    return write_calendar(calendar(spark, first, last), f"{run_dir}/warehouse/dim_date",
                          f"{run_dir}/staging/dim_date")


def dim_customer_as_of(spark: SparkSession, root: str,
                       instant: str = "2025-06-30 00:00:00") -> DataFrame:
    """Each customer's dimension row valid at an instant (half-open intervals)."""
    dim = replay_loads(spark, root, CUSTOMER, customer_source).state
    rows = as_of(dim, F.to_timestamp(F.lit(instant)))
    return rows.select("customer_id", "customer_key", "customer", "bill_to_customer", "category",
                       "buying_group", "primary_contact", "postal_code")


def scd_integrity(dim: DataFrame, natural_key: str, key_col: str) -> DataFrame:
    """Natural keys breaking each integrity rule of a versioned dimension:
    one_current, open_is_current, ordered, no_overlap and unique_key."""
    far = F.lit("9999-12-31 23:59:59").cast("timestamp")
    end = F.coalesce(F.col("end_date"), far)
    w_prev = (Window.partitionBy(natural_key).orderBy("start_date", end)
              .rowsBetween(Window.unboundedPreceding, -1))
    nonempty = F.col("end_date").isNull() | (F.col("end_date") > F.col("start_date"))
    rows = dim.select(
        natural_key, key_col, "is_current", "start_date", "end_date",
        F.max(F.when(nonempty, end)).over(w_prev).alias("_prev_end"),
        F.count(F.lit(1)).over(Window.partitionBy(key_col)).alias("_key_rows"))
    per_key = rows.groupBy(natural_key).agg(
        (F.count_if(F.col("is_current")) != 1).alias("one_current"),
        F.max(F.col("is_current") != F.col("end_date").isNull()).alias("open_is_current"),
        F.max(F.col("end_date").isNotNull() & (F.col("start_date") > F.col("end_date")))
        .alias("ordered"),
        F.max(nonempty & F.coalesce(F.col("_prev_end") > F.col("start_date"), F.lit(False)))
        .alias("no_overlap"),
        F.max(F.col("_key_rows") > 1).alias("unique_key"))
    rules = ["one_current", "open_is_current", "ordered", "no_overlap", "unique_key"]
    totals = per_key.agg(*[F.count_if(F.coalesce(F.col(r), F.lit(False))).alias(r) for r in rules])
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("violations"))
        for r in rules])))


def scd_integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    """Integrity rules of the customer dimension after loads A and B."""
    dim = replay_loads(spark, root, CUSTOMER, customer_source).state
    return scd_integrity(dim, "customer_id", "customer_key")


def customer_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of each current customer's tracked attributes (name,
    category, buying group, postal code); equal exactly when all four are."""
    t = Landing(spark, root)
    cur = t.current("sales_customers", columns=["customername", "customercategoryid",
                                                "buyinggroupid", "postalpostalcode"])
    return cur.select(F.col("customerid").alias("customer_id"),
                      row_fingerprint("customername", "customercategoryid", "buyinggroupid",
                                      "postalpostalcode").alias("fingerprint"))


# --- reference SQL (DuckDB) ---------------------------------------------------------------------

LOAD_DIM_DATE_SQL = """
SELECT CAST(d AS DATE) AS date_key, CAST(year(d) AS INTEGER) AS year,
       CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day_of_month,
       monthname(d) AS month_name, CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week,
       dayname(d) AS day_name, CASE WHEN dayofweek(d) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
       CAST(quarter(d) AS INTEGER) AS quarter_of_year
FROM range(DATE '2000-01-01', DATE '2031-01-01', INTERVAL 1 DAY) t(d)
"""


# --- reference SQL (DuckDB): two loads of each slowly changing dimension ------------------------

def _bound(as_of: str | None) -> str:
    return f"validfrom < epoch_us(TIMESTAMP '{as_of}')" if as_of else ""


def _city_sql(p: str, as_of: str | None) -> tuple[str, str]:
    ctes = ", ".join([
        q.latest(f"{p}_cities", "application_cities", "cityid", "validfrom", _bound(as_of)),
        q.images(f"{p}_states", "application", "state_provinces", {
            "stateprovinceid": "BIGINT", "stateprovincename": "VARCHAR", "countryid": "BIGINT",
            "salesterritory": "VARCHAR"}, as_of or ""),
        q.images(f"{p}_countries", "application", "countries", {
            "countryid": "BIGINT", "countryname": "VARCHAR", "continent": "VARCHAR",
            "region": "VARCHAR", "subregion": "VARCHAR"}, as_of or "")])
    select = (f"SELECT c.cityid AS city_id, c.cityname AS city, s.stateprovincename AS state_province, "
              f"n.countryname AS country, n.continent, s.salesterritory AS sales_territory, n.region, "
              f"n.subregion, c.location, c.latestrecordedpopulation AS latest_recorded_population "
              f"FROM {p}_cities c LEFT JOIN {p}_states s ON s.stateprovinceid = c.stateprovinceid "
              f"LEFT JOIN {p}_countries n ON n.countryid = s.countryid")
    return ctes, select


def _customer_sql(p: str, as_of: str | None) -> tuple[str, str]:
    ctes = ", ".join([
        q.latest(f"{p}_cust", "sales_customers", "customerid", "validfrom", _bound(as_of)),
        q.latest(f"{p}_people", "application_people", "personid", "validfrom", _bound(as_of)),
        q.images(f"{p}_cats", "sales", "customer_categories", {
            "customercategoryid": "BIGINT", "customercategoryname": "VARCHAR"}, as_of or ""),
        q.images(f"{p}_groups", "sales", "buying_groups", {
            "buyinggroupid": "BIGINT", "buyinggroupname": "VARCHAR"}, as_of or "")])
    select = (f"SELECT c.customerid AS customer_id, c.customername AS customer, "
              f"b.customername AS bill_to_customer, k.customercategoryname AS category, "
              f"g.buyinggroupname AS buying_group, pe.fullname AS primary_contact, "
              f"c.postalpostalcode AS postal_code FROM {p}_cust c "
              f"LEFT JOIN {p}_cust b ON b.customerid = c.billtocustomerid "
              f"LEFT JOIN {p}_cats k ON k.customercategoryid = c.customercategoryid "
              f"LEFT JOIN {p}_groups g ON g.buyinggroupid = c.buyinggroupid "
              f"LEFT JOIN {p}_people pe ON pe.personid = c.primarycontactpersonid")
    return ctes, select


def _employee_sql(p: str, as_of: str | None) -> tuple[str, str]:
    ctes = q.latest(f"{p}_people", "application_people", "personid", "validfrom", _bound(as_of))
    select = (f"SELECT personid AS employee_id, fullname AS employee, "
              f"preferredname AS preferred_name, coalesce(issalesperson = 1, false) AS is_salesperson, "
              f"photo FROM {p}_people WHERE isemployee = 1")
    return ctes, select


def _code_sql(table: str, id_field: str, name_field: str, id_col: str, name_col: str):
    def build(p: str, as_of: str | None) -> tuple[str, str]:
        ctes = q.images(f"{p}_codes", "application", table, {id_field: "BIGINT",
                                                             name_field: "VARCHAR"}, as_of or "")
        return ctes, f"SELECT {id_field} AS {id_col}, {name_field} AS {name_col} FROM {p}_codes"
    return build


def _stock_item_sql(p: str, as_of: str | None) -> tuple[str, str]:
    ctes = ", ".join([
        q.latest(f"{p}_items", "warehouse_stock_items", "stockitemid", "validfrom", _bound(as_of)),
        q.images(f"{p}_colors", "warehouse", "colors", {"colorid": "BIGINT",
                                                         "colorname": "VARCHAR"}, as_of or ""),
        q.images(f"{p}_packs", "warehouse", "package_types", {
            "packagetypeid": "BIGINT", "packagetypename": "VARCHAR"}, as_of or "")])
    select = (f"SELECT i.stockitemid AS stock_item_id, i.stockitemname AS stock_item, "
              f"c.colorname AS color, u.packagetypename AS selling_package, "
              f"o.packagetypename AS buying_package, i.brand, i.size, "
              f"i.leadtimedays AS lead_time_days, i.quantityperouter AS quantity_per_outer, "
              f"coalesce(i.ischillerstock = 1, false) AS is_chiller_stock, i.barcode, "
              f"CAST(i.taxrate AS DECIMAL(18,3)) AS tax_rate, "
              f"CAST(i.unitprice AS DECIMAL(18,2)) AS unit_price, "
              f"CAST(i.recommendedretailprice AS DECIMAL(18,2)) AS recommended_retail_price, "
              f"CAST(i.typicalweightperunit AS DECIMAL(18,3)) AS typical_weight_per_unit, i.photo "
              f"FROM {p}_items i LEFT JOIN {p}_colors c ON c.colorid = i.colorid "
              f"LEFT JOIN {p}_packs u ON u.packagetypeid = i.unitpackageid "
              f"LEFT JOIN {p}_packs o ON o.packagetypeid = i.outerpackageid")
    return ctes, select


def _supplier_sql(p: str, as_of: str | None) -> tuple[str, str]:
    ctes = ", ".join([
        q.images(f"{p}_sup", "purchasing", "suppliers", {
            "supplierid": "BIGINT", "suppliername": "VARCHAR", "suppliercategoryid": "BIGINT",
            "primarycontactpersonid": "BIGINT", "supplierreference": "VARCHAR",
            "paymentdays": "INTEGER", "deliverypostalcode": "VARCHAR"}, as_of or ""),
        q.images(f"{p}_scats", "purchasing", "supplier_categories", {
            "suppliercategoryid": "BIGINT", "suppliercategoryname": "VARCHAR"}, as_of or ""),
        q.latest(f"{p}_people", "application_people", "personid", "validfrom", _bound(as_of))])
    select = (f"SELECT s.supplierid AS supplier_id, s.suppliername AS supplier, "
              f"k.suppliercategoryname AS category, pe.fullname AS primary_contact, "
              f"s.supplierreference AS supplier_reference, s.paymentdays AS payment_days, "
              f"s.deliverypostalcode AS postal_code FROM {p}_sup s "
              f"LEFT JOIN {p}_scats k ON k.suppliercategoryid = s.suppliercategoryid "
              f"LEFT JOIN {p}_people pe ON pe.personid = s.primarycontactpersonid")
    return ctes, select


def two_loads_sql(spec: DimensionSpec, source_sql, loads) -> str:
    """The dimension after two loads, written as one SQL statement."""
    (a_date, a_as_of), (b_date, b_as_of) = [(x.load_date, x.as_of) for x in loads]
    ctes_a, sel_a = source_sql("a", a_as_of)
    ctes_b, sel_b = source_sql("b", b_as_of)
    nk, cols = spec.natural_key, list(spec.columns)

    def differ(group):
        return " OR ".join(f"a_{c} IS DISTINCT FROM b_{c}" for c in group) or "false"
    ch2, ch1 = differ(spec.type2), differ(spec.type1)
    a_vals = ", ".join(f"a_{c} AS {c}" for c in cols)
    b_vals = ", ".join(f"b_{c} AS {c}" for c in cols)
    t1_vals = ", ".join(f"{'b' if spec.rule_of(c) == 1 else 'a'}_{c} AS {c}" for c in cols)
    opened_vals = ", ".join(f"{'a' if spec.rule_of(c) == 0 else 'b'}_{c} AS {c}" for c in cols)
    ta, tb = f"TIMESTAMP '{a_date}'", f"TIMESTAMP '{b_date}'"
    null_ts = "CAST(NULL AS TIMESTAMP)"
    both = "a_id IS NOT NULL AND b_id IS NOT NULL"
    return f"""
WITH {ctes_a}, {ctes_b},
sa AS ({sel_a}), sb AS ({sel_b}),
j AS (SELECT sa.{nk} AS a_id, sb.{nk} AS b_id,
             {", ".join(f"sa.{c} AS a_{c}" for c in cols)},
             {", ".join(f"sb.{c} AS b_{c}" for c in cols)}
      FROM sa FULL OUTER JOIN sb ON sa.{nk} = sb.{nk}),
r AS (
    SELECT a_id AS nk, {a_vals}, {ta} AS start_date, {null_ts} AS end_date, true AS cur, 0 AS closed
    FROM j WHERE a_id IS NOT NULL AND (b_id IS NULL OR NOT ({ch2}) AND NOT ({ch1}))
    UNION ALL
    SELECT b_id, {b_vals}, {tb}, {null_ts}, true, 0 FROM j WHERE a_id IS NULL
    UNION ALL
    SELECT a_id, {t1_vals}, {ta}, {null_ts}, true, 0 FROM j
    WHERE {both} AND NOT ({ch2}) AND ({ch1})
    UNION ALL
    SELECT a_id, {a_vals}, {ta}, {tb}, false, 1 FROM j WHERE {both} AND ({ch2})
    UNION ALL
    SELECT a_id, {opened_vals}, {tb}, {null_ts}, true, 0 FROM j WHERE {both} AND ({ch2})),
n AS (SELECT *, row_number() OVER (PARTITION BY closed ORDER BY nk) AS rn FROM r)
SELECT CAST(CASE WHEN closed = 1 THEN -rn ELSE nk END AS BIGINT) AS {spec.key_col},
       nk AS {nk}, {", ".join(cols)}, start_date, end_date, cur AS is_current
FROM n
"""


LOAD_DIM_CITY_SQL = two_loads_sql(CITY, _city_sql, TWO_LOADS_B_ALL)
LOAD_DIM_CUSTOMER_SQL = two_loads_sql(CUSTOMER, _customer_sql, TWO_LOADS)
LOAD_DIM_EMPLOYEE_SQL = two_loads_sql(EMPLOYEE, _employee_sql, TWO_LOADS)
LOAD_DIM_PAYMENT_METHOD_SQL = two_loads_sql(
    PAYMENT_METHOD, _code_sql("payment_methods", "paymentmethodid", "paymentmethodname",
                              "payment_method_id", "payment_method"), TWO_LOADS_B_ALL)
LOAD_DIM_TRANSACTION_TYPE_SQL = two_loads_sql(
    TRANSACTION_TYPE, _code_sql("transaction_types", "transactiontypeid", "transactiontypename",
                                "transaction_type_id", "transaction_type"), TWO_LOADS_B_ALL)
LOAD_DIM_STOCK_ITEM_SQL = two_loads_sql(STOCK_ITEM, _stock_item_sql, TWO_LOADS)
LOAD_DIM_SUPPLIER_SQL = two_loads_sql(SUPPLIER, _supplier_sql, TWO_LOADS)

DIM_CUSTOMER_AS_OF_SQL = f"""
WITH d AS ({LOAD_DIM_CUSTOMER_SQL})
SELECT customer_id, customer_key, customer, bill_to_customer, category, buying_group,
       primary_contact, postal_code
FROM d WHERE start_date <= TIMESTAMP '2025-06-30 00:00:00'
AND (end_date IS NULL OR end_date > TIMESTAMP '2025-06-30 00:00:00')
"""

SCD_INTEGRITY_AUDIT_SQL = f"""
WITH d AS ({LOAD_DIM_CUSTOMER_SQL}),
r AS (SELECT *, row_number() OVER () AS rid,
             end_date IS NULL OR end_date > start_date AS nonempty FROM d),
keys AS (SELECT customer_key, count(*) AS n FROM d GROUP BY 1),
per AS (SELECT customer_id,
               count(*) FILTER (WHERE is_current) <> 1 AS one_current,
               bool_or(is_current <> (end_date IS NULL)) AS open_is_current,
               bool_or(end_date IS NOT NULL AND start_date > end_date) AS ordered
        FROM d GROUP BY 1),
overlapping AS (SELECT DISTINCT a.customer_id FROM r a JOIN r b
             ON a.customer_id = b.customer_id AND a.rid < b.rid
             WHERE a.nonempty AND b.nonempty
             AND a.start_date < coalesce(b.end_date, TIMESTAMP '9999-12-31 23:59:59')
             AND b.start_date < coalesce(a.end_date, TIMESTAMP '9999-12-31 23:59:59')),
shared AS (SELECT DISTINCT d.customer_id FROM d JOIN keys k ON k.customer_key = d.customer_key
           WHERE k.n > 1)
SELECT 'one_current' AS rule, count(*) FILTER (WHERE one_current) AS violations FROM per
UNION ALL SELECT 'open_is_current', count(*) FILTER (WHERE open_is_current) FROM per
UNION ALL SELECT 'ordered', count(*) FILTER (WHERE ordered) FROM per
UNION ALL SELECT 'no_overlap', count(*) FROM overlapping
UNION ALL SELECT 'unique_key', count(*) FROM shared
"""
