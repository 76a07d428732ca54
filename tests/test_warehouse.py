"""Successive warehouse batches on one lake: history, keys and the quality gate."""

import os

from pyspark.sql import functions as F

from quayside.plans import dimensions as dims
from quayside.plans.specs import CITIES, CUSTOMERS, INVOICE_LINES, INVOICES, PEOPLE, STOCK_ITEMS
from quayside.plans.warehouse import DimensionJob, run_batch
from quayside.sources.landing import batch_id_of

FIRST, REJECTED, LAST = 2025010105, 2026010100, 2026070100
TABLES = (INVOICE_LINES, INVOICES, CUSTOMERS, PEOPLE, CITIES, STOCK_ITEMS)
ITEMS = (DimensionJob(dims.STOCK_ITEM, dims.stock_item_source, ("warehouse_stock_items",)),)
BAD_LINE = 900_000_001


def _landing_with_bad_line(spark, tmp_dir):
    """The given tables plus a made-up invoice line whose quantity breaks a check
    when it first lands and is corrected in a later hour."""
    tables, root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), f"{tmp_dir}/landing"
    os.makedirs(root)
    for name in os.listdir(tables):
        if name != "sales_invoice_lines.parquet":
            os.symlink(os.path.join(tables, name), f"{root}/{name}")
    lines = spark.read.parquet(f"{tables}/sales_invoice_lines.parquet")
    model = lines.where(batch_id_of() <= FIRST).where("unitprice > 1").orderBy("invoicelineid").limit(1)

    def version(quantity, edited, year, month):
        return (model.withColumn("invoicelineid", F.lit(BAD_LINE).cast("long"))
                .withColumn("quantity", F.lit(quantity)).withColumn("year", F.lit(year))
                .withColumn("lasteditedwhen", F.lit(edited).cast("long"))
                .withColumn("month", F.lit(month)).withColumn("day", F.lit(1))
                .withColumn("hour", F.lit(0)))

    (lines.unionByName(version(5000, 1, 2026, 1)).unionByName(version(5, 2, 2026, 2))
     .write.parquet(f"{root}/sales_invoice_lines.parquet"))
    return root


def _expected_lines(spark, root, batch):
    """Ids of the lines that landed by a batch, as did their invoice."""
    lines, invoices = (spark.read.parquet(f"{root}/{t}.parquet").where(batch_id_of() <= batch)
                       for t in ("sales_invoice_lines", "sales_invoices"))
    latest = lines.groupBy("invoicelineid").agg(F.max_by("invoiceid", "lasteditedwhen").alias("invoiceid"))
    return {r[0] for r in latest.join(invoices, "invoiceid", "left_semi")
            .select("invoicelineid").collect()}


def test_batches_keep_history_and_keys_and_stop_at_the_gate(spark, tmp_dir):
    root, lake = _landing_with_bad_line(spark, tmp_dir), f"{tmp_dir}/lake"

    def run(batch):
        report = run_batch(spark, root, lake, batch, TABLES, ITEMS).collect()
        sales = spark.read.parquet(f"{lake}/warehouse/fact_sales").collect()
        items = spark.read.parquet(f"{lake}/warehouse/dim_stock_item").drop("photo").collect()
        published = {r["table_name"]: r["published"] for r in report}
        return published, {r["invoice_line_id"]: r for r in sales}, sorted(map(str, items)), items

    published, sales, _, items = run(FIRST)
    assert published["fact_sales"] and published["dim_stock_item"]
    assert set(sales) == _expected_lines(spark, root, FIRST)
    assert all(r["is_current"] for r in items)

    published, kept, _, items = run(REJECTED)
    assert not published["invoice_lines"] and not published["fact_sales"]
    assert kept == sales
    assert published["dim_stock_item"] and any(not r["is_current"] for r in items)

    published, merged, all_items, items = run(LAST)
    assert published["invoice_lines"] and published["fact_sales"]
    assert set(merged) == _expected_lines(spark, root, LAST)
    assert merged[BAD_LINE]["quantity"] == 5
    assert all(merged[k]["sale_key"] == r["sale_key"] for k, r in sales.items())
    assert sorted(r["sale_key"] for r in merged.values()) == list(range(1, len(merged) + 1))
    assert {r["start_date"].year for r in items} >= {2025, 2026}

    _, again, same_items, _ = run(LAST)
    assert again == merged and same_items == all_items


def _landing_with_late_customer(spark, tmp_dir, batch):
    """The given tables, but one customer lands only with ``batch``, and another
    then gets a made-up new delivery city."""
    tables, root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), f"{tmp_dir}/landing"
    os.makedirs(root)
    for name in os.listdir(tables):
        if name != "sales_customers.parquet":
            os.symlink(os.path.join(tables, name), f"{root}/{name}")
    customers = spark.read.parquet(f"{tables}/sales_customers.parquet").where(batch_id_of() <= FIRST)
    invoices, lines, cities = (
        spark.read.parquet(f"{tables}/{t}.parquet").where(batch_id_of() <= FIRST)
        for t in ("sales_invoices", "sales_invoice_lines", "application_cities"))
    late, moved = (r[0] for r in customers.join(invoices.join(lines, "invoiceid", "left_semi"), "customerid")
                   .groupBy("customerid").count().orderBy(F.desc("count"), "customerid").limit(2).collect())
    city = cities.agg(F.max("cityid")).first()[0]

    def landed(rows):
        return rows.withColumns({part: F.lit(batch // scale % 10 ** digits).cast(rows.schema[part].dataType)
                                 for part, scale, digits in (("year", 10 ** 6, 4), ("month", 10 ** 4, 2),
                                                             ("day", 100, 2), ("hour", 1, 2))})

    newest = (customers.where(F.col("customerid") == moved)
              .orderBy(F.desc("validfrom"), batch_id_of().desc()).limit(1))
    (customers.where(F.col("customerid") != late)
     .unionByName(landed(customers.where(F.col("customerid") == late)))
     .unionByName(landed(newest.withColumn("validfrom", F.col("validfrom") + 1)
                         .withColumn("deliverycityid", F.lit(city).cast("long"))))
     .write.parquet(f"{root}/sales_customers.parquet"))
    return root, late, moved, city


def test_older_lines_follow_late_and_changed_customers(spark, tmp_dir):
    second = FIRST + 1
    root, late, moved, city = _landing_with_late_customer(spark, tmp_dir, second)

    def sales(lake, *batches):
        for batch in batches:
            report = run_batch(spark, root, f"{tmp_dir}/{lake}", batch, TABLES, ()).collect()
            assert all(r["published"] for r in report if r["table_name"] == "fact_sales")
        return (spark.read.parquet(f"{tmp_dir}/{lake}/warehouse/fact_sales")
                .drop("sale_key", "batch_id").orderBy("invoice_line_id").collect())

    before = sales("batches", FIRST)
    assert late not in {r["customer_key"] for r in before}
    after = sales("batches", second)
    assert late in {r["customer_key"] for r in after}
    assert {r["city_key"] for r in after if r["customer_key"] == moved} == {city}
    assert after == sales("at_once", second)
