"""Business reports over the current states of the captured tables.

Every report reads the landing tables below ``root``, reduces each to its
current state (latest version per key) and aggregates with built-in
expressions. Money is summed as exact decimals; ``sum`` of a ``decimal(p,2)``
column widens it, and the result is cast to ``decimal(28,2)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.decode import days_of_date, decode_epoch_micros
from quayside.functions.measures import gross_amount, line_value, net_amount, tax_amount
from quayside.plans import sqlparts as q
from quayside.plans.states import Landing, sales_lines

MONEY = "decimal(28,2)"


def _money_sum(c) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def _invoice_month() -> F.Column:
    return F.trunc(F.col("invoice_date"), "month")


def sales_by_month_category_df(t: Landing) -> DataFrame:
    lines = sales_lines(t, priced_only=False)
    customers = t.current("sales_customers", columns=["customerid", "customercategoryid"]).select(
        F.col("customerid").alias("invoice_customer_id"), "customercategoryid")
    categories = t.images("sales", "customer_categories").select(
        "customercategoryid", F.col("customercategoryname").alias("category"))
    priced = F.col("unitprice")
    rows = (lines.join(customers, "invoice_customer_id", "left")
            .join(categories, "customercategoryid", "left")
            .select(_invoice_month().alias("month"), "category",
                    net_amount(priced, "quantity").alias("net"),
                    tax_amount(priced, "quantity", "taxrate").alias("tax"),
                    gross_amount(priced, "quantity", "taxrate").alias("gross")))
    return (rows.groupBy("month", "category")
            .agg(F.count(F.lit(1)).alias("lines"), _money_sum("net").alias("net_sales"),
                 _money_sum("tax").alias("tax"), _money_sum("gross").alias("gross_sales")))


def sales_by_month_category(spark: SparkSession, root: str) -> DataFrame:
    """Net sales, tax and gross sales by invoice month and the customer's
    current category: the warehouse's headline report.

    Each line's measures are rounded to cents before summing; lines with no
    price add nothing; a missing customer or category forms a NULL group."""
    return sales_by_month_category_df(Landing(spark, root))


def _territory_of_customers(t: Landing) -> DataFrame:
    customers = t.current("sales_customers", columns=["customerid", "deliverycityid"]).select(
        F.col("customerid").alias("invoice_customer_id"), "deliverycityid")
    cities = t.current("application_cities", columns=["cityid", "stateprovinceid"]).select(
        F.col("cityid").alias("deliverycityid"), "stateprovinceid")
    states = t.images("application", "state_provinces").select(
        "stateprovinceid", F.col("salesterritory").alias("sales_territory"))
    return (customers.join(cities, "deliverycityid", "left")
            .join(states, "stateprovinceid", "left")
            .select("invoice_customer_id", "sales_territory"))


def sales_by_territory_month(spark: SparkSession, root: str) -> DataFrame:
    """Net sales, quantity and lines by invoice month and the sales territory
    of the customer's delivery city (customer -> city -> state province)."""
    t = Landing(spark, root)
    lines = sales_lines(t)
    rows = lines.join(_territory_of_customers(t), "invoice_customer_id", "left")
    return (rows.groupBy(_invoice_month().alias("month"), "sales_territory")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("quantity"),
                 _money_sum(line_value("unitprice", "quantity")).alias("net_sales")))


def salesperson_monthly_performance(spark: SparkSession, root: str) -> DataFrame:
    """Salespeople ranked each month by net sales (ties share a rank, the next
    rank skips), with invoices, lines and profit."""
    t = Landing(spark, root)
    people = t.current("application_people", columns=["personid", "fullname"]).select(
        F.col("personid").alias("salesperson_id"), F.col("fullname").alias("salesperson"))
    per = (sales_lines(t)
           .groupBy(_invoice_month().alias("month"),
                    F.col("invoice_salesperson_id").alias("salesperson_id"))
           .agg(F.countDistinct("invoiceid").alias("invoices"),
                F.count(F.lit(1)).alias("lines"),
                _money_sum(line_value("unitprice", "quantity")).alias("net_sales"),
                F.sum("lineprofit").cast(MONEY).alias("profit")))
    ranked = per.withColumn("sales_rank", F.rank().over(
        Window.partitionBy("month").orderBy(F.col("net_sales").desc())).cast("int"))
    return ranked.join(people, "salesperson_id", "left").select(
        "month", "salesperson_id", "salesperson", "invoices", "lines", "net_sales", "profit",
        "sales_rank")


def top_items_by_profit(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The ten stock items earning the most line profit in each invoice year
    (ties to the smaller item id), with the item's latest name."""
    t = Landing(spark, root)
    lines = sales_lines(t, priced_only=False)
    per = (lines.groupBy(F.year("invoice_date").alias("year"),
                         F.col("stockitemid").alias("stock_item_id"))
           .agg(F.sum("lineprofit").cast(MONEY).alias("profit"),
                F.sum("quantity").cast("long").alias("quantity")))
    w = Window.partitionBy("year").orderBy(F.col("profit").desc_nulls_last(),
                                           F.col("stock_item_id").asc())
    best = per.withColumn("position", F.row_number().over(w).cast("int")).where(
        F.col("position") <= top)
    items = t.current("warehouse_stock_items", columns=["stockitemid", "stockitemname"]).select(
        F.col("stockitemid").alias("stock_item_id"), F.col("stockitemname").alias("stock_item"))
    return best.join(items, "stock_item_id", "left").select(
        "year", "position", "stock_item_id", "stock_item", "profit", "quantity")


def sales_by_stock_group(spark: SparkSession, root: str) -> DataFrame:
    """Net sales by stock group and year; a line counts once in every group
    of its item, and items with no group fall in a NULL group."""
    t = Landing(spark, root)
    memberships = (t.images("warehouse", "stock_item_stock_groups")
                   .select("stockitemid", "stockgroupid").distinct())
    groups = t.images("warehouse", "stock_groups").select(
        "stockgroupid", F.col("stockgroupname").alias("stock_group"))
    lines = sales_lines(t).select("stockitemid", "invoice_date",
                                  line_value("unitprice", "quantity").alias("net"))
    rows = lines.join(memberships, "stockitemid", "left")
    return (rows.groupBy(F.year("invoice_date").alias("year"),
                         F.col("stockgroupid").alias("stock_group_id"))
            .agg(F.count(F.lit(1)).alias("lines"), _money_sum("net").alias("net_sales"))
            .join(groups.withColumnRenamed("stockgroupid", "stock_group_id"), "stock_group_id",
                  "left")
            .select("year", "stock_group_id", "stock_group", "lines", "net_sales"))


def customer_monthly_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Retention: per cohort of first-invoice month, the customers invoiced
    again in each later month."""
    t = Landing(spark, root)
    activity = (t.current("sales_invoices", columns=["customerid", "invoicedate"]).where(F.col("customerid").isNotNull())
                .select(F.col("customerid"),
                        F.trunc(F.date_from_unix_date("invoicedate"), "month").alias("m"))
                .distinct())
    first = activity.groupBy("customerid").agg(F.min("m").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    joined = activity.join(first, "customerid").where(F.col("m") >= F.col("cohort_month"))
    per = (joined.groupBy("cohort_month",
                          F.months_between("m", "cohort_month").cast("int").alias("months_since"))
           .agg(F.count(F.lit(1)).alias("active_customers")))
    return per.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "active_customers", "cohort_size")


def unfulfilled_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines of existing orders that no invoice record refers to."""
    t = Landing(spark, root)
    orders = t.current("sales_orders", columns=["customerid", "orderdate"]).select(
        "orderid", F.col("customerid").alias("customer_id"),
        F.date_from_unix_date("orderdate").alias("order_date"))
    invoiced = t.raw("sales_invoices").where(F.col("orderid").isNotNull()).select("orderid")
    lines = t.current("sales_order_lines", columns=["orderid", "stockitemid", "quantity"])
    return (lines.join(orders, "orderid", "inner")
            .join(invoiced, "orderid", "left_anti")
            .select(F.col("orderlineid").alias("order_line_id"), F.col("orderid").alias("order_id"),
                    "customer_id", "order_date", F.col("stockitemid").alias("stock_item_id"),
                    "quantity"))


def order_fulfilment_lag(spark: SparkSession, root: str) -> DataFrame:
    """Days from order to its first invoice, by order month."""
    t = Landing(spark, root)
    orders = t.current("sales_orders", columns=["orderdate"]).select("orderid", "orderdate")
    first_invoice = (t.current("sales_invoices", columns=["orderid", "invoicedate"])
                     .where(F.col("orderid").isNotNull())
                     .groupBy("orderid").agg(F.min("invoicedate").alias("first_invoice")))
    rows = orders.join(first_invoice, "orderid", "left").select(
        F.trunc(F.date_from_unix_date("orderdate"), "month").alias("month"),
        (F.col("first_invoice") - F.col("orderdate")).alias("lag"))
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"), F.count("lag").alias("invoiced_orders"),
        F.avg("lag").cast("double").alias("avg_lag_days"),
        F.max("lag").cast("int").alias("max_lag_days"))


def customer_recency_frequency_value(spark: SparkSession, root: str,
                                     as_of: str = "2026-07-01") -> DataFrame:
    """Per customer, as of a date: days since the last invoice, invoices and
    net spend of priced lines."""
    t = Landing(spark, root)
    cutoff = days_of_date(as_of)
    invoices = (t.current("sales_invoices", columns=["customerid", "invoicedate"])
                .where((F.col("invoicedate") < cutoff) & F.col("customerid").isNotNull())
                .select("invoiceid", "customerid", "invoicedate"))
    lines = (t.current("sales_invoice_lines", columns=["invoiceid", "unitprice", "quantity"])
             .where(F.col("unitprice").isNotNull())
             .join(invoices.select("invoiceid", "customerid"), "invoiceid")
             .groupBy("customerid")
             .agg(F.sum(line_value("unitprice", "quantity")).alias("net")))
    per = invoices.groupBy("customerid").agg(
        (F.lit(cutoff) - F.max("invoicedate")).cast("int").alias("recency_days"),
        F.countDistinct("invoiceid").alias("invoices"))
    return per.join(lines, "customerid", "left").select(
        F.col("customerid").alias("customer_id"), "recency_days", "invoices",
        F.coalesce(F.col("net"), F.lit(0)).cast(MONEY).alias("net_sales"))


def receivables_aging(spark: SparkSession, root: str, as_of: str = "2026-07-01") -> DataFrame:
    """Open customer balances as of a date in 0-30, 31-60, 61-90 and over-90
    day buckets; NULL customer ids form one row."""
    t = Landing(spark, root)
    cutoff = days_of_date(as_of)
    ledger = t.current("sales_customer_transactions",
                       columns=["customerid", "transactiondate", "outstandingbalance"]).where(
        (F.col("transactiondate") < cutoff) & (F.col("outstandingbalance") != 0))
    age = F.lit(cutoff) - F.col("transactiondate")
    bal = F.col("outstandingbalance")

    def bucket(cond):
        return _money_sum(F.when(cond, bal))
    out = ledger.groupBy(F.col("customerid").alias("customer_id")).agg(
        bucket(age <= 30).alias("due_0_30"),
        bucket((age >= 31) & (age <= 60)).alias("due_31_60"),
        bucket((age >= 61) & (age <= 90)).alias("due_61_90"),
        bucket(age > 90).alias("due_over_90"))
    return out.withColumn("total_outstanding", (F.col("due_0_30") + F.col("due_31_60")
                                                + F.col("due_61_90") + F.col("due_over_90")
                                                ).cast(MONEY))


def supplier_spend_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Supplier invoices (type 5) and payments (type 6, sign flipped) by
    supplier and month from the supplier ledger."""
    t = Landing(spark, root)
    ledger = t.images("purchasing", "supplier_transactions")
    amount = F.col("transactionamount")
    return ledger.groupBy(
        F.col("supplierid").alias("supplier_id"),
        F.trunc(F.date_from_unix_date("transactiondate"), "month").alias("month")).agg(
        _money_sum(F.when(F.col("transactiontypeid") == 5, amount)).alias("invoiced"),
        (-_money_sum(F.when(F.col("transactiontypeid") == 6, amount))).cast(MONEY).alias("paid"),
        F.count(F.lit(1)).alias("rows"))


def customer_credit_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's open balance against its credit limit, flagging those
    over the limit or on credit hold."""
    t = Landing(spark, root)
    balances = (t.current("sales_customer_transactions",
                          columns=["customerid", "outstandingbalance"])
                .where(F.col("customerid").isNotNull())
                .groupBy("customerid").agg(F.sum("outstandingbalance").alias("open")))
    customers = t.current("sales_customers", columns=["creditlimit", "isoncredithold"])
    rows = customers.join(balances, "customerid", "left").select(
        F.col("customerid").alias("customer_id"),
        F.col("creditlimit").cast("decimal(18,2)").alias("credit_limit"),
        F.coalesce(F.col("open"), F.lit(0)).cast(MONEY).alias("open_balance"),
        F.coalesce(F.col("isoncredithold").cast("decimal(10,0)") == 1,
                   F.lit(False)).alias("on_credit_hold"))
    return rows.select(
        "customer_id", "credit_limit", "open_balance",
        F.coalesce(F.col("credit_limit").isNotNull()
                   & (F.col("open_balance") > F.col("credit_limit")), F.lit(False)).alias("over_limit"),
        "on_credit_hold")


def current_movements(t: Landing) -> DataFrame:
    """One row per stock transaction: its latest version (NULL edit time lowest)."""
    return t.current("warehouse_stock_item_transactions", columns=["stockitemid", "quantity"])


def stock_on_hand_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each item's recorded quantity on hand against the net of its movements."""
    t = Landing(spark, root)
    net = current_movements(t).groupBy(F.col("stockitemid").alias("stock_item_id")).agg(
        F.sum("quantity").alias("movement_net"))
    holdings = t.images("warehouse", "stock_item_holdings").select(
        F.col("stockitemid").alias("stock_item_id"),
        F.col("quantityonhand").cast("long").alias("quantity_on_hand"))
    rows = holdings.join(net, "stock_item_id", "full_outer")
    movement = F.coalesce(F.col("movement_net"), F.lit(0)).cast("decimal(28,3)")
    return rows.select(
        "stock_item_id", "quantity_on_hand", movement.alias("movement_net"),
        (F.col("quantity_on_hand").cast("decimal(28,3)") - movement).cast("decimal(28,3)")
        .alias("difference"))


def reorder_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Items at or below their reorder level and the quantity needed to reach
    the target level."""
    t = Landing(spark, root)
    holdings = t.images("warehouse", "stock_item_holdings").where(
        F.col("quantityonhand") <= F.col("reorderlevel"))
    items = t.current("warehouse_stock_items",
                      columns=["stockitemname", "leadtimedays"]).select(
        "stockitemid", F.col("stockitemname").alias("stock_item"),
        F.col("leadtimedays").alias("lead_time_days"))
    return holdings.join(items, "stockitemid", "left").select(
        F.col("stockitemid").alias("stock_item_id"), "stock_item",
        F.col("quantityonhand").alias("quantity_on_hand"),
        F.col("reorderlevel").alias("reorder_level"),
        F.col("targetstocklevel").alias("target_stock_level"),
        (F.col("targetstocklevel") - F.col("quantityonhand")).cast("int").alias("shortfall"),
        "lead_time_days")


def purchase_receipt_gap(spark: SparkSession, root: str) -> DataFrame:
    """Per supplier: outers ordered and received on purchase order lines and
    the fill rate."""
    t = Landing(spark, root)
    lines = t.images("purchasing", "purchase_order_lines")
    orders = t.images("purchasing", "purchase_orders").select("purchaseorderid", "supplierid")
    return (lines.join(orders, "purchaseorderid", "inner")
            .groupBy(F.col("supplierid").alias("supplier_id"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.coalesce(F.sum("orderedouters"), F.lit(0)).cast("long").alias("ordered_outers"),
                 F.coalesce(F.sum("receivedouters"), F.lit(0)).cast("long").alias("received_outers"))
            .withColumn("fill_rate", F.when(F.col("ordered_outers") != 0,
                                            F.col("received_outers").cast("double")
                                            / F.col("ordered_outers").cast("double"))))


def delivery_performance(spark: SparkSession, root: str) -> DataFrame:
    """Share of delivered invoices confirmed by the order's expected delivery
    date, by delivery month."""
    t = Landing(spark, root)
    invoices = (t.current("sales_invoices", columns=["orderid", "confirmeddeliverytime"])
                .where(F.col("confirmeddeliverytime").isNotNull())
                .select("orderid", F.to_date(F.timestamp_micros("confirmeddeliverytime"))
                        .alias("delivered_on")))
    orders = t.current("sales_orders", columns=["expecteddeliverydate"]).select(
        "orderid", F.date_from_unix_date("expecteddeliverydate").alias("expected"))
    rows = invoices.join(orders, "orderid", "inner")
    return (rows.groupBy(F.trunc("delivered_on", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("delivered"),
                 F.count_if(F.col("delivered_on") <= F.col("expected")).alias("on_time"))
            .withColumn("on_time_share", F.col("on_time").cast("double")
                        / F.col("delivered").cast("double")))


def picker_productivity(spark: SparkSession, root: str) -> DataFrame:
    """Orders, order lines and quantity picked per picker and day."""
    t = Landing(spark, root)
    picked = (t.current("sales_orders", columns=["pickedbypersonid", "pickingcompletedwhen"])
              .where(F.col("pickedbypersonid").isNotNull()
                     & F.col("pickingcompletedwhen").isNotNull())
              .select("orderid", F.col("pickedbypersonid").alias("picker_id"),
                      F.to_date(F.timestamp_micros("pickingcompletedwhen")).alias("day")))
    lines = (t.current("sales_order_lines", columns=["orderid", "quantity"]).groupBy("orderid")
             .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").alias("qty")))
    rows = picked.join(lines, "orderid", "left")
    return rows.groupBy("picker_id", "day").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("n_lines"), F.lit(0)).cast("long").alias("lines"),
        F.coalesce(F.sum("qty"), F.lit(0)).cast("long").alias("quantity"))


def stock_item_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Every unit-price change across an item's versions, with the previous
    price and the relative change."""
    t = Landing(spark, root)
    from quayside.operators.latest import latest_per_key
    from quayside.sources.landing import batch_id_of
    versions = latest_per_key(
        t.raw("warehouse_stock_items").select("stockitemid", "validfrom", "unitprice",
                                              batch_id_of().alias("_batch")),
        ["stockitemid", "validfrom"], ["_batch"])
    w = Window.partitionBy("stockitemid").orderBy("validfrom")
    with_prev = versions.select("stockitemid", "validfrom", "unitprice",
                                F.lag("unitprice").over(w).alias("old_price"),
                                F.row_number().over(w).alias("_n"))
    changed = with_prev.where((F.col("_n") > 1) & ~F.col("old_price").eqNullSafe(F.col("unitprice")))
    old, new = F.col("old_price"), F.col("unitprice")
    return changed.select(
        F.col("stockitemid").alias("stock_item_id"),
        decode_epoch_micros("validfrom").alias("changed_at"),
        old.cast("decimal(18,2)").alias("old_price"), new.cast("decimal(18,2)").alias("new_price"),
        F.when(old != 0, ((new - old) / old).cast("double")).alias("change_ratio"))


def chiller_excursions_daily(spark: SparkSession, root: str, limit: str = "8.00") -> DataFrame:
    """Per van and day: readings, readings above the limit and the warmest."""
    t = Landing(spark, root)
    r = t.raw("warehouse_vehicle_temperatures")
    return r.groupBy(F.col("vehicleregistration").alias("vehicle_registration"),
                     F.to_date("recordedwhen").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("temperature") > F.lit(limit).cast("decimal(10,2)")).alias("above_limit"),
        F.max("temperature").cast("decimal(10,2)").alias("max_temperature"))


def sales_by_category_as_of_invoice(spark: SparkSession, root: str) -> DataFrame:
    """Net sales by month and the customer category valid on each invoice
    date (the customer version with the greatest validfrom before the end of
    that day), instead of the current one.

    The as-of lookup runs on the distinct (customer, invoice date) pairs, which
    are far fewer than lines, and joins the answer back on both columns."""
    t = Landing(spark, root)
    lines = sales_lines(t).select("invoice_customer_id", "invoice_date",
                                  line_value("unitprice", "quantity").alias("net"))
    points = lines.select("invoice_customer_id", "invoice_date").distinct()
    versions = (t.raw("sales_customers")
                .select(F.col("customerid").alias("invoice_customer_id"), "validfrom",
                        "customercategoryid").distinct())
    end_of_day = F.unix_micros(F.date_add("invoice_date", 1).cast("timestamp"))
    matched = (points.join(versions, "invoice_customer_id", "inner")
               .where(F.col("validfrom") < end_of_day)
               .groupBy("invoice_customer_id", "invoice_date")
               .agg(F.max(F.struct("validfrom", "customercategoryid")).alias("_v"))
               .select("invoice_customer_id", "invoice_date",
                       F.col("_v.customercategoryid").alias("customercategoryid")))
    categories = t.images("sales", "customer_categories").select(
        "customercategoryid", F.col("customercategoryname").alias("category"))
    rows = (lines.join(matched, ["invoice_customer_id", "invoice_date"], "left")
            .join(categories, "customercategoryid", "left"))
    return rows.groupBy(_invoice_month().alias("month"), "category").agg(
        F.count(F.lit(1)).alias("lines"), _money_sum("net").alias("net_sales"))


# Reference SQL (DuckDB) of sales_by_month_category over the landing tables.
SALES_BY_MONTH_CATEGORY_SQL = """
WITH lines AS (
    SELECT * FROM sales_invoice_lines
    QUALIFY row_number() OVER (PARTITION BY invoicelineid ORDER BY lasteditedwhen DESC NULLS LAST,
        year * 1000000 + month * 10000 + day * 100 + hour DESC) = 1
), invoices AS (
    SELECT * FROM sales_invoices
    QUALIFY row_number() OVER (PARTITION BY invoiceid ORDER BY lasteditedwhen DESC NULLS LAST,
        year * 1000000 + month * 10000 + day * 100 + hour DESC) = 1
), customers AS (
    SELECT * FROM sales_customers
    QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY validfrom DESC NULLS LAST,
        year * 1000000 + month * 10000 + day * 100 + hour DESC) = 1
), categories AS (
    SELECT json_extract(after_json, '$.customercategoryid')::BIGINT AS customercategoryid,
           json_extract_string(after_json, '$.customercategoryname') AS category
    FROM change_envelopes
    WHERE source_schema = 'sales' AND source_table = 'customer_categories' AND after_json IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY json_extract(after_json, '$.customercategoryid')::BIGINT
                               ORDER BY position DESC) = 1
), measured AS (
    SELECT date_trunc('month', DATE '1970-01-01' + i.invoicedate::INTEGER)::DATE AS month,
           cat.category,
           CAST(l.unitprice::DECIMAL(15,2) * l.quantity::DECIMAL(10,0) AS DECIMAL(18,2)) AS net,
           CAST(ROUND(l.unitprice::DECIMAL(15,2) * l.taxrate::DECIMAL(7,3)
                      * l.quantity::DECIMAL(10,0) * 0.01, 2) AS DECIMAL(18,2)) AS tax,
           CAST(ROUND(l.unitprice::DECIMAL(15,2) * l.quantity::DECIMAL(10,0)
                      * (100 + l.taxrate::DECIMAL(7,3)) * 0.01, 2) AS DECIMAL(18,2)) AS gross
    FROM lines l
    JOIN invoices i ON l.invoiceid = i.invoiceid
    LEFT JOIN customers c ON i.customerid = c.customerid
    LEFT JOIN categories cat ON c.customercategoryid = cat.customercategoryid
)
SELECT month, category, count(*) AS lines,
       CAST(coalesce(sum(net), 0) AS DECIMAL(28,2)) AS net_sales,
       CAST(coalesce(sum(tax), 0) AS DECIMAL(28,2)) AS tax,
       CAST(coalesce(sum(gross), 0) AS DECIMAL(28,2)) AS gross_sales
FROM measured
GROUP BY month, category
"""


# --- reference SQL (DuckDB) over the landing tables -------------------------------------------

SALES_BY_TERRITORY_MONTH_SQL = f"""
WITH {q.SALES}, {q.CUSTOMERS}, {q.CITIES},
{q.images("states", "application", "state_provinces",
          {"stateprovinceid": "BIGINT", "salesterritory": "VARCHAR"})}
SELECT CAST(date_trunc('month', s.invoice_date) AS DATE) AS month,
       st.salesterritory AS sales_territory, count(*) AS lines,
       CAST(sum(s.quantity) AS BIGINT) AS quantity,
       CAST(sum(s.unitprice * s.quantity) AS DECIMAL(28,2)) AS net_sales
FROM sales s
LEFT JOIN customers c ON c.customerid = s.inv_customer
LEFT JOIN cities ct ON ct.cityid = c.deliverycityid
LEFT JOIN states st ON st.stateprovinceid = ct.stateprovinceid
GROUP BY ALL
"""

SALESPERSON_MONTHLY_PERFORMANCE_SQL = f"""
WITH {q.SALES}, {q.PEOPLE},
per AS (SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month,
               inv_salesperson AS salesperson_id, count(DISTINCT invoiceid) AS invoices,
               count(*) AS lines, CAST(sum(unitprice * quantity) AS DECIMAL(28,2)) AS net_sales,
               CAST(sum(lineprofit) AS DECIMAL(28,2)) AS profit
        FROM sales GROUP BY ALL)
SELECT p.month, p.salesperson_id, pe.fullname AS salesperson, p.invoices, p.lines, p.net_sales,
       p.profit, CAST(rank() OVER (PARTITION BY p.month ORDER BY p.net_sales DESC) AS INTEGER)
       AS sales_rank
FROM per p LEFT JOIN people pe ON pe.personid = p.salesperson_id
"""

TOP_ITEMS_BY_PROFIT_SQL = f"""
WITH {q.LINES}, {q.INVOICES}, {q.ITEMS},
per AS (SELECT CAST(year({q.day("i.invoicedate")}) AS INTEGER) AS year,
               l.stockitemid AS stock_item_id, CAST(sum(l.lineprofit) AS DECIMAL(28,2)) AS profit,
               CAST(sum(l.quantity) AS BIGINT) AS quantity
        FROM lines l JOIN invoices i ON l.invoiceid = i.invoiceid GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY profit DESC NULLS LAST,
                                        stock_item_id) AS pos FROM per)
SELECT r.year, CAST(r.pos AS INTEGER) AS position, r.stock_item_id,
       it.stockitemname AS stock_item, r.profit, r.quantity
FROM ranked r LEFT JOIN items it ON it.stockitemid = r.stock_item_id WHERE r.pos <= 10
"""

SALES_BY_STOCK_GROUP_SQL = f"""
WITH {q.SALES},
{q.images("memberships_latest", "warehouse", "stock_item_stock_groups",
          {"stockitemstockgroupid": "BIGINT", "stockitemid": "BIGINT", "stockgroupid": "BIGINT"})},
memberships AS (SELECT DISTINCT stockitemid, stockgroupid FROM memberships_latest),
{q.images("groups", "warehouse", "stock_groups", {"stockgroupid": "BIGINT",
                                                  "stockgroupname": "VARCHAR"})}
SELECT CAST(year(s.invoice_date) AS INTEGER) AS year, m.stockgroupid AS stock_group_id,
       g.stockgroupname AS stock_group, count(*) AS lines,
       CAST(sum(s.unitprice * s.quantity) AS DECIMAL(28,2)) AS net_sales
FROM sales s LEFT JOIN memberships m ON m.stockitemid = s.stockitemid
LEFT JOIN groups g ON g.stockgroupid = m.stockgroupid
GROUP BY ALL
"""

CUSTOMER_MONTHLY_COHORTS_SQL = f"""
WITH {q.INVOICES},
act AS (SELECT DISTINCT customerid, {q.month_of_day("invoicedate")} AS m FROM invoices
        WHERE customerid IS NOT NULL),
firsts AS (SELECT customerid, min(m) AS cohort_month FROM act GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY 1)
SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, a.m) AS INTEGER) AS months_since,
       count(*) AS active_customers, any_value(s.cohort_size) AS cohort_size
FROM act a JOIN firsts f ON f.customerid = a.customerid
JOIN sizes s ON s.cohort_month = f.cohort_month
GROUP BY f.cohort_month, months_since
"""

UNFULFILLED_ORDER_LINES_SQL = f"""
WITH {q.ORDER_LINES}, {q.ORDERS}
SELECT l.orderlineid AS order_line_id, l.orderid AS order_id, o.customerid AS customer_id,
       {q.day("o.orderdate")} AS order_date, l.stockitemid AS stock_item_id, l.quantity
FROM order_lines l JOIN orders o ON o.orderid = l.orderid
WHERE NOT EXISTS (SELECT 1 FROM sales_invoices i WHERE i.orderid = l.orderid)
"""

ORDER_FULFILMENT_LAG_SQL = f"""
WITH {q.ORDERS}, {q.INVOICES},
fi AS (SELECT orderid, min(invoicedate) AS first_invoice FROM invoices
       WHERE orderid IS NOT NULL GROUP BY 1)
SELECT {q.month_of_day("o.orderdate")} AS month, count(*) AS orders,
       count(fi.first_invoice) AS invoiced_orders,
       CAST(avg(fi.first_invoice - o.orderdate) AS DOUBLE) AS avg_lag_days,
       CAST(max(fi.first_invoice - o.orderdate) AS INTEGER) AS max_lag_days
FROM orders o LEFT JOIN fi ON fi.orderid = o.orderid GROUP BY 1
"""

CUSTOMER_RECENCY_FREQUENCY_VALUE_SQL = f"""
WITH {q.LINES}, {q.INVOICES},
inv AS (SELECT * FROM invoices WHERE invoicedate < (DATE '2026-07-01' - DATE '1970-01-01')
        AND customerid IS NOT NULL),
net AS (SELECT i.customerid, sum(l.unitprice * l.quantity) AS net FROM lines l
        JOIN inv i ON i.invoiceid = l.invoiceid WHERE l.unitprice IS NOT NULL GROUP BY 1)
SELECT i.customerid AS customer_id,
       CAST((DATE '2026-07-01' - DATE '1970-01-01') - max(i.invoicedate) AS INTEGER) AS recency_days,
       count(DISTINCT i.invoiceid) AS invoices,
       CAST(coalesce(any_value(n.net), 0) AS DECIMAL(28,2)) AS net_sales
FROM inv i LEFT JOIN net n ON n.customerid = i.customerid GROUP BY i.customerid
"""

RECEIVABLES_AGING_SQL = f"""
WITH {q.LEDGER},
open AS (SELECT customerid, outstandingbalance AS bal,
                (DATE '2026-07-01' - DATE '1970-01-01') - transactiondate AS age
         FROM ledger WHERE transactiondate < (DATE '2026-07-01' - DATE '1970-01-01')
         AND outstandingbalance <> 0),
b AS (SELECT customerid AS customer_id,
             CAST(coalesce(sum(bal) FILTER (WHERE age <= 30), 0) AS DECIMAL(28,2)) AS due_0_30,
             CAST(coalesce(sum(bal) FILTER (WHERE age BETWEEN 31 AND 60), 0) AS DECIMAL(28,2))
             AS due_31_60,
             CAST(coalesce(sum(bal) FILTER (WHERE age BETWEEN 61 AND 90), 0) AS DECIMAL(28,2))
             AS due_61_90,
             CAST(coalesce(sum(bal) FILTER (WHERE age > 90), 0) AS DECIMAL(28,2)) AS due_over_90
      FROM open GROUP BY 1)
SELECT *, CAST(due_0_30 + due_31_60 + due_61_90 + due_over_90 AS DECIMAL(28,2))
       AS total_outstanding FROM b
"""

SUPPLIER_SPEND_BY_MONTH_SQL = f"""
WITH {q.images("st", "purchasing", "supplier_transactions", {
    "suppliertransactionid": "BIGINT", "supplierid": "BIGINT", "transactiontypeid": "BIGINT",
    "transactiondate": "INTEGER", "transactionamount": "DECIMAL(18,2)"})}
SELECT supplierid AS supplier_id, {q.month_of_day("transactiondate")} AS month,
       CAST(coalesce(sum(transactionamount) FILTER (WHERE transactiontypeid = 5), 0)
            AS DECIMAL(28,2)) AS invoiced,
       CAST(-coalesce(sum(transactionamount) FILTER (WHERE transactiontypeid = 6), 0)
            AS DECIMAL(28,2)) AS paid,
       count(*) AS rows
FROM st GROUP BY ALL
"""

CUSTOMER_CREDIT_EXPOSURE_SQL = f"""
WITH {q.CUSTOMERS}, {q.LEDGER},
bal AS (SELECT customerid, sum(outstandingbalance) AS open FROM ledger GROUP BY 1)
SELECT c.customerid AS customer_id, CAST(c.creditlimit AS DECIMAL(18,2)) AS credit_limit,
       CAST(coalesce(b.open, 0) AS DECIMAL(28,2)) AS open_balance,
       coalesce(c.creditlimit IS NOT NULL AND coalesce(b.open, 0) > c.creditlimit, false)
       AS over_limit,
       coalesce(c.isoncredithold = 1, false) AS on_credit_hold
FROM customers c LEFT JOIN bal b ON b.customerid = c.customerid
"""

STOCK_ON_HAND_RECONCILIATION_SQL = f"""
WITH {q.MOVES}, {q.HOLDINGS},
net AS (SELECT stockitemid, sum(quantity) AS net FROM moves GROUP BY 1)
SELECT coalesce(h.stockitemid, n.stockitemid) AS stock_item_id,
       CAST(h.quantityonhand AS BIGINT) AS quantity_on_hand,
       CAST(coalesce(n.net, 0) AS DECIMAL(28,3)) AS movement_net,
       CAST(h.quantityonhand - coalesce(n.net, 0) AS DECIMAL(28,3)) AS difference
FROM holdings h FULL OUTER JOIN net n ON n.stockitemid = h.stockitemid
"""

REORDER_ALERTS_SQL = f"""
WITH {q.HOLDINGS}, {q.ITEMS}
SELECT h.stockitemid AS stock_item_id, it.stockitemname AS stock_item,
       h.quantityonhand AS quantity_on_hand, h.reorderlevel AS reorder_level,
       h.targetstocklevel AS target_stock_level,
       CAST(h.targetstocklevel - h.quantityonhand AS INTEGER) AS shortfall,
       it.leadtimedays AS lead_time_days
FROM holdings h LEFT JOIN items it ON it.stockitemid = h.stockitemid
WHERE h.quantityonhand <= h.reorderlevel
"""

PURCHASE_RECEIPT_GAP_SQL = f"""
WITH {q.images("pol", "purchasing", "purchase_order_lines", {
    "purchaseorderlineid": "BIGINT", "purchaseorderid": "BIGINT", "orderedouters": "INTEGER",
    "receivedouters": "INTEGER"})},
{q.images("po", "purchasing", "purchase_orders", {"purchaseorderid": "BIGINT",
                                                  "supplierid": "BIGINT"})}
SELECT po.supplierid AS supplier_id, count(*) AS lines,
       CAST(coalesce(sum(l.orderedouters), 0) AS BIGINT) AS ordered_outers,
       CAST(coalesce(sum(l.receivedouters), 0) AS BIGINT) AS received_outers,
       CASE WHEN coalesce(sum(l.orderedouters), 0) <> 0
            THEN CAST(sum(l.receivedouters) AS DOUBLE) / sum(l.orderedouters) END AS fill_rate
FROM pol l JOIN po ON po.purchaseorderid = l.purchaseorderid GROUP BY 1
"""

DELIVERY_PERFORMANCE_SQL = f"""
WITH {q.INVOICES}, {q.ORDERS},
d AS (SELECT CAST(make_timestamp(i.confirmeddeliverytime) AS DATE) AS delivered_on,
             {q.day("o.expecteddeliverydate")} AS expected
      FROM invoices i JOIN orders o ON o.orderid = i.orderid
      WHERE i.confirmeddeliverytime IS NOT NULL)
SELECT CAST(date_trunc('month', delivered_on) AS DATE) AS month, count(*) AS delivered,
       count(*) FILTER (WHERE delivered_on <= expected) AS on_time,
       CAST(count(*) FILTER (WHERE delivered_on <= expected) AS DOUBLE) / count(*) AS on_time_share
FROM d GROUP BY 1
"""

PICKER_PRODUCTIVITY_SQL = f"""
WITH {q.ORDERS}, {q.ORDER_LINES},
per_order AS (SELECT orderid, count(*) AS n, sum(quantity) AS qty FROM order_lines GROUP BY 1)
SELECT o.pickedbypersonid AS picker_id,
       CAST(make_timestamp(o.pickingcompletedwhen) AS DATE) AS day, count(*) AS orders,
       CAST(coalesce(sum(p.n), 0) AS BIGINT) AS lines,
       CAST(coalesce(sum(p.qty), 0) AS BIGINT) AS quantity
FROM orders o LEFT JOIN per_order p ON p.orderid = o.orderid
WHERE o.pickedbypersonid IS NOT NULL AND o.pickingcompletedwhen IS NOT NULL
GROUP BY ALL
"""

STOCK_ITEM_PRICE_HISTORY_SQL = f"""
WITH v AS (SELECT stockitemid, validfrom, unitprice FROM warehouse_stock_items
           QUALIFY row_number() OVER (PARTITION BY stockitemid, validfrom
                                      ORDER BY {q.BATCH} DESC, unitprice DESC NULLS LAST) = 1),
w AS (SELECT *, lag(unitprice) OVER (PARTITION BY stockitemid ORDER BY validfrom) AS old_price,
             row_number() OVER (PARTITION BY stockitemid ORDER BY validfrom) AS n FROM v)
SELECT stockitemid AS stock_item_id, make_timestamp(validfrom) AS changed_at,
       CAST(old_price AS DECIMAL(18,2)) AS old_price, CAST(unitprice AS DECIMAL(18,2)) AS new_price,
       CASE WHEN old_price <> 0 THEN CAST((unitprice - old_price) AS DOUBLE) / CAST(old_price AS DOUBLE)
       END AS change_ratio
FROM w WHERE n > 1 AND old_price IS DISTINCT FROM unitprice
"""

CHILLER_EXCURSIONS_DAILY_SQL = """
SELECT vehicleregistration AS vehicle_registration, CAST(recordedwhen AS DATE) AS day,
       count(*) AS readings, count(*) FILTER (WHERE temperature > 8.00) AS above_limit,
       CAST(max(temperature) AS DECIMAL(10,2)) AS max_temperature
FROM warehouse_vehicle_temperatures GROUP BY ALL
"""

SALES_BY_CATEGORY_AS_OF_INVOICE_SQL = f"""
WITH {q.SALES},
{q.images("cats", "sales", "customer_categories", {"customercategoryid": "BIGINT",
                                                   "customercategoryname": "VARCHAR"})},
pts AS (SELECT DISTINCT inv_customer, invoice_date FROM sales),
ver AS (SELECT DISTINCT customerid, validfrom, customercategoryid FROM sales_customers),
m AS (SELECT p.inv_customer, p.invoice_date, arg_max(v.customercategoryid, v.validfrom) AS cat
      FROM pts p JOIN ver v ON v.customerid = p.inv_customer
       AND v.validfrom < epoch_us(CAST(p.invoice_date + 1 AS TIMESTAMP))
      GROUP BY ALL)
SELECT CAST(date_trunc('month', s.invoice_date) AS DATE) AS month,
       c.customercategoryname AS category, count(*) AS lines,
       CAST(sum(s.unitprice * s.quantity) AS DECIMAL(28,2)) AS net_sales
FROM sales s
LEFT JOIN m ON m.inv_customer = s.inv_customer AND m.invoice_date = s.invoice_date
LEFT JOIN cats c ON c.customercategoryid = m.cat
GROUP BY ALL
"""
