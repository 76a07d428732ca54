"""Reports that follow accounts and orders over time, and sales as once published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.plans import sqlparts as q
from quayside.plans.captured_specs import CAPTURED
from quayside.plans.publication import Publication, publish_tables
from quayside.plans.reports import sales_by_month_category_df
from quayside.plans.states import Landing
from quayside.plans.warehouse import landing_form
from quayside.session import new_run_dir
from quayside.sources.tables import stage

MONEY = "decimal(28,2)"


class PublishedState(Landing):
    """The validated tables as a batch left them, in landing form."""

    def __init__(self, publication: Publication, root: str, batch_id: int):
        super().__init__(publication.spark, root)
        self.publication, self.batch_id = publication, batch_id

    def current(self, name: str, before_micros: int | None = None,
                columns: list[str] | None = None) -> DataFrame:
        if before_micros is not None:
            raise ValueError("a published state is chosen by its batch")
        return landing_form(self.publication.state(name, self.batch_id), CAPTURED[name], columns)

    def images(self, schema_name: str, table: str, as_of: str | None = None) -> DataFrame:
        if as_of is not None:
            raise ValueError("a published state is chosen by its batch")
        return self.current(f"{schema_name}_{table}")


def sales_by_month_category_as_of_batch(spark: SparkSession, root: str,
                                        batch_id: int = 2025123123) -> DataFrame:
    """Sales by invoice month and customer category from what was validated and published up
    to a batch. Later data never changes the result, and rows of failed batches don't count."""
    publication = publish_tables(spark, root, "sales-as-of", (
        "sales_invoice_lines", "sales_invoices", "sales_customers", "sales_customer_categories"))
    return sales_by_month_category_df(PublishedState(publication, root, batch_id))


def customer_statements_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Opening balance, charges, credits and closing balance of every customer and month, from
    its first transaction to the last month of the ledger.

    The ledger is reduced to one row per customer and month first, so a customer's balance is
    carried over as many rows as there are months. Rows without a customer are one account."""
    ledger = Landing(spark, root).current("sales_customer_transactions", columns=[
        "customerid", "transactiondate", "transactionamount"])
    amount = F.col("transactionamount").cast(MONEY)
    month = F.trunc(F.date_from_unix_date("transactiondate"), "month")
    active = stage(
        ledger.groupBy(F.col("customerid").alias("customer_id"), month.alias("month"))
        .agg(F.count(F.lit(1)).alias("transactions"),
             F.sum(F.when(amount > 0, amount)).alias("charges"),
             F.sum(F.when(amount < 0, amount)).alias("credits")),
        f"{new_run_dir(spark, 'statements')}/months")
    last = active.agg(F.max("month")).first()[0]
    nothing = F.lit(0).cast(MONEY)
    every_month = active.groupBy("customer_id").agg(F.min("month").alias("first")).select(
        "customer_id", F.explode(F.sequence("first", F.lit(last).cast("date"), F.expr("interval 1 month")))
        .alias("month"), F.lit(0).alias("transactions"), nothing.alias("charges"), nothing.alias("credits"))
    months = active.where("month is not null").unionByName(every_month).groupBy("customer_id", "month").agg(
        F.sum("transactions").alias("transactions"), F.sum("charges").cast(MONEY).alias("charges"),
        F.sum("credits").cast(MONEY).alias("credits"))
    so_far = Window.partitionBy("customer_id").orderBy("month")
    closing = F.sum(F.col("charges") + F.col("credits")).over(so_far).cast(MONEY)
    return (months.withColumn("closing_balance", closing)
            .select("customer_id", "month", "transactions",
                    (F.col("closing_balance") - F.col("charges") - F.col("credits")).cast(MONEY)
                    .alias("opening_balance"), "charges", "credits", "closing_balance"))


def order_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """The dates on which every order was placed, picked, invoiced, delivered and settled, and
    the stage it has reached. An order is delivered or settled when all of its invoices are."""
    t = Landing(spark, root)
    payments = (t.current("sales_customer_transactions", columns=["invoiceid", "finalizationdate"])
                .where(F.col("invoiceid").isNotNull()).groupBy("invoiceid")
                .agg(F.max("finalizationdate").alias("settled"),
                     F.count_if(F.col("finalizationdate").isNull()).alias("open_rows")))
    invoices = t.current("sales_invoices", columns=["orderid", "invoicedate", "confirmeddeliverytime"])
    unsettled = F.col("settled").isNull() | (F.col("open_rows") > 0)
    by_order = (invoices.where(F.col("orderid").isNotNull()).join(payments, "invoiceid", "left")
                .groupBy("orderid")
                .agg(F.min("invoicedate").alias("invoiced"),
                     F.max("confirmeddeliverytime").alias("delivered"),
                     F.count_if(F.col("confirmeddeliverytime").isNull()).alias("undelivered"),
                     F.max("settled").alias("settled"), F.count_if(unsettled).alias("unsettled")))
    orders = t.current("sales_orders", columns=["orderdate", "pickingcompletedwhen"])

    def day_of(micros: str) -> Column:
        return F.to_date(F.timestamp_micros(micros))

    dated = orders.join(by_order, "orderid", "left").select(
        F.col("orderid").alias("order_id"), F.date_from_unix_date("orderdate").alias("order_date"),
        day_of("pickingcompletedwhen").alias("picked_date"),
        F.date_from_unix_date("invoiced").alias("invoiced_date"),
        F.when(F.col("undelivered") == 0, day_of("delivered")).alias("delivered_date"),
        F.when(F.col("unsettled") == 0, F.date_from_unix_date("settled")).alias("settled_date"))
    stage_reached = F.coalesce(*[F.when(F.col(f"{name}_date").isNotNull(), name) for name in
                                 ("settled", "delivered", "invoiced", "picked")], F.lit("ordered"))
    return dated.withColumn("stage", stage_reached)


# --- reference SQL (DuckDB) over the landing tables -------------------------------------------

CUSTOMER_STATEMENTS_MONTHLY_SQL = f"""
WITH {q.LEDGER}, dated AS (
    SELECT customerid, {q.month_of_day("transactiondate")} AS month, transactionamount AS amount FROM ledger
), months AS (
    SELECT c.customerid, CAST(m.month AS DATE) AS month
    FROM (SELECT customerid, min(month) AS first FROM dated GROUP BY customerid) c,
         generate_series(c.first, (SELECT max(month) FROM dated), INTERVAL 1 MONTH) m(month)
), sums AS (
    SELECT m.customerid, m.month, count(d.month) AS transactions,
           coalesce(sum(d.amount) FILTER (d.amount > 0), 0) AS charges,
           coalesce(sum(d.amount) FILTER (d.amount < 0), 0) AS credits
    FROM months m LEFT JOIN dated d ON d.customerid IS NOT DISTINCT FROM m.customerid AND d.month = m.month
    GROUP BY ALL
), closed AS (
    SELECT *, sum(charges + credits) OVER (PARTITION BY customerid ORDER BY month) AS closing FROM sums
)
SELECT customerid, month, transactions, closing - charges - credits, charges, credits, closing FROM closed
"""

ORDER_LIFECYCLE_SQL = f"""
WITH {q.ORDERS}, {q.INVOICES}, {q.LEDGER}, paid AS (
    SELECT i.invoiceid, bool_and(l.finalizationdate IS NOT NULL) AS settled, max(l.finalizationdate) AS day
    FROM invoices i LEFT JOIN ledger l USING (invoiceid) GROUP BY i.invoiceid
), dates AS (
    SELECT o.orderid, {q.day("o.orderdate")} AS ordered,
           CAST(make_timestamp(o.pickingcompletedwhen) AS DATE) AS picked,
           {q.day("min(i.invoicedate)")} AS invoiced,
           CASE WHEN count(i.confirmeddeliverytime) = count(i.invoiceid)
                THEN CAST(make_timestamp(max(i.confirmeddeliverytime)) AS DATE) END AS delivered,
           CASE WHEN bool_and(p.settled) THEN {q.day("max(p.day)")} END AS settled
    FROM orders o LEFT JOIN invoices i USING (orderid) LEFT JOIN paid p ON p.invoiceid = i.invoiceid
    GROUP BY ALL
)
SELECT *, CASE WHEN settled IS NOT NULL THEN 'settled' WHEN delivered IS NOT NULL THEN 'delivered'
               WHEN invoiced IS NOT NULL THEN 'invoiced' WHEN picked IS NOT NULL THEN 'picked'
               ELSE 'ordered' END
FROM dates
"""
