"""Hierarchies in the source: bill-to accounts and back-order chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.measures import line_value
from quayside.operators.hierarchy import walk_links
from quayside.plans import sqlparts as q
from quayside.plans.states import Landing, sales_lines


def bill_to_roots(t: Landing) -> DataFrame:
    """Every current customer resolved to the account that ultimately pays.

    A self-billing customer is a root; a NULL or missing bill-to link breaks
    the chain and a loop without a root is a cycle; both give a NULL root."""
    customers = t.current("sales_customers", columns=["billtocustomerid"])
    walked = walk_links(customers, "customerid", "billtocustomerid",
                        F.col("billtocustomerid") == F.col("customerid"))
    return walked.select(
        F.col("id").alias("customer_id"),
        F.when(F.col("status") == "ok", F.col("final")).alias("root_customer_id"),
        F.col("hops").cast("int").alias("depth"), "status")


def bill_to_root_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's ultimate paying account through any number of levels."""
    return bill_to_roots(Landing(spark, root))


def backorder_chain_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Each order followed along its back-order links to the last order of the
    chain, counting the hops; a link to a missing order stops there."""
    orders = Landing(spark, root).current("sales_orders", columns=["backorderorderid"])
    walked = walk_links(orders, "orderid", "backorderorderid", F.col("backorderorderid").isNull())
    return walked.select(F.col("id").alias("order_id"), F.col("final").alias("final_order_id"),
                         F.col("hops").cast("int").alias("hops"), "status")


def bill_to_group_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Net sales rolled up to each ultimate paying account across its whole
    bill-to hierarchy, with member and buying customer counts."""
    t = Landing(spark, root)
    roots = bill_to_roots(t).where(F.col("status") == "ok").select(
        "customer_id", "root_customer_id")
    spend = (sales_lines(t).groupBy(F.col("invoice_customer_id").alias("customer_id"))
             .agg(F.sum(line_value("unitprice", "quantity")).alias("net")))
    members = roots.join(spend, "customer_id", "left")
    return members.groupBy("root_customer_id").agg(
        F.count(F.lit(1)).alias("member_customers"),
        F.count("net").alias("buying_customers"),
        F.coalesce(F.sum("net"), F.lit(0)).cast("decimal(28,2)").alias("net_sales"))


# --- reference SQL (DuckDB): recursive walks that remember the path ---------------------------

BILL_TO_WALK_SQL = f"""
{q.CUSTOMERS},
walk AS (
    SELECT customerid AS start, customerid AS cur, 0 AS depth, [customerid] AS path
    FROM customers
    UNION ALL
    SELECT w.start, c2.customerid, w.depth + 1, list_append(w.path, c2.customerid)
    FROM walk w JOIN customers c1 ON c1.customerid = w.cur
    JOIN customers c2 ON c2.customerid = c1.billtocustomerid
    WHERE c1.billtocustomerid <> c1.customerid AND NOT list_contains(w.path, c2.customerid)),
last AS (SELECT start, arg_max(cur, depth) AS cur, max(depth) AS depth,
                arg_max(path, depth) AS path FROM walk GROUP BY start),
roots AS (
    SELECT l.start AS customer_id,
           CASE WHEN c.billtocustomerid = c.customerid THEN l.cur END AS root_customer_id,
           CAST(CASE WHEN c.billtocustomerid = c.customerid THEN l.depth
                     WHEN c.billtocustomerid IS NULL OR nx.customerid IS NULL THEN l.depth
                     ELSE l.depth + 1 END AS INTEGER) AS depth,
           CASE WHEN c.billtocustomerid = c.customerid THEN 'ok'
                WHEN c.billtocustomerid IS NULL OR nx.customerid IS NULL THEN 'broken'
                ELSE 'cycle' END AS status
    FROM last l JOIN customers c ON c.customerid = l.cur
    LEFT JOIN customers nx ON nx.customerid = c.billtocustomerid)
"""

BILL_TO_ROOT_RESOLUTION_SQL = f"WITH RECURSIVE {BILL_TO_WALK_SQL} SELECT * FROM roots"

BACKORDER_CHAIN_RESOLUTION_SQL = f"""
WITH RECURSIVE {q.ORDERS},
walk AS (
    SELECT orderid AS start, orderid AS cur, 0 AS hops, [orderid] AS path FROM orders
    UNION ALL
    SELECT w.start, o2.orderid, w.hops + 1, list_append(w.path, o2.orderid)
    FROM walk w JOIN orders o1 ON o1.orderid = w.cur
    JOIN orders o2 ON o2.orderid = o1.backorderorderid
    WHERE NOT list_contains(w.path, o2.orderid)),
last AS (SELECT start, arg_max(cur, hops) AS cur, max(hops) AS hops FROM walk GROUP BY start)
SELECT l.start AS order_id,
       CASE WHEN o.backorderorderid IS NULL OR nx.orderid IS NULL THEN l.cur END AS final_order_id,
       CAST(CASE WHEN o.backorderorderid IS NULL OR nx.orderid IS NULL THEN l.hops
                 ELSE l.hops + 1 END AS INTEGER) AS hops,
       CASE WHEN o.backorderorderid IS NULL THEN 'ok' WHEN nx.orderid IS NULL THEN 'broken'
            ELSE 'cycle' END AS status
FROM last l JOIN orders o ON o.orderid = l.cur LEFT JOIN orders nx ON nx.orderid = o.backorderorderid
"""

BILL_TO_GROUP_REVENUE_SQL = f"""
WITH RECURSIVE {BILL_TO_WALK_SQL}, {q.SALES},
spend AS (SELECT inv_customer AS customer_id, sum(unitprice * quantity) AS net FROM sales GROUP BY 1)
SELECT r.root_customer_id, count(*) AS member_customers, count(s.net) AS buying_customers,
       CAST(coalesce(sum(s.net), 0) AS DECIMAL(28,2)) AS net_sales
FROM roots r LEFT JOIN spend s ON s.customer_id = r.customer_id
WHERE r.status = 'ok' GROUP BY 1
"""
