"""Approximate and statistical reports: distinct counts, quantiles, frequent
items, column profiles, item co-purchase and a weekly demand forecast."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.plans import sqlparts as q
from quayside.plans.states import Landing, sales_lines

# Relative standard deviation of the HyperLogLog++ distinct counts: 1%, so
# the 5% tolerance the reports promise is five standard errors.
DISTINCT_RSD = 0.01
# Percentile sketch accuracy: rank error about 1/10000 of the rows.
QUANTILE_ACCURACY = 10000


def _as_distinct_text(c: str, dtype) -> F.Column:
    """A value's text form, one to one within a column: binaries as hex."""
    from pyspark.sql.types import BinaryType
    return F.hex(F.col(c)) if isinstance(dtype, BinaryType) else F.col(c).cast("string")


def approx_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every column of the customer landing records: rows, exact nulls and
    approximate distinct non-NULL values.

    The table is unpivoted to (column, value) pairs and aggregated per column,
    so each column keeps one small sketch however wide the table is."""
    df = Landing(spark, root).raw("sales_customers")
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _as_distinct_text(c, f.dataType).alias("value"))
        for c, f in zip(df.columns, df.schema.fields)])).alias("_p")).select("_p.*")
    per_column = pairs.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("value").isNull()).alias("nulls"),
        F.approx_count_distinct("value", DISTINCT_RSD).alias("approx_distinct"))
    return per_column.select("column_name", F.col("rows").cast("long"), F.col("nulls").cast("long"),
                             F.col("approx_distinct").cast("long"))


def approx_distinct_customers_per_item(spark: SparkSession, root: str) -> DataFrame:
    """Per stock item: exact invoice lines and the estimated number of
    distinct customers who bought it."""
    lines = sales_lines(Landing(spark, root), priced_only=False)
    return lines.groupBy(F.col("stockitemid").alias("stock_item_id")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("invoice_customer_id", DISTINCT_RSD).cast("long")
        .alias("approx_customers"))


def approx_line_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile of line net value per invoice month,
    from a mergeable quantile sketch; each answer is one of the month's values."""
    lines = sales_lines(Landing(spark, root)).select(
        F.trunc("invoice_date", "month").alias("month"),
        (F.col("unitprice").cast("double") * F.col("quantity")).alias("value"))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return lines.groupBy("month").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q")).select(
        "month", "lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"))


def approx_frequent_items_per_month(spark: SparkSession, root: str,
                                    share: float = 0.05) -> DataFrame:
    """Stock items on at least 5% of a month's invoice lines, with their share.

    Counts per (month, item) are combined map-side, so even an item on a large
    share of all lines costs one partial count per task; the shares are
    therefore exact."""
    lines = sales_lines(Landing(spark, root), priced_only=False).select(
        F.trunc("invoice_date", "month").alias("month"), F.col("stockitemid").alias("stock_item_id"))
    per_item = lines.groupBy("month", "stock_item_id").agg(F.count(F.lit(1)).alias("n"))
    per_month = per_item.groupBy("month").agg(F.sum("n").alias("total"))
    return (per_item.join(per_month, "month")
            .select("month", "stock_item_id", (F.col("n") / F.col("total")).alias("est_share"))
            .where(F.col("est_share") >= share))


# --- co-purchase -------------------------------------------------------------------------------

ITEM_BLOCK = 2048       # items per dense block of the co-occurrence product
INVOICE_CHUNK = 8192    # invoices per dense block

# The pandas function below runs in Python workers; it is shipped by value so
# that executors need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _block_pairs(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Co-occurrence counts of item pairs over the whole invoices in ``frame``.

    The invoice x item incidence matrix X is multiplied as X^T X in dense
    blocks of bounded size, so an invoice with many items is one row of X and
    no per-invoice pair list is ever built."""
    inv_codes, _ = pd.factorize(frame["invoiceid"])
    item_codes, items = pd.factorize(frame["stockitemid"], sort=True)
    n_inv, n_items = int(inv_codes.max()) + 1, len(items)
    order = np.argsort(inv_codes, kind="stable")
    inv_sorted, item_sorted = inv_codes[order], item_codes[order]
    totals: dict[tuple[int, int], np.ndarray] = {}
    for start in range(0, n_inv, INVOICE_CHUNK):
        lo, hi = np.searchsorted(inv_sorted, [start, start + INVOICE_CHUNK])
        rows, cols = inv_sorted[lo:hi] - start, item_sorted[lo:hi]
        height = min(INVOICE_CHUNK, n_inv - start)
        for b1 in range(0, n_items, ITEM_BLOCK):
            m1 = (cols >= b1) & (cols < b1 + ITEM_BLOCK)
            x1 = np.zeros((height, min(ITEM_BLOCK, n_items - b1)), dtype=np.float32)
            x1[rows[m1], cols[m1] - b1] = 1.0
            for b2 in range(b1, n_items, ITEM_BLOCK):
                m2 = (cols >= b2) & (cols < b2 + ITEM_BLOCK)
                x2 = np.zeros((height, min(ITEM_BLOCK, n_items - b2)), dtype=np.float32)
                x2[rows[m2], cols[m2] - b2] = 1.0
                prod = (x1.T @ x2).astype(np.int64)
                key = (b1, b2)
                totals[key] = prod if key not in totals else totals[key] + prod
    for (b1, b2), block in totals.items():
        i, j = np.nonzero(block)
        a, b = i + b1, j + b2
        keep = a < b
        if keep.any():
            yield pd.DataFrame({"item_a": items[a[keep]].astype(np.int64),
                                "item_b": items[b[keep]].astype(np.int64),
                                "support": block[i[keep], j[keep]].astype(np.int64)})


def _pair_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pair counts of a partition sorted by invoice, one Arrow batch at a time.

    The rows of the last invoice of a batch are held back and joined to the
    next batch, so every invoice is counted whole while memory stays bounded
    by a batch plus one invoice. Partial counts are summed by Spark."""
    carry = None
    for batch in batches:
        frame = batch if carry is None else pd.concat([carry, batch], ignore_index=True)
        if frame.empty:
            continue
        last = frame["invoiceid"].iloc[-1]
        tail = (frame["invoiceid"] == last).to_numpy()
        done, carry = frame[~tail], frame[tail]
        if not done.empty:
            yield from _block_pairs(done)
    if carry is not None and not carry.empty:
        yield from _block_pairs(carry)


def item_pair_co_purchase(spark: SparkSession, root: str, top: int = 100) -> DataFrame:
    """The item pairs most often bought on the same invoice (distinct items per
    invoice), ranked by support, then the smaller item ids."""
    lines = Landing(spark, root).current("sales_invoice_lines")
    baskets = (lines.where(F.col("stockitemid").isNotNull())
               .select("invoiceid", "stockitemid").distinct()
               .repartition("invoiceid").sortWithinPartitions("invoiceid"))
    pairs = baskets.mapInPandas(_pair_counts, "item_a long, item_b long, support long")
    support = pairs.groupBy("item_a", "item_b").agg(F.sum("support").alias("support"))
    best = support.orderBy(F.col("support").desc(), "item_a", "item_b").limit(top)
    ranked = best.withColumn("rank_position", F.row_number().over(
        Window.orderBy(F.col("support").desc(), "item_a", "item_b")).cast("int"))
    return ranked.select("rank_position", "item_a", "item_b", F.col("support").cast("long"))


# --- demand forecast ---------------------------------------------------------------------------

def demand_forecast_weekly(spark: SparkSession, root: str, horizon: int = 4,
                           smoothing: float = 0.3) -> DataFrame:
    """Next weeks' invoiced quantity per stock item by simple exponential
    smoothing of its weekly invoiced quantities.

    Weeks start on Monday. An item's series runs from its first sales week to
    the last week of the data, with weeks without sales counted as 0. The
    smoothed level is a weighted mean with weights (1 - a)^age, computed as one
    grouped sum (the zero weeks enter only through the closed-form weight
    total), and the forecast for each of the next ``horizon`` weeks is that
    level."""
    lines = sales_lines(Landing(spark, root), priced_only=False).select(
        F.col("stockitemid").alias("stock_item_id"),
        F.date_trunc("week", F.col("invoice_date")).cast("date").alias("week"), "quantity")
    weekly = lines.groupBy("stock_item_id", "week").agg(F.sum("quantity").alias("qty"))
    last = weekly.agg(F.max("week").alias("w")).first()["w"]
    if last is None:
        last = "1970-01-05"
    aged = weekly.withColumn("last_week", F.lit(str(last)).cast("date")).withColumn(
        "age", (F.datediff("last_week", "week") / 7).cast("int"))
    keep = 1.0 - smoothing
    per_item = aged.groupBy("stock_item_id", "last_week").agg(
        F.sum(F.col("qty") * F.pow(F.lit(keep), F.col("age"))).alias("weighted"),
        F.max("age").alias("oldest"), F.sum("qty").alias("total_quantity"),
        F.max(F.when(F.col("age") == 0, F.col("qty"))).alias("last_week_quantity"))
    weight_total = (1 - F.pow(F.lit(keep), F.col("oldest") + 1)) / F.lit(smoothing)
    level = per_item.withColumn("level", F.col("weighted") / weight_total)
    ahead = level.withColumn("weeks_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    return ahead.select(
        "stock_item_id", F.date_add("last_week", F.col("weeks_ahead") * 7).alias("week_start"),
        F.col("weeks_ahead").cast("int"), F.round("level", 3).alias("forecast_quantity"),
        (F.col("oldest") + 1).cast("int").alias("history_weeks"),
        F.coalesce(F.col("last_week_quantity"), F.lit(0)).cast("long").alias("last_week_quantity"))


# --- reference SQL (DuckDB) over the landing tables -------------------------------------------

ITEM_PAIR_CO_PURCHASE_SQL = f"""
WITH {q.LINES},
baskets AS (SELECT DISTINCT invoiceid, stockitemid FROM lines WHERE stockitemid IS NOT NULL),
pairs AS (SELECT a.stockitemid AS item_a, b.stockitemid AS item_b, count(*) AS support
          FROM baskets a JOIN baskets b ON a.invoiceid = b.invoiceid AND a.stockitemid < b.stockitemid
          GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY support DESC, item_a, item_b) AS INTEGER) AS rank_position,
       item_a, item_b, support
FROM pairs ORDER BY support DESC, item_a, item_b LIMIT 100
"""
