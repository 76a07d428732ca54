"""Properties of queries whose exact output plain SQL does not fix: error
bounds of the approximate reports, the fingerprint law, byte-limited cuts,
partition moves and repeatable keys."""

import datetime as dt

from pyspark.sql import functions as F
from sqlcheck import data_dir, duck

from quayside.plans import approximate, dimensions
from quayside.plans.states import Landing

LINES_WITH_INVOICES = """
WITH l AS (SELECT * FROM sales_invoice_lines QUALIFY row_number() OVER (PARTITION BY invoicelineid
           ORDER BY lasteditedwhen DESC, year * 1000000 + month * 10000 + day * 100 + hour DESC) = 1),
i AS (SELECT * FROM sales_invoices QUALIFY row_number() OVER (PARTITION BY invoiceid
      ORDER BY lasteditedwhen DESC, year * 1000000 + month * 10000 + day * 100 + hour DESC) = 1)
SELECT l.*, i.customerid AS inv_customer,
       CAST(date_trunc('month', DATE '1970-01-01' + CAST(i.invoicedate AS INTEGER)) AS DATE) AS m
FROM l JOIN i ON i.invoiceid = l.invoiceid
"""


def _within(estimate, exact, rel=0.05, small=5):
    return abs(estimate - exact) <= (rel * exact if exact >= 100 else small)


def test_distinct_customers_within_bound(spark):
    for scale in ("sf0.01", "odd"):
        got = {r["stock_item_id"]: (r["lines"], r["approx_customers"]) for r in
               approximate.approx_distinct_customers_per_item(spark, data_dir(scale)).collect()}
        want = duck(scale).execute(f"""WITH x AS ({LINES_WITH_INVOICES})
            SELECT stockitemid, count(*), count(DISTINCT inv_customer) FROM x GROUP BY 1""").fetchall()
        assert len(got) == len(want)
        for item, lines, exact in want:
            assert got[item][0] == lines
            assert _within(got[item][1], exact)


def test_column_profile_within_bound(spark):
    got = {r["column_name"]: r for r in
           approximate.approx_column_profile(spark, data_dir("sf0.01")).collect()}
    con = duck("sf0.01")
    cols = [c[0] for c in con.execute("DESCRIBE sales_customers").fetchall()]
    assert sorted(got) == sorted(cols)
    for c in cols:
        rows, nulls, distinct = con.execute(
            f'SELECT count(*), count(*) - count("{c}"), count(DISTINCT "{c}") FROM sales_customers'
        ).fetchone()
        assert (got[c]["rows"], got[c]["nulls"]) == (rows, nulls)
        assert _within(got[c]["approx_distinct"], distinct), c


def test_line_value_quantiles_within_rank_error(spark):
    got = {r["month"]: r for r in
           approximate.approx_line_value_quantiles(spark, data_dir("sf0.01")).collect()}
    rows = duck("sf0.01").execute(f"""WITH x AS ({LINES_WITH_INVOICES})
        SELECT m, CAST(unitprice AS DOUBLE) * quantity FROM x WHERE unitprice IS NOT NULL""").fetchall()
    by_month = {}
    for m, v in rows:
        by_month.setdefault(m, []).append(v)
    assert sorted(got) == sorted(by_month)
    for m, values in by_month.items():
        values.sort()
        n = len(values)
        assert got[m]["lines"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            est = got[m][col]
            ranks = [i for i, v in enumerate(values) if abs(v - est) <= 1e-9 * max(1, abs(v))]
            assert ranks, (m, col)
            exact = next(i for i in range(n) if i + 1 >= q * n)
            assert min(abs(r - exact) for r in ranks) <= max(1, 0.005 * n), (m, col)


def test_frequent_items_cover_the_heavy_ones(spark):
    got = {(r["month"], r["stock_item_id"]): r["est_share"] for r in
           approximate.approx_frequent_items_per_month(spark, data_dir("sf0.01")).collect()}
    rows = duck("sf0.01").execute(f"""WITH x AS ({LINES_WITH_INVOICES})
        SELECT m, stockitemid, count(*) / sum(count(*)) OVER (PARTITION BY m) FROM x
        GROUP BY 1, 2""").fetchall()
    for m, item, share in rows:
        if share >= 0.05:
            assert abs(got[(m, item)] - share) <= 0.005
        if share < 0.04:
            assert (m, item) not in got


def test_fingerprints_equal_exactly_when_values_do(spark):
    for scale in ("sf0.01", "odd"):
        fp = {r["customer_id"]: r["fingerprint"] for r in
              dimensions.customer_fingerprints(spark, data_dir(scale)).collect()}
        cur = Landing(spark, data_dir(scale)).current("sales_customers").select(
            "customerid", "customername", "customercategoryid", "buyinggroupid",
            "postalpostalcode").collect()
        values = {r[0]: tuple(r[1:]) for r in cur}
        assert set(fp) == set(values)
        assert all(len(f) == 32 and f == f.lower() for f in fp.values())
        by_value = {}
        for cid, v in values.items():
            by_value.setdefault(v, set()).add(fp[cid])
        assert all(len(s) == 1 for s in by_value.values())
        assert len(set(fp.values())) == len(by_value)


def test_calendar_rewrite_replaces_only_present_dates(spark, tmp_dir):
    table = f"{tmp_dir}/dim_date"
    dimensions.write_calendar(dimensions.calendar(spark, "2024-01-01", "2024-12-31"), table,
                              f"{tmp_dir}/s1")
    part = dimensions.calendar(spark, "2024-02-28", "2024-03-01").withColumn("month_name",
                                                                             F.lit("X"))
    out = dimensions.write_calendar(part, table, f"{tmp_dir}/s2")
    assert out.count() == 366
    assert out.where(F.col("month_name") == "X").count() == 3
    cal = dimensions.calendar(spark)
    assert cal.count() == 11323
    assert cal.where("is_weekend = 1").count() == 3236
    assert cal.orderBy("date_key").first()["day_of_week"] == 7


def test_pair_counts_across_batches_match_brute_force():
    import itertools
    import random

    import pandas as pd

    rnd = random.Random(3)
    rows = sorted({(inv, rnd.randrange(1, 40)) for inv in range(60) for _ in range(rnd.randrange(1, 9))})
    frame = pd.DataFrame(rows, columns=["invoiceid", "stockitemid"])
    batches = [frame.iloc[i:i + 7] for i in range(0, len(frame), 7)]   # invoices split across batches
    got = pd.concat(list(approximate._pair_counts(iter(batches))), ignore_index=True)
    got = got.groupby(["item_a", "item_b"])["support"].sum().to_dict()
    want = {}
    for _, group in frame.groupby("invoiceid"):
        for a, b in itertools.combinations(sorted(set(group["stockitemid"])), 2):
            want[(a, b)] = want.get((a, b), 0) + 1
    assert got == want


def test_weekly_forecast_matches_smoothed_level(spark):
    import datetime as d

    got = {(r["stock_item_id"], r["weeks_ahead"]): r for r in
           approximate.demand_forecast_weekly(spark, data_dir("sf0.01")).collect()}
    weekly = duck("sf0.01").execute(f"""WITH x AS ({LINES_WITH_INVOICES}),
        inv AS (SELECT invoiceid, arg_max(invoicedate, lasteditedwhen) AS invoicedate
                FROM sales_invoices GROUP BY 1)
        SELECT x.stockitemid, CAST(date_trunc('week', DATE '1970-01-01'
               + CAST(inv.invoicedate AS INTEGER)) AS DATE) AS w, sum(x.quantity)
        FROM x JOIN inv ON inv.invoiceid = x.invoiceid GROUP BY 1, 2""").fetchall()
    last = max(w for _, w, _ in weekly)
    series = {}
    for item, w, q in weekly:
        series.setdefault(item, {})[w] = q
    assert {k[0] for k in got} == set(series)
    for item, weeks in series.items():
        first = min(weeks)
        ages = (last - first).days // 7
        num = sum(q * 0.7 ** ((last - w).days // 7) for w, q in weeks.items())
        den = sum(0.7 ** a for a in range(ages + 1))
        for ahead in range(1, 5):
            r = got[(item, ahead)]
            assert abs(r["forecast_quantity"] - round(num / den, 3)) <= 1e-3
            assert r["week_start"] == last + d.timedelta(days=7 * ahead)
            assert r["history_weeks"] == ages + 1
