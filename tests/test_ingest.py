"""Ingest and validation: the hourly jobs against their set-based replays."""

from decimal import Decimal

from quayside.plans.ingest import (
    RANGE_COLUMN, decoded_records, in_ranges_of, ingest, read_keyed, replay_validation,
    validate_batch)
from quayside.plans.specs import CUSTOMER_TRANSACTIONS, INVOICE_LINES
from quayside.sources.landing import batch_id_of

LEDGER_SCHEMA = (
    "customertransactionid long, customerid long, transactiontypeid long, invoiceid long, "
    "paymentmethodid long, transactiondate int, amountexcludingtax decimal(18,2), "
    "taxamount decimal(18,2), transactionamount decimal(18,2), outstandingbalance decimal(18,2), "
    "finalizationdate int, isfinalized decimal(1,0), lasteditedby long, lasteditedwhen long, "
    "year int, month int, day int, hour int")


def _ledger(spark, rows):
    """Made-up ledger records: (id, customer, amount, edited, hour of 2024-01-01)."""
    out = []
    for tid, cust, amount, edited, hour in rows:
        amt = None if amount is None else Decimal(amount)
        out.append((tid, cust, 1, None, None, 19723, amt, Decimal("1.00"), Decimal("10.00"),
                    Decimal("0.00"), None, Decimal(1), 1, edited, 2024, 1, 1, hour))
    return spark.createDataFrame(out, LEDGER_SCHEMA)


def _sequential(spark, landing, spec, work):
    hours = sorted(r["b"] for r in landing.select(batch_id_of().alias("b")).distinct().collect())
    raw, validated = f"{work}/raw", f"{work}/validated"
    rows = []
    for b in hours:
        ingest(landing, spec, raw, work, b, b)
        report, published = validate_batch(spark, spec, raw, validated, b, work)
        rows += [(b, r["check"], r["metric"], r["passed"], published) for r in report.collect()]
    return rows, read_keyed(spark, validated)


def _norm(rows):
    return sorted((b, c, None if m is None else round(m, 9), p, pub) for b, c, m, p, pub in rows)


def _compare(spark, landing, tmp_dir):
    spec = CUSTOMER_TRANSACTIONS
    want_rows, want_table = _sequential(spark, landing, spec, f"{tmp_dir}/seq")
    report, validated = replay_validation(decoded_records(landing, spec), spec, f"{tmp_dir}/replay")
    got_rows = [(r["batch_id"], r["check"], r["metric"], r["passed"], r["published"])
                for r in report.collect()]
    assert _norm(got_rows) == _norm(want_rows)
    cols = [c for c in want_table.columns]
    assert sorted(map(tuple, validated.select(*cols).collect())) == \
        sorted(map(tuple, want_table.select(*cols).collect()))
    return _norm(got_rows)


def test_replayed_validation_equals_hourly_jobs(spark, tmp_dir):
    landing = _ledger(spark, [
        (1, 10, "100.00", 100, 0), (2, 11, "200.00", 100, 0),
        (3, None, "5.00", 200, 1),                       # NULL customer: error
        (1, 10, "50000.00", 300, 2),                     # over the amount limit: error
        (4, 12, None, 400, 3),                           # no amount in the hour itself
        (2, 11, "150.00", 50, 4),                        # an older version arriving late
        (1, 10, "300.00", 600, 5), (1, 10, "300.00", 600, 5),  # exact repeat
        (3, 13, "7.00", 700, 6),                         # the rejected key, now fixed
    ])
    rows = _compare(spark, landing, tmp_dir)
    published = {b: pub for b, _, _, _, pub in rows}
    assert [published[2024010100 + h] for h in range(7)] == [True, False, False, True, True,
                                                              True, True]


def test_replayed_validation_with_nothing_measurable(spark, tmp_dir):
    landing = _ledger(spark, [
        (10, 1, None, 100, 0),                           # nothing validated, no amount: fails
        (11, 2, "5.00", 100, 1),
        (10, 1, None, 200, 2),                           # passes on the validated amount
        (11, 2, None, 300, 3),                           # replaces the only amount: fails
    ])
    rows = _compare(spark, landing, tmp_dir)
    published = {b: pub for b, _, _, _, pub in rows}
    assert [published[2024010100 + h] for h in range(4)] == [False, True, True, False]


def test_ingest_keeps_newest_and_replays_idempotently(spark, tmp_dir):
    base = ("invoicelineid long, invoiceid long, stockitemid long, description string, "
            "packagetypeid long, quantity int, unitprice decimal(18,2), taxrate decimal(18,3), "
            "taxamount decimal(18,2), lineprofit decimal(18,2), extendedprice decimal(18,2), "
            "lasteditedby long, lasteditedwhen long, year int, month int, day int, hour int")

    def line(lid, qty, edited, hour):
        return (lid, 1, 5, "made-up line", 1, qty, Decimal("2.00"), Decimal("15.000"),
                Decimal("0.30"), Decimal("1.00"), Decimal("2.30"), 1, edited, 2024, 3, 1, hour)
    landing = spark.createDataFrame([
        line(1, 5, 100, 1), line(1, 5, 100, 1),          # exact repeat
        line(1, 7, 300, 3), line(1, 6, 200, 4),          # a late older version
        line(2, 1, 253402300800000000, 2),               # open end of time
    ], base)
    raw = f"{tmp_dir}/raw"
    for hour in (1, 2, 3, 4, 5):                         # hour 5 has no records
        ingest(landing, INVOICE_LINES, raw, tmp_dir, 2024030100 + hour, 2024030100 + hour)
    once = sorted(map(tuple, read_keyed(spark, raw).collect()))
    ingest(landing, INVOICE_LINES, raw, tmp_dir, 2024030101, 2024030103)
    again = sorted(map(tuple, read_keyed(spark, raw).collect()))
    assert once == again
    rows = {r["invoice_line_id"]: r for r in read_keyed(spark, raw).collect()}
    assert rows[1]["quantity"] == 7 and rows[1]["batch_id"] == 2024030103
    assert rows[2]["last_edited_when"].year == 9999
    catch_up = f"{tmp_dir}/raw2"
    ingest(landing, INVOICE_LINES, catch_up, tmp_dir)
    assert sorted(map(tuple, read_keyed(spark, catch_up).collect())) == once


def test_ingest_rewrites_only_touched_key_ranges(spark, tmp_dir):
    import os

    base = ("invoicelineid long, invoiceid long, stockitemid long, description string, "
            "packagetypeid long, quantity int, unitprice decimal(18,2), taxrate decimal(18,3), "
            "taxamount decimal(18,2), lineprofit decimal(18,2), extendedprice decimal(18,2), "
            "lasteditedby long, lasteditedwhen long, year int, month int, day int, hour int")

    def line(lid, qty, edited, hour):
        return (lid, 1, 5, "made-up line", 1, qty, Decimal("2.00"), Decimal("15.000"),
                Decimal("0.30"), Decimal("1.00"), Decimal("2.30"), 1, edited, 2024, 3, 1, hour)
    landing = spark.createDataFrame([line(1, 5, 100, 1), line(2_500_000, 6, 100, 1),
                                     line(1, 9, 200, 2)], base)
    raw = f"{tmp_dir}/raw"
    ingest(landing, INVOICE_LINES, raw, tmp_dir, 2024030101, 2024030101)
    far = f"{raw}/{RANGE_COLUMN}=2"
    before = {f: os.path.getmtime(f"{far}/{f}") for f in os.listdir(far)}
    ingest(landing, INVOICE_LINES, raw, tmp_dir, 2024030102, 2024030102)
    assert {f: os.path.getmtime(f"{far}/{f}") for f in os.listdir(far)} == before
    rows = {r["invoice_line_id"]: r["quantity"] for r in read_keyed(spark, raw).collect()}
    assert rows == {1: 9, 2_500_000: 6}


def test_only_touched_key_ranges_are_scanned(spark, tmp_dir):
    stored = spark.createDataFrame([(1, 0), (2, 1), (3, None)], f"id long, {RANGE_COLUMN} long")
    stored.write.partitionBy(RANGE_COLUMN).parquet(f"{tmp_dir}/t")
    table = spark.read.parquet(f"{tmp_dir}/t")
    for touched, inside in (([1], {2}), ([1, None], {2, 3}), ([], set())):
        rows = spark.createDataFrame([(t,) for t in touched], f"{RANGE_COLUMN} long")
        found = table.where(in_ranges_of(rows))
        assert {r["id"] for r in found.collect()} == inside
        assert {r["id"] for r in table.where(~in_ranges_of(rows)).collect()} == {1, 2, 3} - inside
        assert len({r[0] for r in found.select("_metadata.file_path").collect()}) == len(inside)
    plan = table.where(in_ranges_of(stored.where("id = 2")))._jdf.queryExecution().toString()
    assert f"PartitionFilters: [coalesce(({RANGE_COLUMN}" in plan
