"""Captured tables from landing to compaction: hour-by-hour models in plain Python, reference SQL,
and made-up records for what the supplied tables lack."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from sqlcheck import assert_same_rows, data_dir

from quayside.plans import account_reports, capture, publication, reports, upkeep
from quayside.plans.capture import CapturedRecords, ingest_tables
from quayside.plans.captured_specs import CAPTURED
from quayside.plans.ingest import read_keyed
from quayside.session import new_run_dir
from quayside.sources.tables import stage

ENVELOPES = ("topic string, source_schema string, source_table string, record_key string, op string, "
             "position long, ts timestamp, before_json string, after_json string")


def write_envelopes(spark, folder, changes, table="countries", schema="application"):
    """Made-up envelopes: (position, id, hour of 2024-01-01, after-image or None, op)."""
    rows = [("t", schema, table, json.dumps({"id": key}), op, position,
             dt.datetime(2024, 1, 1, hour, 5), None, image and json.dumps(image))
            for position, key, hour, image, op in changes]
    spark.createDataFrame(rows, ENVELOPES).write.mode("overwrite").parquet(f"{folder}/change_envelopes.parquet")
    return str(folder)


def country(key, name, **more):
    return {"countryid": key, "countryname": name, "lasteditedby": 1, "validfrom": 5, **more}


def test_every_table_has_a_spec_for_all_its_columns(spark):
    assert len(CAPTURED) == 29
    for table, spec in CAPTURED.items():
        known = (spark.createDataFrame([], capture.SCHEMAS[table]) if table in capture.SCHEMAS
                 else spark.read.parquet(f"{data_dir()}/{table}.parquet")).columns
        assert {s for s, _, _ in spec.columns} == set(known) - {"year", "month", "day", "hour"}


def test_ingest_matches_reference_sql(spark):
    assert_same_rows(capture.ingest_captured_tables(spark, data_dir()), capture.INGEST_CAPTURED_TABLES_SQL)


def test_hours_one_by_one_or_again_and_new_columns(spark, tmp_path):
    root = write_envelopes(spark, tmp_path, [
        (1, 7, 0, country(7, "A"), "r"), (4, 7, 3, country(7, "C", motto="new"), "u"),
        (3, 7, 9, country(7, "B"), "u"), (5, 8, 3, country(8, "D"), "c"), (6, 8, 4, None, "d")])
    lake = f"{tmp_path}/lake"
    captured = CapturedRecords(spark, root, lake, ("application_countries",))
    counts = [ingest_tables(captured, lake, 2024010100 + h, 2024010100 + h).first()
              for h in (0, 3, 4, 9, 3)]
    assert [(r.records, r.rows_written) for r in counts] == [(1, 1), (2, 2), (0, 0), (1, 2), (2, 2)]
    raw = read_keyed(spark, f"{lake}/raw/application_countries")
    assert {(r.record_id, r.country_name, r.version, r.batch_id, r.motto) for r in raw.collect()} == {
        (7, "C", 4, 2024010103, "new"), (8, "D", 5, 2024010103, None)}


def by_hand(captured, tables):
    """The reports and validated versions of a validation that runs batch by batch."""
    report, final = set(), {}
    for table in tables:
        spec = CAPTURED[table]
        checks, unique = publication.row_checks(spec), publication.unique_column(spec)

        def facts_of(row):
            found = [("same", row[unique])] if unique and row[unique] is not None else []
            for i, check in enumerate(checks):
                value = row[check.column]
                if check.type == "complete":
                    found += [("bad", i)] if value is None else []
                elif value is not None:
                    found.append(("value", i))
                    found += [] if eval(check.assertion, {"value": float(value)}) else [("bad", i)]
            return found

        batches, raw, held, totals = defaultdict(list), {}, {}, Counter()
        for row in captured.records(table).collect():
            batches[row.batch_id].append(row)
        for batch in sorted(batches):
            for row in batches[batch]:
                old = raw.get(row.record_id)
                if old is None or old.version is None or (row.version or -1) >= old.version:
                    raw[row.record_id] = row
            own = {r.record_id: raw[r.record_id] for r in batches[batch] if raw[r.record_id].batch_id == batch}
            candidate = totals.copy()
            for key, row in own.items():
                candidate.subtract(facts_of(held[key]) if key in held else [])
                candidate.update(facts_of(row))
            failed = sum(candidate["bad", i] > 0 or (check.type != "complete" and not candidate["value", i])
                         for i, check in enumerate(checks))
            failed += any(n > 1 for (kind, _), n in candidate.items() if kind == "same")
            if own:
                report.add((table, batch, len(own), failed, failed == 0))
            if own and not failed:
                held, totals = {**held, **own}, candidate
        final[table] = {(key, row.version) for key, row in held.items()}
    return report, final


def compare_with_hand(spark, root, tables):
    found = publication.publish_tables(spark, root, "test", tables)
    found.publish()
    report, final = by_hand(CapturedRecords(spark, root, f"{found.lake}/again", tables), tables)
    assert {tuple(r) for r in found.report.select(*publication.REPORT_COLUMNS).collect()} == report
    for table in tables:
        assert {(r.record_id, r.version) for r in found.validated(table).collect()} == final[table]
    return found, report


def scans_of_countries_only(df):
    """For every scan of the written rows in a plan: whether it reads only countries."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return ["application_countries" in line for line in plan.splitlines()
            if "FileScan" in line and "unique_value" in line]


def test_validation_against_hourly_model(spark):
    found, report = compare_with_hand(spark, data_dir("odd"), (
        "sales_customer_transactions", "sales_order_lines", "purchasing_suppliers",
        "application_countries", "sales_buying_groups"))
    assert sum(not published for *_, published in report) > 20
    assert scans_of_countries_only(publication.held_back_rows(found)) == [False, True]

    some = found.candidates("sales_order_lines").where("record_id % 7 = 0").select("record_id")
    wanted = found.raw("sales_order_lines").where("record_id % 7 = 0")
    assert Counter(found.raw("sales_order_lines", some).collect()) == Counter(wanted.collect())


def test_country_names_over_time_and_recovery(spark, tmp_path):
    root = write_envelopes(spark, tmp_path, [
        (1, 1, 0, country(1, "A"), "r"), (2, 2, 1, country(2, "B"), "c"),
        (3, 3, 2, country(3, "A"), "c"), (4, 4, 2, country(4, "E"), "c"),   # 1 holds A: both are held back
        (5, 1, 3, country(1, "F"), "u"), (6, 5, 4, country(5, "A"), "c"),   # A is free again
        (7, 2, 5, country(2, "G"), "u"), (8, 6, 5, country(6, "B"), "c"),   # B changes hands in one batch
        (9, 7, 6, country(7, None), "c"), (10, 8, 6, country(8, None), "c")])
    found, report = compare_with_hand(spark, root, ("application_countries",))
    assert [b - 2024010100 for _, b, *_, published in sorted(report) if not published] == [2]

    first = {tuple(r)[1:] for r in publication.recover(found).select(*publication.HELD_COLUMNS).collect()}
    assert first == {(3, 2024010102, "quarantined", 1), (4, 2024010102, "recovered", 0)}
    again = publication.recover(found).select(*publication.HELD_COLUMNS).collect()
    assert [tuple(r)[1:] for r in again] == [(3, 2024010102, "quarantined", 1)]
    assert sorted(r.record_id for r in found.validated("application_countries").collect()) == [
        1, 2, 4, 5, 6, 7, 8]
    kept = spark.read.parquet(f"{found.lake}/quarantine/application_countries").collect()
    assert [(r.record_id, r.country_name) for r in kept] == [(3, "A")]


def test_records_without_id_and_repeated_changes(spark, tmp_path):
    root = write_envelopes(spark, tmp_path, [
        (1, None, 0, country(1, "A"), "r"), (2, None, 1, country(2, "B"), "c"),
        (3, 3, 1, country(3, "C"), "c"), (3, 3, 1, country(3, "C"), "c"),
        (4, 4, 2, country(4, "C"), "c")])                                   # 3 holds C: held back
    found, report = compare_with_hand(spark, root, ("application_countries",))
    assert [b - 2024010100 for _, b, *_, published in sorted(report) if not published] == [2]
    # A record without an id is never found again, so it is listed each time.
    for _ in range(2):
        held = publication.recover(found).select(*publication.HELD_COLUMNS).collect()
        assert {tuple(r)[1:] for r in held} == {
            (None, 2024010101, "recovered", 0), (4, 2024010102, "quarantined", 1)}


def test_only_tables_with_a_unique_column_are_audited_twice(spark):
    flags = ", ".join(f"{name} long" for name in publication.COUNTED)
    folder = new_run_dir(spark, "test")
    writes = stage(spark.createDataFrame([], "table_name string, record_id long, version long, "
                                             f"batch_id long, unique_value string, {flags}"), f"{folder}/writes")
    failed = stage(writes.select(*publication.BATCH), f"{folder}/failed")
    assert scans_of_countries_only(publication.audit_batches(writes, failed)) == [False, True]


def test_deleted_rows_leave_every_zone(spark, tmp_path):
    assert_same_rows(upkeep.apply_source_deletes(spark, data_dir()), upkeep.APPLY_SOURCE_DELETES_SQL)

    root = write_envelopes(spark, tmp_path, [
        (1, 1, 0, country(1, "A"), "r"), (2, 1, 1, None, "d"), (3, 1, 1, None, None),
        (4, 2, 0, country(2, "B"), "r"), (5, 2, 1, None, "d"), (6, 2, 2, country(2, "C"), "c"),
        (7, 3_000_000, 0, country(3_000_000, "D"), "r"), (8, 3_000_000, 0, None, None),
        (9, 4, 0, None, "d")])
    spark.createDataFrame([], "invoicelineid long, deletedwhen long").write.parquet(
        f"{tmp_path}/sales_invoice_line_deletes.parquet")
    found = publication.publish_tables(spark, root, "test", ("application_countries",))
    found.publish()
    found.upsert("raw", "application_countries", found.candidates("application_countries"))
    removed = upkeep.remove_deleted(spark, root, found.lake).collect()
    assert {(r.record_id, r.deleted_at) for r in removed} == {
        (1, dt.datetime(2024, 1, 1, 1, 5)), (3_000_000, None)}
    for zone in ("raw", "validated"):
        left = read_keyed(spark, f"{found.lake}/{zone}/application_countries").collect()
        assert [(r.record_id, r.country_name) for r in left] == [(2, "C")]
    assert upkeep.remove_deleted(spark, root, found.lake).count() == 0


@pytest.fixture(scope="module")
def compacted(spark):
    lake = new_run_dir(spark, "test")
    tables = ("sales_orders", "sales_order_lines", "application_cities", "purchasing_purchase_orders")
    ingest_tables(CapturedRecords(spark, data_dir(), lake, tables), lake)
    database = "compacted_" + lake.rsplit("-", 1)[1]
    runs = [upkeep.compact_tables(spark, lake, database, tables).collect() for _ in range(2)]
    return lake, database, tables, runs


def test_compaction_keeps_every_row(spark, compacted):
    lake, database, tables, (first, second) = compacted
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, second), key=str)
    rows = Counter()
    for r in first:
        rows[r.table_name] += r.row_count
    for table in tables:
        raw = read_keyed(spark, f"{lake}/raw/{table}")
        assert rows[table] == raw.count()
        assert spark.table(f"{database}.{table}").select(*raw.columns).exceptAll(raw).isEmpty()
    months = {r.partition_value for r in first if r.table_name == "purchasing_purchase_orders"}
    assert "2024-01" in months and {r.file_count for r in first if r.partition_value != "all"} == {1}


def test_headers_and_lines_join_without_a_shuffle(spark, compacted):
    _, database, _, _ = compacted
    joined = (spark.table(f"{database}.sales_order_lines").hint("merge")
              .join(spark.table(f"{database}.sales_orders"), "order_id"))
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_account_reports_match_reference_sql(spark):
    for report, sql in ((account_reports.customer_statements_monthly,
                         account_reports.CUSTOMER_STATEMENTS_MONTHLY_SQL),
                        (account_reports.order_lifecycle, account_reports.ORDER_LIFECYCLE_SQL)):
        assert_same_rows(report(spark, data_dir()), sql)


def test_sales_as_of_a_batch(spark):
    """After the last batch they are today's report, as no sales batch fails here; before the first none."""
    def rows(frame):
        return sorted(map(tuple, frame.collect()), key=str)

    def as_of(batch):
        return account_reports.sales_by_month_category_as_of_batch(spark, data_dir(), batch)

    assert rows(as_of(9999010100)) == rows(reports.sales_by_month_category(spark, data_dir()))
    assert as_of(1).count() == 0
    middle = as_of(2025010100)
    assert 0 < middle.agg(F.sum("lines")).first()[0] and middle.agg(
        F.max("month")).first()[0] <= dt.date(2025, 1, 1)
