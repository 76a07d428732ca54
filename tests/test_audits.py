"""Audits and monitoring queries against their reference SQL."""

import pytest
from sqlcheck import assert_same_rows, data_dir

from quayside.plans import audits

AUDIT_SQL = sorted(n for n in dir(audits) if n.endswith("_SQL"))


@pytest.mark.parametrize("sql_name", AUDIT_SQL)
def test_audit_matches_sql(spark, sql_name):
    query = getattr(audits, sql_name[:-4].lower())
    assert_same_rows(query(spark, data_dir("sf0.01")), getattr(audits, sql_name))


@pytest.mark.parametrize("sql_name", ["CHECK_SIZE_SQL", "CHECK_SUM_SQL", "CHECK_EMAIL_SQL",
                                      "FOREIGN_KEY_AUDIT_SQL", "DUPLICATE_DELIVERY_REPORT_SQL",
                                      "BATCH_ROW_COUNTS_SQL", "LATE_ARRIVAL_REPORT_SQL"])
def test_audit_on_odd_rows(spark, sql_name):
    query = getattr(audits, sql_name[:-4].lower())
    assert_same_rows(query(spark, data_dir("odd")), getattr(audits, sql_name), scale="odd")
