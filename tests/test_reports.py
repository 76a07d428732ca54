"""Reports against their reference SQL over the same tables."""

import pytest
from sqlcheck import assert_same_rows, data_dir

from quayside.plans import reports

REPORT_SQL = sorted(n for n in dir(reports) if n.endswith("_SQL"))


@pytest.mark.parametrize("sql_name", REPORT_SQL)
def test_report_matches_sql(spark, sql_name):
    query = getattr(reports, sql_name[:-4].lower())
    assert_same_rows(query(spark, data_dir("sf0.01")), getattr(reports, sql_name))


def test_sales_by_month_category_on_odd_rows(spark):
    df = reports.sales_by_month_category(spark, data_dir("odd"))
    assert_same_rows(df, reports.SALES_BY_MONTH_CATEGORY_SQL, scale="odd")


def test_days_are_utc_in_any_session(spark):
    want = sorted(map(str, reports.delivery_performance(spark, data_dir("sf0.001")).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    got = sorted(map(str, reports.delivery_performance(spark, data_dir("sf0.001")).collect()))
    assert got == want
