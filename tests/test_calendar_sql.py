import datetime as dt

import pytest

from starmart.functions.sql import register_functions
from starmart.operators.calendar import date_dimension
from starmart.plans import nightly, reports
from tests.compare import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_date_dimension_matches_reference_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(reports.date_dimension(spark, base), reports.DATE_DIMENSION_SQL, base)


def test_fiscal_year_is_named_for_the_year_it_ends_in(spark):
    rows = {r.date: r for r in date_dimension(spark, "2024-06-30", "2024-07-01", fiscal_start_month=7,
                                              holidays=[dt.date(2024, 7, 1)]).collect()}
    assert rows[dt.date(2024, 6, 30)].fiscal_year == 2024 and rows[dt.date(2024, 6, 30)].fiscal_quarter == 4
    assert rows[dt.date(2024, 7, 1)].fiscal_year == 2025 and rows[dt.date(2024, 7, 1)].fiscal_quarter == 1
    assert rows[dt.date(2024, 7, 1)].is_holiday and not rows[dt.date(2024, 6, 30)].is_holiday
    assert rows[dt.date(2024, 6, 30)].day_of_week == 1 and rows[dt.date(2024, 6, 30)].is_weekend


def test_sql_functions_follow_the_rules(spark):
    register_functions(spark)
    got = spark.sql("""
        SELECT discount_tier(NULL), discount_tier(4999.99), discount_tier(5000), discount_tier(20000),
               discount_tier(50000), spend_trend(0, 0), spend_trend(110, 100), spend_trend(110.01, 100),
               spend_trend(90, 100), spend_trend(89.99, 100), stock_status(0, 5), stock_status(5, 5),
               stock_status(1, NULL), stock_status(NULL, 5)""").first()
    assert list(got) == ["BRONZE", "BRONZE", "SILVER", "GOLD", "PLATINUM", "NEW", "STABLE", "GROWING", "STABLE",
                         "DECLINING", "OUT_OF_STOCK", "LOW_STOCK", "IN_STOCK", "IN_STOCK"]


def test_report_views_are_queryable(spark, sf001):
    names = nightly.register_views(spark, sf001)
    assert spark.sql(f"SELECT count(*) FROM {names[2]}").first()[0] == reports.monthly_sales_trend(spark, sf001).count()
