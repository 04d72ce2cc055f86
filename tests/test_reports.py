import pytest

from starmart.plans import analytics, reports
from tests.compare import assert_same

CASES = [
    (reports.monthly_sales_trend, reports.MONTHLY_SALES_TREND_SQL),
    (reports.customer_sales_summary, reports.CUSTOMER_SALES_SUMMARY_SQL),
    (reports.product_performance, reports.PRODUCT_PERFORMANCE_SQL),
    (reports.customer_segmentation, reports.CUSTOMER_SEGMENTATION_SQL),
    (reports.inventory_status, reports.INVENTORY_STATUS_SQL),
    (reports.reorder_list, reports.REORDER_LIST_SQL),
    (reports.inventory_value_by_location, reports.INVENTORY_VALUE_BY_LOCATION_SQL),
    (reports.sales_trend, reports.SALES_TREND_SQL),
    (reports.discount_tier, reports.DISCOUNT_TIER_SQL),
    (reports.customer_ltv, reports.CUSTOMER_LTV_SQL),
    (reports.daily_aggregates, reports.DAILY_AGGREGATES_SQL),
    (reports.profit_backfill, reports.PROFIT_BACKFILL_SQL),
    (reports.inventory_measures, reports.INVENTORY_MEASURES_SQL),
    (analytics.running_total, analytics.RUNNING_TOTAL_SQL),
    (analytics.purchase_rank, analytics.PURCHASE_RANK_SQL),
    (analytics.sales_customer_version_asof, analytics.SALES_CUSTOMER_VERSION_ASOF_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001, ordered=job is reports.monthly_sales_trend)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir, ordered=job is reports.monthly_sales_trend)
