import pytest
from pyspark.sql import functions as F
from starmart.plans import nightly, sales
from starmart.plans.store import Store
from starmart.sources import Warehouse
from tests.compare import assert_same


def test_reports_publish_counts_match_reference_sql(spark, sf001, tmp_path):
    out = nightly.reports_publish(spark, sf001, store_root=str(tmp_path))
    assert_same(out, nightly.REPORTS_PUBLISH_SQL, sf001)
    store = Store(spark, str(tmp_path))
    trend = [(r.year, r.month) for r in store.read("reports/monthly_sales_trend").collect()]
    assert trend == sorted(trend)
    again = nightly.reports_publish(spark, sf001, store_root=str(tmp_path))
    assert sorted(again.collect()) == sorted(out.collect())


def test_rollup_build_matches_reference_sql(spark, sf001, tmp_path):
    from starmart.plans import reports as report_plans
    assert_same(sales.daily_aggregates(spark, sf001, store_root=str(tmp_path)), report_plans.DAILY_AGGREGATES_SQL, sf001)


def test_partitioned_fact_reads_back_exactly(spark, sf001, tmp_path):
    from starmart.schemas import FACT_SALES_COLUMNS
    out = sales.sales_partitioned_write(spark, sf001, store_root=str(tmp_path))
    stored = sales.read_fact_sales(Store(spark, str(tmp_path)))
    given = Warehouse(spark, sf001).fact_sales.select(*FACT_SALES_COLUMNS)
    assert sorted(map(tuple, stored.select(*FACT_SALES_COLUMNS).collect())) == sorted(map(tuple, given.collect()))
    assert {r.partition_name for r in out.collect()} <= {"p2023", "p2024_q1", "p2024_q2", "p2024_q3", "p2024_q4",
                                                          "p_future"}
    # every stored row sits in the range its day belongs to
    wrong = stored.where(F.col("partition_name") != sales.ops.sales_range(F.col("date_key"))).count()
    assert wrong == 0


def test_scorecard_keeps_details_beside_it(spark, sf001, tmp_path):
    import datetime as dt
    from starmart.plans import quality
    card = quality.data_quality_scorecard(spark, sf001, run_date=dt.date(2025, 3, 31), store_root=str(tmp_path))
    store = Store(spark, str(tmp_path))
    details = store.read("quality/2025-03-31/columns")
    per_check = {(r.table_name, r.problem): r.n for r in
                 details.groupBy("table_name", "problem").agg(F.count(F.lit(1)).alias("n")).collect()}
    for r in card.collect():
        if r.check_name in ("null", "too_long", "invalid_json"):
            assert per_check[(r.table_name, r.check_name)] == r.violations
    assert store.read("quality/2025-03-31/scorecard").select("run_date").distinct().count() == 1
