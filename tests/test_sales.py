import datetime as dt
from decimal import Decimal as D
import tempfile

import pytest
from pyspark.sql import functions as F

from starmart.operators import sales as ops
from starmart.plans import sales
from starmart.plans.store import Store
from starmart.sources import Warehouse
from tests.compare import assert_same

SQL_CASES = [
    (sales.sales_enrich, sales.SALES_ENRICH_SQL),
    (sales.sales_validation, sales.SALES_VALIDATION_SQL),
    (sales.staging_latest_rows, sales.STAGING_LATEST_ROWS_SQL),
    (sales.sales_partitioned_write, sales.SALES_PARTITIONED_WRITE_SQL),
    (sales.daily_aggregates_refresh, sales.DAILY_AGGREGATES_REFRESH_SQL),
    (sales.sales_load, sales.SALES_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), sql, base)


def _scratch():
    return tempfile.mkdtemp(prefix="starmart-store-")


def test_surrogate_keys_are_unique_above_max_and_stable(spark, sf001):
    w = Warehouse(spark, sf001)
    first = sales.surrogate_keys(spark, sf001).collect()
    again = {r.transaction_id: r.sales_key for r in sales.surrogate_keys(spark, sf001).collect()}
    top = w.fact_sales.agg(F.max("sales_key")).first()[0]
    new_ids = ops.new_transactions(w.sales_raw, w.fact_sales).count()
    keys = [r.sales_key for r in first]
    assert len(first) == new_ids
    assert len(set(keys)) == len(keys)
    assert min(keys) > top
    assert {r.transaction_id: r.sales_key for r in first} == again


def test_upsert_keeps_stored_rows_and_keys(spark, sf001):
    w = Warehouse(spark, sf001)
    merged = sales.sales_upsert(spark, sf001)
    stored = w.fact_sales
    n_new = (ops.resolve_enriched(ops.sales_enrich(w.sales_raw, w.dim_customer, w.dim_product,
                                                   w.dim_location, sales.HISTORY_START, sales.HISTORY_END))
             .join(stored.select("transaction_id"), "transaction_id", "left_anti").count())
    assert merged.count() == stored.count() + n_new
    kept = merged.join(stored.select("sales_key", "date_key", "cost_amount"), ["sales_key", "date_key"], "inner")
    assert kept.count() == stored.count()
    keys = merged.select("sales_key")
    assert keys.distinct().count() == merged.count()


def test_upsert_takes_last_batch_quantity_for_stored_transactions(spark):
    rows = [  # made-up staged resend: first batch qty 2, later batch qty 3
        ("T1", dt.date(2025, 1, 2), "c1 ", "P1", "L1", 2, D(10), D(20), 1),
        ("T1", dt.date(2025, 1, 2), "C1", "P1", "L1", 3, D(10), D(30), 2),
        ("T2", dt.date(2025, 1, 3), "C1", "P1", "L1", 1, D(10), D(10), 1),
    ]
    staging = spark.createDataFrame(rows, "transaction_id string, order_date date, customer_id string, "
                                          "product_id string, location_id string, quantity int, "
                                          "unit_price decimal(10,2), total_amount decimal(12,2), load_seq bigint") \
        .withColumns({"discount_amount": F.lit(None).cast("decimal(10,2)"),
                      "tax_amount": F.lit(None).cast("decimal(10,2)"),
                      "order_number": F.lit("O1"), "payment_method": F.lit("card")})
    customers = spark.createDataFrame([(7, "C1", True)], "customer_key bigint, customer_id string, is_current boolean")
    products = spark.createDataFrame([(5, "P1", D(4))], "product_key bigint, product_id string, unit_cost decimal(10,2)")
    locations = spark.createDataFrame([(9, "L1")], "location_key bigint, location_id string")
    fact = spark.createDataFrame(
        [(100, "T1", 20250102, 7, 5, 9, 2, D(10), None, None, D(20), D(12), D(8), "O1", "card")],
        "sales_key bigint, transaction_id string, date_key int, customer_key bigint, product_key bigint, "
        "location_key bigint, quantity int, unit_price decimal(10,2), discount_amount decimal(10,2), "
        "tax_amount decimal(10,2), total_amount decimal(12,2), cost_amount decimal(12,2), "
        "profit_amount decimal(12,2), order_number string, payment_method string")
    enriched = ops.sales_enrich(staging, customers, products, locations, "2025-01-01", "2025-01-31")
    merged = {r.transaction_id: r for r in ops.merge_sales(fact, ops.resolve_enriched(enriched)).collect()}
    t1 = merged["T1"]
    assert (t1.sales_key, t1.quantity, t1.total_amount, t1.cost_amount, t1.profit_amount) == (100, 3, 30, 12, 8)
    assert t1._status == "updated"
    t2 = merged["T2"]
    assert t2.sales_key == 101 and t2._status == "inserted" and t2.cost_amount == 4


def test_sales_load_rerun_changes_nothing(spark, sf001):
    root = _scratch()
    store = Store(spark, root)
    w = Warehouse(spark, sf001)
    sales.store_fact_sales(store, w.fact_sales)
    # the bundled staging has failing rows, so load only rows that pass
    clean = w.sales_raw.filter((F.col("quantity") > 0) & (F.col("unit_price") >= 0)
                               & F.col("total_amount").isNotNull()
                               & (F.coalesce(F.length("order_number"), F.lit(0)) <= 100)
                               & (F.coalesce(F.length("payment_method"), F.lit(0)) <= 50))
    first = sales.load_sales(store, clean, w.dim_customer, w.dim_product, w.dim_location,
                             sales.QUARTER_START, sales.QUARTER_END)
    assert first.status == "SUCCESS" and first.rows_inserted > 0
    after_first = sorted(tuple(r) for r in sales.read_fact_sales(store).collect())
    second = sales.load_sales(store, clean, w.dim_customer, w.dim_product, w.dim_location,
                              sales.QUARTER_START, sales.QUARTER_END)
    assert (second.rows_inserted, second.rows_updated) == (0, 0)
    assert second.rows_unchanged == first.rows_inserted + first.rows_updated + first.rows_unchanged
    assert sorted(tuple(r) for r in sales.read_fact_sales(store).collect()) == after_first
    assert store.read("etl_log").count() == 2


def test_failed_load_writes_nothing(spark, sf001):
    root = _scratch()
    store = Store(spark, root)
    w = Warehouse(spark, sf001)
    sales.store_fact_sales(store, w.fact_sales)
    before = sales.read_fact_sales(store).count()
    out = sales.load_sales(store, w.sales_raw, w.dim_customer, w.dim_product, w.dim_location,
                           sales.QUARTER_START, sales.QUARTER_END)
    assert out.status == "FAILED" and out.rows_rejected > 0
    assert sales.read_fact_sales(store).count() == before
    assert not store.exists("etl_log")


def test_quarantine_load_accepts_clean_rows_and_is_idempotent(spark, sf001):
    root = _scratch()
    result = sales.sales_load_quarantine(spark, sf001, store_root=root)
    store = Store(spark, root)
    w = Warehouse(spark, sf001)
    quarantined = store.read("quarantine/sales_raw")
    assert quarantined.filter(F.col("reason").isNull()).count() == 0
    assert set(r[0] for r in quarantined.select("reason").distinct().collect()) <= {"quantity", "price", "null", "too_long"}
    assert result.count() >= w.fact_sales.count()
    assert result.select("sales_key").distinct().count() == result.count()
    snapshot = sorted(tuple(r) for r in result.collect())
    again = sales.sales_load_quarantine(spark, sf001, store_root=root)
    assert sorted(tuple(r) for r in again.collect()) == snapshot


def test_rollup_refresh_is_idempotent_and_clears_empty_days(spark, sf001):
    root = _scratch()
    first = sorted(tuple(r) for r in sales.daily_aggregates_refresh(spark, sf001, store_root=root).collect())
    second = sorted(tuple(r) for r in sales.daily_aggregates_refresh(spark, sf001, store_root=root).collect())
    assert first == second and first
    store = Store(spark, root)
    total = store.read("agg_daily_sales").count()
    # a day with no sales in an empty fact clears that day only
    empty_fact = Warehouse(spark, sf001).fact_sales.limit(0)
    sales.refresh_rollup_days(store, empty_fact, [20250115])
    assert store.read("agg_daily_sales").filter("date_key = 20250115").count() == 0
    assert store.read("agg_daily_sales").count() == total - len(first)
    out_of_calendar = sales.daily_aggregates_refresh(spark, sf001, day="2031-01-01", store_root=root)
    assert out_of_calendar.count() == 0
