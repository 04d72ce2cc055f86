"""One store over several runs: nothing is lost, nothing is added twice."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.functions import json as js
from starmart.operators import models
from starmart.plans import inventory, sales
from starmart.plans.store import Store
from starmart.sources import Warehouse


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def test_fact_keeps_every_column(spark, sf001, store):
    sales.sales_partitioned_write(spark, sf001, store_root=store.root)
    given = Warehouse(spark, sf001).fact_sales
    stored = sales.read_fact_sales(store).select(*given.columns)
    assert stored.exceptAll(given).isEmpty() and given.exceptAll(stored).isEmpty()


def test_failed_load_writes_nothing(spark, sf001, store):
    assert sales.sales_load(spark, sf001, store_root=store.root).first().status == "FAILED"
    assert not store.exists(sales.FACT)


def test_loading_every_order_date(spark, sf001, store):
    w = Warehouse(spark, sf001)
    good = w.sales_raw.join(sales.sales_enrich(spark, sf001).where("quantity > 0 and unit_price >= 0").select("transaction_id"),
                            "transaction_id", "left_semi").limit(1)
    later = good.withColumns({"order_date": F.lit(dt.date(2025, 4, 1)), "transaction_id": F.lit("T-april")})
    outcome = sales.load_sales(store, later, w.dim_customer, w.dim_product, w.dim_location, quarantine=True, seed=w.fact_sales)
    assert outcome.rows_inserted + outcome.rows_rejected == 1
    if outcome.rows_inserted:
        row = sales.read_fact_sales(store).where("transaction_id = 'T-april'").first()
        assert row.date_key == 20250401 and row.created_at is not None


def test_partial_recount_keeps_the_day(spark, sf001, store):
    w = Warehouse(spark, sf001)
    before = {tuple(r) for r in inventory.inventory_load(spark, sf001, store_root=store.root).collect()}
    one = (w.inventory_snapshots.where("snapshot_date_key = 20250331").orderBy("inventory_key").limit(1)
           .withColumns({"created_at": F.lit("2025-05-01").cast("timestamp"), "quantity_on_hand": F.lit(7777)}))
    inventory.load_inventory(store, one, w.dim_product, w.dim_location)
    after = {tuple(r) for r in store.read(inventory.INVENTORY_FACT).select(*inventory.LOADED_COLUMNS).collect()}
    assert len(after) == len(before) and len(after - before) <= 1


def test_unfinished_version_does_not_count(spark, store):
    store.overwrite(spark.range(3), "dim_customer")
    store.overwrite(spark.range(5), "dim_customer")
    # a version that a stopped run left without its completion mark
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(store.path("dim_customer/version-3"))
    assert store.read("dim_customer").count() == 5
    store.overwrite(spark.range(7), "dim_customer")
    assert store.read("dim_customer").count() == 7


def test_json_is_one_whole_value(spark, sf001):
    Warehouse(spark, sf001)
    texts = {'{"a":1}': True, '{"a":1} x': False, '{"a":1,"a":2}': True, "1,2": False, "1],[2": False, "": False, " [1] ": True,
             "null": True, '1,"b":2': False}
    rows = spark.createDataFrame([(t,) for t in texts] + [(None,)], "t string").select("t", js.invalid("t").alias("bad")).collect()
    assert {r.t: not r.bad for r in rows} == {**texts, None: True}


def test_forecast_covers_the_null_category(spark):
    sold = spark.createDataFrame([(p, 20250101 + d, 100) for p in (1, 2) for d in range(28)], "product_key long, date_key int, total_amount int")
    products = spark.createDataFrame([(1, None), (2, "b")], "product_key long, category string")
    found = models.daily_revenue_forecast(sold, products, 7).groupBy("category").agg(F.sum("forecast_revenue").alias("s")).collect()
    assert {r.category: round(r.s) for r in found} == {None: 700, "b": 700}
