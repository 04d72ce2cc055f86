"""Loads move the sales as seldom as they can, with the same rows as the plain operators give."""

import os

import pytest
from pyspark.sql import functions as F
from starmart.operators import sales as ops
from starmart.operators.keys import assign_keys
from starmart.plans import sales
from starmart.sources import Warehouse


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return Warehouse(spark, os.path.join(data_root, "sf0.001"))


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def same_rows(one, other):
    return one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


def test_versions_resolve_like_the_plain_operator(tables):
    enriched = ops.sales_enrich(tables.sales_raw, tables.dim_customer, tables.dim_product, tables.dim_location)
    versions = ops.sale_versions(enriched, tables.fact_sales).cache()
    resolved = ops.resolved_versions(versions)
    assert same_rows(resolved.drop("_stored"), ops.resolve_enriched(enriched))
    known = resolved.where("_stored").select("transaction_id")
    assert known.count() and same_rows(known, resolved.select("transaction_id").join(tables.fact_sales, "transaction_id", "left_semi"))
    versions.unpersist()


def test_corrections_travel_with_their_day(tables):
    fact = sales.with_range(tables.fact_sales)
    wrong = fact.orderBy("sales_key").limit(5).select("date_key", "transaction_id").collect()
    corrections = tables.spark.createDataFrame([(*row, (77, None)) for row in wrong],
                                               "date_key int, transaction_id string, _new struct<_q: int, _t: decimal(12,2)>")
    found = sales.corrected_days(fact.unionByName(fact.where(F.col("transaction_id") == wrong[0].transaction_id)), corrections)
    assert shuffles(found) == 1
    changed = found.where("quantity = 77 and total_amount is null")
    assert changed.count() == 6 and {tuple(r) for r in changed.select("date_key", "transaction_id").collect()} == {tuple(r) for r in wrong}
    assert found.count() == fact.count() + 1 and found.columns == fact.columns


def test_new_sales_move_once_and_get_the_same_keys(tables):
    fact = sales.with_range(tables.fact_sales)
    known = fact.where("sales_key % 3 > 0")
    new = fact.where("sales_key % 3 = 0").dropDuplicates(["transaction_id"]).join(known, "transaction_id", "left_anti").select(*fact.columns).cache()
    none = tables.spark.createDataFrame([], "date_key int, transaction_id string, _new struct<_q: int, _t: decimal(12,2)>")
    keys = assign_keys(new.select("date_key", "transaction_id"), "transaction_id", "_key", 10 ** 6)
    found = sales.corrected_days(known, none, new.withColumn("sales_key", F.lit(None).cast("bigint")), keys)
    expected = assign_keys(new.drop("sales_key"), "transaction_id", "sales_key", 10 ** 6).select(*fact.columns)
    assert new.count() and found.columns == fact.columns
    assert same_rows(found, known.unionByName(expected))
    new.unpersist()
