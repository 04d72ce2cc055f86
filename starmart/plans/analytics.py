"""Window analytics jobs over the sales fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import analytics
from starmart.sources import Warehouse


def running_total(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Warehouse(spark, base_dir)
    return analytics.running_total(w.fact_sales, w.dim_customer)


def purchase_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Warehouse(spark, base_dir)
    return analytics.purchase_rank(w.fact_sales, w.dim_customer)


def sales_customer_version_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Warehouse(spark, base_dir)
    return analytics.sales_customer_version_asof(w.fact_sales, w.dim_customer)


# Reference SQL (DuckDB dialect) over the input tables, used to check the jobs.

RUNNING_TOTAL_SQL = """
SELECT f.sales_key, c.customer_id,
       make_date(f.date_key // 10000, f.date_key // 100 % 100, f.date_key % 100) AS order_date,
       f.total_amount AS amount,
       CAST(sum(f.total_amount) OVER (PARTITION BY c.customer_id ORDER BY f.date_key
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS running_total
FROM fact_sales f JOIN dim_customer c ON c.customer_key = f.customer_key
"""

PURCHASE_RANK_SQL = """
SELECT f.sales_key, c.customer_id, f.transaction_id, f.total_amount AS amount,
       CAST(row_number() OVER (PARTITION BY c.customer_id
            ORDER BY f.total_amount DESC NULLS LAST, f.transaction_id, f.sales_key) AS INT) AS purchase_rank
FROM fact_sales f JOIN dim_customer c ON c.customer_key = f.customer_key
"""

SALES_CUSTOMER_VERSION_ASOF_SQL = """
WITH s AS (
  SELECT f.sales_key, f.customer_key, c.customer_id,
         make_date(f.date_key // 10000, f.date_key // 100 % 100, f.date_key % 100) AS d
  FROM fact_sales f JOIN dim_customer c ON c.customer_key = f.customer_key),
m AS (
  SELECT s.sales_key, arg_max(v.customer_key, v.version) AS asof_key
  FROM s JOIN dim_customer v ON v.customer_id = s.customer_id AND v.effective_date <= s.d
       AND (v.expiry_date IS NULL OR s.d < v.expiry_date)
  GROUP BY s.sales_key)
SELECT s.sales_key, s.customer_id, s.customer_key AS stored_customer_key, m.asof_key AS asof_customer_key,
       m.asof_key = s.customer_key AS matches
FROM s LEFT JOIN m ON m.sales_key = s.sales_key
"""
