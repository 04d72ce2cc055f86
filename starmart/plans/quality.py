"""Data quality jobs and the daily scorecard."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import quality as ops
from starmart.operators import sales as sales_ops
from starmart.plans.store import Store
from starmart.schemas import UNIQUE_KEYS
from starmart.session import new_run_dir
from starmart.sources import Warehouse


def check_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Warehouse(spark, base_dir)
    return ops.check_columns(w.sales_raw, w.web_events)


def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Warehouse(spark, base_dir)
    tables = {t: w.table(t) for t in {t for t, _ in UNIQUE_KEYS}}
    return ops.check_unique(tables, UNIQUE_KEYS)


def check_foreign_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Warehouse(spark, base_dir)
    return ops.check_foreign_keys(w.fact_sales, w.inventory_snapshots, w.dim_customer, w.dim_product,
                                  w.dim_location)


def data_quality_scorecard(spark: SparkSession, base_dir: str, run_date: dt.date | None = None,
                           store_root: str | None = None) -> DataFrame:
    """Finding counts per table and check; writes the scorecard (with the run date) and the details."""
    store = Store(spark, store_root or new_run_dir(spark, "data_quality"))
    run_day = run_date or dt.datetime.now(dt.timezone.utc).date()
    run = store.new_run()
    details = {
        "columns": store.stage(check_columns(spark, base_dir), run, "columns"),
        "duplicates": store.stage(check_unique(spark, base_dir), run, "duplicates"),
        "orphans": store.stage(check_foreign_keys(spark, base_dir), run, "orphans"),
        "validation": store.stage(sales_ops.sales_validation(Warehouse(spark, base_dir).sales_raw), run, "validation"),
    }
    card = ops.scorecard(details["columns"], details["duplicates"], details["orphans"], details["validation"])
    stamp = F.lit(run_day).alias("run_date")
    for name, df in details.items():
        df.select("*", stamp).write.mode("overwrite").parquet(store.path(f"quality/{run_day}/{name}"))
    card.select("*", stamp).write.mode("overwrite").parquet(store.path(f"quality/{run_day}/scorecard"))
    store.drop_run(run)
    return store.read(f"quality/{run_day}/scorecard").drop("run_date")


# Reference SQL (DuckDB dialect) over the input tables, used to check the jobs.

CHECK_COLUMNS_SQL = """
WITH s AS (
  SELECT transaction_id AS row_id, * FROM sales_raw),
sf AS (
  SELECT 'sales_raw' AS table_name, row_id, c.column_name, c.problem FROM s,
  LATERAL (VALUES
    ('transaction_id', 'null', transaction_id IS NULL), ('order_date', 'null', order_date IS NULL),
    ('quantity', 'null', quantity IS NULL), ('unit_price', 'null', unit_price IS NULL),
    ('total_amount', 'null', total_amount IS NULL),
    ('transaction_id', 'too_long', length(transaction_id) > 100),
    ('order_number', 'too_long', length(order_number) > 100),
    ('customer_id', 'too_long', length(customer_id) > 50), ('product_id', 'too_long', length(product_id) > 50),
    ('location_id', 'too_long', length(location_id) > 50),
    ('payment_method', 'too_long', length(payment_method) > 50)) AS c(column_name, problem, bad)
  WHERE c.bad),
wf AS (
  SELECT 'web_events' AS table_name, event_id AS row_id, c.column_name, c.problem FROM web_events,
  LATERAL (VALUES
    ('event_id', 'null', event_id IS NULL), ('event_type', 'null', event_type IS NULL),
    ('event_timestamp', 'null', event_timestamp IS NULL),
    ('event_id', 'too_long', length(event_id) > 100), ('session_id', 'too_long', length(session_id) > 100),
    ('event_type', 'too_long', length(event_type) > 50), ('device_type', 'too_long', length(device_type) > 50),
    ('browser', 'too_long', length(browser) > 50), ('os', 'too_long', length(os) > 50),
    ('page_url', 'too_long', length(page_url) > 500), ('referrer_url', 'too_long', length(referrer_url) > 500),
    ('event_metadata', 'invalid_json', event_metadata IS NOT NULL AND NOT json_valid(event_metadata)))
    AS c(column_name, problem, bad)
  WHERE c.bad)
SELECT * FROM sf UNION ALL SELECT * FROM wf
"""

_K = "lower(strip_accents(rtrim({c})))"

CHECK_UNIQUE_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{",".join(cols)}' AS key_columns,
       concat_ws('|', {", ".join(f"CAST(min({c}) AS VARCHAR)" for c in cols)}) AS key_value, count(*) AS copies
FROM {t} WHERE {" AND ".join(f"{c} IS NOT NULL" for c in cols)}
GROUP BY {", ".join(_K.format(c=c) if c in ("customer_id", "product_id", "location_id", "transaction_id", "event_id") else c for c in cols)}
HAVING count(*) > 1"""
    for t, cols in UNIQUE_KEYS)

CHECK_FOREIGN_KEYS_SQL = """
SELECT 'fact_sales' AS table_name, 'customer_key' AS column_name, sales_key AS row_key, customer_key AS missing_value
FROM fact_sales WHERE customer_key IS NOT NULL AND customer_key NOT IN (SELECT customer_key FROM dim_customer)
UNION ALL
SELECT 'fact_sales', 'product_key', sales_key, product_key
FROM fact_sales WHERE product_key IS NOT NULL AND product_key NOT IN (SELECT product_key FROM dim_product)
UNION ALL
SELECT 'fact_sales', 'location_key', sales_key, location_key
FROM fact_sales WHERE location_key IS NOT NULL AND location_key NOT IN (SELECT location_key FROM dim_location)
UNION ALL
SELECT 'fact_sales', 'date_key', sales_key, date_key
FROM fact_sales WHERE date_key IS NOT NULL AND (try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') IS NULL
  OR date_key NOT BETWEEN 20200101 AND 20301231)
UNION ALL
SELECT 'inventory_snapshots', 'product_key', inventory_key, product_key
FROM inventory_snapshots WHERE product_key IS NOT NULL AND product_key NOT IN (SELECT product_key FROM dim_product)
UNION ALL
SELECT 'inventory_snapshots', 'location_key', inventory_key, location_key
FROM inventory_snapshots WHERE location_key IS NOT NULL AND location_key NOT IN (SELECT location_key FROM dim_location)
UNION ALL
SELECT 'inventory_snapshots', 'snapshot_date_key', inventory_key, snapshot_date_key
FROM inventory_snapshots WHERE snapshot_date_key IS NOT NULL
  AND (try_strptime(CAST(snapshot_date_key AS VARCHAR), '%Y%m%d') IS NULL
       OR snapshot_date_key NOT BETWEEN 20200101 AND 20301231)
"""

DATA_QUALITY_SCORECARD_SQL = f"""
WITH f AS (
  SELECT table_name, problem AS check_name FROM ({CHECK_COLUMNS_SQL})
  UNION ALL SELECT table_name, 'duplicate_key' FROM ({CHECK_UNIQUE_SQL})
  UNION ALL SELECT table_name, 'orphan' FROM ({CHECK_FOREIGN_KEYS_SQL})
  UNION ALL SELECT 'sales_raw', CASE WHEN quantity <= 0 THEN 'quantity' ELSE 'price' END
            FROM sales_raw WHERE quantity <= 0 OR unit_price < 0)
SELECT table_name, check_name, count(*) AS violations FROM f GROUP BY 1, 2
"""
