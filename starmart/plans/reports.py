"""Report jobs: the five standard reports and the per-customer metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import inventory as inv
from starmart.operators import metrics, reports
from starmart.plans import REPORTING_DATE
from starmart.sources import Warehouse


def monthly_sales_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.monthly_sales_trend(Warehouse(spark, base_dir).fact_sales)


def customer_sales_summary(spark: SparkSession, base_dir: str, as_of=REPORTING_DATE) -> DataFrame:
    w = Warehouse(spark, base_dir)
    return reports.customer_sales_summary(w.dim_customer, w.fact_sales, as_of)


def product_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Warehouse(spark, base_dir)
    return reports.product_performance(w.dim_product, w.fact_sales)


def customer_segmentation(spark: SparkSession, base_dir: str, as_of=REPORTING_DATE) -> DataFrame:
    w = Warehouse(spark, base_dir)
    return reports.customer_segmentation(w.dim_customer, w.fact_sales, as_of)


def inventory_status(spark: SparkSession, base_dir: str, as_of=REPORTING_DATE) -> DataFrame:
    w = Warehouse(spark, base_dir)
    return inv.inventory_status(w.inventory_snapshots, w.dim_product, w.dim_location, as_of)


def sales_trend(spark: SparkSession, base_dir: str, as_of=REPORTING_DATE, months: int = 3) -> DataFrame:
    w = Warehouse(spark, base_dir)
    return reports.sales_trend(w.dim_customer, w.fact_sales, as_of, months)


def discount_tier(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.discount_tiers(Warehouse(spark, base_dir).dim_customer)


def customer_ltv(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Warehouse(spark, base_dir)
    return metrics.customer_ltv(w.dim_customer, w.fact_sales)


def daily_aggregates(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.daily_aggregates(Warehouse(spark, base_dir).fact_sales)


def profit_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.profit_backfill(Warehouse(spark, base_dir).fact_sales)


def inventory_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    return inv.inventory_measures(Warehouse(spark, base_dir).inventory_snapshots)


def reorder_list(spark: SparkSession, base_dir: str, as_of=REPORTING_DATE) -> DataFrame:
    w = Warehouse(spark, base_dir)
    return inv.reorder_list(w.inventory_snapshots, w.dim_product, w.dim_location, as_of)


def inventory_value_by_location(spark: SparkSession, base_dir: str, as_of=REPORTING_DATE) -> DataFrame:
    w = Warehouse(spark, base_dir)
    return inv.inventory_value_by_location(w.inventory_snapshots, w.dim_product, w.dim_location, as_of)


# Reference SQL (DuckDB dialect) over the input tables, used to check the jobs.
# Means are rounded half up from integer cents so they match exact decimals.

MONTHLY_SALES_TREND_SQL = """
WITH s AS (
  SELECT *, make_date(date_key // 10000, date_key // 100 % 100, date_key % 100) AS d FROM fact_sales)
SELECT CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month, monthname(d) AS month_name,
       CAST(count(DISTINCT transaction_id) AS BIGINT) AS transaction_count,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue,
       CAST(sum(profit_amount) AS DECIMAL(22,2)) AS total_profit,
       CAST(count(DISTINCT customer_key) AS BIGINT) AS unique_customers,
       CAST(CAST(sign(sum(total_amount)) * ((abs(CAST(sum(total_amount) * 100 AS HUGEINT)) * 20000
            + count(total_amount)) // (2 * count(total_amount))) AS DECIMAL(38,0)) * 0.000001
            AS DECIMAL(16,6)) AS avg_transaction_value
FROM s GROUP BY 1, 2, 3 ORDER BY 1, 2
"""

CUSTOMER_SALES_SUMMARY_SQL = """
WITH a AS (
  SELECT customer_key, count(DISTINCT order_number) AS total_orders, sum(quantity) AS total_items,
         sum(total_amount) AS total_revenue, count(total_amount) AS n, max(date_key) AS last_key
  FROM fact_sales GROUP BY customer_key)
SELECT c.customer_id, c.name AS customer_name, c.segment, c.city, c.state,
       CAST(a.total_orders AS BIGINT) AS total_orders, CAST(a.total_items AS BIGINT) AS total_items,
       CAST(a.total_revenue AS DECIMAL(22,2)) AS total_revenue,
       CAST(CAST(sign(a.total_revenue) * ((abs(CAST(a.total_revenue * 100 AS HUGEINT)) * 20000 + a.n)
            // (2 * a.n)) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(16,6)) AS avg_order_value,
       make_date(a.last_key // 10000, a.last_key // 100 % 100, a.last_key % 100) AS last_order_date,
       CAST(DATE '2025-03-31' - make_date(a.last_key // 10000, a.last_key // 100 % 100, a.last_key % 100)
            AS INT) AS days_since_last_order,
       CASE WHEN c.lifetime_value >= 50000 THEN 'PLATINUM' WHEN c.lifetime_value >= 20000 THEN 'GOLD'
            WHEN c.lifetime_value >= 5000 THEN 'SILVER' ELSE 'BRONZE' END AS discount_tier
FROM dim_customer c JOIN a ON a.customer_key = c.customer_key
WHERE c.is_current
"""

PRODUCT_PERFORMANCE_SQL = """
WITH a AS (
  SELECT product_key, sum(quantity) AS units_sold, sum(total_amount) AS total_revenue,
         sum(profit_amount) AS total_profit, sum(unit_price) AS price_sum, count(unit_price) AS n,
         count(DISTINCT customer_key) AS unique_customers
  FROM fact_sales GROUP BY product_key HAVING sum(quantity) > 0)
SELECT p.product_id, p.name AS product_name, p.category, p.brand,
       CAST(a.units_sold AS BIGINT) AS units_sold, CAST(a.total_revenue AS DECIMAL(22,2)) AS total_revenue,
       CAST(a.total_profit AS DECIMAL(22,2)) AS total_profit,
       CAST(CAST(sign(a.price_sum) * ((abs(CAST(a.price_sum * 100 AS HUGEINT)) * 20000 + a.n)
            // (2 * a.n)) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(14,6)) AS avg_selling_price,
       CAST(a.unique_customers AS BIGINT) AS unique_customers,
       CASE WHEN a.total_revenue = 0 OR a.total_profit IS NULL THEN NULL ELSE
         CAST(CAST(sign(a.total_profit) * sign(a.total_revenue) *
           ((abs(CAST(a.total_profit * 100 AS HUGEINT)) * 200000000 + abs(CAST(a.total_revenue * 100 AS HUGEINT)))
            // (2 * abs(CAST(a.total_revenue * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.000001
           AS DECIMAL(38,6)) END AS profit_margin_percent
FROM dim_product p JOIN a ON a.product_key = p.product_key
"""

CUSTOMER_SEGMENTATION_SQL = """
WITH a AS (
  SELECT customer_key, count(DISTINCT order_number) AS order_count, sum(total_amount) AS total_spent,
         count(total_amount) AS n, max(date_key) AS last_key,
         coalesce(sum(total_amount) FILTER (WHERE date_key >= 20241231), 0) AS cur,
         coalesce(sum(total_amount) FILTER (WHERE date_key >= 20240930 AND date_key < 20241231), 0) AS prev
  FROM fact_sales GROUP BY customer_key)
SELECT c.customer_id, c.name, c.segment, c.lifetime_value,
       CASE WHEN c.lifetime_value >= 50000 THEN 'PLATINUM' WHEN c.lifetime_value >= 20000 THEN 'GOLD'
            WHEN c.lifetime_value >= 5000 THEN 'SILVER' ELSE 'BRONZE' END AS tier,
       CASE WHEN coalesce(a.prev, 0) = 0 THEN 'NEW' WHEN a.cur > 1.1 * a.prev THEN 'GROWING'
            WHEN a.cur < 0.9 * a.prev THEN 'DECLINING' ELSE 'STABLE' END AS trend_3month,
       CAST(coalesce(a.order_count, 0) AS BIGINT) AS order_count,
       CAST(CAST(sign(a.total_spent) * ((abs(CAST(a.total_spent * 100 AS HUGEINT)) * 20000 + a.n)
            // (2 * a.n)) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(16,6)) AS avg_order_value,
       CAST(DATE '2025-03-31' - make_date(a.last_key // 10000, a.last_key // 100 % 100, a.last_key % 100)
            AS INT) AS recency_days,
       CAST(a.total_spent AS DECIMAL(22,2)) AS total_spent
FROM dim_customer c LEFT JOIN a ON a.customer_key = c.customer_key
WHERE c.is_current
"""

_LATEST_COUNTS_SQL = """
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_date_key, product_key, location_key
                                 ORDER BY created_at DESC, inventory_key DESC) AS rn
    FROM inventory_snapshots WHERE snapshot_date_key = 20250331) WHERE rn = 1
"""

_TODAYS_STOCK_SQL = f"""
WITH t AS ({_LATEST_COUNTS_SQL}),
s AS (
  SELECT p.product_id, p.name AS product_name, p.category, l.location_id, l.location_name,
         t.quantity_on_hand, t.quantity_reserved,
         CAST(t.quantity_on_hand - t.quantity_reserved AS INT) AS quantity_available,
         t.reorder_point, t.reorder_quantity,
         CAST(t.quantity_on_hand * t.unit_cost AS DECIMAL(15,2)) AS inventory_value
  FROM t JOIN dim_product p ON p.product_key = t.product_key
         JOIN dim_location l ON l.location_key = t.location_key)
SELECT *, CASE WHEN quantity_available <= 0 THEN 'OUT_OF_STOCK'
               WHEN quantity_available <= reorder_point THEN 'LOW_STOCK' ELSE 'IN_STOCK' END AS stock_status
FROM s
"""

INVENTORY_STATUS_SQL = f"""
SELECT product_id, product_name, category, location_id, location_name, quantity_on_hand,
       quantity_reserved, quantity_available, reorder_point, stock_status, inventory_value
FROM ({_TODAYS_STOCK_SQL})
"""

REORDER_LIST_SQL = f"""
SELECT product_id, location_id, stock_status, quantity_available, reorder_point, reorder_quantity
FROM ({_TODAYS_STOCK_SQL}) WHERE stock_status IN ('OUT_OF_STOCK', 'LOW_STOCK')
"""

INVENTORY_VALUE_BY_LOCATION_SQL = f"""
SELECT location_id, category, min(location_name) AS location_name, count(*) AS pairs,
       count(*) FILTER (WHERE stock_status = 'OUT_OF_STOCK') AS out_of_stock,
       count(*) FILTER (WHERE stock_status = 'LOW_STOCK') AS low_stock,
       CAST(sum(inventory_value) AS DECIMAL(25,2)) AS stock_value,
       count(*) FILTER (WHERE inventory_value IS NULL) AS uncosted
FROM ({_TODAYS_STOCK_SQL}) GROUP BY location_id, category
"""

SALES_TREND_SQL = """
WITH s AS (
  SELECT *, make_date(date_key // 10000, date_key // 100 % 100, date_key % 100) AS d FROM fact_sales)
SELECT CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month, monthname(d) AS month_name,
       CAST(count(DISTINCT transaction_id) AS BIGINT) AS transaction_count,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue,
       CAST(sum(profit_amount) AS DECIMAL(22,2)) AS total_profit,
       CAST(count(DISTINCT customer_key) AS BIGINT) AS unique_customers,
       CAST(CAST(sign(sum(total_amount)) * ((abs(CAST(sum(total_amount) * 100 AS HUGEINT)) * 20000
            + count(total_amount)) // (2 * count(total_amount))) AS DECIMAL(38,0)) * 0.000001
            AS DECIMAL(16,6)) AS avg_transaction_value
FROM s GROUP BY 1, 2, 3 ORDER BY 1, 2
"""

CUSTOMER_SALES_SUMMARY_SQL = """
WITH a AS (
  SELECT customer_key, count(DISTINCT order_number) AS total_orders, sum(quantity) AS total_items,
         sum(total_amount) AS total_revenue, count(total_amount) AS n, max(date_key) AS last_key
  FROM fact_sales GROUP BY customer_key)
SELECT c.customer_id, c.name AS customer_name, c.segment, c.city, c.state,
       CAST(a.total_orders AS BIGINT) AS total_orders, CAST(a.total_items AS BIGINT) AS total_items,
       CAST(a.total_revenue AS DECIMAL(22,2)) AS total_revenue,
       CAST(CAST(sign(a.total_revenue) * ((abs(CAST(a.total_revenue * 100 AS HUGEINT)) * 20000 + a.n)
            // (2 * a.n)) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(16,6)) AS avg_order_value,
       make_date(a.last_key // 10000, a.last_key // 100 % 100, a.last_key % 100) AS last_order_date,
       CAST(DATE '2025-03-31' - make_date(a.last_key // 10000, a.last_key // 100 % 100, a.last_key % 100)
            AS INT) AS days_since_last_order,
       CASE WHEN c.lifetime_value >= 50000 THEN 'PLATINUM' WHEN c.lifetime_value >= 20000 THEN 'GOLD'
            WHEN c.lifetime_value >= 5000 THEN 'SILVER' ELSE 'BRONZE' END AS discount_tier
FROM dim_customer c JOIN a ON a.customer_key = c.customer_key
WHERE c.is_current
"""

PRODUCT_PERFORMANCE_SQL = """
WITH a AS (
  SELECT product_key, sum(quantity) AS units_sold, sum(total_amount) AS total_revenue,
         sum(profit_amount) AS total_profit, sum(unit_price) AS price_sum, count(unit_price) AS n,
         count(DISTINCT customer_key) AS unique_customers
  FROM fact_sales GROUP BY product_key HAVING sum(quantity) > 0)
SELECT p.product_id, p.name AS product_name, p.category, p.brand,
       CAST(a.units_sold AS BIGINT) AS units_sold, CAST(a.total_revenue AS DECIMAL(22,2)) AS total_revenue,
       CAST(a.total_profit AS DECIMAL(22,2)) AS total_profit,
       CAST(CAST(sign(a.price_sum) * ((abs(CAST(a.price_sum * 100 AS HUGEINT)) * 20000 + a.n)
            // (2 * a.n)) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(14,6)) AS avg_selling_price,
       CAST(a.unique_customers AS BIGINT) AS unique_customers,
       CASE WHEN a.total_revenue = 0 OR a.total_profit IS NULL THEN NULL ELSE
         CAST(CAST(sign(a.total_profit) * sign(a.total_revenue) *
           ((abs(CAST(a.total_profit * 100 AS HUGEINT)) * 200000000 + abs(CAST(a.total_revenue * 100 AS HUGEINT)))
            // (2 * abs(CAST(a.total_revenue * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.000001
           AS DECIMAL(38,6)) END AS profit_margin_percent
FROM dim_product p JOIN a ON a.product_key = p.product_key
"""

CUSTOMER_SEGMENTATION_SQL = """
WITH a AS (
  SELECT customer_key, count(DISTINCT order_number) AS order_count, sum(total_amount) AS total_spent,
         count(total_amount) AS n, max(date_key) AS last_key,
         coalesce(sum(total_amount) FILTER (WHERE date_key >= 20241231), 0) AS cur,
         coalesce(sum(total_amount) FILTER (WHERE date_key >= 20240930 AND date_key < 20241231), 0) AS prev
  FROM fact_sales GROUP BY customer_key)
SELECT c.customer_id, c.name, c.segment, c.lifetime_value,
       CASE WHEN c.lifetime_value >= 50000 THEN 'PLATINUM' WHEN c.lifetime_value >= 20000 THEN 'GOLD'
            WHEN c.lifetime_value >= 5000 THEN 'SILVER' ELSE 'BRONZE' END AS tier,
       CASE WHEN coalesce(a.prev, 0) = 0 THEN 'NEW' WHEN a.cur > 1.1 * a.prev THEN 'GROWING'
            WHEN a.cur < 0.9 * a.prev THEN 'DECLINING' ELSE 'STABLE' END AS trend_3month,
       CAST(coalesce(a.order_count, 0) AS BIGINT) AS order_count,
       CAST(CAST(sign(a.total_spent) * ((abs(CAST(a.total_spent * 100 AS HUGEINT)) * 20000 + a.n)
            // (2 * a.n)) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(16,6)) AS avg_order_value,
       CAST(DATE '2025-03-31' - make_date(a.last_key // 10000, a.last_key // 100 % 100, a.last_key % 100)
            AS INT) AS recency_days,
       CAST(a.total_spent AS DECIMAL(22,2)) AS total_spent
FROM dim_customer c LEFT JOIN a ON a.customer_key = c.customer_key
WHERE c.is_current
"""

_LATEST_COUNTS_SQL = """
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_date_key, product_key, location_key
                                 ORDER BY created_at DESC, inventory_key DESC) AS rn
    FROM inventory_snapshots WHERE snapshot_date_key = 20250331) WHERE rn = 1
"""

INVENTORY_STATUS_SQL = f"""
WITH t AS ({_LATEST_COUNTS_SQL}),
s AS (
  SELECT p.product_id, p.name AS product_name, p.category, l.location_id, l.location_name,
         t.quantity_on_hand, t.quantity_reserved,
         CAST(t.quantity_on_hand - t.quantity_reserved AS INT) AS quantity_available,
         t.reorder_point, t.reorder_quantity,
         CAST(t.quantity_on_hand * t.unit_cost AS DECIMAL(15,2)) AS inventory_value
  FROM t JOIN dim_product p ON p.product_key = t.product_key
         JOIN dim_location l ON l.location_key = t.location_key)
SELECT product_id, product_name, category, location_id, location_name, quantity_on_hand,
       quantity_reserved, quantity_available, reorder_point,
       CASE WHEN quantity_available <= 0 THEN 'OUT_OF_STOCK'
            WHEN quantity_available <= reorder_point THEN 'LOW_STOCK' ELSE 'IN_STOCK' END AS stock_status,
       inventory_value
FROM s
"""

REORDER_LIST_SQL = f"""
SELECT product_id, location_id, stock_status, quantity_available, reorder_point, reorder_quantity
FROM (SELECT s.*, t.reorder_quantity FROM ({INVENTORY_STATUS_SQL}) s
      JOIN dim_product p ON p.product_id = s.product_id
      JOIN dim_location l ON l.location_id = s.location_id
      JOIN ({_LATEST_COUNTS_SQL}) t ON t.product_key = p.product_key AND t.location_key = l.location_key)
WHERE stock_status IN ('OUT_OF_STOCK', 'LOW_STOCK')
"""

INVENTORY_VALUE_BY_LOCATION_SQL = f"""
SELECT location_id, category, min(location_name) AS location_name, count(*) AS pairs,
       count(*) FILTER (WHERE stock_status = 'OUT_OF_STOCK') AS out_of_stock,
       count(*) FILTER (WHERE stock_status = 'LOW_STOCK') AS low_stock,
       CAST(sum(inventory_value) AS DECIMAL(25,2)) AS stock_value,
       count(*) FILTER (WHERE inventory_value IS NULL) AS uncosted
FROM ({INVENTORY_STATUS_SQL}) GROUP BY location_id, category
"""

SALES_TREND_SQL = """
WITH a AS (
  SELECT customer_key,
         coalesce(sum(total_amount) FILTER (WHERE date_key >= 20241231), 0) AS cur,
         coalesce(sum(total_amount) FILTER (WHERE date_key >= 20240930 AND date_key < 20241231), 0) AS prev
  FROM fact_sales GROUP BY customer_key)
SELECT c.customer_key, c.customer_id, CAST(coalesce(a.cur, 0) AS DECIMAL(22,2)) AS current_total,
       CAST(coalesce(a.prev, 0) AS DECIMAL(22,2)) AS previous_total,
       CASE WHEN coalesce(a.prev, 0) = 0 THEN 'NEW' WHEN a.cur > 1.1 * a.prev THEN 'GROWING'
            WHEN a.cur < 0.9 * a.prev THEN 'DECLINING' ELSE 'STABLE' END AS trend
FROM dim_customer c LEFT JOIN a ON a.customer_key = c.customer_key
WHERE c.is_current
"""

DISCOUNT_TIER_SQL = """
SELECT customer_key, lifetime_value,
       CASE WHEN lifetime_value >= 50000 THEN 'PLATINUM' WHEN lifetime_value >= 20000 THEN 'GOLD'
            WHEN lifetime_value >= 5000 THEN 'SILVER' ELSE 'BRONZE' END AS tier
FROM dim_customer
"""

CUSTOMER_LTV_SQL = """
WITH t AS (SELECT customer_key, sum(total_amount) AS total FROM fact_sales GROUP BY customer_key)
SELECT c.customer_key, c.is_current,
       CASE WHEN c.is_current THEN CAST(coalesce(t.total, 0) AS DECIMAL(15,2)) ELSE c.lifetime_value END
         AS lifetime_value,
       coalesce(c.is_current AND c.lifetime_value IS DISTINCT FROM CAST(coalesce(t.total, 0) AS DECIMAL(15,2)),
                false) AS changed
FROM dim_customer c LEFT JOIN t ON t.customer_key = c.customer_key
"""

DAILY_AGGREGATES_SQL = """
SELECT date_key, customer_key, product_key, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue,
       CAST(sum(cost_amount) AS DECIMAL(22,2)) AS total_cost,
       CAST(sum(profit_amount) AS DECIMAL(22,2)) AS total_profit,
       CAST(count(DISTINCT order_number) AS BIGINT) AS order_count,
       CAST(CAST(sign(sum(total_amount)) * ((abs(CAST(sum(total_amount) * 100 AS HUGEINT)) * 20000
            + count(total_amount)) // (2 * count(total_amount))) AS DECIMAL(38,0)) * 0.000001
            AS DECIMAL(16,6)) AS avg_order_value
FROM fact_sales GROUP BY date_key, customer_key, product_key
"""

PROFIT_BACKFILL_SQL = """
SELECT sales_key, total_amount, cost_amount,
       CAST(coalesce(profit_amount, total_amount - cost_amount) AS DECIMAL(12,2)) AS profit_amount
FROM fact_sales
"""

INVENTORY_MEASURES_SQL = """
SELECT inventory_key, CAST(quantity_on_hand - quantity_reserved AS INT) AS quantity_available,
       CAST(quantity_on_hand * unit_cost AS DECIMAL(15,2)) AS inventory_value
FROM inventory_snapshots
"""


def date_dimension(spark: SparkSession, base_dir: str, fiscal_start_month: int = 1) -> DataFrame:
    """The calendar covering every stored sale day and staged order day."""
    from pyspark.sql import functions as F

    from starmart.functions.dates import date_from_key
    from starmart.operators.calendar import date_dimension as build

    w = Warehouse(spark, base_dir)
    bounds = (w.fact_sales.select(date_from_key("date_key").alias("d"))
              .unionByName(w.sales_raw.select(F.col("order_date").alias("d")))
              .agg(F.min("d"), F.max("d")).first())
    return build(spark, bounds[0], bounds[1], fiscal_start_month)


DATE_DIMENSION_SQL = """
WITH b AS (
  SELECT min(d) AS lo, max(d) AS hi FROM (
    SELECT make_date(date_key // 10000, date_key // 100 % 100, date_key % 100) AS d FROM fact_sales
    UNION ALL SELECT order_date FROM sales_raw)),
days AS (SELECT CAST(g AS DATE) AS date FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) t(g))
SELECT CAST(strftime(date, '%Y%m%d') AS INT) AS date_key, date, CAST(year(date) AS INT) AS year,
       CAST(quarter(date) AS INT) AS quarter, CAST(month(date) AS INT) AS month, monthname(date) AS month_name,
       CAST(weekofyear(date) AS INT) AS week, CAST(day(date) AS INT) AS day_of_month,
       CAST(dayofweek(date) + 1 AS INT) AS day_of_week, dayname(date) AS day_name,
       dayofweek(date) IN (0, 6) AS is_weekend, false AS is_holiday, CAST(year(date) AS INT) AS fiscal_year,
       CAST(quarter(date) AS INT) AS fiscal_quarter
FROM days
"""


def inventory_days_of_cover(spark: SparkSession, base_dir: str, as_of=REPORTING_DATE) -> DataFrame:
    """Today's stock per product and location against its recent daily sales rate."""
    w = Warehouse(spark, base_dir)
    return inv.days_of_cover(w.inventory_snapshots, w.dim_product, w.dim_location, w.fact_sales, as_of)


INVENTORY_DAYS_OF_COVER_SQL = f"""
WITH s AS ({_TODAYS_STOCK_SQL}),
k AS (SELECT s.*, p.product_key, l.location_key FROM s JOIN dim_product p ON p.product_id = s.product_id
      JOIN dim_location l ON l.location_id = s.location_id),
last AS (SELECT max(date_key) AS d FROM fact_sales WHERE date_key <= 20250331),
win AS (SELECT CAST(strftime(make_date(d // 10000, d // 100 % 100, d % 100) - INTERVAL 27 DAY, '%Y%m%d') AS INT) AS lo,
               d AS hi FROM last),
u AS (SELECT product_key, location_key, sum(quantity) AS units FROM fact_sales, win
      WHERE date_key BETWEEN win.lo AND win.hi GROUP BY 1, 2)
SELECT k.product_id, k.location_id, k.quantity_available, k.stock_status,
       CAST(coalesce(u.units, 0) AS BIGINT) AS units_sold_window,
       CAST(round(coalesce(u.units, 0) / 28.0, 4) AS DECIMAL(16,4)) AS avg_daily_units,
       CASE WHEN u.units > 0 THEN CAST(round(CAST(k.quantity_available AS DECIMAL(20,4))
            / CAST(round(u.units / 28.0, 4) AS DECIMAL(16,4)), 1) AS DECIMAL(20,1)) END AS days_of_cover
FROM k LEFT JOIN u ON u.product_key = k.product_key AND u.location_key = k.location_key
"""


def sales_margin_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Margins by year, product category and region, with every subtotal and the grand total."""
    w = Warehouse(spark, base_dir)
    return reports.margin_cube(w.fact_sales, w.dim_product, w.dim_location)


SALES_MARGIN_CUBE_SQL = """
WITH s AS (
  SELECT CAST(f.date_key // 10000 AS INT) AS year, p.category, l.region, f.quantity, f.total_amount, f.profit_amount, f.customer_key
  FROM fact_sales f LEFT JOIN dim_product p ON p.product_key = f.product_key LEFT JOIN dim_location l ON l.location_key = f.location_key),
g AS (
  SELECT grouping(year) = 1 AS all_years, grouping(category) = 1 AS all_categories, grouping(region) = 1 AS all_regions,
         year, category, region, CAST(sum(quantity) AS BIGINT) AS units_sold, CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue,
         CAST(sum(profit_amount) AS DECIMAL(22,2)) AS total_profit, count(DISTINCT customer_key) AS unique_customers
  FROM s GROUP BY CUBE (year, category, region))
SELECT *, CASE WHEN total_revenue <> 0 THEN
         CAST(sign(total_profit) * sign(total_revenue) * ((abs(CAST(total_profit * 100 AS HUGEINT)) * 200000000
              + abs(CAST(total_revenue * 100 AS HUGEINT))) // (2 * abs(CAST(total_revenue * 100 AS HUGEINT)))) AS DECIMAL(31,0))
         * 0.000001 END AS profit_margin_percent
FROM g
"""
