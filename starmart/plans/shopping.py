"""Shopping behaviour: marketing sources, baskets, cohorts, repurchase and the web funnel."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import shopping, web
from starmart.sources import Warehouse

# Three months before the stored sales end, so that they can judge the scores.
SCORED_AS_OF = dt.date(2024, 10, 31)


def sales_channel_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Warehouse(spark, base_dir)
    return shopping.channel_attribution(w.fact_sales, w.dim_customer, w.web_events)


def product_affinity(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Warehouse(spark, base_dir)
    return shopping.product_affinity(w.fact_sales, w.dim_product)


def customer_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Warehouse(spark, base_dir)
    return shopping.cohort_retention(w.fact_sales, w.dim_customer)


def customer_repurchase_scores(spark: SparkSession, base_dir: str, as_of=SCORED_AS_OF) -> DataFrame:
    w = Warehouse(spark, base_dir)
    return shopping.repurchase_scores(w.fact_sales, w.dim_customer, as_of)


def web_funnel_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    return web.funnel_conversion(Warehouse(spark, base_dir).web_events)


# Reference SQL (DuckDB dialect) over the input tables, used to check the jobs.

SALES_CHANNEL_ATTRIBUTION_SQL = r"""
WITH t AS (
  SELECT lower(rtrim(customer_id, ' ')) AS who, event_timestamp AS ts,
         regexp_extract(page_url, '^[^?#]*\?(?:[^#]*?&)??utm_source=([^&#]*)', 1) AS source
  FROM web_events WHERE customer_id IS NOT NULL),
s AS (
  SELECT f.sales_key, f.order_number, f.total_amount, c.customer_id, lower(rtrim(c.customer_id, ' ')) AS who,
         make_date(f.date_key // 10000, f.date_key // 100 % 100, f.date_key % 100) AS day
  FROM fact_sales f LEFT JOIN dim_customer c ON c.customer_key = f.customer_key),
j AS (
  SELECT s.*, t.source, row_number() OVER (PARTITION BY s.sales_key ORDER BY t.ts DESC NULLS LAST, t.source) AS rn
  FROM s LEFT JOIN t ON t.who = s.who AND CAST(t.ts AS DATE) <= s.day AND t.source <> '')
SELECT CAST(year(day) AS INT) AS year, CAST(month(day) AS INT) AS month, source, count(*) AS sale_lines,
       count(DISTINCT order_number) AS orders, count(DISTINCT customer_id) AS customers,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue
FROM j WHERE rn = 1 GROUP BY ALL
"""

PRODUCT_AFFINITY_SQL = """
WITH b AS (
  SELECT DISTINCT f.order_number AS o, p.product_id AS p
  FROM fact_sales f JOIN dim_product p ON p.product_key = f.product_key WHERE f.order_number IS NOT NULL),
n AS (SELECT p, count(*) AS n FROM b GROUP BY p),
t AS (SELECT x.p AS product_a, y.p AS product_b, count(*) AS n FROM b x JOIN b y ON x.o = y.o AND x.p < y.p GROUP BY ALL)
SELECT product_a, product_b, a.n AS baskets_a, b2.n AS baskets_b, t.n AS baskets_together,
       CAST(t.n AS DOUBLE) * (SELECT count(DISTINCT o) FROM b) / (CAST(a.n AS DOUBLE) * b2.n) AS lift
FROM t JOIN n a ON a.p = product_a JOIN n b2 ON b2.p = product_b
"""

CUSTOMER_COHORT_RETENTION_SQL = """
WITH s AS (
  SELECT c.customer_id, date_trunc('month', make_date(f.date_key // 10000, f.date_key // 100 % 100, f.date_key % 100)) AS m, f.total_amount
  FROM fact_sales f JOIN dim_customer c ON c.customer_key = f.customer_key),
f AS (SELECT customer_id, min(m) AS cohort FROM s GROUP BY customer_id),
g AS (
  SELECT cohort, date_diff('month', cohort, m) AS k, count(DISTINCT customer_id) AS active, sum(total_amount) AS revenue
  FROM s JOIN f USING (customer_id) GROUP BY ALL),
z AS (SELECT cohort, count(*) AS size FROM f GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(k AS INT) AS months_since, size AS cohort_size, active AS active_customers,
       CAST((CAST(active AS HUGEINT) * 200000000 + size) // (2 * size) * 0.000001 AS DECIMAL(9,6)) AS retention_percent,
       CAST(revenue AS DECIMAL(22,2)) AS revenue
FROM g JOIN z USING (cohort)
"""

WEB_FUNNEL_CONVERSION_SQL = """
WITH e AS (
  SELECT session_id AS s, lower(trim(event_type)) AS t, event_timestamp AS ts
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM web_events)
  WHERE rn = 1 AND session_id IS NOT NULL),
v AS (SELECT s, min(ts) AS viewed FROM e WHERE t = 'page_view' GROUP BY s),
c AS (SELECT s, min(ts) AS carted FROM e JOIN v USING (s) WHERE t = 'add_to_cart' AND ts >= viewed GROUP BY s),
p AS (SELECT DISTINCT s, true AS bought FROM e JOIN c USING (s) WHERE t = 'purchase' AND ts >= carted),
d AS (
  SELECT CAST(viewed AS DATE) AS day, count(*) AS viewed, count(carted) AS carted, count(bought) AS purchased
  FROM v LEFT JOIN c USING (s) LEFT JOIN p USING (s) GROUP BY 1)
SELECT day, viewed, carted, purchased, CAST((carted * 200000000 + viewed) // (2 * viewed) * 0.000001 AS DECIMAL(9,6)) AS cart_percent,
       CAST((purchased * 200000000 + viewed) // (2 * viewed) * 0.000001 AS DECIMAL(9,6)) AS purchase_percent
FROM d
"""
