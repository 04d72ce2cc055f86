"""Inventory load job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import inventory as ops
from starmart.operators import sales as sales_ops
from starmart.operators import transfers
from starmart.plans import REPORTING_DATE, sales
from starmart.plans.store import Store
from starmart.session import new_run_dir
from starmart.sources import Warehouse

INVENTORY_FACT = "fact_inventory"
LOADED_COLUMNS = ["snapshot_date_key", "product_key", "location_key", "inventory_key", "quantity_on_hand",
                  "quantity_reserved", "quantity_available", "reorder_point", "reorder_quantity", "unit_cost",
                  "inventory_value", "last_count_date"]


def load_inventory(store: Store, snapshots: DataFrame, dim_product: DataFrame, dim_location: DataFrame) -> dict:
    """Store resolved counts by snapshot day; unknown references go to quarantine.

    A day's stored counts are merged with the arriving ones by their latest
    ``created_at``, so a partial reload keeps the rest of the day.  Returns counts of loaded, quarantined and
    replaced (superseded recount) rows.
    """
    run = store.new_run()
    loaded, quarantined = ops.inventory_load_rows(snapshots, dim_product, dim_location)
    started = dt.datetime.now(dt.timezone.utc)
    staged = store.stage(loaded, run, "loaded")
    if store.exists(INVENTORY_FACT):
        days = [r[0] for r in staged.select("snapshot_date_key").distinct().collect()]
        both = store.read(INVENTORY_FACT).where(F.col("snapshot_date_key").isin(days)).unionByName(staged)
        latest = F.max_by(F.struct(*staged.columns), F.struct("created_at", "inventory_key")).alias("_row")
        staged = store.stage(both.groupBy(*ops.COUNT_KEY).agg(latest).select("_row.*"), run, "merged")
    store.overwrite_partitions(staged, INVENTORY_FACT, "snapshot_date_key", ["product_key", "location_key"])
    q = store.stage(quarantined, run, "quarantine")
    store.quarantine(q, "inventory_snapshots", run)
    replaced = (snapshots.groupBy(*ops.COUNT_KEY).agg(F.count(F.lit(1)).alias("n"))
                .agg(F.sum(F.col("n") - 1)).first()[0] or 0)
    outcome = {"loaded": staged.count(), "quarantined": q.count(), "replaced_recounts": int(replaced)}
    store.log_run(run, "inventory_load", started, sum(outcome.values()), outcome["loaded"], outcome["replaced_recounts"],
                  outcome["quarantined"], "SUCCESS")
    store.drop_run(run)
    return outcome


def inventory_load(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    store = Store(spark, store_root or new_run_dir(spark, "inventory_load"))
    w = Warehouse(spark, base_dir)
    load_inventory(store, w.inventory_snapshots, w.dim_product, w.dim_location)
    return store.read(INVENTORY_FACT).select(*LOADED_COLUMNS)


INVENTORY_LOAD_SQL = """
WITH t AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_date_key, product_key, location_key
                                 ORDER BY created_at DESC, inventory_key DESC) AS rn
    FROM inventory_snapshots) WHERE rn = 1)
SELECT snapshot_date_key, product_key, location_key, inventory_key, quantity_on_hand, quantity_reserved,
       CAST(quantity_on_hand - quantity_reserved AS INT) AS quantity_available, reorder_point, reorder_quantity,
       unit_cost, CAST(quantity_on_hand * unit_cost AS DECIMAL(15,2)) AS inventory_value, last_count_date
FROM t WHERE product_key IN (SELECT product_key FROM dim_product)
  AND location_key IN (SELECT location_key FROM dim_location)
"""


def inventory_movements(spark: SparkSession, base_dir: str, start=sales.QUARTER_START, end=sales.QUARTER_END) -> DataFrame:
    """Stock movements between counts, against the sales as they are once the staged ones of the range are loaded."""
    w = Warehouse(spark, base_dir)
    counts, _ = ops.inventory_load_rows(w.inventory_snapshots, w.dim_product, w.dim_location)
    enriched = sales_ops.sales_enrich(w.sales_raw, w.dim_customer, w.dim_product, w.dim_location, start, end)
    accepted = enriched.where(sales_ops.load_reject_reason(enriched).isNull())
    merged = sales_ops.merge_sales(w.fact_sales, sales_ops.resolve_enriched(accepted), base_key=0)
    first = counts.agg(F.min("snapshot_date_key")).first()[0]  # earlier sales lie before every count
    return ops.stock_movements(counts, merged.where(F.col("date_key") >= F.lit(first)))


INVENTORY_MOVEMENTS_SQL = f"""
WITH i AS ({INVENTORY_LOAD_SQL}),
e AS (
  SELECT * FROM ({sales.SALES_ENRICH_SQL})
  WHERE quantity > 0 AND unit_price >= 0 AND total_amount IS NOT NULL
    AND coalesce(length(order_number), 0) <= 100 AND coalesce(length(payment_method), 0) <= 50),
r AS (
  SELECT transaction_id, arg_min(date_key, load_seq) AS date_key, arg_min(product_key, load_seq) AS product_key,
         arg_min(location_key, load_seq) AS location_key, arg_max(quantity, load_seq) AS quantity
  FROM e GROUP BY transaction_id),
f AS (
  SELECT f.date_key, f.product_key, f.location_key, coalesce(r.quantity, f.quantity) AS quantity
  FROM fact_sales f LEFT JOIN r ON r.transaction_id = f.transaction_id
  UNION ALL
  SELECT date_key, product_key, location_key, quantity FROM r WHERE transaction_id NOT IN (SELECT transaction_id FROM fact_sales)),
c AS (
  SELECT *, lag(snapshot_date_key) OVER w AS before, lag(quantity_on_hand) OVER w AS had FROM i
  WINDOW w AS (PARTITION BY product_key, location_key ORDER BY snapshot_date_key)),
m AS (
  SELECT c.snapshot_date_key, c.product_key, c.location_key, c.before, any_value(c.quantity_on_hand - c.had) AS change,
         any_value(c.unit_cost) AS unit_cost, coalesce(sum(f.quantity), 0) AS sold
  FROM c LEFT JOIN f ON f.product_key = c.product_key AND f.location_key = c.location_key
       AND f.date_key > c.before AND f.date_key <= c.snapshot_date_key
  WHERE c.before IS NOT NULL GROUP BY ALL)
SELECT snapshot_date_key, product_key, location_key, before AS previous_date_key, CAST(change AS BIGINT) AS stock_change,
       CAST(sold AS BIGINT) AS units_sold, CAST(change + sold AS BIGINT) AS unexplained,
       CAST((change + sold) * unit_cost AS DECIMAL(22,2)) AS unexplained_value
FROM m
"""


def stock_transfer_plan(spark: SparkSession, base_dir: str, as_of=REPORTING_DATE) -> DataFrame:
    """Today's transfers between locations: as many shortages as possible filled over the shortest distances."""
    w = Warehouse(spark, base_dir)
    return transfers.transfer_plan(ops.todays_stock(w.inventory_snapshots, w.dim_product, w.dim_location, as_of), w.dim_location)
