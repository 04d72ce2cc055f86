"""Staged sales as a stream: load each batch, then refresh the rollup days it touched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import sales as sales_plans
from starmart.plans.store import Store
from starmart.streaming.runner import read_arrivals, run_until_caught_up


def stream_sales_refresh(spark: SparkSession, landing_dir: str, fact_sales: DataFrame, dim_customer: DataFrame,
                         dim_product: DataFrame, dim_location: DataFrame, store_root: str,
                         checkpoint_dir: str) -> DataFrame:
    """Load arriving staged sales (failing rows quarantined) and keep the daily rollup current.

    The store starts from ``fact_sales`` and its rollup.  A batch counts whole,
    with its rollup days and etl_log row, or not at all; one that counts is
    skipped when replayed.
    """
    store = Store(spark, store_root)
    sales_plans.open_books(store, fact_sales)

    def handle(batch: DataFrame, batch_id: int) -> None:
        run = f"batch-{batch_id}"
        if not store.committed(run):
            sales_plans.load_sales(store, batch, store.standing("dim_customer", dim_customer), dim_product, dim_location,
                                   quarantine=True, run_id=run, process="stream_sales_refresh")

    run_until_caught_up(read_arrivals(spark, landing_dir, "sales_raw"), handle, checkpoint_dir, "stream_sales_refresh")
    return sales_plans.read_rollup(store)
