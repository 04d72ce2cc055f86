"""The nightly warehouse cycle and report publishing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starmart.operators import inventory as inv
from starmart.operators import reports
from starmart.plans import REPORTING_DATE
from starmart.plans import customers as customer_plans
from starmart.plans import sales as sales_plans
from starmart.plans.store import Store
from starmart.session import new_run_dir
from starmart.sources import Warehouse

REPORT_NAMES = ["customer_sales_summary", "product_performance", "monthly_sales_trend", "inventory_status",
                "customer_segmentation"]


def build_reports(dim_customer, dim_product, dim_location, fact_sales, snapshots, as_of) -> dict[str, DataFrame]:
    return {
        "customer_sales_summary": reports.customer_sales_summary(dim_customer, fact_sales, as_of),
        "product_performance": reports.product_performance(dim_product, fact_sales),
        "monthly_sales_trend": reports.monthly_sales_trend(fact_sales),
        "inventory_status": inv.inventory_status(snapshots, dim_product, dim_location, as_of),
        "customer_segmentation": reports.customer_segmentation(dim_customer, fact_sales, as_of),
    }


def publish(store: Store, frames: dict[str, DataFrame]) -> dict[str, int]:
    """Write each report to ``reports/<name>`` (replacing the previous version); return row counts.

    The monthly trend is small (one row per month) and kept in one ordered
    file so readers see it in year, month order.
    """
    counts = {}
    for name, df in frames.items():
        if name == "monthly_sales_trend":
            df = df.coalesce(1)
        df.write.mode("overwrite").parquet(store.path(f"reports/{name}"))
        counts[name] = store.read(f"reports/{name}").count()
    return counts


def reports_publish(spark: SparkSession, base_dir: str, as_of=REPORTING_DATE, store_root: str | None = None) -> DataFrame:
    store = Store(spark, store_root or new_run_dir(spark, "reports_publish"))
    w = Warehouse(spark, base_dir)
    counts = publish(store, build_reports(w.dim_customer, w.dim_product, w.dim_location, w.fact_sales,
                                          w.inventory_snapshots, as_of))
    schema = T.StructType([T.StructField("report_name", T.StringType()), T.StructField("row_count", T.LongType())])
    return spark.createDataFrame([(n, counts[n]) for n in REPORT_NAMES], schema)


def nightly_refresh(spark: SparkSession, base_dir: str, as_of=REPORTING_DATE, store_root: str | None = None) -> DataFrame:
    """Load the quarter, refresh lifetime values, then report customer segmentation.

    Each step counts whole or not at all -- the fact with its rollup days, then
    the customer dimension with its audit rows -- and reads what the store
    holds, so a run stopped after any step can be started again.
    """
    store = Store(spark, store_root or new_run_dir(spark, "nightly_refresh"))
    w = Warehouse(spark, base_dir)
    sales_plans.open_books(store, w.fact_sales)
    sales_plans.load_sales(store, w.sales_raw, *sales_plans.standing_dimensions(store, w),
                           sales_plans.QUARTER_START, sales_plans.QUARTER_END, quarantine=True, process="nightly_refresh")
    fact = sales_plans.read_fact_sales(store)
    dim = customer_plans.standing_customers(store, w.dim_customer)
    refreshed, _ = customer_plans.refresh_lifetime_values(store, dim, fact, dt.datetime.now(dt.timezone.utc))
    return reports.customer_segmentation(refreshed, fact, as_of)


def _count(sql: str) -> str:
    return f"(SELECT count(*) FROM ({sql}))"


def _reports_publish_sql() -> str:
    from starmart.plans import reports as r
    parts = [("customer_sales_summary", r.CUSTOMER_SALES_SUMMARY_SQL), ("product_performance", r.PRODUCT_PERFORMANCE_SQL),
             ("monthly_sales_trend", r.MONTHLY_SALES_TREND_SQL), ("inventory_status", r.INVENTORY_STATUS_SQL),
             ("customer_segmentation", r.CUSTOMER_SEGMENTATION_SQL)]
    return "\nUNION ALL\n".join(f"SELECT '{n}' AS report_name, CAST({_count(s)} AS BIGINT) AS row_count" for n, s in parts)


# Reference SQL (DuckDB dialect): the row count of each published report.
REPORTS_PUBLISH_SQL = _reports_publish_sql()


def register_views(spark: SparkSession, base_dir: str, as_of=REPORTING_DATE, prefix: str = "vw_") -> list[str]:
    """Register the five reports as temporary views (``vw_customer_sales_summary``, ...) for SQL users."""
    w = Warehouse(spark, base_dir)
    frames = build_reports(w.dim_customer, w.dim_product, w.dim_location, w.fact_sales, w.inventory_snapshots, as_of)
    names = []
    for name, df in frames.items():
        df.createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names
