"""Load runs as units: loading many at once, telling what each did, and taking one back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.joins import broadcast_if_small, is_small
from starmart.operators import load_runs as ops
from starmart.plans import sales
from starmart.plans.store import ETL_LOG_SCHEMA, Change, Store
from starmart.schemas import STORED_FACT_COLUMNS
from starmart.session import new_run_dir
from starmart.sources import Warehouse

LOADED, UNDONE = "load_run", "undo_load_run"
# The run that the bundled staging data asks to take back.
BAD_RUN = 600


def _logged(store: Store, process: str) -> DataFrame:
    """etl_log rows of one kind of process, with the ``load_seq`` that each is about."""
    rows = store.read("etl_log") if store.exists("etl_log") else store.spark.createDataFrame([], ETL_LOG_SCHEMA)
    return rows.where(F.col("process_name") == process).withColumn("load_seq", F.substring_index("run_id", ":", -1).cast("long"))


def load_runs(store: Store, staging: DataFrame, dim_customer: DataFrame, dim_product: DataFrame, dim_location: DataFrame,
              start=sales.CALENDAR[0], end=sales.CALENDAR[1]) -> None:
    """Load every run (``load_seq``) of ``staging`` that has not been loaded, as if one after the other, and log each.

    Failing rows are quarantined.  The runs share one pass over the fact:
    their versions of a transaction are resolved together.
    """
    started = dt.datetime.now(dt.timezone.utc)
    runs = staging.select("load_seq").distinct().join(broadcast_if_small(_logged(store, LOADED).select("load_seq")), "load_seq", "left_anti")
    run = store.new_run()
    runs = store.stage(runs, run, "runs")
    if runs.isEmpty():
        store.drop_run(run)
        return

    def log(checked: DataFrame, matched: DataFrame) -> DataFrame:
        loaded = F.col("rows_inserted") + F.col("rows_updated") + F.col("rows_unchanged") + F.col("rows_rejected")
        return ops.run_history(runs, checked, matched).select(
            F.concat(F.lit(f"{LOADED}:"), "load_seq").alias("run_id"), F.lit(LOADED).alias("process_name"),
            F.lit(started).alias("start_time"), F.current_timestamp().alias("end_time"), loaded.alias("rows_processed"),
            "rows_inserted", "rows_updated", "rows_rejected", F.lit("SUCCESS").alias("status"), "rows_unchanged", "days_rewritten")

    sales.load_sales(store, staging.join(broadcast_if_small(runs), "load_seq", "left_semi"), dim_customer, dim_product, dim_location,
                     start, end, quarantine=True, log=log)
    store.drop_run(run)


def undo_run(store: Store, load_seq: int) -> bool:
    """Take one run back out of the fact and its rollup; False where there is nothing (more) to undo.

    What other runs loaded stays.  Only the days that hold the run's
    transactions are rewritten, with the log row all at once.
    """
    if not store.exists(sales.VERSIONS) or not _logged(store, UNDONE).where(F.col("load_seq") == load_seq).isEmpty():
        return False
    started, run = dt.datetime.now(dt.timezone.utc), store.new_run()
    versions = store.read(sales.VERSIONS)
    ours = store.stage(versions.where(F.col("load_seq") == load_seq).select("transaction_id").distinct(), run, "ours")
    if ours.isEmpty():
        store.drop_run(run)
        return False
    ours = broadcast_if_small(ours)
    undone = _logged(store, UNDONE).select("load_seq")
    others = (versions.where(F.col("load_seq") != load_seq).join(F.broadcast(undone), "load_seq", "left_anti")
              .join(ours, "transaction_id", "left_semi"))
    fact = sales.read_fact_sales(store)
    affected = store.stage(fact.join(ours, "transaction_id", "left_semi"), run, "affected")
    before = store.read(sales.BEFORE_LOADS).join(ours, "transaction_id", "left_semi")
    restored = store.stage(sales.with_range(ops.without_run(affected.select(*STORED_FACT_COLUMNS), others, before)), run, "restored")
    places = affected.select("partition_name", "date_key").union(restored.select("partition_name", "date_key")).distinct().collect()
    days = sorted({p.date_key for p in places})
    # a broadcast leaves the other rows of these days where they are; the few restored ones join them as they come
    few = is_small(affected)
    gone_keys = affected.select("sales_key")
    kept = fact.where(F.col("date_key").isin(days)).join(F.broadcast(gone_keys) if few else gone_keys, "sales_key", "left_anti")
    changes = sales.fact_changes(store, run, kept.select(*restored.columns).unionByName(restored),
                                 [(p.partition_name, p.date_key) for p in places], placed=few)
    gone, back = affected.count(), restored.count()
    store.stage(store.log_row(f"{UNDONE}:{load_seq}", UNDONE, started, gone, 0, back, gone - back, "UNDONE", None, days), run, "log")
    store.commit(run, [*changes, Change("rows", "etl_log", "log")])
    store.drop_run(run)
    return True


def sales_load_history(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Load all runs of the staged sales and tell what each did."""
    store, w = Store(spark, store_root or new_run_dir(spark, "sales_load_history")), Warehouse(spark, base_dir)
    sales.open_books(store, w.fact_sales)
    load_runs(store, w.sales_raw, *sales.standing_dimensions(store, w))
    return _logged(store, LOADED).select("load_seq", "rows_inserted", "rows_updated", "rows_unchanged", "rows_rejected", "days_rewritten")


def sales_load_rollback(spark: SparkSession, base_dir: str, load_seq: int = BAD_RUN, store_root: str | None = None) -> DataFrame:
    """Load all runs of the staged sales, take ``load_seq`` back out, and return the sales fact."""
    store, w = Store(spark, store_root or new_run_dir(spark, "sales_load_rollback")), Warehouse(spark, base_dir)
    sales.open_books(store, w.fact_sales)
    load_runs(store, w.sales_raw, *sales.standing_dimensions(store, w))
    undo_run(store, load_seq)
    return sales.read_fact_sales(store).select(*STORED_FACT_COLUMNS)
