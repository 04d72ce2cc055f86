"""Stock alerts as a stream.

The latest count of every (day, product, location) is kept by Spark's own
streaming state (a grouped ``max_by`` in update mode); each micro-batch
receives only the triples whose deciding count changed, turns them into
alert raises and withdrawals, and rewrites the alert buckets it touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.rules import stock_status
from starmart.operators.inventory import COUNT_COLUMNS, COUNT_KEY, available
from starmart.plans.store import Store
from starmart.streaming.runner import BucketedState, read_arrivals, run_until_caught_up, write_batch

ALERTS = "state/stock_alerts"
EVENTS = "alert_events"
ALERTING = ["OUT_OF_STOCK", "LOW_STOCK"]


def stream_inventory_alerts(spark: SparkSession, landing_dir: str, store_root: str, checkpoint_dir: str) -> DataFrame:
    store = Store(spark, store_root)
    counts = read_arrivals(spark, landing_dir, "inventory_snapshots")
    latest = (counts.groupBy(*COUNT_KEY)
              .agg(F.max_by(F.struct(*COUNT_COLUMNS), F.struct("created_at", "inventory_key")).alias("_c"))
              .select(*COUNT_KEY, "_c.*"))

    state = BucketedState(store, ALERTS, COUNT_KEY)

    def handle(changed: DataFrame, batch_id: int) -> None:
        run = f"batch-{batch_id}"
        decided = store.stage(
            changed.select(*COUNT_KEY, stock_status(available(), F.col("reorder_point")).alias("stock_status"),
                           available().alias("quantity_available")), run, "decided")
        touched_buckets = state.touched(decided.select(*COUNT_KEY))
        if not touched_buckets:
            store.drop_run(run)
            return
        previous = state.current(batch_id, touched_buckets)
        raised = decided.where(F.col("stock_status").isin(ALERTING))
        if previous is None:
            current, withdrawn = raised, raised.limit(0)
        else:
            keep = previous.join(decided.select(*COUNT_KEY), COUNT_KEY, "left_anti")
            current = keep.unionByName(raised)
            withdrawn = previous.join(decided.where(~F.col("stock_status").isin(ALERTING)).select(*COUNT_KEY),
                                      COUNT_KEY, "left_semi")
        events = (raised.withColumn("event", F.lit("RAISE"))
                  .unionByName(withdrawn.withColumn("event", F.lit("WITHDRAW"))))
        write_batch(events, store, EVENTS, batch_id)
        state.write(current, batch_id, touched_buckets)
        store.drop_run(run)

    run_until_caught_up(latest, handle, checkpoint_dir, "stream_inventory_alerts", output_mode="update")
    return state.final("snapshot_date_key int, product_key bigint, location_key bigint, stock_status string, quantity_available int")
