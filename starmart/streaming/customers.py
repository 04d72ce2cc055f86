"""Customer changes as a stream: type 2 history with audit rows, each change applied once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import customers as ops
from starmart.operators.keys import current_max
from starmart.plans.lookups import customer_lookup
from starmart.plans.store import Store
from starmart.streaming.runner import (BucketedState, read_arrivals, read_batches_before, run_until_caught_up,
                                       write_batch)

DIM = "state/dim_customer"
STATUS = "customer_change_status"
AUDIT = "audit_log"


def stream_customer_changes(spark: SparkSession, landing_dir: str, dim_customer: DataFrame, as_of,
                            store_root: str, checkpoint_dir: str, user: str = "etl") -> DataFrame:
    """Apply arriving changes in change_seq order; returns the dimension after the last batch.

    The dimension lives in customer hash buckets, versioned by batch: a
    batch reads the state before it, rewrites only the buckets of customers
    it changes, and writes its audit rows and change statuses under its
    batch id.  A replayed batch therefore recomputes the same result and
    overwrites its own attempt; change_seqs recorded by earlier batches are
    skipped, so no change is applied twice.
    """
    store = Store(spark, store_root)
    state = BucketedState(store, DIM, ["customer_id"], initial=store.standing("dim_customer", dim_customer).select(*ops.DIM_COLUMNS))

    def handle(batch: DataFrame, batch_id: int) -> None:
        now = dt.datetime.now(dt.timezone.utc)
        dim = state.current(batch_id)
        done = read_batches_before(store, STATUS, batch_id)
        changes = batch if done is None else batch.join(done.select("change_seq"), "change_seq", "left_anti")
        run = f"batch-{batch_id}"
        detected = store.stage(ops.detect_changes(changes, customer_lookup(store, dim)), run, "detected")
        result, _, touched = ops.apply_scd2(dim, detected, as_of, now)
        earlier_audit = read_batches_before(store, AUDIT, batch_id)
        base = current_max(earlier_audit, "audit_id") if earlier_audit is not None else 0
        write_batch(ops.audit_rows(touched, user, now, base), store, AUDIT, batch_id)
        # only the buckets of customers whose rows changed are rewritten
        changed_ids = (detected.where(F.col("status") == "updated").select("customer_key")
                       .join(dim.select("customer_key", "customer_id"), "customer_key").select("customer_id"))
        buckets = state.touched(changed_ids)
        if buckets:
            rows = store.stage(result.where(state.bucket_of().isin(buckets)), run, "dim_rows")
            state.write(rows, batch_id, buckets)
        write_batch(detected.select("change_seq", "customer_id", "status"), store, STATUS, batch_id)
        store.drop_run(run)

    run_until_caught_up(read_arrivals(spark, landing_dir, "customer_changes"), handle, checkpoint_dir,
                        "stream_customer_changes")
    return state.current(1 << 62).select(*ops.SCD_COLUMNS)
