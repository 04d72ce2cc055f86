"""Abandoned carts, reported while clicks arrive so that customers can be reminded."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.web import event_type_key
from starmart.plans.store import Store
from starmart.streaming.runner import (BucketedState, latest_snapshot_before, read_arrivals, read_batches_before,
                                       run_until_caught_up, write_batch)
from starmart.streaming.web import new_first_copies

CARTS = "state/carts"
PURCHASES = "state/purchase_days"
CLOCK = "state/latest_event"
REPORTS = "abandoned_carts"
DAY_MICROS = 86_400_000_000
CART = ["customer_id", "session_id"]
CART_COLUMNS = [*CART, "last_added_at", "items_added"]


def _day(at: str) -> Column:
    """Number of the UTC day."""
    return F.expr(f"unix_micros({at}) div {DAY_MICROS}")


def purchase_days(events: DataFrame) -> DataFrame:
    """First and last purchase of each customer and day: all that finding one within 24 hours takes."""
    return (events.where((event_type_key() == "purchase") & F.col("customer_id").isNotNull())
            .groupBy("customer_id", _day("event_timestamp").alias("day"))
            .agg(F.min("event_timestamp").alias("first_at"), F.max("event_timestamp").alias("last_at")))


def filled_carts(events: DataFrame) -> DataFrame:
    """Last addition and number of additions of each customer's session."""
    added = (event_type_key() == "add_to_cart") & F.col("customer_id").isNotNull() & F.col("session_id").isNotNull()
    return (events.where(added).groupBy(*CART)
            .agg(F.max("event_timestamp").alias("last_added_at"), F.count(F.lit(1)).alias("items_added")))


def with_purchases(carts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Adds ``bought``: the customer purchased something from the last addition to exactly 24 hours later."""
    same = purchases.select("customer_id", "day", F.col("last_at").alias("_last"))
    following = purchases.select("customer_id", (F.col("day") - 1).alias("day"), F.col("first_at").alias("_next"))
    bought = (F.col("_last") >= F.col("last_added_at")) | (F.col("_next") <= F.col("last_added_at") + F.expr("INTERVAL 24 HOURS"))
    return (carts.select(*CART_COLUMNS, _day("last_added_at").alias("day"))
            .join(same, ["customer_id", "day"], "left").join(following, ["customer_id", "day"], "left")
            .select(*CART_COLUMNS, F.coalesce(bought, F.lit(False)).alias("bought")))


def _over(clock: int | None) -> Column:
    """Whether more than a day has passed since the last addition; ``clock`` is in microseconds."""
    return F.lit(False) if clock is None else F.col("last_added_at") < F.timestamp_micros(F.lit(clock - DAY_MICROS))


def stream_abandoned_carts(spark: SparkSession, landing_dir: str, store_root: str, checkpoint_dir: str) -> DataFrame:
    """Carts of known customers who bought nothing within a day of filling them.

    Time is the latest event so far.  Each batch adds to ``abandoned_carts`` the carts whose day
    has passed since the batch before, those that late events changed, and, with ``abandoned``
    false, those that a late purchase or addition cleared.  Returns the carts that stand.
    """
    store = Store(spark, store_root)
    carts, purchases = (BucketedState(store, name, ["customer_id"]) for name in (CARTS, PURCHASES))

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = new_first_copies(store, batch, batch_id)
        before = latest_snapshot_before(store, CLOCK, batch_id)
        earlier = before.first().micros if before is not None else None
        latest = fresh.agg(F.max(F.unix_micros("event_timestamp"))).first()[0]
        clock = max((at for at in (earlier, latest) if at is not None), default=None)

        added, bought = filled_carts(fresh), purchase_days(fresh)
        touched = carts.touched(added.select("customer_id").union(bought.select("customer_id")))
        changes = []
        if touched:
            old_days, old_carts = purchases.current(batch_id, touched), carts.current(batch_id, touched)
            if old_days is not None:
                bought = (old_days.unionByName(bought).groupBy("customer_id", "day")
                          .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")))
            purchases.write(bought, batch_id, touched)
            if old_carts is not None:
                added = (old_carts.select(*CART_COLUMNS).unionByName(added).groupBy(*CART)
                         .agg(F.max("last_added_at").alias("last_added_at"), F.sum("items_added").alias("items_added")))
            carts.write(with_purchases(added, purchases.current(batch_id + 1, touched).select("customer_id", "day", "first_at", "last_at")),
                        batch_id, touched)
            now = carts.current(batch_id + 1, touched).where(~F.col("bought") & _over(clock)).select(*CART_COLUMNS)
            if old_carts is None:
                changes.append(now.withColumn("abandoned", F.lit(True)))
            else:
                reported = old_carts.where(~F.col("bought") & _over(earlier)).select(*CART_COLUMNS)
                changes += [now.subtract(reported).withColumn("abandoned", F.lit(True)),
                            reported.join(now, CART, "left_anti").withColumn("abandoned", F.lit(False))]
        # for all other customers only time has passed
        waiting = carts.current(batch_id, sorted(set(range(carts.buckets)) - set(touched)))
        if waiting is not None:
            changes.append(waiting.where(~F.col("bought") & _over(clock) & ~_over(earlier)).select(*CART_COLUMNS)
                           .withColumn("abandoned", F.lit(True)))
        if changes:
            write_batch(functools.reduce(DataFrame.unionByName, changes), store, REPORTS, batch_id)
        write_batch(spark.createDataFrame([(clock,)], "micros long"), store, CLOCK, batch_id)

    run_until_caught_up(read_arrivals(spark, landing_dir, "web_events"), handle, checkpoint_dir, "stream_abandoned_carts")
    reports = read_batches_before(store, REPORTS, 1 << 62)
    if reports is None:
        return spark.createDataFrame([], "customer_id string, session_id string, last_added_at timestamp, items_added bigint")
    latest = F.max_by(F.struct("last_added_at", "items_added", "abandoned"), "batch_id").alias("_latest")
    return reports.groupBy(*CART).agg(latest).select(*CART, "_latest.*").where("abandoned").drop("abandoned")
