"""Click-stream streams: the web events load, hourly type counts, sessions and top products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators import web as web_ops
from starmart.plans import web as web_plans
from starmart.plans.store import Store
from starmart.streaming.runner import (BucketedState, latest_snapshot_before, read_arrivals,
                                       read_batches_before, run_until_caught_up, write_batch)

SEEN = "state/seen_event_ids"
LATE_AFTER = "24 hours"
SESSION_GAP_MINUTES = 30
WINDOW_HOURS = 24
TOP_N = 3
PRODUCT_PATH = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?/p/([^?]+)"


def new_first_copies(store: Store, batch: DataFrame, batch_id: int) -> DataFrame:
    """Earliest copy of each event id that no earlier batch has seen; records them as seen.

    The stream arrives in received_at order, so the first batch holding an
    event id holds its earliest copy.  Ids are recorded per batch, and a
    replayed batch compares only against batches before it.
    """
    first = web_ops.first_copies(batch)
    seen = read_batches_before(store, SEEN, batch_id)
    if seen is not None:
        first = first.join(seen.select("event_id"), "event_id", "left_anti")
    write_batch(first, store, SEEN, batch_id)
    return store.read(f"{SEEN}/batch_id={batch_id}")


# -- fact load ---------------------------------------------------------------

def stream_web_events(spark: SparkSession, landing_dir: str, dim_customer: DataFrame, store_root: str,
                      checkpoint_dir: str) -> DataFrame:
    """Load arriving click events into ``fact_web_events``; returns the stored events."""
    store = Store(spark, store_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        web_plans.load_web_events(store, batch, store.standing("dim_customer", dim_customer), run_id=f"batch-{batch_id}")

    run_until_caught_up(read_arrivals(spark, landing_dir, "web_events"), handle, checkpoint_dir, "stream_web_events")
    return web_plans.read_web_fact(store)


# -- hourly counts per event type --------------------------------------------

COUNTS = "state/event_type_counts"


def stream_event_type_counts(spark: SparkSession, landing_dir: str, store_root: str,
                             checkpoint_dir: str) -> DataFrame:
    """Distinct events per UTC hour and event type; events received over a day late go to ``late_events``."""
    store = Store(spark, store_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = new_first_copies(store, batch, batch_id)
        late = F.col("received_at") > F.col("event_timestamp") + F.expr(f"INTERVAL {LATE_AFTER}")
        write_batch(fresh.where(late), store, "late_events", batch_id)
        hourly = (fresh.where(~late)
                  .groupBy(F.window("event_timestamp", "1 hour").alias("w"), web_ops.event_type_key().alias("event_type"))
                  .agg(F.count(F.lit(1)).alias("events"))
                  .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          "event_type", "events"))
        previous = latest_snapshot_before(store, COUNTS, batch_id)
        merged = hourly if previous is None else previous.unionByName(hourly)
        merged = (merged.groupBy("window_start", "window_end", "event_type")
                  .agg(F.sum("events").cast("bigint").alias("events")))
        write_batch(merged, store, COUNTS, batch_id)

    run_until_caught_up(read_arrivals(spark, landing_dir, "web_events"), handle, checkpoint_dir,
                        "stream_event_type_counts")
    counts = latest_snapshot_before(store, COUNTS, 1 << 62)
    if counts is None:
        return spark.createDataFrame([], "window_start timestamp, window_end timestamp, event_type string, events bigint")
    return counts


# -- sessions ------------------------------------------------------------------

SESSIONS = "state/sessions"


def sessionize(intervals: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Merge (customer_id, start, end, events) intervals closer than the gap into sessions."""
    order = Window.partitionBy("customer_id").orderBy("start", "end")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    prev_end = F.max("end").over(before)
    opens = (prev_end.isNull() | (F.col("start") >= prev_end + F.expr(f"INTERVAL {gap_minutes} MINUTES"))).cast("int")
    flagged = intervals.withColumn("_open", opens)
    numbered = flagged.withColumn("_sid", F.sum("_open").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy("customer_id", "_sid")
            .agg(F.min("start").alias("session_start"), F.max("end").alias("session_end"),
                 F.sum("events").cast("bigint").alias("events"))
            .drop("_sid"))


def stream_session_windows(spark: SparkSession, landing_dir: str, store_root: str, checkpoint_dir: str) -> DataFrame:
    """Activity sessions per known customer, re-merged when late events bridge a gap.

    Sessions live in customer hash buckets; a batch re-sessionizes only the
    customers it brings events for and rewrites only their buckets.
    """
    store = Store(spark, store_root)
    state = BucketedState(store, SESSIONS, ["customer_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = (new_first_copies(store, batch, batch_id).where(F.col("customer_id").isNotNull())
                 .select("customer_id", F.col("event_timestamp").alias("start"),
                         F.col("event_timestamp").alias("end"), F.lit(1).cast("bigint").alias("events")))
        touched_buckets = state.touched(fresh.select("customer_id"))
        if not touched_buckets:
            return
        previous = state.current(batch_id, touched_buckets)
        if previous is None:
            merged = sessionize(fresh)
        else:
            # only sessions within one gap of the new events can merge with them
            gap = F.expr(f"INTERVAL {SESSION_GAP_MINUTES} MINUTES")
            reach = fresh.groupBy("customer_id").agg((F.min("start") - gap).alias("_lo"),
                                                     (F.max("end") + gap).alias("_hi"))
            near = ((F.col("session_end") >= F.col("_lo")) & (F.col("session_start") <= F.col("_hi")))
            tagged = previous.join(reach, "customer_id", "left").withColumn("_near", F.coalesce(near, F.lit(False)))
            old = tagged.where("_near").select("customer_id", F.col("session_start").alias("start"),
                                               F.col("session_end").alias("end"), "events")
            redo = sessionize(old.unionByName(fresh))
            merged = tagged.where(~F.col("_near")).select(*previous.columns).unionByName(redo)
        state.write(merged.select("customer_id", "session_start", "session_end", "events"), batch_id, touched_buckets)

    run_until_caught_up(read_arrivals(spark, landing_dir, "web_events"), handle, checkpoint_dir,
                        "stream_session_windows")
    return state.final("customer_id string, session_start timestamp, session_end timestamp, events bigint")


# -- sliding top products ------------------------------------------------------

VIEWS = "state/hourly_product_views"


def product_views(events: DataFrame) -> DataFrame:
    """(product_id, event_timestamp) of page views of a product page."""
    pid = F.regexp_extract(F.col("page_url"), PRODUCT_PATH, 1)
    return (events.where((web_ops.event_type_key() == "page_view") & F.col("page_url").rlike(PRODUCT_PATH))
            .select(pid.alias("product_id"), "event_timestamp"))


def window_counts(hourly: DataFrame) -> DataFrame:
    """Views per window and product: each hour counts in every window that covers it."""
    starts = F.transform(F.sequence(F.lit(0), F.lit(WINDOW_HOURS - 1)),
                         lambda k: F.col("hour") - F.make_interval(hours=k))
    return (hourly.select(F.explode(starts).alias("window_start"), "product_id", "views")
            .groupBy("window_start", "product_id").agg(F.sum("views").cast("bigint").alias("views")))


def top_per_window(counts: DataFrame, n: int = TOP_N) -> DataFrame:
    ranked = Window.partitionBy("window_start").orderBy(F.col("views").desc(), F.col("product_id"))
    return (counts.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= n)
            .select("window_start", F.col("rank").cast("int"), "product_id", "views"))


def stream_top_products_sliding(spark: SparkSession, landing_dir: str, store_root: str,
                                checkpoint_dir: str) -> DataFrame:
    """Top products by views in 24-hour windows starting every hour.

    View counts per (hour, product) live in hour hash buckets; a batch adds its
    views to the hours it touches and rewrites only those buckets.  Windows are
    summed up from the hours when they are read, so a view is kept once and not
    once for each of the windows that hold it.
    """
    store = Store(spark, store_root)
    state = BucketedState(store, VIEWS, ["hour"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        views = product_views(new_first_copies(store, batch, batch_id))
        counted = store.stage(views.groupBy(F.date_trunc("hour", "event_timestamp").alias("hour"), "product_id")
                              .agg(F.count(F.lit(1)).alias("views")), f"batch-{batch_id}", "views")
        touched_buckets = state.touched(counted.select("hour"))
        if not touched_buckets:
            store.drop_run(f"batch-{batch_id}")
            return
        previous = state.current(batch_id, touched_buckets)
        merged = counted if previous is None else previous.unionByName(counted)
        merged = merged.groupBy("hour", "product_id").agg(F.sum("views").cast("bigint").alias("views"))
        state.write(merged, batch_id, touched_buckets)
        store.drop_run(f"batch-{batch_id}")

    run_until_caught_up(read_arrivals(spark, landing_dir, "web_events"), handle, checkpoint_dir,
                        "stream_top_products_sliding")
    return top_per_window(window_counts(state.final("hour timestamp, product_id string, views bigint")))
