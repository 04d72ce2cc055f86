"""Sales jobs: enrichment, checks, key assignment, the upsert and the loads."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators import metrics
from starmart.operators import sales as ops
from starmart.functions.joins import broadcast_if_small
from starmart.operators.keys import assign_keys, current_max
from starmart.plans.lookups import customer_lookup
from starmart.plans.store import Change, Store
from starmart.schemas import FACT_SALES_COLUMNS, STORED_FACT_COLUMNS
from starmart.session import new_run_dir
from starmart.sources import Warehouse

# Staged order dates the warehouse holds, for loads over the whole history.
HISTORY_START = dt.date(2023, 7, 1)
HISTORY_END = dt.date(2025, 3, 31)
QUARTER_START = dt.date(2025, 1, 1)
QUARTER_END = dt.date(2025, 3, 31)
# The calendar a rollup day must fall in.
CALENDAR = (dt.date(2020, 1, 1), dt.date(2030, 12, 31))

FACT = "fact_sales"
ROLLUP = "agg_daily_sales"
# Every accepted staged sale of every load run, and the stored rows as they were before any
# run met them: what taking a run back needs.
VERSIONS = "sales_versions"
BEFORE_LOADS = "sales_before_loads"


# -- read-only jobs --------------------------------------------------------

def sales_enrich(spark: SparkSession, base_dir: str, start=QUARTER_START, end=QUARTER_END) -> DataFrame:
    w = Warehouse(spark, base_dir)
    return ops.sales_enrich(w.sales_raw, w.dim_customer, w.dim_product, w.dim_location, start, end)


def sales_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.sales_validation(Warehouse(spark, base_dir).sales_raw)


def staging_latest_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.staging_latest_rows(Warehouse(spark, base_dir).sales_raw)


def surrogate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Warehouse(spark, base_dir)
    return ops.surrogate_keys(w.sales_raw, w.fact_sales)


def sales_upsert(spark: SparkSession, base_dir: str, start=HISTORY_START, end=HISTORY_END) -> DataFrame:
    """The merged fact after upserting every enriched staged sale (no validation)."""
    w = Warehouse(spark, base_dir)
    enriched = ops.sales_enrich(w.sales_raw, w.dim_customer, w.dim_product, w.dim_location, start, end)
    return ops.merge_sales(w.fact_sales, ops.resolve_enriched(enriched)).drop("_status")


# -- stored fact -----------------------------------------------------------

def with_range(fact: DataFrame) -> DataFrame:
    return fact.select(*STORED_FACT_COLUMNS, ops.sales_range(F.col("date_key")).alias("partition_name"))


# The fact is stored in its six date ranges and, inside each range, by day: a load then
# rewrites only the days holding rows it inserts or changes, however old they are.
FACT_PARTITIONS = ["partition_name", "date_key"]


def store_fact_sales(store: Store, fact: DataFrame) -> None:
    """Write the fact in its date ranges, one folder per day inside each range; it counts once it is whole."""
    store.build(with_range(fact), FACT, FACT_PARTITIONS, ["transaction_id"])


def read_fact_sales(store: Store) -> DataFrame:
    return store.read(FACT).select(*STORED_FACT_COLUMNS, "partition_name")


def standing_sales(store: Store, given: DataFrame) -> DataFrame:
    """The store's sales fact, or ``given`` while it has none."""
    return read_fact_sales(store) if store.built(FACT) else given


def fact_changes(store: Store, run: str, days: DataFrame, touched: list[tuple[str, int]] = (), placed: bool = False) -> list[Change]:
    """What it takes to replace whole days of the fact by ``days``, and of the rollup where there is one.

    Those of the ``touched`` days (range and day) that ``days`` has no row of are emptied.
    ``placed`` rows come day by day, as the fact is stored, and need not be brought together again.
    """
    rows = store.stage(days, run, "fact")
    empty = set(touched) - {tuple(r) for r in rows.select(*FACT_PARTITIONS).distinct().collect()} if touched else set()
    changes = [Change("days", FACT, "fact", FACT_PARTITIONS, ["transaction_id"],
                      [f"partition_name={part}/date_key={day}" for part, day in sorted(empty)], placed=placed)]
    if store.built(ROLLUP):
        changes.append(_rollup_change(store, run, rows, sorted(day for _, day in empty)))
    return changes


def _rollup_change(store: Store, run: str, fact: DataFrame, cleared: list[int]) -> Change:
    store.stage(_rollup_by_day(fact), run, "rollup")
    return Change("days", ROLLUP, "rollup", ["date_key"], ["customer_key", "product_key"], [f"date_key={day}" for day in cleared],
                  placed=True)


def _rollup_by_day(fact: DataFrame) -> DataFrame:
    """The rollup of ``fact`` in the order of its days: the sales move once, for grouping and writing alike."""
    return metrics.daily_aggregates(fact.repartitionByRange("date_key", "customer_key", "product_key"))


def range_summary(fact: DataFrame) -> DataFrame:
    return (fact.groupBy("partition_name")
            .agg(F.count(F.lit(1)).alias("row_count"), F.min("date_key").alias("min_date_key"),
                 F.max("date_key").alias("max_date_key"),
                 F.sum("total_amount").cast("decimal(22,2)").alias("total_amount")))


def sales_partitioned_write(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Store the fact in its six date ranges and report what each range holds (read back)."""
    store = Store(spark, store_root or new_run_dir(spark, "sales_partitioned_write"))
    store_fact_sales(store, Warehouse(spark, base_dir).fact_sales)
    return range_summary(read_fact_sales(store))


def standing_dimensions(store: Store, w: Warehouse) -> list[DataFrame]:
    """Customers, products and locations: the store's own, or the given ones while it has none."""
    return [store.standing(name, w.table(name)) for name in ("dim_customer", "dim_product", "dim_location")]


# -- loads -----------------------------------------------------------------

@dataclass
class LoadOutcome:
    status: str
    rows_inserted: int = 0
    rows_updated: int = 0
    rows_unchanged: int = 0
    rows_rejected: int = 0
    touched_days: list[int] = field(default_factory=list)

    @property
    def rows_loaded(self) -> int:
        return self.rows_inserted + 2 * self.rows_updated


OUTCOME_SCHEMA = T.StructType([
    T.StructField("status", T.StringType()), T.StructField("rows_inserted", T.LongType()),
    T.StructField("rows_updated", T.LongType()), T.StructField("rows_unchanged", T.LongType()),
    T.StructField("rows_loaded", T.LongType()), T.StructField("rows_rejected", T.LongType()),
])


def outcome_frame(spark: SparkSession, o: LoadOutcome) -> DataFrame:
    row = (o.status, o.rows_inserted, o.rows_updated, o.rows_unchanged, o.rows_loaded, o.rows_rejected)
    return spark.createDataFrame([row], OUTCOME_SCHEMA)


def load_sales(store: Store, staging: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
               dim_location: DataFrame, start=None, end=None, quarantine: bool = False,
               run_id: str | None = None, process: str = "sales_load",
               log: bool | Callable[[DataFrame, DataFrame], DataFrame] = True,
               seed: DataFrame | None = None) -> LoadOutcome:
    """Load staged sales of [start, end] (of all order dates without them) into the stored fact.

    A store without a fact starts from ``seed``, once the batch has passed its checks.
    ``log`` may give etl_log rows of its own from the checked rows and the stored rows that they matched.

    All or nothing by default: if any enriched row fails the load checks,
    nothing is written.  With ``quarantine=True`` failing rows go to
    ``quarantine/sales_raw`` with their reason and the rest load.  Only the
    days holding inserted or changed rows are rewritten.  A rerun of
    the same input finds every transaction unchanged and writes nothing.
    """
    started = dt.datetime.now(dt.timezone.utc)
    run = store.new_run()
    enriched = ops.sales_enrich(staging, customer_lookup(store, dim_customer), dim_product, dim_location, start, end)
    # Intermediates are staged copies: fixed once, cheap to reread, and never recomputed from a
    # fact that the load is replacing.  All counts are taken before the fact is replaced.
    checked = store.stage(enriched.withColumn("reason", ops.load_reject_reason(enriched)), run, "checked")
    rejected = checked.filter(F.col("reason").isNotNull())
    n_rejected = rejected.count()
    if n_rejected and not quarantine:
        store.drop_run(run)
        return LoadOutcome("FAILED", rows_rejected=n_rejected)

    if seed is not None and not store.built(FACT):
        store_fact_sales(store, seed)
    fact = read_fact_sales(store)
    accepted = store.stage(ops.sale_versions(checked.filter(F.col("reason").isNull()), fact), run, "accepted")
    resolved = ops.resolved_versions(accepted)
    updates = broadcast_if_small(resolved.where("_stored").select("transaction_id", F.col("quantity").alias("_q"),
                                                                  F.col("total_amount").alias("_t")))
    differs = ~(F.col("quantity").eqNullSafe(F.col("_q")) & F.col("total_amount").eqNullSafe(F.col("_t")))
    # one probe of the stored transaction ids; the batch side is broadcast when small, so the
    # fact is scanned (keys, day, quantity, total only) without a shuffle
    matched = store.stage(fact.join(updates, "transaction_id", "inner")
                          .select("sales_key", "transaction_id", "date_key", "quantity", "total_amount", "_q", "_t", differs.alias("_changed")),
                          run, "matched")
    base = current_max(fact, "sales_key")
    unknown = resolved.where("not _stored")
    keys = assign_keys(unknown.select("date_key", "transaction_id"), "transaction_id", "_key", base)
    new = unknown.withColumns({"sales_key": F.lit(None).cast("bigint"), "shipping_method": F.lit(None).cast("string"),
                               "created_at": F.lit(started).cast("timestamp")})

    n_inserted = unknown.count()
    per_txn = matched.groupBy("transaction_id").agg(F.max(F.col("_changed").cast("int")).alias("_c"))
    counts = per_txn.agg(F.sum("_c").alias("u"), F.count(F.lit(1)).alias("m")).first()
    n_updated, n_matched = int(counts["u"] or 0), int(counts["m"] or 0)
    day_rows = (matched.where("_changed").select("date_key").unionByName(unknown.select("date_key")).distinct().collect())
    days = sorted(r[0] for r in day_rows)

    name, changes = run_id or run, []
    if days:
        keep = fact.filter(F.col("date_key").isin(days))
        corrections = matched.where("_changed").select("date_key", "transaction_id", F.struct("_q", "_t").alias("_new")).distinct()
        changes = fact_changes(store, run, corrected_days(keep, corrections, with_range(new), keys), placed=True)
    changes += version_changes(store, run, accepted, matched)
    if quarantine and n_rejected:
        store.stage(store.not_quarantined(rejected, "sales_raw", name).withColumn("run_id", F.lit(name)), run, "rejected")
        changes.append(Change("rows", "quarantine/sales_raw", "rejected"))
    if callable(log):
        store.stage(log(checked, matched), run, "log")
        changes.append(Change("rows", "etl_log", "log"))
    elif log:
        store.stage(store.log_row(name, process, started, n_inserted + n_matched + n_rejected, n_inserted, n_updated,
                                  n_rejected, "SUCCESS", n_matched - n_updated, days), run, "log")
        changes.append(Change("rows", "etl_log", "log"))
    store.commit(run, changes, name)
    store.drop_run(run)
    return LoadOutcome("SUCCESS", n_inserted, n_updated, n_matched - n_updated, n_rejected, days)


def corrected_days(rows: DataFrame, corrections: DataFrame, new: DataFrame | None = None, keys: DataFrame | None = None) -> DataFrame:
    """Fact rows day by day, with quantity and total replaced where ``corrections`` has a ``_new`` pair for day and transaction.

    ``new`` rows join them, each with the ``_key`` that ``keys`` has for its day and transaction.
    Corrections and keys travel with the rows, so that one shuffle both applies them and puts the days together.
    """
    by = [*FACT_PARTITIONS, "transaction_id"]
    notes, all_rows, replaced = corrections, rows, {"quantity": F.col("_told._q"), "total_amount": F.col("_told._t")}
    told = {"_told": "_new"}
    if new is not None:
        notes = notes.unionByName(keys, allowMissingColumns=True)
        all_rows = rows.unionByName(new.withColumn("_fresh", F.lit(True)), allowMissingColumns=True)
        told["_told_key"] = "_key"
    notes = notes.withColumns({"partition_name": ops.sales_range(F.col("date_key")), "_note": F.lit(True)})
    both = (all_rows.unionByName(notes, allowMissingColumns=True).repartitionByRange(*by)
            .withColumns({name: F.first(note, ignorenulls=True).over(Window.partitionBy(*by)) for name, note in told.items()})
            .where("_note is null"))
    if new is not None:
        both = both.withColumn("sales_key", F.when(F.col("_fresh"), F.col("_told_key")).otherwise(F.col("sales_key")))
    return both.select(*[F.when(F.col("_told").isNotNull(), replaced[c]).otherwise(F.col(c)).alias(c)
                         if c in replaced else F.col(c) for c in rows.columns])


def version_changes(store: Store, run: str, accepted: DataFrame, matched: DataFrame) -> list[Change]:
    """Keep the accepted sales that no earlier run brought, and the stored rows that they met as they were before.

    ``accepted`` is staged under that name and holds a sale once per load, ``matched`` the stored rows of all its transactions.
    """
    versions = "accepted"
    before = matched.select("sales_key", "transaction_id", "quantity", "total_amount")
    if store.exists(VERSIONS):
        earlier = store.read(VERSIONS).select("transaction_id", "load_seq")
        versions = "versions"
        store.stage(accepted.join(earlier, ["transaction_id", "load_seq"], "left_anti"), run, versions)
        before = before.join(earlier, "transaction_id", "left_anti")
    store.stage(before, run, "before")
    return [Change("rows", VERSIONS, versions, columns=ops.ENRICHED_COLUMNS), Change("rows", BEFORE_LOADS, "before")]


def sales_load(spark: SparkSession, base_dir: str, start=QUARTER_START, end=QUARTER_END,
               store_root: str | None = None) -> DataFrame:
    """All-or-nothing load of a date range; one outcome row."""
    store, w = Store(spark, store_root or new_run_dir(spark, "sales_load")), Warehouse(spark, base_dir)
    outcome = load_sales(store, w.sales_raw, *standing_dimensions(store, w), start, end, seed=w.fact_sales)
    return outcome_frame(spark, outcome)


def sales_load_quarantine(spark: SparkSession, base_dir: str, start=QUARTER_START, end=QUARTER_END,
                          store_root: str | None = None) -> DataFrame:
    """Load with failing rows set aside; returns the resulting fact table."""
    store, w = Store(spark, store_root or new_run_dir(spark, "sales_load_quarantine")), Warehouse(spark, base_dir)
    load_sales(store, w.sales_raw, *standing_dimensions(store, w), start, end,
               quarantine=True, process="sales_load_quarantine", seed=w.fact_sales)
    return read_fact_sales(store).select(*FACT_SALES_COLUMNS)


# -- daily rollup ----------------------------------------------------------

def build_rollup(store: Store, fact: DataFrame) -> None:
    """Write the whole rollup, one partition per day."""
    store.build(_rollup_by_day(fact), ROLLUP, ["date_key"], ["customer_key", "product_key"], placed=True)


def open_books(store: Store, fact: DataFrame) -> None:
    """Start the stored fact from ``fact``, and its rollup, where the store has none yet."""
    if not store.built(FACT):
        store_fact_sales(store, fact)
    if not store.built(ROLLUP):
        build_rollup(store, read_fact_sales(store))


def refresh_rollup_days(store: Store, fact: DataFrame, days: list[int]) -> int:
    """Rebuild the rollup for ``days`` from ``fact``; a day without sales is cleared.

    Returns the number of rollup rows now held by those days.
    """
    if not days:
        return 0
    run = store.new_run()
    change = _rollup_change(store, run, fact.filter(F.col("date_key").isin(days)), [])
    held = store.spark.read.parquet(store.path(f"_staging/{run}/rollup")).groupBy("date_key").count().collect()
    change.cleared = [f"date_key={day}" for day in sorted(set(days) - {r["date_key"] for r in held})]
    store.commit(run, [change])
    store.drop_run(run)
    return sum(r["count"] for r in held)


def read_rollup(store: Store) -> DataFrame:
    return store.read(ROLLUP).select(*metrics.ROLLUP_COLUMNS)


def daily_aggregates(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Build the whole daily rollup into ``agg_daily_sales`` (one partition per day) and return it."""
    store = Store(spark, store_root or new_run_dir(spark, "daily_aggregates"))
    build_rollup(store, standing_sales(store, Warehouse(spark, base_dir).fact_sales))
    return read_rollup(store)


def daily_aggregates_refresh(spark: SparkSession, base_dir: str, day=dt.date(2025, 1, 15),
                             store_root: str | None = None) -> DataFrame:
    """Replace one day of the rollup from the fact; returns that day's rows after the refresh."""
    from starmart.functions.dates import as_date, day_key
    store = Store(spark, store_root or new_run_dir(spark, "daily_aggregates_refresh"))
    fact = standing_sales(store, Warehouse(spark, base_dir).fact_sales)
    if not store.built(ROLLUP):
        build_rollup(store, fact)
    d = as_date(day)
    if not (CALENDAR[0] <= d <= CALENDAR[1]):
        return read_rollup(store).limit(0)
    key = day_key(d)
    started = dt.datetime.now(dt.timezone.utc)
    aggregates_created = refresh_rollup_days(store, fact, [key])
    store.log_run(store.new_run(), "daily_aggregates_refresh", started, aggregates_created, aggregates_created, 0, 0, "SUCCESS")
    return read_rollup(store).filter(F.col("date_key") == key)


# Reference SQL (DuckDB dialect) over the input tables, used to check the jobs.
# Natural keys compare like the warehouse collation: lower-cased, accents
# stripped, trailing spaces removed.

SALES_ENRICH_SQL = """
SELECT s.transaction_id,
       CAST(year(s.order_date) * 10000 + month(s.order_date) * 100 + day(s.order_date) AS INT) AS date_key,
       c.customer_key, p.product_key, l.location_key, s.quantity, s.unit_price, s.discount_amount,
       s.tax_amount, s.total_amount, CAST(p.unit_cost * s.quantity AS DECIMAL(12,2)) AS cost_amount,
       CAST(s.total_amount - CAST(p.unit_cost * s.quantity AS DECIMAL(12,2)) AS DECIMAL(12,2)) AS profit_amount,
       s.order_number, s.payment_method, s.load_seq
FROM sales_raw s
JOIN dim_customer c ON c.is_current
     AND lower(strip_accents(rtrim(c.customer_id))) = lower(strip_accents(rtrim(s.customer_id)))
JOIN dim_product p ON lower(strip_accents(rtrim(p.product_id))) = lower(strip_accents(rtrim(s.product_id)))
JOIN dim_location l ON lower(strip_accents(rtrim(l.location_id))) = lower(strip_accents(rtrim(s.location_id)))
WHERE s.order_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
"""

SALES_VALIDATION_SQL = """
SELECT transaction_id, load_seq, quantity, unit_price,
       CASE WHEN quantity <= 0 THEN 'quantity' ELSE 'price' END AS reason
FROM sales_raw WHERE quantity <= 0 OR unit_price < 0
"""

STAGING_LATEST_ROWS_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY load_seq) AS first_rn,
            row_number() OVER (PARTITION BY transaction_id ORDER BY load_seq DESC) AS last_rn
  FROM sales_raw),
g AS (
  SELECT transaction_id, min(load_seq) AS first_load_seq, max(load_seq) AS last_load_seq,
         count(DISTINCT load_seq) AS versions, count(*) AS copies
  FROM sales_raw GROUP BY transaction_id)
SELECT f.transaction_id, f.order_date, f.customer_id, f.product_id, f.location_id, l.quantity,
       f.unit_price, f.discount_amount, f.tax_amount, l.total_amount, f.order_number, f.payment_method,
       g.first_load_seq, g.last_load_seq, g.versions, g.copies
FROM r f JOIN r l ON l.transaction_id = f.transaction_id AND l.last_rn = 1
JOIN g ON g.transaction_id = f.transaction_id
WHERE f.first_rn = 1
"""

SALES_PARTITIONED_WRITE_SQL = """
SELECT CASE WHEN date_key < 20240101 THEN 'p2023' WHEN date_key < 20240401 THEN 'p2024_q1'
            WHEN date_key < 20240701 THEN 'p2024_q2' WHEN date_key < 20241001 THEN 'p2024_q3'
            WHEN date_key < 20250101 THEN 'p2024_q4' ELSE 'p_future' END AS partition_name,
       count(*) AS row_count, min(date_key) AS min_date_key, max(date_key) AS max_date_key,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_amount
FROM fact_sales GROUP BY 1
"""

DAILY_AGGREGATES_REFRESH_SQL = """
SELECT date_key, customer_key, product_key, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue,
       CAST(sum(cost_amount) AS DECIMAL(22,2)) AS total_cost,
       CAST(sum(profit_amount) AS DECIMAL(22,2)) AS total_profit,
       CAST(count(DISTINCT order_number) AS BIGINT) AS order_count,
       CAST(CAST(sign(sum(total_amount)) * ((abs(CAST(sum(total_amount) * 100 AS HUGEINT)) * 20000
            + count(total_amount)) // (2 * count(total_amount))) AS DECIMAL(38,0)) * 0.000001
            AS DECIMAL(16,6)) AS avg_order_value
FROM fact_sales WHERE date_key = 20250115 GROUP BY date_key, customer_key, product_key
"""

SALES_LOAD_SQL = f"""
WITH e AS ({SALES_ENRICH_SQL}),
bad AS (
  SELECT count(*) AS n FROM e
  WHERE quantity <= 0 OR unit_price < 0 OR quantity IS NULL OR unit_price IS NULL OR total_amount IS NULL
     OR length(order_number) > 100 OR length(payment_method) > 50),
r AS (
  SELECT transaction_id, arg_max(quantity, load_seq) AS q, arg_max(total_amount, load_seq) AS t
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY load_seq DESC) AS rn FROM e)
  WHERE rn = 1 GROUP BY transaction_id),
m AS (
  SELECT r.transaction_id, bool_or(f.transaction_id IS NOT NULL) AS stored,
         bool_or(f.quantity IS DISTINCT FROM r.q OR f.total_amount IS DISTINCT FROM r.t) AS changed
  FROM r LEFT JOIN fact_sales f ON f.transaction_id = r.transaction_id GROUP BY r.transaction_id),
c AS (
  SELECT count(*) FILTER (WHERE NOT stored) AS ins, count(*) FILTER (WHERE stored AND changed) AS upd,
         count(*) FILTER (WHERE stored AND NOT changed) AS unch FROM m)
SELECT CASE WHEN bad.n > 0 THEN 'FAILED' ELSE 'SUCCESS' END AS status,
       CAST(CASE WHEN bad.n > 0 THEN 0 ELSE c.ins END AS BIGINT) AS rows_inserted,
       CAST(CASE WHEN bad.n > 0 THEN 0 ELSE c.upd END AS BIGINT) AS rows_updated,
       CAST(CASE WHEN bad.n > 0 THEN 0 ELSE c.unch END AS BIGINT) AS rows_unchanged,
       CAST(CASE WHEN bad.n > 0 THEN 0 ELSE c.ins + 2 * c.upd END AS BIGINT) AS rows_loaded,
       CAST(bad.n AS BIGINT) AS rows_rejected
FROM bad, c
"""


def sales_load_rejections(spark: SparkSession, base_dir: str, start=QUARTER_START, end=QUARTER_END) -> DataFrame:
    """Staged sales of the range that a load would quarantine, per reason: rows, transactions, amount."""
    w = Warehouse(spark, base_dir)
    return ops.rejections_by_reason(
        ops.sales_enrich(w.sales_raw, w.dim_customer, w.dim_product, w.dim_location, start, end))


SALES_LOAD_REJECTIONS_SQL = f"""
WITH e AS ({SALES_ENRICH_SQL}),
r AS (
  SELECT *, CASE WHEN quantity <= 0 THEN 'quantity' WHEN unit_price < 0 THEN 'price'
                 WHEN quantity IS NULL OR unit_price IS NULL OR total_amount IS NULL THEN 'null'
                 WHEN length(order_number) > 100 OR length(payment_method) > 50 THEN 'too_long' END AS reason
  FROM e)
SELECT reason, count(*) AS rows, count(DISTINCT transaction_id) AS transactions,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_amount
FROM r WHERE reason IS NOT NULL GROUP BY reason
"""
