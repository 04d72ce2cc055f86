"""Staged sales: enrichment, checks, resolution of resends, and the fact merge."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import as_date, key_from_date
from starmart.functions.joins import collated_mapping
from starmart.operators.keys import assign_keys, current_max
from starmart.schemas import FACT_SALES_COLUMNS

ENRICHED_COLUMNS = [
    "transaction_id", "date_key", "customer_key", "product_key", "location_key", "quantity",
    "unit_price", "discount_amount", "tax_amount", "total_amount", "cost_amount", "profit_amount",
    "order_number", "payment_method", "load_seq",
]

# Stored fact ranges by date_key, upper bounds exclusive; the last is open.
SALES_RANGES = [
    ("p2023", 20240101),
    ("p2024_q1", 20240401),
    ("p2024_q2", 20240701),
    ("p2024_q3", 20241001),
    ("p2024_q4", 20250101),
]
SALES_OPEN_RANGE = "p_future"


def sales_range(date_key: Column) -> Column:
    """Name of the stored range a date_key falls in."""
    expr = None
    for name, upper in SALES_RANGES:
        expr = F.when(date_key < upper, name) if expr is None else expr.when(date_key < upper, name)
    return expr.otherwise(SALES_OPEN_RANGE)


def sales_enrich(staging: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
                 dim_location: DataFrame, start: dt.date | str | None = None,
                 end: dt.date | str | None = None) -> DataFrame:
    """Staged sales of [start, end], or from all order dates, resolved to surrogate keys, with cost and profit.

    Natural keys match under the warehouse collation; rows without a current
    customer, a product or a location are dropped.  Cost is the product's
    present unit cost times quantity.
    """
    staged = staging
    if start is not None:
        staged = staged.filter(F.col("order_date") >= F.lit(as_date(start)))
    if end is not None:
        staged = staged.filter(F.col("order_date") <= F.lit(as_date(end)))
    customers = dim_customer.filter(F.col("is_current")).select("customer_id", "customer_key")
    products = dim_product.select("product_id", "product_key", F.col("unit_cost").alias("_unit_cost"))
    locations = dim_location.select("location_id", "location_key")
    joined = (staged
              .join(collated_mapping(staged, "customer_id", customers, "customer_id", ["customer_key"]),
                    "customer_id", "inner")
              .join(collated_mapping(staged, "product_id", products, "product_id", ["product_key", "_unit_cost"]),
                    "product_id", "inner")
              .join(collated_mapping(staged, "location_id", locations, "location_id", ["location_key"]),
                    "location_id", "inner"))
    cost = (F.col("_unit_cost") * F.col("quantity")).try_cast("decimal(12,2)")
    profit = (F.col("total_amount") - cost).try_cast("decimal(12,2)")
    return joined.select(
        "transaction_id", key_from_date("order_date").alias("date_key"), "customer_key", "product_key",
        "location_key", "quantity", "unit_price", "discount_amount", "tax_amount", "total_amount",
        cost.alias("cost_amount"), profit.alias("profit_amount"), "order_number", "payment_method",
        "load_seq")


def insert_check_reason(quantity: Column, unit_price: Column) -> Column:
    """The fact's insert check: non-positive quantity first, then negative price."""
    return F.when(quantity <= 0, "quantity").when(unit_price < 0, "price")


def sales_validation(staging: DataFrame) -> DataFrame:
    """Staged rows the insert check rejects, with the first failing reason."""
    reason = insert_check_reason(F.col("quantity"), F.col("unit_price"))
    return (staging.select("transaction_id", "load_seq", "quantity", "unit_price", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def load_reject_reason(df: DataFrame) -> Column:
    """First failing rule of a load: quantity, price, null, too_long (NULL when the row passes)."""
    return (insert_check_reason(F.col("quantity"), F.col("unit_price"))
            .when(F.col("quantity").isNull() | F.col("unit_price").isNull() | F.col("total_amount").isNull(),
                  "null")
            .when((F.length("order_number") > 100) | (F.length("payment_method") > 50), "too_long"))


def staging_latest_rows(staging: DataFrame) -> DataFrame:
    """One row per transaction: first batch supplies columns, last batch quantity and total.

    Copies of one (transaction, batch) are identical, so a first grouping on
    that pair shrinks repeats map-side before the per-transaction step.
    """
    cols = ["order_date", "customer_id", "product_id", "location_id", "quantity", "unit_price",
            "discount_amount", "tax_amount", "total_amount", "order_number", "payment_method"]
    per_batch = (staging.groupBy("transaction_id", "load_seq")
                 .agg(F.first(F.struct(*cols)).alias("_row"), F.count(F.lit(1)).alias("_copies")))
    per_txn = (per_batch.groupBy("transaction_id")
               .agg(F.min_by("_row", "load_seq").alias("_first"),
                    F.max_by(F.struct(F.col("_row.quantity").alias("quantity"),
                                      F.col("_row.total_amount").alias("total_amount")), "load_seq").alias("_last"),
                    F.min("load_seq").alias("first_load_seq"), F.max("load_seq").alias("last_load_seq"),
                    F.count(F.lit(1)).alias("versions"), F.sum("_copies").alias("copies")))
    first = [F.col(f"_first.{c}").alias(c) for c in cols]
    for i, c in enumerate(cols):
        if c in ("quantity", "total_amount"):
            first[i] = F.col(f"_last.{c}").alias(c)
    return per_txn.select("transaction_id", *first, "first_load_seq", "last_load_seq",
                          "versions", F.col("copies").cast("bigint").alias("copies"))


def resolve_enriched(enriched: DataFrame) -> DataFrame:
    """One row per transaction of enriched sales: first row's columns, last row's quantity and total."""
    cols = [c for c in ENRICHED_COLUMNS if c not in ("transaction_id", "load_seq")]
    grouped = (enriched.groupBy("transaction_id")
               .agg(F.min_by(F.struct(*cols), "load_seq").alias("_first"),
                    F.max_by(F.struct("quantity", "total_amount"), "load_seq").alias("_last")))
    out = []
    for c in cols:
        src = "_last" if c in ("quantity", "total_amount") else "_first"
        out.append(F.col(f"{src}.{c}").alias(c))
    return grouped.select("transaction_id", *out)


def sale_versions(enriched: DataFrame, fact_sales: DataFrame) -> DataFrame:
    """Enriched sales once per transaction and load, marked for ``resolved_versions``.

    ``_nth`` numbers a transaction's loads, ``_quantity`` and ``_total`` are what the last one says,
    ``_stored`` tells whether the fact holds the transaction.  All of it takes one shuffle of the sales.
    """
    loads = Window.partitionBy("transaction_id").orderBy("load_seq")
    all_loads = loads.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    stored = fact_sales.select("transaction_id").distinct().withColumn("_held", F.lit(True))
    once = enriched.select(*ENRICHED_COLUMNS).repartition("transaction_id").dropDuplicates(["transaction_id", "load_seq"])
    return (once.select("*", F.row_number().over(loads).alias("_nth"), F.last("quantity").over(all_loads).alias("_quantity"),
                        F.last("total_amount").over(all_loads).alias("_total"))
            .join(stored, "transaction_id", "left").withColumn("_stored", F.col("_held").isNotNull()).drop("_held"))


def resolved_versions(versions: DataFrame) -> DataFrame:
    """What ``resolve_enriched`` gives, read from marked ``versions``, with ``_stored``."""
    last = {"quantity": "_quantity", "total_amount": "_total"}
    return versions.where("_nth = 1").select(*[F.col(last.get(c, c)).alias(c) for c in ENRICHED_COLUMNS if c != "load_seq"], "_stored")


def new_transactions(staging: DataFrame, fact_sales: DataFrame) -> DataFrame:
    """Distinct staged transaction ids that no stored row holds."""
    return (staging.select("transaction_id").distinct()
            .join(fact_sales.select("transaction_id"), "transaction_id", "left_anti"))


def surrogate_keys(staging: DataFrame, fact_sales: DataFrame) -> DataFrame:
    """A new sales_key above the stored maximum for every new staged transaction."""
    base = current_max(fact_sales, "sales_key")
    return assign_keys(new_transactions(staging, fact_sales), "transaction_id", "sales_key", base) \
        .select("transaction_id", "sales_key")


def merge_sales(fact_sales: DataFrame, resolved: DataFrame, base_key: int | None = None) -> DataFrame:
    """Upsert resolved transactions into the fact.

    Stored rows of a known transaction take its quantity and total and keep
    everything else; unknown transactions become new rows with keys above
    ``base_key`` (the stored maximum by default).  Returns every row of the
    merged table plus ``_status``: stored, updated, unchanged or inserted.
    """
    if base_key is None:
        base_key = current_max(fact_sales, "sales_key")
    stored = fact_sales.select(*FACT_SALES_COLUMNS)
    updates = resolved.select("transaction_id", F.col("quantity").alias("_q"),
                              F.col("total_amount").alias("_t"), F.lit(True).alias("_hit"))
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    differs = ~(F.col("quantity").eqNullSafe(F.col("_q")) & F.col("total_amount").eqNullSafe(F.col("_t")))
    status = F.when(~hit, "stored").when(differs, "updated").otherwise("unchanged")
    replaced = {"quantity": "_q", "total_amount": "_t"}
    cols = [F.when(hit, F.col(replaced[c])).otherwise(F.col(c)).alias(c) if c in replaced else F.col(c)
            for c in FACT_SALES_COLUMNS]
    updated_rows = stored.join(updates, "transaction_id", "left").select(*cols, status.alias("_status"))
    fresh = resolved.join(stored.select("transaction_id"), "transaction_id", "left_anti")
    inserted = (assign_keys(fresh, "transaction_id", "sales_key", base_key)
                .select(*FACT_SALES_COLUMNS, F.lit("inserted").alias("_status")))
    return updated_rows.unionByName(inserted)


def rejections_by_reason(enriched: DataFrame) -> DataFrame:
    """Enriched staged rows a load would set aside, counted per first failing reason."""
    return (enriched.withColumn("reason", load_reject_reason(enriched)).where(F.col("reason").isNotNull())
            .groupBy("reason")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("transaction_id").alias("transactions"),
                 F.sum("total_amount").cast("decimal(22,2)").alias("total_amount")))
