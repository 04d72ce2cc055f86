"""Inventory counts: recount resolution, derived measures and stock status."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import day_key
from starmart.functions.joins import broadcast_if_small
from starmart.functions.rules import stock_status

COUNT_KEY = ["snapshot_date_key", "product_key", "location_key"]
COUNT_COLUMNS = ["inventory_key", "quantity_on_hand", "quantity_reserved", "reorder_point",
                 "reorder_quantity", "unit_cost", "last_count_date", "created_at"]


def available(on_hand="quantity_on_hand", reserved="quantity_reserved"):
    return (F.col(on_hand) - F.col(reserved)).cast("int")


def stock_value(on_hand="quantity_on_hand", unit_cost="unit_cost"):
    return (F.col(on_hand) * F.col(unit_cost)).cast("decimal(15,2)")


def inventory_measures(snapshots: DataFrame) -> DataFrame:
    """Available quantity and stock value of every count row, NULLs propagating."""
    return snapshots.select("inventory_key", available().alias("quantity_available"),
                            stock_value().alias("inventory_value"))


def latest_counts(snapshots: DataFrame) -> DataFrame:
    """One row per day, product and location: the latest count (ties: larger key).

    A grouped ``max_by`` on (created_at, inventory_key) keeps partial
    aggregation map-side instead of sorting every row as a window would.
    """
    order = F.struct("created_at", "inventory_key")
    latest = F.max_by(F.struct(*COUNT_COLUMNS), order).alias("_c")
    return (snapshots.groupBy(*COUNT_KEY)
            .agg(latest, F.count(F.lit(1)).alias("counts"))
            .select(*COUNT_KEY, "_c.*", "counts"))


def with_measures(counts: DataFrame) -> DataFrame:
    return counts.withColumns({"quantity_available": available(), "inventory_value": stock_value()})


def inventory_load_rows(snapshots: DataFrame, dim_product: DataFrame, dim_location: DataFrame):
    """Split resolved counts into loadable rows and rows with unknown references.

    Returns (loaded, quarantined); ``loaded`` has the fact_inventory columns.
    """
    resolved = with_measures(latest_counts(snapshots))
    products = dim_product.select("product_key").distinct()
    locations = broadcast_if_small(dim_location.select("location_key").distinct())
    known = (resolved.join(products, "product_key", "left_semi")
             .join(locations, "location_key", "left_semi"))
    unknown_product = resolved.join(products, "product_key", "left_anti").withColumn("reason", F.lit("unknown_product"))
    unknown_location = (resolved.join(products, "product_key", "left_semi")
                        .join(locations, "location_key", "left_anti")
                        .withColumn("reason", F.lit("unknown_location")))
    loaded = known.select(*COUNT_KEY, "inventory_key", "quantity_on_hand", "quantity_reserved",
                          "quantity_available", "reorder_point", "reorder_quantity", "unit_cost",
                          "inventory_value", "last_count_date", "created_at")
    return loaded, unknown_product.unionByName(unknown_location)


def todays_stock(snapshots: DataFrame, dim_product: DataFrame, dim_location: DataFrame,
                 as_of: dt.date | str) -> DataFrame:
    """Resolved counts of ``as_of`` joined to product and location, with status."""
    today = snapshots.filter(F.col("snapshot_date_key") == day_key(as_of))
    counts = with_measures(latest_counts(today))
    products = dim_product.select("product_key", "product_id", F.col("name").alias("product_name"), "category")
    locations = broadcast_if_small(dim_location.select("location_key", "location_id", "location_name"))
    return (counts.join(products, "product_key", "inner")
            .join(locations, "location_key", "inner")
            .withColumn("stock_status", stock_status(F.col("quantity_available"), F.col("reorder_point"))))


def inventory_status(snapshots, dim_product, dim_location, as_of) -> DataFrame:
    """Today's stock of every product at every location, classified."""
    return todays_stock(snapshots, dim_product, dim_location, as_of).select(
        "product_id", "product_name", "category", "location_id", "location_name",
        "quantity_on_hand", "quantity_reserved", "quantity_available", "reorder_point",
        "stock_status", "inventory_value")


def reorder_list(snapshots, dim_product, dim_location, as_of) -> DataFrame:
    """Today's pairs that are out of stock or at or below their reorder point."""
    return (todays_stock(snapshots, dim_product, dim_location, as_of)
            .filter(F.col("stock_status").isin("OUT_OF_STOCK", "LOW_STOCK"))
            .select("product_id", "location_id", "stock_status", "quantity_available",
                    "reorder_point", "reorder_quantity"))


def inventory_value_by_location(snapshots, dim_product, dim_location, as_of) -> DataFrame:
    """Today's stock value and status counts per location and product category."""
    stock = todays_stock(snapshots, dim_product, dim_location, as_of)
    return (stock.groupBy("location_id", "category")
            .agg(F.first("location_name").alias("location_name"),
                 F.count(F.lit(1)).alias("pairs"),
                 F.count(F.when(F.col("stock_status") == "OUT_OF_STOCK", 1)).alias("out_of_stock"),
                 F.count(F.when(F.col("stock_status") == "LOW_STOCK", 1)).alias("low_stock"),
                 F.sum("inventory_value").cast("decimal(25,2)").alias("stock_value"),
                 F.count(F.when(F.col("inventory_value").isNull(), 1)).alias("uncosted")))


def days_of_cover(snapshots: DataFrame, dim_product: DataFrame, dim_location: DataFrame, fact_sales: DataFrame,
                  as_of, window_days: int = 28) -> DataFrame:
    """Today's available stock over the mean daily units sold at the same product and location.

    The sales window is the ``window_days`` days ending on the latest stored
    sale day on or before ``as_of``.  Days of cover is NULL without sales in
    the window or without an available quantity.
    """
    import datetime as dt

    last = fact_sales.where(F.col("date_key") <= day_key(as_of)).agg(F.max("date_key")).first()[0]
    stock = todays_stock(snapshots, dim_product, dim_location, as_of)
    if last is None:
        units = stock.select("product_key", "location_key").limit(0).withColumn("units", F.lit(0).cast("bigint"))
    else:
        end = dt.date(last // 10000, last // 100 % 100, last % 100)
        first = day_key(end - dt.timedelta(days=window_days - 1))
        units = (fact_sales.where(F.col("date_key").between(first, last))
                 .groupBy("product_key", "location_key").agg(F.sum("quantity").cast("bigint").alias("units")))
    daily = (F.col("units").cast("decimal(20,0)") / F.lit(window_days)).cast("decimal(16,4)")
    cover = F.when(F.col("units") > 0,
                   F.round(F.col("quantity_available").cast("decimal(20,4)") / daily, 1)).cast("decimal(20,1)")
    return (stock.join(units, ["product_key", "location_key"], "left")
            .select("product_id", "location_id", "quantity_available", "stock_status",
                    F.coalesce("units", F.lit(0)).cast("bigint").alias("units_sold_window"),
                    F.coalesce(daily, F.lit(0)).cast("decimal(16,4)").alias("avg_daily_units"),
                    cover.alias("days_of_cover")))


def stock_movements(counts: DataFrame, fact_sales: DataFrame) -> DataFrame:
    """How stock changed since the count before, the units sold in between, and what sales do not explain.

    Sales and counts meet as one row per product, location and day.  A running
    total of units sold gives the units between any two counts as a difference.
    """
    where = ["product_key", "location_key"]
    sold = (fact_sales.groupBy(*where, F.col("date_key").alias("day")).agg(F.sum("quantity").alias("units")))
    counted = counts.select(*where, F.col("snapshot_date_key").alias("day"), F.struct("quantity_on_hand", "unit_cost").alias("count"))
    in_order = Window.partitionBy(*where).orderBy("day")
    upto = F.sum(F.coalesce("units", F.lit(0))).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    totals = counted.join(sold, [*where, "day"], "full").withColumn("sold", upto).where("count is not null")
    before = F.lag(F.struct("day", "count.quantity_on_hand", "sold")).over(in_order)
    change = (F.col("count.quantity_on_hand") - F.col("before.quantity_on_hand")).cast("long")
    units = F.col("sold") - F.col("before.sold")
    return (totals.withColumn("before", before).where("before is not null")
            .select(F.col("day").alias("snapshot_date_key"), *where, F.col("before.day").alias("previous_date_key"),
                    change.alias("stock_change"), units.alias("units_sold"), (change + units).alias("unexplained"),
                    ((change + units) * F.col("count.unit_cost")).cast("decimal(22,2)").alias("unexplained_value")))
