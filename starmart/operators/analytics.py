"""Window analytics over the sales fact: running totals, purchase ranks, as-of versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import date_from_key
from starmart.operators.ordering import number_within_groups


def _sales_by_customer_id(fact_sales: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Sales tied to the natural customer id through their stored version (any version)."""
    ids = dim_customer.select("customer_key", "customer_id")
    return fact_sales.join(ids, "customer_key", "inner")


def running_total(fact_sales: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Each sale with its customer's cumulative spend up to and including the sale day.

    Rows of one customer and day share a total (a RANGE frame).  The running
    sum runs over daily totals, so a customer with millions of sales is
    still a window of at most one row per day; the totals are then joined
    back to the sale rows on (customer_id, day).
    """
    sales = _sales_by_customer_id(fact_sales, dim_customer).select(
        "sales_key", "customer_id", "date_key", F.col("total_amount").alias("amount"))
    daily = sales.groupBy("customer_id", "date_key").agg(F.sum("amount").alias("_day_total"))
    upto = Window.partitionBy("customer_id").orderBy("date_key").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = daily.select("customer_id", "date_key",
                              F.sum("_day_total").over(upto).cast("decimal(22,2)").alias("running_total"))
    return (sales.join(cumulative, ["customer_id", "date_key"], "inner")
            .select("sales_key", "customer_id", date_from_key("date_key").alias("order_date"),
                    "amount", "running_total"))


def purchase_rank(fact_sales: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Each customer's purchases numbered from the largest amount down; ties get distinct numbers."""
    sales = _sales_by_customer_id(fact_sales, dim_customer).select(
        "sales_key", "customer_id", "transaction_id", F.col("total_amount").alias("amount"))
    order = [F.col("amount").desc_nulls_last(), F.col("transaction_id").asc(), F.col("sales_key").asc()]
    return number_within_groups(sales, ["customer_id"], order, "purchase_rank").select(
        "sales_key", "customer_id", "transaction_id", "amount", "purchase_rank")


def sales_customer_version_asof(fact_sales: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Each sale with the customer version valid on its date and whether it was stored against it.

    Every customer key carries all versions of its customer, which are few, so
    the sales are joined once and pick their version from the array.
    """
    version = F.struct("version", F.col("customer_key").alias("key"), "effective_date", "expiry_date")
    versions = dim_customer.groupBy("customer_id").agg(F.collect_list(version).alias("_versions"))
    keys = dim_customer.select("customer_key", "customer_id").join(versions, "customer_id", "left")
    sales = (fact_sales.select("sales_key", "customer_key", "date_key").join(keys, "customer_key", "inner")
             .withColumn("_day", date_from_key("date_key")))
    valid = F.filter("_versions", lambda v: (v["effective_date"] <= F.col("_day"))
                     & (v["expiry_date"].isNull() | (F.col("_day") < v["expiry_date"])))
    return (sales.withColumn("asof_customer_key", F.array_max(valid)["key"])
            .select("sales_key", "customer_id", F.col("customer_key").alias("stored_customer_key"), "asof_customer_key",
                    (F.col("asof_customer_key") == F.col("customer_key")).alias("matches")))
