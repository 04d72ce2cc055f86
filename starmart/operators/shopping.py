"""How customers find the shop, what they buy together, and whether they come back."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import as_date, date_from_key, day_key, shift_months
from starmart.functions.joins import broadcast_if_small
from starmart.operators.web import customer_match_key

# The first utm_source of a URL's query: after the first "?", before any "#", up to the next "&".
UTM_SOURCE = r"^[^?#]*\?(?:[^#]*?&)??utm_source=([^&#]*)"


def channel_attribution(fact_sales: DataFrame, dim_customer: DataFrame, events: DataFrame) -> DataFrame:
    """Sales per month and the source that last brought their customer, up to the end of the sale's day.

    Touches and sales first shrink to one row per customer and day, so looking
    back from a sale to its last touch is a running value over days; a customer
    with very many sales or clicks has no more rows there than any other.
    """
    day = F.to_date("event_timestamp")
    source = F.regexp_extract("page_url", UTM_SOURCE, 1)
    touches = (events.where("customer_id is not null").select(customer_match_key().alias("who"), day.alias("day"), "event_timestamp",
                                                              source.alias("source")).where("source != ''")
               .groupBy("who", "day").agg(F.min(F.struct((-F.unix_micros("event_timestamp")).alias("_late"), "source")).alias("_touch")))
    owners = dim_customer.select("customer_key", "customer_id", customer_match_key().alias("who"))
    owned = fact_sales.select("customer_key", "date_key", "order_number", "total_amount").join(owners, "customer_key", "left") \
        .withColumn("day", date_from_key("date_key"))
    sale_days = owned.where("who is not null").select("who", "day").distinct().withColumn("_sold", F.lit(True))
    upto = Window.partitionBy("who").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    credited = (sale_days.join(touches, ["who", "day"], "full")
                .withColumn("source", F.last("_touch.source", ignorenulls=True).over(upto)).where("_sold").select("who", "day", "source"))
    return (owned.join(credited, ["who", "day"], "left")
            .groupBy(F.year("day").alias("year"), F.month("day").alias("month"), "source")
            .agg(F.count(F.lit(1)).alias("sale_lines"), F.count_distinct("order_number").alias("orders"),
                 F.count_distinct("customer_id").alias("customers"), F.sum("total_amount").cast("decimal(22,2)").alias("revenue")))


def product_affinity(fact_sales: DataFrame, dim_product: DataFrame, part: int = 500) -> DataFrame:
    """Pairs of products that share an order, with how much more often than chance.

    An order with more than ``part`` products is cut into parts that meet the
    whole order in tasks of their own.
    """
    known = broadcast_if_small(dim_product.select("product_key", "product_id"))
    lines = (fact_sales.where("order_number is not null").select("order_number", "product_key").distinct()
             .join(known, "product_key").select("order_number", F.col("product_id").alias("product")))
    parts = lines.groupBy("order_number").agg(F.ceil(F.count(F.lit(1)) / part).cast("int").alias("parts"))
    sized = lines.join(parts, "order_number")
    left = sized.select("order_number", F.pmod(F.xxhash64("product"), "parts").cast("int").alias("part"), F.col("product").alias("product_a"))
    right = sized.select("order_number", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("product").alias("product_b"))
    together = (left.join(right, ["order_number", "part"]).where("product_a < product_b")
                .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets_together")))
    baskets = broadcast_if_small(lines.groupBy("product").agg(F.count(F.lit(1)).alias("baskets")))
    every = parts.count()
    for side in ("a", "b"):
        together = together.join(baskets.select(F.col("product").alias(f"product_{side}"), F.col("baskets").alias(f"baskets_{side}")),
                                 f"product_{side}")
    lift = F.col("baskets_together").cast("double") * F.lit(float(every)) / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return together.select("product_a", "product_b", "baskets_a", "baskets_b", "baskets_together", lift.alias("lift"))


def cohort_retention(fact_sales: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per month of first purchase and month since: customers who bought again, their share and revenue."""
    month = F.trunc(date_from_key("date_key"), "month")
    by_version = fact_sales.groupBy("customer_key", month.alias("month")).agg(F.sum("total_amount").alias("revenue"))
    by_customer = (by_version.join(dim_customer.select("customer_key", "customer_id"), "customer_key")
                   .groupBy("customer_id", "month").agg(F.sum("revenue").alias("revenue"))
                   .withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id"))))
    since = F.months_between("month", "cohort_month").cast("int")
    cohorts = by_customer.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").cast("decimal(22,2)").alias("revenue"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    share = F.round(F.col("active_customers").cast("decimal(20,0)") * 100 / F.col("cohort_size").cast("decimal(20,0)"), 6)
    return (cohorts.withColumn("cohort_size", size)
            .select("cohort_month", "months_since", "cohort_size", "active_customers", share.cast("decimal(9,6)").alias("retention_percent"),
                    "revenue"))


# Repurchase model: signs of a customer, and the step to which they are rounded for learning.
SIGNS = ("days", "recent_days", "recency", "tenure")
STEP = 0.25


def _signs(sale_days: DataFrame, as_of: dt.date) -> DataFrame:
    """Logarithms of a customer's sale days, those of the last three months, days since the last and since the first."""
    recent = F.col("day") > F.lit(shift_months(as_of, -3))
    known = sale_days.where(F.col("day") <= F.lit(as_of)).groupBy("customer_id").agg(
        F.log1p(F.count(F.lit(1))).alias("days"), F.log1p(F.count_if(recent)).alias("recent_days"),
        F.log1p(F.datediff(F.lit(as_of), F.max("day"))).alias("recency"), F.log1p(F.datediff(F.lit(as_of), F.min("day"))).alias("tenure"))
    return known


def fit_logistic(signs: np.ndarray, n: np.ndarray, bought: np.ndarray, steps: int = 30) -> np.ndarray:
    """Weights, the constant first, of a logistic regression on groups of ``n`` customers of whom ``bought`` bought."""
    x = np.column_stack([np.ones(len(n)), signs])
    # as if a customer more of each kind had been seen, so that weights stay finite
    weights, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (bought - n * chance) - weights
        weights = weights + np.linalg.solve((x.T * (n * chance * (1 - chance))) @ x + ridge, slope)
    return weights


def repurchase_scores(fact_sales: DataFrame, dim_customer: DataFrame, as_of: dt.date | str, months: int = 3) -> DataFrame:
    """Chance that each buyer up to ``as_of`` buys again within ``months`` months; later sales are not looked at.

    A logistic regression learns from the same question asked ``months``
    earlier.  Spark counts customers by rounded signs; at most a few thousand
    such counts, however many customers, are fitted on the driver.
    """
    day = as_date(as_of)
    earlier = shift_months(day, -months)
    sale_days = (fact_sales.where(F.col("date_key") <= day_key(day)).select("customer_key", "date_key").distinct()
                 .join(dim_customer.select("customer_key", "customer_id"), "customer_key")
                 .select("customer_id", date_from_key("date_key").alias("day")).distinct())
    buyers = sale_days.where(F.col("day") > F.lit(earlier)).select("customer_id", F.lit(1).alias("bought")).distinct()
    rounded = [F.round(F.col(c) / STEP).cast("int").alias(c) for c in SIGNS]
    groups = (_signs(sale_days, earlier).join(buyers, "customer_id", "left").groupBy(*rounded)
              .agg(F.count(F.lit(1)).alias("n"), F.count("bought").alias("bought")).orderBy(*SIGNS).collect())
    table = np.array([tuple(row) for row in groups], float).reshape(-1, len(SIGNS) + 2)
    weights = fit_logistic(table[:, :len(SIGNS)] * STEP, table[:, -2], table[:, -1])
    total: Column = F.lit(float(weights[0]))
    for name, weight in zip(SIGNS, weights[1:]):
        total = total + F.col(name) * F.lit(float(weight))
    return _signs(sale_days, day).select("customer_id", (1 / (1 + F.exp(-total))).alias("probability"))
