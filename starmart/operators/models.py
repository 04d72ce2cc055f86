"""Learned segments, revenue forecasts and recommendations on Spark MLlib and aggregates."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import as_date, date_from_key, day_key
from starmart.operators.reports import customer_sales_by_key


def customer_kmeans_segments(dim_customer: DataFrame, fact_sales: DataFrame, as_of, k: int = 4,
                             seed: int = 42) -> DataFrame:
    """Cluster current customers on recency, frequency and spend (k-means on scaled log features).

    Customers without sales on their current version get the longest
    recency seen and zero frequency and spend.  Segments are numbered by
    mean spend, 0 the lowest.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    sales = customer_sales_by_key(fact_sales)
    recency = F.datediff(F.lit(as_date(as_of)), date_from_key("last_date_key"))
    base = (dim_customer.filter(F.col("is_current")).select("customer_key", "customer_id")
            .join(sales, "customer_key", "left")
            .select("customer_id", recency.alias("recency_days"),
                    F.coalesce("order_count", F.lit(0)).alias("frequency"),
                    F.coalesce("total_spent", F.lit(0)).cast("double").alias("monetary")))
    longest = base.agg(F.max("recency_days")).first()[0] or 0
    feats = base.select("customer_id", "recency_days", "frequency", "monetary",
                        F.log1p(F.coalesce("recency_days", F.lit(longest)).cast("double")).alias("_r"),
                        F.log1p(F.col("frequency").cast("double")).alias("_f"),
                        F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))).alias("_m"))
    assembled = VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw").transform(feats)
    scaled = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True) \
        .fit(assembled).transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="_cluster").fit(scaled)
    clustered = model.transform(scaled)
    order = (clustered.groupBy("_cluster").agg(F.avg("monetary").alias("_avg"))
             .orderBy("_avg").collect())
    rank = {row["_cluster"]: i for i, row in enumerate(order)}
    mapping = F.create_map(*[x for c, i in rank.items() for x in (F.lit(c), F.lit(i))])
    return clustered.select("customer_id", "recency_days", F.col("frequency").cast("bigint").alias("frequency"),
                            F.col("monetary").cast("decimal(22,2)").alias("monetary"),
                            mapping[F.col("_cluster")].cast("int").alias("segment"))


def daily_revenue_forecast(fact_sales: DataFrame, dim_product: DataFrame, horizon: int = 28,
                           history_days: int | None = None, as_of=None) -> DataFrame:
    """Daily revenue per product category for the ``horizon`` days after ``as_of``.

    Without ``as_of`` the forecast starts the day after the last stored
    sale; the history window always ends at the last sale on or before it.

    Model per category: least-squares trend over the last ``history_days``
    days, or over the whole history (days without sales count as zero) plus a day-of-week effect, the
    mean residual of each weekday.  All sums are grouped aggregates; days
    without sales enter through closed-form sums, so no calendar is
    multiplied out.  Forecasts are floored at zero.
    """
    limit_key = day_key(as_of) if as_of is not None else None
    bounded = fact_sales if limit_key is None else fact_sales.where(F.col("date_key") <= limit_key)
    first_key, last_key = bounded.agg(F.min("date_key"), F.max("date_key")).first()
    if last_key is None:
        return fact_sales.sparkSession.createDataFrame(
            [], "category string, forecast_date date, forecast_revenue decimal(22,2)")
    last = dt.date(last_key // 10000, last_key // 100 % 100, last_key % 100)
    if history_days is None:
        history_days = max(14, (last - dt.date(first_key // 10000, first_key // 100 % 100, first_key % 100)).days + 1)
    first = last - dt.timedelta(days=history_days - 1)
    n = history_days
    sx, sxx = n * (n - 1) / 2, (n - 1) * n * (2 * n - 1) / 6
    # per weekday (Spark's dayofweek, 1 = Sunday): number of history days and the sum of their indexes
    dow_days: dict[int, list[int]] = {}
    for i in range(n):
        d = first + dt.timedelta(days=i)
        dow_days.setdefault((d.isoweekday() % 7) + 1, []).append(i)
    lines = (fact_sales.where((F.col("date_key") >= day_key(first)) & (F.col("date_key") <= last_key))
             .select("product_key", "date_key", "total_amount")
             .join(dim_product.select("product_key", "category"), "product_key", "inner"))
    x = F.datediff(date_from_key("date_key"), F.lit(first)).cast("double")
    y = F.col("total_amount").cast("double")
    fit = (lines.groupBy("category").agg(F.sum(y).alias("sy"), F.sum(x * y).alias("sxy"))
           .withColumn("slope", (F.lit(n) * F.col("sxy") - F.lit(sx) * F.col("sy")) / F.lit(n * sxx - sx * sx))
           .withColumn("intercept", (F.col("sy") - F.col("slope") * F.lit(sx)) / F.lit(n)))
    by_dow = (lines.groupBy("category", F.dayofweek(date_from_key("date_key")).alias("dow"))
              .agg(F.sum(y).alias("dow_sy")))
    count_map = F.create_map(*[v for d, idx in dow_days.items() for v in (F.lit(d), F.lit(float(len(idx))))])
    xsum_map = F.create_map(*[v for d, idx in dow_days.items() for v in (F.lit(d), F.lit(float(sum(idx))))])
    origin = as_date(as_of) if as_of is not None else last
    days = F.sequence(F.lit(origin + dt.timedelta(days=1)), F.lit(origin + dt.timedelta(days=horizon)))
    future = fit.select("category", "slope", "intercept", F.explode(days).alias("forecast_date"))
    future = future.withColumn("dow", F.dayofweek("forecast_date"))
    effect = ((F.coalesce(F.col("dow_sy"), F.lit(0.0))
               - (F.col("intercept") * count_map[F.col("dow")] + F.col("slope") * xsum_map[F.col("dow")]))
              / count_map[F.col("dow")])
    xf = F.datediff("forecast_date", F.lit(first)).cast("double")
    value = F.greatest(F.col("intercept") + F.col("slope") * xf + effect, F.lit(0.0))
    by_dow = by_dow.select(F.col("category").alias("_category"), F.col("dow").alias("_dow"), "dow_sy")
    return (future.join(by_dow, F.col("category").eqNullSafe(F.col("_category")) & (F.col("dow") == F.col("_dow")), "left")
            .select("category", "forecast_date", value.cast("decimal(22,2)").alias("forecast_revenue")))


def product_recommendations(fact_sales: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
                            per_customer: int = 10, rank: int = 16, seed: int = 42) -> DataFrame:
    """Active products that each current customer has not bought yet, best first.

    Matrix factorisation (ALS) learns from which products the same customers buy, whatever
    version of the customer did.  Products with similar factors are grouped, about as
    many groups as products in a group, and a group is passed over only if none of its
    products can be among a customer's best.  Customers for whom this finds nothing, as those without purchases, get the best sellers of their segment, with units relative to the first as score.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.recommendation import ALS

    from starmart.operators.keys import assign_keys

    versions = dim_customer.select("customer_key", "customer_id")
    current = dim_customer.filter(F.col("is_current")).groupBy("customer_id").agg(F.min(F.lower(F.rtrim("segment"))).alias("segment"))
    # ALS takes int ids: number customers and products densely (surrogate keys are bigint)
    users = assign_keys(current, "customer_id", "user", 0).withColumn("user", F.col("user").cast("int")).checkpoint()
    items = (assign_keys(dim_product.select("product_key", "product_id", "name", "is_active"), "product_key", "item", 0)
             .withColumn("item", F.col("item").cast("int")).checkpoint())
    bought = (fact_sales.groupBy("customer_key", "product_key").agg(F.sum(F.greatest("quantity", F.lit(0))).alias("units"))
              .join(versions, "customer_key").join(users, "customer_id").join(items, "product_key")
              .groupBy("user", "item").agg(F.sum("units").cast("float").alias("strength"))
              .where(F.col("strength") > 0).checkpoint())
    on_sale = items.where("is_active")
    liked = users.select("user", F.lit(None).cast("int").alias("item"), F.lit(0.0).alias("score"), F.lit(0).alias("rank")).limit(0)
    if not bought.isEmpty():
        model = ALS(userCol="user", itemCol="item", ratingCol="strength", implicitPrefs=True, rank=rank,
                    maxIter=10, regParam=0.05, alpha=10.0, seed=seed).fit(bought)
        products = (model.itemFactors.withColumnRenamed("id", "item").join(on_sale.select("item"), "item")
                    .withColumn("vector", array_to_vector("features")).checkpoint())
        if not products.isEmpty():
            liked = _best_unbought(model.userFactors, products, bought, KMeans, per_customer, seed)
    liked = liked.withColumn("basis", F.lit("co_purchase")).checkpoint()

    # best sellers by segment, and over all customers (no segment) for segments that have bought nothing on sale
    sold = bought.join(on_sale.select("item"), "item").join(users.select("user", F.coalesce("segment", F.lit("")).alias("group")), "user")
    units = sold.groupBy("group", "item").agg(F.sum("strength").alias("units"))
    units = units.unionByName(units.groupBy("item").agg(F.sum("units").alias("units")).withColumn("group", F.lit("*")))
    top = Window.partitionBy("group").orderBy(F.col("units").desc(), "item")
    sellers = (units.withColumn("score", F.col("units") / F.max("units").over(top)).withColumn("rank", F.row_number().over(top))
               .where(F.col("rank") <= per_customer).drop("units").checkpoint())
    known = sellers.select("group").distinct().withColumn("_known", F.col("group"))
    others = (users.join(liked.select("user").distinct(), "user", "left_anti")
              .select("user", F.coalesce("segment", F.lit("")).alias("group")).join(F.broadcast(known), "group", "left")
              .select("user", F.coalesce("_known", F.lit("*")).alias("group")))
    popular = others.join(sellers, "group").join(bought, ["user", "item"], "left_anti")
    again = Window.partitionBy("user").orderBy("rank")
    popular = popular.withColumn("rank", F.row_number().over(again)).withColumn("basis", F.lit("best_seller"))
    return (liked.unionByName(popular.select(*liked.columns)).join(users, "user").join(items, "item")
            .select("customer_id", "rank", "product_id", "name", F.round("score", 6).alias("score"), "basis"))


def _best_unbought(customers: DataFrame, products: DataFrame, bought: DataFrame, grouping: type, most: int, seed: int) -> DataFrame:
    """``user, item, score, rank`` of the ``most`` products with the highest scores that a customer has not bought.

    No product of a group scores more than the group's centre and the length of the customer's vector times the
    group's radius.  Groups whose bound lies below the last of a customer's best so far are passed over.
    The products' factors, a few numbers each, go to every task.
    """
    groups = max(2, math.isqrt(products.count()))
    fitted = grouping(k=groups, featuresCol="vector", predictionCol="group", seed=seed).fit(products)
    table = fitted.transform(products).select("group", "item", "features").toArrow().sort_by([("group", "ascending"), ("item", "ascending")])
    group, items = table["group"].to_numpy(), table["item"].to_numpy()
    factors = table["features"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(items), -1)
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    ends = np.append(starts[1:], len(items))
    centres = np.stack([factors[a:b].mean(0) for a, b in zip(starts, ends)])
    radii = np.array([np.linalg.norm(factors[a:b] - c, axis=1).max() for a, b, c in zip(starts, ends, centres)])
    shared = products.sparkSession.sparkContext.broadcast((items, factors, starts, ends, centres, radii))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, factors, starts, ends, centres, radii = shared.value
        by_item = np.argsort(items)
        for batch in (whole.slice(at, 1024) for whole in batches for at in range(0, whole.num_rows, 1024)):
            n, had = batch.num_rows, batch.column(2)
            vectors = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(n, -1)
            # places of bought products in the table of factors, in order; those no longer on sale have none
            owner, owned = np.repeat(np.arange(n), had.value_lengths().to_numpy()), had.flatten().to_numpy(zero_copy_only=False)
            place = by_item[np.minimum(np.searchsorted(items, owned, sorter=by_item), len(items) - 1)]
            owner, place = owner[items[place] == owned], place[items[place] == owned]
            order = np.argsort(place, kind="stable")
            owner, place = owner[order], place[order]
            # a little more than the bound, for rounding
            bounds = vectors @ centres.T + np.linalg.norm(vectors, axis=1)[:, None] * radii * (1 + 1e-9) + 1e-9
            best, which = np.full((n, most), -np.inf), np.full((n, most), np.iinfo(np.int32).max, np.int64)
            for g in np.argsort(-bounds.mean(0)):
                opened = np.flatnonzero(bounds[:, g] >= best[:, -1])
                if not len(opened):
                    continue
                a, b = starts[g], ends[g]
                scores = np.full((n, b - a), -np.inf)
                scores[opened] = vectors[opened] @ factors[a:b].T
                mine = slice(*np.searchsorted(place, [a, b]))
                scores[owner[mine], place[mine] - a] = -np.inf
                every = np.concatenate([best[opened], scores[opened]], 1)
                ids = np.concatenate([which[opened], np.broadcast_to(items[a:b], (len(opened), b - a))], 1)
                first = np.lexsort((ids, -every))[:, :most]
                best[opened], which[opened] = np.take_along_axis(every, first, 1), np.take_along_axis(ids, first, 1)
            user, rank = np.nonzero(best > -np.inf)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(user)), pa.array(which[user, rank], pa.int32()), pa.array(best[user, rank]),
                 pa.array(rank + 1, pa.int32())], ["user", "item", "score", "rank"])

    had = bought.groupBy("user").agg(F.collect_list("item").alias("had"))
    return (customers.withColumnRenamed("id", "user").join(had, "user").select("user", "features", "had")
            .mapInArrow(run, "user int, item int, score double, rank int"))
