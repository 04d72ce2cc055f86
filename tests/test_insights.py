import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F


def test_forecast_follows_a_linear_trend_with_weekday_effect(spark):
    import datetime as dt
    from decimal import Decimal
    from starmart.operators.models import daily_revenue_forecast
    start = dt.date(2025, 1, 1)
    rows = []
    for i in range(84):
        d = start + dt.timedelta(days=i)
        amount = Decimal(100 + i) + (Decimal(50) if d.isoweekday() == 6 else Decimal(0))
        rows.append((i + 1, d.year * 10000 + d.month * 100 + d.day, 1, amount))
    fact = spark.createDataFrame(rows, "sales_key bigint, date_key int, product_key bigint, total_amount decimal(12,2)")
    prods = spark.createDataFrame([(1, "toys")], "product_key bigint, category string")
    got = {r.forecast_date: float(r.forecast_revenue) for r in daily_revenue_forecast(fact, prods, horizon=7).collect()}
    for d, v in got.items():
        x = (d - start).days
        base = 100 + x + (50 if d.isoweekday() == 6 else 0)
        assert abs(v - base) < 8, (d, v, base)


def _dims(spark, ids):
    import datetime as dt
    ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(i + 1, cid, f"n{i}", None, None, None, None, None, None, None, None, None, None,
             dt.date(2024, 1, 1), None, True, 1, ts, ts) for i, cid in enumerate(ids)]
    return spark.createDataFrame(rows, "customer_key bigint, customer_id string, name string, email string, "
                                       "phone string, segment string, lifetime_value decimal(15,2), "
                                       "acquisition_channel string, address_line1 string, city string, state string, "
                                       "country string, postal_code string, effective_date date, expiry_date date, "
                                       "is_current boolean, version int, created_at timestamp, updated_at timestamp")


def test_kmeans_separates_clearly_different_customers(spark):
    from decimal import Decimal
    from starmart.operators.models import customer_kmeans_segments
    ids = [f"C{i:02d}" for i in range(20)]
    dims = _dims(spark, ids)
    sales = []
    key = 0
    for i in range(20):
        big = i < 10  # made-up spenders: ten frequent recent big buyers, ten rare old small ones
        for j in range(30 if big else 1):
            key += 1
            sales.append((key, 20250320 if big else 20230801, i + 1, Decimal(500 if big else 5), f"O{key}"))
    fact = spark.createDataFrame(sales, "sales_key bigint, date_key int, customer_key bigint, "
                                        "total_amount decimal(12,2), order_number string").withColumn("quantity", F.lit(1))
    got = {r.customer_id: r.segment for r in customer_kmeans_segments(dims, fact, "2025-03-31", k=2).collect()}
    assert {got[c] for c in ids[:10]} == {1} and {got[c] for c in ids[10:]} == {0}


def test_recommendations_follow_co_purchases(spark):
    from starmart.operators.models import product_recommendations
    ids = [f"C{i:02d}" for i in range(30)]
    dims = _dims(spark, ids)
    prods = spark.createDataFrame([(k, f"P{k}", f"item {k}", k != 6) for k in range(1, 7)],
                                  "product_key bigint, product_id string, name string, is_active boolean")
    sales = []
    key = 0
    for i in range(30):
        # made-up baskets: customers 0-14 buy products 1 and 2 together, 15-29 buy 3 and 4;
        # customer 0 never bought 2 and customer 15 never bought 4 (held out)
        basket = [1, 2] if i < 15 else [3, 4]
        if i == 0:
            basket = [1]
        if i == 15:
            basket = [3]
        for p in basket:
            key += 1
            sales.append((key, i + 1, p, 3))
    fact = spark.createDataFrame(sales, "sales_key bigint, customer_key bigint, product_key bigint, quantity int")
    recs = product_recommendations(fact, dims, prods, per_customer=2, rank=4)
    first = {}
    for r in recs.orderBy("customer_id", "rank").collect():
        first.setdefault(r.customer_id, r.product_id)
    assert first["C00"] == "P2" and first["C15"] == "P4", (first.get("C00"), first.get("C15"))


def test_heavy_buyers_get_all_recommendations(spark):
    from starmart.operators.models import product_recommendations
    # made-up sales: customer 0 has bought all but twelve of 100 products, the others every seventh or so
    dims = _dims(spark, [f"C{i:02d}" for i in range(40)])
    prods = spark.createDataFrame([(k, f"P{k}", f"item {k}", True) for k in range(100)],
                                  "product_key bigint, product_id string, name string, is_active boolean")
    sales = [(i + 1, p, 1 + p % 3) for i in range(40) for p in range(100) if (p % 8 != 3 or p > 95 if i == 0 else (p * p + i) % 7 < 2)]
    fact = spark.createDataFrame(sales, "customer_key bigint, product_key bigint, quantity int")
    rows = product_recommendations(fact, dims, prods).collect()
    counts = defaultdict(int)
    for r in rows:
        counts[r.customer_id] += 1
    assert len(counts) == 40 and set(counts.values()) == {10}
