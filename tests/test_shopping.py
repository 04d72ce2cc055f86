"""Shopping behaviour, stock movements and the margin cube against reference SQL and brute force."""

import datetime as dt
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from starmart.operators import inventory as stock
from starmart.operators import shopping
from starmart.plans import inventory, reports
from starmart.plans import shopping as plans
from starmart.sources import Warehouse
from tests.compare import assert_same

JOBS = [(plans.sales_channel_attribution, plans.SALES_CHANNEL_ATTRIBUTION_SQL), (plans.product_affinity, plans.PRODUCT_AFFINITY_SQL),
        (plans.customer_cohort_retention, plans.CUSTOMER_COHORT_RETENTION_SQL), (plans.web_funnel_conversion, plans.WEB_FUNNEL_CONVERSION_SQL),
        (inventory.inventory_movements, inventory.INVENTORY_MOVEMENTS_SQL), (reports.sales_margin_cube, reports.SALES_MARGIN_CUBE_SQL)]


@pytest.mark.parametrize("job,sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), sql, base)


def test_first_source_of_a_url(spark):
    # addresses made up for the test
    urls = {"/p?utm_source=a&utm_source=b": "a", "/p?x=1&utm_source=mail#utm_source=c": "mail", "/p?utm_source=&utm_source=b": "",
            "/p#?utm_source=a": "", "/p?my_utm_source=a": "", "/p?x=1?utm_source=a": "", "/p?x&utm_source=A%20b=c": "A%20b=c"}
    found = spark.createDataFrame([(u,) for u in urls], "u string").select("u", F.regexp_extract("u", shopping.UTM_SOURCE, 1)).collect()
    assert dict(map(tuple, found)) == urls


def test_huge_order_meets_in_parts(spark):
    orders = {"big": range(90), "b": range(3), "c": range(2, 5), "one": [7]}
    lines = [(o, p) for o, products in orders.items() for p in products] * 2 + [(None, 1), ("b", 999)]
    fact = spark.createDataFrame(lines, "order_number string, product_key long")
    known = spark.range(90).select(F.col("id").alias("product_key"), F.format_string("P%02d", "id").alias("product_id"))
    found = {(r.product_a, r.product_b): r for r in shopping.product_affinity(fact, known, part=7).collect()}
    expected = {}
    for products in orders.values():
        for a, b in combinations(sorted(products), 2):
            expected[f"P{a:02d}", f"P{b:02d}"] = expected.get((f"P{a:02d}", f"P{b:02d}"), 0) + 1
    assert {pair: r.baskets_together for pair, r in found.items()} == expected
    assert found["P00", "P01"].lift == pytest.approx(2 * 4 / (2 * 2))


def test_uneven_count_days(spark):
    counts = spark.createDataFrame([(20250301, 1, 1, 10, 2), (20250305, 1, 1, 4, None), (20250306, 1, 1, 9, 3), (20250305, 2, 1, 1, 1)],
                                   "snapshot_date_key int, product_key long, location_key long, quantity_on_hand int, unit_cost int")
    sales = spark.createDataFrame([(20250301, 1, 1, 100), (20250302, 1, 1, 2), (20250305, 1, 1, 3), (20250307, 1, 1, 50), (20250303, 2, 1, 1)],
                                  "date_key int, product_key long, location_key long, quantity int")
    found = [tuple(r)[:7] + (r[7] and int(r[7]),) for r in stock.stock_movements(counts, sales).orderBy("snapshot_date_key").collect()]
    assert found == [(20250305, 1, 1, 20250301, -6, 5, -1, None), (20250306, 1, 1, 20250305, 5, 0, 5, 15)]


def area(scores, bought):
    """Area under the ROC curve, ties counting half."""
    ranks, ordered, at = {}, sorted(scores.values()), 0
    while at < len(ordered):
        end = at + ordered[at:].count(ordered[at])
        ranks[ordered[at]], at = (at + end + 1) / 2, end
    yes = [ranks[s] for c, s in scores.items() if c in bought]
    return (sum(yes) - len(yes) * (len(yes) + 1) / 2) / len(yes) / (len(scores) - len(yes))


def test_repurchase_scores(spark, sf001):
    w = Warehouse(spark, sf001)
    fact, dim = w.fact_sales, w.dim_customer
    scores = {r.customer_id: r.probability for r in plans.customer_repurchase_scores(spark, sf001).collect()}
    days = fact.join(dim.select("customer_key", "customer_id"), "customer_key").select("customer_id", "date_key").distinct().collect()
    before, after = {}, set()
    for r in days:
        if r.date_key <= 20241031:
            before[r.customer_id] = before.get(r.customer_id, 0) + 1
        elif r.date_key <= 20250131:
            after.add(r.customer_id)
    bought = after & set(before)
    assert set(scores) == set(before) and all(0 <= p <= 1 for p in scores.values())
    assert area(scores, bought) >= area(before, bought) - 0.03
    assert abs(sum(scores.values()) / len(scores) - len(bought) / len(scores)) < 0.1
    # what happened later has no influence
    past = shopping.repurchase_scores(fact.where("date_key <= 20241031"), dim, dt.date(2024, 10, 31))
    assert {r.customer_id: r.probability for r in past.collect()} == scores
    assert shopping.repurchase_scores(fact, dim, "2020-01-01").count() == 0
