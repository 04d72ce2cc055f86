"""Small hand-built inputs for the rules' corner cases."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from starmart.operators import analytics, catalog, products, sales, search
from starmart.operators.inventory import inventory_status

FACT = ("sales_key bigint, transaction_id string, date_key int, customer_key bigint, product_key bigint, "
        "location_key bigint, quantity int, unit_price decimal(10,2), discount_amount decimal(10,2), "
        "tax_amount decimal(10,2), total_amount decimal(12,2), cost_amount decimal(12,2), "
        "profit_amount decimal(12,2), order_number string, payment_method string")
DIM = ("customer_key bigint, customer_id string, name string, email string, phone string, segment string, "
       "lifetime_value decimal(15,2), acquisition_channel string, address_line1 string, city string, "
       "state string, country string, postal_code string, effective_date date, expiry_date date, "
       "is_current boolean, version int, created_at timestamp, updated_at timestamp")


def fact_row(key, txn, day, customer, product, qty, total, cost=None, profit=None, order="O1", price=D(1)):
    return (key, txn, day, customer, product, 1, qty, price, None, None, total, cost, profit, order, "card")


def dim_row(key, cid, name, email="a", version=1, current=True, ltv=D(0), phone=None, segment="Retail"):
    ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    return (key, cid, name, email, phone, segment, ltv, None, None, "Paris", "IDF", None, None,
            dt.date(2024, 1, 1), None if current else dt.date(2024, 6, 1), current, version, ts, ts)


def test_enrich_keeps_both_range_ends_and_drops_unknown_location(spark):
    staged = spark.createDataFrame(  # made-up staged sales
        [("T1", dt.date(2025, 1, 1), "C1", "P1", "L1", 1, D(5), None, None, D(5), "O1", "card", 1),
         ("T2", dt.date(2025, 3, 31), "C1", "P1", "L1", 1, D(5), None, None, D(5), "O2", "card", 1),
         ("T3", dt.date(2025, 2, 1), "C1", "P1", "L9", 1, D(5), None, None, D(5), "O3", "card", 1),
         ("T4", dt.date(2025, 4, 1), "C1", "P1", "L1", 1, D(5), None, None, D(5), "O4", "card", 1)],
        "transaction_id string, order_date date, customer_id string, product_id string, location_id string, "
        "quantity int, unit_price decimal(10,2), discount_amount decimal(10,2), tax_amount decimal(10,2), "
        "total_amount decimal(12,2), order_number string, payment_method string, load_seq bigint")
    cust = spark.createDataFrame([(1, "C1", True)], "customer_key bigint, customer_id string, is_current boolean")
    prod = spark.createDataFrame([(2, "P1", D(3))], "product_key bigint, product_id string, unit_cost decimal(10,2)")
    loc = spark.createDataFrame([(3, "L1")], "location_key bigint, location_id string")
    out = {r.transaction_id: r for r in sales.sales_enrich(staged, cust, prod, loc, "2025-01-01", "2025-03-31").collect()}
    assert sorted(out) == ["T1", "T2"]
    assert out["T1"].cost_amount == D(3) and out["T1"].profit_amount == D(2) and out["T2"].date_key == 20250331


def test_insert_check_first_failure_wins(spark):
    rows = spark.createDataFrame([("A", 1, 0, D("-1")), ("B", 1, 1, D("-0.01")), ("C", 1, 1, D(0)),
                                  ("D", 1, None, D("-1"))],
                                 "transaction_id string, load_seq bigint, quantity int, unit_price decimal(10,2)")
    got = {r.transaction_id: r.reason for r in sales.sales_validation(rows).collect()}
    assert got == {"A": "quantity", "B": "price", "D": "price"}


def test_product_status_never_reactivates(spark):
    prods = spark.createDataFrame([(1, "P1", dt.date(2025, 3, 30), True), (2, "P2", dt.date(2025, 3, 31), True),
                                   (3, "P3", dt.date(2025, 4, 1), True), (4, "P4", None, False)],
                                  "product_key bigint, product_id string, discontinue_date date, is_active boolean")
    got = {r.product_key: r.is_active for r in products.product_status(prods, "2025-03-31").collect()}
    assert got == {1: False, 2: False, 3: True, 4: False}


def test_running_total_shares_a_day(spark):
    dims = spark.createDataFrame([dim_row(1, "C1", "Ann")], DIM)
    fact = spark.createDataFrame([fact_row(1, "a", 20250101, 1, 1, 1, D(1)), fact_row(2, "b", 20250101, 1, 1, 1, D(2)),
                                  fact_row(3, "c", 20250102, 1, 1, 1, D(3))], FACT)
    got = {r.sales_key: r.running_total for r in analytics.running_total(fact, dims).collect()}
    assert got == {1: D(3), 2: D(3), 3: D(6)}


def test_purchase_rank_breaks_ties_by_transaction(spark):
    dims = spark.createDataFrame([dim_row(1, "C1", "Ann"), dim_row(2, "C1", "Ann", version=2)], DIM)
    fact = spark.createDataFrame([fact_row(1, "b", 20250101, 1, 1, 1, D(5)), fact_row(2, "a", 20250101, 2, 1, 1, D(5)),
                                  fact_row(3, "c", 20250102, 1, 1, 1, D(9))], FACT)
    got = {r.sales_key: r.purchase_rank for r in analytics.purchase_rank(fact, dims).collect()}
    assert got == {3: 1, 2: 2, 1: 3}


def test_stock_status_comparisons_with_null_fall_through(spark):
    snaps = spark.createDataFrame(
        [(i, 20250331, i, 1, on, res, rp, None, D(1), None, dt.datetime(2025, 3, 31, tzinfo=dt.timezone.utc))
         for i, (on, res, rp) in enumerate([(5, 5, 5), (10, 5, 5), (1, 0, None), (5, None, 5)], start=1)],
        "inventory_key bigint, snapshot_date_key int, product_key bigint, location_key bigint, quantity_on_hand int, "
        "quantity_reserved int, reorder_point int, reorder_quantity int, unit_cost decimal(10,2), "
        "last_count_date date, created_at timestamp")
    prods = spark.createDataFrame([(i, f"P{i}", "n", "c") for i in range(1, 5)],
                                  "product_key bigint, product_id string, name string, category string")
    locs = spark.createDataFrame([(1, "L1", "Main")], "location_key bigint, location_id string, location_name string")
    got = {r.product_id: r.stock_status for r in inventory_status(snaps, prods, locs, "2025-03-31").collect()}
    assert got == {"P1": "OUT_OF_STOCK", "P2": "LOW_STOCK", "P3": "IN_STOCK", "P4": "IN_STOCK"}


def test_json_shapes_and_containment(spark):
    docs = spark.createDataFrame(  # made-up catalog attributes
        [(1, "a", '{"features":[1,2],"tier":"premium"}'), (2, "b", '{"features":{"a":1},"tier":["premium","x"]}'),
         (3, "c", '{"features":"x","tier":"Premium"}'), (4, "d", '{"tier":{"premium":1}}'), (5, "e", "not json"),
         (6, "f", None), (7, "g", '{"features":null,"tier":null}')],
        "id bigint, name string, metadata string")
    lengths = {r.id: r.feature_count for r in catalog.json_length_features(docs).collect()}
    assert lengths == {1: 2, 2: 1, 3: 1, 4: None, 5: None, 6: None, 7: 1}
    assert sorted(r.id for r in catalog.json_contains_tier(docs).collect()) == [1, 2]


def test_search_matches_whole_indexed_words_only(spark):
    prods = spark.createDataFrame([(1, "P1", "Smartphone case", None), (2, "P2", "5G router", None),
                                   (3, "P3", "smartphones", "for the office")],
                                  "product_key bigint, product_id string, name string, description string")
    assert [r.product_key for r in search.text_search(prods, "smartphone 5G").collect()] == [1]
    index = {(r.term, r.product_key) for r in search.text_index(prods).collect()}
    assert ("office", 3) in index and ("for", 3) not in index and ("the", 3) not in index


def test_numbering_spreads_hot_groups_and_matches_a_plain_window(spark):
    from pyspark.sql import Window
    from starmart.operators.ordering import number_within_groups
    # one hot group with many rows and ties, plus small groups
    rows = [("hot", i % 7, i) for i in range(500)] + [(f"g{i % 5}", i % 3, 1000 + i) for i in range(40)]
    df = spark.createDataFrame(rows, "g string, amount int, k bigint")
    order = [F.col("amount").desc(), F.col("k")]
    got = {r.k: r.n for r in number_within_groups(df, ["g"], order, "n", max_group_rows=50, num_partitions=6).collect()}
    want = {r.k: r.n for r in df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy(*order))).collect()}
    assert got == want
