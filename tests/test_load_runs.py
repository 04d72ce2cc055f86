"""Load runs against a plain simulation that loads one run after the other, and loads that stop midway."""

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starmart.operators import sales as ops
from starmart.plans import load_runs, sales
from starmart.plans.store import Store
from starmart.sources import Warehouse


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


def simulate(spark, base, skip=None):
    """The fact as {transaction: rows} and each run's counts, run by run."""
    w = Warehouse(spark, base)
    enriched = ops.sales_enrich(w.sales_raw, w.dim_customer, w.dim_product, w.dim_location, *sales.CALENDAR)
    runs = defaultdict(list)
    for row in enriched.withColumn("reason", ops.load_reject_reason(enriched)).collect():
        runs[row.load_seq].append(row)
    fact = defaultdict(list)
    for row in w.fact_sales.collect():
        fact[row.transaction_id].append(row.asDict())
    told = {}
    for seq in sorted(r.load_seq for r in w.sales_raw.select("load_seq").distinct().collect()):
        if seq == skip:
            continue
        inserted, updated, unchanged, days = 0, 0, 0, set()
        for row in {r.transaction_id: r for r in runs[seq] if r.reason is None}.values():
            new = (row.quantity, row.total_amount)
            stored = fact[row.transaction_id]
            changed = [s for s in stored if (s["quantity"], s["total_amount"]) != new]
            if not stored:
                inserted += 1
                stored.append({**row.asDict(), "new": True})
                days.add(row.date_key)
            elif changed:
                updated += 1
                days |= {s["date_key"] for s in changed}
                for s in changed:
                    s["quantity"], s["total_amount"] = new
            else:
                unchanged += 1
        told[seq] = (inserted, updated, unchanged, sum(r.reason is not None for r in runs[seq]), sorted(days))
    return fact, told


COLUMNS = ["transaction_id", "date_key", "customer_key", "product_key", "location_key", "quantity", "unit_price", "total_amount",
           "cost_amount", "profit_amount", "order_number", "payment_method"]


def rows_of(fact):
    """Every row, with its key where it was stored before all runs."""
    return sorted((repr([r[c] for c in COLUMNS]), 0 if r.get("new") else r["sales_key"]) for rows in fact.values() for r in rows)


def stored_rows(store, given):
    last = given.agg(F.max("sales_key")).first()[0]
    found = sales.read_fact_sales(store).collect()
    assert len({r.sales_key for r in found}) == len(found)
    return sorted((repr([r[c] for c in COLUMNS]), r.sales_key if r.sales_key <= last else 0) for r in found)


def rollup_agrees(store):
    held = sales.read_rollup(store)
    right = sales.metrics.daily_aggregates(sales.read_fact_sales(store))
    return held.exceptAll(right).isEmpty() and right.exceptAll(held).isEmpty()


def test_history_and_rollback_match_loading_run_by_run(spark, base, tmp_path):
    root = str(tmp_path / "store")
    fact, told = simulate(spark, base)
    for _ in range(2):  # the second time everything is loaded already
        found = load_runs.sales_load_history(spark, base, store_root=root).collect()
        assert {r.load_seq: tuple(r)[1:] for r in found} == told and len(found) == len(told)
    store = Store(spark, root)
    given = Warehouse(spark, base).fact_sales
    assert stored_rows(store, given) == rows_of(fact) and rollup_agrees(store)
    # the run that changed most, and then another one on top
    busiest = max(told, key=lambda seq: told[seq][0] + 5 * told[seq][1])
    assert load_runs.undo_run(store, busiest) and not load_runs.undo_run(store, busiest)
    assert stored_rows(store, given) == rows_of(simulate(spark, base, busiest)[0]) and rollup_agrees(store)
    assert store.read("etl_log").where("status = 'UNDONE'").count() == 1 and not load_runs.undo_run(store, -5)
    load_runs.sales_load_history(spark, base, store_root=root)  # does not bring it back
    assert stored_rows(store, given) == rows_of(simulate(spark, base, busiest)[0])


class Stopped(Exception):
    pass


def stop_when(monkeypatch, method, nth):
    """Make the nth call of a store's method fail, as if the job was stopped there."""
    real, calls = getattr(Store, method), []

    def call(self, *given, **named):
        calls.append(1)
        if len(calls) == nth:
            raise Stopped
        return real(self, *given, **named)

    monkeypatch.setattr(Store, method, call)


@pytest.mark.parametrize("method, nth", [("commit", 1), ("_carry_out", 1), ("overwrite_partitions", 2)])
def test_stopped_load_counts_whole_or_not_at_all(spark, base, tmp_path, monkeypatch, method, nth):
    w, store = Warehouse(spark, base), Store(spark, str(tmp_path / "store"))
    sales.open_books(store, w.fact_sales)
    before = stored_rows(store, w.fact_sales)
    stop_when(monkeypatch, method, nth)
    with pytest.raises(Stopped):
        sales.load_sales(store, w.sales_raw, w.dim_customer, w.dim_product, w.dim_location, quarantine=True)
    monkeypatch.undo()
    store = Store(spark, store.root)  # the next job finishes what was committed
    after = stored_rows(store, w.fact_sales)
    assert rollup_agrees(store) and (after == before) == (method == "commit")
    again = sales.load_sales(store, w.sales_raw, w.dim_customer, w.dim_product, w.dim_location, quarantine=True)
    assert (again.rows_inserted + again.rows_updated == 0) == (method != "commit")
