"""Stock transfers against every possible plan of small cases, and their laws on whole tables."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.operators import transfers
from starmart.operators.inventory import todays_stock
from starmart.plans import REPORTING_DATE, inventory
from starmart.sources import Warehouse


def least_cost(spare, lacking, km) -> float:
    """The cheapest of all plans that move as many units as possible."""
    most, best = min(sum(spare), sum(lacking)), np.inf
    for units in product(range(min(max(spare), max(lacking)) + 1), repeat=km.size):
        flow = np.reshape(units, km.shape)
        if flow.sum() == most and (flow.sum(1) <= spare).all() and (flow.sum(0) <= lacking).all():
            best = min(best, (flow * km).sum())
    return best


def test_flow_is_the_cheapest_of_all_plans():
    draw = np.random.default_rng(5)
    for case in range(40):
        shape = [(2, 2), (3, 2), (2, 3), (1, 4)][case % 4]
        spare, lacking = draw.integers(1, 4, shape[0]), draw.integers(1, 4, shape[1])
        km = draw.integers(0, 9, shape) * 1.5
        flow = transfers.cheapest_flow(spare, lacking, km)
        assert (flow >= 0).all() and (flow.sum(1) <= spare).all() and (flow.sum(0) <= lacking).all()
        assert flow.sum() == min(spare.sum(), lacking.sum())
        assert (flow * km).sum() == least_cost(spare, lacking, km)


def test_distances():
    here = np.array([0.0, 52.5, np.nan])
    km = transfers.distances(here, np.array([0.0, 13.4, 0.0]), np.array([0.0, 48.85]), np.array([90.0, 2.35]))
    assert km[0, 0] == pytest.approx(np.pi / 2 * 6371) and km[1, 1] == pytest.approx(877, abs=3) and (km[2] == 20015).all()


def test_lacking_and_spare_units(spark):
    stock = spark.createDataFrame(
        [("p", "a", 1, 3, 10), ("p", "b", 2, 20, 10), ("q", "a", 1, -2, None), ("q", "b", 2, 2, None), ("q", "c", 3, None, 0), ("r", "a", 1, 0, 1),
         ("s", "b", 2, 9, 1)], "product_id string, location_id string, location_key long, quantity_available int, reorder_point int")
    places = spark.createDataFrame([(1, 1.0, 1.0), (2, None, 1.0), (3, 1.0, 1.0)], "location_key long, latitude double, longitude double")
    found = transfers.transfer_plan(stock, places).orderBy("product_id").collect()
    assert [tuple(row) for row in found] == [("p", "b", "a", 8, 20015.0), ("q", "b", "a", 1, 20015.0)]
    assert transfers.transfer_plan(stock.limit(0), places).isEmpty()


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_as_many_units_as_possible(spark, request, which):
    base = request.getfixturevalue(which)
    w = Warehouse(spark, base)
    enough = F.greatest(F.coalesce("reorder_point", F.lit(0)), F.lit(0)) + 1
    stock = (todays_stock(w.inventory_snapshots, w.dim_product, w.dim_location, REPORTING_DATE).where("quantity_available IS NOT NULL")
             .select("product_id", "location_id", (F.col("quantity_available") - enough).alias("extra")).collect())
    spare = {(r.product_id, r.location_id): r.extra for r in stock if r.extra > 0}
    lacking = {(r.product_id, r.location_id): -r.extra for r in stock if r.extra < 0}
    moved, given, got = {}, {}, {}
    for r in inventory.stock_transfer_plan(spark, base).collect():
        assert r.units > 0
        for sums, key in ((moved, r.product_id), (given, (r.product_id, r.from_location_id)), (got, (r.product_id, r.to_location_id))):
            sums[key] = sums.get(key, 0) + r.units
    assert all(units <= spare[key] for key, units in given.items()) and all(units <= lacking[key] for key, units in got.items())
    for p in {key[0] for key in [*spare, *lacking]}:
        assert moved.get(p, 0) == min(sum(u for k, u in spare.items() if k[0] == p), sum(u for k, u in lacking.items() if k[0] == p))
