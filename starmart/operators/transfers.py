"""Stock transfers between locations: fill as many shortages as possible over the shortest distances."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
# Half the way around the earth: the distance from or to a place without coordinates.
FARTHEST_KM = 20015.0
# Distances are compared in whole millionths of a metre, so that sums of them are exact.
PER_KM = 1e9


def distances(lat: np.ndarray, lon: np.ndarray, to_lat: np.ndarray, to_lon: np.ndarray) -> np.ndarray:
    """Great-circle distances in km of every pair; coordinates in degrees, NaN where unknown."""
    lat, lon, to_lat, to_lon = (np.radians(v) for v in (lat[:, None], lon[:, None], to_lat, to_lon))
    half = np.sin((to_lat - lat) / 2) ** 2 + np.cos(lat) * np.cos(to_lat) * np.sin((to_lon - lon) / 2) ** 2
    return np.nan_to_num(2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(half, 1))), nan=FARTHEST_KM)


def cheapest_flow(spare: np.ndarray, lacking: np.ndarray, km: np.ndarray) -> np.ndarray:
    """Units to move from each giver to each taker: as many as possible, at the least sum of units x km.

    Units go one cheapest path at a time; a path may take back what an earlier one
    sent, which keeps every intermediate plan the cheapest for its number of units.
    """
    cost = np.rint(km * PER_KM).astype(np.int64)
    never = np.int64(1) << 61
    spare, lacking, flow = spare.copy(), lacking.copy(), np.zeros(km.shape, np.int64)
    while spare.any() and lacking.any():
        reach = np.where(spare > 0, 0, never)
        came, giver, to = np.full(len(spare), -1), np.full(len(lacking), -1), np.full(len(lacking), never)
        while True:
            # a step counts only where it is shorter: among equal ones the path could run in a circle
            ways = reach[:, None] + cost
            closer = ways.min(0) < to
            giver[closer], to[closer] = ways.argmin(0)[closer], ways.min(0)[closer]
            back = np.where(flow > 0, to - cost, never)
            shorter = back.min(1) < reach
            if not shorter.any():
                break
            reach[shorter], came[shorter] = back.min(1)[shorter], back.argmin(1)[shorter]
        taker = int(np.where(lacking > 0, to, never).argmin())
        path, at = [], taker
        while at >= 0:
            path.append((giver[at], at))
            at = came[giver[at]]
        returned = [(path[i][0], path[i + 1][1]) for i in range(len(path) - 1)]
        units = min([spare[path[-1][0]], lacking[taker], *[flow[pair] for pair in returned]])
        for pair in path:
            flow[pair] += units
        for pair in returned:
            flow[pair] -= units
        spare[path[-1][0]] -= units
        lacking[taker] -= units
    return flow


def transfer_plan(stock: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Transfers per product, giving and receiving location, from ``todays_stock``.

    A location is in stock above its reorder point, a missing one being 0.  What
    it lacks or can spare is counted from one unit above that.  Rows without an
    available quantity take no part.  Each product is planned in one task, whose
    size is bounded by the number of locations.
    """
    enough = F.greatest(F.coalesce("reorder_point", F.lit(0)), F.lit(0)).cast("long") + 1
    places = dim_location.select("location_key", F.col("latitude").cast("double").alias("latitude"),
                                 F.col("longitude").cast("double").alias("longitude"))
    extra = (stock.select("product_id", "location_id", "location_key", (F.col("quantity_available") - enough).alias("extra"))
             .where("extra != 0"))
    # only products with both a shortage and something to spare go on
    both = extra.groupBy("product_id").agg(F.min("extra").alias("least"), F.max("extra").alias("most")).where("least < 0 AND most > 0")
    open_products = extra.join(both.select("product_id"), "product_id", "left_semi").join(places, "location_key")

    def plan(product: pa.Table) -> pa.Table:
        # in a fixed order, so that equally good plans come out the same each time
        product = product.sort_by("location_id")
        extra, lat, lon = (product[name].to_numpy() for name in ("extra", "latitude", "longitude"))
        gives, takes = np.flatnonzero(extra > 0), np.flatnonzero(extra < 0)
        km = distances(lat[gives], lon[gives], lat[takes], lon[takes])
        flow = cheapest_flow(extra[gives], -extra[takes], km)
        giver, taker = np.nonzero(flow)
        ids = product["location_id"]
        return pa.table({"product_id": product["product_id"].take(pa.array(gives[giver])), "from_location_id": ids.take(pa.array(gives[giver])),
                         "to_location_id": ids.take(pa.array(takes[taker])), "units": flow[giver, taker], "distance_km": km[giver, taker]})

    return open_products.groupBy("product_id").applyInArrow(
        plan, "product_id string, from_location_id string, to_location_id string, units long, distance_km double")
