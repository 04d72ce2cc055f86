"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import checkpoint_root


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node, component``: for every node of ``links`` (``a``, ``b``) the smallest one it reaches.

    Each round ties every node's neighbours to the smallest of them, first the
    larger neighbours and then the smaller ones, until only stars are left.
    The number of rounds grows with the logarithm of the longest path.
    """
    checkpoint_root(links.sparkSession)
    stars = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    seen = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return (stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct())
        seen = state
        around = _both_ways(stars)
        least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = (around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .where("a != b").distinct())
        # here every link already points from the larger to the smaller node
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        stars = (small.select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(small.select("a", F.col("least").alias("b"))).where("a != b").distinct().checkpoint())
