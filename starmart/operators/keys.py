"""Surrogate keys for new rows.

A global ``row_number`` would pull every new row into one task, and
``monotonically_increasing_id`` changes with partitioning.  Instead rows
are spread over a fixed number of hash buckets of their natural key,
numbered inside each bucket, and shifted by the running row count of the
buckets before it.  The result is dense, unique, above the current maximum
and the same on every rerun over the same input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 1024


def current_max(df: DataFrame, key_col: str) -> int:
    """Largest stored key, 0 for an empty table."""
    value = df.agg(F.max(key_col)).first()[0]
    return int(value or 0)


def assign_keys(rows: DataFrame, natural_key: str, key_col: str, base: int,
                buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``key_col`` = ``base`` + 1, 2, ... to rows unique on ``natural_key``."""
    bucketed = rows.withColumn("_bucket", F.pmod(F.xxhash64(F.col(natural_key)), F.lit(buckets)))
    within = Window.partitionBy("_bucket").orderBy(F.col(natural_key))
    numbered = bucketed.withColumn("_n", F.row_number().over(within))
    # At most ``buckets`` rows: a bounded table, safe to order in one task and broadcast.
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), "_bucket", "inner")
            .withColumn(key_col, (F.lit(base) + F.col("_offset") + F.col("_n")).cast("bigint"))
            .drop("_bucket", "_n", "_offset"))
