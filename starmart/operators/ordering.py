"""Row numbering inside groups that may be very large.

A window partitioned by the group key sends a whole group to one task.
That is fine for ordinary groups, but a single customer can hold a large
share of all sales.  Groups are therefore counted first: groups within
``max_group_rows`` are numbered by an ordinary window, and only the hot
groups go through a global range sort that spreads one group over many
partitions.  There each partition numbers its rows locally and a small
table of per-partition group counts supplies every partition's offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.joins import broadcast_if_small
from starmart.session import checkpoint_root

DEFAULT_MAX_GROUP_ROWS = 2_000_000


def _number_by_range_sort(df: DataFrame, group_cols: list[str], order_cols: list[Column], out_col: str,
                          num_partitions: int) -> DataFrame:
    sort_keys = [F.col(c) for c in group_cols] + list(order_cols)
    # The range sort decides which partition holds which rows; materialising
    # it keeps partition ids stable for the two uses below and across retries.
    placed = (df.repartitionByRange(num_partitions, *sort_keys)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    counts = placed.groupBy("_part", *group_cols).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", *group_cols,
                            F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    local = Window.partitionBy("_part", *group_cols).orderBy(*order_cols)
    numbered = placed.withColumn("_local", F.row_number().over(local))
    return (numbered.join(offsets, ["_part", *group_cols], "inner")
            .withColumn(out_col, (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_part", "_offset", "_local"))


def number_within_groups(df: DataFrame, group_cols: list[str], order_cols: list[Column], out_col: str,
                         max_group_rows: int = DEFAULT_MAX_GROUP_ROWS,
                         num_partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = 1, 2, 3 ... within each group in ``order_cols`` order.

    ``order_cols`` must make the order total (end on a unique column).
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sizes = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_size"))
    hot = sizes.where(F.col("_size") > max_group_rows).select(*group_cols).checkpoint()
    window = Window.partitionBy(*group_cols).orderBy(*order_cols)
    if hot.isEmpty():
        return df.withColumn(out_col, F.row_number().over(window))
    hot_keys = broadcast_if_small(hot)
    normal = df.join(hot_keys, group_cols, "left_anti").withColumn(out_col, F.row_number().over(window))
    spread = _number_by_range_sort(df.join(hot_keys, group_cols, "left_semi"), group_cols, order_cols, out_col, n)
    return normal.unionByName(spread.select(*normal.columns))
