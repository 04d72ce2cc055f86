"""Join helpers."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound under which a dimension side is shipped to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only after proving the side holds at most ``max_rows`` rows.

    ``limit(max_rows + 1).count()`` stops reading once the bound is passed,
    so the check stays cheap on a large table.  Beyond the bound the side is
    returned as is and Spark plans a shuffle join (AQE may still switch it to
    a broadcast with measured sizes).
    """
    return F.broadcast(df) if is_small(df, max_rows) else df


def is_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """Whether ``df`` holds at most ``max_rows`` rows."""
    return df.limit(max_rows + 1).count() <= max_rows



def collated_mapping(rows: DataFrame, row_col: str, dim: DataFrame, dim_col: str,
                     carry: list[str], max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Map each distinct value of ``rows.row_col`` to the ``dim`` rows it equals under the collation.

    Joins on collated strings cannot use a hash broadcast, so the collated
    match runs once over the *distinct* values (far fewer than rows).  The
    rows then join the mapping on exact string equality, which broadcasts
    when the mapping is small (checked) and shuffles otherwise.  ``carry``
    names the dimension columns to bring along.
    """
    from starmart.functions.collation import collated

    values = rows.select(F.col(row_col).alias("_value")).where(F.col("_value").isNotNull()).distinct()
    side = dim.select(F.col(dim_col).alias("_dim_value"), *carry)
    mapping = (values.join(side, collated(F.col("_value")) == collated(F.col("_dim_value")), "inner")
               .select(F.col("_value").alias(row_col), *carry))
    # the size check and the join read the mapping once between them; lost blocks are
    # recomputed from the same inputs
    mapping = mapping.persist(StorageLevel.MEMORY_AND_DISK)
    return broadcast_if_small(mapping, max_rows)
